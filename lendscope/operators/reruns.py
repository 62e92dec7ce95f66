"""What a rerun over a grown batch does to earlier decisions.

Scores and outlier flags are relative to the batch, so an application's result can change though
its own values don't.  The statistics of every monthly run are derived together from monthly
counts, and each application is compared under those of two successive runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.quantiles import running_quantiles
from ..policy import DEFAULT_POLICY, SCORE_FEATURES, Policy
from .cleaning import clean_loans
from .decisions import decision_expr
from .outliers import iqr_flag, zscore_flag
from .replay import month_of
from .scoring import risk_category_expr, risk_score_expr
from .statistics import IQR_FEATURES, ZSCORE_FEATURES, stat_col, with_derived

USED = tuple(dict.fromkeys((*SCORE_FEATURES, *IQR_FEATURES, *ZSCORE_FEATURES)))
COMPARED = ("approval_decision", "risk_category", "LoanAmount_outlier", "Income_outlier", "CreditScore_outlier")


def statistics_by_run(clean: DataFrame, runs: DataFrame) -> DataFrame:
    """Per month of ``runs``, the statistics of all cleaned rows received until its end."""
    sums, running = [], []
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    for f in SCORE_FEATURES:
        for name, stat in (("min", F.min), ("max", F.max)):
            sums.append(stat(F.col(f).cast("double")).alias(stat_col(name, f)))
            running.append(stat(stat_col(name, f)).over(so_far).alias(stat_col(name, f)))
    for f in ZSCORE_FEATURES:
        x = F.col(f).cast("double")
        sums += [F.count(x).alias(f"{f}_n"), F.sum(x).alias(f"{f}_sum"), F.sum(x * x).alias(f"{f}_squares")]
        n, total, squares = (F.sum(f"{f}_{part}").over(so_far) for part in ("n", "sum", "squares"))
        variance = F.greatest(F.try_divide(squares - F.try_divide(total * total, n), n - 1), F.lit(0.0))
        running += [F.try_divide(total, n).alias(stat_col("mean", f)), F.sqrt(variance).alias(stat_col("stddev", f))]
    # One row per month from here on, however many applications there are.
    moments = runs.join(clean.groupBy("month").agg(*sums), "month", "left").select("month", *running)
    values = clean.select("month", F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in IQR_FEATURES])).alias("x"))
    found = running_quantiles(values.select("month", "x.*"), "value", [0.25, 0.75], ["feature"], "month", runs)
    named = [F.max(F.when((F.col("feature") == f) & (F.col("p") == p), F.col("value"))).alias(stat_col(name, f)) for f in IQR_FEATURES for p, name in ((0.25, "q1"), (0.75, "q3"))]
    return with_derived(moments.join(found.groupBy("month").agg(*named), "month", "left"))


def first_received(clean: DataFrame) -> DataFrame:
    """Each application once, with the values that decide it and the month it first came in."""
    first = F.min(F.struct("month", *USED)).alias("first")
    return clean.where("application_id is not null").groupBy("application_id").agg(first).select("application_id", "first.*")


def _once(value: Column) -> Column:
    """``value``, computed once however often it is used: Spark copies no expression through a generator."""
    return F.explode(F.array(value))


def _results(policy: Policy) -> Column:
    """The compared results under the statistics that the rows carry."""
    score = F.col("score")
    values = (
        decision_expr(score, policy.approve_threshold, policy.reject_threshold), risk_category_expr(score, policy.low_risk, policy.medium_risk),
        iqr_flag("LoanAmount"), iqr_flag("Income"), zscore_flag("CreditScore"))
    return F.struct(*[value.alias(name) for name, value in zip(COMPARED, values)])


def changed_applications(applications: DataFrame, statistics: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Applications whose result differs between a month's run and the run before it.

    Takes the rows of :func:`first_received` and :func:`statistics_by_run`.  Returns month,
    application_id, and the results of both runs in the structs ``old`` and ``new``.
    """
    names = [stat_col(name, f) for features, used in ((SCORE_FEATURES, ("min", "span", "usable")), (IQR_FEATURES, ("lower", "upper")), (ZSCORE_FEATURES, ("mean", "stddev"))) for f in features for name in used]
    by_month = Window.orderBy("month")
    runs = statistics.select(F.col("month").alias("run"), F.struct(*names).alias("now"), F.lag(F.struct(*names)).over(by_month).alias("then"))
    # A row per month of receipt and later run: a few thousand for decades of months.
    pairs = statistics.select("month").join(runs, F.col("run") > F.col("month"))
    rows = applications.join(F.broadcast(pairs), "month")
    kept = ["run", "application_id", *USED]
    for source, result in (("then", "old"), ("now", "new")):
        rows = rows.withColumns({name: F.col(f"{source}.{name}") for name in names}).select("*", _once(risk_score_expr()).alias("score"))
        rows = rows.select(*kept, "now", _once(_results(policy)).alias(result))
        kept.append(result)
    return rows.where(F.col("old") != F.col("new")).select(F.col("run").alias("month"), "application_id", "old", "new")


def received_runs(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The months in which rows came in, and the cleaned rows with theirs; rows without a time are in no run."""
    dated = raw.where("received_at is not null").withColumn("month", month_of(F.col("received_at")))
    return dated.select("month").distinct(), clean_loans(dated)


def change_counts(runs: DataFrame, applications: DataFrame, changed: DataFrame) -> DataFrame:
    """Per run but the first: applications that the run before had too, and how many of them changed."""
    differs = lambda *names: F.count_if(F.expr(" or ".join(f"old.{n} <> new.{n}" for n in names)))
    counts = changed.groupBy("month").agg(
        differs("approval_decision").alias("decision_changed"), differs("risk_category").alias("category_changed"),
        differs(*(n for n in COMPARED if n.endswith("_outlier"))).alias("outlier_changed"))
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = runs.join(applications.groupBy("month").count(), "month", "left").select(
        "month", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("applications"), F.row_number().over(Window.orderBy("month")).alias("nth"))
    return known.where("nth > 1").drop("nth").join(counts, "month", "left").na.fill(0)
