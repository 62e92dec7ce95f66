"""Portfolio analytics over enriched applications: distributions, percentiles,
cube, correlations, decision quality, drift, broker and channel views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import count_where, percent
from ..functions.quantiles import approx_quantiles, exact_quantiles
from ..policy import APPROVE, MANUAL_REVIEW, REJECT

HISTOGRAM_BANDS = 10
PERCENTILES = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)
CORRELATION_VARIABLES = (
    "Age",
    "Income",
    "LoanAmount",
    "CreditScore",
    "MonthsEmployed",
    "NumCreditLines",
    "InterestRate",
    "LoanTerm",
    "DTIRatio",
    "Default",
    "risk_score",
)


def score_band(score, bands: int = HISTOGRAM_BANDS):
    """Band k holds (k-1)/bands <= s < k/bands, bounds computed as k/bands in doubles; 1.0 is in the last band."""
    expr = None
    for k in range(1, bands):
        cond = score < F.lit(k / float(bands))
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return F.when(score.isNull(), F.lit(None).cast("int")).otherwise(expr.otherwise(F.lit(bands))).cast("int")


def _band_table(spark, bands: int) -> DataFrame:
    return spark.range(1, bands + 1).select(
        F.col("id").cast("int").alias("bucket"),
        ((F.col("id") - 1) / F.lit(float(bands))).alias("lower_bound"),
        (F.col("id") / F.lit(float(bands))).alias("upper_bound"),
    )


def score_histogram(df: DataFrame, bands: int = HISTOGRAM_BANDS, label: str = "Default") -> DataFrame:
    """Rows per score band (all bands, even empty), plus a NULL-score row when there is one."""
    counts = df.groupBy(score_band(F.col("risk_score"), bands).alias("bucket")).agg(
        F.count(F.lit(1)).alias("count"), F.sum(F.col(label)).cast("long").alias("default_count")
    )
    # The band table has ``bands`` rows by construction.
    bands_df = _band_table(df.sparkSession, bands)
    full = F.broadcast(bands_df).join(counts, "bucket", "full_outer")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    dflt = F.when(F.col("count").isNull(), F.lit(0)).otherwise(F.col("default_count")).cast("long")
    return full.select(
        "bucket",
        "lower_bound",
        "upper_bound",
        cnt.alias("count"),
        dflt.alias("default_count"),
        F.when(cnt == 0, F.lit(None).cast("double")).otherwise(F.round(dflt / cnt, 4)).alias("default_rate"),
    )


def _scoped_scores(df: DataFrame) -> DataFrame:
    s = df.where(F.col("risk_score").isNotNull()).select("risk_score", "risk_category")
    return s.select("risk_score", F.explode(F.array(F.lit("all"), F.col("risk_category"))).alias("scope"))


def score_percentiles(df: DataFrame, probs: Sequence[float] = PERCENTILES) -> DataFrame:
    """Exact discrete percentiles of the score over the portfolio and per risk category."""
    return exact_quantiles(_scoped_scores(df), "risk_score", probs, by=["scope"]).select("scope", "p", "n", "value")


def score_percentiles_approx(df: DataFrame, probs: Sequence[float] = PERCENTILES, accuracy: int = 10000) -> DataFrame:
    """Percentiles with rank error at most n / accuracy, one aggregation pass."""
    return approx_quantiles(_scoped_scores(df), "risk_score", probs, by=["scope"], accuracy=accuracy).select("scope", "p", "n", "value")


def demographic_risk_cube(df: DataFrame, label: str = "Default") -> DataFrame:
    """Counts, default rate and mean score for age group x income bracket with all subtotals."""
    cube = df.cube("age_group", "income_bracket").agg(
        F.grouping("age_group").alias("_ga"),
        F.grouping("income_bracket").alias("_gi"),
        F.count(F.lit(1)).alias("total_count"),
        F.sum(F.col(label)).cast("long").alias("default_count"),
        F.avg("risk_score").alias("avg_risk_score"),
    )
    return cube.select(
        "age_group",
        "income_bracket",
        (F.col("_ga") == 1).alias("is_age_total"),
        (F.col("_gi") == 1).alias("is_income_total"),
        "total_count",
        "default_count",
        F.round(F.col("default_count") / F.col("total_count"), 4).alias("default_rate"),
        "avg_risk_score",
    )


def indicator_correlations(df: DataFrame, variables: Sequence[str] = CORRELATION_VARIABLES) -> DataFrame:
    """Pearson correlation of every pair over the rows where both are non-NULL.

    Rows are first reduced per NULL pattern (which variables are missing):
    within one pattern every pair has the same common rows, so per pattern
    it suffices to keep, for each variable, the sums of its mean-centred
    values and squares and its min and max, and for each pair the sum of
    products.  The handful of pattern rows are then combined per pair.  A
    variable that is constant over a pair's rows (min = max) gives NULL,
    as does a pair with fewer than two rows.
    """
    variables = list(variables)
    k = len(variables)
    xs = [F.col(v).cast("double") for v in variables]
    # global aggregate: one row
    means = df.agg(*[F.avg(x).alias(f"_m{i}") for i, x in enumerate(xs)])
    rows = df.select(*[x.alias(f"_x{i}") for i, x in enumerate(xs)]).crossJoin(F.broadcast(means))
    mask = sum((F.when(F.col(f"_x{i}").isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i in range(k)), F.lit(0))
    centered = rows.select(
        mask.alias("_mask"),
        *[F.col(f"_x{i}") for i in range(k)],
        *[(F.col(f"_x{i}") - F.col(f"_m{i}")).alias(f"_d{i}") for i in range(k)],
    )
    pairs = [(i, j) for i in range(k) for j in range(i + 1, k)]
    # Two aggregations (per-variable and per-pair sums), each small enough
    # for whole-stage code generation, joined on the few pattern rows.
    var_aggs = [F.count(F.lit(1)).alias("_n")]
    for i in range(k):
        d = F.col(f"_d{i}")
        var_aggs += [F.sum(d).alias(f"_s{i}"), F.sum(d * d).alias(f"_q{i}"), F.min(f"_x{i}").alias(f"_lo{i}"), F.max(f"_x{i}").alias(f"_hi{i}")]
    pair_aggs = [F.sum(F.col(f"_d{i}") * F.col(f"_d{j}")).alias(f"_p{i}_{j}") for i, j in pairs]
    per_mask = centered.groupBy("_mask").agg(*var_aggs).join(centered.groupBy("_mask").agg(*pair_aggs), "_mask")

    entries = []
    for i, j in pairs:
        entries.append(
            F.struct(
                F.lit(variables[i]).alias("var_a"),
                F.lit(variables[j]).alias("var_b"),
                ((F.col("_mask").bitwiseAND(F.lit((1 << i) | (1 << j)))) == 0).alias("both"),
                F.col("_n").alias("n"),
                F.col(f"_s{i}").alias("sx"),
                F.col(f"_s{j}").alias("sy"),
                F.col(f"_q{i}").alias("sxx"),
                F.col(f"_q{j}").alias("syy"),
                F.col(f"_p{i}_{j}").alias("sxy"),
                F.col(f"_lo{i}").alias("lox"),
                F.col(f"_hi{i}").alias("hix"),
                F.col(f"_lo{j}").alias("loy"),
                F.col(f"_hi{j}").alias("hiy"),
            )
        )
    long = per_mask.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*").where("both")
    tot = long.groupBy("var_a", "var_b").agg(
        F.sum("n").alias("n"),
        F.sum("sx").alias("sx"),
        F.sum("sy").alias("sy"),
        F.sum("sxx").alias("sxx"),
        F.sum("syy").alias("syy"),
        F.sum("sxy").alias("sxy"),
        F.min("lox").alias("lox"),
        F.max("hix").alias("hix"),
        F.min("loy").alias("loy"),
        F.max("hiy").alias("hiy"),
    )
    n = F.col("n").cast("double")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    ok = (F.col("n") >= 2) & (F.col("lox") < F.col("hix")) & (F.col("loy") < F.col("hiy"))
    corr = F.when(ok, F.try_divide(cov, F.sqrt(vx * vy)))
    names = F.create_map(*[x for idx, v in enumerate(variables) for x in (F.lit(v), F.lit(idx))])
    all_pairs = df.sparkSession.createDataFrame([(variables[i], variables[j]) for i, j in pairs], "var_a STRING, var_b STRING")
    # ``all_pairs`` has k*(k-1)/2 rows by construction; pairs with no common rows get n = 0.
    out = F.broadcast(all_pairs).join(tot, ["var_a", "var_b"], "left")
    return out.select(
        "var_a",
        "var_b",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        corr.alias("correlation"),
    ).orderBy(names[F.col("var_a")], names[F.col("var_b")])


def decision_accuracy(df: DataFrame, label: str = "Default") -> DataFrame:
    """Per decision: applications, defaults, default rate and share of all defaults."""
    agg = df.groupBy("approval_decision").agg(
        F.count(F.lit(1)).alias("applications"), count_where(F.col(label) == 1).alias("defaults")
    )
    all_defaults = F.sum("defaults").over(Window.partitionBy(F.lit(0)))
    return agg.select(
        "approval_decision",
        F.col("applications").cast("long"),
        F.col("defaults").cast("long"),
        (F.col("applications") - F.col("defaults")).cast("long").alias("non_defaults"),
        F.round(F.col("defaults") / F.col("applications"), 4).alias("default_rate"),
        F.when(all_defaults == 0, F.lit(None).cast("double")).otherwise(F.round(F.lit(100.0) * F.col("defaults") / all_defaults, 2)).alias("share_of_all_defaults"),
    )


def score_shares(df: DataFrame, bands: int = HISTOGRAM_BANDS) -> DataFrame:
    """Share of non-NULL scores per band (all bands present)."""
    s = df.where(F.col("risk_score").isNotNull())
    counts = s.groupBy(score_band(F.col("risk_score"), bands).alias("bucket")).agg(F.count(F.lit(1)).alias("_c"))
    full = F.broadcast(_band_table(df.sparkSession, bands).select("bucket")).join(counts, "bucket", "left")
    total = F.sum(F.coalesce("_c", F.lit(0))).over(Window.partitionBy(F.lit(0)))
    return full.select("bucket", F.try_divide(F.coalesce("_c", F.lit(0)).cast("double"), total.cast("double")).alias("share"))


def score_drift_psi(history: DataFrame, new: DataFrame, bands: int = HISTOGRAM_BANDS, floor: float = 0.0001) -> DataFrame:
    """Population stability per band of new scores against history scores."""
    h = score_shares(history, bands).withColumnRenamed("share", "share_history")
    n = score_shares(new, bands).withColumnRenamed("share", "share_new")
    j = h.join(n, "bucket")
    hs = F.greatest(F.coalesce("share_history", F.lit(0.0)), F.lit(floor))
    ns = F.greatest(F.coalesce("share_new", F.lit(0.0)), F.lit(floor))
    return j.select("bucket", "share_history", "share_new", ((ns - hs) * F.log(ns / hs)).alias("contribution"))


def broker_default_ranking(clean_unique: DataFrame, brokers: DataFrame, top: int = 20, min_applications: int = 100) -> DataFrame:
    """Top brokers by default rate among those with at least ``min_applications``.

    Aggregates per broker first (one row per broker), takes the top ``top``,
    and only then joins the broker names, so the join sees ``top`` rows.
    """
    per_broker = (
        clean_unique.where(F.col("broker_id").isNotNull())
        .groupBy("broker_id")
        .agg(F.count(F.lit(1)).cast("long").alias("applications"), count_where(F.col("Default") == 1).cast("long").alias("defaults"))
        .where(F.col("applications") >= min_applications)
        .withColumn("default_rate", F.col("defaults") / F.col("applications"))
    )
    ranked = per_broker.orderBy(F.desc("default_rate"), F.asc("broker_id")).limit(top)
    named = ranked.join(brokers.select("broker_id", "broker_name", "channel"), "broker_id", "left")
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("default_rate"), F.asc("broker_id"))
    return named.select(
        F.row_number().over(w).cast("int").alias("position"), "broker_id", "broker_name", "channel", "applications", "defaults", "default_rate"
    ).orderBy("position")


def approval_summary_by_channel(enriched: DataFrame, brokers: DataFrame, label: str = "Default") -> DataFrame:
    """Decision mix, mean score and default rate per submission channel ('direct' without broker).

    The rows are first aggregated per broker; only those per-broker partial
    sums meet the broker table, then they are summed per channel.
    """
    per_broker = enriched.groupBy("broker_id").agg(
        F.count(F.lit(1)).alias("_t"),
        count_where(F.col("approval_decision") == APPROVE).alias("_a"),
        count_where(F.col("approval_decision") == REJECT).alias("_r"),
        count_where(F.col("approval_decision") == MANUAL_REVIEW).alias("_m"),
        F.sum("risk_score").alias("_ss"),
        F.count("risk_score").alias("_sn"),
        F.sum(F.col(label)).alias("_d"),
    )
    with_channel = per_broker.join(brokers.select("broker_id", "channel"), "broker_id", "left").withColumn(
        "channel", F.when(F.col("broker_id").isNull(), F.lit("direct")).otherwise(F.col("channel"))
    )
    agg = with_channel.groupBy("channel").agg(
        F.sum("_t").cast("long").alias("total_count"),
        F.sum("_a").cast("long").alias("approved_count"),
        F.sum("_r").cast("long").alias("rejected_count"),
        F.sum("_m").cast("long").alias("manual_review_count"),
        F.try_divide(F.sum("_ss"), F.sum("_sn").cast("double")).alias("avg_risk_score"),
        F.sum("_d").alias("_dd"),
    )
    return agg.select(
        "channel",
        "total_count",
        "approved_count",
        "rejected_count",
        "manual_review_count",
        "avg_risk_score",
        F.round(F.col("_dd") / F.col("total_count"), 4).alias("default_rate"),
        percent(F.col("approved_count"), F.col("total_count")).alias("approval_rate"),
    )


def daily_decision_rates(enriched: DataFrame, label: str = "Default") -> DataFrame:
    from ..functions.columns import utc_day

    agg = enriched.groupBy(utc_day(F.col("applied_at")).alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("applications"),
        count_where(F.col("approval_decision") == APPROVE).cast("long").alias("approved"),
        count_where(F.col("approval_decision") == REJECT).cast("long").alias("rejected"),
        count_where(F.col("approval_decision") == MANUAL_REVIEW).cast("long").alias("manual_review"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.sum(F.col(label)).alias("_d"),
    )
    return agg.select(
        "day",
        "applications",
        "approved",
        "rejected",
        "manual_review",
        percent(F.col("approved"), F.col("applications")).alias("approval_rate"),
        "avg_risk_score",
        F.round(F.col("_d") / F.col("applications"), 4).alias("default_rate"),
    )


def distinct_applicants_approx(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per broker (NULL = direct): exact applications and HyperLogLog++ distinct applicants."""
    return df.groupBy("broker_id").agg(
        F.count(F.lit(1)).cast("long").alias("applications"), F.approx_count_distinct("applicant_id", rsd).cast("long").alias("applicants")
    )
