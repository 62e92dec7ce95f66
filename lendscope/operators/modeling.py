"""Learned default models on Spark ML.

``train_default_model`` fits a logistic-regression pipeline whose feature
derivation (imputation of a missing debt ratio, log amounts, loan-to-income)
is part of the saved model, so scoring new applications applies exactly the
training-time logic.  ``learned_score_weights`` re-estimates the rule score's
weights by unpenalised maximum likelihood (IRLS) on the same scaled features.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fs import list_files
from ..policy import SCORE_FEATURES
from .scoring import scaled_expr, usable
from .statistics import attach, moments_wide, with_derived

MODEL_INPUTS = ("Age", "Income", "LoanAmount", "CreditScore", "MonthsEmployed", "NumCreditLines", "InterestRate", "LoanTerm", "DTIRatio")

_DERIVE = """
SELECT *,
  CAST(Age AS DOUBLE) AS f_age,
  LN(1.0 + GREATEST(CAST(Income AS DOUBLE), 0.0)) AS f_log_income,
  LN(1.0 + GREATEST(CAST(LoanAmount AS DOUBLE), 0.0)) AS f_log_amount,
  CAST(CreditScore AS DOUBLE) AS f_credit,
  CAST(COALESCE(MonthsEmployed, 0) AS DOUBLE) AS f_months,
  CAST(COALESCE(NumCreditLines, 1) AS DOUBLE) AS f_lines,
  CAST(InterestRate AS DOUBLE) AS f_rate,
  CAST(COALESCE(LoanTerm, 0) AS DOUBLE) AS f_term,
  CAST(DTIRatio AS DOUBLE) AS f_dti_raw,
  CASE WHEN DTIRatio IS NULL THEN 1.0 ELSE 0.0 END AS f_dti_missing,
  LN(1.0 + TRY_DIVIDE(CAST(LoanAmount AS DOUBLE), CAST(Income AS DOUBLE))) AS f_lti
FROM __THIS__
"""
_FEATURES = ["f_age", "f_log_income", "f_log_amount", "f_credit", "f_months", "f_lines", "f_rate", "f_term", "f_dti", "f_dti_missing", "f_lti"]


def default_model_pipeline(label: str = "Default", reg_param: float = 1e-4) -> Pipeline:
    return Pipeline(
        stages=[
            SQLTransformer(statement=_DERIVE),
            Imputer(inputCols=["f_dti_raw"], outputCols=["f_dti"], strategy="median"),
            VectorAssembler(inputCols=_FEATURES, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol=label, regParam=reg_param, maxIter=100, tol=1e-6, standardization=False),
        ]
    )


def prepare_model_rows(df: DataFrame) -> DataFrame:
    """Cast amounts to DOUBLE so both feeds share the model's input types."""
    return df.withColumns({c: F.col(c).cast("double") for c in ("Income", "LoanAmount", "InterestRate", "DTIRatio") if c in df.columns})


def train_default_model(train: DataFrame, label: str = "Default") -> PipelineModel | None:
    """Fit the model; without any row there is none."""
    rows = prepare_model_rows(train).withColumn(label, F.col(label).cast("double"))
    if rows.isEmpty():
        return None
    if rows.where("DTIRatio is not null").isEmpty():  # no median to fill in
        rows = rows.fillna(0.0, ["DTIRatio"])
    return default_model_pipeline(label).fit(rows)


def saved_default_model(history: DataFrame, root: str) -> PipelineModel | None:
    """The default model of this history below ``root``, trained only if none is saved there.

    A history is known by its size, ids and last receipt.  The note that names a model is written
    after the model, so a run that breaks off leaves none that is half saved.
    """
    spark = history.sparkSession
    known = history.agg(F.count("*"), F.max("received_at").cast("string"), F.expr("bit_xor(xxhash64(application_id, Default))")).first()
    note = f"{root}/{zlib.crc32(repr(tuple(known)).encode()):08x}-{known[0]}"
    if not list_files(spark, note, "_SUCCESS"):
        model, path = train_default_model(history), f"{root}/model-{uuid.uuid4().hex}"
        if model is None:
            return None
        model.write().save(path)
        spark.createDataFrame([(path,)], "path string").write.mode("append").text(note)
    return PipelineModel.load(spark.read.text(note).first()[0])


def predict_default(model: PipelineModel | None, df: DataFrame, keep=("application_id",)) -> DataFrame:
    """``keep`` columns plus predicted_default, the model's probability of default; no rows without a model."""
    if model is None:
        return df.limit(0).select(*keep, F.lit(0.0).alias("predicted_default"))
    scored = model.transform(prepare_model_rows(df))
    return scored.select(*keep, vector_to_array("probability")[1].alias("predicted_default"))


def learned_score_weights(clean: DataFrame, label: str = "Default", work_path: str | None = None) -> DataFrame:
    """Logistic regression of the label on the min-max scaled score features.

    Bounds come from all cleaned rows; rows with a NULL debt ratio are left
    out of the fit; a constant feature gets no coefficient.  IRLS gives the
    unpenalised maximum-likelihood estimate.  IRLS passes over the rows once
    per iteration, so with ``work_path`` the scaled rows are stored there
    first and every iteration reads that narrow table instead of redoing the
    cleaning and scaling.  Without rows or usable features there are no weights.
    """
    stats = moments_wide(clean)
    usable_row = with_derived(stats).select(*[usable(f).alias(f) for f in SCORE_FEATURES]).first()
    features = [f for f in SCORE_FEATURES if usable_row[f]]
    rows = attach(clean.where(F.col("DTIRatio").isNotNull()), stats).select(
        F.col(label).cast("double").alias("label"), *[scaled_expr(f).alias(f) for f in features]
    )
    if work_path:
        rows.write.mode("overwrite").parquet(work_path)
        rows = clean.sparkSession.read.parquet(work_path)
    if not features or rows.isEmpty():
        return clean.sparkSession.createDataFrame([], "term STRING, coefficient DOUBLE")
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    glr = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=50, tol=1e-9, regParam=0.0, labelCol="label")
    model = glr.fit(assembled)
    spark = clean.sparkSession
    terms = [("intercept", float(model.intercept))] + [(f, float(c)) for f, c in zip(features, model.coefficients.toArray())]
    return spark.createDataFrame(terms, "term STRING, coefficient DOUBLE")
