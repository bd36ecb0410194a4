"""Likelihood that a district donor gives to the campaign, learned from who already gave.

Features come from the donor report: giving in each cycle, how many gifts
and how large, whether the person is in the voter file and with which party,
and whether the campaign already has them as a contact.  A logistic
regression (Spark ML, trained with distributed aggregation) is fitted on a
fixed share of donors chosen by a hash of their key, and every donor is
scored.  Held-out donors measure the model (area under the ROC curve).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_total_2018",
    "log_total_2020",
    "n_2018",
    "n_2020",
    "log_largest_2020",
    "gave_2018",
    "in_voter_file",
    "enrolled_dem",
    "enrolled_rep",
    "is_contact",
    "has_email",
)


def _flag(cond: Column) -> Column:
    return F.when(cond, 1.0).otherwise(0.0)


def _log_money(c: str) -> Column:
    return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))


def donor_features(report_rows: DataFrame, holdout_percent: int = 20) -> DataFrame:
    """One row per donor: numeric features, the label and the holdout flag."""
    return report_rows.select(
        "donor_key",
        _log_money("total_2018").alias("log_total_2018"),
        _log_money("total_2020").alias("log_total_2020"),
        F.coalesce(F.col("number_of_donations_2018"), F.lit(0)).cast("double").alias("n_2018"),
        F.coalesce(F.col("number_of_donations_2020"), F.lit(0)).cast("double").alias("n_2020"),
        _log_money("largest_2020").alias("log_largest_2020"),
        _flag(F.col("number_of_donations_2018").isNotNull()).alias("gave_2018"),
        _flag(F.col("voter_key").isNotNull()).alias("in_voter_file"),
        _flag(F.col("enrollment") == "DEM").alias("enrolled_dem"),
        _flag(F.col("enrollment") == "REP").alias("enrolled_rep"),
        _flag(F.col("contact_key").isNotNull()).alias("is_contact"),
        _flag(F.col("PreferredEmail").isNotNull()).alias("has_email"),
        _flag(F.col("total_to_candidate").isNotNull()).alias("label"),
        (F.pmod(F.xxhash64("donor_key"), F.lit(100)) < holdout_percent).alias("holdout"),
    )


def score_donors(features: DataFrame, reg_param: float = 0.01) -> tuple[DataFrame, float | None]:
    """Fit on non-holdout donors, score everyone; also return the holdout AUC."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
        ]
    )
    model = pipeline.fit(features.where(~F.col("holdout")))
    scored = model.transform(features)
    held = scored.where(F.col("holdout"))
    labels = held.select("label").distinct().count()
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(held) if labels == 2 else None
    out = scored.select(
        "donor_key",
        (F.col("label") == 1.0).alias("gave_to_campaign"),
        vector_to_array("probability")[1].alias("score"),
        "holdout",
    )
    return out, auc
