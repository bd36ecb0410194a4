"""The campaign's own gifts: segments of its donors, a forecast of receipts, and amounts to ask for."""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.operators.identity import campaign_keys
from donorlens.operators.propensity import FEATURES
from donorlens.sources.schemas import MONEY, MONEY_SUM

# Amounts that campaigns print on reply cards.
USUAL_ASKS = (5, 10, 15, 25, 35, 50, 75, 100, 150, 250, 500, 1000, 1500, 2000, 2800)
RECENT_WEEKS = 8


def rows_below(rows: DataFrame, column: str) -> DataFrame:
    """``(column, below)``: for each value, how many rows have a smaller one.

    Rows are counted per value, and the counts dealt out by ranges of values. A range adds up
    its own counts and the totals of the ranges before it, so no task sees all values.
    """
    dealt = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(column)
    dealt = dealt.withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy("range").agg(F.sum("n").alias("n"))
    ranges = ranges.select("range", F.coalesce(F.sum("n").over(earlier.orderBy("range")), F.lit(0)).alias("before"))
    inside = F.coalesce(F.sum("n").over(earlier.partitionBy("range").orderBy(column)), F.lit(0))
    return dealt.withColumn("inside", inside).join(F.broadcast(ranges), "range").select(column, (F.col("before") + F.col("inside")).alias("below"))


def donor_segments(gifts: DataFrame, levels: int = 5) -> DataFrame:
    """Recency, frequency and amount of each campaign donor, scored from 1 (worst) to ``levels``.

    Only gifts above zero count. A score depends on the share of donors that are strictly
    worse, so equal values score alike.
    """
    keyed = campaign_keys(gifts).where(F.col("campaign_key").isNotNull() & (F.col("Amount") > 0))
    donors = keyed.groupBy("campaign_key").agg(
        F.max(F.to_date("Receipt_Date")).alias("last_gift"), F.count(F.lit(1)).alias("n_gifts"), F.sum("Amount").cast(MONEY_SUM).alias("total")
    )
    donors = donors.checkpoint()
    n = donors.count()
    scored = donors
    for column, score in (("last_gift", "recency"), ("n_gifts", "frequency"), ("total", "amount_score")):
        level = (1 + F.floor(F.col("below") * levels / F.lit(n))).cast("int")
        scored = scored.join(rows_below(donors, column), column).withColumn(score, level).drop("below")
    return scored.select(*donors.columns, "recency", "frequency", "amount_score")


def _monday(day: Column) -> Column:
    return F.date_trunc("week", day).cast("date")


def receipts_forecast(gifts: DataFrame, as_of: datetime.date, election: datetime.date) -> DataFrame:
    """``(week, forecast, recent_average, actual)`` per week from after ``as_of`` to ``election``.

    Weeks start on Mondays. The forecast follows the straight line that fits the weekly
    totals up to ``as_of`` best, weeks without receipts included, and is never below zero.
    With one such week it repeats it; without any it is NULL. Each receipt counts once.
    """
    receipts = gifts.dropDuplicates(["Receipt_ID"]).select(F.to_date("Receipt_Date").alias("day"), "Amount")
    weekly = receipts.groupBy(_monday(F.col("day")).alias("week"), (F.col("day") <= F.lit(as_of)).alias("known"))
    weekly = weekly.agg(F.coalesce(F.sum("Amount"), F.lit(0)).cast(MONEY_SUM).alias("total")).checkpoint()

    def weeks(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(_monday(first), _monday(last), F.expr("INTERVAL 7 DAYS"))).alias("week")

    last = F.lit(as_of).cast("date")
    known = weekly.where("known").select("week", "total")
    line = known.agg(F.min("week").alias("first")).where(F.col("first").isNotNull()).select(weeks(F.col("first"), last))
    number = F.datediff("week", _monday(last)) / 7
    line = line.join(known, "week", "left").select(number.alias("x"), F.coalesce("total", F.lit(0)).cast("double").alias("y"))
    fit = line.agg(
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("start"), F.avg("y").alias("level"),
        F.avg(F.when(F.col("x") > -RECENT_WEEKS, F.col("y"))).alias("recent"),
    ).first()
    slope, start = (0.0, fit.level) if fit.slope is None else (fit.slope, fit.start)
    forecast = F.greatest(F.lit(start).cast("double") + number * slope, F.lit(0.0)) if start is not None else F.lit(None).cast("double")
    ahead = gifts.sparkSession.range(1).select(weeks(F.date_add(last, 1), F.lit(election).cast("date")))
    return ahead.join(weekly.where("NOT known").select("week", "total"), "week", "left").select(
        "week",
        forecast.alias("forecast"),
        F.lit(fit.recent).cast("double").alias("recent_average"),
        F.coalesce("total", F.lit(0)).cast(MONEY_SUM).alias("actual"),
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: the mean absolute weekly error of the forecast and of repeating the recent average."""
    return forecast.agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("recent_average") - F.col("actual"))).alias("recent_average_error"),
        F.count(F.lit(1)).alias("n_weeks"),
    )


def usual_gifts(gifts: DataFrame) -> DataFrame:
    """``(donor_key, gift)``: the median of each person's gifts to the campaign, refunds aside."""
    keyed = campaign_keys(gifts).where(F.col("campaign_key").isNotNull() & (F.col("Amount") > 0))
    return keyed.groupBy(F.col("campaign_key").alias("donor_key")).agg(F.percentile("Amount", 0.5).alias("gift"))


def suggested_asks(features: DataFrame, gifts: DataFrame, asks=USUAL_ASKS) -> DataFrame:
    """An amount to ask each donor of ``features`` for, learned from those who gave to the campaign.

    Boosted trees with absolute loss estimate the median gift of donors with like features
    (see ``propensity.donor_features``), on a logarithmic scale. They are used only if they
    beat the plain median gift on held-out donors; ``basis`` says which it was, and both
    errors are returned (mean absolute difference of logarithms). The ask is the usual
    amount nearest to the estimate. Without any campaign gift the result is empty.
    """
    known = features.join(gifts, "donor_key", "left").withColumn("log_gift", F.log("gift")).checkpoint()
    gave = known.where(F.col("gift").isNotNull())
    train, held = gave.where(~F.col("holdout")), gave.where("holdout")
    middle = train.agg(F.percentile("log_gift", 0.5)).first()[0]
    if middle is None:
        middle = gave.agg(F.percentile("log_gift", 0.5)).first()[0]
    estimate, errors = known.withColumn("prediction", F.lit(middle).cast("double")), (None, None)
    if train.count() > 1 and held.count():
        trees = GBTRegressor(featuresCol="features", labelCol="log_gift", lossType="absolute", maxDepth=3, maxIter=20, stepSize=0.2, seed=1)
        model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), trees]).fit(train)
        miss = [F.avg(F.abs(F.col("log_gift") - p)) for p in (F.col("prediction"), F.lit(middle))]
        errors = tuple(model.transform(held).agg(*miss).first())
        if errors[0] < errors[1]:
            estimate = model.transform(known)
    basis = "similar donors" if errors[0] is not None and errors[0] < errors[1] else "median gift"
    distance = [F.struct(F.abs(F.log(F.lit(float(a))) - F.col("prediction")).alias("off"), F.lit(a).cast(MONEY).alias("ask")) for a in asks]
    return estimate.where(F.col("prediction").isNotNull()).select(
        "donor_key",
        F.least(*distance)["ask"].alias("suggested_ask"),
        F.exp("prediction").alias("expected_gift"),
        F.lit(basis).alias("basis"),
        F.lit(errors[0]).cast("double").alias("model_error"),
        F.lit(errors[1]).cast("double").alias("median_error"),
    )
