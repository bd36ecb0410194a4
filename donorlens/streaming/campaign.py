"""Streaming queries: kept gifts, campaign totals and daily campaign receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from donorlens.operators import contributions as contrib
from donorlens.operators import identity
from donorlens.plans.district import Scope, fits_broadcast
from donorlens.sources import schemas
from donorlens.sources.tables import DonorTables
from donorlens.streaming.sources import stream_table
from donorlens.streaming.store import VersionedTable, upsert

CAMPAIGN_TOTALS = StructType(
    [StructField("campaign_key", StringType()), StructField("total_to_candidate", schemas.MONEY_SUM)]
)
DAILY_RECEIPTS = StructType(
    [
        StructField("receipt_day", DateType()),
        StructField("n_receipts", LongType()),
        StructField("total", schemas.MONEY_SUM),
    ]
)


def _run(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_kept_gifts(
    spark: SparkSession,
    source: str,
    tables: DonorTables,
    zips: DataFrame,
    sink: str,
    checkpoint: str,
    scope: Scope = Scope(),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the district's kept gifts, with donor keys, from newly landed files.

    The committee master and ZIP set are static sides of stream-static joins.
    The Parquet file sink commits each micro-batch through its own log, so a
    restart neither repeats nor skips rows.
    """
    stream = stream_table(spark, source, schemas.CONTRIBUTIONS, max_files_per_trigger)
    g = contrib.named_gifts(
        stream,
        tables.committees,
        zips,
        scope.conduit_ids,
        scope.pattern,
        fits_broadcast(tables.zip_areas, scope.max_broadcast_rows),
        fits_broadcast(tables.committees, scope.max_broadcast_rows),
    )
    g = contrib.with_donor_key(g).select(*contrib.KEPT_GIFT_COLUMNS, "donor_key")
    writer = (
        g.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def _upsert_into(table: VersionedTable, keys):
    def apply(df: DataFrame, batch_id: int) -> None:
        batch = int(batch_id)
        if table.has(batch):
            return
        table.write(batch, upsert(table.read(before=batch), df.select(*table.schema.fieldNames()), keys))

    return apply


def stream_campaign_totals(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-person campaign totals, upserted by key as gift exports land.

    Running sums live in the checkpointed state store; each micro-batch emits
    the keys whose total changed, which replace their stored rows.
    """
    stream = stream_table(spark, source, schemas.CAMPAIGN_GIFTS, max_files_per_trigger)
    totals = identity.campaign_keys(stream).groupBy("campaign_key").agg(
        F.sum("Amount").cast(schemas.MONEY_SUM).alias("total_to_candidate")
    )
    table = VersionedTable(spark, store_root, CAMPAIGN_TOTALS)
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_into(table, ["campaign_key"]))
    )
    return _run(writer, available_now)


def stream_daily_receipts(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Receipts and dollars per calendar day of receipt, grouped by event time.

    Days are one-day event-time windows over ``Receipt_Date`` (stored without
    a time zone, so no shift applies).  No watermark is set: receipts that
    arrive late for their day still update it.
    """
    stream = stream_table(spark, source, schemas.CAMPAIGN_GIFTS, max_files_per_trigger)
    daily = stream.groupBy(F.window("Receipt_Date", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("n_receipts"), F.sum("Amount").cast(schemas.MONEY_SUM).alias("total")
    )
    daily = daily.select(F.to_date(F.col("w.start")).alias("receipt_day"), "n_receipts", "total")
    table = VersionedTable(spark, store_root, DAILY_RECEIPTS)
    writer = (
        daily.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_into(table, ["receipt_day"]))
    )
    return _run(writer, available_now)
