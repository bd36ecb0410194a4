"""Streaming and incremental jobs over a folder of tables.

Each streaming job reads its input table as a stream of files (the whole
table as it stands, then whatever lands later), runs until the backlog is
processed, and returns the stored result.  State and sinks live below the
shared checkpoint folder unless ``out`` names a location; running again with
the same ``out`` resumes from the stored checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from donorlens.plans.district import Scope, zip_set
from donorlens.session import new_work_dir
from donorlens.sources.tables import load_tables, table_path
from donorlens.streaming.campaign import (
    CAMPAIGN_TOTALS,
    DAILY_RECEIPTS,
    stream_campaign_totals,
    stream_daily_receipts,
    stream_kept_gifts,
)
from donorlens.streaming.profiles import ProfileStore, stream_profiles, upsert_profile_batches
from donorlens.streaming.report_refresh import refresh_report
from donorlens.streaming.store import VersionedTable

_GIFT_TABLES = ("districts", "zip_areas", "contributions", "committees")
_REFERENCE = ("districts", "zip_areas", "committees")


def build_streaming_kept_gifts(
    spark: SparkSession, data_dir: str, scope: Scope = Scope(), out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The district's kept gifts with donor keys, appended by a file stream."""
    work = out or new_work_dir(spark, "streaming_kept_gifts")
    t = load_tables(spark, data_dir, _GIFT_TABLES)
    zips = zip_set(t, scope).checkpoint()
    q = stream_kept_gifts(
        spark, table_path(data_dir, "contributions"), t, zips, f"{work}/sink", f"{work}/checkpoint", scope,
        max_files_per_trigger,
    )
    q.awaitTermination()
    return spark.read.parquet(f"{work}/sink")


def build_streaming_donor_profiles(
    spark: SparkSession, data_dir: str, scope: Scope = Scope(), out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-donor, per-cycle profiles maintained from a contribution stream."""
    work = out or new_work_dir(spark, "streaming_donor_profiles")
    t = load_tables(spark, data_dir, _GIFT_TABLES)
    q = stream_profiles(
        spark, table_path(data_dir, "contributions"), t, f"{work}/store", f"{work}/checkpoint", scope,
        max_files_per_trigger,
    )
    q.awaitTermination()
    return ProfileStore(spark, f"{work}/store", scope).current()


def build_streaming_campaign_totals(
    spark: SparkSession, data_dir: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-person campaign totals maintained from the gift export stream."""
    work = out or new_work_dir(spark, "streaming_campaign_totals")
    q = stream_campaign_totals(
        spark, table_path(data_dir, "campaign_gifts"), f"{work}/store", f"{work}/checkpoint", max_files_per_trigger
    )
    q.awaitTermination()
    return VersionedTable(spark, f"{work}/store", CAMPAIGN_TOTALS).read()


def build_streaming_daily_campaign_receipts(
    spark: SparkSession, data_dir: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Receipts and dollars per day of receipt, from the gift export stream."""
    work = out or new_work_dir(spark, "streaming_daily_campaign_receipts")
    q = stream_daily_receipts(
        spark, table_path(data_dir, "campaign_gifts"), f"{work}/store", f"{work}/checkpoint", max_files_per_trigger
    )
    q.awaitTermination()
    return VersionedTable(spark, f"{work}/store", DAILY_RECEIPTS).read()


def upsert_profiles_from_batches(
    spark: SparkSession,
    data_dir: str,
    batches: Iterable[tuple[int, DataFrame]],
    scope: Scope = Scope(),
    out: str | None = None,
) -> DataFrame:
    """Apply contribution batches to a stored profile table and return it."""
    store_root = out or new_work_dir(spark, "donor_profiles_upsert")
    t = load_tables(spark, data_dir, _GIFT_TABLES)
    return upsert_profile_batches(spark, store_root, t, batches, scope).current()


def refresh_report_from_batches(
    spark: SparkSession,
    data_dir: str,
    batches: Iterable[tuple[int, Mapping[str, DataFrame]]],
    scope: Scope = Scope(),
    out: str | None = None,
) -> DataFrame:
    """Apply batches of new rows to a stored donor report and return it, ordered."""
    store_root = out or new_work_dir(spark, "donor_report_refresh")
    reference = load_tables(spark, data_dir, _REFERENCE)
    return refresh_report(spark, store_root, reference, batches, scope).current()
