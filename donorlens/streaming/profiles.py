"""Donor profiles kept current as contributions arrive, by batch or as a stream.

The state is the first aggregation stage of a profile: gift counts per
(donor, cycle, amount, committee name, employment item).  Counts merge by
addition, so a batch only adds its own counts, and the profiles of the
(donor, cycle) keys it touched are recomputed from the merged counts and
upserted.  Profiles of other keys are left as they are.

Both tables are versioned per batch (see :mod:`donorlens.streaming.store`):
a batch that was already applied is skipped, and a stopped run resumes after
its last committed batch.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, IntegerType

from donorlens.operators import contributions as contrib
from donorlens.operators import profiles
from donorlens.plans.district import Scope, fits_broadcast, zip_set
from donorlens.sources import schemas
from donorlens.sources.tables import DonorTables
from donorlens.streaming.sources import stream_table
from donorlens.streaming.store import VersionedTable, semi, upsert

COUNT_KEYS = ("donor_key", "cycle", "amount", "cmte_nm", "item")
PROFILE_KEYS = ("donor_key", "cycle")

COUNTS = StructType(
    [
        StructField("donor_key", StringType()),
        StructField("cycle", IntegerType()),
        StructField("amount", schemas.MONEY),
        StructField("cmte_nm", StringType()),
        StructField("item", StringType()),
        StructField("n", LongType()),
    ]
)


class ProfileStore:
    """Stored gift counts and profiles below ``root``."""

    def __init__(self, spark: SparkSession, root: str, scope: Scope = Scope()):
        self.spark, self.root, self.scope = spark, root, scope
        self.counts = VersionedTable(spark, f"{root}/gift_counts", COUNTS)
        self.profiles = VersionedTable(spark, f"{root}/profiles", schemas.PROFILE)

    def applied(self, batch: int) -> bool:
        return self.profiles.has(batch)

    def last_batch(self) -> int | None:
        return self.profiles.latest()

    def apply_counts(self, batch: int, counts: DataFrame, replace: bool = False) -> None:
        """Merge one batch of gift counts and refresh the profiles it touches.

        With ``replace`` the counts are current totals per combination (as a
        streaming aggregation in update mode emits them) and overwrite the
        stored ones; otherwise they are added.
        """
        if self.applied(batch):
            return
        counts = counts.select(*COUNTS.fieldNames())
        base = self.counts.read(before=batch)
        if replace:
            merged = upsert(base, counts, COUNT_KEYS)
        else:
            merged = base.unionByName(counts).groupBy(*COUNT_KEYS).agg(F.sum("n").cast("long").alias("n"))
        self.counts.write(batch, merged)
        stored = self.counts.read(before=batch + 1)
        keys = counts.select(*PROFILE_KEYS).distinct()
        fresh = profiles.profiles_from_counts(
            semi(stored, keys, PROFILE_KEYS), self.scope.distinct_employment_cycles, self.scope.k
        )
        self.profiles.write(batch, upsert(self.profiles.read(before=batch), fresh, PROFILE_KEYS))

    def current(self) -> DataFrame:
        return self.profiles.read()


def batch_gift_counts(tables: DonorTables, batch: DataFrame, zips: DataFrame, scope: Scope) -> DataFrame:
    """Gift counts of one batch of contribution rows (kept gifts only)."""
    g = contrib.named_gifts(
        batch,
        tables.committees,
        zips,
        scope.conduit_ids,
        scope.pattern,
        fits_broadcast(tables.zip_areas, scope.max_broadcast_rows),
        fits_broadcast(tables.committees, scope.max_broadcast_rows),
    )
    return profiles.gift_counts(contrib.with_donor_key(g))


def upsert_profile_batches(
    spark: SparkSession,
    store_root: str,
    tables: DonorTables,
    batches: Iterable[tuple[int, DataFrame]],
    scope: Scope = Scope(),
) -> ProfileStore:
    """Apply contribution batches, in order, to the profile store at ``store_root``.

    Batch numbers must increase.  Batches already committed are skipped, so
    re-running the same sequence after a stop resumes where it left off.
    """
    store = ProfileStore(spark, store_root, scope)
    zips = zip_set(tables, scope).checkpoint()
    for batch_id, rows in batches:
        if store.applied(batch_id):
            continue
        store.apply_counts(batch_id, batch_gift_counts(tables, rows, zips, scope))
    return store


def stream_profiles(
    spark: SparkSession,
    source: str,
    tables: DonorTables,
    store_root: str,
    checkpoint: str,
    scope: Scope = Scope(),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain profiles from contribution files arriving under ``source``.

    The stream's gift counts live in Spark's checkpointed state store; each
    micro-batch emits the changed counts (update mode), and ``foreachBatch``
    upserts them and the touched profiles into the versioned store.  Late
    rows are never dropped: there is no watermark.
    """
    zips = zip_set(tables, scope).checkpoint()
    stream = stream_table(spark, source, schemas.CONTRIBUTIONS, max_files_per_trigger)
    counts = batch_gift_counts(tables, stream, zips, scope)
    store = ProfileStore(spark, store_root, scope)

    def apply(df: DataFrame, batch_id: int) -> None:
        store.apply_counts(int(batch_id), df, replace=True)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
