"""Keep a stored donor report current as new rows land, without recomputing it.

New rows may come for contributions, voters, contacts and campaign gifts.
Every lookup collapses with an associative merge (column maxima stay maxima,
history sets union, campaign sums add), so each batch folds its own partial
aggregates into per-key state.  Report rows are then recomputed only for the
person keys the batch touched, and upserted by ``donor_key``.  All state is
versioned per batch: a re-run batch changes nothing, and a stopped refresh
resumes after its last committed batch.

The district boundaries, ZIP areas and committee master are reference tables
read whole for each batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from donorlens.functions.text import join_or_null
from donorlens.operators import identity, report
from donorlens.plans.district import Scope, fits_broadcast, zip_set
from donorlens.sources import schemas
from donorlens.sources.tables import DonorTables
from donorlens.streaming.campaign import CAMPAIGN_TOTALS
from donorlens.streaming.profiles import ProfileStore, batch_gift_counts
from donorlens.streaming.store import VersionedTable, semi, upsert

VOTER_STATE = StructType(
    [StructField("voter_key", StringType())]
    + [StructField(c, StringType()) for c in schemas.VOTER_ATTRIBUTES]
    + [StructField("histories", ArrayType(StringType()))]
)
CONTACT_STATE = StructType(
    [StructField("contact_key", StringType())]
    + [StructField(c, schemas.CONTACTS[c].dataType) for c in schemas.CONTACT_ATTRIBUTES]
)


def _merge_voters(state: DataFrame, rows: DataFrame) -> DataFrame:
    # New rows join the state as they are, so that only one aggregation sorts them.
    history = F.when(F.col("voterhistory").isNull(), F.array().cast("array<string>")).otherwise(F.array("voterhistory"))
    part = identity.voter_keys(rows).select("voter_key", *schemas.VOTER_ATTRIBUTES, history.alias("histories"))
    return state.unionByName(part).groupBy("voter_key").agg(
        *[F.max(c).alias(c) for c in schemas.VOTER_ATTRIBUTES],
        F.array_distinct(F.flatten(F.collect_set("histories"))).alias("histories"),
    )


def _merge_contacts(state: DataFrame, rows: DataFrame) -> DataFrame:
    part = identity.consolidated_contacts(rows)
    return state.unionByName(part).groupBy("contact_key").agg(
        *[F.max(c).alias(c) for c in schemas.CONTACT_ATTRIBUTES]
    )


def _merge_campaign(state: DataFrame, rows: DataFrame) -> DataFrame:
    part = identity.campaign_totals(rows)
    return state.unionByName(part).groupBy("campaign_key").agg(
        F.sum("total_to_candidate").cast(schemas.MONEY_SUM).alias("total_to_candidate")
    )


class ReportStore:
    """Stored report and the per-key state behind it, below ``root``."""

    def __init__(self, spark: SparkSession, root: str, scope: Scope = Scope()):
        self.spark, self.root, self.scope = spark, root, scope
        self.profiles = ProfileStore(spark, f"{root}/profiles", scope)
        self.voters = VersionedTable(spark, f"{root}/voters", VOTER_STATE)
        self.contacts = VersionedTable(spark, f"{root}/contacts", CONTACT_STATE)
        self.campaign = VersionedTable(spark, f"{root}/campaign", CAMPAIGN_TOTALS)
        self.report = VersionedTable(spark, f"{root}/report", schemas.report_schema(scope.cycles))

    def applied(self, batch: int) -> bool:
        return self.report.has(batch)

    def _fold(self, table: VersionedTable, batch: int, rows: DataFrame | None, merge, key: str, donors: DataFrame):
        """Merge ``rows`` into ``table`` for ``batch``; return the changed keys among ``donors`` (or None)."""
        if rows is None:
            return None
        table.write(batch, merge(table.read(before=batch), rows))
        keys = {"voter_key": identity.voter_keys, "contact_key": identity.contact_keys,
                "campaign_key": identity.campaign_keys}[key](rows)
        return keys.select(F.col(key).alias("donor_key")).join(donors, "donor_key", "left_semi").distinct()

    def apply(self, batch: int, reference: DonorTables, zips: DataFrame, new: Mapping[str, DataFrame]) -> None:
        """Apply one batch of new rows (keyed by table name) to the stored report."""
        if self.applied(batch):
            return
        touched = []
        rows = new.get("contributions")
        if rows is not None:
            counts = batch_gift_counts(reference, rows, zips, self.scope).checkpoint()
            self.profiles.apply_counts(batch, counts)
            touched.append(counts.select("donor_key").distinct())
        # Only donors have report rows; other people's records wait in the state.
        donors = self.profiles.profiles.read(before=batch + 1).select("donor_key").distinct().checkpoint()
        if fits_broadcast(donors, self.scope.max_broadcast_rows):
            donors = F.broadcast(donors)
        for name, table, merge, key in (
            ("voters", self.voters, _merge_voters, "voter_key"),
            ("contacts", self.contacts, _merge_contacts, "contact_key"),
            ("campaign_gifts", self.campaign, _merge_campaign, "campaign_key"),
        ):
            keys = self._fold(table, batch, new.get(name), merge, key, donors)
            if keys is not None:
                touched.append(keys)
        base = self.report.read(before=batch)
        if not touched:
            self.report.write(batch, base)
            return
        keys = touched[0]
        for k in touched[1:]:
            keys = keys.unionByName(k)
        keys = keys.distinct().checkpoint()
        self.report.write(batch, upsert(base, self._rows_for(keys, batch), ["donor_key"]))

    def _rows_for(self, keys: DataFrame, batch: int) -> DataFrame:
        prof = semi(self.profiles.profiles.read(before=batch + 1), keys, ["donor_key"])
        wide = report.compare_cycles(prof, self.scope.cycles, self.scope.anchor)
        k = F.broadcast(keys) if fits_broadcast(keys, self.scope.max_broadcast_rows) else keys
        voters = semi(self.voters.read(before=batch + 1), k.select(F.col("donor_key").alias("voter_key")), ["voter_key"])
        voters = voters.select(
            "voter_key",
            *schemas.VOTER_ATTRIBUTES,
            join_or_null(F.array_sort(F.col("histories"))).alias("voterhistory"),
        )
        contacts = semi(
            self.contacts.read(before=batch + 1), k.select(F.col("donor_key").alias("contact_key")), ["contact_key"]
        )
        campaign = semi(
            self.campaign.read(before=batch + 1), k.select(F.col("donor_key").alias("campaign_key")), ["campaign_key"]
        )
        return report.attach_lookups(wide, voters, contacts, campaign, self.scope.cycles)

    def current(self) -> DataFrame:
        return report.order_report(self.report.read())


def refresh_report(
    spark: SparkSession,
    store_root: str,
    reference: DonorTables,
    batches: Iterable[tuple[int, Mapping[str, DataFrame]]],
    scope: Scope = Scope(),
) -> ReportStore:
    """Apply batches of new rows, in order, to the stored report at ``store_root``."""
    store = ReportStore(spark, store_root, scope)
    zips = zip_set(reference, scope).checkpoint()
    for batch_id, new in batches:
        store.apply(batch_id, reference, zips, new)
    return store
