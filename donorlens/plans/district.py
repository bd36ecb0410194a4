"""The district donor report, end to end, over a folder of tables.

Plan, and why it holds at scale:

1. The district's ZIP set comes from the spatial join of one district with the
   ZIP areas (fixed-size reference tables).  It is a subset of the ZIP-area
   table, whose row count is checked before the set is broadcast.
2. Contributions are read once.  The conduit rewrite, the ZIP semi join and
   the committee join all happen where the rows are read, with the ZIP set
   and the committee master broadcast (both size-checked), so nothing but the
   district's kept gifts ever reaches a shuffle.
3. Profiles are built in two aggregation stages with map-side combining, so a
   donor filing a third of all rows never lands whole in one task.
4. Profiles are checkpointed (a small table), and the donor keys are counted.
   When they fit the broadcast limit, each lookup table is filtered by a
   broadcast semi join where it is read, so only matching voter, contact and
   campaign rows are shuffled; above the limit a shuffled semi join is used.
5. The lookups are collapsed per key and left-joined to the donors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.operators import contributions as contrib
from donorlens.operators import geo, identity, profiles, report
from donorlens.session import checkpoint_root
from donorlens.sources.tables import DonorTables

# Largest ZIP set, committee master or donor-key set that is broadcast.
MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class Scope:
    """Run parameters of a district job."""

    state: str = "36"
    district: str = "12"
    conduit_ids: tuple[str, ...] = contrib.CONDUIT_IDS
    pattern: str = contrib.RECIPIENT_PATTERN
    cycles: tuple[int, ...] = report.REPORT_CYCLES
    anchor: int | None = report.ANCHOR_CYCLE
    k: int = profiles.DEFAULT_K
    distinct_employment_cycles: tuple[int, ...] = field(
        default=profiles.DISTINCT_EMPLOYMENT_CYCLES
    )
    cell_degrees: float | None = geo.DEFAULT_CELL_DEGREES
    max_broadcast_rows: int = MAX_BROADCAST_ROWS


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    For a stored table the count is answered from file footers.
    """
    return df.count() <= max_rows


def zip_set(tables: DonorTables, scope: Scope) -> DataFrame:
    """Distinct ZIP codes intersecting the scope's district."""
    return geo.district_zips(
        tables.districts, tables.zip_areas, scope.state, scope.district, scope.cell_degrees
    )


def kept_gifts(
    tables: DonorTables,
    scope: Scope,
    zips: DataFrame | None = None,
    extra_cols=(),
    broadcast_zips: bool | None = None,
    broadcast_committees: bool | None = None,
) -> DataFrame:
    """The district's kept gifts with their ``donor_key``."""
    if zips is None:
        zips = zip_set(tables, scope)
    if broadcast_zips is None:
        broadcast_zips = fits_broadcast(tables.zip_areas, scope.max_broadcast_rows)
    if broadcast_committees is None:
        broadcast_committees = fits_broadcast(tables.committees, scope.max_broadcast_rows)
    g = contrib.named_gifts(
        tables.contributions,
        tables.committees,
        zips,
        scope.conduit_ids,
        scope.pattern,
        broadcast_zips,
        broadcast_committees,
        extra_cols,
    )
    return contrib.with_donor_key(g)


def district_profiles(tables: DonorTables, scope: Scope, gifts: DataFrame | None = None) -> DataFrame:
    """Per-donor, per-cycle profiles of the district's kept gifts."""
    if gifts is None:
        gifts = kept_gifts(tables, scope)
    return profiles.donor_profile(gifts, scope.distinct_employment_cycles, scope.k)


def lookups(tables: DonorTables, keys: DataFrame | None):
    """Collapsed voters, contacts and campaign totals, limited to ``keys`` if given."""
    return (
        identity.consolidated_voters(tables.voters, keys),
        identity.consolidated_contacts(tables.contacts, keys),
        identity.campaign_totals(tables.campaign_gifts, keys),
    )


def report_from_side_by_side(
    spark: SparkSession, tables: DonorTables, wide: DataFrame, scope: Scope, ordered: bool = True
) -> DataFrame:
    """Attach the lookups to donors already side by side, and order the rows.

    ``wide`` should be materialized (checkpointed or stored): its keys are
    counted to choose how the lookups are filtered.
    """
    keys = wide.select("donor_key")
    if fits_broadcast(keys, scope.max_broadcast_rows):
        keys = F.broadcast(keys)
    voters, contacts, campaign = lookups(tables, keys)
    out = report.attach_lookups(wide, voters, contacts, campaign, scope.cycles)
    return report.order_report(out) if ordered else out


def donor_report(
    spark: SparkSession, tables: DonorTables, scope: Scope = Scope(), ordered: bool = True
) -> DataFrame:
    """The district donor report: one row per donor of the anchor cycle (or any cycle).

    With ``ordered`` the rows come largest campaign giver first; a caller that
    stores the report can skip that sort.
    """
    checkpoint_root(spark)
    prof = district_profiles(tables, scope)
    wide = report.compare_cycles(prof, scope.cycles, scope.anchor).checkpoint(eager=True)
    return report_from_side_by_side(spark, tables, wide, scope, ordered)

