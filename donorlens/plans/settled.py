"""Jobs over settled gifts: every gift once, in its latest version, with its real recipient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.operators import giving, identity, moves, party_lean, settlement
from donorlens.operators import contributions as contrib
from donorlens.operators.summaries import light_profiles
from donorlens.plans.district import Scope, kept_gifts, zip_set
from donorlens.plans.geography import build_zip_district_shares
from donorlens.plans.gifts import GIFT_TABLES
from donorlens.session import checkpoint_root, new_work_dir
from donorlens.sources.tables import DonorTables, load_tables, write_table

# Columns that tell which filings are gifts of their own.
_DECIDING = ("cycle", "sub_id", "cmte_id", "amndt_ind", "tran_id", "file_num", "transaction_tp", "recipient_id", "donor_key",
             "transaction_dt", "transaction_amt", "via_conduit")


def build_settled_contributions(spark: SparkSession, data_dir: str, scope: Scope = Scope(), out: str | None = None) -> DataFrame:
    """Write the real gifts and, next to them, every removed row with its reason.

    One pass writes both tables: ``outcome=settled`` and ``outcome=removed`` below ``out``.
    Returns the settled one.
    """
    t = load_tables(spark, data_dir, ("contributions",))
    filings = settlement.credited_filings(t.contributions, scope.conduit_ids, scope.pattern)
    judged = settlement.judged_filings(filings).drop("via_conduit")
    outcome = F.when(F.col("reason").isNull(), "settled").otherwise("removed")
    rows = judged.withColumn("outcome", outcome)
    path = write_table(rows, out or new_work_dir(spark, "settled_contributions"), ("outcome",))
    stored = spark.read.schema(rows.schema).parquet(path).where(F.col("outcome") == "settled")
    return stored.select(*t.contributions.columns, "recipient_id", "donor_key")


def settled(tables: DonorTables, scope: Scope, columns: tuple[str, ...] = (), zips: DataFrame | None = None) -> DataFrame:
    """Real gifts to committees of their cycle's list, from ``zips`` or the whole country."""
    filings = settlement.credited_filings(tables.contributions, scope.conduit_ids, scope.pattern)
    wanted = filings.select("sub_id", "cycle", "recipient_id", "donor_key", "transaction_amt", "zip_code", *columns)
    if zips is not None:
        wanted = contrib.restrict_to_zips(wanted, zips).drop("zip5")
    wanted = settlement.to_listed_committees(wanted, tables.committees)
    return settlement.settled_gifts(filings.select(*_DECIDING), wanted)


def district_totals(tables: DonorTables, scope: Scope, zips: DataFrame | None = None) -> DataFrame:
    """What each district donor really gave per cycle: ``(donor_key, cycle, n_gifts, total)``."""
    return giving.donor_totals(settled(tables, scope, zips=zip_set(tables, scope) if zips is None else zips))


def _lifetime(totals: DataFrame) -> DataFrame:
    return totals.groupBy("donor_key").agg(F.sum("total").cast("decimal(28,2)").alias("total"))


def _campaign_totals(tables: DonorTables) -> DataFrame:
    totals = identity.campaign_totals(tables.campaign_gifts).withColumnRenamed("campaign_key", "donor_key")
    return totals.where(F.col("donor_key").isNotNull())


def build_corrected_donor_totals(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """What district donors really gave per cycle, next to the total that the report shows."""
    t = load_tables(spark, data_dir, GIFT_TABLES)
    zips = zip_set(t, scope).checkpoint() if checkpoint_root(spark) else None
    shown = light_profiles(kept_gifts(t, scope, zips)).select("donor_key", "cycle", F.col("total").alias("report_total"))
    return district_totals(t, scope, zips).join(shown, ["donor_key", "cycle"], "left")


def build_donors_at_limit(spark: SparkSession, data_dir: str, scope: Scope = Scope(), limits=giving.ELECTION_LIMITS) -> DataFrame:
    """Donors who can't give a candidate's committee more for an election; ``limits`` by cycle."""
    t = load_tables(spark, data_dir, ("contributions", "committees"))
    return giving.donors_at_limit(settled(t, scope, ("transaction_pgi",)), t.committees, limits)


def build_committee_donor_retention(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Per committee and cycle, how many donors gave to it again in the next cycle."""
    t = load_tables(spark, data_dir, ("contributions", "committees"))
    return giving.donor_retention(settled(t, scope), t.contributions)


def build_donor_lifecycle(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """District donors who are new, gave again, came back or stopped, for every cycle on file."""
    t = load_tables(spark, data_dir, GIFT_TABLES)
    cycles = sorted(r.cycle for r in t.contributions.select("cycle").distinct().collect())
    return giving.donor_lifecycle(district_totals(t, scope), cycles)


def build_campaign_donor_sources(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Committees whose donors also give to the campaign, and the district donors left to ask."""
    t = load_tables(spark, data_dir, (*GIFT_TABLES, "campaign_gifts"))
    checkpoint_root(spark)
    return giving.donor_sources(settled(t, scope), _campaign_totals(t).where("total_to_candidate > 0"), zip_set(t, scope))


def build_colleague_introductions(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """District donors who never gave to the campaign, with colleagues who did."""
    t = load_tables(spark, data_dir, (*GIFT_TABLES, "campaign_gifts"))
    filings = settlement.credited_filings(t.contributions, scope.conduit_ids, scope.pattern)
    gifts = settlement.settled_gifts(filings.select(*_DECIDING), filings.select("sub_id", "donor_key", "employer"))
    campaign = _campaign_totals(t)
    prospects = _lifetime(district_totals(t, scope)).join(campaign, "donor_key", "left_anti")
    return giving.introductions(giving.employers(gifts), prospects, campaign.where("total_to_candidate > 0"))


def build_phone_call_list(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """One call per telephone number, with the district donors that it reaches."""
    t = load_tables(spark, data_dir, (*GIFT_TABLES, "contacts", "campaign_gifts"))
    totals = _lifetime(district_totals(t, scope)).join(_campaign_totals(t), "donor_key", "left")
    return giving.phone_calls(identity.contact_keys(t.contacts).withColumnRenamed("contact_key", "donor_key"), totals)


def build_district_giving_estimates(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Every district's gifts and dollars per cycle, with shared ZIP codes divided by area."""
    t = load_tables(spark, data_dir, GIFT_TABLES)
    return giving.district_estimates(settled(t, scope), build_zip_district_shares(spark, data_dir))


def build_party_lean_scores(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Every donor and committee between the two main parties, by whom they share money with."""
    t = load_tables(spark, data_dir, ("contributions", "committees"))
    checkpoint_root(spark)
    return party_lean.lean_scores(settled(t, scope), t.committees)


def build_moved_donors(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """People whose giving stands under several ZIP codes because they moved, reunited."""
    t = load_tables(spark, data_dir, ("contributions", "voters"))
    checkpoint_root(spark)
    filings = settlement.credited_filings(t.contributions, scope.conduit_ids, scope.pattern)
    gifts = settlement.settled_gifts(filings.select(*_DECIDING), filings.select("sub_id", "donor_key", "transaction_dt", "transaction_amt"))
    return moves.moved_donors(gifts, t.voters)
