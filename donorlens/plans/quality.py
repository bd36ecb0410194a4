"""Jobs that flag data problems: repeats, amendments, bad dates, lost gifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorlens.operators import contributions as contrib
from donorlens.operators import identity, quality
from donorlens.plans.district import Scope
from donorlens.plans.gifts import district_gifts
from donorlens.session import new_work_dir
from donorlens.sources.tables import load_tables, write_table


def build_repeated_contribution_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contribution rows loaded more than once (same row id)."""
    return quality.repeated_rows(load_tables(spark, data_dir, ("contributions",)).contributions)


def build_amended_refilings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions filed in several versions."""
    return quality.amended_refilings(load_tables(spark, data_dir, ("contributions",)).contributions)


def build_out_of_cycle_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dated outside their cycle's two years, or undated."""
    return quality.out_of_cycle(load_tables(spark, data_dir, ("contributions",)).contributions)


def build_unknown_recipient_gifts(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Recipients credited by gifts but absent from that cycle's committee list."""
    t = load_tables(spark, data_dir, ("contributions", "committees"))
    g = contrib.reattribute_conduits(
        t.contributions.select("cycle", "cmte_id", "memo_text", "transaction_amt"),
        scope.conduit_ids,
        scope.pattern,
    )
    return quality.unknown_recipients(g, t.committees)


def build_committee_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committee ids listed more than once in one cycle."""
    return quality.committee_id_conflicts(load_tables(spark, data_dir, ("committees",)).committees)


def build_key_name_variants(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Donor keys built from more than one distinct filed name."""
    return quality.key_name_variants(district_gifts(spark, data_dir, scope))


def _quarantine(spark: SparkSession, df: DataFrame, job: str, out: str | None) -> DataFrame:
    path = write_table(df, out or new_work_dir(spark, job))
    return spark.read.schema(df.schema).parquet(path)


def build_unresolved_conduit_gifts(
    spark: SparkSession, data_dir: str, scope: Scope = Scope(), out: str | None = None
) -> DataFrame:
    """Quarantine conduit gifts whose recipient cannot be credited; returns the stored table."""
    t = load_tables(spark, data_dir, ("contributions", "committees"))
    df = quality.unresolved_conduit_gifts(t.contributions, t.committees, scope.conduit_ids, scope.pattern)
    return _quarantine(spark, df, "unresolved_conduit_gifts", out)


def build_unkeyed_district_gifts(
    spark: SparkSession, data_dir: str, scope: Scope = Scope(), out: str | None = None
) -> DataFrame:
    """Quarantine district gifts whose name yields no person key; returns the stored table."""
    df = quality.unkeyed_gifts(district_gifts(spark, data_dir, scope))
    return _quarantine(spark, df, "unkeyed_district_gifts", out)


def build_voter_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voter keys backed by more than one registration."""
    return identity.voter_key_duplicates(load_tables(spark, data_dir, ("voters",)).voters)


def build_contact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact-list people with several records."""
    return identity.contact_duplicates(load_tables(spark, data_dir, ("contacts",)).contacts)



def build_earmark_double_filings(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Earmarked gifts that appear under both the conduit and their recipient."""
    t = load_tables(spark, data_dir, ("contributions",))
    return quality.earmark_double_filings(t.contributions, scope.conduit_ids, scope.pattern)
