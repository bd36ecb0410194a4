"""Jobs over the person lookups: keys, collapsed records, links and matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.operators import identity, linking
from donorlens.operators import contributions as contrib
from donorlens.session import checkpoint_root
from donorlens.sources.tables import load_tables


def build_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every voter, contact and campaign-gift row with its person key."""
    t = load_tables(spark, data_dir, ("voters", "contacts", "campaign_gifts"))
    return identity.lookup_keys(t.voters, t.contacts, t.campaign_gifts)


def build_consolidated_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The voter file collapsed to one row per person key."""
    return identity.consolidated_voters(load_tables(spark, data_dir, ("voters",)).voters)


def build_consolidated_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contact list collapsed to one row per person key."""
    return identity.consolidated_contacts(load_tables(spark, data_dir, ("contacts",)).contacts)


def build_campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each person gave to the campaign."""
    return identity.campaign_totals(load_tables(spark, data_dir, ("campaign_gifts",)).campaign_gifts)


def contact_link_components(contacts: DataFrame) -> DataFrame:
    """Contact keys grouped into people linked by a shared e-mail or voter id."""
    keyed = identity.contact_keys(contacts).where(F.col("contact_key").isNotNull())
    email = F.lower(F.regexp_replace(F.col("PreferredEmail"), r"^\s+|\s+$", ""))
    keyed = keyed.select(
        "contact_key",
        F.when(email != "", email).alias("email"),
        F.col("VoterVANID").alias("voter_id"),
    )
    edges = linking.star_edges(keyed, "contact_key", "email").unionByName(
        linking.star_edges(keyed, "contact_key", "voter_id")
    )
    nodes = keyed.select("contact_key").distinct()
    comp = linking.connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        "contact_key", F.col("component").alias("component_key"), "component_size"
    )


def build_contact_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked people in the contact list, by connected components."""
    return contact_link_components(load_tables(spark, data_dir, ("contacts",)).contacts)


def _normalized(df: DataFrame, zip_col: str, first_col: str, last_col: str) -> DataFrame:
    first = F.element_at(F.split(linking.clean_name(F.col(first_col)), " "), 1)
    return df.select(
        "*",
        F.regexp_extract(F.col(zip_col), r"^\s*([0-9]{5})", 1).alias("zip5"),
        first.alias("first_n"),
        linking.clean_surname(F.col(last_col)).alias("last_n"),
        linking.normalized_person(F.col(zip_col), F.col(first_col), F.col(last_col)).alias("person"),
    ).where(F.col("person").isNotNull())


def donor_identity_matches(
    contributions: DataFrame, voters: DataFrame, contacts: DataFrame, campaign_gifts: DataFrame
) -> DataFrame:
    """Donor keys matched to lookup records by normalized or fuzzy identity.

    Donors are the distinct (ZIP, filed name) pairs of all contributions.  The
    filed name is split at its comma (or, without one, into first and last
    word), cleaned of case, accents, punctuation, titles and suffixes, and
    the ZIP cut to five digits on both sides.  Surnames of several words stay
    whole.  Pairs already equal on the exact report key are reported as
    ``exact``.
    """
    donors = contributions.select("zip_code", "name").where(F.col("name").isNotNull()).distinct()
    donors = donors.withColumn("zip5_raw", contrib.zip5(F.col("zip_code")))
    donors = contrib.with_donor_key(donors, "zip5_raw", "name")
    donors = linking.filed_name_parts(donors)
    # A name without ', ' has no report key; its cleaned identity stands in for one.
    donors = _normalized(donors, "zip_code", "first_raw", "last_raw").select(
        F.coalesce("donor_key", "person").alias("donor_key"), "zip5", "first_n", "last_n", "person"
    ).distinct()

    def lookup(df, source, row_id, key, parts):
        k = identity.with_key(df, "record_key", parts)
        return _normalized(
            k.select(F.lit(source).alias("source"), F.col(row_id).cast("string").alias("row_id"), "record_key", *parts),
            *parts,
        ).select("source", "row_id", "record_key", "zip5", "first_n", "last_n", "person")

    records = (
        lookup(voters, "voters", "sboeid", "voter_key", identity.schemas.VOTER_KEY_PARTS)
        .unionByName(lookup(contacts, "contacts", "VANID", "contact_key", identity.schemas.CONTACT_KEY_PARTS))
        .unionByName(
            lookup(campaign_gifts, "campaign_gifts", "Receipt_ID", "campaign_key", identity.schemas.CAMPAIGN_KEY_PARTS)
        )
    ).distinct()
    # Both sides feed two joins (normalized and near matches): store them once.
    checkpoint_root(contributions.sparkSession)
    matches = linking.match_people(donors.checkpoint(), records.checkpoint())
    method = F.when(F.col("donor_key") == F.col("record_key"), "exact").otherwise(F.col("method"))
    return matches.select("donor_key", "source", "row_id", "record_key", method.alias("method"), "distance").distinct()


def build_donor_identity_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donors matched to voter, contact and campaign records beyond the exact key."""
    t = load_tables(spark, data_dir, ("contributions", "voters", "contacts", "campaign_gifts"))
    return donor_identity_matches(t.contributions, t.voters, t.contacts, t.campaign_gifts)
