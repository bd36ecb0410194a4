"""Lookups keyed by person: voter file, contact list, campaign gifts.

Each lookup is collapsed to one row per person key before it is joined to
donors, so a join can never multiply report rows.  Collapsing takes the
maximum of every column on its own (a row may mix registrations) and joins
the distinct values of list columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.keys import key_from_parts
from donorlens.functions.text import join_or_null
from donorlens.sources import schemas
from donorlens.sources.schemas import MONEY_SUM


def with_key(df: DataFrame, key: str, parts: Sequence[str]) -> DataFrame:
    """Add ``key`` = lower(zip + '+' + first + '+' + last) from three columns."""
    return df.withColumn(key, key_from_parts(*[F.col(p) for p in parts]))


def consolidate_records(
    df: DataFrame,
    key: str,
    max_cols: Sequence[str],
    list_cols: Sequence[str] = (),
    sep: str = ",",
) -> DataFrame:
    """One row per ``key``: column-wise maxima plus sorted distinct lists.

    A NULL key forms one group of its own.  Everything is one aggregation over
    one shuffle; ``collect_set`` deduplicates list values on both sides of it,
    so a group holds no more than its distinct values.
    """
    agg = df.groupBy(key).agg(
        *[F.max(c).alias(c) for c in max_cols],
        *[F.collect_set(c).alias("_set_" + c) for c in list_cols],
    )
    return agg.select(
        key,
        *max_cols,
        *[join_or_null(F.array_sort(F.col("_set_" + c)), sep).alias(c) for c in list_cols],
    )


def voter_keys(voters: DataFrame) -> DataFrame:
    return with_key(voters, "voter_key", schemas.VOTER_KEY_PARTS)


def contact_keys(contacts: DataFrame) -> DataFrame:
    return with_key(contacts, "contact_key", schemas.CONTACT_KEY_PARTS)


def campaign_keys(gifts: DataFrame) -> DataFrame:
    return with_key(gifts, "campaign_key", schemas.CAMPAIGN_KEY_PARTS)


def consolidated_voters(voters: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One row per voter key: 25 column maxima and the distinct voting histories.

    With ``keys`` (a one-column DataFrame of person keys), only those people
    are collapsed: the rest of the voter file never reaches the shuffle.
    """
    v = voter_keys(voters)
    if keys is not None:
        v = _semi(v, "voter_key", keys)
    return consolidate_records(v, "voter_key", schemas.VOTER_ATTRIBUTES, ("voterhistory",))


def consolidated_contacts(contacts: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One row per contact key with the maximum of each of its 17 columns."""
    c = contact_keys(contacts)
    if keys is not None:
        c = _semi(c, "contact_key", keys)
    return consolidate_records(c, "contact_key", schemas.CONTACT_ATTRIBUTES)


def campaign_totals(gifts: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Total each person gave to the campaign; refunds subtract, repeats count."""
    g = campaign_keys(gifts)
    if keys is not None:
        g = _semi(g, "campaign_key", keys)
    return g.groupBy("campaign_key").agg(
        F.sum("Amount").cast(MONEY_SUM).alias("total_to_candidate")
    )


def _semi(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    k = keys.select(F.col(keys.columns[0]).alias("_k"))
    return df.join(k, df[key] == k["_k"], "left_semi")


def lookup_keys(voters: DataFrame, contacts: DataFrame, campaign_gifts: DataFrame) -> DataFrame:
    """Every row of the three lookups with its source, row id and person key."""
    v = voter_keys(voters).select(
        F.lit("voters").alias("source"),
        F.col("sboeid").alias("row_id"),
        F.col("voter_key").alias("person_key"),
    )
    c = contact_keys(contacts).select(
        F.lit("contacts").alias("source"),
        F.col("VANID").cast("string").alias("row_id"),
        F.col("contact_key").alias("person_key"),
    )
    g = campaign_keys(campaign_gifts).select(
        F.lit("campaign_gifts").alias("source"),
        F.col("Receipt_ID").alias("row_id"),
        F.col("campaign_key").alias("person_key"),
    )
    return v.unionByName(c).unionByName(g)


def voter_key_duplicates(voters: DataFrame) -> DataFrame:
    """Voter keys backed by two or more distinct registrations (sboeid)."""
    return (
        voter_keys(voters)
        .where(F.col("voter_key").isNotNull())
        .groupBy("voter_key")
        .agg(
            F.countDistinct("sboeid").alias("n_registrations"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_registrations") >= 2)
    )


def contact_duplicates(contacts: DataFrame) -> DataFrame:
    """Contact keys with two or more records, and their VANIDs in order."""
    return (
        contact_keys(contacts)
        .where(F.col("contact_key").isNotNull())
        .groupBy("contact_key")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.array_sort(F.collect_list("VANID")).alias("vanids"),
        )
        .where(F.col("n_records") >= 2)
    )
