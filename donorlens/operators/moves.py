"""Donors who moved: one person whose giving stands under several ZIP codes.

A donor key starts with a ZIP code, so a move ends one donor and begins another. The voter
file links the two keys in two ways: a registration names the address before it, or it was
ended because the voter moved while the same name is registered at one other place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.keys import key_from_parts, person_key
from donorlens.operators.linking import connected_components
from donorlens.sources.schemas import MONEY_SUM

# Why a registration ended, where the voter lives elsewhere now.
MOVED_REASONS = ("MOVED", "NCOA")
PREVIOUS_ZIP = "([0-9]{5})(-[0-9]{4})? *$"


def moved_keys(voters: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)``: the person keys of an earlier and a later address.

    Names registered in more than two places don't tell who moved where, so a registration
    that ended with a move counts only if its name has exactly one other key.
    """
    first, last = F.col("firstname"), F.col("lastname")
    key = key_from_parts(F.col("rzip5"), first, last)
    before = F.when(F.col("prevaddress").rlike(PREVIOUS_ZIP), F.regexp_extract("prevaddress", PREVIOUS_ZIP, 1))
    named = voters.select(person_key(before, first, last).alias("src"), key.alias("dst"))
    by_name = voters.where(key.isNotNull()).select(
        F.lower(F.concat(first, F.lit("+"), last)).alias("name"), key.alias("key"), F.coalesce(F.col("reasoncode").isin(*MOVED_REASONS), F.lit(False)).alias("moved")
    )
    places = by_name.groupBy("name", "key").agg(F.min("moved").alias("moved")).groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(F.col("moved"), F.col("key"))).alias("src"), F.max(F.when(~F.col("moved"), F.col("key"))).alias("dst")
    )
    found = named.unionByName(places.where("n = 2").select("src", "dst"))
    return found.where("src IS NOT NULL AND dst IS NOT NULL AND src != dst").distinct()


def moved_donors(gifts: DataFrame, voters: DataFrame) -> DataFrame:
    """One row per person who gave under two donor keys or more, with the giving of all of them.

    ``donor_key`` is the key of the latest gift, ``former_keys`` the others by their last
    gift. Undated gifts count, but place no key.
    """
    donors = gifts.where(F.col("donor_key").isNotNull()).groupBy("donor_key").agg(
        F.count(F.lit(1)).alias("n_gifts"),
        F.sum("transaction_amt").alias("total"),
        F.min("transaction_dt").alias("first_gift"),
        F.max("transaction_dt").alias("last_gift"),
    )
    moves = moved_keys(voters).checkpoint()
    nodes = moves.select(F.col("src").alias("node")).union(moves.select("dst")).distinct()
    people = connected_components(nodes, moves).select(F.col("node").alias("donor_key"), "component")
    order = F.sort_array(F.collect_list(F.struct("last_gift", "first_gift", "donor_key")))["donor_key"]
    joined = donors.join(people, "donor_key").groupBy("component").agg(
        order.alias("keys"),
        F.sum("n_gifts").alias("n_gifts"),
        F.sum("total").cast(MONEY_SUM).alias("total"),
        F.min("first_gift").alias("first_gift"),
        F.max("last_gift").alias("last_gift"),
    )
    return joined.where(F.size("keys") > 1).select(
        F.element_at("keys", -1).alias("donor_key"), F.slice("keys", 1, F.size("keys") - 1).alias("former_keys"), "n_gifts", "total", "first_gift", "last_gift"
    )
