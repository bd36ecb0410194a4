"""What donors really gave, from settled gifts (see ``settlement``): each gift counts once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.sources.schemas import MONEY, MONEY_SUM

# Most that one person may give a candidate's committee for one election, by cycle.
ELECTION_LIMITS = {2018: "2700.00", 2020: "2800.00"}
# Committee types of candidates for the House, the Senate and the presidency.
CANDIDATE_TYPES = ("H", "S", "P")
# Texts filed in place of an employer.
NO_EMPLOYER = (
    "", "none", "n/a", "retired", "not employed", "unemployed", "self", "self employed", "self-employed",
    "information requested",
)


def _money(value: Column) -> Column:
    return F.sum(value).cast(MONEY_SUM)


def donor_totals(gifts: DataFrame) -> DataFrame:
    """Gifts and dollars per (donor_key, cycle); refunds lower the total."""
    keyed = gifts.where(F.col("donor_key").isNotNull())
    return keyed.groupBy("donor_key", "cycle").agg(F.count(F.lit(1)).alias("n_gifts"), _money(F.col("transaction_amt")).alias("total"))


def donors_at_limit(gifts: DataFrame, committees: DataFrame, limits: Mapping[int, str] = ELECTION_LIMITS) -> DataFrame:
    """Donors whose gifts to a candidate's committee for one election reach the cycle's limit.

    ``election`` is ``transaction_pgi`` as filed. Cycles without a limit give no rows.
    """
    candidates = committees.where(F.col("cmte_tp").isin(*CANDIDATE_TYPES))
    candidates = candidates.select("cycle", F.col("cmte_id").alias("recipient_id")).distinct()
    limit = F.lit(None)
    for cycle, amount in limits.items():
        limit = F.when(F.col("cycle") == cycle, F.lit(amount)).otherwise(limit)
    return (
        gifts.where(F.col("donor_key").isNotNull() & F.col("transaction_pgi").isNotNull() & F.col("cycle").isin(*limits))
        .join(candidates, ["cycle", "recipient_id"], "left_semi")
        .groupBy("donor_key", "cycle", "recipient_id", F.col("transaction_pgi").alias("election"))
        .agg(_money(F.col("transaction_amt")).alias("total"))
        .withColumn("excess", (F.col("total") - limit.cast(MONEY)).cast("decimal(29,2)"))
        .where("excess >= 0")
    )


def following_cycles(cycles: DataFrame) -> DataFrame:
    """``(cycle, next_cycle)`` of the few distinct values of ``cycle``; the last has none."""
    one = cycles.select("cycle").distinct()
    return one.withColumn("next_cycle", F.lead("cycle").over(Window.orderBy("cycle"))).where("next_cycle IS NOT NULL")


def donor_retention(gifts: DataFrame, cycles: DataFrame) -> DataFrame:
    """Per cycle and recipient: donors who gave to it again in the next cycle, only to others, or not at all.

    Donors are those with a gift above zero. Their committees of a cycle and the next meet on
    (donor, cycle), so no donor's rows are ever paired with each other.
    """
    gave = gifts.where((F.col("transaction_amt") > 0) & F.col("donor_key").isNotNull())
    gave = gave.select("cycle", "recipient_id", "donor_key").distinct()
    after = F.broadcast(following_cycles(cycles))
    own = Window.partitionBy("donor_key", "recipient_id").orderBy("cycle")
    pairs = gave.withColumn("_again", F.lead("cycle").over(own)).join(after, "cycle")
    active = gave.select("donor_key", F.col("cycle").alias("next_cycle")).distinct().withColumn("_active", F.lit(True))
    kept = F.coalesce(F.col("_again") == F.col("next_cycle"), F.lit(False))
    return (
        pairs.join(active, ["donor_key", "next_cycle"], "left")
        .groupBy("cycle", "next_cycle", "recipient_id")
        .agg(
            F.count(F.lit(1)).alias("n_donors"),
            F.count_if(kept).alias("n_kept"),
            F.count_if(~kept & F.col("_active").isNotNull()).alias("n_switched"),
            F.count_if(F.col("_active").isNull()).alias("n_stopped"),
        )
    )


def donor_lifecycle(totals: DataFrame, cycles: Sequence[int]) -> DataFrame:
    """One row per donor and cycle from the first with a total above zero to the last of all.

    ``cycles`` are all cycles on file in ascending order. ``status`` compares with the one
    before: new, kept, returned, lapsed or gone.
    """
    numbered = F.array(*[F.struct(F.lit(c).alias("cycle"), F.lit(p).alias("before")) for p, c in zip([None, *cycles], cycles)])
    given = totals.where("total > 0").groupBy("donor_key").agg(
        F.min("cycle").alias("first"), F.map_from_entries(F.collect_list(F.struct("cycle", "total"))).alias("given")
    )
    rows = given.select("donor_key", "first", "given", F.inline(numbered)).where("cycle >= first")
    none = F.lit(0).cast(MONEY_SUM)
    amount, earlier = (F.coalesce(F.try_element_at("given", F.col(c)), none) for c in ("cycle", "before"))
    status = (
        F.when(F.col("cycle") == F.col("first"), "new")
        .when((amount > 0) & (earlier > 0), "kept")
        .when(amount > 0, "returned")
        .when(earlier > 0, "lapsed")
        .otherwise("gone")
    )
    change = F.when(status != "new", (amount - earlier).cast("decimal(29,2)"))
    return rows.select("donor_key", "cycle", status.alias("status"), amount.alias("amount"), change.alias("change"))


def donor_sources(gifts: DataFrame, givers: DataFrame, zips: DataFrame) -> DataFrame:
    """Per recipient: its donors, those who are campaign ``givers``, and how many more to ask.

    ``lift`` is the recipient's share of givers divided by that of all donors, each once.
    ``n_prospects`` counts donors from ``zips`` who aren't givers.
    """
    gave = gifts.where((F.col("transaction_amt") > 0) & F.col("donor_key").isNotNull())
    nearby = F.broadcast(zips.select(F.col("zip_code").alias("zip5"), F.lit(True).alias("_nearby")))
    pairs = gave.select("recipient_id", "donor_key", F.substring("zip_code", 1, 5).alias("zip5")).distinct().join(nearby, "zip5", "left")
    donors = pairs.groupBy("donor_key").agg(F.max("_nearby").alias("_nearby"))
    giver = givers.select("donor_key", F.lit(True).alias("_giver"))
    donors = donors.join(giver, "donor_key", "left").checkpoint()
    overall = donors.agg(F.count(F.lit(1)).alias("n"), F.count("_giver").alias("givers")).first()
    share = F.lit(overall.givers / overall.n if overall.givers else None).cast("double")
    return (
        pairs.select("recipient_id", "donor_key").distinct()
        .join(donors, "donor_key")
        .groupBy("recipient_id")
        .agg(
            F.count(F.lit(1)).alias("n_donors"),
            F.count("_giver").alias("n_givers"),
            F.count_if(F.col("_giver").isNull() & F.col("_nearby").isNotNull()).alias("n_prospects"),
        )
        .select("recipient_id", "n_donors", "n_givers", (F.col("n_givers") / F.col("n_donors") / share).alias("lift"), "n_prospects")
    )


def employers(gifts: DataFrame, not_employers: Sequence[str] = NO_EMPLOYER) -> DataFrame:
    """Distinct ``(donor_key, employer)``, the employer in lower case with single spaces."""
    name = F.regexp_replace(F.trim(F.lower("employer")), " +", " ")
    named = gifts.where(F.col("donor_key").isNotNull()).select("donor_key", name.alias("employer")).distinct()
    return named.where(~F.col("employer").isin(*not_employers))


def introductions(jobs: DataFrame, prospects: DataFrame, givers: DataFrame) -> DataFrame:
    """Employers that a prospect shares with campaign givers, and the giver of most as introducer.

    Givers are summed up per employer first, so a large employer costs one row per prospect.
    ``givers`` has ``(donor_key, total_to_candidate)``, ``prospects`` ``(donor_key, total)``.
    """
    most = F.min(F.struct((-F.col("total_to_candidate")).alias("rank"), F.col("donor_key").alias("key")))
    colleagues = jobs.join(givers, "donor_key").groupBy("employer").agg(
        F.count(F.lit(1)).alias("n_colleagues"), most.alias("most")
    )
    return jobs.join(prospects, "donor_key").join(colleagues, "employer").select(
        "donor_key", "employer", "n_colleagues", F.col("most.key").alias("introducer"), "total"
    )


def phone_calls(contacts: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per telephone number of ``contacts`` whose ``donor_key`` is in ``totals``.

    Ten digits make a number, or eleven that start with 1. ``totals`` has one row per donor
    with ``total`` and ``total_to_candidate``; a donor counts once per number.
    """
    digits = F.regexp_replace("PreferredPhone", "[^0-9]", "")
    rows = contacts.where(digits.rlike("^1?[0-9]{10}$")).select("donor_key", F.right(digits, F.lit(10)).alias("phone"), "Notes")
    people = rows.groupBy("phone", "donor_key").agg(F.collect_set("Notes").alias("notes")).join(totals, "donor_key")
    return people.groupBy("phone").agg(
        F.array_sort(F.collect_list("donor_key")).alias("donor_keys"),
        _money(F.col("total")).alias("total"),
        _money(F.col("total_to_candidate")).alias("total_to_candidate"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("notes")))).alias("notes"),
    )


def district_estimates(gifts: DataFrame, shares: DataFrame) -> DataFrame:
    """Gifts and dollars per cycle and district, each gift divided by its ZIP area's ``shares``.

    Where districts overlap, a ZIP area's shares are scaled to add up to 1. What no district
    covers goes to ``geo_id`` NULL, so a cycle's rows add up to its gifts. Gifts are summed
    per ZIP code before they meet the shares.
    """
    by_zip = gifts.groupBy("cycle", F.substring("zip_code", 1, 5).alias("zip_code")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("transaction_amt"), F.lit(0)).cast("double").alias("dollars")
    )
    covered = F.greatest(F.sum("area_share"), F.lit(1.0))
    parts = shares.groupBy("zip_code").agg(
        covered.alias("covered"), F.sum("area_share").alias("sum"), F.collect_list(F.struct("geo_id", "area_share")).alias("shares")
    )
    nowhere = F.struct(F.lit(None).cast("string").alias("geo_id"), F.greatest(1 - F.coalesce("sum", F.lit(0.0)), F.lit(0.0)).alias("part"))
    inside = F.transform("shares", lambda s: F.struct(s["geo_id"].alias("geo_id"), (s["area_share"] / F.col("covered")).alias("part")))
    every = F.concat(F.coalesce(inside, F.array().cast("array<struct<geo_id:string,part:double>>")), F.array(nowhere))
    divided = by_zip.join(parts, "zip_code", "left").select("cycle", "n", "dollars", F.inline(every)).where("part > 1e-9")
    return divided.groupBy("cycle", "geo_id").agg(
        F.sum(F.col("n") * F.col("part")).alias("est_gifts"), F.sum(F.col("dollars") * F.col("part")).alias("est_total")
    )
