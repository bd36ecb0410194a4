"""From filings to real gifts: each gift once, in its latest version.

A gift can stand in the filings several times: loaded twice, filed again in an amendment,
or filed by both the conduit and the committee that it was earmarked for. The decisions need
few columns of few rows (amendments, conduit gifts and earmarked receipts), so they are made
on narrow tables of row ids, and the filings themselves are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.keys import key_from_full_name
from donorlens.functions.text import extract_or_null
from donorlens.operators.contributions import CONDUIT_IDS, RECIPIENT_PATTERN, listed_committees, zip5

# Transaction type of an earmarked gift in the filing of the committee that received it.
EARMARKED_TYPE = "15E"
AMENDMENT = "A"
REPEAT, OLDER_VERSION, FILED_TWICE = "repeat", "older version", "filed twice"

_VERSION_KEY = ["cycle", "cmte_id", "tran_id"]
_GIFT_KEY = ["cycle", "recipient_id", "donor_key", "transaction_dt", "transaction_amt"]


def credited_filings(
    contributions: DataFrame, conduit_ids: Sequence[str] = CONDUIT_IDS, pattern: str = RECIPIENT_PATTERN
) -> DataFrame:
    """``contributions`` with ``recipient_id``, ``donor_key`` and ``via_conduit``.

    ``recipient_id`` is the committee named in the memo for conduit gifts, else ``cmte_id``.
    """
    via = F.coalesce(F.col("cmte_id").isin(list(conduit_ids)), F.lit(False))
    recipient = F.when(via, extract_or_null(F.col("memo_text"), pattern, 0)).otherwise(F.col("cmte_id"))
    return contributions.select(
        "*",
        recipient.alias("recipient_id"),
        key_from_full_name(zip5(F.col("zip_code")), F.col("name")).alias("donor_key"),
        via.alias("via_conduit"),
    )


def older_versions(filings: DataFrame) -> DataFrame:
    """``sub_id`` of rows that a later amendment replaces.

    Versions share cycle, filing committee (NULL is like any other value here) and a
    ``tran_id`` that isn't blank. The amendment with the greatest ``file_num``, then
    ``sub_id``, replaces all rows before it.
    """
    named = filings.where(F.trim("tran_id") != "")
    place = F.struct("file_num", "sub_id")
    latest = named.where(F.col("amndt_ind") == AMENDMENT).groupBy(*_VERSION_KEY).agg(F.max(place).alias("latest"))
    latest = latest.select(*[F.col(c).alias("_" + c) for c in _VERSION_KEY], "latest")
    same = [F.col(c).eqNullSafe(F.col("_" + c)) for c in _VERSION_KEY]
    return named.select(*_VERSION_KEY, "file_num", "sub_id").join(latest, same).where(place < F.col("latest")).select("sub_id").distinct()


def filed_twice(filings: DataFrame, older: DataFrame) -> DataFrame:
    """``sub_id`` of earmarked receipts that the conduit has filed too.

    Rows describe the same gift if cycle, recipient, donor, date and amount are equal and
    known. Each conduit row cancels one receipt, smallest ``sub_id`` first, so two real
    gifts of one day stay two. ``older`` versions don't count.
    """
    sides = filings.where(F.col("via_conduit") | (F.col("transaction_tp") == EARMARKED_TYPE))
    sides = sides.select("sub_id", "via_conduit", *_GIFT_KEY).dropna(subset=_GIFT_KEY)
    sides = sides.join(older, "sub_id", "left_anti").dropDuplicates(["sub_id"])
    conduit = sides.where("via_conduit").groupBy(*_GIFT_KEY).agg(F.count(F.lit(1)).alias("n_conduit"))
    nth = F.row_number().over(Window.partitionBy(*_GIFT_KEY).orderBy("sub_id"))
    receipts = sides.where(~F.col("via_conduit")).join(conduit, _GIFT_KEY)
    return receipts.select("sub_id", "n_conduit", nth.alias("nth")).where("nth <= n_conduit").select("sub_id")


def replaced_rows(filings: DataFrame) -> DataFrame:
    """``(sub_id, reason)`` of every row id that is an older version or filed twice."""
    older = older_versions(filings)
    twice = filed_twice(filings, older)
    return older.select("sub_id", F.lit(OLDER_VERSION).alias("reason")).unionByName(
        twice.select("sub_id", F.lit(FILED_TWICE).alias("reason"))
    )


def judged_filings(filings: DataFrame) -> DataFrame:
    """Every row with the ``reason`` why it is no gift of its own, NULL for real gifts.

    The first copy of a row id carries the reason of that id, further copies are repeats.
    """
    copy = F.row_number().over(Window.partitionBy("sub_id").orderBy("file_num"))
    rows = filings.withColumn("_copy", copy).join(replaced_rows(filings), "sub_id", "left")
    return rows.withColumn("reason", F.when(F.col("_copy") > 1, REPEAT).otherwise(F.col("reason"))).drop("_copy")


def settled_gifts(filings: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """The real gifts among ``wanted`` rows of ``filings`` (all by default), each once.

    What replaces a row is looked for in all filings, so ``wanted`` may leave out rows and
    columns freely, and only those that it keeps are shuffled.
    """
    rows = filings if wanted is None else wanted
    return rows.join(replaced_rows(filings), "sub_id", "left_anti").dropDuplicates(["sub_id"])


def to_listed_committees(gifts: DataFrame, committees: DataFrame) -> DataFrame:
    """Gifts whose recipient is in its cycle's committee list; an id listed twice counts once."""
    listed = listed_committees(committees).withColumnRenamed("cmte_id", "recipient_id")
    return gifts.join(listed, ["cycle", "recipient_id"], "left_semi")
