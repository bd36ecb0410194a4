"""From filed contributions to the district's kept gifts.

Gifts made through a conduit committee name the real recipient in the memo.
``reattribute_conduits`` credits them to that committee, ``restrict_to_zips``
keeps gifts from the district's ZIP codes, and ``attach_committees`` keeps
gifts to committees known in that cycle and adds the committee name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.keys import key_from_full_name
from donorlens.functions.text import extract_or_null

# The conduit committee whose gifts are earmarked for other committees.
CONDUIT_IDS = ("C00401224",)
# A committee id inside a memo: "C" followed by digits, first match wins.
RECIPIENT_PATTERN = "C[0-9]+"

KEPT_GIFT_COLUMNS = (
    "cycle",
    "sub_id",
    "cmte_id",
    "cmte_nm",
    "name",
    "zip5",
    "transaction_amt",
    "employer",
    "occupation",
)


def reattribute_conduits(
    gifts: DataFrame,
    conduit_ids: Sequence[str] = CONDUIT_IDS,
    pattern: str = RECIPIENT_PATTERN,
    flag_col: str | None = None,
) -> DataFrame:
    """Credit conduit gifts to the committee named in their memo.

    Rows with a NULL ``cmte_id`` are dropped.  For rows whose filed
    ``cmte_id`` is a conduit, the new ``cmte_id`` is the first match of
    ``pattern`` in ``memo_text`` (NULL when there is none); other rows keep
    theirs.  The test reads the filed column, in the same projection that
    replaces it.  ``flag_col``, when given, records whether a row came through
    a conduit.
    """
    via = F.col("cmte_id").isin(list(conduit_ids))
    extra = [via.alias(flag_col)] if flag_col else []
    cols = [
        F.when(via, extract_or_null(F.col("memo_text"), pattern, 0))
        .otherwise(F.col("cmte_id"))
        .alias("cmte_id")
        if c == "cmte_id"
        else F.col(c)
        for c in gifts.columns
    ]
    return gifts.where(F.col("cmte_id").isNotNull()).select(*cols, *extra)


def zip5(zip_code) -> F.Column:
    """The first five characters of a ZIP (fewer when shorter), untrimmed."""
    return F.substring(zip_code, 1, 5)


def restrict_to_zips(gifts: DataFrame, zips: DataFrame, broadcast_zips: bool = True) -> DataFrame:
    """Keep gifts whose five-character ZIP is in ``zips`` and expose it as ``zip5``.

    ``zips`` has one column, ``zip_code``.  A NULL ZIP never matches.  The ZIP
    set is broadcast when the caller has bounded its size (it is a subset of
    the ZIP-area table), so the contributions are filtered where they are read.
    """
    keyed = gifts.withColumn("zip5", zip5(F.col("zip_code")))
    zip_set = zips.select(F.col("zip_code").alias("_zip"))
    if broadcast_zips:
        zip_set = F.broadcast(zip_set)
    return keyed.join(zip_set, keyed["zip5"] == zip_set["_zip"], "left_semi")


def attach_committees(
    gifts: DataFrame, committees: DataFrame, broadcast_committees: bool = True
) -> DataFrame:
    """Inner-join gifts to the committee master of their cycle and add ``cmte_nm``.

    Gifts to unknown (or NULL) committees are dropped.  A committee id listed
    twice in a cycle matches twice, as an inner join does.
    """
    cm = committees.select("cycle", "cmte_id", "cmte_nm")
    if broadcast_committees:
        cm = F.broadcast(cm)
    base = gifts.drop("cmte_nm") if "cmte_nm" in gifts.columns else gifts
    return base.join(cm, ["cycle", "cmte_id"], "inner")


def listed_committees(committees: DataFrame) -> DataFrame:
    """Distinct ``(cycle, cmte_id)`` pairs of the committee master."""
    return committees.select("cycle", "cmte_id").distinct()


def zip_restricted_gifts(
    contributions: DataFrame,
    zips: DataFrame,
    conduit_ids: Sequence[str] = CONDUIT_IDS,
    pattern: str = RECIPIENT_PATTERN,
    broadcast_zips: bool = True,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Reattributed gifts of the ZIP set, before committee names are attached."""
    needed = [
        "cycle",
        "sub_id",
        "cmte_id",
        "memo_text",
        "name",
        "zip_code",
        "transaction_amt",
        "employer",
        "occupation",
        *extra_cols,
    ]
    g = reattribute_conduits(contributions.select(*dict.fromkeys(needed)), conduit_ids, pattern)
    g = restrict_to_zips(g, zips, broadcast_zips)
    out = [
        F.lit(None).cast("string").alias("cmte_nm") if c == "cmte_nm" else F.col(c)
        for c in KEPT_GIFT_COLUMNS
    ]
    return g.select(*out, *[c for c in extra_cols if c not in KEPT_GIFT_COLUMNS])


def named_gifts(
    contributions: DataFrame,
    committees: DataFrame,
    zips: DataFrame,
    conduit_ids: Sequence[str] = CONDUIT_IDS,
    pattern: str = RECIPIENT_PATTERN,
    broadcast_zips: bool = True,
    broadcast_committees: bool = True,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """The kept gifts: district gifts credited to a committee known in that cycle."""
    g = zip_restricted_gifts(contributions, zips, conduit_ids, pattern, broadcast_zips, extra_cols)
    g = attach_committees(g, committees, broadcast_committees)
    return g.select(*KEPT_GIFT_COLUMNS, *[c for c in extra_cols if c not in KEPT_GIFT_COLUMNS])


def with_donor_key(gifts: DataFrame, zip_col: str = "zip5", name_col: str = "name") -> DataFrame:
    """Add ``donor_key`` = lower(zip5 + first + last) from the filed name."""
    return gifts.withColumn("donor_key", key_from_full_name(F.col(zip_col), F.col(name_col)))
