"""Linking person records beyond the exact key.

``connected_components`` is the large-star / small-star algorithm of Kiveris
et al., "Connected Components in MapReduce and Beyond" (SoCC 2014): each
round is a few joins and aggregations, rounds are O(log n), and every round's
edges are checkpointed so the lineage stays short.

Records that share a value (an e-mail, a voter id) are linked to the
smallest key holding that value, a star, rather than to each other, so a
value shared by many records adds one edge per record, not one per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.session import checkpoint_root


def star_edges(records: DataFrame, key: str, value: str) -> DataFrame:
    """Edges (src, dst) from each key to the smallest key sharing its value."""
    kv = records.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(
        F.col(key).alias("k"), F.col(value).alias("v")
    ).distinct()
    centre = kv.groupBy("v").agg(F.min("k").alias("c"))
    return kv.join(centre, "v").where(F.col("k") != F.col("c")).select(
        F.col("k").alias("src"), F.col("c").alias("dst")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = both.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("src"), F.col("m").alias("dst"))
    return out.where(F.col("src") != F.col("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    ).where(F.col("u") != F.col("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    to_min = oriented.join(m, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    own = m.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    out = to_min.unionByName(own)
    return out.where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(node, component)`` for every node; the component is its smallest node.

    ``nodes`` has one column of node ids; ``edges`` has ``src`` and ``dst``.
    """
    checkpoint_root(nodes.sparkSession)
    node = nodes.columns[0]
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint()
        changed = (
            nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        )
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # At convergence every edge points from a node to its component's minimum.
    label = e.groupBy(F.col("src").alias("n")).agg(F.min("dst").alias("c"))
    ids = nodes.select(F.col(node).alias("n")).distinct()
    return ids.join(label, "n", "left").select(
        F.col("n").alias(node), F.least(F.coalesce(F.col("c"), F.col("n")), F.col("n")).alias("component")
    )


# Accented Latin letters and their plain forms, for comparing names.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
PLAIN = "AAAAAACEEEEIIIINOOOOOOUUUUYaaaaaaceeeeiiiinoooooouuuuyy"

# Name tokens that do not identify a person: titles and suffixes.
NAME_NOISE = ("MR", "MRS", "MS", "MISS", "DR", "JR", "SR", "II", "III", "IV", "MD", "PHD", "ESQ", "DDS", "DO", "RN", "CPA")


def clean_name(s: Column) -> Column:
    """Upper-case, accents removed, punctuation dropped, spaces collapsed, noise tokens removed."""
    t = F.upper(F.translate(s, ACCENTED, PLAIN))
    t = F.regexp_replace(t, "İ", "I")
    t = F.regexp_replace(t, r"[^A-Z ]", " ")
    t = F.trim(F.regexp_replace(t, r"\s+", " "))
    tokens = F.filter(F.split(t, " "), lambda x: (x != F.lit("")) & ~x.isin(list(NAME_NOISE)))
    return F.array_join(tokens, " ")


def clean_surname(s: Column) -> Column:
    """Like ``clean_name``, but the first word always stays: DO and MD are surnames too."""
    t = F.upper(F.translate(s, ACCENTED, PLAIN))
    t = F.regexp_replace(t, "İ", "I")
    tokens = F.filter(F.split(F.regexp_replace(t, r"[^A-Z ]", " "), " "), lambda x: x != F.lit(""))
    return F.array_join(F.filter(tokens, lambda x, i: (i == 0) | ~x.isin(list(NAME_NOISE))), " ")


def normalized_person(zip_code: Column, first: Column, last: Column) -> Column:
    """zip5|first token of the first name|whole last name, cleaned; NULL if a part is empty."""
    z = F.regexp_extract(zip_code, r"^\s*([0-9]{5})", 1)
    f = F.element_at(F.split(clean_name(first), " "), 1)
    l_ = clean_surname(last)
    ok = (z != "") & (f != "") & (l_ != "")
    return F.when(ok, F.concat_ws("|", z, f, l_))


def filed_name_parts(df: DataFrame, name_col: str = "name") -> DataFrame:
    """Add ``first_raw`` and ``last_raw`` from 'LAST, FIRST M' or 'FIRST LAST' names."""
    n = F.trim(F.col(name_col))
    comma = F.instr(n, ",")
    tokens = F.split(n, r"\s+")
    last = F.when(comma > 0, F.substring_index(n, ",", 1)).otherwise(F.element_at(tokens, -1))
    first = F.when(comma > 0, F.expr(f"substring(trim({name_col}), instr(trim({name_col}), ',') + 1)")).otherwise(
        F.when(F.size(tokens) > 1, F.element_at(tokens, 1))
    )
    return df.withColumn("first_raw", first).withColumn("last_raw", last)


def surname_halves(col: str) -> Column:
    """The two halves of the string, marked with its length and their side.

    One edit changes one half only, so a string within one edit still starts
    with the first half or ends with the second (see ``halves_within_edit``).
    """
    return F.expr(_halves(col, f"array(length({col}))"))


def halves_within_edit(col: str) -> Column:
    """Every ``surname_halves`` value that a string within one edit of this one can share with it."""
    return F.expr(_halves(col, f"sequence(greatest(length({col}) - 1, 0), length({col}) + 1)"))


def _halves(col: str, lengths: str) -> str:
    return (
        f"flatten(transform({lengths}, n -> array(concat(n, '<', left({col}, shiftright(n, 1))), "
        f"concat(n, '>', right({col}, n - shiftright(n, 1))))))"
    )


def leading_parts(col: str) -> Column:
    """Every leading part of the string, from its first character to the whole.

    An empty string yields itself, so empty first names still pair with each
    other.
    """
    return F.expr(f"transform(sequence(1, greatest(length({col}), 1)), i -> substr({col}, 1, i))")


def match_people(donors: DataFrame, records: DataFrame, max_last_distance: int = 1) -> DataFrame:
    """Match donors to records on normalized identity, then on near-identical names.

    Both inputs carry ``zip5``, ``first_n``, ``last_n`` (cleaned) and ``person``
    (normalized key).  Normalized matches join on ``person``.  Near matches
    are pairs in one ZIP whose surnames are within one edit and whose first
    names agree or one is a leading part of the other (``J`` and ``JOHN``).
    ``person`` stands for its three parts: equal keys have equal names.

    Every rule is part of the join key, so the join returns candidate matches
    only, never all pairs of a ZIP or surname block: surnames join on an equal
    half, and one first name's leading parts on the other's whole name, in
    both directions. Keys are made of distinct people only, and these many
    short rows are sorted and merged, never gathered in one place.
    """
    if max_last_distance > 1:
        raise ValueError("near matches are found within one edit of the surname")
    # A size estimate doesn't see how many rows the keys become, so no side is left to a broadcast.
    exact = donors.hint("merge").join(records, "person").select(
        "donor_key", "source", "row_id", "record_key", F.lit("normalized").alias("method"),
        F.lit(0).alias("distance"),
    )
    name = ["person", "zip5", "first_n", "last_n"]
    r = records.select(*name).distinct()
    d = donors.select(*name).distinct().join(r.select("zip5").distinct(), "zip5", "left_semi")

    def keyed(people: DataFrame, side: str, halves: Column, whole: str, parts: str) -> DataFrame:
        firsts = F.concat(
            F.array(F.concat(F.lit(whole), "first_n")),
            F.transform(leading_parts("first_n"), lambda x: F.concat(F.lit(parts), x)),
        )
        return people.select(
            "zip5", F.col("person").alias(f"{side}_person"), F.col("last_n").alias(f"{side}_last"),
            F.explode(halves).alias("half"), firsts.alias("firsts"),
        ).withColumn("first_key", F.explode("firsts")).drop("firsts")

    # "<": the donor's first name is a leading part of the record's (equal included); ">": the other way round.
    shorter = keyed(d, "d", halves_within_edit("last_n"), "<", ">")
    longer = keyed(r, "r", surname_halves("last_n"), ">", "<")
    dist = F.levenshtein("d_last", "r_last")
    near = (
        shorter.hint("merge").join(longer, ["zip5", "half", "first_key"])
        .where((F.col("d_person") != F.col("r_person")) & (dist <= max_last_distance))
        .select("d_person", "r_person", dist.alias("distance"))
        .distinct()
    )
    fuzzy = (
        near.hint("merge").join(donors.select("donor_key", F.col("person").alias("d_person")), "d_person")
        .hint("merge").join(records.withColumnRenamed("person", "r_person"), "r_person")
        .select("donor_key", "source", "row_id", "record_key", F.lit("fuzzy").alias("method"), "distance")
        .distinct()
    )
    return exact.unionByName(fuzzy)
