"""Classes of near-duplicate texts, in DataFrame operations only.

Two texts are linked if the Jaccard similarity of their sets of word n-grams reaches a
threshold, and a class is what links connect, as in :mod:`donorlens.llm.similarity`.
Use this where classes are enough and links need no counting.

Texts that agree in a band of minhashes share a bucket. Each is first compared with two
leaders of its bucket, so a group of copies costs as much as it has texts. Only texts that
this leaves outside their leader's class are compared with others of the bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.llm.common import lookup_side, stored
from donorlens.operators.linking import connected_components

BAND = 4  # minhashes that texts of a bucket share
HUBS = 8  # about so many texts of a bucket meet those outside its leader's class


def _shingles(docs: DataFrame, text: str, n: int) -> tuple[DataFrame, Column, Callable[[Column], Column]]:
    """``(text_id, words)`` of the texts, the places ``i`` of shingles, and the shingle at ``i``.

    A text of fewer than ``n`` words has one shingle, also one without a word. Rows aren't
    filtered by their words here: that would split every text once more.
    """
    spaced = reduce(lambda x, space: F.replace(x, F.lit(space), F.lit(" ")), "\t\n\v\f\r", F.col(text))
    texts = docs.select(F.xxhash64(text).alias("text_id"), F.array_remove(F.split(spaced, " "), "").alias("words"))
    places = F.sequence(F.lit(0), F.greatest(F.size("words") - n, F.lit(0)))
    return texts, places, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(n)])


def text_classes(docs: DataFrame, text: str = "text", n: int = 5, threshold: float = 0.8, recall: float = 0.99) -> DataFrame:
    """``(text_id, class_id)`` of every text with a near duplicate that differs from it.

    ``text_id`` is the text's ``xxhash64`` and ``class_id`` the smallest one of its class.
    A pair exactly at the threshold is found with chance ``recall`` or more.
    """
    bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**BAND))
    hashes = [f"h{k}" for k in range(bands * BAND)]
    texts, places, shingle = _shingles(docs, text, n)
    each = texts.select("text_id", "words", F.explode_outer(places).alias("i")).where(F.get("words", F.col("i")).isNotNull()).select("text_id", shingle(F.col("i")).alias("shingle"))
    least = [F.min(F.xxhash64(F.col("shingle").bitwiseXOR(F.lit(k)))).alias(h) for k, h in enumerate(hashes)]
    sketch = stored(each.groupBy("text_id").agg(*least), "text-classes")

    keys = F.array(*[F.xxhash64(F.lit(b), *hashes[b * BAND : (b + 1) * BAND]) for b in range(bands)])
    placed = sketch.select("text_id", F.explode(keys).alias("bucket"))
    leaders = placed.groupBy("bucket").agg(F.min("text_id").alias("first"), F.max("text_id").alias("last"), F.count("*").alias("n")).where("first != last")
    members = stored(placed.join(leaders, "bucket"), "text-classes")
    ids = lookup_side(stored(members.select("text_id").distinct(), "text-classes"))
    sketch = stored(sketch.join(ids, "text_id", "left_semi"), "text-classes")

    # Four standard deviations below the share of equal minhashes at the threshold.
    enough = (threshold - 4 * math.sqrt(threshold * (1 - threshold) / len(hashes))) * len(hashes)

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs ``(src, dst)`` that reach the threshold: likely ones by minhashes, then exactly."""
        equal = reduce(add, [(F.col(f"a.{h}") == F.col(f"b.{h}")).cast("int") for h in hashes])
        likely = pairs.join(sketch.alias("a"), F.col("src") == F.col("a.text_id")).join(sketch.alias("b"), F.col("dst") == F.col("b.text_id"))
        likely = stored(likely.where(equal >= enough).select("src", "dst"), "text-classes")
        wanted = lookup_side(stored(likely.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), "text-classes"))
        some, places, shingle = _shingles(docs.join(wanted, F.xxhash64(docs[text]) == wanted["id"], "left_semi"), text, n)
        sets = some.select("text_id", F.array_distinct(F.transform(places, shingle)).alias("set")).dropDuplicates(["text_id"])
        sets = stored(sets, "text-classes")
        both = likely.join(sets.select(F.col("text_id").alias("src"), F.col("set").alias("a")), "src")
        both = both.join(sets.select(F.col("text_id").alias("dst"), F.col("set").alias("b")), "dst")
        # shared >= threshold * (sizes - shared), with the intersection taken once.
        near = F.size(F.array_intersect("a", "b")) * (1 + threshold) >= threshold * (F.size("a") + F.size("b")) - 1e-3
        return stored(both.where(near).select("src", "dst"), "text-classes")

    def classes_of(found: DataFrame) -> DataFrame:
        nodes = found.select(F.explode(F.array("src", "dst")).alias("text_id"))
        return stored(connected_components(nodes, found).withColumnRenamed("component", "class_id"), "text-classes")

    led = members.select(F.col("text_id").alias("src"), F.explode(F.array("first", "last")).alias("dst")).where("src != dst")
    found = links(led.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    classes = classes_of(found)

    # Leaders have met all of their bucket. Of the others, two in the leader's class need no comparison.
    # Texts outside it meet a few hubs first, which leaves little for the last step.
    hub = F.pmod(F.xxhash64("text_id", "bucket"), F.col("n")) < HUBS
    for meets in (hub, ~hub):
        known = members.join(classes, "text_id", "left").withColumn("class", F.coalesce("class_id", "text_id"))
        known = stored(known.select("bucket", "text_id", "first", "last", "class", meets.alias("meets")), "text-classes")
        lead = known.where("text_id = first").select("bucket", F.col("class").alias("lead"))
        rest = known.where("text_id NOT IN (first, last)").select("bucket", "text_id", "class", "meets")
        outside = rest.join(lead, "bucket").where("class != lead").select("bucket", F.col("text_id").alias("other"), F.col("class").alias("own"))
        pairs = outside.join(rest.where("meets"), "bucket").where("own != class")
        pairs = pairs.select(F.least("text_id", "other").alias("src"), F.greatest("text_id", "other").alias("dst")).distinct()
        pairs = stored(pairs, "text-classes")
        if not pairs.isEmpty():
            found = found.unionByName(links(pairs))
            classes = classes_of(found)
    return classes
