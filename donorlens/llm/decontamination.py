"""Benchmark items that leaked into documents, also with edits.

A leak is a passage within a bounded word edit distance of a benchmark item. The search
follows Chakraborty, Goldenberg and Koucky, "Streaming algorithms for embedding and
computing edit distance in the low distance regime" (STOC 2016): a random walk reads a
text word by word and, at each step, either stays or moves on, as a random bit of the
current word says. Two texts that differ by few edits fall into step again, so their
walks agree in most steps, and edit distance turns into Hamming distance. A hash of a
few sampled steps then finds likely equal walks.

Walks start at every word of a document, and at every word of an item, so an edit near
the start of an item doesn't lose it. Runs with new random bits are repeated until
edited copies of the items themselves are found with the target recall. Each hit is
widened to the whole item and decided by the exact edit distance.

Items are handled in blocks of a fixed number, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm.common import let, lookup_side, read_table, stored, words
from donorlens.llm.similarity import ODD, list_values, mixed

STEPS = 14
SAMPLED = 4
MIN_RUNS, MAX_RUNS = 2, 24
ITEMS_PER_BLOCK = 20_000


def plain_words(text: Column) -> Column:
    """Hashes of a text's words, without case and punctuation."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\x20\x09-\x0D]+", "")
    return let(words(plain), lambda w: F.transform(w, lambda x: F.xxhash64(x)))


def walk_keys(values: np.ndarray, run: int) -> np.ndarray:
    """For each position, a hash of the sampled steps of the walk that starts there."""
    steps = np.sort(np.random.default_rng(run).choice(STEPS, SAMPLED, replace=False))
    # The end is padded with a word of its own, on which every walk stays.
    coins = np.append(mixed(values + np.uint64((int(ODD) * (run + 1)) % 2**64)) << np.uint64(1), np.uint64(0))
    keys = np.empty(len(values), np.uint64)
    block = 1 << 15  # so that the words near the walks stay in the processor's cache
    for start in range(0, len(values), block):
        at = np.arange(start, min(start + block, len(values)))
        near = coins[start : start + block + STEPS + 1]
        at -= start
        key = np.zeros(len(at), np.uint64)
        for step in range(int(steps[-1]) + 1):
            word = near[np.minimum(at, len(near) - 1)] if start + block + STEPS >= len(values) else near[at]
            if step in steps:
                key = (key ^ word) * ODD
                key ^= key >> np.uint64(29)
            at += ((word >> np.uint64(step + 1)) & np.uint64(1)).astype(np.int64)
        keys[start : start + len(key)] = key
    return keys


def last_start(size: np.ndarray) -> np.ndarray:
    """The last word of an item from which a walk likely stays inside the item."""
    return np.maximum(size - STEPS // 2, 0)


def inner_keys(item: np.ndarray, run: int) -> np.ndarray:
    """Keys of the walks that likely stay inside the item."""
    return walk_keys(item, run)[: last_start(np.int64(len(item))) + 1]


class ItemIndex:
    """Walk keys of a block of items, for each run."""

    def __init__(self, items: list[np.ndarray], runs: int):
        self.items = items
        self.size = np.array([len(x) for x in items], np.int64)
        self.owner = np.repeat(np.arange(len(items)), self.size)
        self.offset = np.arange(self.size.sum()) - np.repeat(np.cumsum(self.size) - self.size, self.size)
        self.runs = [self._run(r) for r in range(runs)]

    def _run(self, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.concatenate([walk_keys(x, run) for x in self.items])
        inside = np.flatnonzero(self.offset <= last_start(self.size[self.owner]))
        order = inside[np.argsort(keys[inside], kind="stable")]
        seen = np.zeros(1 << 20, bool)
        seen[keys[order] >> np.uint64(44)] = True
        return keys[order], order, seen

    def hits(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, item) of the item-sized windows whose walks agree in some run."""
        found = []
        for run, (keys, order, seen) in enumerate(self.runs):
            here = walk_keys(values, run)
            at = np.flatnonzero(seen[here >> np.uint64(44)])
            first, last = np.searchsorted(keys, here[at]), np.searchsorted(keys, here[at], "right")
            count = last - first
            which = order[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
            found.append(np.stack([np.repeat(at, count) - self.offset[which], self.owner[which]]))
        both = np.unique(np.concatenate(found, axis=1), axis=1)
        return both[0], both[1]


def edit_distances(item: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least word edit distance of ``item`` to any part of each window, and where that part ends."""
    along = np.arange(windows.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(windows), len(along)), np.int32)
    for i, word in enumerate(item):
        new = np.minimum(row[:, 1:] + 1, row[:, :-1] + (windows != word))
        new = np.concatenate([np.full((len(windows), 1), i + 1, np.int32), new], axis=1)
        row = np.minimum.accumulate(new - along, axis=1) + along
    return row.min(axis=1), row.argmin(axis=1)


def shared_words(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """How many words of each window occur in ``item``.

    A part within ``k`` edits of the item has at least all but ``k`` of its words.
    """
    known = np.unique(item)
    return (known[np.minimum(np.searchsorted(known, windows), len(known) - 1)] == windows).sum(axis=1)


def _edited(item: np.ndarray, edits: int, random: np.random.Generator) -> np.ndarray:
    words_ = list(item)
    for _ in range(edits):
        at, kind = int(random.integers(len(words_))), int(random.integers(3))
        new = random.integers(1 << 62, dtype=np.uint64)
        words_[at : at + (kind != 1)] = [] if kind == 2 and len(words_) > 1 else [new]
    return np.array(words_, np.uint64)


def runs_for(items: list[np.ndarray], max_edits: float, recall: float) -> int:
    """Runs after which copies of the items with the most edits allowed are found with ``recall``.

    Tried on at most 300 items; more runs than ``MAX_RUNS`` are never needed for copies
    with few edits.
    """
    random = np.random.default_rng(7)
    tried = [items[i] for i in random.permutation(len(items))[:300]]
    copies = [_edited(x, int(max_edits * len(x)), random) for x in tried]
    missing = set(range(len(tried)))
    for run in range(MAX_RUNS):
        missing -= {i for i in missing if np.isin(inner_keys(copies[i], run), inner_keys(tried[i], run)).any()}
        if len(missing) <= (1 - recall) * len(tried):
            return max(run + 1, MIN_RUNS)
    return MAX_RUNS


def _search(index: ItemIndex, ids: np.ndarray, max_edits: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bounds = list_values(batch.column("hashes"))
            if not len(values):
                continue
            start, item = index.hits(values)
            found = []
            for i in np.unique(item):
                words_ = index.items[i]
                allowed = int(max_edits * len(words_))
                at = np.maximum(start[item == i], 0)
                row = np.searchsorted(bounds, np.minimum(at + len(words_) // 2, len(values) - 1), "right") - 1
                width = len(words_) + 2 * allowed
                place = at[:, None] - allowed + np.arange(width)
                inside = (place >= bounds[row, None]) & (place < bounds[row + 1, None])
                windows = np.where(inside, values[np.clip(place, 0, len(values) - 1)], np.uint64(0))
                enough = shared_words(words_, windows) >= len(words_) - allowed
                at, row = at[enough], row[enough]
                edits, end = edit_distances(words_, windows[enough])
                last = at - allowed + end - bounds[row]
                found += [(r, ids[i], e, len(words_), z) for r, e, z in zip(row, edits, last, strict=True) if e <= allowed]
            if found:
                row, *rest = map(np.array, zip(*found, strict=True))
                columns = [batch.column("doc_id").take(pa.array(row)), *[pa.array(x.astype(np.int64)) for x in rest]]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits", "item_words", "end_word"])

    return search


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    max_edits: float = 0.2,
    min_words: int = 8,
    recall: float = 0.99,
) -> DataFrame:
    """``(doc_id, item_id, edits, item_words, end_word)``, one row per document and leaked item.

    A document leaks an item if some part of it is within ``max_edits`` word edits per
    word of the item, ignoring case and punctuation. ``end_word`` counts the words up to
    the end of the closest part. Items of fewer than ``min_words`` words, NULL texts and
    items without an id are passed over: a few words occur anywhere. Items that repeat
    under several ids are each reported. Rows that share a ``doc_id`` are reported once.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), plain_words(F.col(text)).alias("hashes"))
    items = items.where(F.col("item_id").isNotNull() & (F.size("hashes") >= min_words))
    items = items.withColumn("at", F.xxhash64("item_id", F.to_json("hashes")))
    blocks = -(-items.count() // ITEMS_PER_BLOCK)
    hashed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), plain_words(F.col(text)).alias("hashes"))
    schema = "doc_id long, item_id long, edits long, item_words long, end_word long"
    leaks = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod("at", F.lit(blocks)) == block).orderBy("item_id", "at").collect()
        if not rows:
            continue
        values = [np.array(r["hashes"], np.int64).view(np.uint64) for r in rows]
        index = ItemIndex(values, runs_for(values, max_edits, recall))
        shared = spark.sparkContext.broadcast((index, np.array([r["item_id"] for r in rows])))
        leaks = leaks.unionByName(hashed.mapInArrow(lambda b, s=shared: _search(*s.value, max_edits)(b), schema))
    best = F.min(F.struct("edits", "end_word", "item_words")).alias("best")
    return leaks.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.edits", "best.item_words", "best.end_word"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item of which it holds a copy."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_leaking_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that hold a copy of a benchmark item."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(lookup_side(stored(leaks, "decontamination")), "doc_id", "left_anti").select(*docs.columns)
