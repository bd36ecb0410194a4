"""Vector code compression: each quarter of a vector becomes the number of a codebook entry.

Codebooks are learned by Lloyd's rounds. Vectors are packed once into blocks, and a tree of
bounding boxes is laid over each part of a block; another tree covers the codebook entries.
A round walks both trees together: where the distance bounds of two boxes show that no point
of a node can be nearest to an entry, the pair is dropped. A node left with one entry is
assigned whole, with its stored sum. Only leaves that several entries remain for compare
points one by one, in whole numbers, so results are exact and ties go to the lower index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from donorlens.llm.common import lookup_side, read_table, stored
from donorlens.llm.vectors import as_matrix, whole_vectors

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
BLOCK_ROWS = 4096
LEAF_ROWS = 32


@dataclass(frozen=True)
class BoxTree:
    """Points in tree order. Level d cuts them at ``cuts[d]`` into nodes with boxes ``low[d]``, ``high[d]``."""

    order: np.ndarray
    points: np.ndarray
    cuts: list[np.ndarray]
    low: list[np.ndarray]
    high: list[np.ndarray]


def _cuts(n: int, leaf: int) -> list[np.ndarray]:
    """Bounds of the nodes at each level: halves of halves, down to ``leaf`` points."""
    depth = max(0, int(np.ceil(np.log2(max(n, 1) / leaf))))
    return [np.arange((1 << d) + 1) * n >> d for d in range(depth + 1)]


def tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """An order of ``points`` in which every node's halves are split along its widest side."""
    order = np.arange(len(points))
    for cuts in _cuts(len(points), leaf)[:-1]:
        here = points[order]
        wide = (np.maximum.reduceat(here, cuts[:-1]) - np.minimum.reduceat(here, cuts[:-1])).argmax(axis=1)
        node = np.repeat(np.arange(len(wide)), np.diff(cuts))
        order = order[np.lexsort((here[np.arange(len(here)), wide[node]], node))]
    return order


def box_tree(points: np.ndarray, order: np.ndarray, leaf: int) -> BoxTree:
    """The boxes over ``points``, which lie in tree order already."""
    cuts = _cuts(len(points), leaf)
    low = [np.minimum.reduceat(points, c[:-1]) for c in cuts]
    return BoxTree(order, points, cuts, low, [np.maximum.reduceat(points, c[:-1]) for c in cuts])


def entry_tree(entries: np.ndarray) -> BoxTree:
    """A tree down to single entries. Of equal entries only the first can be nearest.

    The last entry is repeated up to a power of two, so that no node is empty.
    """
    first = np.sort(np.unique(entries, axis=0, return_index=True)[1])
    first = np.pad(first, (0, (1 << int(len(first) - 1).bit_length()) - len(first)), mode="edge")
    order = first[tree_order(entries[first], 1)]
    return box_tree(entries[order], order, 1)


def _nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Index of the nearest of ``entries`` for each point, the first on ties; exact."""
    largest = max(int(np.abs(points).max()), int(np.abs(entries).max()), 1)
    # Whole numbers below 2**53 are exact as doubles, which multiply much faster.
    kind = np.float64 if 4 * points.shape[1] * largest**2 < 1 << 53 else np.int64
    a, b = points.astype(kind), entries.astype(kind)
    return ((b * b).sum(axis=1) - 2 * (a @ b.T)).argmin(axis=1)


def assign(tree: BoxTree, entries: BoxTree, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entry of each point in tree order, and per entry its points' number and sum."""
    n, width = tree.points.shape
    code = np.zeros(n, np.int64)
    count, total = np.zeros(size, np.int64), np.zeros((size, width), np.int64)
    running = np.concatenate([np.zeros((1, width), np.int64), np.cumsum(tree.points, axis=0)])
    last_p, last_e = len(tree.cuts) - 1, len(entries.cuts) - 1
    p, e, dp, de = np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0
    while True:
        apart = np.maximum(tree.low[dp][p] - entries.high[de][e], entries.low[de][e] - tree.high[dp][p])
        nearest = (np.maximum(apart, 0) ** 2).sum(axis=1)
        across = np.maximum(tree.high[dp][p] - entries.low[de][e], entries.high[de][e] - tree.low[dp][p])
        starts = np.flatnonzero(np.diff(p, prepend=-1))
        sizes = np.diff(np.append(starts, len(p)))
        reach = np.repeat(np.minimum.reduceat((across**2).sum(axis=1), starts), sizes)
        p, e = p[nearest <= reach], e[nearest <= reach]
        if de == last_e:
            starts = np.flatnonzero(np.diff(p, prepend=-1))
            sizes = np.diff(np.append(starts, len(p)))
            alone = starts[sizes == 1]
            at, entry = tree.cuts[dp], entries.order[e[alone]]
            begin, end = at[p[alone]], at[p[alone] + 1]
            np.add.at(count, entry, end - begin)
            np.add.at(total, entry, running[end] - running[begin])
            for a, b, c in zip(begin, end, entry, strict=True):
                code[a:b] = c
            unsure = np.repeat(sizes > 1, sizes)
            p, e = p[unsure], e[unsure]
            if not len(p) or dp == last_p:
                break
        if dp < last_p:
            p, e, dp = (2 * p[:, None] + [0, 1]).ravel(), np.repeat(e, 2), dp + 1
        if de < last_e:
            children = 2 * e[:, None] + [0, 1]
            p, e, de = np.repeat(p, 2), children.ravel(), de + 1
        order = np.argsort(p, kind="stable")
        p, e = p[order], e[order]
    edges = np.append(np.flatnonzero(np.diff(p, prepend=-1)), len(p))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        begin, end = tree.cuts[dp][p[a]], tree.cuts[dp][p[a] + 1]
        left = e[a:b][np.argsort(entries.order[e[a:b]])]
        code[begin:end] = entries.order[left[_nearest(tree.points[begin:end], entries.points[left])]]
        np.add.at(count, code[begin:end], 1)
        np.add.at(total, code[begin:end], tree.points[begin:end])
    return code, count, total


def pack_blocks(whole: DataFrame, column: str, parts: int) -> DataFrame:
    """Blocks of up to ``BLOCK_ROWS`` rows: other columns as arrays, vectors by part in tree order.

    ``points`` holds the parts' numbers one after another, ``orders`` the row of each point.
    Vectors whose length ``parts`` doesn't divide get zeros at the end.
    """
    kept = [f for f in whole.schema.fields if f.name != column]
    fields = [StructField(f"c{i}", ArrayType(f.dataType)) for i, f in enumerate(kept)]
    schema = StructType([*fields, StructField("points", ArrayType(LongType())), StructField("orders", ArrayType(LongType()))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(start, BLOCK_ROWS)
                x = as_matrix(rows.column(len(kept)))
                x = np.pad(x, ((0, 0), (0, -x.shape[1] % parts)))
                split = np.split(x, parts, axis=1)
                orders = [tree_order(p, LEAF_ROWS) for p in split]
                points = np.concatenate([p[o].ravel() for p, o in zip(split, orders, strict=True)])
                whole_block = [*rows.columns[: len(kept)], pa.array(points), pa.array(np.concatenate(orders))]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in whole_block], schema.names
                )

    return whole.select(*[f.name for f in kept], column).mapInArrow(pack, schema)


def _trees(batch: pa.RecordBatch, row: int, parts: int) -> list[BoxTree]:
    orders = np.split(batch.column(batch.num_columns - 1)[row].values.to_numpy(zero_copy_only=False), parts)
    points = np.split(batch.column(batch.num_columns - 2)[row].values.to_numpy(zero_copy_only=False), parts)
    return [box_tree(p.reshape(len(o), -1), o, LEAF_ROWS) for p, o in zip(points, orders, strict=True)]


def improve(blocks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """One round: every entry becomes the mean of the points nearest to it, rounded down."""
    parts, width = len(books), books[0].shape[1]

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [entry_tree(b) for b in books]
        counts = np.zeros((parts, len(books[0])), np.int64)
        sums = np.zeros((parts, len(books[0]), width), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for k, tree in enumerate(_trees(batch, row, parts)):
                    _, count, total = assign(tree, trees[k], len(books[k]))
                    counts[k] += count
                    sums[k] += total
        part, entry = np.nonzero(counts)
        values = [part, entry, counts[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names)

    names = ["part", "entry", "n", *[f"s{i}" for i in range(width)]]
    found = blocks.mapInArrow(totals, ", ".join(f"{c} long" for c in names))
    new = [b.copy() for b in books]
    for row in found.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in names[2:]]).collect():
        new[row.part][row.entry] = [row[f"s{i}"] // row.n for i in range(width)]
    return new


def encode(blocks: DataFrame, books: list[np.ndarray], kept: StructType) -> DataFrame:
    """The rows of ``blocks`` with ``code`` (two hex digits a part) and ``error``, the summed squared distance."""
    names = [*kept.names, "code", "error"]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [entry_tree(b) for b in books]
        digits = np.array([f"{i:02x}" for i in range(max(len(b) for b in books))], object)
        for batch in batches:
            for row in range(batch.num_rows):
                found = _trees(batch, row, len(books))
                text, error = np.full(len(found[0].order), "", object), np.zeros(len(found[0].order), np.int64)
                for k, tree in enumerate(found):
                    codes, _, _ = assign(tree, trees[k], len(books[k]))
                    text[tree.order] += digits[codes]
                    error[tree.order] += ((tree.points - books[k][codes]) ** 2).sum(axis=1)
                columns = [batch.column(i)[row].values for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(text, pa.string()), pa.array(error)], names)

    return blocks.mapInArrow(code, StructType([*kept.fields, StructField("code", StringType()), StructField("error", LongType())]))


def compress(vectors: DataFrame, column: str = "embedding", id_column: str = "vec_id") -> tuple[DataFrame, list[np.ndarray]]:
    """``vectors`` with ``code`` and ``error`` in place of the vector, and the codebooks.

    The codebooks start as the parts of the vectors with the smallest ids (ties by vector),
    ``ENTRIES`` at most. Rows without a usable vector are dropped (see ``vectors``); without
    any row the result is empty and has no codebooks.
    """
    whole = whole_vectors(vectors, column, SCALE, "_whole").drop(column)
    kept = StructType([f for f in whole.schema.fields if f.name != "_whole"])
    first = whole.orderBy(F.col(id_column).asc_nulls_last(), "_whole").select("_whole").limit(ENTRIES).collect()
    blocks = stored(pack_blocks(whole, "_whole", PARTS), "vector-codes")
    if not first:
        return encode(blocks, [np.zeros((1, 1), np.int64)] * PARTS, kept), []
    start = np.array([r[0] for r in first], np.int64)
    books = np.split(np.pad(start, ((0, 0), (0, -start.shape[1] % PARTS))), PARTS, axis=1)
    for _ in range(ROUNDS):
        books = improve(blocks, books)
    return encode(blocks, books, kept), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, also summed over each label."""
    table = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    codes, books = compress(table)
    codes = stored(codes, "vector-codes")
    by_label = stored(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "vector-codes")
    numbers = ",".join(str(v) for book in books for v in book.ravel())
    return codes.join(lookup_side(by_label), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    )
