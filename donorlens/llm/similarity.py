"""Near-duplicate texts by a chosen-path similarity join on word n-grams.

The method follows Christiani, Pagh and Sivertsen, "Scalable and robust set similarity
join" (ICDE 2018). A text is the set of its n-word shingles, described by a row of
minhash tokens. Starting from a root, sets are split again and again on a few sampled
tokens: sets that share the token go on together. Buckets that are small enough are
compared by brute force. One run finds a pair with a known probability, so independent
runs are repeated until the target recall.

What keeps this bounded on skewed data:

* Texts with equal shingle sets are one class, joined once and weighted by its copies.
* A bucket that stays large (many near copies of one text) elects a few hubs. A text is
  compared, in blocks, with those of its largest bucket, and the hubs of all its buckets
  with each other. Texts that this leaves outside a bucket's largest class are then
  compared with all of the bucket. Two texts of one class need no comparison to find the
  class, so this grows with the bucket and not with its square.
* Links are counted once the classes are known, between all texts of a class: products of
  blocks of shingle sets, spread over the tasks. Only this grows with the square of a
  class's different texts, as the links themselves do.
* A pair that met in a small bucket is not compared again in a later one.
* Buckets carry minhash tokens; whole shingle sets are read only for texts that have a
  likely partner, and decide exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm.common import let, lookup_side, read_table, row_columns, stored, with_row, words
from donorlens.operators.linking import connected_components

N_TOKENS = 64
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: equal inputs agree, others look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat values of a list column as unsigned numbers, and the row bounds in them."""
    bounds = column.offsets.to_numpy().astype(np.int64)
    values = column.values.to_numpy(zero_copy_only=False)[bounds[0] : bounds[-1]]
    return values.view(np.uint64), bounds - bounds[0]


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row of word hashes, and their bounds.

    A row of fewer than ``n`` words has one shingle, all its words; an empty row none.
    """
    sizes = np.diff(bounds)
    width = np.minimum(sizes, n)
    count = np.where(sizes > 0, sizes - width + 1, 0)
    rows = np.repeat(np.arange(len(sizes)), count)
    first = np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
    value = np.zeros(len(rows), np.uint64)
    for k in range(n):
        inside = k < width[rows]
        here = hashes[np.minimum(first + k, max(len(hashes) - 1, 0))] if len(hashes) else value
        value = np.where(inside, mixed(value * ODD + here + np.uint64(k + 1)), value)
    order = np.lexsort((value, rows))
    rows, value = rows[order], value[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (value[1:] != value[:-1])
    rows, value = rows[fresh], value[fresh]
    return value, np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(sizes)))])


def word_hashes(docs: DataFrame, text: str) -> DataFrame:
    """``(doc_id, hashes)``: a 64-bit hash of every word, in order."""
    hashes = let(words(F.col(text)), lambda w: F.transform(w, lambda x: F.xxhash64(x)))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), hashes.alias("hashes"))


def _in_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Batches in slices of about ``most`` list elements, one row at least."""
    for batch in batches:
        bounds = batch.column(column).offsets.to_numpy()
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most)) - 1)
            yield batch.slice(start, end - start)
            start = end


def _describe(n: int):
    """Per text: a 128-bit digest of its shingle set, the set's size, and its tokens."""
    factors = mixed(np.arange(1, N_TOKENS + 1, dtype=np.uint64) * ODD) | np.uint64(1)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_slices(batches, "hashes"):
            value, bounds = shingle_sets(*list_values(batch.column("hashes")), n)
            full = np.diff(bounds) > 0
            starts = bounds[:-1][full]
            tokens = np.zeros((len(full), N_TOKENS), np.uint32)
            low, high = np.zeros(len(full), np.int64), np.zeros(len(full), np.int64)
            if len(starts):
                for i, f in enumerate(factors):
                    tokens[full, i] = np.minimum.reduceat(((value * f) >> np.uint64(32)).astype(np.uint32), starts)
                low[full] = np.add.reduceat(mixed(value + ODD), starts).view(np.int64)
                high[full] = np.add.reduceat(mixed(value ^ ODD), starts).view(np.int64)
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * N_TOKENS), len(full), [None, pa.py_buffer(tokens.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(low), pa.array(high), pa.array(np.diff(bounds)), packed.cast(pa.binary())],
                ["doc_id", "low", "high", "size", "tokens"],
            )

    return describe


def runs_for(recall: float, depth: int) -> int:
    """Runs after which a pair exactly at the threshold is found with chance ``recall``.

    Each split samples so many tokens that such a pair shares one of them on average, so
    the pair stays together like a branching process with one child per node.
    """
    together = 1.0
    for _ in range(depth):
        together = 1 - math.exp(-together)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def _split(threshold: float, runs: int):
    """Next nodes of each set: node, sampled position and the set's token there make a child."""
    positions = np.arange(N_TOKENS, dtype=np.uint64)
    rate = np.uint64(int(2**64 / (threshold * N_TOKENS)))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint32).reshape(-1, N_TOKENS)
            ids = batch.column("rep").to_numpy()
            if "nodes" in batch.schema.names:
                nodes, bounds = list_values(batch.column("nodes"))
                rows = np.repeat(np.arange(len(ids)), np.diff(bounds))
            else:  # the roots, one per run
                rows = np.repeat(np.arange(len(ids)), runs)
                nodes = np.tile(mixed(np.arange(1, runs + 1, dtype=np.uint64) * ODD), len(ids))
            kinds, kind = np.unique(nodes, return_inverse=True)
            for start in range(0, len(kinds), 4096):
                part = kinds[start : start + 4096]
                here = np.flatnonzero((kind >= start) & (kind < start + len(part)))
                at, chosen = np.nonzero(mixed(part[:, None] + ODD * (positions + np.uint64(1))) < rate)
                first = np.searchsorted(at, np.arange(len(part) + 1))
                count = np.diff(first)[kind[here] - start]
                row = np.repeat(here, count)
                pick = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[kind[row] - start]
                position = chosen[pick].astype(np.uint64)
                child = mixed(mixed(nodes[row] + ODD * (position + np.uint64(1))) + tokens[rows[row], chosen[pick]])
                yield pa.RecordBatch.from_arrays([pa.array(ids[rows[row]]), pa.array(child.view(np.int64))], ["rep", "node"])

    return split


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of rows with equal keys, many to a table, from rows sorted by them."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < 2000:
            continue
        rows = pa.Table.from_batches(held).combine_chunks()
        last = np.ones(rows.num_rows, bool)
        for k in keys:
            x = rows.column(k).to_numpy()
            last &= x == x[-1]
        cut = int(np.flatnonzero(~last)[-1]) + 1 if not last.all() else 0
        if cut:
            yield rows.slice(0, cut).combine_chunks()
        held = rows.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _met_before(lists: np.ndarray, before: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows ``a`` and ``b`` share a small bucket whose node is below ``before``."""
    met = np.zeros(len(a), bool)
    for i in range(lists.shape[1]):
        x = lists[a, i]
        open_ = np.flatnonzero(~met & (x < before[a]))
        if not len(open_):
            break
        met[open_] = (lists[b[open_]] == x[open_, None]).any(axis=1)
    return met


def _padded(column: pa.ChunkedArray) -> np.ndarray:
    """Sorted node lists as one matrix; the largest number fills the ends."""
    flat, bounds = list_values(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column)
    sizes = np.diff(bounds)
    out = np.full((len(sizes), max(1, sizes.max(initial=0))), np.iinfo(np.int64).max)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(bounds[:-1], sizes)] = flat.view(np.int64)
    return out


def _pairs_here(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs to compare: of one bucket, and of its two blocks where it has blocks."""
    node, low, high, block = (rows.column(k).to_numpy() for k in ("node", "low", "high", "block"))
    i = np.arange(len(node))
    for step in range(1, len(node)):
        i = i[i + step < len(node)]
        j = i + step
        same = (node[i] == node[j]) & (low[i] == low[j]) & (high[i] == high[j])
        i = i[same]  # rows are sorted by bucket, so a row past its bucket's end stays past it
        if not len(i):
            return
        j = i + step
        across = (low[i] == high[i]) | (block[i] != block[j])
        yield i[across], j[across]


def _likely(threshold: float):
    """Rows that have a partner in this bucket, judged by tokens, that they met in no earlier one."""
    # Five standard deviations of the share of equal tokens.
    least = (threshold - 5 * math.sqrt(threshold * (1 - threshold) / N_TOKENS)) * N_TOKENS

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, ["node", "low", "high"]):
            tokens = np.frombuffer(b"".join(rows.column("tokens").to_pylist()), np.uint32).reshape(-1, N_TOKENS)
            lists, before = _padded(rows.column("nodes")), rows.column("before").to_numpy()
            wanted = np.zeros(len(before), bool)
            for i, j in _pairs_here(rows):
                near = (tokens[i] == tokens[j]).sum(axis=1) >= least
                i, j = i[near], j[near]
                new = ~_met_before(lists, before, i, j)
                wanted[i[new]] = wanted[j[new]] = True
            keep = rows.filter(pa.array(wanted)).select(["rep", "node", "low", "high", "block", "before", "nodes"])
            yield from keep.to_batches()

    return likely


def _shared(sets: list[np.ndarray], cut: int = 0) -> np.ndarray:
    """Sizes of the intersections of all ``sets``, by products of incidence blocks.

    With ``cut``, of those before it with the others.
    """
    values, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    counts = np.bincount(inverse, minlength=len(values))
    column = np.cumsum(counts > 1) - 1  # shingles of a single text can't be shared
    keep = counts[inverse] > 1
    owner, column = owner[keep], column[inverse][keep]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((cut or len(sets), len(sets) - cut), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    width = min(columns, max(256, (1 << 23) // len(sets)))
    for start in range(0, columns, max(1, width)):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        total += part[: cut or None] @ part[cut:].T
    return total


def _near(shared: np.ndarray, size: np.ndarray, other: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs reach the threshold, from the sizes of their intersections and of both sets."""
    return shared >= threshold * (size[:, None] + other[None, :] - shared) - 1e-3


def _verified(threshold: float):
    """Exact links in each bucket: per linked text the smallest text that they lead to."""

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, ["node", "low", "high"]):
            node, low, high, block, rep = (rows.column(k).to_numpy() for k in ("node", "low", "high", "block", "rep"))
            lists, before = _padded(rows.column("nodes")), rows.column("before").to_numpy()
            flat, bounds = list_values(rows.column("shingles").combine_chunks())
            edge = np.flatnonzero((node[1:] != node[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])) + 1
            found, label = np.zeros(len(rep), bool), rep.copy()
            for a, b in zip([0, *edge], [*edge, len(rep)], strict=True):
                if b - a < 2:
                    continue
                shared = _shared([flat[bounds[i] : bounds[i + 1]] for i in range(a, b)])
                size = np.diff(bounds[a : b + 1])
                near = _near(shared, size, size, threshold)
                np.fill_diagonal(near, False)
                if low[a] != high[a]:
                    near &= block[a:b, None] != block[None, a:b]
                i, j = np.nonzero(np.triu(near))
                new = ~_met_before(lists, before, i + a, j + a)
                i, j = i[new] + a, j[new] + a
                found[i] = found[j] = True
                while len(i):  # the smallest text that links lead to within the bucket
                    least = np.minimum(label[i], label[j])
                    if (label[i] == least).all() and (label[j] == least).all():
                        break
                    np.minimum.at(label, i, least)
                    np.minimum.at(label, j, least)
            yield pa.RecordBatch.from_arrays([pa.array(rep[found]), pa.array(label[found])], ["src", "dst"])

    return verified


def _counted(threshold: float):
    """Each text's links to the texts of its class in one block, or in the other of two, copies included."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, ["node", "low", "high"]):
            node, low, high, block, rep, copies = (
                rows.column(k).to_numpy() for k in ("node", "low", "high", "block", "rep", "copies")
            )
            flat, bounds = list_values(rows.column("shingles").combine_chunks())
            size, links = np.diff(bounds), np.zeros(len(rep), np.int64)
            edge = np.flatnonzero((node[1:] != node[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])) + 1
            for a, b in zip([0, *edge], [*edge, len(rep)], strict=True):
                within = low[a] == high[a]
                cut = 0 if within else int((block[a:b] == low[a]).sum())
                if b - a < 2 or not within and cut in (0, b - a):
                    continue
                shared = _shared([flat[bounds[i] : bounds[i + 1]] for i in range(a, b)], cut)
                for start in range(0, len(shared), 256):
                    here = slice(a + start, a + min(start + 256, len(shared)))
                    near = _near(shared[start : start + 256], size[here], size[a + cut : b], threshold)
                    if within:
                        near[np.arange(len(near)), np.arange(start, start + len(near))] = False
                    else:
                        links[a + cut : b] += copies[here] @ near
                    links[here] += near @ copies[a + cut : b]
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(rep[some]), pa.array(links[some])], ["src", "links"])

    return counted


def _with_shingles(n: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_slices(batches, "hashes"):
            value, bounds = shingle_sets(*list_values(batch.column("hashes")), n)
            sets = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(value.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["rep", "shingles"])

    return shingles


def _is_hub(small: int) -> Column:
    """Whether a text is one of about ``small / 4`` hubs of its group of ``n``, chosen by hash."""
    return F.pmod(F.xxhash64("rep", "node"), F.lit(1 << 30)) * F.col("n") < max(1, small // 4) << 30


def _with_hubs(groups: DataFrame, small: int) -> DataFrame:
    """Rows ``(rep, node, n)`` of groups of ``n`` texts, dealt to the blocks they are compared in.

    A group of up to ``small`` texts is one block. The hubs of a larger one go to a block of
    their own and to each block of the others.
    """
    hubs = max(1, small // 4)
    large = F.col("n") > small
    blocks = F.ceil(F.col("n") / F.lit(max(1, small - hubs))).cast("int")
    block = F.when(~large, 0).when(_is_hub(small), -1).otherwise(F.pmod(F.xxhash64("rep"), blocks)).cast("int")
    placed = groups.withColumn("blocks", blocks).withColumn("block", block)
    meets = F.when(F.col("block") < 0, F.sequence(F.lit(-1), F.col("blocks") - 1)).otherwise(F.array("block"))
    return placed.select("rep", "node", "n", "block", F.when(large, -1).otherwise(0).alias("low"), F.explode(meets).alias("high"))


def _at_home(crowded: DataFrame, small: int) -> DataFrame:
    """Of rows ``(rep, node, n)`` each text's largest group, and the rows of groups' hubs; ``n`` counts what stays."""
    own = crowded.groupBy("rep").agg(F.sort_array(F.collect_list(F.struct("n", "node")), asc=False).alias("groups"))
    each = own.select("rep", F.posexplode("groups").alias("at", "group")).select("rep", "at", "group.*")
    stay = stored(each.where((F.col("at") == 0) | _is_hub(small)).select("rep", "node"), "similarity")
    return stay.join(stay.groupBy("node").agg(F.count("*").alias("n")), "node").select("rep", "node", "n")


def _outside_largest_class(groups: DataFrame, classes: DataFrame, small: int) -> DataFrame:
    """Rows ``(rep, node, n)`` dealt so that texts outside their group's largest class meet all others.

    Groups of a single class have no rows.
    """
    known = stored(
        groups.join(classes, "rep", "left").select("rep", "node", "n", F.coalesce("component", "rep").alias("class")), "similarity"
    )
    counts = known.groupBy("node", "class").agg(F.count("*").alias("texts"))
    largest = counts.groupBy("node").agg(
        F.max(F.struct("texts", "class")).alias("top"), F.sum("texts").alias("all")
    ).where("all > top.texts")
    largest = largest.select(
        "node",
        F.col("top.class").alias("largest"),
        F.ceil((F.col("all") - F.col("top.texts")) / F.lit(small)).cast("int").alias("outer"),
        F.ceil(F.col("top.texts") / F.lit(small)).cast("int").alias("inner"),
    )
    outside = F.col("class") != F.col("largest")
    spread = F.xxhash64("rep")
    block = F.when(outside, F.pmod(spread, F.col("outer"))).otherwise(F.col("outer") + F.pmod(spread, F.col("inner"))).cast("int")
    meets = F.sequence(F.lit(0), F.when(outside, F.col("outer") + F.col("inner")).otherwise(F.col("outer")) - 1)
    dealt = known.join(largest, "node").withColumn("block", block).withColumn("other", F.explode(meets))
    return dealt.select("rep", "node", "n", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def near_duplicates(
    docs: DataFrame,
    text: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99,
    depth: int = 3,
    small: int = 200,
) -> DataFrame:
    """``(doc_id, class_id, n_links)`` for every row of ``docs``.

    Two texts are linked if the Jaccard similarity of their ``n``-word shingle sets is at
    least ``threshold``. ``class_id`` is the smallest ``doc_id`` reachable over links. Equal
    sets are always linked; other pairs are found with chance ``recall`` or more each.

    ``n_links`` counts all other rows of its class that a row is linked to, copies included.

    A text of fewer than ``n`` words has one shingle. NULL texts, texts without a word
    and rows without a ``doc_id`` have no links and are classes of their own. Rows that
    share a ``doc_id`` count as one node of the link graph. Other columns are ignored.
    """
    hashed = word_hashes(docs, text)
    described = stored(
        hashed.mapInArrow(_describe(n), "doc_id long, low long, high long, size long, tokens binary"), "similarity"
    )
    real = described.where("size > 0 AND doc_id IS NOT NULL")
    members = real.groupBy("low", "high").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.max("size").alias("size"))
    members = stored(members, "similarity")
    sketch = real.select("doc_id", "low", "high", "tokens").alias("r").join(
        members.alias("m"), F.expr("r.low = m.low AND r.high = m.high AND r.doc_id = m.rep")
    )
    sketch = stored(sketch.select("rep", "copies", "m.size", "tokens").dropDuplicates(["rep"]), "similarity")

    # Split until buckets are small. Buckets of one set end here.
    runs = runs_for(recall, depth)
    split = _split(threshold, runs)
    leaves, level = None, sketch.select("rep", "tokens")
    for at in range(1, depth + 1):
        placed = stored(level.mapInArrow(split, "rep long, node long"), "similarity")
        sizes = placed.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        ended = sizes if at == depth else sizes.where(F.col("n") <= small)
        found = placed.join(ended, "node")
        leaves = found if leaves is None else leaves.unionByName(found)
        if at == depth:
            break
        large = placed.join(sizes.where(F.col("n") > small), "node").groupBy("rep").agg(F.collect_list("node").alias("nodes"))
        large = stored(large, "similarity")
        if large.isEmpty():
            break
        level = large.join(sketch.select("rep", "tokens"), "rep")
    leaves = stored(leaves, "similarity")

    nodes = leaves.where(F.col("n") <= small).groupBy("rep").agg(F.sort_array(F.collect_set("node")).alias("nodes"))
    nodes = stored(sketch.join(nodes, "rep", "left").withColumn("nodes", F.coalesce("nodes", F.array().cast("array<long>"))), "similarity")
    bucket = ["node", "low", "high"]

    def with_sets(groups: DataFrame) -> DataFrame:
        """``groups`` with the whole shingle set of each text."""
        # Keeps texts without a partner out of the shuffle.
        ids = lookup_side(stored(groups.select("rep").distinct(), "similarity"))
        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).join(
            ids.withColumnRenamed("rep", "doc_id"), "doc_id", "left_semi"
        )
        sets = word_hashes(texts, text).mapInArrow(_with_shingles(n), "rep long, shingles array<long>").dropDuplicates(["rep"])
        return groups.join(sets, "rep")

    def bucket_links(dealt: DataFrame) -> DataFrame:
        """Links within buckets, of texts whose tokens make them likely."""
        before = F.when(F.col("n") <= small, F.col("node")).otherwise(F.lit(2**63 - 1)).alias("before")
        likely = (
            dealt.select("rep", *bucket, "block", before)
            .join(nodes.select("rep", "nodes", "tokens"), "rep")
            .repartition(*bucket)
            .sortWithinPartitions(*bucket)
            .mapInArrow(_likely(threshold), "rep long, node long, low int, high int, block int, before long, nodes array<long>")
        )
        sets = with_sets(stored(likely, "similarity")).repartition(*bucket).sortWithinPartitions(*bucket)
        return stored(sets.mapInArrow(_verified(threshold), "src long, dst long"), "similarity")

    def classes_of(links: DataFrame) -> DataFrame:
        return stored(connected_components(links.select("src"), links).withColumnRenamed("src", "rep"), "similarity")

    crowded = leaves.where(F.col("n") > small)
    links = bucket_links(_with_hubs(leaves.where(F.col("n") <= small).unionByName(_at_home(crowded, small)), small))
    classes = classes_of(links)
    if not crowded.isEmpty():
        outside = stored(_outside_largest_class(crowded, classes, small), "similarity")
        if not outside.isEmpty():
            joined = classes.select(F.col("rep").alias("src"), F.col("component").alias("dst"))
            classes = classes_of(joined.unionByName(bucket_links(outside)))

    # With the classes known, links are counted within them: each block of texts meets each other once.
    known = stored(classes.join(sketch.select("rep", "copies", "size"), "rep"), "similarity")
    blocks = F.greatest(F.ceil(F.count("*") / F.lit(10 * small)), F.ceil(F.sum("size") / F.lit(1 << 20))).cast("int")
    dealt = known.join(known.groupBy("component").agg(blocks.alias("blocks")), "component")
    block, other = F.pmod(F.xxhash64("rep"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = with_sets(dealt.select("rep", F.col("component").alias("node"), "copies", "blocks"))
    met = met.select("*", block.alias("block"), other.alias("other")).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    met = met.select("rep", *bucket, "block", "copies", "shingles").repartition(*bucket).sortWithinPartitions(*bucket, "block")
    linked = met.mapInArrow(_counted(threshold), "src long, links long").groupBy("src").agg(F.sum("links").alias("links"))
    # Only sets with copies or links need looking up; every other row stands alone.
    others = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    known = (
        members.join(classes, "rep", "left")
        .join(linked, F.col("rep") == F.col("src"), "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select("low", "high", F.coalesce("component", "rep").alias("class_id"), F.greatest(others, F.lit(1)).cast("long").alias("n_links"))
    )
    joinable = (F.col("size") > 0) & F.col("doc_id").isNotNull()
    alone = described.where(~joinable).select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return (
        described.where(joinable)
        .join(stored(known, "similarity"), ["low", "high"], "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
        .unionByName(alone)
    )


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class and the number of links of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, that of the smallest id.

    Rows are told apart by all their columns, so different texts may share an id. Of fully
    equal rows one stays, also without a text.
    """
    # NULLs don't change a hash, so where they stand is hashed too.
    columns = [F.col(f"`{c}`") for c in docs.columns]
    row = F.xxhash64(*columns, *[c.isNull() for c in columns])
    classes = near_duplicates(docs.select(row.alias("doc_id"), "text")).where("n_links > 0")
    linked = stored(classes.select(F.col("doc_id").alias("_row"), "class_id").distinct(), "similarity")
    ids = docs.select(row.alias("_row"), F.col("doc_id").alias("id")).join(linked, "_row")
    first = ids.groupBy("class_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "_row"))["_row"].alias("_row"))
    gone = lookup_side(stored(linked.select("_row").join(first, "_row", "left_anti"), "similarity"))
    kept = with_row(docs, _row=row).join(gone, "_row", "left_anti")
    again = lookup_side(stored(kept.groupBy("_row").count().where("count > 1").select("_row"), "similarity"))
    # Only repeated rows are shuffled.
    once = kept.join(again, "_row", "left_anti")
    return once.unionByName(kept.join(again, "_row", "left_semi").dropDuplicates(["_row"])).select(*row_columns(docs))
