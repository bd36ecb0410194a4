"""Removal of passages that a document with a smaller id has already.

A passage is any string of ``WINDOW`` bytes. Texts are grouped into blocks of a few
megabytes. Each window of a text is represented by its anchor: of the ``GRAM``-byte strings
in it, the one with the smallest hash. Equal windows have equal anchors, so:

1. Blocks send the hashes of their anchors, each once, and learn which occur in two documents.
2. They cut the text around such anchors into pieces and send each distinct piece to the
   shard of its anchor, with its places in the block.
3. A shard sorts the suffixes of its pieces (see ``suffixes``). Neighbours that share
   ``WINDOW`` bytes are the same passage, which belongs to the smallest document id.
4. Blocks hear which places hold passages of smaller ids, and remove them.

Copies within a block travel as one piece, so a text that a third of all documents share
reaches a shard once per block. An anchor that occurs in more than ``MANY_BLOCKS`` blocks
would draw too many different pieces into one shard; its windows are sent one by one
instead, each to the shard of its own hash.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm.common import read_table
from donorlens.llm.suffixes import same_prefix, suffix_array

WINDOW = 50
GRAM = 24
# Pieces hold at most this many windows, which bounds runs of one byte in a shard.
PIECE_WINDOWS = 64
SLICE_BYTES = 1 << 18
NO_ID = (1 << 63) - 1
# What a block says about its pieces: anchor, smallest and largest document id, size, and places.
PIECE_LISTS = {"anchor": "int", "first": "long", "last": "long", "size": "int", "count": "int", "places": "int"}


@dataclass(frozen=True)
class Sizes:
    """Bytes of text per block, per group of anchor hashes and per shard, and ``many_blocks``."""

    block: int = 4 << 20
    hashes: int = 64 << 20
    shard: int = 4 << 20
    many_blocks: int = 4096


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 47-bit hash of the ``GRAM`` bytes at each place."""
    part, factor, length = data.astype(np.uint64) + np.uint64(1), np.array([0x9E3779B97F4A7C15], np.uint64), 1
    value, done = np.zeros(len(data) + 1, np.uint64), 0
    # Hashes of 1, 2, 4.. bytes; those whose lengths add up to GRAM are joined.
    while done < GRAM:
        if GRAM & length:
            rest = part[done:]
            value, done = value[: len(rest)] * factor + rest, done + length
        part, factor, length = part[:-length] * factor + part[length:], factor * factor, 2 * length
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((value ^ (value >> np.uint64(32))) >> np.uint64(17)).astype(np.int64)


def smallest_of(value: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        value, done = np.minimum(value[:-done], value[done:]), 2 * done
    return np.minimum(value[: len(value) - width + done], value[width - done :]) if done < width else value


@dataclass(frozen=True)
class Block:
    """The texts of a block in order of id: ``data[bounds[i]:bounds[i+1]]`` belongs to ``ids[i]``."""

    ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Block:
        rows = rows.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
        data = b"".join(rows["text"].to_pylist())
        bounds = np.concatenate([[0], np.cumsum(pc.binary_length(rows["text"]).to_numpy())]).astype(np.int64)
        return cls(rows["id"].to_numpy(), np.frombuffer(data, np.uint8), bounds)

    def document(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, place, side="right") - 1

    def pieces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, number of windows and anchor hash of each stretch of windows with one anchor."""
        found = [self._pieces_from(a) for a in range(0, len(self.data) - WINDOW + 1, SLICE_BYTES)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3

    def _pieces_from(self, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        anchor = smallest_of(gram_hashes(self.data[at : at + SLICE_BYTES + WINDOW - 1]), WINDOW - GRAM + 1)
        n = len(anchor)
        # Windows that start in the last bytes of a text would reach into the next one.
        ends = self.bounds[np.searchsorted(self.bounds, at, side="right") : np.searchsorted(self.bounds, at + n + WINDOW)] - at
        crossing = np.zeros(n + 1, np.int64)
        np.add.at(crossing, np.clip(ends - WINDOW + 1, 0, n), 1)
        np.add.at(crossing, np.clip(ends, 0, n), -1)
        crossing = np.cumsum(crossing[:-1]) > 0
        cut = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (crossing[1:] != crossing[:-1])))
        windows = np.diff(np.append(cut, n))
        inside = ~crossing[cut]
        cut, windows = cut[inside], windows[inside]
        parts = -(-windows // PIECE_WINDOWS)
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(cut, parts) + part * PIECE_WINDOWS
        return start + at, np.minimum(np.repeat(cut + windows, parts) - start, PIECE_WINDOWS), anchor[start]


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def _flat(table: pa.Table, *columns: str) -> list[np.ndarray]:
    """The lists of each column one after another."""
    return [pc.list_flatten(table[c]).to_numpy() for c in columns]


def _binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _packed(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Hashes of 48 bits in 6 bytes each."""
    return _binaries(hashes.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :6], 6 * bounds).cast(pa.binary())


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 6)
    return np.pad(data, ((0, 0), (0, 2))).view("<i8").ravel()


def _grouped(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order by ``key`` and the start of each group in it."""
    order = np.argsort(key, kind="stable")
    return order, np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1])[: len(key)])


def _ask(groups: int) -> Callable[[pa.Table], pa.Table]:
    """The anchors of a block, each once: twice the hash, plus 1 if two of its documents have it."""

    def ask(rows: pa.Table) -> pa.Table:
        block = Block.of(rows)
        start, _, anchor = block.pieces()
        order, first = _grouped(anchor)
        document = block.document(start)[order]
        last = np.append(first[1:], len(order)) - 1
        hashes = 2 * anchor[order][first] + (document[first] != document[last])
        by_group, first = _grouped((hashes >> 1) % groups)
        hashes, bounds = hashes[by_group], np.append(first, len(hashes))
        group = (hashes[first] >> 1) % groups
        number = np.repeat(rows["block"][0].as_py(), len(first))
        return pa.table({"group": pa.array(group), "block": pa.array(number, pa.int64()), "hashes": _packed(hashes, bounds)})

    return ask


def _answer(many_blocks: int) -> Callable[[pa.Table], pa.Table]:
    """Which anchors of each block occur in two documents; plus 1 if in very many blocks."""

    def answer(rows: pa.Table) -> pa.Table:
        row = np.repeat(np.arange(rows.num_rows), pc.binary_length(rows["hashes"]).to_numpy() // 6)
        packed = _unpacked(rows["hashes"])
        order, first = _grouped(packed >> 1)
        size = np.diff(np.append(first, len(order)))
        wanted = (size > 1) | (np.maximum.reduceat(packed[order] & 1, first) > 0)
        kept = np.zeros(len(packed), bool)
        kept[order] = np.repeat(wanted, size)
        many = np.zeros(len(packed), np.int64)
        many[order] = np.repeat(size > many_blocks, size)
        reply = (packed >> 1 << 1) + many
        bounds = np.append(0, np.cumsum(np.bincount(row[kept], minlength=rows.num_rows)))
        return pa.table({"block": rows["block"], "hashes": _packed(reply[kept], bounds)})

    return answer


def _cut(shards: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The distinct pieces of a block around anchors that other documents have."""

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block.of(rows)
        packed = np.sort(_unpacked(answers["hashes"]))
        start, windows, anchor = block.pieces()
        at = np.minimum(np.searchsorted(packed >> 1, anchor), max(len(packed) - 1, 0))
        wanted = (packed[at] >> 1 == anchor) if len(packed) else np.zeros(len(anchor), bool)
        start, windows, anchor, many = start[wanted], windows[wanted], anchor[wanted], (packed[at[wanted]] & 1) > 0
        # Very frequent anchors: single windows.
        times = np.where(many, windows, 1)
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        start, windows = np.repeat(start, times) + step, np.repeat(np.where(many, 1, windows), times)
        anchor, many = np.repeat(anchor, times), np.repeat(many, times)

        size = windows + WINDOW - 1
        bounds = np.append(0, np.cumsum(size))
        text = block.data[np.repeat(start - bounds[:-1], size) + np.arange(bounds[-1])]
        encoded = _binaries(text, bounds).dictionary_encode()
        order, first = _grouped(encoded.indices.to_numpy())
        last = np.append(first[1:], len(order)) - 1
        ids = block.ids[block.document(start)][order]
        anchor, many = anchor[order][first], many[order][first]
        for i in np.flatnonzero(many):
            anchor[i] = zlib.crc32(encoded.dictionary[i].as_buffer())

        # One row a shard: its pieces as text and lists.
        by_shard, begin = _grouped(anchor % shards)
        bounds = np.append(begin, len(by_shard))
        count = (last - first + 1)[by_shard]
        spread = np.append(0, np.cumsum(count))
        places = start[order][np.repeat(first[by_shard] - spread[:-1], count) + np.arange(spread[-1])]
        pieces = encoded.dictionary.take(pa.array(by_shard))
        sizes = pc.binary_length(pieces).to_numpy()
        text = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
        columns = {
            "shard": pa.array((anchor % shards)[by_shard][begin]),
            "block": pa.array(np.repeat(rows["block"][0].as_py(), len(begin)), pa.int64()),
            "anchor": _lists((anchor[by_shard] & 0x7FFFFFFF).astype(np.int32), bounds),
            "first": _lists(ids[first][by_shard], bounds),
            "last": _lists(ids[last][by_shard], bounds),
            "size": _lists(sizes.astype(np.int32), bounds),
            "count": _lists(count.astype(np.int32), bounds),
            "places": _lists(places.astype(np.int32), spread[bounds]),
            "text": pa.array([pa.compress(text[a:b], "zstd", asbytes=True) for a, b in pairwise(np.append(0, np.cumsum(sizes))[bounds])], pa.binary()),
        }
        return pa.table(columns)

    return cut


def _owners(pieces: pa.Array, anchor: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that has each window of distinct ``pieces``, and where each piece's windows start."""
    size = pc.binary_length(pieces).to_numpy().astype(np.int64)
    windows = size - WINDOW + 1
    bounds = np.append(0, np.cumsum(windows))
    smallest = np.repeat(owner, windows)
    order, first = _grouped(anchor)
    group_size = np.diff(np.append(first, len(order)))
    # A piece that is alone with its anchor shares no window with another one.
    shared = np.sort(order[np.repeat(group_size > 1, group_size)])
    if len(shared):
        data = np.frombuffer(b"\0".join([*pieces.take(pa.array(shared)).to_pylist(), b""]), np.uint8)
        length = size[shared] + 1
        begin = np.cumsum(length) - length
        # The window that starts at each byte, or -1 in the last bytes of a piece.
        window = np.full(len(data), -1, np.int64)
        inside = np.arange(windows[shared].sum()) - np.repeat(np.cumsum(windows[shared]) - windows[shared], windows[shared])
        window[np.repeat(begin, windows[shared]) + inside] = np.repeat(bounds[shared], windows[shared]) + inside
        text = data.astype(np.int16) + 1
        text[begin + length - 1] = 0
        suffixes = suffix_array(text)
        suffixes = suffixes[window[suffixes] >= 0]
        passage = np.flatnonzero(~same_prefix(data, suffixes, WINDOW))
        found = window[suffixes]
        least = np.minimum.reduceat(smallest[found], passage)
        smallest[found] = np.repeat(least, np.diff(np.append(passage, len(found))))
    return smallest, bounds


def _judge(rows: pa.Table) -> pa.Table:
    """For each block, the runs of windows that a smaller id may have: start, length and that id."""
    anchors, firsts, lasts, size, count, places = _flat(rows, "anchor", "first", "last", "size", "count", "places")
    lengths = [int(x.values.to_numpy().sum()) for x in rows["size"]]
    text = b"".join(pa.decompress(t.as_buffer(), n, "zstd", asbytes=True) for t, n in zip(rows["text"], lengths, strict=True))
    encoded = _binaries(np.frombuffer(text, np.uint8), np.append(0, np.cumsum(size))).dictionary_encode()
    piece = encoded.indices.to_numpy().astype(np.int64)
    anchor = np.zeros(len(encoded.dictionary), np.int64)
    anchor[piece] = anchors
    owner = np.full(len(anchor), NO_ID)
    np.minimum.at(owner, piece, firsts)
    smallest, bounds = _owners(encoded.dictionary, anchor, owner)
    changes = np.append(True, smallest[1:] != smallest[:-1])
    changes[bounds[:-1]] = True
    run = np.flatnonzero(changes)
    length = np.diff(np.append(run, len(smallest)))
    first_run = np.searchsorted(run, bounds)

    # Every place of every piece, then every run of its piece there.
    place_piece, last = np.repeat(piece, count), np.repeat(lasts, count)
    row = np.repeat(np.repeat(np.arange(rows.num_rows), pc.list_value_length(rows["size"]).to_numpy()), count)
    runs = np.diff(first_run)[place_piece]
    at = np.repeat(first_run[place_piece] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
    place_piece, last, row, places = (np.repeat(x, runs) for x in (place_piece, last, row, places))
    late = smallest[run[at]] < last
    at, row = at[late], row[late]
    start = places[late] + run[at] - bounds[place_piece[late]]
    edges = np.searchsorted(row, np.arange(rows.num_rows + 1))
    lists = [_lists(x, edges) for x in (start.astype(np.int32), length[at].astype(np.int32), smallest[run[at]])]
    return pa.table([rows["block"], *lists], ["block", "start", "windows", "owner"])


def _remove(rows: pa.Table, verdicts: pa.Table) -> pa.Table:
    """Each text of a block without the bytes that belong to smaller ids."""
    block = Block.of(rows)
    change = np.zeros(len(block.data) + 1, np.int64)
    start, windows, owner = _flat(verdicts, "start", "windows", "owner")
    late = block.ids[block.document(start)] > owner
    np.add.at(change, start[late], 1)
    np.add.at(change, (start + windows)[late] + WINDOW - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    opens = gone & np.append(True, ~gone[:-1])[: len(gone)]
    full = block.bounds[:-1][np.diff(block.bounds) > 0]
    opens[full] = gone[full]
    removed, spans = (np.append(0, np.cumsum(x))[block.bounds] for x in (gone, opens))
    kept = np.diff(block.bounds) - np.diff(removed)
    offsets = np.append(0, np.cumsum(kept))
    texts = _binaries(block.data[~gone], offsets)
    ids = pa.array(block.ids, mask=block.ids == NO_ID)
    values = [ids, *[pa.array(np.diff(v)) for v in (block.bounds, removed, spans)], texts.cast(pa.binary())]
    return pa.table(values, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, sizes: Sizes = Sizes()) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``, one row per row of ``docs``.

    Every byte goes that is part of a ``WINDOW``-byte string which also starts in a document
    with a smaller ``doc_id``; ``kept`` holds the others, ``n_spans`` counts removed runs. A
    NULL text is empty. A NULL id is greater than all others. Rows with equal ids don't
    affect each other. Other columns are not returned.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, groups, shards = (max(1, math.ceil(total / size)) for size in (sizes.block, sizes.hashes, sizes.shard))
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        text.alias("text"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"),
    )
    asked = texts.groupBy("block").applyInArrow(_ask(groups), "group long, block long, hashes binary")
    answers = asked.groupBy("group").applyInArrow(_answer(sizes.many_blocks), "block long, hashes binary")
    lists = ", ".join(f"{c} array<{t}>" for c, t in PIECE_LISTS.items())
    pieces = (
        texts.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(_cut(shards), f"shard long, block long, {lists}, text binary")
    )
    verdicts = pieces.groupBy("shard").applyInArrow(_judge, "block long, start array<int>, windows array<int>, owner array<long>")
    return (
        texts.groupBy("block")
        .cogroup(verdicts.groupBy("block"))
        .applyInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
