"""Suffix arrays and repeated passages against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from donorlens.llm import repeats, suffixes


def without_repeats(rows):
    """Every 50-byte string belongs to the smallest id that has it."""
    key = [(2**63 if i is None else i, (t or "").encode()) for i, t in rows]
    owner = {}
    for i, data in key:
        for p in range(len(data) - 49):
            s = data[p : p + 50]
            owner[s] = min(owner.get(s, i), i)
    out = []
    for (i, data), (doc_id, _) in zip(key, rows, strict=True):
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if owner[data[p : p + 50]] < i:
                gone[p : p + 50] = b"\1" * 50
        spans = sum(1 for p, g in enumerate(gone) if g and not (p and gone[p - 1]))
        out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    words = ["of", "the", "é", "ñandú", "a", "long", "history", "city", "  ", "\n", "district", "0", "river", "日本"]
    prose = [" ".join(r.choice(words) + r.choice(["", "s", "x"]) for _ in range(r.randrange(5, 300))) for _ in range(60)]
    found = [(i * 7 % 61, t) for i, t in enumerate(prose)]
    passage = prose[0][:200]
    found += [(100 + i, prose[i][: 40 + i] + passage[i:] + prose[i + 1][i:]) for i in range(20)]
    found += [(200 + i, prose[5]) for i in range(30)] + [(300, "a" * 3000), (301, "b" + "a" * 700), (302, "ab" * 400), (303, "a" * 49)]
    return found + [(400, None), (401, ""), (None, prose[7]), (None, prose[7]), (500, prose[2] + prose[2]), (500, prose[2]), (-4, prose[9])]


@pytest.mark.parametrize(
    "sizes",
    [repeats.Sizes(), repeats.Sizes(block=9000, hashes=30000, shard=20000), repeats.Sizes(block=9000, shard=20000, many_blocks=2)],
    ids=["one block", "many blocks", "frequent anchors"],
)
def test_repeats_match_brute_force(spark, rows, sizes):
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, block long, n_bytes long")
    got = [(r[0], r[1], r[2], r[3], bytes(r[4])) for r in repeats.remove_repeats(docs, sizes).collect()]
    assert sorted(got, key=repr) == without_repeats(rows)


def test_repeats_of_an_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_arrays_match_sorting():
    r = np.random.default_rng(0)
    for _ in range(200):
        strings = [bytes(r.integers(97, 97 + r.integers(1, 5), r.integers(1, 40)).astype(np.uint8)) for _ in range(r.integers(1, 8))]
        data = b"".join(s + b"\0" for s in strings + strings[:2])
        found = [data[i : data.index(b"\0", i)] for i in suffixes.suffix_array(np.frombuffer(data, np.uint8).astype(np.int16))]
        assert found == sorted(data[i : data.index(b"\0", i)] for i in range(len(data)) if data[i])
