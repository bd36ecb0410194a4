"""Quality rules, near duplicates, leaks, mixing and recurring lines against plain Python.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from donorlens.llm import decontamination, line_templates, mixing, quality, similarity, text_classes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, item_id long"


def prose(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return [r.choice("the of and to in".split()) if r.random() < 0.4 else f"w{r.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, exact and near copies, and odd rows."""
    rows = [(i, " ".join(prose(i, 120)), "en", f"s{i % 3}", 1) for i in range(20)]
    for i in range(20, 32):  # near copies of document 3: one word changed each
        w = prose(3, 120)
        w[i * 3] = "changed"
        rows.append((i, " ".join(w), "en", None, None))
    rows += [(40, rows[5][1], "en", "s1", 1), (41, rows[5][1], None, "s1", 1), (42, "few words", "xx", "s2", 1)]
    rows += [(43, "few words", "de", "s2", 1), (44, "", "en", "s0", 1), (45, None, None, None, None), (None, "a b", "en", "s0", 1)]
    rows += [(46, "again and again " * 50, "en", "s0", 1), (47, "#$% &&& *** " * 40 + "é x", "fr", "s0", 1), (48, "a" * 200_000, "en", "s0", 1)]
    return spark.createDataFrame(rows + [rows[7]], SCHEMA)


def test_quality_counts(docs):
    measured = quality.measure_documents(docs)
    for row in quality.judge_documents(measured).collect():
        text = row["text"] or ""
        w = WORD.findall(text)
        windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        q = row["quality"]
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert (q.n_symbols, q.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert q.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
        assert q.kept <= (not q.base_failed)
        if row["doc_id"] in range(32):
            assert q.kept


def test_near_duplicates_match_brute_force(docs):
    rows = [(r["doc_id"], WORD.findall(r["text"] or "")) for r in docs.collect()]
    sets = [(d, {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}) for d, w in rows if w and d is not None]
    links = Counter()
    for i, (a, x) in enumerate(sets):
        for b, y in sets[i + 1 :]:
            if len(x & y) >= 0.8 * len(x | y):
                links[a] += 1
                links[b] += 1
    for small in (200, 4):  # the near copies of document 3 fit into a bucket, or don't
        found = similarity.near_duplicates(docs, small=small)
        assert found.count() == docs.count()
        got = {r["doc_id"]: r for r in found.collect()}
        counted = {d: r["n_links"] for d, r in got.items() if d != 7 and r["n_links"]}
        assert counted == {d: n for d, n in links.items() if d != 7}
        assert {got[i]["class_id"] for i in (3, *range(20, 32))} == {3}
        assert {got[i]["class_id"] for i in (5, 40, 41)} == {5}


def test_text_classes_match_near_duplicates(docs):
    F = similarity.F
    texts = docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("doc_id"), "text").distinct()
    expected = {r["doc_id"]: r["class_id"] for r in similarity.near_duplicates(texts).collect() if r["n_links"]}
    found = text_classes.text_classes(docs)
    assert {r["text_id"]: r["class_id"] for r in found.collect()} == expected and len(expected) == 13


def test_large_buckets_keep_every_class(spark):
    """Chains of edits, whose ends aren't linked to each other, in buckets far above their limit."""
    rows = []
    for chain in range(3):
        w = prose(200 + chain, 150)
        for step in range(40):
            rows.append((len(rows), " ".join(w)))
            w[(step * 7) % 150] = f"edit{chain}-{step}"
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split() for _, t in rows)]
    found = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            if found[i] != found[j] and len(x & sets[j]) >= 0.8 * len(x | sets[j]):
                a, b = sorted((found[i], found[j]))
                found = [a if c == b else c for c in found]
    got = similarity.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), small=8).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == dict(enumerate(found))


def test_texts_of_large_classes_count_all_links(spark):
    """Made-up near copies, far more than a bucket or a block takes, some of them too far apart for a link."""
    r, rows = random.Random(5), []
    for _ in range(90):
        w = prose(300, 150)
        for at in r.sample(range(150), r.randrange(5)):
            w[at] = f"other{r.randrange(3)}"
        rows.append((len(rows), " ".join(w)))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split() for _, t in rows)]
    links = {i: sum(len(x & y) >= 0.8 * len(x | y) for y in sets) - 1 for i, x in enumerate(sets)}
    got = similarity.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), small=3).collect()
    assert {r["doc_id"]: r["n_links"] for r in got} == links
    assert len(set(links.values())) > 2


def test_one_document_of_each_class_stays(spark, docs):
    kept = [r["doc_id"] for r in similarity.keep_one_of_each(spark, docs, "").select("doc_id").collect()]
    assert {3, 5, 42, 44, 45, None} <= set(kept)
    assert not {20, 31, 40, 41, 43} & set(kept)
    assert kept.count(7) == 1


def test_texts_that_share_an_id_are_judged_apart(spark, docs):
    copy, own = " ".join(prose(3, 120)), " ".join(prose(90, 120))
    more = docs.union(spark.createDataFrame([(50, copy, "en", "s0", 1), (50, own, "en", "s0", 1), (51, None, "en", "s0", 1), (51, None, "en", "s0", 1)], SCHEMA))
    kept = similarity.keep_one_of_each(spark, more, "").where("doc_id >= 50").collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [(50, own), (51, None)]


def test_leaks_with_edits(spark, docs):
    item = prose(99, 30)
    edited = item[:8] + ["new"] + item[9:20] + item[21:]
    bad = " ".join(item[:15] + [f"z{i}" for i in range(15)])
    texts = [" ".join(prose(50, 40) + edited + prose(51, 40)), "X, " + " ".join(item).upper() + "!", bad, None]
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "the of"), (3, None), (None, "x " * 20)], "item_id long, text string")
    found = decontamination.find_leaks(docs.select("doc_id", "text").union(more), bench)
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found.collect()) == [(100, 1, 2), (101, 1, 0)]
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


def test_edit_distance():
    item, window = np.array([1, 2, 3, 4], np.uint64), np.array([[9, 1, 3, 4, 9], [1, 2, 3, 4, 5]], np.uint64)
    distance, end = decontamination.edit_distances(item, window)
    assert distance.tolist() == [1, 0] and end.tolist() == [4, 4]


def test_windows_within_reach_share_enough_words():
    random_ = np.random.default_rng(0)
    for size in (1, 5, 12):
        item, windows = random_.integers(4, size=size).astype(np.uint64), random_.integers(6, size=(2000, size + 4)).astype(np.uint64)
        distance, _ = decontamination.edit_distances(item, windows)
        assert (decontamination.shared_words(item, windows) >= size - distance).all()


def test_mix_reaches_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    assert all(r["mix_size"] == len(WORD.findall(r["text"] or "")) for r in rows)
    sources = {r["source"]: (r["mix_source_size"], r["mix_target"]) for r in rows}
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * sum(s for s, _ in sources.values()))
    for source, (size, target) in sources.items():
        taken = sum(r["mix_copies"] * r["mix_size"] for r in rows if r["source"] == source)
        assert target <= 2 * size and abs(taken - target) <= max(r["mix_size"] for r in rows if r["source"] == source)
    again = mixing.mix_sources(docs.repartition(3)).collect()
    key = lambda r: (str(r["doc_id"]), r["mix_copies"])
    assert sorted(map(key, rows)) == sorted(map(key, again))


def test_recurring_lines(spark):
    names = ["Ann", "Bob", "Cyd", "Dee"]
    rows = [(i, f"Own words of text {'abcd'[i] * 3} {'efgh'[i] * 3} {'ijkl'[i] * 3} {'mnop'[i] * 3} here\nPlease call {n} at our office {i}\nfoot {i}") for i, n in enumerate(names)]
    rows += [(9, None), (None, ""), (10, "Please call the police right now or never")]
    found = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), depth=2).collect()}
    for i in range(4):
        assert found[i]["dropped_lines"] == 1 and found[i]["text"] == "\n".join(rows[i][1].split("\n")[::2])
    assert found[9]["text"] is None and found[None]["text"] == "" and found[10]["dropped_lines"] == 0


def test_templates_share_a_leaf_with_prose(spark):
    names = ["Ann", "Bob", "Cyd", "Dee"]
    lines = [f"Please call our agent {n} at the office" for n in names] + [f"Please call our shop before {n} comes home" for n in names]
    # Prose of the same length and start; Dee is a common word in it.
    lines += [f"Please call our {'abcdefghijkl'[i] * 3} Dee {'mnopqrstuvwx'[i] * 3} {'ABCDEFGHIJKL'[i] * 3} {'MNOPQRSTUVWX'[i] * 3}" for i in range(12)]
    lines[8:] = [x.replace(" Dee ", " ").replace("our ", "our own ") if i % 2 else x for i, x in enumerate(lines[8:])]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert {r["doc_id"] for r in found.collect() if r["dropped_lines"]} == set(range(8))


def test_a_line_needs_one_template_only(spark):
    # Every line follows the templates of all others, which differ in one word each.
    words = [f"{'abcdefghij'[i] * 4} {'klmnopqrst'[i] * 4}" for i in range(10)]
    lines = [f"{w} stands before some of the very same words of this line" for w in words for _ in range(3)]
    lines += ["aaaa llll stands before some of the very same words of this line", "bbbb kkkk stands before some of the very same words of this line"]
    inside = spark.createDataFrame([(1, i, i, 0, x) for i, x in enumerate(lines)], "leaf long, row long, class long, at int, line string")
    found = line_templates.follow_templates(inside, 3, 3, 0.75)
    assert sorted(r["row"] for r in found.collect()) == list(range(len(lines)))
    joins = [x for x in found._jdf.queryExecution().optimizedPlan().toString().split("\n") if "array_intersect" in x]
    assert joins and all("Join LeftSemi" in x for x in joins)


def test_prose_that_starts_alike_stays(spark):
    lines = ["It was a dark night", "It was a long road", "It was a quiet house", "It was a dark road to the long house", "It was a long night in the old town"]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert not [r for r in found.collect() if r["dropped_lines"]]


def test_lines_of_copies_stay(spark):
    text = "\n".join(" ".join(prose(seed, 40)) for seed in range(60, 64))
    rows = [(i, text) for i in range(4)] + [(4, text + " end"), (5, "end " + text), (None, text)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r["dropped_lines"] for r in found.collect()] == [0] * 7


def test_short_lines_recur_word_for_word(spark):
    rows = [(i, f"All rights reserved.\n\nPart {i}\n" + " ".join(prose(70 + i, 40))) for i in range(4)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {i: t.split("\n", 1)[1] for i, t in rows}


def test_long_lines_recur_from_two_documents_on(spark):
    shared, numbers = " ".join(prose(80, 60)), [" ".join(str(i * k) for k in range(100, 160)) for i in (1, 2)]
    rows = [(i, "\n".join([" ".join(prose(81 + i, 90)), shared, numbers[i], "A short line of both texts"])) for i in range(2)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {i: t.replace(shared + "\n", "") for i, t in rows}


@pytest.mark.parametrize(
    "job",
    [
        lambda d: quality.judge_documents(quality.measure_documents(d)),
        similarity.near_duplicates,
        mixing.mix_sources,
        line_templates.drop_recurring_lines,
    ],
)
def test_empty_tables(docs, job):
    assert job(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "stage", [quality.keep_good_documents, similarity.keep_one_of_each, mixing.take_source_mix, lambda _, d, __: line_templates.drop_recurring_lines(d)]
)
def test_columns_named_like_helpers_pass_through(spark, docs, stage):
    names = "quality _lang _words _failed _row row size key source_size target epochs cut mix_size mix_copies _copy _source _gone class_id n_links a.b".split()
    odd = docs.where("doc_id < 20").select("*", *[similarity.F.concat(similarity.F.lit(n), "doc_id").alias(n) for n in names])
    found = stage(spark, odd, "").collect()
    assert found
    assert all(r[n] == f"{n}{r['doc_id']}" for r in found for n in names)
