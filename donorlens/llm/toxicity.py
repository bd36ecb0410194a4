"""Toxicity prediction by a chain of linear classifiers.

Categories are predicted one after the other, and each model also sees the probabilities
of the categories before it (Read and others, "Classifier chains for multi-label
classification", 2009). Later models are trained on out-of-fold probabilities, as that
is how good the earlier ones are on new texts.

A model is a logistic regression on the set of hashed words of a text. It is fitted on
a bounded sample of labelled documents and applied to every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm.common import let, read_table, words
from donorlens.llm.models import labelled_sample

BUCKETS = 1 << 18
FOLDS = 3


def word_buckets(text: str):
    """Buckets of a text's distinct words, without case and outer punctuation."""
    plain = F.regexp_replace(F.lower(F.col(text)), r"[.,;:!?\"'()]+", "")
    return let(words(plain), lambda w: F.array_distinct(F.transform(w, lambda x: F.pmod(F.xxhash64(x), F.lit(BUCKETS)).cast("int"))))


@dataclass
class Bags:
    """Word buckets of many texts, one after the other."""

    flat: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Bags:
        return cls(np.concatenate([*[np.asarray(x, np.int64) for x in rows], np.zeros(0, np.int64)]), np.cumsum([0, *map(len, rows)]))

    def take(self, rows: np.ndarray) -> Bags:
        return Bags.of([self.flat[self.bounds[i] : self.bounds[i + 1]] for i in rows])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(weights[self.flat], dtype=np.float64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


@dataclass
class Linear:
    """A logistic regression on words and a few dense features."""

    weights: np.ndarray
    dense: np.ndarray
    bias: float

    def probability(self, bags: Bags, dense: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(bags.dot(self.weights) + dense @ self.dense + self.bias, -30, 30)))


def telling_words(bags: Bags, truth: np.ndarray, least_texts: int = 5, least_score: float = 4.0) -> np.ndarray:
    """Words whose share of positive texts is far from the average, in standard deviations.

    Rare words would otherwise let a model learn its own training texts by heart.
    ``truth`` has the value of each word's text.
    """
    seen = np.bincount(bags.flat, minlength=BUCKETS)
    positive = np.bincount(bags.flat, weights=truth, minlength=BUCKETS)
    share = truth.mean() if len(truth) else 0.0
    spread = np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    return (seen >= least_texts) & (np.abs(positive - seen * share) >= least_score * spread)


def fit_linear(bags: Bags, dense: np.ndarray, truth: np.ndarray, steps: int = 60, penalty: float = 1e-4) -> Linear:
    """Full-batch Adam on the words that tell the two values of ``truth`` apart."""
    row = np.repeat(np.arange(len(truth)), np.diff(bags.bounds))
    used = telling_words(bags, truth[row])
    model = Linear(np.zeros(BUCKETS), np.zeros(dense.shape[1]), float(np.log((truth.sum() + 1) / (len(truth) - truth.sum() + 1))))
    first, second = np.zeros(BUCKETS + len(model.dense) + 1), np.zeros(BUCKETS + len(model.dense) + 1)
    for t in range(1, steps + 1):
        error = (model.probability(bags, dense) - truth) / len(truth)
        words_ = np.bincount(bags.flat, weights=error[row], minlength=BUCKETS) * used + penalty * model.weights
        slope = np.concatenate([words_, dense.T @ error, [error.sum()]])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-4)
        model.weights -= move[:BUCKETS]
        model.dense -= move[BUCKETS:-1]
        model.bias -= move[-1]
    return model


def fit_chain(bags: Bags, truths: np.ndarray) -> list[Linear]:
    """One model per column of ``truths``, in order."""
    fold = np.random.default_rng(5).integers(FOLDS, size=len(truths))
    chain, earlier = [], np.zeros((len(truths), 0))
    for k in range(truths.shape[1]):
        truth = truths[:, k].astype(float)
        chain.append(fit_linear(bags, earlier, truth))
        if k + 1 < truths.shape[1]:
            unseen = np.zeros(len(truths))
            for f in range(FOLDS):
                inside, outside = np.flatnonzero(fold == f), np.flatnonzero(fold != f)
                model = fit_linear(bags.take(outside), earlier[outside], truth[outside])
                unseen[inside] = model.probability(bags.take(inside), earlier[inside])
            earlier = np.column_stack([earlier, unseen])
    return chain


def predict_chain(chain: list[Linear], bags: Bags) -> np.ndarray:
    """Probabilities, one column per category."""
    found = np.zeros((len(bags.bounds) - 1, 0))
    for model in chain:
        found = np.column_stack([found, model.probability(bags, found)])
    return found


def predict_categories(
    docs: DataFrame, labels: DataFrame, categories: list[str], text: str = "text", rows_per_value: int = 3000
) -> DataFrame:
    """``doc_id`` and a probability per category for every row of ``docs``.

    ``labels`` has ``doc_id`` and a 0/1 column per category, in chain order; rows with a
    NULL among them are not learned from. Up to ``rows_per_value`` rows of each value of
    the last category are. NULL and empty texts have no words and get the base rate.
    With no labels at all, probabilities are NULL.
    """
    truths = labels.select("doc_id", *[F.col(c).cast("int").alias(c) for c in categories]).dropna()
    bags = docs.select(F.col("doc_id").cast("long").alias("doc_id"), word_buckets(text).alias("words"))
    sample = labelled_sample(truths, docs.select("doc_id", text), categories[-1], rows_per_value)
    rows = sample.select("doc_id", word_buckets(text).alias("words"), *categories).toPandas().sort_values("doc_id")
    schema = "doc_id long, " + ", ".join(f"`{c}` double" for c in categories)
    if not len(rows):
        return bags.select("doc_id", *[F.lit(None).cast("double").alias(c) for c in categories])
    chain = fit_chain(Bags.of(list(rows["words"])), rows[categories].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("words")
            bounds = lists.offsets.to_numpy().astype(np.int64)
            found = predict_chain(shared.value, Bags(lists.values.to_numpy(zero_copy_only=False), bounds))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.T)], ["doc_id", *categories])

    return bags.mapInArrow(predict, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is junk and is toxic, and whether it counts as toxic."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    found = predict_categories(read_table(spark, data_dir, "documents"), labels, ["junk", "toxic"])
    return found.select(
        "doc_id", F.coalesce(F.col("toxic") >= 0.5, F.lit(False)).alias("toxic"), F.col("toxic").alias("p_toxic"), F.col("junk").alias("p_junk")
    )
