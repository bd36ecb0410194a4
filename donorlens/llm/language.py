"""Language prediction from averaged subword embeddings.

Like fastText (Joulin and others, "Bag of tricks for efficient text classification",
2017): every run of three or four bytes of the text picks an embedding by its hash, their
average goes through a linear softmax, and both are trained by stochastic gradient
descent. As everything after the average is linear, prediction adds up ready-made scores
per subword, so whole texts are cheap to read.

Scores are calibrated on documents that training didn't see: a temperature makes them
match the observed accuracy, and predictions below a limit are marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm.common import read_table
from donorlens.llm.models import labelled_sample

BUCKETS = 1 << 14
DIMENSIONS = 16
WIDTHS = (3, 4)
UNDETERMINED = "und"


def _text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column with small ASCII letters, and the row bounds."""
    kind, size = (np.int64, 8) if pa.types.is_large_string(column.type) else (np.int32, 4)
    bounds = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return raw | ((raw - 65 < 26).astype(np.uint8) << 5), bounds - bounds[0]


def subwords(raw: np.ndarray, width: int) -> np.ndarray:
    """The bucket of the run of ``width`` bytes that starts at each byte but the last few."""
    if len(raw) < width:
        return np.zeros(0, np.int64)
    code = np.zeros(len(raw) - width + 1, np.uint32)
    for k in range(width):
        code = (code << np.uint32(8)) | raw[k : len(raw) - width + 1 + k]
    return ((code * np.uint32(2654435761)) >> np.uint32(32 - 14)).astype(np.int64)


@dataclass
class LanguageModel:
    """``table`` holds each subword's score per language."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total, count = np.zeros((len(bounds) - 1, len(self.languages))), np.zeros(len(bounds) - 1)
        for width in WIDTHS:
            size = np.maximum(np.diff(bounds) - width + 1, 0)
            full = np.flatnonzero(size)
            if not len(full):
                continue
            codes = subwords(raw, width)
            # Runs across two texts lie between one text's last start and the next text.
            edges = np.stack([bounds[full], bounds[full] + size[full]], axis=1).ravel()
            last = edges[-1] >= len(codes)
            for k in range(len(self.languages)):
                total[full, k] += np.add.reduceat(self.table[k][codes], edges[:-1] if last else edges)[::2]
            count += size
        return total / np.maximum(count, 1)[:, None] + self.bias

    def scores(self, logits: np.ndarray) -> np.ndarray:
        x = logits / self.temperature
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)


def _bag(text: str) -> np.ndarray:
    raw, _ = _text_bytes(pa.array([text]))
    found = np.concatenate([subwords(raw, w) for w in WIDTHS])
    return np.bincount(found, minlength=BUCKETS).astype(np.float32) / max(1, len(found))


def train_language_model(texts: list[str], labels: list[str], epochs: int = 12, rate: float = 8.0) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the texts, and calibrate on the rest."""
    languages = sorted(set(labels))
    random = np.random.default_rng(3)
    order = random.permutation(len(texts))
    held = order[: len(order) // 5] if len(order) >= 50 else order
    train = order[len(order) // 5 :] if len(order) >= 50 else order
    bags = np.stack([_bag(x) for x in texts])
    target = np.eye(len(languages), dtype=np.float32)[[languages.index(x) for x in labels]]
    embedding = random.normal(0, 1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        shuffled = random.permutation(train)
        for i in range(0, len(shuffled), 32):
            x, y = bags[shuffled[i : i + 32]], target[shuffled[i : i + 32]]
            hidden = x @ embedding
            raw = hidden @ softmax + bias
            p = np.exp(raw - raw.max(axis=1, keepdims=True))
            error = (p / p.sum(axis=1, keepdims=True) - y) / len(x)
            back = error @ softmax.T
            softmax -= step * hidden.T @ error
            bias -= 0.1 * step * error.sum(axis=0)
            embedding -= 50 * step * x.T @ back
    model = LanguageModel(languages, np.ascontiguousarray((embedding @ softmax).T), bias)
    logits = bags[held] @ model.table.T + bias
    truth = target[held].argmax(axis=1)

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.scores(logits)[np.arange(len(held)), truth] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    scores = model.scores(logits)
    right = scores.argmax(axis=1) == truth
    best = np.sort(scores.max(axis=1))
    # The lowest limit at which 99 of 100 accepted predictions are right.
    accurate = [x for x in best if right[scores.max(axis=1) >= x].mean() >= 0.99]
    model.least_score = float(accurate[0]) if accurate else 1.0
    return model


def fit_on_documents(docs: DataFrame, rows_per_language: int = 400) -> LanguageModel | None:
    """A model learned from ``text`` and ``lang`` of up to ``rows_per_language`` rows a language.

    None if no row has both.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    rows = labelled_sample(labelled.select("doc_id", "lang"), labelled.select("doc_id", "text"), "lang", rows_per_language)
    rows = rows.select("text", "lang", "doc_id").toPandas().sort_values("doc_id")
    return train_language_model(list(rows["text"]), list(rows["lang"])) if len(rows) else None


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``(doc_id, lang_pred, score, accepted)`` of every row, from its whole text alone.

    NULL texts and texts without a letter are ``und`` with score 0, as is everything when
    there was nothing to learn from. ``accepted`` tells whether the score reaches the
    calibrated limit.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*(model.languages if model else []), UNDETERMINED], object)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                known = part.column("letters").to_numpy(zero_copy_only=False).astype(bool) & (model is not None)
                best, score = np.full(len(known), len(names) - 1), np.zeros(len(known))
                if known.any():
                    scores = model.scores(model.logits(*_text_bytes(part.column("text"))))
                    best, score = np.where(known, scores.argmax(axis=1), best), np.where(known, scores.max(axis=1), 0)
                accepted = known & (score >= (model.least_score if model else 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)],
                    ["doc_id", "lang_pred", "score", "accepted"],
                )

    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), text.rlike(r"\p{L}").alias("letters")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of them, chosen by id, is never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    predicted = predict_language(docs, fit_on_documents(docs.where(~held_out)))
    return predicted.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")
