"""Token ids of a corpus in ORC files.

Documents are dealt to files by ranges of their id and lie in ascending order. ORC
writes the ids in stripes with integer run-length encoding, keeps minima and maxima for
every row group, and a Bloom filter on the document id. Spark reads the stripes of a
file in parallel and skips files, stripes and row groups that can't hold a wanted id.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlens.llm.common import read_table
from donorlens.session import new_work_dir

END_ID = 0
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
}
# Text whose different words are encoded once, and words that are encoded as one text:
# much longer texts take longer per word.
TEXT_BYTES_AT_ONCE = 16 << 20
WORDS_AT_ONCE = 100
IDS_AT_ONCE = 1 << 20
# White space outside ASCII's space, tab and line ends.
ODD_SPACE = r"[\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


class WordEncoder:
    """Encodes whole texts by encoding each of their different words once.

    A byte-level BPE splits text before it merges bytes: a space belongs to the word after
    it, other white space stands alone, and a stop ends a word. Cut at such places, a text
    can be encoded piece by piece. Different pieces are encoded many together; every id
    stands for a known number of bytes, which tells the pieces' ids apart again.
    """

    _loaded: dict[str, WordEncoder] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
        # Texts that can't be cut by simple rules, and pieces that can't be encoded with others.
        self.whole = "|".join([*added, rf"[\s\x0B]{ODD_SPACE}", rf"{ODD_SPACE}[\s\x0B]", ODD_SPACE + "{2}"])
        self.alone = "|".join([*added, ODD_SPACE, r"[\s\x0B]\z"])
        # In the vocabulary each byte is one character.
        size = {i: len(w) for w, i in self.tokenizer.get_vocab().items()}
        self.bytes_of = np.array([size.get(i, 0) for i in range(max(size) + 1)])

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """The encoder of this Python worker, which Spark reuses for later tasks."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _pieces(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """The pieces of all texts in order, and the bounds of each text's pieces."""
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        base, end = int(offsets[0]), int(offsets[-1])
        if base == end:
            return pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64)
        data, bounds = np.frombuffer(texts.buffers()[2], np.uint8)[base:end], offsets - base
        starts = bounds[:-1][np.diff(bounds) > 0]
        blank = (data == 32) | (data - np.uint8(9) < 5)
        # The last of a run of white space, unless it ends the text, goes with what follows it.
        after = np.append(~blank[1:], False)
        after[starts[1:] - 1] = False
        last = blank & after
        letter = (data | 32) - np.uint8(97) < 26
        stop = np.isin(data, np.frombuffer(b".,;:!?", np.uint8))
        cut = last.copy()
        cut[1:] |= (blank[1:] & ~blank[:-1]) | (last & (data != 32))[:-1] | (stop[1:] & letter[:-1])
        for i in np.flatnonzero(pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)):
            cut[bounds[i] : bounds[i + 1]] = False
        cut[starts] = True
        at = np.flatnonzero(cut).astype(np.int32)
        ends = pa.py_buffer(np.append(at, np.int32(end - base)) + np.int32(base))
        return pa.StringArray.from_buffers(len(at), ends, texts.buffers()[2]), np.searchsorted(at, bounds)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, one after the other, and the number of ids of each."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.array([len(x) for x in found], np.int64)

    def _encode_together(self, words: pa.StringArray, end: str) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`_encode`, for words that may follow one another with ``end`` after each."""
        words = pc.binary_join_element_wise(words, end, "")
        ends = np.cumsum(pc.binary_length(words).to_numpy())
        words = words.to_numpy(zero_copy_only=False)
        ids, _ = self._encode(["".join(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)])
        return ids, np.diff(np.searchsorted(np.cumsum(self.bytes_of[ids]), ends) + 1, prepend=0)

    def _ids_of(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different pieces, and where those of each piece start and end among them."""
        alone = pc.match_substring_regex(words, self.alone).to_numpy(zero_copy_only=False)
        spaced = pc.starts_with(words, " ").to_numpy(zero_copy_only=False)
        found, start, stop, total = [], np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), 0
        # Words with their space before them follow one another as they are, others on lines.
        for kind, end in ((alone, None), (~alone & spaced, ""), (~alone & ~spaced, "\n")):
            rows = np.flatnonzero(kind)
            for part in np.split(rows, range(100 * WORDS_AT_ONCE, len(rows), 100 * WORDS_AT_ONCE)):
                here = words.take(pa.array(part))
                ids, sizes = self._encode(here.to_pylist()) if end is None else self._encode_together(here, end)
                stop[part] = total + np.cumsum(sizes)
                start[part] = stop[part] - sizes
                stop[part] -= len(end or "")
                found.append(ids)
                total += len(ids)
        return np.concatenate(found), start, stop

    def encode(self, texts: pa.StringArray, end_id: int) -> Iterator[pa.ListArray]:
        """The ids of each text, ``end_id`` last, in arrays of about ``IDS_AT_ONCE`` ids."""
        pieces, bounds = self._pieces(texts)
        pieces = pieces.dictionary_encode()
        ids, start, stop = self._ids_of(pieces.dictionary)
        ids, start, stop = np.append(ids, np.int32(end_id)), np.append(start, len(ids)), np.append(stop, len(ids) + 1)
        piece, sizes = pieces.indices.to_numpy(), stop - start
        before = np.concatenate([[0], np.cumsum(sizes[piece])])[bounds] + np.arange(len(bounds))  # ids before each text
        row = 0
        while row < len(texts):
            until = max(row + 1, int(np.searchsorted(before, before[row] + IDS_AT_ONCE)) - 1)
            order = np.insert(piece[bounds[row] : bounds[until]], bounds[row + 1 : until + 1] - bounds[row], len(start) - 1)
            size = sizes[order]
            flat = ids[np.repeat(start[order] - np.cumsum(size) + size, size) + np.arange(size.sum())]
            yield pa.ListArray.from_arrays((before[row : until + 1] - before[row]).astype(np.int32), pa.array(flat))
            row = until


def _small_batches(batch: pa.RecordBatch, column: int, most_bytes: int = TEXT_BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``most_bytes`` of text, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        base = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, base + most_bytes)))
        yield batch.slice(start, end - start)
        start = end


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, ids)`` of each text, ``end_id`` last. A NULL text is empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer_path)
        for whole in batches:
            for batch in _small_batches(whole, 1):
                row = 0
                for ids in encoder.encode(pc.fill_null(batch.column(1).cast(pa.string()), ""), end_id):
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(ids)), ids], ["doc_id", "ids"])
                    row += len(ids)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Write the ids of ``docs`` below ``path``, in ascending order of ``doc_id``.

    NULL ids come first. Rows of one id are ordered by text, so reruns agree.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(tasks, "doc_id")
    ordered = dealt.sortWithinPartitions("doc_id", "text")
    encode_documents(ordered, tokenizer_path, end_id).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, ids)``; filters on ``doc_id`` skip files, stripes and row groups."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files.

    ``start`` counts the ids of all documents before it. Sums per file come first, so no
    task needs more than the documents of one file.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            flat = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            bounds = lists.offsets.to_numpy()
            crc = [zlib.crc32(memoryview(flat[a:b]).cast("B")) if b > a else 0 for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), pa.array(np.diff(bounds).astype("int64")), pa.array(crc, pa.int64())],
                ["doc_id", "file", "at", "n_tokens", "ids_crc32"],
            )

    rows = (
        read_token_files(spark, path)
        .select("doc_id", "ids", F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("at"))
        .mapInArrow(measure, "doc_id long, file string, at long, n_tokens long, ids_crc32 long")
    )
    rows = rows.checkpoint()
    # File names sort in the order of the ranges they hold.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("_in")).select(
        "file", F.coalesce(F.sum("_in").over(before), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy("file").orderBy(F.col("doc_id").asc_nulls_first(), "at")
    earlier = F.coalesce(F.sum("n_tokens").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        rows.withColumn("_earlier", earlier)
        .join(files, "file")
        .select("doc_id", (F.col("_before") + F.col("_earlier")).alias("start"), "n_tokens", "ids_crc32")
    )


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write ``docs`` as token files and return their index."""
    path = os.path.join(new_work_dir(spark, "token-files"), "ids")
    write_token_files(docs, path, tokenizer_file())
    return token_index(spark, path)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index of the token files of all documents."""
    return tokenize_corpus(spark, read_table(spark, data_dir, "documents"), data_dir)
