"""WARC archives written and read by Spark.

Archives are plain WARC 1.1 files of ``response`` records, and ``revisit`` records for
payloads that an earlier capture already holds. Spark reads them in parallel splits, cut
at every line that looks like the start of a record. Such a line can also stand inside a
payload, so the cuts are only candidates. Each task tells where a candidate would end by
its own declared length, which is where its successor must start. Pointer jumping from
the start of each file then doubles the number of records known to be reachable in every
round; whatever isn't reached is payload, and goes back to the record around it.

A record whose declared length leads nowhere is damaged. The chain goes on at the next
candidate that leads to another one or to the end of the file, so one wrong length costs
one record and not the rest of the file.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlens.llm.common import lookup_side, read_table, stored
from donorlens.session import new_work_dir

MAGIC = "WARC/1.1\r\n"
CUT = "WARC/1."  # what the records of versions 1.0 and 1.1 start with
END = "\r\n\r\n"
LEAST_REVISIT_BYTES = 1000


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for NULL. Line breaks can't occur in a value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", "%0A"), F.lit("\r\n")), F.lit(""))


def mark_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``pages`` with ``bytes``, ``digest`` and ``refers_to`` of the payload ``html``.

    Of equal payloads of ``least_bytes`` or more, the row with the largest ``page_id`` is
    the capture that the others refer to. Rows without a ``page_id`` refer to it too,
    unless none has one. A NULL payload is empty.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.withColumn("bytes", F.octet_length(body).cast("long")).withColumn("digest", F.sha1(body))
    large = rows.where(F.col("bytes") >= least_bytes)
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    known = lookup_side(stored(repeated.select("digest", "first_id"), "warc"))
    other = F.coalesce(F.col("page_id") != F.col("first_id"), F.col("first_id").isNotNull())
    refers = F.when((F.col("bytes") >= least_bytes) & other, F.col("first_id"))
    return rows.join(known, "digest", "left").withColumn("refers_to", refers).drop("first_id")


def write_warc(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    Record ids are made from page ids. A revisit keeps the HTTP headers of the capture,
    with the length of its full payload, and has no body. Rows that repeat a ``page_id``
    and payload stay ``response`` records.
    """
    rows = mark_revisits(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.coalesce("html", F.lit(""))))
    name = lambda id_: F.concat(F.lit("<urn:page:"), id_, F.lit(">"))
    record = F.concat(
        F.lit(MAGIC),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", name(F.coalesce(F.col("page_id").cast("string"), F.lit("none")))),
        _header("WARC-Date", F.lit("2020-01-01T00:00:00Z")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Refers-To", name(F.col("refers_to"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n").otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block), F.lit("\r\n\r\n")),
        block,
    )
    # The text writer ends each row with the separator, which is how a record ends.
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def _declared_end(piece: bytes) -> int:
    """Bytes from after the cut to after the record, or -1 for no valid header."""
    head = piece.find(b"\r\n\r\n") if piece.startswith((b"0\r\n", b"1\r\n")) else -1
    length = re.search(rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", piece[: head + 2].lower()) if head >= 0 else None
    return head + 4 + int(length[1]) + len(END) if length else -1


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece's place in its split, its length, and where it says it ends."""
    split, at = None, 0
    for batch in batches:
        places, ends, sizes = [], [], []
        names = zip(batch.column("file").to_pylist(), batch.column("split").to_pylist(), strict=True)
        for here, piece in zip(names, batch.column("value"), strict=True):
            split, at = (split, at) if here == split else (here, 0)
            data = piece.as_buffer().to_pybytes() if piece.is_valid else b""
            places.append(at)
            sizes.append(len(data) + len(CUT))
            ends.append(_declared_end(data))
            at += sizes[-1]
        columns = [batch.column("file"), batch.column("split"), pa.array(places, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ends, pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, batch.column("value")], ["file", "split", "place", "size", "end", "value"])


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archive cut at every possible record, with the piece's place in its split.

    Stored, because the splits of a second read may differ when executors come and go.
    """
    text = spark.read.option("lineSep", CUT).text(path)
    split = text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary").alias("value")
    )
    return stored(split.mapInArrow(_measure, "file string, split long, place long, size long, end long, value binary"), "warc", compression="zstd")


def with_successors(candidates: DataFrame, ends: DataFrame) -> DataFrame:
    """``candidates`` with ``damaged``, and with ``next`` mended where it leads nowhere.

    ``ends`` has the length of each ``file``. A damaged record is followed by the next
    candidate whose own successor is another candidate or the end of its file.
    """
    starts = candidates.select("file", F.col("at").alias("next"), F.lit(True).alias("sound"))
    goals = starts.unionByName(ends.select("file", F.col("length").alias("next"), F.lit(True).alias("sound")))
    rows = candidates.join(goals, ["file", "next"], "left")
    later = Window.partitionBy("file").orderBy("at").rowsBetween(1, Window.unboundedFollowing)
    restart = F.min(F.when(F.col("sound"), F.col("at"))).over(later)
    return rows.select("file", "at", F.when(F.col("sound"), F.col("next")).otherwise(restart).alias("next"), F.col("sound").isNull().alias("damaged"))


def reachable_records(candidates: DataFrame) -> DataFrame:
    """``(file, at)`` of the candidates on the chain that starts at each file's first one.

    ``candidates`` has ``file``, ``at`` and ``next``, the offset at which the successor
    must start.
    """
    first = candidates.groupBy("file").agg(F.min("at").alias("at"))
    hops = stored(candidates.where(F.col("next") > F.col("at")).select("file", "at", "next"), "warc")
    reached, known = stored(first, "warc"), 0
    while (count := reached.count()) > known:
        known = count
        found = reached.join(hops, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = stored(reached.union(found.join(candidates.select("file", "at"), ["file", "at"], "left_semi")).distinct(), "warc")
        # From here on, one hop covers twice as many records.
        further = hops.select("file", F.col("at").alias("next"), F.col("next").alias("far"))
        hops = stored(hops.join(further, ["file", "next"]).select("file", "at", F.col("far").alias("next")), "warc")
    return reached


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``(file, at, damaged, record)``: every record's bytes after ``WARC/1.``, and where in the file they start.

    ``damaged`` tells that the record's declared length leads to no other record; what
    follows up to the next sound record is then part of it. Records stay binary, so any
    payload is read as it is. Bytes before a file's first record belong to no record.
    """
    pieces = _pieces(spark, path)
    index = pieces.drop("value")
    splits = index.groupBy("file", "split").agg(F.sum("size").alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = stored(splits.select("file", "split", "bytes", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("base")), "warc")
    # What stands before the first cut is an empty piece that isn't a record.
    placed = index.join(splits.drop("bytes"), ["file", "split"]).withColumn("at", F.col("base") + F.col("place"))
    placed = stored(placed.where("at > 0"), "warc")
    candidates = placed.where("end >= 0").select("file", "at", (F.col("at") + F.col("end") + len(CUT)).alias("next"))
    # The last piece is counted with a cut behind it, so this is where a record after it would start.
    ends = splits.groupBy("file").agg(F.sum("bytes").alias("length"))
    candidates = stored(with_successors(candidates, ends), "warc")
    reached = reachable_records(candidates).join(candidates.select("file", "at", "damaged"), ["file", "at"])
    order = Window.partitionBy("file").orderBy("at")
    chained = placed.join(reached, ["file", "at"], "left")
    real = F.when(F.col("damaged").isNotNull(), F.struct(F.col("at").alias("owner"), "damaged"))
    owned = chained.withColumn("record", F.last(real, ignorenulls=True).over(order)).select("file", "at", "record.*")
    owned = owned.withColumn("parts", F.count("*").over(Window.partitionBy("file", "owner")))
    # Only damaged records and those cut inside their payload need looking up.
    special = stored(owned.where("parts > 1 OR damaged OR owner IS NULL").withColumn("known", F.lit(True)), "warc")
    whole = pieces.join(lookup_side(splits.drop("bytes")), ["file", "split"]).withColumn("at", F.col("base") + F.col("place"))
    whole = whole.where("at > 0").select("file", "at", "value").join(lookup_side(special), ["file", "at"], "left")
    single = whole.where("known IS NULL OR (owner IS NOT NULL AND parts = 1)").select(
        "file", "at", F.coalesce("damaged", F.lit(False)).alias("damaged"), F.col("value").alias("record")
    )
    ordered = F.sort_array(F.collect_list(F.struct("at", "value")))["value"]
    joined = whole.where("owner IS NOT NULL AND parts > 1").groupBy("file", F.col("owner").alias("at"), "damaged").agg(ordered.alias("parts"))
    cut = F.lit(CUT).cast("binary")
    record = F.aggregate(F.slice("parts", 2, F.size("parts")), F.get("parts", F.lit(0)), lambda all_, x: F.concat(all_, cut, x))
    return single.unionByName(joined.select("file", "at", "damaged", record.alias("record")))


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Headers of each record, and length and digest of the payload after its HTTP headers."""
    fields = {"warc-record-id": "page", "warc-type": "type", "warc-refers-to": "refers", "warc-payload-digest": "told"}
    for batch in batches:
        rows = []
        for scalar in batch.column("record"):
            data = scalar.as_buffer().to_pybytes()
            head = data.find(b"\r\n\r\n") + 4
            named = (line.partition(":") for line in data[:head].decode("utf-8", "replace").split("\r\n"))
            row = {fields[k.lower()]: v.strip() for k, _, v in named if k.lower() in fields}
            http, _, payload = data[head : _declared_end(data) - len(END)].partition(b"\r\n\r\n")
            full = re.search(rb"\r\ncontent-length: *(\d{1,18})", http.lower())
            rows.append(row | {"full": int(full[1]) if full else None, "held": len(payload), "sha1": hashlib.sha1(payload).hexdigest()})
        kinds = [(k, pa.string()) for k in ("page", "type", "refers", "told")] + [("full", pa.int64()), ("held", pa.int64()), ("sha1", pa.string())]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))


def describe_captures(records: DataFrame) -> DataFrame:
    """Page, payload length and digest, type and reference of the records of an archive.

    Length and digest of a response are those of the payload it holds; a revisit's are
    those that its headers give for the full payload.
    """
    rows = records.select("record").mapInArrow(
        _captures, "page string, type string, refers string, told string, full long, held long, sha1 string"
    )
    revisit = F.col("type") == "revisit"
    page = lambda c: F.expr(f"try_cast(regexp_extract({c}, '<urn:page:(-?[0-9]+)>', 1) AS long)")
    return rows.select(
        page("page").alias("page_id"),
        F.when(revisit, F.col("full")).otherwise(F.col("held")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("told", ":", -1)).otherwise(F.col("sha1")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers").alias("refers_to"),
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each capture."""
    path = os.path.join(new_work_dir(spark, "warc"), "archives")
    write_warc(read_table(spark, data_dir, "pages"), path)
    return describe_captures(read_warc(spark, path))
