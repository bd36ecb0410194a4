"""Chat formatting with typed content parts.

A conversation is a row per turn; a turn's content is plain text or a list of typed
parts. Each part is visited in order: text is escaped and kept, an image, audio clip or
document becomes a run of placeholder marks as long as its expanded token count, and its
reference is recorded. The output of a conversation is a list of segments, of which only
assistant content is trained on, so the loss mask needs no character offsets.

A turn reads ``[INST]role`` newline, content, ``</s>``. Control strings inside texts get
a backslash after their first character, one more than they had, so that no text can
open or close a turn; reading back removes one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.llm.common import let

OPEN, CLOSE = "[INST]", "</s>"
MARKS = {"image": "[IMG]", "audio": "[AUDIO]", "document": "[DOC]"}
# What follows the first character of a control string.
_REST = r"(/?s>|/?INST\]|IMG\]|AUDIO\]|DOC\])"

PART = "struct<type:string,text:string,ref:string,size:double>"
# Units of ``size`` per placeholder: pixels of an image patch, seconds of an audio
# frame, pages of a document.
UNITS = {"image": 28.0 * 28.0, "audio": 0.04, "document": 1.0 / 256}


def escape(text: Column) -> Column:
    """``text`` with no control string left in it."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def placeholder_count(part: Column) -> Column:
    """Placeholders that stand for a part: at least one for an attachment, none for text."""
    unit = F.coalesce(*[F.when(part["type"] == k, F.lit(v)) for k, v in UNITS.items()])
    return F.when(unit.isNull(), 0).otherwise(
        F.greatest(F.ceil(F.coalesce(part["size"], F.lit(0.0)) / unit), F.lit(1))
    ).cast("int")


def _body(parts: Column) -> Column:
    """The parts in order. Texts next to each other are one text when they are escaped."""

    def visit(seen: Column, part: Column) -> Column:
        mark = F.coalesce(*[F.when(part["type"] == k, F.lit(v)) for k, v in MARKS.items()])
        done = F.when(mark.isNull(), seen["done"]).otherwise(
            F.concat(seen["done"], escape(seen["text"]), F.repeat(mark, placeholder_count(part)))
        )
        text = F.when(mark.isNull(), F.concat(seen["text"], F.coalesce(part["text"], F.lit("")))).otherwise("")
        return F.struct(done.alias("done"), text.alias("text"))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, start, visit, lambda seen: F.concat(seen["done"], escape(seen["text"])))


def format_turns(turns: DataFrame, content: str = "text") -> DataFrame:
    """``(conv_id, segments, attachments)``, one row per conversation.

    ``content`` is a string column or an array of parts (see ``PART``). Parts of a NULL
    or unknown type count as text, and NULL text is empty. Turns follow ``turn``, then
    role and content, so repeated turns keep a fixed order; each is kept. A NULL
    ``conv_id`` is a conversation of its own. ``segments`` holds ``text`` and ``train``;
    ``attachments`` holds turn position, type, reference and placeholder count. Other
    columns are ignored.
    """
    parts = F.col(content)
    if dict(turns.dtypes)[content] == "string":
        parts = F.array(F.struct(F.lit("text").alias("type"), parts.alias("text"), F.lit(None), F.lit(None)).cast(PART))
    parts = F.coalesce(parts, F.array().cast(f"array<{PART}>"))
    rendered = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            _body(parts).alias("body"),
            F.transform(
                F.filter(parts, lambda p: placeholder_count(p) > 0),
                lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), placeholder_count(p).alias("n_tokens")),
            ).alias("attached"),
        ).alias("turn"),
    )
    # A conversation is one training example, so its turns belong in one row.
    grouped = rendered.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    piece = lambda text, train: F.struct(text.alias("text"), train.alias("train"))
    no, yes = F.lit(False), F.lit(True)
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                piece(F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit("\n")), no),
                piece(t["body"], F.when(t["role"] == "assistant", yes).otherwise(no)),
                piece(F.lit(CLOSE), no),
            ),
        )
    )
    attachments = F.flatten(
        F.transform(
            "turns",
            lambda t, i: F.transform(
                t["attached"], lambda a: F.struct(i.alias("position"), a["type"], a["ref"], a["n_tokens"])
            ),
        )
    ).cast("array<struct<position:int,type:string,ref:string,n_tokens:int>>")
    return grouped.select("conv_id", segments.alias("segments"), attachments.alias("attachments"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(segments["text"], "")


def read_turns(formatted: Column) -> Column:
    """Roles and texts, in order, read from a formatted conversation."""
    return F.transform(
        F.filter(F.split(formatted, CLOSE), lambda x: x != ""),
        lambda x: let(
            F.locate("\n", x),
            lambda at: F.struct(
                F.url_decode(F.substring(x, F.lit(len(OPEN) + 1), at - len(OPEN) - 1)).alias("role"),
                unescape(F.substring(x, at + 1, F.length(x))).alias("text"),
            ),
        ),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and digest its turns and its trained text."""
    read = format_turns(turns).select(
        "conv_id",
        formatted_text(F.col("segments")).alias("formatted"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["train"]), lambda s: unescape(s["text"])), ""
        ).alias("trained"),
    )
    told = F.array_join(
        F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    return read.select(
        "conv_id",
        F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
