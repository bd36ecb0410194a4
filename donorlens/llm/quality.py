"""Document quality rules by distribution divergence.

A document's character classes and its use of common words form two histograms. Each
is compared with the average histogram of the document's language by Jensen-Shannon
distance (base 2, from 0 to 1). Prose stays close to its language; symbol runs,
tables, shouted text and word lists don't. Short texts have noisy histograms, so the
comparison needs a minimum number of words.

Everything is a column expression; the language averages are one aggregate over all
documents with a fixed number of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm.common import let, read_table, row_columns, stored, with_row, words

# Frequent function words by language code. Other languages are compared by
# character classes alone.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "en": "the of and to in a is that for it as was with be by on not he i this".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au".split(),
}
OTHER = "other"

# Character classes, each a regular expression for what is NOT in the class. Small
# letters, spaces and all else are what remains.
CHARACTER_CLASSES = {
    "upper": r"[^\p{Lu}]+",
    "digit": r"[^0-9]+",
    "stop": r"[^.,;:?'\"()\-]+",
    "symbol": r"[^#*$%&|<>!@^_~={}\[\]\\/+]+",
}

SYMBOLS = r"[^#*$%&|<>]+"


def _language(lang: Column) -> Column:
    known = F.lower(lang)
    return F.when(known.isin(*COMMON_WORDS), known).otherwise(F.lit(OTHER))


def _as_shares(counts: Column, total: Column) -> Column:
    """``counts`` and what they leave of ``total``, divided by ``total``."""
    return let(
        F.struct(counts.alias("c"), total.alias("total")),
        lambda x: let(
            F.concat(x["c"], F.array(x["total"] - F.aggregate(x["c"], F.lit(0), lambda a, y: a + y))),
            lambda c: F.transform(c, lambda y: y / F.greatest(x["total"], F.lit(1)).cast("double")),
        ),
    )


def _class_shares(text: Column) -> Column:
    """Shares of the character classes, with all other characters last."""
    counts = F.array(*[F.length(F.regexp_replace(text, outside, "")) for outside in CHARACTER_CLASSES.values()])
    return _as_shares(counts, F.length(text))


def _word_shares(found: Column, language: Column) -> Column:
    """Shares of the language's common words, with all other words last."""
    lists = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    everything = sorted({w for v in COMMON_WORDS.values() for w in v})

    def runs(ordered: Column) -> Column:
        """(word, position) of the first of each run of equal words, with the end last."""
        first = F.filter(
            F.transform(ordered, lambda w, i: F.struct(w.alias("w"), i.alias("at"))),
            lambda x: (x["at"] == 0) | (F.get(ordered, x["at"] - 1) != x["w"]),
        )
        return F.concat(first, F.array(F.struct(F.lit("").alias("w"), F.size(ordered).alias("at"))))

    def counts(starts: Column) -> Column:
        return F.map_from_entries(
            F.transform(
                F.slice(starts, 1, F.size(starts) - 1),
                lambda x, i: F.struct(x["w"], (F.get(starts, i + 1)["at"] - x["at"]).alias("n")),
            )
        )

    def listed(count: Column) -> Column:
        chosen = F.coalesce(lists[language], F.array().cast("array<string>"))
        return F.transform(chosen, lambda w: F.coalesce(count[w], F.lit(0)))

    def shares(w: Column) -> Column:
        common = F.sort_array(F.filter(F.transform(w, F.lower), lambda x: x.isin(*everything)))
        return _as_shares(let(let(let(common, runs), counts), listed), F.size(w))

    return let(found, shares)


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms of equal length."""

    def term(x: Column, y: Column) -> Column:
        half = F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
        return half + F.when(y > 0, y * F.log2(2 * y / (x + y))).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, term), F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _repeated_window_words(found: Column, width: int = 3) -> Column:
    """Words covered by windows of ``width`` words that occur twice or more in the text."""

    def covered(starts: Column) -> Column:
        # Each repeated window adds the words up to the next repeated window's start.
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")),
            lambda a, s: F.struct((a["n"] + F.least(F.lit(width), s - a["last"])).alias("n"), s.alias("last")),
            lambda a: a["n"],
        )

    def repeated(ordered: Column) -> Column:
        same = lambda x, i: F.get(ordered, i)["window"] == x["window"]
        kept = F.filter(
            ordered, lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False))
        )
        return let(F.sort_array(F.transform(kept, lambda x: x["at"])), covered)

    def windows(w: Column) -> Column:
        every = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (width - 1), F.lit(0))),
            lambda x, i: F.struct(
                F.concat_ws(" ", x, *[F.get(w, i + k) for k in range(1, width)]).alias("window"), i.alias("at")
            ),
        )
        return let(F.sort_array(every), repeated)

    def any_repeat(w: Column) -> Column:
        # Equal windows have equal hashes, so distinct hashes rule repeats out.
        hashes = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (width - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)]),
        )
        return F.size(F.array_distinct(hashes)) < F.size(w) - (width - 1)

    return let(found, lambda w: F.when(any_repeat(w), windows(w)).otherwise(0))


def measure_documents(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with counts, histograms and language of each text in columns ``_...``."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumn("_lang", _language(F.col(lang)))
        .withColumn("_words", words(F.col(text)))
        .withColumn("_n_words", F.size("_words"))
        .withColumn("_classes", _class_shares(body))
        .withColumn("_common", _word_shares(F.col("_words"), F.col("_lang")))
        .withColumn("_word_chars", F.length(F.array_join("_words", "")))
        .withColumn("_n_symbols", F.length(F.regexp_replace(body, SYMBOLS, "")))
        .withColumn("_n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))))
        .withColumn("_n_repeat_words", _repeated_window_words(F.col("_words")))
        .drop("_words")
    )


def language_references(measured: DataFrame, min_words: int = 50) -> DataFrame:
    """Average histograms per language over all measured documents of ``min_words`` or more.

    At most one row for each listed language and one for the rest.
    """
    bins = measured.where(F.col("_n_words") >= min_words).select(
        "_lang", F.posexplode(F.concat("_classes", "_common")).alias("bin", "share")
    )
    n_classes = len(CHARACTER_CLASSES) + 1
    return (
        bins.groupBy("_lang", "bin")
        .agg(F.avg("share").alias("share"))
        .groupBy("_lang")
        .agg(F.sort_array(F.collect_list(F.struct("bin", "share")))["share"].alias("all"))
        .select(
            "_lang",
            F.slice("all", 1, n_classes).alias("_ref_classes"),
            F.slice("all", n_classes + 1, 1 + max(map(len, COMMON_WORDS.values()))).alias("_ref_common"),
        )
    )


def judge_documents(
    measured: DataFrame, min_words: int = 50, max_class_distance: float = 0.25, max_word_distance: float = 0.3
) -> DataFrame:
    """Measured documents with a struct column ``quality`` of counts, distances and the verdict.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``class_distance``, ``word_distance``, ``base_failed``, ``kept``.
    A NULL or empty text has no words and fails the base rules. A document of an
    unlisted or NULL language is compared with all such documents. Repeated rows are
    judged alike, each on its own. Other columns pass through unchanged.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("_n_words") < min_words) | (100 * F.col("_n_repeat_words") > 50 * F.col("_n_words"))
    rows = (
        measured.join(F.broadcast(language_references(measured, min_words)), "_lang", "left")
        .withColumn("_failed", failed)
        .withColumn("_class_distance", jensen_shannon(F.col("_classes"), F.col("_ref_classes")))
        .withColumn("_word_distance", jensen_shannon(F.col("_common"), F.col("_ref_common")))
    )
    # Common words are few, so their shares need twice as many words to settle.
    few = F.col("_n_words") < 2 * min_words
    near = (F.col("_class_distance") <= max_class_distance) & (few | (F.col("_word_distance") <= max_word_distance))
    verdict = F.struct(
        *[F.col(f"_{c}").cast("long").alias(c) for c in counts],
        F.col("_class_distance").alias("class_distance"),
        F.col("_word_distance").alias("word_distance"),
        F.col("_failed").alias("base_failed"),
        (~F.col("_failed") & F.coalesce(near, F.lit(True))).alias("kept"),
    )
    return rows.select(*[c for c in measured.columns if not c.startswith("_")], verdict.alias("quality"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and the quality verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    measured = measure_documents(docs).drop("text", "lang")
    return judge_documents(stored(measured, "quality")).select("doc_id", "quality.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    judged = judge_documents(measure_documents(with_row(docs, text="text", lang="lang")))
    return judged.where("quality.kept").select(*row_columns(docs))
