"""Lines that recur across documents with other names and numbers in them.

Lines are parsed like log messages (He and others, "Drain: an online log parsing approach
with fixed depth tree", ICWS 2017): down a tree of fixed depth by their number of tokens
and their leading tokens. Fields with digits are variables from the start. Within a leaf,
a token that several documents have at the same position is constant and any other is a
variable. Lines with the same constant tokens make a template if these are enough of the
line, so a leaf holds any number of templates, and other lines in it don't hide them.

Every line that recurs word for word or follows a template found in several documents is
dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm.common import lookup_side, read_table, stored, with_row
from donorlens.llm.text_classes import text_classes

VARIABLE = "<*>"


def masked(line: Column) -> Column:
    """The line with a mark for every token that has a digit."""
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", VARIABLE)).otherwise(line)


def _lines(docs: DataFrame, text: str, depth: int, min_tokens: int, long_tokens: int) -> DataFrame:
    """Lines with a token: their document, its text's hash, position, full hash, leaf, and whether they are long.

    Lines of fewer than ``min_tokens`` tokens have no leaf and keep their digits. The full
    hash of a long line has its digits too: two rows of numbers aren't the same passage.
    """
    # Equal rows get equal decisions, so a hash of the row stands for it. Whole texts are
    # hashed and cleaned before they are split: what follows runs once per line. Every text has
    # a line; an inner explode would split each text twice, to leave out those without one.
    cleaned = F.coalesce(text, F.lit(""))
    for space in "\t\v\f\r":
        cleaned = F.replace(cleaned, F.lit(space), F.lit(" "))
    rows = docs.select(F.xxhash64("doc_id", text).alias("row"), F.xxhash64(text).alias("text_id"), F.split(cleaned, "\n").alias("raws"))
    rows = rows.select("row", "text_id", F.posexplode_outer("raws").alias("at", "raw")).select("row", "text_id", "at", F.trim("raw").alias("raw"))
    tokens = F.octet_length("raw") - F.octet_length(F.replace("raw", F.lit(" "), F.lit(""))) + 1
    rows = rows.where("raw != ''").select("row", "text_id", "at", "raw", tokens.alias("tokens"))
    rows = rows.withColumn("line", F.when(F.col("tokens") >= min_tokens, masked(F.col("raw"))).otherwise(F.col("raw")))
    long = F.col("tokens") >= long_tokens
    leaf = F.when(F.col("tokens") >= min_tokens, F.xxhash64("tokens", F.substring_index("line", " ", depth)))
    return rows.select("row", "text_id", "at", "line", F.xxhash64(F.when(long, F.col("raw")).otherwise(F.col("line"))).alias("full"), leaf.alias("leaf"), long.alias("long"))


def _with_class(lines: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """``lines`` with ``class``, which near-duplicate documents share."""
    joined = lines.join(lookup_side(text_classes(docs, text)), "text_id", "left")
    return joined.withColumn("class", F.coalesce("class_id", "text_id")).drop("text_id", "class_id")


def _recurring(lines: DataFrame, key: str, min_documents: int) -> DataFrame:
    """Keys of ``min_documents`` documents or more; near duplicates count as one."""
    found = lines.groupBy(key, "class").agg(F.lit(1).alias("one")).groupBy(key).agg(F.count("*").alias("documents"))
    return stored(found.where(F.col("documents") >= min_documents), "line-templates")


def follow_templates(inside: DataFrame, depth: int, min_documents: int, similarity: float) -> DataFrame:
    """``(row, at)`` of the lines of ``inside`` that follow one of their leaf's templates.

    A token is constant if ``min_documents`` documents have it at its position in the leaf.
    A line's constant tokens are its shape, and shapes of ``min_documents`` documents are
    templates. A line follows a template if they share ``similarity`` of its tokens.
    """
    split = inside.select("row", "class", "at", "leaf", F.split("line", " ").alias("tokens"))
    split = split.withColumn("least", F.ceil(F.lit(similarity) * F.size("tokens")).cast("int"))
    places = split.select("row", "class", "at", "leaf", "least", F.posexplode("tokens").alias("position", "token"))
    # Where the leading tokens are enough, all lines of the leaf follow one template.
    places = places.where((F.col("position") < depth) | (F.col("least") > depth))
    places = places.select("row", "class", "at", "least", F.xxhash64("leaf", "position", "token").alias("place"))
    constant = places.join(lookup_side(_recurring(places, "place", min_documents)), "place")
    shapes = (
        constant.groupBy("row", "class", "at")
        .agg(F.sort_array(F.collect_list(F.struct("documents", "place")))["place"].alias("shape"), F.first("least").alias("least"))
        .where("size(shape) >= least")
    )
    shapes = stored(shapes.withColumn("name", F.xxhash64("shape")), "line-templates")
    names = lookup_side(_recurring(shapes, "name", min_documents).select("name"))
    known, others = shapes.join(names, "name", "left_semi"), shapes.join(names, "name", "left_anti")
    # Two shapes that share ``least`` places share one of these, the rarest of each.
    rarest = F.explode(F.expr("slice(shape, 1, size(shape) - least + 1)")).alias("place")
    templates = stored(known.dropDuplicates(["name"]).select(F.col("shape").alias("template"), rarest), "line-templates")
    # A shape is repeated for each of its places, so places that no template has go first.
    shared = lookup_side(stored(templates.select("place").distinct(), "line-templates"))
    rare = others.select("row", "at", "shape", "least", rarest).join(shared, "place", "left_semi")
    # One template is enough, however many are alike.
    near = F.expr("o.place = t.place AND size(array_intersect(template, shape)) >= least")
    follow = rare.alias("o").join(templates.alias("t"), near, "left_semi")
    return known.select("row", "at").union(follow.select("row", "at").distinct())


def find_recurring_lines(
    docs: DataFrame, text: str = "text", depth: int = 3, min_tokens: int = 5, min_documents: int = 3, similarity: float = 0.75, long_tokens: int = 20
) -> DataFrame:
    """``(row, at)`` of every line that recurs or follows a template in ``min_documents`` or more documents.

    Lines of fewer than ``min_tokens`` tokens follow no template and recur only word for word.
    A line of ``long_tokens`` or more that stands word for word in two documents recurs too.
    ``row`` is the hash of the document's id and text, ``at`` the line's place from 0.
    """
    rules = text, depth, min_tokens, long_tokens
    keys = stored(_with_class(_lines(docs, *rules).drop("line"), docs, text), "line-templates")
    passages = _recurring(keys.where("long"), "full", min(2, min_documents))
    exact = lookup_side(_recurring(keys.where("NOT long"), "full", min_documents).union(passages).select("full"))
    leaves = lookup_side(_recurring(keys.where("leaf IS NOT NULL").join(exact, "full", "left_anti"), "leaf", min_documents).select("leaf"))
    wanted = stored(keys.join(leaves, "leaf", "left_semi").join(exact, "full", "left_anti").select("row", "class", "at").distinct(), "line-templates")
    # Only texts with such lines are split again.
    texts = lookup_side(stored(wanted.select("row").distinct(), "line-templates"))
    again = _lines(docs.join(texts, F.xxhash64(docs["doc_id"], docs[text]) == texts["row"], "left_semi"), *rules)
    inside = stored(again.select("leaf", "row", "at", "line").join(wanted, ["row", "at"]), "line-templates")
    general = follow_templates(inside, depth, min_documents, similarity)
    return keys.join(exact, "full", "left_semi").select("row", "at").union(general)


def drop_recurring_lines(docs: DataFrame, text: str = "text", **rules: float) -> DataFrame:
    """``docs`` with ``text`` free of recurring lines, and the long column ``dropped_lines``.

    ``rules`` are those of :func:`find_recurring_lines`. A line counts once per class of
    near-duplicate documents, so copies of a document don't make its lines recur. Blank lines
    stay. A NULL text stays NULL. Other columns pass through unchanged; a column
    ``dropped_lines`` is replaced.
    """
    gone = find_recurring_lines(docs, text, **rules).groupBy(F.col("row").alias("_row")).agg(F.collect_set("at").alias("_gone"))
    gone = stored(gone, "line-templates")
    rows = lookup_side(gone.select("_row"))
    marked = with_row(docs, _row=F.xxhash64("doc_id", text), text=text)
    # Only texts that lose lines are shuffled. What they lose grows with the texts, so it is never broadcast.
    whole = marked.join(rows, "_row", "left_anti").withColumn("_gone", F.lit(None).cast("array<int>"))
    marked = whole.unionByName(marked.join(rows, "_row", "left_semi").join(gone.hint("merge"), "_row"))
    kept = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_gone", i))
    cleaned = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return marked.select(
        *[cleaned.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != "dropped_lines"],
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("dropped_lines"),
    )


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that recur across documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs).select("doc_id", "dropped_lines", "text")
