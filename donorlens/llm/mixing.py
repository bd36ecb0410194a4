"""Mixing sources to target weights with weighted random order.

Every source gets a target number of words. A source whose target exceeds its size is
repeated: complete epochs come first, then a fraction of the documents. Which ones
follows Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006):
each document draws an exponential key divided by its quality weight, documents are
sorted by key within their source, and a running total of words is cut at the budget.

Draws are hashes of the document, so reruns agree. The running total is taken over
range partitions: totals per partition first, then a sum inside each partition, so a
source that holds most of the corpus is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlens.llm.common import let, read_table, row_columns, stored, with_row, words

# Sources in order of name weigh 3, 1, 2 and so on, and share 150 % of the corpus. No
# source is taken more than twice.
WEIGHT_CYCLE = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
MAX_BROADCAST_SOURCES = 100_000


def sampling_key(doc_id: Column, text: Column) -> Column:
    """An exponential draw divided by the text's quality weight.

    The weight is the share of different words among the first use of all words, from
    0.5 for pure repetition to 1.5 when no word repeats.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(doc_id, F.xxhash64(text)), 11).cast("double") + 0.5) / F.lit(float(2**53))
    weight = let(
        words(text), lambda w: 0.5 + F.size(F.array_distinct(w)) / F.greatest(F.size(w), F.lit(1)).cast("double")
    )
    return -F.log(draw) / weight


def source_targets(
    sizes: DataFrame, weights: tuple = WEIGHT_CYCLE, total_share: float = TOTAL_SHARE, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row per source.

    Targets share ``total_share`` of all words by weight. One that exceeds
    ``max_epochs`` times its source stops there, and the excess is shared again by
    weight. In closed form: sources fill up in order of size per weight, so the
    sources that are full are a prefix of that order.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("_per_weight", F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = (
        sizes.withColumn("_weight", F.get(cycle, (F.row_number().over(named) - 1) % len(weights)))
        .withColumn("_cap", max_epochs * F.col("source_size"))
        .withColumn("_per_weight", F.col("_cap") / F.col("_weight"))
        .withColumn("_before", F.sum("_cap").over(filled.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_left", F.sum("_weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_total", total_share * F.sum("source_size").over(Window.partitionBy()))
        # The share per weight if exactly the sources before this one are full.
        .withColumn("_rate", (F.col("_total") - F.coalesce("_before", F.lit(0.0))) / F.col("_left"))
    )
    # Later open sources would only lower the rate, so the first one's is the largest.
    open_rate = F.max(F.when(F.col("_rate") < F.col("_per_weight"), F.col("_rate"))).over(Window.partitionBy())
    rows = rows.withColumn("_open", open_rate)
    return rows.select(
        "source",
        "source_size",
        F.least(F.coalesce(F.col("_open") * F.col("_weight"), F.col("_cap")), F.col("_cap")).cast("double").alias("target"),
    )


def source_cuts(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """``(source, epochs, cut)``: complete epochs, and the key up to which one more is taken.

    ``keyed`` has ``source``, ``key`` and ``size``. The cut is the last key whose running
    total stays nearer to the budget than the one before.
    """
    spark = keyed.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows with one key (copies of one row) are taken together or not at all.
    ties = keyed.where(F.col("size") > 0).groupBy("source", "key").agg(F.sum("size").alias("size"))
    dealt = stored(
        ties.repartitionByRange(tasks, "source", "key").withColumn("part", F.spark_partition_id()), "source-mixing"
    )
    order = Window.partitionBy("source").orderBy("part")
    parts = (
        dealt.groupBy("source", "part")
        .agg(F.sum("size").alias("_in"), F.max("key").alias("_max"))
        .withColumn("_before", F.sum("_in").over(order) - F.col("_in"))
        .withColumn("_earlier", F.lag("_max").over(order))
        .withColumnsRenamed({"source": "_source", "part": "_part"})
    )
    epochs = F.floor(F.col("target") / F.col("source_size"))
    budgets = targets.where(F.col("source_size") > 0).select(
        "source", epochs.alias("epochs"), (F.col("target") - epochs * F.col("source_size")).alias("_budget")
    )
    # Only the one partition of each source in which the budget ends is summed row by row.
    last = parts.join(budgets, F.expr("_source <=> source")).where(
        (F.col("_before") <= F.col("_budget")) & (F.col("_budget") < F.col("_before") + F.col("_in"))
    )
    last = last.select("_source", "_part", "_before", "_budget", "_earlier", "epochs")
    running = F.sum("size").over(Window.partitionBy("source", "part").orderBy("key"))
    taken = F.col("_before") + running - F.col("size") / 2 <= F.col("_budget")
    return (
        dealt.join(last, F.expr("source <=> _source AND part = _part"))
        .withColumn("_taken", F.when(taken, F.col("key")))
        .groupBy("source")
        .agg(F.first("epochs").alias("epochs"), F.coalesce(F.max("_taken"), F.first("_earlier"), F.lit(-1.0)).alias("cut"))
    )


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with the columns ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_copies``.

    ``mix_copies`` is how often the mix takes the document, 0 to 2. A NULL source is a
    source of its own, last in order. NULL and empty texts have size 0 and are never
    taken. Rows that are equal in id and text are taken alike. Other columns pass through
    unchanged, except those named like the new ones, which are replaced.
    """
    sized = with_row(
        docs, from_source=source, size=F.size(words(F.col(text))).cast("long"), key=sampling_key(F.col(doc_id), F.col(text))
    )
    keyed = stored(sized.select(F.col("from_source").alias("source"), "key", "size"), "source-mixing")
    targets = stored(
        source_targets(keyed.groupBy("source").agg(F.sum("size").alias("source_size"))), "source-mixing"
    )
    plan = (
        source_cuts(keyed, targets)
        .alias("c")
        .join(targets.alias("t"), F.expr("c.source <=> t.source"), "right")
        .selectExpr("t.source AS _source", "source_size", "target", "coalesce(epochs, 0) AS epochs", "cut")
    )
    plan = stored(plan, "source-mixing")
    if plan.count() <= MAX_BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    copies = F.when(F.col("size") == 0, 0).otherwise(
        F.col("epochs") + F.coalesce((F.col("key") <= F.col("cut")).cast("int"), F.lit(0))
    )
    return sized.join(plan, F.expr("from_source <=> _source"), "left").select(
        *row_columns(docs, "mix_size", "mix_source_size", "mix_target", "mix_copies"),
        F.col("size").alias("mix_size"),
        F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"),
        copies.cast("int").alias("mix_copies"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_copies") * F.col("mix_size")).cast("long").alias("taken"),
        "source",
    )


def take_source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it."""
    mixed = mix_sources(with_row(docs, doc_id="doc_id", text="text", source="source")).where("mix_copies > 0")
    copies = mixed.select("row", F.explode(F.sequence(F.lit(1), "mix_copies")))
    return copies.select(*row_columns(docs))
