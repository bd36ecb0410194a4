"""Training rows for the text models: a bounded sample, the same on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.llm.common import lookup_side, stored


def labelled_sample(labels: DataFrame, docs: DataFrame, label: str, rows_per_label: int) -> DataFrame:
    """``docs`` joined with up to ``rows_per_label`` rows of each value of ``label``.

    ``labels`` has ``doc_id`` and label columns only, so choosing reads no text. Rows are
    chosen by a hash of their id. A limit on the hash first leaves about twice the rows
    wanted, so a frequent value is never ranked whole in one task.
    """
    known = labels.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(2**53))
    counts = lookup_side(stored(known.groupBy(label).agg(F.count("*").alias("_rows")), "labelled-sample"))
    near = known.join(counts, label).withColumn("_draw", draw).where(F.col("_draw") * F.col("_rows") < 2 * rows_per_label + 20)
    order = Window.partitionBy(label).orderBy("_draw", "doc_id")
    chosen = near.withColumn("_row", F.row_number().over(order)).where(F.col("_row") <= rows_per_label)
    return docs.join(F.broadcast(chosen.drop("_row", "_rows", "_draw")), "doc_id")
