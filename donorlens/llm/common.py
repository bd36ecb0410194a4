"""Column expressions and table helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.session import new_work_dir

# Words are runs of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return.
SEPARATORS = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, job: str, **options: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage, survives lost executors, and gives Spark the true size
    of the table when it chooses how to join it. ``options`` are those of the Parquet writer.
    """
    path = os.path.join(new_work_dir(df.sparkSession, job), "table")
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup_side(df: DataFrame, max_rows: int = 5_000_000) -> DataFrame:
    """A stored table of a few numbers a row, marked for broadcast if it has few rows.

    A larger table is left as it is, for a shuffled join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def with_row(docs: DataFrame, **named: Column | str) -> DataFrame:
    """The columns ``named``, beside ``row``, which holds all columns of ``docs``.

    A job's own columns then can't clash with those of a table, whatever their names.
    """
    whole = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    return docs.select(whole, *[(docs[c] if isinstance(c, str) else c).alias(name) for name, c in named.items()])


def row_columns(docs: DataFrame, *but: str) -> list[Column]:
    """The columns of ``docs``, taken from ``row``, without those that a result replaces."""
    return [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c.lower() not in but]


def words(text: Column) -> Column:
    """The words of a text in order; NULL has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATORS), lambda w: w != "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row.

    Catalyst copies an expression into every place that uses it, also inside
    lambdas that run once per array element. A lambda's own variable is bound once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
