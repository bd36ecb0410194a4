"""Loading per-cycle contribution files into one typed table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from donorlens.session import new_work_dir
from donorlens.sources import schemas
from donorlens.sources.tables import load_contributions, write_table


def build_contributions_table(
    spark: SparkSession,
    cycle_paths: Mapping[int, str],
    out: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stack each cycle's contribution files into one table partitioned by cycle.

    Files are read with the filed schema and must carry the columns the
    report needs; every row is kept as filed.  Returns the stored table.
    """
    stacked = load_contributions(spark, cycle_paths, fmt, options)
    path = write_table(stacked, out or new_work_dir(spark, "contributions"), partition_by=("cycle",))
    return spark.read.schema(schemas.CONTRIBUTIONS).parquet(path).select(*schemas.CONTRIBUTIONS.fieldNames())
