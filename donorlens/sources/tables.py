"""Reading the input tables with declared schemas, and writing results.

A folder of tables holds one dataset per table, named ``<table>.parquet`` (a
file or a folder of part files).  Every reader checks that the files carry the
required columns before any job runs: reading with a declared schema alone
would silently turn a missing column into NULLs.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from donorlens.sources import schemas


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs."""


def require_columns(columns, required, what: str) -> None:
    """Fail with a clear message when any of ``required`` is not in ``columns``."""
    present = set(columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required column(s): {', '.join(missing)}")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required=(),
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``path`` with a declared schema after checking its own columns.

    Only the file footers (or the CSV header) are consulted for the check.
    Columns stored with another type are cast to the declared one; columns of
    ``schema`` that are absent and not required come back as NULL.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "csv":
        # Header-only check; the declared schema then decides the types.
        actual = reader.option("header", "true").option("inferSchema", "false").load(path).columns
        require_columns(actual, required, path)
        return spark.read.format(fmt).options(**(options or {})).schema(schema).load(path)
    # Self-describing formats: open once, check, then conform to the schema.
    df = reader.load(path)
    require_columns(df.columns, required, path)
    stored = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in stored:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif stored[f.name] != f.dataType.simpleString():
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the seven input tables from a folder of tables."""
    schema, required = schemas.TABLES[name]
    return read_with_schema(spark, table_path(data_dir, name), schema, required)


@dataclass(frozen=True)
class DonorTables:
    """The seven inputs of the donor report."""

    districts: DataFrame
    zip_areas: DataFrame
    committees: DataFrame
    contributions: DataFrame
    voters: DataFrame
    contacts: DataFrame
    campaign_gifts: DataFrame


def load_tables(spark: SparkSession, data_dir: str, names=None) -> DonorTables:
    """Read all seven input tables (lazily) from ``data_dir``.

    ``names`` limits the tables actually read; the others are left as None so
    that a job touching only contributions does not open the voter file.
    """
    wanted = set(names) if names is not None else set(schemas.TABLES)
    frames = {n: (read_table(spark, data_dir, n) if n in wanted else None) for n in schemas.TABLES}
    return DonorTables(**frames)


def load_contributions(
    spark: SparkSession,
    cycle_paths: Mapping[int, str],
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stack per-cycle contribution files into one table tagged by ``cycle``.

    Each cycle's files are read with the filed 21-column schema and checked for
    the columns the report needs; a file that lacks one fails the load, while
    NULL values do not.  Every row is kept: repeats and amendments included.
    """
    if not cycle_paths:
        raise ValueError("no contribution files given")
    stacked = None
    for cycle, path in sorted(cycle_paths.items()):
        frame = read_with_schema(
            spark, path, schemas.FILED_CONTRIBUTIONS, schemas.CONTRIBUTION_REQUIRED, fmt, options
        ).withColumn("cycle", F.lit(int(cycle)).cast("int"))
        stacked = frame if stacked is None else stacked.unionByName(frame)
    return stacked


def write_table(df: DataFrame, path: str, partition_by=(), mode: str = "errorifexists") -> str:
    """Write ``df`` as a Parquet table (optionally partitioned) and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path

