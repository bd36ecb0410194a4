"""Versioned tables that are updated by key, one committed version per batch.

Each batch writes a complete new version of a table into ``<root>/v=<batch>``;
Spark's ``_SUCCESS`` marker commits it.  A batch reads the newest committed
version *older than itself*, so re-running a batch (after a restart, or by
mistake) rebuilds the same version from the same base and changes nothing:
updates are idempotent, and a stopped job resumes from its last committed
batch.  Storage is any Hadoop file system, listed through Spark's own
Hadoop configuration.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch numbers of the committed versions below ``root``, ascending."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(root: str, batch: int) -> str:
    return f"{root}/v={batch:012d}"


class VersionedTable:
    """A table under ``root`` with one complete version per applied batch."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root, schema

    def versions(self) -> list[int]:
        return committed_versions(self.spark, self.root)

    def has(self, batch: int) -> bool:
        return batch in self.versions()

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed version (older than batch ``before`` if given)."""
        v = [x for x in self.versions() if before is None or x < before]
        if not v:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(version_path(self.root, v[-1]))

    def write(self, batch: int, df: DataFrame) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(version_path(self.root, batch))


def upsert(base: DataFrame, changed: DataFrame, keys) -> DataFrame:
    """Rows of ``base`` whose key is not in ``changed``, plus all of ``changed``."""
    keys = list(keys)
    cond = [base[k].eqNullSafe(changed[k]) for k in keys]
    kept = base.join(changed.select(*keys), cond, "left_anti") if keys else base
    return kept.unionByName(changed.select(*base.columns))


def semi(df: DataFrame, keys_df: DataFrame, keys) -> DataFrame:
    """Rows of ``df`` whose key (NULL-safe) appears in ``keys_df``."""
    cond = [df[k].eqNullSafe(keys_df[k]) for k in keys]
    return df.join(keys_df, cond, "left_semi")

