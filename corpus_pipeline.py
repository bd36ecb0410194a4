"""From raw documents to token files for training.

Each stage takes the documents that the stage before it kept, and its result is written
to the shared folder before the next one reads it. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorlens.llm.common import read_table, stored
from donorlens.llm.decontamination import drop_leaking_documents
from donorlens.llm.mixing import take_source_mix
from donorlens.llm.quality import keep_good_documents
from donorlens.llm.similarity import keep_one_of_each
from donorlens.llm.token_files import tokenize_corpus

STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_decontamination", drop_leaking_documents),
    ("source_mix", take_source_mix),
    ("token_files", tokenize_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the table ``documents`` and return the index of the token files."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
