"""Text preparation for language-model training corpora, as Spark jobs.

Each module holds one operator over DataFrames and the query that applies it to a
folder of tables: quality rules, near-duplicate joins, benchmark decontamination,
source mixing, token files, WARC archives, recurring-line removal, chat formatting,
toxicity and language prediction.
"""
