"""Person keys from filed names and the text rules the report depends on."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from donorlens.functions.keys import key_from_full_name, key_from_parts
from donorlens.functions.text import amount_text, extract_or_null, join_or_null

NAME_CASES = [
    ("DOE, JANE Q", "10001+jane+doe"),
    ("DOE,JANE", None),
    ("", None),
    (None, None),
    ("DOE,  JANE", "10001++doe"),
    ("DOE, ", "10001++doe"),
    (" DOE, JANE", "10001+jane+"),
    ("VAN DYKE, ANN", "10001+ann+van"),
    ("DOE, JR., JOHN", "10001+jr.,+doe"),
    ("DOE, JANE, MD", "10001+jane,+doe"),
    ("DOE, MR. JOHN", "10001+mr.+doe"),
    ("Doe, Jane", "10001+jane+doe"),
]


def test_keys_from_filed_names(spark):
    schema = StructType([StructField("name", StringType())])
    df = spark.createDataFrame([(n,) for n, _ in NAME_CASES], schema)
    got = df.select("name", key_from_full_name(F.lit("10001"), F.col("name")).alias("k")).collect()
    assert [r.k for r in got] == [k for _, k in NAME_CASES]


def test_keys_from_parts_keep_text_as_filed(spark):
    rows = [("10001-1234", "Jane", "Doe"), ("10001", None, "Doe"), ("10001", "JANE ", "DOE")]
    df = spark.createDataFrame(rows, "z string, f string, l string")
    got = [r.k for r in df.select(key_from_parts(F.col("z"), F.col("f"), F.col("l")).alias("k")).collect()]
    assert got == ["10001-1234+jane+doe", None, "10001+jane +doe"]


def test_lower_case_uses_unicode_default_mapping(spark):
    df = spark.createDataFrame([("10001", "İLKE", "ÖZ")], "z string, f string, l string")
    got = df.select(key_from_parts(F.col("z"), F.col("f"), F.col("l")).alias("k")).first().k
    assert got == "10001+" + "İLKE".lower() + "+" + "ÖZ".lower()


@pytest.mark.parametrize(
    "amount, text",
    [("250.00", "250"), ("25.50", "25.5"), ("-20.00", "-20"), ("100.00", "100"), ("0.05", "0.05"),
     ("12000000.00", "12000000"), ("10.10", "10.1")],
)
def test_amount_text(spark, amount, text):
    df = spark.createDataFrame([(Decimal(amount),)], StructType([StructField("a", DecimalType(18, 2))]))
    assert df.select(amount_text(F.col("a")).alias("t")).first().t == text


def test_no_match_is_null_not_empty(spark):
    df = spark.createDataFrame([("PLATFORM TIP",), ("EARMARKED (C00012345)",), (None,)], "m string")
    got = [r.x for r in df.select(extract_or_null(F.col("m"), "C[0-9]+", 0).alias("x")).collect()]
    assert got == [None, "C00012345", None]


def test_join_or_null(spark):
    df = spark.createDataFrame([(["a", None, "b"],), ([None],), ([],)], "xs array<string>")
    got = [r.j for r in df.select(join_or_null(F.col("xs")).alias("j")).collect()]
    assert got == ["a,b", None, None]
