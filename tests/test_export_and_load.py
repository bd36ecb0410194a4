"""CSV export round trip and the typed contribution load."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from donorlens.plans.loading import build_contributions_table
from donorlens.plans.reports import CSV_OPTIONS, CSV_READ_OPTIONS
from donorlens.sources import schemas
from donorlens.sources.tables import MissingColumnsError, load_contributions
from tests.reference import bag


def test_csv_round_trip_keeps_spaces_quotes_nulls_and_zeros(spark, tmp_path):
    schema = schemas.report_schema()
    blank = {f: None for f in schema.fieldNames()}
    rows = [
        {**blank, "donor_key": "01234+ann+lee", "employment_2020": " NURSE/CLINIC, RN/\"A, B\" CO",
         "list_2020": "$250 BETA,$25.5 ALPHA", "total_2020": D("275.50"), "Zip": "01234", "VANID": 7,
         "Notes": "line one\nline two", "PreferredEmail": ""},
        {**blank, "donor_key": "00002+cy+y", "Notes": "\\N", "State": "\"", "City": "NULL"},
        {**blank, "donor_key": "00001+bo+x", "Notes": "  padded  ", "State": "", "total_to_candidate": D("-5.00")},
    ]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "csv")
    df.write.options(**CSV_OPTIONS).csv(path)
    back = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    assert bag(back.collect()) == bag(df.collect())


def test_load_stacks_cycles_and_keeps_every_row(spark, tmp_path, small_dir):
    src = spark.read.parquet(f"{small_dir}/contributions.parquet")
    paths = {}
    for cycle in (2018, 2020):
        p = str(tmp_path / f"c{cycle}")
        src.where(F.col("cycle") == cycle).drop("cycle").write.parquet(p)
        paths[cycle] = p
    loaded = build_contributions_table(spark, paths, out=str(tmp_path / "table"))
    assert loaded.columns == schemas.CONTRIBUTIONS.fieldNames()
    assert bag(loaded.collect()) == bag(src.select(*loaded.columns).collect())


def test_load_fails_on_a_missing_required_column(spark, tmp_path, small_dir):
    src = spark.read.parquet(f"{small_dir}/contributions.parquet").drop("cycle", "memo_text")
    p = str(tmp_path / "c")
    src.write.parquet(p)
    with pytest.raises(MissingColumnsError):
        load_contributions(spark, {2020: p})


def test_zip_codes_stay_text(spark, tmp_path):
    df = spark.createDataFrame([("09980", "A", "B")], "zip_code string, x string, y string")
    p = str(tmp_path / "z")
    df.write.options(**CSV_OPTIONS).csv(p)
    assert spark.read.options(**CSV_READ_OPTIONS).schema(df.schema).csv(p).first().zip_code == "09980"
