"""Jobs over the district and ZIP boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorlens.operators import geo
from donorlens.plans.district import Scope
from donorlens.session import checkpoint_root
from donorlens.sources.tables import load_tables

_GEO_TABLES = ("districts", "zip_areas")


def build_spatial_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every intersecting (district, ZIP area) pair, across all rows of both tables."""
    t = load_tables(spark, data_dir, _GEO_TABLES)
    return geo.district_zip_pairs(t.districts, t.zip_areas)


def build_district_zip_list(
    spark: SparkSession, data_dir: str, state: str = Scope.state, district: str = Scope.district
) -> DataFrame:
    """ZIP codes whose area intersects one district."""
    t = load_tables(spark, data_dir, _GEO_TABLES)
    return geo.district_zips(t.districts, t.zip_areas, state, district)


def build_district_zip_array(
    spark: SparkSession, data_dir: str, state: str = Scope.state, district: str = Scope.district
) -> DataFrame:
    """The district's ZIP set as one sorted array, the form a script variable holds."""
    return geo.district_zip_array(build_district_zip_list(spark, data_dir, state, district))


def build_district_zip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many ZIP areas intersect each district row, zero included."""
    t = load_tables(spark, data_dir, _GEO_TABLES)
    return geo.district_zip_counts(t.districts, t.zip_areas)


def build_split_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP areas that intersect two or more districts."""
    return geo.split_zips(build_spatial_intersections(spark, data_dir))


def build_boundary_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundary rows that cannot take part in an intersection test."""
    t = load_tables(spark, data_dir, _GEO_TABLES)
    return geo.boundary_problems(t.districts, "geo_id", "district_geom", "districts").unionByName(
        geo.boundary_problems(t.zip_areas, "zip_code", "zip_code_geom", "zip_areas")
    )


def build_zip_district_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """What part of each ZIP area lies in each district."""
    checkpoint_root(spark)
    t = load_tables(spark, data_dir, _GEO_TABLES)
    return geo.area_shares(t.districts, t.zip_areas, "geo_id", "district_geom", "zip_code", "zip_code_geom")
