"""Intersection of regions on the sphere, on hand-made boxes with known answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.types import StringType, StructField, StructType

from donorlens.operators import geo
from donorlens.plans import geography
from donorlens.sources.schemas import GEO


def box(w, s, e, n):
    return [(w, s), (e, s), (e, n), (w, n)]


def region(*parts):
    return [[[{"lon": float(x), "lat": float(y)} for x, y in ring] for ring in part] for part in parts]


A = box(0, 0, 4, 4)
CASES = [
    ("overlap", region([A]), region([box(3, 3, 5, 5)]), True),
    ("disjoint", region([A]), region([box(6, 0, 7, 1)]), False),
    ("right_inside_left", region([A]), region([box(1, 1, 2, 2)]), True),
    ("left_inside_right", region([A]), region([box(-1, -1, 5, 5)]), True),
    ("shared_edge", region([A]), region([box(4, 1, 5, 2)]), True),
    ("shared_corner", region([A]), region([box(4, 4, 5, 5)]), True),
    ("cross_no_vertex_inside", region([box(0, 1, 4, 2)]), region([box(1, 0, 2, 4)]), True),
    ("inside_a_hole", region([A, box(1, 1, 3, 3)]), region([box(1.5, 1.5, 2.5, 2.5)]), False),
    ("touches_hole_edge", region([A, box(1, 1, 3, 3)]), region([box(1, 1.5, 2, 2)]), True),
    ("only_boxes_overlap", region([[(0, 0), (4, 0), (0, 4)]]), region([box(3, 3, 4, 4)]), False),
    ("second_part", region([box(0, 0, 1, 1)], [box(10, 0, 14, 4)]), region([box(11, 1, 12, 2)]), True),
    ("north_edge_bulges", region([box(-30, 40, 30, 50)]), region([box(-1, 51, 1, 52)]), True),
    ("south_edge_bulges", region([box(-30, 40, 30, 50)]), region([box(-1, 41, 1, 42)]), False),
    ("across_antimeridian", region([box(179, 0, -179, 2)]), region([box(-179.8, 0.5, -179.2, 1)]), True),
    ("far_side_of_globe", region([box(179, 0, -179, 2)]), region([box(-0.5, 0.5, 0.5, 1)]), False),
    ("repeated_vertex", region([[(0, 0), (4, 0), (4, 0), (4, 4), (0, 4)]]), region([box(4, 2, 5, 3)]), True),
    ("inside_two_overlapping_parts", region([A], [box(2, 2, 6, 6)]), region([box(2.5, 2.5, 3.5, 3.5)]), True),
    ("inside_two_overlapping_holes", region([box(0, 0, 9, 9), box(1, 1, 5, 5), box(3, 3, 8, 8)]), region([box(3.5, 3.5, 4.5, 4.5)]), False),
    ("hole_past_its_shell", region([A, box(3, 1, 7, 3)]), region([box(5, 1.5, 6, 2.5)]), False),
    ("across_a_hole_edge_outside_its_shell", region([A, box(3, 1, 7, 3)]), region([box(6.5, 1.5, 7.5, 2.5)]), False),
    ("across_a_hole_edge_in_another_hole", region([box(0, 0, 9, 9), box(1, 1, 5, 5), box(3, 3, 8, 8)]), region([box(4.6, 4, 5.4, 4.6)]), False),
    ("across_an_edge_in_another_part", region([A], [box(2, 2, 6, 6)]), region([box(3.5, 2.5, 4.5, 3.5)]), True),
    ("null_geometry", None, region([A]), False),
    ("empty_geometry", [], region([A]), False),
]

LEFT = StructType([StructField("lid", StringType()), StructField("lg", GEO)])
RIGHT = StructType([StructField("rid", StringType()), StructField("rg", GEO)])


@pytest.fixture(scope="module")
def sides(spark):
    left = spark.createDataFrame([(c[0], c[1]) for c in CASES], LEFT)
    right = spark.createDataFrame([(c[0], c[2]) for c in CASES], RIGHT)
    return left, right


def brute_expected():
    return {(name, name) for name, _, _, hit in CASES if hit}


@pytest.mark.parametrize("cell", [None, 0.1, 1.0, 7.5, 90.0])
def test_cases_at_any_cell_size(spark, sides, cell):
    left, right = sides
    got = {(r.lid, r.rid) for r in geo.spatial_join(left, right, "lid", "lg", "rid", "rg", cell).collect()}
    same_case = {p for p in got if p[0] == p[1]}
    assert same_case == brute_expected()


def test_symmetric(spark, sides):
    left, right = sides
    ab = {(r.lid, r.rid) for r in geo.spatial_join(left, right, "lid", "lg", "rid", "rg", 1.0).collect()}
    ba = {(r.lid, r.rid) for r in geo.spatial_join(right, left, "rid", "rg", "lid", "lg", 1.0).collect()}
    assert ab == ba


def test_same_id_names_rejected(spark, sides):
    left, _ = sides
    with pytest.raises(ValueError):
        geo.spatial_join(left, left, "lid", "lg", "lid", "lg")


def test_boundary_problems(spark):
    rows = [
        ("ok", region([A])),
        ("nothing", None),
        ("no_parts", []),
        ("empty_part", [[]]),
        ("line", region([[(0, 0), (1, 1), (0, 0)]])),
    ]
    df = spark.createDataFrame(rows, LEFT)
    got = {(r.id, r.problem) for r in geo.boundary_problems(df, "lid", "lg", "t").collect()}
    assert got == {("nothing", "null"), ("no_parts", "empty"), ("empty_part", "empty"), ("line", "short_ring")}


def test_unknown_district_gives_no_zips(spark, small_dir):
    from donorlens.sources.tables import load_tables

    t = load_tables(spark, small_dir, ("districts", "zip_areas"))
    zips = geo.district_zips(t.districts, t.zip_areas, "36", "DISTRICT")
    assert zips.columns == ["zip_code"] and zips.count() == 0
    empty = geo.district_zips(t.districts, t.zip_areas, "34", "ZZ")
    assert empty.count() == 0


def test_district_zip_array_has_one_row_even_when_empty(spark, small_dir):
    from donorlens.sources.tables import load_tables

    t = load_tables(spark, small_dir, ("districts", "zip_areas"))
    row = geo.district_zip_array(geo.district_zips(t.districts, t.zip_areas, "99", "01")).collect()
    assert len(row) == 1 and row[0].zip_codes == [] and row[0].n_zips == 0


def test_cell_size_follows_edges_within_bounds(spark):
    def edges(extents):
        return spark.createDataFrame(
            [(0.0, e, 10.0, 10.0 + e / 2) for e in extents], "lon_lo double, lon_hi double, lat_lo double, lat_hi double"
        )

    assert geo.edge_cell_degrees(edges([1e-6] * 20)) == geo.MIN_CELL_DEGREES
    assert geo.edge_cell_degrees(edges([5.0] * 20)) == geo.MAX_CELL_DEGREES
    # Most edges are 0.01 degree long, a few long ones do not set the size.
    assert geo.edge_cell_degrees(edges([0.01] * 95), edges([3.0] * 5)) == pytest.approx(0.01)


def test_cells_grow_with_edge_length_not_area(spark):
    fine = [(10 + 0.001 * i, 0) for i in range(400)] + [(10.2, 0.001)]
    rows = [("fine", region([fine])), ("long", region([[(0, 0), (5, 5), (0, 0.001)]]))]
    left = spark.createDataFrame(rows, LEFT)
    edges = geo.region_edges(left, "lid", "lg", 1e-9)
    cells = geo._edge_cells(edges, geo._Grid(geo.edge_cell_degrees(edges)))
    assert cells.count() < 100_000
    right = spark.createDataFrame([("on", region([box(2, 1.9, 2.1, 2.2)])), ("off", region([box(2, 3, 2.1, 3.1)]))], RIGHT)
    pairs = {tuple(r) for r in geo.spatial_join(left, right, "lid", "lg", "rid", "rg", 0.001).collect()}
    assert pairs == {("long", "on")}


def share_on_a_grid(part, whole, n=400):
    """Share of the area of ``whole`` in ``part``, by cells of equal area."""

    def inside(shape, lon, lat):
        def odd(ring):
            hit = np.zeros(lon.shape, bool)
            for a, b in zip(ring, ring[1:] + ring[:1], strict=True):
                (x0, y0), (x1, y1) = (a["lon"], a["lat"]), (b["lon"], b["lat"])
                hit ^= ((x0 > lon) != (x1 > lon)) & (lat < y0 + (lon - x0) * (y1 - y0) / ((x1 - x0) or 1))
            return hit

        return np.any([odd(rings[0]) & ~np.any([np.zeros(lon.shape, bool), *map(odd, rings[1:])], axis=0) for rings in shape], axis=0)

    points = [(v["lon"], v["lat"]) for rings in whole for ring in rings for v in ring]
    (w, s), (e, t) = np.min(points, axis=0), np.max(points, axis=0)
    step = (np.arange(n) + 0.5) / n
    lon, up = np.meshgrid(w + (e - w) * step, step)
    low, high = np.sin(np.radians([s, t]))
    lat = np.degrees(np.arcsin(low + (high - low) * up))
    here = inside(whole, lon, lat)
    return (here & inside(part, lon, lat)).sum() / here.sum()


def small(ring):
    """A ring near 40 degrees north, a tenth as large, with short edges that hardly bulge."""
    corners = [(x / 10, 40 + y / 10) for x, y in ring]
    ends = corners[1:] + corners[:1]
    return [(a + (c - a) * k / 8, b + (d - b) * k / 8) for (a, b), (c, d) in zip(corners, ends, strict=True) for k in range(8)]


SHARES = {
    "half": ([[A]], [[box(2, 0, 6, 4)]]),
    "whole": ([[box(-1, -1, 9, 9)]], [[A]]),
    "touching": ([[A]], [[box(4, 0, 6, 4)]]),
    "holes on both sides": ([[box(0, 0, 8, 8), box(2, 2, 5, 5)]], [[box(1, 1, 9, 7)[::-1], box(4, 3, 7, 6)]]),
    "overlapping parts": ([[A], [box(2, 1, 7, 5)[::-1]]], [[box(1, 0, 8, 3)], [box(3, 2, 9, 6)]]),
    "hole past its shell": ([[A, box(3, 1, 7, 3)], [box(5, 0, 8, 4)]], [[box(2, 0, 6, 4)], [box(20, 0, 22, 2)]]),
    "slanted": ([[[(0, 0), (7, 1), (3, 6)]]], [[[(1, -1), (6, 5), (0, 4)]]]),
    "island in a hole": ([[box(2, 2, 5, 5)]], [[box(0, 0, 8, 8), box(2, 2, 5, 5)]]),
}


def test_area_shares_match_a_grid(spark):
    shapes = {name: [region(*[[small(r) for r in part] for part in side]) for side in sides] for name, sides in SHARES.items()}
    left = spark.createDataFrame([(n, s[0]) for n, s in shapes.items()], LEFT)
    right = spark.createDataFrame([(n, s[1]) for n, s in shapes.items()], RIGHT)
    got = {r.lid: r.area_share for r in geo.area_shares(left, right, "lid", "lg", "rid", "rg").where("lid = rid").collect()}
    want = {name: share_on_a_grid(*s) for name, s in shapes.items()}
    assert set(got) == {name for name, share in want.items() if share > 0}
    for name, share in got.items():
        assert share == pytest.approx(want[name], rel=0.01), name


def test_shares_of_the_boundary_tables_match_a_grid(spark, small_dir):
    shares = geography.build_zip_district_shares(spark, small_dir).where("area_share > 0.05").orderBy("zip_code", "geo_id").limit(30)
    tables = [spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("districts", "zip_areas")]
    for row in shares.join(tables[0], "geo_id").join(tables[1], "zip_code").collect():
        whole, part = ([[[v.asDict() for v in ring] for ring in rings] for rings in g] for g in (row.zip_code_geom, row.district_geom))
        assert row.area_share == pytest.approx(share_on_a_grid(part, whole), rel=0.01)
