"""Region intersection on the sphere, as equi-joins over grid cells.

Spark has no spatial predicate, and a theta join on one would be planned as a
nested loop over all pairs.  Instead regions are exploded into edges (one row
each), edges are assigned to the grid cells their bounding box touches, and
only edges sharing a cell are compared.  Two regions intersect when

* their boundaries meet: two edges cross, or an end of one lies on the other
  (this covers shared edges and corners); or
* one contains the other: the first shell vertex of some part of one region
  lies inside the other.  Insideness is the parity of the region's edges that
  cross the meridian of the point north of it (a ray to the pole), found by an
  equi-join on longitude strips.  Holes need no special case.

Edges are minor great-circle arcs.  Limits: no region may contain a pole,
edges must be shorter than 180 degrees, and NULL or empty regions match
nothing.  Pairs that come within the tolerance of touching may go either way.
The result does not depend on the cell size, which only tunes the work.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

from donorlens.functions import edge_arrays, region_overlap, sphere

# These kernels run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(edge_arrays)
cloudpickle.register_pickle_by_value(region_overlap)

# None sizes the grid from the edges themselves (``edge_cell_degrees``).
DEFAULT_CELL_DEGREES = None
MIN_CELL_DEGREES = 1e-4
MAX_CELL_DEGREES = 1.0
DEFAULT_TOLERANCE = 1e-10  # radians
# Shares up to this are rounding errors of regions that only touch.
SMALLEST_SHARE = 1e-6


class _Grid:
    """A lon/lat grid whose columns divide 360 degrees exactly (SQL text helpers)."""

    def __init__(self, cell_degrees: float):
        if not cell_degrees > 0:
            raise ValueError("cell_degrees must be positive")
        self.n_lon = max(1, int(round(360.0 / cell_degrees)))
        self.width = 360.0 / self.n_lon
        self.n_lat = int(math.ceil(180.0 / self.width))

    def lon_cell(self, lon: str) -> str:
        return f"CAST(floor(({lon} + 180.0) / {self.width!r}) AS BIGINT)"

    def lat_cell(self, lat: str) -> str:
        raw = f"CAST(floor(({lat} + 90.0) / {self.width!r}) AS BIGINT)"
        return f"least(greatest({raw}, CAST(0 AS BIGINT)), CAST({self.n_lat - 1} AS BIGINT))"

    def wrap(self, idx: str) -> str:
        return f"pmod({idx}, CAST({self.n_lon} AS BIGINT))"

    def lon_range(self, lo: str, hi: str) -> str:
        return f"sequence({self.lon_cell(lo)}, {self.lon_cell(hi)})"

    def lat_range(self, lo: str, hi: str) -> str:
        return f"sequence({self.lat_cell(lo)}, {self.lat_cell(hi)})"


def region_edges(regions: DataFrame, id_col: str, geom_col: str, margin_deg: float = 0.0) -> DataFrame:
    """One row per edge: region id, part, ring, position, ends, vectors and extent.

    ``n`` is the unit normal of the edge's great circle, ``ta``/``tb`` the
    directions of travel at its ends, ``lon_lo..lon_hi`` its longitude span
    the short way round (it may pass 180) and ``lat_lo..lat_hi`` its latitude
    range including the arc's bulge, all widened by ``margin_deg``.

    This is one vectorized pass over the boundary table in Arrow batches.
    Written as column expressions, the same arithmetic makes Catalyst copy
    the vector expressions into inferred filters of the later joins and
    evaluate them again for every row.
    """
    schema = _edge_schema(regions.schema[id_col].dataType)
    arrow_schema = to_arrow_schema(schema)
    src = regions.select(F.col(id_col).alias("rid"), F.col(geom_col).alias("geom"))
    return src.mapInArrow(lambda it: edge_arrays.edge_batches(it, margin_deg, arrow_schema), schema)


def _edge_schema(id_type) -> StructType:
    return StructType(
        [
            StructField("rid", id_type),
            StructField("part", IntegerType()),
            StructField("ring", IntegerType()),
            StructField("i", IntegerType()),
        ]
        + [StructField(c, DoubleType()) for c in edge_arrays.EDGE_FIELDS]
        + [StructField(edge_arrays.ANCHOR_FIELD, BooleanType())]
    )


def _edge_cells(edges: DataFrame, grid: _Grid) -> DataFrame:
    """Explode each edge into the grid cells its arc passes, column by column.

    Within a column the arc keeps between its latitudes at the column's two
    sides, but for a bulge that the column's width bounds.  So cells grow with
    an edge's length, not with the area of its bounding box.  Arcs close to a
    meridian span hardly any columns and take their whole latitude range.
    """
    columns = edges.select("*", F.explode(F.expr(grid.lon_range("lon_lo", "lon_hi"))).alias("_col"))

    def latitude(lon: str) -> str:
        at = f"radians({lon})"
        return f"degrees(atan(-(nx * cos({at}) + ny * sin({at})) / nullif(nz, 0D)))"

    west = latitude(f"greatest(_col * {grid.width!r} - 180.0, lon_lo)")
    east = latitude(f"least((_col + 1) * {grid.width!r} - 180.0, lon_hi)")
    bulge = math.degrees(math.radians(grid.width) ** 2 / 8) + 1e-6
    sides = columns.select("*", F.expr(west).alias("_west"), F.expr(east).alias("_east"))
    steep = "abs(nz) < 1e-3"
    spans = sides.select(
        "*",
        F.expr(f"CASE WHEN {steep} THEN lat_lo ELSE greatest(lat_lo, least(_west, _east) - {bulge!r}) END").alias("_low"),
        F.expr(f"CASE WHEN {steep} THEN lat_hi ELSE least(lat_hi, greatest(_west, _east) + {bulge!r}) END").alias("_high"),
    )
    cells = spans.select("*", F.explode(F.expr(grid.lat_range("_low", "greatest(_low, _high)"))).alias("_row"))
    return cells.select("*", F.expr(f"_row * {grid.n_lon} + {grid.wrap('_col')}").alias("cell"))


_EDGE_COLS = ("rid",) + tuple(p + k for p in ("a", "b", "n", "ta", "tb") for k in "xyz")


def _boundary_pairs(left: DataFrame, right: DataFrame, grid: _Grid, tol: float) -> DataFrame:
    l = _edge_cells(left, grid).select("cell", *[F.col(c).alias("l_" + c) for c in _EDGE_COLS])
    r = _edge_cells(right, grid).select("cell", *[F.col(c).alias("r_" + c) for c in _EDGE_COLS])
    a, b = sphere.vec("l_a"), sphere.vec("l_b")
    c, d = sphere.vec("r_a"), sphere.vec("r_b")
    ln, rn = sphere.vec("l_n"), sphere.vec("r_n")
    lta, ltb = sphere.vec("l_ta"), sphere.vec("l_tb")
    rta, rtb = sphere.vec("r_ta"), sphere.vec("r_tb")
    meet = " OR ".join(
        [
            sphere.arcs_cross(ln, rn, a, b, c, d),
            sphere.on_arc(ln, lta, ltb, a, b, c, tol),
            sphere.on_arc(ln, lta, ltb, a, b, d, tol),
            sphere.on_arc(rn, rta, rtb, c, d, a, tol),
            sphere.on_arc(rn, rta, rtb, c, d, b, tol),
        ]
    )
    return l.join(r, "cell").where(F.expr(meet)).select(
        F.col("l_rid").alias("left_rid"), F.col("r_rid").alias("right_rid")
    )


def _part_anchors(edges: DataFrame, grid: _Grid) -> DataFrame:
    """One shell vertex of every part (the start of its first kept edge, marked by the kernel).

    Any vertex of a part's shell is a point of the region, so it serves as
    the witness for containment.
    """
    return edges.where(F.col("anchor")).select(
        "rid",
        "part",
        F.col("a_lon").alias("p_lon"),
        F.col("ax").alias("px"),
        F.col("ay").alias("py"),
        F.col("az").alias("pz"),
        F.expr(grid.lon_cell(sphere.wrap_degrees("a_lon"))).alias("strip"),
    )


def _containment_pairs(points: DataFrame, edges: DataFrame, grid: _Grid) -> DataFrame:
    """(point's region, edge's region) where the point lies inside the edge's region.

    An edge counts when it crosses the point's meridian north of the point
    (a ray to the pole); an odd count means inside a ring.  A region is the
    union of its parts, and a part its first ring without its later ones.
    """
    e = edges.select(
        F.explode(F.expr(grid.lon_range("lon_lo", "lon_hi"))).alias("_col"),
        F.col("rid").alias("e_rid"),
        F.col("part").alias("e_part"),
        F.col("ring").alias("e_ring"),
        "a_lon",
        "b_lon",
        "nx",
        "ny",
        "nz",
    ).select("*", F.expr(grid.wrap("_col")).alias("strip"))
    p = points.select("strip", F.col("rid").alias("p_rid"), "part", "p_lon", "px", "py", "pz")
    da = sphere.wrap_degrees("a_lon - p_lon")
    db = sphere.wrap_degrees("b_lon - p_lon")
    side = sphere.dot(sphere.vec("n"), sphere.vec("p"))
    crosses_north = f"(({da} > 0) != ({db} > 0)) AND abs({da} - {db}) < 180.0 AND {side} * ({db} - {da}) < 0"
    hits = p.join(e, "strip").where(F.expr(crosses_north))
    rings = hits.groupBy("p_rid", "part", "e_rid", "e_part", "e_ring").count().where(F.col("count") % 2 == 1)
    parts = rings.groupBy("p_rid", "part", "e_rid", "e_part").agg(
        F.min("e_ring").alias("first_ring"), F.max("e_ring").alias("last_ring")
    )
    return parts.where("first_ring = 0 AND last_ring = 0").select("p_rid", "e_rid")


REGIONS_PER_TASK = 64


def _spread(regions: DataFrame) -> DataFrame:
    """Spread boundary rows over enough tasks for the work they carry.

    Boundary tables are small in bytes but heavy in work per row, so the one
    or two tasks their files give would carry the edge kernel and the
    broadcast joins that run inside them.  Rows are redistributed to about
    ``REGIONS_PER_TASK`` per task, never more tasks than the cluster's slots.
    """
    slots = max(1, regions.sparkSession.sparkContext.defaultParallelism)
    wanted = min(slots, max(1, math.ceil(regions.count() / REGIONS_PER_TASK)))
    if wanted <= regions.rdd.getNumPartitions():
        return regions
    return regions.repartition(wanted)


def edge_cell_degrees(*edge_sets: DataFrame, quantile: float = 0.9) -> float:
    """A grid cell size that fits the edges: the 90th percentile of their extents.

    Cells much larger than the edges hold many edges of both sides, and the
    edge pairs to test grow with the square of the boundary detail; cells
    much smaller cut each long edge into many cells.  A cell as wide as most
    edges keeps nearly every edge in one to four cells at any detail.  The
    percentile is a distributed sketch; one number reaches Spark's driver.
    """
    extents = None
    for edges in edge_sets:
        e = edges.select(
            F.greatest(F.col("lon_hi") - F.col("lon_lo"), F.col("lat_hi") - F.col("lat_lo")).alias("extent")
        )
        extents = e if extents is None else extents.unionByName(e)
    q = extents.agg(F.percentile_approx("extent", quantile, 1000)).first()[0]
    if q is None:
        return MAX_CELL_DEGREES
    return min(MAX_CELL_DEGREES, max(MIN_CELL_DEGREES, float(q)))


def spatial_join(
    left: DataFrame,
    right: DataFrame,
    left_id: str,
    left_geom: str,
    right_id: str,
    right_geom: str,
    cell_degrees: float | None = DEFAULT_CELL_DEGREES,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Distinct ``(left_id, right_id)`` pairs of regions that share a point.

    Touching and containment count.  The relation is symmetric and does not
    depend on ``cell_degrees``, which only sets the grid used to pair edges;
    ``None`` sizes the grid from the edges (``edge_cell_degrees``).
    """
    if left_id == right_id:
        raise ValueError("left_id and right_id must differ; rename one side first")
    margin = math.degrees(tolerance) + 1e-9
    l_edges = region_edges(_spread(left), left_id, left_geom, margin)
    r_edges = region_edges(_spread(right), right_id, right_geom, margin)
    grid = _Grid(cell_degrees if cell_degrees is not None else edge_cell_degrees(l_edges, r_edges))
    boundary = _boundary_pairs(l_edges, r_edges, grid, tolerance)
    left_in_right = _containment_pairs(_part_anchors(l_edges, grid), r_edges, grid).select(
        F.col("p_rid").alias("left_rid"), F.col("e_rid").alias("right_rid")
    )
    right_in_left = _containment_pairs(_part_anchors(r_edges, grid), l_edges, grid).select(
        F.col("e_rid").alias("left_rid"), F.col("p_rid").alias("right_rid")
    )
    pairs = boundary.unionByName(left_in_right).unionByName(right_in_left).distinct()
    return pairs.select(F.col("left_rid").alias(left_id), F.col("right_rid").alias(right_id))


def area_shares(
    parts: DataFrame, wholes: DataFrame, part_id: str, part_geom: str, whole_id: str, whole_geom: str
) -> DataFrame:
    """``(part_id, whole_id, area_share)``: how much of each whole's area lies in each part.

    Pairs that share no area have no row. Only pairs of regions that meet are measured.
    """
    pairs = spatial_join(parts, wholes, part_id, part_geom, whole_id, whole_geom)
    both = pairs.join(parts.select(part_id, part_geom), part_id).join(wholes.select(whole_id, whole_geom), whole_id)

    def measure(batches):
        for batch in batches:
            wholes_seen = [region_overlap.region_of(g) for g in batch.column(3)]
            shares = [region_overlap.area_share(region_overlap.region_of(g), w) for g, w in zip(batch.column(2), wholes_seen)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shares, pa.float64())], names)

    names = [part_id, whole_id, "area_share"]
    schema = StructType([pairs.schema[part_id], pairs.schema[whole_id], StructField("area_share", DoubleType())])
    measured = _spread(both.select(part_id, whole_id, part_geom, whole_geom).checkpoint()).mapInArrow(measure, schema)
    return measured.where(F.col("area_share") > SMALLEST_SHARE)


def select_district(districts: DataFrame, state: str, district: str) -> DataFrame:
    """District rows of one state and district code, compared exactly."""
    return districts.where(
        (F.col("state_fips_code") == F.lit(state)) & (F.col("district_fips_code") == F.lit(district))
    )


def district_zip_pairs(
    districts: DataFrame, zip_areas: DataFrame, cell_degrees: float | None = DEFAULT_CELL_DEGREES
) -> DataFrame:
    """Every intersecting ``(geo_id, zip_code)`` pair."""
    return spatial_join(
        districts.select("geo_id", "district_geom"),
        zip_areas.select("zip_code", "zip_code_geom"),
        "geo_id",
        "district_geom",
        "zip_code",
        "zip_code_geom",
        cell_degrees,
    )


def district_zips(
    districts: DataFrame,
    zip_areas: DataFrame,
    state: str,
    district: str,
    cell_degrees: float | None = DEFAULT_CELL_DEGREES,
) -> DataFrame:
    """Distinct ZIP codes whose area intersects the chosen district.

    An unknown district gives an empty result with the ``zip_code`` column,
    never all ZIPs.  ZIPs are not filtered by state.
    """
    chosen = select_district(districts, state, district)
    return district_zip_pairs(chosen, zip_areas, cell_degrees).select("zip_code").distinct()


def district_zip_array(zips: DataFrame) -> DataFrame:
    """The ZIP set as one sorted array value and its length; one row always."""
    agg = zips.agg(F.array_sort(F.collect_set("zip_code")).alias("zip_codes"))
    return agg.select("zip_codes", F.size("zip_codes").cast("long").alias("n_zips"))


def district_zip_counts(
    districts: DataFrame, zip_areas: DataFrame, cell_degrees: float | None = DEFAULT_CELL_DEGREES
) -> DataFrame:
    """ZIP areas intersecting each district row, zero included."""
    counts = (
        district_zip_pairs(districts, zip_areas, cell_degrees)
        .groupBy("geo_id")
        .agg(F.countDistinct("zip_code").alias("n_zips"))
    )
    return (
        districts.select("geo_id", "state_fips_code", "district_fips_code")
        .join(counts, "geo_id", "left")
        .select(
            "geo_id",
            "state_fips_code",
            "district_fips_code",
            F.coalesce(F.col("n_zips"), F.lit(0)).cast("long").alias("n_zips"),
        )
    )


def split_zips(pairs: DataFrame) -> DataFrame:
    """ZIP codes that intersect two or more districts, with those districts."""
    return (
        pairs.groupBy("zip_code")
        .agg(F.array_sort(F.collect_set("geo_id")).alias("geo_ids"))
        .select("zip_code", F.size("geo_ids").cast("long").alias("n_districts"), "geo_ids")
        .where(F.col("n_districts") >= 2)
    )


def boundary_problems(regions: DataFrame, id_col: str, geom_col: str, source: str) -> DataFrame:
    """Rows whose geometry cannot take part in an intersection test.

    ``problem`` is the first of: ``null`` (no geometry), ``empty`` (no parts or
    only parts without vertices) and ``short_ring`` (a ring with fewer than
    three distinct vertices).
    """
    g = F.col(geom_col)

    def part_empty(p: Column) -> Column:
        return F.size(F.flatten(p)) == 0

    short = F.exists(
        g,
        lambda p: F.exists(
            p,
            lambda r: F.size(F.array_distinct(F.filter(r, lambda v: v.isNotNull()))) < 3,
        ),
    )
    problem = (
        F.when(g.isNull(), "null")
        .when((F.size(g) == 0) | F.forall(g, part_empty), "empty")
        .when(short, "short_ring")
    )
    return regions.select(
        F.lit(source).alias("source"), F.col(id_col).alias("id"), problem.alias("problem")
    ).where(F.col("problem").isNotNull())
