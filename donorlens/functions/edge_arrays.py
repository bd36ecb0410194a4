"""Region boundaries to edge arrays, in Arrow batches.

This module runs inside Python workers: it uses only NumPy and PyArrow and is
shipped to executors by value, so they need not have the package installed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from donorlens.functions.region_overlap import region_of, true_border

EDGE_FIELDS = (
    ["a_lon", "a_lat", "b_lon", "b_lat"]
    + [p + k for p in ("a", "b", "n", "ta", "tb") for k in "xyz"]
    + ["lon_lo", "lon_hi", "lat_lo", "lat_hi"]
)
# The boolean column marking the first kept edge of each part's shell.
ANCHOR_FIELD = "anchor"


def _runs(parent):
    """Position of each child within its parent's run, and the run's first index.

    ``parent`` must be non-decreasing, as Arrow's list parent indices are.
    """
    n = len(parent)
    if n == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    change = np.r_[True, parent[1:] != parent[:-1]]
    first = np.flatnonzero(change)[np.cumsum(change) - 1]
    return np.arange(n) - first, first


def _wrap(d):
    return np.mod(d + 180.0, 360.0) - 180.0


def _unit(lon_deg, lat_deg):
    lon, lat = np.radians(lon_deg), np.radians(lat_deg)
    c = np.cos(lat)
    return np.stack([c * np.cos(lon), c * np.sin(lon), np.sin(lat)], axis=1)


def _redrawn(geom, row_of_ring):
    """Rows, starts and ends (degrees) of the true borders of regions whose rings meet or overlap.

    Only there can an edge lie inside its region or outside it, where it borders nothing.
    """
    rows, starts, ends = [np.zeros(0, np.int64)], [np.zeros((0, 2))], [np.zeros((0, 2))]
    for row in np.unique(row_of_ring[1:][row_of_ring[1:] == row_of_ring[:-1]]):
        region = region_of(geom[int(row)])
        border = true_border(region) if len(region.start) else None
        if border:
            rows.append(np.full(len(border[0]), row))
            for found, points in zip((starts, ends), border):
                found.append(np.degrees(np.stack([np.arctan2(points[:, 1], points[:, 0]), np.arcsin(points[:, 2])], axis=1)))
    return np.concatenate(rows), np.concatenate(starts), np.concatenate(ends)


def edge_batches(batches, margin: float, schema_arrow):
    """Arrow batches of (id, geometry) -> one row per edge with its vectors and extent.

    Geometries are unnested with Arrow list kernels and the vector arithmetic
    runs in NumPy over whole batches, so no Python code runs per vertex.
    NULL geometries, NULL vertices and zero-length edges produce no rows.
    """
    for rb in batches:
        ids, geom = rb.column(0), rb.column(1)
        parts = pc.list_flatten(geom)
        part_row = pc.list_parent_indices(geom).to_numpy()
        rings = pc.list_flatten(parts)
        ring_part = pc.list_parent_indices(parts).to_numpy()
        verts = pc.list_flatten(rings)
        vert_ring = pc.list_parent_indices(rings).to_numpy()
        if len(verts) == 0:
            continue
        lon_arr, lat_arr = verts.field("lon"), verts.field("lat")
        ok = pc.and_(pc.and_(pc.is_valid(verts), pc.is_valid(lon_arr)), pc.is_valid(lat_arr))
        ok = ok.to_numpy(zero_copy_only=False)
        lon = pc.fill_null(lon_arr, 0.0).to_numpy(zero_copy_only=False)[ok]
        lat = pc.fill_null(lat_arr, 0.0).to_numpy(zero_copy_only=False)[ok]
        vr = vert_ring[ok]
        if len(vr) == 0:
            continue
        pos, first = _runs(vr)
        last = np.r_[vr[1:] != vr[:-1], True]
        nxt = np.arange(len(vr)) + 1
        nxt[last] = first[last]
        part_in_row, _ = _runs(part_row)
        ring_in_part, _ = _runs(ring_part)
        row, part, ring = part_row[ring_part[vr]], part_in_row[ring_part[vr]], ring_in_part[vr]
        a_lon, a_lat, b_lon, b_lat = lon, lat, lon[nxt], lat[nxt]
        new_row, start, end = _redrawn(geom, part_row[ring_part])
        if len(new_row):
            # A new border is one ring, and each of its edges a witness of containment.
            old = ~np.isin(row, new_row)
            a_lon, a_lat = np.r_[a_lon[old], start[:, 0]], np.r_[a_lat[old], start[:, 1]]
            b_lon, b_lat = np.r_[b_lon[old], end[:, 0]], np.r_[b_lat[old], end[:, 1]]
            none = np.zeros(len(new_row), np.int64)
            row, pos = np.r_[row[old], new_row], np.r_[pos[old], np.arange(len(new_row))]
            part, ring = np.r_[part[old], none], np.r_[ring[old], none]
        a, b = _unit(a_lon, a_lat), _unit(b_lon, b_lat)
        r = np.cross(a, b)
        n_len = np.linalg.norm(r, axis=1)
        keep = n_len > 0.0
        if not keep.any():
            continue
        a, b, r, n_len = a[keep], b[keep], r[keep], n_len[keep]
        a_lon, a_lat, b_lon, b_lat = a_lon[keep], a_lat[keep], b_lon[keep], b_lat[keep]
        n = r / n_len[:, None]
        ta, tb = np.cross(n, a), np.cross(n, b)
        d = _wrap(b_lon - a_lon)
        lo = _wrap(np.where(d >= 0, a_lon, b_lon))
        # w points from the circle's centre towards its northernmost point;
        # the arc bulges past its ends when that point lies between them.
        nz = n[:, 2]
        w = np.stack([-nz * n[:, 0], -nz * n[:, 1], 1.0 - nz * nz], axis=1)
        along_a, along_b = (ta * w).sum(axis=1), (tb * w).sum(axis=1)
        has_top = np.abs(nz) < 1.0
        top = np.degrees(np.arccos(np.minimum(np.abs(nz), 1.0)))
        north = np.where(has_top & (along_a >= 0) & (along_b <= 0), top, -np.inf)
        south = np.where(has_top & (along_a <= 0) & (along_b >= 0), -top, np.inf)
        cols = {
            "a_lon": a_lon,
            "a_lat": a_lat,
            "b_lon": b_lon,
            "b_lat": b_lat,
            "lon_lo": lo - margin,
            "lon_hi": lo + np.abs(d) + margin,
            "lat_lo": np.minimum(np.minimum(a_lat, b_lat), south) - margin,
            "lat_hi": np.maximum(np.maximum(a_lat, b_lat), north) + margin,
        }
        for name, v in (("a", a), ("b", b), ("n", n), ("ta", ta), ("tb", tb)):
            for j, k in enumerate("xyz"):
                cols[name + k] = v[:, j]
        row, part, ring, pos = row[keep], part[keep], ring[keep], pos[keep]
        # The first kept edge of each part's shell starts at a vertex of the
        # part: it witnesses containment.
        anchor = np.isin(row, new_row)
        shell = np.flatnonzero((ring == 0) & ~anchor)
        anchor[shell[np.r_[True, (np.diff(row[shell]) != 0) | (np.diff(part[shell]) != 0)][: len(shell)]]] = True
        arrays = [
            ids.take(pa.array(row)),
            pa.array(part.astype(np.int32)),
            pa.array(ring.astype(np.int32)),
            pa.array(pos.astype(np.int32)),
        ] + [pa.array(cols[c]) for c in EDGE_FIELDS] + [pa.array(anchor)]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema_arrow)
