"""The area that two regions share on the sphere, from their boundaries alone.

Boundaries are projected from the sphere's centre onto a plane, where great-circle arcs are
straight. Edges are cut wherever boundaries meet. A piece borders the shared region if one
side of it belongs to both regions and the other doesn't. Each such piece spans a spherical
triangle with the plane's centre, and the triangles' signed areas add up to the region's
area. No polygon is rebuilt, so holes, overlapping parts, ring directions and shared edges
need no special case. Regions must lie within 90 degrees of the first one's middle.

This module runs inside Python workers and uses only NumPy and PyArrow.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Distances relative to the extent of the region in the middle.
SIDE_STEP = 1e-7
COINCIDENT = 1e-10
# Edges at a smaller angle (in radians) don't cross, they lie on each other.
PARALLEL = 1e-9


@dataclass(frozen=True)
class Region:
    """Edges from ``start`` to ``end`` (unit vectors), with the ring and part of each."""

    start: np.ndarray
    end: np.ndarray
    ring: np.ndarray
    part: np.ndarray


@dataclass(frozen=True)
class Flat:
    """A region's edges in the plane; ``ring`` and ``part`` hold the first edge of each, ``shell`` marks first rings."""

    start: np.ndarray
    end: np.ndarray
    ring: np.ndarray
    part: np.ndarray
    shell: np.ndarray


def region_of(geometry: pa.ListScalar) -> Region:
    """Edges of a region given as polygons, rings and vertices; NULL vertices are skipped."""
    starts, ends, rings, parts = [], [], [], []
    for part, polygon in enumerate(geometry.values or []):
        for ring, vertices in enumerate(polygon.values if polygon.is_valid else []):
            known = vertices.values.drop_null() if vertices.is_valid else []
            if len(known) == 0:
                continue
            lon, lat = (known.field(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in ("lon", "lat"))
            lon, lat = np.radians(lon[~np.isnan(lon + lat)]), np.radians(lat[~np.isnan(lon + lat)])
            points = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
            after = np.roll(points, -1, axis=0)
            moves = (points != after).any(axis=1)
            starts.append(points[moves])
            ends.append(after[moves])
            rings.append(np.full(moves.sum(), ring))
            parts.append(np.full(moves.sum(), part))
    if not starts:
        return Region(np.zeros((0, 3)), np.zeros((0, 3)), np.zeros(0, int), np.zeros(0, int))
    return Region(*[np.concatenate(x) for x in (starts, ends, rings, parts)])


def frame_at(region: Region) -> np.ndarray:
    """Axes of the plane that touches the sphere at the region's middle, that point last."""
    middle = region.start.mean(axis=0)
    middle /= np.linalg.norm(middle)
    across = np.cross(middle, np.eye(3)[np.abs(middle).argmin()])
    across /= np.linalg.norm(across)
    return np.stack([across, np.cross(middle, across), middle])


def flatten(region: Region, frame: np.ndarray) -> Flat:
    start, end = region.start @ frame.T, region.end @ frame.T
    key = np.stack([region.part, region.ring], axis=1)
    ring = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1))[: len(key)])
    part = np.flatnonzero(np.append(True, np.diff(region.part[ring]) != 0)[: len(ring)])
    return Flat(start[:, :2] / start[:, 2:], end[:, :2] / end[:, 2:], ring, part, region.ring[ring] == 0)


def contains(region: Flat, points: np.ndarray) -> np.ndarray:
    """Whether each point lies in some part: in its first ring and in none of its others."""
    (x0, y0), (x1, y1) = region.start.T, region.end.T
    x, y = points[:, :1], points[:, 1:]
    over = (y0 > y) != (y1 > y)
    at = x0 + (y - y0) * (x1 - x0) / np.where(y1 == y0, 1, y1 - y0)
    inside = np.add.reduceat(over & (at > x), region.ring, axis=1) % 2 == 1
    in_shell = np.add.reduceat(inside & region.shell, region.part, axis=1) > 0
    in_hole = np.add.reduceat(inside & ~region.shell, region.part, axis=1) > 0
    return (in_shell & ~in_hole).any(axis=1)


def _cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[..., 0] * b[..., 1] - a[..., 1] * b[..., 0]


def pieces(start: np.ndarray, end: np.ndarray, near: float) -> tuple[np.ndarray, np.ndarray]:
    """The edges cut where another edge crosses them or ends on them."""
    run = end - start
    gap = start[None] - start[:, None]
    turn = _cross(run[:, None], run[None])
    length = np.sqrt((run**2).sum(axis=1))
    straight = np.abs(turn) <= PARALLEL * length[:, None] * length
    turn = np.where(straight, 1, turn)
    along, other = _cross(gap, run[None]) / turn, _cross(gap, run[:, None]) / turn
    crossing = ~straight & (other >= 0) & (other <= 1)
    foot = (gap * run[:, None]).sum(axis=2) / length[:, None] ** 2
    touching = np.abs(_cross(run[:, None], gap)) <= near * length[:, None]
    edges, cuts = [np.arange(len(run))] * 2, [np.zeros(len(run)), np.ones(len(run))]
    for met, at in ((crossing, along), (touching, foot)):
        edge, by = np.nonzero(met & (at > 0) & (at < 1))
        edges.append(edge)
        cuts.append(at[edge, by])
    edge, cut = np.concatenate(edges), np.concatenate(cuts)
    order = np.lexsort((cut, edge))
    edge, place = edge[order], start[edge[order]] + cut[order][:, None] * run[edge[order]]
    same = (edge[1:] == edge[:-1]) & (((place[1:] - place[:-1]) ** 2).sum(axis=1) > near**2)
    return place[:-1][same], place[1:][same]


def borders(regions: list[Flat], size: float, close: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every piece of the ``close`` edges: start, end, weight and middle.

    Weight is 1 if only the left side belongs to all ``regions``, -1 if only the right one
    does, and 0 if the piece is no border of what they share.
    """
    start, end = (np.concatenate([getattr(r, c) for r in regions])[close] for c in ("start", "end"))
    start, end = pieces(start, end, size * COINCIDENT)
    run, middle = end - start, (start + end) / 2
    aside = np.stack([-run[:, 1], run[:, 0]], axis=1) / np.sqrt((run**2).sum(axis=1))[:, None] * size * SIDE_STEP
    left, right = (np.all([contains(r, middle + s * aside) for r in regions], axis=0) for s in (1, -1))
    return start, end, left.astype(float) - right, middle


def shared_area(regions: list[Flat]) -> float:
    """The area, in steradians, of what all ``regions`` have in common; the first one sets the scale."""
    low, high = regions[0].start.min(axis=0), regions[0].start.max(axis=0)
    size = float((high - low).max())
    start, end = (np.concatenate([getattr(r, c) for r in regions]) for c in ("start", "end"))
    close = (np.minimum(start, end) <= high + size * SIDE_STEP).all(axis=1) & (np.maximum(start, end) >= low - size * SIDE_STEP).all(axis=1)
    start, end, weight, middle = borders(regions, size, close)
    edge = np.flatnonzero(weight)
    start, end, middle, weight = start[edge], end[edge], middle[edge], weight[edge]
    # Pieces that lie on one another border the region once.
    gap = middle[None] - middle[:, None]
    weight /= ((gap**2).sum(axis=2) <= (2 * size * COINCIDENT) ** 2).sum(axis=1)
    a, b = (np.sqrt(1 + (p**2).sum(axis=1)) for p in (start, end))
    triangle = 2 * np.arctan2(_cross(start, end), a * b + a + b + 1 + (start * end).sum(axis=1))
    return float((weight * triangle).sum())


def area_share(part: Region, whole: Region) -> float:
    """How much of ``whole``'s area lies in ``part``, 0 if either has none."""
    if not len(part.start) or not len(whole.start):
        return 0.0
    frame = frame_at(whole)
    flat = flatten(whole, frame)
    area = shared_area([flat])
    return min(1.0, shared_area([flat, flatten(part, frame)]) / area) if area > 0 else 0.0


def true_border(region: Region) -> tuple[np.ndarray, np.ndarray] | None:
    """Starts and ends of the region's border, or None if all its edges are border already.

    Edges inside another part, or of holes outside their part's first ring, border nothing.
    Regions that reach 90 degrees from their middle keep their edges.
    """
    frame = frame_at(region)
    if (region.start @ frame[2] < 1e-3).any():
        return None
    flat = flatten(region, frame)
    size = float(np.ptp(flat.start, axis=0).max())
    start, end, weight, middle = borders([flat], size, np.ones(len(flat.start), bool))
    if weight.all():
        return None
    edge = np.flatnonzero(weight)
    near = np.round(middle[edge] / (size * COINCIDENT * 10))
    edge = edge[np.sort(np.unique(near, axis=0, return_index=True)[1])]
    solid = [np.column_stack([p[edge], np.ones(len(edge))]) @ frame for p in (start, end)]
    return tuple(p / np.linalg.norm(p, axis=1)[:, None] for p in solid)
