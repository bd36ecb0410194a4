"""Spherical geometry tests as Spark SQL expression text.

Points are unit vectors held in three double columns, named by a prefix
(``l_a`` stands for ``l_ax, l_ay, l_az``).  Every helper returns SQL text, and
callers wrap the finished predicate in one ``F.expr``: the expression is
parsed once in the JVM instead of being assembled operator by operator, and
it stays a plain arithmetic expression inside whole-stage code generation.

For an edge from ``a`` to ``b``, ``n`` is the unit normal ``(a x b)/|a x b|``
of its great circle and ``ta = n x a``, ``tb = n x b`` are the directions of
travel at its ends (computed per edge beforehand).  ``n . p`` has the sign of
``det(a, b, p)``: it tells on which side of the great circle ``p`` lies.
"""

from __future__ import annotations

Vec = tuple[str, str, str]


def vec(prefix: str) -> Vec:
    """The vector stored in columns ``<prefix>x``, ``<prefix>y``, ``<prefix>z``."""
    return (prefix + "x", prefix + "y", prefix + "z")


def dot(a: Vec, b: Vec) -> str:
    return f"({a[0]} * {b[0]} + {a[1]} * {b[1]} + {a[2]} * {b[2]})"


def dist2(a: Vec, b: Vec) -> str:
    """Squared chord length between two unit vectors."""
    return " + ".join(f"({x} - {y}) * ({x} - {y})" for x, y in zip(a, b))


def wrap_degrees(d: str) -> str:
    """Longitude difference wrapped to [-180, 180)."""
    return f"(pmod(({d}) + 180.0, 360.0) - 180.0)"


def on_arc(n: Vec, ta: Vec, tb: Vec, a: Vec, b: Vec, p: Vec, tol: float) -> str:
    """``p`` lies on the minor arc ``a -> b`` within ``tol`` radians.

    ``p`` must be close to the great circle and between the ends, or close to
    one of the ends.
    """
    t = repr(float(tol))
    t2 = repr(float(tol) * float(tol))
    between = f"(abs({dot(n, p)}) <= {t} AND {dot(ta, p)} >= -{t} AND {dot(tb, p)} <= {t})"
    return f"({between} OR ({dist2(p, a)}) <= {t2} OR ({dist2(p, b)}) <= {t2})"


def arcs_cross(n_ab: Vec, n_cd: Vec, a: Vec, b: Vec, c: Vec, d: Vec) -> str:
    """Minor arcs AB and CD cross at a point interior to both.

    The orientations ACB, BDA, CBD and DAC are ``-n_ab.c``, ``n_ab.d``,
    ``-n_cd.b`` and ``n_cd.a`` up to positive factors; they must share one
    strict sign.
    """
    s = [f"-{dot(n_ab, c)}", dot(n_ab, d), f"-{dot(n_cd, b)}", dot(n_cd, a)]
    pos = " AND ".join(f"({x}) > 0.0" for x in s)
    neg = " AND ".join(f"({x}) < 0.0" for x in s)
    return f"(({pos}) OR ({neg}))"
