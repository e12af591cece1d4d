"""Ring geometry as Spark higher-order expressions.

Geometry is ``array<array<struct<x: double, y: double>>>``: parts (rings),
then points.  These expressions run in the JVM on each row; no geometry ever
passes through Python or the driver.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ring_twice_area(r: str) -> str:
    """SQL for twice the signed shoelace area of ring ``r`` (closing edge
    included); positive means counter-clockwise."""
    return (f"IF(size({r}) < 3, 0D, aggregate(sequence(0, size({r}) - 1), 0D, "
            f"(acc, i) -> acc + {r}[i].x * {r}[(i + 1) % size({r})].y "
            f"- {r}[(i + 1) % size({r})].x * {r}[i].y))")


def _ring_open(r: str) -> str:
    """SQL: true when the ring's first and last points differ."""
    return (f"coalesce(NOT (get({r}, 0).x = get({r}, size({r}) - 1).x "
            f"AND get({r}, 0).y = get({r}, size({r}) - 1).y), false)")


def ring_stats(geometry: str) -> dict[str, Column]:
    """Per-row ring counts of a geometry column (null geometry gives nulls):
    ``n_parts``, ``n_points``, ``n_holes`` (counter-clockwise rings),
    ``n_open`` (first point differs from last) and ``n_short`` (< 4 points)."""
    g = f"`{geometry}`"
    return {
        "n_parts": F.expr(f"IF({g} IS NULL, NULL, size({g}))"),
        "n_points": F.expr(f"aggregate({g}, 0L, (acc, r) -> acc + size(r))"),
        "n_holes": F.expr(f"size(filter({g}, r -> {_ring_twice_area('r')} > 0))"),
        "n_open": F.expr(f"size(filter({g}, r -> {_ring_open('r')}))"),
        "n_short": F.expr(f"size(filter({g}, r -> size(r) < 4))"),
    }


def point_in_rings(geometry: str, x: str, y: str) -> Column:
    """Even-odd rule over all rings: true when a horizontal ray from the
    point crosses the rings' edges an odd number of times, so a point in a
    hole is outside.  Points exactly on an edge may go either way."""
    g, px, py = f"`{geometry}`", f"`{x}`", f"`{y}`"
    crossings = (
        f"aggregate({g}, 0, (acc, r) -> acc + IF(size(r) < 2, 0, size(filter(sequence(0, size(r) - 1), "
        f"i -> ((r[i].y > {py}) != (r[(i + 1) % size(r)].y > {py})) AND "
        f"({px} < (r[(i + 1) % size(r)].x - r[i].x) * ({py} - r[i].y) "
        f"/ (r[(i + 1) % size(r)].y - r[i].y) + r[i].x)))))")
    return F.expr(f"coalesce({crossings} % 2 = 1, false)")


def bbox_columns(geometry: str) -> dict[str, Column]:
    """Bounding box of a geometry from all its points."""
    pts = F.flatten(F.col(geometry))
    return {
        "xmin": F.array_min(pts.getField("x")), "xmax": F.array_max(pts.getField("x")),
        "ymin": F.array_min(pts.getField("y")), "ymax": F.array_max(pts.getField("y")),
    }
