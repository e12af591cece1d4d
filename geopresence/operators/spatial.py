"""Points in zones: a grid-indexed spatial join.

Spark has no spatial join, and a product of points and features is out of
the question at scale.  Each feature is assigned to the square grid cells its
bounding box touches; each point to the one cell containing it.  An equi-join
on the cell gives candidate pairs, and the exact even-odd ring test
(``point_in_rings``) keeps the true ones.  Only the slim (cell, feature)
index takes part in the cell join; geometry joins back by feature id for the
candidates alone.  A crowded cell is a skewed join key, which AQE's skew-join
handling splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import bbox_columns, point_in_rings


def feature_cells(features: DataFrame, cell_size: float) -> DataFrame:
    """(feature_id, cx, cy) for every grid cell a feature's bounding box touches."""
    b = bbox_columns("geometry")
    boxes = features.where(F.col("geometry").isNotNull()).select(
        "feature_id", *[v.alias(k) for k, v in b.items()])
    s = F.lit(float(cell_size))
    return (boxes
            .withColumn("cx", F.explode(F.sequence(F.floor(F.col("xmin") / s), F.floor(F.col("xmax") / s))))
            .withColumn("cy", F.explode(F.sequence(F.floor(F.col("ymin") / s), F.floor(F.col("ymax") / s))))
            .select("feature_id", "cx", "cy"))


def typical_cell_size(features: DataFrame) -> float:
    """A grid step near the median feature extent, so a typical feature
    covers a handful of cells.  Returns one number computed by Spark."""
    b = bbox_columns("geometry")
    extent = F.greatest(b["xmax"] - b["xmin"], b["ymax"] - b["ymin"])
    row = (features.where(F.col("geometry").isNotNull())
           .agg(F.percentile_approx(extent, 0.5, 1000).alias("m")).first())
    m = row["m"] if row is not None else None
    return float(m) if m and m > 0 else 1.0


def points_in_features(points: DataFrame, features: DataFrame, x: str = "x", y: str = "y",
                       cell_size: float | None = None) -> DataFrame:
    """Pairs of a point and a feature containing it (even-odd rule).

    ``points`` must have columns ``x`` and ``y`` (names configurable);
    ``features`` needs ``feature_id`` and ``geometry``.  The output carries
    every point column plus ``feature_id``.
    """
    if cell_size is None:
        cell_size = typical_cell_size(features)
    s = F.lit(float(cell_size))
    index = feature_cells(features, cell_size)
    located = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumns(
        {"cx": F.floor(F.col(x) / s), "cy": F.floor(F.col(y) / s)})
    candidates = located.join(index, ["cx", "cy"]).drop("cx", "cy")
    shapes = features.select("feature_id", F.col("geometry").alias("_geometry"))
    return (candidates.join(shapes, "feature_id")
            .where(point_in_rings("_geometry", x, y))
            .drop("_geometry"))
