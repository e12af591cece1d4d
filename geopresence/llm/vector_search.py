"""Exact top-k search by inner product over a pivot-distance index.

Vectors get one more component that brings them all to the same length; then
the highest inner product is the smallest distance.  The index keys every
vector by its nearest pivot and its distance from it, in blocks of bounded
size sorted by that distance.  A search looks into the ring of its own pivot
first.  The k-th best distance found there bounds the rest: by the triangle
inequality, a vector whose distance from a pivot differs from the query's by
more than the bound cannot be among the best, so only the matching ring of
each block is read.

Pivots come from a bounded sample; every vector is indexed, and results are
exact whatever the pivots are.  A pivot that attracts most vectors has more
blocks, not larger ones.

Vectors that are null or hold null, NaN or infinite components take no part.
Shorter vectors count as padded with zeros.  Rows that repeat a ``vec_id`` are
vectors of their own: each is searched and found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopresence.llm.store import save
from geopresence.sources.tables import read_table

PIVOTS = 32
BLOCK_ROWS = 8192
SCALE = 256
#: Inner products of whole numbers are exact in floating point below this.
EXACT = 2.0 ** 53


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id, row, v``: vectors scaled to whole numbers; ``row`` tells repeated ids apart."""
    v = F.transform(F.col(column), lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    good = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return save(vectors.where(F.col(column).isNotNull() & good).select(
        F.col("vec_id").cast("long"), F.monotonically_increasing_id().alias("row"), v.alias("v")), "vectors")


def stack(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for k, v in enumerate(column):
        out[k, :len(v)] = v
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact: in floating point where that suffices."""
    if not len(a) or not len(b) or np.abs(a).max() * np.abs(b).max() * a.shape[1] < EXACT:
        return (a @ b.T).astype(np.int64)
    return np.array([[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a], object).reshape(len(a), len(b))


def top_products(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best other vectors of every row that ``is_query`` selects."""
    whole = whole_vectors(vectors)
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    most = whole.agg(F.max(square), F.max(F.size("v"))).first()
    longest, width = float(most[0] or 0), int(most[1] or 0)
    sample = whole.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).select("v").toPandas()["v"]
    pivots = stack(sample, width + 1)
    if len(pivots):
        pivots[:, width] = np.sqrt(np.maximum(longest - (pivots ** 2).sum(axis=1), 0))

    def distances(v: np.ndarray, query: bool) -> np.ndarray:
        """From every pivot; queries have no part in the added component."""
        lift = np.zeros(len(v)) if query else np.sqrt(np.maximum(longest - (v ** 2).sum(axis=1), 0))
        squares = (v ** 2).sum(axis=1) + lift ** 2
        cross = v @ pivots[:, :width].T + lift[:, None] * pivots[:, width]
        return np.sqrt(np.maximum(squares[:, None] + (pivots ** 2).sum(axis=1) - 2 * cross, 0))

    def place(frames):
        for frame in frames:
            d = distances(stack(frame["v"], width), False)
            nearest = d.argmin(axis=1) if len(frame) else np.zeros(0, int)
            yield frame.assign(pivot=nearest.astype("int32"), ring=d[np.arange(len(frame)), nearest])

    index = save(whole.mapInPandas(place, "vec_id long, row long, v array<double>, pivot int, ring double"), "index")
    sizes = save(index.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")), "block_counts")
    index = index.join(F.broadcast(sizes), "pivot").withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    queries = whole.where(is_query)
    blocks = F.broadcast(sizes.select("pivot", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)).alias("block")))

    def look(key, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """Best candidates of one block within each query's reach."""
        held = held.sort_values("ring", ignore_index=True)
        ring, ids, rows = held["ring"].to_numpy(), held["vec_id"].to_numpy(), held["row"].to_numpy()
        stored, wanted = stack(held["v"], width), stack(asked["v"], width)
        away = distances(wanted, True)[:, key[0]]
        reach = asked["reach"].to_numpy()
        slack = 1e-6 * (1 + np.sqrt(longest) + away)
        low = np.searchsorted(ring, away - reach - slack, "left")
        high = np.searchsorted(ring, away + reach + slack, "right")
        out = []
        for at in range(0, len(asked), 256):
            b, e = low[at:at + 256].min(), high[at:at + 256].max()
            scores = products(wanted[at:at + 256], stored[b:e])
            for q, own in enumerate(scores, at):
                own, span = own[low[q] - b:max(high[q], low[q]) - b], slice(low[q], max(high[q], low[q]))
                other = np.flatnonzero(rows[span] != asked["row"].iat[q])
                best = other[np.lexsort((ids[span][other], -own[other]))[:k]]
                out.append(pd.DataFrame({"query_id": asked["vec_id"].iat[q], "row": asked["row"].iat[q],
                                         "vec_id": ids[span][best], "score": own[best].astype("int64")}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "row": [], "vec_id": [], "score": []})

    found = "query_id long, row long, vec_id long, score long"
    held = index.groupBy("pivot", "block")

    def nearest(frames):
        for frame in frames:
            d = distances(stack(frame["v"], width), True)
            yield frame.assign(pivot=(d.argmin(axis=1) if len(frame) else np.zeros(0, int)).astype("int32"), reach=np.inf)

    asked = "vec_id long, row long, v array<double>, pivot int, reach double"
    own = queries.mapInPandas(nearest, asked)
    first = save(own.join(blocks, "pivot").groupBy("pivot", "block").cogroup(held).applyInPandas(look, found), "first_look")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    ranked = first.withColumn("rank", F.row_number().over(best))
    bound = ranked.where(F.col("rank") == k).select("row", F.col("score").alias("least"))
    # A query that has found fewer than k so far has no bound.
    reach = F.when(F.col("least").isNull(), float("inf")).otherwise(
        F.sqrt(F.greatest(square + longest - 2 * F.col("least"), F.lit(0.0))))
    rest = (queries.join(bound, "row", "left").withColumn("reach", reach)
            .join(own.select("row", F.col("pivot").alias("own")), "row").join(blocks, F.expr("pivot <> own"))
            .select("vec_id", "row", "v", "pivot", "reach", "block"))
    second = rest.groupBy("pivot", "block").cogroup(held).applyInPandas(look, found)
    return (first.union(second).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
