"""One-dimensional k-means on a numeric column (e.g. follower counts).

Rules:

* Seeds: one per equal-width band of [0, upper]: the band midpoints, or a
  uniform draw inside each band when a ``seed`` is given.
* Assignment: nearest centroid by absolute difference, ties to the lower one.
* Update: per non-empty cluster, the mean of its points, the mean squared
  distance to the *old* centroid (``mse``) and the size; empty clusters vanish.
* Score: the sum of ``floor(mse)`` over clusters.
* Repair: before a round, when fewer than k (and more than one) centroids
  remain, the one with the largest mse (ties: the highest) is replaced by its
  midpoints with its left and right neighbours; an end centroid is its own
  outer neighbour.  One split per round.
* Stop after a round whose score is within ``tol`` of the previous round's
  score, or after ``max_iter`` rounds.

Distribution: the points are cached once; each round is one aggregation job
whose assignment is a JVM expression over at most k literal centroids (no join,
no shuffle of points - partial aggregates per task are at most k rows), and
only those k rows return to the driver.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.operators.iteration import cached


@dataclass
class Cluster:
    centroid: float
    mse: float
    size: int
    old_centroid: float | None = None


def assign_expr(x: Column, centroids: list[float]) -> Column:
    """Struct ``(cluster, centroid)`` of the nearest centroid, ties to the lower.

    ``centroids`` must be ascending; the struct ordering (distance, position)
    makes ``least`` pick the lower position on equal distances.
    """
    if len(centroids) == 1:
        return F.struct(F.lit(0).alias("cluster"), F.lit(float(centroids[0])).alias("centroid"))
    options = [F.struct(F.abs(x.cast("double") - F.lit(float(c))).alias("d"),
                        F.lit(i).alias("cluster"), F.lit(float(c)).alias("centroid"))
               for i, c in enumerate(centroids)]
    best = F.least(*options)
    return F.struct(best["cluster"].alias("cluster"), best["centroid"].alias("centroid"))


def assign(points: DataFrame, col: str, centroids: list[float]) -> DataFrame:
    """Points plus ``cluster`` (0-based, ascending centroid) and ``centroid``; no rows
    without centroids."""
    cs = sorted(set(float(c) for c in centroids))
    if not cs:
        return points.select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("centroid")).where("false")
    a = assign_expr(F.col(col), cs)
    return points.withColumn("_a", a).select(
        *points.columns, F.col("_a.cluster").cast("int").alias("cluster"),
        F.col("_a.centroid").alias("centroid"))


def step_rows(points: DataFrame, col: str, centroids: list[float]) -> list[Cluster]:
    """One update round, collected: at most ``len(centroids)`` clusters."""
    cs = sorted(set(float(c) for c in centroids))
    a = assign_expr(F.col(col), cs)
    x = F.col(col).cast("double")
    rows = (points.select(x.alias("x"), a.alias("a"))
            .groupBy(F.col("a.cluster").alias("cluster"))
            .agg(F.avg("x").alias("mean"),
                 F.avg((F.col("x") - F.col("a.centroid")) * (F.col("x") - F.col("a.centroid")))
                 .alias("mse"),
                 F.count(F.lit(1)).alias("size"))
            .collect())
    out = [Cluster(r["mean"], r["mse"], r["size"], cs[r["cluster"]]) for r in rows]
    return sorted(out, key=lambda c: (c.centroid, c.old_centroid))


def step(points: DataFrame, col: str, centroids: list[float]) -> DataFrame:
    """``(cluster, old_centroid, centroid, mse, size)`` of one update round."""
    cs = sorted(set(float(c) for c in centroids))
    a = assign_expr(F.col(col), cs)
    x = F.col(col).cast("double")
    agg = (points.select(x.alias("x"), a.alias("a"))
           .groupBy(F.col("a.centroid").alias("old_centroid"))
           .agg(F.avg("x").alias("centroid"),
                F.avg((F.col("x") - F.col("a.centroid")) * (F.col("x") - F.col("a.centroid")))
                .alias("mse"),
                F.count(F.lit(1)).alias("size")))
    order = Window.orderBy("centroid", "old_centroid")
    return agg.select((F.row_number().over(order) - 1).cast("int").alias("cluster"),
                      "old_centroid", "centroid", "mse", F.col("size").cast("bigint"))


def score_of(clusters: list[Cluster]) -> int:
    return int(sum(math.floor(c.mse) for c in clusters))


def score(points: DataFrame, col: str, centroids: list[float]) -> DataFrame:
    """``(score)``: sum of floor(mse) after one round from ``centroids``."""
    return (step(points, col, centroids)
            .agg(F.coalesce(F.sum(F.floor("mse")), F.lit(0)).cast("bigint").alias("score")))


def band_seeds(k: int, upper: float, seed: int | None = None) -> list[float]:
    """One seed per band [i*upper/k, (i+1)*upper/k): the midpoint, or a draw."""
    width = upper / k
    if seed is None:
        return [(i + 0.5) * width for i in range(k)]
    rng = random.Random(seed)
    return [i * width + rng.random() * width for i in range(k)]


def repair(clusters: list[Cluster], k: int) -> list[float]:
    """Centroids for the next round, splitting the worst cluster when fewer than
    k remain (and more than one)."""
    cs = sorted(clusters, key=lambda c: c.centroid)
    values = [c.centroid for c in cs]
    if not (1 < len(cs) < k):
        return values
    worst = max(range(len(cs)), key=lambda i: (cs[i].mse, cs[i].centroid))
    c = values[worst]
    left = values[worst - 1] if worst > 0 else c
    right = values[worst + 1] if worst + 1 < len(values) else c
    return sorted(set(values[:worst] + [(left + c) / 2.0, (c + right) / 2.0] + values[worst + 1:]))


@dataclass
class FitResult:
    clusters: list[Cluster]
    rounds: int
    scores: list[int]
    history: list[list[Cluster]]


def fit(points: DataFrame, col: str, k: int = 4, init=None, seed: int | None = None,
        upper: float | None = None, tol: float = 7, max_iter: int = 11,
        repair_empty: bool = True, on_round=None) -> FitResult:
    """Fit 1-D k-means.

    ``init`` gives starting centroids, either floats or ``(centroid, mse)``
    pairs from a saved model (the errors drive a repair before round 1).
    ``on_round(i, clusters)`` is called after each round, e.g. to write the
    round's ``centroid,error`` lines.
    """
    pts = points.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    with cached(pts):
        if init is None:
            if upper is None:
                upper = pts.agg(F.max("x")).first()[0]
            if upper is None:
                return FitResult([], 0, [], [])
            centroids = band_seeds(k, float(upper), seed)
            current = None
        else:
            pairs = [(float(v[0]), float(v[1])) if isinstance(v, (tuple, list)) else (float(v), 0.0)
                     for v in init]
            best: dict[float, float] = {}
            for c, e in pairs:
                best[c] = max(e, best.get(c, e))
            current = [Cluster(c, e, 0) for c, e in sorted(best.items())]
            centroids = [c.centroid for c in current]
        scores: list[int] = []
        history: list[list[Cluster]] = []
        for i in range(1, max_iter + 1):
            if current is not None and repair_empty:
                centroids = repair(current, k)
            clusters = step_rows(pts, "x", centroids)
            if not clusters:
                return FitResult([], i, scores, history)
            history.append(clusters)
            s = score_of(clusters)
            if on_round is not None:
                on_round(i, clusters)
            current = clusters
            stop = bool(scores) and abs(s - scores[-1]) <= tol
            scores.append(s)
            if stop:
                break
            centroids = [c.centroid for c in clusters]
        return FitResult(current, len(scores), scores, history)


def clusters_frame(spark, clusters: list[Cluster]) -> DataFrame:
    """``(cluster, centroid, mse, size)`` numbered by ascending centroid."""
    rows = [(i, float(c.centroid), float(c.mse), int(c.size))
            for i, c in enumerate(sorted(clusters, key=lambda c: c.centroid))]
    return spark.createDataFrame(rows, "cluster int, centroid double, mse double, size bigint")


def centroid_lines(spark, clusters: list[Cluster]) -> DataFrame:
    """``centroid,error`` text lines of a model, as a ``line`` column."""
    rows = [(f"{float(c.centroid)!r},{float(c.mse)!r}",) for c in sorted(clusters, key=lambda c: c.centroid)]
    return spark.createDataFrame(rows, "line string")
