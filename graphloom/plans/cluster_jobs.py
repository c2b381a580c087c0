"""Follower-count clustering jobs (one-dimensional k-means)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import kmeans as K
from graphloom.operators.graph import follower_counts
from graphloom.plans.params import KMEANS_K, KMEANS_MAX_ITER, KMEANS_TOL
from graphloom.session import work_dir
from graphloom.sources.tables import read_follow_edges, read_lines
from graphloom.sources.text_lines import (
    malformed, parse_centroid_lines, parse_count_lines, well_formed,
)
from graphloom.sources.writers import write_delimited, write_lines

log = logging.getLogger(__name__)


def read_count_files(spark: SparkSession, data_dir: str,
                     rejects_dir: str | None = None) -> DataFrame:
    """Typed rows of ``id,count`` and ``(id,count)`` lines; others set aside."""
    parsed = parse_count_lines(read_lines(spark, data_dir, "count_lines"))
    malformed(parsed).write.mode("overwrite").parquet(rejects_dir or work_dir(spark, "malformed_lines"))
    return well_formed(parsed, "file_path", "line_no", "id", "followers")


def read_centroid_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of a saved model's ``centroid,error`` lines."""
    return well_formed(parse_centroid_lines(read_lines(spark, data_dir, "centroid_lines")),
                       "file_path", "line_no", "centroid", "mse")


def _saved_model(spark: SparkSession, data_dir: str) -> list[tuple[float, float]]:
    rows = read_centroid_files(spark, data_dir).select("centroid", "mse").collect()
    return [(r["centroid"], r["mse"]) for r in rows]


def _saved_centroids(spark: SparkSession, data_dir: str) -> list[float]:
    return sorted({c for c, _ in _saved_model(spark, data_dir)})


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed count with its nearest saved centroid (ties to the lower)."""
    points = read_count_files(spark, data_dir)
    return K.assign(points, "followers", _saved_centroids(spark, data_dir))


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One update round from the saved centroids over the landed counts."""
    return K.step(read_count_files(spark, data_dir), "followers", _saved_centroids(spark, data_dir))


def kmeans_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of the saved model on the landed counts: sum of floor(mse)."""
    return K.score(read_count_files(spark, data_dir), "followers",
                   _saved_centroids(spark, data_dir))


def _round_writer(spark: SparkSession, rounds_dir: str | None):
    if rounds_dir is None:
        return None

    def write(i, clusters):
        write_lines(K.centroid_lines(spark, clusters), f"{rounds_dir}/round-{i}")
    return write


def _fit_frame(spark, points: DataFrame, col: str, rounds_dir: str | None, **kw) -> DataFrame:
    result = K.fit(points, col, on_round=_round_writer(spark, rounds_dir), **kw)
    return K.clusters_frame(spark, result.clusters)


def kmeans_follower_counts(spark: SparkSession, data_dir: str, k: int = KMEANS_K,
                           out_dir: str | None = None) -> DataFrame:
    """Count followers, write them as ``id,count`` files, then cluster them into
    k groups, writing each round's ``centroid,error`` lines."""
    out = out_dir or work_dir(spark, "kmeans_follower_counts")
    write_delimited(follower_counts(read_follow_edges(spark, data_dir)), f"{out}/counts")
    counts = spark.read.schema("id bigint, followers bigint").csv(f"{out}/counts")
    return _fit_frame(spark, counts, "followers", f"{out}/rounds", k=k, tol=KMEANS_TOL,
                      max_iter=KMEANS_MAX_ITER)


def kmeans_count_files(spark: SparkSession, data_dir: str, k: int = KMEANS_K,
                       out_dir: str | None = None) -> DataFrame:
    """Cluster the counts of landed count files (malformed lines skipped)."""
    out = out_dir or work_dir(spark, "kmeans_count_files")
    points = read_count_files(spark, data_dir, rejects_dir=f"{out}/rejects")
    skipped = spark.read.parquet(f"{out}/rejects").count()
    log.warning("kmeans_count_files: skipped %d malformed count lines", skipped)
    return _fit_frame(spark, points, "followers", f"{out}/rounds", k=k, tol=KMEANS_TOL,
                      max_iter=KMEANS_MAX_ITER)


def kmeans_warm_start(spark: SparkSession, data_dir: str, k: int = KMEANS_K,
                      out_dir: str | None = None) -> DataFrame:
    """Resume clustering of the landed counts from the saved model."""
    out = out_dir or work_dir(spark, "kmeans_warm_start")
    points = read_count_files(spark, data_dir)
    return _fit_frame(spark, points, "followers", f"{out}/rounds", k=k,
                      init=_saved_model(spark, data_dir), tol=KMEANS_TOL,
                      max_iter=KMEANS_MAX_ITER)


def kmeans_random_seeds(spark: SparkSession, data_dir: str, k: int = KMEANS_K,
                        seed: int = 42) -> DataFrame:
    """Clustering from one seeded random draw per equal-width band."""
    counts = follower_counts(read_follow_edges(spark, data_dir))
    return _fit_frame(spark, counts, "followers", None, k=k, seed=seed, tol=KMEANS_TOL,
                      max_iter=KMEANS_MAX_ITER)


def cluster_by_followers(spark: SparkSession, data_dir: str, k: int = KMEANS_K) -> DataFrame:
    """Every followed account with its follower count and final cluster."""
    counts = follower_counts(read_follow_edges(spark, data_dir))
    result = K.fit(counts, "followers", k=k, tol=KMEANS_TOL, max_iter=KMEANS_MAX_ITER)
    final = [c.centroid for c in result.clusters]
    return K.assign(counts, "followers", final).select(
        "id", F.col("followers").cast("bigint"), "cluster", "centroid")
