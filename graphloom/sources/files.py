"""Readers for landed headerless text files at a path (local, HDFS or S3).

They read lines with Spark's text source and apply the same parsers as the
line tables, so a file and a table of its lines give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphloom.sources.tables import read_text_files
from graphloom.sources.text_lines import (
    adjacency_from_lines, centroids_from_lines, counts_from_lines, edges_from_lines,
    parse_search_state_lines, well_formed,
)


def read_edges(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """``(src, dst)`` from ``follower,followee`` files; fail on a malformed
    line when ``strict``, else skip it."""
    return edges_from_lines(read_text_files(spark, path), strict)


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``(id, neighbors)`` from ``v:n1,n2`` files; malformed lines skipped."""
    return adjacency_from_lines(read_text_files(spark, path))


def read_distances(spark: SparkSession, path: str) -> DataFrame:
    """``(id, neighbors, dist)`` from ``v:n1,n2:dist`` state files."""
    return well_formed(parse_search_state_lines(read_text_files(spark, path)),
                       "id", "neighbors", "dist")


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """``(id, followers)`` from ``id,count`` or ``(id,count)`` files."""
    return counts_from_lines(read_text_files(spark, path))


def read_centroids(spark: SparkSession, path: str) -> DataFrame:
    """``(centroid, mse)`` from a saved model's ``centroid,error`` files."""
    return centroids_from_lines(read_text_files(spark, path))
