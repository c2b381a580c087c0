"""Readers for the typed Parquet tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Readers select only the columns an operator needs, so the
scan's ReadSchema stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_follow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawled edge bag as ``(src, dst)``: src follows dst."""
    return read_table(spark, data_dir, "follow_edges").select(
        F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))


def as_follow_columns(edges: DataFrame) -> DataFrame:
    """Rename ``(src, dst)`` back to the table's ``(follower_id, followee_id)``."""
    return edges.select(F.col("src").alias("follower_id"), F.col("dst").alias("followee_id"))


def read_users(spark: SparkSession, data_dir: str, columns=("user_id",)) -> DataFrame:
    return read_table(spark, data_dir, "users", list(columns))


def read_follow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follow_events")


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw text table: one row per line, ``(file_path, line_no, line)``."""
    return read_table(spark, data_dir, name, ["file_path", "line_no", "line"])


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Headerless text files as ``(file_path, line_no, line)``.

    Spark's text source does not expose line positions, so ``line_no`` is NULL;
    the parsers below only use it to report where a bad line came from.
    """
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.lit(None).cast("bigint").alias("line_no"),
                    F.col("value").alias("line")))
