"""Exactly-once ingestion of landed edge files into an edge table.

Table layout under ``table_dir``::

    edges/batch=<key>/        appended edge rows (follower_id, followee_id)
    quarantine/batch=<key>/   malformed lines (file_path, line_no, line, reason)
    ingested/batch=<key>/     the file paths the batch consumed

A run takes the lines of files not yet in ``ingested``, derives the batch key
from that set of paths (a hash aggregated in Spark, so it is the same when a
crashed run is repeated), and writes the three outputs of the batch with
overwrite into the batch's own folders, the manifest last.  The complete
manifest is the commit: readers take only batches that have one, so what a stopped
run has left is ignored, also if the next run finds more files and makes another
batch of them.  A rerun after success finds no new files, and committed data is
never rewritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.sources.fs import complete_folders
from graphloom.sources.text_lines import parse_edge_lines

EDGE_SCHEMA = "follower_id bigint, followee_id bigint"


def read_edge_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The edges of the base table and of every committed batch."""
    written = complete_folders(spark, os.path.join(table_dir, "edges"))
    committed = {"base", *complete_folders(spark, os.path.join(table_dir, "ingested"))}
    paths = [path for key, path in sorted(written.items()) if key in committed]
    return spark.read.schema(EDGE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], EDGE_SCHEMA)


def ingest_edge_lines(spark: SparkSession, table_dir: str, lines: DataFrame,
                      initial: DataFrame | None = None) -> DataFrame:
    """Append the well-formed lines of files not ingested before; return the table.

    ``lines`` has ``(file_path, line_no, line)``.  ``initial`` seeds an empty
    table with existing edges ``(follower_id, followee_id)``.
    """
    edges_dir = os.path.join(table_dir, "edges")
    manifest_dir = os.path.join(table_dir, "ingested")
    if initial is not None and "base" not in complete_folders(spark, edges_dir):
        initial.select("follower_id", "followee_id").write.mode("overwrite").parquet(
            os.path.join(edges_dir, "batch=base"))

    new_lines = lines
    manifests = complete_folders(spark, manifest_dir)
    if manifests:
        done = spark.read.schema("file_path string").parquet(*manifests.values())
        new_lines = lines.join(done, "file_path", "left_anti")

    files = new_lines.select("file_path").distinct()
    key_row = files.agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.xxhash64("file_path").cast("decimal(38,0)")).alias("h")).first()
    if key_row["n"]:
        key = f"{key_row['n']}-{int(key_row['h']) % (1 << 64):016x}"
        parsed = parse_edge_lines(new_lines)
        good = parsed.where(F.col("reason").isNull()).select(
            F.col("src").alias("follower_id"), F.col("dst").alias("followee_id"))
        bad = parsed.where(F.col("reason").isNotNull()).select(
            "file_path", "line_no", "line", "reason")
        good.write.mode("overwrite").parquet(os.path.join(edges_dir, f"batch={key}"))
        bad.write.mode("overwrite").parquet(os.path.join(table_dir, "quarantine", f"batch={key}"))
        files.write.mode("overwrite").parquet(os.path.join(manifest_dir, f"batch={key}"))
    return read_edge_table(spark, table_dir)
