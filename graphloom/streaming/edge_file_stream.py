"""Continuous ingestion of landed edge lines.

Landed lines ``(file_path, line_no, line)`` are read as a stream; each
micro-batch is parsed once and split into well-formed edges and quarantined
lines, written with overwrite under the batch id.  With the checkpoint, a
replayed batch rewrites its own output, so every line is appended exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.session import work_dir
from graphloom.sources.fs import stream_reader_for
from graphloom.sources.tables import table_path
from graphloom.sources.text_lines import parse_edge_lines

LINES_SCHEMA = "file_path string, line_no bigint, line string"


class EdgeLinesBatch:
    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_edge_lines(batch).persist()
        try:
            (parsed.where(F.col("reason").isNull())
             .select("file_path", "line_no", F.col("src").alias("follower_id"),
                     F.col("dst").alias("followee_id"))
             .write.mode("overwrite")
             .parquet(os.path.join(self.out_dir, "edges", f"batch={batch_id}")))
            (parsed.where(F.col("reason").isNotNull())
             .select("file_path", "line_no", "line", "reason")
             .write.mode("overwrite")
             .parquet(os.path.join(self.out_dir, "quarantine", f"batch={batch_id}")))
        finally:
            parsed.unpersist()


def run_edge_ingest(spark: SparkSession, source: str, out_dir: str,
                    checkpoint_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> str:
    """Ingest every landed line under ``source`` not yet seen by the checkpoint."""
    checkpoint_dir = checkpoint_dir or os.path.join(out_dir, "_checkpoint")
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    reader, folder = stream_reader_for(spark, reader, source)
    query = (reader.parquet(folder).writeStream
             .foreachBatch(EdgeLinesBatch(out_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out_dir


def ingested_edges(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.parquet(os.path.join(out_dir, "edges"))
            .select("file_path", "line_no", "follower_id", "followee_id"))


def stream_ingest_edge_files(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Well-formed landed edge lines, each appended once, malformed ones quarantined."""
    out = out_dir or work_dir(spark, "edge_stream")
    run_edge_ingest(spark, table_path(data_dir, "edge_lines"), out)
    return ingested_edges(spark, out)
