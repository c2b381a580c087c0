"""Streaming jobs over the follow/unfollow event log.

``run_event_log`` reads events as a stream in arrival order and, per
micro-batch (``foreachBatch``):

1. keeps the earliest-arriving copy of each ``event_id`` in the batch;
2. drops ids already in the event log from earlier batches (an anti-join that
   reads only ``event_id`` within the batch's id range, so Parquet statistics
   prune old files: ids rise with event time and redeliveries are days late at
   most);
3. appends the new events to ``events/batch=<id>``, then appends partial
   aggregates of their valid actions to ``deltas/``, ``hourly/`` and
   ``pairs/`` under the same batch id.

Every output of batch N is written with overwrite into folders named by N
and compared only with batches before N, so a micro-batch replayed after a
failure rewrites exactly what it wrote before: with the checkpoint, each
event is counted once.  Results are folds of the partials (sums, or the
latest action per pair), which combine map-side; late events simply add to
the partials of their own hour or pair.

``run_watermarked_hourly`` is the bounded-state alternative: Spark's own
watermark, deduplication within it and windowed counts in append mode, which
finalise an hour once the watermark passes it and drop events that arrive later.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.events import (
    EVENT_COLUMNS, dedup_events, latest_pair_state, valid_events,
)
from graphloom.functions.parsing import normalized_action, utc_hour_start
from graphloom.session import work_dir
from graphloom.sources.fs import complete_folders, file_sizes, stream_reader_for
from graphloom.sources.tables import table_path

EVENT_SCHEMA = ("event_id bigint, follower_id bigint, followee_id bigint, action string, "
                "event_time timestamp, ingest_time timestamp, client string")
#: Landed bytes of a micro-batch for each of its shuffle partitions.
PARTITION_BYTES = 16_000_000
OUTPUT_SCHEMAS = {
    "events": EVENT_SCHEMA,
    "deltas": "followee_id bigint, follows bigint, unfollows bigint",
    "hourly": "window_start timestamp, follows bigint, unfollows bigint",
    "pairs": "follower_id bigint, followee_id bigint, kind string, event_time timestamp, event_id bigint",
}


def event_stream(spark: SparkSession, source: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Events landed as Parquet under ``source`` (a file or a folder), read as a stream."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    reader, folder = stream_reader_for(spark, reader, source)
    return reader.parquet(folder)


def complete_batches(spark: SparkSession, out_dir: str, name: str) -> dict[int, str]:
    """Folders of an output by batch, for the batches whose outputs are all written.
    ``pairs`` is written last; a batch stopped before that is left to its replay."""
    done = complete_folders(spark, os.path.join(out_dir, "pairs"))
    return {int(b): os.path.join(out_dir, name, f"batch={b}") for b in sorted(done, key=int)}


class EventLogBatch:
    """The ``foreachBatch`` function of :func:`run_event_log`."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def _dir(self, name: str, batch_id: int) -> str:
        return os.path.join(self.out_dir, name, f"batch={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earliest = dedup_events(batch)
        new = earliest
        before = [path for batch, path in complete_batches(spark, self.out_dir, "events").items() if batch < batch_id]
        if before:
            bounds = earliest.agg(F.min("event_id"), F.max("event_id")).first()
            seen = (spark.read.schema("event_id bigint").parquet(*before)
                    .where(F.col("event_id").between(bounds[0], bounds[1])))
            new = earliest.join(seen, "event_id", "left_anti")
        new.write.mode("overwrite").parquet(self._dir("events", batch_id))

        fresh = valid_events(spark.read.parquet(self._dir("events", batch_id)))
        follows = (F.col("kind") == "follow").cast("long")
        unfollows = (F.col("kind") == "unfollow").cast("long")
        (fresh.groupBy("followee_id")
         .agg(F.sum(follows).alias("follows"), F.sum(unfollows).alias("unfollows"))
         .write.mode("overwrite").parquet(self._dir("deltas", batch_id)))
        (fresh.groupBy(utc_hour_start("event_time").alias("window_start"))
         .agg(F.sum(follows).alias("follows"), F.sum(unfollows).alias("unfollows"))
         .write.mode("overwrite").parquet(self._dir("hourly", batch_id)))
        (latest_pair_state(fresh)
         .write.mode("overwrite").parquet(self._dir("pairs", batch_id)))


def run_event_log(spark: SparkSession, source: str, out_dir: str,
                  checkpoint_dir: str | None = None,
                  max_files_per_trigger: int | None = None) -> str:
    """Process every event landed under ``source`` that the checkpoint has not
    seen yet, then stop.  Returns ``out_dir``."""
    checkpoint_dir = checkpoint_dir or os.path.join(out_dir, "_checkpoint")
    query = (event_stream(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(EventLogBatch(out_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return out_dir


def _latest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    """The batch id the newest complete snapshot covers, or None (its pair
    states are written last, so they mark a snapshot as complete)."""
    return max(map(int, complete_folders(spark, os.path.join(out_dir, "snapshots", "pairs"), "upto")), default=None)


def _read(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Partials of ``name`` of all complete batches, starting from the newest snapshot
    if any."""
    upto = _latest_snapshot(spark, out_dir) if name != "events" else None
    paths = [path for batch, path in complete_batches(spark, out_dir, name).items() if upto is None or batch > upto]
    if upto is not None:
        paths.append(os.path.join(out_dir, "snapshots", name, f"upto={upto}"))
    schema = OUTPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _fold_deltas(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("followee_id")
            .agg(F.sum("follows").cast("bigint").alias("follows"),
                 F.sum("unfollows").cast("bigint").alias("unfollows")))


def _fold_hourly(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("window_start")
            .agg(F.sum("follows").cast("bigint").alias("follows"),
                 F.sum("unfollows").cast("bigint").alias("unfollows")))


def _fold_pairs(parts: DataFrame) -> DataFrame:
    last = F.max(F.struct("event_time", "event_id", "kind")).alias("l")
    return (parts.groupBy("follower_id", "followee_id").agg(last)
            .select("follower_id", "followee_id", F.col("l.kind").alias("kind"),
                    F.col("l.event_time").alias("event_time"),
                    F.col("l.event_id").alias("event_id")))


def compact_event_log(spark: SparkSession, out_dir: str) -> int | None:
    """Fold the partials of every committed batch into a new snapshot.

    Writes ``snapshots/<name>/upto=<last batch>`` for the deltas, hourly
    counts and pair states, and removes nothing: readers then fold the newest
    snapshot with the later batches only, so reading cost stops growing with
    the number of batches.  Run it between stream runs.  Returns the batch id
    covered, or None when there is nothing to fold.
    """
    upto = max(complete_batches(spark, out_dir, "pairs"), default=None)
    if upto is None or upto == _latest_snapshot(spark, out_dir):
        return upto
    folds = {"deltas": _fold_deltas, "hourly": _fold_hourly, "pairs": _fold_pairs}
    for name, fold in folds.items():
        target = os.path.join(out_dir, "snapshots", name, f"upto={upto}")
        fold(_read(spark, out_dir, name)).write.mode("overwrite").parquet(target)
    return upto


def deduplicated_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The append-only event log: each event once, as first delivered."""
    return _read(spark, out_dir, "events").select(*EVENT_COLUMNS)


def follower_deltas(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(followee_id, follows, unfollows, net)`` summed over all batches."""
    return (_fold_deltas(_read(spark, out_dir, "deltas"))
            .withColumn("net", (F.col("follows") - F.col("unfollows")).cast("bigint")))


def hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(window_start, follows, unfollows)`` per event-time hour."""
    return _fold_hourly(_read(spark, out_dir, "hourly"))


def follow_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(follower_id, followee_id, since)`` for pairs whose latest action is a follow."""
    return (_fold_pairs(_read(spark, out_dir, "pairs")).where(F.col("kind") == "follow")
            .select("follower_id", "followee_id", F.col("event_time").alias("since")))


def batch_partitions(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> int:
    """Shuffle partitions for the largest micro-batch of ``source``: at most the session's.

    The session's number suits whole tables.  Where a batch is one file of many, that many
    tasks for each batch would make the tasks, and what they report to the driver, grow with
    the square of the table."""
    largest = sum(sorted(file_sizes(spark, source), reverse=True)[:max_files_per_trigger])
    needed = max(spark.sparkContext.defaultParallelism, -(-largest // PARTITION_BYTES))
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), needed)


def run_watermarked_hourly(spark: SparkSession, source: str, out_dir: str,
                           checkpoint_dir: str | None = None, delay: str = "1 hour",
                           max_files_per_trigger: int | None = None) -> str:
    """Hourly valid follow/unfollow counts with an event-time watermark.

    Events later than the watermark are dropped, duplicates are removed within
    the watermark, and each hour is written once, when it is final.
    """
    checkpoint_dir = checkpoint_dir or os.path.join(out_dir, "_checkpoint")
    kind = normalized_action(F.col("action"))
    counts = (event_stream(spark, source, max_files_per_trigger)
              .withWatermark("event_time", delay)
              .dropDuplicatesWithinWatermark(["event_id"])
              .withColumn("kind", kind).where(F.col("kind").isNotNull())
              .groupBy(F.window("event_time", "1 hour"))
              .agg(F.sum((F.col("kind") == "follow").cast("long")).alias("follows"),
                   F.sum((F.col("kind") == "unfollow").cast("long")).alias("unfollows"))
              .select(F.col("window.start").alias("window_start"), "follows", "unfollows"))
    whole = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(batch_partitions(spark, source, max_files_per_trigger)))
    try:  # a stream keeps the settings that it starts with
        query = (counts.writeStream.outputMode("append").format("parquet")
                 .option("path", os.path.join(out_dir, "hourly"))
                 .option("checkpointLocation", checkpoint_dir)
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", whole)
    query.awaitTermination()
    return out_dir


# --- named jobs over a data folder's event table --------------------------------

def _events_source(data_dir: str) -> str:
    return table_path(data_dir, "follow_events")


def _run(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    out = out_dir or work_dir(spark, "event_log")
    return run_event_log(spark, _events_source(data_dir), out)


def follow_event_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each event exactly once, as first delivered, from the event stream."""
    return deduplicated_events(spark, _run(spark, data_dir, out_dir))


def stream_follower_deltas(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Running net follower change per account from the event stream."""
    return follower_deltas(spark, _run(spark, data_dir, out_dir))


def hourly_follow_counts(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Valid follows and unfollows per event-time hour, late events included."""
    return hourly_counts(spark, _run(spark, data_dir, out_dir))


def watermarked_hourly_counts(spark: SparkSession, data_dir: str, source: str | None = None,
                              out_dir: str | None = None,
                              max_files_per_trigger: int | None = 1) -> DataFrame:
    """Hourly counts with a one-hour watermark over events landed under
    ``source`` (default: the data folder's event table)."""
    out = out_dir or work_dir(spark, "watermarked_hourly")
    run_watermarked_hourly(spark, source or _events_source(data_dir), out,
                           max_files_per_trigger=max_files_per_trigger)
    path = os.path.join(out, "hourly")
    return spark.read.schema("window_start timestamp, follows bigint, unfollows bigint").parquet(path)
