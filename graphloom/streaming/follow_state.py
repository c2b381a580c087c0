"""Who follows whom, kept as keyed state that events update in place.

Events first pass the event log, which lets each through once.  A second stream reads the
log and keeps one row for each pair in Spark's state store: its latest action.  A late event
that is older than that changes nothing.  The state is part of the stream's checkpoint, so a
restart goes on where the last run stopped, and reading it costs nothing but its rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.events import valid_events
from graphloom.session import work_dir
from graphloom.sources.tables import table_path
from graphloom.streaming.event_streams import EVENT_SCHEMA, complete_batches, run_event_log


def update_follow_state(spark: SparkSession, log_dir: str, checkpoint_dir: str) -> None:
    """Apply the events that were added to the log of ``log_dir`` since the last run."""
    events = spark.readStream.schema(EVENT_SCHEMA).parquet(os.path.join(log_dir, "events", "batch=*"))
    latest = valid_events(events).groupBy("follower_id", "followee_id").agg(
        F.max(F.struct("event_time", "event_id", "kind")).alias("latest"))
    query = (latest.writeStream.outputMode("update").format("noop")
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def stored_pairs(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The stored row of each pair: ``(follower_id, followee_id, kind, event_time, event_id)``."""
    state = spark.read.format("statestore").load(checkpoint_dir)
    latest = F.col("value").getField(state.schema["value"].dataType.names[0])
    return state.select("key.follower_id", "key.followee_id", latest["kind"].alias("kind"),
                        latest["event_time"].alias("event_time"), latest["event_id"].alias("event_id"))


def run_follow_state(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process what has landed under ``source`` since the last run with this ``out_dir``.

    Returns ``(follower_id, followee_id, since)`` for the pairs whose latest action is a follow.
    """
    schema = "follower_id bigint, followee_id bigint, since timestamp"
    run_event_log(spark, source, out_dir, max_files_per_trigger=max_files_per_trigger)
    if not complete_batches(spark, out_dir, "events"):
        return spark.createDataFrame([], schema)
    checkpoint_dir = os.path.join(out_dir, "_follow_state")
    update_follow_state(spark, out_dir, checkpoint_dir)
    return (stored_pairs(spark, checkpoint_dir).where("kind = 'follow'")
            .select("follower_id", "followee_id", F.col("event_time").alias("since")))


def current_follow_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Who follows whom according to the events, the latest action of each pair winning."""
    return run_follow_state(spark, table_path(data_dir, "follow_events"), out_dir or work_dir(spark, "follow_state"))
