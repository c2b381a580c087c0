"""Patterns in the follow event stream: follows undone within a week, and bursts of followers.

Both read the event log, into which :mod:`event_streams` lets each event once, so copies and
restarts change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.functions.parsing import utc_hour_start
from graphloom.operators.events import valid_events
from graphloom.session import work_dir
from graphloom.sources.tables import table_path
from graphloom.streaming.event_streams import EVENT_SCHEMA, complete_batches, deduplicated_events, run_event_log

#: Events may arrive so long before or after their own time.
LATEST_DAYS = 5


def timely_events(events: DataFrame) -> DataFrame:
    """Valid events that arrived at most ``LATEST_DAYS`` from their own time."""
    apart = F.abs(F.unix_micros("ingest_time") - F.unix_micros("event_time"))
    return valid_events(events).where(apart <= LATEST_DAYS * 86_400_000_000)


def match_undone_follows(spark: SparkSession, log_dir: str, hours: int) -> None:
    """Join the events added to the log with those that can still matter.

    Appends ``(event_id, unfollowed_at)`` to ``undone`` in ``log_dir`` for each unfollow at most
    ``hours`` after a follow of the same pair.  When one event is early and another late, the
    newest time seen is up to twice ``LATEST_DAYS`` ahead; Spark forgets events older than
    that and ``hours``.
    """
    events = timely_events(spark.readStream.schema(EVENT_SCHEMA).parquet(os.path.join(log_dir, "events", "batch=*")))
    delay = f"{2 * LATEST_DAYS} days"
    follows = events.where("kind = 'follow'").select("event_id", "follower_id", "followee_id", "event_time").withWatermark("event_time", delay)
    undone = events.where("kind = 'unfollow'").select(
        F.col("event_id").alias("undone_id"), F.col("follower_id").alias("by"), F.col("followee_id").alias("of"),
        F.col("event_time").alias("unfollowed_at")).withWatermark("unfollowed_at", delay)
    later = f"""follower_id = by AND followee_id = of AND unfollowed_at >= event_time
                AND unfollowed_at <= event_time + INTERVAL {hours} HOURS AND (unfollowed_at > event_time OR undone_id > event_id)"""
    query = (follows.join(undone, F.expr(later)).select("event_id", "unfollowed_at").writeStream.format("parquet")
             .option("path", os.path.join(log_dir, "undone")).option("checkpointLocation", os.path.join(log_dir, "_undone"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_undone_follows(spark: SparkSession, source: str, out_dir: str, hours: int = 168,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process what has landed under ``source`` since the last run with this ``out_dir``.

    Returns ``(event_id, follower_id, followee_id, followed_at, unfollowed_at)`` for every
    timely follow; ``unfollowed_at`` is null unless it was undone within ``hours``.
    """
    run_event_log(spark, source, out_dir, max_files_per_trigger=max_files_per_trigger)
    if complete_batches(spark, out_dir, "events"):
        match_undone_follows(spark, out_dir, hours)
        matches = spark.read.schema("event_id bigint, unfollowed_at timestamp").parquet(os.path.join(out_dir, "undone"))
    else:
        matches = spark.createDataFrame([], "event_id bigint, unfollowed_at timestamp")
    first = matches.groupBy("event_id").agg(F.min("unfollowed_at").alias("unfollowed_at"))
    follows = timely_events(deduplicated_events(spark, out_dir)).where("kind = 'follow'")
    return follows.join(first, "event_id", "left").select(
        "event_id", "follower_id", "followee_id", F.col("event_time").alias("followed_at"), "unfollowed_at")


def follow_sessions(events: DataFrame, quiet_seconds: int = 3600) -> DataFrame:
    """``(followee_id, burst_start, burst_end, follows, followers)``: each account's follows in
    bursts that more than ``quiet_seconds`` without one separate.

    ``events`` has each event once.  Follows are first grouped within each hour, so that an
    account with a large share of them is shared among tasks; then the groups are joined.
    """
    gap = lambda since, until: F.unix_micros(until) - F.unix_micros(since) > quiet_seconds * 1_000_000
    numbered = lambda new, over: F.sum(F.coalesce(new, F.lit(True)).cast("int")).over(over)
    follows = valid_events(events).where("kind = 'follow'").select(
        "followee_id", "follower_id", "event_time", utc_hour_start("event_time").alias("hour"))
    in_hour = Window.partitionBy("followee_id", "hour").orderBy("event_time")
    grouped = (follows.withColumn("new", gap(F.lag("event_time").over(in_hour), F.col("event_time")))
               .withColumn("part", numbered(F.col("new"), in_hour)))
    key = ["followee_id", "hour", "part"]
    # An account has a few parts an hour at most, however many follow it.
    parts = grouped.groupBy(*key).agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    in_turn = Window.partitionBy("followee_id").orderBy("first")
    bursts = (parts.withColumn("new", gap(F.lag("last").over(in_turn), F.col("first")))
              .withColumn("burst", numbered(F.col("new"), in_turn)).select(*key, "burst"))
    return (grouped.join(bursts, key).groupBy("followee_id", "burst", "follower_id").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("n"))
        .groupBy("followee_id", "burst").agg(
            F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("n").alias("follows"),
            F.count("*").alias("followers")).drop("burst"))


def undone_follows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every follow, whether and when it was undone within a week."""
    return run_undone_follows(spark, table_path(data_dir, "follow_events"), out_dir or work_dir(spark, "undone_follows"))


def follow_bursts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rushes of new followers, separated by an hour of quiet."""
    out = run_event_log(spark, table_path(data_dir, "follow_events"), out_dir or work_dir(spark, "follow_bursts"))
    return follow_sessions(deduplicated_events(spark, out))
