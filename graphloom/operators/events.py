"""Operators over the follow/unfollow event log.

Events can be delivered more than once (exact repeats, or the same
``event_id`` redelivered later) and arrive out of order.  The rules:

* an event is identified by ``event_id``; its row is the earliest-arriving
  copy (smallest ``ingest_time``);
* an action is valid when, trimmed and case-folded, it is ``follow`` or
  ``unfollow``;
* the state of a pair is its latest valid event by ``(event_time, event_id)``,
  so arrival order never matters.

All of these are algebraic aggregations (``min``/``max`` of structs), so they
combine map-side and a hub account receiving a tenth of all events is no hot
reducer; the per-event and per-pair keys are near unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.functions.parsing import normalized_action, utc_date

EVENT_COLUMNS = ["event_id", "follower_id", "followee_id", "action", "event_time",
                 "ingest_time", "client"]


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the earliest-arriving copy, columns unchanged.

    ``min`` over a struct led by ``ingest_time`` picks that copy; the other
    fields only break exact ties deterministically.
    """
    others = [c for c in EVENT_COLUMNS if c not in ("event_id", "ingest_time")]
    first = F.min(F.struct(F.col("ingest_time"), *[F.col(c) for c in others])).alias("e")
    return (events.groupBy("event_id").agg(first)
            .select("event_id", *[F.col(f"e.{c}").alias(c) for c in others],
                    F.col("e.ingest_time").alias("ingest_time"))
            .select(*EVENT_COLUMNS))


def valid_events(deduped: DataFrame) -> DataFrame:
    """Deduplicated events with a valid action, plus ``kind`` ('follow'/'unfollow')."""
    return (deduped.withColumn("kind", normalized_action(F.col("action")))
            .where(F.col("kind").isNotNull()))


def latest_pair_state(valid: DataFrame) -> DataFrame:
    """``(follower_id, followee_id, kind, event_time, event_id)``: each pair's
    latest valid event by event time, then event id."""
    last = F.max(F.struct("event_time", "event_id", "kind")).alias("l")
    return (valid.groupBy("follower_id", "followee_id").agg(last)
            .select("follower_id", "followee_id", F.col("l.kind").alias("kind"),
                    F.col("l.event_time").alias("event_time"), F.col("l.event_id").alias("event_id")))


def current_follows(events: DataFrame) -> DataFrame:
    """``(follower_id, followee_id, since)``: pairs whose latest valid event is a follow."""
    state = latest_pair_state(valid_events(dedup_events(events)))
    return (state.where(F.col("kind") == "follow")
            .select("follower_id", "followee_id", F.col("event_time").alias("since")))


def merge_events_into_edges(edges: DataFrame, events: DataFrame) -> DataFrame:
    """The edge bag ``(follower_id, followee_id)`` after applying the events.

    Pairs touched by a valid event appear once if their latest action is a
    follow and not at all otherwise; untouched rows stay as crawled, repeats
    included.  Re-applying the same events gives the same table.
    """
    state = latest_pair_state(valid_events(dedup_events(events)))
    touched = state.select("follower_id", "followee_id")
    kept = edges.join(touched, ["follower_id", "followee_id"], "left_anti")
    added = state.where(F.col("kind") == "follow").select("follower_id", "followee_id")
    return kept.unionByName(added)


def follower_growth(edges: DataFrame, events: DataFrame) -> DataFrame:
    """``(id, event_date, followers, change)``: an account's followers at the end of each
    UTC day with a valid event about it, and the difference to the day before.

    Works on changes: a pair's last event of a day counts against what the pair had
    before, which is its row count in ``edges`` until its first event.  They are summed
    per account and day before the running total, so a hub is one row a day there.
    """
    pair = ["follower_id", "followee_id"]
    daily = (valid_events(dedup_events(events)).groupBy(*pair, utc_date("event_time").alias("event_date"))
             .agg(F.max(F.struct("event_time", "event_id", "kind")).getField("kind").alias("kind")))
    crawled = edges.groupBy(*pair).agg(F.count(F.lit(1)).alias("rows"))
    now = (F.col("kind") == "follow").cast("bigint")
    before = F.coalesce(F.lag(now).over(Window.partitionBy(*pair).orderBy("event_date")), "rows", F.lit(0))
    changes = (daily.join(crawled, pair, "left").select(F.col("followee_id").alias("id"), "event_date",
                                                        (now - before).alias("change"))
               .groupBy("id", "event_date").agg(F.sum("change").alias("change")))
    first = edges.groupBy(F.col("followee_id").alias("id")).agg(F.count(F.lit(1)).alias("first"))
    total = F.sum("change").over(Window.partitionBy("id").orderBy("event_date"))
    return changes.join(first, "id", "left").select(
        "id", "event_date", (F.coalesce("first", F.lit(0)) + total).alias("followers"), "change")


def late_event_report(events: DataFrame, late_after_seconds: int = 3600,
                      very_late_after_seconds: int = 86400) -> DataFrame:
    """Per UTC event date: events, late (> 1 h), very late (> 24 h) and the
    largest delay in whole seconds, where delay = first arrival - event time, both of
    the copy that arrived first (of several at once, the one with the earliest event time)."""
    first = F.min(F.struct("ingest_time", "event_time")).alias("e")
    delay_us = F.unix_micros("e.ingest_time") - F.unix_micros("e.event_time")
    return (events.groupBy("event_id").agg(first)
            .select(utc_date("e.event_time").alias("event_date"), delay_us.alias("delay_us"))
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum((F.col("delay_us") > late_after_seconds * 1_000_000).cast("long")).alias("late"),
                 F.sum((F.col("delay_us") > very_late_after_seconds * 1_000_000).cast("long"))
                 .alias("very_late"),
                 F.max(F.floor(F.col("delay_us") / 1_000_000)).cast("bigint").alias("max_delay_seconds")))
