"""Runs that were stopped midway: the next run neither loses nor repeats rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from graphloom.operators.ingest import ingest_edge_lines, read_edge_table
from graphloom.plans import event_jobs as EJ
from graphloom.streaming import event_streams as ES

LINES = "file_path string, line_no bigint, line string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _stopped(folder):
    """Leave what a killed write leaves: a folder without its success marker."""
    os.makedirs(folder, exist_ok=True)
    for name in ("_SUCCESS", "._SUCCESS.crc"):
        if os.path.exists(os.path.join(folder, name)):
            os.unlink(os.path.join(folder, name))


def test_ingest_ignores_uncommitted_batches(spark):
    table = tempfile.mkdtemp(prefix="table-")
    base = spark.createDataFrame([(1, 2)], "follower_id bigint, followee_id bigint")
    # Landed lines made up for the test.
    day1 = spark.createDataFrame([("a.csv", 1, "3,4")], LINES)
    _stopped(os.path.join(table, "edges", "batch=base"))
    assert _rows(ingest_edge_lines(spark, table, day1, initial=base)) == [(1, 2), (3, 4)]
    [batch] = os.listdir(os.path.join(table, "ingested"))
    _stopped(os.path.join(table, "ingested", batch))
    assert _rows(read_edge_table(spark, table)) == [(1, 2)]
    day2 = day1.unionByName(spark.createDataFrame([("b.csv", 1, "5,6")], LINES))
    assert _rows(ingest_edge_lines(spark, table, day2, initial=base)) == [(1, 2), (3, 4), (5, 6)]


@pytest.fixture
def events(spark):
    # Follow events made up for the test.
    rows = [(1, 10, 20, "follow"), (2, 11, 20, "follow"), (3, 12, 20, "follow")]
    return (spark.createDataFrame(rows, "event_id bigint, follower_id bigint, followee_id bigint, action string")
            .withColumn("event_time", F.timestamp_seconds("event_id"))
            .withColumn("ingest_time", F.timestamp_seconds("event_id")).withColumn("client", F.lit("web")))


def test_event_log_replays_a_stopped_batch(spark, events):
    out = tempfile.mkdtemp(prefix="log-")
    batch = ES.EventLogBatch(out)
    _stopped(os.path.join(out, "events", "batch=0"))
    batch(events.where("event_id < 3"), 0)
    batch(events, 1)
    _stopped(os.path.join(out, "pairs", "batch=1"))
    assert _rows(ES.follower_deltas(spark, out)) == [(20, 2, 0, 2)]
    assert ES.compact_event_log(spark, out) == 0
    batch(events, 1)
    assert _rows(ES.follower_deltas(spark, out)) == [(20, 3, 0, 3)]
    assert ES.deduplicated_events(spark, out).count() == 3
    assert ES.compact_event_log(spark, out) == 1
    assert _rows(ES.follower_deltas(spark, out)) == [(20, 3, 0, 3)]


def test_merge_replaces_the_table_only_when_complete(spark, sf_small):
    table = tempfile.mkdtemp(prefix="merged-")
    first = EJ.merge_follow_events(spark, sf_small, table)
    _stopped(os.path.join(table, "version=2"))
    assert _rows(EJ.merge_follow_events(spark, sf_small, table)) == _rows(first)
