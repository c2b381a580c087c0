"""Streaming jobs over events landed in several files, with redeliveries and a restart."""

import datetime as dt
import os
import tempfile

from graphloom.streaming import edge_file_stream as EFS
from graphloom.streaming import event_streams as ES

SCHEMA = ("event_id bigint, follower_id bigint, followee_id bigint, action string, "
          "event_time timestamp, ingest_time timestamp, client string")


def T(h, m=0):
    return dt.datetime(2026, 12, 1, h, m)


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, name))


def test_event_log_counts_each_event_once_across_batches_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="events-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    os.makedirs(landing)
    # made-up events: 1 follow, 2 unfollow of the same pair later, 3 with odd case
    _land(spark, landing, "a", [
        (1, 10, 20, "follow", T(1), T(1, 1), "ios"),
        (1, 10, 20, "follow", T(1), T(1, 1), "ios"),
        (3, 11, 20, " FOLLOW", T(2), T(2, 1), None),
        (4, 12, 20, "mute", T(2), T(2, 2), "web"),
        (5, 13, 21, None, T(2), T(2, 3), "web"),
    ])
    ES.run_event_log(spark, landing, out, max_files_per_trigger=1)
    # second landing: a redelivery of 1, a late unfollow of (10, 20), and a late follow
    _land(spark, landing, "b", [
        (1, 10, 20, "follow", T(1), T(5, 0), "ios"),
        (2, 10, 20, "unfollow", T(3), T(5, 1), "ios"),
        (6, 14, 21, "follow", T(0, 30), T(9, 0), "api"),
    ])
    ES.run_event_log(spark, landing, out, max_files_per_trigger=1)
    ES.run_event_log(spark, landing, out, max_files_per_trigger=1)

    dedup = ES.deduplicated_events(spark, out).collect()
    assert sorted(r["event_id"] for r in dedup) == [1, 2, 3, 4, 5, 6]
    assert {r["event_id"]: r["ingest_time"] for r in dedup}[1] == T(1, 1)

    deltas = {r["followee_id"]: (r["follows"], r["unfollows"], r["net"])
              for r in ES.follower_deltas(spark, out).collect()}
    assert deltas == {20: (2, 1, 1), 21: (1, 0, 1)}
    hourly = {r["window_start"]: (r["follows"], r["unfollows"])
              for r in ES.hourly_counts(spark, out).collect()}
    assert hourly == {T(0): (1, 0), T(1): (1, 0), T(2): (1, 0), T(3): (0, 1)}
    state = {(r["follower_id"], r["followee_id"]): r["since"]
             for r in ES.follow_state(spark, out).collect()}
    assert state == {(11, 20): T(2), (14, 21): T(0, 30)}

    # fold the batches so far into a snapshot, then keep streaming
    assert ES.compact_event_log(spark, out) is not None
    _land(spark, landing, "c", [
        (7, 11, 20, "unfollow", T(1, 30), T(10), "ios"),
        (8, 15, 21, "FOLLOW", T(3, 10), T(10, 1), "web"),
        (2, 10, 20, "unfollow", T(3), T(10, 2), "ios"),
    ])
    ES.run_event_log(spark, landing, out, max_files_per_trigger=1)
    deltas = {r["followee_id"]: (r["follows"], r["unfollows"], r["net"])
              for r in ES.follower_deltas(spark, out).collect()}
    assert deltas == {20: (2, 2, 0), 21: (2, 0, 2)}
    hourly = {r["window_start"]: (r["follows"], r["unfollows"])
              for r in ES.hourly_counts(spark, out).collect()}
    assert hourly == {T(0): (1, 0), T(1): (1, 1), T(2): (1, 0), T(3): (1, 1)}
    state = {(r["follower_id"], r["followee_id"]): r["since"]
             for r in ES.follow_state(spark, out).collect()}
    # the late unfollow of (11, 20) is older than its follow, so the follow stays
    assert state == {(11, 20): T(2), (14, 21): T(0, 30), (15, 21): T(3, 10)}
    assert sorted(r["event_id"] for r in ES.deduplicated_events(spark, out).collect()) == list(range(1, 9))


def test_watermark_drops_events_later_than_an_hour(spark):
    root = tempfile.mkdtemp(prefix="wm-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    os.makedirs(landing)
    _land(spark, landing, "a", [(1, 1, 2, "follow", T(1), T(1), None),
                                (2, 1, 3, "follow", T(5), T(5), None)])
    _land(spark, landing, "b", [(4, 1, 5, "unfollow", T(9), T(9), None)])
    _land(spark, landing, "c", [(3, 1, 4, "follow", T(1, 30), T(10), None),
                                (5, 1, 6, "follow", T(12), T(12), None)])
    rows = ES.watermarked_hourly_counts(spark, "", source=landing, out_dir=out).collect()
    got = {r["window_start"]: (r["follows"], r["unfollows"]) for r in rows}
    # hour 1 was final once the watermark passed 02:00, so event 3 arrived too late
    assert got[T(1)] == (1, 0) and got[T(5)] == (1, 0) and got[T(9)] == (0, 1)
    assert T(12) not in got


def test_watermarked_batches_have_few_partitions(spark):
    root = tempfile.mkdtemp(prefix="wm-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    os.makedirs(landing)
    for k in range(3):
        _land(spark, landing, f"f{k}", [(k, 1, 2, "follow", T(3 * k), T(3 * k), None)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        rows = ES.watermarked_hourly_counts(spark, "", source=landing, out_dir=out).collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(r["window_start"] for r in rows) == [T(0), T(3)]
    with open(os.path.join(out, "_checkpoint", "offsets", "0")) as offsets:
        assert f'"spark.sql.shuffle.partitions":"{spark.sparkContext.defaultParallelism}"' in offsets.read()


def test_edge_stream_appends_each_line_once(spark):
    root = tempfile.mkdtemp(prefix="edges-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    os.makedirs(landing)
    spark.createDataFrame([("f1", 1, "1,2"), ("f1", 2, "x,2"), ("f1", 3, "1,2")],
                          EFS.LINES_SCHEMA).write.parquet(os.path.join(landing, "a"))
    EFS.run_edge_ingest(spark, landing, out)
    EFS.run_edge_ingest(spark, landing, out)
    got = sorted(tuple(r) for r in EFS.ingested_edges(spark, out).collect())
    assert got == [("f1", 1, 1, 2), ("f1", 3, 1, 2)]
    bad = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(r["line_no"], r["reason"]) for r in bad] == [(2, "not_integer")]


def test_event_jobs_match_reference(spark, sf_mid):
    from graphloom.plans import event_jobs as EJ
    from tests.oracle import assert_same, duckdb_over
    con = duckdb_over(sf_mid)
    assert_same(ES.follow_event_dedup(spark, sf_mid), con, EJ.FOLLOW_EVENT_DEDUP_SQL)
    assert_same(ES.stream_follower_deltas(spark, sf_mid), con, EJ.STREAM_FOLLOWER_DELTAS_SQL)
    assert_same(ES.hourly_follow_counts(spark, sf_mid), con, EJ.HOURLY_FOLLOW_COUNTS_SQL)
