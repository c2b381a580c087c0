"""The keyed follow state over several landings, late events and restarts."""

import datetime as dt
import os

import pytest

from graphloom.plans.event_jobs import CURRENT_FOLLOW_STATE_SQL
from graphloom.streaming import follow_state as FS
from graphloom.streaming.event_streams import EVENT_SCHEMA
from tests.oracle import assert_same, duckdb_over


def at(hour):
    return dt.datetime(2026, 12, 1, hour)


def test_one_row_a_pair_is_updated_in_place(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)

    def land(name, rows):  # events made up for the test
        spark.createDataFrame([(i, a, b, action, at(h), at(h), None) for i, a, b, action, h in rows],
                              EVENT_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")
        return {(r.follower_id, r.followee_id): r.since for r in FS.run_follow_state(spark, landing, out, 1).collect()}

    stored = lambda: sorted((r.follower_id, r.followee_id, r.event_id) for r in FS.stored_pairs(spark, f"{out}/_follow_state").collect())
    assert land("a", [(1, 1, 2, "follow", 5), (2, 3, 2, " Follow", 6), (3, 4, 4, "mute", 6)]) == {(1, 2): at(5), (3, 2): at(6)}
    # A late unfollow, a redelivered follow and an unfollow at the same time as its follow.
    assert land("b", [(4, 1, 2, "unfollow", 4), (1, 1, 2, "follow", 5), (5, 3, 2, "UNFOLLOW", 6)]) == {(1, 2): at(5)}
    assert stored() == [(1, 2, 1), (3, 2, 5)]
    assert land("c", [(6, 1, 2, "unfollow", 8), (7, 3, 2, "follow", 9), (8, 5, 6, "follow", 1)]) == {(3, 2): at(9), (5, 6): at(1)}
    assert stored() == [(1, 2, 6), (3, 2, 7), (5, 6, 8)]
    # A run without new events changes nothing.
    assert len(FS.run_follow_state(spark, landing, out).collect()) == 2 and len(stored()) == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    assert_same(FS.current_follow_state(spark, f"{data_root}/{folder}"), duckdb_over(f"{data_root}/{folder}"), CURRENT_FOLLOW_STATE_SQL)
