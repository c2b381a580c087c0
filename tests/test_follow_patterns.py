"""Undone follows and bursts against reference SQL, and with events landing in any order."""

import datetime as dt
import os
import random

import pytest

from graphloom.plans.event_jobs import FOLLOW_BURSTS_SQL, UNDONE_FOLLOWS_SQL
from graphloom.streaming import follow_patterns as FP
from graphloom.streaming.event_streams import EVENT_SCHEMA
from tests.oracle import assert_same, duckdb_over


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(FP.undone_follows, UNDONE_FOLLOWS_SQL), (FP.follow_bursts, FOLLOW_BURSTS_SQL)])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), duckdb_over(f"{data_root}/{folder}"), sql)


def test_late_events_over_restarts(spark, tmp_path):
    """Events made up for the test land out of order, some twice, over three runs."""
    rng, start = random.Random(6), dt.datetime(2026, 12, 1)
    rows = []
    for i in range(400):
        happened = start + dt.timedelta(hours=rng.uniform(0, 40 * 24))
        arrived = happened + dt.timedelta(hours=rng.choice([0, 1, 60, 119, 121]))
        rows.append((i, rng.randrange(4), rng.randrange(3), rng.choice(["follow", "unfollow"]), happened, arrived, None))
    rows.sort(key=lambda r: r[5])
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    for k in range(3):
        part = rows[k * 130:(k + 1) * 130 + 10]  # ten events land again with the next part
        spark.createDataFrame(part, EVENT_SCHEMA).coalesce(1).write.parquet(f"{landing}/{k}")
        got = FP.run_undone_follows(spark, landing, out).collect()
    timely = [r for r in rows if r[5] - r[4] <= dt.timedelta(days=5)]
    want = {}
    for i, a, b, action, at, _, _ in timely:
        if action == "follow":
            want[i] = min((r[4] for r in timely if r[1:4] == (a, b, "unfollow") and (r[4], r[0]) > (at, i)
                           and r[4] - at <= dt.timedelta(hours=168)), default=None)
    assert {r.event_id: r.unfollowed_at for r in got} == want and len(got) == len(want)
