"""Approximate distinct followers and follower-count quantiles stay within
their stated error against exact answers."""

import math

import pytest

from graphloom.plans import graph_jobs as GJ
from graphloom.sources.tables import read_follow_edges


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximations(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = [(r["src"], r["dst"]) for r in read_follow_edges(spark, data_dir).collect()]
    exact = {}
    for s, t in rows:
        exact.setdefault(t, set()).add(s)
    est = {r["id"]: r["distinct_followers"] for r in GJ.approx_distinct_followers(spark, data_dir).collect()}
    assert set(est) == set(exact)
    errs = [abs(est[k] - len(v)) / len(v) for k, v in exact.items()]
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)

    counts = {}
    for _, t in rows:
        counts[t] = counts.get(t, 0) + 1
    points = sorted(counts.values())
    n = len(points)
    q = {r["quantile"]: r["followers"] for r in GJ.approx_follower_quantiles(spark, data_dir).collect()}
    assert sorted(q) == [0.5, 0.9, 0.99, 0.999]
    for quant, value in q.items():
        target = math.ceil(quant * n)
        ranks = [i + 1 for i, p in enumerate(points) if p == value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.001 * n + 1
    assert [q[k] for k in sorted(q)] == sorted(q.values())
