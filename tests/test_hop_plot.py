"""Distances over all pairs against a search from every vertex."""

import random

import pytest

from graphloom.operators.hop_plot import effective_diameter, pairs_within_hops
from graphloom.plans import search_jobs as SJ
from tests import brute
from tests.conftest import edges_df


def plain_plot(edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    dist = [d for (a, b), d in brute.bfs(adj, {v for e in edges for v in e}).items() if a != b]
    return [(h, sum(d <= h for d in dist)) for h in range(1, max(dist, default=0) + 1)]


def test_small_graphs_are_counted_exactly(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(80)] + [(i, i + 1) for i in range(100, 112)]
    got = pairs_within_hops(edges_df(spark, edges * 2)).orderBy("hops").collect()
    assert [tuple(r) for r in got] == plain_plot(edges)


def test_chain_and_graphs_without_pairs(spark):
    # Five vertices in a row: 4, 3, 2 and 1 pairs at 1 to 4 hops; nine tenths of ten are nine.
    row = effective_diameter(edges_df(spark, [(i, i + 1) for i in range(4)])).first()
    assert tuple(row) == (10, 2.0, 3.0)
    assert tuple(effective_diameter(edges_df(spark, [(1, 1)])).first()) == (0, None, None)
    assert tuple(effective_diameter(edges_df(spark, [])).first()) == (0, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_files_within_a_tenth(spark, data_root, folder):
    plot = plain_plot([tuple(r) for r in SJ.adjacency_edges(spark, f"{data_root}/{folder}").collect()])
    total = plot[-1][1]
    before = dict([(0, 0), *plot])
    h = next(h for h, n in plot if n >= 0.9 * total)
    want = (total, sum(h * (n - before[h - 1]) for h, n in plot) / total,
            h - 1 + (0.9 * total - before[h - 1]) / (before[h] - before[h - 1]))
    assert tuple(SJ.effective_diameter(spark, f"{data_root}/{folder}").first()) == pytest.approx(want, rel=0.1)
