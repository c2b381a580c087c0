"""Distances from the stored index against a plain breadth-first search."""

import random
from collections import defaultdict
from graphloom.plans import search_jobs as SJ
from graphloom.sources.tables import read_follow_edges, read_follow_events
from tests import brute


def _exact(edges, sources):
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    return brute.bfs(out, sources)


def test_pairs_of_the_follow_events(spark, sf_small):
    edges = [tuple(r) for r in read_follow_edges(spark, sf_small).collect()]
    pairs = {(r["follower_id"], r["followee_id"]) for r in read_follow_events(spark, sf_small).collect()}
    in_graph = {v for e in edges for v in e}
    exact = _exact(edges, {a for a, _ in pairs} & in_graph)
    rows = [tuple(r) for r in SJ.pair_distances(spark, sf_small).collect()]
    assert len(rows) == len(pairs)
    assert {(a, b): d for a, b, d in rows} == {p: exact.get(p) for p in pairs}
