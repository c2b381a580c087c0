"""Shares of shortest paths against counting the paths of every pair."""

import random
from collections import deque

import pytest
from graphloom.operators.graph import adjacency_to_edges
from graphloom.plans import search_jobs as SJ
from graphloom.sources.tables import read_lines
from graphloom.sources.text_lines import parse_adjacency_lines, well_formed


def _search(out, s):
    """Distances from ``s`` and the number of shortest paths to each vertex."""
    dist, paths, queue = {s: 0}, {s: 1}, deque([s])
    while queue:
        u = queue.popleft()
        for v in out.get(u, ()):
            if v not in dist:
                dist[v], paths[v] = dist[u] + 1, 0
                queue.append(v)
            if dist[v] == dist[u] + 1:
                paths[v] += paths[u]
    return dist, paths


def _exact(edges):
    out = {}
    for a, b in edges:
        if a != b:
            out.setdefault(a, set()).add(b)
    everyone = {v for e in edges for v in e}
    found = {v: _search(out, v) for v in everyone}
    share, pairs = dict.fromkeys(everyone, 0.0), 0
    for s, (dist, paths) in found.items():
        for t in dist.keys() - {s}:
            pairs += 1
            for v in dist.keys() - {s, t}:
                onward, rest = found[v]
                if t in onward and dist[v] + onward[t] == dist[t]:
                    share[v] += paths[v] * rest[t] / paths[t]
    return {v: x / pairs if pairs else 0.0 for v, x in share.items()}


def test_landed_adjacency_files(spark, sf_small):
    adjacency = well_formed(parse_adjacency_lines(read_lines(spark, sf_small, "adjacency_lines")), "id", "neighbors")
    exact = _exact([(r["src"], r["dst"]) for r in adjacency_to_edges(adjacency).collect()])
    rows = SJ.path_brokers(spark, sf_small).collect()
    assert [r["position"] for r in rows] == list(range(1, 21))
    assert [r["share"] for r in rows] == pytest.approx(sorted(exact.values(), reverse=True)[:20])
    assert all(r["share"] == pytest.approx(exact[r["id"]]) for r in rows)
