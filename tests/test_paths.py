"""Hop-distance searches against a plain breadth-first search."""

import random
from collections import defaultdict

import pytest
from graphloom.operators.iteration import GrowingTable
from graphloom.plans import search_jobs as SJ
from graphloom.plans.params import H0, H1, H2
from graphloom.sources.tables import read_lines
from graphloom.sources.text_lines import parse_adjacency_lines, parse_search_state_lines, well_formed
from tests import brute


def _adj_dict(rows):
    adj = defaultdict(list)
    verts = set()
    for r in rows:
        adj[r["id"]].extend(r["neighbors"])
        verts.add(r["id"])
        verts.update(r["neighbors"])
    return adj, verts


def _adjacency(spark, data_dir):
    return well_formed(parse_adjacency_lines(read_lines(spark, data_dir, "adjacency_lines")),
                       "id", "neighbors")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_searches_match_bfs(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    adj_rows = _adjacency(spark, data_dir).collect()
    adj, verts = _adj_dict(adj_rows)
    want = brute.bfs(adj, [H0, H1, H2])
    got = {(r["source"], r["id"]): r["dist"] for r in SJ.multi_source_distances(spark, data_dir).collect()}
    assert got == {k: v for k, v in want.items() if k[1] in verts}

    sp = {r["id"]: r["dist"] for r in SJ.shortest_paths(spark, data_dir).collect()}
    assert set(sp) == verts
    assert sp == {v: want.get((H0, v)) for v in verts}

    dual = {r["id"]: (r["dist1"], r["dist2"]) for r in SJ.dual_source_distances(spark, data_dir).collect()}
    def lim(d):
        return d if d is not None and d <= 10 else None

    assert dual == {v: (lim(want.get((H0, v))), lim(want.get((H1, v)))) for v in verts}

    reach = SJ.reachable_count(spark, data_dir).first()
    h0 = [d for (s, _), d in want.items() if s == H0]
    assert (reach["reached"], reach["max_dist"]) == (len(h0), max(h0))
    hist = {r["dist"]: r["vertices"] for r in SJ.hop_histogram(spark, data_dir).collect()}
    assert sorted(hist) == list(range(max(h0) + 1)) and sum(hist.values()) == len(h0)
    lb = SJ.approximate_diameter(spark, data_dir).first()["lower_bound"]
    assert lb == max(d for (s, _), d in want.items() if s in (H0, H1))


def test_distance_state_round_trip(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    adj, verts = _adj_dict(_adjacency(spark, data_dir).collect())
    want = brute.bfs(adj, [H0])
    lines = {r["id"]: r["line"] for r in SJ.distance_state_files(spark, data_dir).collect()}
    assert lines == {v: brute.state_line(v, adj.get(v, []), want.get((H0, v))) for v in verts}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resume_and_relax_once(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = well_formed(parse_search_state_lines(read_lines(spark, data_dir, "search_state_lines")),
                       "id", "neighbors", "dist").collect()
    adj, verts = _adj_dict(rows)
    bounds = {}
    for r in rows:
        if r["dist"] is not None:
            bounds[r["id"]] = min(r["dist"], bounds.get(r["id"], r["dist"]))
    want = brute.resume(adj, bounds)
    got = {r["id"]: r["dist"] for r in SJ.shortest_paths_resume(spark, data_dir).collect()}
    assert got == {v: want.get(v) for v in verts}

    once = {}
    for v in verts:
        cands = [bounds[v]] if v in bounds else []
        cands += [bounds[u] + 1 for u in adj if u in bounds and v in adj[u]]
        once[v] = min(cands) if cands else None
    got1 = {r["id"]: r["dist"] for r in SJ.relax_distances_once(spark, data_dir).collect()}
    assert got1 == once


def test_tables_that_a_loop_adds_to_stay_few(spark):
    table = GrowingTable(spark.range(1), width=3)
    for i in range(1, 20):
        table.add(spark.range(i, i + 1))
    assert len(table._parts) <= 6
    assert sorted(r[0] for r in table.rows().collect()) == list(range(20))
