"""Strong components against plain reachability, and jobs over adjacency files."""

import random

from graphloom.operators.reachability import strongly_connected_components
from graphloom.plans import search_jobs as SJ
from tests.conftest import edges_df


def _reached(edges, start):
    ahead, seen = [start], {start}
    while ahead:
        at = ahead.pop()
        new = {b for a, b in edges if a == at} - seen
        seen |= new
        ahead += new
    return seen


def test_strong_components(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(55)] + [(50, 50), (62, 61), (61, 60), (60, 62)]
    reach = {v: _reached(edges, v) for v in {v for e in edges for v in e}}
    groups = {v: [u for u in reach[v] if v in reach[u]] for v in reach}
    got = {r.id: (r.component, r.size) for r in strongly_connected_components(edges_df(spark, edges * 2)).collect()}
    assert got == {v: (min(g), len(g)) for v, g in groups.items()}
    assert strongly_connected_components(edges_df(spark, [])).count() == 0


def _lines(spark, folder, name, lines):
    spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)],
                          "file_path string, line_no bigint, line string").write.parquet(f"{folder}/{name}.parquet")


def test_search_from_a_hub(spark, tmp_path):
    hub = "1:" + ",".join(str(i) for i in range(2, 2500))
    _lines(spark, tmp_path, "hub_adjacency_lines", [hub, "9:5000", "5000:5001,1", "7000:1", "8:,"])
    got = {r.id: r.dist for r in SJ.shortest_paths_from_hub(spark, str(tmp_path), 1).collect()}
    assert got == {1: 0, **{i: 1 for i in range(2, 2500)}, 5000: 2, 5001: 3, 7000: None}
