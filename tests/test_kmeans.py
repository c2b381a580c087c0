"""One-dimensional k-means: the worked cases and a plain implementation."""

import math

import pytest

from graphloom.operators import kmeans as K
from graphloom.plans import cluster_jobs as CJ
from tests import brute


def _points(spark, xs):
    return spark.createDataFrame([(float(x),) for x in xs], "x double")


def _summary(result):
    return [(round(c.centroid, 4), round(c.mse, 4), c.size) for c in result.clusters]


def test_plain_fit(spark):
    r = K.fit(_points(spark, [1, 2, 3, 10, 11, 12, 100, 110]), "x", 3, init=[0, 20, 60])
    assert r.scores == [2150, 29, 25]
    assert _summary(r) == [(2.0, 0.6667, 3), (11.0, 0.6667, 3), (105.0, 25.0, 2)]


def test_repair_splits_the_worst_cluster(spark):
    r = K.fit(_points(spark, [1, 3, 20, 40, 60, 80]), "x", 3, init=[0, 50, 1000])
    assert r.scores == [502, 308, 172, 172]
    assert _summary(r) == [(8.0, 72.6667, 3), (40.0, 0.0, 1), (70.0, 100.0, 2)]


def test_first_score_is_never_compared_with_a_made_up_one(spark):
    r = K.fit(_points(spark, [0, 5, 10]), "x", 2, init=[0, 10])
    assert r.scores == [12, 6] and _summary(r) == [(2.5, 6.25, 2), (10.0, 0.0, 1)]


def test_lone_survivor(spark):
    r = K.fit(_points(spark, [5, 5, 5]), "x", 2, init=[0, 100])
    assert _summary(r) == [(5.0, 0.0, 3)]


def test_assign_ties_go_low(spark):
    rows = K.assign(_points(spark, [5, 15, 10]), "x", [0.0, 10.0, 20.0]).collect()
    got = {r["x"]: (r["cluster"], r["centroid"]) for r in rows}
    assert got == {5.0: (0, 0.0), 15.0: (1, 10.0), 10.0: (1, 10.0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fits_match_plain(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    points = [r["followers"] for r in CJ.read_count_files(spark, data_dir).collect()]
    want = brute.kmeans(points, 4)
    got = CJ.kmeans_count_files(spark, data_dir).collect()
    assert len(got) == len(want)
    for g, (c, m, s) in zip(got, want):
        assert math.isclose(g["centroid"], c, rel_tol=1e-9) and g["size"] == s
        assert math.isclose(g["mse"], m, rel_tol=1e-9)

    model = [(r["centroid"], r["mse"]) for r in CJ.read_centroid_files(spark, data_dir).collect()]
    warm = CJ.kmeans_warm_start(spark, data_dir).collect()
    want_w = brute.kmeans(points, 4, init=model)
    assert [(round(r["centroid"], 6), r["size"]) for r in warm] == [
        (round(c, 6), s) for c, _, s in want_w]


def test_step_and_score(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    points = [r["followers"] for r in CJ.read_count_files(spark, data_dir).collect()]
    cents = sorted({r["centroid"] for r in CJ.read_centroid_files(spark, data_dir).collect()})
    rows = CJ.kmeans_step(spark, data_dir).collect()
    assert sum(r["size"] for r in rows) == len(points)
    assert [r["cluster"] for r in rows] == list(range(len(rows)))
    score = CJ.kmeans_score(spark, data_dir).first()["score"]
    assert score == sum(math.floor(r["mse"]) for r in rows)
    for r in rows:
        mine = [x for x in points
                if min(range(len(cents)), key=lambda i: (abs(x - cents[i]), i)) == cents.index(r["old_centroid"])]
        assert r["size"] == len(mine)


def test_random_seeds_properties(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    a = CJ.kmeans_random_seeds(spark, data_dir, seed=7).collect()
    b = CJ.kmeans_random_seeds(spark, data_dir, seed=7).collect()
    assert a == b and 1 <= len(a) <= 4
    assert [r["cluster"] for r in a] == list(range(len(a)))
    assert all(r["size"] > 0 and r["mse"] >= 0 for r in a)


def test_cluster_by_followers_uses_final_centroids(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = CJ.cluster_by_followers(spark, data_dir).collect()
    cents = sorted({r["centroid"] for r in rows})
    for r in rows[:500]:
        best = min(range(len(cents)), key=lambda i: (abs(r["followers"] - cents[i]), i))
        assert r["centroid"] == cents[best]


def test_no_edges_give_no_clusters(spark, tmp_path):
    spark.createDataFrame([], "follower_id bigint, followee_id bigint").write.parquet(f"{tmp_path}/follow_edges.parquet")
    clustered = CJ.cluster_by_followers(spark, str(tmp_path))
    assert clustered.columns == ["id", "followers", "cluster", "centroid"] and clustered.count() == 0
