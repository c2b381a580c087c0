"""Physical plans: column pruning reaches the scan and nothing runs in Python."""

from pyspark.sql import functions as F

from graphloom.operators import graph as G
from graphloom.plans import event_jobs as EJ
from graphloom.plans import graph_jobs as GJ
from graphloom.operators.iteration import cached
from graphloom.operators.skew import partition_once
from graphloom.sources.tables import read_follow_edges
from tests.conftest import edges_df


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_column_jobs_read_one_column(spark, sf_mid):
    counts = G.follower_counts(read_follow_edges(spark, sf_mid))
    assert "followee_id" in _plan(counts) and "follower_id" not in _plan(counts)
    report = EJ.late_event_report(spark, sf_mid)
    plan = _plan(report)
    for unused in ("follower_id", "followee_id", "action", "client"):
        assert unused not in plan


def test_no_python_evaluation(spark, sf_mid):
    for df in (GJ.graph_summary(spark, sf_mid), GJ.mutual_follows(spark, sf_mid),
               EJ.merge_follow_events(spark, sf_mid), GJ.top_followed(spark, sf_mid)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_followed_takes_top_n_without_a_global_sort(spark, sf_mid):
    plan = _plan(GJ.top_followed(spark, sf_mid))
    assert "TakeOrderedAndProject" in plan


def test_event_dates_do_not_depend_on_the_session_time_zone(spark, sf_mid):
    utc = sorted(tuple(r) for r in EJ.late_event_report(spark, sf_mid).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = sorted(tuple(r) for r in EJ.late_event_report(spark, sf_mid).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc


def test_only_the_other_side_moves_to_a_table_partitioned_once(spark):
    """One hub has most edges: they lie in several partitions, and stay there."""
    edges = edges_df(spark, [(1, i) for i in range(3000)] + [(i, 1) for i in range(2, 500)])
    links, matching = partition_once(edges, "src", "dst")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with cached(links):
            assert links.where("src = 1").select(F.spark_partition_id()).distinct().count() > 1
            ranks = spark.range(500).withColumnRenamed("id", "src")
            joined = links.join(matching(ranks), ["src", "salt"])
            assert joined.count() == edges.count()
            above_cache = _plan(joined).split("InMemoryRelation")[0]
            assert above_cache.count("Exchange") <= 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
