"""Reports that bring the follower graph up to date and tell what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.events import merge_events_into_edges
from graphloom.operators.graph import follower_counts
from graphloom.operators.iteration import settled
from graphloom.operators.pagerank import pagerank
from graphloom.plans.event_jobs import write_version
from graphloom.plans.file_jobs import ingest_edge_files
from graphloom.session import work_dir
from graphloom.sources.tables import read_follow_edges, read_follow_events


def _influence(edges: DataFrame, when: str) -> DataFrame:
    """``(id, followers, rank)`` of every endpoint of ``(src, dst)``, named for ``when``."""
    ranks = settled(lambda: pagerank(edges, iterations=20, damping=0.85), f"ranks-{when}")
    return ranks.join(follower_counts(edges), "id", "left").select(
        "id", F.coalesce("followers", F.lit(0)).alias(f"followers_{when}"), F.col("rank").alias(f"rank_{when}"))


def influence_report(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """How each account's followers and rank change with new edge files and follow events.

    Landed files are appended to the edges once, malformed lines set aside, and events
    merged on top; the new edge table is a version in ``table_dir``.  Running it again with
    the same folder gives the same report.

    Returns ``(id, followers_before, followers_after, rank_before, rank_after)`` for every
    account in either graph.  A rank is null where the account isn't in that graph.
    """
    table = table_dir or work_dir(spark, "influence_report")
    landed = ingest_edge_files(spark, data_dir, f"{table}/landed")
    new = write_version(spark, f"{table}/edges", merge_events_into_edges(landed, read_follow_events(spark, data_dir)))
    before = _influence(read_follow_edges(spark, data_dir), "before")
    after = _influence(new.select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst")), "after")
    return before.join(after, "id", "full").na.fill(0, ["followers_before", "followers_after"]).select(
        "id", "followers_before", "followers_after", "rank_before", "rank_after")
