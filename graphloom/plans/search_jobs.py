"""Jobs over landed adjacency and search-state files: parsing, hop-distance
searches from one or several sources, and resumable search state."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import brokers as B
from graphloom.operators import distance_index as DI
from graphloom.operators import hop_plot as D
from graphloom.operators import paths as P
from graphloom.operators.graph import adjacency_to_edges
from graphloom.operators.iteration import cut, settled
from graphloom.plans.params import H0, H1, H2
from graphloom.session import work_dir
from graphloom.sources.tables import read_follow_edges, read_follow_events, read_lines
from graphloom.sources.text_lines import (
    malformed, parse_adjacency_lines, parse_search_state_lines, well_formed,
)
from graphloom.sources.writers import adjacency_lines, write_lines

log = logging.getLogger(__name__)


def _adjacency(spark: SparkSession, data_dir: str, table: str = "adjacency_lines") -> DataFrame:
    return well_formed(parse_adjacency_lines(read_lines(spark, data_dir, table)),
                       "id", "neighbors")


def _search_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_formed(parse_search_state_lines(read_lines(spark, data_dir, "search_state_lines")),
                       "id", "neighbors", "dist")


def read_adjacency_files(spark: SparkSession, data_dir: str,
                         rejects_dir: str | None = None) -> DataFrame:
    """Typed rows of well-formed ``v:n1,n2`` lines; malformed lines are written
    aside to ``rejects_dir``, by default a new work folder."""
    parsed = parse_adjacency_lines(read_lines(spark, data_dir, "adjacency_lines"))
    malformed(parsed).write.mode("overwrite").parquet(rejects_dir or work_dir(spark, "malformed_lines"))
    return well_formed(parsed, "file_path", "line_no", "id", "neighbors")


def read_search_state(spark: SparkSession, data_dir: str,
                      rejects_dir: str | None = None) -> DataFrame:
    """Typed rows of well-formed ``v:n1,n2:dist`` lines (dist NULL = no bound)."""
    parsed = parse_search_state_lines(read_lines(spark, data_dir, "search_state_lines"))
    malformed(parsed).write.mode("overwrite").parquet(rejects_dir or work_dir(spark, "malformed_lines"))
    return well_formed(parsed, "file_path", "line_no", "id", "neighbors", "dist")


def adjacency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge list behind landed adjacency lines, one row per listed neighbour."""
    return adjacency_to_edges(_adjacency(spark, data_dir))


def shortest_paths(spark: SparkSession, data_dir: str, source: int = H0,
                   state_dir: str | None = None) -> DataFrame:
    """Hop distance from ``source`` to every vertex, iterated until nothing
    improves; the final state is written as ``v:n1,n2:dist`` lines."""
    parsed = parse_adjacency_lines(read_lines(spark, data_dir, "adjacency_lines"))
    bad = malformed(parsed).count()
    log.warning("shortest_paths: ignored %d malformed adjacency lines", bad)
    adj = well_formed(parsed, "id", "neighbors")
    dist = settled(lambda: P.shortest_paths(adj, source), "distances")
    # Each line gets its vertex's distance; a vertex without a line gets an empty one.
    state = adj.join(dist, "id", "right").withColumn(
        "neighbors", F.coalesce("neighbors", F.array().cast("array<bigint>")))
    write_lines(adjacency_lines(state, "dist"), state_dir or work_dir(spark, "shortest_paths_state"))
    return dist


def shortest_paths_from_hub(spark: SparkSession, data_dir: str, source: int = H0) -> DataFrame:
    """Hop distance from ``source`` over the crawl in which one hub has a third of all
    edges.  The hub's edges are shared among tasks; only the distances stay on disk."""
    adj = _adjacency(spark, data_dir, "hub_adjacency_lines")
    return settled(lambda: P.shortest_paths(adj, source), "distances")


def _distances_from_state_text(text: DataFrame) -> DataFrame:
    parsed = parse_search_state_lines(text.select(
        F.lit("").alias("file_path"), F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line")))
    return well_formed(parsed, "id", "dist")


def distance_state_files(spark: SparkSession, data_dir: str, source: int = H0,
                         out_dir: str | None = None) -> DataFrame:
    """Search state ``(id, line)`` with lines ``v:n1,n2:dist``, written as text."""
    adj = _adjacency(spark, data_dir)
    dist = P.shortest_paths(adj, source)
    state = adjacency_lines(P.merged_adjacency(adj).join(dist, "id", "left"), "dist")
    out = out_dir or work_dir(spark, "distance_state_files")
    write_lines(state, out)
    return spark.read.text(out).select(
        F.split(F.col("value"), ":").getItem(0).cast("bigint").alias("id"),
        F.col("value").alias("line"))


def shortest_paths_resume(spark: SparkSession, data_dir: str,
                          state_dir: str | None = None) -> DataFrame:
    """Continue a stopped search from its stored bounds to the end."""
    state = _search_state(spark, data_dir)
    dist = P.resume_search(state)
    merged = P.merged_adjacency(state.select("id", "neighbors")).join(dist, "id", "left")
    out = state_dir or work_dir(spark, "shortest_paths_resume_state")
    write_lines(adjacency_lines(merged, "dist"), out)
    return spark.read.text(out).transform(_distances_from_state_text)


def relax_distances_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one relaxation round over the stored search state."""
    return P.relax_once(_search_state(spark, data_dir))


def dual_source_distances(spark: SparkSession, data_dir: str, s1: int = H0, s2: int = H1,
                          max_hops: int = 10) -> DataFrame:
    """Distances from two sources in one pass, within a hop budget."""
    return P.dual_source_distances(_adjacency(spark, data_dir), s1, s2, max_hops)


def dual_source_distances_six_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return dual_source_distances(spark, data_dir, H0, H1, 6)


def multi_source_distances(spark: SparkSession, data_dir: str,
                           sources=(H0, H1, H2)) -> DataFrame:
    """``(source, id, dist)`` for every reachable pair, all sources in one loop."""
    return P.multi_source_distances(_adjacency(spark, data_dir), list(sources))


def reachable_count(spark: SparkSession, data_dir: str, source: int = H0) -> DataFrame:
    """Vertices reached from ``source`` (itself included) and the largest distance."""
    d = P.multi_source_distances(_adjacency(spark, data_dir), [source])
    return d.agg(F.count(F.lit(1)).cast("bigint").alias("reached"),
                 F.max("dist").cast("bigint").alias("max_dist"))


def hop_histogram(spark: SparkSession, data_dir: str, source: int = H0) -> DataFrame:
    """Vertices at each hop distance from ``source``."""
    d = P.multi_source_distances(_adjacency(spark, data_dir), [source])
    return d.groupBy("dist").agg(F.count(F.lit(1)).cast("bigint").alias("vertices"))


def approximate_diameter(spark: SparkSession, data_dir: str, s1: int = H0,
                         s2: int = H1) -> DataFrame:
    """Lower bound on the diameter: the largest finite distance from either source."""
    d = P.multi_source_distances(_adjacency(spark, data_dir), [s1, s2])
    return d.agg(F.coalesce(F.max("dist"), F.lit(0)).cast("bigint").alias("lower_bound"))


def effective_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hop distance and 90 % effective diameter over all connected pairs."""
    adj = cut(_adjacency(spark, data_dir), "parsed-adjacency")
    return D.effective_diameter(adjacency_to_edges(adj))


def path_brokers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The accounts that lie on most shortest paths between others."""
    adj = cut(_adjacency(spark, data_dir), "parsed-adjacency")
    return B.path_brokers(adjacency_to_edges(adj), n, others=adj)


def pair_distances(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Hops between the two accounts of every follow event, looked up in a distance index
    of the crawled graph that is stored in ``index_dir`` first."""
    index = DI.build_distance_index(read_follow_edges(spark, data_dir), index_dir or work_dir(spark, "distance-index"))
    pairs = read_follow_events(spark, data_dir).select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))
    return DI.look_up_distances(index, pairs).select(
        F.col("src").alias("follower_id"), F.col("dst").alias("followee_id"), "dist")
