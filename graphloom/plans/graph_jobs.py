"""Jobs over the crawled edge table: counts, degrees, profiles and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import graph as G
from graphloom.operators import communities, cores, reachability
from graphloom.operators.iteration import settled
from graphloom.plans.params import MAX_ID_2018
from graphloom.session import work_dir
from graphloom.sources.tables import as_follow_columns, read_follow_edges, read_users
from graphloom.sources.writers import adjacency_lines, tuple_lines, write_delimited, write_lines


def follower_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Followers per followed account, written as headerless ``id,count`` files
    and read back from them."""
    counts = G.follower_counts(read_follow_edges(spark, data_dir))
    out = out_dir or work_dir(spark, "follower_counts")
    write_delimited(counts, out)
    return spark.read.schema("id bigint, followers bigint").csv(out)


FOLLOWER_COUNTS_SQL = """
SELECT followee_id AS id, count(*)::BIGINT AS followers FROM follow_edges GROUP BY followee_id
"""


def follower_count_tuples(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Follower counts as ``(id,count)`` text lines, written to a text folder."""
    rows = tuple_lines(G.follower_counts(read_follow_edges(spark, data_dir)))
    rows = rows.select("id", "followers", "line")
    out = out_dir or work_dir(spark, "follower_count_tuples")
    write_lines(rows, out)
    return rows


FOLLOWER_COUNT_TUPLES_SQL = """
SELECT followee_id AS id, count(*)::BIGINT AS followers,
       '(' || followee_id::VARCHAR || ',' || count(*)::VARCHAR || ')' AS line
FROM follow_edges GROUP BY followee_id
"""


def in_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.degrees(read_follow_edges(spark, data_dir)).select(
        "id", F.col("in_degree").cast("bigint"), F.col("out_degree").cast("bigint"))


IN_OUT_DEGREES_SQL = """
SELECT id, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree FROM (
  SELECT followee_id AS id, 1 AS i, 0 AS o FROM follow_edges
  UNION ALL SELECT follower_id, 0, 1 FROM follow_edges) GROUP BY id
"""


def two_hop_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.two_hop_cardinality(read_follow_edges(spark, data_dir))


TWO_HOP_CARDINALITY_SQL = """
SELECT coalesce(sum(i * o), 0)::BIGINT AS paths FROM (
  SELECT id, sum(i) AS i, sum(o) AS o FROM (
    SELECT followee_id AS id, 1 AS i, 0 AS o FROM follow_edges
    UNION ALL SELECT follower_id, 0, 1 FROM follow_edges) GROUP BY id)
"""


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.graph_summary(read_follow_edges(spark, data_dir))


GRAPH_SUMMARY_SQL = """
WITH v AS (SELECT id, sum(i) AS i, sum(o) AS o FROM (
    SELECT followee_id AS id, 1 AS i, 0 AS o FROM follow_edges
    UNION ALL SELECT follower_id, 0, 1 FROM follow_edges) GROUP BY id)
SELECT (SELECT count(*) FROM follow_edges)::BIGINT AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT follower_id, followee_id FROM follow_edges))::BIGINT
         AS distinct_edges,
       (SELECT count(*) FROM follow_edges WHERE follower_id = followee_id)::BIGINT AS self_loops,
       (SELECT count(*) FROM v)::BIGINT AS vertices,
       (SELECT count(*) FROM v WHERE o = 0)::BIGINT AS sinks,
       (SELECT count(*) FROM v WHERE i = 0)::BIGINT AS unfollowed,
       coalesce((SELECT max(i) FROM v), 0)::BIGINT AS max_followers
"""


def sink_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.sink_accounts(read_follow_edges(spark, data_dir)).select(
        "id", F.col("followers").cast("bigint"))


SINK_ACCOUNTS_SQL = """
SELECT followee_id AS id, count(*)::BIGINT AS followers FROM follow_edges
WHERE followee_id NOT IN (SELECT follower_id FROM follow_edges) GROUP BY followee_id
"""


def vertex_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.vertices(read_follow_edges(spark, data_dir))


VERTEX_SET_SQL = """
SELECT follower_id AS id FROM follow_edges UNION SELECT followee_id FROM follow_edges
"""


def weighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    w = G.weighted_edges(read_follow_edges(spark, data_dir))
    return w.select(F.col("src").alias("follower_id"), F.col("dst").alias("followee_id"),
                    F.col("weight").cast("bigint"))


WEIGHTED_EDGES_SQL = """
SELECT follower_id, followee_id, count(*)::BIGINT AS weight FROM follow_edges GROUP BY ALL
"""


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.mutual_follows(read_follow_edges(spark, data_dir))


MUTUAL_FOLLOWS_SQL = """
SELECT DISTINCT a.follower_id AS user_a, a.followee_id AS user_b
FROM follow_edges a JOIN follow_edges b
  ON a.follower_id = b.followee_id AND a.followee_id = b.follower_id
WHERE a.follower_id < a.followee_id
"""


def reverse_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_follow_columns(G.reverse_edges(read_follow_edges(spark, data_dir)))


REVERSE_GRAPH_SQL = """
SELECT followee_id AS follower_id, follower_id AS followee_id FROM follow_edges
"""


def induced_subgraph(spark: SparkSession, data_dir: str, max_id: int = MAX_ID_2018) -> DataFrame:
    return as_follow_columns(G.filter_max_id(read_follow_edges(spark, data_dir), max_id))


INDUCED_SUBGRAPH_SQL = f"""
SELECT follower_id, followee_id FROM follow_edges
WHERE follower_id < {MAX_ID_2018} AND followee_id < {MAX_ID_2018}
"""


def follower_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.follower_count_histogram(read_follow_edges(spark, data_dir)).select(
        F.col("followers").cast("bigint"), F.col("accounts").cast("bigint"))


FOLLOWER_COUNT_HISTOGRAM_SQL = """
SELECT followers, count(*)::BIGINT AS accounts FROM (
  SELECT followee_id, count(*)::BIGINT AS followers FROM follow_edges GROUP BY 1) GROUP BY 1
"""


def top_followed(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    users = read_users(spark, data_dir, ["user_id", "screen_name"])
    return G.top_followed(read_follow_edges(spark, data_dir), users, n).select(
        "position", "id", F.col("followers").cast("bigint"), "screen_name")


TOP_FOLLOWED_SQL = """
SELECT (row_number() OVER (ORDER BY followers DESC, id))::INTEGER AS position, id, followers,
       u.screen_name
FROM (SELECT followee_id AS id, count(*)::BIGINT AS followers FROM follow_edges GROUP BY 1
      ORDER BY followers DESC, id LIMIT 100) t
LEFT JOIN users u ON u.user_id = t.id
"""


def edges_to_unknown_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    users = read_users(spark, data_dir, ["user_id"])
    return G.edges_to_unknown_accounts(read_follow_edges(spark, data_dir), users)


EDGES_TO_UNKNOWN_ACCOUNTS_SQL = """
SELECT follower_id, followee_id,
  CASE WHEN f.user_id IS NULL AND t.user_id IS NULL THEN 'both'
       WHEN f.user_id IS NULL THEN 'follower' ELSE 'followee' END AS missing
FROM follow_edges e
LEFT JOIN users f ON f.user_id = e.follower_id
LEFT JOIN users t ON t.user_id = e.followee_id
WHERE f.user_id IS NULL OR t.user_id IS NULL
"""


def isolated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    users = read_users(spark, data_dir, ["user_id", "joined_at"])
    return G.isolated_users(read_follow_edges(spark, data_dir), users)


ISOLATED_USERS_SQL = """
SELECT user_id, joined_at FROM users
WHERE user_id NOT IN (SELECT follower_id FROM follow_edges)
  AND user_id NOT IN (SELECT followee_id FROM follow_edges)
"""


def approx_distinct_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct followers per followed account (counted exactly, which the
    allowed error admits, with bounded memory per account)."""
    return G.approx_distinct_followers(read_follow_edges(spark, data_dir))


APPROX_DISTINCT_FOLLOWERS_SQL = """
SELECT followee_id AS id, count(DISTINCT follower_id)::BIGINT AS distinct_followers
FROM follow_edges GROUP BY followee_id
"""


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.approx_follower_quantiles(read_follow_edges(spark, data_dir))


def adjacency_list_files(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Out-neighbour lists ``v:n1,n2`` per follower, written as text files."""
    adj = adjacency_lines(G.adjacency_list(read_follow_edges(spark, data_dir)))
    out = out_dir or work_dir(spark, "adjacency_list_files")
    write_lines(adj, out)
    return adj.select("id", "neighbors", "line")


ADJACENCY_LIST_FILES_SQL = """
SELECT follower_id AS id, list_sort(list(followee_id)) AS neighbors,
       follower_id::VARCHAR || ':' || array_to_string(list_sort(list(followee_id)), ',') AS line
FROM follow_edges GROUP BY follower_id
"""


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten accounts for each account to follow, by how many of its friends follow them."""
    return settled(lambda: G.follow_suggestions(read_follow_edges(spark, data_dir)), "suggestions")


FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT follower_id AS a, followee_id AS b FROM follow_edges WHERE follower_id != followee_id),
     c AS (SELECT f.a, t.b, count(*)::BIGINT AS friends
           FROM e f JOIN e r ON r.a = f.b AND r.b = f.a JOIN e t ON t.a = f.b
           WHERE t.b != f.a AND NOT EXISTS (SELECT 1 FROM e k WHERE k.a = f.a AND k.b = t.b) GROUP BY ALL)
SELECT a AS account_id, (row_number() OVER (PARTITION BY a ORDER BY friends DESC, b))::INTEGER AS position,
       b AS suggested_id, friends
FROM c QUALIFY position <= 10
"""


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts that can all reach each other along follow direction."""
    return reachability.strongly_connected_components(read_follow_edges(spark, data_dir))


def follower_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of accounts that follow each other far more than they follow outsiders."""
    return communities.communities(read_follow_edges(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each account lies in the graph's dense core."""
    return cores.core_numbers(read_follow_edges(spark, data_dir))
