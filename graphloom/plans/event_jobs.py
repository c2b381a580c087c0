"""Batch jobs over the follow/unfollow event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import events as EV
from graphloom.operators.graph import follower_counts
from graphloom.session import work_dir
from graphloom.sources.fs import complete_folders
from graphloom.sources.tables import read_follow_events, read_table


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: events, late and very late arrivals, and the worst delay."""
    return EV.late_event_report(read_follow_events(spark, data_dir))


# Valid deduplicated events and each pair's latest one, shared by the SQL checks below.
_LATEST = """
WITH dedup AS (SELECT * FROM follow_events QUALIFY row_number() OVER (
                 PARTITION BY event_id ORDER BY ingest_time, follower_id, followee_id,
                 action NULLS FIRST, event_time, client NULLS FIRST) = 1),
     valid AS (SELECT *, lower(trim(action)) AS kind FROM dedup
               WHERE lower(trim(action)) IN ('follow', 'unfollow')),
     latest AS (SELECT * FROM valid QUALIFY row_number() OVER (
                 PARTITION BY follower_id, followee_id ORDER BY event_time DESC, event_id DESC) = 1)
"""

LATE_EVENT_REPORT_SQL = """
WITH dedup AS (SELECT * FROM follow_events QUALIFY row_number() OVER (
                 PARTITION BY event_id ORDER BY ingest_time, event_time) = 1),
     d AS (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
                  epoch_us(ingest_time) - epoch_us(event_time) AS us FROM dedup)
SELECT event_date, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE us > 3600000000)::BIGINT AS late,
       count(*) FILTER (WHERE us > 86400000000)::BIGINT AS very_late,
       max(floor(us / 1000000))::BIGINT AS max_delay_seconds
FROM d GROUP BY 1
"""


def write_version(spark: SparkSession, table_dir: str, edges: DataFrame) -> DataFrame:
    """Write ``edges`` as the newest version of a table; older ones stay until it is complete."""
    versions = complete_folders(spark, table_dir, "version")
    path = f"{table_dir}/version={max(map(int, versions), default=0) + 1}"
    edges.write.mode("overwrite").parquet(path)
    return spark.read.schema("follower_id bigint, followee_id bigint").parquet(path)


def merge_follow_events(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the events into the edge table of ``table_dir``: touched pairs take their
    latest action, other rows stay as crawled.

    The table begins as ``follow_edges``.  Each run writes a new version of it, which
    takes the old one's place once it is complete; a stopped run leaves the old one.
    Merging the same events again changes nothing.
    """
    table = table_dir or work_dir(spark, "merged_follow_edges")
    versions = {int(v): path for v, path in complete_folders(spark, table, "version").items()}
    edges = (spark.read.schema("follower_id bigint, followee_id bigint").parquet(versions[max(versions)]) if versions
             else read_table(spark, data_dir, "follow_edges", ["follower_id", "followee_id"]))
    return write_version(spark, table, EV.merge_events_into_edges(edges, read_follow_events(spark, data_dir)))


MERGE_FOLLOW_EVENTS_SQL = _LATEST + """
SELECT follower_id, followee_id FROM follow_edges e
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.follower_id = e.follower_id
                  AND l.followee_id = e.followee_id)
UNION ALL SELECT follower_id, followee_id FROM latest WHERE kind = 'follow'
"""


def current_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower counts of the merged edge table."""
    edges = read_table(spark, data_dir, "follow_edges", ["follower_id", "followee_id"])
    merged = EV.merge_events_into_edges(edges, read_follow_events(spark, data_dir))
    return follower_counts(merged.select(F.col("follower_id").alias("src"),
                                         F.col("followee_id").alias("dst"))).select(
        "id", F.col("followers").cast("bigint"))


CURRENT_FOLLOWER_COUNTS_SQL = f"""
SELECT followee_id AS id, count(*)::BIGINT AS followers FROM ({MERGE_FOLLOW_EVENTS_SQL}) GROUP BY 1
"""

CURRENT_FOLLOW_STATE_SQL = _LATEST + """
SELECT follower_id, followee_id, event_time AS since FROM latest WHERE kind = 'follow'
"""

FOLLOW_EVENT_DEDUP_SQL = """
SELECT event_id, follower_id, followee_id, action, event_time, ingest_time, client
FROM follow_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time,
  follower_id, followee_id, action NULLS FIRST, event_time, client NULLS FIRST) = 1
"""

STREAM_FOLLOWER_DELTAS_SQL = _LATEST + """
SELECT followee_id, count(*) FILTER (WHERE kind = 'follow')::BIGINT AS follows,
       count(*) FILTER (WHERE kind = 'unfollow')::BIGINT AS unfollows,
       (count(*) FILTER (WHERE kind = 'follow') - count(*) FILTER (WHERE kind = 'unfollow'))::BIGINT
         AS net
FROM valid GROUP BY 1
"""

HOURLY_FOLLOW_COUNTS_SQL = _LATEST + """
SELECT date_trunc('hour', event_time) AS window_start,
       count(*) FILTER (WHERE kind = 'follow')::BIGINT AS follows,
       count(*) FILTER (WHERE kind = 'unfollow')::BIGINT AS unfollows
FROM valid GROUP BY 1
"""


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers of each account at the end of every day with events about it."""
    return EV.follower_growth(read_table(spark, data_dir, "follow_edges", ["follower_id", "followee_id"]),
                              read_follow_events(spark, data_dir))


FOLLOWER_GROWTH_SQL = _LATEST + """,
     dated AS (SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day FROM valid),
     days AS (SELECT DISTINCT followee_id AS id, day FROM dated),
     ends AS (SELECT id, day FROM days UNION SELECT id, day - 1 FROM days),
     state AS (SELECT id, ends.day, follower_id, arg_max(kind, (event_time, event_id)) AS kind
               FROM ends JOIN dated ON followee_id = id AND dated.day <= ends.day GROUP BY ALL),
     crawled AS (SELECT ends.id, ends.day, count(*) AS n FROM ends JOIN follow_edges e ON e.followee_id = ends.id
                 LEFT JOIN state s ON s.id = ends.id AND s.day = ends.day AND s.follower_id = e.follower_id
                 WHERE s.id IS NULL GROUP BY ALL),
     followed AS (SELECT id, day, count(*) AS n FROM state WHERE kind = 'follow' GROUP BY ALL),
     total AS (SELECT ends.id, ends.day, coalesce(c.n, 0) + coalesce(f.n, 0) AS n FROM ends
               LEFT JOIN crawled c USING (id, day) LEFT JOIN followed f USING (id, day))
SELECT days.id, days.day AS event_date, a.n::BIGINT AS followers, (a.n - b.n)::BIGINT AS change
FROM days JOIN total a ON a.id = days.id AND a.day = days.day JOIN total b ON b.id = days.id AND b.day = days.day - 1
"""


UNDONE_FOLLOWS_SQL = _LATEST + """,
     timely AS (SELECT * FROM valid WHERE abs(epoch_us(ingest_time) - epoch_us(event_time)) <= 5 * 86400000000)
SELECT f.event_id, f.follower_id, f.followee_id, f.event_time AS followed_at, min(u.event_time) AS unfollowed_at
FROM timely f LEFT JOIN timely u
  ON u.kind = 'unfollow' AND (u.follower_id, u.followee_id) = (f.follower_id, f.followee_id)
 AND (u.event_time, u.event_id) > (f.event_time, f.event_id) AND u.event_time <= f.event_time + INTERVAL 168 HOURS
WHERE f.kind = 'follow' GROUP BY ALL
"""

FOLLOW_BURSTS_SQL = _LATEST + """,
     gaps AS (SELECT *, coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 3600000000, true) AS new
              FROM valid WHERE kind = 'follow' WINDOW w AS (PARTITION BY followee_id ORDER BY event_time, event_id)),
     bursts AS (SELECT *, sum(new::INT) OVER (PARTITION BY followee_id ORDER BY event_time, event_id) AS burst FROM gaps)
SELECT followee_id, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*)::BIGINT AS follows,
       count(DISTINCT follower_id)::BIGINT AS followers
FROM bursts GROUP BY followee_id, burst
"""
