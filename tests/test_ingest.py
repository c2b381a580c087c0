"""Exactly-once ingestion of landed edge files into an edge table."""

import os
import tempfile

from graphloom.operators.ingest import ingest_edge_lines

LINES = "file_path string, line_no bigint, line string"


def test_reruns_add_each_file_once(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="table-"), "edges_table")
    base = spark.createDataFrame([(1, 2), (1, 2)], "follower_id bigint, followee_id bigint")
    # made-up landed lines, one malformed
    day1 = spark.createDataFrame([("a.csv", 1, "follower,followee"), ("a.csv", 2, "3,4"),
                                  ("a.csv", 3, "1,2")], LINES)
    first = sorted(tuple(r) for r in ingest_edge_lines(spark, table, day1, initial=base).collect())
    assert first == [(1, 2), (1, 2), (1, 2), (3, 4)]
    again = sorted(tuple(r) for r in ingest_edge_lines(spark, table, day1, initial=base).collect())
    assert again == first
    day2 = day1.unionByName(spark.createDataFrame([("b.csv", 1, "5,6"), ("b.csv", 2, "x,6")], LINES))
    third = sorted(tuple(r) for r in ingest_edge_lines(spark, table, day2).collect())
    assert third == sorted(first + [(5, 6)])
    bad = spark.read.parquet(os.path.join(table, "quarantine")).collect()
    assert sorted((r["file_path"], r["line_no"], r["reason"]) for r in bad) == [
        ("a.csv", 1, "header"), ("b.csv", 2, "not_integer")]
