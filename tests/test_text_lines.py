"""Parsers for landed text lines; the malformed lines below are made up for the tests."""

import pytest
from pyspark.errors import PySparkException

from graphloom.plans import cluster_jobs as CJ
from graphloom.plans import search_jobs as SJ
from graphloom.sources import text_lines as TL


def _lines(spark, lines):
    return spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)],
                                 "file_path string, line_no bigint, line string")


def test_edge_line_reasons(spark):
    lines = ["1,2", "01,2", "+3,-4", "1,2,7", "", "follower,followee", "1", "1,", ",5",
             "a,b", " 1,2", "1 ,2", "1\t,2", "99999999999999999999,1", "1,x77",
             "9223372036854775807,-9223372036854775808"]
    rows = TL.parse_edge_lines(_lines(spark, lines)).collect()
    got = [(r["line"], r["src"], r["dst"], r["reason"]) for r in sorted(rows, key=lambda r: r["line_no"])]
    assert got == [
        ("1,2", 1, 2, None), ("01,2", 1, 2, None), ("+3,-4", 3, -4, None), ("1,2,7", 1, 2, None),
        ("", None, None, "empty"), ("follower,followee", None, None, "header"),
        ("1", None, None, "field_count"), ("1,", None, None, "not_integer"),
        (",5", None, None, "not_integer"), ("a,b", None, None, "not_integer"),
        (" 1,2", None, None, "not_integer"), ("1 ,2", None, None, "not_integer"),
        ("1\t,2", None, None, "not_integer"),
        ("99999999999999999999,1", None, None, "out_of_range"), ("1,x77", None, None, "not_integer"),
        ("9223372036854775807,-9223372036854775808", 9223372036854775807, -9223372036854775808, None)]


def test_strict_edges_fail_with_file_and_line(spark):
    df = TL.edges_from_lines(_lines(spark, ["1,2", "3,4", "oops"]), strict=True)
    with pytest.raises(PySparkException, match="f at line 3"):
        df.count()
    assert TL.edges_from_lines(_lines(spark, ["1,2", "3,4"])).count() == 2


def test_adjacency_lines(spark):
    lines = ["1:2,3", "7:", "1:2,,3", "1:2,3,", "5", " 1:2", "1:x77", "1:2:3", "-0:0", "08:09"]
    rows = sorted(TL.parse_adjacency_lines(_lines(spark, lines)).collect(), key=lambda r: r["line_no"])
    got = [(r["id"], r["neighbors"], r["reason"]) for r in rows]
    assert got == [(1, [2, 3], None), (7, [], None), (1, [2, 3], None), (1, [2, 3], None),
                   (None, None, "malformed"), (None, None, "malformed"), (None, None, "malformed"),
                   (None, None, "malformed"), (0, [0], None), (8, [9], None)]


def test_search_state_lines(spark):
    lines = ["1:2,3:0", "5::3", "6:1:9223372036854775807", "7:8", "1:2:", "1:2:inf", "1:2:-1",
             "1:2:3:4", "9::007"]
    rows = sorted(TL.parse_search_state_lines(_lines(spark, lines)).collect(), key=lambda r: r["line_no"])
    got = [(r["id"], r["neighbors"], r["dist"], r["reason"]) for r in rows]
    assert got == [(1, [2, 3], 0, None), (5, [], 3, None), (6, [1], None, None),
                   (7, [8], None, None), (None, None, None, "malformed"),
                   (None, None, None, "malformed"), (None, None, None, "malformed"),
                   (None, None, None, "malformed"), (9, [], 7, None)]


def test_count_and_centroid_lines(spark):
    counts = ["1,3", "(2,4)", "(5,6", "12.0,1", "n/a", "", "7", "8,9,10", "(1,2,3)", "()"]
    rows = sorted(TL.parse_count_lines(_lines(spark, counts)).collect(), key=lambda r: r["line_no"])
    assert [(r["id"], r["followers"]) for r in rows] == [
        (1, 3), (2, 4), (None, None), (None, None), (None, None), (None, None), (None, None),
        (8, 9), (1, 2), (None, None)]
    cents = ["2.5,12.5", "-1e3,0", "1.,2", "abc,1", "3,4,5"]
    rows = sorted(TL.parse_centroid_lines(_lines(spark, cents)).collect(), key=lambda r: r["line_no"])
    assert [(r["centroid"], r["mse"]) for r in rows] == [
        (2.5, 12.5), (-1000.0, 0.0), (None, None), (None, None), (3.0, 4.0)]


def test_readers_on_tables(spark, sf_mid):
    assert CJ.read_centroid_files(spark, sf_mid).count() == 5
    adj = SJ.read_adjacency_files(spark, sf_mid)
    assert adj.schema.simpleString() == (
        "struct<file_path:string,line_no:bigint,id:bigint,neighbors:array<bigint>>")


def test_line_ends_inside_a_field_are_malformed(spark):
    from graphloom.functions.parsing import parse_bigint, parse_decimal
    row = spark.createDataFrame([("2\r", "2\n", "2.5\n", "2")], "a string, b string, c string, d string").select(
        parse_bigint("a"), parse_bigint("b"), parse_decimal("c"), parse_bigint("d")).first()
    assert tuple(row) == (None, None, None, 2)
