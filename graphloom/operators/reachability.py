"""Groups of vertices that can all reach each other along directed edges.

Two searches find many groups at once.  Every vertex first takes the smallest id that
reaches it.  Then, over edges whose ends took the same id, it takes the smallest id
that it reaches.  Where both are equal, that id's vertex and this one reach each other,
and the id is the smallest of their group.  Those vertices leave, and the rest repeats
with the edges left.  Each step moves only labels that changed in the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.graph import vertices
from graphloom.operators.iteration import cached, cut, cut_observed, settled
from graphloom.operators.skew import partition_once


def smallest_reaching(edges: DataFrame) -> DataFrame:
    """``(id, label)`` for each end of an edge: the smallest id with a path to it."""
    links, matching = partition_once(edges, "src", "dst")
    labels = cut(vertices(edges).select("id", F.col("id").alias("label"), F.lit(True).alias("moved")), "labels")
    with cached(links):
        moved = 1
        while moved:
            news = (links.join(matching(labels.where("moved").select(F.col("id").alias("src"), "label")), ["src", "salt"])
                    .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("label")))
            best = (labels.select("id", "label", F.col("label").alias("old"))
                    .unionByName(news.withColumn("old", F.lit(None).cast("bigint")))
                    .groupBy("id").agg(F.min("label").alias("label"), F.min("old").alias("old")))
            labels, seen = cut_observed(
                best.select("id", "label", (F.col("label") < F.col("old")).alias("moved")), "labels",
                moved=F.count_if("moved"))
            moved = seen["moved"]
    return labels.select("id", "label")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component, size)`` for every vertex: the smallest id and the number of the
    vertices that it reaches and that reach it, itself included."""
    return settled(lambda: _components(edges), "strong-components")


def _components(edges: DataFrame) -> DataFrame:
    left, seen = cut_observed(edges.where("src != dst").select("src", "dst").distinct(), "edges-left",
                              n=F.count(F.lit(1)))
    found = []
    while seen["n"]:
        ahead = smallest_reaching(left)
        ends = lambda end, name: ahead.select(F.col("id").alias(end), F.col("label").alias(name))
        inside = cut(left.join(ends("src", "x"), "src").join(ends("dst", "y"), "dst").where("x = y")
                     .select("src", "dst"), "inner-edges")
        back = smallest_reaching(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        # A vertex without inner edges reaches only itself.
        group = cut(ahead.join(back.withColumnRenamed("label", "back"), "id", "left")
                    .where(F.coalesce("back", "id") == F.col("label"))
                    .select("id", F.col("label").alias("component")), "group")
        found.append(group)
        left, seen = cut_observed(
            inside.join(group.select(F.col("id").alias("src")), "src", "left_anti")
            .join(group.select(F.col("id").alias("dst")), "dst", "left_anti").select("src", "dst"),
            "edges-left", n=F.count(F.lit(1)))
    whole = vertices(edges)
    for_all = whole.select("id", F.col("id").alias("component"))
    for group in found:
        for_all = for_all.unionByName(group)
    # An id is never smaller than its group's; a vertex in no group is alone.
    own = cut(for_all.groupBy("id").agg(F.min("component").alias("component")), "components")
    return own.join(own.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component").select(
        "id", "component", "size")
