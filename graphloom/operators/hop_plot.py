"""How many pairs of vertices lie within so many hops of each other, and what follows from
it: the mean distance and the effective diameter.

Searching from every vertex would cost as much as all its answers.  Instead each vertex
keeps a sketch that counts the distinct vertices within h hops.  Merging the sketches of
those it points to gives the count for h + 1.  Sketches are small, whatever they count, and
a round moves only those that grew in the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.graph import vertices
from graphloom.operators.iteration import cached, cut, cut_observed, settled
from graphloom.operators.skew import partition_once


def pairs_within_hops(edges: DataFrame, precision: int = 12) -> DataFrame:
    """``(hops, pairs)``: the ordered pairs of distinct vertices with a path of at most so
    many edges, from 1 hop until no more are found.

    Counts are estimates with a relative standard deviation of about
    ``1.04 / 2**(precision / 2)``, and exact for few vertices.  Edges may repeat.  Without a
    pair there are no rows.
    """
    counts = []

    def search() -> DataFrame:
        links, matching = partition_once(cut(edges.where("src != dst").select("src", "dst").distinct(), "links"), "dst", "src")
        state = cut(vertices(edges).groupBy("id").agg(F.hll_sketch_agg("id", precision).alias("sketch")).select(
            "id", "sketch", F.lit(1).cast("bigint").alias("n"), F.lit(True).alias("grown")), "hop-sketches")
        with cached(links):
            grown = True
            while grown:
                news = (links.join(matching(state.where("grown").select(F.col("id").alias("dst"), "sketch")), ["dst", "salt"])
                        .groupBy(F.col("src").alias("id")).agg(F.hll_union_agg("sketch").alias("news")))
                merged = state.join(news, "id", "left").select(
                    "id", F.col("n").alias("old"), F.when(F.col("news").isNull(), F.col("sketch")).otherwise(
                        F.hll_union("sketch", "news")).alias("sketch"))
                n = F.greatest("old", F.hll_sketch_estimate("sketch"))
                state, seen = cut_observed(merged.select("id", "sketch", n.alias("n"), (n > F.col("old")).alias("grown")),
                                           "hop-sketches", grown=F.count_if("grown"), pairs=F.sum(F.col("n") - 1))
                grown = seen["grown"]
                if grown:
                    counts.append((len(counts) + 1, float(seen["pairs"])))
        # One row a round.
        return edges.sparkSession.createDataFrame(counts, "hops int, pairs double")

    return settled(search, "hop-plot")


def effective_diameter(edges: DataFrame, share: float = 0.9, precision: int = 12) -> DataFrame:
    """One row ``(reachable_pairs, mean_hops, effective_diameter)`` over all ordered pairs
    of distinct vertices that a path joins.

    The effective diameter is the number of hops within which ``share`` of these pairs lie,
    interpolated between whole hops.  Without such pairs the last two are null.
    """
    plot = [(0, 0.0), *sorted(map(tuple, pairs_within_hops(edges, precision).collect()))]
    total, mean, diameter = plot[-1][1], None, None
    if total:
        steps = list(zip(plot, plot[1:]))
        mean = sum(h * (n - before) for (_, before), (h, n) in steps) / total
        diameter = next(h - 1 + (share * total - before) / (n - before)
                        for (_, before), (h, n) in steps if n >= share * total)
    return edges.sparkSession.createDataFrame([(total, mean, diameter)],
                                              "reachable_pairs double, mean_hops double, effective_diameter double")
