"""Exact nearest neighbours by inner product with two cover trees.

Queries and candidates are dealt into blocks.  In each pair of blocks, both sides
are put into cover trees: balls around data points whose radius shrinks from level
to level.  For a query ball and a candidate ball, centre products and radii bound
every inner product between them.  Candidate balls are visited best bound first,
and a pair of balls is dropped when its bound is below the worst k-th score of the
queries in the ball.  Balls that have no smaller ones inside are compared tile by tile,
so that a task's memory depends on neither their size nor the number of queries.  Spark
then merges the blocks' best lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 20_000
LEAF_ROWS = 128
#: Radius of a level's balls against the level above, and the most balls that one is
#: split into.  Points too evenly spread for that are compared as one leaf.
SHRINK, FAN_OUT = 0.7, 48
#: Queries and candidates whose products are in memory at a time.
TILE_QUERIES, TILE_POINTS = 512, 4096


@dataclass
class Ball:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list["Ball"] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """A tree of balls that covers the points: each ball's children are centred on
    points of its own, farther apart than their common radius."""
    rows = np.arange(len(points)) if rows is None else rows
    centre = points[rows[0]]
    distance = np.linalg.norm(points[rows] - centre, axis=1)
    ball = Ball(centre, float(distance.max()), rows)
    if len(rows) <= LEAF_ROWS or not ball.radius:
        return ball
    reach, left, parts = ball.radius * SHRINK, rows, []
    while len(left):
        if len(parts) == FAN_OUT:
            return ball
        near = np.linalg.norm(points[left] - points[left[0]], axis=1) <= reach
        parts.append(left[near])
        left = left[~near]
    ball.children = [cover_tree(points, part) for part in parts] if len(parts) > 1 else []
    return ball


def best_products(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of each query: ``(query row, id, score)``.  Ties go to the
    smaller id, and a query's own id is left out."""
    scores, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(q: Ball, c: Ball) -> float:
        return (q.centre @ c.centre + q.radius * np.linalg.norm(c.centre)
                + c.radius * np.linalg.norm(q.centre) + q.radius * c.radius)

    def compare(asked: np.ndarray, rows: np.ndarray) -> None:
        product = queries[asked] @ points[rows].T
        product[query_ids[asked][:, None] == ids[rows]] = -np.inf
        # Only what ties with a query's k-th score so far, or with this tile's, can enter its list.
        least = scores[asked, -1]
        if len(rows) > k:
            least = np.maximum(least, np.partition(product, -k, axis=1)[:, -k])
        near, col = np.nonzero(product >= least[:, None])
        query = np.concatenate([near, np.repeat(np.arange(len(asked)), k)])
        score = np.concatenate([product[near, col], scores[asked].ravel()])
        own_id = np.concatenate([ids[rows[col]], found[asked].ravel()])
        order = np.lexsort((own_id, -score, query))
        first = np.searchsorted(query[order], np.arange(len(asked)))
        best = order[first[:, None] + np.arange(k)]
        scores[asked], found[asked] = score[best], own_id[best]

    def visit(q: Ball, c: Ball, most: float) -> None:
        # A tie with the k-th score can still win by its id, so only less is dropped.
        if most * (1 + 1e-9) + 1e-6 < scores[q.rows, -1].min():
            return
        if c.children and (not q.children or c.radius >= q.radius):
            pairs = [(q, x) for x in c.children]
        elif q.children:
            pairs = [(x, c) for x in q.children]
        else:
            for i in range(0, len(q.rows), TILE_QUERIES):
                for j in range(0, len(c.rows), TILE_POINTS):
                    compare(q.rows[i:i + TILE_QUERIES], c.rows[j:j + TILE_POINTS])
            return
        for most, pair in sorted(((bound(*p), p) for p in pairs), key=lambda x: -x[0]):
            visit(*pair, most)

    tree, candidates = cover_tree(queries), cover_tree(points)
    visit(tree, candidates, bound(tree, candidates))
    row, rank = np.nonzero(scores > -np.inf)
    return row, found[row, rank], scores[row, rank]


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Numbers are turned into ``floor(scale * x)`` first, so scores are exact integers.
    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, fewer than k rows
    where there are fewer candidates.  Ties go to the smaller id; a query isn't its own
    candidate.  Vectors that are null or hold a null, NaN or infinite number take no
    part, nor do null ids; vectors are compared with those of their width.  Repeated
    rows count once, as do repeated ids with other numbers, by the first in order.  An
    empty side gives no rows.  Other columns are ignored.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))

    def whole(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
                .where(F.col("id").isNotNull() & finite).groupBy("id").agg(F.min("v").alias("v"))
                .select("id", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("v"),
                        F.size("v").alias("width")))

    points, asked = whole(vectors), whole(queries)
    blocks = lambda df: max(1, -(-df.count() // BLOCK_ROWS))
    point_blocks, query_blocks = blocks(vectors), blocks(queries)
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    points = points.withColumn("c", block(point_blocks)).withColumn("q", every(query_blocks))
    asked = asked.withColumn("q", block(query_blocks)).withColumn("c", every(point_blocks))

    def search(asked: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(points):
            return pd.DataFrame({"query_id": [], id_col: [], "score": []})
        ids = asked["id"].to_numpy()
        row, found, score = best_products(np.stack(asked["v"].to_numpy()), ids,
                                          np.stack(points["v"].to_numpy()), points["id"].to_numpy(), k)
        return pd.DataFrame({"query_id": ids[row], id_col: found, "score": score.astype(np.int64)})

    key = ["width", "q", "c"]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (asked.groupBy(*key).cogroup(points.groupBy(*key))
            .applyInPandas(search, f"query_id bigint, `{id_col}` bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))
