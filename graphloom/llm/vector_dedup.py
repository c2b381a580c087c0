"""Link near-duplicate vectors by cosine, comparing them tile by tile.

Vectors are scaled to length one and turned onto their principal axes, so that
their first coordinates tell them apart best.  Two vectors with cosine ``t`` or
more are at most ``sqrt(2 - 2t)`` apart, also along each axis: a grid of that width
over the first axes leaves only neighbouring cells to compare.  Large cells are
dealt into tiles of bounded size, and each pair of tiles is one unit of work.

There, products are summed up some coordinates at a time.  What the others can
still add is at most the product of the two remainders' lengths, so most pairs are
given up after a few coordinates.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.components import connected_components, forest
from graphloom.operators.iteration import cut, settled

TILE_ROWS = 2000
#: The principal axes are fitted on so many numbers at most.  Any axes give the same
#: links; good ones give them sooner.
AXES_SAMPLE = 2_000_000
#: Cosines nearer than this to the threshold are computed anew from the vectors as given.
DOUBT = 1e-9


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Axes (as columns) of a bounded sample of ``(id, vector)``, most telling first."""
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    rows = (vectors.where(F.size("vector") == width).orderBy(F.xxhash64("id"), "id")
            .limit(max(1000, AXES_SAMPLE // width)).select("vector").collect())
    if not rows:
        return np.eye(width)
    sample = np.array([r["vector"] for r in rows], np.float64)
    sample /= np.abs(sample).max(axis=1, keepdims=True)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    _, axes = np.linalg.eigh(np.cov(sample.T).reshape(width, width) if len(sample) > 1 else np.eye(width))
    return axes[:, ::-1]


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float, step: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (i, j) of rows of ``a`` and ``b``, both of unit length, whose product may
    reach ``threshold``, and the products."""
    rest = lambda x, k: np.sqrt(np.maximum((x[:, k:] ** 2).sum(axis=1), 0))
    k = min(step, a.shape[1])
    product = a[:, :k] @ b[:, :k].T
    i, j = np.nonzero(product + rest(a, k)[:, None] * rest(b, k) >= threshold - DOUBT)
    product = product[i, j]
    while k < a.shape[1]:
        end = min(2 * k, a.shape[1])
        for first in range(0, len(i), 200_000):
            some = slice(first, first + 200_000)
            product[some] += np.einsum("ij,ij->i", a[i[some], k:end], b[j[some], k:end])
        k = end
        alive = product + rest(a, k)[i] * rest(b, k)[j] >= threshold - DOUBT
        i, j, product = i[alive], j[alive], product[alive]
    return i, j, product


def link_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``.

    Returns one row per row of ``vectors``: ``id_col``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable by links, its own
    included) and ``kept`` (its id is that one).  A vector links with nothing if it or
    its label is null, if it is empty or all zero, or if it holds a null, NaN or
    infinite number; neither do vectors of different widths.  Equal vectors are
    compared once and counted as often as they occur.  An id that is repeated is one
    vector, the first of its rows by label and numbers, and all its rows get that
    result; a null id links with nothing and is its own (null) component.  An empty
    table gives no rows.  Other columns are ignored.
    """
    return settled(lambda: _link(vectors, threshold, id_col, vector_col, label_col), "vector-groups")


def _link(vectors, threshold, id_col, vector_col, label_col) -> DataFrame:
    given = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite
                         & F.exists("vector", lambda x: x != 0))
    once = cut(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.*"), "vectors")
    same = once.groupBy("label", "vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    same = cut(same, "distinct-vectors")
    links = _compare(same, threshold)
    # Equal vectors link with the first of them.
    repeated = same.where("copies > 1").select("label", "vector", "first_id")
    copies = cut(once.join(repeated, ["label", "vector"]).select("id", "first_id"), "equal-vectors")
    edges = links.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")).unionAll(
        copies.where("id != first_id").select(F.col("id").alias("a"), F.col("first_id").alias("b")))
    components = connected_components(edges)

    counts = links.groupBy("id").agg(F.sum("n").alias("n")).join(
        same.select(F.col("first_id").alias("id"), "copies"), "id", "right").select(
        F.col("id").alias("first_id"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    of_copy = copies.where("id != first_id").join(counts, "first_id").select("id", "n_links")
    counts = counts.withColumnRenamed("first_id", "id").unionByName(of_copy)
    component = F.coalesce("component", "id")
    return (given.select("id").join(counts, "id", "left").join(components, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


def _compare(same: DataFrame, threshold: float) -> DataFrame:
    """Compare ``(label, vector, first_id, copies)``: ``(id, root, n)`` with the vectors
    linked to id in one pair of tiles, and the smallest id connected to it there."""
    axes = principal_axes(same.select(F.col("first_id").alias("id"), "vector"))
    width = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6

    def turn(batches):
        for rows in batches:
            turned = []
            for v in rows["vector"]:
                v = v / np.abs(v).max()
                v = v / np.linalg.norm(v)
                turned.append(v @ axes if len(v) == len(axes) else v)
            cell = lambda k: [int(v[k] // width) if len(v) > k else 0 for v in turned]
            yield pd.DataFrame({"id": rows["first_id"], "copies": rows["copies"], "label": rows["label"],
                                "wide": [len(v) for v in turned], "x": cell(0), "y": cell(1),
                                "unit": turned, "vector": rows["vector"]})

    label = same.schema["label"].dataType.simpleString()
    number = same.schema["first_id"].dataType.simpleString()
    turned = cut(same.mapInPandas(turn, f"id {number}, copies bigint, label {label}, wide int, x int, y int, "
                                        "unit array<double>, vector array<double>"), "turned-vectors")
    cells = cut(turned.groupBy("label", "wide", "x", "y").agg(
        F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles")), "cells")

    # Neighbouring cells, each pair once, and then the pairs of their tiles.
    beside = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                                 for dx, dy in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))]))
    a = cells.withColumn("d", beside).select(
        "label", "wide", F.col("x").alias("ax"), F.col("y").alias("ay"), F.col("tiles").alias("a_tiles"),
        (F.col("x") + F.col("d.dx")).alias("x"), (F.col("y") + F.col("d.dy")).alias("y"))
    own = (F.col("ax") == F.col("x")) & (F.col("ay") == F.col("y"))
    pairs = (a.join(cells, ["label", "wide", "x", "y"])
             .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("a_tiles") - 1)))
             .withColumn("j", F.explode(F.sequence(F.when(own, F.col("i")).otherwise(0), F.col("tiles") - 1)))
             .withColumn("pair", F.monotonically_increasing_id()))
    pairs = cut(pairs.select("pair", "label", "wide", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("ax").alias("x"), F.col("ay").alias("y"), F.col("i").alias("tile")),
        F.struct(F.lit(1).alias("side"), "x", "y", F.col("j").alias("tile")))).alias("t")).select(
        "pair", "label", "wide", "t.*"), "tile-pairs")
    dealt = (turned.join(cells, ["label", "wide", "x", "y"])
             .withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
             .join(pairs, ["label", "wide", "x", "y", "tile"]))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [rows[rows["side"] == s] for s in (0, 1)]
        if not len(sides[0]) or not len(sides[1]):
            return pd.DataFrame({"id": [], "root": [], "n": []})
        ids, copies = (np.concatenate([s[c].to_numpy() for s in sides]) for c in ("id", "copies"))
        alone = len(sides[0]) == len(sides[1]) and set(sides[0]["id"]) == set(sides[1]["id"])
        i, j, product = linked_pairs(*[np.stack(s["unit"].to_numpy()) for s in sides], threshold)
        first = len(sides[0])
        given = np.concatenate([s["vector"].to_numpy() for s in sides])
        sure = product >= threshold
        for k in np.flatnonzero(np.abs(product - threshold) <= DOUBT):
            v, w = given[i[k]], given[first + j[k]]
            sure[k] = v @ w / (math.sqrt(v @ v) * math.sqrt(w @ w)) >= threshold
        i, j = i[sure], first + j[sure]
        apart = ids[i] != ids[j]
        i, j = i[apart], j[apart]
        n = np.bincount(i, copies[j], len(ids))
        if not alone:  # a tile with itself has every pair twice
            n += np.bincount(j, copies[i], len(ids))
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        if alone:  # both rows of a vector are one place
            place = np.searchsorted(ids[order], ids)
        root = ids[order][forest(place[i], place[j], len(ids))[place]]
        out = pd.DataFrame({"id": ids, "root": root, "n": n.astype(np.int64)})
        return out[(out["n"] > 0) | (out["id"] != out["root"])]

    return cut(dealt.select("pair", "side", "id", "copies", "unit", "vector").groupBy("pair").applyInPandas(
        compare, f"id {number}, root {number}, n bigint"), "vector-links")
