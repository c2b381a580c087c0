"""Edges in slices, for loops that send a number along every edge in every round.

A slice holds the vertices whose ids leave the same remainder, as arrays, with the edges that
start there.  What one slice sends another is always in the same order, so a round shuffles
eight bytes for each vertex that a slice reaches, and no ids.

A vertex where very many edges start would make its slice too large for a task.  The edges of
such hubs lie in the slices where they end instead.  There are at most 1000 hubs, so their
numbers can be sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.iteration import cut, cut_observed, drop

#: Edges that a slice has on average, at most.  Smaller tables have up to ``LEAST_SLICES``
#: slices of a 25th of that, so that all cores have work.
SLICE_EDGES, LEAST_SLICES = 500_000, 64
#: Ids are first reduced by this prime, so that patterns in them don't fill a few slices only.
PRIME = 1_000_003
ROWS = "kind string, slice int, other int, a binary, b binary, open double"


@dataclass
class EdgeSlices:
    """``outbox`` has the edges by the slice where they start, ``inbox`` the vertices of each
    slice and where the numbers sent to it belong; both are meant to be persisted."""
    outbox: DataFrame
    inbox: DataFrame
    vertices: int
    #: Sum over the vertices of the share of their edges that leads nowhere.
    open: float
    #: Ids of the hubs, ascending, and the number of edges that start at each.
    hubs: np.ndarray
    hub_degrees: np.ndarray


def _table(rows: list[tuple]) -> pa.Table:
    types = [pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.float64()]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["kind", "slice", "other", "a", "b", "open"])


def rows_of(table: pa.Table, *columns: str) -> Iterator[tuple]:
    """The rows in the order of ``other``, so that sums don't depend on how they arrived."""
    return zip(*(table.sort_by("other").column(c).to_pylist() for c in columns))


def _hubs(edges: DataFrame, sink_id: int | None, least: int) -> list[tuple[int, int, int]]:
    """``(id, edges, edges to the sink)`` of vertices where at least ``least`` edges and more
    than one in 1000 start."""
    often = edges.stat.freqItems(["src"], 0.001).first()[0]
    to_sink = F.count_if(F.col("dst") == F.lit(sink_id)) if sink_id is not None else F.lit(0)
    return sorted(tuple(r) for r in edges.where(F.col("src").isin(often)).groupBy("src").agg(
        F.count("*").alias("n"), to_sink).where(F.col("n") >= least).collect())


def slice_edges(edges: DataFrame, sink_id: int | None = None, vertices: DataFrame | None = None,
                slice_size: int = SLICE_EDGES) -> EdgeSlices:
    """Deal ``(src, dst)``, repeats included, into slices.  ``vertices (id)`` adds vertices
    that may have no edge.  Edges to ``sink_id`` lead nowhere, and it is no vertex."""
    edges = edges.select("src", "dst")
    n = edges.count()
    slices = max(1 + n // slice_size, min(1 + n // max(slice_size // 25, 1), LEAST_SLICES))
    hubs = _hubs(edges, sink_id, max(slice_size // 4, 1)) if slices > 1 else []
    hub_ids, hub_degrees, hub_sinks = (np.array([h[i] for h in hubs], np.int64) for i in range(3))
    # A row without an end only names a vertex.
    alone = [edges.sparkSession.createDataFrame([(h[0], None) for h in hubs], "src bigint, dst bigint")] if hubs else []
    if vertices is not None:
        alone.append(vertices.select(F.col("id").alias("src"), F.lit(None).cast("bigint").alias("dst")))
    if sink_id is not None:
        alone.append(edges.where(F.col("src") == F.lit(sink_id)).select(F.col("dst").alias("src"), F.lit(None).cast("bigint").alias("dst")))
        edges = edges.where(F.col("src") != F.lit(sink_id))
    for rows in alone:
        edges = edges.unionAll(rows)
    if sink_id is not None:
        edges = edges.where(F.col("src") != F.lit(sink_id))
    at_end = F.col("src").isin(hub_ids.tolist()) & F.col("dst").isNotNull() if hubs else F.lit(False)
    home = F.pmod(F.pmod(F.when(at_end, F.col("dst")).otherwise(F.col("src")), F.lit(PRIME)), F.lit(slices)).cast("int")

    def deal(table: pa.Table) -> pa.Table:
        own = table.column("slice")[0].as_py()
        leads = table.column("dst").is_valid().to_numpy()
        src, dst = table.column("src").to_numpy(), table.column("dst").fill_null(0).to_numpy()
        here = ~(np.isin(src, hub_ids) & leads)
        ids, at = np.unique(src[here], return_inverse=True)
        source = np.empty(len(src), np.int32)
        source[here], source[~here] = at, len(ids) + np.searchsorted(hub_ids, src[~here])
        lost = leads & (dst == sink_id) if sink_id is not None else np.zeros(len(src), bool)
        degree, sinks = (np.bincount(source[some], minlength=len(ids))[:len(ids)] for some in (leads, lost))
        _, mine, hub = np.intersect1d(ids, hub_ids, return_indices=True)
        degree[mine], sinks[mine] = hub_degrees[hub], hub_sinks[hub]
        rows = [("own", own, -1, ids.tobytes(), np.concatenate([degree, sinks]).astype(np.int64).tobytes(), None)]
        source, dst = source[leads & ~lost], dst[leads & ~lost]
        to = dst % PRIME % slices
        order = np.lexsort((dst, to))
        source, dst, to = source[order], dst[order], to[order]
        for part in np.split(np.arange(len(to)), np.flatnonzero(np.diff(to)) + 1) if len(to) else []:
            ends, position = np.unique(dst[part], return_inverse=True)
            other = int(to[part[0]])
            rows.append(("edges", own, other, source[part].tobytes(), position.astype(np.int32).tobytes(), None))
            rows.append(("ends", other, own, ends.tobytes(), None, None))
        return _table(rows)

    def number(table: pa.Table) -> pa.Table:
        own, ids, degree, sinks, sent = table.column("slice")[0].as_py(), np.empty(0, np.int64), *[np.empty(0)] * 2, []
        for kind, other, a, b in rows_of(table, "kind", "other", "a", "b"):
            if kind == "own":
                ids, (degree, sinks) = np.frombuffer(a, np.int64), np.frombuffer(b, np.int64).reshape(2, -1)
            else:
                sent.append((other, np.frombuffer(a, np.int64)))
        # Positions of vertices where edges start are known already; the others follow.
        ids = np.concatenate([ids, np.setdiff1d(np.concatenate([ids[:0], *[ends for _, ends in sent]]), ids)])
        order = np.argsort(ids)
        nowhere = np.ones(len(ids))
        nowhere[:len(degree)] = np.where(degree == 0, 1.0, sinks / np.maximum(degree, 1))
        return _table([("vertices", own, -1, ids.tobytes(), nowhere.tobytes(), float(nowhere.sum())), *[
            ("ends", own, other, order[np.searchsorted(ids, ends, sorter=order)].astype(np.int32).tobytes(), None, None)
            for other, ends in sent]])

    dealt = cut(edges.withColumn("slice", home).groupBy("slice").applyInArrow(deal, ROWS), "edge-slices")
    inbox, seen = cut_observed(
        dealt.where("kind != 'edges'").groupBy("slice").applyInArrow(number, ROWS), "vertex-slices",
        n=F.sum(F.when(F.col("kind") == "vertices", F.length("a") / 8)), open=F.sum("open"))
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = lambda rows: rows.select("kind", "slice", "other", "a", "b").repartition(partitions, "slice")
    outbox = dealt.where("kind = 'edges'").unionAll(dealt.where("kind = 'own'").withColumn("a", F.lit(None).cast("binary")))
    return EdgeSlices(placed(outbox), placed(inbox), int(seen["n"] or 0), seen["open"] or 0.0, hub_ids, hub_degrees)
