"""Pack tokenized documents into fixed-length training sequences by best fit.

Documents longer than a sequence are cut into full pieces and a rest; each piece
then goes where it leaves the least room.  Best fit looks sequential, but pieces
of equal length are interchangeable, and so are sequences with equal gaps.  So
the pieces are range-sorted by length, and the packing goes in bulk rounds, one a
length, longest first:

1. *sweep*: the sorted gaps give the successor of the length, the smallest gap
   that holds it;
2. *match*: all pieces of that length fill all sequences with that gap at once,
   each piece by its rank among those of its length, so no two claim one place;
3. *update*: the filled sequences get their new gap, and what has found no gap
   opens new sequences.

The rounds handle runs of equal lengths and gaps, of which there are at most as
many as a sequence has tokens, however many documents there are.  Documents
themselves are only counted, ranked and placed, all in Spark.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.tokens import encode_texts
from graphloom.llm.words import portions
from graphloom.operators.iteration import cut, settled


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                     id_col: str, text_col: str) -> DataFrame:
    """Cut every document's ids, closed by ``end_id``, into pieces of at most
    ``capacity``: ``(id, piece, start, length, ids_crc32)``."""

    def pieces(batches):
        for batch in batches:
            for some in portions(batch):
                ids, sizes = encode_texts(some.column("text"), tokenizer_path)
                out, at = defaultdict(list), 0
                for row, size in enumerate(sizes.tolist()):
                    own = np.append(ids[at:at + size], np.uint32(end_id)).astype("<u4")
                    at += size
                    for k, start in enumerate(range(0, size + 1, capacity)):
                        part = own[start:start + capacity]
                        out["row"].append(row)
                        out["piece"].append(k)
                        out["start"].append(start)
                        out["length"].append(len(part))
                        out["ids_crc32"].append(zlib.crc32(part))
                yield pa.RecordBatch.from_arrays(
                    [some.column("id").take(pa.array(out["row"], pa.int64())),
                     pa.array(out["piece"], pa.int32()),
                     *[pa.array(out[c], pa.int64()) for c in ("start", "length", "ids_crc32")]],
                    ["id", "piece", "start", "length", "ids_crc32"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(pieces, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place runs of equally long pieces into runs of sequences with equal gaps.

    ``counts`` gives the number of pieces of each length.  Returns rows
    ``(length, first_rank, sequence, per_sequence, offset)``: from that rank among
    the pieces of that length on, ``per_sequence`` pieces go into each sequence
    from ``sequence`` on, the first at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> runs (sequence, how many)
    sizes: list[int] = []  # the gaps that exist, sorted
    placed, opened = [], 0

    def leave(gap: int, sequence: int, many: int) -> None:
        if gap and many:
            if not gaps[gap]:
                bisect.insort(sizes, gap)
            gaps[gap].append((sequence, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect.bisect_left(sizes, length)
            if k < len(sizes):
                gap = sizes[k]
                sequence, many = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(k)
            else:
                gap, sequence, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = gap // length
            full, rest = min(many, left // each), 0
            if full < many and left - full * each:
                rest = left - full * each
            placed.append((length, rank, sequence, each, capacity - gap))
            leave(gap - each * length, sequence, full)
            if rest:
                leave(gap - rest * length, sequence + full, 1)
            leave(gap, sequence + full + bool(rest), many - full - bool(rest))
            rank += full * each + rest
            left -= full * each + rest
    return placed


def pack_sequences(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048,
                   end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as best fit finds.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.  Returns one row per piece:
    ``id_col``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit
    numbers), ``sequence_id`` and ``offset`` (its place there; the pieces of a
    sequence leave no gap from 0 on).  A null or empty text is one piece that holds
    ``end_id`` alone; repeated rows are packed once each; an empty table gives no
    rows.  Other columns are ignored.
    """
    return settled(lambda: _pack(docs, tokenizer_path, capacity, end_id, id_col, text_col), "packed-pieces")


def _pack(docs, tokenizer_path, capacity, end_id, id_col, text_col) -> DataFrame:
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut(tokenized_pieces(docs, path, capacity, end_id, id_col, text_col), "pieces")
    # A written row keeps its place: the partition in the high bits, the row in the low ones.
    placed = cut(pieces.repartitionByRange("length", "id", "piece")
                 .sortWithinPartitions("length", "id", "piece")
                 .withColumn("place", F.monotonically_increasing_id()), "pieces-by-length")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    along = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("length", "part").agg(F.min("place").alias("first_place"), F.count("*").alias("n"))
              .withColumn("ahead", F.coalesce(F.sum("n").over(along), F.lit(0))).drop("n"))
    ranked = placed.join(starts, ["length", "part"]).withColumn(
        "rank", F.col("ahead") + F.col("place") - F.col("first_place"))

    counts = {r["length"]: r["count"] for r in placed.groupBy("length").count().collect()}
    runs = np.array(sorted(best_fit_runs(counts, capacity)), np.int64).reshape(-1, 5)
    first_run = np.searchsorted(runs[:, 0], np.arange(capacity + 2))

    def places(batches):
        for rows in batches:
            length, rank = (rows.column(c).to_numpy() for c in ("length", "rank"))
            run = np.zeros(len(rank), np.int64)
            for one in np.unique(length):
                own = slice(first_run[one], first_run[one + 1])
                these = length == one
                run[these] = own.start + np.searchsorted(runs[own, 1], rank[these], "right") - 1
            _, first, sequence, each, offset = runs[run].T
            yield pa.RecordBatch.from_arrays(
                [*[rows.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")],
                 pa.array(sequence + (rank - first) // each),
                 pa.array(offset + (rank - first) % each * length)],
                ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    kind = placed.schema["id"].dataType.simpleString()
    return (ranked.select("id", "piece", "start", "length", "ids_crc32", "rank")
            .mapInArrow(places, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                "sequence_id bigint, offset bigint")
            .withColumnRenamed("id", id_col))
