"""Remove long passages that stand in a corpus more than once, byte for byte.

Every string of ``length`` bytes that starts in two places is found with sorted
suffixes, yet the corpus is never sorted as one text:

1. *Deal.*  Each string belongs to its **anchor**, the smallest hash among the
   stretches of half its length inside it.  Equal strings have equal anchors, so
   different anchors need no comparison.  Neighbouring strings mostly share theirs,
   which leaves one small row, a *segment*, for about every hundred bytes.
2. *Collapse.*  Segments with equal bytes are counted; that settles copies.
3. *Sort.*  Where an anchor has different segments, one of each kind is dealt into a
   shard, whose suffixes are put in order by external induced sorting.  A string is
   repeated if its suffix shares ``length`` bytes with a neighbour in that order.

An anchor with very many different segments is dealt into tiles, and each pair of
tiles is sorted together.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.suffix_sort import BREAK, SHIFT, sort_suffixes
from graphloom.llm.words import portions
from graphloom.operators.iteration import cut, settled

#: Bytes of text hashed at a time, sorted in one shard on average, and the most
#: different segments of an anchor that are sorted together.
HASHED, SHARD, TILE = 2_000_000, 2_000_000, 2000
_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    left = width - reach
    return np.minimum(values[:len(values) - left], values[left:]) if left else values


def segments_of(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the starts of all strings of ``length`` bytes into runs with one anchor:
    ``(anchor, hash of the run's bytes, first start, last start + 1, self)``, where self
    tells that the anchor's stretch occurs in the run more than once."""
    stretch = length // 2
    width = length - stretch + 1
    power = np.cumprod(np.full(len(text) + 1, _BASE, np.uint64))
    back = np.cumprod(np.full(len(text) + 1, _INVERSE, np.uint64))
    total = np.append(np.uint64(0), np.cumsum(_mix(text.astype(np.uint64) + np.uint64(1)) * power[:-1]))
    part = lambda a, b: _mix((total[b] - total[a]) * back[a])
    hashes = part(np.arange(len(text) - stretch + 1), np.arange(stretch, len(text) + 1))
    anchors = _least(hashes, width)
    new = np.append(True, anchors[1:] != anchors[:-1])
    first = np.flatnonzero(new)
    end = np.append(first[1:], len(anchors))
    anchor = anchors[first]
    # All stretches within each run, to count how often its anchor is there.
    inside = end - first + width - 1
    at = np.repeat(first - np.cumsum(inside) + inside, inside) + np.arange(inside.sum())
    times = np.add.reduceat((hashes[at] == np.repeat(anchor, inside)).astype(np.int32), np.cumsum(inside) - inside)
    return anchor, part(first, end + length - 1), first, end, times > 1


def repeated_starts(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each part, the starts of strings of ``length`` bytes that start elsewhere in
    any of the parts too."""
    symbols = np.concatenate([np.append(np.frombuffer(p, np.uint8) + np.uint8(SHIFT), np.uint8(BREAK)) for p in parts]
                             + [np.zeros(1, np.uint8)])
    order, common = sort_suffixes(symbols, length)
    far = common >= length
    # The shared bytes may not run over the end of a part.
    sizes = np.array([len(p) + 1 for p in parts])
    ends = np.cumsum(sizes)
    again = np.zeros(len(symbols), bool)
    again[order[far]] = True
    again[order[np.flatnonzero(far) - 1]] = True
    return [np.flatnonzero(again[e - s:max(e - s, e - length)]) for s, e in zip(sizes, ends)]


def _runs(starts: np.ndarray) -> list[tuple[int, int]]:
    """Consecutive numbers as (first, last + 1)."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > 1)
    return list(zip(starts[np.append(0, gaps + 1)].tolist(), (starts[np.append(gaps, len(starts) - 1)] + 1).tolist()))


def _repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """What repeats in the texts of ``(row, text)``: ``(row, found)`` with all spans."""
    def segment(batches):
        for batch in batches:
            for some in portions(batch, limit=HASHED):
                out = [[] for _ in range(6)]
                for row, text in enumerate(some.column("text")):
                    data = np.frombuffer(text.as_buffer(), np.uint8)
                    for at in range(0, len(data) - length + 1, HASHED):
                        anchor, same, first, end, own = segments_of(data[at:at + HASHED + length - 1], length)
                        for column, values in zip(out, (anchor.view(np.int64), same.view(np.int64), np.full(len(first), row),
                                                        first + at, end + at, own)):
                            column.append(values)
                if out[0]:
                    out = [pa.array(np.concatenate(c)) for c in out]
                    out[2] = some.column("row").take(out[2])
                    yield pa.RecordBatch.from_arrays(out, ["anchor", "same", "row", "first", "end", "own"])

    segments = cut(rows.select("row", "text").where(F.octet_length("text") >= length).mapInArrow(
        segment, f"anchor bigint, same bigint, row {rows.schema['row'].dataType.simpleString()}, first bigint, end bigint, own boolean"), "segments")
    kinds = cut(segments.groupBy("anchor", "same").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "first", "end", "own")).alias("one")), "all-kinds")
    counted = kinds.groupBy("anchor").agg(F.count("*").alias("size"), F.sum("times").alias("total"),
                                          F.max("one.own").alias("any_own"))
    counted = cut(counted.where("total > 1 or any_own"), "shared-anchors")
    kinds = cut(kinds.join(counted, "anchor"), "segment-kinds")

    # Of segments that aren't settled by being copies, one of each kind is sorted.
    open_kinds = kinds.where("size > 1 or times = 1")
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    dealt = (open_kinds.withColumn("tiles", tiles).withColumn("tile", F.pmod(F.xxhash64("same"), tiles).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("anchor", "same", "times", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"),
                     F.col("one.row").alias("row"), F.col("one.first").alias("first"), F.col("one.end").alias("end")))
    wanted = dealt.groupBy("row").agg(F.collect_set(F.struct("anchor", "same", "times", "a", "b", "first", "end")).alias("parts"))

    def take(batches):
        for batch in batches:
            for some in portions(batch, limit=HASHED):
                out = []
                for text, parts in zip(some.column("text"), some.column("parts").to_pylist()):
                    data = text.as_buffer()
                    out += [p | {"bytes": data[p.pop("first"):p.pop("end") + length - 1].to_pybytes()} for p in parts]
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema(
                    [("anchor", pa.int64()), ("same", pa.int64()), ("times", pa.int64()), ("a", pa.int32()),
                     ("b", pa.int32()), ("bytes", pa.binary())]))

    shipped = cut(rows.select("row", "text").join(wanted, "row").select("text", "parts").mapInArrow(
        take, "anchor bigint, same bigint, times bigint, a int, b int, bytes binary"), "segments-to-sort")
    shards = max(1, int((shipped.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0) // SHARD))

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        # Several pairs of tiles can meet in a shard, each with its own copy of a segment.
        rows = rows.drop_duplicates(["anchor", "same"])
        rows = rows[rows["times"] == 1] if (rows["times"] > 1).all() else rows
        found = repeated_starts(rows["bytes"].tolist(), length) if len(rows) else []
        return pd.DataFrame([(anchor, same, a, b) for anchor, same, times, starts in zip(
            rows["anchor"], rows["same"], rows["times"], found) if times == 1 for a, b in _runs(starts)],
            columns=["anchor", "same", "a", "b"])

    partial = (shipped.withColumn("shard", F.pmod(F.xxhash64("anchor", "a", "b"), F.lit(shards)))
               .groupBy("shard").applyInPandas(sort, "anchor bigint, same bigint, a bigint, b bigint"))
    whole = kinds.where("times > 1").select("anchor", "same", F.lit(0).cast("bigint").alias("a"),
                                            (F.col("one.end") - F.col("one.first")).alias("b"))
    repeated = cut(partial.unionAll(whole), "repeated-starts")
    return (segments.join(repeated, ["anchor", "same"])
             .groupBy("row").agg(F.collect_set(F.struct((F.col("first") + F.col("a")).alias("a"),
                                                         (F.col("first") + F.col("b") + length - 1).alias("b"))).alias("found")))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                   with_text: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are taken as UTF-8 bytes.  Strings never cross documents, may overlap, and are
    judged on the texts as given.

    Returns one row per row of ``docs``: ``id_col``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs), ``kept_sha256`` (of the bytes left, joined), ``spans``
    (of the removed runs, as ``[from, to)``), if asked for ``kept_text``, in which
    characters that were cut through are replaced, and the columns named in ``carry``.
    A null text is an empty one, and repeated rows are documents of their own whatever
    their ids, so they remove each other.  An empty table gives no rows.  Other columns
    are ignored.
    """
    # With the text's hash, rows that share an id or have none are told apart; rows equal
    # in both get equal results anyway.
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash")).alias("row"),
                       text.alias("text"), F.struct(F.lit(1), *carry).alias("carried"))
    row_type, carried_type = (rows.schema[c].dataType.simpleString() for c in ("row", "carried"))

    spans = settled(lambda: _repeated_spans(rows.select("row", "text"), length), "repeated-spans")

    def remove(batches):
        for batch in batches:
            for some in portions(batch):
                out = []
                for text, found in zip(some.column("text"), some.column("found").to_pylist()):
                    data, runs = text.as_buffer().to_pybytes() if len(text.as_buffer() or b"") else b"", []
                    for span in sorted((s["a"], s["b"]) for s in found or []):
                        if runs and span[0] <= runs[-1][1]:
                            runs[-1][1] = max(runs[-1][1], span[1])
                        else:
                            runs.append(list(span))
                    edges = [0, *[e for run in runs for e in run], len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    out.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": len(runs),
                                "kept_sha256": hashlib.sha256(kept).hexdigest(), "spans": runs,
                                **({"kept_text": kept.decode(errors="replace")} if with_text else {})})
                yield pa.RecordBatch.from_arrays(
                    [some.column("row"), some.column("carried"),
                     *pa.RecordBatch.from_pylist(out, schema=pa.schema(fields)).columns],
                    ["row", "carried", *[f[0] for f in fields]])

    fields = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()),
              ("spans", pa.list_(pa.list_(pa.int64())))] + ([("kept_text", pa.string())] if with_text else [])
    return (rows.join(spans, "row", "left").select("row", "text", "carried", "found").mapInArrow(
        remove, f"row {row_type}, carried {carried_type}, n_bytes bigint, n_removed bigint, n_spans bigint, "
                f"kept_sha256 string, spans array<array<bigint>>" + ", kept_text string" * with_text)
        .select(F.col("row.id").alias(id_col), *[f[0] for f in fields], *[F.col(f"carried.`{c}`") for c in carry]))
