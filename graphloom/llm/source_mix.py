"""Mix the sources of a corpus to target weights by systematic sampling.

Every document of a source is expected ``target / source_size`` times in the
mix.  The documents of a source are put in order of size, their expected copies
are summed up along that order, and a document is taken once for every whole
number that its stretch of the running sum, shifted by one random offset per
source, reaches.  Because the order follows size, the words taken stay within
about one document of the source's target.

Running sums come from a range-sorted table: each partition knows where its
rows start, so no source, however large, is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.operators.iteration import cut, settled

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed
#: and carriage return.
WORD = r"[^ \t-\r]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights=(1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Words wanted from each source: ``(source, source_size, target)``.

    ``sizes`` has ``(source, source_size)``.  The sources, in code-point order
    with null last, take the ``weights`` in turn.  They share the total size by
    weight, but no target exceeds ``max_repeats`` times its source's size; what
    is cut off is shared again by weight.  That sharing has a closed form: all
    uncapped targets are ``level * weight``, and ``level`` is the largest of the
    levels that follow from capping the first 0, 1, 2... sources in order of
    ``cap / weight``.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    return (sizes
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (turn + 1).cast("int")))
            .withColumn("cap", F.col("source_size") * float(max_repeats))
            .withColumn("room", F.col("cap") / F.col("weight"))
            .withColumn("capped", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(
                by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
            .withColumn("level", F.max(
                (F.sum("source_size").over(everything) - F.col("capped")) / F.col("open"))
                .over(everything))
            .select("source", "source_size",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights=(1, 2, 3), max_repeats: int = 3,
                seed: int = 20) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``id_col``, ``size`` (words),
    ``source_size``, ``target`` (both of its source, in words), ``copies`` and
    ``taken`` (``copies * size``).  The same documents and seed give the same
    mix.  A null text has size 0; a null source is a source of its own; repeated
    rows count as documents of their own; an empty table gives no rows.  Other
    columns are ignored.
    """
    return settled(lambda: _mix(docs, id_col, text_col, source_col, weights, max_repeats, seed), "source-mix")


def _mix(docs, id_col, text_col, source_col, weights, max_repeats, seed) -> DataFrame:
    sized = cut(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                            word_count(F.col(text_col)).alias("size")), "document-sizes")
    # The high bits of monotonically_increasing_id number the partition and the low
    # ones the row in it, so a written row keeps its place in the global order.
    placed = cut(sized.repartitionByRange(F.col("source").asc_nulls_last(), "size", "id")
                 .sortWithinPartitions(F.col("source").asc_nulls_last(), "size", "id")
                 .withColumn("place", F.monotonically_increasing_id()), "documents-in-order")
    placed = placed.withColumn("part", F.shiftright("place", 33))

    starts = placed.groupBy("source", "part").agg(
        F.min("place").alias("first_place"), F.count("*").alias("n"), F.sum("size").alias("words"))
    along = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("ahead", F.coalesce(F.sum("n").over(along), F.lit(0)))
    targets = source_targets(starts.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, max_repeats)
    starts = starts.alias("s").join(
        targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("of_source"), F.col("part").alias("of_part"),
        "first_place", "ahead", "source_size", "target")

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 20)) / float(1 << 20)
    rank = F.col("ahead") + F.col("place") - F.col("first_place")
    reached = lambda upto: F.floor(offset + upto * expected)
    return (placed.join(starts, F.col("source").eqNullSafe(F.col("of_source"))
                        & (F.col("part") == F.col("of_part")))
            .withColumn("copies", (reached(rank + 1) - reached(rank)).cast("bigint"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "copies"))
