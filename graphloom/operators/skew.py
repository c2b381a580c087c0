"""Skew handling for equi-joins whose output per key is large.

A join on a hub key (an account with a large share of all rows) puts all of
that key's output into one task.  :func:`salted_join` finds such keys with a
map-side-combined count, spreads the large side's rows for them over ``salts``
buckets and replicates the other side's rows for them into every bucket, so
their output is produced by many tasks.  Other keys join unchanged.

The hot-key table is broadcast; its size is bounded because a key is hot only
when it holds at least ``rows / max_hot_keys`` rows, so at most
``max_hot_keys`` keys qualify.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, min_rows: int, max_hot_keys: int = 1000) -> DataFrame:
    """Keys with at least ``max(min_rows, rows / max_hot_keys)`` rows: ``(key)``.

    Runs one count (a scalar) to make the size bound hold.
    """
    total = df.count()
    threshold = max(int(min_rows), -(-total // max_hot_keys), 1)
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= threshold).select(key))


def salted_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame,
                salts: int = 32, salt_source=None) -> DataFrame:
    """Inner join of ``big`` and ``small`` on ``key``, salting the hot keys.

    ``hot`` holds the hot key values (bounded, broadcast).  ``salt_source`` is
    a column expression of ``big`` used to spread its rows deterministically
    (default: a hash of all of ``big``'s columns), so a retried task produces
    the same rows.
    """
    if salts <= 1:
        return big.join(small, key)
    marker = F.broadcast(hot.select(F.col(key), F.lit(True).alias("_hot")))
    spread = salt_source if salt_source is not None else F.xxhash64(*[F.col(c) for c in big.columns])
    big_s = (big.join(marker, key, "left")
             .withColumn("_salt", F.when(F.col("_hot"), F.pmod(spread, F.lit(salts)))
                         .otherwise(F.lit(0)).cast("int"))
             .drop("_hot"))
    small_s = (small.join(marker, key, "left")
               .withColumn("_salt", F.explode(
                   F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                   .otherwise(F.array(F.lit(0)))))
               .drop("_hot"))
    return big_s.join(small_s, [key, "_salt"]).drop("_salt")


def two_sided_salted_join(left: DataFrame, right: DataFrame, key: str, min_rows: int,
                          salts: int = 32, left_spread=None, right_spread=None,
                          max_hot_keys: int = 1000) -> DataFrame:
    """Inner join on ``key`` where either side may hold a hub key.

    A key that is hot on one side has its rows there spread over ``salts``
    buckets and those of the other side replicated into each.  A key that is hot
    on both sides gets a grid of about as many cells: each side is spread along
    one edge of the grid and replicated along the other, so no side is copied
    more than ``sqrt(salts)`` times.  Both hot-key tables are bounded by
    ``max_hot_keys`` and broadcast.
    """
    if salts <= 1:
        return left.join(right, key)
    both = hot_keys(left, key, min_rows, max_hot_keys).withColumn("_l", F.lit(True)).join(
        hot_keys(right, key, min_rows, max_hot_keys).withColumn("_r", F.lit(True)), key, "full")
    edge = F.when(F.col("_l") & F.col("_r"), isqrt(salts)).otherwise(salts)
    marker = F.broadcast(both.select(key, F.when(F.col("_l"), edge).otherwise(1).alias("_rows"),
                                     F.when(F.col("_r"), edge).otherwise(1).alias("_cols")))

    def salted(df, own, own_parts, other, other_parts, spread):
        spread = spread if spread is not None else F.xxhash64(*[F.col(c) for c in df.columns])
        parts = lambda c: F.coalesce(F.col(c), F.lit(1))
        return (df.join(marker, key, "left")
                .withColumn(own, F.pmod(spread, parts(own_parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), parts(other_parts) - 1)))
                .drop("_rows", "_cols"))

    return (salted(left, "_row", "_rows", "_col", "_cols", left_spread)
            .join(salted(right, "_col", "_cols", "_row", "_rows", right_spread), [key, "_row", "_col"])
            .drop("_row", "_col"))


def partition_once(big: DataFrame, key: str, spread: str, min_rows: int = 1000, salts: int = 32,
                   ) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Partition a table that a loop joins on ``key`` in every round.

    Returns ``big`` partitioned by ``key`` and a new column ``salt``, to be persisted,
    and a function that gives a round's other side the matching ``salt``.  Joined on
    both columns, only that other side moves.  Rows of hot keys are dealt over ``salts``
    by a hash of the column ``spread``, so that no task holds a hub; the hot keys
    (1000 at most) become literals.
    """
    hot = F.col(key).isin([row[0] for row in hot_keys(big, key, min_rows).collect()])
    partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.when(hot, F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int")).otherwise(0)

    def matching(other: DataFrame) -> DataFrame:
        every = F.when(hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        return other.withColumn("salt", F.explode(every))

    return big.withColumn("salt", salt).repartition(partitions, key, "salt"), matching


def broadcast_if_small(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Broadcast ``df`` only when a count proves it has at most ``max_rows`` rows.

    Returns the (possibly hinted) DataFrame and whether it was broadcast; above
    the bound the caller's shuffle join is left in place.
    """
    if df.count() <= max_rows:
        return F.broadcast(df), True
    return df, False
