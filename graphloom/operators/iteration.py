"""Helpers for driver-side loops over DataFrames (searches, PageRank, k-means).

Each round's state is cut from its lineage by writing it as a Parquet table
into a fresh folder under the shared ``spark.checkpoint.dir`` and reading it
back, so plans stay one round deep and a lost executor costs one round, not a
replay from the start.  Unlike ``Dataset.checkpoint`` (which computes the plan
once for the action and again to write the files) this is a single job, and
the re-read table carries file statistics for adaptive planning.  Only scalars
(counts, sums) come back to the driver between rounds.

What a round shuffled is deleted once its table is written, and a loop may drop tables that
it no longer reads, so the disk that it needs doesn't grow with its rounds.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession

from graphloom.session import work_dir
from graphloom.sources.fs import delete_folder

#: Folders of the tables cut since the innermost :func:`settled` began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)
#: The folder that each DataFrame returned by :func:`cut` reads.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def _set(spark: SparkSession, values: dict[str, str]):
    """Change settings of the session for the body."""
    before = {setting: spark.conf.get(setting, None) for setting in values}
    for setting, value in values.items():
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        for setting, value in before.items():
            if value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, value)


def shuffles_freed(spark: SparkSession):
    """Delete the shuffle files of each query in the body when it ends.  Spark otherwise keeps
    them until the driver collects its garbage, which may be after many rounds."""
    return _set(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})


def small_tasks(spark: SparkSession, rows: int, most: int = 1_000_000):
    """Plan the queries that run in the body so that a task gets about ``most`` of ``rows`` rows,
    however large the tables are: with a fixed number of tasks, each would need more memory."""
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + rows // most)
    return _set(spark, {"spark.sql.shuffle.partitions": str(parts), "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"})


def cut(df: DataFrame, name: str = "state") -> DataFrame:
    """Materialise ``df`` as a table in the shared checkpoint folder and return
    a DataFrame reading it, without the lineage that produced it."""
    return cut_observed(df, name)[0]


def cut_observed(df: DataFrame, name: str = "state", keep: list[str] | None = None,
                 **metrics) -> tuple[DataFrame, dict]:
    """:func:`cut`, also returning aggregate ``metrics`` (name -> Column)
    computed while the table is written, so a loop learns its frontier size
    or convergence measure without a second job.  ``keep`` selects the
    columns written; metrics may also use the others."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    observed = df
    obs = None
    if metrics:
        obs = Observation(f"{name}-metrics")
        observed = df.observe(obs, *[c.alias(k) for k, c in metrics.items()])
    if keep is not None:
        observed = observed.select(*keep)
    with shuffles_freed(spark):
        observed.write.mode("errorifexists").parquet(path)
    if _made.get() is not None:
        _made.get().append(path)
    values = dict(obs.get) if obs is not None else {}
    table = spark.read.schema(observed.schema).parquet(path)
    _folders[table] = path
    return table, values


def drop(*tables: DataFrame) -> None:
    """Delete tables that :func:`cut` returned and that nothing reads any more.  Other
    DataFrames are left alone."""
    for table in tables:
        if path := _folders.pop(table, None):
            delete_folder(table.sparkSession, path)


def settled(build: Callable[[], DataFrame], name: str = "result") -> DataFrame:
    """Write what ``build`` returns as a table, then delete the tables that were cut on
    the way to it, so a loop leaves only its result behind.  After a failure nothing is
    deleted."""
    before = _made.set([])
    try:
        result = build()
        folders = _made.get()
        path = work_dir(result.sparkSession, name)
        with shuffles_freed(result.sparkSession):
            result.write.mode("errorifexists").parquet(path)
    finally:
        _made.reset(before)
    if _made.get() is not None:
        _made.get().append(path)
    for folder in folders:
        delete_folder(result.sparkSession, folder)
    return result.sparkSession.read.schema(result.schema).parquet(path)


class GrowingTable:
    """A table that a loop adds rows to in every round and reads in every round.

    Each addition stays a table of its own until there are ``width`` of the same age, which
    are then written as one.  So a round reads a number of tables that grows with the
    logarithm of the rounds, and a row is rewritten only as often.
    """

    def __init__(self, first: DataFrame, width: int = 8):
        self._parts = [(0, first)]
        self._width = width

    def add(self, rows: DataFrame) -> None:
        """Add a table that :func:`cut` has written."""
        self._parts.append((0, rows))
        while len(same := [df for age, df in self._parts if age == self._parts[-1][0]]) == self._width:
            age = self._parts[-1][0] + 1
            self._parts = self._parts[:-self._width] + [(age, cut(union_all(same), "merged"))]

    def rows(self) -> DataFrame:
        return union_all([df for _, df in self._parts])


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


@contextmanager
def cached(*frames: DataFrame):
    """Persist DataFrames (memory, spilling to disk) for the body of a loop and
    release them afterwards, also on error."""
    for f in frames:
        f.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frames
    finally:
        for f in frames:
            f.unpersist()
