"""Connected components of a large set of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.iteration import cut, cut_observed, settled


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in the links ``(a, b)``, where component is
    the smallest id that can be reached.

    Each round takes the smallest label among an id's neighbours and then that
    label's own label, so the distance covered doubles.  Labels are written to the
    shared checkpoint folder every round; only the number of changes reaches the
    driver.  Ids may not be null.
    """
    return settled(lambda: _components(links), "components")


def _components(links: DataFrame) -> DataFrame:
    arcs = cut(links.select("a", "b").where("a != b")
               .select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
               .select("col.*").distinct(), "arcs")
    labels = cut(arcs.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    changed = 1
    while changed:
        near = (arcs.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        nearer = cut(labels.join(near, "id").select("id", F.col("component").alias("old"),
                                                    F.least("component", "near").alias("component")), "labels")
        ahead = nearer.select(F.col("id").alias("component"), F.col("component").alias("ahead"))
        labels, seen = cut_observed(
            nearer.join(ahead, "component").select("id", "old", F.col("ahead").alias("component")),
            "labels", keep=["id", "component"],
            changed=F.sum((F.col("old") != F.col("component")).cast("bigint")))
        changed = seen["changed"]
    return labels


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For links between places 0 to n - 1, the smallest place connected to each."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new[label]]
        if (new == label).all():
            break
        label = new
    return label
