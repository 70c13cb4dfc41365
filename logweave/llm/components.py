"""Connected components of a link table, by alternating star contraction.

Each pass hangs every vertex below the smallest neighbour it knows, first for
the larger neighbours, then for the smaller ones (Kiveris et al., 2014).  A
pass is two aggregations and two joins on the vertex, so neither the driver
nor a task ever holds a component; the number of passes grows with the
logarithm of a component's size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.storage import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (vertex, component) for every vertex that has a link to another one.

    component is the smallest vertex reachable.  Links from a vertex to itself
    and null ends are ignored; repeated links do no harm.  Without links the
    result is empty.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .filter("u > v").distinct(), "links")
    while not _only_stars(edges):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = (both.filter("v > u").join(least, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")))
        root = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(root, "u")
        edges = stored(
            smaller.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(root.select("u", "m")).filter("u > v").distinct(), "links")
    roots = edges.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    return edges.toDF("vertex", "component").union(roots)


def _only_stars(edges: DataFrame) -> bool:
    """Whether every vertex hangs below one other vertex at most, which itself hangs below none."""
    ends = edges.selectExpr("u AS x", "1 AS below", "0 AS above").union(edges.selectExpr("v", "0", "1"))
    return ends.groupBy("x").agg(F.sum("below").alias("below"), F.sum("above").alias("above")).filter(
        "below > 1 OR below > 0 AND above > 0").isEmpty()


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n rows of one task and links a-b between them: each row's smallest reachable row."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root
