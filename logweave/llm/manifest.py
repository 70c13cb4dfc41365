"""Merkle manifest of a dataset: digests that prove which rows it holds.

Each row is a leaf.  Per group (a source, say) the leaves form a tree in which
every 16 consecutive nodes become one, down to a subroot; the subroots form a
tree in the same way, down to the root.  The inner nodes are stored as records
from a node's digest to its children's digests.  A proof request knows a leaf's
rank in its tree; the rank's base-16 digits lead it from the root down the
records, and the children it passes by are what proves the leaf.  Requests that
share a path descend it once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.positions import numbered
from logweave.llm.storage import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGIT_BITS = 4
FAN_OUT = 1 << DIGIT_BITS
# Digits of the largest rank that a long holds.
MOST_LEVELS = 16


@dataclass
class Manifest:
    """leaves: the input's kept columns, leaf, tree, rank.  trees: tree, height, digest (the subroot).

    records and top_records hold, per level from the leaves up, a digest and its
    children.  root is one row: tree, height, digest.
    """
    leaves: DataFrame
    trees: DataFrame
    root: DataFrame
    records: list[DataFrame]
    top_records: list[DataFrame]


def leaf_digest(values: Sequence[Column | str]) -> Column:
    """Digest of a row's values: each is - if null, otherwise its length in bytes, a colon and its text."""
    texts = [F.col(v).cast("string") if isinstance(v, str) else v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def build_manifest(rows: DataFrame, leaf: Column, group: str = "source", order: str = "doc_id", keep: Sequence[Column] = ()) -> Manifest:
    """Trees over all rows, by ascending order value within each group and by group; keep names more columns for the leaves.

    Nulls come first in both orders and form a group of their own.  Rows with
    an equal order value are ordered by leaf digest, so repeated rows count as
    often as they occur.  An empty table has no trees and no root.
    """
    # The digests are written first, so the texts are read once and never shuffled.
    leaves = stored(rows.select(F.col(group).alias("_group"), F.col(order).alias("_order"), leaf.alias("leaf"), *keep), "leaves")
    placed = numbered(leaves, ["_group", "_order", "leaf"], "ordered-leaves")
    # A group's first position names its tree.  Leaves meet it by partition and group, so a group that fills many partitions is not gathered.
    runs = placed.groupBy("part", "_group").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("n"))
    trees = runs.groupBy("_group").agg(F.min("tree").alias("tree"), F.sum("n").alias("n"))
    runs = runs.select("part", "_group").join(trees.withColumnRenamed("_group", "_tree_group"), F.col("_group").eqNullSafe(F.col("_tree_group"))).drop("_tree_group")
    runs = runs.select(F.col("part").alias("_part"), F.col("_group").alias("_run_group"), "tree", _height("n").alias("height"))
    found = placed.join(runs, (F.col("part") == F.col("_part")) & F.col("_group").eqNullSafe(F.col("_run_group")))
    names = [c for c in leaves.columns if not c.startswith("_")]
    leaves = stored(found.select(*names, "tree", (F.col("position") - F.col("tree")).alias("rank"), "height"), "ranked-leaves")
    trees, records = _grow(leaves.select("tree", "rank", "height", F.col("leaf").alias("digest")), "records")
    ordered = numbered(trees.select("tree", "digest"), ["tree"], "subroots")
    subroots = ordered.select(F.lit(0).cast("long").alias("tree"), F.col("position").alias("rank"), _height(F.lit(ordered.count())).alias("height"), "digest", F.col("tree").alias("below"))
    root, top_records = _grow(subroots.drop("below"), "top-records")
    return Manifest(leaves, trees.join(subroots.select(F.col("below").alias("tree"), "rank"), "tree"), root, records, top_records)


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """requests with digest (the leaf's, as stored), subroot, root and path.

    requests are rows of manifest.leaves, all or some, with any columns of
    their own.  path lists, from the leaf up to the root, the digests left and
    right of the node on the way, each side joined into one text.
    """
    trees = manifest.trees.join(requests.select("tree").distinct(), "tree", "left_semi")
    start = manifest.root.withColumn("path", F.expr("CAST(array() AS ARRAY<STRUCT<left: STRING, right: STRING>>)")).withColumn("root", F.col("digest"))
    top = _descend(start.withColumn("subroot", F.lit(None).cast("string")), manifest.top_records,
                   trees.select(F.lit(0).cast("long").alias("tree"), "rank", F.col("tree").alias("_below"), F.col("height").alias("_height")))
    found = top.select(F.col("_below").alias("tree"), F.col("_height").alias("height"), "digest", "path", "root", F.col("digest").alias("subroot"))
    return _descend(stored(found, "subroot-paths"), manifest.records, requests).withColumn("path", F.reverse("path"))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, level by level from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _height(n: Column | str) -> Column:
    """Levels above the leaves of a tree of n leaves."""
    n = F.col(n) if isinstance(n, str) else n
    return sum((n > F.lit(FAN_OUT ** k)).cast("int") for k in range(MOST_LEVELS - 1))


def _grow(nodes: DataFrame, name: str) -> tuple[DataFrame, list[DataFrame]]:
    """The last node of every tree, and the records of each level.  nodes: tree, rank, height, digest."""
    top = nodes.agg(F.max("height")).first()[0] or 0
    ends, records = nodes.filter("height = 0").select("tree", "height", "digest"), []
    for level in range(1, top + 1):
        children = F.sort_array(F.collect_list(F.struct("rank", "digest")))
        runs = nodes.filter(F.col("height") >= level).groupBy("tree", F.shiftright("rank", DIGIT_BITS).alias("rank"), "height").agg(children["digest"].alias("children"))
        made = stored(runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), f"{name}-{level}")
        # Repeated rows can make equal nodes; one record serves them all.
        records.append(made.select("digest", "children").dropDuplicates(["digest"]))
        ends = ends.union(made.filter(F.col("height") == level).select("tree", "height", "digest"))
        nodes = made.drop("children")
    return ends, records


def _descend(start: DataFrame, records: list[DataFrame], requests: DataFrame) -> DataFrame:
    """Lead requests (tree, rank) from the last nodes of their trees (tree, height, digest, path, root, subroot) to their own nodes."""
    known = ["digest", "path", "root", "subroot"]
    own = requests.columns
    here = start.filter(F.col("height") == len(records)).select("tree", F.lit(0).cast("long").alias("rank"), *known)
    wanted = [requests]
    for _ in records[1:]:
        wanted.append(wanted[-1].select("tree", F.shiftright("rank", DIGIT_BITS).alias("rank")).distinct())
    for level in range(len(records), 0, -1):
        opened = here.join(records[level - 1], "digest").select(F.col("tree").alias("_tree"), F.col("rank").alias("_rank"), "children", "path", "root", "subroot")
        below = wanted[level - 1]
        found = below.join(opened, (F.col("tree") == F.col("_tree")) & (F.shiftright("rank", DIGIT_BITS) == F.col("_rank")))
        digit = F.col("rank").bitwiseAND(FAN_OUT - 1).cast("int")
        passed = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("left"),
                          F.array_join(F.slice("children", digit + 2, F.lit(FAN_OUT)), "").alias("right"))
        here = found.select(*below.columns, F.get("children", digit).alias("digest"), F.array_append("path", passed).alias("path"), "root", "subroot")
        entering = start.filter(F.col("height") == level - 1)
        if level > 1:
            here = here.union(entering.select("tree", F.lit(0).cast("long"), *known))
    lone = requests.join(start.filter("height = 0").select("tree", *known), "tree").select(*own, *known)
    return here.select(*own, *known).union(lone) if records else lone
