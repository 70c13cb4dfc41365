"""Near-duplicate texts by a chosen-path set similarity join over minwise tokens.

1. Every text becomes its set of five-word shingles and 128 minwise tokens.
   Texts with equal sets are one class from here on.
2. Independent trees branch the classes: a node holds the classes that agree on
   every token chosen on the way to it.  Nodes of up to NODE_TEXTS classes are
   compared exhaustively on their tokens.  A larger node is first compared with
   its centre, the most frequent token at every place.  The share of differing
   tokens is a metric, so a class close to the centre can only link to classes
   that also resemble the centre.  Where many are close, all that resemble the
   centre become one group, and the close ones leave the node.  The rest
   branches on, by tokens the node's path selects.
3. Classes that may be linked, directly or through others, form groups.  Within
   a group the whole shingle sets are compared, so each link is confirmed
   exactly.  A group too large for a task is compared block by block, and after
   a first pass only texts outside its main component still meet the others.

Tokens decide only which texts are compared.  With TREES trees a pair at the
threshold meets with a probability above 0.9999.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.components import connected_components, local_roots
from logweave.llm.runs import fixed_width, whole_keys
from logweave.llm.shingles import mixed, sets_of
from logweave.llm.storage import stored

TOKENS = 128
TREES = 10
# Two children keep a pair at the threshold together in two trees of three; more would multiply groups of near copies.
BRANCHES = 2
NODE_TEXTS = 4000
# Share of equal tokens that counts as a possible link between two texts, given the error of 128 tokens.
MAYBE_LINKED = 0.6
# The same share with a node's centre: classes from CLOSE on may leave, and what they link to has at least RESEMBLING.
CLOSE = 0.7
RESEMBLING = 0.35
# Least share of close classes among the resembling ones, so that common passages alone make no group.
CLOSE_SHARE = 0.25
# About how many classes of a node settle where its centre lies.
CENTRE_TEXTS = 256
# Most texts and shingles compared at once in a task, and texts every block is compared with first.
BLOCK_TEXTS = 2000
BLOCK_SHINGLES = 4_000_000
PIVOTS = 16
HOST = 2

_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**64, (TOKENS, 1), dtype=np.uint64) | np.uint64(1)


def near_duplicates(docs: DataFrame, percent: int = 75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their shingle sets overlap by at least `percent`
    of their union.  component_id is the smallest doc_id reachable by links, and
    kept is true for that document alone.  Texts that are null or hold no words
    have n_shingles 0 and stay on their own.  Rows that repeat a doc_id become
    one row with the largest set size and the smallest component; rows without
    a doc_id are left out.  Other columns are ignored.  percent must be 75 or more.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must lie between 75 and 100")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")).filter("doc_id IS NOT NULL")
    tokens = stored(texts.mapInArrow(_minwise, "doc_id long, n_shingles long, same long, branches array<long>, tokens binary"), "tokens")
    classes = stored(tokens.filter("n_shingles > 0").groupBy("same", "n_shingles").agg(
        F.min("doc_id").alias("first_id"), F.first("branches").alias("branches"), F.first("tokens").alias("tokens")), "classes")
    groups = connected_components(_maybe_linked(classes))
    # The ids grow with the corpus, so this join shuffles at every size.
    sets = (texts.join(groups.select(F.col("vertex").alias("doc_id"), F.col("component").alias("grp")).hint("merge"), "doc_id")
            .mapInArrow(_whole_sets, "grp long, doc_id long, n long, shingles binary"))
    links = _confirmed(stored(sets, "shingle-sets"), percent)
    members = tokens.join(classes.select("same", "n_shingles", "first_id"), ["same", "n_shingles"], "left")
    return (members.join(links, members.first_id == links.vertex, "left")
            .groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"),
                                   F.min(F.coalesce("component", "first_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _minwise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, same, branches, tokens = [], [], [], []
        for s in sets_of(batch["text"]):
            least = np.full(TOKENS, 2**64 - 1, np.uint64)
            for lo in range(0, len(s), 4096):
                np.minimum(least, (s[lo : lo + 4096] * _MULTIPLIERS).min(axis=1), out=least)
            sizes.append(len(s))
            same.append(int(mixed(s * _PAIRING).sum().astype(np.int64)))
            least = mixed(least)
            branches.append(least[:TREES].astype(np.int64))
            tokens.append((least & np.uint64(255)).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(same, pa.int64()), pa.array(branches, pa.list_(pa.int64())), pa.array(tokens, pa.binary())],
            ["doc_id", "n_shingles", "same", "branches", "tokens"])


_PAIRING = np.uint64(0x9E3779B97F4A7C15)


def _maybe_linked(classes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all classes a tree node finds similar."""
    nodes = stored(classes.select("first_id", "tokens", F.posexplode("branches").alias("tree", "token")).select(
        F.xxhash64("tree", "token").alias("node"), "first_id", "tokens"), "tree-nodes")
    found = []
    while True:
        large = stored(nodes.groupBy("node").count().filter(F.col("count") > NODE_TEXTS), "large-nodes")
        small = nodes.join(large, "node", "left_anti").repartition("node").sortWithinPartitions("node")
        found.append(stored(small.mapInArrow(_compared_nodes, "a long, b long"), "candidates"))
        if large.isEmpty():
            return reduce(DataFrame.union, found)
        members = nodes.join(large, "node")
        # Any centre gives right groups; a good one lets more classes leave.
        centres = (members.filter(F.pmod(F.xxhash64("first_id", "node"), F.ceil(F.col("count") / CENTRE_TEXTS)) == 0)
                   .groupBy("node").agg(F.collect_list("tokens").alias("tokens")).mapInArrow(_centres, "node long, centre binary"))
        beside = stored(members.join(centres, "node").select("node", "first_id", "tokens", "centre")
                        .mapInArrow(_beside_centre, "node long, first_id long, tokens binary, alike double"), "beside-centres")
        close, resembling = F.col("alike") >= CLOSE, F.col("alike") >= RESEMBLING
        dense = F.count_if(close) > CLOSE_SHARE * F.count_if(resembling)
        beside = beside.join(beside.groupBy("node").agg(dense.alias("dense"), F.min(F.when(resembling, F.col("first_id"))).alias("first")), "node")
        found.append(beside.filter(F.col("dense") & resembling).select("first_id", "first"))
        branch = F.explode(F.array(*[F.pmod(F.xxhash64("node", F.lit(k)), F.lit(TOKENS)) for k in range(BRANCHES)]))
        nodes = stored(
            beside.filter(~(F.col("dense") & close))
            .select("node", "first_id", "tokens", branch.alias("chosen"))
            .select(F.xxhash64("node", "chosen", F.expr("substring(tokens, int(chosen) + 1, 1)")).alias("node"), "first_id", "tokens")
            .distinct(), "branched-nodes")


def _compared_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, _ in whole_keys(batches, "node"):
        node, ids = table["node"].to_numpy(), table["first_id"].to_numpy()
        tokens = fixed_width(table["tokens"], np.uint8, TOKENS)
        at, step, left, right = np.arange(len(node)), 0, [], []
        while True:
            step += 1
            at = at[at + step < len(node)]
            at = at[node[at] == node[at + step]]
            if not len(at):
                break
            for some in np.array_split(at, len(at) // 10_000 + 1):
                near = some[(tokens[some] == tokens[some + step]).sum(axis=1) >= MAYBE_LINKED * TOKENS]
                left.append(near)
                right.append(near + step)
        root = local_roots(len(node), np.concatenate(left), np.concatenate(right)) if left else np.arange(len(node))
        linked = np.flatnonzero(root != np.arange(len(node)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])


def _centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = np.arange(TOKENS) * 256
    for batch in batches:
        centres = []
        for members in batch["tokens"]:
            tokens = fixed_width(members.values, np.uint8, TOKENS)
            counts = np.bincount((tokens + places).ravel(), minlength=TOKENS * 256).reshape(TOKENS, 256)
            centres.append(counts.argmax(axis=1).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array(centres, pa.binary())], ["node", "centre"])


def _beside_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own, centre = (fixed_width(batch[name], np.uint8, TOKENS) for name in ("tokens", "centre"))
        yield pa.RecordBatch.from_arrays(
            [batch["node"], batch["first_id"], batch["tokens"], pa.array((own == centre).mean(axis=1))],
            ["node", "first_id", "tokens", "alike"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(sets_of(batch["text"]))
        yield pa.RecordBatch.from_arrays(
            [batch["grp"], batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
            ["grp", "doc_id", "n", "shingles"])


def _confirmed(sets: DataFrame, percent: int) -> DataFrame:
    """Rows (vertex, component) of the texts in `sets`, from links between whole sets of the same group."""
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n") / BLOCK_SHINGLES))
    # Large groups are few, so their table goes to every task and the shingle sets stay where they are until they are compared.
    sizes = stored(sets.groupBy("grp").agg(blocks.alias("blocks")).filter("blocks > 1").coalesce(1), "large-groups")
    sized = sets.join(F.broadcast(sizes), "grp", "left").fillna(1, ["blocks"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    large = sized.filter("blocks > 1")
    pivots = (large.groupBy("grp", "blocks", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PIVOTS)).alias("slot"))
              .agg(F.min(F.struct("n", "doc_id", "shingles")).alias("p")))
    def each(blocks: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    first = sized.select("grp", "block", "doc_id", "n", "shingles", F.lit(1).alias("rank"))
    divided = not sizes.isEmpty()
    if divided:
        first = first.union(pivots.select("grp", each("blocks").alias("block"), "p.doc_id", "p.n", "p.shingles", F.lit(0)))
    links = stored(_linked_within(first.withColumn("task", F.xxhash64("grp", "block")), percent), "links-in-blocks")
    direct = links.join(F.broadcast(sizes), "grp", "left_anti").select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    if not divided:
        return direct
    links = links.join(F.broadcast(sizes), "grp", "left_semi")
    # Pivots rank first, so a text that is linked to one has it as its label in every block.
    labels = links.groupBy("a").agg(F.min("b").alias("label"))
    labelled = large.join(labels, F.col("doc_id") == F.col("a"), "left").withColumn("label", F.coalesce("label", "doc_id"))
    main = labelled.groupBy("grp", "label").count().groupBy("grp").agg(F.max(F.struct("count", "label")).alias("most"))
    labelled = labelled.join(F.broadcast(main.select("grp", F.col("most.label").alias("main"))), "grp")
    outside = labelled.filter("label != main")
    guest_blocks = stored(outside.groupBy("grp").agg(blocks.alias("guest_blocks")).coalesce(1), "guest-blocks")
    guests = outside.join(F.broadcast(guest_blocks), "grp").withColumn("guest", F.pmod(F.xxhash64("doc_id", F.lit(2)), "guest_blocks"))
    # Texts left outside the main component meet every block; the others don't meet again.
    # In a task the guests come first and are compared with everything.
    hosts = large.join(F.broadcast(guest_blocks), "grp")
    second = hosts.select("grp", "block", each("guest_blocks").alias("guest"), "doc_id", "n", "shingles", F.lit(HOST).alias("rank")).union(
        guests.select("grp", each("blocks").alias("block"), "guest", "doc_id", "n", "shingles", F.lit(1)))
    second = second.withColumn("task", F.xxhash64("grp", "block", "guest"))
    links = links.union(stored(_linked_within(second, percent), "outside-links"))
    return direct.union(connected_components(links.select("a", "b")))


def _linked_within(sets: DataFrame, percent: int) -> DataFrame:
    """Links (grp, a, b) from each text to the first text, by rank and doc_id, of its component among those with the same task.

    Texts of rank HOST are not compared with each other.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_keys(batches, "task", 2000):
            ids, groups, out = table["doc_id"].to_numpy(), table["grp"].to_numpy(), ([], [], [])
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                if hi - lo < 2:
                    continue
                own = ids[lo:hi]
                rank = table["rank"].to_numpy()[lo:hi]
                order = np.lexsort((own, rank))
                held = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"].slice(lo, hi - lo)]
                root = local_roots(len(own), *_alike([held[k] for k in order], percent, int((rank < HOST).sum())))
                below = np.flatnonzero(root != np.arange(len(own)))
                out[0].append(groups[lo:hi][below])
                out[1].append(own[order[below]])
                out[2].append(own[order[root[below]]])
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], ["grp", "a", "b"])

    return (sets.select("task", "grp", "rank", "doc_id", "shingles").repartition("task").sortWithinPartitions("task")
            .mapInArrow(compare, "grp long, a long, b long"))


def _alike(sets: list[np.ndarray], percent: int, compared: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one of the first `compared` sets and a later set whose overlap is at least `percent` of their union, by exact counts."""
    n = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), n)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.cumsum(new & shared)[shared] - 1
    # Counts up to 2**24 are exact.
    common = np.zeros((compared, len(sets)), np.float32)
    width = min(4096, column[-1] + 1) if len(column) else 1
    for k, cut in enumerate(np.searchsorted(column, np.arange(0, column[-1] + 1 if len(column) else 0, width))):
        end = np.searchsorted(column, (k + 1) * width)
        part = np.zeros((len(sets), width), np.float32)
        part[owner[cut:end], column[cut:end] - k * width] = 1
        common += part[:compared] @ part.T
    left, right = [], []
    for lo in range(0, compared, 256):
        shares = common[lo : lo + 256, lo:].astype(np.float64)
        a, b = np.nonzero(np.triu((100 + percent) * shares >= percent * (n[lo : min(lo + 256, compared), None] + n[lo:]), 1))
        left.append(a + lo)
        right.append(b + lo)
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, int), np.zeros(0, int))
