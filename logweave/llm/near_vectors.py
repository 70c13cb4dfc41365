"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; its hash is
the signed axis it then lies closest to.  Two such hashes name a bucket, and
each vector also probes the buckets of its second-nearest axes.  Within a
bucket all pairs are compared exactly.  A pair that meets in several buckets
counts in the first of them only, so links can be summed without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.components import connected_components, local_roots
from logweave.llm.runs import whole_keys
from logweave.llm.storage import stored

TABLES = 8
ROTATIONS = 3
BLOCK = 1000
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64).astype(np.int64)


def near_vectors(vectors: DataFrame, least_cosine: float = 0.98, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vec_id: vec_id, n_links, component_id, kept.

    Vectors are linked if their labels are equal and not null and their cosine,
    in double precision, is at least least_cosine.  Null, empty or zero vectors
    and those with null or non-finite components link with nothing.  n_links
    counts the other rows linked directly; component_id is the smallest vec_id
    reachable, itself included, and kept marks that vector.  Rows that repeat a
    vec_id count one by one as links but give one result row.  Vectors of
    different lengths never link.  Buckets are made for cosines of 0.95 and more.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v")).filter("vec_id IS NOT NULL")
    sound = (F.col("label").isNotNull() & (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("v", lambda x: x != 0))
    classes = rows.filter(sound).groupBy("label", "v").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    hashed = stored(classes.mapInArrow(_hashed, "first_id long, copies long, v array<double>, buckets array<long>"), "hashed-vectors")
    placed = hashed.select("first_id", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # A large bucket is compared block against block.
    own = F.pmod(F.xxhash64("first_id"), "blocks")
    tasks = placed.join(shared, "bucket").select("first_id", "bucket", own.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    tasks = tasks.withColumn("task", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")))
    met = (tasks.withColumn("alone", F.col("block") == F.col("other")).join(hashed, "first_id").repartition("task").sortWithinPartitions("task"))
    found = stored(met.select("task", "bucket", "block", "alone", "first_id", "copies", "v", "buckets")
                   .mapInArrow(_linked(least_cosine), "a long, b long, n long"), "vector-links")
    totals = found.groupBy("a").agg(F.sum("n").alias("n"))
    members = rows.withColumn("sound", sound).join(
        classes.withColumnRenamed("label", "l").withColumnRenamed("v", "w"), F.col("sound") & (F.col("label") == F.col("l")) & (F.col("v") == F.col("w")), "left")
    return (members.select("vec_id", "first_id", "copies").join(totals, F.col("first_id") == F.col("a"), "left")
            .join(connected_components(found), F.col("first_id") == F.col("vertex"), "left")
            .groupBy("vec_id").agg(F.max(F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("n", F.lit(0))).alias("n_links"),
                                   F.min(F.coalesce("component", "first_id", "vec_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def rotated(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows of x after a random rotation: signs and a Hadamard transform, several times over."""
    n, d = x.shape
    for s in signs:
        x = x * s
        half = 1
        while half < d:
            y = x.reshape(n, d // (2 * half), 2, half)
            x = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], axis=2).reshape(n, d)
            half *= 2
    return x


def bucket_codes(x: np.ndarray) -> np.ndarray:
    """Three buckets in each table: of the two nearest axes, and with either of them replaced by the second-nearest."""
    d = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, d - x.shape[1])))
    random, rows, codes = np.random.default_rng(d), np.arange(len(x)), []
    for table in range(TABLES):
        axes = []
        for _ in range(2):
            y = rotated(x, random.choice([-1.0, 1.0], (ROTATIONS, d)))
            near = np.argsort(-np.abs(y), axis=1, kind="stable")[:, :2]
            axes.append([near[:, k] + d * (y[rows, near[:, k]] < 0) for k in range(2)])
        (a, a2), (b, b2) = axes
        codes += [((table * 2 * d + p) * 2 * d + q) * 64 + d.bit_length() for p, q in ((a, b), (a2, b), (a, b2))]
    return np.stack(codes, axis=1)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zlib

    for batch in batches:
        labels = np.array([zlib.crc32(repr(x).encode()) for x in batch["label"].to_pylist()], np.int64)
        sizes = np.diff(batch["v"].offsets.to_numpy())
        for size in np.unique(sizes):
            some = batch.take(pa.array(np.flatnonzero(sizes == size)))
            codes = bucket_codes(some["v"].flatten().to_numpy().reshape(-1, size))
            codes = codes * _MIX[0] ^ (labels[sizes == size, None] * _MIX[1] + size * _MIX[2])
            yield pa.RecordBatch.from_arrays([some["first_id"], some["copies"], some["v"], pa.array(list(codes), pa.list_(pa.int64()))],
                                             ["first_id", "copies", "v", "buckets"])


def _linked(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_keys(batches, "task", 5000):
            ids, copies, block, alone, bucket = (table[c].to_numpy() for c in ("first_id", "copies", "block", "alone", "bucket"))
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                if hi - lo < 2:
                    continue
                rows = table.slice(lo, hi - lo).combine_chunks()
                x = rows["v"].combine_chunks().flatten().to_numpy().reshape(hi - lo, -1)
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
                near = np.triu(x @ x.T >= least, 1)
                if not alone[lo]:
                    near &= block[lo:hi, None] != block[lo:hi]
                a, b = np.nonzero(near)
                codes = rows["buckets"].combine_chunks().flatten().to_numpy().reshape(hi - lo, -1)
                here = np.zeros(len(a), bool)
                for some in np.array_split(np.arange(len(a)), len(a) // 20_000 + 1):
                    mine, other = codes[a[some]], codes[b[some]]
                    common = (mine[:, :, None] == other[:, None, :]).any(axis=2)
                    here[some] = np.where(common, mine, np.iinfo(np.int64).max).min(axis=1) == bucket[lo]
                a, b = a[here], b[here]
                own, n = ids[lo:hi], np.zeros(hi - lo, np.int64)
                np.add.at(n, a, copies[lo:hi][b])
                np.add.at(n, b, copies[lo:hi][a])
                root, some = local_roots(hi - lo, a, b), np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(own[some]), pa.array(own[root[some]]), pa.array(n[some])], ["a", "b", "n"])

    return run
