"""Importance resampling: draw the documents that look most like a target corpus.

A text's features are its runs of consecutive words, hashed into buckets by
CRC-32.  The bucket counts of the corpus and of the target give every bucket a
gain, a text's mean gain is its weight, and a random term that depends only on
the document turns the weights into a draw without replacement.

The hashes are computed for many features at a time: the distinct features of a
batch are grouped by length into byte matrices, and the CRCs of a whole matrix
move forward one column at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.positions import numbered
from logweave.llm.storage import stored

BUCKETS = 10_000
LONGEST_RUN = 1
CHUNK_BYTES = 4 << 20

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32_of(features: pa.Array) -> np.ndarray:
    """CRC-32 of every value of a binary array, one matrix per length."""
    data = np.frombuffer(features.buffers()[2] or b"", np.uint8)
    offsets = _offsets(features).astype(np.int64)
    lengths = np.diff(offsets)
    found = np.zeros(len(features), np.uint32)
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
        matrix = data[offsets[rows][:, None] + np.arange(lengths[rows[0]])]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> np.uint32(8))
        found[rows] = ~crc
    return found


def feature_buckets(texts: pa.Array, buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every feature of the texts, and where each text's features begin (one more entry than texts)."""
    texts = texts.fill_null(b"")
    offsets = _offsets(texts).astype(np.int64)
    data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    offsets -= offsets[0]
    inside = _IN_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # Texts lie end to end: a word neither runs on from the text before nor into the next one.
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text_of = np.searchsorted(offsets, begins, side="right") - 1
    # The words with one space after each: every run of words is one piece of this.
    lengths = ends - begins
    places = np.concatenate([[0], np.cumsum(lengths + 1)])
    spaced = np.full(places[-1], 32, np.uint8)
    kept = np.ones(len(spaced), bool)
    kept[places[1:] - 1] = False
    spaced[kept] = data[inside]
    found, owners = [], []
    for words in range(1, longest + 1):
        first = np.arange(max(len(begins) - words + 1, 0))
        first = first[text_of[first] == text_of[first + words - 1]]
        sizes = places[first + words] - 1 - places[first]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        piece = spaced[np.repeat(places[first] - starts[:-1], sizes) + np.arange(starts[-1])]
        features = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(starts), pa.py_buffer(piece)]).dictionary_encode()
        hashes = crc32_of(features.dictionary.cast(pa.binary())) % np.uint32(buckets)
        found.append(hashes[features.indices.to_numpy()])
        owners.append(text_of[first])
    owner, bucket = np.concatenate(owners), np.concatenate(found)
    if longest > 1:
        order = np.argsort(owner, kind="stable")
        owner, bucket = owner[order], bucket[order]
    return bucket, np.searchsorted(owner, np.arange(len(texts) + 1))


def _chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts of about CHUNK_BYTES."""
    offsets = _offsets(texts)
    lo = 0
    while lo < len(texts):
        hi = min(max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + CHUNK_BYTES, side="right")) - 1), len(texts))
        yield lo, hi
        lo = hi


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> DataFrame:
    """Rows (bucket, n): how many features of all texts fall into each bucket; buckets without any are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            column = batch.column(0)
            for lo, hi in _chunks(column):
                total += np.bincount(feature_buckets(column[lo:hi], buckets, longest)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return texts.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Gain of every bucket, in thousandths: the logarithm of its smoothed share in the target over that in the corpus.

    The driver gets one row per bucket from each side, `buckets` at most.
    """
    s, t = np.zeros(buckets), np.zeros(buckets)
    for counts, side in ((corpus, s), (target, t)):
        table = counts.toArrow()
        side[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """One row per row of docs: doc_id, n_words, n_features, weight (the floored mean gain of its features, 0 without any)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in _chunks(batch["text"]):
                bucket, cuts = feature_buckets(batch["text"][lo:hi], len(gains), longest)
                sums = np.concatenate([[0], np.cumsum(gains[bucket])])[cuts]
                n = np.diff(cuts)
                # A text of w words has w + (w - 1) + ... features.
                words = n if longest == 1 else np.diff(feature_buckets(batch["text"][lo:hi], len(gains), 1)[1])
                yield pa.RecordBatch.from_arrays([batch["doc_id"][lo:hi], pa.array(words), pa.array(n), pa.array(np.diff(sums) // np.maximum(n, 1))],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> DataFrame:
    """One row per row of docs: doc_id, n_features, weight, score, rank.

    docs and target hold texts in the column text; features are runs of 1 to
    `longest` words.  Of the rows with at least `least_words` words, `percent`
    in a hundred are drawn, highest scores first and smaller doc_ids first
    among equal ones; rank counts them from 1 and is null for the others.  A
    null text counts as empty, a null doc_id hashes as an empty one, repeated
    rows are drawn each on their own, and other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, buckets=buckets, longest=longest), bucket_counts(target, buckets=buckets, longest=longest), buckets)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(key, 1, 8), 16, 10).cast("double")
    luck = F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))
    scored = stored(weigh(docs, gains, longest).withColumn("score", F.col("weight") + luck), "weights")
    open_to_draw = F.col("n_words") >= least_words
    drawn = scored.filter(open_to_draw).count() * percent // 100
    placed = numbered(scored.filter(open_to_draw), [F.col("score").desc(), F.col("doc_id").asc()], "by-score")
    columns = ["doc_id", "n_features", "weight", "score"]
    return placed.select(*columns, F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank")).union(
        scored.filter(~open_to_draw).select(*columns, F.lit(None).cast("long")))
