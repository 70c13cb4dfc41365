"""Benchmark passages in training text, found by spaced seeds.

A seed hashes some words of a window and ignores the others, so a passage with
changed words still shares seeds with its benchmark item.  The seeds of all
documents are joined with those of all items; around each hit the words are
then compared one by one.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.storage import stored

# Word offsets that count in a window; the others are ignored.  However the changed words of an item of SPAN
# words or more are spread, if three quarters are repeated, at least one window fits one of these masks.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 4, 5, 6), (0, 1, 3, 6, 7), (0, 1, 2, 3, 4))
# Shorter items have one seed, made of all their words.
SPAN = 8
BROADCAST_SEEDS = 2_000_000


def contamination(docs: DataFrame, tests: DataFrame, least_share: float = 0.75, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per doc_id: contaminated, share, item_ids.

    Words are runs of letters and digits, ignoring case.  share is the greatest
    part of an item's words that the document repeats in place, where a word
    counts if a neighbour is repeated too.  Items of fewer than SPAN words must
    be repeated whole, so that a single word is met wherever it occurs.  item_ids lists, in order, the items
    with at least least_share.  Documents without any such item, with null or
    empty text, or met by an empty benchmark have contaminated false, an empty
    list, and share 0.0 if no seed was met.  Items without words match nothing.
    A least_share under 0.75 may miss items whose share lies below that.  Rows
    that share a doc_id are judged together; rows without one are left out.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).filter("doc_id IS NOT NULL")
    items = stored(tests.select(F.col(item_id).alias("item_id"), _word_hashes(F.col(item_text)).alias("item"))
                   .filter(F.size("item") > 0).distinct(), "benchmark-items")
    # At most SPAN - 1 lengths.
    short = [tuple(range(r.n)) for r in items.select(F.size("item").alias("n")).filter(F.col("n") < SPAN).distinct().collect()]
    item_seeds = _seeds(items.filter(F.size("item") >= SPAN), "item_id", "item", MASKS)
    for mask in short:
        item_seeds = item_seeds.union(_seeds(items.filter(F.size("item") == len(mask)), "item_id", "item", [mask]))
    item_seeds = item_seeds.withColumnRenamed("at", "item_at")
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    hits = stored(
        _seeds(own.select("doc_id", _word_hashes(F.col("text")).alias("words")), "doc_id", "words", sorted({*MASKS, *short}))
        .join(item_seeds, "seed").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct(), "seed-hits")
    words = own.join(hits.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", _word_hashes(F.col("text")).alias("words"))
    equal = F.transform("item", lambda w, k: F.coalesce(F.get("words", F.col("shift") + k) == w, F.lit(False)))
    repeated = F.filter(F.sequence(F.lit(0), F.size("item") - 1), lambda k: F.get("equal", k) & (
        (F.size("item") == 1) | F.coalesce(F.get("equal", k + 1), F.lit(False)) | F.coalesce(F.get("equal", k - 1), F.lit(False))))
    shares = (words.join(hits, "doc_id").join(items, "item_id").select("doc_id", "item_id", F.size("item").alias("n"), equal.alias("equal"), "item")
              .select("doc_id", "item_id", "n", F.explode(repeated).alias("k")).distinct()
              .groupBy("doc_id", "item_id").agg((F.count("*") / F.first("n")).alias("share")))
    found = shares.groupBy("doc_id").agg(
        F.max("share").alias("share"), F.array_sort(F.collect_set(F.when(F.col("share") >= least_share, F.col("item_id")))).alias("item_ids"))
    return own.select("doc_id").distinct().join(found, "doc_id", "left").select(
        "doc_id", F.coalesce(F.size("item_ids") > 0, F.lit(False)).alias("contaminated"), F.coalesce("share", F.lit(0.0)).alias("share"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"))


def _word_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, key: str, words: str, masks: Sequence[tuple[int, ...]]) -> DataFrame:
    """Rows (key, at, seed) for every window and mask.

    Hashing after the words are exploded, not inside the array, lets Spark compile it.
    """
    at = F.col("at")
    seeds = [F.when(at + mask[-1] < F.size(words), F.xxhash64(F.lit(sum(1 << o for o in mask)), *[F.get(words, at + o) for o in mask]))
             for mask in masks]
    return (rows.select(key, words, F.posexplode(words).alias("at", "word")).select(key, "at", F.explode(F.array(*seeds)).alias("seed"))
            .filter("seed IS NOT NULL"))
