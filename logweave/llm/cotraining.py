"""Document quality and harm by co-training a content view and a metadata view.

The content classifier sees which letter pairs a text is made of; the metadata
classifier sees language, source, length and layout.  Over some rounds each
labels the unlabelled documents it is sure of for the other to learn from.
Both are then calibrated on held-out labels and combined into one score.

Harmful documents differ from others in single words, which letter pairs hide.
Their content view is which telling words a text holds, learnt from the labels.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.storage import stored

CONTENT = 512
METADATA = 64
ROUNDS = 3
# Most labelled and most unlabelled documents the model is fitted on.
FIT_ROWS = 4000
SURE = 0.98
MOST_EVIDENCE = 5
# Share of good held-out documents that the threshold must keep.
KEEP_GOOD = 0.998
# A telling word has this many harmful documents behind it, which are this share of all that hold it.
TELLING_DOCUMENTS = 5
TELLING_SHARE = 0.9
# Most telling words a model uses, those with most documents first.
TELLING_WORDS = 256

_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


@dataclass
class QualityModel:
    content: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray
    threshold: float

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Probability that each document is good."""
        return _sigmoid(_logits(_evidence((content, metadata), (self.content, self.metadata)), self.combined)).astype(np.float64)


@dataclass
class HarmModel:
    words: list[bytes]
    # Its "good" documents are the harmless ones.
    harmless: QualityModel


def score_documents(docs: DataFrame, model: QualityModel, harm: HarmModel | None = None) -> DataFrame:
    """One row per row of docs: doc_id, score, good, toxic.

    score is the probability of good quality, and good is true from the model's
    threshold on.  toxic is true for the documents that `harm` finds harmful,
    whatever their quality, and false without such a model.  A null text counts as empty, a null language or source as a
    value of its own; repeated rows are scored each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                some = batch.slice(lo, 500)
                content, metadata = _views(some)
                score, toxic = model.score(content, metadata), np.zeros(some.num_rows, bool)
                if harm:
                    toxic = harm.harmless.score(_held_words(some, harm.words), metadata) < harm.harmless.threshold
                yield pa.RecordBatch.from_arrays([some["doc_id"], pa.array(score, pa.float64()), pa.array(score >= model.threshold), pa.array(toxic)],
                                                 ["doc_id", "score", "good", "toxic"])

    return _columns(docs).mapInArrow(run, "doc_id long, score double, good boolean, toxic boolean")


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = FIT_ROWS) -> QualityModel:
    """Fit on up to `rows` labelled and as many unlabelled documents, chosen by a hash of doc_id.

    labels holds doc_id and a label of 0 or 1; null labels count as missing.
    If all labels agree or there are none, also in an empty table, every document is good.
    """
    return _co_trained(*_features(_sample(docs, labels.select("doc_id", F.col(label).alias("label")), rows)))


def fit_harm(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = FIT_ROWS) -> HarmModel | None:
    """Fit on documents chosen as for fit_quality, where a label of 1 means harmful.

    None if no word tells harmful documents from others, as without labels.
    """
    sample = stored(_sample(docs, labels.select("doc_id", (1 - F.col(label)).alias("label")), rows), "harm-sample")
    words = _telling_words(sample.filter("label IS NOT NULL"))
    return HarmModel(words, _co_trained(*_features(sample, words))) if words else None


def _telling_words(labelled: DataFrame) -> list[bytes]:
    """Words of harmful documents (label 0) that others hardly hold.

    A document counts for a word only if it is the first to show the word
    between its two neighbours, so that copies of one text count once.
    """
    words = F.array_remove(F.split(F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                                   r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    shown = F.transform("words", lambda w, k: F.struct(w.alias("word"), F.xxhash64(F.get("words", k - 1), F.lit(0), F.get("words", k + 1)).alias("between")))
    first = (labelled.select("doc_id", "label", words.alias("words")).select("doc_id", "label", F.explode(shown).alias("w"))
             .groupBy("label", "w").agg(F.min("doc_id").alias("doc_id")).select("label", "w.word", "doc_id").distinct())
    counts = first.groupBy("word").agg(F.count_if(F.col("label") == 0).alias("harmful"), F.count("*").alias("n"))
    found = counts.filter((F.col("harmful") >= TELLING_DOCUMENTS) & (F.col("harmful") >= TELLING_SHARE * F.col("n")))
    return [r.word.encode() for r in found.orderBy(F.desc("harmful"), "word").limit(TELLING_WORDS).collect()]


def _sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Up to `rows` labelled and as many unlabelled documents."""
    known = labels.filter("label IS NOT NULL").groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
    ids = docs.select("doc_id").distinct().join(known, "doc_id", "left")
    chosen = [ids.filter(F.col("label").isNotNull() == own).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for own in (True, False)]
    # At most 2 * rows documents, which bounds the broadcast and what the driver gets.
    return _columns(docs.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"), "label")


def _features(sample: DataFrame, words: list[bytes] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Content view, metadata view and labels (-1 if missing) of the sample, by doc_id."""
    found = sample.mapInArrow(partial(_as_rows, words=words), "doc_id long, label int, content binary, metadata binary").toArrow()
    order = np.argsort(found["doc_id"].to_numpy(), kind="stable")
    widths = {"content": CONTENT if words is None else len(words) + 1, "metadata": METADATA}
    content, metadata = (np.frombuffer(b"".join(found[c].to_pylist()), np.float32).reshape(-1, width)[order] for c, width in widths.items())
    return content, metadata, np.array([-1 if v is None else v for v in found["label"].to_pylist()], int)[order]


def _co_trained(content: np.ndarray, metadata: np.ndarray, y: np.ndarray) -> QualityModel:
    labelled = np.flatnonzero(y >= 0)
    held, train = labelled[::4], np.setdiff1d(labelled, labelled[::4])
    if len(np.unique(y[train])) < 2 or len(np.unique(y[held])) < 2:
        return QualityModel(np.zeros(content.shape[1] + 1), np.zeros(METADATA + 1), np.zeros(3), 0.0)
    views, pool = (content, metadata), np.flatnonzero(y < 0)
    taught = [y.astype(float), y.astype(float)]
    weights = [_fit(v[train], y[train]) for v in views]
    for _ in range(ROUNDS if len(pool) else 0):
        for own, other in ((0, 1), (1, 0)):
            p, seen = (_sigmoid(_logits(views[own][some], weights[own])) for some in (pool, held))
            taught[other][pool] = -1
            # A view teaches a label only if it is right where it is as sure of held-out documents;
            # the added cases keep a few lucky ones from proving that.
            for value, sure, proof in ((1, p >= SURE, seen >= SURE), (0, p <= 1 - SURE, seen <= 1 - SURE)):
                if (y[held[proof]] == value).sum() + 1 >= SURE * (proof.sum() + 2):
                    taught[other][pool[sure]] = value
        for k in range(2):
            rows_k = np.concatenate([train, pool[taught[k][pool] >= 0]])
            weights[k] = _fit(views[k][rows_k], taught[k][rows_k], weights[k])
    logits = _evidence(views, weights)
    combined = _fit(logits[held], y[held], penalty=1e-3)
    good = _sigmoid(_logits(logits[held][y[held] == 1], combined))
    # Never above one half: a document more likely good than not is kept.
    threshold = min(0.5, float(np.quantile(good, 1 - KEEP_GOOD)))
    return QualityModel(*weights, combined, threshold)


def _columns(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), "lang", "source", *more)


def _as_rows(batches: Iterator[pa.RecordBatch], words: list[bytes] | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content, metadata = _views(batch)
        if words is not None:
            content = _held_words(batch, words)
        views = [pa.array([row.tobytes() for row in v], pa.binary()) for v in (content, metadata)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], *views], ["doc_id", "label", "content", "metadata"])


def _held_words(batch: pa.RecordBatch, words: list[bytes]) -> np.ndarray:
    """Which of the words each text holds, and in the last column how many."""
    place = {word: k for k, word in enumerate(words)}
    held = np.zeros((batch.num_rows, len(words) + 1), np.float32)
    for k, text in enumerate(batch["text"].to_pylist()):
        found = [place[word] for word in place.keys() & set((text or b"").translate(_PLAIN).split())]
        held[k, found] = 1
        held[k, -1] = np.log1p(len(found))
    return held


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    content = np.zeros((batch.num_rows, CONTENT), np.float32)
    metadata = np.zeros((batch.num_rows, METADATA), np.float32)
    rows = zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), batch["source"].to_pylist())
    for k, (text, lang, source) in enumerate(rows):
        b = np.frombuffer(text or b"", np.uint8).astype(np.int64)
        n = max(len(b), 1)
        pairs = np.bincount((b[:-1] * 31 + b[1:] * 331) % (CONTENT - 2), minlength=CONTENT - 2)
        share = pairs / max(pairs.sum(), 1)
        content[k, :-2] = np.sqrt(share)
        content[k, -2:] = share.max(), -(share[share > 0] * np.log(share[share > 0])).sum() / 7
        letters = np.bincount(b, minlength=256)
        lines, words = letters[10] + 1, letters[10] + letters[32] + 1
        metadata[k, :8] = (np.log1p(n) / 10, np.log1p(lines) / 5, np.log1p(n / lines) / 10, n / words / 10, letters[65:91].sum() / n,
                           letters[33:48].sum() / n, letters[[*range(58, 65), *range(91, 97), *range(123, 127)]].sum() / n, letters[48:58].sum() / n)
        metadata[k, 8:16] = metadata[k, :8] ** 2
        metadata[k, 16 + zlib.crc32(repr(lang).encode()) % 16] = 0.3
        metadata[k, 32 + zlib.crc32(repr(source).encode()) % 32] = 0.3
    return content, metadata


def _evidence(views: Sequence[np.ndarray], weights: Sequence[np.ndarray]) -> np.ndarray:
    """Each view's logit, bounded so that a few extreme documents don't set the scale for all."""
    return np.clip(np.stack([_logits(v, w) for v, w in zip(views, weights)], axis=1), -MOST_EVIDENCE, MOST_EVIDENCE)


def _logits(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray, start: np.ndarray | None = None, penalty: float = 1e-5, steps: int = 200) -> np.ndarray:
    """Logistic regression on standardized features by accelerated gradient descent."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    z = ((x - mean) / spread).astype(np.float32)
    w = np.zeros(x.shape[1] + 1, np.float32)
    if start is not None:
        w[:-1], w[-1] = start[:-1] * spread, start[-1] + start[:-1] @ mean
    # The step fits the curvature: a quarter of the largest eigenvalue, found by power iteration.
    v = np.ones(x.shape[1], np.float32)
    for _ in range(15):
        v = z.T @ (z @ (v / np.linalg.norm(v)))
    rate = 4 / (np.linalg.norm(v) / len(z) + 1)
    ahead = w.copy()
    for k in range(steps):
        error = (_sigmoid(_logits(z, ahead)) - y).astype(np.float32)
        slope = np.append(z.T @ error / len(z) + penalty * ahead[:-1], error.mean())
        new = (ahead - rate * slope).astype(np.float32)
        ahead = new + np.float32(k / (k + 3)) * (new - w)
        w = new
    return np.append(w[:-1] / spread, w[-1] - (w[:-1] / spread) @ mean)
