"""Language of a text: the one whose sample text compresses it best.

Every language has a dictionary of raw text.  A text is cut into blocks, each
block is compressed with every dictionary, and the language with the smallest
sum wins.  Blocks keep long texts from becoming their own dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# Most passages per language that a dictionary is made of, and their length in characters.
PASSAGES = 64
PASSAGE_CHARS = 500
BLOCK_BYTES = 2000
# The runner-up must need this share more bytes than the winner for the choice to count as sure.
MARGIN = 0.01


def _letters(text: Column) -> Column:
    """Lower-cased letters with their marks, one space for all that lies between them."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")


@dataclass
class LanguageModel:
    """Raw text per language, the languages with most documents first: they win ties."""
    samples: dict[str, bytes]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for sample in self.samples.values():
            settings = zstandard.ZstdCompressionParameters(
                format=zstandard.FORMAT_ZSTD1_MAGICLESS, strategy=zstandard.STRATEGY_GREEDY, window_log=17, hash_log=16, chain_log=17,
                search_log=4, min_match=4, write_content_size=False, write_checksum=False, write_dict_id=False)
            dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))
        return made


def fit_languages(docs: DataFrame, passages: int = PASSAGES) -> LanguageModel:
    """Sample `passages` documents of every language in docs (text, lang), one passage from each.

    The documents and the place of the passage are chosen by a hash of the
    text.  Rows without language or letters are left out.  The driver gets at
    most `passages` short texts per language.
    """
    letters = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("h"))
    first = Window.partitionBy("lang").orderBy("h")
    place = F.pmod("h", F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1).cast("int") + 1
    passage = letters.select("lang", "h", F.substring("text", place, F.lit(PASSAGE_CHARS)).alias("text"))
    chosen = passage.withColumn("k", F.row_number().over(first)).filter(F.col("k") <= passages)
    texts: dict[str, list[bytes]] = {}
    for lang, text in chosen.orderBy("lang", "h").select("lang", _letters(F.col("text"))).toLocalIterator():
        texts.setdefault(lang, []).append(text.encode())
    sizes = {r.lang: r["count"] for r in letters.groupBy("lang").count().toLocalIterator()}
    return LanguageModel({lang: b" ".join(texts[lang]) for lang in sorted(texts, key=lambda k: (-sizes[k], k))})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """docs with lang_pred, score and sure in place of the text.

    score is the share by which the best language beats the runner-up, from 0
    to 1; sure tells whether that reaches MARGIN.  A null text, a text without
    letters, or any text under a model without languages gives UNKNOWN, 0 and
    false; with one language only, the score is 1.
    """
    others = [c for c in docs.columns if c not in ("text", "lang_pred", "score", "sure")]
    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, compressors = list(model.samples), model.compressors()
        for batch in batches:
            found = [_closest(text or "", names, compressors) for text in batch["text"].to_pylist()]
            lang, score, sure = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in others], pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(sure, pa.bool_())],
                                             [*others, "lang_pred", "score", "sure"])

    return docs.select(*others, _letters(F.col("text")).alias("text")).mapInArrow(run, f"{types}, lang_pred string, score double, sure boolean")


def _closest(text: str, names: list[str], compressors: list[zstandard.ZstdCompressor]) -> tuple[str, float, bool]:
    if not names or not any(c.isalpha() for c in text):
        return UNKNOWN, 0.0, False
    data = text.encode()
    blocks = [data[k : k + BLOCK_BYTES] for k in range(0, len(data), BLOCK_BYTES)]
    sizes = [sum(len(c.compress(b)) for b in blocks) for c in compressors]
    best, *rest = sorted(sizes)
    score = 1 - best / rest[0] if rest else 1.0
    return names[sizes.index(best)], score, score >= MARGIN
