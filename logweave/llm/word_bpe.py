"""Byte-pair encoding with word ends, by speculation and verification.

New words of a batch are first cut greedily into the longest known tokens.  A
sequence is the one merging gives exactly if every adjacent pair of its tokens
is: merging the two tokens' joined text yields these two again.  Those pair
checks run on arrays, each distinct pair once, and only words with a failing
pair are merged step by step.  Words repeat a lot, so a worker keeps what it
has encoded, up to a number of pieces of text; beyond it, those met only once go.
The words in these pieces are kept apart, so a piece that went is soon put together again.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
BATCH_CHARS = 2_000_000
# Most pieces of text, and most words, that a worker keeps from one batch to the next.
KEPT = 400_000


def vocabulary_json(folder: str | None = None) -> str:
    """The tokenizer file's text, from `folder` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def encode_and_decode(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", decode: bool = True, speculate: bool = True) -> DataFrame:
    """One row per row of docs: doc_id, ids array<int>, decoded string.

    ids are those of the vocabulary's tokenizer without added special tokens;
    special tokens spelled out in a text keep their own ids.  decoded joins the
    tokens by single spaces, as this tokenizer has no decoder of its own; it is
    left out with decode=False.  With speculate=False all new words of a batch are
    merged in one call, which gives the same ids.  A null text counts as empty: no ids, and an
    empty decoded text.  Repeated rows are encoded each; other columns are ignored.
    """
    # A worker keeps the broadcast dictionary from task to task, and in it the coder with all it has learnt.
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task on every core, so the library's own threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        kept = shared.value
        coder = kept["coder"] = kept.get("coder") or WordCoder(kept["vocabulary"], speculate)
        for batch in batches:
            for some in _by_size(batch):
                ids = coder.encode([b.decode("utf-8", "replace") if b else "" for b in some["text"].to_pylist()])
                columns = {"doc_id": some["doc_id"], "ids": ids}
                if decode:
                    columns["decoded"] = coder.decode(ids)
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>" + ", decoded string" * decode)


def _by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)) // BATCH_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1), len(size)]
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: printable ones for themselves, the rest from code 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class _Known(defaultdict):
    """Numbers texts in the order they are first asked for, after the given ones, and holds the ids of each."""

    def __init__(self, texts: list[str], flat: np.ndarray, lengths: np.ndarray):
        super().__init__(count(len(texts)).__next__, zip(texts, range(len(texts))))
        self.flat, self.lengths = flat, lengths

    def without_ids(self) -> list[str]:
        return list(islice(reversed(self), len(self) - len(self.lengths)))[::-1]

    def add_ids(self, flat: np.ndarray, lengths: np.ndarray) -> None:
        """The ids of the next texts without any, one after the other, and how many each has."""
        self.flat, self.lengths = np.concatenate([self.flat, flat]), np.concatenate([self.lengths, lengths])

    def ids(self, at: np.ndarray) -> np.ndarray:
        """The ids of the texts with these numbers, one after the other."""
        n = self.lengths[at]
        starts = (np.cumsum(self.lengths) - self.lengths)[at]
        return self.flat[np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(n.sum())]


class WordCoder:
    """Encodes texts with one vocabulary, given as its tokenizer file's text."""

    def __init__(self, vocabulary: str, speculate: bool = True):
        import regex
        from tokenizers import Regex, Tokenizer
        from tokenizers.models import BPE
        from tokenizers.pre_tokenizers import Split, WhitespaceSplit

        self.speculate = speculate
        spec = json.loads(vocabulary)
        self.token_ids: dict[str, int] = spec["model"]["vocab"]
        self.end: str = spec["model"]["end_of_word_suffix"]
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        if speculate:
            # Exact merging, of whole words and of text inside a word.
            self.merge_word = BPE(vocab=self.token_ids, merges=merges, end_of_word_suffix=self.end).tokenize
            self.merge_inside = BPE(vocab=self.token_ids, merges=merges).tokenize
        else:
            # Exact merging of many words in one call.  Each comes once, so the library need not remember any.
            merger = Tokenizer(BPE(vocab=self.token_ids, merges=merges, end_of_word_suffix=self.end, cache_capacity=0))
            merger.pre_tokenizer = WhitespaceSplit()
            self.merge_words = merger.encode_batch_fast
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in (self.token_ids | self.special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.name_array = pa.array(self.names)
        self.ends_word = np.array([name.endswith(self.end) for name in self.names])
        self.longest = max(map(len, self.token_ids))
        # The greatest length of a token that begins with three given letters.
        self.reach: dict[str, int] = {}
        for token in self.token_ids:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 2))
        self.letters = {b: c for b, c in enumerate(_byte_letters())}
        if not all(c in self.token_ids and c + self.end in self.token_ids for c in self.letters.values()):
            raise ValueError("the vocabulary must hold every byte, inside a word and at its end")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words_in = regex.compile(pattern + "|\n").findall
        self.separators = re.compile("[\x1c-\x1f]").search
        # Rarer scripts gain letters with each Unicode version; for them the tokenizer's own tables decide.
        self.rare_script = re.compile("[^\x00-\u0557\u2010-\u205e\u20a0-\u20bf]").search
        self.normalize = Tokenizer.from_str(vocabulary).normalizer.normalize_str
        self.split_words = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.pieces, self.uses = _Known([], np.zeros(0, np.int32), np.zeros(0, np.int64)), np.zeros(0, np.int64)
        self.pairs: dict[int, bool] = {}
        self._forget_words()

    def _forget_words(self) -> None:
        """Keep only the special tokens, and the line break that ends a piece and has no ids."""
        self.words = _Known(["\n", *self.special], np.array(list(self.special.values()), np.int32), np.array([0] + [1] * len(self.special)))

    def _forget_rare(self) -> None:
        """Keep only the pieces used most, at most half of what there is room for, and none used once."""
        most = np.argsort(-self.uses, kind="stable")[: KEPT // 2]
        most = most[self.uses[most] > 1]
        names = list(self.pieces)
        self.pieces = _Known([names[k] for k in most.tolist()], self.pieces.ids(most), self.pieces.lengths[most])
        # Another use within the next period keeps a piece once more.
        self.uses = np.ones(len(most), np.int64)
        # Pairs of tokens are few beside the words they occur in, and costly to check.
        if len(self.pairs) > 4 * KEPT:
            self.pairs = {}

    def _words(self, pieces: list[str]) -> list[str]:
        """The words of all pieces, with a line break after each piece."""
        text = "\n".join([*pieces, ""])
        if "<|" not in text and not self.rare_script(text):
            return self._common_words(text)
        words = []
        for odd, some in groupby(pieces, lambda p: "<|" in p or not p.isascii() and self.rare_script(p) is not None):
            if odd:
                words += [w for piece in some for w in (*self._odd_words(piece), "\n")]
            else:
                words += self._common_words("\n".join([*some, ""]))
        return words

    def _common_words(self, text: str) -> list[str]:
        # The lower-case form of a letter here never depends on its neighbours.
        return self.words_in(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _odd_words(self, piece: str) -> Iterator[str]:
        """The words of a piece that may hold special tokens or letters of rarer scripts."""
        for part in self.split_special(piece):
            if part in self.special:
                yield part
            elif self.rare_script(part):
                yield from (w for w, _ in self.split_words(self.normalize(part)))
            else:
                yield from self._common_words(part)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of every text."""
        if len(self.pieces) > KEPT:
            self._forget_rare()
        if len(self.words) > KEPT:
            self._forget_words()
        # Control characters 28 to 31 separate pieces for split(), but not words.
        found = [text.split() if not self.separators(text) else re.split("[^\\S\x1c-\x1f]+", text) for text in texts]
        at = np.fromiter(map(self.pieces.__getitem__, chain.from_iterable(found)), np.int64)
        ends = np.cumsum([0, *map(len, found)])
        if len(self.pieces) > len(self.uses):
            self._learn(self.pieces.without_ids())
        self.uses += np.bincount(at, minlength=len(self.uses))
        total = np.concatenate([[0], np.cumsum(self.pieces.lengths[at])])
        return pa.ListArray.from_arrays(pa.array(total[ends], pa.int32()), pa.array(self.pieces.ids(at), pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts' tokens joined by single spaces."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self.name_array.take(ids.values))
        return pc.binary_join(tokens, " ")

    def _learn(self, pieces: list[str]) -> None:
        words = np.fromiter(map(self.words.__getitem__, self._words(pieces)), np.int64)
        new = self.words.without_ids()
        if new:
            self.words.add_ids(*self._encoded(new))
        # Line breaks, which have number 0, end the pieces.
        ends = np.cumsum(self.words.lengths[words])[words == 0]
        self.pieces.add_ids(self.words.ids(words), np.diff(ends, prepend=0))
        self.uses = np.concatenate([self.uses, np.zeros(len(pieces), np.int64)])

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and how many each has."""
        spelled = [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.letters) for w in words]
        if not self.speculate:
            ids = np.array(self.merge_words([" ".join(spelled)], add_special_tokens=False)[0].ids, np.int32)
            return ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        guess = [self._longest_match(w) for w in spelled]
        flat = np.array([i for ids in guess for i in ids], np.int64)
        word = np.repeat(np.arange(len(guess)), [len(ids) for ids in guess])
        # A word of one token is checked as that token with nothing after it.
        follows = np.append(word[1:] == word[:-1], False)
        alone = np.bincount(word, minlength=len(guess))[word] == 1
        code = flat * (len(self.names) + 1) + np.where(follows, np.append(flat[1:], 0), len(self.names))
        checked = follows | alone
        distinct, back = np.unique(code[checked], return_inverse=True)
        holds = np.array([self._holds(int(c)) for c in distinct], bool)
        for k in np.unique(word[checked][~holds[back]]):
            guess[k] = [t.id for t in self.merge_word(spelled[k])]
        return np.array([i for ids in guess for i in ids], np.int32), np.array([len(ids) for ids in guess])

    def _longest_match(self, word: str) -> list[int]:
        ids, at, n, known = [], 0, len(word), self.token_ids
        while True:
            last = known.get(word[at:] + self.end) if n - at <= self.longest else None
            if last is not None:
                return [*ids, last]
            stop = min(n - 1, at + self.reach.get(word[at : at + 3], 2))
            while (i := known.get(word[at:stop])) is None:
                stop -= 1
            ids.append(i)
            at = stop

    def _holds(self, code: int) -> bool:
        if code not in self.pairs:
            ids = [i for i in divmod(code, len(self.names) + 1) if i < len(self.names)]
            joined = "".join([self.names[i] for i in ids])
            merged = self.merge_word(joined[: -len(self.end)]) if joined.endswith(self.end) else self.merge_inside(joined)
            self.pairs[code] = [t.id for t in merged] == ids
        return self.pairs[code]
