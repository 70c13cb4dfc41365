"""Personal data, licences, benchmark passages, tokens and quality on small made-up texts."""

import itertools
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm import cotraining, personal_data, word_bpe
from logweave.llm.decontamination import contamination
from logweave.llm.licenses import parsed, scan_licenses
from logweave.llm.token_files import read_token_files, token_index, write_token_files
from logweave.llm.word_bpe import encode_and_decode, vocabulary_json


def test_personal_data_positions_and_redaction(documents):
    # Made-up addresses and numbers.
    text = "é𝄞 Ann <a.b@c-d.example.com>, +1 (555) 010-7788; 4111 1111 1111 1111 or 4111111111111112, 10.0.0.256 10.0.0.25 x@y x@y.z%q@r.s"
    docs = documents((1, text), (2, None), (3, ""), (4, "a" * 200_000 + "@"))
    found = personal_data.find_spans(docs, None)
    rows = {r.doc_id: r for r in found.select("doc_id", personal_data.listed(F.col("spans")).alias("s")).collect()}
    expected = [("email", "a.b@c-d.example.com"), ("phone", "+1 (555) 010-7788"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.25 "), ("email", "x@y.z"), ("email", "%q@r.s")]
    assert rows[1].s == ",".join(f"{k}:{text.index(v)}:{text.index(v) + len(v.strip())}" for k, v in expected)
    assert rows[2].s == rows[3].s == rows[4].s == ""
    clean = {r.doc_id: r.text for r in personal_data.redact(found).collect()}
    assert clean[1] == "é𝄞 Ann <<EMAIL>>, <PHONE>; <CARD> or 4111111111111112, 10.0.0.256 <IP> x@y <EMAIL><EMAIL>"
    assert clean[2] is None and clean[3] == ""


def test_personal_data_in_loose_forms(documents):
    """Made-up addresses and numbers; the loose forms are as frequent as the exact ones."""
    rows = []
    for k in range(60):
        rows += [f"Write to ann{k}@site{k}.com or call +1 555 010 {1000 + k}", f"Write to bob{k} at home{k} dot org", f"You can call 555 017 {2000 + k} today",
                 f"Made on 2024-03-{10 + k % 20} 10:00", f"See order {7000000 + k * 977} of that day"]
    docs = documents(*enumerate(rows))
    found = {r.doc_id: r.text for r in personal_data.redact(personal_data.find_spans(docs, personal_data.fit_on(docs))).collect()}
    assert [found[k] for k in range(5)] == ["Write to <EMAIL> or call <PHONE>", "Write to <EMAIL>", "You can call <PHONE> today", rows[3], rows[4]]


def test_licenses(documents):
    rows = scan_licenses(documents((1, "The MIT License, mit license."), (2, "SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0 WITH x"), (3, None))).collect()
    a, b, c = sorted(rows, key=lambda r: r.doc_id)
    assert (a.n_words, a.n_base, a.first_word, a.last_word, a.base_labels, a.score) == (5, 2, 1, 3, ["mit"], 0.8)
    assert (b.n_base, b.labels, b.expression) == (0, ["apache", "gpl", "mit"], "mit apache-2.0 or gpl-2.0 x with and")
    assert (c.n_words, c.n_base, c.first_word, c.labels, c.score) == (0, 0, None, [], 0.0)
    assert parsed("mit or (gpl") == parsed("and mit") == parsed("") == []


def test_contamination_tolerates_changed_words(spark, documents):
    words = [f"w{k}" for k in range(300)]
    item = words[:30]
    changed = ["zz" if k in (6, 15, 24) else w for k, w in enumerate(item)]
    tests = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    docs = documents((1, " ".join(words[100:150] + item).upper()), (2, ", ".join(words[200:] + changed)), (3, " ".join(item[:12] + words[100:200])), (4, None), (5, " ".join(words[30:])))
    found = {r.doc_id: r for r in contamination(docs, tests).collect()}
    assert {k for k, r in found.items() if r.contaminated} == {1, 2}
    assert found[1].item_ids == [7] and found[1].share == 1.0 and found[4].share == 0.0 and len(found) == 5
    assert not any(r.contaminated for r in contamination(docs, tests.limit(0)).collect())


def test_contamination_of_short_items(spark, documents):
    """Every way to repeat three quarters of a short item in runs of two words or more, behind an even and an odd number of words."""
    cases = []
    for n in (8, 10, 12):
        for changed in (c for k in range(n // 4 + 1) for c in itertools.combinations(range(n), k)):
            runs = "".join(" " if k in changed else "x" for k in range(n)).split()
            if sum(len(r) for r in runs if len(r) > 1) >= 0.75 * n:
                cases.append((n, [f"new{k}" if k in changed else f"w{n}x{k}" for k in range(n)]))
    docs = documents(*[(2 * i + odd, " ".join(["before"] * odd + words)) for i, (_, words) in enumerate(cases) for odd in (0, 1)])
    tests = spark.createDataFrame([(n, " ".join(f"w{n}x{k}" for k in range(n))) for n in (8, 10, 12)], "item_id long, text string")
    found = {r.doc_id: r.item_ids for r in contamination(docs, tests).collect()}
    assert found == {2 * i + odd: [n] for i, (n, _) in enumerate(cases) for odd in (0, 1)}


def test_contamination_by_items_of_few_words(spark, documents):
    tests = spark.createDataFrame([(1, "床前明月光,疑是地上霜"), (2, "明日の天気は晴れです"), (3, "one two three four five"), (4, "?!")], "item_id long, text string")
    docs = documents((1, "诗:床前明月光,疑是地上霜。"), (2, "「明日の天気は晴れです」"), (3, "床前明月光"), (4, "zero One two, three four FIVE six"), (5, "one two three four six"), (6, "?!"))
    found = {r.doc_id: (r.item_ids, r.share) for r in contamination(docs, tests).collect()}
    assert found == {1: ([1], 1.0), 2: ([2], 1.0), 3: ([], 0.0), 4: ([3], 1.0), 5: ([], 0.0), 6: ([], 0.0)}


@pytest.fixture()
def odd_texts():
    return ["Hello  Wörld!!! it's 123\n", None, "", "a<|endoftext|>b", "ΑΣ İI \x1cA\x1fb ՘ 漢字 é", "thorinsh " * 2000, "x" * 5000]


def test_tokens_equal_the_library(documents, odd_texts):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in encode_and_decode(documents(*enumerate(odd_texts)), vocabulary_json()).collect():
        ids = reference.encode(odd_texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, reference.decode(ids, skip_special_tokens=False))


def test_tokenizer_keeps_frequent_pieces_when_full(monkeypatch):
    monkeypatch.setattr(word_bpe, "KEPT", 50)
    coder = word_bpe.WordCoder(vocabulary_json())
    texts = [f"often seen, {' '.join(f'rare{k}x{j}' for j in range(60))} often seen," for k in range(4)]
    found = [coder.encode([t]).to_pylist() for t in texts]
    assert found == [word_bpe.WordCoder(vocabulary_json()).encode([t]).to_pylist() for t in texts]
    assert list(coder.pieces)[:2] == ["often", "seen,"] and len(coder.pieces) == 62
    coder.encode(["new"])
    assert list(coder.pieces) == ["often", "seen,", "new"]


def test_words_of_forgotten_pieces_are_not_merged_again(monkeypatch):
    monkeypatch.setattr(word_bpe, "KEPT", 50)
    coder = word_bpe.WordCoder(vocabulary_json(), speculate=False)
    merged, encoded = [], coder._encoded
    monkeypatch.setattr(coder, "_encoded", lambda words: merged.extend(words) or encoded(words))
    text = " ".join(f"{word}{mark}{end}" for word in ("alder", "birch", "cedar", "maple") for mark in ".,;:" for end in ("oak", "elm", "fir", "yew"))
    first, second = coder.encode([text]), coder.encode([text])
    assert first == second == word_bpe.WordCoder(vocabulary_json()).encode([text])
    assert sorted(merged) == sorted({*".,;:", "alder", "birch", "cedar", "maple", "oak", "elm", "fir", "yew"})


def test_token_files_round_trip(spark, documents, odd_texts, scratch):
    docs = documents(*[(k * 7 % 11, t) for k, t in enumerate(odd_texts)])
    write_token_files(docs, vocabulary_json(), scratch + "/ids", 2)
    ids = {r.doc_id: r.ids + [2] for r in encode_and_decode(docs, vocabulary_json(), decode=False).collect()}
    at = 0
    rows = {r.doc_id: r for r in token_index(read_token_files(spark, scratch + "/ids")).collect()}
    for k in sorted(ids):
        assert (rows[k].start, rows[k].n_tokens, rows[k].ids_crc32) == (at, len(ids[k]), zlib.crc32(np.array(ids[k], "<u4").tobytes()))
        at += len(ids[k])


def test_quality_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(4)) == 0
    scored = cotraining.score_documents(docs, cotraining.fit_quality(docs, labels.filter(~held_out)))
    rows = scored.join(labels.filter(held_out), "doc_id").collect()
    good = [r.good for r in rows if r.quality == 1]
    bad = [r.good for r in rows if r.quality == 0]
    assert sum(good) >= 0.95 * len(good) and sum(bad) <= 0.5 * len(bad)


def test_toxic_documents_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(4)) == 0
    known = labels.filter(~held_out)
    scored = cotraining.score_documents(docs, cotraining.fit_quality(docs, known), cotraining.fit_harm(docs, known))
    rows = scored.join(labels.filter(held_out).select("doc_id", F.col("toxic").alias("label")), "doc_id").collect()
    caught = [r.toxic for r in rows if r.label == 1]
    assert sum(caught) >= 0.7 * len(caught)
    assert sum(r.toxic for r in rows if r.label == 0) <= 0.01 * len(rows)


def test_a_word_of_one_copied_text_is_not_telling(spark, documents):
    # Made up: "grub" insults in many toxic texts, "vase" stands in one toxic text that was copied, "tree" in texts of both kinds.
    toxic = [f"w{k} grub{',' * (k % 2)} v{k} Tree" for k in range(40)] + ["one vase on the table"] * 40
    clean = [f"w{k} leaf v{k} tree" for k in range(200)]
    docs = documents(*enumerate([*toxic, *clean, "x1 GRUB! x2 tree", "x1 grubs x2 tree", None, ""]))
    labels = spark.createDataFrame([(k, int(k < len(toxic))) for k in range(len(toxic) + len(clean))], "doc_id long, toxic int")
    harm = cotraining.fit_harm(docs, labels)
    assert b"grub" in harm.words and not {b"vase", b"tree"} & set(harm.words)
    found = {r.doc_id: r.toxic for r in cotraining.score_documents(docs, cotraining.fit_quality(docs, labels, "toxic"), harm).collect()}
    last = len(toxic) + len(clean)
    assert [found[last + k] for k in range(4)] == [True, False, False, False]


def test_quality_without_labels_keeps_everything(spark, documents):
    docs = documents((1, None), (2, "a b"))
    model = cotraining.fit_quality(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    harm = cotraining.fit_harm(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert all(r.good and not r.toxic for r in cotraining.score_documents(docs, model, harm).collect())
