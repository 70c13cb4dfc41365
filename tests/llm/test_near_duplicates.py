"""Near-duplicate texts and vectors against comparison of all pairs."""

import random

import numpy as np
import pytest

from logweave.llm import near_text
from logweave.llm.components import connected_components
from logweave.llm.near_text import near_duplicates
from logweave.llm.near_vectors import near_vectors


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(ids, linked):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def made_up_texts():
    """Edited copies of a few texts, so that many pairs lie near the threshold."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    rows = []
    for _ in range(6):
        base = [word() for _ in range(120)]
        for edits in (0, 0, 1, 2, 3, 4, 5, 7, 9):
            text = list(base)
            for _ in range(edits):
                text[rng.randrange(len(text))] = word()
            rows.append(" ".join(text))
    rng.shuffle(rows)
    return [*enumerate(rows), (900, None), (901, ""), (902, " \t\n"), (903, "Two words"), (904, "two  WORDS"), (905, "x " * 30_000)]


@pytest.mark.parametrize("block", [2000, 8])
def test_texts_match_all_pairs(spark, documents, monkeypatch, block):
    monkeypatch.setattr(near_text, "BLOCK_TEXTS", block)
    rows = made_up_texts()
    sets = {k: shingles(t) for k, t in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, linked)
    found = {r.doc_id: r for r in near_duplicates(documents(*rows, rows[0])).collect()}
    assert {k: r.component_id for k, r in found.items()} == expected
    assert {k: r.n_shingles for k, r in found.items()} == {k: len(s) for k, s in sets.items()}
    assert all(r.kept == (k == expected[k]) for k, r in found.items())


def test_large_nodes_branch_without_losing_links(documents, monkeypatch):
    rows = made_up_texts()
    expected = {r.doc_id: r.component_id for r in near_duplicates(documents(*rows)).collect()}
    monkeypatch.setattr(near_text, "NODE_TEXTS", 4)
    assert {r.doc_id: r.component_id for r in near_duplicates(documents(*rows)).collect()} == expected


def test_groups_of_near_copies_do_not_multiply(documents, monkeypatch):
    """Edited copies of one made-up text, more than a node may hold, on both sides of the threshold."""
    rng = random.Random(5)
    base = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(120)]
    rows = []
    for k in range(600):
        text = list(base)
        for place in rng.sample(range(120), k % 7):
            text[place] = f"{k}x{place}"
        rows.append((k, " ".join(text)))
    sets = {k: shingles(t) for k, t in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    branched = []

    def stored(df, name):
        out = near_text_stored(df, name)
        if name == "branched-nodes":
            branched.append(out.count())
        return out

    near_text_stored = near_text.stored
    monkeypatch.setattr(near_text, "stored", stored)
    monkeypatch.setattr(near_text, "NODE_TEXTS", 50)
    monkeypatch.setattr(near_text, "BLOCK_TEXTS", 100)
    assert {r.doc_id: r.component_id for r in near_duplicates(documents(*rows)).collect()} == smallest_reachable(sets, linked)
    assert branched and max(branched) < 2 * near_text.TREES * len(rows)


def test_no_texts(documents):
    assert near_duplicates(documents()).collect() == []


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(20, 24))
    x = np.concatenate([b + rng.normal(scale=s, size=(8, 24)) for b in base for s in (0.05, 0.15)])
    rows = [(k, v.tolist(), int(k) % 2) for k, v in enumerate(x)]
    rows += [(1000, rows[0][1], 0), (1001, None, 0), (1002, [0.0] * 24, 0), (1003, rows[0][1], None), (1004, [float("nan")] * 24, 0), (1005, [], 1)]
    sound = {k: (np.array(v) / np.linalg.norm(v), l) for k, v, l in rows if k < 1001}
    linked = [(a, b) for a in sound for b in sound if a < b and sound[a][1] == sound[b][1] and sound[a][0] @ sound[b][0] >= 0.98]
    expected = smallest_reachable([r[0] for r in rows], linked)
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(linked) > 100
    assert {k: r.n_links for k, r in found.items()} == {k: sum(k in pair for pair in linked) for k in expected}
    assert {k: r.component_id for k, r in found.items()} == expected


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(70, 71), (71, 70), (80, 80)], "a long, b long")
    found = dict(connected_components(chain).collect())
    assert found == {k: 0 for k in range(61)} | {70: 70, 71: 70}
