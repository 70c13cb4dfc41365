"""Licence phrases against plain Python on random texts, and tags that name no licence."""

import random
import re

from logweave.llm.licenses import NOTICES, PHRASES, families, parsed, scan_licenses


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({label for _, label in places})


def test_base_phrases_of_random_texts(documents):
    pick = random.Random(3)
    pieces = ["MIT", "License", "license", "apache", "general", "public", "é", "É", "x1", "K", "submit", "\x00", "mit license"]
    texts = ["".join(pick.choice(pieces) + pick.choice([" ", " ", "-", "\n", ", ", "", "_"]) for _ in range(pick.choice((2, 10, 60, 3000)))) for _ in range(300)]
    rows = {r.doc_id: r for r in scan_licenses(documents(*enumerate(texts))).collect()}
    for k, text in enumerate(texts):
        r = rows[k]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text), text


def test_only_listed_identifiers_are_licences(documents):
    assert parsed("see LICENSE file") == parsed("mitre-x") == parsed("MIT OR nothing-known") == []
    assert families(parsed("(MIT OR Zlib) AND GPL-2.0+ WITH Classpath-exception-2.0 */")) == {"mit", "zlib", "gpl"}
    assert families(parsed("bsd-3-clause, and more")) == {"bsd"} and families(parsed("WTFPL")) == {"wtfpl"}
    row = scan_licenses(documents((1, "# SPDX-License-Identifier: see LICENSE file"))).first()
    assert (row.labels, row.expression, row.score) == ([], None, 0.0)


def test_every_notice_is_found(documents):
    notices = list(NOTICES)
    rows = scan_licenses(documents(*enumerate(f"Under {n.upper()}." for n in notices))).collect()
    assert all(NOTICES[notices[r.doc_id]] in r.labels for r in rows)
