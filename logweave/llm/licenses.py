"""Licences named in texts: phrases and identifier tags in one pass, tags read as expressions.

An Aho-Corasick automaton finds notice phrases and SPDX tags.  What follows a
tag is read by a shunting-yard parser, in which WITH binds before AND, and AND
before OR.  Only identifiers of the SPDX list, as the packaging library knows
it, count as licences there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
from packaging.licenses import InvalidLicenseExpression, canonicalize_license_expression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further wording that names a licence without one of the phrases above: names, and openings of licence texts.
NOTICES = {
    "permission is hereby granted free of charge to any person": "mit",
    "licensed under the mit": "mit",
    "released under the mit": "mit",
    "mit licence": "mit",
    "licensed under the apache": "apache",
    "apache software license": "apache",
    "apache licence": "apache",
    "gnu gpl": "gpl",
    "gplv2": "gpl",
    "gplv3": "gpl",
    "general public licence": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "gnu lgpl": "lgpl",
    "affero general public license": "agpl",
    "gnu agpl": "agpl",
    "gnu free documentation license": "gfdl",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "2 clause bsd": "bsd",
    "3 clause bsd": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "common development and distribution license": "cddl",
    "boost software license": "bsl",
    "artistic license": "artistic",
    "microsoft public license": "ms-pl",
    "python software foundation license": "psf",
    "postgresql license": "postgresql",
    "zlib license": "zlib",
    "this software is provided as is without any express or implied warranty": "zlib",
    "sil open font license": "ofl",
    "open database license": "odbl",
    "creative commons attribution": "cc-by",
    "creativecommons org licenses by": "cc-by",
    "creative commons zero": "cc0",
    "creativecommons org publicdomain zero": "cc0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
TAG = "spdx license identifier"
# First parts of identifiers that stand for a family of licences; any other identifier is its own label.
FAMILIES = ("mit", "apache", "agpl", "lgpl", "gpl", "gfdl", "bsd", "mpl", "epl", "eupl", "cddl", "bsl", "artistic", "psf", "zlib", "ofl", "odbl", "cc-by", "cc0", "isc")
SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, expression string, score double"

_TAGGED = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_BINDS = {"or": 1, "and": 2, "with": 3}
# A-Z become lower case; other bytes that no word holds become spaces.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of docs, with the columns of SCHEMA.

    Words are runs of letters, digits and characters beyond ASCII.  n_base
    counts every place where a phrase's words stand in a row, and first_word and
    last_word are the smallest and largest word number (from 0) where one
    begins, null without any.  labels adds to base_labels what NOTICES and tags
    name; expression is the first readable tag, in postfix order.  score is 1.0
    for a tag that can be read, else 0.8 for a phrase, 0.5 for a notice, 0.0 for
    nothing.  A null text counts as empty; repeated rows are scanned each; other
    columns are ignored.
    """
    phrases = dict(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        finder = ahocorasick.Automaton()
        for words, label in (NOTICES | {TAG: ""} | phrases).items():
            finder.add_word(f" {words} ", (len(words) + 1, words in phrases, label))
        finder.make_automaton()
        for batch in batches:
            rows = [_scanned(body or b"", finder) for body in batch["text"].to_pylist()]
            columns = [pa.array(c) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[c.cast(t) for c, t in zip(columns, _TYPES)]], _NAMES)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")).mapInArrow(run, SCHEMA)


_NAMES = [part.split(" ")[0] for part in SCHEMA.split(", ")]
_TYPES = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.string(), pa.float64()]


def _scanned(body: bytes, finder) -> tuple:
    words = body.translate(_WORDS).split()
    # One letter per byte, so that the automaton can search it.
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    starts, base, more, tagged = [], set(), set(), False
    for end, (length, is_base, label) in finder.iter(line):
        if is_base:
            starts.append(end - length)
            base.add(label)
        elif label:
            more.add(label)
        else:
            tagged = True
    expression = None
    if tagged:
        for found in _TAGGED.finditer(body):
            postfix = parsed(found[1].decode("utf-8", "replace"))
            if postfix:
                expression = expression or " ".join(postfix)
                more |= families(postfix)
    score = 1.0 if expression else 0.8 if starts else 0.5 if more else 0.0
    first = line.count(" ", 0, min(starts)) if starts else None
    last = first + line.count(" ", min(starts), max(starts)) if starts else None
    return len(words), len(starts), first, last, sorted(base), sorted(base | more), expression, score


@lru_cache(maxsize=10_000)
def listed(identifier: str) -> bool:
    """Whether SPDX lists a licence identifier; a + for later versions may follow it."""
    try:
        canonicalize_license_expression(identifier)
    except InvalidLicenseExpression:
        return False
    return True


def parsed(text: str) -> list[str]:
    """A licence expression in postfix order, lower-cased; as much as can be read from the start of text, else nothing."""
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in re.findall(r"[()]|[A-Za-z0-9.+-]+|\S", text.lower()):
        if operand_next and token == "(":
            waiting.append(token)
        elif operand_next and re.match("[a-z0-9]", token) and token not in _BINDS and (waiting[-1:] == ["with"] or listed(token)):
            out.append(token)
            operand_next = False
        elif not operand_next and token in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif not operand_next and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        else:
            break
    return [] if operand_next or "(" in waiting else out + waiting[::-1]


def families(postfix: list[str]) -> set[str]:
    """Labels of the licences an expression allows or demands; exceptions after WITH name none."""
    stack: list[set[str]] = []
    for token in postfix:
        if token in _BINDS:
            right, left = stack.pop(), stack.pop()
            stack.append(left if token == "with" else left | right)
        else:
            stack.append({next((f for f in FAMILIES if token == f or token.startswith(f + "-")), token)})
    return stack.pop()
