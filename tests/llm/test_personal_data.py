"""Base spans against plain Python on random texts, and long lists of contacts."""

import random
import re
import time

from pyspark.sql import functions as F

from logweave.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(map(int, reversed(digits))))
    return total % 10 == 0


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
            "card": lambda: 12 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def plain(text):
    spans = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if holds(kind, m[0])]
    return ",".join(f"{list(PATTERNS)[k]}:{a}:{b}" for a, k, b in sorted(spans))


def test_base_spans_of_random_texts(documents):
    pick = random.Random(5)
    pieces = ["@", ".", "-", " ", "+", "(", ")", "a", "b.c", "é", "𝄞", "1", "25", "255", "256.", "10.0.0.1", "x@y.zz", "4111 1111 1111 1111", "+1 555 010 7788", "\n", "_", "%"]
    rows = ["".join(pick.choices(pieces, k=pick.choice((3, 10, 40, 2000)))) for _ in range(300)]
    found = personal_data.find_spans(documents(*enumerate(rows)), None).select("doc_id", personal_data.listed(F.col("base_spans")).alias("s")).collect()
    assert {r.doc_id: r.s for r in found} == {k: plain(text) for k, text in enumerate(rows)}


def test_many_addresses_in_one_text(documents):
    """Made-up contacts: time grows with their number, and each is found and redacted."""
    n = 30_000
    docs = documents((1, "; ".join(f"name{k}@site{k % 97}.example" for k in range(n))))
    begin = time.time()
    row = personal_data.redact(personal_data.find_spans(docs, None).withColumn("n", F.size("spans"))).first()
    assert row.n == n and row.text == "; ".join(["<EMAIL>"] * n)
    assert time.time() - begin < 30
