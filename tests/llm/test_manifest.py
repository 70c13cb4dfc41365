"""The manifest's digests and proofs against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from logweave.llm import manifest as M
from logweave.llm import queries
from logweave.sources.tables import table_path

DDL = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree int, path string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, lower=False):
    text = row[4]
    if lower and text is not None:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])


def tree(nodes):
    """The root over nodes, and for each node the (left, right) siblings from the bottom up."""
    paths, groups = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for lo in range(0, len(nodes), 16):
            run = nodes[lo : lo + 16]
            for k in range(len(run)):
                for member in groups[lo + k]:
                    paths[member].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(h(*run))
            merged.append(sum(groups[lo : lo + 16], []))
        nodes, groups = above, merged
    return nodes[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    ordered = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources}
    below = {s: tree([leaf(r) for r in ordered[s]]) for s in sources}
    root, above = tree([below[s][0] for s in sources])
    found = []
    for s, path in zip(sources, above):
        for row, own in zip(ordered[s], below[s][1]):
            siblings = [*own, *path]
            found.append((row[0], leaf(row), below[s][0], root, h(*[left + right for left, right in siblings])))
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17}, {None: 3, "": 1, "é": 300, "z": 1, "Z": 2}, {f"s{k}": 1 + k % 3 for k in range(40)}], ids=str)
def test_proofs_equal_a_plain_tree(spark, tmp_path, sizes):
    rows = [(k * 7 % 1000, s, None if k % 5 == 0 else "en", k, None if k % 11 == 0 else f"Text Ünd {k}", "x", 1, "y") for s, n in sizes.items() for k in range(n)]
    rows += rows[:1] * 40 + [(None, rows[0][1], None, None, "", None, None, None)]
    spark.createDataFrame(rows, DDL).write.parquet(table_path(str(tmp_path), "documents"))
    found = queries.document_manifest(spark, str(tmp_path)).collect()
    # Repeated rows have equal leaves, and their proofs differ by place.
    assert sorted((tuple(r[:5]) for r in found), key=str) == sorted(expected(rows), key=str)
    changed = {leaf(r) for r in rows if r[0] is not None and queries_fold(r[0]) and leaf(r, lower=True) != leaf(r)}
    assert all(r.verified == (r.leaf not in changed) and (r.folded_root == r.root) == r.verified for r in found)


def queries_fold(doc_id):
    import zlib
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_some_requests_descend_alone(spark):
    rows = [(k, "big", "en", k, f"t{k}", "", 0, "") for k in range(600)] + [(k, f"s{k}", "en", k, "t", "", 0, "") for k in range(20)]
    docs = spark.createDataFrame(rows, DDL)
    built = M.build_manifest(docs, M.leaf_digest(M.FIELDS), keep=["doc_id", "source"])
    asked = M.prove(built, built.leaves.filter("doc_id IN (5, 577)")).withColumn("folded", M.folded_root(F.col("leaf"), F.col("path")))
    found = asked.collect()
    assert sorted((r.doc_id, r.source) for r in found) == [(5, "big"), (5, "s5"), (577, "big")]
    assert {r.root for r in found} == {r.folded for r in found} == {expected(rows)[0][3]}
    assert {len(r.path) for r in found} == {2 + 0, 2 + 3}
