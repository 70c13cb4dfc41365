"""Every operator and pipeline stage on empty tables and on rows with nulls, repeats and extra columns."""

import pytest

import corpus_pipeline
from logweave.llm import queries
from logweave.sources.tables import table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars int, score double, grp string, tokens string, spans string, base_spans int",
    "embeddings": "vec_id long, embedding array<float>, label int, first_id long, bucket string",
    "pages": "page_id long, url string, html string, host string, text string, outline int",
    "benchmark": "item_id long, text string, doc_id long",
    "labels": "doc_id long, quality int, toxic int, label string",
}
PASSAGE = " ".join(f"planted{k}" for k in range(40))
ROWS = {
    # Made-up documents: a benchmark passage, personal data, repeated rows, repeated ids and nulls.
    "documents": [(*row, "x", 1) for row in [
        (1, PASSAGE, "en", "a", 1, 0.5, "x", "y"), (2, "write to ann@example.com or +1 555 010 7788", "en", None, 1, None, None, None),
        (3, "one two three four five six seven", None, "a", None, 0.0, "", ""), (3, "one two three four five six seven", None, "a", None, 0.0, "", ""),
        (4, "one two three four five six seven", "de", "b", 3, 0.0, "", ""), (5, None, None, None, None, None, None, None),
        (6, "", "", "", 0, 0.0, "", ""), (7, "z" * 300_000, "en", "a", 1, 0.0, "", ""), (None, "no id", "en", "a", 5, 0.0, "", ""),
        (None, None, None, None, None, None, None, None)]],
    "embeddings": [(1, [1.0, 0.0], 1, 9, "b"), (1, [1.0, 0.0], 1, 9, "b"), (2, [1.0, 0.01], 1, None, None), (3, None, 1, 1, ""), (4, [None, 1.0], 1, 1, ""),
                   (5, [1.0, 0.0], None, 1, ""), (None, [1.0, 0.0], 1, 1, "")],
    "pages": [(1, "http://a.org/x", "<p>Text", "h", "t", 1), (1, "http://a.org/x", "<p>Text", "h", "t", 1), (2, None, None, None, None, None), (None, "x", "", "", "", 0),
              (3, "http://a.org/" + "y" * 100_000, "<div>" * 3000 + "deep", "", "", 0)],
    "benchmark": [(1, PASSAGE, 1), (1, PASSAGE, 1), (2, None, None), (None, PASSAGE, 3), (3, "", 4)],
    "labels": [(1, 1, 0, "x"), (2, None, None, None), (None, 0, 0, ""), (1, 0, 0, "")],
}
QUERIES = [
    queries.embedding_duplicates, queries.document_personal_data, queries.page_verdicts, queries.document_licenses, queries.page_texts,
    queries.document_contamination, queries.document_tokens, queries.document_token_files, queries.document_duplicates, queries.document_quality,
    queries.document_sample, queries.document_languages, queries.document_manifest]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """A folder of odd tables and one of empty ones."""
    made = {"odd": str(tmp_path_factory.mktemp("odd")), "empty": str(tmp_path_factory.mktemp("empty"))}
    for name, ddl in TABLES.items():
        spark.createDataFrame(ROWS[name], ddl).write.parquet(table_path(made["odd"], name))
        spark.createDataFrame([], ddl).write.parquet(table_path(made["empty"], name))
    return made


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables_give_no_rows(spark, folders, query):
    assert query(spark, folders["empty"]).collect() == []


def test_one_row_per_document_page_or_vector(spark, folders):
    """Operators that judge rows return one for each; those that group by id return one for each id."""
    found = {q.__name__: [r[0] for r in q(spark, folders["odd"]).collect()] for q in QUERIES}
    order = lambda ids: sorted(ids, key=lambda k: (k is not None, k))
    documents, pages = (order(r[0] for r in ROWS[t]) for t in ("documents", "pages"))
    for name in ("document_personal_data", "document_licenses", "document_tokens", "document_token_files", "document_quality",
                 "document_sample", "document_languages", "document_manifest"):
        assert order(found[name]) == documents, name
    for name in ("page_verdicts", "page_texts"):
        assert order(found[name]) == pages, name
    for name in ("document_contamination", "document_duplicates"):
        assert order(found[name]) == [1, 2, 3, 4, 5, 6, 7], name
    assert order(found["embedding_duplicates"]) == [1, 2, 3, 4, 5]


def test_pipeline_on_empty_tables(spark, folders):
    assert corpus_pipeline.run(spark, folders["empty"]).collect() == []


def test_stages_keep_columns_and_clean_documents(spark, folders):
    docs = spark.read.parquet(table_path(folders["odd"], "documents"))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folders["odd"])
        assert result.columns == docs.columns, name
        left[name] = sorted((r.doc_id for r in result.select("doc_id").collect()), key=lambda k: (k is not None, k))
    everything = [None, None, 1, 2, 3, 3, 4, 5, 6, 7]
    assert left == {"quality": everything, "near_duplicates": [None, None, 1, 2, 3, 5, 6, 7],
                    "decontamination": [None, None, 2, 3, 3, 4, 5, 6, 7], "personal_data": everything}


def test_redaction_takes_effect(spark, folders):
    docs = spark.read.parquet(table_path(folders["odd"], "documents"))
    row = dict(corpus_pipeline.STAGES)["personal_data"](spark, docs, folders["odd"]).filter("doc_id = 2").first()
    assert row.text == "write to <EMAIL> or <PHONE>" and row.n_chars == len(row.text)
