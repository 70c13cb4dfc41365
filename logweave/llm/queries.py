"""The operators over whole stored tables, as functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import cotraining, language, manifest, personal_data, url_filter
from logweave.llm.decontamination import contamination
from logweave.llm.licenses import scan_licenses
from logweave.llm.near_text import near_duplicates
from logweave.llm.near_vectors import near_vectors
from logweave.llm.page_text import extract_text
from logweave.llm.resampling import resample
from logweave.llm.token_files import read_token_files, token_index, write_token_files
from logweave.llm.word_bpe import encode_and_decode, vocabulary_json
from logweave.session import run_folder
from logweave.sources.tables import table_path

URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
# Words in host names by which the training URLs are labelled, in place of a list of judged sites: gambling, drugs, adult sites, advertising and fraud.
BLOCKED_WORDS = (
    "casino", "casinos", "poker", "slots", "bet", "bets", "betting", "jackpot", "lottery", "pills", "pharmacy", "viagra", "cialis", "steroids",
    "adult", "porn", "sex", "xxx", "escort", "escorts", "ads", "adserver", "tracker", "popunder", "banners", "clicks", "spam", "warez", "torrents", "cracks", "keygen", "payday", "replica")
DOCUMENT_END = 2
# One document in five is kept from learning, or gets a changed text, by a checksum of its id.
FOLDS = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors among those with the same label."""
    return near_vectors(_table(spark, tables_dir, "embeddings"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the exact formats, and all spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_spans(docs, personal_data.fit_on(docs))
    return found.select("doc_id", *[personal_data.count(F.col("base_spans"), k).alias(f"n_{k}") for k in personal_data.KINDS],
                        F.sha2(personal_data.listed(F.col("base_spans")), 256).alias("base_sha256"), personal_data.listed(F.col("spans")).alias("spans"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    model = url_filter.UrlModel.fit(url_filter.labels_from_words(pages, BLOCKED_WORDS))
    return url_filter.filter_urls(pages, URL_RULES, model)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names."""
    found = scan_licenses(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score", "expression")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat benchmark passages, with the items they repeat."""
    return contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = encode_and_decode(_table(spark, tables_dir, "documents"), vocabulary_json())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents as ORC files and index what the files hold."""
    path = run_folder(spark, "token-files")
    write_token_files(_table(spark, tables_dir, "documents"), vocabulary_json(), path, DOCUMENT_END)
    return token_index(read_token_files(spark, path))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it is toxic, learnt from the labelled ones."""
    docs, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return cotraining.score_documents(docs, cotraining.fit_quality(docs, labels), cotraining.fit_harm(docs, labels))


def document_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents that look most like the benchmark, by importance resampling."""
    return resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def _in_first_fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the languages given for four fifths of them."""
    docs = _table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.filter(~_in_first_fold()))
    return language.identify_languages(docs.select("doc_id", F.coalesce(_in_first_fold(), F.lit(False)).alias("held_out"), "text"), model)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document against the manifest's root, a fifth of them after lower-casing their texts."""
    docs = _table(spark, tables_dir, "documents")
    leaf = manifest.leaf_digest(manifest.FIELDS)
    changed = manifest.leaf_digest([F.translate("text", UPPER, LOWER) if c == "text" else c for c in manifest.FIELDS])
    built = manifest.build_manifest(docs, leaf, keep=["doc_id", F.when(_in_first_fold(), changed).otherwise(leaf).alias("seen")])
    proved = manifest.prove(built, built.leaves).withColumn("folded_root", manifest.folded_root(F.col("seen"), F.col("path")))
    return proved.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
