"""From raw documents to token ids: a pipeline of stages that each read what the one before kept.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; run() writes
every stage's result as Parquet to the shared checkpoint folder and reads it
again for the next.  All stages but the last return the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import cotraining, personal_data
from logweave.llm.decontamination import contamination
from logweave.llm.near_text import near_duplicates
from logweave.llm.storage import stored
from logweave.llm.word_bpe import encode_and_decode, vocabulary_json
from logweave.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier finds poor or toxic; repeated rows are judged by doc_id, and rows without one stay."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = cotraining.score_documents(docs, cotraining.fit_quality(docs, labels), cotraining.fit_harm(docs, labels))
    rejected = scored.filter("NOT good OR toxic").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents keep the one with the smallest doc_id, and of repeated rows one."""
    copies = near_duplicates(docs).filter("NOT kept").select("doc_id")
    left = docs.join(copies, "doc_id", "left_anti")
    repeated = docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    return left.join(repeated, "doc_id", "left_anti").union(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat a benchmark passage; null texts and rows without a doc_id stay, repeated rows go together."""
    found = contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(found.filter("contaminated").select("doc_id"), "doc_id", "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and set n_chars to the new length; null texts stay null, repeated rows are changed alike."""
    # The row travels in one column, so that no name of its own clashes.
    rows = docs.select(F.struct("*").alias("row"), "text")
    clean = personal_data.redact(personal_data.find_spans(rows, personal_data.fit_on(docs)))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return clean.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every row, repeated ones included, and the text they decode to; a null text has none."""
    return encode_and_decode(docs, vocabulary_json())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
