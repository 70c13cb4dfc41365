"""Token ids of a corpus in ORC files, and their summary read back from them.

ORC stores each stripe's integers run-length encoded and keeps row indexes and
a Bloom filter on doc_id, so a reader can take stripes in parallel and skip
those without the documents it wants.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.storage import stored
from logweave.llm.word_bpe import encode_and_decode

SCHEMA = "row long, doc_id long, ids array<int>"
STRIPE_BYTES = 64 << 20


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write every document's ids, closed by end_id, as ORC files under path in ascending doc_id order.

    row rises over the whole set of files in that order.  Rows that share a
    doc_id are ordered by text; a null doc_id comes first; a null text gives
    end_id alone.
    """
    ordered = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (encode_and_decode(ordered, vocabulary, decode=False, speculate=False)
     .select(F.monotonically_increasing_id().alias("row"), "doc_id", F.array_append("ids", F.lit(end_id)).alias("ids"))
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", STRIPE_BYTES).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).orc(path)


def token_index(files: DataFrame) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32.

    start counts the ids of all rows before it.  It comes from one total per
    file and a running sum inside each file.
    """
    rows = stored(files.mapInArrow(_checksums, "row long, doc_id long, n_tokens long, ids_crc32 long"), "token-index")
    file = F.shiftright("row", 33)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(file.alias("file")).agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("file", file).join(totals, "file").select(
        "doc_id", (F.col("earlier") + F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"]
        data = ids.values.to_numpy().astype("<i4", copy=False)
        cuts = ids.offsets.to_numpy()
        sums = [zlib.crc32(data[lo:hi]) for lo, hi in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc_id"], pa.array(np.diff(cuts).astype(np.int64)), pa.array(sums, pa.int64())],
            ["row", "doc_id", "n_tokens", "ids_crc32"])
