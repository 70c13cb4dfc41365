"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweave.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back.

    Later steps then read columns from shared storage: the work behind the
    table runs once, and a lost executor costs no more than a new read.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
