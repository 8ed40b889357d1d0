"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from riskspark.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps neither repeat the work nor depend on the executors that did
    it, and Spark knows the table's size when it plans a join.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/riskspark/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
