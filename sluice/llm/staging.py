"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Later uses read the files, so an executor lost afterwards costs nothing and
    every use sees the same rows.
    """
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_split_count(df: DataFrame) -> int:
    """Partitions to deal rows into when a step needs an explicit number."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
