"""Readers for the raw extracts and lookup tables, stored as Parquet, CSV or JDBC."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config
from ..schemas import TABLES
from .csv_records import csv_records

#: Takes a field that a record has beyond its file's columns.
_BEYOND = "__beyond"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one stored table with its declared schema (no inference).

    Filters and projections applied later reach the Parquet scan.
    """
    schema = TABLES.get(name) if schema is None else schema
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A small table stored as one Parquet row group is read by a single task;
    redistributing it round-robin lets every core grade its share. Large
    inputs already arrive in many splits and are left untouched, so this
    never adds a shuffle of a big table.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def _stored(spark: SparkSession, path: str):
    """The file system that holds a path or URI, and the path in its terms."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path or URI is a folder rather than a single file."""
    files, place = _stored(spark, path)
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def stored_schema(spark: SparkSession, data_dir: str, name: str) -> T.StructType:
    """Schema found in the file footers, without reading any rows."""
    path = table_path(data_dir, name)
    files, place = _stored(spark, path)
    return spark.read.parquet(path).schema if files.exists(place) else T.StructType([])


def null_tokens_to_null(df: DataFrame, tokens: list[str] | None = None,
                        columns: list[str] | None = None) -> DataFrame:
    """Turn string values equal to a null token into SQL NULL ('None' stays text)."""
    tokens = config.NULL_TOKENS if tokens is None else tokens
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = string_cols if columns is None else string_cols & set(columns)
    return df.select(*[
        F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c) if c in targets
        else F.col(f"`{c}`") for c in df.columns])


def read_value(text: Column, kind: T.DataType) -> Column:
    """Text as a value of ``kind``; NULL where it is none. Whole numbers may be written like 3.0."""
    if isinstance(kind, (T.IntegerType, T.LongType)):
        decimal = text.try_cast("decimal(38,6)")
        return F.coalesce(text.try_cast(kind), F.when(decimal == F.floor(decimal), decimal).try_cast(kind))
    return text.try_cast(kind)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             tokens: list[str] | None = None) -> DataFrame:
    """Read headed CSV files, with the columns that their header names.

    Columns of ``schema`` come first and get its types: a value that can't be read
    becomes NULL and its row stays, and a column that the files lack is NULL. All
    other columns follow as text. A field equal to a null token is NULL; other text
    is as delivered, with line breaks, quotes, backslashes and outer white space.
    Files in one folder whose headers differ raise an error instead of shifting
    columns. A field may span lines; a large file is read by many tasks all the same.
    """
    options = {"multiLine": "true", "lineSep": "\n", "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    names = spark.read.options(header=True, **options).csv(path).columns
    columns = T.StructType([T.StructField(c, T.StringType()) for c in [*names, _BEYOND]])
    rows = csv_records(spark, path).withColumn("row", F.from_csv("record", columns.toDDL(), options))
    found = F.array(*[F.lower(F.col("row")[c]) for c in columns.names])
    expected = F.array(*[F.lit(c.lower()) for c in names], F.lit(None).cast("string"))
    rows = rows.where(F.when(~F.col("is_header"), True).when(found == expected, False).otherwise(
        F.raise_error(F.concat(F.lit("A CSV header does not conform to the first file's: "), "record")).cast("boolean")))
    raw = null_tokens_to_null(rows.select("row.*").drop(_BEYOND), tokens)
    if schema is None:
        return raw
    known = [(read_value(F.col(f"`{f.name}`"), f.dataType) if f.name in raw.columns
              else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    return raw.select(*known, *[F.col(f"`{c}`") for c in raw.columns if c not in schema.fieldNames()])


def scan_jdbc(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
              where: Column | None = None, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Read a relational table; projection and predicate are pushed to the database.

    With ``partition_column`` the read is split into ``num_partitions`` parallel
    range queries instead of a single connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions or 8))
    df = reader.load()
    if columns is not None:
        df = df.select(*columns)
    if where is not None:
        df = df.filter(where)
    return df
