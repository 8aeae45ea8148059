"""A training corpus from raw documents: five stages, each over all that the one before kept.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last return the columns they were given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.decontamination import without_benchmark
from sluice.llm.key_filter import may_hold
from sluice.llm.language_id import UNDETERMINED, fit_language_model, identify_languages
from sluice.llm.packing import pack_documents
from sluice.llm.pseudonyms import pseudonymise
from sluice.llm.queries import pseudonym_key
from sluice.llm.similarity_join import link_documents
from sluice.llm.staging import stored
from sluice.llm.token_ids import tokenizer_file

#: A document whose best language is less probable than this is rejected.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in one of the corpus's languages; texts without a letter go."""
    judged = identify_languages(docs, fit_language_model(docs))
    return judged.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Near copies have sets of five-word shingles that are at least 80 % equal. Rows
    are told apart by id and text together, so different texts stay whether their ids
    are equal or missing, and of equal rows one stays. Of near copies, one without an
    id stays only if none has one. Texts without a word are no copies of each other.
    """
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = link_documents(keyed.select(F.col("__row").alias("doc_id"), "text"), words=5, percent=80)
    rows = (groups.where("n_shingles > 0").groupBy(F.col("doc_id").alias("__row"), "component_id")
            .agg(F.count("*").alias("times")).join(keyed.select("__row", "doc_id").distinct(), "__row"))
    first = rows.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first"))
    # Rows that go, and those that stay once of several times. All others stay where they are.
    judged = stored(rows.join(first, "component_id")
                    .select("__row", (F.col("__row") == F.col("first.__row")).alias("stays"), "times")
                    .where("not stays or times > 1"), "near-copies")
    concerned = may_hold(judged.select("__row"))(F.col("__row"))
    told = keyed.where(concerned).join(judged, "__row", "left")
    return (keyed.where(~concerned).select(docs.columns)
            .union(told.where("stays is null").select(docs.columns))
            .union(told.where("stays").dropDuplicates(["__row"]).select(docs.columns)))


def no_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no item of the benchmark table."""
    return without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def private_values_replaced(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep all documents, with pseudonyms for personal values in their texts."""
    return (pseudonymise(docs, pseudonym_key(spark)).withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("benchmark", no_benchmark_items),
    ("personal data", private_values_replaced),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
