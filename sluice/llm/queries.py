"""The operators applied to the stored text tables, each with its usual parameters."""

from __future__ import annotations

from functools import cache
from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .centroid_clusters import cluster_vectors
from .decontamination import benchmark_passages
from .exact_topk import nearest_vectors
from .language_id import fit_language_model, identify_languages
from .main_text import extract_main_text
from .packing import pack_documents
from .pseudonyms import pseudonymise
from .similarity_join import link_documents
from .staging import new_folder, stored
from .token_files import read_token_files, write_token_files
from .token_ids import tokenizer_file
from .whitening import whiten
from .window_packing import fill_windows


PSEUDONYM_KEY = "spark.sluice.pseudonymKey"


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret that pseudonyms depend on, from the session's settings.

    Without one it is drawn at random and kept nowhere, so that nobody can undo the
    pseudonyms, and equal values are linked only within what this process writes.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None)
    return key.encode() if key else _random_key()


@cache
def _random_key() -> bytes:
    return token_bytes(32)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sets of three-word shingles are at least 90 % equal, by component."""
    return link_documents(_table(spark, data_dir, "documents"), words=3, percent=90)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to token files, then read back from them."""
    files = write_token_files(_table(spark, data_dir, "documents"), new_folder(spark, "tokens"),
                              tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, stored(files, "token-files"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from learning."""
    docs = _table(spark, data_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)))
    model = fit_language_model(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, up to a fifth of its words edited."""
    return benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal values replaced under the session's key."""
    return pseudonymise(_table(spark, data_dir, "documents").select("doc_id", "text"), pseudonym_key(spark))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of each fiftieth vector."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the four leading principal components, at unit variance."""
    return whiten(_table(spark, data_dir, "embeddings"))


def filled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training windows of at most 2048 tokens."""
    return fill_windows(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster among 16, after three rounds."""
    return cluster_vectors(_table(spark, data_dir, "embeddings"))
