"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
ORDERS = (2, 3)
BUCKET_BITS = 16

_BLOCK = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities per n-gram bucket (rows) and language (columns), and log-priors."""

    languages: list[str]
    log_probability: np.ndarray
    log_prior: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language of the whole text and its posterior probability."""
        codes = letters(text)
        if not self.languages or not (codes != 32).any():
            return UNDETERMINED, 0.0
        total = self.log_prior.copy()
        for buckets in ngram_buckets(codes):
            total += self.log_probability.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(np.minimum(total - total[best], 0)).sum())


@cache
def _folded() -> np.ndarray:
    """Each code point's lower-case letter; 32 for all that are no letters."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def letters(text: str | None) -> np.ndarray:
    """The text's letters in lower case, each other character as a space, spaces around."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), dtype=np.uint32)
    return np.concatenate([[32], _folded()[codes], [32]]).astype(np.uint32)


def ngram_buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of the orders used, in blocks of a bounded size."""
    for order in ORDERS:
        for at in range(0, len(codes) - order + 1, _BLOCK):
            block = codes[at:at + _BLOCK + order - 1]
            h = np.full(len(block) - order + 1, order, dtype=np.uint32)
            for i in range(order):
                h = (h ^ block[i:len(block) - order + 1 + i]) * np.uint32(0x9E3779B1)
                h ^= h >> np.uint32(15)
            yield h >> np.uint32(32 - BUCKET_BITS)


def fit_language_model(docs: DataFrame, per_language: int = 4000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from labelled rows of ``docs`` (doc_id, text, lang) with a text.

    About ``per_language`` documents of each language are read, chosen by a hash of
    doc_id, and all of those of a language that has fewer. That bounds the work
    whatever the size of ``docs``; the model grows with the number of languages.
    """
    labelled = docs.where("text is not null and lang is not null")
    sizes = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.empty((0, 0), dtype=np.float32), np.empty(0))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, per_language / sizes[lang])])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.where(chance < share[F.col("lang")]).select("text", "lang")
    order = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, dtype=np.int64))
                for buckets in ngram_buckets(letters(text)):
                    own += np.bincount(buckets, minlength=len(own))
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(counts), pa.string()),
                                          "counts": pa.array([c.tobytes() for c in counts.values()], pa.binary())})

    totals = np.full((1 << BUCKET_BITS, len(languages)), smoothing)
    # The sample is bounded, and so are eight tasks' counts per language.
    for lang, counts in sample.repartition(8).mapInArrow(count, "lang string, counts binary").toLocalIterator():
        totals[:, order[lang]] += np.frombuffer(counts, dtype=np.int64)
    prior = np.log(np.array([sizes[lang] for lang in languages]) / sum(sizes.values()))
    return LanguageModel(languages, np.log(totals / totals.sum(axis=0)).astype(np.float32), prior)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` plus ``lang_pred`` and ``score``, the posterior probability.

    The prediction reads the whole ``text`` and nothing else. It is ``und`` with
    score 0 for a null text, one without a letter, or a model that learned no
    language. Columns of those names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score", "__predicted")]
    return (docs.select(*kept, predict.asNondeterministic()("text").alias("__predicted"))
            .select(*kept, "__predicted.lang_pred", "__predicted.score"))
