"""Data-quality grading: thirteen rules score each record and name the codes that decided it.

A score of 0 marks a QC record (grade ``MetaData``) and beats everything;
otherwise the highest score decides the grade, and the hits with that score,
in rule order, are the reasons. Rules are declared as data (code books) and
compiled once into JVM-side column expressions: no Python runs per row.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config
from ..functions.coords import clean_latitude, clean_longitude
from ..functions.text import scrub_text
from ..sources.tables import null_tokens_to_null
from .lookup import lookup_join

def _map_literal(book: dict) -> Column:
    return F.create_map(*[x for k, v in book.items() for x in (F.lit(k), F.lit(v))])


def book_map(book: dict) -> Column:
    """A code book as one map literal (built from JSON text, folded to a constant by Catalyst)."""
    return F.from_json(F.lit(json.dumps(book)), "map<string,int>")


def book_score(c: Column, book: dict | Column) -> Column:
    """Score of ``c`` in a code book, NULL for unknown codes."""
    m = book if isinstance(book, Column) else book_map(book)
    return F.try_element_at(m, c)


class Rule:
    """One quality rule's outcome for a record: its score (NULL: no hit) and reason text.

    ``reason(top)`` gives the rule's part of the reason list when the record's
    top score is ``top``, or NULL when the rule does not reach it.
    """

    def __init__(self, column: str, code: Column, score: Column):
        self.column, self.code, self.score = column, code, score

    @property
    def low(self) -> Column:
        return self.score

    @property
    def high(self) -> Column:
        return self.score

    def reason(self, top: Column) -> Column:
        return F.when(self.score == top, F.concat(F.lit(self.column + ":"), self.code.cast("string")))


class QACodeRule(Rule):
    """QACode scored piece by piece: split on commas without trimming; unknown pieces skipped.

    Most records carry one code, so the split (an interpreted array function)
    only runs for values that contain a comma.
    """

    def __init__(self, c: Column, book: dict):
        book = book_map(book)
        self.column, self.c, self.book = "QACode", c, book
        single = ~c.contains(",")
        self.single = single
        whole = book_score(c, book)
        scores = F.transform(F.split(c, ",", -1), lambda p: book_score(p, book))
        self._low = F.when(single, whole).otherwise(F.array_min(scores))
        self._high = F.when(single, whole).otherwise(F.array_max(scores))
        self.score = self._high

    @property
    def low(self) -> Column:
        return self._low

    @property
    def high(self) -> Column:
        return self._high

    def reason(self, top: Column) -> Column:
        one = F.when(book_score(self.c, self.book) == top, F.concat(F.lit("QACode:"), self.c))
        pieces = F.filter(F.split(self.c, ",", -1), lambda p: book_score(p, self.book) == top)
        many = F.array_join(F.transform(pieces, lambda p: F.concat(F.lit("QACode:"), p)), "; ")
        return F.when(self.single, one).otherwise(F.nullif(many, F.lit("")))


def rule_qa_codes(c: Column, book: dict | None = None) -> Rule:
    return QACodeRule(c, config.qa_code_book() if book is None else book)


def _rule_if(column: str, cond: Column, code: Column, score: int) -> Rule:
    return Rule(column, code, F.when(F.coalesce(cond, F.lit(False)), F.lit(score)))


def _rule_book(column: str, c: Column, book: dict) -> Rule:
    return Rule(column, c, book_score(c, book))


def rule_station(c: Column, qa_stations: list[str] | None = None,
                 marker: str = config.NONPJ_MARKER) -> Rule:
    """A station code containing the non-project marker, or a QA station, scores 0."""
    qa_stations = config.QA_STATIONS if qa_stations is None else qa_stations
    has_marker = F.coalesce(c.contains(marker), F.lit(False))
    code = F.when(has_marker, F.lit(marker)).otherwise(c)
    return _rule_if("StationCode", has_marker | c.isin(qa_stations), code, 0)


def rule_surrogate(c: Column) -> Rule:
    """A surrogate analyte (QC spike) scores 0."""
    return _rule_if("Analyte", c.rlike("[Ss]urrogate"), c, 0)


def rule_qualifier(qual: Column, result: Column, book: dict | None = None) -> Rule:
    """ND scores 6 with a positive result (1 otherwise); other qualifiers use the book."""
    book = config.RESULT_QUALIFIER_BOOK if book is None else book
    positive = F.coalesce((result > 0) & ~F.isnan(result), F.lit(False))
    score = (F.when(qual == "ND", F.when(positive, F.lit(6)).otherwise(F.lit(1)))
             .otherwise(book_score(qual, book)))
    return Rule("ResultQualCode", qual, score)


def rule_empty_result(result: Column, data_type: T.DataType) -> Rule | None:
    """An empty-text result scores 1; a numeric result column can never be empty."""
    if not isinstance(data_type, T.StringType):
        return None
    return _rule_if("Result", result == "", F.lit(""), 1)


def rule_batch_verification(c: Column, book: dict | None = None) -> Rule:
    """The whole BatchVerification string, commas included, looked up in the batch book."""
    return _rule_book("BatchVerification", c,
                      config.BATCH_VERIFICATION_BOOK if book is None else book)


def rule_latitude(c: Column) -> Rule:
    """The -88 latitude sentinel scores 0."""
    return _rule_if("TargetLatitude", c == config.LATITUDE_SENTINEL, c, 0)


def rule_sample_type(c: Column, qc_types: list[str] | None = None) -> Rule:
    qc_types = config.QC_SAMPLE_TYPES if qc_types is None else qc_types
    return _rule_if("SampleTypeCode", c.isin(qc_types), c, 0)


def rule_placeholder_date(c: Column) -> Rule:
    """Any date in the placeholder year 1950 scores 0."""
    return _rule_if("SampleDate", F.year(c) == config.PLACEHOLDER_YEAR, c, 0)


def rule_matrix(c: Column, qc_matrices: list[str] | None = None) -> Rule:
    qc_matrices = config.QC_MATRICES if qc_matrices is None else qc_matrices
    return _rule_if("MatrixName", c.isin(qc_matrices), c, 0)


def rule_replicate(column: str, c: Column, book: dict | None = None) -> Rule:
    """Replicate number as text: 0 and 1 score 1, 2 to 8 score 0."""
    return _rule_book(column, c.cast("string"), config.REPLICATE_BOOK if book is None else book)


def rule_datum(c: Column) -> Rule:
    """An unknown datum ('NR') scores 3."""
    return _rule_if("Datum", c == config.UNKNOWN_DATUM, c, config.UNKNOWN_DATUM_SCORE)


def quality_rules(df: DataFrame, replicate_rules: bool = False) -> list[Rule]:
    """All rules that apply to ``df``, in evaluation order; absent optional columns are skipped.

    The replicate rules are off by default: the source scores replicate numbers
    as text against numeric columns, so they never fire there.
    """
    types = {f.name: f.dataType for f in df.schema.fields}

    def col(name: str) -> Column:
        return F.col(f"`{name}`")

    result = col("Result") if "Result" in types else F.lit(None).cast("double")
    rules: list[Rule | None] = [
        rule_qa_codes(col("QACode")), rule_station(col("StationCode")),
        rule_surrogate(col("Analyte")), rule_qualifier(col("ResultQualCode"), result),
        rule_empty_result(col("Result"), types["Result"]) if "Result" in types else None,
        rule_batch_verification(col("BatchVerification")) if "BatchVerification" in types else None,
        rule_latitude(col("TargetLatitude")), rule_sample_type(col("SampleTypeCode")),
        rule_placeholder_date(col("SampleDate")), rule_matrix(col("MatrixName")),
    ]
    if replicate_rules:
        rules.append(rule_replicate("CollectionReplicate", col("CollectionReplicate")))
        if "ResultsReplicate" in types:
            rules.append(rule_replicate("ResultsReplicate", col("ResultsReplicate")))
    rules.append(rule_datum(col("Datum")))
    return [r for r in rules if r is not None]


def score_range(rules: list[Rule]) -> tuple[Column, Column]:
    """Lowest and highest score over all hits (NULL when nothing hit); both are plain expressions."""
    return F.least(*[r.low for r in rules]), F.greatest(*[r.high for r in rules])


def grade_label(low: Column, high: Column) -> Column:
    """Grade label: any 0 gives MetaData, else the top score's label; no hits: unknown quality."""
    labels = _map_literal(config.GRADE_LABELS)
    return (F.when(high.isNull(), F.lit(config.NO_HIT_GRADE))
            .when(low == 0, F.lit(config.GRADE_LABELS[0]))
            .otherwise(F.element_at(labels, high)))


def grade_reasons(rules: list[Rule], low: Column, high: Column) -> Column:
    """Top-scoring hits as 'column:code' joined by '; ' in rule order; NULL for MetaData and Passed."""
    text = F.concat_ws("; ", *[r.reason(high) for r in rules])
    return F.when((low > 0) & (high > 1), text)


def clean_records(df: DataFrame) -> DataFrame:
    """Scrub every text column, then parse coordinates (longitudes missing a minus sign are repaired)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    df = scrub_text(df)
    return df.withColumns({
        "TargetLatitude": clean_latitude(F.col("TargetLatitude"), types["TargetLatitude"]),
        "TargetLongitude": clean_longitude(F.col("TargetLongitude"), types["TargetLongitude"]),
    })


def attach_datum(df: DataFrame, datums: DataFrame) -> DataFrame:
    """Add each record's Datum by exact StationCode; no match or a NULL datum gives 'NR'.

    A station listed k times yields k rows per record.
    """
    joined = lookup_join(df, datums.select("StationCode", "Datum"), "StationCode", "StationCode",
                         keep=["Datum"])
    return joined.withColumn("Datum", F.coalesce(F.col("Datum"), F.lit(config.UNKNOWN_DATUM)))


_COMPILED: dict[tuple, tuple[Column, Column, Column, Column]] = {}

# Columns the rules read; their names and types decide which rules apply.
RULE_INPUTS = ("QACode", "StationCode", "Analyte", "ResultQualCode", "Result", "BatchVerification",
               "TargetLatitude", "SampleTypeCode", "SampleDate", "MatrixName",
               "CollectionReplicate", "ResultsReplicate", "Datum")

# Columns without which a record cannot be graded.
REQUIRED_INPUTS = ("QACode", "StationCode", "Analyte", "ResultQualCode", "TargetLatitude",
                   "TargetLongitude", "SampleTypeCode", "SampleDate", "MatrixName")


def compiled_grade(df: DataFrame, replicate_rules: bool = False
                   ) -> tuple[Column, Column, Column, Column]:
    """(low, high, grade label, reasons) expressions for ``df``'s rule inputs.

    The rule expressions depend only on which rule inputs exist and their
    types, so they are built once per process and reused by every job.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    key = (tuple((c, types.get(c)) for c in RULE_INPUTS), replicate_rules)
    if key not in _COMPILED:
        rules = quality_rules(df, replicate_rules)
        low, high = score_range(rules)
        lo, hi = F.col("__low"), F.col("__high")
        _COMPILED[key] = (low, high, grade_label(lo, hi), grade_reasons(rules, lo, hi))
    return _COMPILED[key]


def grade_records(df: DataFrame, replicate_rules: bool = False) -> DataFrame:
    """Add DataQuality and DataQualityIndicator to cleaned records that carry a Datum.

    The score range is computed in its own projection; grade and reasons read
    it, and the reasons are built only for records that need them.
    """
    low, high, label, reasons = compiled_grade(df, replicate_rules)
    ranged = df.withColumns({"__low": low, "__high": high})
    return ranged.withColumns({"DataQuality": label, "DataQualityIndicator": reasons}) \
        .drop("__low", "__high")


def assess_quality(df: DataFrame, datums: DataFrame, replicate_rules: bool = False) -> DataFrame:
    """Null tokens, datum lookup, text scrubbing, coordinate cleaning and grading, without a shuffle.

    Text that stands for a missing value becomes NULL first, so it never hits a rule.
    A missing column that the rules need raises an error before anything runs.
    """
    missing = [c for c in REQUIRED_INPUTS if c not in df.columns]
    if missing:
        raise ValueError(f"records to grade lack the columns: {', '.join(missing)}")
    known = null_tokens_to_null(df)
    return grade_records(clean_records(attach_datum(known, datums)), replicate_rules)


def harmonize_tissue_columns(df: DataFrame) -> DataFrame:
    """Rename tissue's source-specific columns to the names the shared rules use."""
    return df.withColumnsRenamed({"ResQualCode": "ResultQualCode", "Matrix": "MatrixName",
                                  "ResultReplicate": "ResultsReplicate"})


def unknown_qa_codes(df: DataFrame, book: dict | None = None) -> DataFrame:
    """(code, n): QA code pieces missing from the book, counted per occurrence."""
    book = config.qa_code_book() if book is None else book
    pieces = df.select(F.explode(F.split(F.col("QACode"), ",", -1)).alias("code"))
    return (pieces.filter(book_score(F.col("code"), book).isNull())
            .groupBy("code").agg(F.count(F.lit(1)).alias("n")))
