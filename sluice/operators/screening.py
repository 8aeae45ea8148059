"""Row screens applied before publication, written to be null-safe.

Each screen is a named drop condition (true = drop the row). A NULL condition
keeps the row unless the screen says otherwise, which matches how the
published tables have always treated missing values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def missing_number(c: Column) -> Column:
    """NULL or NaN."""
    return c.isNull() | F.isnan(c)


def code_in(c: Column, values: list[str]) -> Column:
    return _true(c.isin(values))


def is_sentinel(c: Column, value: float = config.RESULT_SENTINEL) -> Column:
    return _true(c == value)


def matrix_not_water_or_sediment(c: Column) -> Column:
    """Matrix lacks 'samplewater' and 'sediment' in any case; NULL counts as lacking."""
    return ~_true(c.rlike("(?i)samplewater|sediment"))


def blank_matrix(c: Column) -> Column:
    """Matrix contains 'blank' (case-sensitive)."""
    return _true(c.contains("blank"))


def unusable_result(result: Column, mdl: Column, negative_is_missing: bool = False) -> Column:
    """No result and no usable MDL (missing or negative)."""
    missing = missing_number(result)
    if negative_is_missing:
        missing = missing | _true(result < 0)
    return missing & (missing_number(mdl) | _true(mdl < 0))


def empty_qualified(result: Column, qualifier: Column, qualifiers: list[str],
                    null_qualifier: bool = False) -> Column:
    """No result although the qualifier says there should be one."""
    q = _true(qualifier.isin(qualifiers))
    if null_qualifier:
        q = q | qualifier.isNull()
    return missing_number(result) & q


def any_null(*cols: Column) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | c.isNull()
    return out


def not_first_replicate(*cols: Column) -> Column:
    """Any replicate number other than 1, NULL included."""
    ok = F.lit(True)
    for c in cols:
        ok = ok & _true(c == 1)
    return ~ok


def apply_screens(df: DataFrame, screens: list[tuple[str, Column]]) -> DataFrame:
    """Keep rows that no screen drops; Catalyst fuses the screens into one filter."""
    keep = F.lit(True)
    for _, cond in screens:
        keep = keep & ~_true(cond)
    return df.filter(keep)


def first_screen(screens: list[tuple[str, Column]], kept: str = "kept") -> Column:
    """Name of the first screen that drops the row, or ``kept``."""
    out = None
    for name, cond in screens:
        out = F.when(_true(cond), F.lit(name)) if out is None else out.when(_true(cond), F.lit(name))
    return F.lit(kept) if out is None else out.otherwise(F.lit(kept))


def chemistry_screens(lat: str = "TargetLatitude", lon: str = "TargetLongitude",
                      drop_stations: list[str] | None = None) -> list[tuple[str, Column]]:
    """Export screens for chemistry results, in the order they are charged."""
    drop_stations = config.CHEMISTRY_DROP_STATIONS if drop_stations is None else drop_stations
    c = F.col
    return [
        ("qa_station", code_in(c("StationCode"), drop_stations)),
        ("brk_code", _true(c("QACode") == config.BROKEN_QA_CODE)),
        ("sentinel_result", is_sentinel(c("Result"))),
        ("matrix_not_water_or_sediment", matrix_not_water_or_sediment(c("MatrixName"))),
        ("blank_matrix", blank_matrix(c("MatrixName"))),
        ("unusable_result", unusable_result(c("Result"), c("MDL"))),
        ("empty_qualified", empty_qualified(c("Result"), c("ResultQualCode"), ["=", "NR"])),
        ("missing_date", any_null(c("SampleDate"), c(lat), c(lon))),
        ("not_first_replicate", not_first_replicate(c("CollectionReplicate"), c("ResultsReplicate"))),
    ]


def habitat_screens(drop_stations: list[str] | None = None) -> list[tuple[str, Column]]:
    drop_stations = config.HABITAT_DROP_STATIONS if drop_stations is None else drop_stations
    c = F.col
    return [
        ("qa_station", code_in(c("StationCode"), drop_stations)),
        ("brk_code", _true(c("QACode") == config.BROKEN_QA_CODE)),
        ("empty_qualified", empty_qualified(c("Result"), c("ResultQualCode"), ["=", "NR"],
                                            null_qualifier=True)),
        ("blank_matrix", blank_matrix(c("MatrixName"))),
        ("missing_date", any_null(c("SampleDate"), c("TargetLatitude"), c("TargetLongitude"))),
        ("not_first_replicate", not_first_replicate(c("CollectionReplicate"))),
    ]


def toxicity_screens(drop_stations: list[str] | None = None) -> list[tuple[str, Column]]:
    drop_stations = config.TOXICITY_DROP_STATIONS if drop_stations is None else drop_stations
    c = F.col
    return [
        ("qa_station", code_in(c("StationCode"), drop_stations)),
        ("field_duplicate", _true(c("SampleTypeCode") == config.DUPLICATE_SAMPLE_TYPE)),
        ("sentinel_result", is_sentinel(c("Mean"))),
        ("blank_matrix", blank_matrix(c("MatrixName"))),
        ("missing_date", c("SampleDate").isNull() | missing_number(c("TargetLatitude"))
         | missing_number(c("TargetLongitude"))),
        ("not_first_replicate", not_first_replicate(c("CollectionReplicate"), c("LabReplicate"))),
    ]


def tissue_screens() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("grade", code_in(c("DataQuality"), config.DENIED_GRADES)),
        ("not_first_replicate", not_first_replicate(c("CollectionReplicate"), c("CompositeReplicate"),
                                                    c("ResultsReplicate"))),
        ("unusable_result", unusable_result(c("Result"), c("MDL"), negative_is_missing=True)),
        ("empty_qualified", empty_qualified(c("Result"), c("ResultQualCode"), ["=", "NR"])),
        ("missing_date", c("SampleDate").isNull()),
        ("dry_weight", code_in(c("Unit"), config.DRY_WEIGHT_UNITS)),
        ("no_fish_kind", ~_true(c("NumberFishperComp") >= 1)),
    ]
