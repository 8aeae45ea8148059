"""Text column functions: scrubbing, stripping, matrix names and location codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config

# Characters that would break a one-line-per-row export: tab, carriage return,
# line feed, form feed, vertical tab, pipe and double quote.
SCRUB_CHARS = "\t\r\n\f\x0b|\""

# Whitespace as Python's str.strip() sees it: Unicode white space plus the
# information separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def scrub_text_column(c: Column) -> Column:
    """Replace each scrub character by one space; nothing is trimmed or collapsed."""
    return F.translate(c, SCRUB_CHARS, " " * len(SCRUB_CHARS))


def scrub_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Scrub every string column (or the given ones) in a single projection."""
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = strings if columns is None else strings & set(columns)
    return df.select(*[scrub_text_column(F.col(f"`{c}`")).alias(c) if c in targets
                       else F.col(f"`{c}`") for c in df.columns])


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text and case stay."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def strip_apostrophes(c: Column) -> Column:
    return F.translate(c, "'", "")


def normalize_matrix(c: Column) -> Column:
    """'samplewater' if contained, else 'sediment' if contained (case-sensitive), else unchanged."""
    return (F.when(c.contains("samplewater"), F.lit("samplewater"))
            .when(c.contains("sediment"), F.lit("sediment"))
            .otherwise(c))


def location_code(c: Column) -> Column:
    """First two characters of the first L1BOG..L3BOG match in any case, case kept; else 'NA'."""
    found = F.regexp_extract(c, config.LOCATION_CODE_PATTERN, 1)
    return F.coalesce(F.substring(F.nullif(found, F.lit("")), 1, 2), F.lit("NA"))


def label_analyte_organism(analyte: Column, organism: Column) -> Column:
    """'Analyte (OrganismName)'; NULL when either part is NULL."""
    return F.concat(analyte, F.lit(" ("), organism, F.lit(")"))


def label_result_type(result_type: Column, location: Column) -> Column:
    """Append ' ' + location unless the location is 'NA'."""
    return F.when(location.isNull() | (location == "NA"), result_type) \
        .otherwise(F.concat(result_type, F.lit(" "), location))


def format_timestamp(c: Column) -> Column:
    """ISO text to the second, e.g. 2021-05-04T10:30:00."""
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
