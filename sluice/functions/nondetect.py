"""Substitute display values for non-detect (ND) and detected-not-quantified (DNQ) results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config


def has_no_value(result: Column, mdl: Column) -> Column:
    """Result NULL or NaN, or a negative Result with a positive MDL."""
    missing = result.isNull() | F.isnan(result)
    return F.coalesce(missing | ((result < 0) & (mdl > 0)), F.lit(False))


def substitute_nondetects(result: Column, qualifier: Column, mdl: Column) -> Column:
    """struct(value double, note string, nd int) for one result.

    ND with no value shows half the MDL, DNQ with no value shows the MDL; with
    a value both show it. Only ND counts as a non-detect (nd = 1). A NaN
    (stored for a missing number) is shown as NULL, so published files leave
    the cell empty and averages skip it.
    """
    none = has_no_value(result, mdl)
    is_nd = F.coalesce(qualifier == "ND", F.lit(False))
    is_dnq = F.coalesce(qualifier == "DNQ", F.lit(False))
    value = (F.when(is_nd & none, F.lit(0.5) * mdl)
             .when(is_dnq & none, mdl)
             .otherwise(result))
    note = (F.when(is_nd & none, F.lit(config.ND_HALF_MDL_NOTE))
            .when(is_nd, F.lit(config.ND_REPORTED_NOTE))
            .when(is_dnq & none, F.lit(config.DNQ_MDL_NOTE))
            .when(is_dnq, F.lit(config.DNQ_REPORTED_NOTE)))
    nd = F.when(is_nd, F.lit(1)).otherwise(F.lit(0))
    value = F.nanvl(value.cast("double"), F.lit(None).cast("double"))
    return F.struct(value.alias("value"), note.alias("note"), nd.alias("nd"))


def flag_censored(qualifier: Column, codes: tuple[str, ...] = ("ND", "DNQ")) -> Column:
    """True for the censoring qualifiers, false otherwise (also for NULL)."""
    return F.coalesce(qualifier.isin(*codes), F.lit(False))
