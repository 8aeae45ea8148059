"""Fish tissue averaging: composite sets, annual composites and individual-fish estimators.

Individual fish are summarised by one aggregation per group that yields the
plain mean, the mean of fish of legal size, the least-squares line of result
on length and its p-value. The length-adjusted mean needs no per-row pass:
residuals of a least-squares fit sum to zero, so the mean of the adjusted
results is the line's value at the standard length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.nondetect import substitute_nondetects
from ..functions.stats import slope_p_value
from ..functions.text import label_result_type, location_code
from .screening import apply_screens, tissue_screens

BASE_KEYS = [
    "StationCode", "StationName", "CommonName", "FinalID", "TissueName", "TissuePrep",
    "DWC_AnalyteWFraction", "Unit", "SampleYear", "ProgramName", "ParentProjectName",
    "ProjectCode", "ProjectName", "TargetLatitude", "TargetLongitude", "Datum",
]
INDIVIDUAL_KEYS = BASE_KEYS + ["LocationCodeBOG"]
SET_KEYS = BASE_KEYS + ["NumberFishperComp", "MDL", "TLAvgLength_mm", "TissueResultRowID",
                        "LocationCodeBOG"]


def screen_tissue(graded: DataFrame) -> DataFrame:
    """Screen graded tissue rows, substitute non-detects and label individual or composite samples.

    Rows with no fish count, or a count below one, belong to neither kind and are dropped.
    """
    df = apply_screens(graded, tissue_screens())
    nd = substitute_nondetects(F.col("Result"), F.col("ResultQualCode"), F.col("MDL"))
    fish = F.col("NumberFishperComp")
    return df.withColumns({
        "TissuePrep": F.coalesce(F.col("TissuePrep"), F.lit("None")),
        "SampleYear": F.year("SampleDate"),
        "ResultDisplay": nd["value"],
        "DisplayText": nd["note"],
        "ND": nd["nd"],
        "LocationCodeBOG": location_code(F.col("CompositeCompositeID")),
        "CompositeIndividual": F.when(fish == 1, F.lit("Individual"))
                                .when(fish > 1, F.lit("Composite")),
    })


def _nonnull_keys(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"`{k}`").isNotNull()
    return cond


def average_composite_sets(composites: DataFrame) -> DataFrame:
    """Per composite set: mean substituted result, latest date, ND and result counts.

    Sets with a NULL in any set key are left out, as the published averages always did.
    """
    return (composites.filter(_nonnull_keys(SET_KEYS))
            .groupBy(*SET_KEYS)
            .agg(F.avg("ResultDisplay").alias("Result"), F.max("SampleDate").alias("LatestDate"),
                 F.sum("ND").cast("long").alias("ND_in_Set"),
                 F.count("ResultDisplay").alias("N_in_Set")))


def average_composites_annual(sets: DataFrame) -> DataFrame:
    """Unweighted mean of set means per station, species, analyte, year and project.

    NULL key values form their own group (grouping keeps NULLs).
    """
    return (sets.groupBy(*BASE_KEYS)
            .agg(F.avg("Result").alias("Result"), F.avg("TLAvgLength_mm").alias("TLAvgLength_mm"),
                 F.sum("N_in_Set").cast("long").alias("N_in_Avg"),
                 F.sum("ND_in_Set").cast("long").alias("ND_in_Avg"),
                 F.max("LatestDate").alias("LatestDate"))
            .withColumns({"ResultType": F.lit(config.COMPOSITES_LABEL),
                          "LocationCode": F.lit("NA")}))


def _two_se(y: Column) -> Column:
    n = F.count(y)
    return F.when(n >= 2, F.lit(2.0) * F.stddev_samp(y) / F.sqrt(n))


def individual_group_stats(individuals: DataFrame, keys: list[str] | None = None,
                           x: str = "TLAvgLength_mm", y: str = "ResultDisplay",
                           standard_length: float = config.STANDARD_LENGTH_MM,
                           min_length: float = config.MIN_LEGAL_LENGTH_MM) -> DataFrame:
    """One aggregation per individual-fish group: summary statistics and the length line.

    The line is fitted over the fish with a length. It is NULL when those are
    fewer than two, all of one length, or one of them has no result. The p-value
    is NULL also for fewer than three of them or constant results (r^2 would be
    meaningless).
    """
    keys = INDIVIDUAL_KEYS if keys is None else keys
    xc, yc = F.col(x), F.col(y)
    big = xc >= min_length
    measured = F.when(xc.isNotNull(), yc)
    agg = individuals.groupBy(*keys).agg(
        F.count(yc).alias("n"),
        F.sum("ND").cast("long").alias("nd"),
        F.avg(yc).alias("mean_y"),
        _two_se(yc).alias("two_se"),
        F.avg(xc).alias("mean_length"),
        F.max("SampleDate").alias("latest"),
        F.max(xc).alias("max_x"),
        F.count(F.when(big, yc)).alias("n_305"),
        F.avg(F.when(big, yc)).alias("mean_305"),
        _two_se(F.when(big, yc)).alias("two_se_305"),
        F.min(xc).alias("__min_x"), F.min(measured).alias("__min_y"),
        F.max(measured).alias("__max_y"), F.count(xc).alias("__m"), F.count(measured).alias("__n_y"),
        F.regr_slope(yc, xc).alias("__slope"), F.regr_intercept(yc, xc).alias("__intercept"),
        F.regr_r2(yc, xc).alias("__r2"), F.regr_syy(yc, xc).alias("__syy"),
    )
    m = F.col("__m")
    fitted = (F.col("__n_y") == m) & (m >= 2) & (F.col("__min_x") < F.col("max_x"))
    slope = F.when(fitted, F.col("__slope"))
    intercept = F.when(fitted, F.col("__intercept"))
    pred = intercept + F.lit(standard_length) * slope
    p_ok = fitted & (m >= 3) & (F.col("__min_y") < F.col("__max_y"))
    # 1 - r^2 is clamped at 0: an exact line can round r^2 to just above 1. Two fish always
    # lie on their line, so their error is exactly 0 rather than rounding noise.
    unexplained = F.greatest(F.lit(1.0) - F.col("__r2"), F.lit(0.0))
    se = F.when((m == 2) | (F.col("__min_y") == F.col("__max_y")), F.lit(0.0)).otherwise(
        F.sqrt(F.col("__syy") * unexplained / (m * (m - 1))))
    out = agg.withColumns({
        "slope": slope, "intercept": intercept, "pred_350": pred,
        "p_value": F.when(p_ok, slope_p_value(F.col("__r2"), m)),
        "adj_mean": pred, "adj_se": F.when(fitted, se),
    })
    return out.drop("__min_x", "__min_y", "__max_y", "__m", "__n_y", "__slope", "__intercept",
                    "__r2", "__syy")


def choose_estimator(stats: DataFrame, species: list[str] | None = None,
                     analytes: list[str] | None = None) -> DataFrame:
    """Pick the published estimate per group: adjusted, legal-size or plain mean, with its label.

    Eligible groups (mercury in bass) take the 350 mm length-adjusted mean when
    the slope is significant with at least seven fish, else the mean of fish
    of at least 305 mm when there are any; every other group takes the mean.
    """
    species = config.LENGTH_ADJUST_SPECIES if species is None else species
    analytes = config.LENGTH_ADJUST_ANALYTES if analytes is None else analytes
    eligible = F.coalesce(F.col("CommonName").isin(species)
                          & F.col("DWC_AnalyteWFraction").isin(analytes), F.lit(False))
    adjusted = eligible & F.coalesce((F.col("p_value") <= config.SIGNIFICANCE_LEVEL)
                                     & (F.col("n") >= config.MIN_FISH_FOR_ADJUSTMENT), F.lit(False))
    above = eligible & F.coalesce(F.col("max_x") >= config.MIN_LEGAL_LENGTH_MM, F.lit(False))

    def pick(a, b, c) -> Column:
        return F.when(adjusted, a).when(above, b).otherwise(c)

    return stats.withColumns({
        "chosen": pick(F.lit(config.ADJUSTED_LABEL), F.lit(config.ABOVE_LENGTH_LABEL),
                       F.lit(config.INDIVIDUALS_LABEL)),
        "Result": pick(F.col("adj_mean"), F.col("mean_305"), F.col("mean_y")),
        "N_in_Avg": pick(F.col("n"), F.col("n_305"), F.col("n")).cast("long"),
        "TLAvgLength_mm": pick(F.lit(config.STANDARD_LENGTH_MM), F.col("mean_length"),
                               F.col("mean_length")),
    })


def individual_averages(stats: DataFrame) -> DataFrame:
    """Published rows for individual-fish groups, in the shape of the composite averages."""
    chosen = choose_estimator(stats)
    return chosen.select(
        *BASE_KEYS, "Result", "TLAvgLength_mm", "N_in_Avg",
        F.col("nd").alias("ND_in_Avg"), F.col("latest").alias("LatestDate"),
        label_result_type(F.col("chosen"), F.col("LocationCodeBOG")).alias("ResultType"),
        F.col("LocationCodeBOG").alias("LocationCode"))


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Scale, round half to even, scale back: 1.015 gives 1.01 (its binary value is below the tie)."""
    scale = 10.0 ** digits
    return F.rint(c * scale) / scale


def length_adjusted_rows(individuals: DataFrame, stats: DataFrame,
                         keys: list[str] | None = None, x: str = "TLAvgLength_mm",
                         y: str = "ResultDisplay",
                         standard_length: float = config.STANDARD_LENGTH_MM) -> DataFrame:
    """Each fish with its residual from its group's line and its result adjusted to 350 mm.

    The group fits join back on the group keys with NULL-safe equality, one
    fit per group, so no row is multiplied.
    """
    keys = INDIVIDUAL_KEYS if keys is None else keys
    fits = stats.select(*[F.col(f"`{k}`").alias(f"__g{i}") for i, k in enumerate(keys)],
                        F.col("slope").alias("__slope"), F.col("intercept").alias("__intercept"))
    cond = [individuals[k].eqNullSafe(fits[f"__g{i}"]) for i, k in enumerate(keys)]
    joined = individuals.join(fits, cond, "left")
    xc, yc = F.col(x), F.col(y)
    return (joined.withColumns({
        "residual": yc - (F.col("__intercept") + F.col("__slope") * xc),
        "adjusted": yc + F.col("__slope") * (F.lit(standard_length) - xc),
    }).drop(*[f"__g{i}" for i in range(len(keys))], "__slope", "__intercept"))
