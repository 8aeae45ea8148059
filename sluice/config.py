"""Rule books, program lists and other settings the jobs are parameterised by.

Every value here is configuration: the operators take these as arguments and
these are only the defaults. Values that decide results (code books, labels,
null tokens) are written out as plain text in their natural order.
"""

from __future__ import annotations

import csv
from functools import lru_cache
from importlib import resources

# Strings that stand for a missing value in raw extracts. 'None' is NOT among
# them: it is a real QA code.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN",
    "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "nan", "null",
]

# Score of each batch verification code; the whole string is looked up,
# commas included.
BATCH_VERIFICATION_BOOK = {
    "NA": 5, "NR": 5, "VAC": 1, "VAC,VCN": 6, "VAC,VMD": 2, "VAC,VMD,VQI": 4,
    "VAC,VQI": 4, "VAC,VR": 6, "VAF": 1, "VAF,VMD": 2, "VAF,VQI": 4, "VAP": 1,
    "VAP,VI": 4, "VAP,VQI": 4, "VCN": 6, "VLC": 1, "VLC,VMD": 2, "VLC,VMD,VQI": 4,
    "VLC,VQI": 4, "VLF": 1, "VMD": 2, "VQI": 4, "VQI,VTC": 4, "VQN": 5, "VR": 6, "VTC": 2,
}

# Score of each result qualifier ('ND' has its own rule, see quality.rule_qualifier).
RESULT_QUALIFIER_BOOK = {
    "/oC": 4, "<": 1, "<=": 1, "=": 1, ">": 1, ">=": 1, "A": 1, "CG": 4, "COL": 1, "DNQ": 2,
    "JF": 1, "NA": 6, "ND": 1, "NR": 6, "NRS": 6, "NRT": 6, "NSI": 1, "P": 1, "PA": 1, "w/C": 4,
    "": 1, "Systematic Contamination": 4,
}

# Station codes of QA records; each scores 0. Codes containing NONPJ_MARKER also score 0.
QA_STATIONS = [
    "LABQA", "LABQA_SWAMP", "000NONPJ", "FIELDQA", "Non Project QA Sample",
    "Laboratory QA Sample", "Field QA sample", "FIELDQA SWAMP", "000NONSW", "FIELDQA_SWAMP",
]
NONPJ_MARKER = "000NONPJ"

# Quality-control sample types; each scores 0.
QC_SAMPLE_TYPES = [
    "LabBlank", "CompBLDup", "LCS", "CRM", "FieldBLDup_Grab", "FieldBLDup_Int",
    "FieldBLDup", "FieldBlank", "TravelBlank", "EquipBlank", "DLBlank",
    "FilterBlank", "MS1", "MS2", "MS3", "MSBLDup",
]

# Blank or lab matrices; each scores 0.
QC_MATRICES = ["blankwater", "Blankwater", "labwater", "blankmatrix"]

# Replicate numbers as text: 0 and 1 pass (1), 2 to 8 are QC (0).
REPLICATE_BOOK = {"0": 1, "1": 1, "2": 0, "3": 0, "4": 0, "5": 0, "6": 0, "7": 0, "8": 0}

# Datum code that means the spatial accuracy is unknown, and its score.
UNKNOWN_DATUM = "NR"
UNKNOWN_DATUM_SCORE = 3

# Sentinel values.
LATITUDE_SENTINEL = -88.0
RESULT_SENTINEL = -88.0
PLACEHOLDER_YEAR = 1950

# Grade label of each score.
GRADE_LABELS = {
    0: "MetaData", 1: "Passed", 2: "Some review needed", 3: "Spatial accuracy unknown",
    4: "Extensive review needed", 5: "Unknown data quality", 6: "Reject record",
}
NO_HIT_GRADE = "Unknown data quality"
NOT_ASSESSED = "Not assessed"

# Grades a station record may carry to enter the station catalog.
CATALOG_GRADES = [
    "Passed", "Some review needed", "Spatial accuracy unknown",
    "Unknown data quality", "Extensive review needed", "Not assessed",
]
# Grades that averages and other analyses leave out.
DENIED_GRADES = ["MetaData", "Reject record"]

# Program settings of the monitoring database these jobs serve.
DEFAULT_PROGRAM = "Statewide Ambient Monitoring Program"
DEFAULT_TREND_PROJECT = "Stream Pollution Trend Sites"
HABITAT_PROGRAMS = [
    "Statewide Ambient Monitoring Program",
    "National River Condition Survey",
    "Southern Stormwater Coalition",
    "Regional Watershed Coalition",
    "Forest Indicator Program",
]
HABITAT_ANALYTES = ["CSCI", "IPI"]

# ParentProject lists that mark the four statewide programs.
PROGRAM_FLAG_LISTS = {
    "Bioassessment": ["Stream Condition Survey", "Perennial Stream Census", "Reference Reach Study"],
    "Bioaccumulation": ["Sportfish Lakes Survey", "Sportfish Rivers Survey", "Tissue Trend Network"],
    "Fhab": ["Harmful Algal Bloom Response"],
    "Spot": ["Stream Pollution Trend Sites"],
}

# QA stations each export drops.
CHEMISTRY_DROP_STATIONS = ["FIELDQA", "FIELDQA_AMBIENT"]
HABITAT_DROP_STATIONS = ["FIELDQA", "FIELDQA_AMBIENT"]
TOXICITY_DROP_STATIONS = ["FIELDQA_AMBIENT"]
CATALOG_DROP_STATIONS = ["FIELDQA_AMBIENT"]
BROKEN_QA_CODE = "BRK"
DUPLICATE_SAMPLE_TYPE = "FieldBLDup"
DRY_WEIGHT_UNITS = ["ug/g dw", "NR dw"]

# Display texts.
HABITAT_INDEX_LABELS = {
    "CSCI": "California Stream Condition Index (CSCI)",
    "IPI": "Index of Physical Habitat Integrity (IPI)",
}
HABITAT_INDEX_UNIT = "score"
COLD_TEST_NOTE = "Test conducted at a non-standard temperature of 15 degrees C."
ND_IN_AVERAGE_NOTE = "Calculation includes ND results"
ND_HALF_MDL_NOTE = "ND result displayed as 1/2 the MDL"
ND_REPORTED_NOTE = "ND result displayed as the reported value"
DNQ_MDL_NOTE = "DNQ result displayed as the MDL"
DNQ_REPORTED_NOTE = "DNQ result displayed as the reported value"

# Length adjustment of mercury in bass.
LENGTH_ADJUST_SPECIES = ["Largemouth Bass", "Smallmouth Bass", "Spotted Bass"]
LENGTH_ADJUST_ANALYTES = ["Mercury, Total"]
STANDARD_LENGTH_MM = 350.0
MIN_LEGAL_LENGTH_MM = 305.0
SIGNIFICANCE_LEVEL = 0.05
MIN_FISH_FOR_ADJUSTMENT = 7
ADJUSTED_LABEL = "Average of 350 mm Length-Adjusted"
ABOVE_LENGTH_LABEL = "Average of Individuals >=305 mm"
INDIVIDUALS_LABEL = "Average of Individuals"
COMPOSITES_LABEL = "Average of Composites"

# Composite-location codes inside CompositeCompositeID.
LOCATION_CODE_PATTERN = "(?i)(L[1-3]BOG)"


@lru_cache(maxsize=1)
def qa_code_book() -> dict[str, int]:
    """The QA code book (256 codes and their scores), read from the packaged CSV file."""
    text = resources.files("sluice.resources").joinpath("qa_code_book.csv").read_text()
    rows = csv.DictReader(text.splitlines())
    return {r["code"]: int(r["score"]) for r in rows}
