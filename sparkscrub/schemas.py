"""Declared schemas of the raw tables the jobs read."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# City health indicators, one reported value per row.
INDICATOR_ROWS = _struct(
    ("indicator_category", S),
    ("indicator", S),
    ("year", S),
    ("gender", S),
    ("race_ethnicity", S),
    ("place", S),
    ("value", D),
    ("source", S),
    ("methods", S),
    ("reported_at", T.TimestampNTZType()),
)

# The same reports with the number of the delivery that each came in.
INDICATOR_ARRIVALS = _struct(("arrival_batch", L), *[(f.name, f.dataType) for f in INDICATOR_ROWS.fields])

# Imputation group, record key and outlier (breakdown) group of the indicators.
K4 = ["indicator_category", "indicator", "gender", "place"]
K6 = ["indicator_category", "indicator", "year", "gender", "race_ethnicity", "place"]
G4 = ["indicator", "gender", "race_ethnicity", "year"]

# The wide hospital sheet: four identifiers, then the measures.
HOSPITAL_IDS = ["provider_id", "hospital_name", "city", "state"]
HOSPITAL_MEASURES = ["deaths_count"] + [
    f"{m}_{part}"
    for m in (
        "pct_dying_in_hospital",
        "pct_icu_last_month",
        "days_in_hospital_last_month",
        "pct_hospice_enrolled",
        "pct_seeing_ten_plus_physicians",
    )
    for part in ("estimate", "lower", "upper")
]
REQUIRED_MEASURE = "pct_dying_in_hospital_estimate"
HOSPITAL_SHEET = _struct(
    ("provider_id", L),
    ("hospital_name", S),
    ("city", S),
    ("state", S),
    *[(m, D) for m in HOSPITAL_MEASURES],
)

# Hospital process-of-care records with errors, and their record columns.
QUALITY_ATTRIBUTES = [
    "provider_number",
    "hospital_name",
    "address1",
    "address2",
    "address3",
    "city",
    "state",
    "zip_code",
    "county_name",
    "phone_number",
    "hospital_type",
    "hospital_owner",
    "emergency_service",
    "condition",
    "measure_code",
    "measure_name",
    "score",
    "sample",
    "stateavg",
]
HOSPITAL_QUALITY = _struct(("tid", L), *[(a, S) for a in QUALITY_ATTRIBUTES])
FLAGGED_HOSPITAL_QUALITY = _struct(
    ("tid", L), *[(a, S) for a in QUALITY_ATTRIBUTES], ("correct_flg", S)
)

# Ground truth stored one cell per row.
CELL_TRUTH_LONG_TID = _struct(("tid", L), ("attribute", S), ("correct_val", S))
CELL_TRUTH_STRING_TID = _struct(("tid", S), ("attribute", S), ("correct_val", S))

# Flight reports from many sources; the six time and gate columns.
FLIGHT_ATTRIBUTES = [
    "scheduled_dept",
    "actual_dept",
    "dept_gate",
    "scheduled_arrival",
    "actual_arrival",
    "arrival_gate",
]
FLIGHT_REPORTS = _struct(
    ("src", S),
    ("flight", S),
    ("scheduled_dept", S),
    ("actual_dept", S),
    ("dept_gate", S),
    ("scheduled_arrival", S),
    ("actual_arrival", S),
    ("arrival_gate", S),
)

WORD_FORMS = _struct(("token", S), ("form", S), ("kind", S))
STOP_WORDS = _struct(("word", S))

TABLE_SCHEMAS = {
    "indicator_rows": INDICATOR_ROWS,
    "indicator_arrivals": INDICATOR_ARRIVALS,
    "hospital_sheet_all": HOSPITAL_SHEET,
    "hospital_sheet_amc": HOSPITAL_SHEET,
    "hospital_quality_dirty": HOSPITAL_QUALITY,
    "hospital_quality_truth": CELL_TRUTH_LONG_TID,
    "flight_reports": FLIGHT_REPORTS,
    "flight_truth": CELL_TRUTH_STRING_TID,
    "word_forms": WORD_FORMS,
    "stop_words": STOP_WORDS,
}
