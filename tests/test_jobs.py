"""End-to-end jobs written file to file, with default and changed settings."""

from __future__ import annotations

import os

from oracle import compare
from sparkscrub.plans.indicators import CityConfig
from sparkscrub.plans.sql import load_sql

SQL = load_sql()


def test_city_config_years(spark, odd_dir, scratch_dir):
    from sparkscrub.plans.indicators import clean_indicators, indicator_rows, stop_words

    cfg = CityConfig(years=("2015",))
    out = clean_indicators(indicator_rows(spark, odd_dir), stop_words(spark, odd_dir), cfg)
    years = {r.year for r in out.select("year").distinct().collect()}
    assert years == {"2015"}


def test_flagged_flights_csv(spark, odd_dir, scratch_dir):
    from pyspark.sql import types as T

    from sparkscrub.plans.validation import export_flagged_flights
    from sparkscrub.schemas import FLIGHT_REPORTS
    from sparkscrub.sources.tables import read_csv

    path = os.path.join(scratch_dir, "flights.csv")
    export_flagged_flights(spark, odd_dir, path)
    schema = T.StructType(list(FLIGHT_REPORTS.fields) + [T.StructField("correct_flg", T.StringType())])
    back = read_csv(spark, path, schema, na_values=("",))
    problems = compare(back, odd_dir, SQL["flag_correct_flights"])
    assert not problems, "\n".join(problems)


def test_validate_pivots_renames_and_flags_once(spark):
    from sparkscrub.plans.validation import ValidationConfig, validate

    cells = spark.createDataFrame(
        [("f1", "gate", "A1"), ("f1", "time", "7:10"), ("f1", "time", "7:10"), ("f2", "gate", "B2"), ("f2", "time", None)],
        "tid string, attribute string, correct_val string",
    )
    dirty = spark.createDataFrame(
        [("s1", "f1", "A1", "7:10"), ("s2", "f1", "A1", "7:10"), ("s3", "f1", "A2", "7:10"),
         ("s1", "f2", "B2", None), ("s2", "f2", "B2", "9:00"), ("s1", "f3", "C3", "1:00")],
        "src string, flight string, gate string, time string",
    )
    config = ValidationConfig(attributes=("gate", "time"), match_on=("flight", "gate", "time"), rename=(("tid", "flight"),))
    got = sorted((r.src, r.flight, r.correct_flg) for r in validate(dirty, cells, config).collect())
    assert got == [("s1", "f1", "1"), ("s1", "f2", "1"), ("s1", "f3", None), ("s2", "f1", "1"), ("s2", "f2", None),
                   ("s3", "f1", None)]
