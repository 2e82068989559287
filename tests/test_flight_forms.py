"""Times and gates of flight reports in the form of the ground truth."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkscrub.functions.flights import standard_gate, standard_time

TIMES = {
    "7:10am Dec 4": "7:10 a.m.",
    "00:57": "12:57 a.m.",
    "19:10 Aug 4": "7:10 p.m.",
    "07:05": "7:05 a.m.",
    "12/04/2011 7:10 PM": "7:10 p.m.",
    "12:00 p.m.": "12:00 p.m.",
    "7:10 a.m.": "7:10 a.m.",
    "25:10": "25:10",
    "13:10 pm": "13:10 pm",
    "7:60": "7:60",
    "delayed to 7:10": "delayed to 7:10",
    "": "",
    None: None,
}
GATES = {"Gate B12": "B12", "B12": "B12", "--": None, "": "", None: None, "Gate Gate 1": "Gate 1"}


def test_standard_forms(spark):
    times = spark.createDataFrame([(t,) for t in TIMES], "t string").select("t", standard_time(F.col("t")).alias("s"))
    assert {r["t"]: r["s"] for r in times.collect()} == TIMES
    gates = spark.createDataFrame([(g,) for g in GATES], "g string").select("g", standard_gate(F.col("g")).alias("s"))
    assert {r["g"]: r["s"] for r in gates.collect()} == GATES


def test_timetable_takes_what_most_sources_say(spark):
    from sparkscrub.plans.validation import timetable
    from sparkscrub.schemas import FLIGHT_REPORTS

    rows = [
        ("a", "F1", "11:50 p.m.", "12:20 a.m.", "B1", "7:10 a.m.", "7:05 a.m.", None),
        ("a", "F1", "11:50 p.m.", "12:20 a.m.", "B1", "7:10 a.m.", "7:05 a.m.", None),  # repeats don't count
        ("b", "F1", "11:50 p.m.", "12:20 a.m.", "A9", "7:10 a.m.", "25:10", None),
        ("c", "F1", "11:40 p.m.", None, "A9", None, "25:10", None),
        ("a", "F2", "1:00 a.m.", "1:00 p.m.", None, "13:00 p.m.", "1:00 p.m.", "C"),
    ]
    df = spark.createDataFrame(rows, FLIGHT_REPORTS)
    got = sorted(map(tuple, timetable(df).collect()))
    assert got == [
        ("F1", "11:50 p.m.", "12:20 a.m.", "A9", "7:10 a.m.", "7:05 a.m.", None, 30, -5, 3),
        ("F2", "1:00 a.m.", "1:00 p.m.", None, None, "1:00 p.m.", "C", 720, None, 1),
    ]
