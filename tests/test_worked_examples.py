"""Worked examples of small reports and row filters."""

from __future__ import annotations

import os
from datetime import datetime

from sparkscrub.operators.relational import keep_matching, project
from sparkscrub.plans.indicators import indicator_late_reports
from sparkscrub.schemas import INDICATOR_ROWS


def test_late_reports_are_counted_by_period(spark, scratch_dir):
    # Made-up load dates: a report on 2012 is late from 2014 on.
    loads = [("2012", 2013), ("2012", 2014), ("2012", 2016), ("2010-2012", 2013), (None, 2015), ("unknown", 2015), ("2012", None)]
    rows = [
        tuple({"year": year, "reported_at": loaded and datetime(loaded, 6, 1)}.get(name) for name in INDICATOR_ROWS.names)
        for year, loaded in loads
    ]
    spark.createDataFrame(rows, INDICATOR_ROWS).write.parquet(os.path.join(scratch_dir, "indicator_rows.parquet"))
    got = {r.year: (r.reports, r.late_reports, r.max_years_late) for r in indicator_late_reports(spark, scratch_dir).collect()}
    assert got == {"2012": (3, 2, 3), "2010-2012": (1, 0, None)}


def test_rows_are_kept_by_patterns(spark):
    df = spark.createDataFrame([("heart attack",), ("pneumonia",), (None,)], "measure string")
    assert [r.measure for r in keep_matching(df, "measure", ["^heart", "stroke$"]).collect()] == ["heart attack"]


def test_absent_columns_become_typed_nulls(spark):
    got = project(spark.createDataFrame([(1, "x")], "a int, b string"), ["b", "c"], {"c": "double"})
    assert got.dtypes == [("b", "string"), ("c", "double")]
    assert [tuple(r) for r in got.collect()] == [("x", None)]
