"""Imputation and duplicate resolution decided together."""

from __future__ import annotations

import pytest

from sparkscrub.operators import records


@pytest.fixture
def reports(spark):
    # Made-up reports: single, repeated and conflicting ones, gaps in some groups, null key parts.
    rows = [
        (None if i % 11 == 0 else f"g{i % 7}", i % 23, None if i % 5 == 0 or i % 7 == 3 else float(i % 6), f"text {i}" if i % 4 else None)
        for i in range(300)
    ]
    single = [("alone", i, None if i == 3 else float(i), f"single {i}") for i in range(40)]
    return spark.createDataFrame(rows + rows[:20] + single, "g string, r int, v double, t string")


def test_rows_reported_once_are_not_read_again(reports, monkeypatch):
    written = {}
    original = records.materialize

    def watched(df, label):
        written[label] = original(df, label)
        return written[label]

    monkeypatch.setattr(records, "materialize", watched)
    records.impute_then_resolve(reports, ["g", "r"], ["g"], "v")
    assert written["repeated-records"].where("g = 'alone'").isEmpty()
    assert written["values-of-groups-with-gaps"].count() < written["records"].count() + written["repeated-records"].count()
