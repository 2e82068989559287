"""Exact quantiles against numpy, over groups of every kind."""

from __future__ import annotations

import numpy as np
import pytest

from sparkscrub.functions.columns import col
from sparkscrub.operators.quantiles import column_medians, exact_quantiles, pooled_median

PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 1.0]


def test_groups_of_every_size(spark):
    rng = np.random.default_rng(5)
    groups = {
        "large": rng.normal(size=3001),
        "even": np.array([4.0, 1.0, 3.0, 2.0]),
        "repeated": np.array([7.0] * 9 + [8.0]),
        "one": np.array([5.5]),
        None: np.array([1.0, 2.0]),
    }
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    rows += [("even", None), ("empty", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    found = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", PROBABILITIES).collect()}
    assert set(found) == {*groups, "empty"}
    for g, values in groups.items():
        assert found[g]["n"] == len(values)
        assert found[g]["quantiles"] == pytest.approx(np.quantile(values, PROBABILITIES))
    assert found["even"]["missing"] == 1
    assert (found["empty"]["n"], found["empty"]["missing"], found["empty"]["quantiles"]) == (0, 2, [None] * 5)


@pytest.mark.parametrize(
    ("rows", "median"),
    [([(1.0, 1), (2.0, 3), (9.0, 1)], 2.0), ([(1.0, 2), (4.0, 2)], 2.5), ([(None, 5), (3.0, 1)], 3.0), ([(None, 2)], None), ([], None)],
)
def test_weighted_pool(spark, rows, median):
    df = spark.createDataFrame(rows, "v double, w long")
    assert spark.range(1).select(pooled_median(df, "v", "w").alias("m")).first()["m"] == median


def test_medians_of_columns(spark):
    df = spark.createDataFrame([(1, None, None), (2, 5.0, None), (4, 6.0, None)], "a int, `b.c` double, d double")
    medians = column_medians(df, {c: col(c) for c in df.columns})
    assert spark.range(1).select(*[m.alias(f"m{i}") for i, m in enumerate(medians.values())]).first() == (2.0, 5.5, None)
