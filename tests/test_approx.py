"""Approximate quantiles stay within their stated rank bound of the exact ones."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from sparkscrub.plans import hospitals, indicators
from sparkscrub.schemas import K4


def within_rank_bound(values, estimate, q):
    values = sorted(values)
    n = len(values)
    allowed = max(1, 0.01 * n)
    exact_rank = q * (n - 1)
    ranks = [i for i, v in enumerate(values) if v == estimate]
    return bool(ranks) and min(abs(r - exact_rank) for r in ranks) <= allowed


def test_group_medians_approx(spark, odd_dir):
    approx = {tuple(r[c] for c in K4): r for r in indicators.indicator_group_medians_approx(spark, odd_dir).collect()}
    groups = defaultdict(list)
    raw = indicators.indicator_rows(spark, odd_dir).where(" and ".join(f"{c} is not null" for c in K4))
    for r in raw.select(*K4, "value").collect():
        groups[tuple(r[c] for c in K4)].append(r.value)
    assert set(approx) == set(groups)
    for key, vals in groups.items():
        present = [v for v in vals if v is not None]
        row = approx[key]
        assert row.n_values == len(present)
        if present:
            assert within_rank_bound(present, row.median_value, 0.5), key
        else:
            assert row.median_value is None


def test_category_quartiles_approx(spark, odd_dir):
    long = hospitals.clean_hospital_measures(spark, odd_dir).where(F.col("value").isNotNull())
    groups = defaultdict(list)
    for r in long.select("category", "value").collect():
        groups[r.category].append(r.value)
    out = hospitals.hospital_category_quantiles_approx(spark, odd_dir).collect()
    assert {r.category for r in out} == set(groups)
    for r in out:
        vals = groups[r.category]
        assert r.n == len(vals)
        for q, est in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert within_rank_bound(vals, est, q), (r.category, q)
