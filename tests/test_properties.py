"""Properties checked on generated inputs: exactness, row preservation, partition independence."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from sparkscrub.operators.impute import fill_report, impute
from sparkscrub.operators.knn import knn_scores
from sparkscrub.operators.repair import repair_report
from sparkscrub.operators.scores import category_ids, dense_rank_distinct

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

groups = st.sampled_from(["a", "b", None])
values = st.one_of(st.none(), st.integers(-20, 20).map(lambda x: x / 2))
rows_strategy = st.lists(st.tuples(groups, values), min_size=1, max_size=40)


def brute_force_scores(rows, k=3):
    """All-pairs neighbour score per (group, value), the value itself included."""
    out = {}
    by_group = {}
    for g, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    for g, vs in by_group.items():
        for v in vs:
            if len(vs) < k:
                out[(g, v)] = None
            else:
                d = sorted(abs(v - o) for o in vs)[:k]
                total = 0.0
                for x in d:
                    total += x
                out[(g, v)] = total / k
    return out


@SETTINGS
@given(rows_strategy, st.sampled_from([1, 64, 4096]))
def test_knn_equals_all_pairs(spark, rows, ranges):
    df = spark.createDataFrame(rows, "g string, v double")
    got = knn_scores(df, "v", ["g"], ranges=ranges).collect()
    want = brute_force_scores(rows)
    assert len(got) == len(rows)
    for r in got:
        if r.v is None:
            assert r.score is None
        else:
            w = want[(r.g, r.v)]
            assert (r.score is None and w is None) or abs(r.score - w) < 1e-9


@SETTINGS
@given(rows_strategy)
def test_impute_keeps_rows_and_observed_values(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    out = impute(df, "v", ["g"]).collect()
    assert len(out) == len(rows)
    observed = Counter((g, v) for g, v in rows if v is not None)
    got = Counter((r.g, r.v) for r in out)
    assert all(got[k] >= n for k, n in observed.items())


texts = st.lists(st.one_of(st.none(), st.text(alphabet="abcé ", max_size=3)), min_size=1, max_size=40)


@SETTINGS
@given(texts, st.integers(1, 7), st.booleans())
def test_distributed_rank_equals_sorted_positions(spark, values, parts, descending):
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        df = spark.createDataFrame([(v,) for v in values], "t string").repartition(parts)
        got = {r.t: r.rank for r in dense_rank_distinct(df, "t", "rank", descending).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    present = sorted({v for v in values if v is not None}, reverse=descending)
    want = {v: i + 1 for i, v in enumerate(present)}
    if None in values:
        want[None] = len(present) + 1
    assert got == want


def test_category_ids_over_many_partitions(spark):
    keys = [(f"k{i % 53:03d}", "x" if i % 3 else None) for i in range(600)]
    df = spark.createDataFrame(keys, "a string, b string").repartition(9)
    got = {(r.a, r.b): r.category_id for r in category_ids(df, ["a", "b"]).collect()}
    text = {k: k[0] + (k[1] if k[1] is not None else "nan") for k in set(keys)}
    order = sorted(set(text.values()), reverse=True)
    assert got == {k: order.index(t) + 1 for k, t in text.items()}


@SETTINGS
@given(st.lists(st.floats(allow_nan=False), min_size=2, max_size=40), st.sampled_from([1, 64, 4096]))
def test_slots_keep_the_order_of_values(spark, values, per_doubling):
    from pyspark.sql import functions as F

    from sparkscrub.operators.quantiles import slot_of

    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double").select("v", slot_of(F.col("v"), per_doubling).alias("slot"))
    found = sorted((r.v, r.slot) for r in df.collect() if r.v is not None)
    slots = [slot for _, slot in found]
    assert slots == sorted(slots)
    assert df.where("v is null and slot is null").count() == 1


def brute_force_fill_report(rows):
    """Per group with a missing value: rows, missing, source and fill, by direct counting."""
    def median(xs):
        xs = sorted(xs)
        n = len(xs)
        return None if n == 0 else (xs[(n - 1) // 2] + xs[n // 2]) / 2

    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    own, pool = {}, []
    for g, vs in by_group.items():
        seen = [v for v in vs if v is not None]
        if g is not None and seen:
            own[g] = median(seen)
            if len(seen) < len(vs):
                pool += seen + [own[g]] * (len(vs) - len(seen))
    pooled = median(pool)
    out = {}
    for g, vs in by_group.items():
        missing = sum(v is None for v in vs)
        if missing:
            if g in own:
                out[g] = (len(vs), missing, "group", own[g])
            else:
                out[g] = (len(vs), missing, "pooled" if pooled is not None else "unfilled", pooled)
    return out


@SETTINGS
@given(rows_strategy)
def test_fill_report_equals_direct_counting(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.rows, r.missing, r.fill_source, r.fill_value) for r in fill_report(df, "v", ["g"]).collect()}
    want = brute_force_fill_report(rows)
    assert got.keys() == want.keys()
    for g, (n, m, source, fill) in want.items():
        gn, gm, gsource, gfill = got[g]
        assert (gn, gm, gsource) == (n, m, source)
        assert (gfill is None and fill is None) or abs(gfill - fill) < 1e-9


@SETTINGS
@given(st.lists(st.tuples(values, values), min_size=1, max_size=40))
def test_repair_report_equals_direct_counting(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double")
    got = {r.measure: r for r in repair_report(df, ["a", "b"]).collect()}
    for i, name in enumerate(["a", "b"]):
        cells = [row[i] for row in rows]
        valid = sorted(v for v in cells if v is not None and v >= 0)
        n = len(valid)
        median = None if n == 0 else (valid[(n - 1) // 2] + valid[n // 2]) / 2
        r = got[name]
        assert (r.rows, r.missing) == (len(rows), sum(v is None for v in cells))
        assert r.negatives == sum(v is not None and v < 0 for v in cells)
        assert (r.median_used is None and median is None) or abs(r.median_used - median) < 1e-9
