"""Hand-worked cases for each operator, on rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sparkscrub.functions.text import clean_text_column
from sparkscrub.operators.aggregates import box_stats, share_of_total
from sparkscrub.operators.impute import fill_report, impute
from sparkscrub.operators.knn import knn_scores
from sparkscrub.operators.outliers import drop_knn_outliers, drop_z_outliers, keep_z_inliers
from sparkscrub.operators.relational import anti_join, drop_few, drop_incomplete, exclude_values, keep_groups
from sparkscrub.operators.repair import nullify, repair_negatives, repair_report
from sparkscrub.operators.reshape import to_long, to_wide
from sparkscrub.operators.scores import category_ids, zscore
from sparkscrub.operators.text import clean_text
from sparkscrub.operators.validation import changed_cells
from sparkscrub.operators.validation import flag_correct

STOPS = ["the", "and", "of", "an", "a"]


def _order(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def rows(df, *cols):
    """Rows as sorted tuples; nulls sort last."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


def test_impute_group_median_then_pooled_median(spark):
    data = [("a", 10.0), ("a", 20.0), ("a", None), ("b", None), ("c", 100.0), ("c", 200.0), ("c", 300.0),
            ("d", 40.0), ("d", None), ("d", None)]
    df = spark.createDataFrame(data, "g string, v double")
    out = impute(df, "v", ["g"])
    assert out.count() == len(data)
    assert rows(out, "g", "v") == sorted(
        [("a", 10.0), ("a", 20.0), ("a", 15.0), ("b", 30.0), ("c", 100.0), ("c", 200.0), ("c", 300.0),
         ("d", 40.0), ("d", 40.0), ("d", 40.0)]
    )


def test_impute_null_key_gets_pool_and_empty_pool_stays_null(spark):
    df = spark.createDataFrame([(None, None), ("x", 1.0), ("y", None)], "g string, v double")
    out = rows(impute(df, "v", ["g"]), "g", "v")
    # No group had both a null and a value, so the pool is empty.
    assert out == [("x", 1.0), ("y", None), (None, None)]


def test_impute_mean(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", None), ("b", None)], "g string, v double")
    out = dict((g, v) for g, v in rows(impute(df, "v", ["g"], "mean"), "g", "v") if g == "b")
    # Pool: 1, 2 and the fill 1.5 -> mean 1.5.
    assert out["b"] == pytest.approx(1.5)


def test_repair_negatives_and_sentinel_compat(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (-5.0,), (None,), (None,)], "m double")
    assert [r.m for r in repair_negatives(df, ["m"]).collect()] == [1.0, 2.0, 3.0, 2.0, None, None]
    assert [r.m for r in repair_negatives(df, ["m"], null_as=1e6).collect()] == [1.0, 2.0, 3.0, 3.0, None, None]
    assert [r.m for r in nullify(df, ["m"]).collect()] == [1.0, 2.0, 3.0, None, None, None]


def test_anti_join_nulls_match(spark):
    left = spark.createDataFrame([(None,), (1,), (2,)], "k int")
    right = spark.createDataFrame([(None,), (1,)], "k int")
    assert rows(anti_join(left, right, ["k"]), "k") == [(2,)]


def test_exclude_values_keeps_null_rows(spark):
    df = spark.createDataFrame([("Both", "A"), (None, "A"), ("Male", "All"), ("Male", None), ("both", "All ")],
                               "g string, r string")
    out = exclude_values(df, {"g": "Both", "r": "All"})
    assert out.count() == 3


def test_z_tests_one_sided_and_undefined(spark):
    ten = [("g", 0.0)] * 10 + [("g", 100.0)]
    seventeen = [("h", 0.0)] * 17 + [("h", 100.0)]
    low = [("l", 0.0)] * 17 + [("l", -100.0)]
    odd = [("one", 5.0), ("c", 5.0), ("c", 5.0), ("c", 5.0)]
    df = spark.createDataFrame(ten + seventeen + low + odd, "g string, v double")
    z = {(r.g, r.v): r.z for r in zscore(df, "v", ["g"]).collect()}
    assert z[("g", 100.0)] == pytest.approx(3.015, abs=1e-3)
    assert z[("h", 100.0)] == pytest.approx(4.007, abs=1e-3)
    kept = keep_z_inliers(df, "v", ["g"], 3.0)
    assert kept.where("g = 'g' and v = 100").count() == 0
    assert kept.where("g in ('one', 'c')").count() == 0
    assert kept.where("g = 'l' and v = -100").count() == 1
    dropped = drop_z_outliers(df, "v", ["g"], 4.0)
    assert dropped.where("g = 'g' and v = 100").count() == 1
    assert dropped.where("g = 'h' and v = 100").count() == 0
    assert dropped.where("g in ('one', 'c')").count() == 4


def test_drop_z_outliers_with_keys_removes_equal_rows(spark):
    data = [(i, "h", 0.0) for i in range(17)] + [(99, "h", 100.0), (99, "h", None)]
    df = spark.createDataFrame(data, "p int, g string, v double")
    out = drop_z_outliers(df, "v", ["g"], 4.0, keys=["p", "g"])
    assert out.where("p = 99").count() == 0 and out.count() == 17


def test_knn_scores_worked_cases(spark):
    data = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 20.0), ("b", 5.0), ("b", 5.0), ("b", 5.0), ("b", 9.0),
            ("c", 1.0), ("c", 50.0), ("c", 99.0), ("d", 4.0), ("d", 6.0), ("a", None)]
    df = spark.createDataFrame(data, "g string, v double")
    got = {(r.g, r.v): (r.score, r.group_size) for r in knn_scores(df, "v", ["g"]).collect()}
    assert got[("a", 1.0)][0] == pytest.approx(1.0)
    assert got[("a", 2.0)][0] == pytest.approx(2 / 3)
    assert got[("a", 20.0)][0] == pytest.approx(35 / 3)
    assert got[("b", 5.0)][0] == 0.0 and got[("b", 9.0)][0] == pytest.approx(8 / 3)
    assert got[("c", 50.0)][0] == pytest.approx(98 / 3)
    assert got[("d", 4.0)] == (None, 2)
    assert got[("a", None)] == (None, None)
    kept = drop_knn_outliers(df, "v", ["g"], 2.0, min_group_size=4)
    assert rows(kept.where("g in ('a', 'b')"), "g", "v") == [
        ("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", None), ("b", 5.0), ("b", 5.0), ("b", 5.0)]
    assert kept.where("g = 'c'").count() == 3


def test_knn_scores_do_not_depend_on_the_ranges(spark):
    values = [float((i * 37) % 101) / 7 for i in range(400)] + [5.0] * 9 + [1000.0]
    df = spark.createDataFrame([("g", v) for v in values] + [("h", v) for v in values[:50]], "g string, v double")
    whole = rows(knn_scores(df, "v", ["g"], ranges=1), "g", "v", "score")
    split = rows(knn_scores(df, "v", ["g"], ranges=300), "g", "v", "score")
    assert len(whole) == len(split)
    for a, b in zip(whole, split):
        assert a[:2] == b[:2] and a[2] == pytest.approx(b[2], abs=1e-12)


def test_category_ids_descending(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "k string")
    assert rows(category_ids(df, ["k"]), "k", "category_id") == [("a", 3), ("b", 2), ("c", 1)]


def test_box_stats_worked_case(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4, 5, 100)], "g string, v double")
    r = box_stats(df, ["g"], "v").collect()[0]
    assert (r.n, r.q1, r.median, r.q3) == (6, 2.25, 3.5, 4.75)
    assert (r.whisker_low, r.whisker_high, r.fliers) == (1.0, 5.0, 1)


def test_share_of_total(spark):
    df = spark.createDataFrame([("x", 1.0), ("y", 3.0)], "s string, d double")
    got = {r.s: (r.percent, r.rounded) for r in share_of_total(df, "d").collect()}
    assert got == {"x": (25.0, 1.0), "y": (75.0, 3.0)}
    zero = spark.createDataFrame([("x", 0.0)], "s string, d double")
    assert share_of_total(zero, "d").collect()[0].percent is None


def test_to_wide_takes_non_null_and_inverts_to_long(spark):
    cells = spark.createDataFrame([(1, "a", None), (1, "a", "x"), (1, "b", "y"), (2, "a", "z")],
                                  "tid int, attribute string, v string")
    wide = to_wide(cells, "tid", "attribute", "v", ["a", "b", "c"])
    assert wide.columns == ["tid", "a", "b", "c"]
    assert rows(wide, "tid", "a", "b", "c") == [(1, "x", "y", None), (2, "z", None, None)]
    long = to_long(wide, ["tid"], ["a", "b", "c"], "attribute", "v", "string")
    assert long.count() == 6
    back = to_wide(long, "tid", "attribute", "v", ["a", "b", "c"])
    assert rows(back, "tid", "a", "b", "c") == rows(wide, "tid", "a", "b", "c")


def test_flag_correct_does_not_multiply(spark):
    dirty = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "b", "1")], "id int, x string, y string")
    truth = spark.createDataFrame([("a", None), ("a", None), ("b", "2")], "x string, y string")
    out = rows(flag_correct(dirty, truth, ["x", "y"]), "id", "correct_flg")
    assert out == [(1, "1"), (2, "1"), (3, None)]


def test_drop_incomplete(spark):
    df = spark.createDataFrame(
        [(1, "req", 1.0), (1, "other", 2.0), (2, "req", None), (2, "other", 3.0), (3, "other", 4.0),
         (None, "req", None), (None, "other", 5.0)],
        "p int, c string, v double",
    )
    assert rows(drop_incomplete(df, "p", "c", "v", "req"), "p") == [(1,), (1,), (3,)]


def test_keep_groups_counts_nulls_and_repeats(spark):
    df = spark.createDataFrame([(None,)] * 4 + [("x",)] * 3, "g string")
    assert keep_groups(df, ["g"], 4).count() == 4


@pytest.mark.parametrize(
    "text, expected",
    [
        ("The <b>Death</b> Rates, 2012-2014 http://x.org/a?b=1 and ICD10codes", "death rates icdcodes"),
        ("{HTML}one<br>two", "onetwo"),
        ("Café année_2 naïve", "café année_ naïve"),
        ("<div\nclass>kept", "div class kept"),
        ("δεδομένα data", "δεδομένα data"),
        ("of an 42", ""),
        (None, None),
    ],
)
def test_clean_text_cases(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(clean_text_column(F.col("t"), STOPS).alias("c")).collect()[0].c == expected


def test_clean_text_null_as_nan(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(clean_text_column(F.col("t"), STOPS, null_as="nan").alias("c")).collect()[0].c == "nan"


def test_latin_tokens(spark):
    from sparkscrub.functions.text import prepared_tokens

    df = spark.createDataFrame([("année_ δεδομένα",)], "t string")
    assert df.select(prepared_tokens(F.col("t"), STOPS, latin_only=True).alias("x")).collect()[0].x == ["année"]


def test_zscore_whole_table_population(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "v double")
    z = [r.z for r in zscore(df, "v", (), ddof=0).collect()]
    assert z[0] == pytest.approx(-1.0) and z[1] == pytest.approx(1.0) and z[2] is None
    assert not any(isinstance(x, float) and math.isnan(x) for x in z)


def test_approximate_modes_pick_data_values(spark):
    df = spark.createDataFrame([("g", float(v)) for v in range(1, 101)] + [("g", None)], "g string, v double")
    from collections import Counter

    out = Counter(r.v for r in impute(df, "v", ["g"], approx=True).collect())
    added = out - Counter(float(v) for v in range(1, 101))
    assert sum(added.values()) == 1 and set(added) <= {50.0, 51.0}
    neg = spark.createDataFrame([(float(v),) for v in (1, 2, 3, -5)], "m double")
    assert [r.m for r in repair_negatives(neg, ["m"], approx=True).collect()][-1] == 2.0
    b = box_stats(df, ["g"], "v", approx=True).collect()[0]
    assert b.n == 100 and b.median in (50.0, 51.0)


def test_to_wide_first_by_order(spark):
    cells = spark.createDataFrame([(1, "a", "late", 2), (1, "a", "early", 1), (1, "a", None, 0)],
                                  "tid int, attribute string, v string, o int")
    assert to_wide(cells, "tid", "attribute", "v", ["a"], order_by="o").collect()[0].a == "early"


def test_changed_cells_pairs_rows_by_key(spark):
    old = spark.createDataFrame(
        [(1, 1.0, None), (2, 2.0, 5.0), (3, 3.0, 3.0), (None, 0.0, 0.0)], "k long, a double, b double"
    )
    new = spark.createDataFrame(
        [(1, 1.0, 4.0), (2, 2.5, None), (3, 3.0, 3.0), (4, 9.0, 9.0), (None, 1.0, 0.0)], "k long, a double, b double"
    )
    got = rows(changed_cells(old, new, "k", ["a", "b"]), "k", "column", "old_value", "new_value")
    assert got == [
        (1, "b", None, 4.0),
        (2, "a", 2.0, 2.5),
        (2, "b", 5.0, None),
        (None, "a", 0.0, 1.0),
    ]


def test_fill_report_names_each_fill_and_its_source(spark):
    rows = [
        ("a", 1.0), ("a", 2.0), ("a", 9.0), ("a", None),
        ("b", None), ("b", None),
        ("c", 10.0), ("c", 20.0), ("c", None),
        ("d", 4.0), ("d", 4.0),
        (None, None), (None, 7.0),
    ]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.rows, r.missing, r.fill_source, r.fill_value) for r in fill_report(df, "v", ["g"]).collect()}
    # The pool holds groups a and c after their own fill: 1, 2, 2, 9, 10, 15, 20.
    assert got == {
        "a": (4, 1, "group", 2.0),
        "b": (2, 2, "pooled", 9.0),
        "c": (3, 1, "group", 15.0),
        None: (2, 1, "pooled", 9.0),
    }
    filled = {(r.g, r.v) for r in impute(df, "v", ["g"]).collect()}
    assert ("b", 9.0) in filled and (None, 9.0) in filled


def test_fill_report_with_an_empty_pool(spark):
    df = spark.createDataFrame([("x", None), ("x", None), ("y", 3.0)], "g string, v double")
    assert [tuple(r) for r in fill_report(df, "v", ["g"]).collect()] == [("x", 2, 2, "unfilled", None)]


def test_repair_report_counts_what_the_repair_changes(spark):
    df = spark.createDataFrame(
        [(1, 4.0, -1.0), (2, -3.0, -2.0), (3, None, None), (4, 2.0, -5.0), (5, 9.0, None)],
        "id int, a double, b double",
    )
    got = {r.measure: (r.rows, r.missing, r.negatives, r.median_used) for r in repair_report(df, ["a", "b"]).collect()}
    assert got == {"a": (5, 1, 1, 4.0), "b": (5, 2, 3, None)}
    repaired = {r.id: r.a for r in repair_negatives(df, ["a", "b"]).collect()}
    assert repaired[2] == got["a"][3]


def test_repeated_texts_do_not_move_the_rows(spark):
    # Made-up reports: most rows share one long text or have none.
    long_text = "The <b>rates</b> of 2012 " * 40
    rows = [(i, long_text if i % 3 else None, f"from http://x.org/{i} table {i % 5}") for i in range(300)]
    df = spark.createDataFrame(rows, "id int, source string, methods string")
    want = clean_text(df, ["source", "methods"], ["the"]).collect()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cleaned = clean_text(df, ["source", "methods"], ["the"], distinct=True)
        plan = cleaned._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan
        assert sorted(cleaned.collect(), key=lambda r: r["id"]) == sorted(want, key=lambda r: r["id"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    nan = clean_text(df, ["source"], ["the"], null_as="nan", distinct=True)
    assert {r["source"] for r in nan.where("id % 3 = 0").collect()} == {"nan"}


def test_drop_few_equals_the_anti_join(spark):
    left = spark.createDataFrame([(i % 40 or None, f"t{i % 7}", i) for i in range(200)], "a int, b string, c int")
    right = spark.createDataFrame([(None, "t0"), (3, "t3"), (3, "t3"), (5, None), (99, "t1")], "a int, b string")
    for gone in (right, right.limit(0)):
        got, want = drop_few(left, gone, ["a", "b"]), anti_join(left, gone, ["a", "b"])
        assert got.columns == left.columns
        assert sorted(r["c"] for r in got.collect()) == sorted(r["c"] for r in want.collect())
