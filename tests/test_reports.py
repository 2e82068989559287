"""Dependencies, period medians, near-equal labels and majority repairs, against direct computation."""

from __future__ import annotations

import itertools
import os
import random

import pandas as pd

from sparkscrub.operators.consensus import repair_by_majority
from sparkscrub.operators import dependencies
from sparkscrub.operators.dependencies import column_dependencies
from sparkscrub.operators.entities import link_entities
from sparkscrub.operators.labels import near_equal_pairs
from sparkscrub.plans.history import indicator_period_medians
from sparkscrub.plans.hospitals import knn_scored
from sparkscrub.sources.tables import read_table


def direct_dependencies(df, columns, most=0.05):
    def exceptions(by, target):
        return len(df) - df.groupby(by, dropna=False)[target].agg(lambda s: s.value_counts(dropna=False).max()).sum()

    n, found = len(df), {}
    for target in columns:
        if df[target].value_counts(dropna=False).max() >= (1 - most) * n:
            continue
        others = [c for c in columns if c != target]
        single = {c: exceptions([c], target) for c in others}
        found |= {(c, target): e for c, e in single.items() if e <= most * n}
        for a, b in itertools.combinations(sorted(c for c in others if single[c] > most * n), 2):
            e = exceptions([a, b], target)
            if e <= most * n:
                found[f"{a},{b}", target] = e
    return found


def test_dependencies_equal_direct_counting(spark, odd_dir):
    columns = ["measure_code", "measure_name", "condition", "provider_number", "stateavg", "state", "emergency_service"]
    df = read_table(spark, odd_dir, "hospital_quality_dirty").select("tid", *columns)
    got = {(r["determinant"], r["target"]): r["exceptions"] for r in column_dependencies(df, columns).collect()}
    assert ("measure_code", "measure_name") in got and any("," in d for d, _ in got)
    assert got == direct_dependencies(df.toPandas(), columns)
    twice = {(r["determinant"], r["target"]): r["exceptions"] for r in column_dependencies(df.union(df), columns).collect()}
    assert twice == {key: 2 * n for key, n in got.items()}
    assert column_dependencies(df.limit(0), columns).count() == 0


def test_period_medians_keep_their_rank_bound(spark, small_dir):
    df = pd.read_parquet(os.path.join(small_dir, "indicator_rows.parquet")).dropna(subset=["indicator", "value"])
    df["quarter"] = df["reported_at"].dt.to_period("Q").dt.start_time.dt.date
    found = indicator_period_medians(spark, small_dir).toPandas()
    spans = 0
    for indicator, rows in df.groupby("indicator"):
        quarters = sorted(rows["quarter"].unique())
        spans += len(quarters) * (len(quarters) + 1) // 2
        for r in found[found["indicator"] == indicator].itertuples():
            values = rows[(rows["quarter"] >= r.from_quarter) & (rows["quarter"] <= r.to_quarter)]["value"]
            assert r.n == len(values) and (values == r.median_value).any()
            low, high = (values < r.median_value).sum() + 1, (values <= r.median_value).sum()
            middle, allowed = (r.n + 1) / 2, max(1, 0.01 * r.n)
            assert low - allowed <= middle <= high + allowed
    assert len(found) == spans


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_near_equal_labels_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = {"", "a", "A", "Étage un deux", "étage un deux"}
    for size in (9, 10, 19, 20, 33):
        base = "".join(rng.choices("abcé ", k=size))
        for _ in range(25):
            text = list(base)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(text))
                text[at : at + rng.randrange(2)] = rng.choice(["", "x", "Y"])
            texts.add("".join(text))
    labels = [("c", t, len(t) % 3) for t in sorted(texts)] + [("d", "étage un deux", 1), ("c", None, 9)]
    want = set()
    for (_, a, n), (_, b, m) in itertools.permutations(labels[: len(texts)], 2):
        d = distance(a.lower(), b.lower())
        if d <= 2 and 10 * d <= max(len(a), len(b)) and (n > m or n == m and a < b):
            want.add(("c", a, b, d, n, m))
    got = near_equal_pairs(spark.createDataFrame(labels, "column_name string, label string, label_rows long")).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_majority_repairs_are_stable(spark):
    rows = [(1, "p", "ULTON", None), (2, "p", "UxTON", "b"), (3, "p", "ULTON", "a"), (4, "q", None, None), (5, None, "x", "y"), (6, None, "x", None)]
    repaired = repair_by_majority(spark.createDataFrame(rows, "id int, k string, city string, `a.b` string"), ["k"], ["city", "a.b"])
    want = [(1, "p", "ULTON", "a"), (2, "p", "ULTON", "a"), (3, "p", "ULTON", "a"), (4, "q", None, None), (5, None, "x", "y"), (6, None, "x", "y")]
    assert sorted(map(tuple, repaired.collect())) == want
    assert sorted(map(tuple, repair_by_majority(repaired, ["k"], ["city", "a.b"]).collect())) == want


def test_categories_without_values_are_numbered(spark):
    rows = [(1, "S", "a", 1.0), (1, "S", "m", 2.0), (1, "S", "z", None)]
    long = spark.createDataFrame(rows, "provider_id long, state string, category string, value double")
    assert {r["category"]: r["category_id"] for r in knn_scored(long).collect()} == {"a": 3, "m": 2}


def test_entities_equal_joining_all_linked_pairs(spark):
    rng = random.Random(5)
    rows = [(1, "A", "N", "P"), (2, "A", "N", "x"), (3, "y", "N", "P"), (4, "A", "M", "Q"), (5, None, None, "P"), (6, None, None, "P")]
    rows += [(10 + i, *(rng.choice([None, *range(12)]) for _ in range(3))) for i in range(60)]
    rows += [(100 + i, f"c{i // 2}", f"d{(i + 1) // 2}", "chain") for i in range(30)]  # each is linked with the next
    rows = [(r[0], *(None if c is None else str(c) for c in r[1:])) for r in rows]
    entity = {r[0]: r[0] for r in rows}
    for a, b in itertools.combinations(rows, 2):
        if sum(x == y and x is not None for x, y in zip(a[1:], b[1:])) >= 2:
            low, high = sorted((entity[a[0]], entity[b[0]]))
            entity = {k: low if e == high else e for k, e in entity.items()}
    df = spark.createDataFrame(rows, "tid long, number string, name string, phone string")
    got = {r["tid"]: r["entity"] for r in link_entities(df, "tid", ["number", "name", "phone"]).collect()}
    assert got == entity and entity[3] == 1 and entity[4] == 4 and entity[129] == 100
    assert link_entities(df.limit(0), "tid", ["number", "name", "phone"]).count() == 0


def test_candidates_with_too_many_exceptions_are_not_counted_on(spark, monkeypatch):
    rows = [(f"k{i}", f"n{i}" if i else "n1", str(i * 7919 % 13), str(i * 104729 % 11)) for i in range(400) for _ in range(2)]
    asked = []
    count = dependencies.count_exceptions

    def counting(cells, width, candidates, part=None):
        asked.append((part, len(candidates)))
        return count(cells, width, candidates, part)

    monkeypatch.setattr(dependencies, "count_exceptions", counting)
    df = spark.createDataFrame(rows, "key string, name string, x string, y string")
    got = {(r["determinant"], r["target"]): r["exceptions"] for r in column_dependencies(df, df.columns).collect()}
    assert got == {("key", "name"): 0, ("key", "x"): 0, ("key", "y"): 0, ("name", "key"): 2, ("name", "x"): 2, ("name", "y"): 2}
    single = [n for part, n in asked if part is not None][: dependencies.PARTS]
    assert single[0] == 12 and single[-1] == 6
