"""Neighbour scores over several measures, against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from sparkscrub.operators.joint import joint_scores

SCHEMA = "who long, a double, b double, c double, note string"


def by_all_pairs(rows):
    full = [r for r in rows if None not in r[1:4]]
    at = np.array([r[1:4] for r in full], float).reshape(-1, 3)
    spread = at.std(axis=0, ddof=1) if len(at) > 1 else np.zeros(3)
    at = np.where(spread > 0, (at - at.mean(axis=0)) / np.where(spread > 0, spread, 1), 0) if len(at) else at
    scores = {}
    for row, point in zip(full, at):
        others = {}
        for other, place in zip(full, at):
            if other[0] != row[0]:
                others[other[0]] = min(others.get(other[0], np.inf), float(np.linalg.norm(point - place)))
        near = sorted(others.values())[:2]
        scores[row] = sum(near) / 3 if len(near) == 2 else None
    return [scores.get(row) for row in rows]


def check(spark, rows, **sizes):
    found = joint_scores(spark.createDataFrame(rows, SCHEMA), "who", ["a", "b", "c"], **sizes).collect()
    found = {(r["who"], r["a"], r["b"], r["c"], r["note"]): r["score"] for r in found}
    assert len(found) == len(set(rows))
    for row, score in zip(rows, by_all_pairs(rows)):
        assert found[row] == (score if score is None else pytest.approx(score, abs=1e-9)), row


def test_many_cells_with_crowds_revisions_and_outliers(spark):
    draw = np.random.default_rng(3)
    rows = [(i, *map(float, draw.normal(0, 1, 3).round(1)), "one") for i in range(300)]
    rows += [(i, r[1] + 0.1, r[2], r[3], "revised") for i, r in enumerate(rows[:40])]
    rows += [(1000 + i, 0.5, 0.5, 0.5, "same") for i in range(60)]
    rows += [(2000, 40.0, -40.0, 40.0, "far"), (2001, None, 1.0, 1.0, "gap"), (None, 1.0, 1.0, 1.0, "nobody")]
    check(spark, rows, cell_rows=20)


def test_few_entities_and_a_constant_measure(spark):
    check(spark, [(1, 1.0, 2.0, 7.0, "x"), (1, 2.0, 2.0, 7.0, "y"), (2, 3.0, 4.0, 7.0, "x")])
    check(spark, [(1, 1.0, 2.0, 7.0, "x"), (2, 2.0, 2.0, 7.0, "y"), (3, 3.0, 4.0, 7.0, "x")])


def test_empty_table(spark):
    assert joint_scores(spark.createDataFrame([], SCHEMA), "who", ["a", "b", "c"]).count() == 0
