"""One-dimensional nearest-neighbour outlier scores, exact and distributed.

The score of a value is the mean distance to its ``k`` nearest values in its
group, the value itself included: ``(0 + d1 + ... + d_{k-1}) / k`` where the
``d`` are the ``k-1`` smallest distances to the group's other rows.  Groups
with fewer than ``k`` values get a null score.

In one dimension the nearest others of a value lie within ``k-1`` sorted
positions on either side, so no model or all-pairs search is needed:

1. Rows are first collapsed to distinct ``(group, value)`` pairs with their
   multiplicity -- a partial aggregate that spreads even a huge group over
   many tasks by the hash of the value.  A value repeated ``m`` times has
   ``m-1`` neighbours at distance 0.
2. Each distinct value looks at the ``k-1`` distinct values before and after
   it (``lag``/``lead``) and takes the ``k-1`` smallest distances, counting
   each neighbour as often as it occurs.
3. Scores are joined back to the rows on ``(group, value)``; equal values in
   a group always score equally.

Each group is split into value ranges, a fixed function of the value, and each
range is sorted in its own task.  The ``k-1`` nearest distinct values just
across its edges are copied in, so every score still sees the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkscrub.functions.columns import col
from sparkscrub.operators.quantiles import SLOTS_PER_DOUBLING, slot_of
from sparkscrub.operators.relational import join_null_safe


def _neighbour_sum(dists: list[tuple[Column, Column]], mult: Column, k: int) -> Column:
    """Sum of the ``k-1`` smallest distances, the value's own copies included.

    ``dists`` pairs each neighbouring distinct value's distance with its
    multiplicity; a missing neighbour has a null distance.
    """
    need = k - 1
    parts = [F.array_repeat(F.lit(0.0), F.least(mult - 1, F.lit(need)).cast("int"))]
    for d, m in dists:
        parts.append(
            F.when(d.isNull(), F.array().cast("array<double>")).otherwise(
                F.array_repeat(d, F.least(m, F.lit(need)).cast("int"))
            )
        )
    nearest = F.slice(F.array_sort(F.concat(*parts)), 1, need)
    return F.aggregate(nearest, F.lit(0.0), lambda acc, x: acc + x)


def _scores_in_window(d: DataFrame, by: Sequence[str], k: int) -> Column:
    """Score column for distinct values ``d`` (``__v``, ``__m``) by sorted neighbours within each range ``__b``."""
    w = Window.partitionBy(*[col(c) for c in by], "__b").orderBy("__v")
    v = F.col("__v")
    dists = []
    for j in range(1, k):
        dists.append((v - F.lag("__v", j).over(w), F.lag("__m", j).over(w)))
        dists.append((F.lead("__v", j).over(w) - v, F.lead("__m", j).over(w)))
    return _neighbour_sum(dists, F.col("__m"), k)


def distinct_value_scores(
    df: DataFrame, value: str, by: Sequence[str], k: int = 3, ranges: int = SLOTS_PER_DOUBLING
) -> DataFrame:
    """Scores per distinct ``(by, value)``: columns ``by``, ``value``, ``group_size``, ``score``.

    ``ranges`` is how many value ranges lie between a number and its double.
    It changes how the work is shared out, never the scores.
    """
    by = list(by)
    d = (
        df.where(col(value).isNotNull())
        .groupBy(*[col(c) for c in by], col(value).alias("__v"))
        .agg(F.count(F.lit(1)).alias("__m"))
    )
    sizes = d.groupBy(*[col(c) for c in by]).agg(F.sum("__m").alias("group_size"))
    out = join_null_safe(_scores_by_range(d.withColumn("__b", slot_of(F.col("__v"), ranges)), by, k), sizes, by, "inner")
    score = F.when(F.col("group_size") >= k, F.col("__s") / F.lit(float(k)))
    return out.select(*[col(c) for c in by], F.col("__v").alias(value), "group_size", score.alias("score"))


def _scores_by_range(bucketed: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Distinct-value scores computed per value range ``__b`` of each group."""
    need = k - 1
    # The k-1 smallest and largest distinct values of every non-empty range.
    wb = Window.partitionBy(*[col(c) for c in by], "__b").orderBy("__v")
    wbd = Window.partitionBy(*[col(c) for c in by], "__b").orderBy(F.col("__v").desc())
    ranked = bucketed.withColumn("__ra", F.row_number().over(wb)).withColumn(
        "__rd", F.row_number().over(wbd)
    )
    pair = F.struct(F.col("__v").alias("v"), F.col("__m").alias("m"))
    edges = (
        ranked.where((F.col("__ra") <= need) | (F.col("__rd") <= need))
        .groupBy(*[col(c) for c in by], "__b")
        .agg(
            F.collect_list(F.when(F.col("__ra") <= need, pair)).alias("__lo"),
            F.collect_list(F.when(F.col("__rd") <= need, pair)).alias("__hi"),
        )
    )
    # Ghost values for each range: the k-1 largest of the ranges before it and
    # the k-1 smallest of the ranges after it.  Every non-empty range holds at
    # least one distinct value, so k-1 neighbouring ranges on each side suffice.
    we = Window.partitionBy(*[col(c) for c in by]).orderBy("__b")
    before = F.flatten(F.collect_list("__hi").over(we.rowsBetween(-need, -1)))
    after = F.flatten(F.collect_list("__lo").over(we.rowsBetween(1, need)))
    ghosts = edges.select(
        *[col(c) for c in by],
        "__b",
        F.slice(F.reverse(F.array_sort(before)), 1, need).alias("__before"),
        F.slice(F.array_sort(after), 1, need).alias("__after"),
    )
    ghost_rows = ghosts.select(
        *[col(c) for c in by],
        "__b",
        F.explode(F.concat("__before", "__after")).alias("__g"),
    ).select(
        *[col(c) for c in by],
        "__b",
        F.col("__g.v").alias("__v"),
        F.col("__g.m").alias("__m"),
        F.lit(True).alias("__ghost"),
    )
    own = bucketed.select(*[col(c) for c in by], "__b", "__v", "__m", F.lit(False).alias("__ghost"))
    both = own.unionByName(ghost_rows)
    scored = both.withColumn("__s", _scores_in_window(both, by, k))
    return scored.where(~F.col("__ghost")).select(*[col(c) for c in by], "__v", "__m", "__s")


def knn_scores(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    k: int = 3,
    ranges: int = SLOTS_PER_DOUBLING,
    score: str = "score",
    size: str = "group_size",
) -> DataFrame:
    """Add the neighbour score and the group's non-null row count to each row.

    Rows with a null value get null in both columns.  Null is an ordinary
    group value.  ``ranges`` is the number of value ranges per doubling.
    """
    by = list(by)
    scores = distinct_value_scores(df, value, by, k, ranges).withColumnsRenamed(
        {"group_size": size, "score": score}
    )
    return join_null_safe(df, scores, by + [value], "left")
