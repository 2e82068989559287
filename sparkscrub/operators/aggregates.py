"""Group statistics: means, sums, medians, quantiles, box plots and shares.

Means and sums are hash aggregates with a map-side partial step.  Exact
medians and quartiles share out the values of a large group over many tasks
(``operators.quantiles``); the ``approx`` variants use a fixed-size quantile
sketch, which takes one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.config import materialize
from sparkscrub.functions.columns import all_not_null, col, scalar_values
from sparkscrub.operators.quantiles import exact_quantiles
from sparkscrub.operators.relational import join_null_safe

APPROX_ACCURACY = 10000


def group_mean(df: DataFrame, by: Sequence[str], value: str, name: str = "mean_value") -> DataFrame:
    """Mean of non-null values per group of ``by``; groups with a null key part are left out."""
    return (
        df.where(all_not_null(by))
        .groupBy(*[col(c) for c in by])
        .agg(F.avg(col(value)).alias(name), F.count(col(value)).alias("n_values"))
    )


def group_median(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    name: str = "median_value",
    approx: bool = False,
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Median of non-null values per group; exact and interpolated unless ``approx``.

    The approximate median is one of the group's values whose rank is within
    ``1/accuracy`` of the group size of the middle rank.
    """
    keys, rows = [col(c) for c in by], df.where(all_not_null(by))
    if not approx:
        found = exact_quantiles(rows, by, value, [0.5])
        return found.select(*keys, F.col("quantiles")[0].alias(name), F.col("n").alias("n_values"))
    return rows.groupBy(*keys).agg(
        F.percentile_approx(col(value), 0.5, accuracy).alias(name), F.count(col(value)).alias("n_values")
    )


def group_sum(df: DataFrame, by: Sequence[str], value: str, name: str = "total") -> DataFrame:
    """Sum per group of non-null key; a group whose values are all null sums to 0."""
    return (
        df.where(all_not_null(by))
        .groupBy(*[col(c) for c in by])
        .agg(F.coalesce(F.sum(col(value)), F.lit(0.0)).alias(name))
    )


def quartiles(
    df: DataFrame, by: Sequence[str], value: str, approx: bool = False, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """n, q1, median and q3 per group (linear interpolation unless ``approx``)."""
    probs = [0.25, 0.5, 0.75]
    keys, rows = [col(c) for c in by], df.where(col(value).isNotNull())
    if approx:
        found = rows.groupBy(*keys).agg(
            F.count(col(value)).alias("n"), F.percentile_approx(col(value), probs, accuracy).alias("quantiles")
        )
    else:
        found = exact_quantiles(rows, by, value, probs)
    return found.select(*keys, "n", *[F.col("quantiles")[i].alias(q) for i, q in enumerate(("q1", "median", "q3"))])


def box_stats(
    df: DataFrame, by: Sequence[str], value: str, whisker: float = 1.5, approx: bool = False
) -> DataFrame:
    """Box-plot numbers per group, the statistics behind a box plot.

    ``n``, quartiles by linear interpolation, whiskers at the extreme values
    within ``whisker`` IQRs of the box (never inside it) and the count of
    fliers outside that range.  Null values are ignored; null keys are an
    ordinary group.  ``approx`` takes the quartiles from a quantile sketch.
    """
    by = list(by)
    q = quartiles(df, by, value, approx=approx)
    rows = join_null_safe(df.where(col(value).isNotNull()).select(*[col(c) for c in by], col(value)), q, by)
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - whisker * iqr
    hi = F.col("q3") + whisker * iqr
    v = col(value)
    return rows.groupBy(*[col(c) for c in by]).agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.least(F.min(F.when(v >= lo, v)), F.first("q1")).alias("whisker_low"),
        F.greatest(F.max(F.when(v <= hi, v)), F.first("q3")).alias("whisker_high"),
        F.count(F.when((v < lo) | (v > hi), F.lit(1))).alias("fliers"),
    )


def share_of_total(df: DataFrame, value: str) -> DataFrame:
    """Add each row's percent of the column total and the rounded amount it stands for.

    ``percent = 100 * value / total`` (null when the total is 0) and
    ``rounded = round_half_even(percent / 100 * total)``: the labels of a pie
    chart.  The rows are written once, so that the total and the shares don't
    each compute them.
    """
    df = materialize(df, "share-rows")
    total = scalar_values(df.agg(F.sum(col(value)).alias("t")))["t"]
    percent = F.try_divide(F.lit(100.0) * col(value), total)
    return df.withColumn("percent", percent).withColumn(
        "rounded", F.bround(F.col("percent") / F.lit(100.0) * total, 0)
    )
