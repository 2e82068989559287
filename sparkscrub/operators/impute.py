"""Filling missing values from group statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions.columns import all_not_null, col, scalar_values
from sparkscrub.operators.aggregates import APPROX_ACCURACY
from sparkscrub.operators.quantiles import exact_quantiles, pooled_median
from sparkscrub.operators.relational import join_null_safe


def impute(
    df: DataFrame, value: str, by: Sequence[str], stat: str = "median", approx: bool = False
) -> DataFrame:
    """Fill null ``value`` cells from their group, else from a pooled statistic.

    * A null in a group (of ``by``, no null part) that has some value gets the
      group's median (interpolated) or mean.
    * The pool is every row, after that fill, of the groups that had a null
      and are not all-null.  Remaining nulls -- all-null groups and rows with a
      null key part -- get the pool's median or mean; with an empty pool they
      stay null.  Rows with a null key part never join the pool.

    One output row per input row; only ``value`` changes.  With ``approx``
    the group medians come from a fixed-size quantile sketch (one of the
    group's values within 1/10000 of the middle rank), for groups with very
    many distinct values.  The pool statistic is taken over distinct values with
    their counts (each group's fill counts once per null it filled).  Only the rows with a null value are
    joined to the group statistics.
    """
    if stat not in ("median", "mean"):
        raise ValueError("stat must be 'median' or 'mean'")
    by = list(by)
    v = col(value)
    full = all_not_null(by)
    if stat == "median" and not approx:
        stats = exact_quantiles(df.where(full), by, value, [0.5]).select(
            *[col(c) for c in by],
            F.col("quantiles")[0].alias("__fill"),
            F.col("n").alias("__nn"),
            F.col("missing").alias("__nnull"),
        )
    else:
        center = F.percentile_approx(v, 0.5, APPROX_ACCURACY) if approx and stat == "median" else F.avg(v)
        stats = (
            df.where(full)
            .groupBy(*[col(c) for c in by])
            .agg(
                center.alias("__fill"),
                F.count(v).alias("__nn"),
                F.count(F.when(v.isNull(), F.lit(1))).alias("__nnull"),
            )
        )
    pool_groups = stats.where((F.col("__nnull") > 0) & (F.col("__nn") > 0))
    observed = join_null_safe(
        df.where(full & v.isNotNull())
        .groupBy(*[col(c) for c in by], v.alias("__v"))
        .agg(F.count(F.lit(1)).alias("__w")),
        pool_groups.select(*[col(c) for c in by]),
        by,
        "left_semi",
    ).select("__v", "__w")
    fills = pool_groups.select(F.col("__fill").alias("__v"), F.col("__nnull").alias("__w"))
    pool = observed.unionByName(fills).groupBy("__v").agg(F.sum("__w").alias("__w"))
    if stat == "median":
        pool_stat = pooled_median(pool, "__v", "__w")
    else:
        pool_stat = scalar_values(
            pool.agg(F.try_divide(F.sum(F.col("__v") * F.col("__w")), F.sum("__w")).alias("s"))
        )["s"]
    missing = join_null_safe(df.where(v.isNull()), stats.select(*[col(c) for c in by], "__fill"), by, "left")
    missing = missing.withColumn(value, F.coalesce(F.col("__fill"), pool_stat)).drop("__fill")
    return df.where(v.isNotNull()).unionByName(missing.select(*[col(c) for c in df.columns]))


def fill_report(
    df: DataFrame, value: str, by: Sequence[str], stat: str = "median", approx: bool = False
) -> DataFrame:
    """Per group of ``by`` with a missing ``value``: what ``impute`` filled it with.

    Columns: the group keys, ``rows``, ``missing`` (null values before the
    fill), ``fill_source`` -- ``group`` when the group's own statistic was
    used, ``pooled`` when the pooled one was (groups with no value, and the
    group of rows with a null key part), ``unfilled`` when the pool was empty
    -- and ``fill_value``.  The rows are marked before ``impute`` runs and
    summarised by one partial aggregate afterwards, so the report always
    agrees with the filled table.
    """
    by = list(by)
    marked = df.select(*[col(c) for c in by], col(value).alias("__value")).withColumn(
        "__missing", F.col("__value").isNull()
    )
    filled = impute(marked, "__value", by, stat, approx)
    missing = F.col("__missing")
    report = (
        filled.groupBy(*[col(c) for c in by])
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(missing, F.lit(1))).alias("missing"),
            F.max(F.when(missing, F.col("__value"))).alias("fill_value"),
        )
        .where(F.col("missing") > 0)
    )
    own = all_not_null(by) & (F.col("rows") > F.col("missing"))
    source = (
        F.when(own, F.lit("group"))
        .when(F.col("fill_value").isNotNull(), F.lit("pooled"))
        .otherwise(F.lit("unfilled"))
    )
    return report.select(*[col(c) for c in by], "rows", "missing", source.alias("fill_source"), "fill_value")
