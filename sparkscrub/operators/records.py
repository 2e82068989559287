"""Imputation followed by duplicate resolution, in one go.

Most record keys are reported once.  Their rows have neither repeats nor
conflicts, so one aggregate per key both finds them and carries them whole.
Only the rows of the other keys are looked at again: all decisions about them
depend on the distinct ``(record key, value)`` pairs and their counts.  A pair
that stands for a single row carries that row's other columns along, so the
full rows are never joined to the decisions.

Likewise only groups with a missing value need a median, and only missing
values are joined to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.config import materialize
from sparkscrub.functions.columns import all_not_null, col, scalar_values
from sparkscrub.operators.quantiles import exact_quantiles, pooled_median
from sparkscrub.operators.relational import join_few, join_null_safe
from sparkscrub.operators.text_keys import split_keys, whole_keys


def impute_then_resolve(
    df: DataFrame,
    record_keys: Sequence[str],
    group_keys: Sequence[str],
    value: str,
    stat: str = "median",
    max_z: float = 1.0,
    text_keys: Sequence[str] = (),
) -> DataFrame:
    """Same rows as ``resolve_duplicates(impute(df, value, group_keys, stat), record_keys, value)``.

    ``group_keys`` must be a subset of ``record_keys`` (the imputation group
    is coarser than the record key), so every pair belongs to one group.  The
    other columns need an order.  ``text_keys`` names those that hold keys of
    texts (``with_text_keys``); they are carried as numbers, which need no sorting.
    """
    rk, gk = list(record_keys), list(group_keys)
    if not set(gk) <= set(rk):
        raise ValueError("group_keys must be a subset of record_keys")
    columns = [col(c) for c in df.columns]
    df = split_keys(df, text_keys)
    v, m, fill = col(value), F.col("__m"), F.col("__fill")
    by_record = [col(c) for c in rk]
    others = [c for c in df.columns if c not in (*rk, value)]
    # Of a single row, the largest value of each column is that row's own.
    carried = [F.max(col(c)).alias(c) for c in others]

    records = materialize(df.groupBy(*by_record).agg(F.count("*").alias("__m"), F.max(v).alias(value), *carried), "records")
    once = records.where(m == 1)
    repeated = join_few(df, records.where(m > 1).select(*by_record), rk)
    repeated = materialize(repeated.groupBy(*by_record, v).agg(F.count("*").alias("__m"), *carried), "repeated-records")

    # Imputation: statistics of the groups with missing values, weighted by how often each value occurs.
    pairs = once.select(*by_record, v, m).unionByName(repeated.select(*by_record, v, m))
    lacking = pairs.where(all_not_null(gk) & v.isNull()).select(*[col(c) for c in gk]).distinct()
    lacking = materialize(lacking.withColumn("__group", F.monotonically_increasing_id()), "groups-with-gaps")
    reported = materialize(join_few(pairs, lacking, gk).select("__group", v.alias("__v"), "__m"), "values-of-groups-with-gaps")
    pv = F.col("__v")
    if stat == "median":
        stats = exact_quantiles(reported, ["__group"], "__v", [0.5], "__m").select(
            "__group", F.col("quantiles")[0].alias("__fill"), F.col("missing").alias("__missing")
        )
    else:
        stats = reported.groupBy("__group").agg(
            F.try_divide(F.sum(pv * m), F.sum(F.when(pv.isNotNull(), m))).alias("__fill"),
            F.sum(F.when(pv.isNull(), m)).alias("__missing"),
        )
    stats = materialize(stats.where(fill.isNotNull()), "group-fills")
    pool = reported.where(pv.isNotNull()).select("__v", "__m").union(stats.select("__fill", "__missing"))
    if stat == "median":
        pool_value = pooled_median(pool, "__v", "__m")
    else:
        pool_value = scalar_values(pool.agg(F.try_divide(F.sum(pv * m), F.sum("__m")).alias("p")))["p"]
    fills = lacking.join(stats, "__group").select(*[col(c) for c in gk], "__fill")

    def filled(rows: DataFrame) -> DataFrame:
        gaps = join_null_safe(rows.where(v.isNull()), fills, gk, "left").withColumn(value, F.coalesce(fill, pool_value))
        return rows.where(v.isNotNull()).unionByName(gaps.drop("__fill"))

    # Resolution of the repeated keys over the filled values.
    counted = filled(repeated).groupBy(*by_record, v).agg(F.sum("__m").alias("__m"), *carried)
    single = materialize(counted.where(m == 1).drop("__m"), "single-reports")
    key_n = single.groupBy(*by_record).agg(F.count("*").alias("__kn")).where("__kn > 1").drop("__kn")
    conflicting = join_null_safe(single.select(*by_record, v), key_n, rk, "left_semi")
    st = scalar_values(conflicting.agg(F.avg(v).alias("m"), F.stddev_pop(v).alias("s")))
    z = F.try_divide(v - st["m"], F.nullif(st["s"], F.lit(0.0)))
    averaged = (
        conflicting.where(all_not_null(rk) & (F.abs(z) < F.lit(max_z * (1 - 1e-9)))).groupBy(*by_record).agg(F.avg(v).alias(value))
    )
    keep = join_null_safe(single, averaged.select(*by_record), rk, "left_anti")
    types = {fld.name: fld.dataType for fld in df.schema.fields}
    new_rows = averaged.select(*[F.lit(None).cast(types[c]).alias(c) if c in others else col(c) for c in df.columns])
    resolved = filled(once).drop("__m").unionByName(keep).unionByName(new_rows)
    return whole_keys(resolved, text_keys).select(*columns)
