"""Per-group z-scores and dense group numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.config import materialize
from sparkscrub.functions.columns import all_not_null, col, concat_key, scalar_values
from sparkscrub.operators.relational import join_null_safe


def zscore(
    df: DataFrame, value: str, by: Sequence[str] = (), ddof: int = 1, name: str = "z"
) -> DataFrame:
    """Add ``name`` = (value - group mean) / group standard deviation.

    ``ddof=1`` uses the sample deviation, ``ddof=0`` the population one.  The
    statistics come from a partial aggregate joined back on the group, so a
    huge group is summarised map-side instead of being sorted in one task.
    Rows with a null value, a null group part, a one-value group (sample
    deviation) or zero deviation get a null score.  With no ``by`` the whole
    table is one group and its statistics come from one one-row aggregate.
    """
    v = col(value)
    dev = F.stddev_samp(v) if ddof == 1 else F.stddev_pop(v)
    if not by:
        stats = scalar_values(df.agg(F.avg(v).alias("m"), dev.alias("s")))
        return df.withColumn(name, F.try_divide(v - stats["m"], F.nullif(stats["s"], F.lit(0.0))))
    by = list(by)
    stats = (
        df.where(all_not_null(by) & v.isNotNull())
        .groupBy(*[col(c) for c in by])
        .agg(F.avg(v).alias("__mean"), dev.alias("__sd"))
    )
    joined = join_null_safe(df, stats, by, "left")
    z = F.try_divide(v - F.col("__mean"), F.nullif(F.col("__sd"), F.lit(0.0)))
    return joined.withColumn(name, z).drop("__mean", "__sd")


def dense_rank_distinct(
    df: DataFrame, column: str, name: str = "rank", descending: bool = True
) -> DataFrame:
    """Number the distinct values of ``column`` 1, 2, ... in sort order.

    The distinct values are range-partitioned and sorted inside each range,
    so no task ever holds more than its own slice; each value then gets its
    position within the slice plus the number of values in all earlier
    slices.  As in ``RDD.zipWithIndex``, only the slice sizes -- one number
    per partition -- reach the driver, which turns them into offsets.  The
    numbered values are written once below the shared folder, so positions
    stay fixed if a task is re-run.  Nulls sort last in either direction.
    """
    order = col(column).desc_nulls_last() if descending else col(column).asc_nulls_last()
    values = df.select(col(column)).distinct()
    numbered = materialize(
        values.repartitionByRange(order)
        .sortWithinPartitions(order)
        .withColumn("__id", F.monotonically_increasing_id()),
        "ranked-values",
    )
    # monotonically_increasing_id puts the partition index in the upper bits
    # and the position inside the partition in the lower 33 bits.
    part = F.shiftright(F.col("__id"), 33)
    pos = F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = dict(numbered.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(p, 0)
    if not offsets:
        return numbered.select(col(column), F.lit(None).cast("long").alias(name))
    start = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), (part + 1).cast("int"))
    return numbered.select(col(column), (start + pos + 1).cast("long").alias(name))


def category_ids(
    df: DataFrame, by: Sequence[str], name: str = "category_id", key_name: str = "key_text"
) -> DataFrame:
    """Number the distinct groups of ``by`` by their concatenated key text.

    ``key_text`` joins the parts with no separator, writing null as ``nan``;
    the id is the dense rank of that text in descending code-point order,
    from 1, so different groups with equal text share an id.  Only the
    distinct key texts are ranked, with a distributed sort
    (``dense_rank_distinct``), and the ids are joined back to the groups.
    """
    by = list(by)
    keys = df.select(*[col(c) for c in by]).distinct().withColumn(key_name, concat_key(by))
    ids = dense_rank_distinct(keys, key_name, "__rank", descending=True)
    return keys.join(ids, key_name).select(
        *[col(c) for c in by], col(key_name), F.col("__rank").cast("int").alias(name)
    )
