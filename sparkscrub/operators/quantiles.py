"""Exact medians and quantiles of groups of any size.

Values are first counted in slots, ranges about one per cent wide, whose number
is bounded however many values there are.  The counts tell which slots hold the
middle ranks, and only the values of those are sorted.  So no task ever holds
all values of a group, and a group with most of the rows is shared out like any
other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkscrub.functions.columns import col, scalar_values
from sparkscrub.operators.relational import join_null_safe

SLOTS_PER_DOUBLING = 64


def slot_of(value: Column, per_doubling: int = SLOTS_PER_DOUBLING) -> Column:
    """A whole number that never falls as ``value`` rises; null for null."""
    size = F.floor(F.least(F.log2(F.abs(value)), F.lit(1100.0)) * per_doubling) + 1100 * per_doubling
    return F.when(value == 0, F.lit(0).cast("long")).when(value > 0, size).when(value < 0, -size)


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probabilities: Sequence[float], weight: str | None = None
) -> DataFrame:
    """Quantiles of ``value`` per group of ``by``, by linear interpolation.

    Columns: the group keys, ``n`` (values), ``missing`` (nulls) and
    ``quantiles``, in the order of ``probabilities``.  With ``weight`` a row
    counts as that many.  Null is an ordinary group key; a group without any
    value has null quantiles.  Without keys the whole table is one group.
    ``df`` is read twice, so write it first if it is costly to compute.
    """
    keys = [col(c) for c in by]
    v, w = F.col("__v"), F.col("__w")
    times = F.lit(1) if weight is None else col(weight)
    rows = df.select(*keys, col(value).cast("double").alias("__v"), times.alias("__w")).withColumn("__slot", slot_of(v))

    group = Window.partitionBy(*keys)
    held = F.col("__held")
    sizes = (
        rows.groupBy(*keys, "__slot")
        .agg(F.sum(F.when(v.isNotNull(), w).otherwise(0)).alias("__held"), F.sum(F.when(v.isNull(), w).otherwise(0)).alias("__nulls"))
        .withColumns(
            {
                "__before": F.sum(held).over(group.orderBy("__slot")) - held,
                "__n": F.sum(held).over(group),
                "__missing": F.sum("__nulls").over(group),
            }
        )
    )
    positions = [(F.col("__n") - 1) * F.lit(float(p)) for p in probabilities]
    ranks = [(F.floor(p), F.ceil(p)) for p in positions]

    def within(rank: Column, start: Column, size: Column) -> Column:
        return (rank >= start) & (rank < start + size)

    wanted = reduce(lambda a, b: a | b, [within(r, F.col("__before"), held) for pair in ranks for r in pair])
    searched = (
        join_null_safe(rows, sizes.where(wanted | (F.col("__n") == 0)).drop("__held", "__nulls"), [*by, "__slot"])
        .groupBy(*keys, "__slot", "__v")
        .agg(F.sum("__w").alias("__w"), *[F.max(c).alias(c) for c in ("__before", "__n", "__missing")])
    )
    earlier = F.sum("__w").over(Window.partitionBy(*keys, "__slot").orderBy("__v")) - w
    searched = searched.withColumn("__start", F.col("__before") + earlier)
    found = [F.max(F.when(within(r, F.col("__start"), w) & v.isNotNull(), v)) for pair in ranks for r in pair]
    picked = searched.groupBy(*keys).agg(
        F.coalesce(F.max("__n"), F.lit(0)).alias("__n"),
        F.coalesce(F.max("__missing"), F.lit(0)).alias("missing"),
        F.array(*found).alias("__found"),
    )
    values = []
    for i, (position, (low, high)) in enumerate(zip(positions, ranks)):
        a, b = F.col("__found")[2 * i], F.col("__found")[2 * i + 1]
        values.append(F.when(a == b, a).otherwise((high - position) * a + (position - low) * b))
    return picked.select(*keys, F.col("__n").alias("n"), "missing", F.array(*values).alias("quantiles"))


def pooled_median(df: DataFrame, value: str, weight: str | None = None) -> Column:
    """The exact median of a whole column, as a literal; null if there is no value."""
    found = exact_quantiles(df, [], value, [0.5], weight)
    return scalar_values(found.select(F.col("quantiles")[0].alias("median")))["median"]


def column_medians(df: DataFrame, cells: Mapping[str, Column]) -> dict[str, Column]:
    """The exact median of each of the named ``cells``, as literals.

    All columns are counted in one pass; one row per column reaches the driver.
    """
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), c.cast("double").alias("cell")) for n, c in cells.items()])
    long = df.select(F.explode(pairs).alias("pair")).select("pair.name", "pair.cell")
    found = {r["name"]: r["quantiles"][0] for r in exact_quantiles(long, ["name"], "cell", [0.5]).collect()}
    return {name: F.lit(found.get(name)).cast("double") for name in cells}
