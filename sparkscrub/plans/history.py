"""How the indicator reports came in over time, and whether their roll-ups agree with their parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkscrub.config import materialize
from sparkscrub.functions.columns import col, scalar_values
from sparkscrub.operators.relational import join_null_safe, union_all
from sparkscrub.plans.indicators import indicator_rows, merge_labels
from sparkscrub.schemas import K6

# Larger sketches are more exact: this size keeps a median's rank within a quarter of one per cent.
SKETCH_SIZE = 2_000


def figures_as_known(rows: DataFrame) -> DataFrame:
    """For each month's end, indicator and year: the figures known by then, their mean, and how many changed later.

    A key's figure holds from the month of its report until the month of the
    next one.  Each such span adds to the totals where it begins and is taken
    out where it ends, so running sums over the months give every month's
    figures without a row for each figure and month.  The totals are decimals
    with ten places, so what is taken out leaves no rounding error behind.
    """
    month = F.trunc("reported_at", "month").alias("month")
    latest = (
        rows.where("value is not null")
        .groupBy(*map(col, K6), month)
        .agg(F.max_by("value", F.struct("reported_at", "value")).alias("value"))
    )
    key = Window.partitionBy(*map(col, K6))
    spans = latest.withColumns(
        {"until": F.lead("month").over(key.orderBy("month")), "revised": (col("value") != F.max_by("value", "month").over(key)).cast("long")}
    )

    def turn(at: str, sign: int) -> Column:
        return F.struct(F.col(at).alias("month"), F.lit(sign).alias("figures"), (sign * col("value").cast("decimal(28, 10)")).alias("total"), (sign * F.col("revised")).alias("revised"))

    by = ["indicator", "year"]
    turns = spans.select(*by, F.explode(F.array(turn("month", 1), turn("until", -1))).alias("turn")).select(*by, "turn.*").where("month is not null")
    last = scalar_values(rows.where("value is not null").agg(F.max(F.trunc("reported_at", "month")).alias("last")))["last"]
    calendar = latest.groupBy(*by).agg(F.min("month").alias("first")).select(
        *by, F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month")
    )
    so_far = Window.partitionBy(*by).orderBy("month")
    sums = union_all(turns, calendar).groupBy(*by, "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("figures", "total", "revised")])
    known = sums.select(*by, "month", *[F.sum(c).over(so_far).alias(c) for c in ("figures", "total", "revised")])
    return known.select("month", *by, "figures", (F.col("total").cast("double") / F.col("figures")).alias("mean_value"), F.col("revised").alias("revised_later"))


def indicator_figures_as_known(spark: SparkSession, table_dir: str) -> DataFrame:
    return figures_as_known(indicator_rows(spark, table_dir))


def summarize_quarters(rows: DataFrame) -> DataFrame:
    """One row per indicator and quarter of loading: the number of values and a quantile sketch of them."""
    quarter = F.trunc("reported_at", "quarter").alias("quarter")
    valued = rows.where("value is not null and indicator is not null")
    return valued.groupBy("indicator", quarter).agg(F.count("value").alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def period_medians(summaries: DataFrame) -> DataFrame:
    """The median of each indicator over every span of quarters, from the stored summaries alone.

    For each first quarter the sketches of the later ones are merged one after
    another, and each step answers one span.
    """
    quarters = F.collect_set("quarter").over(Window.partitionBy("indicator"))
    starts = summaries.withColumn("quarters", quarters).select(
        "indicator", F.explode(F.filter("quarters", lambda q: q <= F.col("quarter"))).alias("from_quarter"), F.col("quarter").alias("to_quarter"), "n", "sketch"
    )
    so_far = Window.partitionBy("indicator", "from_quarter").orderBy("to_quarter")
    merged = starts.withColumns({"n": F.sum("n").over(so_far), "sketch": F.kll_merge_agg_double("sketch").over(so_far)})
    median = F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median_value")
    return merged.select("indicator", "from_quarter", "to_quarter", "n", median)


def indicator_period_medians(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate medians over any span of quarters; the summaries are written first, and reports never read again."""
    return period_medians(materialize(summarize_quarters(indicator_rows(spark, table_dir)), "quarter-summaries"))


def rollup_conflicts(rows: DataFrame) -> DataFrame:
    """Figures for all genders or all races outside the range of the figures that they sum up."""
    valued = merge_labels(rows.where("value is not null"))
    found = []
    for dimension, whole, part in (
        ("gender", "Both", col("gender").isin("Female", "Male")),
        ("race_ethnicity", "All", col("race_ethnicity") != "All"),
    ):
        shared = [c for c in K6 if c != dimension]
        # One row per part first, so the count of different parts needs no distinct aggregate.
        each = valued.where(part).groupBy(*map(col, K6)).agg(F.min("value").alias("low"), F.max("value").alias("high"))
        ranges = each.groupBy(*map(col, shared)).agg(F.count("*").alias("parts"), F.min("low").alias("part_min"), F.max("high").alias("part_max"))
        checked = join_null_safe(valued.where(col(dimension) == whole), ranges.where("parts >= 2"), shared)
        outside = checked.where("value < part_min or value > part_max")
        found.append(outside.select(F.lit(dimension).alias("dimension"), *K6, "value", "parts", "part_min", "part_max"))
    return union_all(*found)


def indicator_rollup_conflicts(spark: SparkSession, table_dir: str) -> DataFrame:
    return rollup_conflicts(indicator_rows(spark, table_dir))
