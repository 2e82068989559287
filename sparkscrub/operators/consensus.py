"""Repairing cells by what most rows of the same thing say."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions.columns import col
from sparkscrub.operators.relational import join_null_safe


def most_frequent(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group of ``by`` the most frequent value of each text column; of equally frequent ones the smallest.

    Nulls don't count; a group without any value gets null.  The values are
    counted by partial aggregates, so a group with most of the rows is never
    gathered in one task.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), col(c).alias("cell")) for i, c in enumerate(columns)]))
    keys = [col(c) for c in by]
    counted = df.select(*keys, cells.alias("__c")).groupBy(*keys, F.col("__c.at").alias("__at"), F.col("__c.cell").alias("__cell")).agg(
        F.count("__c.cell").alias("__n")
    )
    order = F.struct(-F.col("__n"), F.col("__cell"))
    best = [
        F.min_by("__cell", F.when((F.col("__at") == i) & F.col("__cell").isNotNull(), order)).alias(c) for i, c in enumerate(columns)
    ]
    return counted.groupBy(*keys).agg(*best)


def repair_by_majority(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Give every row the most frequent value of its group in each of ``columns``; missing cells are filled likewise."""
    best = most_frequent(df, by, columns).withColumnsRenamed({c: f"__best_{c}" for c in columns})
    joined = join_null_safe(df, best, by, "left")
    return joined.select(*[(col(f"__best_{c}") if c in columns else col(c)).alias(c) for c in df.columns])
