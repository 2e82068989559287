"""Rows that stand for the same thing although some of their identifying cells differ."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.config import materialize
from sparkscrub.functions.columns import all_not_null, col


def link_entities(df: DataFrame, row_id: str, columns: Sequence[str], least: int = 2) -> DataFrame:
    """The entity of each row: ``row_id`` and ``entity``, the smallest row id that links can reach.

    Two rows are linked if at least ``least`` of ``columns`` are equal in both
    and not null.  A row without links is an entity by itself.

    Rows are never compared in pairs: those with the same values in one choice
    of ``least`` columns meet in a group, and each round passes the smallest id
    on through the groups and then through the rows that have it.  Every round
    is written to the shared folder, so a lost executor costs one round at most.
    """
    keys = [
        F.when(all_not_null(chosen), F.xxhash64(F.lit(i), *[F.struct(col(c)) for c in chosen]))
        for i, chosen in enumerate(combinations(columns, least))
    ]
    rows = df.select(col(row_id).alias("id"), F.explode(F.array(*keys)).alias("key"))
    members = materialize(rows.where("key is not null"), "entity-keys")
    labels = materialize(df.select(col(row_id).alias("id"), col(row_id).alias("label")), "entities")
    while True:
        lowest = members.join(labels, "id").groupBy("key").agg(F.min("label").alias("low"))
        reached = members.join(lowest, "key").groupBy("id").agg(F.min("low").alias("low"))
        passed = labels.join(reached, "id", "left").select("id", F.col("label").alias("before"), F.coalesce("low", "label").alias("near"))
        passed = materialize(passed, "entities")
        further = passed.select(F.col("id").alias("near"), F.col("near").alias("label"))
        after = materialize(passed.join(further, "near").select("id", "before", "label"), "entities")
        labels = after.select("id", "label")
        if after.where("label != before").isEmpty():
            return labels.select(F.col("id").alias(row_id), F.col("label").alias("entity"))
