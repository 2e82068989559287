"""Checking rows against a ground truth stored one cell per row, and comparing table versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions.columns import col
from sparkscrub.operators.relational import join_null_safe


def flag_correct(
    dirty: DataFrame, truth: DataFrame, on: Sequence[str], flag: str = "correct_flg"
) -> DataFrame:
    """Add ``flag`` = '1' where some truth row equals the row on all ``on`` columns.

    Matching is by content, nulls equal; other rows get null.  The truth is
    reduced to its distinct ``on`` tuples first, so repeated dirty or truth
    rows never multiply the output: one row out per dirty row.
    """
    marks = truth.select(*[col(c) for c in on]).distinct().withColumn(flag, F.lit("1"))
    return join_null_safe(dirty, marks, on, "left")


def cell_differences(
    dirty: DataFrame, truth_wide: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Per attribute: cells compared and cells that differ from the truth.

    Dirty rows are joined to the one truth row of their ``key``; a cell differs
    unless both are null or both hold the same text.  One aggregate over the
    joined rows, then one row per attribute.
    """
    t = truth_wide.select(col(key), *[col(a).alias(f"__t_{i}") for i, a in enumerate(attributes)])
    joined = dirty.select(col(key), *[col(a) for a in attributes]).join(t, key, "inner")
    sums = [
        F.count(F.when(~col(a).eqNullSafe(F.col(f"__t_{i}")), F.lit(1))).alias(f"e{i}")
        for i, a in enumerate(attributes)
    ]
    agg = joined.agg(F.count(F.lit(1)).alias("cells"), *sums)
    rows = F.array(
        *[F.struct(F.lit(a).alias("attribute"), F.col(f"e{i}").alias("errors")) for i, a in enumerate(attributes)]
    )
    out = agg.select("cells", F.explode(rows).alias("r"))
    return out.select(
        F.col("r.attribute").alias("attribute"),
        F.col("cells"),
        F.col("r.errors").alias("errors"),
        F.try_divide(F.col("r.errors").cast("double"), F.col("cells").cast("double")).alias("error_rate"),
    )


def changed_cells(
    old: DataFrame,
    new: DataFrame,
    key: str,
    columns: Sequence[str],
    old_name: str = "old_value",
    new_name: str = "new_value",
    value_type: str | None = None,
) -> DataFrame:
    """Cells that differ between two versions of a table: ``key``, ``column``, old, new.

    Rows are paired by ``key`` (nulls equal); keys present in only one
    version are not changes.  A cell differs unless both versions are null
    or equal.  The compared cells are cast to one type (``value_type``, else
    the type of the first column) so they fit one column.  One join, then
    each pair of rows is filtered to its changed cells before the explode,
    so unchanged rows emit nothing.
    """
    columns = list(columns)
    vtype = value_type or old.schema[columns[0]].dataType.simpleString()
    o = old.select(col(key), *[col(c).cast(vtype).alias(f"__o{i}") for i, c in enumerate(columns)])
    n = new.select(col(key), *[col(c).cast(vtype).alias(f"__n{i}") for i, c in enumerate(columns)])
    joined = join_null_safe(o, n, [key], "inner")
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"__o{i}").alias("o"), F.col(f"__n{i}").alias("n"))
            for i, c in enumerate(columns)
        ]
    )
    changed = F.filter(cells, lambda s: ~s["o"].eqNullSafe(s["n"]))
    return joined.select(col(key), F.explode(changed).alias("__c")).select(
        col(key),
        F.col("__c.column").alias("column"),
        F.col("__c.o").alias(old_name),
        F.col("__c.n").alias(new_name),
    )
