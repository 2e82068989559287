"""Repairing invalid measure cells."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions.columns import col, scalar_values
from sparkscrub.operators.quantiles import column_medians


def nullify(df: DataFrame, cols: Sequence[str], invalid: Callable[[Column], Column] | None = None) -> DataFrame:
    """Blank out the cells of ``cols`` that are ``invalid`` (default: negative)."""
    bad = invalid or (lambda c: c < 0)
    return df.withColumns({c: F.when(~F.coalesce(bad(col(c)), F.lit(False)), col(c)) for c in cols})


def _valid_medians(df: DataFrame, cells: Mapping[str, Column], approx: bool) -> dict[str, Column]:
    """Median of the non-negative cells of each column: exact, or from a fixed-size sketch."""
    valid = {c: F.when(cell >= 0, cell) for c, cell in cells.items()}
    if not approx:
        return column_medians(df, valid)
    return scalar_values(df.agg(*[F.percentile_approx(cell, 0.5, 10000).alias(c) for c, cell in valid.items()]))


def repair_negatives(
    df: DataFrame, cols: Sequence[str], null_as: float | None = None, approx: bool = False
) -> DataFrame:
    """Replace negative cells by the column median of the valid cells.

    The median (interpolated) of each column is taken over its non-negative,
    non-null cells of the whole table; missing cells stay missing.  With
    ``null_as`` the missing cells are first parked at that value, which then
    counts in the median, and at the end every cell equal to it, parked or
    real, becomes null -- the behaviour of parking nulls at a sentinel.

    All columns are counted in one pass over the table; ``approx`` swaps the
    exact medians for fixed-size quantile sketches.
    """
    cols = list(cols)
    cells = {c: (F.coalesce(col(c), F.lit(float(null_as))) if null_as is not None else col(c)) for c in cols}
    medians = _valid_medians(df, cells, approx)
    repaired = {}
    for c in cols:
        cell = F.when(cells[c] < 0, medians[c]).otherwise(cells[c])
        if null_as is not None:
            cell = F.when(cell == F.lit(float(null_as)), F.lit(None).cast("double")).otherwise(cell)
        repaired[c] = cell
    return df.withColumns(repaired)


def repair_report(df: DataFrame, cols: Sequence[str], approx: bool = False) -> DataFrame:
    """One row per column of ``cols``: what ``repair_negatives`` does to it.

    Columns: ``measure``, ``rows``, ``missing`` (null cells, which stay
    missing), ``negatives`` (cells the repair replaces) and ``median_used``
    (the median of the valid cells that replaces them; null when the column
    has no valid cell).  One aggregate counts the cells of every column, then
    its one row is turned into one row per column.
    """
    cols = list(cols)
    medians = _valid_medians(df, {c: col(c) for c in cols}, approx)
    summaries = [
        F.struct(
            F.lit(c).alias("measure"),
            F.count(F.when(col(c).isNull(), F.lit(1))).alias("missing"),
            F.count(F.when(col(c) < 0, F.lit(1))).alias("negatives"),
            medians[c].alias("median_used"),
        )
        for c in cols
    ]
    one_row = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*summaries).alias("__per_column"))
    per_column = one_row.select("rows", F.explode("__per_column").alias("__c"))
    return per_column.select("__c.measure", "rows", "__c.missing", "__c.negatives", "__c.median_used")
