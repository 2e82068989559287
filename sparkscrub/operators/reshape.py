"""Between wide and long form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions.columns import col


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str],
    var: str = "category",
    value: str = "value",
    value_type: str = "double",
) -> DataFrame:
    """One row per input row and measure column; null cells are kept as rows."""
    cast = df.select(*[col(c) for c in ids], *[col(m).cast(value_type).alias(m) for m in measures])
    return cast.unpivot(list(ids), list(measures), var, value)


def to_wide(
    df: DataFrame,
    index: str,
    attribute: str,
    value: str,
    attributes: Sequence[str],
    order_by: str | None = None,
) -> DataFrame:
    """One row per ``index``; one column per listed attribute, named by it.

    A cell holds the non-null value given for it (repeated cells agree or are
    null); it is null when there is none.  Listed attributes with no cell are
    kept as all-null columns.  With the attribute list given, the pivot is one
    hash aggregate of conditional maxima.  With ``order_by`` a cell takes the
    first non-null value in that column's order instead.
    """
    if order_by is None:
        cell = F.max(col(value))
    else:
        cell = F.min_by(col(value), F.when(col(value).isNotNull(), col(order_by)))
    return df.groupBy(col(index)).pivot(attribute, list(attributes)).agg(cell)
