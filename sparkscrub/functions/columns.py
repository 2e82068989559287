"""Helpers for column references, null handling and key columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(name: str) -> Column:
    """Reference a column by its literal name, whatever characters it holds.

    Names with spaces, dots, slashes or newlines are back-quoted so Spark never
    parses them as nested fields.
    """
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in floating-point columns.

    Spark orders NaN above every number and makes it equal to itself, so a NaN
    would pass ``> threshold`` tests; cleaning treats it as missing instead.
    """
    floating = (T.DoubleType, T.FloatType)
    names = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, floating) and (cols is None or f.name in set(cols))
    ]
    if not names:
        return df
    return df.withColumns(
        {n: F.when(F.isnan(col(n)), F.lit(None)).otherwise(col(n)) for n in names}
    )


def any_null(cols: Sequence[str]) -> Column:
    """True where at least one of ``cols`` is null."""
    return reduce(lambda a, b: a | b, [col(c).isNull() for c in cols])


def all_not_null(cols: Sequence[str]) -> Column:
    """True where none of ``cols`` is null."""
    return reduce(lambda a, b: a & b, [col(c).isNotNull() for c in cols])


def concat_key(cols: Sequence[str], sep: str = "", null_text: str = "nan") -> Column:
    """Concatenate columns as text, writing each null as ``null_text``."""
    return F.concat_ws(
        sep, *[F.coalesce(col(c).cast("string"), F.lit(null_text)) for c in cols]
    )


def scalar_values(stats: DataFrame) -> dict[str, Column]:
    """Evaluate a one-row aggregate once and return its cells as literals.

    Whole-table statistics (a pooled median, a mean and deviation, column
    medians) are computed by one distributed aggregate; only its single row
    reaches the driver.  Fixing them as literals also keeps a recomputed task
    from seeing a different value.
    """
    rows = stats.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected a one-row aggregate, got {len(rows)} rows")
    types = {f.name: f.dataType for f in stats.schema.fields}
    return {k: F.lit(v).cast(types[k]) for k, v in rows[0].asDict().items()}
