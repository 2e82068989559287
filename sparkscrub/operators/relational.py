"""Filters, null-safe joins and set operations.

Every join here matches null keys to each other, as the cleaning rules
require.  Spark plans ``<=>`` conditions as ordinary hash or sort-merge
equi-joins, and adaptive execution can still broadcast a small side or split
a skewed key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions.columns import any_null, col


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Equi-join on ``keys`` where null matches null.

    The right side's key columns are renamed and dropped after the join, so
    the result carries one copy of each key, taken from the left.  Other
    columns that both sides have get the ``suffixes``.
    """
    keys = list(keys)
    if not how.removeprefix("left").strip("_") in ("semi", "anti"):
        clashing = set(left.columns) & set(right.columns) - set(keys)
        left, right = (
            side.withColumnsRenamed({c: c + suffix for c in clashing}) for side, suffix in zip((left, right), suffixes)
        )
    renamed = right.withColumnsRenamed({k: f"__r_{i}" for i, k in enumerate(keys)})
    cond = [col(k).eqNullSafe(F.col(f"__r_{i}")) for i, k in enumerate(keys)]
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return out
    return out.drop(*[f"__r_{i}" for i in range(len(keys))])


def _key_bits(keys: Sequence[str]) -> tuple[Column, Column, Column]:
    """The hash of the ``keys``, the number of its word in a map of 2**26 bits, and its bit there, given the hash as ``__at``."""
    at = F.xxhash64(*[col(k) for k in keys])
    return at, F.shiftrightunsigned(at, 44), F.expr("shiftleft(1L, cast(__at & 63 as int))")


def _with_bits(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    at, word, bit = _key_bits(keys)
    bits = right.select(word.alias("__word"), at.alias("__at")).groupBy("__word").agg(F.bit_or(bit).alias("__bits"))
    return left.select("*", word.alias("__word"), at.alias("__at")).join(F.broadcast(bits), "__word", how)


def keep_probable(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``left`` whose ``keys`` occur in ``right``, and a few others.

    Each key of ``right`` sets one bit in a map of 2**26 bits.  The map has at
    most 2**20 rows of 64 bits, so it is broadcast whatever the size of the
    tables, and ``left`` stays where it is.
    """
    maybe = _with_bits(left, right, keys, "inner").where(F.col("__bits").bitwiseAND(_key_bits(keys)[2]) != 0)
    return maybe.select(*[col(c) for c in left.columns])


def join_few(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``join_null_safe(left, right, keys)`` for a ``right`` that matches few rows of ``left``, shuffling few of the others.

    Only rows whose keys probably occur in ``right`` (``keep_probable``) go on
    to the join itself.  ``right`` is read twice, so write it first if it is
    costly to compute.
    """
    return join_null_safe(keep_probable(left, right, keys), right, keys)


def drop_few(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``anti_join(left, right, keys)`` for a ``right`` that matches few rows of ``left``, shuffling few of the others.

    Rows whose bit is not set (``keep_probable``) stay where they are; the
    others are looked up in ``right``.  Both tables are read twice, so write
    them first if they are costly to compute.
    """
    unset = F.coalesce(F.col("__bits").bitwiseAND(_key_bits(keys)[2]) == 0, F.lit(True))
    absent = _with_bits(left, right, keys, "left").where(unset).select(*[col(c) for c in left.columns])
    # An outer join, as the optimiser would move an anti-join below the look-up of the bits.
    found = right.select(*[col(k) for k in keys]).distinct().withColumn("__found", F.lit(True))
    looked_up = join_null_safe(keep_probable(left, right, keys), found, keys, "left")
    return absent.unionByName(looked_up.where("__found is null").drop("__found"))


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left rows whose keys do not occur on the right (nulls equal)."""
    return join_null_safe(left, right.select(*[col(k) for k in keys]), keys, "left_anti")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left rows whose keys occur on the right (nulls equal)."""
    return join_null_safe(left, right.select(*[col(k) for k in keys]), keys, "left_semi")


def exclude_values(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Remove rows equal to any listed value; null cells count as different."""
    conds = [~col(c).eqNullSafe(F.lit(v)) for c, v in values.items()]
    return df.where(reduce(lambda a, b: a & b, conds))


def keep_matching(df: DataFrame, column: str, patterns: Sequence[str]) -> DataFrame:
    """Keep rows whose ``column`` matches any of the (unanchored) regexes."""
    return df.where(col(column).rlike("|".join(f"(?:{p})" for p in patterns)))


def rows_with_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a null in at least one of ``cols``."""
    return df.where(any_null(cols))


def keep_groups(df: DataFrame, by: Sequence[str], min_size: int = 4) -> DataFrame:
    """Keep every row of the groups of ``by`` with at least ``min_size`` rows.

    Null is an ordinary group value.  The group sizes come from a partial
    aggregate joined back, so a very large group is counted map-side and its
    rows are never gathered into one task.
    """
    sizes = df.groupBy(*[col(c) for c in by]).agg(F.count(F.lit(1)).alias("__n"))
    big = sizes.where(F.col("__n") >= min_size).drop("__n")
    return join_null_safe(df, big, by, "left_semi")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append by column name, keeping repeats; absent columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def project(df: DataFrame, cols: Sequence[str], types: Mapping[str, str] | None = None) -> DataFrame:
    """Select ``cols`` in order; an absent column becomes a typed null column."""
    types = dict(types or {})
    present = set(df.columns)
    return df.select(
        *[
            col(c) if c in present else F.lit(None).cast(types.get(c, "string")).alias(c)
            for c in cols
        ]
    )


def drop_incomplete(df: DataFrame, entity: str, category: str, value: str, required: str) -> DataFrame:
    """Remove all rows of every entity that has a null ``required`` measure row.

    For long tables (entity, category, value).  Entities without a row for
    that measure stay; null entity ids match each other.
    """
    bad = df.where((col(category) == F.lit(required)) & col(value).isNull()).select(col(entity))
    return anti_join(df, bad, [entity])
