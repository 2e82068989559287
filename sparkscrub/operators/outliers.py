"""Outlier removal by z-score and by nearest-neighbour distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.operators.knn import knn_scores
from sparkscrub.operators.relational import anti_join
from sparkscrub.operators.scores import zscore


def keep_z_inliers(df: DataFrame, value: str, by: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """Keep rows whose within-group sample z-score is below ``threshold``.

    One-sided: very low values stay.  Rows whose z is undefined (null value,
    null group part, one-value or constant group) are dropped.
    """
    return zscore(df, value, by, ddof=1, name="__z").where(F.col("__z") < threshold).drop("__z")


def z_outliers(df: DataFrame, value: str, by: Sequence[str], threshold: float = 4.0) -> DataFrame:
    """Rows whose within-group sample z-score exceeds ``threshold``."""
    return zscore(df, value, by, ddof=1, name="__z").where(F.col("__z") > threshold).drop("__z")


def drop_z_outliers(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    threshold: float = 4.0,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Remove rows whose z-score exceeds ``threshold``; undefined z stays.

    With ``keys``, every row equal to an outlier on those columns (nulls
    equal) goes too.
    """
    if keys is None:
        z = zscore(df, value, by, ddof=1, name="__z")
        return z.where(~F.coalesce(F.col("__z") > threshold, F.lit(False))).drop("__z")
    out = z_outliers(df, value, by, threshold)
    return anti_join(df, out, keys)


def drop_knn_outliers(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    threshold: float,
    k: int = 3,
    min_group_size: int | None = None,
) -> DataFrame:
    """Remove rows whose neighbour score is strictly above ``threshold``.

    Only groups with at least ``min_group_size`` (default ``k``) non-null
    values are tested; null values and smaller groups pass through.  Every
    group is treated.
    """
    min_size = k if min_group_size is None else min_group_size
    scored = knn_scores(df, value, by, k, score="__s", size="__n")
    out = (F.col("__n") >= min_size) & (F.col("__s") > threshold)
    return scored.where(~F.coalesce(out, F.lit(False))).drop("__s", "__n")
