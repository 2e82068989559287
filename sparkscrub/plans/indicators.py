"""City health indicator jobs: text preparation, imputation, duplicate
resolution, restriction to the studied breakdowns and both outlier branches.

The cleaned table is the shared start of the z-score branch and the
nearest-neighbour branch; the branches are never chained.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkscrub.config import materialize
from sparkscrub.functions.columns import any_null, col
from sparkscrub.operators.aggregates import box_stats, group_mean, group_median
from sparkscrub.operators.duplicates import distinct_rows, drop_all_duplicates, duplicate_rows
from sparkscrub.operators.impute import fill_report, impute
from sparkscrub.operators.knn import knn_scores
from sparkscrub.operators.records import impute_then_resolve
from sparkscrub.operators.outliers import drop_knn_outliers, keep_z_inliers
from sparkscrub.operators.relational import exclude_values, join_null_safe, keep_groups
from sparkscrub.operators.resolve import resolve_duplicates
from sparkscrub.operators.scores import category_ids, zscore
from sparkscrub.operators.text import (
    Words,
    clean_text,
    cleaned_texts,
    normalize_tokens,
    text_tokens,
    token_counts,
    word_list,
)
from sparkscrub.operators.text_keys import copied_if_small, with_ranked_texts, with_text_keys, with_texts, without_long_texts
from sparkscrub.schemas import G4, K4, K6
from sparkscrub.sources.tables import read_table

TEXT_COLUMNS = ["source", "methods"]
STUDIED_YEARS = ["2012", "2013", "2014"]
ROLLUPS = {"gender": "Both", "race_ethnicity": "All"}
CLEANED_COLUMNS = K6[:2] + ["year", "gender", "race_ethnicity", "place", "value", "source", "methods"]
# Thresholds of the two outlier branches.
Z_MAX = 3.0
KNN_K = 3
KNN_MAX_SCORE = 2.0
KNN_MIN_GROUP = 4


@dataclass(frozen=True)
class CityConfig:
    """Column names and thresholds of the indicator cleaning job and its branches."""

    value: str = "value"
    text_columns: tuple[str, ...] = tuple(TEXT_COLUMNS)
    label_column: str = "indicator"
    group_keys: tuple[str, ...] = tuple(K4)
    record_keys: tuple[str, ...] = tuple(K6)
    breakdown: tuple[str, ...] = tuple(G4)
    year_column: str = "year"
    years: tuple[str, ...] = tuple(STUDIED_YEARS)
    rollups: tuple[tuple[str, str], ...] = tuple(ROLLUPS.items())
    dropped: tuple[str, ...] = ("reported_at",)
    output_columns: tuple[str, ...] = tuple(CLEANED_COLUMNS)
    z_max: float = Z_MAX
    knn_k: int = KNN_K
    knn_max_score: float = KNN_MAX_SCORE
    knn_min_group: int = KNN_MIN_GROUP


CITY = CityConfig()


def indicator_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "indicator_rows")


def stop_words(spark: SparkSession, table_dir: str) -> Words:
    return word_list(read_table(spark, table_dir, "stop_words"), "word")


def merge_labels(df: DataFrame, column: str = "indicator") -> DataFrame:
    """Merge two spellings of a label: one final full stop is dropped."""
    c = col(column)
    return df.withColumn(
        column, F.when(c.endswith(F.lit(".")), F.expr(f"substring(`{column}`, 1, char_length(`{column}`) - 1)")).otherwise(c)
    )


def restrict_to_studied(df: DataFrame, config: CityConfig = CITY) -> DataFrame:
    """The studied years as exact text, without the gender and race roll-ups."""
    return exclude_values(df.where(col(config.year_column).isin(list(config.years))), dict(config.rollups))


# --- single operators over the raw reports --------------------------------


def ingest_indicator_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The raw reports typed by the declared schema, NaN values as null, written as a table and read back."""
    return materialize(indicator_rows(spark, table_dir), "typed-indicators")


def clean_indicator_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """Source and methods prepared for search; all other columns unchanged."""
    df = indicator_rows(spark, table_dir).drop("reported_at")
    return clean_text(df, TEXT_COLUMNS, stop_words(spark, table_dir), distinct=True)


def clean_indicator_text_nan_compat(spark: SparkSession, table_dir: str) -> DataFrame:
    """As ``clean_indicator_text``, with missing text first written as 'nan'."""
    df = indicator_rows(spark, table_dir).drop("reported_at")
    return clean_text(df, TEXT_COLUMNS, stop_words(spark, table_dir), null_as="nan", distinct=True)


def impute_indicator_values(spark: SparkSession, table_dir: str) -> DataFrame:
    return impute(indicator_rows(spark, table_dir), "value", K4, "median")


def impute_indicator_means(spark: SparkSession, table_dir: str) -> DataFrame:
    return impute(indicator_rows(spark, table_dir), "value", K4, "mean")


def indicator_fill_sources(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per imputation group with missing values: how many, and the median they got.

    Tells whether each fill came from the group's own median or from the
    pooled median, so a team can see how much of the cleaned table is
    estimated rather than reported, and where.
    """
    return fill_report(indicator_rows(spark, table_dir), "value", K4, "median")


def resolve_indicator_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    return resolve_duplicates(indicator_rows(spark, table_dir), K6, "value")


def resolve_indicator_duplicates_keep_one(spark: SparkSession, table_dir: str) -> DataFrame:
    def resolve(rows: DataFrame) -> DataFrame:
        return resolve_duplicates(rows, K6, "value", exact="keep_one", order=["source", "methods", "reported_at"])

    return with_ranked_texts(indicator_rows(spark, table_dir), TEXT_COLUMNS, resolve)


def exclude_rollup_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return exclude_values(indicator_rows(spark, table_dir), ROLLUPS)


def rows_with_missing_parts(spark: SparkSession, table_dir: str) -> DataFrame:
    return indicator_rows(spark, table_dir).where(any_null(K4 + ["value"]))


def keep_large_breakdown_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    return keep_groups(indicator_rows(spark, table_dir), G4, KNN_MIN_GROUP)


def distinct_indicator_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return without_long_texts(indicator_rows(spark, table_dir), TEXT_COLUMNS, distinct_rows)


def drop_repeated_indicator_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    return drop_all_duplicates(indicator_rows(spark, table_dir), K6)


def repeated_indicator_key_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return duplicate_rows(indicator_rows(spark, table_dir), K6)


def indicator_group_means(spark: SparkSession, table_dir: str) -> DataFrame:
    return group_mean(indicator_rows(spark, table_dir), K4, "value")


def indicator_group_medians(spark: SparkSession, table_dir: str) -> DataFrame:
    return group_median(indicator_rows(spark, table_dir), K4, "value")


def indicator_group_medians_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    return group_median(indicator_rows(spark, table_dir), K4, "value", approx=True)


def indicator_value_zscores(spark: SparkSession, table_dir: str) -> DataFrame:
    return zscore(indicator_rows(spark, table_dir), "value", G4, ddof=1)


def indicator_table_zscores(spark: SparkSession, table_dir: str) -> DataFrame:
    return zscore(indicator_rows(spark, table_dir), "value", (), ddof=0)


def indicator_late_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per reporting period: reports, those loaded after the year following it, and the worst delay.

    A report is late when it is loaded after the end of the year that follows
    the last year of its period (``2012`` and ``2010-2012`` both end in 2012,
    so reports loaded in 2014 or later are late).  Rows whose period names no
    year are left out.  The delays tell how long a streaming job must accept
    late reports.  One partial aggregate over the reports.
    """
    end_year = F.element_at(F.split(col("year"), "-"), -1).try_cast("int")
    rows = indicator_rows(spark, table_dir).select(
        col("year"), (F.year("reported_at") - end_year - 1).alias("__late_by")
    )
    late = F.col("__late_by") > 0
    return (
        rows.where(F.col("__late_by").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_if(late).alias("late_reports"),
            F.max(F.when(late, F.col("__late_by"))).alias("max_years_late"),
        )
        .withColumn("late_share", F.try_divide(F.col("late_reports").cast("double"), F.col("reports").cast("double")))
    )


def indicator_conflict_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Record keys reported with at least two distinct values, before any cleaning."""
    v = col("value")
    return (
        indicator_rows(spark, table_dir)
        .groupBy(*[col(c) for c in K6])
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(v).alias("n_values"),
            F.min(v).alias("min_value"),
            F.max(v).alias("max_value"),
            F.min("reported_at").alias("first_reported"),
            F.max("reported_at").alias("last_reported"),
        )
        .where(F.col("n_values") >= 2)
    )


# --- text tokens -----------------------------------------------------------


def indicator_text_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    df = text_tokens(indicator_rows(spark, table_dir), "source", stop_words(spark, table_dir), distinct=True)
    return df.select("place", "indicator", "tokens")


def indicator_text_tokens_latin(spark: SparkSession, table_dir: str) -> DataFrame:
    df = text_tokens(
        indicator_rows(spark, table_dir), "source", stop_words(spark, table_dir), latin_only=True, distinct=True
    )
    return df.select("place", "indicator", "tokens")


def normalize_indicator_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    lexicon = read_table(spark, table_dir, "word_forms")
    return normalize_tokens(indicator_text_tokens(spark, table_dir), "tokens", lexicon)


def source_token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Token counts over all rows, from each distinct source text weighted by its rows."""
    texts = indicator_rows(spark, table_dir).groupBy("source").agg(F.count(F.lit(1)).alias("__rows"))
    tokens = text_tokens(texts, "source", stop_words(spark, table_dir))
    return token_counts(tokens, "tokens", weight="__rows")


# --- the cleaning job and its two branches --------------------------------


def clean_indicators(raw: DataFrame, stops: Words, config: CityConfig = CITY) -> DataFrame:
    """The whole cleaning job over raw reports.

    The job's steps are, in meaning: text, label merge, imputation,
    duplicate resolution, restriction.  Text cleaning is a per-row map of
    columns that imputation and resolution only carry (or null, and
    clean(null) is null), so it is applied last, to the surviving rows only;
    the result is the same.  Until then rows carry only the keys of their
    texts; each distinct raw text is cleaned once and joined to the
    survivors.  Imputation and resolution are decided together
    (``impute_then_resolve``).  The
    restriction stays after resolution: the rows it removes still feed the
    medians and the conflict pool.
    """
    c = config
    df = with_text_keys(merge_labels(raw.drop(*c.dropped), c.label_column), c.text_columns)
    df = impute_then_resolve(df, c.record_keys, c.group_keys, c.value, "median", text_keys=c.text_columns)
    df = restrict_to_studied(df, c)
    texts = copied_if_small(cleaned_texts(raw, c.text_columns, stops))
    return with_texts(df, c.text_columns, texts).select(*c.output_columns)


def clean_city_indicators(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean_indicators(indicator_rows(spark, table_dir), stop_words(spark, table_dir))


def run_city_indicator_job(
    spark: SparkSession, table_dir: str, out_dir: str, config: CityConfig = CITY
) -> dict[str, str]:
    """Write the cleaned table, then both branches from the written table."""
    cleaned_path = f"{out_dir}/cleaned"
    clean_indicators(indicator_rows(spark, table_dir), stop_words(spark, table_dir), config).write.parquet(
        cleaned_path
    )
    cleaned = spark.read.parquet(cleaned_path)
    paths = {"cleaned": cleaned_path}

    def write(name: str, df: DataFrame) -> DataFrame:
        paths[name] = f"{out_dir}/{name}"
        df.write.parquet(paths[name])
        return spark.read.parquet(paths[name])

    # The box statistics are taken from the written inliers, not recomputed.
    inliers = write("z_inliers", z_inliers(cleaned, config))
    write("z_box_stats", box_stats(inliers, config.breakdown, config.value))
    write("knn_inliers", knn_inliers(cleaned, config))
    return paths


def _cleaned_shared(spark: SparkSession, table_dir: str) -> DataFrame:
    return materialize(clean_city_indicators(spark, table_dir), "cleaned-indicators")


def z_inliers(cleaned: DataFrame, config: CityConfig = CITY) -> DataFrame:
    """Cleaned rows whose z-score within their breakdown group is below the threshold."""
    return keep_z_inliers(cleaned, config.value, config.breakdown, config.z_max)


def knn_inliers(cleaned: DataFrame, config: CityConfig = CITY) -> DataFrame:
    """Cleaned rows the neighbour test keeps, numbered by breakdown group."""
    c = config
    kept = drop_knn_outliers(
        cleaned, c.value, c.breakdown, c.knn_max_score, c.knn_k, c.knn_min_group
    )
    ids = category_ids(cleaned, c.breakdown).drop("key_text")
    out = join_null_safe(kept, ids, c.breakdown, "left")
    return out.select("category_id", *[name for name in cleaned.columns if name in c.breakdown], c.value)


def city_z_inliers(spark: SparkSession, table_dir: str) -> DataFrame:
    return z_inliers(_cleaned_shared(spark, table_dir))


def city_z_box_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    return box_stats(z_inliers(_cleaned_shared(spark, table_dir)), G4, "value")


def city_category_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    return category_ids(_cleaned_shared(spark, table_dir), G4)


def city_knn_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    cleaned = _cleaned_shared(spark, table_dir).where(col("value").isNotNull())
    scored = knn_scores(cleaned, "value", G4, KNN_K)
    return scored.select(*G4, "place", "value", "group_size", "score")


def city_knn_scores_bucketed(spark: SparkSession, table_dir: str, ranges: int = 4096) -> DataFrame:
    """``city_knn_scores`` computed in very narrow value ranges, as groups with most of the rows need.

    The scores equal those of wider ranges row for row.
    """
    cleaned = _cleaned_shared(spark, table_dir).where(col("value").isNotNull())
    scored = knn_scores(cleaned, "value", G4, KNN_K, ranges)
    return scored.select(*G4, "place", "value", "group_size", "score")


def city_knn_inliers(spark: SparkSession, table_dir: str) -> DataFrame:
    return knn_inliers(_cleaned_shared(spark, table_dir))


def place_outlier_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per place: cleaned rows, and those each outlier branch removes."""
    cleaned = _cleaned_shared(spark, table_dir)
    z = zscore(cleaned, "value", G4, ddof=1, name="__z")
    flagged = knn_scores(z, "value", G4, KNN_K, score="__s", size="__n")
    z_out = ~F.coalesce(F.col("__z") < Z_MAX, F.lit(False))
    knn_out = F.coalesce((F.col("__n") >= KNN_MIN_GROUP) & (F.col("__s") > KNN_MAX_SCORE), F.lit(False))
    return flagged.groupBy("place").agg(
        F.count(F.lit(1)).alias("cleaned"),
        F.count(F.when(z_out, F.lit(1))).alias("z_removed"),
        F.count(F.when(knn_out, F.lit(1))).alias("knn_removed"),
    )


def gender_gaps(cleaned: DataFrame) -> DataFrame:
    """Women's rows beside the men's rows of the same city, indicator, race and year, with their ratio.

    The columns of the women's row end in ``_x``, those of the men's in ``_y``.
    """
    shared = ["indicator_category", "indicator", "year", "race_ethnicity", "place"]
    women, men = cleaned.where(col("gender") == "Female"), cleaned.where(col("gender") == "Male")
    each = [f"{c}{side}" for side in ("_x", "_y") for c in ("gender", "value", "source", "methods")]
    ratio = F.try_divide(F.col("value_x"), F.col("value_y"))
    return join_null_safe(women, men, shared).select(*shared, *each, ratio.alias("ratio"))


def city_gender_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    return gender_gaps(_cleaned_shared(spark, table_dir))


def mortality_index(rows: DataFrame) -> DataFrame:
    """How far each place lies above or below the others over all mortality indicators and population groups.

    In each breakdown group a place's mean value is divided by the mean of all
    places, each counting once; the index is the mean of these ratios.  The
    windows run over one row per place and group.
    """
    mortality = rows.where(col("place").isNotNull() & col("indicator").rlike("[Mm]ortality"))
    levels = mortality.groupBy(*G4, "place").agg(F.avg("value").alias("level")).where("level is not null")
    group = Window.partitionBy(*G4)
    compared = levels.withColumns({"places": F.count("*").over(group), "usual": F.avg("level").over(group)})
    return (
        compared.where("places > 1 and usual != 0")
        .groupBy("place")
        .agg(F.count("*").alias("groups"), F.avg(F.col("level") / F.col("usual")).alias("mortality_index"))
    )


def city_mortality_index(spark: SparkSession, table_dir: str) -> DataFrame:
    return mortality_index(city_z_inliers(spark, table_dir))
