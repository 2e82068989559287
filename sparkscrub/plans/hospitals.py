"""Hospital cancer-care measure jobs: merge the sheets, repair negative cells,
unpivot, drop incomplete providers, remove outliers by z-score and by
nearest neighbours, and total the deaths per state for each branch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.config import materialize
from sparkscrub.functions.columns import col
from sparkscrub.operators.aggregates import box_stats, group_sum, quartiles, share_of_total
from sparkscrub.operators.joint import joint_scores
from sparkscrub.operators.knn import knn_scores
from sparkscrub.operators.outliers import drop_knn_outliers, drop_z_outliers, z_outliers
from sparkscrub.operators.quantiles import SLOTS_PER_DOUBLING
from sparkscrub.operators.relational import anti_join, drop_incomplete, exclude_values, join_null_safe, union_all
from sparkscrub.operators.repair import nullify, repair_negatives, repair_report
from sparkscrub.operators.reshape import to_long
from sparkscrub.operators.scores import category_ids
from sparkscrub.operators.validation import changed_cells
from sparkscrub.schemas import HOSPITAL_IDS, HOSPITAL_MEASURES, HOSPITAL_SHEET, REQUIRED_MEASURE
from sparkscrub.sources.tables import read_sheets, read_table

ROLLUP_PROVIDER = 999999
DEATHS = "deaths_count"
# Long-table categories kept for the outlier branches.
KEPT_MEASURES = [m for m in HOSPITAL_MEASURES if "estimate" in m or m == DEATHS]
# Rows equal to a z-score outlier on these columns go with it.
Z_KEYS = HOSPITAL_IDS + ["category"]
Z_MAX = 4.0
KNN_K = 3
KNN_MAX_SCORE = 0.25
LONG_COLUMNS = HOSPITAL_IDS + ["category", "value"]


@dataclass(frozen=True)
class HospitalConfig:
    """Column names and thresholds of the hospital measure job and its branches."""

    ids: tuple[str, ...] = tuple(HOSPITAL_IDS)
    entity: str = "provider_id"
    measures: tuple[str, ...] = tuple(HOSPITAL_MEASURES)
    required: str = REQUIRED_MEASURE
    kept_measures: tuple[str, ...] = tuple(KEPT_MEASURES)
    rollup_entity: int = ROLLUP_PROVIDER
    deaths_category: str = DEATHS
    total_by: str = "state"
    z_max: float = Z_MAX
    knn_k: int = KNN_K
    knn_max_score: float = KNN_MAX_SCORE


HOSPITAL = HospitalConfig()


def load_workbook(spark: SparkSession, folder: str, sheets: tuple[str, ...] = ("all", "amc")) -> DataFrame:
    """The named sheets of a workbook exported as text, typed; text in a column of numbers makes it fail.

    ``folder`` holds one folder ``sheet=<name>`` of CSV files per sheet; others are not read.
    """
    return read_sheets(spark, folder, sheets, HOSPITAL_SHEET).select("sheet", *HOSPITAL_SHEET.names)


def merge_hospital_sheets(spark: SparkSession, table_dir: str, config: HospitalConfig = HOSPITAL) -> DataFrame:
    """Both sheets appended by name, exact repeats and the roll-up row removed."""
    sheets = union_all(
        read_table(spark, table_dir, "hospital_sheet_all"),
        read_table(spark, table_dir, "hospital_sheet_amc"),
    )
    return exclude_values(sheets.distinct(), {config.entity: config.rollup_entity})


def hospital_sheet_revisions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Measure cells that the second sheet revises for a provider of the first.

    The merge keeps both rows of such a provider (they are not exact
    repeats), so every downstream total counts the provider twice; this
    lists where the two sheets disagree, one row per provider and measure,
    with both figures and the change from the first sheet to the second.
    """
    first = exclude_values(read_table(spark, table_dir, "hospital_sheet_all").distinct(), {"provider_id": ROLLUP_PROVIDER})
    second = exclude_values(read_table(spark, table_dir, "hospital_sheet_amc"), {"provider_id": ROLLUP_PROVIDER})
    changed = changed_cells(first, second, "provider_id", HOSPITAL_MEASURES, "value_all", "value_amc")
    return changed.select(
        "provider_id",
        F.col("column").alias("measure"),
        "value_all",
        "value_amc",
        (F.col("value_amc") - F.col("value_all")).alias("change"),
    )


def write_merged_sheets(spark: SparkSession, table_dir: str, out_path: str, mode: str = "errorifexists") -> str:
    """Write the merged wide table (both sheets read with the declared schema)."""
    merge_hospital_sheets(spark, table_dir).write.mode(mode).parquet(out_path)
    return out_path


def nullify_negative_measures(spark: SparkSession, table_dir: str) -> DataFrame:
    return nullify(merge_hospital_sheets(spark, table_dir), HOSPITAL_MEASURES)


def hospital_repair_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per measure of the merged sheet: missing cells, negative cells and the median that replaces them.

    Shows how much of each measure the negative repair invents, before the
    sheet is unpivoted and screened for outliers.
    """
    return repair_report(merge_hospital_sheets(spark, table_dir), HOSPITAL_MEASURES)


def repair_hospital_negatives(spark: SparkSession, table_dir: str) -> DataFrame:
    return repair_negatives(merge_hospital_sheets(spark, table_dir), HOSPITAL_MEASURES)


def repair_negatives_sentinel_compat(spark: SparkSession, table_dir: str) -> DataFrame:
    return repair_negatives(merge_hospital_sheets(spark, table_dir), HOSPITAL_MEASURES, null_as=1_000_000.0)


def hospital_joint_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far each hospital lies from its two nearest others over deaths and all estimates together.

    A high score marks a hospital whose measures are odd in combination, even
    if each of them is ordinary.
    """
    scored = joint_scores(repair_hospital_negatives(spark, table_dir), "provider_id", KEPT_MEASURES)
    return scored.select(*HOSPITAL_IDS, DEATHS, "score")


def hospital_long_form(spark: SparkSession, table_dir: str) -> DataFrame:
    return to_long(merge_hospital_sheets(spark, table_dir), HOSPITAL_IDS, HOSPITAL_MEASURES)


def drop_incomplete_providers(spark: SparkSession, table_dir: str) -> DataFrame:
    return drop_incomplete(hospital_long_form(spark, table_dir), "provider_id", "category", "value", REQUIRED_MEASURE)


def clean_measures(wide: DataFrame, config: HospitalConfig = HOSPITAL) -> DataFrame:
    """Repaired wide sheet -> the long table of the outlier branches.

    A provider row lacks the required measure exactly when its wide cell is
    null, so incomplete providers are removed on the wide table, and only the
    kept measure columns are unpivoted: the same rows as unpivoting all
    sixteen and filtering, at six sixteenths of the volume.
    """
    c = config
    repaired = repair_negatives(wide, c.measures)
    bad = repaired.where(col(c.required).isNull()).select(col(c.entity))
    complete = anti_join(repaired, bad, [c.entity])
    return to_long(complete, c.ids, c.kept_measures)


def clean_hospital_measures(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean_measures(merge_hospital_sheets(spark, table_dir))


def _long_shared(spark: SparkSession, table_dir: str) -> DataFrame:
    return materialize(clean_hospital_measures(spark, table_dir), "hospital-long")


def z_inliers(long: DataFrame, config: HospitalConfig = HOSPITAL) -> DataFrame:
    """Long rows without z-score outliers per category, nor rows equal to one on the ids."""
    return drop_z_outliers(long, "value", ["category"], config.z_max, keys=list(config.ids) + ["category"])


def knn_scored(long: DataFrame, ranges: int = SLOTS_PER_DOUBLING) -> DataFrame:
    """Neighbour scores of the rows with a value; every category is numbered, those without any value too."""
    rows = long.where(col("value").isNotNull())
    ids = category_ids(long, ["category"]).drop("key_text")
    scored = knn_scores(rows, "value", ["category"], KNN_K, ranges)
    return scored.join(ids, "category").select("provider_id", "state", "category", "category_id", "value", "score")


def knn_inliers(long: DataFrame, config: HospitalConfig = HOSPITAL) -> DataFrame:
    """Long rows the neighbour test keeps, per category."""
    c = config
    kept = drop_knn_outliers(long, "value", ["category"], c.knn_max_score, c.knn_k)
    return kept.select(c.total_by, "category", "value")


def outlier_scores(long: DataFrame, planted: str, config: HospitalConfig = HOSPITAL) -> DataFrame:
    """How well each outlier method finds the rows that are known to be wrong, per category.

    ``planted`` marks these rows.  Both methods see the whole table, so the
    errors count in means, deviations and neighbours.  ``found`` are planted
    rows removed, ``lost`` others removed.
    """
    c = config
    # A score on the threshold stays, whatever the last digit of its sum.
    knn = drop_knn_outliers(long, "value", ["category"], c.knn_max_score + 1e-9, c.knn_k)
    is_planted = col(planted)

    def sizes(rows: DataFrame, planted_rows: str, others: str) -> DataFrame:
        return rows.groupBy("category").agg(F.count_if(is_planted).alias(planted_rows), F.count_if(~is_planted).alias(others))

    before = sizes(long, "planted", "others")
    found = []
    for method, kept in (("z", z_inliers(long, c)), ("knn", knn)):
        both = join_null_safe(before, sizes(kept, "kept_planted", "kept_others"), ["category"], "left")
        removed = [F.col(a) - F.coalesce(F.col(b), F.lit(0)) for a, b in (("planted", "kept_planted"), ("others", "kept_others"))]
        found.append(both.select("category", F.lit(method).alias("method"), "planted", removed[0].alias("found"), removed[1].alias("lost")))
    return union_all(*found).withColumns(
        {"recall": F.try_divide("found", "planted"), "precision": F.try_divide(F.col("found"), F.col("found") + F.col("lost"))}
    )


def state_deaths(rows: DataFrame, config: HospitalConfig = HOSPITAL) -> DataFrame:
    """Sum of the deaths category per state (non-null states; all-null sums to 0)."""
    deaths = rows.where(col("category") == F.lit(config.deaths_category))
    return group_sum(deaths, [config.total_by], "value", "deaths")


def hospital_z_inliers(spark: SparkSession, table_dir: str) -> DataFrame:
    return z_inliers(_long_shared(spark, table_dir))


def hospital_z_state_deaths(spark: SparkSession, table_dir: str) -> DataFrame:
    return state_deaths(z_inliers(_long_shared(spark, table_dir)))


def hospital_z_state_share(spark: SparkSession, table_dir: str) -> DataFrame:
    return share_of_total(state_deaths(z_inliers(_long_shared(spark, table_dir))), "deaths")


def hospital_knn_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    return knn_scored(_long_shared(spark, table_dir))


def knn_scores_bucketed(spark: SparkSession, table_dir: str, ranges: int = 4096) -> DataFrame:
    """The neighbour scores computed in very narrow value ranges, as groups with most of the rows need."""
    return knn_scored(_long_shared(spark, table_dir), ranges)


def hospital_knn_inliers(spark: SparkSession, table_dir: str) -> DataFrame:
    return knn_inliers(_long_shared(spark, table_dir))


def hospital_knn_state_deaths(spark: SparkSession, table_dir: str) -> DataFrame:
    return state_deaths(knn_inliers(_long_shared(spark, table_dir)))


def hospital_knn_state_share(spark: SparkSession, table_dir: str) -> DataFrame:
    return share_of_total(state_deaths(knn_inliers(_long_shared(spark, table_dir))), "deaths")


def hospital_box_stats_by_state(spark: SparkSession, table_dir: str) -> DataFrame:
    long = _long_shared(spark, table_dir).where(col("state").isNotNull())
    return box_stats(long, ["category", "state"], "value")


def hospital_category_quantiles_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    return quartiles(_long_shared(spark, table_dir), ["category"], "value", approx=True)


def hospital_branch_disagreement(spark: SparkSession, table_dir: str) -> DataFrame:
    """Long-table values that exactly one outlier branch removes."""
    long = _long_shared(spark, table_dir)
    outlier_keys = z_outliers(long, "value", ["category"], Z_MAX).select(*Z_KEYS).distinct()
    marked = join_null_safe(
        long.where(col("value").isNotNull()),
        outlier_keys.withColumn("removed_by_z", F.lit(True)),
        Z_KEYS,
        "left",
    )
    scored = knn_scores(marked, "value", ["category"], KNN_K, score="__s", size="__n")
    flags = scored.select(
        "provider_id",
        "state",
        "category",
        "value",
        F.coalesce(F.col("removed_by_z"), F.lit(False)).alias("removed_by_z"),
        F.coalesce(F.col("__s") > KNN_MAX_SCORE, F.lit(False)).alias("removed_by_knn"),
    )
    return flags.where(F.col("removed_by_z") != F.col("removed_by_knn"))


def run_hospital_job(
    spark: SparkSession, table_dir: str, out_dir: str, config: HospitalConfig = HOSPITAL
) -> dict[str, str]:
    """Write the long table, then both branches from it, then each branch's state totals."""
    long_path = f"{out_dir}/long"
    clean_measures(merge_hospital_sheets(spark, table_dir, config), config).write.parquet(long_path)
    long = spark.read.parquet(long_path)
    paths = {"long": long_path}

    def write(name: str, df: DataFrame) -> DataFrame:
        paths[name] = f"{out_dir}/{name}"
        df.write.parquet(paths[name])
        return spark.read.parquet(paths[name])

    # Each branch is computed once; its state totals are taken from the written rows.
    for branch, rows in (("z", z_inliers(long, config)), ("knn", knn_inliers(long, config))):
        kept = write(f"{branch}_inliers", rows)
        write(f"{branch}_state_share", share_of_total(state_deaths(kept, config), "deaths"))
    return paths


def hospital_measure_repair_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged sheet with missing and negative measure cells predicted by regression.

    Negative cells count as missing.  Each measure is predicted from the
    provider's other measures and its state by a linear model fitted on the
    providers where that measure is known; known cells are kept.  The merged
    sheet is written once below the shared folder: the medians, the state
    index and every model's fitting pass then scan it instead of merging the
    sheets again.
    """
    from sparkscrub.operators.models import fit_measure_regressions, predict_measures

    wide = materialize(nullify(merge_hospital_sheets(spark, table_dir), HOSPITAL_MEASURES), "hospital-wide")
    fitted = fit_measure_regressions(wide, HOSPITAL_MEASURES)
    return predict_measures(wide, fitted, HOSPITAL_MEASURES, least=0.0)
