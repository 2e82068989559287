"""Ground-truth validation jobs for the hospital quality records and the
multi-source flight reports: pivot the truth cells, flag correct rows, export
them, and measure cells, sources and majority-vote repairs against the truth.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.config import fresh_dir, materialize
from sparkscrub.functions.columns import col
from sparkscrub.operators.reshape import to_wide
from sparkscrub.operators.validation import cell_differences, flag_correct
from sparkscrub.schemas import (
    FLAGGED_HOSPITAL_QUALITY,
    FLIGHT_ATTRIBUTES,
    QUALITY_ATTRIBUTES,
)
from sparkscrub.sources.tables import read_csv, read_table, write_csv


@dataclass(frozen=True)
class ValidationConfig:
    """How a ground truth stored one cell per row is pivoted and matched.

    ``index``, ``attribute`` and ``value`` name the truth cell columns;
    ``attributes`` are the pivoted columns, in order; ``rename`` renames
    pivoted columns (the record id, say) to the dirty table's names;
    ``match_on`` are the columns a dirty row must equal; ``flag`` is the
    added column.
    """

    attributes: tuple[str, ...]
    match_on: tuple[str, ...]
    index: str = "tid"
    attribute: str = "attribute"
    value: str = "correct_val"
    rename: tuple[tuple[str, str], ...] = ()
    flag: str = "correct_flg"


HOSPITAL_VALIDATION = ValidationConfig(attributes=tuple(QUALITY_ATTRIBUTES), match_on=tuple(QUALITY_ATTRIBUTES))
FLIGHT_VALIDATION = ValidationConfig(
    attributes=tuple(FLIGHT_ATTRIBUTES),
    match_on=("flight", *FLIGHT_ATTRIBUTES),
    rename=(("tid", "flight"),),
)


def truth_table(cells: DataFrame, config: ValidationConfig) -> DataFrame:
    """One row per record: the truth cells pivoted on the listed attributes, then renamed."""
    wide = to_wide(cells, config.index, config.attribute, config.value, list(config.attributes))
    return wide.withColumnsRenamed(dict(config.rename))


def validate(dirty: DataFrame, cells: DataFrame, config: ValidationConfig) -> DataFrame:
    """The dirty table with ``config.flag`` = '1' on rows equal to some truth record.

    One pivot (a hash aggregate over the truth cells) and one null-safe left
    join to the distinct truth tuples; one output row per dirty row.
    """
    return flag_correct(dirty, truth_table(cells, config), list(config.match_on), config.flag)


def pivot_hospital_truth(spark: SparkSession, table_dir: str) -> DataFrame:
    return truth_table(read_table(spark, table_dir, "hospital_quality_truth"), HOSPITAL_VALIDATION)


def flag_correct_hospitals(spark: SparkSession, table_dir: str) -> DataFrame:
    dirty = read_table(spark, table_dir, "hospital_quality_dirty")
    return validate(dirty, read_table(spark, table_dir, "hospital_quality_truth"), HOSPITAL_VALIDATION)


def export_flagged_hospitals(spark: SparkSession, table_dir: str, out_path: str) -> None:
    """Write the flagged hospital table as CSV: header, no index, missing as empty."""
    write_csv(flag_correct_hospitals(spark, table_dir), out_path)


def flagged_csv_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Export the flagged hospitals to a fresh folder and read them back typed."""
    path = fresh_dir(spark, "flagged-hospitals-csv")
    export_flagged_hospitals(spark, table_dir, path)
    return read_csv(spark, path, FLAGGED_HOSPITAL_QUALITY, na_values=("",))


def hospital_cell_error_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    dirty = read_table(spark, table_dir, "hospital_quality_dirty")
    return cell_differences(dirty, pivot_hospital_truth(spark, table_dir), "tid", QUALITY_ATTRIBUTES)


def pivot_flight_truth(spark: SparkSession, table_dir: str) -> DataFrame:
    return truth_table(read_table(spark, table_dir, "flight_truth"), FLIGHT_VALIDATION)


def flight_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "flight_reports")


def flag_flights(reports: DataFrame, truth_wide: DataFrame) -> DataFrame:
    """Flag reports equal to their flight's truth on all six time and gate columns."""
    return flag_correct(reports, truth_wide, list(FLIGHT_VALIDATION.match_on), FLIGHT_VALIDATION.flag)


def flag_correct_flights(spark: SparkSession, table_dir: str) -> DataFrame:
    return validate(flight_reports(spark, table_dir), read_table(spark, table_dir, "flight_truth"), FLIGHT_VALIDATION)


def export_flagged_flights(spark: SparkSession, table_dir: str, out_path: str) -> None:
    write_csv(flag_correct_flights(spark, table_dir), out_path)


def reported_cells(reports: DataFrame) -> DataFrame:
    """One row per report row and attribute: src, flight, attribute, value (nulls kept)."""
    return reports.unpivot(["src", "flight"], FLIGHT_ATTRIBUTES, "attribute", "value")


def flight_source_accuracy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per source: cells where report and truth are both given, and how many agree."""
    reports = flight_reports(spark, table_dir)
    truth = pivot_flight_truth(spark, table_dir)
    t = truth.select("flight", *[col(a).alias(f"__t_{a}") for a in FLIGHT_ATTRIBUTES])
    joined = reports.join(t, "flight", "inner")
    both = [col(a).isNotNull() & F.col(f"__t_{a}").isNotNull() for a in FLIGHT_ATTRIBUTES]
    same = [col(a) == F.col(f"__t_{a}") for a in FLIGHT_ATTRIBUTES]
    cells = sum(F.when(b, F.lit(1)).otherwise(F.lit(0)) for b in both)
    correct = sum(F.when(b & s, F.lit(1)).otherwise(F.lit(0)) for b, s in zip(both, same))
    per_src = joined.groupBy("src").agg(
        F.sum(cells).cast("long").alias("cells"), F.sum(correct).cast("long").alias("correct")
    )
    return per_src.where(F.col("cells") > 0).withColumn(
        "accuracy", F.col("correct").cast("double") / F.col("cells").cast("double")
    )


def majority_values(reports: DataFrame) -> DataFrame:
    """Per flight and attribute, the value reported by most rows.

    Ties go to the smallest value in code-point order; ``support`` counts the
    rows reporting it and ``sources`` their distinct sources.  Both steps are
    partial aggregates, so a flight reported by every source is combined
    map-side.
    """
    cells = reported_cells(reports).where(F.col("value").isNotNull())
    votes = cells.groupBy("flight", "attribute", "value").agg(
        F.count(F.lit(1)).alias("support"), F.count_distinct("src").alias("sources")
    )
    best = votes.groupBy("flight", "attribute").agg(
        F.min(F.struct((-F.col("support")).alias("neg"), "value", "support", "sources")).alias("b")
    )
    return best.select("flight", "attribute", "b.value", "b.support", "b.sources")


def flight_majority_values(spark: SparkSession, table_dir: str) -> DataFrame:
    return majority_values(flight_reports(spark, table_dir))


def flight_majority_accuracy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per attribute: truth cells, those with a majority value, and those it matches."""
    truth = (
        read_table(spark, table_dir, "flight_truth")
        .where(F.col("correct_val").isNotNull())
        .select(F.col("tid").alias("flight"), "attribute", "correct_val")
        .distinct()
    )
    votes = flight_majority_values(spark, table_dir).select("flight", "attribute", "value")
    joined = truth.join(votes, ["flight", "attribute"], "left")
    return joined.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("truth_cells"),
        F.count("value").alias("proposed"),
        F.count(F.when(F.col("value") == F.col("correct_val"), F.lit(1))).alias("matched"),
    ).withColumn(
        "accuracy", F.try_divide(F.col("matched").cast("double"), F.col("proposed").cast("double"))
    )


def canonical_cells(reports: DataFrame) -> DataFrame:
    """Reported cells with each value in canonical form (see ``functions.flights``)."""
    from sparkscrub.functions.flights import canonical_value

    cells = reported_cells(reports)
    return cells.withColumn("value", canonical_value(F.col("attribute"), F.col("value")))


def flight_truth_discovery(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated true value per flight and attribute, from source agreement alone.

    The ground truth is not used to estimate; it is joined afterwards so each
    estimate carries ``truth`` and ``matches_truth`` (null where no truth is
    known) for evaluation.
    """
    from sparkscrub.operators.truth import discover_truth

    estimates, _ = discover_truth(canonical_cells(flight_reports(spark, table_dir)))
    truth = (
        read_table(spark, table_dir, "flight_truth")
        .where(F.col("correct_val").isNotNull())
        .select(F.col("tid").alias("flight"), "attribute", F.col("correct_val").alias("truth"))
        .distinct()
    )
    return estimates.join(truth, ["flight", "attribute"], "left").withColumn(
        "matches_truth", F.when(F.col("truth").isNotNull(), F.col("value") == F.col("truth"))
    )


def flight_cell_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reported cells with features for judging whether each is correct.

    Per cell: source, attribute, whether the text has the truth's format,
    and how many sources' rows agree with it before and after putting
    values in canonical form.  ``label`` is 1.0 when the cell equals the
    ground truth and null where the truth does not cover it.
    """
    from sparkscrub.functions.flights import TRUTH_TIME_FORMAT, canonical_value

    cells = reported_cells(flight_reports(spark, table_dir)).where(F.col("value").isNotNull())
    cells = cells.withColumn("canon", canonical_value(F.col("attribute"), F.col("value")))
    per_value = cells.groupBy("flight", "attribute", "value").agg(F.count(F.lit(1)).alias("same_text"))
    per_canon = cells.groupBy("flight", "attribute", "canon").agg(F.count(F.lit(1)).alias("same_canon"))
    per_cell = cells.groupBy("flight", "attribute").agg(F.count(F.lit(1)).alias("reports"))
    truth = (
        read_table(spark, table_dir, "flight_truth")
        .where(F.col("correct_val").isNotNull())
        .select(F.col("tid").alias("flight"), "attribute", "correct_val")
        .distinct()
    )
    f = (
        cells.join(per_value, ["flight", "attribute", "value"])
        .join(per_canon, ["flight", "attribute", "canon"], "left")
        .join(per_cell, ["flight", "attribute"])
        .join(truth, ["flight", "attribute"], "left")
    )
    return f.select(
        "src",
        "flight",
        "attribute",
        "value",
        (F.col("value").rlike(TRUTH_TIME_FORMAT) | F.col("attribute").endswith("_gate")).cast("double").alias("truth_format"),
        (F.col("same_text") / F.col("reports")).alias("text_share"),
        F.coalesce(F.col("same_canon") / F.col("reports"), F.lit(0.0)).alias("canon_share"),
        F.col("reports").cast("double").alias("reports"),
        F.when(F.col("correct_val").isNotNull(), (F.col("value") == F.col("correct_val")).cast("double")).alias("label"),
    )


FLIGHT_CATEGORICAL = ["src", "attribute"]
FLIGHT_NUMERIC = ["truth_format", "text_share", "canon_share", "reports"]


def flight_cell_correctness_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Probability that each reported cell is correct, from a model fitted on the truth.

    The model is fitted on the cells the ground truth covers and scores
    every reported cell, including those of flights the truth does not know.
    The features are written once below the shared folder, so the indexers,
    the fit and the scoring pass scan them instead of redoing their joins.
    """
    from sparkscrub.operators.models import fit_cell_classifier, probability_of_one

    features = materialize(flight_cell_features(spark, table_dir), "flight-cell-features")
    model = fit_cell_classifier(features.where(F.col("label").isNotNull()), FLIGHT_CATEGORICAL, FLIGHT_NUMERIC)
    scored = probability_of_one(model.transform(features))
    return scored.select(
        "src", "flight", "attribute", "value", "label", "p_correct", (F.col("prediction") == 1.0).alias("predicted_correct")
    )


def flight_source_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per source: cells reported, agreement with the discovered values and final vote weight.

    The weights are what truth discovery learns about each feed; a team uses
    them to decide which sources to trust.  ``truth_accuracy`` is the share of
    the source's canonical cells equal to the ground truth, for evaluation.
    """
    from sparkscrub.operators.truth import discover_truth

    cells = canonical_cells(flight_reports(spark, table_dir)).where(F.col("value").isNotNull())
    _, weights = discover_truth(cells)
    truth = (
        read_table(spark, table_dir, "flight_truth")
        .where(F.col("correct_val").isNotNull())
        .select(F.col("tid").alias("flight"), "attribute", F.col("correct_val").alias("truth"))
        .distinct()
    )
    judged = cells.join(truth, ["flight", "attribute"], "left").groupBy("src").agg(
        F.count(F.lit(1)).alias("cells"),
        F.try_divide(
            F.sum((F.col("value") == F.col("truth")).cast("double")),
            F.count("truth").cast("double"),
        ).alias("truth_accuracy"),
    )
    return judged.join(weights.withColumnRenamed("accuracy", "agreement"), "src").select(
        "src", "cells", "agreement", "weight", "truth_accuracy"
    )


def standardize_flight_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    """All reports, with times and gates in the form of the ground truth."""
    from sparkscrub.functions.flights import standard_gate, standard_time

    reports = flight_reports(spark, table_dir)
    forms = {a: standard_gate if a.endswith("_gate") else standard_time for a in FLIGHT_ATTRIBUTES}
    return reports.select("src", "flight", *[form(col(a)).alias(a) for a, form in forms.items()])


def timetable(reports: DataFrame) -> DataFrame:
    """One row per flight with the times and gates that most sources give, and its delays in minutes.

    ``reports`` are in standard form.  A source supports each of its values
    once, however often it repeats it; of equally supported values the smallest
    counts.  Times in no standard form are left out.
    """
    from sparkscrub.functions.flights import delay, minute_of_day

    valid = [col(a) if a.endswith("_gate") else F.when(minute_of_day(col(a)).isNotNull(), col(a)) for a in FLIGHT_ATTRIBUTES]
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), c.alias("cell")) for i, c in enumerate(valid)]))
    given = reports.select("flight", "src", cells.alias("c")).select("flight", "src", "c.*").distinct()
    votes = given.groupBy("flight", "at", "cell").agg(F.count("*").alias("n"))
    order = F.struct(-F.col("n"), F.col("cell"))
    best = [F.min_by("cell", F.when((F.col("at") == i) & F.col("cell").isNotNull(), order)).alias(a) for i, a in enumerate(FLIGHT_ATTRIBUTES)]
    sources = reports.select("flight", "src").distinct().groupBy("flight").agg(F.count("src").alias("sources"))
    return votes.groupBy("flight").agg(*best).join(sources, "flight").select(
        "flight",
        *FLIGHT_ATTRIBUTES,
        delay(col("scheduled_dept"), col("actual_dept")).alias("dept_delay"),
        delay(col("scheduled_arrival"), col("actual_arrival")).alias("arrival_delay"),
        "sources",
    )


def flight_timetable(spark: SparkSession, table_dir: str) -> DataFrame:
    return timetable(standardize_flight_reports(spark, table_dir))
