"""Queries without a fixed output, checked by held-out accuracy against the truth."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkscrub.operators.models import fit_cell_classifier, fit_measure_regressions, fold_of, predict_measures
from sparkscrub.plans import hospitals, validation
from sparkscrub.schemas import HOSPITAL_MEASURES


def test_truth_discovery_beats_exact_majority(spark, small_dir):
    found = validation.flight_truth_discovery(spark, small_dir).where(F.col("truth").isNotNull())
    accuracy = found.agg(F.avg(F.col("matches_truth").cast("double"))).first()[0]
    majority = validation.flight_majority_accuracy(spark, small_dir)
    m = majority.agg(F.sum("matched") / F.sum("truth_cells")).first()[0]
    assert accuracy > 0.9 and accuracy > m


def test_cell_model_held_out_accuracy(spark, small_dir):
    cells = validation.flight_cell_features(spark, small_dir).where(F.col("label").isNotNull())
    cells = cells.withColumn("fold", fold_of("flight"))
    train, test = cells.where("fold <> 0"), cells.where("fold = 0")
    model = fit_cell_classifier(train, validation.FLIGHT_CATEGORICAL, validation.FLIGHT_NUMERIC)
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    base = test.agg(F.avg("label")).first()[0]
    assert acc > max(base, 1 - base) + 0.1


def test_cell_model_scores_every_reported_cell(spark, small_dir):
    out = validation.flight_cell_correctness_model(spark, small_dir)
    reported = validation.reported_cells(validation.flight_reports(spark, small_dir)).where("value is not null")
    assert out.count() == reported.count()
    assert out.where("p_correct is null or p_correct < 0 or p_correct > 1").count() == 0


def test_repair_model_beats_median_on_held_out_cells(spark, data_root):
    table_dir = f"{data_root}/sf0.01"
    target = "pct_dying_in_hospital_estimate"
    wide = hospitals.nullify(hospitals.merge_hospital_sheets(spark, table_dir), HOSPITAL_MEASURES)
    wide = wide.withColumn("fold", fold_of("provider_id"))
    held = wide.where(f"fold = 0 and {target} is not null")
    masked = wide.withColumn(target, F.when(F.col("fold") == 0, F.lit(None)).otherwise(F.col(target)))
    fitted = fit_measure_regressions(masked.drop("fold"), HOSPITAL_MEASURES)
    pred = predict_measures(masked.drop("fold"), fitted, HOSPITAL_MEASURES)
    truth = held.select("provider_id", "hospital_name", F.col(target).alias("truth"))
    median = masked.agg(F.median(target)).first()[0]
    joined = pred.join(truth, ["provider_id", "hospital_name"]).select(target, "truth")
    err = joined.agg(
        F.sqrt(F.avg((F.col(target) - F.col("truth")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(median) - F.col("truth")) ** 2)).alias("median"),
    ).first()
    assert joined.count() > 0 and err.model < err.median


def test_repair_model_keeps_known_cells(spark, small_dir):
    out = hospitals.hospital_measure_repair_model(spark, small_dir)
    before = hospitals.nullify_negative_measures(spark, small_dir)
    assert out.count() == before.count()
    known = before.where("deaths_count is not null").select("provider_id", "deaths_count").distinct()
    joined = out.select("provider_id", F.col("deaths_count").alias("d2")).join(known, "provider_id")
    assert joined.where("d2 is null").count() == 0


def test_source_weights_follow_truth_accuracy(spark, small_dir):
    w = validation.flight_source_weights(spark, small_dir).collect()
    assert len(w) > 2
    best = max(w, key=lambda r: r.weight)
    mean_acc = sum(r.truth_accuracy for r in w) / len(w)
    assert best.truth_accuracy >= mean_acc
    assert all(r.weight > 0 for r in w)
