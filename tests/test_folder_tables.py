"""Tables stored as folders of part files, as every large table is."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sparkscrub.config import CREATED, materialize, remove_intermediate
from sparkscrub.functions.flights import canonical_time
from sparkscrub.plans.hospitals import hospital_measure_repair_model
from sparkscrub.plans.indicators import clean_city_indicators, ingest_indicator_rows
from sparkscrub.plans.validation import flag_correct_flights
from sparkscrub.schemas import HOSPITAL_MEASURES
from sparkscrub.streaming.flights import stream_flag_correct_flights


@pytest.fixture(scope="module")
def folder_dir(spark, odd_dir, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("flight_reports", "flight_truth", "indicator_rows", "stop_words"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def same_rows(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b.select(a.columns)).isEmpty()


def test_only_own_intermediate_tables_are_removed(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/other")
    materialize(spark.range(5), "numbers")
    path = CREATED[-1]
    assert os.path.isdir(path)
    assert remove_intermediate(spark) >= 1
    assert not os.path.exists(path) and os.path.isdir(f"{scratch_dir}/other")


def test_a_month_is_no_half_of_the_day(spark):
    times = ["19:10 Aug 4", "7:10pm Dec 4", "7:10 a.m.", "07:10 Apr 1"]
    got = spark.createDataFrame([(t,) for t in times], "t string").select(canonical_time(F.col("t"))).collect()
    assert [r[0] for r in got] == ["7:10 p.m.", "7:10 p.m.", "7:10 a.m.", "7:10 a.m."]


def test_predicted_measures_are_not_negative(spark, odd_dir):
    repaired = hospital_measure_repair_model(spark, odd_dir)
    assert repaired.where(" or ".join(f"`{m}` < 0" for m in HOSPITAL_MEASURES)).isEmpty()
