"""Streaming jobs: several arrival files, late rows and a restart give the batch result."""

from __future__ import annotations

import os

from oracle import compare
from sparkscrub.plans.sql import load_sql
from sparkscrub.plans.validation import pivot_flight_truth
from sparkscrub.sources.tables import read_table
from sparkscrub.streaming.flights import start_flag_flights_stream

SQL = load_sql()


def _arrive(slice_df, folder, name, i):
    path = os.path.join(folder, f"{name}-{i:03d}.parquet")
    slice_df.coalesce(1).write.parquet(path + ".tmp")
    part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.replace(os.path.join(path + ".tmp", part), path)


def test_flight_stream_restart_neither_loses_nor_repeats(spark, odd_dir, scratch_dir):
    reports = read_table(spark, odd_dir, "flight_reports")
    slices = reports.randomSplit([1.0, 1.0, 1.0], seed=7)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint")
    truth = pivot_flight_truth(spark, odd_dir)
    _arrive(slices[0], inbox, "flight_reports", 0)
    start_flag_flights_stream(spark, inbox, truth, out, checkpoint, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new must not repeat rows.
    start_flag_flights_stream(spark, inbox, truth, out, checkpoint, max_files_per_trigger=1).awaitTermination()
    for i, s in enumerate(slices[1:], start=1):
        _arrive(s, inbox, "flight_reports", i)
    start_flag_flights_stream(spark, inbox, truth, out, checkpoint, max_files_per_trigger=1).awaitTermination()
    problems = compare(spark.read.parquet(out), odd_dir, SQL["flag_correct_flights"])
    assert not problems, "\n".join(problems)


def _made_up_reports(spark, rows):
    # Made-up indicator reports for the test; text columns carry simple markup.
    from sparkscrub.schemas import INDICATOR_ROWS
    import datetime as dt

    full = [
        (c, i, y, g, r, p, v, "<b>Rates</b> from http://x.org", None, dt.datetime(2019, 1, 1))
        for c, i, y, g, r, p, v in rows
    ]
    return spark.createDataFrame(full, INDICATOR_ROWS)
