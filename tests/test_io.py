"""Reading against a declared schema, and CSV export round trips."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkscrub.schemas import INDICATOR_ROWS
from sparkscrub.sources.tables import SchemaMismatch, read_csv, read_sheets, read_table, write_csv


def test_schema_mismatch_is_rejected(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1)], "indicator_category string, value int")
    df.write.parquet(os.path.join(scratch_dir, "indicator_rows.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch_dir, "indicator_rows", INDICATOR_ROWS)


def test_nan_becomes_null(spark, scratch_dir):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("value", T.DoubleType())])
    spark.createDataFrame([("a", float("nan")), ("b", 1.0)], schema).write.parquet(os.path.join(scratch_dir, "t.parquet"))
    got = {r.k: r.value for r in read_table(spark, scratch_dir, "t", schema).collect()}
    assert got == {"a": None, "b": 1.0}


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up values exercising quoting, padding, embedded newlines and empties.
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("t", T.StringType())])
    rows = [(1, 'a, "quoted" value'), (2, "  padded  "), (3, "two\nlines"), (4, None), (5, ""), (6, "NA")]
    path = os.path.join(scratch_dir, "out")
    write_csv(spark.createDataFrame(rows, schema), path)
    back = {r.id: r.t for r in read_csv(spark, path, schema, na_values=("",)).collect()}
    assert back == {1: 'a, "quoted" value', 2: "  padded  ", 3: "two\nlines", 4: None, 5: None, 6: "NA"}


def test_csv_missing_tokens(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.csv")
    with open(path, "w") as f:
        f.write("id,v\n1,NA\n2,3.5\n3,\n4,N/A\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.DoubleType())])
    assert [r.v for r in read_csv(spark, path, schema).orderBy("id").collect()] == [None, 3.5, None, None]


def test_read_sheets_prunes_by_folder(spark, scratch_dir):
    for sheet, rows in {"all": [(1, "x")], "amc": [(2, "y")], "other": [(3, "z")]}.items():
        d = os.path.join(scratch_dir, f"sheet={sheet}")
        os.makedirs(d)
        with open(os.path.join(d, "part.csv"), "w") as f:
            f.write("provider_id,name\n" + "".join(f"{a},{b}\n" for a, b in rows))
    schema = T.StructType([T.StructField("provider_id", T.LongType()), T.StructField("name", T.StringType())])
    got = read_sheets(spark, scratch_dir, ["all", "amc"], schema)
    assert sorted(r.provider_id for r in got.collect()) == [1, 2]
    assert re.search(r"PartitionFilters: \[[^\]]*sheet", got._jdf.queryExecution().executedPlan().toString())


def test_sheets_have_missing_tokens_and_reject_bad_numbers(spark, scratch_dir):
    for sheet, value in {"good": "N/A", "bad": "12 beds"}.items():
        os.makedirs(os.path.join(scratch_dir, f"sheet={sheet}"))
        with open(os.path.join(scratch_dir, f"sheet={sheet}", "part.csv"), "w") as f:
            f.write(f"provider_id,beds\n1,{value}\n2,30\n")
    schema = T.StructType([T.StructField("provider_id", T.LongType()), T.StructField("beds", T.DoubleType())])
    good = read_sheets(spark, scratch_dir, ["good"], schema)
    assert sorted((r.provider_id, r.beds, r.sheet) for r in good.collect()) == [(1, None, "good"), (2, 30.0, "good")]
    with pytest.raises(NumberFormatException):
        read_sheets(spark, scratch_dir, ["bad"], schema).collect()


def test_csv_types_are_inferred_without_a_schema(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.csv")
    with open(path, "w") as f:
        f.write("n,x,flag,code,empty,big\n1,2,true,12D,NA,1\nNA,-.5e1,False,7,,99999999999999999999\n")
    got = read_csv(spark, path)
    assert dict(got.dtypes) == {
        "n": "bigint", "x": "double", "flag": "boolean", "code": "string", "empty": "string", "big": "double"
    }
    assert {(r.n, r.x, r.flag, r.code, r.empty) for r in got.collect()} == {(1, 2.0, True, "12D", None), (None, -5.0, False, "7", None)}


def test_materialized_tables_live_in_the_checkpoint_folder(spark):
    from sparkscrub.config import fresh_dir, materialize, shared_dir

    folder = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert shared_dir(spark) == folder
    first, second = fresh_dir(spark, "part"), fresh_dir(spark, "part")
    assert first.startswith(folder + "/part-") and first != second
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k int, v string")
    back = materialize(df, "copy")
    assert back.inputFiles() and all(folder in f for f in back.inputFiles())
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_files_hold_a_bounded_number_of_rows(spark, scratch_dir):
    df = spark.range(1000).coalesce(1).select("id", F.lit("two\nlines").alias("text"))
    write_csv(df, f"{scratch_dir}/csv", rows_per_file=300)
    files = [f for f in os.listdir(f"{scratch_dir}/csv") if f.endswith(".csv")]
    assert len(files) == 4
    back = read_csv(spark, f"{scratch_dir}/csv")
    assert sorted(back.collect()) == sorted(df.collect())
