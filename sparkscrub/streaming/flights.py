"""Flag flight reports against the ground truth as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkscrub.config import fresh_dir
from sparkscrub.plans.validation import flag_flights, pivot_flight_truth
from sparkscrub.schemas import FLIGHT_REPORTS
from sparkscrub.streaming.sources import stream_table


def start_flag_flights_stream(
    spark: SparkSession,
    reports_folder: str,
    truth_wide: DataFrame,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream: each new report row is flagged and appended to ``out_path``.

    The truth is a static table joined to every micro-batch (stream-static
    left join, nulls equal).  The parquet sink commits each batch with the
    offsets in ``checkpoint``, so stopping and restarting at any point neither
    loses nor repeats output rows.
    """
    reports = stream_table(spark, reports_folder, "flight_reports", FLIGHT_REPORTS, max_files_per_trigger)
    flagged = flag_flights(reports, truth_wide)
    writer = (
        flagged.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_flag_correct_flights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the flagging stream over every report that has arrived; return the output table."""
    work = fresh_dir(spark, "flag-flights-stream")
    query = start_flag_flights_stream(
        spark, table_dir, pivot_flight_truth(spark, table_dir), f"{work}/out", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.schema(flag_flights_schema()).parquet(f"{work}/out")


def flag_flights_schema():
    from pyspark.sql import types as T

    return T.StructType(list(FLIGHT_REPORTS.fields) + [T.StructField("correct_flg", T.StringType(), True)])
