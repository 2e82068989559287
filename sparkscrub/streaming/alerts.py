"""Alerts for arriving reports that lie far above everything reported so far for their group.

The state is one row per group: how many values were seen, their mean, the sum
of squared deviations from it, and their range.  Each delivery is summed up in
the same form and merged into the state, so no earlier report is read again and
a group of any size stays one row.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkscrub.config import fresh_dir
from sparkscrub.functions.columns import all_not_null, col, nan_to_null
from sparkscrub.schemas import INDICATOR_ARRIVALS
from sparkscrub.sources.tables import read_table
from sparkscrub.streaming.sources import latest_version, replay_deliveries, stream_deliveries

GROUP = ["indicator", "gender", "race_ethnicity"]
LEAST_Z = 3.0
ALERTS = T.StructType(
    [
        *[f for f in INDICATOR_ARRIVALS.fields if f.name in ("arrival_batch", "indicator", "year", "gender", "race_ethnicity", "place", "value")],
        T.StructField("seen", T.LongType()),
        T.StructField("z", T.DoubleType()),
    ]
)


def summarize(values: DataFrame) -> DataFrame:
    """Count, mean, sum of squared deviations and range of ``value`` per group."""
    v = col("value")
    return values.groupBy(*GROUP).agg(
        F.count(v).alias("seen"), F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("squares"), F.min(v).alias("low"), F.max(v).alias("high")
    )


def merge(state: DataFrame, new: DataFrame) -> DataFrame:
    """The summaries of all values behind two tables of summaries."""
    a, b = state.alias("a"), new.alias("b")

    def of(side: str, name: str) -> Column:
        return F.col(f"{side}.{name}")

    counts = [F.coalesce(of(side, "seen"), F.lit(0)) for side in "ab"]
    seen = counts[0] + counts[1]
    apart = F.coalesce(of("b", "mean") - of("a", "mean"), F.lit(0.0))
    squares = sum(F.coalesce(of(side, "squares"), F.lit(0.0)) for side in "ab")
    return a.join(b, GROUP, "full").select(
        *GROUP,
        seen.alias("seen"),
        F.coalesce(of("a", "mean") + apart * counts[1] / seen, of("a", "mean"), of("b", "mean")).alias("mean"),
        (squares + apart * apart * counts[0] * counts[1] / seen).alias("squares"),
        F.least(of("a", "low"), of("b", "low")).alias("low"),
        F.greatest(of("a", "high"), of("b", "high")).alias("high"),
    )


def raise_alerts(batch: DataFrame, batch_id: int, work: str, alerts: str, least_z: float) -> None:
    """Merge a delivery into the state and write the alerts for its rows.

    Both are written under the number of the batch, so a batch that is repeated
    after a stop starts from the same state and overwrites its own alerts.
    """
    spark = batch.sparkSession
    values = nan_to_null(batch).where(all_not_null([*GROUP, "value"]))
    new, earlier = summarize(values), latest_version(spark, f"{work}/state", before=batch_id)
    state = new if earlier is None else merge(spark.read.parquet(earlier), new)
    path = f"{work}/state/v={batch_id}"
    state.write.mode("overwrite").parquet(path)
    # A group of equal values has no deviation, whatever the rounding of its mean says.
    known = spark.read.parquet(path).where("seen > 1 and low < high")
    z = (col("value") - F.col("mean")) / F.sqrt(F.col("squares") / (F.col("seen") - 1))
    found = values.join(known, GROUP).withColumn("z", z).where(F.col("z") >= least_z)
    found.select(*ALERTS.names).write.mode("overwrite").parquet(f"{alerts}/batch={batch_id}")


def start_alerts(spark: SparkSession, inbox: str, work: str, alerts: str, checkpoint: str, least_z: float = LEAST_Z):
    """Start the stream over the deliveries in ``inbox``: it takes all that is there and ends.

    ``work`` holds the state and ``checkpoint`` the progress; a later start goes on from there.
    """
    run = partial(raise_alerts, work=work, alerts=alerts, least_z=least_z)
    deliveries = stream_deliveries(spark, inbox, INDICATOR_ARRIVALS)
    return deliveries.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    return spark.read.schema(ALERTS).option("recursiveFileLookup", True).parquet(alerts)


def stream_indicator_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The reports at least three deviations above all that was reported for their group up to their delivery."""
    folder = fresh_dir(spark, "indicator-alerts")

    def take(inbox: str) -> None:
        start_alerts(spark, inbox, f"{folder}/work", f"{folder}/alerts", f"{folder}/checkpoint").awaitTermination()

    if replay_deliveries(read_table(spark, table_dir, "indicator_arrivals"), "arrival_batch", folder, take):
        return read_alerts(spark, f"{folder}/alerts")
    return spark.createDataFrame([], ALERTS)
