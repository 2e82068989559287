"""Truth discovery: estimate true values from conflicting sources.

Sources are weighted by how often they agree with the current estimates,
and estimates are re-voted with those weights, for a fixed number of rounds
(the iterative scheme of truth-finding methods such as TruthFinder and
Accu, without copy detection).  Every round is a weighted vote -- an
aggregate per (item, attribute, value) and a pick per cell -- plus one
aggregate per source; the per-source weights are a small table written to
the shared folder each round, which also cuts the lineage of the loop, and
the input cells are written there once before the first round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.config import materialize


def _pick(cells: DataFrame, weights: DataFrame, item: str, attribute: str) -> DataFrame:
    """Weighted vote per cell: the value with the largest total source weight."""
    # ``cells`` holds each (source, cell, value) once, so a source counts once
    # per cell and value, however often it repeats itself.
    votes = (
        cells.select("src", item, attribute, "value")
        .join(weights, "src")
        .groupBy(item, attribute, "value")
        .agg(F.sum("weight").alias("score"), F.count(F.lit(1)).alias("sources"))
    )
    totals = votes.groupBy(item, attribute).agg(
        F.min(F.struct((-F.col("score")).alias("neg"), "value", "score", "sources")).alias("b"),
        F.sum("score").alias("total"),
    )
    return totals.select(
        item,
        attribute,
        F.col("b.value").alias("value"),
        F.col("b.sources").alias("sources"),
        F.try_divide(F.col("b.score"), F.col("total")).alias("confidence"),
    )


def discover_truth(
    cells: DataFrame,
    item: str = "flight",
    attribute: str = "attribute",
    rounds: int = 5,
    prior: float = 0.8,
    smoothing: float = 1.0,
) -> tuple[DataFrame, DataFrame]:
    """Estimate a value per (item, attribute) from ``cells`` (src, item, attribute, value).

    Returns the estimates (item, attribute, value, sources, confidence) and
    the final source table (src, accuracy, weight).  A source's weight is the
    log-odds of its smoothed agreement rate, floored at a small positive
    value so that no source votes against the others.
    """
    # Every round reads the cells twice.  They are written once, as distinct
    # (source, cell, value) rows with their report count ``__n``, so the rounds
    # scan a narrow table instead of recomputing how the cells were derived.
    cells = materialize(
        cells.where(F.col("value").isNotNull())
        .groupBy("src", item, attribute, "value")
        .agg(F.count(F.lit(1)).alias("__n")),
        "truth-cells",
    )
    weights = materialize(
        cells.select("src").distinct().withColumn("weight", F.lit(math.log(prior / (1 - prior)))),
        "truth-weights",
    )
    for _ in range(rounds):
        picks = _pick(cells, weights, item, attribute)
        agree = cells.join(picks.select(item, attribute, F.col("value").alias("__pick")), [item, attribute])
        # Agreement counts every report, repeats included.
        acc = agree.groupBy("src").agg(
            ((F.sum(F.when(F.col("value") == F.col("__pick"), F.col("__n")).otherwise(0)).cast("double") + smoothing)
             / (F.sum("__n") + 2 * smoothing)).alias("accuracy")
        )
        weights = materialize(
            acc.withColumn(
                "weight",
                F.greatest(F.log(F.col("accuracy") / (1 - F.col("accuracy"))), F.lit(0.05)),
            ),
            "truth-weights",
        )
    return _pick(cells, weights.select("src", "weight"), item, attribute), weights
