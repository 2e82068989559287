"""Learned cleaning steps with Spark ML: cell correctness and measure repair.

Features are built with DataFrame expressions and aggregates; the models are
Spark ML estimators, so fitting is a distributed aggregation over the rows
and scoring is a projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions.columns import col
from sparkscrub.operators.quantiles import column_medians


def fold_of(key: str, folds: int = 5):
    """A deterministic fold number from a hash of ``key``: all cells of one key share a fold."""
    return F.pmod(F.xxhash64(col(key)), F.lit(folds)).cast("int")


def fit_cell_classifier(
    cells: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    label: str = "label",
    reg: float = 0.01,
):
    """Logistic regression on one-hot categorical and numeric features."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}__i", handleInvalid="keep") for c in categorical]
    enc = OneHotEncoder(inputCols=[f"{c}__i" for c in categorical], outputCols=[f"{c}__v" for c in categorical],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}__v" for c in categorical] + list(numeric), outputCol="features",
                          handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, maxIter=50)
    return Pipeline(stages=[*idx, enc, vec, lr]).fit(cells)


def probability_of_one(scored: DataFrame, name: str = "p_correct") -> DataFrame:
    return scored.withColumn(name, vector_to_array(F.col("probability"))[1]).drop(
        "probability", "rawPrediction", "features"
    )


def fit_measure_regressions(
    wide: DataFrame,
    measures: Sequence[str],
    categorical: Sequence[str] = ("state",),
    reg: float = 0.01,
    parallelism: int = 4,
) -> dict:
    """One linear regression per measure, from the other measures and ``categorical``.

    Missing feature cells are filled with the column median (computed once)
    and flagged by an indicator, so a row with gaps still gets a prediction.
    Each model is fitted by the normal equations: one aggregation pass.  Up
    to ``parallelism`` models are fitted at once, as concurrent Spark jobs
    (as ``CrossValidator`` does), so small fits share the cluster.
    """
    medians = column_medians(wide, {m: col(m) for m in measures})
    feats = wide.select(
        "*",
        *[F.coalesce(col(m), medians[m]).alias(f"{m}__f") for m in measures],
        *[col(m).isNull().cast("double").alias(f"{m}__miss") for m in measures],
    )
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}__i", handleInvalid="keep") for c in categorical]
    enc = OneHotEncoder(inputCols=[f"{c}__i" for c in categorical], outputCols=[f"{c}__v" for c in categorical],
                        handleInvalid="keep")
    prep = Pipeline(stages=[*idx, enc]).fit(feats)
    prepared = prep.transform(feats)
    def fit_one(m: str):
        inputs = [f"{c}__v" for c in categorical] + [f"{o}__f" for o in measures if o != m] + [
            f"{o}__miss" for o in measures if o != m
        ]
        vec = VectorAssembler(inputCols=inputs, outputCol=f"{m}__x")
        lr = LinearRegression(featuresCol=f"{m}__x", labelCol=m, predictionCol=f"{m}__pred", solver="normal",
                              regParam=reg)
        train = vec.transform(prepared.where(col(m).isNotNull()))
        return m, (vec, lr.fit(train))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        models = dict(pool.map(fit_one, list(measures)))
    return {"medians": medians, "prep": prep, "models": models}


def predict_measures(
    wide: DataFrame,
    fitted: dict,
    measures: Sequence[str],
    fill_only_missing: bool = True,
    least: float | None = None,
) -> DataFrame:
    """Fill each measure's missing cells with its model's prediction, raised to ``least`` where it is lower."""
    medians = fitted["medians"]
    df = wide.select(
        "*",
        *[F.coalesce(col(m), medians[m]).alias(f"{m}__f") for m in measures],
        *[col(m).isNull().cast("double").alias(f"{m}__miss") for m in measures],
    )
    df = fitted["prep"].transform(df)
    for m in measures:
        vec, model = fitted["models"][m]
        df = model.transform(vec.transform(df)).drop(f"{m}__x")
    # A null bound is skipped by greatest(), which leaves the prediction as it is.
    predicted = {m: F.greatest(F.col(f"{m}__pred"), F.lit(least).cast("double")) for m in measures}
    out = df.withColumns({m: F.coalesce(col(m), p) if fill_only_missing else p for m, p in predicted.items()})
    return out.select(*wide.columns)
