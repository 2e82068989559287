"""Exact nearest-neighbour scores over several measures together.

A row's score is the mean distance to the nearest rows of other entities, its
own distance of 0 included, where each measure is standardised first.

The space is cut into cells of about equally many rows by a tree of medians,
learnt from a bounded sample that only shares out the work.  Each row first
finds neighbours in its own cell.  They bound how far the true ones can be, so
the row visits only the other cells that this distance reaches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.config import materialize
from sparkscrub.functions.columns import col
from sparkscrub.operators.relational import join_null_safe

# A row counts itself and two others; so a point needs to keep the names of two entities only.
NEIGHBOURS = 3
FOUND = "entity string, at array<double>, other string, distance double"


class Cells:
    """Splits points at medians, ``depth`` times in turn; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, sample: np.ndarray, depth: int):
        inner, dims = 2**depth - 1, sample.shape[1]
        self.depth, self.axis, self.cut = depth, np.zeros(inner, int), np.zeros(inner)
        low, high = np.full((2 * inner + 1, dims), -np.inf), np.full((2 * inner + 1, dims), np.inf)
        members = {0: sample}
        for i in range(inner):
            inside = members.pop(i)
            if len(inside):
                self.axis[i] = np.argmax(np.ptp(inside, axis=0))
                self.cut[i] = np.median(inside[:, self.axis[i]])
            axis, left = self.axis[i], inside[:, self.axis[i]] < self.cut[i]
            for child, part in ((2 * i + 1, inside[left]), (2 * i + 2, inside[~left])):
                members[child], low[child], high[child] = part, low[i], high[i]
            high[2 * i + 1, axis] = min(high[i, axis], self.cut[i])
            low[2 * i + 2, axis] = max(low[i, axis], self.cut[i])
        self.low, self.high = low[inner:], high[inner:]

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), int)
        for _ in range(self.depth):
            right = points[np.arange(len(points)), self.axis[node]] >= self.cut[node]
            node = 2 * node + 1 + right
        return node - (2**self.depth - 1)

    def within(self, point: np.ndarray, distance: float) -> np.ndarray:
        """The cells with a place at most ``distance`` from the point."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.flatnonzero(np.sqrt((gap**2).sum(axis=1)) <= distance * (1 + 1e-9))


def nearest_others(asked: pd.DataFrame, places: pd.DataFrame, count: int) -> pd.DataFrame:
    """For each asked row, the ``count`` nearest other entities among the places, and their distances."""
    rows = []
    if len(asked) and len(places):
        entities, place = places["entities"].explode(), np.arange(len(places))
        names, entity = np.unique(entities.to_numpy(str), return_inverse=True)
        place = np.repeat(place, places["entities"].str.len())
        order = np.argsort(entity, kind="stable")
        place, starts = place[order], np.searchsorted(entity[order], np.arange(len(names)))
        at = np.stack(places["at"].to_numpy())
        for own, point in zip(asked["entity"], asked["at"]):
            distance = np.minimum.reduceat(np.sqrt(((at - point) ** 2).sum(axis=1))[place], starts)
            distance[names == own] = np.inf
            best = np.argpartition(distance, count - 1)[:count] if len(names) > count else np.arange(len(names))
            rows += [(own, point, names[i], distance[i]) for i in best if distance[i] < np.inf]
    return pd.DataFrame(rows, columns=["entity", "at", "other", "distance"])


def joint_scores(
    df: DataFrame,
    entity: str,
    measures: Sequence[str],
    score: str = "score",
    cell_rows: int = 1000,
    sample_rows: int = 200_000,
) -> DataFrame:
    """Add the mean distance to the two nearest other entities over all ``measures``, itself counted as 0.

    Measures are standardised over the complete rows; a constant one counts as
    0.  Another entity is as far as its nearest complete row; rows of the same
    entity are never neighbours, and null is an entity like any other.  The
    score is null for rows that lack a measure, and where fewer than three
    entities have a complete row.  ``cell_rows`` and ``sample_rows`` share out
    the work and change no score.
    """
    k = NEIGHBOURS
    complete = F.lit(True)
    for m in measures:
        complete = complete & col(m).isNotNull()
    stats = (
        df.where(complete)
        .agg(F.count("*").alias("n"), *[f(col(m)).alias(f"{p}{i}") for i, m in enumerate(measures) for p, f in (("m", F.avg), ("s", F.stddev))])
        .first()
    )
    # Adding 0.0 turns -0.0 into 0.0, so that equal points are equal keys.
    scaled = [(col(m) - stats[f"m{i}"]) / stats[f"s{i}"] + 0.0 if stats[f"s{i}"] else F.lit(0.0) for i, m in enumerate(measures)]
    marked = df.withColumns({"__entity": F.coalesce(F.concat(F.lit("="), col(entity).cast("string")), F.lit("")), "__at": F.when(complete, F.array(*scaled))})
    asked = marked.where("__at is not null").select(F.col("__entity").alias("entity"), F.col("__at").alias("at")).distinct()
    points = asked.groupBy("at").agg(F.min("entity").alias("low"), F.max("entity").alias("high"), F.count("*").alias("n"))
    # At a point of k entities or more, all have neighbours at distance 0, and others find k - 1 there whoever they are.
    crowd = F.transform(F.sequence(F.lit(1), F.lit(k - 1)), lambda i: F.concat_ws(" ", F.lit("any"), i.cast("string"), F.col("at").cast("string")))
    points = materialize(
        points.select("at", (F.col("n") >= k).alias("crowded"), F.when(F.col("n") >= k, crowd).otherwise(F.array_distinct(F.array("low", "high"))).alias("entities")),
        "joint-points",
    )
    share = min(1.0, sample_rows / max(1, stats["n"]))
    some = points.where(F.pmod(F.xxhash64("at"), F.lit(1_000_003)) < share * 1_000_003).select("at").limit(sample_rows).toPandas()
    sample = np.stack(some["at"].to_numpy()) if len(some) else np.zeros((0, len(measures)))
    # At least 16 sampled points to a cell.
    depth = int(np.log2(max(1, min(stats["n"] / cell_rows, len(sample) / 16))))
    cells = df.sparkSession.sparkContext.broadcast(Cells(sample, depth))

    @F.pandas_udf("int")
    def cell_of(at: pd.Series) -> pd.Series:
        return pd.Series(cells.value.cell_of(np.stack(at.to_numpy())) if len(at) else [], dtype="int32")

    def look_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy("cell").cogroup(places.groupBy("cell")).applyInPandas(lambda a, b: nearest_others(a, b, k - 1), FOUND)

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reached = [cells.value.within(at, far) for at, far in zip(batch["at"], batch["far"])]
            yield batch[["entity", "at"]].assign(cell=reached).explode("cell").astype({"cell": "int32"})

    places = points.select("at", "entities", cell_of("at").alias("cell"))
    single = asked.join(points.where("not crowded").select("at"), "at", "left_semi").select("entity", "at")
    own = materialize(look_up(single.withColumn("cell", cell_of("at"))), "joint-neighbours")
    reach = own.groupBy("entity", "at").agg(F.when(F.count("*") >= k - 1, F.max("distance")).alias("far"))
    reach = single.join(reach, ["entity", "at"], "left").select("entity", "at", F.coalesce("far", F.lit(float("inf"))).alias("far"))
    found = look_up(reach.mapInPandas(visits, "entity string, at array<double>, cell int"))
    found = found.groupBy("entity", "at", "other").agg(F.min("distance").alias("distance"))
    nearest = F.slice(F.array_sort(F.collect_list("distance")), 1, k - 1)
    scores = found.groupBy("entity", "at").agg(nearest.alias("near")).where(F.size("near") == k - 1)
    scores = scores.select(F.col("entity").alias("__entity"), F.col("at").alias("__at"), (F.aggregate("near", F.lit(0.0), lambda s, x: s + x) / k).alias("__near"))
    crowded = points.where("crowded").select(F.col("at").alias("__at"), F.lit(0.0).alias("__crowded"))
    both = join_null_safe(join_null_safe(marked, scores, ["__entity", "__at"], "left"), crowded, ["__at"], "left")
    return both.withColumn(score, F.coalesce("__crowded", "__near")).select(*[col(c) for c in df.columns if c != score], score)
