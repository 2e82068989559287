"""Approximate nearest neighbours: a neighbour graph by NN-descent, searched greedily.

A neighbour of a neighbour is likely a neighbour.  Starting from neighbours
within small blocks of similar vectors, each round compares the neighbours of
every vector with one another and keeps the nearest found so far.  A search
walks the graph from neighbour to neighbour towards the query.  Both run as
joins on vector ids; no task sees more than a block or one vector's neighbours.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkscrub.config import materialize
from sparkscrub.functions.columns import col
from sparkscrub.sources.tables import table_path

EDGES = "id long, neighbour long, score float"


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Vectors (``id``, ``vector``) of the commonest length, without null, zero or non-finite ones."""
    rows = vectors.select(col(id_col).cast("long").alias("id"), col(vector_col).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def nearest(edges: DataFrame, most: int) -> DataFrame:
    """Each vector's ``most`` highest-scored different neighbours, with the first ``turn`` that found them."""
    once = edges.groupBy("id", "neighbour").agg(F.max("score").alias("score"), F.min("turn").alias("turn"))
    order = Window.partitionBy("id").orderBy(F.desc("score"), "neighbour")
    return once.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")


def coded(vectors: DataFrame) -> DataFrame:
    """Vectors with a ``code``, their direction in one byte per component; near enough to build the graph."""

    @F.pandas_udf("binary")
    def code(column: pd.Series) -> pd.Series:
        return pd.Series([np.rint(v * (127 / np.abs(v).max())).astype(np.int8).tobytes() for v in column])

    return vectors.withColumn("code", code("vector"))


def compare_members(groups: DataFrame, keep: int) -> DataFrame:
    """Compare the vectors in each row's ``members`` (id, code, floor).

    The ``keep`` nearest others of each become edges, if above its floor.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            flat = members.flatten()
            ids, floors = flat.field("id").to_numpy(), flat.field("floor").to_numpy()
            vectors = np.frombuffer(b"".join(flat.field("code").to_pylist()), np.int8)
            if not len(ids):
                continue
            vectors = vectors.reshape(len(ids), -1).astype(np.float32)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            bounds = np.append(0, np.cumsum(members.value_lengths().to_numpy()))
            found = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                if b - a < 2:
                    continue
                scores = vectors[a:b] @ vectors[a:b].T
                np.fill_diagonal(scores, -2)
                n = min(keep, b - a - 1)
                best = np.argpartition(-scores, n - 1, axis=1)[:, :n]
                score = np.take_along_axis(scores, best, 1)
                row, place = np.nonzero(score > floors[a:b, None])
                found.append((ids[a:b][row], ids[a:b][best[row, place]], score[row, place]))
            if found:
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "neighbour", "score"])

    return groups.select("members").mapInArrow(compare, EDGES)


def first_blocks(vectors: DataFrame, seed: int, block: int, fewest: int) -> DataFrame:
    """Blocks of about ``block`` vectors on the same side of random planes.

    Sides with no more than ``fewest`` vectors join the largest side, so that none stays without neighbours.
    """
    count = vectors.count()
    n_planes = max(0, int(np.ceil(np.log2(max(1, count / block)))))
    row = vectors.first()
    planes = np.random.default_rng(seed).normal(size=(len(row["vector"]) if row else 1, n_planes))

    @F.pandas_udf("long")
    def side(column: pd.Series) -> pd.Series:
        rows = np.stack(column) if len(column) else np.zeros((0, len(planes)))
        return pd.Series((rows @ planes > 0) @ (1 << np.arange(n_planes)), dtype="int64")

    # Similar vectors can crowd on one side; a hash cuts such a side into several blocks.
    sided = vectors.withColumn("side", side("vector"))
    sizes = sided.groupBy("side").agg(F.count("*").alias("n"))
    largest = sizes.orderBy(F.desc("n"), "side").first()
    home = F.when(F.col("n") <= fewest, F.lit(largest["side"] if largest else 0)).otherwise(F.col("side"))
    homes = sizes.withColumn("home", home)
    cuts = homes.groupBy("home").agg(F.ceil(F.sum("n") / block).alias("cuts"))
    part = F.pmod(F.xxhash64("id", F.lit(seed)), F.col("cuts"))
    return (
        sided.join(homes.join(cuts, "home").select("side", "home", "cuts"), "side")
        .groupBy("home", part.alias("part"))
        .agg(F.collect_list(F.struct("id", "code", F.lit(-2.0).cast("float").alias("floor"))).alias("members"))
    )


def neighbour_graph(vectors: DataFrame, degree: int = 40, changing: float = 0.01, block: int = 512) -> DataFrame:
    """NN-descent: the ``degree`` nearest found of each vector (``id``, ``neighbour``, ``score``).

    It ends when a round replaces no more than a share of ``changing`` of the edges.
    """
    blocks = [compare_members(first_blocks(vectors, seed, block, degree), degree) for seed in (1, 2)]
    first = blocks[0].unionByName(blocks[1]).withColumn("turn", F.lit(0))
    edges = materialize(nearest(first, degree), "neighbour-graph")
    for turn in itertools.count(1):
        # Those that list a vector are its neighbours too; of many, a changing choice takes part.
        back = edges.select(F.col("neighbour").alias("id"), F.col("id").alias("neighbour"))
        chosen = Window.partitionBy("id").orderBy(F.xxhash64("neighbour", F.lit(turn)))
        back = back.withColumn("place", F.row_number().over(chosen)).where(F.col("place") <= degree // 2).drop("place")
        near = edges.select("id", "neighbour").union(back).distinct().withColumnRenamed("id", "centre")
        # Only what beats the farthest neighbour so far is worth sending.
        full = edges.groupBy("id").agg(F.min("score").alias("floor"), F.count("*").alias("n"))
        floors = full.select("id", F.when(F.col("n") < degree, -2.0).otherwise(F.col("floor")).cast("float").alias("floor"))
        members = vectors.select("id", "code").join(floors, "id")
        groups = (
            near.join(members, F.col("neighbour") == F.col("id"))
            .groupBy("centre")
            .agg(F.collect_list(F.struct("id", "code", "floor")).alias("members"))
        )
        found = compare_members(groups, 10).withColumn("turn", F.lit(turn))
        edges = materialize(nearest(edges.unionByName(found), degree), "neighbour-graph")
        size = edges.agg(F.count("*").alias("all"), F.count_if(F.col("turn") == turn).alias("new")).first()
        if size["new"] <= changing * size["all"]:
            return edges.drop("turn")


def cosine(a: Column, b: Column) -> Column:
    @F.pandas_udf("double")
    def score(left: pd.Series, right: pd.Series) -> pd.Series:
        if not len(left):
            return pd.Series([], dtype="float64")
        x, y = np.stack(left).astype(np.float64), np.stack(right).astype(np.float64)
        return pd.Series((x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)))

    return score(a, b)


def search_graph(queries: DataFrame, vectors: DataFrame, graph: DataFrame, beam: int = 200, expand: int = 80) -> DataFrame:
    """Greedy search for vectors that are in the graph: (``query``, ``neighbour``, ``score``), ``beam`` per query.

    It starts at the query's own place.  Each round follows the edges of the
    ``expand`` nearest vectors not followed yet, and keeps the ``beam``
    nearest seen.  It ends when all of those were followed.
    """
    asked = queries.select(F.col("id").alias("query"), F.col("vector").alias("asked"))
    seen = asked.select(
        "query", F.col("query").alias("neighbour"), F.lit(1.0).alias("score"), F.lit(False).alias("followed")
    )
    while True:
        order = Window.partitionBy("query").orderBy("followed", F.desc("score"), "neighbour")
        turn = seen.withColumn("now", ~F.col("followed") & (F.row_number().over(order) <= expand))
        steps = (
            turn.where("now")
            .select("query", F.col("neighbour").alias("id"))
            .join(graph.select("id", "neighbour"), "id")
            .select("query", "neighbour")
            .distinct()
            .join(seen.select("query", "neighbour"), ["query", "neighbour"], "left_anti")
        )
        scored = (
            steps.join(vectors.select("id", "vector").withColumnRenamed("id", "neighbour"), "neighbour")
            .join(asked, "query")
            .select("query", "neighbour", cosine(F.col("asked"), F.col("vector")).alias("score"), F.lit(False).alias("followed"))
        )
        known = turn.select("query", "neighbour", "score", (F.col("followed") | F.col("now")).alias("followed"))
        best = Window.partitionBy("query").orderBy(F.desc("score"), "neighbour")
        kept = known.unionByName(scored).withColumn("place", F.row_number().over(best)).where(F.col("place") <= beam)
        seen = materialize(kept.drop("place"), "graph-search")
        if seen.where("not followed").isEmpty():
            return seen.drop("followed")


def smallest_members(members: DataFrame, most: int) -> DataFrame:
    """The ``most`` smallest ids of each ``node``, in two steps so that a large group is split."""
    part = Window.partitionBy("node", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy("id")
    whole = Window.partitionBy("node").orderBy("id")
    some = members.withColumn("place", F.row_number().over(part)).where(F.col("place") <= most)
    return some.withColumn("place", F.row_number().over(whole)).where(F.col("place") <= most).drop("place")


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest other vectors by cosine, of each vector for which ``is_query`` (on ``id``) holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go
    to the smaller id.  Null, zero and non-finite vectors, and ones of another
    length than most, take no part.  Equal vectors are one node of the graph,
    whose smallest ids then stand in the result, as no others could.
    """
    rows = usable_vectors(vectors, id_col, vector_col)
    nodes = materialize(coded(rows.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector")), "vectors")
    members = rows.join(nodes.select(F.col("id").alias("node"), "vector"), "vector").select("node", "id")
    members = materialize(members.distinct(), "vector-groups")
    graph = neighbour_graph(nodes)
    asking = members.where(is_query)
    queries = nodes.join(asking.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
    found = search_graph(queries, nodes, graph)
    candidates = found.join(smallest_members(members, k + 1).withColumnRenamed("node", "neighbour"), "neighbour")
    # A group's k + 1 nearest hold the k nearest of each of its members.
    near = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    shared = candidates.withColumn("place", F.row_number().over(near)).where(F.col("place") <= k + 1)
    lists = shared.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("near"))
    own = asking.select(F.col("node").alias("query"), F.col("id").alias("query_id")).join(lists, "query")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    return own.select("query_id", F.posexplode(others).alias("at", "found")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("found.id").alias("vec_id"), F.col("found.score").alias("score")
    )


def embedding_neighbours(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(table_path(table_dir, "embeddings"))
    return nearest_neighbours(vectors, F.col("id") % 50 == 0)
