"""Linking texts that share most of their word shingles, exactly, and grouping the linked ones.

Two sets that overlap enough share one of their first shingles in any common
order.  That brings candidates together; the order puts frequent shingles last,
so a passage that many documents quote brings nobody together.

Each set is also a point: its shingles are hashed into groups and counted.  The
sum over the groups of the smaller count bounds the overlap from above.  Linked
points are gathered in boxes, which bound the overlap of all their points at
once: like in an R-tree, a pair of boxes is opened only if its bound allows a
link, and a pair of points is compared in full only if its own bound does.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkscrub.config import CREATED, materialize, remove_intermediate
from sparkscrub.functions.columns import col
from sparkscrub.llm.features import MIX, mixed
from sparkscrub.operators.relational import drop_few, keep_probable
from sparkscrub.sources.tables import table_path

SHINGLE = 5
PERCENT = 75
GROUPS = 128
# Linked sets share this part of their shingles within prefixes that are as much longer than needed to share one.
MORE_SHARED = 64
IS_SPACE = bytes(byte == 32 or 9 <= byte <= 13 for byte in range(256))
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * MIX)


@lru_cache(maxsize=8)
def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of the hash base and of its inverse."""
    inverse = np.uint64(pow(int(MIX), -1, 1 << 64))
    return np.cumprod(np.full(count, MIX)), np.cumprod(np.full(count, inverse))


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The distinct hashed runs of ``size`` words, sorted; all words as one if there are fewer.

    Words are parted by ASCII white space, and A to Z count as lower case.
    """
    raw = b" " + (text or "").encode("utf-8", "replace").lower() + b" "
    space = np.frombuffer(raw.translate(IS_SPACE), bool)
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Horner's scheme for all words at once: sums of byte values times powers, moved to a common power.
    up, down = powers(1 << len(raw).bit_length())
    sums = np.cumsum(BYTE_VALUES[np.frombuffer(raw, np.uint8)] * up[: len(raw)])
    words = mixed((sums[ends - 1] - sums[starts - 1]) * down[starts])
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * MIX + words[i : i + len(runs)]
    found = np.sort(mixed(runs + np.uint64(size)))
    return found[np.append(True, found[1:] != found[:-1])]


def shingle_table(docs: DataFrame) -> DataFrame:
    """(``id``, ``shingles``) of the documents (``id``, ``text``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingles(text.as_py()).view(np.int64) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"]
                )

    return docs.select("id", "text").mapInArrow(cut, f"id {docs.schema['id'].dataType.simpleString()}, shingles array<long>")


def frequent_shingles(docs: DataFrame, share: float = 0.1, least: int = 5_000, most: int = 500_000) -> np.ndarray:
    """The shingles that recur in a ``share`` of the documents, rarest first; of few documents, in ``least``.

    They only decide the order of shingles, which any choice leaves correct.
    The share is fixed, so a shingle that is just too rare for the sample is in
    as many documents of a large table as of a small one.
    """
    share = min(1.0, max(share, least / max(1, docs.count())))
    some = docs.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003)
    counts = shingle_table(some).select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
    found = counts.where("count > 2").orderBy(F.desc("count"), "shingle").limit(most).select("shingle").toArrow()
    return found["shingle"].to_numpy()[::-1].astype(np.int64).view(np.uint64)


def sketch(docs: DataFrame, frequent: np.ndarray, percent: int) -> DataFrame:
    """Per document: its number of shingles, a key of the whole set, its point, and its first shingles in the order."""
    by_value = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[by_value], by_value))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for text in part.column(1):
                    found = shingles(text.as_py())
                    n = len(found)
                    place = np.minimum(np.searchsorted(known, found), max(0, len(known) - 1))
                    common = known[place] == found if len(known) else np.zeros(n, bool)
                    first = found[~common], found[common][np.argsort(rank[place[common]])]
                    rows.append(
                        (
                            n,
                            [int(mixed(found ^ MIX).sum().view(np.int64)), int(found.sum().view(np.int64))],
                            int(common.sum()),
                            np.bincount((found >> np.uint64(40)).astype(np.int64) % GROUPS, minlength=GROUPS),
                            np.concatenate(first)[: n - -(-percent * n // 100) + 1 + n // MORE_SHARED if n else 0].view(np.int64),
                        )
                    )
                kinds = [pa.int32(), pa.list_(pa.int64()), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(list(c), kind) for c, kind in zip(zip(*rows), kinds)]],
                    names=["id", "n", "set", "common", "counts", "first"],
                )

    schema = f"id {docs.schema['id'].dataType.simpleString()}, n int, set array<long>, common int, counts array<int>, first array<long>"
    return docs.select("id", "text").mapInArrow(draw, schema)


def alike_in_size(a: Column, b: Column, percent: int) -> Column:
    """Whether the sizes of two points or boxes allow a link: structs with the least (n) and the most shingles."""
    return 100 * F.least(a["most"], b["most"]) >= percent * F.greatest(a["n"], b["n"])


def can_link(a: Column, b: Column, percent: int) -> Column:
    """Whether points or boxes may link: structs of the least and the most shingles in a box, and its highest counts.

    The sizes decide first: they rule out most pairs at little cost.
    """
    least = F.aggregate(F.zip_with(a["counts"], b["counts"], lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    return alike_in_size(a, b, percent) & ((100 + percent) * least >= percent * (a["n"] + b["n"]))


def linked(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of document ids whose shingle sets are similar enough, compared in full."""
    began = len(CREATED)
    asked = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    # The few documents too many find no pair below.
    sets = materialize(shingle_table(keep_probable(docs, asked, ["id"])), "shingle-sets")
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"
    )
    shared = F.size(F.array_intersect("x", "y"))
    similar = both.where((100 + percent) * shared >= percent * (F.size("x") + F.size("y")))
    links = materialize(similar.select("a", "b").distinct(), "linked")
    remove_intermediate(docs.sparkSession, began, keep=["linked"])
    return links


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach (``id``, ``component``).

    Each round merges every id into its smallest neighbour, until no link is left.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = materialize(edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct(), "components")
    while not edges.isEmpty():
        into = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("into"))
        into = materialize(into, "merges")
        labels = materialize(
            labels.join(into.withColumnRenamed("a", "component"), "component", "left").select(
                "id", F.coalesce("into", "component").alias("component")
            ),
            "components",
        )
        ends = edges.join(into, "a").select(F.col("into").alias("x"), F.col("b").alias("a")).join(into, "a")
        edges = materialize(ends.select(F.col("x").alias("a"), F.col("into").alias("b")).where("a != b").distinct(), "links")
    return labels


def link_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Group the documents that links connect.

    Two documents link when their sets of 5-word shingles have at least
    ``percent`` per cent of their union in common.  Returns one row per input
    row: ``id``, ``n_shingles`` and ``component``, the smallest id reachable by
    links.  A text of fewer than five words is one shingle.  Null texts and
    texts without words link with nothing.  Rows that share an id count as one
    document; rows without an id link with nothing and have no component.
    """
    began = len(CREATED)
    texts = docs.select(col(id_col).alias("id"), col(text).alias("text"))
    known = texts.where("id is not null")
    sketches = materialize(sketch(texts, frequent_shingles(known), percent), "sketches")
    members = materialize(sketches.select("id", "n", "set"), "members")
    worded = "n > 0 and id is not null"
    sets = materialize(members.where(worded).groupBy("set").agg(F.min("id").alias("node")), "shingle-set-groups")
    # One document stands for all with the same set; the long sketches of the others are dropped.
    copies = materialize(members.where(worded).join(sets, "set").where("id != node").select("set", "id"), "copies")
    points = materialize(drop_few(sketches.where(worded), copies, ["set", "id"]).drop("set"), "points")
    remove_intermediate(docs.sparkSession, began, keep=["members", "shingle-set-groups", "points"])
    tokens = points.select("id", F.explode("first").alias("token"))
    # Most shingles occur once; only the others are worth carrying further.
    repeated = F.count("*").over(Window.partitionBy("token"))
    meetings = materialize(tokens.withColumn("rows", repeated).where("rows > 1").drop("rows"), "meetings")

    # The document with most of its text in common with others is its group's centre; most link to it.
    rated = meetings.join(points.select("id", (F.col("common") / F.col("n")).alias("common")), "id")
    centres = rated.groupBy("token").agg(F.max_by("id", F.struct("common", "id")).alias("centre"))
    point = points.select("id", F.struct("n", F.col("n").alias("most"), "counts").alias("point"))
    pairs = meetings.join(centres, "token").where("id != centre").select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))
    near = (
        pairs.distinct()
        .join(point.select(F.col("id").alias("a"), F.col("point").alias("p")), "a")
        .join(point.select(F.col("id").alias("b"), F.col("point").alias("q")), "b")
        .where(can_link(F.col("p"), F.col("q"), percent))
        .select("a", "b")
    )
    links = linked(materialize(near, "candidates"), known, percent)
    first = connected(links)

    # What is left: groups of a token's documents that no link has joined yet.
    meeting_ids = meetings.select("id").distinct()
    boxed = materialize(
        meeting_ids.join(first, "id", "left").select("id", F.coalesce("component", "id").alias("box")).join(point, "id"),
        "boxes",
    )
    tops = [F.max(F.col("point.counts")[i]) for i in range(GROUPS)]
    bounds = F.struct(F.min("point.n").alias("n"), F.max("point.n").alias("most"), F.array(*tops).alias("counts"))
    boxes = materialize(boxed.groupBy("box").agg(bounds.alias("bounds")), "box-bounds")
    apart = meetings.select("token", "id").join(boxed.select("id", "box"), "id").select("token", "box").distinct()
    mixed_tokens = apart.groupBy("token").agg(F.min("box").alias("low"), F.max("box").alias("high")).where("low != high")
    # The boxes of a token are matched by size; the long bounds join once per pair of boxes, not once per token.
    sizes = boxes.select("box", "bounds.n", "bounds.most")
    open_boxes = materialize(apart.join(mixed_tokens.select("token"), "token").join(sizes, "box"), "open-boxes")
    left, right = open_boxes.alias("l"), open_boxes.alias("r")
    box_pairs = left.join(
        right,
        (F.col("l.token") == F.col("r.token"))
        & (F.col("l.box") < F.col("r.box"))
        & alike_in_size(F.struct("l.n", "l.most"), F.struct("r.n", "r.most"), percent),
    ).select(
        F.col("l.box").alias("box"),
        F.col("r.box").alias("other"),
        F.floor(F.least("l.n", "r.n") / MORE_SHARED).alias("more"),
    )
    # Long texts that share one passage meet in a few shingles, and linked ones in many.
    box_pairs = materialize(box_pairs.groupBy("box", "other", "more").count().where("count > more"), "box-pairs")
    low = keep_probable(boxes, box_pairs, ["box"]).withColumnRenamed("bounds", "l")
    high = keep_probable(boxes.select(F.col("box").alias("other"), F.col("bounds").alias("r")), box_pairs, ["other"])
    near_boxes = box_pairs.join(low, "box").join(high, "other").where(can_link(F.col("l"), F.col("r"), percent))
    near_boxes = materialize(near_boxes.select("box", "other"), "near-boxes")
    inner = keep_probable(boxed.select("box", F.col("id").alias("a"), F.col("point").alias("p")), near_boxes, ["box"])
    outer = keep_probable(
        boxed.select(F.col("box").alias("other"), F.col("id").alias("b"), F.col("point").alias("q")), near_boxes, ["other"]
    )
    rest = near_boxes.join(inner, "box").join(outer, "other").where(can_link(F.col("p"), F.col("q"), percent))
    more = linked(materialize(rest.select("a", "b"), "candidates"), known, percent)
    final = connected(links.unionByName(more))

    nodes = sets.join(final.withColumnRenamed("id", "node"), "node", "left").select(
        "set", F.coalesce("component", "node").alias("component")
    )
    groups = members.select("id", F.col("n").alias("n_shingles"), "set").join(nodes, "set", "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")
    )
    groups = materialize(groups, "near-duplicate-groups")
    remove_intermediate(docs.sparkSession, began, keep=["near-duplicate-groups"])
    return groups


def document_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    found = link_documents(spark.read.parquet(table_path(table_dir, "documents")))
    return found.select(
        F.col("id").alias("doc_id"), F.col("n_shingles").cast("long").alias("n_shingles"), F.col("component").alias("component_id")
    )
