"""Ranking all documents for a set of search texts by the words they share.

A document is a vector of the impacts of its terms, and its score for an item
is an inner product.  The vectors are ordered by length and searched in
buckets, the longest first.  A bucket is skipped for an item when the product
of the two lengths can't reach the item's tenth-best score so far.  Inside a
bucket the item's heaviest coordinates are multiplied first; the lengths of
what remains bound the rest.  Only documents that may still qualify are scored
in full, in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from sparkscrub.config import materialize
from sparkscrub.functions.columns import col
from sparkscrub.sources.tables import table_path

# A to Z become small, and every other ASCII character outside terms a space.
AS_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
BUCKET = 2_000
HEAVY = 8  # coordinates that are multiplied before the bound is taken
ITEMS_AT_ONCE = 5_000
TOP = 10


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(AS_TERMS).split()


def term_vectors(docs: DataFrame, vocabulary: Sequence[bytes]) -> DataFrame:
    """Per document with a term: its ``id``, all its terms ``n``, and how often (``times``) it has each known term."""
    shared = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(vocabulary)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()):
                words = terms_of(text.as_py())
                found = [(known[term], times) for term, times in Counter(words).items() if term in known]
                rows.append((len(words), [t for t, _ in found], [n for _, n in found]))
            kinds = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            columns = [pa.array(list(c), kind) for c, kind in zip(zip(*rows), kinds)] or [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n", "terms", "times"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(count, f"id {kind}, n long, terms array<int>, times array<long>").where("n > 0")


class ItemSearch:
    """The best documents for each item, bucket by bucket.

    ``weights`` holds a weight for each term of the vocabulary.  Both sides of
    the inner product carry its square root, so that common terms lengthen no
    vector.
    """

    def __init__(self, items: Sequence[dict[int, int]], weights: np.ndarray, top: int):
        self.top = top
        self.weights = weights
        self.roots = np.sqrt(weights.astype(float))
        self.least = np.zeros(len(items), np.int64)
        self.items = []
        for item in items:
            terms, times = (np.array(list(part), np.int64) for part in (item.keys(), item.values()))
            scaled = times * self.roots[terms]
            order = np.argsort(-scaled, kind="stable")
            self.items.append((terms[order], times[order], scaled[order]))
        self.lengths = np.array([np.sqrt((scaled**2).sum()) for _, _, scaled in self.items])

    def best(self, ids: pa.Array, lengths: np.ndarray, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        """(item number, row, score) of the documents of a bucket that may be among the best of an item.

        The terms and impacts of a row lie between its start and the next one.
        """
        place = np.empty(len(ids), np.int64)
        place[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
        rows = np.repeat(np.arange(len(ids)), np.diff(starts))
        by_term = np.argsort(terms, kind="stable")
        bounds = np.searchsorted(terms[by_term], np.arange(len(self.weights) + 1))
        scaled = impacts * self.roots[terms]
        wanted = np.zeros(len(self.weights), np.int64)
        found = []
        for i in np.flatnonzero(self.lengths * lengths.max(initial=0) * (1 + 1e-9) >= np.maximum(self.least, 1)):
            own, times, heavy = self.items[i]
            reach, used = np.zeros(len(ids)), np.zeros(len(ids))
            for term, factor in zip(own[:HEAVY], heavy[:HEAVY]):
                at = by_term[bounds[term] : bounds[term + 1]]
                reach[rows[at]] += factor * scaled[at]
                used[rows[at]] += scaled[at] ** 2
            rest = np.sqrt((heavy[HEAVY:] ** 2).sum()) * np.sqrt(np.maximum(0, lengths**2 * (1 + 1e-9) - used))
            likely = np.flatnonzero((reach + rest) * (1 + 1e-9) >= max(1, self.least[i]))
            if not len(likely):
                continue
            # The terms of the likely documents, one after another.
            sizes = starts[likely + 1] - starts[likely]
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1]) + np.repeat(starts[likely] - (ends - sizes), sizes)
            wanted[own] = times * self.weights[own]
            sums = np.append(0, np.cumsum(wanted[terms[at]] * impacts[at]))
            wanted[own] = 0
            scores = sums[ends] - sums[ends - sizes]
            good = scores >= max(1, self.least[i])
            likely, scores = likely[good], scores[good]
            first = np.lexsort((place[likely], -scores))[: self.top]
            if len(first) == self.top:
                self.least[i] = scores[first[-1]]
            found.append(np.stack([np.full(len(first), i), likely[first], scores[first]]))
        return np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)


def search_vectors(vectors: DataFrame, items: Sequence[dict[int, int]], weights: np.ndarray, top: int, least: np.ndarray) -> DataFrame:
    """``item`` (its number), ``id`` and ``score`` of the best documents that each task finds, none below ``least``."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, weights, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, least = shared.value
        ranked = ItemSearch(items, weights, top)
        ranked.least = least.copy()
        for batch in batches:
            for low in range(0, batch.num_rows, BUCKET):
                ids, lengths, terms, impacts = batch.slice(low, BUCKET).columns
                starts = terms.offsets.to_numpy()
                item, row, score = ranked.best(
                    ids, lengths.to_numpy(), starts - starts[0], terms.flatten().to_numpy(), impacts.flatten().to_numpy()
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item, pa.int32()), ids.take(pa.array(row)), pa.array(score)], names=["item", "id", "score"]
                )

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "length", "terms", "impacts").mapInArrow(search, f"item int, id {kind}, score long")


def impact_vectors(vectors: DataFrame, weights: np.ndarray) -> DataFrame:
    """Turn counts into impacts, dampened by ``m``, and order the vectors by their weighted ``length``.

    ``part`` numbers the slices of the order; the longest vectors are in part 0.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, m, terms, times = batch.columns
            starts = terms.offsets.to_numpy()
            starts = starts - starts[0]
            flat, often = terms.flatten(), times.flatten().to_numpy()
            impacts = 1_000_000_000 * often // (1000 * often + 8 * np.repeat(m.to_numpy(), np.diff(starts)))
            squares = np.append(0, np.cumsum(impacts.astype(float) ** 2 * shared.value[flat.to_numpy()]))
            offsets = pa.array(starts, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(np.sqrt(squares[starts[1:]] - squares[starts[:-1]])),
                    pa.ListArray.from_arrays(offsets, flat),
                    pa.ListArray.from_arrays(offsets, pa.array(impacts)),
                ],
                names=["id", "length", "terms", "impacts"],
            )

    kind = vectors.schema["id"].dataType.simpleString()
    weighed = vectors.select("id", "m", "terms", "times").mapInArrow(weigh, f"id {kind}, length double, terms array<int>, impacts array<long>")
    # Copies of one text are equally long; their ids keep them from landing in one slice.
    ordered = weighed.repartitionByRange(F.desc("length"), F.xxhash64("id")).sortWithinPartitions(F.desc("length"))
    return materialize(ordered.withColumn("part", F.spark_partition_id()), "impact-vectors")


def search_block(docs: DataFrame, items: Sequence[Row], top: int) -> DataFrame:
    """The ``top`` documents (``id``, ``text``) of each item: ``item`` (its number), ``id``, ``score`` and ``rank``."""
    counts = [Counter(terms_of((row["text"] or "").encode())) for row in items]
    vocabulary = sorted(set().union(*counts))
    numbers = {term: i for i, term in enumerate(vocabulary)}
    wanted = [{numbers[term]: n for term, n in count.items()} for count in counts]

    vectors = materialize(term_vectors(docs, vocabulary), "term-vectors")
    size = vectors.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("docs")).collect():
        holding[row["term"]] = row["docs"]
    weights = np.floor(1000 * np.log((2 * size["docs"] + 2) / (2 * holding + 1))).astype(np.int64)
    # A document longer than usual has its counts dampened more; decimals keep the product exact.
    m = F.expr(f"25 + (cast(75 * n as decimal(20, 0)) * {size['docs']}) div {size['terms']}").alias("m")
    ordered = impact_vectors(vectors.where("size(terms) > 0").select("id", m, "terms", "times"), weights)

    # The longest vectors give each item a score that the others have to reach.
    longest = materialize(search_vectors(ordered.where("part = 0"), wanted, weights, top, np.zeros(len(items), np.int64)), "first-hits")
    by_item = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    rank = F.row_number().over(by_item).alias("rank")
    least = np.zeros(len(items), np.int64)
    for row in longest.select("*", rank).where(F.col("rank") <= top).where(F.col("rank") == top).collect():
        least[row["item"]] = row["score"]
    others = search_vectors(ordered.where("part > 0"), wanted, weights, top, least)
    return longest.unionByName(others).select("*", rank).where(F.col("rank") <= top)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = TOP,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text: str = "text",
    items_at_once: int = ITEMS_AT_ONCE,
) -> DataFrame:
    """The ``top`` documents for each item: the item's id, ``rank``, the document's ``id`` and ``score``.

    Terms are runs of letters and digits, A to Z in lower case, characters above
    ASCII included.  A document scores for each term of the item, repeats
    included, by how rare the term is and how often the document holds it for
    its length.  Documents without a common term aren't listed; equal scores
    are ordered by id, missing ids last.

    Null texts hold no terms.  Repeated rows of the documents are ranked as
    documents of their own.  Repeated rows of an item count once; different
    texts under one item id are each ranked.  Items are searched in blocks of
    about ``items_at_once``, each against all documents, so no task or driver
    ever holds more of them.
    """
    texts = docs.select(col(id_col).alias("id"), col(text).alias("text"))
    asked = items.select(col(item_col).alias("item_id"), col(text).alias("text")).where("text is not null").distinct()
    blocks = max(1, -(-asked.count() // items_at_once))
    found = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = part.orderBy("item_id", "text").collect()
        names = docs.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], f"item int, {item_col} {items.schema[item_col].dataType.simpleString()}")
        found.append(search_block(texts, rows, top).join(F.broadcast(names), "item").select(item_col, "rank", "id", "score"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def benchmark_search(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten documents closest in their words to each benchmark item."""
    docs, items = (spark.read.parquet(table_path(table_dir, name)) for name in ("documents", "benchmark"))
    return rank_documents(docs, items).withColumnRenamed("id", "doc_id")
