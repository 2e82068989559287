"""Scoring texts for toxicity with a factorisation machine over hashed terms.

Besides a weight for each term, the machine learns a short vector for each, and
adds the product of the vectors of every two terms that a text holds together.
So an insult next to the mention of a group can count for more than the sum of
both, which additive weights cannot express.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.functions.columns import col
from sparkscrub.sources.tables import table_path

BUCKETS = 1 << 20
WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5)  # a word's first letters count as terms too, so inflected forms meet
TOXIC_FROM = 0.7


def term_buckets(text: str | None) -> np.ndarray:
    """The hashed terms of a whole text, each once."""
    words = set(WORD.findall((text or "").lower()))
    terms = words.union(*({word[:n] + "-" for word in words if len(word) > n} for n in STEMS))
    return np.unique(np.fromiter((zlib.crc32(t.encode()) % BUCKETS for t in terms), np.int32, len(terms)))


class FactorizationMachine:
    """Probability of a label from the presence of terms and of pairs of terms.

    Only terms that go with the label more than chance explains take part
    (``slots`` numbers them; 0 is for all others).
    """

    def __init__(self, texts: list[np.ndarray], labels: np.ndarray, factors: int = 4, steps: int = 400):
        self.slots = self.choose_terms(texts, labels)
        size = int(self.slots.max()) + 1
        self.bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        self.weights = np.zeros(size)
        self.vectors = np.random.default_rng(7).normal(0, 0.05, (size, factors))
        self.vectors[0] = 0
        text, slot = self.pairs(texts)
        values = [np.array([self.bias]), self.weights, self.vectors]
        squares = [np.zeros_like(v) for v in values]
        for _ in range(steps):
            self.bias = float(values[0][0])
            chance, sums = self.evaluate(text, slot, len(texts))
            miss = (chance - labels) / max(1, len(texts))
            by_slot = np.bincount(slot, miss[text], size)
            with_others = np.stack([np.bincount(slot, miss[text] * sums[text, f], size) for f in range(factors)], axis=1)
            slopes = [
                np.array([miss.sum()]),
                by_slot + 1e-4 * self.weights,
                with_others - by_slot[:, None] * self.vectors + 1e-4 * self.vectors,
            ]
            for value, square, slope in zip(values, squares, slopes):
                square += slope**2
                value -= 0.2 * slope / np.sqrt(square + 1e-12)
            self.weights[0] = self.vectors[0] = 0
        self.bias = float(values[0][0])

    @staticmethod
    def choose_terms(texts: list[np.ndarray], labels: np.ndarray, least: float = 4.0, texts_with: int = 3) -> np.ndarray:
        """Number the terms whose share among labelled texts differs by ``least`` standard errors."""
        counts = {y: np.zeros(BUCKETS) for y in (0, 1)}
        for terms, label in zip(texts, labels):
            counts[int(label)][terms] += 1
        sizes = {y: max(1, int((labels == y).sum())) for y in (0, 1)}
        both = counts[0] + counts[1]
        share = (both + 1) / (sizes[0] + sizes[1] + 2)
        error = np.sqrt(share * (1 - share) * (1 / sizes[0] + 1 / sizes[1]))
        apart = np.abs(counts[1] / sizes[1] - counts[0] / sizes[0]) / error
        chosen = np.flatnonzero((apart >= least) & (both >= texts_with))
        slots = np.zeros(BUCKETS, np.int32)
        slots[chosen] = np.arange(1, len(chosen) + 1)
        return slots

    def pairs(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All (text number, slot) pairs of the terms that take part."""
        sizes = [len(terms) for terms in texts]
        text = np.repeat(np.arange(len(texts)), sizes)
        slot = self.slots[np.concatenate([np.zeros(0, np.int32), *texts])]
        return text[slot > 0], slot[slot > 0]

    def evaluate(self, text: np.ndarray, slot: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        factors = range(self.vectors.shape[1])
        sums = np.stack([np.bincount(text, self.vectors[slot, f], n) for f in factors], axis=1)
        own = np.bincount(text, (self.vectors[slot] ** 2).sum(axis=1), n)
        odds = self.bias + np.bincount(text, self.weights[slot], n) + ((sums**2).sum(axis=1) - own) / 2
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30))), sums

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        return self.evaluate(*self.pairs(texts), len(texts))[0]


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", per_label: int = 5000) -> FactorizationMachine:
    """Fit to at most ``per_label`` different texts of each label, picked by a hash of the text."""
    rows = labelled.select(col(label).cast("int").alias("label"), col(text).alias("text")).where("label in (0, 1)")
    sizes = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for value, count in sizes.items():
        share = F.when(F.col("label") == value, min(1.0, per_label / count)).otherwise(share)
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003

    @F.pandas_udf("binary")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([term_buckets(t).tobytes() for t in texts])

    picked = rows.where((place < share) & F.col("text").isNotNull()).distinct().limit(3 * per_label)
    examples = sorted(picked.select("label", terms("text").alias("terms")).collect())
    return FactorizationMachine(
        [np.frombuffer(row["terms"], np.int32) for row in examples], np.array([row["label"] for row in examples], float)
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label: str = "toxic", per_label: int = 5000) -> DataFrame:
    """The documents of about ``per_label`` ids of each label, picked by a hash of the id, with their labels.

    The ids are picked before any text is read, and never more than three times
    ``per_label``, so they are broadcast and the texts stay where they are.
    """
    known = labels.select(col(id_col), col(label).cast("int").alias(label)).where(col(label).isin(0, 1))
    place = F.pmod(F.xxhash64(col(id_col)), F.lit(1_000_003)) / 1_000_003
    share = F.lit(0.0)
    for row in known.groupBy(label).agg(F.count("*").alias("ids")).collect():
        share = F.when(col(label) == row[label], min(1.0, per_label / row["ids"])).otherwise(share)
    return docs.join(F.broadcast(known.where(place < share).limit(3 * per_label)), id_col)


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row, from the whole text alone.

    Null and empty texts get what the machine gives a text without terms.  A
    column of this name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(machine))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = FactorizationMachine.__new__(FactorizationMachine)
        vars(known).update(shared.value)
        for texts in batches:
            yield pd.Series(known.score([term_buckets(t) for t in texts]), dtype="float64")

    return docs.withColumn("toxicity", score(col(text)))


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """The toxicity of every document; a third of them, by a hash of the id, is held out of the fitting."""
    docs = spark.read.parquet(table_path(table_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(table_dir, "labels")).select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    machine = fit_toxicity(labelled_sample(docs, labels.where(~held_out)))
    return score_toxicity(docs, machine).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
