"""Naming the language of texts: first its family, then the language within the family.

Languages of one family share much of their spelling, so each pair of them has
a linear support vector machine of its own; the families are told apart first,
in the same way.  The models are fitted to a bounded number of labelled texts
per language, and then score every whole text where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkscrub.functions.columns import col
from sparkscrub.llm.features import character_ngrams
from sparkscrub.sources.tables import table_path

# Language families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("de", "en", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("es", "fr", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
}
UNKNOWN = "und"
SIZES, BUCKETS = (1, 2, 3), 4096


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language.split("-")[0] in members), language)


def fit_svm(features: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """A linear support vector machine (squared hinge loss); the last weight is the intercept.

    Both sides count alike, however many examples they have.
    """
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    weights = ahead = np.zeros(features.shape[1] + 1, np.float32)
    rate = 1 / (2 * float((share * (np.einsum("ij,ij->i", features, features) + 1)).sum()) + penalty)
    for step in range(steps):
        pull = share * y * np.maximum(0, 1 - y * (features @ ahead[:-1] + ahead[-1]))
        moved = ahead + rate * (2 * np.append(pull @ features, pull.sum()) - penalty * ahead)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


def fit_pairs(features: np.ndarray, names: np.ndarray) -> dict[tuple[str, str], np.ndarray]:
    """One machine for each pair of the classes."""
    pairs = {}
    for a, b in combinations(sorted(set(names)), 2):
        either = (names == a) | (names == b)
        pairs[a, b] = fit_svm(features if either.all() else features[either], names[either] == a)
    return pairs


def vote(
    features: np.ndarray, pairs: dict[tuple[str, str], np.ndarray], names: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """The class with the most support over its pairs, and how sure its closest contest was (0 to 1)."""
    support = np.zeros((len(features), len(names)))
    closest = np.ones((len(features), len(names)))
    for (a, b), weights in pairs.items():
        if a in names and b in names:
            chance = 1 / (1 + np.exp(-4 * np.clip(features @ weights[:-1] + weights[-1], -10, 10)))
            for name, p in ((a, chance), (b, 1 - chance)):
                support[:, names.index(name)] += p
                closest[:, names.index(name)] = np.minimum(closest[:, names.index(name)], p)
    best = support.argmax(axis=1)
    return best, closest[np.arange(len(features)), best]


class LanguageModel:
    """Machines between the families, and between the languages of each family."""

    def __init__(self, features: np.ndarray, languages: np.ndarray):
        self.languages = sorted(set(languages))
        families = np.array([family_of(language) for language in languages])
        self.families = sorted(set(families))
        self.between = fit_pairs(features, families)
        self.within = {}
        for family in self.families:
            self.within |= fit_pairs(features[families == family], languages[families == family])

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and a score from 0 to 1."""
        names, scores = np.full(len(features), UNKNOWN, object), np.zeros(len(features))
        if not self.languages or not len(features):
            return names, scores
        family, sure = vote(features, self.between, self.families)
        for i, name in enumerate(self.families):
            rows = np.flatnonzero(family == i)
            members = [language for language in self.languages if family_of(language) == name]
            if len(rows):
                best, score = vote(features[rows], self.within, members)
                names[rows] = np.array(members, object)[best]
                scores[rows] = sure[rows] * score
        return names, scores


def text_features(texts: pd.Series) -> np.ndarray:
    return np.stack([character_ngrams(text or "", SIZES, BUCKETS) for text in texts])


def fit_language_model(
    labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1000
) -> LanguageModel:
    """Fit to at most ``per_language`` different texts of each language, picked by a hash of the text."""
    rows = labelled.select(col(lang).alias("lang"), col(text).alias("text")).where("lang is not null")
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for language, count in sizes.items():
        share = F.when(F.col("lang") == language, min(1.0, 1.2 * per_language / count)).otherwise(share)
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([character_ngrams(t, SIZES, BUCKETS).astype(np.float16).tobytes() for t in texts])

    picked = rows.where((place < share) & F.col("text").isNotNull()).distinct().limit(2 * per_language * len(sizes))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("features"))
    examples = picked.select("lang", packed("text").alias("features")).select("*", nth.alias("nth")).where(F.col("nth") <= per_language)
    found = examples.orderBy("lang", "nth").toArrow()
    features = np.zeros((len(found), BUCKETS), np.float32)
    for i, row in enumerate(found["features"]):
        features[i] = np.frombuffer(row.as_buffer(), np.float16)
    languages = np.array(found["lang"].to_pylist(), object)
    del found
    return LanguageModel(features, languages)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every row, from the whole text alone.

    A text that is null or has no letter gets ``und`` and 0.  Columns of these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("struct<lang_pred:string,lang_score:double>")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = LanguageModel.__new__(LanguageModel)
        vars(known).update(shared.value)
        for texts in batches:
            names, scores = [np.zeros(0, object)], [np.zeros(0)]
            for at in range(0, len(texts), 500):
                name, score = known.predict(text_features(texts.iloc[at : at + 500]))
                names.append(name)
                scores.append(score)
            yield pd.DataFrame({"lang_pred": np.concatenate(names), "lang_score": np.concatenate(scores)})

    found = docs.withColumn("lang_pred", identify(col(text)))
    has_letter = F.coalesce(col(text).rlike(r"\p{L}"), F.lit(False))
    return found.withColumns(
        {
            "lang_score": F.when(has_letter, F.col("lang_pred.lang_score")).otherwise(0.0),
            "lang_pred": F.when(has_letter, F.col("lang_pred.lang_pred")).otherwise(UNKNOWN),
        }
    )


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of every document; a fifth of them, by a hash of the id, is held out of the fitting."""
    docs = spark.read.parquet(table_path(table_dir, "documents")).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
