"""Long texts kept out of shuffles.

Descriptive columns hold most of a table's bytes.  Where a job only carries
them along, its rows take a short key of each text instead, and each distinct
text is stored once, beside the rows, and joined back at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkscrub.config import materialize
from sparkscrub.functions.columns import col
from sparkscrub.operators.scores import dense_rank_distinct

# Tables of texts up to this many bytes are copied to every executor; larger ones are joined by a shuffle.
MAX_COPIED_BYTES = 64_000_000


def text_key(text: Column) -> Column:
    """16 bytes that stand for a text, the first half of its SHA-256 digest; null for null."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def with_text_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each of the text columns ``cols`` replaced by the keys of its texts."""
    return df.withColumns({c: text_key(col(c).cast("string")) for c in cols})


def split_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The text keys in ``cols`` as two numbers each, which aggregates handle without sorting."""
    digits = {c: F.hex(col(c)) for c in cols}
    halves = {f"{c}__{at}": F.conv(F.substring(d, at, 16), 16, -10).cast("long") for c, d in digits.items() for at in (1, 17)}
    return df.withColumns(halves).drop(*cols)


def whole_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The text keys that ``split_keys`` took apart."""
    halves = {c: [F.lpad(F.hex(col(f"{c}__{at}")), 16, "0") for at in (1, 17)] for c in cols}
    return df.withColumns({c: F.unhex(F.concat(*h)) for c, h in halves.items()}).drop(*[f"{c}__{at}" for c in cols for at in (1, 17)])


def distinct_texts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The distinct texts of all ``cols`` together, in a column ``text``; null is none."""
    every_text = F.explode(F.array(*[col(c).cast("string") for c in cols])).alias("text")
    return df.select(every_text).where(F.col("text").isNotNull()).distinct()


def copied_if_small(texts: DataFrame) -> DataFrame:
    """A stored table of texts, marked to be copied to every executor if it is small enough for that."""
    size = texts.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    return F.broadcast(texts) if size <= MAX_COPIED_BYTES else texts


def with_texts(df: DataFrame, cols: Sequence[str], texts: DataFrame, key: str = "key", text: str = "text") -> DataFrame:
    """The keys in ``cols`` replaced by what ``texts`` has for them in column ``text``; null stays null."""
    found = texts.select(F.col(key).alias("__key"), F.col(text).alias("__text"))
    for c in cols:
        df = df.join(found, col(c) == F.col("__key"), "left").withColumn(c, F.col("__text")).drop("__key", "__text")
    return df


def without_long_texts(df: DataFrame, cols: Sequence[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(df)``, run on rows with short keys in place of the texts in ``cols``.

    ``step`` may compare these texts for equality and keep or drop them, but
    not read them.
    """
    texts = materialize(distinct_texts(df, cols).withColumn("key", text_key(F.col("text"))), "texts")
    return with_texts(step(with_text_keys(df, cols)), cols, copied_if_small(texts))


def with_ranked_texts(df: DataFrame, cols: Sequence[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """As ``without_long_texts``, for a ``step`` that also sorts by the texts: numbers in their order stand for them."""
    ranked = dense_rank_distinct(distinct_texts(df, cols), "text", "place", descending=False)
    texts = copied_if_small(materialize(ranked.withColumn("key", text_key(F.col("text"))), "ranked-texts"))
    numbered = with_texts(with_text_keys(df, cols), cols, texts, text="place")
    return with_texts(step(numbered), cols, texts, key="place")
