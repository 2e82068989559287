"""Cutting a corpus into shards of nearly equal size by a histogram sort.

Each row has a key.  Candidate boundaries (probes) are tried in rounds: one
Spark job counts the exact bytes below every probe, and the probes close in on
the keys where a shard should end.  Only then are the rows exchanged, once.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkscrub.config import materialize
from sparkscrub.functions.columns import col
from sparkscrub.sources.tables import table_path

# A key's high bits come from the text and its low bits from the id: equal
# texts lie side by side, and even a very large group of them can be cut.
ID_BITS = 24
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def text_key(text: Column, row_id: Column) -> Column:
    low = F.xxhash64(row_id).bitwiseAND(F.lit((1 << ID_BITS) - 1))
    return F.shiftleft(F.xxhash64(text), ID_BITS).bitwiseOR(low)


def below(keys: np.ndarray) -> Column:
    """How many of the sorted ``keys`` are at or below the column ``key``, by binary search."""

    @F.pandas_udf("int")
    def position(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(keys, key.to_numpy(), side="right"), dtype="int32")

    return position("key")


def find_splitters(sized: DataFrame, parts: int, tolerance: float = 0.005, probes: int = 24) -> list[int]:
    """The ``parts - 1`` keys that cut the rows into parts of nearly equal total ``size``.

    Rows below the first key are part 0, and so on.  A splitter stands once
    the bytes below it are within ``tolerance`` of a part from its target, or
    no row lies between the two nearest probes; then it takes the nearer one.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    targets = [total * i / parts for i in range(1, parts)]
    known = {LOWEST: 0, HIGHEST: total}  # exact bytes below each probe so far
    rows_below = {LOWEST: 0, HIGHEST: None}
    slack = tolerance * total / parts
    while True:
        edges = sorted(known)
        sums = [known[e] for e in edges]
        splitters, tries = [], set()
        for target in targets:
            above = max(1, bisect.bisect_left(sums, target))
            low, high = edges[above - 1], edges[above]
            nearer = low if target - known[low] <= known[high] - target else high
            splitters.append(nearer)
            alone = rows_below[high] is not None and rows_below[high] - rows_below[low] <= 1
            if abs(known[nearer] - target) <= slack or high - low <= 1 or alone:
                continue
            # Whole texts first: only a range within one text is cut between its ids.
            step = max(1, (high - low) // (probes + 1))
            grain = 1 << ID_BITS if high - low > 2 << ID_BITS else 1
            tries.update(k for k in ((low + step * i) // grain * grain for i in range(1, probes + 1)) if low < k < high)
            if grain > 1 and high - low <= probes * grain:
                tries.update(range((low // grain + 1) * grain, high, grain))
        tries -= known.keys()
        if not tries:
            return splitters
        probed = np.array(sorted({*known, *tries} - {LOWEST, HIGHEST}), np.int64)
        counted = sized.groupBy(below(probed).alias("bucket")).agg(F.sum("size"), F.count("*")).collect()
        sizes, rows = np.zeros(len(probed) + 1, np.int64), np.zeros(len(probed) + 1, np.int64)
        for bucket, size, count in counted:
            sizes[bucket], rows[bucket] = size, count
        known |= dict(zip(probed.tolist(), np.cumsum(sizes)[:-1].tolist()))
        rows_below |= dict(zip(probed.tolist(), np.cumsum(rows)[:-1].tolist())) | {HIGHEST: int(rows.sum())}


def shard_rows(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text: str = "text", task_bytes: int = 64 << 20
) -> DataFrame:
    """Assign every row to one of ``shards`` shards of nearly equal bytes.

    Adds ``size`` (UTF-8 bytes of the text, none if null, plus 8 for the id),
    ``shard`` and ``slot``, the row's number in its shard from 0 without gaps;
    columns of these names are replaced.  Rows of equal text share a shard
    unless a boundary has to cut their group.  Each shard is handled in parts
    of about ``task_bytes``, so no task holds a whole shard.  An empty table
    gives an empty result.
    """
    body = col(text)
    rows = docs.withColumns(
        {"size": F.coalesce(F.octet_length(body), F.lit(0)).cast("long") + 8, "key": text_key(body, col(id_col))}
    )
    sized = materialize(rows.select("key", "size"), "shard-sizes")
    total = sized.agg(F.sum("size")).first()[0] or 0
    parts = max(1, round(total / shards / task_bytes))
    splitters = np.array(find_splitters(sized, shards * parts), np.int64)
    counts = np.zeros(shards * parts + 1, np.int64)
    for part, count in sized.groupBy(below(splitters).alias("part")).count().collect():
        counts[part + 1] = count
    starts = np.cumsum(counts)
    first = [int(starts[i] - starts[i // parts * parts]) for i in range(shards * parts)]
    within = Window.partitionBy("part").orderBy("key", col(id_col))
    return (
        rows.withColumn("part", below(splitters))
        .withColumn("slot", F.row_number().over(within) - 1 + F.get(F.array(*map(F.lit, first)), F.col("part")))
        .withColumn("shard", F.floor(F.col("part") / parts).cast("int"))
        .drop("part", "key")
    )


def sharded_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, with each text's checksum."""
    docs = spark.read.parquet(table_path(table_dir, "documents")).select("doc_id", "text")
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    return shard_rows(docs.withColumn("text_crc32", crc), 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
