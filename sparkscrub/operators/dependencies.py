"""Which columns of a table nearly determine others."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkscrub.functions.columns import col

FOUND = T.StructType(
    [
        T.StructField("determinant", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("exceptions", T.LongType()),
        T.StructField("error_rate", T.DoubleType()),
    ]
)


# Groups are counted in so many parts; most candidates are ruled out by the first.
PARTS = 4


def count_exceptions(
    cells: DataFrame, width: int, candidates: Sequence[tuple[int, int, int]], part: int | None = None
) -> dict[tuple[int, int, int], int]:
    """For each candidate (two determining columns and a target, by number) how many rows to remove until it holds.

    In each group of equal determining values all rows but those with the
    commonest target value have to go.  ``cells`` has an array ``cells`` of
    ``width`` values per distinct row, and the row's number of ``copies``.
    ``part`` names one of the ``PARTS`` into which the groups are dealt, to count only those.
    """
    if not candidates:
        return {}
    codes = F.explode(F.lit([(a * width + b) * width + t for a, b, t in candidates])).alias("code")
    a, b, t = (F.floor(F.col("code") / width**i).cast("int") % width for i in (2, 1, 0))
    asked = cells.select("cells", "copies", codes)
    group = F.xxhash64(F.col("cells")[a], F.col("cells")[b]).alias("group")
    values = asked.select("code", "copies", group, F.col("cells")[t].alias("t"))
    if part is not None:
        values = values.where(F.pmod(F.col("group"), F.lit(PARTS)) == part)
    kept = values.groupBy("code", "group", "t").agg(F.sum("copies").alias("n")).groupBy("code", "group").agg(F.max("n").alias("kept"), F.sum("n").alias("n"))
    found = kept.groupBy("code").agg(F.sum(F.col("n") - F.col("kept")).alias("exceptions")).collect()
    return {(r["code"] // width**2, r["code"] // width % width, r["code"] % width): r["exceptions"] for r in found}


def column_dependencies(df: DataFrame, columns: Sequence[str], most_errors: float = 0.05) -> DataFrame:
    """The columns, or pairs of columns, that determine another one in all but ``most_errors`` of the rows.

    ``exceptions`` is the smallest number of rows to remove so that the
    dependency holds without error.  Only minimal ones are listed: no column of
    a pair determines the target alone.  A target with one value in nearly all
    rows is left out, as anything determines it.  Null is an ordinary value;
    repeated rows count each time.

    Single columns are measured first; pairs that they make needless are never
    counted.  Exceptions of different groups add up, so the groups are counted
    part by part, and a candidate that has too many already is not counted on.  Values are compared by 64-bit hashes, so rows
    stay narrow.  Only one number per pair of columns and target reaches the
    driver.  The work grows with the square of the number of columns.
    """
    names = sorted(columns)
    width = len(names)
    hashes = F.array(*[F.xxhash64(col(c).isNull(), col(c)) for c in names])
    cells = df.select(hashes.alias("cells")).groupBy("cells").agg(F.count("*").alias("copies"))
    total = df.count()
    bound = most_errors * total
    # A target that everything determines is one that a constant determines; column ``width`` is constant.
    cells = cells.withColumn("cells", F.concat("cells", F.array(F.lit(0).cast("long")))).persist()

    def holding(candidates: Sequence[tuple[int, int, int]]) -> dict[tuple[int, int, int], int]:
        counted = dict.fromkeys(candidates, 0)
        for part in range(PARTS):
            more = count_exceptions(cells, width + 1, list(counted), part)
            counted = {c: n + more.get(c, 0) for c, n in counted.items() if n + more.get(c, 0) <= bound}
        return counted

    try:
        spread = count_exceptions(cells, width + 1, [(width, width, t) for t in range(width)])
        targets = [t for t in range(width) if spread.get((width, width, t), 0) > bound]
        holds = holding([(a, a, t) for t in targets for a in range(width) if a != t])
        open_pairs = [
            (a, b, t)
            for t in targets
            for a, b in combinations([c for c in range(width) if c != t and (c, c, t) not in holds], 2)
        ]
        holds |= holding(open_pairs)
    finally:
        cells.unpersist()
    rows = [
        (names[a] if a == b else f"{names[a]},{names[b]}", names[t], n, n / total) for (a, b, t), n in sorted(holds.items())
    ]
    return df.sparkSession.createDataFrame(rows, FOUND)
