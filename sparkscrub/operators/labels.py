"""Labels that are probably spellings of one another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
LETTERS_PER_EDIT = 10


def _cut(size: Column, part: Column, parts: Column) -> Column:
    """Where part number ``part`` starts if a text of ``size`` letters is cut into equal ``parts``."""
    return F.floor(size * part / parts).cast("int")


def near_equal_pairs(labels: DataFrame) -> DataFrame:
    """Pairs of different labels of one ``column_name`` with at most two edits, and at most one in ten letters.

    ``labels`` has ``column_name``, ``label`` and ``label_rows``, each label
    once.  Letters are compared in lower case.  Returns ``label``, the one on
    more rows (or else the smaller text), ``variant``, ``distance`` and both
    row counts.

    Of a label cut into one part more than there may be edits, one part stays
    as it is, moved by no more places than there are edits.  So only labels
    that share such a part are compared; there is no join of all pairs.
    """
    low, size = F.lower("label"), F.char_length(F.lower("label"))
    entries = labels.where("label is not null").select("column_name", F.struct("label", "label_rows", low.alias("low")).alias("entry"), size.alias("size"))

    # Every label as the shorter one, once for each number of edits.
    edits = entries.select("*", F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS))).alias("edits"))
    parts = edits.select("*", F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("part"))
    count, part = F.col("edits") + 1, F.col("part")
    start, end = _cut(F.col("size"), part, count), _cut(F.col("size"), part + 1, count)
    shorter = parts.select("column_name", "edits", "size", "part", F.col("entry.low").substr(start + 1, end - start).alias("run"), F.col("entry").alias("a"))

    # Every label as the longer one, with all runs that such a part may have become.
    allowed = F.least(F.lit(MOST_EDITS), F.floor(F.col("size") / LETTERS_PER_EDIT).cast("int"))
    longer = entries.select("column_name", F.col("entry").alias("b"), F.col("size").alias("whole"), allowed.alias("edits"))
    longer = longer.select("*", F.explode(F.sequence(F.col("whole") - F.col("edits"), F.col("whole"))).alias("size"))
    longer = longer.select("*", F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("part"))
    longer = longer.select("*", F.explode(F.sequence(-F.col("edits"), F.col("edits"))).alias("moved"))
    start, end = _cut(F.col("size"), part, count), _cut(F.col("size"), part + 1, count)
    longer = longer.where((start + F.col("moved") >= 0) & (end + F.col("moved") <= F.col("whole"))).select(
        "column_name", "edits", "size", "part", F.col("b.low").substr(start + F.col("moved") + 1, end - start).alias("run"), "b"
    )

    ahead = (F.col("a.label_rows") > F.col("b.label_rows")) | (
        (F.col("a.label_rows") == F.col("b.label_rows")) & (F.col("a.label") < F.col("b.label"))
    )
    pairs = (
        shorter.join(longer, ["column_name", "edits", "size", "part", "run"])
        .where("a.label != b.label")
        .select("column_name", "edits", F.when(ahead, F.col("a")).otherwise(F.col("b")).alias("x"), F.when(ahead, F.col("b")).otherwise(F.col("a")).alias("y"))
        .distinct()
    )
    distance = F.levenshtein(F.col("x.low"), F.col("y.low"))
    return (
        pairs.withColumn("distance", distance)
        .where(F.col("distance") <= F.col("edits"))
        .select(
            "column_name",
            F.col("x.label").alias("label"),
            F.col("y.label").alias("variant"),
            "distance",
            F.col("x.label_rows").alias("label_rows"),
            F.col("y.label_rows").alias("variant_rows"),
        )
        .distinct()
    )
