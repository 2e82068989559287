"""Dropping lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.functions.columns import col
from sparkscrub.sources.tables import table_path


def line_keys(text: Column) -> Column:
    """A hash for each line of a text, ignoring space around it; null for a blank line."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r")))
    return F.transform(lines, lambda line: F.when(line != "", F.xxhash64(line)))


def repeated_lines(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Lines (``host``, ``line``) on more than ``ratio`` of a host's distinct pages, and on ``min_pages`` at least."""
    totals = pages.groupBy("host").agg(F.count("*").alias("total"))
    lines = pages.select("host", F.explode(F.array_distinct("lines")).alias("line")).where("line is not null")
    counted = lines.groupBy("host", "line").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    return counted.join(totals, "host").where(F.col("pages") > ratio * F.col("total")).select("host", "line")


def drop_repeated_lines(
    docs: DataFrame,
    host: str = "source",
    text: str = "text",
    ratio: float = 0.06,
    min_pages: int = 5,
    most_of_page: float = 0.5,
) -> DataFrame:
    """Remove from each text the lines that its host repeats on more than ``ratio`` of its pages.

    Copies of a page count as one page, and a line counts once per page.  A
    page that would lose over ``most_of_page`` of its characters is a repeated
    page rather than one with boilerplate, and stays as it is, for the removal
    of duplicates to judge.  Pages without a host form a group of their own.
    The default ratio lies between sentences that recur by chance (under 5 %
    of the pages) and boilerplate that stands on some kinds of page only
    (from about 8 %).
    Null texts stay null.  Rows and columns stay the same, but for the text,
    and a new column ``dropped_lines`` (replaced if there is one).
    """
    keyed = docs.select(
        F.coalesce(col(host).cast("string"), F.lit("")).alias("host"),
        F.xxhash64(col(text)).alias("page"),
        F.struct(*[col(c) for c in docs.columns if c != "dropped_lines"]).alias("doc"),
    )
    body = F.col("doc").getField(text)
    # Only hashes are exchanged to find the lines; equal pages are merged on the way.
    pages = keyed.where(body.isNotNull()).select("host", "page", line_keys(body).alias("lines")).distinct()
    listed = repeated_lines(pages, ratio, min_pages)
    found = (
        pages.select("host", "page", F.explode(F.array_distinct("lines")).alias("line"))
        .join(listed, ["host", "line"], "left_semi")
        .groupBy("host", "page")
        .agg(F.collect_set("line").alias("repeated"))
    )
    lines = F.split(body, "\n")
    keys = line_keys(body)
    kept = F.transform(
        F.filter(
            F.arrays_zip(lines.alias("line"), keys.alias("key")),
            lambda x: x["key"].isNull() | ~F.array_contains("repeated", x["key"]),
        ),
        lambda x: x["line"],
    )
    cut = keyed.join(found, ["host", "page"], "left").select(
        "doc", F.when(F.col("repeated").isNotNull(), kept).alias("kept")
    )
    shorter = F.array_join("kept", "\n")
    applies = F.coalesce(F.char_length(shorter) >= (1 - most_of_page) * F.char_length(body), F.lit(False))
    return cut.select(
        *[
            (F.when(applies, shorter).otherwise(body) if c == text else F.col("doc").getField(c)).alias(c)
            for c in docs.columns
            if c != "dropped_lines"
        ],
        F.when(applies, F.size(lines) - F.size("kept")).otherwise(0).alias("dropped_lines"),
    )


def documents_without_repeated_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats on many documents."""
    return drop_repeated_lines(spark.read.parquet(table_path(table_dir, "documents")))
