"""Turns a table of raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, and its result is
written as Parquet before the next one reads it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.config import materialize
from sparkscrub.llm.decontamination import find_passages
from sparkscrub.llm.jaccard_join import link_documents
from sparkscrub.llm.language_id import UNKNOWN, fit_language_model, identify_languages
from sparkscrub.llm.line_dedup import drop_repeated_lines
from sparkscrub.llm.packing import pack_documents, tokenizer_definition
from sparkscrub.operators.relational import drop_few, join_few
from sparkscrub.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents whose text is in no language: null texts, and those without a letter."""
    named = identify_languages(docs, fit_language_model(docs))
    return named.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Cut the lines that a source repeats on many of its documents."""
    return drop_repeated_lines(docs).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Of documents linked as near-duplicates, keep the one with the smallest id.

    Rows with the same id and text are copies, of which one stays; rows that
    share an id but not the text are documents of their own, and so are rows
    without an id.  What has to go is written first: it is narrow, and all
    other documents stay where they are.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    groups = link_documents(docs.select(key.alias("doc_id"), "text"))
    linked = materialize(groups.where("id != component").select("id").distinct(), "near-duplicates")
    repeated = materialize(groups.groupBy("id").agg(F.count("*").alias("rows")).where("rows > 1").select("id"), "repeated-rows")
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("id"))
    copies = join_few(keyed, repeated.join(linked, "id", "left_anti"), ["id"]).dropDuplicates(["id"])
    return drop_few(keyed, linked.union(repeated), ["id"]).unionByName(copies).select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    key = F.xxhash64("doc_id", "text").alias("key")
    benchmark = spark.read.parquet(table_path(table_dir, "benchmark"))
    found = find_passages(docs.select(key, "text"), benchmark, id_col="key").select(F.col("doc_id").alias("key"))
    found = materialize(found.distinct(), "benchmark-hits")
    return drop_few(docs.select(F.struct(*docs.columns).alias("doc"), key), found, ["key"]).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_definition(os.environ["TOKENIZER_DIR"]))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_boilerplate),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``table_dir``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(table_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, table_dir), name.replace(" ", "-"))
    return docs
