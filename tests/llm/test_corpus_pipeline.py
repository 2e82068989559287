"""The stages of the corpus pipeline, one after another on a small table."""

import os
import random

import pytest

from corpus_pipeline import STAGES, keep_one_of_each_group
from sparkscrub.config import materialize

LETTERS = "etaoinshrdlu"


def test_each_stage_removes_what_it_should_and_nothing_else(spark, scratch_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(11)

    def text(n):
        return " ".join("".join(rng.choices(LETTERS, k=rng.randint(2, 9))) for _ in range(n))

    item = text(40)
    rows = [(i, text(80), "en", "site") for i in range(12)]
    rows += [(20, rows[3][1] + " more", "en", "other"), (21, text(30) + " " + item, "en", "site")]
    rows += [(22, None, "en", "site"), (23, "12 34 !", None, None), (None, text(60), None, None), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    gone = [{22, 23}, set(), {20}, {21}]
    left = {r[0] for r in rows}
    for (name, stage), missing in zip(STAGES, gone):
        result = materialize(stage(spark, docs, scratch_dir), "stage")
        assert result.columns == docs.columns, name
        left -= missing
        assert {r["doc_id"] for r in result.collect()} == left, name
        docs = result
    assert docs.count() == len(left)
    packed = STAGES[-1][1](spark, docs, scratch_dir)
    assert {r["doc_id"] for r in packed.collect()} == left


def test_rows_with_one_id_and_two_texts_both_stay(spark, small_dir):
    text = "the quick brown fox jumps over the lazy dog near the old river bank"
    rows = [(1, text), (1, "another text of quite different words than the first one has"), (1, text), (2, text), (None, "no id here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "1 as id")
    kept = keep_one_of_each_group(spark, docs, small_dir)
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted({rows[0], rows[1], rows[4], rows[5]}, key=str)
    assert kept.columns == docs.columns
    assert keep_one_of_each_group(spark, docs.limit(0), small_dir).count() == 0


def test_documents_that_stay_are_not_shuffled(spark, small_dir):
    # Made-up texts: ten near copies among 200 that have nothing in common.
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices(LETTERS, k=6)) for _ in range(60)) for _ in range(200)]
    texts += [texts[0] + f" end{i}" for i in range(10)]
    docs = materialize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "documents")
    kept = keep_one_of_each_group(spark, docs, small_dir)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(r["doc_id"] for r in kept.collect()) == list(range(200))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)

    def shuffled(node):
        """Rows with a text that the shuffles below ``node`` moved."""
        if node.nodeName() == "AdaptiveSparkPlan":
            return shuffled(node.executedPlan())
        if not node.nodeName().endswith("QueryStage"):
            return sum(shuffled(node.children().apply(i)) for i in range(node.children().size()))
        moved = node.nodeName() == "ShuffleQueryStage" and "doc" in node.output().mkString()
        return shuffled(node.plan()) + (node.getRuntimeStatistics().rowCount().get() if moved else 0)

    assert shuffled(kept._jdf.queryExecution().executedPlan()) <= 20
