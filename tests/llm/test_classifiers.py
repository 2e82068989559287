"""Language and toxicity models, by their accuracy on held-out documents."""

import os

from pyspark.sql import functions as F

from sparkscrub.llm.language_id import document_languages, fit_language_model, identify_languages
from sparkscrub.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held_out = document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    right, total = held_out.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert right >= 0.97 * total


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    counts = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count()
    n = {(r["toxic"], r["predicted"]): r["count"] for r in counts.collect()}
    assert n[1, 1] >= 0.75 * (n[1, 1] + n[1, 0])
    assert n.get((0, 1), 0) <= 0.01 * n[0, 0]


def test_odd_texts_and_empty_tables(spark):
    rows = [("en", "the cat sat on the mat", 0), ("de", "der Hund und die Katze", 1), (None, None, None), ("en", "12 !", 1)]
    docs = spark.createDataFrame(rows, "lang string, text string, toxic int").withColumn("lang_pred", F.lit(1))
    got = identify_languages(docs, fit_language_model(docs)).collect()
    assert [r["lang_pred"] for r in got] == ["en", "de", "und", "und"]
    scores = [r["toxicity"] for r in score_toxicity(docs, fit_toxicity(docs)).collect()]
    assert all(0 <= s <= 1 for s in scores)
    nothing = docs.limit(0)
    assert identify_languages(nothing, fit_language_model(nothing)).count() == 0
    assert {r["lang_pred"] for r in identify_languages(docs, fit_language_model(nothing)).collect()} == {"und"}
    assert score_toxicity(docs, fit_toxicity(nothing)).count() == 4
