"""The hospital quality records without a ground truth: repair by majority, its score, and what the columns tell of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.functions.columns import col
from sparkscrub.operators.consensus import most_frequent, repair_by_majority
from sparkscrub.operators.dependencies import column_dependencies
from sparkscrub.operators.entities import link_entities
from sparkscrub.operators.labels import near_equal_pairs
from sparkscrub.plans.validation import pivot_hospital_truth
from sparkscrub.schemas import QUALITY_ATTRIBUTES
from sparkscrub.sources.tables import read_table

# What records of one hospital, and of one measure, have in common.
OF_HOSPITAL = QUALITY_ATTRIBUTES[QUALITY_ATTRIBUTES.index("hospital_name") : QUALITY_ATTRIBUTES.index("emergency_service") + 1]
OF_MEASURE = ["condition", "measure_name"]
# Any two of these identify a hospital.
IDENTIFYING = ["provider_number", "hospital_name", "zip_code", "phone_number"]
# Columns of labels in which different spellings of one thing occur.
LABELS = {"indicator_rows": ["indicator", "place"], "hospital_quality_dirty": ["hospital_name", "measure_name"]}


def repair_records(records: DataFrame) -> DataFrame:
    """Give each record what most records of its hospital, and of its measure, say."""
    return repair_by_majority(repair_by_majority(records, ["provider_number"], OF_HOSPITAL), ["measure_code"], OF_MEASURE)


def repair_quality_records(spark: SparkSession, table_dir: str) -> DataFrame:
    return repair_records(read_table(spark, table_dir, "hospital_quality_dirty"))


def repair_scores(dirty: DataFrame, repaired: DataFrame, truth: DataFrame) -> DataFrame:
    """Per attribute: wrong cells, changed ones, those changed rightly, and right cells that were spoilt.

    Only records with a truth count.  One aggregate over the joined tables.
    """
    tables = [t.select("tid", F.struct(*map(col, QUALITY_ATTRIBUTES)).alias(n)) for t, n in ((dirty, "d"), (repaired, "r"), (truth, "t"))]
    joined = tables[0].join(tables[1], "tid").join(tables[2], "tid")

    def counts(name: str) -> list:
        d, r, t = (F.col(f"{side}.`{name}`") for side in "drt")
        wrong, changed = ~d.eqNullSafe(t), ~r.eqNullSafe(d)
        return [F.count_if(c) for c in (wrong, changed, changed & r.eqNullSafe(t), changed & ~wrong)]

    found = joined.agg(*[F.array(*counts(a)).alias(a) for a in QUALITY_ATTRIBUTES])
    rows = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), col(a).alias("n")) for a in QUALITY_ATTRIBUTES])).alias("row")
    named = [F.col("row.n")[i].alias(n) for i, n in enumerate(("errors", "changed", "fixed", "damaged"))]
    return found.select(rows).select("row.attribute", *named).withColumns(
        {"precision": F.try_divide("fixed", "changed"), "recall": F.try_divide("fixed", "errors")}
    )


def quality_repair_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    dirty = read_table(spark, table_dir, "hospital_quality_dirty")
    return repair_scores(dirty, repair_records(dirty), pivot_hospital_truth(spark, table_dir))


def quality_column_dependencies(spark: SparkSession, table_dir: str) -> DataFrame:
    """The columns that nearly determine others: what repairs and checks the records support."""
    return column_dependencies(read_table(spark, table_dir, "hospital_quality_dirty"), QUALITY_ATTRIBUTES)


def near_equal_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Labels of indicators, places, hospitals and measures that are probably spellings of the same thing."""
    counted = None
    for table, columns in LABELS.items():
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("label")) for c in columns]))
        labels = read_table(spark, table_dir, table).select(cells.alias("cell")).select("cell.*")
        labels = labels.groupBy("column_name", "label").agg(F.count("*").alias("label_rows"))
        counted = labels if counted is None else counted.unionByName(labels)
    return near_equal_pairs(counted)


def hospital_registry(records: DataFrame) -> DataFrame:
    """One master record per hospital, with what most of its records say."""
    entities = link_entities(records, "tid", IDENTIFYING).withColumnRenamed("entity", "hospital_id")
    linked = records.join(entities, "tid")
    columns = ["provider_number", *OF_HOSPITAL]
    sizes = entities.groupBy("hospital_id").agg(F.count("*").alias("records"))
    return most_frequent(linked, ["hospital_id"], columns).join(sizes, "hospital_id").select("hospital_id", *columns, "records")


def quality_hospital_registry(spark: SparkSession, table_dir: str) -> DataFrame:
    return hospital_registry(read_table(spark, table_dir, "hospital_quality_dirty"))
