"""Reading tables against a declared schema, and CSV import and export."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkscrub.functions.columns import col, nan_to_null
from sparkscrub.schemas import TABLE_SCHEMAS

# Cells with exactly one of these texts are missing values in CSV exports.
DEFAULT_NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# How values of each type are written in CSV files, the narrowest type first.
TEXT_FORMS = {
    "bigint": r"^\s*[+-]?[0-9]+\s*$",
    "double": r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$",
    "boolean": r"^(?i:true|false)$",
}


class SchemaMismatch(ValueError):
    """The file's columns or types differ from the declared schema."""


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, what: str = "table") -> None:
    """Raise ``SchemaMismatch`` unless names, order and types agree.

    Nullability is not compared: parquet writers differ in how they mark it.
    """
    got = [(f.name, f.dataType) for f in found.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(
            f"{what}: file schema {[(n, t.simpleString()) for n, t in got]} "
            f"differs from declared {[(n, t.simpleString()) for n, t in want]}"
        )


def check_files(spark: SparkSession, path: str, declared: T.StructType, what: str = "table") -> None:
    """``check_schema`` for every file below ``path``.

    Only file footers are read, several at a time.  Spark's own merged schema
    would hide a file that lacks a column.
    """
    with ThreadPoolExecutor(max_workers=16) as pool:
        for found in pool.map(lambda file: spark.read.parquet(file).schema, spark.read.parquet(path).inputFiles()):
            check_schema(found, declared, what)


def read_table(
    spark: SparkSession,
    table_dir: str,
    name: str,
    schema: T.StructType | None = None,
    nan_as_null: bool = True,
) -> DataFrame:
    """Read ``<table_dir>/<name>.parquet`` with its declared schema.

    The schema of every file comes from its footer (no data is read) and must
    match the declaration exactly; a mismatch is rejected, never coerced.
    NaN in floating-point columns becomes null.
    """
    schema = schema or TABLE_SCHEMAS[name]
    path = table_path(table_dir, name)
    check_files(spark, path, schema, name)
    df = spark.read.schema(schema).parquet(path)
    return nan_to_null(df) if nan_as_null else df


def ingest_table(
    spark: SparkSession, table_dir: str, name: str, out_path: str, mode: str = "errorifexists"
) -> dict[str, int]:
    """Check, type and write a raw table; report rows read and written.

    Both counts come from parquet footers (row-group metadata), so reporting
    them costs no second scan of the data.
    """
    df = read_table(spark, table_dir, name)
    df.write.mode(mode).parquet(out_path)
    read = spark.read.parquet(table_path(table_dir, name)).count()
    written = spark.read.parquet(out_path).count()
    return {"rows_read": read, "rows_written": written}


def read_text_fields(
    spark: SparkSession, path: str, names: Sequence[str] | None = None, multi_line: bool = True
) -> DataFrame:
    """Read CSV files with a header row; every field stays text."""
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if names is not None:
        reader = reader.schema(T.StructType([T.StructField(name, T.StringType(), True) for name in names]))
    return reader.csv(path)


def infer_types(df: DataFrame) -> dict[str, str]:
    """The narrowest type that holds every value of each text column, found in one pass over all rows.

    Types are tried in the order of ``TEXT_FORMS``.  A column without values stays text.
    """
    fits = [
        F.bool_and(F.when(col(c).isNotNull(), col(c).rlike(form) & col(c).try_cast(kind).isNotNull())).alias(f"{i} {kind}")
        for i, c in enumerate(df.columns)
        for kind, form in TEXT_FORMS.items()
    ]
    found = df.agg(*fits).first()
    return {
        c: next((kind for kind in TEXT_FORMS if found[f"{i} {kind}"]), "string") for i, c in enumerate(df.columns)
    }


def typed_fields(df: DataFrame, schema: T.StructType | None, na_values: Sequence[str]) -> DataFrame:
    """Text columns with missing-value tokens as null, cast to ``schema`` or else to the types they fit."""
    tokens = list(na_values)
    cleaned = df.select([F.when(col(c).isin(tokens), F.lit(None)).otherwise(col(c)).alias(c) for c in df.columns])
    types = infer_types(cleaned) if schema is None else {f.name: f.dataType for f in schema.fields}
    return cleaned.select([col(name).cast(kind).alias(name) for name, kind in types.items()])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    na_values: Sequence[str] = DEFAULT_NA_VALUES,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header row.

    All fields are read as text first, the missing-value tokens become null,
    and then the columns are cast to ``schema`` (ANSI casts: bad input
    raises).  Without a schema, columns of whole numbers, numbers or truth
    values get that type, which takes one more pass over the files.
    ``multi_line`` keeps quoted newlines inside a field; turn it off for very
    large files without them, so Spark can split each file.
    """
    names = None if schema is None else schema.names
    return typed_fields(read_text_fields(spark, path, names, multi_line), schema, na_values)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = 50_000) -> None:
    """Write CSV with a header and no index; missing and empty values are empty fields.

    A file gets ``rows_per_file`` rows at most: one whose fields may hold
    newlines can't be split, so a single task has to read all of it.

    Leading and trailing spaces are kept (Spark trims them by default), and
    values with commas, quotes or newlines are quoted.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("maxRecordsPerFile", rows_per_file)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_sheets(
    spark: SparkSession,
    path: str,
    sheets: Sequence[str],
    schema: T.StructType,
    na_values: Sequence[str] = DEFAULT_NA_VALUES,
) -> DataFrame:
    """Read workbook sheets exported as CSV under ``<path>/sheet=<name>/``.

    Partition discovery turns the folder name into a ``sheet`` column, and
    the filter on it prunes the folders of sheets that are not wanted.
    Missing-value tokens and bad input are treated as in ``read_csv``.
    """
    typed = T.StructType([*schema.fields, T.StructField("sheet", T.StringType(), True)])
    wanted = read_text_fields(spark, path, typed.names).where(F.col("sheet").isin(list(sheets)))
    return typed_fields(wanted, typed, na_values)
