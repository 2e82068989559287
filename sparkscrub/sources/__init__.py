"""Typed reads and writes: parquet tables, CSV files and sheet exports."""

from sparkscrub.sources.tables import (
    SchemaMismatch,
    check_schema,
    ingest_table,
    read_csv,
    read_sheets,
    read_table,
    table_path,
    write_csv,
)

__all__ = [
    "SchemaMismatch",
    "check_schema",
    "ingest_table",
    "read_csv",
    "read_sheets",
    "read_table",
    "table_path",
    "write_csv",
]
