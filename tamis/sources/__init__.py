"""Readers and writers for raw extracts and stage tables."""

from tamis.sources.sinks import roundtrip, same_rows, write_flags_csv, write_parquet
from tamis.sources.tables import (
    AIRPORTS_SCHEMA,
    CENSUS_SCHEMA,
    FLIGHTS_SCHEMA,
    INVOICE_LINES_SCHEMA,
    PLANES_SCHEMA,
    all_text,
    read_csv_text,
    read_csv_typed,
    read_parquet,
    read_table,
    table_path,
)

__all__ = [
    "AIRPORTS_SCHEMA", "CENSUS_SCHEMA", "FLIGHTS_SCHEMA", "INVOICE_LINES_SCHEMA",
    "PLANES_SCHEMA", "all_text", "read_csv_text", "read_csv_typed", "read_parquet",
    "read_table", "roundtrip", "same_rows", "table_path", "write_flags_csv", "write_parquet",
]
