"""Fixed schemas and readers for the raw extracts.

The aviation and crime extracts arrive as text and are read as text, so that audits can tell
a missing value from a malformed one before anything is cast. Retail and census keep the few
typed columns the extracts promise. Readers accept a folder root and a table name, and read
``{root}/{name}.parquet`` (a file or a folder of part files); CSV readers are provided for
extracts that arrive with a header row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


def text_schema(names: list[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


AIRPORT_COLUMNS = ["faa", "name", "lat", "lon", "alt", "tz", "dst"]
PLANE_COLUMNS = [
    "tailnum", "year", "type", "manufacturer", "model", "engines", "seats", "speed", "engine",
]
FLIGHT_COLUMNS = [
    "year", "month", "day", "dep_time", "dep_delay", "arr_time", "arr_delay", "carrier",
    "tailnum", "flight", "origin", "dest", "air_time", "distance", "hour", "minute",
]

AIRPORTS_SCHEMA = text_schema(AIRPORT_COLUMNS)
PLANES_SCHEMA = text_schema(PLANE_COLUMNS)
FLIGHTS_SCHEMA = text_schema(FLIGHT_COLUMNS)

INVOICE_LINES_SCHEMA = StructType([
    StructField("InvoiceNo", StringType(), True),
    StructField("StockCode", StringType(), True),
    StructField("Description", StringType(), True),
    StructField("Quantity", IntegerType(), True),
    StructField("InvoiceDate", StringType(), True),
    StructField("UnitPrice", StringType(), True),
    StructField("CustomerID", IntegerType(), True),
    StructField("Country", StringType(), True),
])

_CENSUS_TYPES = [
    ("age", IntegerType()), ("workclass", StringType()), ("fnlwgt", IntegerType()),
    ("education", StringType()), ("education_num", IntegerType()),
    ("marital_status", StringType()), ("occupation", StringType()),
    ("relationship", StringType()), ("race", StringType()), ("sex", StringType()),
    ("capital_gain", IntegerType()), ("capital_loss", IntegerType()),
    ("hours_per_week", IntegerType()), ("native_country", StringType()),
    ("income", StringType()),
]
CENSUS_SCHEMA = StructType([StructField(n, t, True) for n, t in _CENSUS_TYPES])

FIXED_SCHEMAS = {
    "airports": AIRPORTS_SCHEMA,
    "planes": PLANES_SCHEMA,
    "flights": FLIGHTS_SCHEMA,
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "census": CENSUS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table with its fixed schema (all text for tables without one).

    Tables with a fixed schema are read with it, so a file whose types drift fails loudly
    instead of changing what the rules see. The communities extract has 128 columns named by
    its header; it is read as found and every column is presented as text.
    """
    path = table_path(root, name)
    schema = FIXED_SCHEMAS.get(name)
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    return all_text(spark.read.parquet(path))


def all_text(df: DataFrame) -> DataFrame:
    """Present every column as text, keeping names and order."""
    return df.select([
        F.col(f"`{f.name}`").cast("string").alias(f.name)
        if not isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a comma-separated extract with a header row and a fixed schema.

    Cells that do not fit their column's type become NULL rather than failing the job.
    """
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .csv(path))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a comma-separated extract with a header row, every column as text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


# Comma-separated text that keeps every value: quotes are doubled, outer spaces stay, and quoted
# cells may hold line breaks.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8"}


def read_csv_exact(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read extracts in ``CSV_FORMAT`` without changing a value.

    An empty cell is NULL and a quoted empty cell is empty text. The header of every file must
    name the columns of ``schema`` in order, and a cell that does not fit its type is an error.
    Without a schema all columns are text, named by the header. A file is read by one task, so
    large extracts should come in several files.
    """
    schema = schema or text_schema(spark.read.options(**CSV_FORMAT).csv(path).columns)
    # The parser marks empty cells with this text, which must not occur in any real cell.
    empty_cell = uuid.uuid4().hex
    return (spark.read.schema(schema).options(**CSV_FORMAT)
            .options(multiLine=True, enforceSchema=False, mode="FAILFAST", nullValue=empty_cell)
            .csv(path))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
