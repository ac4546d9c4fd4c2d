"""Keep the current version of every flight while flights and their corrections arrive.

Each batch of files stores the last version of the flights it holds, beside those of earlier batches;
reading the table takes the last of these. So a batch costs what it holds, however large the table
is. A batch has a folder of its own number: one repeated after a stop replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tamis.functions.parse import is_na
from tamis.operators.repeats import split_repeated
from tamis.session import output_path
from tamis.sources.tables import FLIGHT_COLUMNS, FLIGHTS_SCHEMA, table_path
from tamis.streaming.flight_audit import KEEP_FILES_FOR, exact_glob

# Name a flight, compared as text. A row that lacks one of them corrects nothing and stays.
FLIGHT_NAME = ("year", "month", "day", "carrier", "flight", "origin")
PLACE = "struct<file: string, row: bigint>"


def last_versions(rows: DataFrame) -> DataFrame:
    """The last row of each flight by ``place``, and all rows that name none."""
    unnamed = F.array_contains(F.array(*map(is_na, FLIGHT_NAME)), True)
    alone, several = split_repeated(rows.select("place", *FLIGHT_COLUMNS), FLIGHT_NAME, within=~unnamed)
    last = F.max(F.struct("place", *[c for c in FLIGHT_COLUMNS if c not in FLIGHT_NAME])).alias("last")
    return alone.unionByName(several.groupBy(*FLIGHT_NAME).agg(last).select(*FLIGHT_NAME, "last.*"))


def current_flights(spark: SparkSession, table: str) -> DataFrame:
    """The current version of every flight stored in ``table``."""
    stored = StructType.fromDDL(f"place {PLACE}")
    schema = StructType(stored.fields + FLIGHTS_SCHEMA.fields)
    return last_versions(spark.read.schema(schema).parquet(table)).drop("place")


def correct_flights(spark: SparkSession, source: str, table: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in every file that has arrived in ``source``; return the current version of every flight.

    A later row corrects an earlier one. Files must be named in the order of their rows; when they
    arrive makes no difference.
    """
    reader = spark.readStream.schema(FLIGHTS_SCHEMA).option("maxFileAge", KEEP_FILES_FOR)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    place = F.struct(F.col("_metadata.file_name").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    arriving = reader.parquet(source).select(place.alias("place"), *FLIGHT_COLUMNS)

    def store(batch: DataFrame, number: int) -> None:
        last_versions(batch).write.mode("overwrite").parquet(f"{table}/batch={number}")

    nothing = spark.createDataFrame([], arriving.schema)
    nothing.write.mode("ignore").parquet(f"{table}/batch=-1")  # so that there is a table to read
    query = (arriving.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_flights(spark, table)


def flights_corrections_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The flights extract of ``root`` with every correction applied."""
    out = out or output_path(spark, "flights_corrected", root)
    return correct_flights(spark, exact_glob(table_path(root, "flights")), f"{out}/table",
                           f"{out}/checkpoint")
