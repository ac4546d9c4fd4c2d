"""Incremental flight audit with Structured Streaming.

Flight extracts land as files in a folder. The job reads them as a file stream with the fixed
all-text schema, in arrival order, appends every row with the eleven flight flags to a
Parquet table, and records its progress in a checkpoint. The audit is a stateless projection,
so no row is held back or dropped for lateness and no watermark is needed.

Exactly once: the file source logs which files each micro-batch took, and the file sink
commits a batch's files in its own metadata log. After a stop at any point, a restart
re-runs only uncommitted batches, and readers of the table see committed files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.functions.rules import apply_rules, flag_columns
from tamis.operators.flags import flag_histogram
from tamis.plans.aviation_rules import flight_rules
from tamis.session import output_path
from tamis.sources.tables import FLIGHTS_SCHEMA, table_path

# A file may be this much older than the newest one and still be read. Spark skips older files
# without a word and by default draws that line at a week. The stream remembers every file name
# it has seen in that time, so processed files should be moved to an archive now and then.
KEEP_FILES_FOR = "36500d"


def start_flight_audit(spark: SparkSession, source: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming audit from ``source`` into ``table``; returns the query handle."""
    reader = spark.readStream.schema(FLIGHTS_SCHEMA).option("maxFileAge", KEEP_FILES_FOR)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    audited = apply_rules(reader.parquet(source), flight_rules())
    writer = (audited.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table)


def audit_flight_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file that has arrived in ``source``, then return the audited table."""
    query = start_flight_audit(spark, source, table, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    nothing = apply_rules(spark.createDataFrame([], FLIGHTS_SCHEMA), flight_rules())
    return spark.read.schema(nothing.schema).parquet(table)


def count_flight_flags(spark: SparkSession, source: str, counts: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Count every flag code over the files that have arrived, and return the stored counts.

    The running counts are the query's state. Each batch stores all of them in a folder of its own
    number, so a batch that is repeated after a stop replaces its own counts and adds nothing.
    """
    reader = spark.readStream.schema(FLIGHTS_SCHEMA).option("maxFileAge", KEEP_FILES_FOR)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rules = flight_rules()
    histogram = flag_histogram(apply_rules(reader.parquet(source), rules), flag_columns(rules))

    def store(batch: DataFrame, number: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{counts}/batch={number}")

    nothing = spark.createDataFrame([], histogram.schema)
    nothing.write.mode("ignore").parquet(f"{counts}/batch=-1")  # so that there is a table to read
    query = (histogram.writeStream.outputMode("complete").foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    stored = spark.read.schema(histogram.schema).parquet(counts)
    return stored.where(F.col("batch") == stored.agg(F.max("batch")).first()[0]).drop("batch")


def exact_glob(path: str) -> str:
    """The same path as a one-alternative glob (``dir/{name}``).

    A file stream source takes a plain path as the base of its partition discovery, which
    must be a folder; as a glob, the path may name a single file as well as a folder of
    files, and it still matches nothing else.
    """
    head, _, last = path.rstrip("/").rpartition("/")
    return f"{head}/{{{last}}}"


def flights_audit_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the flights extract of ``root`` through the audit into a durable table."""
    out = out or output_path(spark, "flights_stream", root)
    return audit_flight_stream(spark, exact_glob(table_path(root, "flights")), f"{out}/table",
                               f"{out}/checkpoint")


def flights_audit_histogram_stream(spark: SparkSession, root: str, out: str | None = None,
                                   ) -> DataFrame:
    """Running counts of every flight flag code, to monitor extracts as they arrive."""
    out = out or output_path(spark, "flights_flag_counts", root)
    return count_flight_flags(spark, exact_glob(table_path(root, "flights")), f"{out}/counts",
                              f"{out}/checkpoint")
