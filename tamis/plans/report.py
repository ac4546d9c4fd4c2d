"""From comma-separated extracts to every answer in one step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.plans.aviation import aviation_answers
from tamis.plans.census import ce_high_income_by_workclass
from tamis.plans.crime import crime_answers
from tamis.plans.extracts import load_csv_extracts
from tamis.plans.retail import retail_answers
from tamis.session import output_path
from tamis.sources.sinks import write_answers

# Answered by the aviation report on top of the plain questions: a wide form of other answers, and
# an approximate one.
EXTRAS = ("aviation_quality_report", "fl_delay_quantiles_by_region")


def report_from_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load ``root/NAME.csv`` of all six tables, clean them and store the answer to every question.

    Each answer is the Parquet table ``out/answers/NAME``. Without ``out`` that is a folder which
    belongs to ``root``, so a later run over the same extracts replaces the answers. Output: one row
    per question with the number of ``rows`` of its stored answer.
    """
    out = out or output_path(spark, "extracts_report", root)
    tables = f"{out}/tables"
    load_csv_extracts(spark, root, tables)
    answers = aviation_answers(spark, tables, f"{out}/aviation")
    answers |= retail_answers(spark, tables, f"{out}/retail")
    answers |= crime_answers(spark, tables, f"{out}/crime")
    answers["ce_high_income_by_workclass"] = ce_high_income_by_workclass(spark, tables)
    asked = {name: answer for name, answer in answers.items() if name not in EXTRAS}
    counts = write_answers(spark, asked, f"{out}/answers").collect()
    # Counted at once, as the next run replaces the tables.
    return spark.createDataFrame(counts, "query string, rows bigint")
