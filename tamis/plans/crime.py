"""Communities and crime: clean unknown cells, rank communities, correlate measures.

The extract has 128 text columns. ``clean_communities`` trims every cell and reads it as a
number, so empty text, ``?`` and anything that is not a decimal number become NULL; names and
codes stay text. Rankings take the greatest value per community name (names repeat across
states and merge), compared as numbers. Correlations report Pearson's r over complete pairs
and, for comparison, with missing values counted as 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.functions.parse import integer_or_null, trimmed_decimal_or_null
from tamis.operators.rank import asc, desc, sort_by
from tamis.operators.stats import correlation
from tamis.session import run_path, stage
from tamis.sources.sinks import write_answers, write_parquet
from tamis.sources.tables import read_table

# Columns that name or locate a community rather than measure it: the name stays text, the
# numeric codes become integers.
TEXT_COLUMNS = ("communityname",)
CODE_COLUMNS = ("state", "county", "community", "fold")
# Population-share columns compared by ``largest_share_column``, in tie-break order.
SHARE_COLUMNS = ("racepctblack", "racePctWhite", "racePctAsian", "racePctHisp")


def is_blank(c: str):
    """NULL, empty or only spaces; a tab is a value."""
    col = F.col(f"`{c}`")
    return col.isNull() | (F.trim(col) == "")


def flag_all(df: DataFrame, prefix: str = "qa_") -> DataFrame:
    """Add ``qa_<name>`` per column: blank MN, ``?`` M, else NULL (clean)."""
    return df.withColumns({
        f"{prefix}{c}": F.when(is_blank(c), F.lit("MN")).when(F.trim(F.col(f"`{c}`")) == "?",
                                                                F.lit("M"))
        for c in df.columns
    })


def _clean_cell(c: str):
    if c in TEXT_COLUMNS:
        return F.col(f"`{c}`")
    if c in CODE_COLUMNS:
        return integer_or_null(F.trim(F.col(f"`{c}`"))).alias(c)
    return trimmed_decimal_or_null(f"`{c}`").alias(c)


def clean_communities(raw: DataFrame) -> DataFrame:
    """Cells trimmed; codes read as int, measures as double, names kept. One projection.

    Empty text, ``?`` and anything that is not a number become NULL.
    """
    return raw.select([_clean_cell(c) for c in raw.columns])


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    return clean_communities(read_table(spark, root, "communities"))


def rank_by_max(df: DataFrame, measure: str) -> DataFrame:
    """Greatest ``measure`` per community name, highest first, NULL last, then by name."""
    best = df.groupBy("communityname").agg(F.max(measure).alias(measure))
    return sort_by(best, [desc(measure), asc("communityname")])


def largest_share_column(df: DataFrame) -> DataFrame:
    """Per community, the name of its largest population-share column, by crime rate.

    The four shares are normalised separately, so the label is not a population majority.
    A tie goes to the earlier column; all NULL gives NULL.
    """
    top = F.greatest(*[F.col(c) for c in SHARE_COLUMNS])
    label = None
    for c in SHARE_COLUMNS:
        label = (F.when(F.col(c) == top, F.lit(c)) if label is None
                 else label.when(F.col(c) == top, F.lit(c)))
    rows = df.select("communityname", label.alias("largest_share_column"),
                     "ViolentCrimesPerPop")
    return sort_by(rows, [desc("ViolentCrimesPerPop")])


RANKED_MEASURES = {
    "cr_rank_police_budget": "PolicOperBudg",
    "cr_rank_violent_crime": "ViolentCrimesPerPop",
    "cr_rank_population": "population",
    "cr_rank_black_share": "racepctblack",
    "cr_rank_wage_share": "pctWWage",
    "cr_rank_youth_share": "agePct12t21",
}
CORRELATED_PAIRS = {
    "cr_corr_crime_budget": ("ViolentCrimesPerPop", "PolicOperBudg"),
    "cr_corr_white_police_budget": ("PctPolicWhite", "PolicOperBudg"),
    "cr_corr_population_budget": ("population", "PolicOperBudg"),
    "cr_corr_population_crime": ("population", "ViolentCrimesPerPop"),
    "cr_corr_income_crime": ("medFamInc", "ViolentCrimesPerPop"),
}


def _rank_job(measure: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return rank_by_max(cleaned(spark, root), measure)
    job.__doc__ = f"Community names by their greatest {measure}."
    return job


def _corr_job(x: str, y: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return correlation(cleaned(spark, root), x, y)
    job.__doc__ = f"Pearson correlation of {x} and {y}."
    return job


cr_rank_police_budget = _rank_job("PolicOperBudg")
cr_rank_violent_crime = _rank_job("ViolentCrimesPerPop")
cr_rank_population = _rank_job("population")
cr_rank_black_share = _rank_job("racepctblack")
cr_rank_wage_share = _rank_job("pctWWage")
cr_rank_youth_share = _rank_job("agePct12t21")
cr_corr_crime_budget = _corr_job("ViolentCrimesPerPop", "PolicOperBudg")
cr_corr_white_police_budget = _corr_job("PctPolicWhite", "PolicOperBudg")
cr_corr_population_budget = _corr_job("population", "PolicOperBudg")
cr_corr_population_crime = _corr_job("population", "ViolentCrimesPerPop")
cr_corr_income_crime = _corr_job("medFamInc", "ViolentCrimesPerPop")


def cr_largest_share_column(spark: SparkSession, root: str) -> DataFrame:
    return largest_share_column(cleaned(spark, root))


TARGET = "ViolentCrimesPerPop"
# Strength of the ridge penalty on standardised measures; most measures overlap with others.
PENALTY = 0.1


def crime_rate_errors(raw: DataFrame) -> DataFrame:
    """Error of a linear model of the violent crime rate on each fold, learned from the others.

    The model reads all other measures; an unknown one counts as its mean over the rows learned
    from. ``baseline_rmse`` is the error of always answering the mean rate. Rows without a rate are
    left out. There is one fit per fold, so folds should be few.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    measures = [c for c in raw.columns if c not in (*TEXT_COLUMNS, *CODE_COLUMNS, TARGET)]
    rows = stage(raw.select(F.trim("fold").alias("fold"), *map(_clean_cell, [*measures, TARGET]))
                 .where(F.col(TARGET).isNotNull()), "crime_rates")
    assembler = VectorAssembler(inputCols=measures, outputCol="features")
    fit = LinearRegression(labelCol=TARGET, regParam=PENALTY, solver="normal")
    none = F.lit(None).cast("double")
    parts = []
    for fold, in rows.select("fold").distinct().collect():
        inside = F.col("fold").eqNullSafe(F.lit(fold))
        train, test = rows.where(~inside), rows.where(inside)
        n_train, mean, *means = train.agg(
            F.count("*"), F.avg(TARGET), *[F.avg(f"`{c}`") for c in measures]).first()
        guess = none
        if n_train:
            known = {c: m or 0.0 for c, m in zip(measures, means)}
            model = fit.fit(assembler.transform(train.fillna(known)))
            test = model.transform(assembler.transform(test.fillna(known)))
            guess = F.col("prediction")

        def error(answer: Column) -> Column:
            return F.sqrt(F.avg((F.col(TARGET) - answer) ** 2))
        parts.append(test.agg(
            F.lit(fold).cast("string").alias("fold"), F.lit(n_train).cast("bigint").alias("n_train"),
            F.count("*").alias("n_test"), error(guess).alias("rmse"),
            error(F.lit(mean).cast("double")).alias("baseline_rmse")))
    empty = rows.sparkSession.createDataFrame(
        [], "fold string, n_train bigint, n_test bigint, rmse double, baseline_rmse double")
    return reduce(DataFrame.unionByName, parts, empty)


def cr_crime_rate_model(spark: SparkSession, root: str) -> DataFrame:
    """How well a community's violent crime rate follows from its other measures."""
    return crime_rate_errors(read_table(spark, root, "communities"))


def communities_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every communities row, unchanged, with ``qa_<column>`` for each of its columns.

    A flag is MN for a blank cell (NULL or only spaces), M for ``?`` and NULL when clean.
    """
    return flag_all(read_table(spark, root, "communities"))


def communities_flag_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many cells of each communities column are blank (MN), unknown (M) or clean.

    The raw cells are unpivoted to (column, value) inside the scan stage and classified by a
    single expression, then counted with partial aggregation: one scan, and a plan whose size
    does not grow with the 128 columns the way 128 separate flag expressions would.
    """
    raw = read_table(spark, root, "communities")
    cells = raw.unpivot([], raw.columns, "column", "value")
    value = F.col("value")
    code = (F.when(value.isNull() | (F.trim(value) == ""), F.lit("MN"))
            .when(F.trim(value) == "?", F.lit("M")))
    return (cells.select(F.concat(F.lit("qa_"), F.col("column")).alias("flag_column"),
                         code.alias("code"))
            .groupBy("flag_column", "code").agg(F.count("*").alias("n")))


def crime_answers(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Write the cleaned communities; return the answer to each question by name."""
    path = write_parquet(cleaned(spark, root), f"{out}/cleaned")
    table = spark.read.parquet(path)
    answers = {name: rank_by_max(table, m) for name, m in RANKED_MEASURES.items()}
    answers.update({name: correlation(table, x, y) for name, (x, y) in CORRELATED_PAIRS.items()})
    answers["cr_largest_share_column"] = largest_share_column(table)
    return answers


def crime_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole communities job: clean once, persist, rank, correlate and label.

    Each answer is written to ``out/answers/NAME``; returns (report, rows).
    """
    out = out or run_path(spark, "crime_report")
    return write_answers(spark, crime_answers(spark, root, out), f"{out}/answers")
