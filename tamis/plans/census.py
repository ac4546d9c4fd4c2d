"""Census income: clean unknown categories, label people, count and predict high incomes.

Text keeps the extract's leading spaces. Unknown ``workclass``, ``occupation`` and
``native_country`` (any cell containing ``?``) become NULL. ``married_status`` and
``white_ratio`` are two-way labels. The income classifier is a Spark ML pipeline trained on
the rows whose income label has no trailing period and scored on those that have one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.operators.rank import asc, desc, sort_by
from tamis.session import run_path
from tamis.sources.sinks import write_parquet
from tamis.sources.tables import read_table

UNKNOWN_MARK = "?"
UNKNOWN_COLUMNS = ("workclass", "occupation", "native_country")
HIGH_INCOME = ">50K"


def clean_census(raw: DataFrame) -> DataFrame:
    """NULL for unknown categories; add ``married_status`` and ``white_ratio``."""
    fixed = raw.withColumns({
        c: F.when(F.col(c).contains(UNKNOWN_MARK), F.lit(None).cast("string"))
        .otherwise(F.col(c))
        for c in UNKNOWN_COLUMNS
    })
    married = F.when(F.col("marital_status").contains("Married"), F.lit("married")).otherwise(
        F.lit("no-married"))
    white = F.when(F.col("race").contains("White"), F.lit("white")).otherwise(F.lit("no-white"))
    return fixed.withColumns({"married_status": married, "white_ratio": white})


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    return clean_census(read_table(spark, root, "census"))


def census_clean(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean census rows, write them to ``out/census`` and return that table."""
    out = out or run_path(spark, "census")
    path = write_parquet(cleaned(spark, root), f"{out}/census")
    return spark.read.parquet(path)


def high_income_by_workclass(people: DataFrame) -> DataFrame:
    rows = people.where(F.col("income").contains(HIGH_INCOME) & F.col("workclass").isNotNull())
    counts = rows.groupBy("workclass", "income").agg(F.count("*").alias("count"))
    return sort_by(counts, [desc("count"), asc("workclass"), asc("income")])


def ce_high_income_by_workclass(spark: SparkSession, root: str) -> DataFrame:
    return high_income_by_workclass(cleaned(spark, root))


# Attributes the classifier learns from: every column but the label and the sampling weight.
NUMERIC_FEATURES = ("age", "education_num", "capital_gain", "capital_loss", "hours_per_week")
CATEGORICAL_FEATURES = ("workclass", "education", "marital_status", "occupation",
                        "relationship", "race", "sex", "native_country", "married_status",
                        "white_ratio")
UNKNOWN_LEVEL = "(unknown)"
TEST_MARK = "."


def income_features(people: DataFrame) -> DataFrame:
    """Label, split flag and model inputs: NULL categories become their own level."""
    income = F.col("income")
    return people.select(
        income.contains(HIGH_INCOME).cast("double").alias("label"),
        income.endswith(TEST_MARK).alias("is_test"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES],
        *[F.coalesce(F.col(c), F.lit(UNKNOWN_LEVEL)).alias(c) for c in CATEGORICAL_FEATURES],
    )


def income_classifier(people: DataFrame) -> DataFrame:
    """Train on rows without the test mark, score the rest; one row of metrics.

    A Spark ML pipeline (index and one-hot encode categories, assemble, logistic
    regression) fits on the cluster; nothing is collected but the fitted coefficients.
    ``majority_rate`` is the accuracy of always answering the training majority label.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    data = income_features(people)
    train = data.where(~F.col("is_test"))
    test = data.where(F.col("is_test"))
    indexed = [f"{c}__idx" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}__vec" for c in CATEGORICAL_FEATURES]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=indexed,
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, *encoded], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=0.001),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    train_stats = train.agg(F.count("*").alias("n_train"),
                            F.avg("label").alias("train_positive_rate"))
    test_stats = scored.agg(
        F.count("*").alias("n_test"),
        F.avg("label").alias("test_positive_rate"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )
    both = train_stats.select(F.lit(1).alias("k"), "*").join(
        test_stats.select(F.lit(1).alias("k"), "*"), "k")
    majority_positive = F.col("train_positive_rate") > 0.5
    return both.select(
        F.col("n_train").cast("bigint").alias("n_train"),
        F.col("n_test").cast("bigint").alias("n_test"),
        F.when(majority_positive, F.col("test_positive_rate"))
        .otherwise(1.0 - F.col("test_positive_rate")).alias("majority_rate"),
        F.col("accuracy").cast("double").alias("accuracy"),
    )


def ce_income_classifier(spark: SparkSession, root: str) -> DataFrame:
    return income_classifier(cleaned(spark, root))
