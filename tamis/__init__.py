"""tamis: audit, repair and report on raw tabular extracts with Spark.

The library is organised by layer:

* ``tamis.sources``   fixed schemas, readers and writers for the raw and stage tables
* ``tamis.functions`` column expressions: strict text-to-number parsing, ordered flag rules,
  keyword tests and clock arithmetic
* ``tamis.operators`` general DataFrame -> DataFrame operators: flag histograms and issue
  matrices, group imputation, star joins, per-group arg-max, correlations, column profiles
* ``tamis.plans``     the jobs themselves, one function per question, for aviation, online
  retail, communities and crime, and census income
* ``tamis.streaming`` the incremental flight audit

Every job takes a ``SparkSession`` and the folder that holds the input tables, returns a lazy
``DataFrame`` and leaves session settings alone.
"""

__version__ = "0.1.0"
