"""DuckDB SQL stating which names look misspelt: it compares all names with each other."""

from __future__ import annotations

from tamis.plans.misspellings import NAMES

MISSPELT_NAMES_SQL = " UNION ALL ".join(f"""
SELECT '{column}' AS column_name, name, suggestion, CAST(distance AS INTEGER) AS distance, name_rows,
  suggestion_rows
FROM (
  SELECT a.name, b.name AS suggestion, a.n AS name_rows, b.n AS suggestion_rows,
    edits.d AS distance,
    row_number() OVER (PARTITION BY a.name ORDER BY edits.d, b.n DESC, b.name) AS place
  FROM (SELECT {column} AS name, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY 1) AS a,
    (SELECT {column} AS name, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY 1) AS b,
    LATERAL (SELECT levenshtein(translate(a.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      translate(b.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS d) AS edits
  WHERE a.name <> b.name AND b.n >= 10 * a.n AND edits.d <= 2)
WHERE place = 1""" for table, column in NAMES)
