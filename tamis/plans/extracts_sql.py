"""DuckDB SQL stating what the jobs over all raw extracts return."""

from __future__ import annotations

from tamis.plans.extracts import EXTRACTS, FLIGHT_KEYS

REPEATED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS kept, "
    f"count(*) FILTER (n > 1) AS repeated FROM (SELECT count(*) AS n FROM {t} AS r GROUP BY r)"
    for t in EXTRACTS)
BROKEN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{column}' AS flight_column, key, coalesce(m, 0) AS matches, flights FROM "
    f"(SELECT {column} AS key, count(*) AS flights FROM flights GROUP BY {column}) LEFT JOIN "
    f"(SELECT {key} AS k, count(*) AS m FROM {table} GROUP BY {key}) ON key = k "
    "WHERE coalesce(m, 0) <> 1" for column, table, key in FLIGHT_KEYS)
