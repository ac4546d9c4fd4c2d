"""DuckDB SQL stating what the census queries return, over the raw ``census``."""

from __future__ import annotations

CLEANED_CENSUS_CTE = (
    "cleaned AS (SELECT age, CASE WHEN contains(workclass, '?') THEN NULL ELSE workclass END "
    "AS workclass, fnlwgt, education, education_num, marital_status, "
    "CASE WHEN contains(occupation, '?') THEN NULL ELSE occupation END AS occupation, "
    "relationship, race, sex, capital_gain, capital_loss, hours_per_week, "
    "CASE WHEN contains(native_country, '?') THEN NULL ELSE native_country END "
    "AS native_country, income, "
    "CASE WHEN contains(marital_status, 'Married') THEN 'married' ELSE 'no-married' END "
    "AS married_status, "
    "CASE WHEN contains(race, 'White') THEN 'white' ELSE 'no-white' END AS white_ratio "
    "FROM census)"
)
CLEANED_CENSUS_SQL = f"WITH {CLEANED_CENSUS_CTE} SELECT * FROM cleaned"
HIGH_INCOME_BY_WORKCLASS_SQL = (
    f"WITH {CLEANED_CENSUS_CTE} SELECT workclass, income, count(*) AS count FROM cleaned "
    "WHERE contains(income, '>50K') AND workclass IS NOT NULL GROUP BY workclass, income "
    "ORDER BY count DESC, workclass, income")
