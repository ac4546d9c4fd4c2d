"""DuckDB SQL stating what the communities queries return, over the raw ``communities``."""

from __future__ import annotations

from tamis.plans.aviation_sql import DEC_TEXT

MEASURES_USED = ("PolicOperBudg", "ViolentCrimesPerPop", "population", "racepctblack",
                 "racePctWhite", "racePctAsian", "racePctHisp", "pctWWage", "agePct12t21",
                 "PctPolicWhite", "medFamInc")


def _number(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '{DEC_TEXT}') "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) END AS {c}")


CLEANED_COMMUNITIES_CTE = (
    "cleaned AS (SELECT communityname, " + ", ".join(_number(c) for c in MEASURES_USED)
    + " FROM communities)")


def rank_sql(measure: str) -> str:
    return (f"WITH {CLEANED_COMMUNITIES_CTE} SELECT communityname, max({measure}) AS {measure} "
            f"FROM cleaned GROUP BY communityname "
            f"ORDER BY {measure} DESC NULLS LAST, communityname ASC")


def correlation_sql(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    xz, yz = f"coalesce({x}, 0)", f"coalesce({y}, 0)"
    return (
        f"WITH {CLEANED_COMMUNITIES_CTE} SELECT "
        f"CASE WHEN count(*) FILTER (WHERE {both}) < 2 "
        f"OR var_samp(CASE WHEN {both} THEN {x} END) = 0 "
        f"OR var_samp(CASE WHEN {both} THEN {y} END) = 0 THEN NULL "
        f"ELSE corr({y}, {x}) END AS r, "
        f"count(*) FILTER (WHERE {both}) AS n_pairs, "
        f"CASE WHEN count(*) < 2 OR var_samp({xz}) = 0 OR var_samp({yz}) = 0 THEN NULL "
        f"ELSE corr({yz}, {xz}) END AS r_zero_filled FROM cleaned")


RANK_POLICE_BUDGET_SQL = rank_sql("PolicOperBudg")
RANK_VIOLENT_CRIME_SQL = rank_sql("ViolentCrimesPerPop")
RANK_POPULATION_SQL = rank_sql("population")
RANK_BLACK_SHARE_SQL = rank_sql("racepctblack")
RANK_WAGE_SHARE_SQL = rank_sql("pctWWage")
RANK_YOUTH_SHARE_SQL = rank_sql("agePct12t21")
CORR_CRIME_BUDGET_SQL = correlation_sql("ViolentCrimesPerPop", "PolicOperBudg")
CORR_WHITE_POLICE_BUDGET_SQL = correlation_sql("PctPolicWhite", "PolicOperBudg")
CORR_POPULATION_BUDGET_SQL = correlation_sql("population", "PolicOperBudg")
CORR_POPULATION_CRIME_SQL = correlation_sql("population", "ViolentCrimesPerPop")
CORR_INCOME_CRIME_SQL = correlation_sql("medFamInc", "ViolentCrimesPerPop")

_SHARES = ("racepctblack", "racePctWhite", "racePctAsian", "racePctHisp")
_TOP = "greatest(" + ", ".join(_SHARES) + ")"
LARGEST_SHARE_COLUMN_SQL = (
    f"WITH {CLEANED_COMMUNITIES_CTE} SELECT communityname, CASE "
    + " ".join(f"WHEN {c} = {_TOP} THEN '{c}'" for c in _SHARES)
    + " END AS largest_share_column, ViolentCrimesPerPop FROM cleaned "
    "ORDER BY ViolentCrimesPerPop DESC NULLS LAST")


# Per raw column and code: blank (NULL or only spaces) MN, ? M, else clean (NULL).
COLUMN_FLAG_COUNTS_SQL = (
    "SELECT 'qa_' || col AS flag_column, CASE WHEN v IS NULL OR trim(v) = '' THEN 'MN' "
    "WHEN trim(v) = '?' THEN 'M' END AS code, count(*) AS n "
    "FROM communities UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(*))) "
    "GROUP BY 1, 2")
