"""DuckDB SQL stating what the jobs on aircraft and airports through time return."""

from __future__ import annotations

from tamis.plans.aviation_sql import FLIGHTS_REPAIR_SQL

ROTATION_BREAKS_SQL = f"""
WITH legs AS (
  SELECT DISTINCT tailnum, dep_datetime, origin, dest
  FROM ({FLIGHTS_REPAIR_SQL.replace("FROM flights", "FROM (FROM flights WHERE dep_time <> 'NA')")})
  WHERE dep_datetime IS NOT NULL AND tailnum NOT IN ('', 'NA') AND origin NOT IN ('', 'NA')
    AND dest NOT IN ('', 'NA')),
before AS (
  SELECT a.tailnum, a.dep_datetime, a.origin, max(b.dep_datetime) AS last_departure
  FROM legs AS a JOIN legs AS b ON a.tailnum = b.tailnum AND b.dep_datetime < a.dep_datetime
  GROUP BY ALL)
SELECT before.tailnum, before.dep_datetime, before.origin, last_departure,
  min(legs.dest) AS last_dest
FROM before JOIN legs ON before.tailnum = legs.tailnum AND last_departure = legs.dep_datetime
GROUP BY ALL HAVING NOT bool_or(legs.dest = before.origin)"""

_TIMED = f"""
SELECT *, takeoff + to_minutes(CASE WHEN air_time > 0 THEN air_time END) AS landing
FROM (SELECT *, dep_datetime + to_minutes(dep_delay) AS takeoff FROM ({{flights}}))
WHERE dep_datetime IS NOT NULL"""

DELAY_PASSED_ON_SQL = f"""
WITH timed AS (
  SELECT * FROM ({_TIMED.format(flights=FLIGHTS_REPAIR_SQL)}) WHERE tailnum NOT IN ('', 'NA')),
landed AS (
  SELECT tailnum, landing, max(arr_delay) AS delay FROM timed WHERE landing IS NOT NULL GROUP BY ALL)
SELECT a.tailnum, a.dep_datetime, a.origin, a.dest, a.dep_delay, b.landing AS prev_landing,
  b.delay AS prev_arr_delay
FROM timed AS a ASOF LEFT JOIN landed AS b ON a.tailnum = b.tailnum AND a.takeoff >= b.landing
WHERE a.dep_delay > 0"""

BUSIEST_MOMENT_SQL = f"""
WITH once AS (
  {_TIMED.format(flights=FLIGHTS_REPAIR_SQL.replace(
      "FROM flights", "FROM (SELECT DISTINCT * FROM flights)"))}),
flying AS (SELECT dest AS faa, takeoff, landing FROM once
  WHERE landing IS NOT NULL AND dest IN (SELECT faa FROM airports)),
counted AS (
  SELECT a.faa, a.takeoff, (SELECT count(*) FROM flying AS b
    WHERE b.faa = a.faa AND b.takeoff <= a.takeoff AND b.landing > a.takeoff) AS n
  FROM (SELECT DISTINCT faa, takeoff FROM flying) AS a)
SELECT faa, max(n) AS most_under_way, arg_min(takeoff, (-n, takeoff)) AS first_at
FROM counted GROUP BY faa"""

FEWEST_LEGS_SQL = """
WITH RECURSIVE connections AS (
  SELECT DISTINCT origin, dest FROM flights WHERE origin <> dest
    AND origin IN (SELECT faa FROM airports) AND dest IN (SELECT faa FROM airports)),
reached AS (
  SELECT origin, dest, 1 AS legs FROM connections
  UNION
  SELECT a.origin, b.dest, a.legs + 1 FROM reached AS a JOIN connections AS b ON a.dest = b.origin
  WHERE a.legs < 12 AND a.origin <> b.dest)
SELECT origin, dest, min(legs) AS legs FROM reached GROUP BY ALL"""
