"""Reference SQL (DuckDB dialect) for the run-log queries at the default reference time."""

from spillway.plans.impact_sql import AS_OF_SQL

_OUTCOMES = """run_ok AS (
  SELECT run_id, company, bool_and(coalesce(succeeded, false)) AS ok, max(as_of) AS as_of, max(data_ts) AS data_ts
  FROM refresh_runs {where} GROUP BY run_id, company
),
best AS (
  SELECT company, arg_max(data_ts, (as_of, data_ts)) AS marker_ts, max(as_of) AS last_as_of
  FROM run_ok WHERE ok GROUP BY company
)"""

COMPANY_FRESHNESS_SQL = f"""WITH {_OUTCOMES.format(where="")}
SELECT c.company, b.marker_ts, b.last_as_of, strftime(b.marker_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS marker_text
FROM water_companies c LEFT JOIN best b USING (company) WHERE c.active"""

STALE_COMPANIES_SQL = f"""WITH {_OUTCOMES.format(where=f"WHERE as_of <= {AS_OF_SQL}")}
SELECT c.company, b.marker_ts, (epoch_us({AS_OF_SQL}) - epoch_us(b.marker_ts)) / 6e7 AS lag_min,
  b.marker_ts IS NULL OR (epoch_us({AS_OF_SQL}) - epoch_us(b.marker_ts)) / 6e7 > 60 AS stale
FROM water_companies c LEFT JOIN best b USING (company) WHERE c.active"""

GLOBAL_FRESHNESS_SQL = """WITH markers AS (SELECT company FROM water_companies WHERE active AND in_global_marker),
per AS (
  SELECT run_id, company, bool_and(coalesce(succeeded, false)) AS ok, max(as_of) AS as_of
  FROM refresh_runs WHERE company IN (SELECT company FROM markers) GROUP BY run_id, company
),
qual AS (
  SELECT run_id, max(as_of) AS as_of FROM per GROUP BY run_id
  HAVING count(*) FILTER (WHERE ok) = (SELECT count(*) FROM markers)
)
SELECT max(as_of) AS global_as_of, count(*) AS n_runs_qualifying FROM qual"""

RUN_SUCCESS_RATE_SQL = """SELECT company, product, scope, count(*) AS n_rows,
  count(*) FILTER (WHERE succeeded) AS n_ok, count(*) FILTER (WHERE NOT succeeded) AS n_failed,
  count(*) FILTER (WHERE succeeded IS NULL) AS n_crashed,
  count(*) FILTER (WHERE succeeded) / count(*) AS success_rate,
  avg((epoch_us(finished_ts) - epoch_us(as_of)) / 6e7) AS mean_minutes
FROM refresh_runs GROUP BY company, product, scope"""

ARCHIVE_SNAPSHOT_SQL = """SELECT DISTINCT company, as_of,
  'past/' || strftime(as_of AT TIME ZONE 'UTC', '%y%m%d_%H%M%S') || '.geojson' AS path
FROM refresh_runs
WHERE company = 'northvale' AND product = 'reaches' AND scope = 'incl_48hrs' AND succeeded"""
