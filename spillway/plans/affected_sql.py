"""Reference SQL (DuckDB dialect) for the times in which river cells were affected.

Each cell is worked out on its own from the discharges of every monitor upstream,
between all instants at which one of them starts or stops.
"""

from spillway.plans.history_sql import ALERTS_CTE
from spillway.plans.impact_sql import AS_OF_SQL, CELLS_CTE, CLEAN_STATUS_CTE, PLACED_CTE

_AFFECTED = f"""WITH RECURSIVE {CLEAN_STATUS_CTE},{CELLS_CTE},{PLACED_CTE},{ALERTS_CTE},
runs AS (
  SELECT company, monitor_id, epoch_us(start_ts) AS t0, epoch_us(coalesce(stop_ts, {AS_OF_SQL})) AS t1
  FROM discharges WHERE coalesce(stop_ts, {AS_OF_SQL}) > start_ts
),
down(company, monitor_id, tile_id, "row", col) AS (
  SELECT company, monitor_id, tile_id, "row", col FROM located WHERE (company, monitor_id) IN (SELECT (company, monitor_id) FROM runs)
  UNION ALL
  SELECT d.company, d.monitor_id, d.tile_id, c.recv_row, c.recv_col
  FROM down d JOIN cells c ON c.tile_id = d.tile_id AND c."row" = d."row" AND c.col = d.col
  WHERE c.recv_row IS NOT NULL
),
here AS (SELECT d.*, r.t0, r.t1 FROM down d JOIN runs r USING (company, monitor_id)),
edges AS (
  SELECT company, tile_id, "row", col, t, sum(n) AS n, sum(m) AS m FROM (
    SELECT company, tile_id, "row", col, t0 AS t, 1 AS n, CAST(monitor_id AS HUGEINT) AS m FROM here
    UNION ALL SELECT company, tile_id, "row", col, t1, -1, -CAST(monitor_id AS HUGEINT) FROM here)
  GROUP BY ALL
),
spans AS (
  SELECT company, tile_id, "row", col, t AS t0, lead(t) OVER w AS t1, sum(n) OVER w AS n, sum(m) OVER w AS monitor_id
  FROM edges WINDOW w AS (PARTITION BY tile_id, "row", col ORDER BY t)
)"""

RIVER_AFFECTED_TIME_SQL = f"""{_AFFECTED},
marked AS (
  SELECT *, CASE WHEN lag(t1) OVER (PARTITION BY tile_id, "row", col ORDER BY t0) = t0 THEN 0 ELSE 1 END AS new
  FROM spans WHERE n > 0
),
spells AS (
  SELECT company, tile_id, "row", col, min(t0) AS t0, max(t1) AS t1
  FROM (SELECT *, sum(new) OVER (PARTITION BY tile_id, "row", col ORDER BY t0) AS spell FROM marked)
  GROUP BY company, tile_id, "row", col, spell
)
SELECT company, tile_id, "row", col, sum(t1 - t0) / 6e7 AS affected_min, count(*) AS n_spells, max(t1 - t0) / 6e7 AS longest_min,
  make_timestamptz(CAST(max(t1) AS BIGINT)) AS last_end_ts
FROM spells GROUP BY company, tile_id, "row", col"""

OVERFLOW_REPAIR_PRIORITY_SQL = f"""{_AFFECTED}
SELECT d.company, d.monitor_id, count(*) AS n_cells,
  count(*) * (SELECT sum(t1 - t0) FROM runs r WHERE r.company = d.company AND r.monitor_id = d.monitor_id) / 3.6e9 AS caused_cell_hours,
  coalesce((SELECT sum(t1 - t0) FROM spans s WHERE s.n = 1 AND s.company = d.company AND s.monitor_id = d.monitor_id), 0) / 3.6e9 AS relieved_cell_hours
FROM down d GROUP BY d.company, d.monitor_id"""

AFFECTED_RIVER_DAILY_SQL = f"""{_AFFECTED},
cut AS (
  SELECT company, dn, greatest(t0, dn * 86400000000) AS t0, least(t1, (dn + 1) * 86400000000) AS t1
  FROM spans, LATERAL (SELECT unnest(generate_series(CAST(floor(t0 / 86400e6) AS BIGINT), CAST(floor((t1 - 1) / 86400e6) AS BIGINT))) AS dn)
  WHERE n > 0
),
steps AS (
  SELECT company, dn, t, sum(n) AS n FROM (
    SELECT company, dn, t0 AS t, 1 AS n FROM cut UNION ALL SELECT company, dn, t1, -1 FROM cut)
  GROUP BY ALL
),
extent AS (SELECT *, sum(n) OVER (PARTITION BY company, dn ORDER BY t) AS cells FROM steps)
SELECT company, DATE '1970-01-01' + CAST(dn AS INTEGER) AS day, CAST(max(cells) AS BIGINT) AS peak_cells,
  make_timestamptz(CAST(arg_min(t, (-cells, t)) AS BIGINT)) AS peak_ts,
  (SELECT sum(c.t1 - c.t0) / 3.6e9 FROM cut c WHERE c.company = e.company AND c.dn = e.dn) AS affected_cell_hours
FROM extent e GROUP BY company, dn"""
