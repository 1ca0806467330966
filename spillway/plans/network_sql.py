"""Reference SQL (DuckDB dialect) for catchment, integrity and time-comparison queries."""

from spillway.plans.history_sql import ALERTS_CTE, DAILY_DISCHARGE_MINUTES_SQL
from spillway.plans.impact_sql import AS_OF_SQL, CELLS_CTE, CLEAN_STATUS_CTE, PLACED_CTE

_WALK = """
walk(tile_id, src_row, src_col, "row", col, hops) AS (
  SELECT tile_id, "row", col, "row", col, 0 FROM cells
  UNION ALL
  SELECT w.tile_id, w.src_row, w.src_col, c.recv_row, c.recv_col, w.hops + 1
  FROM walk w JOIN cells c ON c.tile_id = w.tile_id AND c."row" = w."row" AND c.col = w.col
  WHERE c.recv_row IS NOT NULL
),
outlets AS (
  SELECT tile_id, src_row AS "row", src_col AS col, arg_max("row", hops) AS o_row, arg_max(col, hops) AS o_col,
         max(hops) AS hops
  FROM walk GROUP BY tile_id, src_row, src_col
)"""

CATCHMENT_SPILL_SUMMARY_SQL = f"""WITH RECURSIVE {CLEAN_STATUS_CTE},{CELLS_CTE},{PLACED_CTE},{_WALK}
SELECT c.company, o.tile_id, o.o_row AS outlet_row, o.o_col AS outlet_col, count(*) AS n_cells,
  sum(c.area_km2) AS area_km2,
  coalesce(any_value(m.n_monitors), 0) AS n_monitors, coalesce(any_value(m.n_current), 0) AS n_current,
  coalesce(any_value(m.n_recent), 0) AS n_recent
FROM outlets o JOIN cells c USING (tile_id, "row", col)
LEFT JOIN (
  SELECT o2.tile_id, o2.o_row, o2.o_col, count(*) AS n_monitors,
    count(*) FILTER (WHERE l.state = 'discharging') AS n_current,
    count(*) FILTER (WHERE l.state = 'discharging' OR (l.last_stop_ts >= l.snapshot_ts - INTERVAL 48 HOURS
                                                      AND l.last_stop_ts <= l.snapshot_ts)) AS n_recent
  FROM located l JOIN outlets o2 USING (tile_id, "row", col)
  GROUP BY o2.tile_id, o2.o_row, o2.o_col
) m ON m.tile_id = o.tile_id AND m.o_row = o.o_row AND m.o_col = o.o_col
GROUP BY c.company, o.tile_id, o.o_row, o.o_col"""

NETWORK_INTEGRITY_CHECK_SQL = f"""WITH RECURSIVE {CELLS_CTE.lstrip()},{_WALK}
SELECT t.tile_id, t.company, coalesce(f.n_cells, 0) AS n_cells, CAST(t.n_rows AS BIGINT) * t.n_cols AS n_expected,
  coalesce(f.n_null_dir, 0) AS n_null_dir, coalesce(f.n_exit, 0) AS n_exit, coalesce(f.n_unknown_dir, 0) AS n_unknown_dir,
  0 AS n_cyclic, CAST(o.longest_hops AS INTEGER) AS longest_hops,
  coalesce(f.n_cells, 0) = CAST(t.n_rows AS BIGINT) * t.n_cols AS ok
FROM grid_tiles t
LEFT JOIN (
  SELECT c0.tile_id, count(*) AS n_cells,
    count(*) FILTER (WHERE c0.rr IS NULL AND c0.rc IS NULL AND f0.direction IS NULL) AS n_null_dir,
    count(*) FILTER (WHERE f0.direction IN ('N','NE','E','SE','S','SW','W','NW')
                     AND NOT (c0.rr BETWEEN 0 AND c0.n_rows - 1 AND c0.rc BETWEEN 0 AND c0.n_cols - 1)) AS n_exit,
    count(*) FILTER (WHERE f0.direction IS NOT NULL
                     AND f0.direction NOT IN ('N','NE','E','SE','S','SW','W','NW')) AS n_unknown_dir
  FROM cells0 c0 JOIN flow_grid f0 USING (tile_id, "row", col) GROUP BY c0.tile_id
) f USING (tile_id)
LEFT JOIN (SELECT tile_id, max(hops) AS longest_hops FROM outlets GROUP BY tile_id) o USING (tile_id)"""

CELL_EXPOSURE_MINUTES_SQL = f"""WITH RECURSIVE {CLEAN_STATUS_CTE},{CELLS_CTE},{PLACED_CTE},{ALERTS_CTE},
totals AS (SELECT company, monitor_id, sum(duration_min) AS total_min FROM discharges GROUP BY ALL),
src AS (
  SELECT l.company, l.monitor_id, l.tile_id, l."row", l.col, t.total_min
  FROM located l JOIN totals t USING (company, monitor_id) WHERE t.total_min > 0
),
down(company, monitor_id, total_min, tile_id, "row", col) AS (
  SELECT company, monitor_id, total_min, tile_id, "row", col FROM src
  UNION ALL
  SELECT d.company, d.monitor_id, d.total_min, d.tile_id, c.recv_row, c.recv_col
  FROM down d JOIN cells c ON c.tile_id = d.tile_id AND c."row" = d."row" AND c.col = d.col
  WHERE c.recv_row IS NOT NULL
)
SELECT company, tile_id, "row", col, count(*) AS n_monitors, sum(total_min) AS exposure_min
FROM down GROUP BY company, tile_id, "row", col"""

_CLEAN_ONLY = CLEAN_STATUS_CTE.split(",\nlatest AS (")[0]
_SCOPE_TRACE = """
spill_at AS (
  SELECT 'excl_48hrs' AS scope, * FROM located_at WHERE state = 'discharging'
  UNION ALL
  SELECT 'incl_48hrs' AS scope, * FROM located_at
  WHERE state = 'discharging'
     OR (last_stop_ts >= snapshot_ts - INTERVAL 48 HOURS AND last_stop_ts <= snapshot_ts)
),
trace_at(t, scope, company, monitor_id, tile_id, "row", col) AS (
  SELECT t, scope, company, monitor_id, tile_id, "row", col FROM spill_at
  UNION ALL
  SELECT d.t, d.scope, d.company, d.monitor_id, d.tile_id, c.recv_row, c.recv_col
  FROM trace_at d JOIN cells c ON c.tile_id = d.tile_id AND c."row" = d."row" AND c.col = d.col
  WHERE c.recv_row IS NOT NULL
),
counts_at AS (
  SELECT t, scope, company, tile_id, "row", col, count(*) AS n
  FROM trace_at GROUP BY t, scope, company, tile_id, "row", col
)"""


def _at_times(times_sql: str) -> str:
    return f"""WITH RECURSIVE {_CLEAN_ONLY},{CELLS_CTE},
times AS ({times_sql}),
latest_at AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT tm.t, c.*, row_number() OVER (PARTITION BY tm.t, c.company, c.monitor_id ORDER BY c.snapshot_ts DESC) AS rn
    FROM times tm JOIN clean_status c ON c.snapshot_ts <= tm.t) WHERE rn = 1
),
located_at AS (
  SELECT l.*, g.tile_id,
    CAST(floor((g.origin_y - l.y) / g.cell_size_m) AS INTEGER) AS "row",
    CAST(floor((l.x - g.origin_x) / g.cell_size_m) AS INTEGER) AS col
  FROM latest_at l JOIN grid_tiles g ON g.company = l.company
  WHERE l.x IS NOT NULL AND l.y IS NOT NULL
    AND floor((g.origin_y - l.y) / g.cell_size_m) BETWEEN 0 AND g.n_rows - 1
    AND floor((l.x - g.origin_x) / g.cell_size_m) BETWEEN 0 AND g.n_cols - 1
),{_SCOPE_TRACE}"""


IMPACT_CHANGE_BETWEEN_SNAPSHOTS_SQL = _at_times(
    f"SELECT {AS_OF_SQL} AS t UNION ALL SELECT {AS_OF_SQL} - INTERVAL 15 MINUTES"
) + f"""
SELECT coalesce(a.scope, b.scope) AS scope, coalesce(a.company, b.company) AS company,
  coalesce(a.tile_id, b.tile_id) AS tile_id, coalesce(a."row", b."row") AS "row", coalesce(a.col, b.col) AS col,
  coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after,
  CASE WHEN coalesce(b.n, 0) = 0 THEN 'appeared' WHEN coalesce(a.n, 0) = 0 THEN 'cleared' ELSE 'changed' END AS change
FROM (SELECT * FROM counts_at WHERE t = {AS_OF_SQL}) a
FULL JOIN (SELECT * FROM counts_at WHERE t = {AS_OF_SQL} - INTERVAL 15 MINUTES) b
  ON a.scope = b.scope AND a.tile_id = b.tile_id AND a."row" = b."row" AND a.col = b.col
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)"""

IMPACT_TIMELINE_SQL = _at_times(
    f"SELECT {AS_OF_SQL} - k * INTERVAL 15 MINUTES AS t FROM range(192) r(k)"
) + """,
spine AS (
  SELECT tm.t, c.company, s.scope
  FROM times tm,
       (SELECT DISTINCT g.company FROM grid_tiles g JOIN water_companies w USING (company) WHERE w.active) c,
       (SELECT 'excl_48hrs' AS scope UNION ALL SELECT 'incl_48hrs') s
)
SELECT sp.t, sp.company, sp.scope,
  coalesce((SELECT count(*) FROM latest_at l WHERE l.t = sp.t AND l.company = sp.company
            AND (l.state = 'discharging' OR (sp.scope = 'incl_48hrs' AND l.last_stop_ts >= l.snapshot_ts - INTERVAL 48 HOURS
                                              AND l.last_stop_ts <= l.snapshot_ts))), 0) AS n_spilling,
  coalesce((SELECT count(*) FROM counts_at k WHERE k.t = sp.t AND k.company = sp.company AND k.scope = sp.scope), 0) AS n_cells,
  coalesce((SELECT max(n) FROM counts_at k WHERE k.t = sp.t AND k.company = sp.company AND k.scope = sp.scope), 0) AS max_upstream
FROM spine sp"""

CATCHMENT_DAILY_EXPOSURE_SQL = f"""WITH RECURSIVE {CLEAN_STATUS_CTE},{CELLS_CTE},{PLACED_CTE},{_WALK}
SELECT l.company, o.tile_id, o.o_row AS outlet_row, o.o_col AS outlet_col, d.day,
  count(*) AS n_monitors, sum(d.minutes) AS exposure_min
FROM located l JOIN outlets o USING (tile_id, "row", col)
JOIN ({DAILY_DISCHARGE_MINUTES_SQL}) d ON d.company = l.company AND d.monitor_id = l.monitor_id
WHERE d.minutes > 0
GROUP BY ALL"""
