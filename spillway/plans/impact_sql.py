"""Reference SQL (DuckDB dialect) for the impact queries at the default reference time.

The statements run over views named after the landed tables. They walk the
network one hop at a time with a recursive CTE, independently of the
pointer-doubling jobs, and serve as test oracles for them.
"""

AS_OF_SQL = "TIMESTAMPTZ '2024-01-30 00:00:00+00'"

_WS_TRIM = "regexp_replace({e}, '^\\s+|\\s+$', '', 'g')"


def _collapse(e: str) -> str:
    return _WS_TRIM.format(e=f"regexp_replace({e}, '\\s+', ' ', 'g')")


CLEAN_STATUS_CTE = f"""
active AS (SELECT company FROM water_companies WHERE active),
status_rows AS (
  SELECT s.company, s.monitor_id, s.snapshot_ts, s.permit_no,
    {_collapse('s.site_name')} AS site_name,
    CASE WHEN s.x IS NULL OR s.y IS NULL OR (s.x = 0 AND s.y = 0) THEN NULL ELSE s.x END AS x,
    CASE WHEN s.x IS NULL OR s.y IS NULL OR (s.x = 0 AND s.y = 0) THEN NULL ELSE s.y END AS y,
    CASE
      WHEN lower({_collapse('s.state')}) IN ('discharging', '1', '1.0') THEN 'discharging'
      WHEN lower({_collapse('s.state')}) IN ('not discharging', '0', '0.0') THEN 'dry'
      WHEN lower({_collapse('s.state')}) IN ('offline', '-1', '-1.0') THEN 'offline'
      ELSE 'unknown' END AS state,
    s.state AS raw_state, s.state_since_ts, s.last_stop_ts, s.receiving_water
  FROM edm_status s WHERE s.company IN (SELECT company FROM active)
),
clean_status AS (
  SELECT company, monitor_id, snapshot_ts, permit_no, site_name, x, y, state,
         state_since_ts, last_stop_ts, receiving_water
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY company, monitor_id, snapshot_ts
      ORDER BY (x IS NOT NULL) DESC, raw_state DESC NULLS LAST, permit_no DESC NULLS LAST,
               site_name DESC NULLS LAST, x DESC NULLS LAST, y DESC NULLS LAST, state DESC NULLS LAST,
               state_since_ts DESC NULLS LAST, last_stop_ts DESC NULLS LAST,
               receiving_water DESC NULLS LAST) AS rn
    FROM status_rows) WHERE rn = 1
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY company, monitor_id ORDER BY snapshot_ts DESC) AS rn
    FROM clean_status WHERE snapshot_ts <= {AS_OF_SQL}) WHERE rn = 1
)"""

CELLS_CTE = """
cells0 AS (
  SELECT t.company, f.tile_id, f."row", f.col, t.n_rows, t.n_cols, t.origin_x, t.origin_y, t.cell_size_m,
    f."row" + CASE f.direction WHEN 'N' THEN -1 WHEN 'NE' THEN -1 WHEN 'NW' THEN -1
                               WHEN 'S' THEN 1 WHEN 'SE' THEN 1 WHEN 'SW' THEN 1
                               WHEN 'E' THEN 0 WHEN 'W' THEN 0 END AS rr,
    f.col + CASE f.direction WHEN 'E' THEN 1 WHEN 'NE' THEN 1 WHEN 'SE' THEN 1
                             WHEN 'W' THEN -1 WHEN 'NW' THEN -1 WHEN 'SW' THEN -1
                             WHEN 'N' THEN 0 WHEN 'S' THEN 0 END AS rc
  FROM flow_grid f JOIN grid_tiles t USING (tile_id)
),
cells AS (
  SELECT company, tile_id, "row", col,
    CASE WHEN rr BETWEEN 0 AND n_rows - 1 AND rc BETWEEN 0 AND n_cols - 1 THEN rr END AS recv_row,
    CASE WHEN rr BETWEEN 0 AND n_rows - 1 AND rc BETWEEN 0 AND n_cols - 1 THEN rc END AS recv_col,
    origin_x + (col + 0.5) * cell_size_m AS x,
    origin_y - ("row" + 0.5) * cell_size_m AS y,
    cell_size_m * cell_size_m / 1e6 AS area_km2
  FROM cells0
)"""

PLACED_CTE = """
located AS (
  SELECT l.*, t.tile_id,
    CAST(floor((t.origin_y - l.y) / t.cell_size_m) AS INTEGER) AS "row",
    CAST(floor((l.x - t.origin_x) / t.cell_size_m) AS INTEGER) AS col
  FROM latest l JOIN grid_tiles t ON t.company = l.company
  WHERE l.x IS NOT NULL AND l.y IS NOT NULL
    AND floor((t.origin_y - l.y) / t.cell_size_m) BETWEEN 0 AND t.n_rows - 1
    AND floor((l.x - t.origin_x) / t.cell_size_m) BETWEEN 0 AND t.n_cols - 1
),
scoped AS (
  SELECT 'excl_48hrs' AS scope, * FROM located WHERE state = 'discharging'
  UNION ALL
  SELECT 'incl_48hrs' AS scope, * FROM located
  WHERE state = 'discharging'
     OR (last_stop_ts >= snapshot_ts - INTERVAL 48 HOURS AND last_stop_ts <= snapshot_ts)
),
trace(scope, company, monitor_id, label, tile_id, "row", col, hops) AS (
  SELECT scope, company, monitor_id,
         CASE WHEN site_name IS NULL OR site_name = '' THEN permit_no ELSE site_name END,
         tile_id, "row", col, 0
  FROM scoped
  UNION ALL
  SELECT t.scope, t.company, t.monitor_id, t.label, t.tile_id, c.recv_row, c.recv_col, t.hops + 1
  FROM trace t JOIN cells c ON c.tile_id = t.tile_id AND c."row" = t."row" AND c.col = t.col
  WHERE c.recv_row IS NOT NULL
)"""

UPSTREAM_AREA_CTE = """
down_all(tile_id, src_row, src_col, area, "row", col) AS (
  SELECT tile_id, "row", col, area_km2, "row", col FROM cells
  UNION ALL
  SELECT d.tile_id, d.src_row, d.src_col, d.area, c.recv_row, c.recv_col
  FROM down_all d JOIN cells c ON c.tile_id = d.tile_id AND c."row" = d."row" AND c.col = d.col
  WHERE c.recv_row IS NOT NULL
),
area AS (
  SELECT tile_id, "row", col, count(*) AS n_cells, sum(area) AS upstream_km2
  FROM down_all GROUP BY tile_id, "row", col
)"""

_IMPACT_WITH = f"WITH RECURSIVE {CLEAN_STATUS_CTE},{CELLS_CTE},{PLACED_CTE}"

LATEST_STATUS_SQL = f"""WITH {CLEAN_STATUS_CTE}
SELECT company, monitor_id, snapshot_ts, site_name, x, y, state, last_stop_ts FROM latest"""

CURRENT_SPILLS_SQL = f"""WITH {CLEAN_STATUS_CTE}
SELECT company, monitor_id, site_name, x, y, snapshot_ts FROM latest WHERE state = 'discharging'"""

RECENT_SPILLS_SQL = f"""WITH {CLEAN_STATUS_CTE}
SELECT company, monitor_id, site_name, x, y, last_stop_ts, state = 'discharging' AS current
FROM latest
WHERE state = 'discharging'
   OR (last_stop_ts >= snapshot_ts - INTERVAL 48 HOURS AND last_stop_ts <= snapshot_ts)"""

SNAP_TO_CELLS_SQL = f"""{_IMPACT_WITH}
SELECT company, monitor_id, tile_id, "row", col FROM located"""

SNAP_REJECTS_SQL = f"""{_IMPACT_WITH}
SELECT l.company, l.monitor_id, l.x, l.y,
       CASE WHEN l.x IS NULL OR l.y IS NULL THEN 'no_position' ELSE 'off_grid' END AS reason
FROM latest l ANTI JOIN located p ON p.company = l.company AND p.monitor_id = l.monitor_id"""

DRAINAGE_NETWORK_SQL = f"""WITH {CELLS_CTE.lstrip()}
SELECT company, tile_id, "row", col, recv_row, recv_col, x, y, area_km2 FROM cells"""

OUTLET_CATCHMENTS_SQL = f"""WITH RECURSIVE {CELLS_CTE.lstrip()},
walk(tile_id, src_row, src_col, "row", col, hops) AS (
  SELECT tile_id, "row", col, "row", col, 0 FROM cells
  UNION ALL
  SELECT w.tile_id, w.src_row, w.src_col, c.recv_row, c.recv_col, w.hops + 1
  FROM walk w JOIN cells c ON c.tile_id = w.tile_id AND c."row" = w."row" AND c.col = w.col
  WHERE c.recv_row IS NOT NULL
)
SELECT tile_id, src_row AS "row", src_col AS col,
       arg_max("row", hops) AS outlet_row, arg_max(col, hops) AS outlet_col, max(hops) AS hops
FROM walk GROUP BY tile_id, src_row, src_col"""

UPSTREAM_AREA_SQL = f"""WITH RECURSIVE {CELLS_CTE.lstrip()},{UPSTREAM_AREA_CTE}
SELECT c.company, a.tile_id, a."row", a.col, a.n_cells, a.upstream_km2
FROM area a JOIN cells c USING (tile_id, "row", col)"""

DOWNSTREAM_TRACE_SQL = f"""{_IMPACT_WITH}
SELECT scope, company, monitor_id, tile_id, "row", col, hops FROM trace"""

UPSTREAM_COUNT_SQL = f"""{_IMPACT_WITH}
SELECT scope, company, tile_id, "row", col, count(*) AS n_upstream
FROM trace GROUP BY scope, company, tile_id, "row", col"""

UPSTREAM_SOURCES_SQL = f"""{_IMPACT_WITH}
SELECT scope, company, tile_id, "row", col, list_sort(list(label)) AS sources
FROM trace GROUP BY scope, company, tile_id, "row", col"""

SPILLS_PER_AREA_SQL = f"""{_IMPACT_WITH},{UPSTREAM_AREA_CTE}
SELECT t.scope, t.company, t.tile_id, t."row", t.col, count(*) AS n_upstream,
       any_value(a.upstream_km2) AS upstream_km2, count(*) / any_value(a.upstream_km2) AS per_km2
FROM trace t LEFT JOIN area a USING (tile_id, "row", col)
GROUP BY t.scope, t.company, t.tile_id, t."row", t.col"""

IMPACT_POINTS_SQL = f"""{_IMPACT_WITH},{UPSTREAM_AREA_CTE}
SELECT t.scope, t.company, t.tile_id, t."row", t.col, any_value(c.x) AS x, any_value(c.y) AS y,
       count(*) AS n_upstream, any_value(a.upstream_km2) AS upstream_km2,
       count(*) / any_value(a.upstream_km2) AS per_km2, list_sort(list(t.label)) AS sources
FROM trace t LEFT JOIN area a USING (tile_id, "row", col) LEFT JOIN cells c USING (tile_id, "row", col)
GROUP BY t.scope, t.company, t.tile_id, t."row", t.col"""

MONITOR_DENSITY_SQL = f"""WITH RECURSIVE {CLEAN_STATUS_CTE},{CELLS_CTE},{PLACED_CTE},{UPSTREAM_AREA_CTE},
all_down(company, monitor_id, tile_id, "row", col) AS (
  SELECT company, monitor_id, tile_id, "row", col FROM located
  UNION ALL
  SELECT d.company, d.monitor_id, d.tile_id, c.recv_row, c.recv_col
  FROM all_down d JOIN cells c ON c.tile_id = d.tile_id AND c."row" = d."row" AND c.col = d.col
  WHERE c.recv_row IS NOT NULL
)
SELECT d.company, d.tile_id, d."row", d.col, count(*) AS n_monitors,
       count(*) / any_value(a.upstream_km2) AS per_km2
FROM all_down d LEFT JOIN area a USING (tile_id, "row", col)
GROUP BY d.company, d.tile_id, d."row", d.col"""

DOWNSTREAM_LENGTH_SQL = f"""{_IMPACT_WITH},
steps(company, monitor_id, tile_id, "row", col, n, km) AS (
  SELECT company, monitor_id, tile_id, "row", col, 1, CAST(0 AS DOUBLE) FROM scoped WHERE scope = 'incl_48hrs'
  UNION ALL
  SELECT s.company, s.monitor_id, s.tile_id, c.recv_row, c.recv_col, s.n + 1,
         s.km + CASE WHEN c.recv_row <> c."row" AND c.recv_col <> c.col
                     THEN sqrt(c.area_km2 * 1e6) * sqrt(2.0) ELSE sqrt(c.area_km2 * 1e6) END / 1000.0
  FROM steps s JOIN cells c ON c.tile_id = s.tile_id AND c."row" = s."row" AND c.col = s.col
  WHERE c.recv_row IS NOT NULL
)
SELECT company, monitor_id, max(n) AS n_cells, max(km) AS length_km FROM steps GROUP BY company, monitor_id"""

IMPACTED_REACHES_SQL = f"""{_IMPACT_WITH},
impacted AS (SELECT DISTINCT scope, company, tile_id, "row", col FROM trace),
impc AS (
  SELECT i.scope, i.company, i.tile_id, i."row", i.col, c.recv_row, c.recv_col, c.x, c.y
  FROM impacted i JOIN cells c USING (tile_id, "row", col)
),
donors AS (
  SELECT scope, tile_id, recv_row AS "row", recv_col AS col, count(*) AS n
  FROM impc WHERE recv_row IS NOT NULL GROUP BY scope, tile_id, recv_row, recv_col
),
flagged AS (
  SELECT p.*, coalesce(d.n, 0) <> 1 AS is_head
  FROM impc p LEFT JOIN donors d USING (scope, tile_id, "row", col)
),
walk(scope, company, tile_id, head_row, head_col, "row", col, pos, is_head, x, y) AS (
  SELECT scope, company, tile_id, "row", col, "row", col, 0, is_head, x, y FROM flagged WHERE is_head
  UNION ALL
  SELECT w.scope, w.company, w.tile_id, w.head_row, w.head_col, n."row", n.col, w.pos + 1, n.is_head, n.x, n.y
  FROM walk w
  JOIN flagged cur ON cur.scope = w.scope AND cur.tile_id = w.tile_id AND cur."row" = w."row" AND cur.col = w.col
  JOIN flagged n ON n.scope = w.scope AND n.tile_id = cur.tile_id AND n."row" = cur.recv_row AND n.col = cur.recv_col
  WHERE w.pos = 0 OR NOT w.is_head
)
SELECT scope, company, tile_id AS head_tile_id, head_row, head_col, CAST(count(*) AS INTEGER) AS n_vertices,
       list([x, y] ORDER BY pos) AS coords
FROM walk GROUP BY scope, company, tile_id, head_row, head_col
HAVING count(*) > 1"""
