"""Reference SQL (DuckDB dialect) for the alert-history and monitor queries.

These use plain per-monitor windows, independently of the day-bucketed
Spark jobs, at the default reference time; they serve as test oracles.
"""

from spillway.plans.impact_sql import AS_OF_SQL, CLEAN_STATUS_CTE

ALERTS_CTE = f"""
first_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT company, monitor_id, seq, permit_no, ts, alert AS raw_alert, received_ts,
      row_number() OVER (PARTITION BY company, monitor_id, seq
                         ORDER BY received_ts, ts, alert NULLS FIRST, permit_no NULLS FIRST) AS rn
    FROM edm_alerts) WHERE rn = 1
),
normalized AS (
  SELECT *, replace(replace(lower(regexp_replace(raw_alert, '^\\s+|\\s+$', '', 'g')), '-', '_'), ' ', '_') AS alert
  FROM first_delivery
),
clean_alerts AS (
  SELECT company, monitor_id, seq, permit_no, ts, alert, received_ts FROM normalized
  WHERE alert IN ('start', 'stop', 'offline_start', 'offline_stop')
),
rejected AS (
  SELECT company, monitor_id, seq, raw_alert,
    CASE WHEN raw_alert IS NULL THEN 'null'
         WHEN regexp_replace(raw_alert, '^\\s+|\\s+$', '', 'g') = '' THEN 'empty'
         ELSE 'unknown' END AS reason
  FROM normalized
  WHERE alert IS NULL OR alert NOT IN ('start', 'stop', 'offline_start', 'offline_stop')
),
replayed AS (
  SELECT *, coalesce(lag(state) OVER (PARTITION BY company, monitor_id ORDER BY ts, seq), 'dry') AS prev_state
  FROM (SELECT *, CASE alert WHEN 'start' THEN 'discharging' WHEN 'offline_start' THEN 'offline'
                             ELSE 'dry' END AS state
        FROM clean_alerts WHERE ts <= {AS_OF_SQL})
),
changes AS (
  SELECT *, lead(ts) OVER (PARTITION BY company, monitor_id ORDER BY ts, seq) AS next_ts
  FROM replayed WHERE state <> prev_state
),
periods AS (
  SELECT company, monitor_id, state, seq AS start_seq, ts AS start_ts, next_ts AS stop_ts,
         next_ts IS NULL AS ongoing,
         (epoch_us(coalesce(next_ts, {AS_OF_SQL})) - epoch_us(ts)) / 6e7 AS duration_min
  FROM changes
),
discharges AS (
  SELECT company, monitor_id, start_seq, start_ts, stop_ts, ongoing, duration_min
  FROM periods WHERE state = 'discharging'
),
tagged AS (
  SELECT CASE state WHEN 'discharging' THEN 'discharge' ELSE 'offline' END AS kind,
         company, monitor_id, start_seq, start_ts, stop_ts, ongoing, duration_min
  FROM periods WHERE state IN ('discharging', 'offline')
),
day_pieces AS (
  SELECT d.*, epoch_us(start_ts) AS s_us, epoch_us(coalesce(stop_ts, {AS_OF_SQL})) AS e_us, dn
  FROM discharges d,
       LATERAL (SELECT unnest(generate_series(CAST(floor(epoch_us(d.start_ts) / 86400e6) AS BIGINT),
                                              CAST(floor(epoch_us(coalesce(d.stop_ts, {AS_OF_SQL})) / 86400e6) AS BIGINT))) AS dn)
),
daily AS (
  SELECT company, monitor_id, DATE '1970-01-01' + CAST(dn AS INTEGER) AS day,
         sum(greatest(least(e_us, (dn + 1) * 86400000000) - greatest(s_us, dn * 86400000000), 0)) / 6e7 AS minutes,
         CAST(sum(CASE WHEN dn = CAST(floor(s_us / 86400e6) AS BIGINT) THEN 1 ELSE 0 END) AS BIGINT) AS n_started
  FROM day_pieces GROUP BY company, monitor_id, dn
  HAVING minutes > 0 OR n_started > 0
)"""

_W = f"WITH {ALERTS_CTE.lstrip()}"

ALERT_LOG_INGEST_SQL = f"{_W}\nSELECT * FROM clean_alerts"
ALERT_REJECTS_SQL = f"{_W}\nSELECT * FROM rejected"
DISCHARGE_EVENTS_SQL = f"{_W}\nSELECT * FROM discharges"
OFFLINE_PERIODS_SQL = f"""{_W}
SELECT company, monitor_id, start_seq, start_ts, stop_ts, ongoing, duration_min FROM periods WHERE state = 'offline'"""
EVENT_DURATIONS_SQL = f"{_W}\nSELECT kind, company, monitor_id, start_seq, duration_min FROM tagged"
CLOSE_OPEN_INTERVALS_SQL = f"""{_W}
SELECT kind, company, monitor_id, start_seq, start_ts, coalesce(stop_ts, {AS_OF_SQL}) AS stop_ts, ongoing, duration_min
FROM tagged"""

MONITOR_DISCHARGE_SUMMARY_SQL = f"""{_W}
SELECT company, monitor_id, count(*) AS n_events, sum(duration_min) AS total_min, max(duration_min) AS longest_min,
       min(start_ts) AS first_start_ts, max(start_ts) AS last_start_ts,
       arg_max(ongoing, (start_ts, start_seq)) AS ongoing
FROM discharges GROUP BY company, monitor_id"""

DAILY_DISCHARGE_MINUTES_SQL = f"{_W}\nSELECT company, monitor_id, day, minutes, n_started FROM daily"

COMPANY_DAILY_SUMMARY_SQL = f"""{_W}
SELECT company, day, count(*) FILTER (WHERE minutes > 0) AS n_monitors, sum(minutes) / 60 AS total_hours,
       CAST(sum(n_started) AS BIGINT) AS n_started
FROM daily GROUP BY company, day"""

CUMULATIVE_DISCHARGE_HOURS_SQL = f"""{_W}
SELECT company, monitor_id, start_seq,
  row_number() OVER w AS event_no,
  sum(duration_min / 60) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_hours
FROM discharges WINDOW w AS (PARTITION BY company, monitor_id ORDER BY start_ts, start_seq)"""

DISCHARGE_GAP_STATS_SQL = f"""{_W}
SELECT company, monitor_id, count(*) AS n_gaps, min(g) AS min_gap_h, avg(g) AS mean_gap_h FROM (
  SELECT company, monitor_id,
    (epoch_us(lead(start_ts) OVER (PARTITION BY company, monitor_id ORDER BY start_ts, start_seq)) - epoch_us(stop_ts)) / 3.6e9 AS g
  FROM discharges) WHERE g IS NOT NULL GROUP BY company, monitor_id"""

TOP_DISCHARGING_MONITORS_SQL = f"""{_W}
SELECT company, CAST(rk AS INTEGER) AS rank, monitor_id, minutes FROM (
  SELECT company, monitor_id, minutes,
         row_number() OVER (PARTITION BY company ORDER BY minutes DESC, monitor_id) AS rk
  FROM (
    SELECT company, monitor_id,
      sum(greatest(least(epoch_us(coalesce(stop_ts, {AS_OF_SQL})), epoch_us({AS_OF_SQL}))
                   - greatest(epoch_us(start_ts), epoch_us({AS_OF_SQL} - INTERVAL 30 DAYS)), 0)) / 6e7 AS minutes
    FROM discharges GROUP BY company, monitor_id)
  WHERE minutes > 0)
WHERE rk <= 10"""

MONITOR_OFFLINE_SHARE_SQL = f"""{_W},
clipped AS (
  SELECT company, monitor_id, kind,
    greatest(least(epoch_us(coalesce(stop_ts, {AS_OF_SQL})), epoch_us({AS_OF_SQL}))
             - greatest(epoch_us(start_ts), epoch_us(TIMESTAMPTZ '2023-07-01 00:00:00+00')), 0) / 6e7 AS m
  FROM tagged
)
SELECT company, monitor_id,
  sum(CASE WHEN kind = 'offline' THEN m ELSE 0 END) AS offline_min,
  sum(CASE WHEN kind = 'discharge' THEN m ELSE 0 END) AS discharge_min,
  sum(CASE WHEN kind = 'offline' THEN m ELSE 0 END)
    / ((epoch_us({AS_OF_SQL}) - epoch_us(TIMESTAMPTZ '2023-07-01 00:00:00+00')) / 6e7) AS offline_share,
  sum(CASE WHEN kind = 'discharge' THEN m ELSE 0 END)
    / ((epoch_us({AS_OF_SQL}) - epoch_us(TIMESTAMPTZ '2023-07-01 00:00:00+00')) / 6e7) AS discharge_share
FROM clipped GROUP BY company, monitor_id"""

ROLLING_30D_SPILL_COUNT_SQL = f"""{_W},
starts AS (
  SELECT company, monitor_id, CAST(floor(epoch_us(start_ts) / 86400e6) AS BIGINT) AS dn, count(*) AS n,
         sum(duration_min) AS m
  FROM discharges GROUP BY ALL
),
grid AS (
  SELECT company, monitor_id, unnest(generate_series(min(dn), CAST(floor(epoch_us({AS_OF_SQL}) / 86400e6) AS BIGINT) - 1)) AS dn
  FROM starts GROUP BY company, monitor_id
)
SELECT g.company, g.monitor_id, DATE '1970-01-01' + CAST(g.dn AS INTEGER) AS day,
       CAST(coalesce(sum(s.n), 0) AS BIGINT) AS n_30d, coalesce(sum(s.m), 0.0) AS minutes_30d
FROM grid g LEFT JOIN starts s
  ON s.company = g.company AND s.monitor_id = g.monitor_id AND s.dn BETWEEN g.dn - 29 AND g.dn
GROUP BY g.company, g.monitor_id, g.dn"""

SPILL_START_HOUR_PROFILE_SQL = f"""{_W},
hours AS (SELECT unnest(generate_series(0, 23)) AS hour),
p AS (SELECT company, epoch_us(start_ts) AS s, epoch_us(coalesce(stop_ts, {AS_OF_SQL})) AS e FROM discharges),
x AS (
  SELECT company, hour,
    CASE WHEN CAST(floor((s % 86400000000) / 3600000000) AS INTEGER) = hour THEN 1 ELSE 0 END AS st,
    (CAST(floor(e / 86400e6) AS BIGINT) * 3600000000
       + least(greatest(e - CAST(floor(e / 86400e6) AS BIGINT) * 86400000000 - hour * 3600000000, 0), 3600000000))
    - (CAST(floor(s / 86400e6) AS BIGINT) * 3600000000
       + least(greatest(s - CAST(floor(s / 86400e6) AS BIGINT) * 86400000000 - hour * 3600000000, 0), 3600000000)) AS ov
  FROM p, hours
)
SELECT company, CAST(hour AS INTEGER) AS hour, CAST(sum(st) AS BIGINT) AS n_started, sum(ov) / 3.6e9 AS hours_discharging
FROM x GROUP BY company, hour"""

CONCURRENT_DISCHARGES_PEAK_SQL = f"""{_W},
pieces AS (
  SELECT company, dn, greatest(s_us, dn * 86400000000) AS lo, least(e_us, (dn + 1) * 86400000000) AS hi
  FROM day_pieces
),
ev AS (
  SELECT company, dn, lo AS t, 1 AS delta FROM pieces WHERE hi > lo
  UNION ALL
  SELECT company, dn, hi AS t, -1 AS delta FROM pieces WHERE hi > lo
),
run AS (
  SELECT company, dn, t,
    sum(delta) OVER (PARTITION BY company, dn ORDER BY t, delta ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM ev
)
SELECT company, DATE '1970-01-01' + CAST(dn AS INTEGER) AS day, CAST(max(n) AS BIGINT) AS peak,
       make_timestamp(CAST(arg_min(t, (-n, t)) AS BIGINT)) AS peak_ts
FROM run GROUP BY company, dn"""

RECEIVING_WATER_SUMMARY_SQL = f"""WITH {CLEAN_STATUS_CTE.lstrip()},{ALERTS_CTE}
SELECT l.company,
  CASE WHEN l.receiving_water IS NULL OR regexp_replace(l.receiving_water, '^\\s+|\\s+$', '', 'g') = '' THEN 'unknown'
       ELSE regexp_replace(l.receiving_water, '^\\s+|\\s+$', '', 'g') END AS receiving_water,
  count(*) AS n_monitors, CAST(coalesce(sum(d.n), 0) AS BIGINT) AS n_events, coalesce(sum(d.h), 0.0) AS total_hours
FROM latest l LEFT JOIN (
  SELECT company, monitor_id, count(*) AS n, sum(duration_min) / 60 AS h FROM discharges GROUP BY ALL
) d USING (company, monitor_id)
GROUP BY ALL"""

LATE_ALERT_REPORT_SQL = f"""{_W}
SELECT company, DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400e6) AS INTEGER) AS day,
  count(*) AS n_alerts,
  count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(ts) > 3600000000) AS n_late,
  max(epoch_us(received_ts) - epoch_us(ts)) / 3.6e9 AS max_delay_h,
  count(*) FILTER (WHERE ts <= {AS_OF_SQL} AND received_ts > {AS_OF_SQL}) AS n_after_as_of
FROM first_delivery GROUP BY ALL"""

ALERT_QUALITY_REPORT_SQL = f"""{_W},
counts AS (
  SELECT company, monitor_id, count(*) AS n_rows, count(DISTINCT seq) AS n_alerts FROM edm_alerts GROUP BY ALL
),
rej AS (SELECT company, monitor_id, count(*) AS n_rejected FROM rejected GROUP BY ALL),
rep AS (
  SELECT company, monitor_id,
    count(*) FILTER (WHERE alert = 'start' AND prev_state = 'discharging') AS n_repeat_start,
    count(*) FILTER (WHERE alert = 'stop' AND prev_state = 'dry') AS n_stray_stop,
    count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(ts) > 3600000000) AS n_late
  FROM replayed GROUP BY ALL
)
SELECT c.company, c.monitor_id, c.n_rows, c.n_alerts, c.n_rows - c.n_alerts AS n_redelivered,
  coalesce(r.n_rejected, 0) AS n_rejected, coalesce(p.n_repeat_start, 0) AS n_repeat_start,
  coalesce(p.n_stray_stop, 0) AS n_stray_stop, coalesce(p.n_late, 0) AS n_late
FROM counts c LEFT JOIN rej r USING (company, monitor_id) LEFT JOIN rep p USING (company, monitor_id)"""

APPROX_DAILY_SPILLING_MONITORS_SQL = f"""{_W}
SELECT company, DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400e6) AS INTEGER) AS day,
  count(DISTINCT monitor_id) AS n_monitors, count(*) AS n_alerts
FROM clean_alerts WHERE alert = 'start' GROUP BY ALL"""

STATUS_ALERT_AGREEMENT_SQL = f"""WITH {CLEAN_STATUS_CTE.lstrip()},{ALERTS_CTE}
SELECT l.company, l.monitor_id, l.snapshot_ts, l.state AS feed_state,
  coalesce((SELECT arg_max(r.state, (r.ts, r.seq)) FROM replayed r
            WHERE r.company = l.company AND r.monitor_id = l.monitor_id AND r.ts <= l.snapshot_ts), 'dry') AS alert_state,
  l.state = coalesce((SELECT arg_max(r.state, (r.ts, r.seq)) FROM replayed r
            WHERE r.company = l.company AND r.monitor_id = l.monitor_id AND r.ts <= l.snapshot_ts), 'dry') AS agree
FROM latest l"""

STATUS_FEED_INGEST_SQL = f"WITH {CLEAN_STATUS_CTE.lstrip()}\nSELECT * FROM clean_status"

CURRENT_STATE_UPSERT_SQL = f"""WITH {CLEAN_STATUS_CTE.lstrip()}
SELECT company, monitor_id, max(snapshot_ts) AS snapshot_ts, arg_max({{'s': state, 'x': x, 'y': y}}, snapshot_ts).s AS state,
  arg_max({{'s': state, 'x': x, 'y': y}}, snapshot_ts).x AS x, arg_max({{'s': state, 'x': x, 'y': y}}, snapshot_ts).y AS y,
  count(*) AS n_polls, min(snapshot_ts) AS first_seen_ts
FROM clean_status GROUP BY company, monitor_id"""

STATUS_STATE_CHANGES_SQL = f"""WITH {CLEAN_STATUS_CTE.lstrip()}
SELECT company, monitor_id, snapshot_ts, prev_state, state FROM (
  SELECT *, lag(state) OVER (PARTITION BY company, monitor_id ORDER BY snapshot_ts) AS prev_state,
         row_number() OVER (PARTITION BY company, monitor_id ORDER BY snapshot_ts) AS rn
  FROM clean_status)
WHERE rn = 1 OR state <> prev_state"""

SITE_ATTRIBUTE_HISTORY_SQL = f"""WITH {CLEAN_STATUS_CTE.lstrip()},
marked AS (
  SELECT *,
    row_number() OVER w = 1
    OR site_name IS DISTINCT FROM lag(site_name) OVER w OR permit_no IS DISTINCT FROM lag(permit_no) OVER w
    OR x IS DISTINCT FROM lag(x) OVER w OR y IS DISTINCT FROM lag(y) OVER w
    OR receiving_water IS DISTINCT FROM lag(receiving_water) OVER w AS is_new
  FROM clean_status WINDOW w AS (PARTITION BY company, monitor_id ORDER BY snapshot_ts)
)
SELECT company, monitor_id, snapshot_ts AS valid_from,
  lead(snapshot_ts) OVER (PARTITION BY company, monitor_id ORDER BY snapshot_ts) AS valid_to,
  site_name, permit_no, x, y, receiving_water
FROM marked WHERE is_new"""

FEED_POLL_COVERAGE_SQL = """SELECT p.company, p.snapshot_ts, p.n_rows, p.n_reported, k.known - p.n_reported AS n_missing,
  p.n_rows - p.n_reported AS n_repeated
FROM (SELECT company, snapshot_ts, count(*) AS n_rows, count(DISTINCT monitor_id) AS n_reported
      FROM edm_status GROUP BY ALL) p
JOIN (SELECT company, count(DISTINCT monitor_id) AS known FROM edm_status GROUP BY ALL) k USING (company)"""

SILENT_MONITOR_ALARM_SQL = f"""WITH polls AS (
  SELECT company, snapshot_ts, row_number() OVER (PARTITION BY company ORDER BY snapshot_ts DESC) AS rk
  FROM (SELECT DISTINCT company, snapshot_ts FROM edm_status WHERE snapshot_ts <= {AS_OF_SQL})
),
last AS (
  SELECT company, monitor_id, max(snapshot_ts) AS last_seen_ts FROM edm_status
  WHERE snapshot_ts <= {AS_OF_SQL} GROUP BY ALL
)
SELECT l.company, l.monitor_id, l.last_seen_ts, p.rk - 1 AS missed
FROM last l JOIN polls p ON p.company = l.company AND p.snapshot_ts = l.last_seen_ts
WHERE p.rk - 1 >= 4"""

MONITOR_REGISTRY_SQL = f"""WITH {CLEAN_STATUS_CTE.lstrip()},
keys AS (SELECT DISTINCT company, monitor_id FROM edm_status UNION SELECT DISTINCT company, monitor_id FROM edm_alerts),
attrs AS (
  SELECT company, monitor_id, a.permit_no, a.site_name, a.x, a.y, a.receiving_water FROM (
    SELECT company, monitor_id,
      arg_max({{'permit_no': permit_no, 'site_name': site_name, 'x': x, 'y': y, 'receiving_water': receiving_water}},
              snapshot_ts) AS a
    FROM clean_status GROUP BY ALL)
),
polls AS (SELECT company, monitor_id, count(DISTINCT snapshot_ts) AS n_polls, min(snapshot_ts) AS p0, max(snapshot_ts) AS p1
          FROM edm_status GROUP BY ALL),
al AS (SELECT company, monitor_id, count(DISTINCT seq) AS n_alerts, min(ts) AS a0, max(ts) AS a1 FROM edm_alerts GROUP BY ALL)
SELECT k.company, k.monitor_id, a.permit_no, a.site_name, a.x, a.y, a.receiving_water,
  least(p.p0, l.a0) AS first_seen_ts, greatest(p.p1, l.a1) AS last_seen_ts,
  coalesce(p.n_polls, 0) AS n_polls, coalesce(l.n_alerts, 0) AS n_alerts
FROM keys k LEFT JOIN attrs a USING (company, monitor_id) LEFT JOIN polls p USING (company, monitor_id)
LEFT JOIN al l USING (company, monitor_id)"""

STREAM_STATUS_INGEST_SQL = f"""WITH {CLEAN_STATUS_CTE.lstrip()}
SELECT company, monitor_id, snapshot_ts, site_name, x, y, state, last_stop_ts FROM clean_status"""

STREAM_ALERT_INGEST_SQL = f"""{_W}
SELECT company, monitor_id, seq, ts, alert, received_ts FROM clean_alerts"""

LIVE_DISCHARGING_COUNT_SQL = f"""WITH {CLEAN_STATUS_CTE.lstrip()},
newest AS (SELECT company, max(snapshot_ts) AS snapshot_ts FROM clean_status GROUP BY company)
SELECT c.company, c.snapshot_ts,
  count(DISTINCT monitor_id) FILTER (WHERE state = 'discharging') AS n_discharging,
  count(DISTINCT monitor_id) FILTER (WHERE state = 'dry') AS n_dry,
  count(DISTINCT monitor_id) FILTER (WHERE state = 'offline') AS n_offline,
  count(DISTINCT monitor_id) FILTER (WHERE state = 'unknown') AS n_unknown
FROM clean_status c JOIN newest n USING (company, snapshot_ts) GROUP BY c.company, c.snapshot_ts"""

REPORTING_GAPS_SQL = f"""WITH due AS (
  SELECT company, due_ts, row_number() OVER (PARTITION BY company ORDER BY due_ts) AS n
  FROM (SELECT DISTINCT company, due_ts FROM feed_polls WHERE due_ts <= {AS_OF_SQL})
),
answered AS (
  SELECT company, monitor_id, snapshot_ts,
    (SELECT min(due_ts) FROM due d WHERE d.company = s.company AND d.due_ts >= s.snapshot_ts) AS due_ts
  FROM (SELECT DISTINCT company, monitor_id, snapshot_ts FROM edm_status) s
),
missed AS (
  SELECT m.company, m.monitor_id, d.due_ts, d.n,
    NOT EXISTS (SELECT 1 FROM answered a WHERE a.company = d.company AND a.due_ts = d.due_ts) AS silent
  FROM (SELECT DISTINCT company, monitor_id FROM edm_status) m JOIN due d USING (company)
  WHERE NOT EXISTS (SELECT 1 FROM answered a
    WHERE a.company = d.company AND a.due_ts = d.due_ts AND a.monitor_id IS NOT DISTINCT FROM m.monitor_id)
)
SELECT company, monitor_id, min(due_ts) AS gap_start_ts, max(due_ts) AS gap_end_ts,
  count(*) AS n_missed, count(*) FILTER (WHERE silent) AS n_feed_silent
FROM (SELECT *, n - row_number() OVER (PARTITION BY company, monitor_id ORDER BY n) AS run FROM missed)
GROUP BY company, monitor_id, run"""


MONITOR_STATE_TIMELINE_SQL = f"""WITH {CLEAN_STATUS_CTE.lstrip()},{ALERTS_CTE},
beside AS (
  SELECT s.company, s.monitor_id, s.snapshot_ts, s.state AS feed_state,
    coalesce(arg_max(r.state, (r.ts, r.seq)), 'dry') AS alert_state, max(r.ts) FILTER (WHERE r.state <> r.prev_state) AS alert_since_ts
  FROM clean_status s LEFT JOIN replayed r ON r.company = s.company AND r.monitor_id = s.monitor_id AND r.ts <= s.snapshot_ts
  WHERE s.snapshot_ts <= {AS_OF_SQL} GROUP BY ALL
)
SELECT *, feed_state = alert_state AS agree,
  CASE WHEN feed_state = alert_state THEN 0.0 WHEN feed_state <> 'unknown' THEN (epoch_us(snapshot_ts) - epoch_us(alert_since_ts)) / 6e7 END AS behind_min
FROM beside"""

# Walks from block to block, one step a round.
ANNUAL_SPILL_RETURN_SQL = f"""WITH RECURSIVE {ALERTS_CTE.lstrip()},
runs AS (
  SELECT company, monitor_id, epoch_us(start_ts) AS t0, epoch_us(coalesce(stop_ts, {AS_OF_SQL})) AS t1
  FROM discharges WHERE coalesce(stop_ts, {AS_OF_SQL}) > start_ts
),
blocks(company, monitor_id, b0, b1) AS (
  SELECT company, monitor_id, min(t0), min(t0) + 43200000000 FROM runs GROUP BY ALL
  UNION ALL
  SELECT company, monitor_id, CASE WHEN nxt < b1 + 86400000000 THEN b1 ELSE nxt END,
    CASE WHEN nxt < b1 + 86400000000 THEN b1 + 86400000000 ELSE nxt + 43200000000 END
  FROM (SELECT b.company, b.monitor_id, b.b1, min(r.t0) AS nxt
        FROM blocks b JOIN runs r ON r.company = b.company AND r.monitor_id = b.monitor_id AND r.t1 > b.b1
        GROUP BY b.company, b.monitor_id, b.b1)
),
spills AS (SELECT company, monitor_id, year(make_timestamp(b0)) AS year, count(*) AS n_spills FROM blocks GROUP BY ALL),
hours AS (
  SELECT company, monitor_id, y AS year,
    sum(least(t1, epoch_us(make_timestamp(y + 1, 1, 1, 0, 0, 0))) - greatest(t0, epoch_us(make_timestamp(y, 1, 1, 0, 0, 0)))) / 3.6e9 AS discharge_hours
  FROM runs, LATERAL (SELECT unnest(generate_series(year(make_timestamp(t0)), year(make_timestamp(t1 - 1)))) AS y) GROUP BY ALL
)
SELECT company, monitor_id, year, coalesce(n_spills, 0) AS n_spills, coalesce(discharge_hours, 0) AS discharge_hours
FROM spills FULL JOIN hours USING (company, monitor_id, year)"""

# Replays all alerts received by each day's end, once for every day.
DISCHARGE_RESTATEMENT_SQL = f"""WITH {ALERTS_CTE.lstrip()},
ends AS (
  SELECT unnest(generate_series((SELECT min(CAST(floor(epoch_us(ts) / 86400e6) AS BIGINT)) FROM clean_alerts),
                                CAST(epoch_us({AS_OF_SQL}) // 86400000000 - 1 AS BIGINT))) AS dn
),
known AS (
  SELECT e.dn, a.company, a.monitor_id, epoch_us(a.ts) AS t0, a.alert,
    coalesce(lead(epoch_us(a.ts)) OVER (PARTITION BY e.dn, a.company, a.monitor_id ORDER BY a.ts, a.seq), (e.dn + 1) * 86400000000) AS t1
  FROM ends e JOIN clean_alerts a ON epoch_us(a.received_ts) <= (e.dn + 1) * 86400000000 AND epoch_us(a.ts) <= (e.dn + 1) * 86400000000
),
first_known AS (
  SELECT company, DATE '1970-01-01' + CAST(dn AS INTEGER) AS day, sum(greatest(t1 - greatest(t0, dn * 86400000000), 0)) / 3.6e9 AS first_hours
  FROM known WHERE alert = 'start' GROUP BY ALL
),
final AS (
  SELECT company, day, sum(minutes) / 60 AS final_hours FROM daily WHERE day + 1 <= CAST({AS_OF_SQL} AS DATE) GROUP BY ALL
)
SELECT company, day, coalesce(first_hours, 0) AS first_hours, coalesce(final_hours, 0) AS final_hours
FROM first_known FULL JOIN final USING (company, day) WHERE coalesce(first_hours, 0) > 0 OR coalesce(final_hours, 0) > 0"""
