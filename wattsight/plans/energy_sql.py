"""What the energy reports return, stated as DuckDB SQL over the stored tables.

Each constant states what the job of the same name returns, written
independently of the Spark plan, and the tests compare the two.  Tables are
visible under their stored names (``energy_usage``, ``detail_targets``, ...).
"""

from wattsight.functions.rounding import half_even_sql as _r

ENERGY_SUMMARY_SQL = f"""
SELECT facility_id,
       {_r('avg(power_consumption)', 2)} AS average_consumption,
       {_r('max(power_consumption)', 2)} AS peak_consumption,
       {_r('min(power_consumption)', 2)} AS lowest_consumption,
       arg_max(timestamp, (power_consumption, -record_id))
         FILTER (WHERE power_consumption IS NOT NULL) AS peak_timestamp
FROM energy_usage GROUP BY facility_id
"""

HOURLY_PROFILE_SQL = f"""
SELECT facility_id, CAST(hour(timestamp) AS INTEGER) AS hour,
       {_r('avg(power_consumption)', 2)} AS avg_consumption
FROM energy_usage GROUP BY 1, 2
"""

WEEKEND_PROFILE_SQL = f"""
SELECT facility_id, isodow(timestamp) >= 6 AS is_weekend,
       {_r('avg(power_consumption)', 2)} AS avg_consumption
FROM energy_usage GROUP BY 1, 2
"""

DAY_OF_WEEK_PROFILE_SQL = f"""
WITH days AS (
  SELECT i AS day_index,
         ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][i + 1]
           AS day_of_week
  FROM range(7) t(i)),
f AS (SELECT DISTINCT facility_id FROM energy_usage),
m AS (SELECT facility_id, isodow(timestamp) - 1 AS day_index,
             avg(power_consumption) AS a
      FROM energy_usage GROUP BY 1, 2)
SELECT f.facility_id, CAST(d.day_index AS INTEGER) AS day_index, d.day_of_week,
       {_r('m.a', 2)} AS avg_consumption
FROM f CROSS JOIN days d
LEFT JOIN m ON m.facility_id = f.facility_id AND m.day_index = d.day_index
"""

MONTHLY_TREND_SQL = f"""
SELECT facility_id, CAST(month(timestamp) AS INTEGER) AS month_num,
       strftime(min(timestamp), '%b') AS month,
       {_r('avg(power_consumption)', 2)} AS avg_consumption,
       {_r('avg(outdoor_temp)', 2)} AS avg_temp
FROM energy_usage GROUP BY 1, 2
"""

TEMPERATURE_CORRELATION_SQL = f"""
WITH s AS (
  SELECT facility_id,
         regr_sxy(power_consumption, outdoor_temp) AS sxy,
         regr_sxx(power_consumption, outdoor_temp) AS sxx,
         regr_syy(power_consumption, outdoor_temp) AS syy,
         count(*) FILTER (WHERE power_consumption IS NOT NULL
                            AND outdoor_temp IS NOT NULL) AS pair_count
  FROM energy_usage GROUP BY facility_id)
SELECT facility_id,
       CASE WHEN sxx > 0 AND syy > 0 THEN {_r('sxy / sqrt(sxx * syy)', 3)} END
         AS correlation_coefficient,
       CAST(pair_count AS BIGINT) AS pair_count
FROM s
"""

TEMPERATURE_BAND_PROFILE_SQL = f"""
WITH b AS (
  SELECT facility_id, power_consumption,
         CASE WHEN outdoor_temp > -10 AND outdoor_temp <= 0 THEN 1
              WHEN outdoor_temp > 0 AND outdoor_temp <= 10 THEN 2
              WHEN outdoor_temp > 10 AND outdoor_temp <= 20 THEN 3
              WHEN outdoor_temp > 20 AND outdoor_temp <= 30 THEN 4
              WHEN outdoor_temp > 30 AND outdoor_temp <= 45 THEN 5 END AS band_order
  FROM energy_usage)
SELECT facility_id, CAST(band_order AS INTEGER) AS band_order,
       ['<0°C', '0-10°C', '10-20°C', '20-30°C', '30°C+'][band_order] AS temp_range,
       {_r('avg(power_consumption)', 2)} AS avg_consumption
FROM b WHERE band_order IS NOT NULL GROUP BY facility_id, band_order
"""

_Z = """
stats AS (
  SELECT facility_id, count(*) AS readings, avg(power_consumption) AS mean,
         stddev_samp(power_consumption) AS sd
  FROM energy_usage GROUP BY facility_id),
z AS (
  SELECT e.*, s.readings, s.mean,
         CASE WHEN s.sd > 0 THEN (e.power_consumption - s.mean) / s.sd END AS z_score
  FROM energy_usage e JOIN stats s USING (facility_id))
"""

ZSCORE_ANOMALIES_SQL = f"""
WITH {_Z}
SELECT record_id, facility_id, timestamp, power_consumption, z_score,
       CASE WHEN z_score > 0 THEN 'spike' ELSE 'drop' END AS type
FROM z WHERE abs(z_score) > 2.0
"""

ANOMALY_TOTALS_SQL = f"""
WITH {_Z}
SELECT facility_id, CAST(count(*) FILTER (WHERE abs(z_score) > 2.0) AS BIGINT)
         AS total_anomalies,
       2.0::DOUBLE AS threshold_used,
       {_r('count(*) FILTER (WHERE abs(z_score) > 2.0) / count(*) * 100.0', 2)}
         AS anomaly_pct
FROM z GROUP BY facility_id
"""

IDLE_WASTE_SQL = f"""
WITH {_Z}
SELECT facility_id,
       CAST(count(*) FILTER (WHERE occupancy = 0 AND power_consumption > mean) AS BIGINT)
         AS idle_count,
       {_r('count(*) FILTER (WHERE occupancy = 0 AND power_consumption > mean) / count(*) * 100.0', 1)}
         AS idle_pct
FROM z GROUP BY facility_id
"""

LOAD_GAUGES_SQL = f"""
WITH g AS (
  SELECT facility_id,
         {_r('avg(power_consumption)', 2)} AS a,
         {_r('max(power_consumption)', 2)} AS pk,
         {_r('avg(power_consumption) FILTER (WHERE isodow(timestamp) < 6)', 2)} AS wd,
         {_r('avg(power_consumption) FILTER (WHERE isodow(timestamp) >= 6)', 2)} AS we
  FROM energy_usage GROUP BY facility_id)
SELECT facility_id,
       CASE WHEN pk IS NULL OR pk = 0 THEN NULL ELSE least(a / pk * 100.0, 100.0) END
         AS load_factor,
       CASE WHEN wd IS NULL OR wd = 0 OR we IS NULL OR we = 0 THEN 0
            ELSE CAST(least(100, floor(we / wd * 100.0 + 0.5)) AS INTEGER) END
         AS weekend_ratio
FROM g
"""

TOP_ANOMALIES_SQL = f"""
WITH {_Z},
a AS (
  SELECT *, CASE WHEN z_score > 0 THEN 'spike' ELSE 'drop' END AS type
  FROM z WHERE abs(z_score) > 2.0),
r AS (
  SELECT *, row_number() OVER (PARTITION BY facility_id, type
                               ORDER BY abs(z_score) DESC, record_id) AS rk
  FROM a)
SELECT facility_id,
       CAST(row_number() OVER (PARTITION BY facility_id ORDER BY timestamp, record_id)
            AS INTEGER) AS position,
       record_id, timestamp,
       {_r('power_consumption', 2)} AS power_consumption,
       {_r('z_score', 2)} AS z_score, type
FROM r WHERE rk <= 15
"""

FILTER_ANOMALIES_SQL = f"""
SELECT * FROM ({TOP_ANOMALIES_SQL}) t
WHERE type = 'drop'
  AND contains(lower(CASE WHEN microsecond(timestamp) % 1000000 <> 0
                          THEN strftime(timestamp, '%Y-%m-%d %H:%M:%S.%f')
                          ELSE strftime(timestamp, '%Y-%m-%d %H:%M:%S') END), '2024-0')
"""

ANOMALY_DETAIL_SQL = f"""
WITH stats AS (
  SELECT facility_id, avg(power_consumption) AS mean, stddev_samp(power_consumption) AS sd
  FROM energy_usage GROUP BY facility_id),
t AS (SELECT DISTINCT facility_id, timestamp FROM detail_targets),
m AS (
  SELECT t.facility_id, t.timestamp,
         arg_min(e.record_id, e.record_id) AS record_id
  FROM t JOIN energy_usage e USING (facility_id, timestamp)
  GROUP BY 1, 2),
j AS (
  SELECT t.facility_id, t.timestamp, m.record_id IS NOT NULL AS found, m.record_id,
         e.power_consumption AS p, e.outdoor_temp, e.occupancy, s.mean, s.sd
  FROM t LEFT JOIN m USING (facility_id, timestamp)
  LEFT JOIN energy_usage e ON e.record_id = m.record_id
  LEFT JOIN stats s ON s.facility_id = t.facility_id)
SELECT facility_id, timestamp, found, record_id,
       {_r('p', 2)} AS power_consumption,
       {_r('outdoor_temp', 2)} AS outdoor_temp,
       occupancy,
       CASE WHEN found THEN CAST(hour(timestamp) AS INTEGER) END AS hour,
       CASE WHEN found THEN strftime(timestamp, '%A') END AS day_of_week,
       {_r('CASE WHEN sd > 0 THEN (p - mean) / sd END', 2)} AS z_score,
       CASE WHEN found THEN CASE WHEN sd > 0 AND (p - mean) / sd > 0 THEN 'spike'
                                 ELSE 'drop' END END AS type,
       {_r('CASE WHEN mean <> 0 THEN (p - mean) / mean * 100.0 END', 1)}
         AS deviation_from_mean_pct
FROM j
"""

ANOMALY_CONTEXT_SQL = f"""
WITH t AS (
  SELECT DISTINCT d.facility_id, d.timestamp AS target_timestamp
  FROM detail_targets d
  WHERE EXISTS (SELECT 1 FROM energy_usage e
                WHERE e.facility_id = d.facility_id AND e.timestamp = d.timestamp))
SELECT t.facility_id, t.target_timestamp, e.record_id, e.timestamp,
       {_r('e.power_consumption', 2)} AS power_consumption,
       e.timestamp = t.target_timestamp AS is_target
FROM t JOIN energy_usage e
  ON e.facility_id = t.facility_id
 AND e.timestamp BETWEEN t.target_timestamp - INTERVAL 2 HOUR
                     AND t.target_timestamp + INTERVAL 2 HOUR
"""

RECENT_ENERGY_READINGS_SQL = """
SELECT * FROM (
  SELECT facility_id,
         CAST(row_number() OVER (PARTITION BY facility_id
                                 ORDER BY timestamp DESC, record_id DESC) AS INTEGER)
           AS position,
         record_id, timestamp, power_consumption, outdoor_temp, occupancy
  FROM energy_usage) r
WHERE position <= 20
"""

SCATTER_SAMPLE_SQL = """
SELECT facility_id, record_id, outdoor_temp, power_consumption FROM (
  SELECT *, row_number() OVER (PARTITION BY facility_id
                               ORDER BY md5('42:' || CAST(record_id AS VARCHAR)), record_id)
              AS rk
  FROM energy_usage) r
WHERE rk <= 500
"""

ENERGY_QUALITY_AUDIT_SQL = """
SELECT facility_id, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE power_consumption IS NULL) AS BIGINT) AS null_power,
       CAST(count(*) FILTER (WHERE outdoor_temp IS NULL) AS BIGINT) AS null_temp,
       CAST(count(*) FILTER (WHERE occupancy IS NULL) AS BIGINT) AS null_occupancy,
       CAST(count(*) - count(DISTINCT timestamp) AS BIGINT) AS duplicate_timestamp_rows,
       CAST(count(*) FILTER (WHERE minute(timestamp) % 15 <> 0
                               OR microsecond(timestamp) <> 0) AS BIGINT) AS off_grid_rows
FROM energy_usage GROUP BY facility_id
"""

FACILITY_ENERGY_SCORECARD_SQL = f"""
WITH {_Z},
g AS (
  SELECT facility_id, count(*) AS readings,
         {_r('avg(power_consumption)', 2)} AS average_consumption,
         {_r('max(power_consumption)', 2)} AS peak_consumption,
         {_r('avg(power_consumption) FILTER (WHERE isodow(timestamp) < 6)', 2)} AS weekday_avg,
         {_r('avg(power_consumption) FILTER (WHERE isodow(timestamp) >= 6)', 2)} AS weekend_avg,
         regr_sxy(power_consumption, outdoor_temp) AS sxy,
         regr_sxx(power_consumption, outdoor_temp) AS sxx,
         regr_syy(power_consumption, outdoor_temp) AS syy,
         {_r('count(*) FILTER (WHERE abs(z_score) > 2.0) / count(*) * 100.0', 2)} AS anomaly_pct,
         {_r('count(*) FILTER (WHERE occupancy = 0 AND power_consumption > mean) / count(*) * 100.0', 1)}
           AS idle_pct
  FROM z GROUP BY facility_id)
SELECT f.facility_id, f.facility_name, f.facility_type,
       CAST(coalesce(g.readings, 0) AS BIGINT) AS readings,
       g.average_consumption, g.peak_consumption, g.weekday_avg, g.weekend_avg,
       CASE WHEN g.sxx > 0 AND g.syy > 0 THEN {_r('g.sxy / sqrt(g.sxx * g.syy)', 3)} END
         AS correlation_coefficient,
       g.anomaly_pct, g.idle_pct
FROM facilities f LEFT JOIN g USING (facility_id)
"""

# The rule reports without their free-text message column.

_WEEK = f"""
week AS (
  SELECT facility_id,
         count(*) FILTER (WHERE isodow(timestamp) < 6) AS wd_rows,
         count(*) FILTER (WHERE isodow(timestamp) >= 6) AS we_rows,
         {_r('avg(power_consumption) FILTER (WHERE isodow(timestamp) < 6)', 2)} AS wd,
         {_r('avg(power_consumption) FILTER (WHERE isodow(timestamp) >= 6)', 2)} AS we
  FROM energy_usage GROUP BY facility_id)
"""

RULE_WEEKEND_LOAD_SQL = f"""
WITH {_WEEK},
v AS (SELECT facility_id, CASE WHEN we_rows > 0 THEN we ELSE 0.0 END AS value,
             CASE WHEN wd_rows > 0 THEN wd ELSE 0.0 END AS baseline FROM week)
SELECT facility_id, 1 AS rule_no, 'weekend_load' AS code, value, baseline
FROM v WHERE value >= baseline * 0.8
"""

RULE_PEAK_HOUR_SQL = f"""
WITH h AS ({HOURLY_PROFILE_SQL})
SELECT facility_id, 2 AS rule_no, 'peak_hour' AS code,
       arg_max(hour, (avg_consumption, -hour)) AS peak_hour, max(avg_consumption) AS value
FROM h WHERE avg_consumption IS NOT NULL GROUP BY facility_id
"""

RULE_IDLE_WASTE_SQL = f"""
SELECT facility_id, 3 AS rule_no, 'idle_waste' AS code, idle_pct AS value, idle_count AS count
FROM ({IDLE_WASTE_SQL}) i WHERE idle_count > 0
"""

RULE_TEMPERATURE_DRIVER_SQL = f"""
SELECT facility_id, 4 AS rule_no,
       CASE WHEN correlation_coefficient > 0.4 THEN 'cooling_load' ELSE 'heating_load' END
         AS code,
       correlation_coefficient AS value
FROM ({TEMPERATURE_CORRELATION_SQL}) c
WHERE correlation_coefficient > 0.4 OR correlation_coefficient < -0.4
"""

RULE_WORST_DAY_SQL = f"""
WITH d AS ({DAY_OF_WEEK_PROFILE_SQL}),
m AS (SELECT facility_id,
             arg_max(day_of_week, (avg_consumption, -day_index)) AS worst_day,
             arg_min(day_of_week, (avg_consumption, day_index)) AS best_day,
             max(avg_consumption) AS value, min(avg_consumption) AS baseline
      FROM d WHERE avg_consumption IS NOT NULL GROUP BY facility_id)
SELECT facility_id, 5 AS rule_no, 'worst_day' AS code, worst_day, best_day, value, baseline
FROM m WHERE value > baseline * 1.15
"""

RULE_ANOMALY_RATE_SQL = f"""
WITH t AS ({ANOMALY_TOTALS_SQL}),
s AS (SELECT facility_id, count(*) FILTER (WHERE type = 'spike') AS spikes
      FROM ({TOP_ANOMALIES_SQL}) x GROUP BY facility_id)
SELECT t.facility_id, 6 AS rule_no, 'anomaly_rate' AS code,
       CAST(t.total_anomalies AS DOUBLE) AS value, t.anomaly_pct AS baseline,
       CAST(coalesce(s.spikes, 0) AS INTEGER) AS listed_spikes
FROM t LEFT JOIN s USING (facility_id) WHERE t.total_anomalies > 0
"""

ENERGY_RECOMMENDATIONS_SQL = f"""
WITH u AS (
  SELECT facility_id, rule_no, code, NULL::VARCHAR AS subject, value, baseline
  FROM ({RULE_WEEKEND_LOAD_SQL}) r1
  UNION ALL
  SELECT facility_id, rule_no, code, CAST(peak_hour AS VARCHAR) || ':00', value, NULL::DOUBLE
  FROM ({RULE_PEAK_HOUR_SQL}) r2
  UNION ALL
  SELECT facility_id, rule_no, code, NULL, value, NULL FROM ({RULE_IDLE_WASTE_SQL}) r3
  UNION ALL
  SELECT facility_id, rule_no, code, NULL, value, NULL FROM ({RULE_TEMPERATURE_DRIVER_SQL}) r4
  UNION ALL
  SELECT facility_id, rule_no, code, worst_day, value, baseline FROM ({RULE_WORST_DAY_SQL}) r5
  UNION ALL
  SELECT facility_id, rule_no, code, NULL, value, baseline FROM ({RULE_ANOMALY_RATE_SQL}) r6)
SELECT facility_id,
       CAST(row_number() OVER (PARTITION BY facility_id ORDER BY rule_no) AS INTEGER)
         AS position,
       rule_no, code, subject, value, baseline
FROM u
"""

METER_OUTAGES_SQL = """
WITH covered AS (
  SELECT DISTINCT facility_id, time_bucket(INTERVAL 15 MINUTES, timestamp) AS quarter
  FROM energy_usage WHERE power_consumption IS NOT NULL AND NOT isnan(power_consumption)),
runs AS (
  SELECT *, lead(quarter) OVER (PARTITION BY facility_id ORDER BY quarter) AS following FROM covered)
SELECT facility_id, quarter + INTERVAL 15 MINUTES AS outage_start, following AS outage_end,
  date_diff('minute', quarter, following) // 15 - 1 AS missing_intervals
FROM runs WHERE following > quarter + INTERVAL 15 MINUTES
"""
