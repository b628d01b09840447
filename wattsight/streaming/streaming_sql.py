"""What the streaming ingest outputs hold, as DuckDB SQL.

New record ids are only promised to be unique, above the stored ids and in
arrival order, so the SQL of the two ingest outputs leaves ``record_id`` out.
"""

_ISO = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"

_READINGS = f"""
dedup AS (SELECT DISTINCT ON (request_id) * FROM reading_requests ORDER BY request_id),
parsed AS (
  SELECT *, CASE WHEN regexp_matches(timestamp, '{_ISO}') THEN TRY_CAST(
              regexp_extract(timestamp, '{_ISO}', 1) || ' ' || regexp_extract(timestamp, '{_ISO}', 2)
              || CASE WHEN regexp_extract(timestamp, '{_ISO}', 3) = '' THEN ':00'
                      ELSE regexp_extract(timestamp, '{_ISO}', 3) END AS TIMESTAMP) END AS ts
  FROM dedup),
judged AS (
  SELECT *, CASE WHEN facility_id IS NULL THEN 'missing_facility'
                 WHEN power_consumption IS NULL OR outdoor_temp IS NULL OR occupancy IS NULL
                   THEN 'missing_value'
                 WHEN ts IS NULL THEN 'bad_timestamp' END AS reason
  FROM parsed),
accepted AS (SELECT * FROM judged WHERE reason IS NULL)
"""

READING_STREAM_INGEST_SQL = f"""
WITH {_READINGS}
SELECT request_id, facility_id, ts AS timestamp, power_consumption, outdoor_temp, occupancy
FROM accepted
"""

REJECTED_READING_REQUESTS_SQL = f"""
WITH {_READINGS}
SELECT request_id, reason, timestamp AS raw_timestamp FROM judged WHERE reason IS NOT NULL
"""

STREAMING_ANOMALY_FLAGS_SQL = f"""
WITH {_READINGS},
stats AS (SELECT facility_id, avg(power_consumption) AS m, stddev_samp(power_consumption) AS sd
          FROM energy_usage GROUP BY facility_id),
z AS (SELECT a.request_id, a.facility_id, a.ts AS timestamp, a.power_consumption,
             CASE WHEN s.sd > 0 THEN (a.power_consumption - s.m) / s.sd END AS z_score
      FROM accepted a JOIN stats s USING (facility_id))
SELECT *, CASE WHEN z_score > 0 THEN 'spike' ELSE 'drop' END AS type
FROM z WHERE abs(z_score) > 2.0
"""

STREAMING_HOURLY_CONSUMPTION_SQL = f"""
WITH {_READINGS},
w AS (SELECT facility_id, date_trunc('hour', ts) AS window_start, power_consumption,
             received_at > date_trunc('hour', ts) + INTERVAL 3 HOUR AS late
      FROM accepted)
SELECT facility_id, window_start,
       CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS readings,
       avg(power_consumption) FILTER (WHERE NOT late) AS avg_consumption,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_dropped
FROM w GROUP BY facility_id, window_start
"""

_RECORDS = """
judged AS (
  SELECT r.*, CASE
      WHEN r.asset_id IS NULL OR r.asset_id NOT IN (SELECT asset_id FROM assets)
        THEN 'unknown_asset'
      WHEN product_id IS NULL OR air_temperature IS NULL OR process_temperature IS NULL
        OR rotational_speed IS NULL OR torque IS NULL OR tool_wear IS NULL
        OR machine_failure IS NULL THEN 'missing_value'
      WHEN product_type IS NULL OR product_type NOT IN ('L', 'M', 'H') THEN 'bad_product_type'
    END AS reason
  FROM record_requests r)
"""

RECORD_STREAM_INGEST_SQL = f"""
WITH {_RECORDS}
SELECT request_id, asset_id, product_id, product_type, air_temperature, process_temperature,
       rotational_speed, torque, tool_wear, machine_failure,
       CASE WHEN NOT machine_failure THEN NULL
            WHEN failure_type IS NULL OR failure_type = '' THEN 'Unspecified'
            ELSE failure_type END AS failure_type
FROM judged WHERE reason IS NULL
"""

REJECTED_RECORD_REQUESTS_SQL = f"""
WITH {_RECORDS}
SELECT request_id, reason, product_type FROM judged WHERE reason IS NOT NULL
"""
