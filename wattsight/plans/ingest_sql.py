"""What the load, export and delete jobs return, as DuckDB SQL."""

ENERGY_WORKBOOK_LOAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY source_file, row_num) AS BIGINT) AS record_id,
       facility_id, date AS timestamp,
       CASE WHEN isnan(power_consumption) THEN NULL ELSE power_consumption END
         AS power_consumption,
       CASE WHEN isnan(outdoor_temperature) THEN NULL ELSE outdoor_temperature END
         AS outdoor_temp,
       CASE WHEN isnan(occupancy) THEN NULL ELSE occupancy END AS occupancy
FROM energy_raw WHERE date IS NOT NULL
"""

SENSOR_FILE_LOAD_SQL = """
WITH n AS (
  SELECT s.*,
         row_number() OVER (ORDER BY facility_id NULLS FIRST, udi NULLS FIRST,
                            product_id NULLS FIRST, type NULLS FIRST,
                            air_temperature NULLS FIRST, process_temperature NULLS FIRST,
                            rotational_speed NULLS FIRST, torque NULLS FIRST,
                            tool_wear NULLS FIRST, machine_failure NULLS FIRST,
                            twf NULLS FIRST, hdf NULLS FIRST, pwf NULLS FIRST,
                            osf NULLS FIRST, rnf NULLS FIRST) AS record_id
  FROM sensor_raw s WHERE facility_id IN (SELECT facility_id FROM assets)),
p AS (SELECT *, record_id - min(record_id) OVER (PARTITION BY facility_id) AS i FROM n),
a AS (SELECT facility_id, asset_id,
             row_number() OVER (PARTITION BY facility_id ORDER BY asset_id) - 1 AS slot,
             count(*) OVER (PARTITION BY facility_id) AS n_assets
      FROM assets)
SELECT CAST(p.record_id AS BIGINT) AS record_id, a.asset_id, p.product_id,
       p.type AS product_type, p.air_temperature, p.process_temperature,
       CAST(p.rotational_speed AS DOUBLE) AS rotational_speed, p.torque,
       CAST(p.tool_wear AS DOUBLE) AS tool_wear, p.machine_failure = 1 AS machine_failure,
       CASE WHEN twf = 1 THEN 'Tool Wear Failure' WHEN hdf = 1 THEN 'Heat Dissipation Failure'
            WHEN pwf = 1 THEN 'Power Failure' WHEN osf = 1 THEN 'Overstrain Failure'
            WHEN rnf = 1 THEN 'Random Failure' END AS failure_type
FROM p JOIN a ON a.facility_id = p.facility_id AND a.slot = p.i % a.n_assets
"""

ENERGY_FEATURE_EXPORT_SQL = """
SELECT *, CAST(hour(date) AS INTEGER) AS hour, strftime(date, '%A') AS day_of_week,
       CASE WHEN date IS NULL THEN NULL ELSE isodow(date) >= 6 END AS is_weekend
FROM energy_raw
"""

DELETE_REQUEST_APPLY_SQL = """
WITH j AS (
  SELECT d.*,
         CASE WHEN d.domain = 'energy' THEN EXISTS (
                SELECT 1 FROM energy_usage e
                WHERE e.record_id = d.record_id AND e.facility_id = d.facility_id)
              WHEN d.domain = 'maintenance' THEN EXISTS (
                SELECT 1 FROM maintenance_records m WHERE m.record_id = d.record_id)
         END AS hit
  FROM delete_requests d),
r AS (
  SELECT *, row_number() OVER (
           PARTITION BY domain, record_id,
                        CASE WHEN domain = 'energy' THEN facility_id END
           ORDER BY received_at, request_id) AS rk
  FROM j)
SELECT request_id, domain, record_id,
       CASE WHEN domain NOT IN ('energy', 'maintenance') THEN 'invalid'
            WHEN hit AND rk = 1 THEN 'deleted' ELSE 'not_found' END AS status
FROM r
"""
