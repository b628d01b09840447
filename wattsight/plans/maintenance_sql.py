"""What the maintenance reports that need no failure model return, as DuckDB SQL."""

from wattsight.functions.rounding import half_even_sql as _r

_TYPES = """
tc AS (
  SELECT m.asset_id, a.facility_id, m.failure_type, count(*) AS c, min(m.record_id) AS first_id
  FROM maintenance_records m JOIN assets a USING (asset_id)
  WHERE m.failure_type IS NOT NULL GROUP BY ALL)
"""

ASSET_LIST_SQL = "SELECT facility_id, asset_id, asset_type FROM assets"

FAILURE_BREAKDOWN_SQL = f"""
WITH {_TYPES}
SELECT facility_id, asset_id, failure_type, CAST(c AS BIGINT) AS failure_count,
       CAST(row_number() OVER (PARTITION BY asset_id ORDER BY c DESC, first_id) AS INTEGER)
         AS position
FROM tc
"""

ASSET_DOMINANT_FAILURE_SQL = f"""
WITH {_TYPES},
d AS (SELECT facility_id, asset_id, arg_max(failure_type, (c, -first_id)) AS t,
             max(c) AS top_c, sum(c) AS typed
      FROM tc GROUP BY facility_id, asset_id)
SELECT facility_id, asset_id, t AS top_failure_type, CAST(top_c AS BIGINT) AS top_failure_count,
       CAST(typed AS BIGINT) AS typed_failures,
       {_r('top_c / typed * 100.0', 1)} AS top_failure_pct
FROM d
"""

FLEET_DOMINANT_FAILURE_SQL = f"""
WITH {_TYPES},
ft AS (SELECT facility_id, failure_type, sum(c) AS c, min(first_id) AS first_id,
              count(DISTINCT asset_id) AS assets
       FROM tc GROUP BY ALL),
d AS (SELECT facility_id, arg_max(failure_type, (c, -first_id)) AS t,
             arg_max(c, (c, -first_id)) AS top_c, arg_max(assets, (c, -first_id)) AS assets,
             sum(c) AS typed
      FROM ft GROUP BY facility_id)
SELECT facility_id, t AS top_failure_type, {_r('top_c / typed * 100.0', 1)} AS top_failure_pct,
       CAST(assets AS BIGINT) AS affected_assets
FROM d
"""

RULE_SYSTEMIC_FAILURE_SQL = f"""
SELECT facility_id, 4 AS rule_no, 'systemic_failure' AS code, top_failure_type,
       top_failure_pct, affected_assets
FROM ({FLEET_DOMINANT_FAILURE_SQL}) f WHERE top_failure_pct > 40
"""

RECENT_MAINTENANCE_RECORDS_SQL = """
SELECT * FROM (
  SELECT a.facility_id,
         CAST(row_number() OVER (PARTITION BY a.facility_id ORDER BY m.record_id DESC)
              AS INTEGER) AS position,
         m.record_id, m.asset_id, m.product_type, m.torque, m.tool_wear, m.rotational_speed,
         m.machine_failure
  FROM maintenance_records m JOIN assets a USING (asset_id)) r
WHERE position <= 20
"""

SENSOR_LABEL_PROFILE_SQL = f"""
WITH t AS (SELECT facility_id, count(*) AS total FROM sensor_raw GROUP BY facility_id),
l AS (SELECT facility_id, machine_failure, count(*) AS n FROM sensor_raw GROUP BY ALL)
SELECT l.facility_id, l.machine_failure, CAST(l.n AS BIGINT) AS label_rows,
       CAST(t.total AS BIGINT) AS total_rows, 15 AS column_count,
       {_r('l.n / t.total * 100.0', 2)} AS label_pct
FROM l JOIN t USING (facility_id)
"""
