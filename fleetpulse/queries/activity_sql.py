"""DuckDB reference SQL for ``queries.activity``."""

from fleetpulse.queries.common_sql import ACTIVITY, LATEST, NEWEST_FIRST, STATUS_COUNTS

_TEXT_COLUMN = """WHEN 'device_id' THEN device_id WHEN 'device_model' THEN device_model
                  WHEN 'location' THEN location WHEN 'status' THEN status END"""

ENRICH_LOGS = f"""
WITH {ACTIVITY} SELECT log_id, device_id, device_model, location, timestamp, status FROM enriched
"""

STATUS_SUMMARY = f"""
WITH {ACTIVITY}
SELECT device_id, device_model, location, {STATUS_COUNTS} FROM activity GROUP BY ALL
"""

ONLINE_DETAIL = f"WITH {ACTIVITY} SELECT * FROM activity WHERE status = 'online'"

ACTIVITY_TIMELINE = f"""
WITH {ACTIVITY}
SELECT row_number() OVER (ORDER BY timestamp NULLS FIRST, device_id, status NULLS FIRST)
           AS row_position, *
FROM activity
"""

LATEST_STATUS = f"WITH {LATEST} SELECT * FROM latest"

TOP_K_RECENT = f"""
WITH {ACTIVITY}
SELECT CAST(row_number() OVER (PARTITION BY device_model ORDER BY {NEWEST_FIRST}) AS INTEGER)
           AS hit_rank, *
FROM activity QUALIFY hit_rank <= 5
"""

NEWEST_OFFLINE_REPORTS = f"""
WITH {ACTIVITY} SELECT * FROM activity WHERE status = 'offline' ORDER BY {NEWEST_FIRST} LIMIT 100
"""

NEWEST_MODEL_REPORTS = f"""
WITH {ACTIVITY}
SELECT * FROM activity WHERE contains(lower(device_model), 'router') ORDER BY {NEWEST_FIRST} LIMIT 5
"""

LOOKUP_BATCH = rf"""
WITH {ACTIVITY},
all_rows AS MATERIALIZED (FROM activity),
pairs AS (
    SELECT *, CASE condition_col {_TEXT_COLUMN} AS tested,
           CASE order_by_col {_TEXT_COLUMN} AS sorted
    FROM lookup_requests, all_rows
)
SELECT lookup_id, device_id, device_model, location, timestamp, status FROM pairs
WHERE CASE WHEN coalesce(condition_col, '') = '' OR coalesce(condition_val, '') = '' THEN true
           WHEN like_match THEN tested LIKE
               '%' || regexp_replace(condition_val, '(\\[%_\\])|(\\)', '\1\2\2', 'g') || '%'
               ESCAPE '\'
           ELSE tested = condition_val END
QUALIFY coalesce(row_limit, 0) < 1 OR row_limit >= row_number() OVER (
    PARTITION BY lookup_id
    ORDER BY CASE WHEN NOT order_desc THEN sorted END NULLS FIRST,
             CASE WHEN NOT order_desc AND order_by_col = 'timestamp' THEN timestamp END NULLS FIRST,
             sorted DESC NULLS LAST, {NEWEST_FIRST}
)
"""

MODEL_SEARCH = f"""
WITH {ACTIVITY}
SELECT term, device_model LIKE '%' || term || '%' AS exact_case, activity.*
FROM activity, (VALUES ('switch'), ('samsung'), ('model k_2')) terms(term)
WHERE lower(device_model) LIKE '%' || term || '%'
"""

FLEET_STATUS_ROLLUP = f"""
WITH {LATEST},
devices AS (
    SELECT d.location, d.device_model, status, l.device_id IS NOT NULL AS reported
    FROM device_info d LEFT JOIN latest l USING (device_id)
)
SELECT ['location_model', 'location', 'model', 'all'][grouping(location, device_model) + 1]
           AS grain,
       location, device_model, count(*) AS n_devices,
       count(*) FILTER (status = 'online') AS n_online,
       count(*) FILTER (status = 'offline') AS n_offline,
       count(*) FILTER (status = 'standby') AS n_standby,
       count(*) FILTER (reported) - n_online - n_offline - n_standby AS n_other,
       count(*) FILTER (NOT reported) AS n_no_logs
FROM devices GROUP BY CUBE (location, device_model)
"""

ACTIVITY_SQL = f"""
WITH {ACTIVITY}, sites AS (SELECT location, count(*) AS total FROM activity GROUP BY location)
SELECT location, status, count(*) AS n_rows, count(DISTINCT device_id) AS n_devices,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) / total AS share
FROM activity JOIN sites USING (location) GROUP BY location, status, total
"""
