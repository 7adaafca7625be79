"""DuckDB reference queries for ``queries.ingest``."""

from fleetpulse.queries.common_sql import (
    ACTIVITY,
    NEWEST_FIRST,
    STATUS_COUNTS,
    seconds_between,
    utc_date,
)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"
_PARSE_TIMESTAMP = rf"""try_cast(regexp_replace(CASE
    WHEN regexp_full_match(time_text, '{_DATE_PATTERN}') THEN time_text || ' 00:00Z'
    WHEN regexp_full_match(time_text, '{_DATE_PATTERN}{_TIME_PATTERN}') THEN time_text || 'Z'
    WHEN regexp_full_match(time_text, '{_DATE_PATTERN}{_TIME_PATTERN}(Z|[+-]\d\d(:?\d\d)?)') THEN time_text
END, '^(.{{16}})([Z+-])', '\1:00\2') AS TIMESTAMPTZ)"""

CSV_LOGS = f"""
split AS (
    SELECT file_name, list_transform(
        regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
        lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\\1'), '')
    ) AS fields
    FROM log_csv_lines WHERE line_no > 1 AND regexp_matches(line, '[^\\x00-\\x20]')
),
csv_logs AS (
    SELECT file_name, fields[1] AS log_id, fields[2] AS device_id, fields[3] AS time_text,
           {_PARSE_TIMESTAMP} AS timestamp, fields[4] AS status,
           len(fields) <> 4 OR (time_text IS NOT NULL AND timestamp IS NULL) AS malformed
    FROM split
)"""

_VALID_UPLOADS = """
clean AS (
    SELECT * FROM registry_uploads WHERE upload_id IN (
        SELECT upload_id FROM registry_uploads GROUP BY upload_id
        HAVING count(*) = least(count(DISTINCT device_id), count(device_model), count(location))
    )
)"""

REGISTRY_LOAD = "SELECT device_id, device_model, location FROM device_info"

PARSE_LOG_CSV = f"""
WITH {CSV_LOGS} SELECT log_id, device_id, timestamp, status, malformed FROM csv_logs
"""

ACTIVITY_ETL = f"""
WITH {CSV_LOGS}
SELECT device_id, device_model, location, timestamp, status
FROM csv_logs JOIN device_info USING (device_id)
"""

RAW_FILES_TO_REPORTS = f"""
SELECT device_id, device_model, location, {STATUS_COUNTS} FROM ({ACTIVITY_ETL}) GROUP BY ALL
"""

JSON_LOG_ETL = f"""
WITH objects AS (SELECT CASE WHEN json_valid(line) THEN line END AS line FROM log_json_lines),
json_logs AS (
    SELECT line ->> 'device_id' AS device_id, line ->> 'timestamp' AS time_text,
           line ->> 'status' AS status
    FROM objects
)
SELECT device_id, device_model, location, {_PARSE_TIMESTAMP} AS timestamp, status
FROM json_logs JOIN device_info USING (device_id)
"""

INCREMENTAL_ACTIVITY_LOAD = f"""
WITH {ACTIVITY}
SELECT {utc_date("timestamp")} AS activity_date, location, count(*) AS n_rows,
       count(DISTINCT device_id) AS n_devices,
       count(*) FILTER ({utc_date("received_at")} > {utc_date("timestamp")}) AS n_late
FROM enriched GROUP BY 1, 2
"""

MERGE_LOG_CORRECTIONS = """
SELECT log_id, device_id, timestamp, status, received_at,
       count(*) OVER (PARTITION BY log_id) AS n_deliveries
FROM device_logs WHERE log_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY log_id
    ORDER BY received_at DESC, timestamp DESC NULLS LAST, device_id NULLS LAST, status NULLS LAST
) = 1
"""

QUARANTINE_LOGS = f"""
SELECT * FROM (
    SELECT log_id, device_id, timestamp, status, received_at, CASE
        WHEN device_id IS NULL THEN 'null_device'
        WHEN device_id NOT IN (SELECT device_id FROM device_info) THEN 'unregistered'
        WHEN timestamp IS NULL THEN 'null_timestamp'
        WHEN abs({seconds_between("timestamp", "received_at")}) > 30 * 86400 THEN 'bad_clock'
        WHEN status IS NULL THEN 'null_status'
        WHEN status NOT IN ('online', 'offline', 'standby') THEN 'unknown_status'
    END AS reason
    FROM device_logs
) WHERE reason IS NOT NULL
"""

REGISTRY_VIOLATIONS = """
SELECT upload_id, device_id, 'duplicate_id' AS rule, count(*) AS n_rows FROM registry_uploads
WHERE device_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL
SELECT upload_id, device_id, 'null_id', count(*) FROM registry_uploads
WHERE device_id IS NULL GROUP BY 1, 2
UNION ALL
SELECT upload_id, device_id, 'null_model', count(*) FROM registry_uploads
WHERE device_model IS NULL GROUP BY 1, 2
UNION ALL
SELECT upload_id, device_id, 'null_location', count(*) FROM registry_uploads
WHERE location IS NULL GROUP BY 1, 2
"""

REGISTRY_UPSERT = f"""
WITH {_VALID_UPLOADS},
winners AS (
    SELECT * FROM clean
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY uploaded_at DESC, upload_id DESC) = 1
)
SELECT device_id, coalesce(w.device_model, d.device_model) AS device_model,
       coalesce(w.location, d.location) AS location, upload_id,
       CASE WHEN d.device_id IS NULL THEN 'inserted'
            WHEN w.device_model <> d.device_model OR w.location <> d.location THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM device_info d FULL JOIN winners w USING (device_id)
"""

REGISTRY_HISTORY = f"""
WITH {_VALID_UPLOADS},
states AS (
    SELECT device_id, device_model, location, uploaded_at AS valid_from FROM clean
    QUALIFY row_number() OVER (PARTITION BY device_id, uploaded_at ORDER BY upload_id DESC) = 1
    UNION ALL
    SELECT device_id, device_model, location, NULL FROM device_info
),
changes AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY device_id ORDER BY valid_from NULLS FIRST)
    QUALIFY lag([device_model, location]) OVER w IS DISTINCT FROM [device_model, location]
)
SELECT device_id, CAST(row_number() OVER w AS INTEGER) AS version, device_model, location,
       valid_from, lead(valid_from) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY device_id ORDER BY valid_from NULLS FIRST)
"""

ENRICH_LOGS_AS_OF = f"""
SELECT log_id, version, device_id, device_model, location, timestamp, status
FROM device_logs JOIN ({REGISTRY_HISTORY}) USING (device_id)
WHERE timestamp IS NOT NULL AND (valid_from IS NULL OR valid_from <= timestamp)
  AND (valid_to IS NULL OR valid_to > timestamp)
"""

CONSOLIDATE_FEEDS = f"""
WITH {ACTIVITY},
combined AS (
    SELECT *, 'typed' AS feed FROM activity
    UNION ALL SELECT *, 'csv' FROM ({ACTIVITY_ETL})
    UNION ALL SELECT *, 'json' FROM ({JSON_LOG_ETL})
),
newest AS (
    SELECT *, count(*) OVER (PARTITION BY device_id, feed) AS n FROM combined
    QUALIFY row_number() OVER (PARTITION BY device_id, feed ORDER BY {NEWEST_FIRST}) = 1
)
SELECT device_id, device_model, location,
       max(CASE feed WHEN 'typed' THEN n ELSE 0 END) OVER device AS n_typed,
       max(CASE feed WHEN 'csv' THEN n ELSE 0 END) OVER device AS n_csv,
       max(CASE feed WHEN 'json' THEN n ELSE 0 END) OVER device AS n_json,
       timestamp, status, feed,
       count(DISTINCT coalesce('=' || status, '')) OVER device = 1 AS feeds_agree
FROM newest WINDOW device AS (PARTITION BY device_id)
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY {NEWEST_FIRST}, feed) = 1
"""

RESTATE_ACTIVITY = f"""
SELECT CASE outcome WHEN 'inserted' THEN 'added' ELSE 'updated' END AS change, log_id, device_id,
       after.device_model, after.location, timestamp, status,
       before.device_model AS old_model, before.location AS old_location
FROM device_logs JOIN ({REGISTRY_UPSERT}) AS after USING (device_id)
LEFT JOIN device_info AS before USING (device_id)
WHERE outcome <> 'unchanged'
"""

ACTIVITY_RETENTION = f"""
WITH {ACTIVITY},
placed AS (SELECT *, row_number() OVER (ORDER BY {NEWEST_FIRST}) AS place FROM activity),
tiered AS (
    SELECT device_id, timestamp,
           CASE WHEN {seconds_between("timestamp", "feed_end")} <= 7 * 86400
                  OR row_number() OVER (PARTITION BY device_id ORDER BY place) = 1
                  OR row_number() OVER (PARTITION BY device_model ORDER BY place) <= 5
                THEN 'served' ELSE 'archive' END AS tier
    FROM placed, (SELECT max(received_at) AS feed_end FROM device_logs)
)
SELECT device_id, tier, count(*) AS n_rows, min(timestamp) AS first_seen,
       max(timestamp) AS last_seen
FROM tiered GROUP BY 1, 2
"""
