"""DuckDB reference queries for ``queries.quality``."""

from fleetpulse.queries.common_sql import seconds_between, utc_date

LOG_FEED_HEALTH = f"""
WITH marked AS (
    SELECT l.*, d.device_id IS NULL AS unmatched,
           row_number() OVER (PARTITION BY log_id ORDER BY received_at) AS delivery
    FROM device_logs l LEFT JOIN device_info d USING (device_id)
)
SELECT {utc_date("received_at")} AS day, count(*) AS n_rows,
       count(*) FILTER (unmatched) AS n_unmatched,
       count(log_id) FILTER (delivery > 1) AS n_resent,
       count(*) FILTER ({seconds_between("timestamp", "received_at")} > 3600) AS n_late,
       count(*) FILTER (timestamp > received_at) AS n_ahead,
       count(*) FILTER (timestamp IS NULL) AS n_untimed
FROM marked GROUP BY 1
"""

UNREGISTERED_DEVICES = """
SELECT device_id, count(*) AS n_logs, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       (SELECT min(d.device_id) FROM device_info d
        WHERE upper(trim(d.device_id, ' ')) = upper(trim(l.device_id, ' '))) AS probable_id
FROM device_logs l
WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM device_info)
GROUP BY device_id
"""

SILENT_DEVICES = f"""
WITH heard AS (
    SELECT device_id, max(received_at) AS last_heard, max(max(received_at)) OVER () AS feed_end
    FROM device_logs GROUP BY device_id
)
SELECT device_id, device_model, location,
       CASE WHEN last_heard IS NULL THEN 'never_reported' ELSE 'silent' END AS state, last_heard,
       CAST(floor({seconds_between("last_heard", "feed_end")} / 3600) AS BIGINT) AS silent_hours
FROM device_info LEFT JOIN heard USING (device_id)
WHERE last_heard IS NULL OR {seconds_between("last_heard", "feed_end")} > 72 * 3600
"""

MODEL_NAME_GROUPS = """
WITH RECURSIVE models AS (
    SELECT device_model, regexp_replace(trim(lower(device_model), ' '), ' +', ' ', 'g') AS name,
           count(*) AS n_devices
    FROM device_info GROUP BY device_model
),
names AS (SELECT name, sum(n_devices) AS n FROM models GROUP BY name),
links AS (
    SELECT name, name[:i - 1] || name[i + 1] || name[i] || name[i + 2:] AS other
    FROM (SELECT name, unnest(range(1, length(name))) AS i FROM names)
    WHERE regexp_full_match(name[i:i + 1], '[a-z]{2}') AND other IN (SELECT name FROM names)
),
reach(name, other) AS (
    SELECT name, name FROM names
    UNION
    SELECT reach.name, links.other FROM reach JOIN links ON reach.other = links.name
),
families AS (
    SELECT reach.name, first(other ORDER BY n DESC, other) AS canonical_name,
           CAST(sum(n) AS BIGINT) AS group_devices
    FROM reach JOIN names ON other = names.name GROUP BY reach.name
)
SELECT device_model, name AS normal_name, canonical_name, n_devices, group_devices
FROM models JOIN families USING (name)
"""
