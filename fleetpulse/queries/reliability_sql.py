"""DuckDB reference queries for ``queries.reliability``."""

from fleetpulse.queries.common_sql import (
    ACTIVITY,
    seconds_between,
    utc_timestamp,
    utc_date,
)

_REPORTS = f"""{ACTIVITY},
instants AS (
    SELECT device_id, device_model, location, timestamp, min(status) AS status FROM enriched
    WHERE status IN ('online', 'offline', 'standby')
      AND abs({seconds_between("timestamp", "received_at")}) <= 30 * 86400
    GROUP BY ALL
),
reports AS (
    SELECT *, lag(status) OVER w AS previous, lead(timestamp) OVER w AS next_at
    FROM instants WINDOW w AS (PARTITION BY device_id ORDER BY timestamp)
)"""

RUNS = f"""{_REPORTS},
numbered AS (
    SELECT *, count(*) FILTER (status IS DISTINCT FROM previous)
                  OVER (PARTITION BY device_id ORDER BY timestamp) AS run
    FROM reports
),
runs AS (
    SELECT device_id, device_model, location, status, min(timestamp) AS started_at,
           lead(min(timestamp)) OVER (PARTITION BY device_id ORDER BY run) AS ended_at,
           count(*) AS n_reports
    FROM numbered GROUP BY device_id, device_model, location, status, run
),
outages AS (SELECT * FROM runs WHERE status = 'offline')"""

_TIME_BY_STATUS = """
    coalesce(sum(micros) FILTER (status = 'online'), 0) / 1e6 AS online_seconds,
    coalesce(sum(micros) FILTER (status = 'offline'), 0) / 1e6 AS offline_seconds,
    coalesce(sum(micros) FILTER (status = 'standby'), 0) / 1e6 AS standby_seconds,
    online_seconds / nullif(sum(micros) / 1e6, 0) AS availability"""

STATUS_INTERVALS = f"""
WITH {RUNS} SELECT device_id, started_at, ended_at, status, n_reports FROM runs
"""

STATUS_TRANSITIONS = f"""
WITH {_REPORTS}
SELECT device_model, previous AS from_status, status AS to_status, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY device_model, previous) AS share
FROM reports WHERE previous IS NOT NULL GROUP BY 1, 2, 3
"""

DEVICE_AVAILABILITY = f"""
WITH {_REPORTS},
held AS (SELECT *, epoch_us(next_at) - epoch_us(timestamp) AS micros FROM reports),
devices AS (SELECT device_id, location, {_TIME_BY_STATUS} FROM held GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (PARTITION BY location ORDER BY offline_seconds DESC, device_id)
               AS INTEGER) AS downtime_rank
FROM devices
"""

DAILY_LOCATION_AVAILABILITY = f"""
WITH {_REPORTS},
by_day AS (
    SELECT *, unnest(generate_series(
        CAST({utc_date("timestamp")} AS TIMESTAMP), {utc_timestamp("next_at")}, INTERVAL 1 DAY
    )) AS midnight
    FROM reports WHERE next_at IS NOT NULL
),
held AS (
    SELECT *, least(epoch_us(next_at), epoch_us(midnight + INTERVAL 1 DAY))
              - greatest(epoch_us(timestamp), epoch_us(midnight)) AS micros
    FROM by_day
)
SELECT location, CAST(midnight AS DATE) AS day, count(DISTINCT device_id) AS n_devices,
       {_TIME_BY_STATUS}
FROM held WHERE micros > 0 GROUP BY 1, 2
"""

DAILY_STATUS_SNAPSHOT = f"""
WITH {_REPORTS}, days AS (SELECT DISTINCT {utc_date("received_at")} AS day FROM device_logs)
SELECT device_id, day, status, timestamp AS reported_at, {utc_date("timestamp")} < day AS carried
FROM reports JOIN days
  ON {utc_date("timestamp")} <= day AND (next_at IS NULL OR {utc_date("next_at")} > day)
"""

MODEL_RELIABILITY = f"""
WITH {RUNS},
followed AS (
    SELECT *, lead(started_at) OVER (PARTITION BY device_id, status ORDER BY started_at) AS again_at
    FROM runs
)
SELECT device_model, count(DISTINCT device_id) AS n_devices,
       count(*) FILTER (status = 'offline') AS n_outages,
       count(*) FILTER (status = 'offline' AND ended_at IS NULL) AS n_open,
       avg({seconds_between("started_at", "ended_at")}) FILTER (status = 'offline') AS mean_repair_seconds,
       avg({seconds_between("ended_at", "again_at")}) FILTER (status = 'offline') AS mean_up_seconds
FROM followed GROUP BY device_model
"""

FLAPPING_DEVICES = f"""
WITH {_REPORTS},
changes AS (
    SELECT device_id, timestamp, count(*) OVER (
        PARTITION BY device_id ORDER BY epoch_us(timestamp)
        RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
    ) AS recent
    FROM reports WHERE status <> previous
)
SELECT device_id, max(recent) AS peak_changes,
       first(timestamp ORDER BY recent DESC, timestamp) AS peak_at, count(*) AS n_changes
FROM changes GROUP BY device_id HAVING max(recent) >= 6
"""

LOCATION_INCIDENTS = f"""
WITH {RUNS},
ended AS (SELECT * FROM outages WHERE ended_at IS NOT NULL),
moments AS (SELECT DISTINCT location, unnest([started_at, ended_at]) AS moment FROM ended),
sites AS (SELECT location, count(*) AS size FROM device_info GROUP BY location),
levels AS (
    SELECT m.location, moment, count(device_id) AS down, down >= 3 AND down * 20 >= size AS grave
    FROM moments m JOIN sites USING (location)
    LEFT JOIN ended e ON e.location = m.location AND started_at <= moment AND moment < ended_at
    GROUP BY m.location, moment, size
),
closed AS (
    SELECT *, min(moment) FILTER (NOT grave) OVER (PARTITION BY location ORDER BY moment DESC)
                  AS ended_at
    FROM levels
)
SELECT location, min(moment) AS started_at, ended_at, max(down) AS peak_devices
FROM closed WHERE grave GROUP BY location, ended_at
"""

CO_OUTAGE_GROUPS = f"""
WITH RECURSIVE {RUNS},
starts AS (SELECT *, date_trunc('minute', {utc_timestamp("started_at")}) AS slot FROM outages),
links AS (
    SELECT DISTINCT a.device_id, b.device_id AS other
    FROM starts a JOIN starts b USING (location, slot)
),
reach(device_id, origin) AS (
    SELECT device_id, device_id FROM starts
    UNION
    SELECT other, origin FROM reach JOIN links USING (device_id) WHERE origin < other
),
members AS (SELECT device_id, min(origin) AS group_id FROM reach GROUP BY device_id)
SELECT device_id, location, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM members JOIN device_info USING (device_id)
"""
