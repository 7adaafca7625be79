"""DuckDB SQL batch equivalents of the streaming queries in ``queries.streams``."""

from fleetpulse.queries.activity_sql import ENRICH_LOGS, LATEST_STATUS, STATUS_SUMMARY
from fleetpulse.queries.answering_sql import ANSWER_QUESTIONS, RELAY_MODEL_OUTPUT
from fleetpulse.queries.common_sql import (
    ACTIVITY,
    NEWEST_FIRST,
    STATUS_COUNTS,
    VALID_QUESTIONS,
    seconds_between,
    utc_timestamp,
)
from fleetpulse.queries.grounding_sql import (
    BULLET,
    CHAT_REQUEST_INTAKE,
    PARSED,
    ROUTE,
    SENTENCE,
)
from fleetpulse.queries.ingest_sql import CSV_LOGS

STREAM_ACTIVITY_ETL = f"""
SELECT DISTINCT * FROM ({ENRICH_LOGS}) WHERE log_id IS NOT NULL
UNION ALL
SELECT * FROM ({ENRICH_LOGS}) WHERE log_id IS NULL
"""

STREAM_LATEST_STATUS = f"""
SELECT * FROM ({LATEST_STATUS}) JOIN ({STATUS_SUMMARY}) USING (device_id, device_model, location)
"""

STREAM_HOURLY_STATUS = f"""
WITH {ACTIVITY}
SELECT location, to_timestamp(epoch(date_trunc('hour', {utc_timestamp("timestamp")}))) AS hour_start,
       {STATUS_COUNTS}
FROM activity WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

STREAM_OUTAGE_ALERTS = f"""
WITH {ACTIVITY},
accepted AS (
    SELECT device_id, timestamp, location, status = 'offline' AS down FROM enriched
    WHERE status IN ('online', 'offline', 'standby') AND timestamp <= received_at
    QUALIFY coalesce(timestamp > max(timestamp) OVER (
        PARTITION BY device_id ORDER BY received_at, timestamp, status
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
),
flips AS (
    SELECT * FROM accepted
    QUALIFY down <> lag(down, 1, false) OVER (PARTITION BY device_id ORDER BY timestamp)
)
SELECT device_id, timestamp, CASE WHEN down THEN 'down' ELSE 'up' END AS alert, location,
       CASE WHEN NOT down THEN {seconds_between("lag(timestamp) OVER w", "timestamp")} END AS down_seconds
FROM flips WINDOW w AS (PARTITION BY device_id ORDER BY timestamp)
"""

STREAM_SILENCE_ALERTS = f"""
WITH {ACTIVITY},
gaps AS (
    SELECT device_id, received_at AS last_heard,
           lead(received_at) OVER (PARTITION BY device_id ORDER BY received_at) AS resumed_at
    FROM (SELECT DISTINCT device_id, received_at FROM enriched)
)
SELECT gaps.* FROM gaps, (SELECT max(received_at) AS feed_end FROM device_logs)
WHERE {seconds_between("last_heard", "coalesce(resumed_at, feed_end)")} > 72 * 3600
"""

STREAM_ANSWERS = f"""
SELECT question_id, asked_at, route, answer, failed
FROM ({ANSWER_QUESTIONS}) JOIN questions USING (question_id)
"""

STREAM_STRIP_REASONING = f"""
WITH unbroken AS (
    SELECT * FROM (SELECT DISTINCT request_id, seq FROM model_lines WHERE seq >= 0)
    QUALIFY seq = row_number() OVER (PARTITION BY request_id ORDER BY seq) - 1
)
SELECT request_id, seq, kind, payload
FROM ({RELAY_MODEL_OUTPUT}) JOIN unbroken USING (request_id, seq)
"""

STREAM_RESPONSE_TIMEOUTS = f"""
WITH {VALID_QUESTIONS}
SELECT question_id, min(emitted_at) AS first_line_at, first_line_at IS NULL AS timed_out
FROM valid_questions LEFT JOIN model_lines
  ON request_id = question_id AND failure IS NULL
 AND {seconds_between("asked_at", "emitted_at")} BETWEEN 0 AND 30
GROUP BY question_id
"""

CSV_LANDING_INGEST = f"""
WITH {CSV_LOGS},
files AS (
    SELECT file_name, nullif(max(line) FILTER (line_no = 1), '') AS header
    FROM log_csv_lines GROUP BY file_name
)
SELECT file_name, header, count(malformed) AS n_rows, count(*) FILTER (malformed) AS n_malformed,
       count(location) AS n_loaded,
       min(timestamp) FILTER (location IS NOT NULL) AS first_timestamp,
       max(timestamp) FILTER (location IS NOT NULL) AS last_timestamp
FROM files LEFT JOIN csv_logs USING (file_name) LEFT JOIN device_info USING (device_id)
GROUP BY 1, 2
"""

STREAM_CHAT_REPLIES = f"""
WITH posts AS ({CHAT_REQUEST_INTAKE}),
questions AS (SELECT post_id AS question_id, message, NULL AS asked_at FROM posts),
answers AS ({ANSWER_QUESTIONS}),
pieces AS (
    SELECT question_id, answer, unnest(range(1, (length(answer) + 29) // 12)) AS seq
    FROM answers WHERE NOT failed
)
SELECT post_id, 0 AS seq, 'error' AS kind,
       CASE outcome WHEN 'empty' THEN 'Pesan tidak boleh kosong' ELSE 'bad body' END AS payload
FROM posts WHERE outcome <> 'accepted'
UNION ALL
SELECT question_id, 0, 'error', 'prompt too long' FROM answers WHERE failed
UNION ALL
SELECT question_id, CAST(seq AS INTEGER), 'text',
       CASE seq WHEN 1 THEN left(answer, 6) ELSE substr(answer, 12 * seq - 17, 12) END
FROM pieces
"""

STREAM_LIVE_GROUNDING = f"""
WITH {PARSED}, {ACTIVITY},
sentences AS (
    SELECT question_id, {SENTENCE} AS sentence FROM (
        SELECT question_id, enriched.* FROM parsed JOIN enriched USING (device_id)
        WHERE received_at <= asked_at
        QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY {NEWEST_FIRST}) = 1
    )
),
hits AS (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY {NEWEST_FIRST}) AS hit_rank
    FROM (SELECT question_id, asked_at, device_model
          FROM parsed, (SELECT DISTINCT device_model FROM device_info)
          WHERE device_model LIKE '%' || model_term || '%')
    JOIN enriched USING (device_model) WHERE received_at <= asked_at
    QUALIFY hit_rank <= 5
),
lists AS (
    SELECT question_id, string_agg({BULLET}, chr(10) ORDER BY hit_rank) AS bullets
    FROM (SELECT * FROM hits
          QUALIFY hit_rank = min(hit_rank) OVER (PARTITION BY question_id, device_id))
    GROUP BY question_id
)
SELECT question_id, {ROUTE} AS route, coalesce(sentence, bullets, '') AS facts
FROM parsed LEFT JOIN sentences USING (question_id) LEFT JOIN lists USING (question_id)
"""
