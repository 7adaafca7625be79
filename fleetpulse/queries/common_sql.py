"""Shared DuckDB SQL fragments for the queries in this package.

The queries favour simplicity over performance, using plain window functions, cross joins and
recursive CTEs. This makes them an independent reference for validating the Spark jobs.
"""

NEWEST_FIRST = "timestamp DESC NULLS LAST, device_id, status NULLS LAST"

STATUS_COUNTS = """
    count(*) FILTER (status = 'online') AS online_count,
    count(*) FILTER (status = 'offline') AS offline_count,
    count(*) FILTER (status = 'standby') AS standby_count,
    count(status) AS total_activity_count"""

ACTIVITY = """
enriched AS (SELECT * FROM device_logs JOIN device_info USING (device_id)),
activity AS (SELECT device_id, device_model, location, timestamp, status FROM enriched)"""

LATEST = f"""{ACTIVITY},
latest AS (
    SELECT * FROM activity
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY {NEWEST_FIRST}) = 1
)"""

VALID_QUESTIONS = r"""
trimmed AS (
    SELECT question_id, asked_at,
           regexp_replace(message, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS message
    FROM questions
),
valid_questions AS (SELECT * FROM trimmed WHERE message <> '')"""


def utc_timestamp(timestamp_expr: str) -> str:
    """Return SQL for a naive UTC timestamp, independent of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def utc_date(timestamp_expr: str) -> str:
    """Return SQL for the UTC date of ``timestamp_expr``."""
    return f"CAST({utc_timestamp(timestamp_expr)} AS DATE)"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the elapsed seconds from ``start`` to ``end``, with microsecond precision."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"
