"""Explicit schemas. Nothing is inferred, so empty or malformed input never changes a type."""

REGISTRY = "device_id STRING, device_model STRING, location STRING"
REGISTRY_UPLOADS = f"upload_id BIGINT, uploaded_at TIMESTAMP, {REGISTRY}"

# Raw timestamps are strings; ``functions.times.parse_timestamp`` defines the accepted formats.
RAW_LOGS = "log_id STRING, device_id STRING, timestamp STRING, status STRING"
LOGS = "log_id STRING, device_id STRING, timestamp TIMESTAMP, status STRING, received_at TIMESTAMP"
ARCHIVED_LINES = "file_name STRING, line_no BIGINT, line STRING"

ACTIVITY = f"{REGISTRY}, timestamp TIMESTAMP, status STRING"
STATUS_COUNTS = "online_count BIGINT, offline_count BIGINT, standby_count BIGINT, total_activity_count BIGINT"
LOOKUP_REQUESTS = (
    "lookup_id BIGINT, condition_col STRING, condition_val STRING, like_match BOOLEAN, "
    "row_limit INT, order_by_col STRING, order_desc BOOLEAN"
)

CHAT_POSTS = "post_id BIGINT, body STRING, posted_at TIMESTAMP"
QUESTIONS = "question_id BIGINT, message STRING, asked_at TIMESTAMP"
QUESTION_LABELS = "question_id BIGINT, intent_label STRING, held_out BOOLEAN"
MODEL_LINES = (
    "request_id BIGINT, seq INT, line STRING, failure STRING, emitted_at TIMESTAMP"
)
RECORDS = "request_id BIGINT, seq INT, kind STRING, payload STRING"

REGISTRY_COLUMNS = ("device_id", "device_model", "location")
ACTIVITY_COLUMNS = (*REGISTRY_COLUMNS, "timestamp", "status")

TABLES = {
    "device_info": REGISTRY,
    "registry_uploads": REGISTRY_UPLOADS,
    "device_logs": LOGS,
    "log_csv_lines": ARCHIVED_LINES,
    "log_json_lines": ARCHIVED_LINES,
    "lookup_requests": LOOKUP_REQUESTS,
    "chat_posts": CHAT_POSTS,
    "questions": QUESTIONS,
    "question_labels": QUESTION_LABELS,
    "model_lines": MODEL_LINES,
}
