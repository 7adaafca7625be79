"""DuckDB reference queries for ``queries.grounding``."""

import re

from fleetpulse.operators.prompts import CONTEXT_TEMPLATES, PROMPT_PARTS
from fleetpulse.queries.common_sql import (
    LATEST,
    NEWEST_FIRST,
    VALID_QUESTIONS,
    utc_timestamp,
    utc_date,
)


def _template_to_sql(template: str) -> str:
    """Convert a template to a SQL expression, replacing placeholders with column references."""
    return (
        "'" + re.sub(r"\{(\w+)\}", r"' || \1 || '", template.replace("'", "''")) + "'"
    )


PARSED = rf"""{VALID_QUESTIONS},
lowered AS (
    SELECT *, CASE WHEN regexp_matches(lower(message), 'status|cek|perangkat|device')
                   THEN lower(message) END AS text
    FROM valid_questions
),
parsed AS (
    SELECT question_id, asked_at, message AS question,
           CASE WHEN text IS NULL THEN 'unknown' ELSE 'check_device_status' END AS intent,
           nullif(upper(regexp_extract(
               text, '[a-z]{{2,5}}\p{{Nd}}{{2,5}}|[a-z]{{3,5}}-[\pL\pN_]{{3}}-\p{{Nd}}{{3}}'
           )), '') AS device_id,
           nullif(regexp_extract(
               text,
               'olt|router|server|switch|huawei|cisco|zte|samsung|dev \p{{Nd}}+|model [\pL\pN_]+'
           ), '') AS model_term
    FROM lowered
)"""

_LAST_SEEN_TEXT = f"""'. Terakhir tercatat pada ' || coalesce(
    replace(strftime({utc_timestamp("timestamp")}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), 'None') || '.'"""
SENTENCE = f"""'Konteks: Status perangkat ' || device_id || ' (' || device_model || '): Saat ini '
    || coalesce(status, 'None') || ' di ' || location || {_LAST_SEEN_TEXT}"""
BULLET = f"""'- ' || device_id || ' (' || device_model || '): '
    || coalesce(status, 'None') || ' di ' || location || {_LAST_SEEN_TEXT}"""
ROUTE = """CASE
    WHEN intent = 'unknown' THEN 'off_topic'
    WHEN sentence IS NOT NULL THEN 'id_hit'
    WHEN device_id IS NOT NULL AND model_term IS NULL THEN 'id_miss'
    WHEN device_id IS NOT NULL AND bullets IS NOT NULL THEN 'id_miss_model_hit'
    WHEN device_id IS NOT NULL THEN 'id_miss_model_miss'
    WHEN bullets IS NOT NULL THEN 'model_hit'
    WHEN model_term IS NOT NULL THEN 'model_miss'
    ELSE 'need_identifier' END"""


def _build_routing_ctes(model_expr: str) -> str:
    """Build the CTEs up to and including ``routed``, matching terms against ``model_expr``."""
    return f"""{PARSED}, {LATEST},
hits AS (
    SELECT CAST(row_number() OVER (PARTITION BY model_term ORDER BY {NEWEST_FIRST}) AS INTEGER)
               AS hit_rank, *
    FROM (SELECT * FROM (SELECT DISTINCT model_term FROM parsed),
                        (SELECT DISTINCT device_model FROM activity)
          WHERE {model_expr} LIKE '%' || model_term || '%')
    JOIN activity USING (device_model)
    QUALIFY hit_rank <= 5
),
lists AS (
    SELECT model_term, CAST(count(*) AS INTEGER) AS n_devices,
           string_agg({BULLET}, chr(10) ORDER BY hit_rank) AS bullets,
           string_agg(device_id, ',' ORDER BY hit_rank) AS listed_ids
    FROM (SELECT * FROM hits
          QUALIFY hit_rank = min(hit_rank) OVER (PARTITION BY model_term, device_id))
    GROUP BY model_term
),
routed AS (
    SELECT parsed.*, listed_ids, coalesce(sentence, bullets, '') AS facts, {ROUTE} AS route
    FROM parsed LEFT JOIN lists USING (model_term)
    LEFT JOIN (SELECT device_id, {SENTENCE} AS sentence FROM latest) USING (device_id)
)"""


ROUTED = _build_routing_ctes("device_model")
_ROUTED_IGNORE_CASE = (
    f"(WITH {_build_routing_ctes('lower(device_model)')} SELECT * FROM routed)"
)
_CONTEXT = "CASE route {} END".format(
    " ".join(
        f"WHEN '{route}' THEN {_template_to_sql(template)}"
        for route, template in CONTEXT_TEMPLATES.items()
    )
)

CHAT_REQUEST_INTAKE = r"""
WITH objects AS (SELECT post_id, CASE WHEN json_valid(body) THEN body END AS body FROM chat_posts),
decoded AS (
    SELECT post_id,
           json_type(body) = 'OBJECT'
               AND coalesce(json_type(body, 'message'), 'NULL') IN ('VARCHAR', 'NULL') AS sound,
           regexp_replace(body ->> 'message', '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS text
    FROM objects
)
SELECT post_id, CASE WHEN sound AND text <> '' THEN 'accepted' WHEN sound THEN 'empty'
                     ELSE 'bad_body' END AS outcome,
       CASE WHEN outcome = 'accepted' THEN text END AS message
FROM decoded
"""

VALIDATE_QUESTIONS = f"""
WITH {VALID_QUESTIONS}
SELECT question_id, message, coalesce(message <> '', false) AS valid FROM trimmed
"""

PARSE_QUESTIONS = (
    f"WITH {PARSED} SELECT question_id, intent, device_id, model_term FROM parsed"
)

RETRIEVE_BY_ID = f"""
WITH {PARSED}, {LATEST}
SELECT question_id, latest.device_id IS NOT NULL AS found, device_id, device_model, location,
       timestamp, status
FROM parsed LEFT JOIN latest USING (device_id) WHERE parsed.device_id IS NOT NULL
"""

RETRIEVE_BY_MODEL = f"""
WITH {ROUTED}
SELECT question_id, hit_rank, model_term, hits.device_id, device_model, location, timestamp, status
FROM parsed JOIN hits USING (model_term)
"""

ROUTE_QUESTIONS = (
    f"WITH {ROUTED} SELECT question_id, device_id, model_term, route FROM routed"
)

ROUTE_QUESTIONS_IGNORE_CASE = f"""
SELECT question_id, exact.route AS default_route, blind.route,
       CASE WHEN blind.route = 'id_hit' THEN blind.device_id ELSE coalesce(listed_ids, '') END
           AS device_ids
FROM ({ROUTE_QUESTIONS}) exact JOIN {_ROUTED_IGNORE_CASE} blind USING (question_id)
"""

STATUS_AT_QUESTION_TIME = f"""
WITH {PARSED}, {LATEST},
known AS (
    SELECT question_id, p.device_id, e.device_id IS NOT NULL AS found, timestamp, status
    FROM parsed p LEFT JOIN enriched e ON e.device_id = p.device_id AND received_at <= asked_at
    WHERE p.device_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY question_id ORDER BY timestamp DESC NULLS LAST, status NULLS LAST
    ) = 1
)
SELECT known.*, found AND known.status IS DISTINCT FROM latest.status AS outdated
FROM known LEFT JOIN latest USING (device_id)
"""

FORMAT_STATUS = f"""
WITH {LATEST} SELECT device_id, {SENTENCE} AS sentence, {BULLET} AS bullet FROM latest
"""

MODEL_DEVICE_LISTS = f"WITH {ROUTED} SELECT model_term, n_devices, bullets FROM lists"

BUILD_CONTEXT = (
    f"WITH {ROUTED} SELECT question_id, route, facts, {_CONTEXT} AS context FROM routed"
)

GROUND_QUESTIONS = f"""
WITH {ROUTED}
SELECT question_id, question, route, facts,
       concat_ws(chr(10), {", ".join(map(_template_to_sql, PROMPT_PARTS))}) AS prompt
FROM (SELECT *, {_CONTEXT} AS context FROM routed)
"""

BUILD_REQUESTS = f"""
WITH {ROUTED}
SELECT question_id AS request_id,
       concat_ws(chr(10), 'Asisten jaringan.', nullif(facts, ''), '---',
                 'Pertanyaan Pengguna: ' || question, '---', 'Jawab singkat.', '---', 'Jawaban:')
           AS prompt,
       CAST(json_object('model', 'deepseek-r1:1.5b', 'prompt', prompt, 'stream', true) AS VARCHAR)
           AS body
FROM routed
"""

DAILY_ROUTE_MIX = f"""
WITH {ROUTED},
counted AS (
    SELECT {utc_date("questions.asked_at")} AS day, coalesce(route, 'rejected') AS route,
           count(*) AS n_questions
    FROM questions LEFT JOIN routed USING (question_id) GROUP BY 1, 2
)
SELECT *, n_questions / sum(n_questions) OVER (PARTITION BY day) AS share FROM counted
"""

UNANSWERED_ENTITIES = f"""
WITH {ROUTED}
SELECT 'device_id' AS kind, device_id AS entity,
       CASE WHEN device_id IN (SELECT device_id FROM device_info) THEN 'no_logs'
            WHEN device_id IN (SELECT device_id FROM device_logs) THEN 'unregistered'
            ELSE 'unknown' END AS cause,
       count(*) AS n_questions, max(asked_at) AS last_asked
FROM routed WHERE starts_with(route, 'id_miss') GROUP BY device_id
UNION ALL
SELECT 'model_term', model_term,
       CASE WHEN EXISTS (FROM latest WHERE lower(device_model) LIKE '%' || model_term || '%')
            THEN 'case' ELSE 'unknown' END,
       count(*), max(asked_at)
FROM routed WHERE route IN ('model_miss', 'id_miss_model_miss') GROUP BY model_term
"""

HIDDEN_DEVICES = f"""
WITH {ROUTED},
matching AS (
    SELECT *, NOT EXISTS (
        FROM hits WHERE hits.model_term = terms.model_term AND hits.device_id = latest.device_id
    ) AS hidden
    FROM (SELECT model_term, count(*) AS n_questions FROM parsed GROUP BY 1) terms, latest
    WHERE device_model LIKE '%' || model_term || '%'
)
SELECT model_term, n_questions, count(*) AS n_devices, count(*) FILTER (hidden) AS n_hidden,
       count(*) FILTER (hidden AND status = 'offline') AS n_hidden_offline
FROM matching GROUP BY 1, 2
"""

SUGGEST_DEVICE_IDS = f"""
WITH {PARSED}, {LATEST},
pairs AS (
    SELECT asked_id, device_id, upper(device_id) AS spelling
    FROM (SELECT device_id AS asked_id FROM parsed EXCEPT SELECT device_id FROM latest), latest
    WHERE abs(length(asked_id) - length(upper(device_id))) <= 1
),
near AS (
    SELECT asked_id, device_id, CAST(asked_id <> spelling AS INTEGER) AS distance FROM pairs
    WHERE list_bool_or(list_transform(range(length(asked_id) + 1), lambda i:
        left(asked_id, i) = left(spelling, i)
        AND (substr(asked_id, i + 2) IN (substr(spelling, i + 1), substr(spelling, i + 2))
             OR substr(asked_id, i + 1) = substr(spelling, i + 2))))
)
SELECT asked_id,
       CAST(row_number() OVER (PARTITION BY asked_id ORDER BY distance, device_id) AS INTEGER)
           AS suggestion_rank,
       device_id, distance
FROM near QUALIFY suggestion_rank <= 3
"""
