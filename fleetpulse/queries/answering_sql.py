"""DuckDB reference SQL for ``queries.answering`` with the stub models."""

from fleetpulse.queries.common_sql import VALID_QUESTIONS, seconds_between, utc_date
from fleetpulse.queries.grounding_sql import GROUND_QUESTIONS, RETRIEVE_BY_ID

_RECORDS = """
documents AS (
    SELECT DISTINCT request_id, seq, failure, CASE WHEN json_valid(line) THEN line END AS line
    FROM model_lines
),
typed AS (
    SELECT request_id, seq,
           failure IS NOT NULL OR json_type(line, '$.response') <> 'VARCHAR' AS fatal,
           CASE WHEN fatal THEN 'error'
                WHEN json_exists(line, '$.response') THEN 'text'
                WHEN json_exists(line, '$.error') THEN 'error' END AS kind,
           CASE WHEN fatal THEN coalesce(failure, 'bad response')
                ELSE coalesce(line ->> '$.response', line ->> '$.error', 'null') END AS payload
    FROM documents
),
records AS (
    SELECT request_id, seq, kind, payload FROM typed WHERE kind IS NOT NULL
    QUALIFY seq <= coalesce(min(seq) FILTER (fatal) OVER (PARTITION BY request_id), seq)
)"""

_REPLIES = f"""{VALID_QUESTIONS}, {_RECORDS},
up_to_error AS (
    SELECT * FROM records
    QUALIFY seq <= coalesce(min(seq) FILTER (kind = 'error') OVER (PARTITION BY request_id), seq)
),
replies AS (
    SELECT question_id, asked_at, message,
           coalesce(string_agg(payload, '' ORDER BY seq) FILTER (kind = 'text'), '') AS text,
           coalesce('ERROR: ' || max(payload) FILTER (kind = 'error'), '') AS error,
           contains(text, '</think>') AS had_marker,
           CASE WHEN had_marker THEN substr(text, strpos(text, '</think>') + 8) ELSE '' END AS shown
    FROM valid_questions LEFT JOIN up_to_error ON request_id = question_id GROUP BY 1, 2, 3
)"""

BATCH_GENERATE = f"""
WITH {VALID_QUESTIONS},
chunks AS (
    SELECT question_id, reply, unnest(range((length(reply) + 11) // 12)) AS i
    FROM (SELECT *, '<think>cek</think>' || message AS reply FROM valid_questions)
    WHERE length(message) <= 1000
)
SELECT question_id AS request_id, CAST(i AS INTEGER) AS seq,
       CAST(json_object('response', substr(reply, 12 * i + 1, 12),
                        'done', 12 * i + 12 >= length(reply)) AS VARCHAR) AS line,
       substr(reply, 12 * i + 1, 12) AS chunk, CAST(NULL AS VARCHAR) AS failure
FROM chunks
UNION ALL
SELECT question_id, 0, NULL, NULL, 'prompt too long' FROM valid_questions
WHERE length(message) > 1000
"""

ANSWER_QUESTIONS = f"""
WITH prompts AS (
    SELECT question_id, route, string_split(prompt, chr(10)) AS lines,
           list_max(list_transform(lines, lambda line: length(line))) > 1000 AS failed,
           list_filter(lines[:list_position(lines, '---')],
                       lambda line: contains(line, 'Terakhir tercatat pada')) AS quoted
    FROM ({GROUND_QUESTIONS})
)
SELECT question_id, route,
       CASE WHEN failed THEN 'ERROR: prompt too long' WHEN len(quoted) = 0 THEN 'Tidak ada data.'
            ELSE array_to_string(quoted, chr(10)) END AS answer,
       failed
FROM prompts
"""

RESUME_GENERATION = f"""
WITH {_REPLIES},
complete AS (
    SELECT request_id FROM documents GROUP BY request_id
    HAVING min(seq) = 0 AND max(seq) = count(*) - 1
       AND bool_or(CAST(json_extract(line, '$.done') AS VARCHAR) = 'true')
    EXCEPT SELECT request_id FROM records WHERE kind = 'error'
)
SELECT question_id, CASE WHEN request_id IS NULL THEN 'regenerated' ELSE 'recorded' END AS source,
       CASE WHEN request_id IS NOT NULL THEN shown
            WHEN length(message) > 1000 THEN 'ERROR: prompt too long' ELSE message END AS answer,
       request_id IS NULL AND length(message) > 1000 AS failed
FROM replies LEFT JOIN complete ON request_id = question_id
"""

PARSE_CHUNKS = f"WITH {_RECORDS} SELECT * FROM records"

RELAY_MODEL_OUTPUT = f"""
WITH {_RECORDS},
texts AS (
    SELECT *, string_agg(payload, '') OVER (PARTITION BY request_id ORDER BY seq) AS so_far
    FROM records WHERE kind = 'text'
),
passing AS (
    SELECT request_id, seq, kind,
           right(substr(so_far, strpos(so_far, '</think>') + 8), length(payload)) AS payload
    FROM texts WHERE contains(so_far, '</think>')
    UNION ALL
    SELECT * FROM records WHERE kind = 'error'
)
SELECT *, CAST(json_object(kind, payload) AS VARCHAR) AS line
FROM passing WHERE kind = 'error' OR payload <> ''
"""

ASSEMBLE_ANSWERS = f"""
WITH {_REPLIES} SELECT question_id, shown || error AS answer, error <> '' AS failed FROM replies
"""

ASSEMBLE_ANSWERS_MARKER_OPTIONAL = f"""
WITH {_REPLIES}
SELECT question_id, CASE WHEN had_marker THEN shown ELSE text END || error AS answer, had_marker,
       error <> '' AS failed
FROM replies
"""

RESPONSE_HEALTH = f"""
WITH {_REPLIES},
starts AS (SELECT request_id, min(emitted_at) AS first_at FROM model_lines GROUP BY request_id)
SELECT {utc_date("asked_at")} AS day,
       CASE WHEN first_at IS NULL THEN 'no_lines' WHEN error <> '' THEN 'failed'
            WHEN NOT had_marker THEN 'no_marker' ELSE 'answered' END AS outcome,
       count(*) AS n_questions, CAST(sum(length(text) - length(shown)) AS BIGINT) AS hidden_chars,
       CAST(sum(length(shown)) AS BIGINT) AS shown_chars,
       avg({seconds_between("asked_at", "first_at")}) AS mean_first_line_seconds
FROM replies LEFT JOIN starts ON request_id = question_id GROUP BY 1, 2
"""

ANSWER_STATUS_AUDIT = f"""
SELECT question_id, device_id, status,
       nullif(regexp_extract(lower(answer), 'online|offline|standby'), '') AS claimed_status,
       CASE WHEN claimed_status IS NULL THEN 'no_claim'
            WHEN claimed_status = lower(trim(status, ' ')) THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM ({RETRIEVE_BY_ID}) JOIN ({ASSEMBLE_ANSWERS}) USING (question_id)
WHERE found AND NOT failed AND answer <> ''
"""
