"""Parse streamed model output into user-facing answers.

A reply is a sequence of JSON lines, each containing a text chunk or an error. The text starts with
the model's reasoning, terminated by a marker that may be split across lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    expr,
    isnotnull,
    lit,
    shiftright,
    to_json,
    try_parse_json,
    when,
)

from fleetpulse.functions.json_values import get_field, is_field_true, get_string_field
from fleetpulse.functions.text import concat_ordered
from fleetpulse.operators.reply_blocks import (
    ERROR,
    FATAL,
    SKIP,
    TEXT,
    parse_block_records,
    build_reply_blocks,
    extract_visible_records,
)

# The marker that ends the model's reasoning, and the prefix for errors appended to an answer.
REASONING_END_MARKER = "</think>"
ANSWER_ERROR_PREFIX = "ERROR: "


@dataclass(frozen=True)
class ErrorMessages:
    """User-facing text for failed calls, model-reported errors and malformed responses."""

    failure_prefix: str = ""
    error_prefix: str = ""
    bad_response: str = "bad response"


def classify_lines(
    lines: DataFrame, messages: ErrorMessages = ErrorMessages()
) -> DataFrame:
    """Parse each line into a record with a ``kind``, a ``payload`` and a ``done`` flag.

    A ``response`` key takes precedence over an ``error`` key. Failed calls and non-string responses
    are fatal. Each line maps to exactly one record, so this also supports streaming DataFrames.
    """
    decoded = lines.withColumn("document", try_parse_json("line")).withColumn(
        "text", get_string_field("document", "response")
    )
    error = get_field("document", "error")
    error_text = coalesce(get_string_field("document", "error"), to_json(error))
    cases = [
        (isnotnull("failure"), FATAL, concat(lit(messages.failure_prefix), "failure")),
        (isnotnull("text"), TEXT, col("text")),
        (
            get_field("document", "response").isNotNull(),
            FATAL,
            lit(messages.bad_response),
        ),
        (error.isNotNull(), ERROR, concat(lit(messages.error_prefix), error_text)),
    ]
    kind = coalesce(*(when(condition, kind) for condition, kind, _ in cases), lit(SKIP))
    payload = coalesce(*(when(condition, text) for condition, _, text in cases))
    done = is_field_true("document", "done")
    return decoded.select(
        "request_id",
        "seq",
        kind.alias("kind"),
        payload.alias("payload"),
        done.alias("done"),
    )


def parse_chunks(
    lines: DataFrame, messages: ErrorMessages = ErrorMessages()
) -> DataFrame:
    """Return each reply's deduplicated text and error records, up to its first fatal error."""
    return parse_block_records(
        build_reply_blocks(classify_lines(lines, messages), REASONING_END_MARKER)
    )


def strip_reasoning(
    records: DataFrame, marker: str = REASONING_END_MARKER, require_marker: bool = True
) -> DataFrame:
    """Remove each reply's text up to and including its first marker, preserving error records.

    Remaining records keep their ``seq`` and are not trimmed. A reply without a marker is treated
    as all reasoning unless ``require_marker`` is false. Accepts the output of ``classify_lines``
    or ``parse_chunks``.
    """
    return extract_visible_records(build_reply_blocks(records, marker, require_marker))


def encode_records(records: DataFrame) -> DataFrame:
    """Serialize each record into ``line``, a JSON object of the form ``{kind: payload}``."""
    return records.withColumn("line", to_json(create_map("kind", "payload")))


def summarize_replies(
    records: DataFrame, marker: str = REASONING_END_MARKER, require_marker: bool = True
) -> DataFrame:
    """Aggregate each reply into one row, up to its first ``error``, where a user stops reading.

    The output includes the ``shown`` text, ``shown_chars``, ``hidden_chars`` and ``had_marker``.
    Only visible text is concatenated across blocks, and that is pruned if ``shown`` is unused.
    """
    blocks = build_reply_blocks(
        records, marker, require_marker, stop_kinds=(FATAL, ERROR)
    )
    return blocks.groupBy("request_id").agg(
        concat_ordered("block", expr("substr(text, n_hidden + 1)")).alias("shown"),
        expr("sum(length(text) - n_hidden)").alias("shown_chars"),
        F.sum("n_hidden").alias("hidden_chars"),
        F.max("had_marker").alias("had_marker"),
        F.max("stopped_by").alias("error"),
    )


def assemble_answers(
    questions: DataFrame,
    records: DataFrame,
    marker: str = REASONING_END_MARKER,
    require_marker: bool = True,
) -> DataFrame:
    """Add the user-facing ``answer``, ``had_marker`` and ``failed`` to each question.

    An error is appended to the preceding text. A question without records gets an empty answer.
    """
    replies = summarize_replies(records, marker, require_marker)
    replies_by_question = replies.withColumnRenamed("request_id", "question_id")
    joined = questions.join(replies_by_question, "question_id", "left")
    answer = concat_ws("", "shown", concat(lit(ANSWER_ERROR_PREFIX), "error"))
    return joined.select(
        *questions.columns,
        answer.alias("answer"),
        expr("had_marker IS TRUE").alias("had_marker"),
        isnotnull("error").alias("failed"),
    )


def find_complete_replies(lines: DataFrame) -> DataFrame:
    """Return the ``request_id`` of each reply with no sequence gaps, no errors and a ``done`` line.

    Sequence numbers are tracked in 64-bit masks to deduplicate without shuffling individual lines.
    """
    masks = (
        classify_lines(lines)
        .groupBy("request_id", shiftright("seq", 6))
        .agg(
            expr("bit_count(bit_or(shiftleft(1L, seq & 63)))").alias("n_lines"),
            F.min("seq").alias("first"),
            F.max("seq").alias("last"),
            F.max("done").alias("done"),
            F.max(col("kind").isin(ERROR, FATAL)).alias("failed"),
        )
    )
    is_complete = "min(first) = 0 AND max(last) = sum(n_lines) - 1 AND max(done) AND NOT max(failed)"
    completeness = masks.groupBy("request_id").agg(expr(is_complete).alias("sound"))
    return completeness.filter("sound").select("request_id")
