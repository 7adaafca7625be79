"""Parse raw chat requests into questions with an intent, a device id and a model term."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    try_parse_json,
    upper,
    when,
)

from fleetpulse.functions.json_values import is_json_object, get_field, get_string_field
from fleetpulse.functions.text import strip_white_space

DEVICE_INTENT = "check_device_status"
UNKNOWN_INTENT = "unknown"

# Intent keywords and entity patterns, matched against the lowercased message. The digit and word
# character classes are Unicode-aware.
KEYWORDS = ("status", "cek", "perangkat", "device")
DEVICE_ID_PATTERN = r"[a-z]{2,5}\p{Nd}{2,5}|[a-z]{3,5}-[\p{L}\p{N}_]{3}-\p{Nd}{3}"
MODEL_TERM_PATTERN = r"olt|router|server|switch|huawei|cisco|zte|samsung|dev \p{Nd}+|model [\p{L}\p{N}_]+"


@dataclass(frozen=True)
class Vocabulary:
    """Keywords and regex patterns for intent classification and entity extraction."""

    keywords: Sequence[str] = KEYWORDS
    device_id: str = DEVICE_ID_PATTERN
    model_term: str = MODEL_TERM_PATTERN


def parse_chat_posts(posts: DataFrame) -> DataFrame:
    """Replace each request ``body`` with an ``outcome`` and, if accepted, its trimmed ``message``.

    The outcome is ``bad_body`` unless the body is a JSON object whose ``message`` is a string, null
    or missing. It is ``empty`` if the message is blank, null or missing.
    """
    raw_message = get_field("document", "message")
    decoded = posts.withColumn("document", try_parse_json("body")).withColumn(
        "message", strip_white_space(get_string_field("document", "message"))
    )
    has_invalid_type = (
        raw_message.isNotNull() & ~is_variant_null(raw_message) & isnull("message")
    )
    outcome = (
        when(~is_json_object("document") | has_invalid_type, "bad_body")
        .when(col("message") != "", "accepted")
        .otherwise("empty")
    )
    return decoded.select(
        *posts.drop("body").columns,
        outcome.alias("outcome"),
        nullif("message", lit("")).alias("message"),
    )


def validate_questions(questions: DataFrame) -> DataFrame:
    """Trim each ``message`` and add a ``valid`` flag, true if it is neither null nor empty."""
    trimmed = questions.withColumn("message", strip_white_space("message"))
    return trimmed.withColumn("valid", expr("(message <> '') IS TRUE"))


def filter_valid_questions(questions: DataFrame) -> DataFrame:
    """Trim each ``message`` and drop questions where it is null or empty."""
    return validate_questions(questions).filter("valid").drop("valid")


def classify_intent(
    questions: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Add ``intent``. Any keyword match, even inside a word, indicates a status question."""
    lowered = lower("message")
    has_keyword = reduce(
        operator.or_, (lowered.contains(word) for word in keywords), lit(False)
    )
    return questions.withColumn(
        "intent", when(has_keyword, DEVICE_INTENT).otherwise(UNKNOWN_INTENT)
    )


def extract_device_id(
    classified: DataFrame, pattern: str = DEVICE_ID_PATTERN
) -> DataFrame:
    """Add ``device_id``: the first match of ``pattern`` in a status question, uppercased."""
    return _extract_entity(classified, "device_id", pattern).withColumn(
        "device_id", upper("device_id")
    )


def extract_model_term(
    classified: DataFrame, pattern: str = MODEL_TERM_PATTERN
) -> DataFrame:
    """Add ``model_term``: the first device type, vendor or model phrase in a status question."""
    return _extract_entity(classified, "model_term", pattern)


def parse_questions(
    questions: DataFrame, vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Return the valid questions with their ``intent``, ``device_id`` and ``model_term``."""
    return (
        filter_valid_questions(questions)
        .transform(classify_intent, vocabulary.keywords)
        .transform(extract_device_id, vocabulary.device_id)
        .transform(extract_model_term, vocabulary.model_term)
    )


def filter_by_entity(parsed: DataFrame, entity_col: str) -> DataFrame:
    """Keep questions where ``entity_col`` (``device_id`` or ``model_term``) is not null."""
    # The explode blocks predicate pushdown, which would make Spark evaluate the regex three times.
    with_barrier = parsed.withColumn(entity_col, explode(array(entity_col)))
    return with_barrier.filter(isnotnull(entity_col))


def _extract_entity(classified: DataFrame, name: str, pattern: str) -> DataFrame:
    first_match = regexp_extract(lower("message"), pattern, 0)
    extracted = classified.withColumn(
        name, when(col("intent") == DEVICE_INTENT, first_match)
    )
    return extracted.withColumn(name, when(col(name) != "", col(name)))
