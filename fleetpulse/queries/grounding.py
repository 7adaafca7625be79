"""Queries for chat request ingestion, retrieval, prompt grounding and question analytics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.learning import messages
from fleetpulse.operators import prompts, questions, retrieval, retrieval_quality
from fleetpulse.operators.retrieval import ActivityIndex
from fleetpulse.plans import assistant
from fleetpulse.plans.index import StoredIndex
from fleetpulse.queries.activity import (
    latest_status,
    materialize_activity,
    materialize_index,
)
from fleetpulse.schemas import ACTIVITY_COLUMNS
from fleetpulse.sources.files import scan_activity
from fleetpulse.sources.tables import read_fleet, read_table
from fleetpulse.sources.workspace import create_scratch_dir

BRIEF_PROMPT = (
    "Asisten jaringan.",
    "{facts}",
    "---",
    "Pertanyaan Pengguna: {question}",
    "---",
    "Jawab singkat.",
    "---",
    "Jawaban:",
)


def chat_request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw chat requests and return whether each was accepted or rejected."""
    posts = read_table(spark, data_dir, "chat_posts")
    ingested = assistant.ingest_chat_posts(posts, create_scratch_dir(spark, "intake"))
    return ingested.select("post_id", "outcome", "message")


def validate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each message and flag it as valid if it is non-empty."""
    validated = questions.validate_questions(_read_questions(spark, data_dir))
    return validated.select("question_id", "message", "valid")


def parse_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the intent, device ID and model term from each valid question."""
    return _load_parsed_questions(spark, data_dir).select(
        "question_id", "intent", "device_id", "model_term"
    )


def retrieve_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest activity record for the device ID in each question."""
    results = retrieval.retrieve_by_id(
        _load_parsed_questions(spark, data_dir), _build_index(spark, data_dir)
    )
    return results.select("question_id", "found", *ACTIVITY_COLUMNS)


def retrieve_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest activity records matching each question's model term."""
    return retrieval.retrieve_by_model(
        _load_parsed_questions(spark, data_dir), _build_index(spark, data_dir)
    )


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an answer route to each valid question."""
    routed = retrieval.route_questions(
        _load_parsed_questions(spark, data_dir), _build_index(spark, data_dir)
    )
    return routed.select("question_id", "device_id", "model_term", "route")


def route_questions_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes and devices from case-insensitive model search, alongside default routes."""
    return retrieval_quality.compare_routes_by_case_sensitivity(
        _load_parsed_questions(spark, data_dir), _build_index(spark, data_dir)
    )


def status_at_question_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested device's last known status as of the time of the question."""
    parsed = _load_parsed_questions(spark, data_dir)
    return retrieval_quality.status_at_question_time(
        parsed, *read_fleet(spark, data_dir)
    )


def format_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each device's current status as a sentence and as a bullet."""
    return (
        latest_status(spark, data_dir)
        .transform(prompts.format_status, prompts.SENTENCE_TEMPLATE, "sentence")
        .transform(prompts.format_status, prompts.BULLET_TEMPLATE, "bullet")
        .select("device_id", "sentence", "bullet")
    )


def model_device_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a bullet list of recently seen devices for each requested model term."""
    return prompts.render_device_list(
        _build_index(spark, data_dir).term_hits(_load_parsed_questions(spark, data_dir))
    )


def build_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facts and context paragraph for each valid question."""
    routed = prompts.attach_facts(
        _load_parsed_questions(spark, data_dir), materialize_index(spark, data_dir)
    )
    return prompts.build_context(routed).select(
        "question_id", "route", "facts", "context"
    )


def ground_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full prompt for each valid question, grounded in the stored activity table."""
    activity = scan_activity(spark, materialize_activity(spark, data_dir))
    index = StoredIndex(spark, create_scratch_dir(spark, "index")).update(
        activity, "history"
    )
    grounded = assistant.ground_questions(_read_questions(spark, data_dir), index)
    return grounded.selectExpr(
        "question_id", "message AS question", "route", "facts", "prompt"
    )


def build_requests(
    spark: SparkSession,
    data_dir: str,
    template: Sequence[str] = BRIEF_PROMPT,
    model: str = prompts.DEFAULT_MODEL,
) -> DataFrame:
    """Build the JSON request for each valid question using the given prompt template."""
    settings = assistant.Settings(wording=prompts.PromptTemplates(prompt=template))
    questions_df = _read_questions(spark, data_dir)
    index = materialize_index(spark, data_dir)
    grounded = assistant.ground_questions(questions_df, index, settings)
    return prompts.build_request(grounded, model).select("request_id", "prompt", "body")


def daily_route_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of questions per route."""
    return retrieval_quality.daily_route_mix(
        _read_questions(spark, data_dir), _build_index(spark, data_dir)
    )


def unanswered_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested device IDs and model terms with no match, and the cause of each miss."""
    parsed = _load_parsed_questions(spark, data_dir)
    return retrieval_quality.unanswered_entities(parsed, *read_fleet(spark, data_dir))


def hidden_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching devices omitted from the answer per model term, in total and offline."""
    return retrieval_quality.hidden_devices(
        _load_parsed_questions(spark, data_dir), _build_index(spark, data_dir)
    )


def suggest_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three fuzzy matches for each mistyped device ID."""
    parsed = _load_parsed_questions(spark, data_dir)
    return retrieval_quality.suggest_device_ids(parsed, *read_fleet(spark, data_dir))


def learned_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid question's model-predicted intent alongside its keyword-based intent."""
    labels = read_table(spark, data_dir, "question_labels")
    return messages.predict_intent(_read_questions(spark, data_dir), labels)


def off_topic_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the questions rejected as off topic into themes."""
    return messages.cluster_off_topic_questions(_read_questions(spark, data_dir))


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions")


def _load_parsed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.parse_questions(_read_questions(spark, data_dir)).drop("message")


def _build_index(spark: SparkSession, data_dir: str) -> ActivityIndex:
    return ActivityIndex(*read_fleet(spark, data_dir))
