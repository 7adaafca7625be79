"""Model inference and reply parsing queries. Offline stub models are used by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object

from fleetpulse.inference import generation
from fleetpulse.inference.clients import EchoClient, ContextEchoClient
from fleetpulse.inference.generation import Model
from fleetpulse.operators import replies, reply_quality
from fleetpulse.operators.prompts import build_request
from fleetpulse.operators.questions import parse_questions, filter_valid_questions
from fleetpulse.operators.retrieval import ActivityIndex
from fleetpulse.plans import assistant
from fleetpulse.queries.activity import materialize_index
from fleetpulse.sources.tables import read_fleet, read_table
from fleetpulse.sources.workspace import create_scratch_dir

ECHO_MODEL = Model(EchoClient())
QUOTING_MODEL = Model(ContextEchoClient())


def batch_generate(
    spark: SparkSession, data_dir: str, model: Model = ECHO_MODEL
) -> DataFrame:
    """Send each valid message to the model unchanged and return all streamed response lines."""
    requests = build_request(_build_ungrounded_prompts(spark, data_dir), model.name)
    lines = generation.batch_generate(
        requests, model, create_scratch_dir(spark, "lines")
    )
    chunk = get_json_object("line", "$.response").alias("chunk")
    return lines.select("request_id", "seq", "line", chunk, "failure")


def answer_questions(
    spark: SparkSession, data_dir: str, model: Model = QUOTING_MODEL
) -> DataFrame:
    """Generate a grounded answer for each valid question."""
    index = materialize_index(spark, data_dir)
    run_dir = create_scratch_dir(spark, "answers")
    answers = assistant.answer_questions(
        _read_questions(spark, data_dir), index, model, run_dir
    )
    return answers.select("question_id", "route", "answer", "failed")


def resume_generation(
    spark: SparkSession, data_dir: str, model: Model = ECHO_MODEL
) -> DataFrame:
    """Return each valid question's recorded answer, regenerating it if missing or incomplete."""
    answers = assistant.resume_generation(
        _build_ungrounded_prompts(spark, data_dir),
        _read_model_lines(spark, data_dir),
        model,
        create_scratch_dir(spark, "lines"),
    )
    return answers.select("question_id", "source", "answer", "failed")


def parse_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the recorded model lines into text and error records."""
    return replies.parse_chunks(_read_model_lines(spark, data_dir))


def relay_model_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip reasoning and encode the remaining text and errors as JSON lines for clients."""
    records = replies.classify_lines(_read_model_lines(spark, data_dir))
    return replies.encode_records(replies.strip_reasoning(records))


def assemble_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the answer each user saw from the recorded lines."""
    questions = filter_valid_questions(_read_questions(spark, data_dir))
    answers = assistant.attach_answers(questions, _read_model_lines(spark, data_dir))
    return answers.select("question_id", "answer", "failed")


def assemble_answers_marker_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct recorded answers, keeping the full text of replies with no reasoning marker."""
    questions = filter_valid_questions(_read_questions(spark, data_dir))
    settings = assistant.Settings(require_marker=False)
    answers = assistant.attach_answers(
        questions, _read_model_lines(spark, data_dir), settings
    )
    return answers.select("question_id", "answer", "had_marker", "failed")


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily reply outcomes, first-line latency and reasoning length."""
    lines = _read_model_lines(spark, data_dir)
    return reply_quality.response_health(_read_questions(spark, data_dir), lines)


def answer_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the status stated in each recorded answer against the device's retrieved status."""
    parsed = parse_questions(_read_questions(spark, data_dir))
    index = ActivityIndex(*read_fleet(spark, data_dir))
    return reply_quality.answer_status_audit(
        parsed, _read_model_lines(spark, data_dir), index
    )


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions")


def _read_model_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_lines")


def _build_ungrounded_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    questions = filter_valid_questions(_read_questions(spark, data_dir))
    return questions.selectExpr("question_id", "message AS prompt")
