"""Quality metrics for model replies: outcomes, latency and status accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_substr,
    trim,
    when,
)

from fleetpulse.functions.status import STATUSES
from fleetpulse.functions.times import micros_between, total_seconds, utc_date
from fleetpulse.operators.questions import filter_valid_questions
from fleetpulse.operators.replies import (
    assemble_answers,
    classify_lines,
    summarize_replies,
)
from fleetpulse.operators.retrieval import ActivityIndex, retrieve_by_id


def response_health(questions: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute question and character counts and mean first-line latency by UTC day and outcome."""
    first_lines = lines.groupBy("request_id").agg(
        F.min("emitted_at").alias("first_line_at")
    )
    replies = summarize_replies(classify_lines(lines)).join(first_lines, "request_id")
    outcome = (
        when(isnull("first_line_at"), "no_lines")
        .when(isnotnull("error"), "failed")
        .when(col("had_marker"), "answered")
        .otherwise("no_marker")
    )
    total_latency = total_seconds(micros_between("asked_at", "first_line_at"))
    return (
        filter_valid_questions(questions)
        .join(
            replies.withColumnRenamed("request_id", "question_id"),
            "question_id",
            "left",
        )
        .fillna(0, ["hidden_chars", "shown_chars"])
        .groupBy(utc_date("asked_at").alias("day"), outcome.alias("outcome"))
        .agg(
            count("*").alias("n_questions"),
            F.sum("hidden_chars").alias("hidden_chars"),
            F.sum("shown_chars").alias("shown_chars"),
            (total_latency / count("*")).alias("mean_first_line_seconds"),
        )
    )


def answer_status_audit(
    parsed: DataFrame, lines: DataFrame, index: ActivityIndex
) -> DataFrame:
    """Compare the first status mentioned in each answer with its device's retrieved status."""
    retrieved = retrieve_by_id(parsed, index)
    matched = retrieved.filter("found").select("question_id", "device_id", "status")
    answers = assemble_answers(matched, classify_lines(lines)).filter(
        "NOT failed AND answer <> ''"
    )
    claimed_status = regexp_substr(lower("answer"), lit("|".join(STATUSES)))
    verdict = (
        when(isnull("claimed_status"), "no_claim")
        .when(col("claimed_status") == lower(trim("status")), "agrees")
        .otherwise("differs")
    )
    claims = answers.select(*matched.columns, claimed_status.alias("claimed_status"))
    return claims.withColumn("verdict", verdict)
