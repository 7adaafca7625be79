"""Queries that replay tables to each streaming job in arrival order and return its output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract

from fleetpulse.inference.generation import Model
from fleetpulse.operators.retrieval import ActivityIndex
from fleetpulse.queries.activity import materialize_activity, materialize_index
from fleetpulse.queries.answering import QUOTING_MODEL
from fleetpulse.sources.files import read_current, text_lines
from fleetpulse.sources.replay import (
    DEFAULT_DELIVERIES,
    Feed,
    file_key,
    land_delivery,
    replay,
    unpack_files,
)
from fleetpulse.sources.tables import read_table
from fleetpulse.sources.workspace import create_scratch_dir
from fleetpulse.streaming.activity import ActivityEtl, HourlyStatus, LatestStatus
from fleetpulse.streaming.alerts import OutageAlerts, SilenceAlerts
from fleetpulse.streaming.assistant import (
    Answers,
    ChatReplies,
    LiveGrounding,
    ResponseTimeouts,
)
from fleetpulse.streaming.job import StreamJob
from fleetpulse.streaming.landing import CsvLanding
from fleetpulse.streaming.relay import ReplyRelay

_ARRIVAL = {
    "chat_posts": "posted_at",
    "device_logs": "received_at",
    "model_lines": "emitted_at",
    "questions": "asked_at",
}


def csv_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files, with headers, over several deliveries and return per-file statistics."""
    archive_df = read_table(spark, data_dir, "log_csv_lines")
    staged_files = unpack_files(archive_df, DEFAULT_DELIVERIES)
    landing_dir = create_scratch_dir(spark, "landing")
    job = CsvLanding(
        read_table(spark, data_dir, "device_info"), create_scratch_dir(spark, "stream")
    )
    for delivery in range(DEFAULT_DELIVERIES):
        land_delivery(spark, staged_files, delivery, landing_dir)
        ledger_df = job.run(text_lines(spark.readStream, landing_dir))
    file_names_df = (
        archive_df.select("file_name").distinct().select("file_name", file_key())
    )
    file_parts_df = ledger_df.withColumn(
        "file_key", regexp_extract("file", r"/file_key=(\w+)/part=", 1)
    )
    return (
        file_parts_df.join(file_names_df, "file_key")
        .groupBy("file_name", "header")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_malformed", "n_loaded")
            ),
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
        )
    )


def stream_activity_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched logs, with resent records deduplicated."""
    return _run_log_replay(ActivityEtl, spark, data_dir)


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's current status and status counts."""
    parallelism = spark.sparkContext.defaultParallelism
    return _run_log_replay(
        partial(LatestStatus, state_partitions=parallelism), spark, data_dir
    )


def stream_hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status counts per location and hour, including late-arriving rows."""
    return _run_log_replay(HourlyStatus, spark, data_dir)


def stream_outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when devices went offline or recovered."""
    return _run_log_replay(OutageAlerts, spark, data_dir)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for devices that sent no logs for three days, with the time each resumed."""
    return _run_log_replay(SilenceAlerts, spark, data_dir)


def stream_answers(
    spark: SparkSession, data_dir: str, model: Model = QUOTING_MODEL
) -> DataFrame:
    """Return the answer to each valid question."""
    index = materialize_index(spark, data_dir)
    return _run_replay(
        Answers(index, model, create_scratch_dir(spark, "stream")),
        data_dir,
        "questions",
    )


def stream_chat_replies(
    spark: SparkSession, data_dir: str, model: Model = QUOTING_MODEL
) -> DataFrame:
    """Return the response records for each raw chat request: text chunks or an error."""
    index = ActivityIndex(read_current(spark, materialize_activity(spark, data_dir)))
    job = ChatReplies(index, model, create_scratch_dir(spark, "stream"))
    return _run_replay(job, data_dir, "chat_posts")


def stream_live_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid question's route and facts, from logs received by the time it was asked."""
    job = LiveGrounding(
        read_table(spark, data_dir, "device_info"), create_scratch_dir(spark, "stream")
    )
    return _run_replay(job, data_dir, "device_logs", "questions")


def stream_strip_reasoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and errors relayed from the model output, with reasoning removed."""
    return _run_replay(
        ReplyRelay(spark, create_scratch_dir(spark, "stream")), data_dir, "model_lines"
    )


def stream_response_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the model started responding to each valid question within 30 seconds."""
    job = ResponseTimeouts(spark, create_scratch_dir(spark, "stream"))
    return _run_replay(job, data_dir, "questions", "model_lines")


def _run_log_replay(
    new_job: Callable[[DataFrame, str], StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = new_job(
        read_table(spark, data_dir, "device_info"), create_scratch_dir(spark, "stream")
    )
    return _run_replay(job, data_dir, "device_logs")


def _run_replay(job: StreamJob, data_dir: str, *table_names: str) -> DataFrame:
    feeds = [
        Feed(read_table(job.spark, data_dir, name), _ARRIVAL[name])
        for name in table_names
    ]
    replay(feeds, job.start)
    return job.result()
