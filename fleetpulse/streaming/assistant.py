"""Streaming jobs that answer questions and monitor the model's first-response latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, least, lit, when

from fleetpulse import schemas
from fleetpulse.functions.times import SECOND, micros_between
from fleetpulse.inference.generation import Model, generate_batches
from fleetpulse.operators.live_retrieval import attach_facts_as_of
from fleetpulse.operators.prompts import build_request
from fleetpulse.operators.questions import (
    parse_questions,
    parse_chat_posts,
    validate_questions,
)
from fleetpulse.operators.replies import encode_records
from fleetpulse.operators.reply_blocks import ERROR
from fleetpulse.operators.retrieval import ActivityIndex
from fleetpulse.plans.assistant import Settings, answer_questions, store_prompts
from fleetpulse.plans.index import StoredIndex
from fleetpulse.scale.skew import join_dimension
from fleetpulse.sources.workspace import materialize
from fleetpulse.streaming.job import StreamJob
from fleetpulse.streaming.relay import ReplyRelay

# Client-facing errors for a post with an empty message and for any other invalid post.
EMPTY_MESSAGE_ERROR = "Pesan tidak boleh kosong"
BAD_BODY_ERROR = "bad body"


class Answers(StreamJob):
    """Answer valid questions independently. Each batch reads a stored index's latest version."""

    def __init__(
        self,
        index: ActivityIndex,
        model: Model,
        folder: str,
        settings: Settings = Settings(),
    ):
        super().__init__(index.spark, folder)
        # Build the index now so its tables outlive the first batch's scratch scope.
        self.index = index.build()
        self.model, self.settings = model, settings
        self.answers = self.table(
            "answers",
            "question_id BIGINT, asked_at TIMESTAMP, route STRING, answer STRING, failed BOOLEAN",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.answers.has(batch_id):
            run_dir = f"{self.folder}/runs/{batch_id}"
            answers = answer_questions(
                batch_df, self.index.build(), self.model, run_dir, self.settings
            )
            self.answers.append(answers, batch_id)

    def result(self) -> DataFrame:
        return self.answers.read()


class ChatReplies(ReplyRelay):
    """End-to-end chat pipeline that turns raw request bodies into reply records.

    A rejected post produces one error record and is never sent to the model. Inference runs in
    ``waves``; each wave's lines are relayed once stored, without waiting for later waves.
    """

    def __init__(
        self,
        index: ActivityIndex,
        model: Model,
        folder: str,
        settings: Settings = Settings(),
    ):
        super().__init__(index.spark, folder, settings.marker, settings.errors)
        if not settings.require_marker:
            raise ValueError(
                "A reply cannot be relayed early if it may turn out to have no marker"
            )
        self.index = index.build()
        self.model = model
        self.settings = settings

    def prepare(self, posts: DataFrame) -> DataFrame:
        return parse_chat_posts(posts).selectExpr(
            "post_id AS question_id", "outcome", "message"
        )

    def process(self, batch_df: DataFrame, batch_id: int | str) -> None:
        rejections = batch_df.filter("outcome <> 'accepted'").select(
            col("question_id").alias("request_id"),
            lit(0).alias("seq"),
            lit(ERROR).alias("kind"),
            when(col("outcome") == "empty", EMPTY_MESSAGE_ERROR)
            .otherwise(BAD_BODY_ERROR)
            .alias("payload"),
        )
        self.records.append(encode_records(rejections), f"{batch_id}-rejected")
        accepted = batch_df.filter("outcome = 'accepted'").drop("outcome")
        run_dir = f"runs/{batch_id}"
        prompts = store_prompts(
            accepted,
            self.index.build(),
            f"{self.folder}/{run_dir}/prompts",
            self.settings,
        )
        lines = self.table(f"{run_dir}/lines", schemas.MODEL_LINES)
        for wave_id in generate_batches(
            build_request(prompts, self.model.name), self.model, lines
        ):
            super().process(lines.read_batch(wave_id), f"{batch_id}-{wave_id}")

    def result(self) -> DataFrame:
        return super().result().withColumnRenamed("request_id", "post_id")


class LiveGrounding(StreamJob):
    """Incrementally update ``index`` from logs and ground each question in point-in-time facts.

    The two streams must stay in sync: each batch contains all rows that arrived in one interval.
    Within a batch, ``received_at`` and ``asked_at`` determine which rows are visible to a question.
    """

    def __init__(
        self, registry: DataFrame, folder: str, settings: Settings = Settings()
    ):
        super().__init__(registry.sparkSession, folder)
        self.registry, self.settings = registry, settings
        self.index = StoredIndex(self.spark, f"{folder}/index")
        self.grounded = self.table(
            "grounded", "question_id BIGINT, route STRING, facts STRING"
        )

    def prepare(self, logs: DataFrame, questions: DataFrame) -> DataFrame:
        return logs.drop("log_id").unionByName(questions, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        logs = batch_df.filter("received_at IS NOT NULL")
        settings = self.settings
        # Ground questions before updating the index, so a retried batch produces the same facts.
        if not self.grounded.has(batch_id):
            questions = batch_df.select("question_id", "message", "asked_at").dropna()
            grounded = attach_facts_as_of(
                parse_questions(questions, settings.vocabulary).drop("message"),
                self.index,
                logs,
                self.registry,
                settings.wording,
                settings.ignore_case,
            )
            self.grounded.append(grounded, batch_id)
        self.index.update(logs, batch_id, self.registry)

    def result(self) -> DataFrame:
        return self.grounded.read()


class ResponseTimeouts(StreamJob):
    """Flag valid questions that received no model line within ``seconds``.

    An outer stream-stream join would need a watermark, which drops late lines and delays output for
    the latest questions. Instead, a question counts as timed out until a line emitted within the
    timeout arrives. Lines that arrive before their question are buffered in a table.
    """

    def __init__(self, spark: SparkSession, folder: str, seconds: int = 30):
        super().__init__(spark, folder)
        self.limit = seconds * SECOND
        self.questions = self.history(
            "questions",
            "question_id BIGINT, asked_at TIMESTAMP, valid BOOLEAN, first_line_at TIMESTAMP",
            keys=["question_id"],
        )
        self.early_lines = self.history(
            "early_lines",
            "question_id BIGINT, emitted_at TIMESTAMP",
            keys=["question_id"],
        )

    def prepare(self, questions: DataFrame, lines: DataFrame) -> DataFrame:
        question_events = validate_questions(questions).select(
            "question_id", "asked_at", "valid"
        )
        line_events = lines.filter("failure IS NULL").selectExpr(
            "request_id AS question_id", "emitted_at"
        )
        return question_events.unionByName(line_events, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_lines = batch_df.select("question_id", "emitted_at").dropna()
        new_questions = batch_df.drop("emitted_at").dropna()
        lines = new_lines.union(self.early_lines.matching(new_questions))
        stored = self.questions.matching(new_lines)
        affected = materialize(
            stored.unionByName(new_questions, allowMissingColumns=True), "questions"
        )
        within_timeout = (
            join_dimension(
                lines, affected.select("question_id", "asked_at"), ["question_id"]
            )
            .filter(micros_between("asked_at", "emitted_at").between(0, self.limit))
            .groupBy("question_id")
            .agg(F.min("emitted_at").alias("earliest"))
        )
        updated = affected.join(within_timeout, "question_id", "left")
        self.questions.upsert(
            updated.withColumn("first_line_at", least("first_line_at", "earliest")),
            batch_id,
        )
        known_ids = affected.select("question_id")
        early_lines = join_dimension(new_lines, known_ids, ["question_id"], "left_anti")
        self.early_lines.upsert(
            early_lines.distinct(), batch_id, replacing=new_questions
        )

    def result(self) -> DataFrame:
        return (
            self.questions.read()
            .filter("valid")
            .select(
                "question_id",
                "first_line_at",
                isnull("first_line_at").alias("timed_out"),
            )
        )
