"""The assistant's batch pipeline, from chat requests to answers."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetpulse import schemas
from fleetpulse.inference.generation import Model, batch_generate
from fleetpulse.operators.prompts import (
    PromptTemplates,
    attach_facts,
    build_context,
    build_prompt,
    build_request,
)
from fleetpulse.operators.questions import (
    Vocabulary,
    parse_questions,
    parse_chat_posts,
    filter_valid_questions,
)
from fleetpulse.operators.replies import (
    REASONING_END_MARKER,
    ErrorMessages,
    assemble_answers,
    classify_lines,
    find_complete_replies,
)
from fleetpulse.operators.retrieval import ActivityIndex
from fleetpulse.scale.skew import join_dimension
from fleetpulse.sources.batch_table import BatchTable
from fleetpulse.sources.files import sink_parquet
from fleetpulse.sources.workspace import materialize


@dataclass(frozen=True)
class Settings:
    """Configuration for question parsing, prompt building and reply parsing.

    ``ignore_case`` lets model terms match capitalised models. Disable ``require_marker`` for
    models whose replies do not start with a reasoning block.
    """

    vocabulary: Vocabulary = Vocabulary()
    ignore_case: bool = False
    wording: PromptTemplates = field(default_factory=PromptTemplates)
    marker: str = REASONING_END_MARKER
    require_marker: bool = True
    errors: ErrorMessages = ErrorMessages()


def ingest_chat_posts(posts: DataFrame, out_path: str) -> DataFrame:
    """Write chat requests partitioned by outcome; ``outcome=accepted`` holds the questions."""
    return sink_parquet(parse_chat_posts(posts), out_path, partition_by=["outcome"])


def ground_questions(
    questions: DataFrame, index: ActivityIndex, settings: Settings = Settings()
) -> DataFrame:
    """Add ``route``, ``facts``, ``context`` and ``prompt`` to each valid question."""
    return (
        parse_questions(questions, settings.vocabulary)
        .transform(attach_facts, index, settings.wording, settings.ignore_case)
        .transform(build_context, settings.wording.contexts)
        .transform(build_prompt, settings.wording.prompt)
    )


def store_prompts(
    questions: DataFrame,
    index: ActivityIndex,
    path: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Append new prompts to ``path`` and return the valid questions with ``route`` and ``prompt``.

    Each question is grounded only once, so the stored prompt is the one that was sent.
    """
    question_ddl = questions.drop("route", "prompt").schema.toNullable().toDDL()
    prompts = BatchTable(
        questions.sparkSession, path, f"{question_ddl}, route STRING, prompt STRING"
    )
    if not prompts.batches:
        prompts.append(ground_questions(questions, index, settings), 0)
        return prompts.read()
    new_questions = filter_valid_questions(questions).join(
        prompts.read(), "question_id", "left_anti"
    )
    if not new_questions.isEmpty():
        prompts.append(
            ground_questions(new_questions, index, settings), len(prompts.batches)
        )
    return prompts.read().join(questions, "question_id", "left_semi")


def answer_questions(
    questions: DataFrame,
    index: ActivityIndex,
    model: Model,
    run_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Add ``route``, the model's cleaned ``answer`` and a ``failed`` flag to each valid question.

    The ``prompts`` and raw response ``lines`` are persisted under ``run_dir``. Question ids already
    sent from that directory are not sent again.
    """
    prompts = store_prompts(questions, index, f"{run_dir}/prompts", settings)
    lines = batch_generate(
        build_request(prompts, model.name), model, f"{run_dir}/lines"
    )
    return attach_answers(prompts.drop("prompt"), lines, settings)


def resume_generation(
    prompts: DataFrame,
    recorded: DataFrame,
    model: Model,
    lines_path: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Resume an interrupted run, calling the model only for prompts without a complete reply.

    Writes each request's ``recorded`` or regenerated lines, never a mix, to ``lines_path``. The
    output is committed atomically as a new version, so ``recorded`` may be read from the same
    path. Resuming from the same lines again skips request batches that already completed.

    Returns the answers, with ``source`` set to ``recorded`` or ``regenerated``.
    """
    complete = materialize(find_complete_replies(recorded), "complete")
    pending = build_request(prompts, model.name).join(
        complete, "request_id", "left_anti"
    )
    pending = materialize(pending.select("request_id", "body"), "pending")
    batch = f"resumed-{_compute_fingerprint(recorded.select('request_id', 'seq', 'emitted_at'), pending)}"
    lines_table = BatchTable(prompts.sparkSession, lines_path, schemas.MODEL_LINES)
    if not lines_table.has(batch):
        new_lines = batch_generate(pending, model, f"{lines_path}/_redone/{batch}")
        reused_lines = join_dimension(recorded, complete, ["request_id"], "left_semi")
        lines_table.replace(
            reused_lines.select(*new_lines.columns).union(new_lines), batch
        )
    lines = lines_table.read_batch(batch)
    sources = complete.selectExpr("request_id AS question_id", "'recorded' AS source")
    with_source = prompts.join(sources, "question_id", "left").fillna(
        {"source": "regenerated"}
    )
    return attach_answers(with_source.drop("prompt"), lines, settings)


def attach_answers(
    questions: DataFrame, lines: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Add the ``answer`` assembled from raw model lines and a ``failed`` flag to each question."""
    records = classify_lines(lines, settings.errors)
    return assemble_answers(
        questions, records, settings.marker, settings.require_marker
    )


def _compute_fingerprint(*dfs: DataFrame) -> str:
    """Return an order-independent hash of all rows in the given DataFrames."""
    hashes = reduce(
        DataFrame.union, (df.selectExpr("xxhash64(*) AS hash") for df in dfs)
    )
    hash_sum = hashes.agg(F.sum(col("hash").cast("decimal(28, 0)"))).first()[0]
    return f"{int(hash_sum or 0) % 2**64:016x}"
