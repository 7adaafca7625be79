"""Render retrieved activity as context, prompts and model requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from fleetpulse.functions.text import fill_template, concat_ordered
from fleetpulse.functions.times import format_timestamp
from fleetpulse.operators.retrieval import ActivityIndex, attach_hits, dedup_hits
from fleetpulse.schemas import ACTIVITY_COLUMNS
from fleetpulse.sources.workspace import materialize

# The LLM used for requests unless the caller overrides it.
DEFAULT_MODEL = "deepseek-r1:1.5b"

# Templates for rendering one activity row in a prompt, and the placeholder for null values.
SENTENCE_TEMPLATE = (
    "Konteks: Status perangkat {device_id} ({device_model}): Saat ini {status} di {location}. "
    "Terakhir tercatat pada {timestamp}."
)
BULLET_TEMPLATE = "- {device_id} ({device_model}): {status} di {location}. Terakhir tercatat pada {timestamp}."
MISSING_VALUE = "None"

# Fallback text for columns missing from the activity schema.
MISSING_COLUMN_DEFAULTS = {
    "device_model": "Model Tidak Diketahui",
    "location": "Lokasi Tidak Diketahui",
    "timestamp": "Waktu Tidak Diketahui",
}

CONTEXT_TEMPLATES = {
    "id_hit": "{facts}",
    "id_miss_model_hit": (
        "Konteks: ID '{device_id}' belum pernah melapor. Laporan terkini dari model "
        "'{model_term}':\n{facts}"
    ),
    "id_miss_model_miss": (
        "Konteks: Belum ada laporan dari ID '{device_id}' maupun dari model '{model_term}'."
    ),
    "id_miss": "Konteks: Belum ada laporan dari ID '{device_id}'.",
    "model_hit": "Konteks: Laporan terkini dari model '{model_term}':\n{facts}",
    "model_miss": "Konteks: Belum ada laporan dari model '{model_term}'.",
    "need_identifier": "Konteks: Perangkatnya belum disebut. Mintalah ID atau nama modelnya.",
    "off_topic": "Konteks: Topik ini di luar layanan, yang hanya mencakup status perangkat.",
}

PROMPT_PARTS = (
    "Anda petugas layanan pelanggan yang membantu memantau perangkat jaringan.",
    "{context}",
    "---",
    "Pertanyaan Pengguna: {question}",
    "---",
    "Jawablah dengan singkat dan sopan, hanya dari konteks di atas.",
    "Bila datanya tidak ada, akui saja dan jangan mengarang.",
    "Tolak dengan halus topik selain status perangkat.",
    "Tulis jawabannya saja, tanpa menampilkan penalaran.",
    "---",
    "Jawaban:",
)


@dataclass(frozen=True)
class PromptTemplates:
    """Templates for all text sent to the model.

    ``sentence`` and ``bullet`` may reference any activity column. ``contexts``, one per route, may
    reference ``device_id``, ``model_term`` and ``facts``. ``prompt`` parts may reference
    ``context``, ``facts`` and ``question``.
    """

    sentence: str = SENTENCE_TEMPLATE
    bullet: str = BULLET_TEMPLATE
    contexts: Mapping[str, str] = field(default_factory=CONTEXT_TEMPLATES.copy)
    prompt: Sequence[str] = PROMPT_PARTS


def render_status(
    template: str, row: Column | DataFrame, columns: Sequence[str]
) -> Column:
    """Render ``template`` from an activity DataFrame or struct with the given ``columns``."""
    fields = {column: lit(text) for column, text in MISSING_COLUMN_DEFAULTS.items()}
    for column in set(ACTIVITY_COLUMNS).intersection(columns):
        value = format_timestamp(row[column]) if column == "timestamp" else row[column]
        fields[column] = coalesce(value, lit(MISSING_VALUE))
    return fill_template(template, fields)


def format_status(activity: DataFrame, template: str, name: str) -> DataFrame:
    """Render each activity row with ``template`` into the column ``name``."""
    return activity.withColumn(
        name, render_status(template, activity, activity.columns)
    )


def render_device_list(
    hits: DataFrame, bullet_template: str = BULLET_TEMPLATE
) -> DataFrame:
    """Render a list per ``model_term`` with one bullet per matched device, most recent first."""
    return (
        format_status(dedup_hits(hits), bullet_template, "bullet")
        .groupBy("model_term")
        .agg(
            count("*").cast("int").alias("n_devices"),
            concat_ordered("hit_rank", "bullet", "\n").alias("bullets"),
        )
    )


def attach_facts(
    parsed: DataFrame,
    index: ActivityIndex,
    wording: PromptTemplates = PromptTemplates(),
    ignore_case: bool = False,
) -> DataFrame:
    """Add each question's ``route`` and ``facts`` (a sentence, a bullet list or an empty string).

    Only devices referenced by the questions are rendered.
    """
    parsed = materialize(parsed, "parsed")
    latest = index.latest_of(parsed).drop(*index.absent)
    devices = latest.select("device_id", struct("*").alias("latest"))
    device_lists = render_device_list(
        index.term_hits(parsed, ignore_case).drop(*index.absent), wording.bullet
    )
    routed = attach_hits(parsed, devices, device_lists.select("model_term", "bullets"))
    sentence = render_status(wording.sentence, col("latest"), latest.columns)
    facts = coalesce(when(isnotnull("latest"), sentence), "bullets", lit(""))
    return routed.withColumn("facts", facts).drop("latest", "bullets")


def build_context(
    routed: DataFrame, templates: Mapping[str, str] = CONTEXT_TEMPLATES
) -> DataFrame:
    """Add ``context`` by rendering the template for each question's route."""
    if missing := sorted(CONTEXT_TEMPLATES.keys() - templates.keys()):
        raise ValueError(f"No context template for the routes {missing}")
    fields = _fields("device_id", "model_term", "facts")
    route_contexts = (
        when(col("route") == route, fill_template(template, fields))
        for route, template in templates.items()
    )
    return routed.withColumn("context", coalesce(*route_contexts))


def build_prompt(contexts: DataFrame, parts: Sequence[str] = PROMPT_PARTS) -> DataFrame:
    """Add ``prompt`` by rendering ``parts`` and joining the non-empty ones with newlines."""
    fields = {**_fields("context", "facts"), "question": col("message")}
    lines = array(*(fill_template(part, fields) for part in parts))
    return contexts.withColumn("prompt", array_join(array_remove(lines, ""), "\n"))


def build_request(prompts: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Add ``body``, the JSON request for a streaming reply from ``model`` to each prompt.

    Renames ``question_id`` to ``request_id``.
    """
    request = struct(lit(model).alias("model"), "prompt", lit(True).alias("stream"))
    encoded = prompts.withColumn("body", to_json(request))
    return encoded.withColumnRenamed("question_id", "request_id")


def _fields(*names: str) -> dict[str, Column]:
    return {name: col(name) for name in names}
