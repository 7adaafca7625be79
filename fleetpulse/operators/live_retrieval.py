"""Point-in-time retrieval: ground each question in the activity available when it was asked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    transform,
    unix_micros,
)

from fleetpulse.functions.status import observation_struct
from fleetpulse.functions.times import min_timestamp
from fleetpulse.operators.activity import enrich_logs
from fleetpulse.operators.prompts import PromptTemplates, render_status
from fleetpulse.operators.retrieval import (
    ActivityIndex,
    choose_route,
    match_terms_to_models,
)
from fleetpulse.scale.sequences import smallest_k_as_of
from fleetpulse.scale.skew import (
    NO_HOT_KEYS,
    find_hot_keys,
    fits_broadcast,
    join_dimension,
    with_accurate_size,
    prefilter_by_keys,
)
from fleetpulse.schemas import ACTIVITY_COLUMNS, REGISTRY_COLUMNS
from fleetpulse.sources.workspace import materialize


def attach_facts_as_of(
    questions: DataFrame,
    index: ActivityIndex,
    logs: DataFrame,
    registry: DataFrame,
    templates: PromptTemplates = PromptTemplates(),
    ignore_case: bool = False,
) -> DataFrame:
    """Add ``route`` and ``facts`` to each parsed question as of its ``asked_at`` time.

    Each question sees all of ``index``, plus the ``logs`` of devices in ``registry`` whose
    ``received_at`` is at or before ``asked_at``.
    """
    questions = materialize(questions, "parsed")
    ids = questions.select("device_id", "asked_at").filter("device_id IS NOT NULL")
    terms = questions.select("model_term", "asked_at").filter("model_term IS NOT NULL")
    logs = logs.selectExpr(
        "device_id", "timestamp", "status", "received_at AS asked_at"
    )

    # Detect hot device keys once and reuse them for both the join and the as-of lookup.
    device_events = logs.select(*ids.columns).union(ids)
    hot_keys = (
        find_hot_keys(device_events, ["device_id"], unix_micros("asked_at"))
        or NO_HOT_KEYS
    )
    enriched = enrich_logs(logs, registry, key_source=hot_keys)
    arrivals = materialize(enriched.select(*ACTIVITY_COLUMNS, "asked_at"), "new")

    def build_history(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
        history = snapshot.select(
            *ACTIVITY_COLUMNS, min_timestamp().alias("asked_at")
        ).union(updates)
        row = observation_struct(*REGISTRY_COLUMNS)
        return history.withColumn(
            "hits", struct(row["age"], "device_id", row.alias("row"))
        )

    def render_hits(matches: DataFrame, template: str, output_col: str) -> DataFrame:
        text = _format_device_list(col("hits.row"), template)
        return (
            matches.filter("size(hits) > 0").withColumn(output_col, text).drop("hits")
        )

    # New logs get their model from the registry, so terms can be matched without scanning them.
    models = index.models.union(registry.select("device_model"))
    distinct_terms = materialize(terms.select("model_term").distinct(), "terms")
    pairs = with_accurate_size(
        match_terms_to_models(distinct_terms, models, ignore_case), "pairs"
    )
    by_device = build_history(
        index.latest_of(questions), prefilter_by_keys(arrivals, questions, "device_id")
    )
    by_term = join_dimension(
        build_history(index.recent, arrivals), pairs, ["device_model"]
    )
    if not fits_broadcast(pairs):
        # These rows are read twice, so materialize them to avoid repeating the shuffle join.
        by_term = materialize(by_term.select(*terms.columns, "hits"), "matched")
    latest = smallest_k_as_of(
        ids, by_device, "device_id", "asked_at", "hits", 1, hot_keys
    )
    recent = smallest_k_as_of(terms, by_term, "model_term", "asked_at", "hits", index.k)
    sentences = render_hits(latest, templates.sentence, "sentence")
    bullets = render_hits(recent, templates.bullet, "bullets")

    # The composite join keys can only be skewed if asked_at itself is skewed.
    key_source = questions if find_hot_keys(questions, ["asked_at"]) else NO_HOT_KEYS
    joined = join_dimension(
        questions, sentences, ids.columns, "left", key_source=key_source
    )
    joined = join_dimension(
        joined, bullets, terms.columns, "left", key_source=key_source
    )
    return joined.select(
        *questions.columns,
        choose_route(isnotnull("sentence"), isnotnull("bullets")).alias("route"),
        coalesce("sentence", "bullets", lit("")).alias("facts"),
    )


def _format_device_list(rows: Column, template: str) -> Column:
    """Render one line per device, using its first entry in ``rows``."""
    deduped = F.filter(
        rows, lambda row, i: array_position(rows.device_id, row.device_id) > i
    )
    lines = transform(
        deduped, lambda row: render_status(template, row, ACTIVITY_COLUMNS)
    )
    return array_join(lines, "\n")
