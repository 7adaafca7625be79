"""Retrieval quality metrics: route distribution, misses, truncated results and stale statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from fleetpulse.functions.status import OFFLINE, observation_struct
from fleetpulse.functions.text import concat_ordered
from fleetpulse.functions.times import utc_date
from fleetpulse.operators.activity import latest_status
from fleetpulse.operators.questions import (
    filter_by_entity,
    parse_questions,
    validate_questions,
)
from fleetpulse.operators.retrieval import (
    ActivityIndex,
    attach_hits,
    choose_route,
    dedup_hits,
    route_questions,
    match_terms_to_models,
)
from fleetpulse.scale.matching import find_fuzzy_matches
from fleetpulse.scale.sequences import as_of_join
from fleetpulse.scale.skew import join_dimension, prefilter_by_keys
from fleetpulse.sources.workspace import materialize


def daily_route_mix(questions: DataFrame, index: ActivityIndex) -> DataFrame:
    """Return question counts and shares by UTC day and route. Blank questions are ``rejected``."""
    parsed = parse_questions(questions).drop("message")
    routed = route_questions(parsed, index).select("asked_at", "route")
    rejected = validate_questions(questions).filter("NOT valid")
    counts = (
        routed.union(rejected.select("asked_at", lit("rejected")))
        .groupBy(utc_date("asked_at").alias("day"), "route")
        .agg(count("*").alias("n_questions"))
    )
    daily_total = F.sum("n_questions").over(Window.partitionBy("day"))
    return counts.withColumn("share", col("n_questions") / daily_total)


def unanswered_entities(
    parsed: DataFrame, logs: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the requested device ids and model terms with no hits, each with its ``cause``.

    The cause is ``no_logs`` for a registered id without logs, ``unregistered`` for an id with logs
    but no registry entry, ``case`` for a term that only matches case-insensitively, and
    ``unknown`` otherwise.
    """
    index = ActivityIndex(logs, registry)
    misses = route_questions(parsed.drop("message"), index).selectExpr(
        "asked_at",
        "if(startswith(route, 'id_miss'), device_id, NULL) AS device_id",
        "if(endswith(route, 'model_miss'), model_term, NULL) AS model_term",
    )
    missed_entities = (
        misses.unpivot("asked_at", None, "kind", "entity")
        .filter("entity IS NOT NULL")
        .groupBy("kind", "entity")
        .agg(count("*").alias("n_questions"), F.max("asked_at").alias("last_asked"))
        .transform(materialize, "asked")
    )
    terms = missed_entities.filter("kind = 'model_term'").selectExpr(
        "entity AS model_term"
    )

    def label_cause(df: DataFrame, kind: str, cause: str) -> DataFrame:
        return df.selectExpr(
            f"'{kind}' AS kind", f"{kind} AS entity", f"'{cause}' AS cause"
        )

    # A missed id is never in both the registry and the logs, so at most one cause matches it.
    causes = (
        label_cause(registry, "device_id", "no_logs")
        .union(
            label_cause(
                logs.select("device_id").distinct(), "device_id", "unregistered"
            )
        )
        .union(
            label_cause(
                index.matching_terms(terms, ignore_case=True), "model_term", "case"
            )
        )
    )
    return missed_entities.join(causes, ["kind", "entity"], "left").selectExpr(
        "kind",
        "entity",
        "coalesce(cause, 'unknown') AS cause",
        "n_questions",
        "last_asked",
    )


def suggest_device_ids(
    parsed: DataFrame, logs: DataFrame, registry: DataFrame, k: int = 3
) -> DataFrame:
    """Suggest the ``k`` closest active device ids within edit distance 1 of each unmatched id."""
    logged_ids = logs.select("device_id").distinct()
    active_ids = materialize(
        logged_ids.join(registry, "device_id", "left_semi"), "active"
    )
    requested_ids = filter_by_entity(parsed, "device_id").select("device_id").distinct()
    unmatched_ids = requested_ids.join(active_ids, "device_id", "left_anti")
    candidates = active_ids.selectExpr(
        "device_id AS candidate", "upper(device_id) AS spelling"
    )
    return find_fuzzy_matches(unmatched_ids.toDF("word"), candidates, k).selectExpr(
        "word AS asked_id",
        "rank AS suggestion_rank",
        "candidate AS device_id",
        "distance",
    )


def compare_routes_by_case_sensitivity(
    parsed: DataFrame, index: ActivityIndex
) -> DataFrame:
    """Return each question's ``default_route`` and case-insensitive ``route`` and ``device_ids``.

    Terms are lower case, so the default search misses every capitalised model.
    """
    parsed = materialize(parsed.drop("message"), "parsed")
    hits = (
        dedup_hits(index.term_hits(parsed, ignore_case=True))
        .groupBy("model_term")
        .agg(concat_ordered("hit_rank", "device_id", ",").alias("shown"))
    )
    exact_case_terms = index.matching_terms(parsed).withColumn("exact_case", lit(True))
    routed = attach_hits(
        parsed, index.device_ids, hits.join(exact_case_terms, "model_term", "left")
    )
    is_id_hit = col("route") == "id_hit"
    return routed.select(
        "question_id",
        choose_route(is_id_hit, col("exact_case")).alias("default_route"),
        "route",
        coalesce(when(is_id_hit, col("device_id")), "shown", lit("")).alias(
            "device_ids"
        ),
    )


def hidden_devices(parsed: DataFrame, index: ActivityIndex) -> DataFrame:
    """Count the devices matching each requested term, and how many the hit limit omits.

    ``n_hidden_offline`` counts omitted devices that are currently offline, as those matter most to
    the user.
    """
    term_counts = filter_by_entity(parsed, "model_term").groupBy("model_term").count()
    terms = materialize(term_counts.toDF("model_term", "n_questions"), "terms")
    n_offline = count_if(col("status") == OFFLINE)
    models = index.latest.groupBy("device_model").agg(
        count("*").alias("n"), n_offline.alias("off")
    )
    matched_counts = (
        match_terms_to_models(terms, models)
        .join(models, "device_model")
        .groupBy("model_term")
        .agg(F.sum("n").alias("n_devices"), F.sum("off").alias("n_offline"))
    )
    shown_counts = (
        dedup_hits(index.term_hits(terms))
        .select("model_term", "device_id", "device_model")
        .join(index.latest, ["device_id", "device_model"])
        .groupBy("model_term")
        .agg(count("*").alias("n_shown"), n_offline.alias("n_shown_offline"))
    )
    return (
        terms.join(matched_counts, "model_term")
        .join(shown_counts, "model_term", "left")
        .fillna(0)
        .selectExpr(
            "model_term",
            "n_questions",
            "n_devices",
            "n_devices - n_shown AS n_hidden",
            "n_offline - n_shown_offline AS n_hidden_offline",
        )
    )


def status_at_question_time(
    parsed: DataFrame, logs: DataFrame, registry: DataFrame
) -> DataFrame:
    """For each question about a device, return its latest observation received by ``asked_at``.

    ``outdated`` is true when the device's latest observation overall has a different status.
    """
    questions = filter_by_entity(parsed, "device_id").selectExpr(
        "question_id", "device_id", "asked_at AS at"
    )
    questions = materialize(questions, "asked")
    logs = prefilter_by_keys(
        logs.filter("device_id IS NOT NULL"), questions, "device_id"
    )
    observations = logs.select(
        "device_id", expr("received_at AS at"), observation_struct().alias("known")
    )
    as_of_status = as_of_join(
        questions, observations, "device_id", "at", "known", F.min
    )
    current_status = (
        latest_status(logs)
        .join(registry, "device_id", "left_semi")
        .selectExpr("device_id", "status AS status_now", "true AS registered")
    )
    return (
        join_dimension(
            as_of_status, current_status, ["device_id"], "left", key_source=questions
        )
        .withColumn("known", when(col("registered"), col("known")))
        .selectExpr(
            "question_id",
            "device_id",
            "known IS NOT NULL AS found",
            "known.timestamp",
            "known.status",
            "known IS NOT NULL AND NOT known.status <=> status_now AS outdated",
        )
    )
