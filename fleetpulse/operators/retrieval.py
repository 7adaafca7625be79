"""Find the activity that each question is about, for all questions at once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, row_number, when

from fleetpulse.operators.activity import (
    last_seen,
    get_latest_per_device,
    project_activity,
)
from fleetpulse.operators.lookups import top_k_recent
from fleetpulse.operators.questions import DEVICE_INTENT, filter_by_entity
from fleetpulse.scale.matching import match_terms
from fleetpulse.scale.skew import (
    fits_broadcast,
    join_dimension,
    with_accurate_size,
    prefilter_by_keys,
)
from fleetpulse.schemas import ACTIVITY_COLUMNS, REGISTRY_COLUMNS
from fleetpulse.sources.workspace import materialize

HITS_PER_TERM = 5

# The columns that questions can be answered without.
_OPTIONAL = {"device_model": "string", "location": "string", "timestamp": "timestamp"}


class ActivityIndex:
    """The part of the activity that a question can ever be answered from.

    Each table is built on first use and kept on shared storage, so any number of question batches
    cost at most two scans of the activity. ``rows`` are activity rows, or else plain logs together
    with their ``registry``, which is then joined only to what is kept. Activity may lack its model,
    location or time; the index then holds nulls, and names those columns in ``absent``.
    """

    absent: Sequence[str] = ()

    def __init__(
        self, rows: DataFrame, registry: DataFrame | None = None, k: int = HITS_PER_TERM
    ):
        if registry is None:
            self.absent = [name for name in _OPTIONAL if name not in rows.columns]
            nulls = {name: lit(None).cast(_OPTIONAL[name]) for name in self.absent}
            self._rows = project_activity(rows.withColumns(nulls))
        else:
            self._rows = rows.select("device_id", "timestamp", "status")
        self._registry = registry
        self.spark, self.k = rows.sparkSession, k

    def build(self) -> ActivityIndex:
        """Build all tables now rather than on first use."""
        _ = self.latest, self.recent
        return self

    @cached_property
    def sightings(self) -> DataFrame:
        """The last activity row of each device in each status."""
        rows = last_seen(self._rows)
        if self._registry is not None:
            rows = rows.join(self._registry.select(*REGISTRY_COLUMNS), "device_id")
        return materialize(project_activity(rows), "sightings")

    @cached_property
    def device_ids(self) -> DataFrame:
        """The devices that have any activity."""
        return self.sightings.select("device_id").distinct()

    @cached_property
    def latest(self) -> DataFrame:
        """The newest row of each device."""
        return with_accurate_size(get_latest_per_device(self.sightings), "latest")

    def latest_of(self, wanted: DataFrame) -> DataFrame:
        """The newest row of at least the devices in ``wanted``, and of no others if it is small."""
        latest = self.latest
        return (
            latest
            if fits_broadcast(latest)
            else prefilter_by_keys(latest, wanted, "device_id")
        )

    @property
    def models(self) -> DataFrame:
        """Every ``device_model`` that has any activity, perhaps repeated."""
        return self.sightings.select("device_model")

    @cached_property
    def recent(self) -> DataFrame:
        """The ``k`` newest rows of each model, numbered as ``hit_rank``."""
        newest = top_k_recent(self.recent_contenders(), self.k, per="device_model")
        return materialize(newest, "recent")

    def recent_contenders(self) -> DataFrame:
        """The few rows that may be among the ``k`` newest of their model.

        They can only belong to the devices behind the model's ``k`` newest sightings, and cannot
        be older than the last of those.
        """
        keys = [
            name
            for name in REGISTRY_COLUMNS
            if name in self._rows.drop(*self.absent).columns
        ]
        last_time = F.max(when(col("hit_rank") == self.k, col("timestamp")))
        leaders = (
            top_k_recent(self.sightings, self.k, per="device_model")
            .withColumn("since", last_time.over(Window.partitionBy("device_model")))
            .select(*REGISTRY_COLUMNS, "since")
            .drop(*self.absent)
            .distinct()
        )
        joined = join_dimension(
            self._rows, with_accurate_size(leaders, "leaders"), keys
        )
        return project_activity(joined.filter("since IS NULL OR timestamp >= since"))

    def matching_terms(self, parsed: DataFrame, ignore_case: bool = False) -> DataFrame:
        """Each distinct ``model_term`` that the model of some active device contains."""
        pairs = match_terms_to_models(parsed, self.models, ignore_case)
        return pairs.select("model_term").distinct()

    def term_hits(self, parsed: DataFrame, ignore_case: bool = False) -> DataFrame:
        """For each distinct ``model_term``, the ``k`` newest rows whose model contains it.

        The limit is on rows, not devices: one busy device may fill it.
        """
        pairs = match_terms_to_models(parsed, self.recent, ignore_case)
        return top_k_recent(
            pairs.join(self.recent, "device_model"), self.k, per="model_term"
        )


def match_terms_to_models(
    parsed: DataFrame, rows: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Each distinct asked ``model_term`` with each ``device_model`` in ``rows`` that holds it."""
    asking = filter_by_entity(parsed, "model_term")
    return match_terms(
        asking, "model_term", rows, "device_model", ignore_case=ignore_case
    )


def retrieve_by_id(parsed: DataFrame, index: ActivityIndex) -> DataFrame:
    """Give each question that names a device its newest row; ``found`` says if there is one."""
    latest = index.latest.withColumn("found", lit(True))
    asking = filter_by_entity(parsed, "device_id")
    return join_dimension(asking, latest, ["device_id"], "left").fillna(
        {"found": False}
    )


def retrieve_by_model(
    parsed: DataFrame, index: ActivityIndex, ignore_case: bool = False
) -> DataFrame:
    """One row per question and hit of its model term."""
    asking = materialize(
        filter_by_entity(parsed, "model_term").select("question_id", "model_term"),
        "asking",
    )
    hits = with_accurate_size(index.term_hits(asking, ignore_case), "hits")
    found = join_dimension(asking, hits, ["model_term"])
    return found.select("question_id", "hit_rank", "model_term", *ACTIVITY_COLUMNS)


def dedup_hits(hits: DataFrame) -> DataFrame:
    """Keep only each device's best-ranked row among the hits of a term."""
    earlier = Window.partitionBy("model_term", "device_id").orderBy("hit_rank")
    return (
        hits.withColumn("_nth", row_number().over(earlier))
        .filter("_nth = 1")
        .drop("_nth")
    )


def choose_route(id_hit: Column, term_hit: Column) -> Column:
    """One of eight routes for a parsed question: try the id first, then fall back to the term."""
    no_id = isnull("device_id")
    no_term = isnull("model_term")
    return (
        when(col("intent") != DEVICE_INTENT, "off_topic")
        .when(id_hit, "id_hit")
        .when(no_id & no_term, "need_identifier")
        .when(no_id & term_hit, "model_hit")
        .when(no_id, "model_miss")
        .when(no_term, "id_miss")
        .when(term_hit, "id_miss_model_hit")
        .otherwise("id_miss_model_miss")
    )


def attach_hits(parsed: DataFrame, devices: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``route``, and whatever else ``devices`` and ``terms`` say about the ones that hit."""
    terms = with_accurate_size(terms, "term-hits").withColumn("_term_hit", lit(True))
    devices = devices.withColumn("_id_hit", lit(True))
    joined = join_dimension(parsed, terms, ["model_term"], "left")
    joined = join_dimension(joined, devices, ["device_id"], "left", key_source=parsed)
    route = choose_route(col("_id_hit"), col("_term_hit"))
    return joined.withColumn("route", route).drop("_id_hit", "_term_hit")


def route_questions(
    parsed: DataFrame, index: ActivityIndex, ignore_case: bool = False
) -> DataFrame:
    """Add each question's ``route``. A registered device that never reported is not found."""
    parsed = materialize(parsed, "parsed")
    return attach_hits(
        parsed, index.device_ids, index.matching_terms(parsed, ignore_case)
    )
