"""Device registry validation, upload processing and version history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    nullif,
    struct,
    when,
)

from fleetpulse.functions.times import min_timestamp
from fleetpulse.scale.ranking import rank_within_key
from fleetpulse.scale.sequences import as_of_join, collapse_runs
from fleetpulse.scale.skew import join_dimension, with_accurate_size
from fleetpulse.schemas import REGISTRY_COLUMNS
from fleetpulse.sources.workspace import materialize

# Up to this many versions per device, a range join is faster than a sort-based as-of join.
SHORT_HISTORY_THRESHOLD = 64


def find_registry_violations(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per device and violated ``rule``, with the violation count in ``n_rows``.

    Ids must be unique and no field may be null; empty strings are allowed. Each group defined by
    the ``within`` columns, such as an upload, is validated separately.
    """
    keys = [*within, "device_id"]
    counts = df.groupBy(*keys).agg(
        expr("if(count(device_id) > 1, count(device_id), 0) AS duplicate_id"),
        count_if(isnull("device_id")).alias("null_id"),
        count_if(isnull("device_model")).alias("null_model"),
        count_if(isnull("location")).alias("null_location"),
    )
    return counts.unpivot(keys, None, "rule", "n_rows").filter("n_rows > 0")


def validate_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split upload rows into (valid, rejected). Any invalid row rejects its entire upload."""
    rejected_ids = (
        find_registry_violations(uploads, ["upload_id"]).select("upload_id").distinct()
    )
    rejected_ids = with_accurate_size(rejected_ids, "refused-uploads")
    return (
        join_dimension(uploads, rejected_ids, ["upload_id"], "left_anti"),
        join_dimension(uploads, rejected_ids, ["upload_id"], "left_semi"),
    )


def get_latest_entries(
    entries: DataFrame, keys: Sequence[str] = ("device_id",)
) -> DataFrame:
    """Return each key's latest entry by ``uploaded_at``, then ``upload_id``; nulls sort oldest."""
    order_cols = ("uploaded_at", "upload_id", "device_model", "location")
    entry = struct(*(name for name in order_cols if name not in keys))
    return (
        entries.groupBy(*keys).agg(F.max(entry).alias("entry")).select(*keys, "entry.*")
    )


def compare_registries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row of ``after`` with an ``outcome``: inserted, updated or unchanged."""
    entry = struct("device_model", "location")
    outcome = when(isnull("before"), "inserted").when(entry != col("before"), "updated")
    joined = after.join(
        before.select("device_id", entry.alias("before")), "device_id", "left"
    )
    return joined.withColumn("outcome", outcome.otherwise("unchanged")).drop("before")


def registry_history(registry: DataFrame, uploads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per device and ``version``.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive. Null means unbounded: the initial
    registry entry has no start and the current version has no end. Rejected and no-op uploads do
    not create a version.
    """
    valid_uploads, _ = validate_uploads(uploads)
    updates = materialize(
        get_latest_entries(valid_uploads, ["device_id", "uploaded_at"]), "uploaded"
    )
    entries = registry.select(*REGISTRY_COLUMNS).unionByName(
        updates, allowMissingColumns=True
    )
    states = entries.select(
        "device_id",
        coalesce("uploaded_at", min_timestamp()).alias("since"),
        struct("device_model", "location").alias("state"),
    )
    periods = collapse_runs(states, "device_id", "since", "state").select(
        "device_id",
        "state.*",
        nullif("started_at", min_timestamp()).alias("valid_from"),
        col("ended_at").alias("valid_to"),
    )
    versioned = rank_within_key(periods, "device_id", ["valid_from"], "version")
    return versioned.select(
        "device_id",
        col("version").cast("int"),
        "device_model",
        "location",
        "valid_from",
        "valid_to",
    )


def enrich_logs_as_of(logs: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich each log row with its device's ``version``, model and location as of the event time.

    Drops rows with a null timestamp, an unknown device, or a time before the device's first version.
    """
    history = materialize(history, "history")
    logs = logs.dropna(subset=["device_id", "timestamp"])
    dimension_cols = ["version", "device_model", "location"]

    def join_by_range(df: DataFrame, versions: DataFrame) -> DataFrame:
        return (
            join_dimension(df, versions, ["device_id"])
            .filter("(timestamp < valid_from OR timestamp >= valid_to) IS NOT TRUE")
            .select(*logs.columns, *dimension_cols)
        )

    def join_by_sorting(df: DataFrame, versions: DataFrame) -> DataFrame:
        valid_from = coalesce("valid_from", min_timestamp())
        version_starts = versions.select(
            "device_id",
            valid_from.alias("timestamp"),
            struct(*dimension_cols).alias("held"),
        )
        joined = as_of_join(df, version_starts, "device_id", "timestamp", "held", F.max)
        return joined.filter("held IS NOT NULL").select(*logs.columns, "held.*")

    long_history_ids = history.filter(
        col("version") == SHORT_HISTORY_THRESHOLD + 1
    ).select("device_id")
    if long_history_ids.isEmpty():
        return join_by_range(logs, history)
    long_history_ids = with_accurate_size(long_history_ids, "restless")

    def filter_by_history_length(df: DataFrame, how: str) -> DataFrame:
        return join_dimension(df, long_history_ids, ["device_id"], how)

    return join_by_range(
        logs, filter_by_history_length(history, "left_anti")
    ).unionByName(
        join_by_sorting(
            filter_by_history_length(logs, "left_semi"),
            filter_by_history_length(history, "left_semi"),
        )
    )
