"""The activity table (status logs enriched with device model and location) and derived views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from fleetpulse.functions.status import ONLINE, observation_struct, status_counts
from fleetpulse.scale.ranking import add_global_row_number, balanced_sort
from fleetpulse.scale.skew import HotKeys, join_dimension
from fleetpulse.schemas import ACTIVITY_COLUMNS, REGISTRY_COLUMNS


def enrich_logs(
    logs: DataFrame, registry: DataFrame, key_source: DataFrame | HotKeys | None = None
) -> DataFrame:
    """Add ``device_model`` and ``location`` by joining to the registry on ``device_id``.

    Ids must match exactly. Rows with null or unregistered ids are dropped; duplicates are kept.
    """
    devices = registry.select(*REGISTRY_COLUMNS)
    return join_dimension(logs, devices, ["device_id"], key_source=key_source)


def flag_registered(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Add a ``registered`` flag to every row, true if ``device_id`` has an exact registry match."""
    devices = registry.select("device_id", lit(True).alias("registered"))
    return join_dimension(logs, devices, ["device_id"], "left").fillna(
        {"registered": False}
    )


def project_activity(enriched: DataFrame) -> DataFrame:
    """Select the five activity table columns in schema order."""
    return enriched.select(*ACTIVITY_COLUMNS)


def build_activity(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Build the unsorted activity table from ``logs``."""
    return project_activity(
        enrich_logs(logs.select("device_id", "timestamp", "status"), registry)
    )


def sort_activity(activity: DataFrame, *keys: str) -> DataFrame:
    """Sort globally by ``keys`` (default ``timestamp``), ascending with nulls first."""
    return balanced_sort(activity, keys or ["timestamp"])


def activity_timeline(activity: DataFrame) -> DataFrame:
    """Number all rows by timestamp, device and status for deterministic exports and pagination."""
    numbered = add_global_row_number(
        activity, ["timestamp", "device_id", "status"], "row_position"
    )
    return numbered.select("row_position", *activity.columns)


def status_summary(activity: DataFrame) -> DataFrame:
    """Count each device's reports by status, ordered by ``device_id``."""
    return (
        activity.groupBy(*REGISTRY_COLUMNS).agg(*status_counts()).orderBy("device_id")
    )


def status_detail(activity: DataFrame, status: str = ONLINE) -> DataFrame:
    """Return all rows that match ``status`` exactly, ordered by device and timestamp."""
    matching = project_activity(activity).filter(col("status") == status)
    return sort_activity(matching, "device_id", "timestamp")


def last_seen(df: DataFrame) -> DataFrame:
    """Return the maximum ``timestamp`` for each distinct combination of the other columns.

    This is a plain hash aggregate, far cheaper than comparing whole rows. It reduces each device
    to a few rows that always include its latest record.
    """
    group_cols = [name for name in df.columns if name != "timestamp"]
    return (
        df.groupBy(*group_cols)
        .agg(F.max("timestamp").alias("timestamp"))
        .select(*df.columns)
    )


def get_latest_per_device(df: DataFrame) -> DataFrame:
    """Return each device's latest row, breaking ties by lowest status. Nulls rank last in both."""
    extra_cols = [
        name for name in df.columns if name not in ("device_id", "timestamp", "status")
    ]
    latest = df.groupBy("device_id").agg(
        F.min(observation_struct(*extra_cols)).alias("newest")
    )
    return latest.select("device_id", "newest.*").select(*df.columns)


def latest_status(activity: DataFrame) -> DataFrame:
    """Return the current status of each device. Also accepts unenriched logs."""
    columns = [name for name in ACTIVITY_COLUMNS if name in activity.columns]
    return get_latest_per_device(last_seen(activity.select(*columns)))


def compare_feeds(combined: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Return each device's row count per ``feed``, latest row and whether latest statuses agree."""
    by_status = combined.groupBy(*REGISTRY_COLUMNS, "feed", "status").agg(
        F.count("*").alias("n"), F.max("timestamp").alias("timestamp")
    )
    by_feed = by_status.groupBy(*REGISTRY_COLUMNS, "feed").agg(
        F.sum("n").alias("n"), F.min(observation_struct("feed")).alias("newest")
    )
    counts = {
        f"n_{feed}": F.sum(when(col("feed") == feed, col("n")).otherwise(0))
        for feed in feeds
    }
    by_device = by_feed.groupBy(*REGISTRY_COLUMNS).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.min("newest").alias("newest"),
        expr("size(collect_set(array(newest.status))) = 1 AS feeds_agree"),
    )
    latest_cols = ("newest.timestamp", "newest.status", "newest.feed")
    return by_device.select(*REGISTRY_COLUMNS, *counts, *latest_cols, "feeds_agree")
