"""Activity table maintenance: restate rows after registry changes, and archive old rows."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, xxhash64

from fleetpulse import schemas
from fleetpulse.operators.retrieval import ActivityIndex
from fleetpulse.scale.ranking import top_k
from fleetpulse.scale.skew import join_dimension
from fleetpulse.sources.batch_table import BatchTable
from fleetpulse.sources.history_table import HistoryTable
from fleetpulse.sources.workspace import materialize

ENRICHED_LOG_SCHEMA = f"log_id STRING, {schemas.ACTIVITY}"
RESTATEMENT_SCHEMA = (
    f"change STRING, {ENRICHED_LOG_SCHEMA}, old_model STRING, old_location STRING"
)

_UNCHANGED_PREDICATE = "device_model <=> old_model AND location <=> old_location"


def open_activity_table(spark: SparkSession, path: str) -> HistoryTable:
    """Open the enriched log table that streams append to and maintenance jobs modify."""
    index_cols = ["timestamp", "log_id"]
    return HistoryTable(
        spark,
        path,
        ENRICHED_LOG_SCHEMA,
        ["device_id"],
        index_cols,
        dated_by="timestamp",
        few_keys=True,
    )


def restate_activity(
    activity_path: str,
    logs: DataFrame,
    registry: DataFrame,
    journal_path: str,
    batch: int | str,
) -> DataFrame:
    """Reconcile the activity table with ``registry`` and return the changed rows.

    Rows are ``updated`` if their device's model or location differs. Devices missing from the table
    are backfilled from ``logs`` as ``added``. Changes are written to the journal first and then
    applied atomically, so rerunning the same ``batch`` completes an interrupted run.
    """
    table = open_activity_table(logs.sparkSession, activity_path)
    journal = BatchTable(logs.sparkSession, journal_path, RESTATEMENT_SCHEMA)
    if not journal.has(batch):
        journal.append(_build_restated_rows(table.read(), logs, registry), batch)
    restated = journal.read_batch(batch)
    table.upsert(restated, f"restated-{batch}")
    return restated.filter(f"NOT ({_UNCHANGED_PREDICATE})")


def archive_activity(
    spark: SparkSession, activity_path: str, archive_path: str, cutoff: datetime
) -> DataFrame:
    """Move activity rows whose timestamp is null or before ``cutoff`` to the archive.

    Rows the assistant can still retrieve are retained: the latest per device and the five latest
    per model. The archive is written first and only its rows are then deleted, so an interruption
    loses no data and any later run completes the move. Returns all rows with their ``tier``.
    """
    table = open_activity_table(spark, activity_path)
    archive = BatchTable(spark, archive_path, ENRICHED_LOG_SCHEMA)

    def apply_pending_deletes() -> None:
        for pending_batch in sorted(archive.batches - table.batches):
            table.remove(archive.read_batch(pending_batch), pending_batch)

    apply_pending_deletes()
    batch = f"before-{cutoff.astimezone(UTC):%Y%m%dT%H%M%S%f}"
    if not archive.has(batch):
        is_old = isnull("timestamp") | (col("timestamp") < cutoff)
        retained, expired = _split_indexed_rows(table.read(), is_old)
        archive.append(expired, batch)
        table.replace_where(is_old, retained, batch)
    served = table.read().withColumn("tier", lit("served"))
    return served.union(archive.read().withColumn("tier", lit("archive")))


def _build_restated_rows(
    stored: DataFrame, logs: DataFrame, registry: DataFrame
) -> DataFrame:
    """Rebuild all rows for devices that are missing from ``stored`` or have a stale row."""
    existing = stored.withColumnsRenamed(
        {"device_model": "old_model", "location": "old_location"}
    )
    old_attributes = existing.select(
        "device_id", "old_model", "old_location"
    ).distinct()
    changed_devices = (
        registry.join(old_attributes, "device_id", "left")
        .groupBy(*schemas.REGISTRY_COLUMNS)
        .agg(
            expr(f"every({_UNCHANGED_PREDICATE}) AS settled"),
            expr("count(old_model) > 0 AS known"),
        )
        .filter("NOT settled")
        .withColumn("change", expr("if(known, 'updated', 'added')"))
        .transform(materialize, "changed")
    )
    observations = logs.select("log_id", "device_id", "timestamp", "status")
    updated = join_dimension(existing, changed_devices.filter("known"), ["device_id"])
    added = join_dimension(
        observations, changed_devices.filter("NOT known"), ["device_id"]
    )
    return updated.unionByName(added, allowMissingColumns=True)


def _split_indexed_rows(
    activity: DataFrame, is_old: Column
) -> tuple[DataFrame, DataFrame]:
    """Split the old rows of ``activity`` into those in its index and the rest.

    For duplicate rows, only as many copies as the index contains are retained. Only rows whose hash
    matches an indexed row are compared and ranked; most are ruled out by the hash alone.
    """
    index = ActivityIndex(activity)
    row = struct(*schemas.ACTIVITY_COLUMNS).alias("row")
    recent = index.recent.filter(is_old)
    latest = index.latest.filter(is_old)
    row_counts = recent.groupBy(row).count().union(latest.select(row, lit(1)))
    max_counts = row_counts.groupBy("row").agg(F.max("count").alias("n_places"))
    indexed_rows = materialize(max_counts.withColumn("key", xxhash64("row")), "cited")

    old_rows = activity.filter(is_old).withColumn("key", xxhash64(row))
    keys = indexed_rows.select("key")
    candidates = materialize(
        join_dimension(old_rows, keys, ["key"], "left_semi"), "alike"
    )
    unmatched = join_dimension(old_rows, keys, ["key"], "left_anti").select(
        *activity.columns
    )
    joined = join_dimension(candidates, indexed_rows, ["key"])
    ranked = top_k(
        joined.filter(row == col("row")), "row", ["log_id"], index.k, "place"
    )
    retained = ranked.filter("place <= n_places").select(*activity.columns)
    return retained, unmatched.union(
        candidates.select(*activity.columns).exceptAll(retained)
    )
