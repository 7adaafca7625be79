"""Queries that ingest the device registry and logs into stored tables."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros

from fleetpulse.operators import registry as registry_ops
from fleetpulse.operators.activity import compare_feeds, enrich_logs
from fleetpulse.plans import etl, loads, upkeep
from fleetpulse.plans.registry import StoredRegistry, load_registry
from fleetpulse.schemas import ACTIVITY_COLUMNS, REGISTRY_COLUMNS
from fleetpulse.sources.files import scan_csv
from fleetpulse.sources.jdbc import Database, embedded_database
from fleetpulse.sources.replay import (
    Feed,
    compute_arrival_windows,
    replay,
    unpack_files,
    unpack_lines,
)
from fleetpulse.sources.tables import read_fleet, read_table
from fleetpulse.sources.workspace import create_scratch_dir

DATABASE_URL = "spark.fleetpulse.registry.url"
DATABASE_CLASS = "spark.fleetpulse.registry.jdbcClass"


def registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate and load the registry database table, then read it back."""
    database = _resolve_database(spark, data_dir, "load")
    return load_registry(read_table(spark, data_dir, "device_info"), database)


def parse_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV feed into typed rows and flag malformed records."""
    return scan_csv(spark, _unpack_csv_files(spark, data_dir))


def activity_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time-sorted activity table from the CSV feed and the registry database."""
    database = _resolve_database(spark, data_dir, "etl")
    load_registry(read_table(spark, data_dir, "device_info"), database)
    out_path = create_scratch_dir(spark, "activity")
    return etl.run_etl(spark, _unpack_csv_files(spark, data_dir), database, out_path)


def json_log_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time-sorted activity table from the JSON feed."""
    files = unpack_lines(read_table(spark, data_dir, "log_json_lines"))
    registry = read_table(spark, data_dir, "device_info")
    return etl.run_json_etl(files, registry, create_scratch_dir(spark, "activity"))


def raw_files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (registry load, ETL and both reports) and return the status summary."""
    reports = etl.run_batch_chain(
        read_table(spark, data_dir, "device_info"),
        _unpack_csv_files(spark, data_dir),
        _resolve_database(spark, data_dir, "chain"),
        create_scratch_dir(spark, "reports"),
    )
    return reports.summary.orderBy("device_id")


def consolidate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all three feeds and return each device's latest status and whether they agree."""
    logs, registry = read_fleet(spark, data_dir)
    combined = etl.consolidate_feeds(
        registry,
        logs,
        _unpack_csv_files(spark, data_dir),
        unpack_lines(read_table(spark, data_dir, "log_json_lines")),
        _resolve_database(spark, data_dir, "feeds"),
        create_scratch_dir(spark, "activity"),
    )
    return compare_feeds(combined, ["typed", "csv", "json"])


def restate_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity rows updated or inserted after applying the registry uploads."""
    return upkeep.restate_activity(
        _build_activity_table(spark, data_dir),
        read_table(spark, data_dir, "device_logs"),
        registry_upsert(spark, data_dir),
        create_scratch_dir(spark, "journal"),
        batch=1,
    )


def activity_retention(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Apply the retention policy and summarize each device's served and archived rows.

    The cutoff is ``days`` days before the feed's latest ``received_at``.
    """
    logs = read_table(spark, data_dir, "device_logs")
    feed_end_micros = logs.agg(F.max(unix_micros("received_at"))).first()[0] or 0
    cutoff = datetime.fromtimestamp(0, UTC) + timedelta(
        days=-days, microseconds=feed_end_micros
    )
    activity_path = _build_activity_table(spark, data_dir)
    archive_path = create_scratch_dir(spark, "archive")
    tiered = upkeep.archive_activity(spark, activity_path, archive_path, cutoff)
    return tiered.groupBy("device_id", "tier").agg(
        count("*").alias("n_rows"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def incremental_activity_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the activity table incrementally and return counts by date and location."""
    logs, registry = read_fleet(spark, data_dir)
    base_dir = create_scratch_dir(spark, "dated-activity")
    table_path = f"{base_dir}/activity"
    checkpoint_path = f"{base_dir}/checkpoint"
    replay(
        [Feed(logs.drop("log_id"), "received_at")],
        lambda stream: loads.load_new_activity(
            stream, registry, table_path, checkpoint_path, logs
        ),
    )
    return loads.summarize_partitioned_activity(spark, table_path)


def merge_log_corrections(
    spark: SparkSession, data_dir: str, n_loads: int = 2
) -> DataFrame:
    """Upsert the logs in successive batches and return one row per log ID."""
    table = loads.CorrectedLogs(spark, create_scratch_dir(spark, "corrected-logs"))
    feed = Feed(read_table(spark, data_dir, "device_logs"), "received_at")
    arrival_windows = compute_arrival_windows([feed], n_loads)
    for batch_id, start in enumerate(arrival_windows):
        table.merge(feed.arrived(start, arrival_windows.step), batch_id)
    return table.logs.read()


def quarantine_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined log rows with the reason each failed validation."""
    return loads.quarantine_logs(
        *read_fleet(spark, data_dir), create_scratch_dir(spark, "screened")
    )


def registry_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key and not-null constraint violations per upload and device."""
    uploads = read_table(spark, data_dir, "registry_uploads")
    return registry_ops.find_registry_violations(uploads, within=["upload_id"])


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all valid uploads and return the registry with each device's upsert outcome."""
    registry = read_table(spark, data_dir, "device_info")
    stored_registry = StoredRegistry(spark, create_scratch_dir(spark, "registry"))
    stored_registry.seed(registry)
    stored_registry.apply(read_table(spark, data_dir, "registry_uploads"), batch=1)
    updated_registry = stored_registry.devices.read().select(
        *REGISTRY_COLUMNS, "upload_id"
    )
    return registry_ops.compare_registries(registry, updated_registry)


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each device's model and location."""
    return registry_ops.registry_history(
        read_table(spark, data_dir, "device_info"),
        read_table(spark, data_dir, "registry_uploads"),
    )


def enrich_logs_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each log row with its device's model and location as of the event time."""
    logs = read_table(spark, data_dir, "device_logs").drop("received_at")
    enriched = registry_ops.enrich_logs_as_of(logs, registry_history(spark, data_dir))
    return enriched.select("log_id", "version", *ACTIVITY_COLUMNS)


def _build_activity_table(spark: SparkSession, data_dir: str) -> str:
    path = create_scratch_dir(spark, "activity")
    upkeep.open_activity_table(spark, path).append(
        enrich_logs(*read_fleet(spark, data_dir)), "history"
    )
    return path


def _unpack_csv_files(spark: SparkSession, data_dir: str) -> str:
    return unpack_files(read_table(spark, data_dir, "log_csv_lines"))


def _resolve_database(spark: SparkSession, data_dir: str, job: str) -> Database:
    """Return the session's configured database, or an embedded one per job and data directory."""
    if url := spark.conf.get(DATABASE_URL, None):
        return Database(url, spark.conf.get(DATABASE_CLASS, None))
    return embedded_database(spark, uuid5(NAMESPACE_URL, f"{data_dir}#{job}").hex)
