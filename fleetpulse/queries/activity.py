"""Reports and lookups on activity data (the logs of registered devices)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.status import OFFLINE
from fleetpulse.operators import activity, fleet, lookups
from fleetpulse.operators.retrieval import HITS_PER_TERM, ActivityIndex
from fleetpulse.plans import reports
from fleetpulse.plans.index import StoredIndex
from fleetpulse.schemas import ACTIVITY_COLUMNS
from fleetpulse.sources.files import sink_parquet
from fleetpulse.sources.tables import read_fleet, read_table
from fleetpulse.sources.workspace import materialize, create_scratch_dir

SEARCH_TERMS = ("switch", "samsung", "model k_2")
SQL_REPORTS = (
    reports.SUMMARY_REPORT,
    reports.ONLINE_REPORT,
    reports.LOCATION_STATUS_REPORT,
)


def materialize_activity(spark: SparkSession, data_dir: str) -> str:
    """Write the activity table to a scratch directory for downstream jobs and return its path."""
    path = create_scratch_dir(spark, "activity")
    sink_parquet(_load_activity(spark, data_dir), path)
    return path


def materialize_index(spark: SparkSession, data_dir: str) -> StoredIndex:
    """Write the assistant's index to a scratch directory for downstream jobs."""
    logs, registry = read_fleet(spark, data_dir)
    return StoredIndex(spark, create_scratch_dir(spark, "index")).update(
        logs, "history", registry
    )


def enrich_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logs of registered devices, enriched with model and location."""
    logs, registry = read_fleet(spark, data_dir)
    enriched = activity.enrich_logs(logs.drop("received_at"), registry)
    return enriched.select("log_id", *ACTIVITY_COLUMNS)


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count online, offline and standby observations per device."""
    return reports.summary_report(spark, materialize_activity(spark, data_dir))


def online_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all online observations by device and time."""
    return reports.online_report(spark, materialize_activity(spark, data_dir))


def activity_sql(
    spark: SparkSession, data_dir: str, statements: Sequence[str] = SQL_REPORTS
) -> DataFrame:
    """Run SQL reports on the activity view and return the last (default: statuses per location)."""
    activity_path = materialize_activity(spark, data_dir)
    out_dir = create_scratch_dir(spark, "reports")
    return reports.run_sql_reports(spark, activity_path, statements, out_dir)[-1]


def activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all activity with a global row number ordered by timestamp."""
    return activity.activity_timeline(_load_activity(spark, data_dir))


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation for each device."""
    logs, registry = read_fleet(spark, data_dir)
    return activity.project_activity(
        activity.latest_status(logs).join(registry, "device_id")
    )


def top_k_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest observations for each model."""
    return ActivityIndex(*read_fleet(spark, data_dir)).recent.select(
        "hit_rank", *ACTIVITY_COLUMNS
    )


def newest_offline_reports(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the latest offline observations across the fleet using a single ad hoc lookup."""
    df = _load_activity(spark, data_dir)
    return lookups.lookup(df, "status", OFFLINE, order_by="timestamp", limit=limit)


def newest_model_reports(
    spark: SparkSession, data_dir: str, term: str = "router"
) -> DataFrame:
    """Return the five latest rows matching a model term, as case-insensitive retrieval would."""
    df = lookups.filter_like(
        _load_activity(spark, data_dir), "device_model", term, ignore_case=True
    )
    return lookups.top_k_recent(df, HITS_PER_TERM)


def lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rows for each stored lookup request."""
    logs, registry = read_fleet(spark, data_dir)
    return lookups.lookup_batch(
        logs, read_table(spark, data_dir, "lookup_requests"), registry
    )


def model_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """Return all activity for models containing each term, flagging case-sensitive matches."""
    return lookups.model_search(*read_fleet(spark, data_dir), terms)


def fleet_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices by current status per location and model, with subtotals and a grand total."""
    return fleet.fleet_status_rollup(*read_fleet(spark, data_dir))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active devices per day and location, with totals merged from stored sketches."""
    sketches = fleet.sketch_active_devices(*read_fleet(spark, data_dir))
    return fleet.count_active_devices(materialize(sketches, "device-sketches"))


def _load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.build_activity(*read_fleet(spark, data_dir))
