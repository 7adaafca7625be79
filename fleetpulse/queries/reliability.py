"""Queries for availability, outages and device behaviour over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.learning import devices
from fleetpulse.operators import outages, periods
from fleetpulse.sources.tables import read_fleet


def status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's intervals of unchanged status."""
    return _load_status_periods(spark, data_dir).select(
        "device_id", "started_at", "ended_at", "status", "n_reports"
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status transition frequencies per device model."""
    return periods.status_transitions(_load_status_periods(spark, data_dir))


def device_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's time-weighted availability and downtime rank within its location."""
    return periods.device_availability(_load_status_periods(spark, data_dir))


def daily_location_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted availability per location and day."""
    return periods.daily_location_availability(_load_status_periods(spark, data_dir))


def daily_status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every device's status at the end of each day."""
    return periods.daily_status_snapshot(*read_fleet(spark, data_dir))


def model_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outage counts, mean time to repair and mean time between outages per model."""
    return outages.model_reliability(_load_status_periods(spark, data_dir))


def approx_outage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 95th percentile of outage duration per model."""
    return outages.outage_quantiles(_load_status_periods(spark, data_dir))


def flapping_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose status changed six or more times within an hour."""
    return outages.find_flapping_devices(_load_status_periods(spark, data_dir))


def location_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when many devices at the same location were offline concurrently."""
    logs, registry = read_fleet(spark, data_dir)
    return outages.find_location_incidents(
        periods.build_status_periods(logs, registry), registry
    )


def co_outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices that go offline together, which may indicate shared power or uplinks."""
    return outages.find_co_outage_groups(_load_status_periods(spark, data_dir))


def offline_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each device's predicted risk of going offline within a week against the outcome."""
    return devices.predict_offline_risk(*read_fleet(spark, data_dir), backtest=True)


def device_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign devices to four clusters based on their status distribution."""
    return devices.cluster_devices_by_behaviour(*read_fleet(spark, data_dir))


def _load_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.build_status_periods(*read_fleet(spark, data_dir))
