"""Log feed data quality: invalid rows, duplicates, latency, and silent or noisy devices."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    trim,
    upper,
    when,
)

from fleetpulse.functions.status import is_known_status
from fleetpulse.functions.times import HOUR, micros_between, seconds_between, utc_date
from fleetpulse.operators.activity import enrich_logs, flag_registered
from fleetpulse.operators.periods import has_plausible_timestamp
from fleetpulse.scale.sketches import commonest, quantile_rollup, compute_sketches

SILENCE_HOURS = 72


def validate_logs(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``reason``, the first validation rule that each row fails, or null for valid rows."""
    reason = (
        when(isnull("device_id"), "null_device")
        .when(~col("registered"), "unregistered")
        .when(isnull("timestamp"), "null_timestamp")
        .when(~has_plausible_timestamp(), "bad_clock")
        .when(isnull("status"), "null_status")
        .when(~is_known_status(), "unknown_status")
    )
    return flag_registered(logs, registry).select(*logs.columns, reason.alias("reason"))


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the last received row per ``log_id``, summing ``n_deliveries`` across duplicates.

    Ties are broken by latest timestamp, then lowest device id and status, with nulls last.
    Reapplying this to partial results is equivalent to a single pass over all deliveries.
    """
    precedence = expr(
        "struct(-unix_micros(received_at), timestamp IS NULL, -unix_micros(timestamp), "
        "device_id IS NULL, device_id, status IS NULL, status, timestamp, received_at)"
    )
    deduplicated = deliveries.groupBy("log_id").agg(
        F.min(precedence).alias("winner"), F.sum("n_deliveries").alias("n_deliveries")
    )
    fields = (
        f"winner.{name}" for name in ("device_id", "timestamp", "status", "received_at")
    )
    return deduplicated.select("log_id", *fields, "n_deliveries")


def log_feed_health(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Count unmatched, resent, late, future-dated and null-timestamp rows per UTC arrival date.

    A row is late if it is delayed by more than one hour. Resends are counted as the day's rows
    with a log id minus the ids first seen that day, which avoids comparing duplicate rows.
    """
    delay = micros_between("timestamp", "received_at")
    daily_counts = (
        flag_registered(logs, registry)
        .groupBy(utc_date("received_at").alias("day"))
        .agg(
            count("*").alias("n_rows"),
            count_if(~col("registered")).alias("n_unmatched"),
            count("log_id").alias("n_identified"),
            count_if(delay > HOUR).alias("n_late"),
            count_if(delay < 0).alias("n_ahead"),
            count_if(isnull("timestamp")).alias("n_untimed"),
        )
    )
    first_arrivals = (
        logs.filter("log_id IS NOT NULL")
        .groupBy("log_id")
        .agg(F.min("received_at").alias("received_at"))
        .groupBy(utc_date("received_at").alias("day"))
        .agg(count("*").alias("n_new"))
    )
    return daily_counts.join(first_arrivals, "day", "left").selectExpr(
        "day",
        "n_rows",
        "n_unmatched",
        "n_identified - coalesce(n_new, 0) AS n_resent",
        "n_late",
        "n_ahead",
        "n_untimed",
    )


def find_unregistered_devices(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Find unregistered devices, with any registry id that matches ignoring case and padding."""
    normalized_id = upper(trim("device_id"))
    senders = (
        logs.filter("device_id IS NOT NULL")
        .groupBy("device_id")
        .agg(
            count("*").alias("n_logs"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    probable_ids = registry.groupBy(normalized_id.alias("loose_id")).agg(
        F.min("device_id").alias("probable_id")
    )
    unmatched = senders.join(registry, "device_id", "left_anti").withColumn(
        "loose_id", normalized_id
    )
    return unmatched.join(probable_ids, "loose_id", "left").drop("loose_id")


def find_silent_devices(
    logs: DataFrame, registry: DataFrame, hours: int = SILENCE_HOURS
) -> DataFrame:
    """Find registered devices with no logs, or none within ``hours`` of the feed's last arrival."""
    last_received = logs.groupBy("device_id").agg(
        F.max("received_at").alias("last_heard")
    )
    max_received_at = logs.agg(F.max("received_at")).scalar()
    return (
        registry.join(last_received, "device_id", "left")
        .withColumn("silence", micros_between("last_heard", max_received_at))
        .filter(f"silence IS NULL OR silence > {hours * HOUR}")
        .selectExpr(
            "device_id",
            "device_model",
            "location",
            "if(last_heard IS NULL, 'never_reported', 'silent') AS state",
            "last_heard",
            f"silence div {HOUR} AS silent_hours",
        )
    )


def find_noisy_devices(
    logs: DataFrame, registry: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find devices that send at least ``min_share`` of all rows, without shuffling the logs.

    There are no false negatives, and no device below half that share is returned. The error in
    ``estimated_rows`` is less than ``min_share / 4`` of the total row count.
    """
    device_ids = logs.select("device_id").dropna()
    heavy_hitters = (
        compute_sketches(device_ids, commonest("device_id", ceil(2 / min_share)))
        .selectExpr("total", "inline(commonest) AS (device_id, estimated_rows)")
        .filter(col("estimated_rows") >= col("total") * (0.75 * min_share))
        .drop("total")
    )
    registered = registry.select("device_id", lit(True).alias("registered"))
    return heavy_hitters.join(registered, "device_id", "left").fillna(
        {"registered": False}
    )


def delay_quantiles(
    logs: DataFrame, registry: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate ingestion delay quantiles per location. The overall row has a null location."""
    events = logs.filter("timestamp IS NOT NULL").select(
        "device_id", "timestamp", "received_at"
    )
    delay = seconds_between("timestamp", "received_at")
    return quantile_rollup(
        enrich_logs(events, registry), "location", delay, percentiles, "n_rows"
    )
