"""Aggregate device status reports into status periods and availability metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    lit,
    sequence,
    try_divide,
    unix_micros,
    when,
)

from fleetpulse.functions.arrays import count_less_than, literal_array
from fleetpulse.functions.status import ONLINE, STATUSES, is_known_status
from fleetpulse.functions.times import (
    DAY,
    SECOND,
    date_from_epoch_day,
    micros_between,
    period_index,
    add_micros,
    total_seconds,
)
from fleetpulse.operators.activity import enrich_logs
from fleetpulse.scale.ranking import rank_within_key
from fleetpulse.scale.sequences import collapse_runs
from fleetpulse.scale.skew import NO_HOT_KEYS, find_hot_keys

MAX_CLOCK_SKEW = 30 * DAY


def has_plausible_timestamp() -> Column:
    """Check whether a log row's event time is within 30 days of its arrival time."""
    return F.abs(micros_between("timestamp", "received_at")) <= MAX_CLOCK_SKEW


def filter_valid_reports(logs: DataFrame) -> DataFrame:
    """Keep log rows with a non-null device id, a known status and a plausible timestamp."""
    is_valid = isnotnull("device_id") & is_known_status() & has_plausible_timestamp()
    return logs.filter(is_valid).select("device_id", "timestamp", "status")


def build_status_periods(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Collapse each registered device's valid reports into periods of unchanged status.

    Timestamp ties resolve to the alphabetically first status. A period runs from ``started_at``
    to ``ended_at``, when ``next_status`` begins; the latter two are null for the final period.
    ``last_at`` is the timestamp of the last of its ``n_reports``. Reporting gaps do not end a
    period.

    All availability and outage metrics derive from this table, so persist it if computing several.
    """
    reports = filter_valid_reports(logs)
    hot_keys = (
        find_hot_keys(reports, ["device_id"], unix_micros("timestamp")) or NO_HOT_KEYS
    )
    runs = collapse_runs(reports, "device_id", "timestamp", "status", hot_keys)
    periods = runs.withColumnsRenamed(
        {"n_instants": "n_reports", "next_value": "next_status"}
    )
    return enrich_logs(periods, registry, key_source=hot_keys)


def status_transitions(periods: DataFrame) -> DataFrame:
    """Count status transitions between consecutive reports by model, including self-transitions."""
    transitions = periods.selectExpr(
        "device_model",
        "status AS from_status",
        "stack(2, status, n_reports - 1, next_status, 1L) AS (to_status, n)",
    ).filter("to_status IS NOT NULL AND n > 0")
    counts = transitions.groupBy("device_model", "from_status", "to_status").agg(
        F.sum("n").alias("n_transitions")
    )
    total_outgoing = F.sum("n_transitions").over(
        Window.partitionBy("device_model", "from_status")
    )
    return counts.withColumn("share", col("n_transitions") / total_outgoing)


def device_availability(periods: DataFrame) -> DataFrame:
    """Compute each device's time per status, availability and ``downtime_rank`` by location."""
    durations = periods.groupBy("device_id", "location").agg(
        *_micros_by_status(micros_between("started_at", _effective_period_end()))
    )
    ranked = rank_within_key(
        durations, "location", [desc("offline"), "device_id"], "downtime_rank"
    )
    return ranked.select(
        "device_id",
        "location",
        *((col(status) / SECOND).alias(f"{status}_seconds") for status in STATUSES),
        try_divide(ONLINE, expr(" + ".join(STATUSES))).alias("availability"),
        col("downtime_rank").cast("int"),
    )


def daily_location_availability(periods: DataFrame) -> DataFrame:
    """Compute time per status and availability by location and UTC day, splitting at midnight."""
    intervals = periods.withColumn("until", _effective_period_end()).filter(
        "until > started_at"
    )
    days = sequence(
        period_index("started_at", DAY), period_index(add_micros("until", -1), DAY)
    )
    overlap_micros = expr(
        f"least(unix_micros(until), (day + 1) * {DAY}) "
        f"- greatest(unix_micros(started_at), day * {DAY})"
    )
    totals = (
        intervals.withColumn("day", explode(days))
        .groupBy("device_id", "location", "day")
        .agg(*_micros_by_status(overlap_micros))
        .groupBy("location", date_from_epoch_day(col("day")).alias("day"))
        .agg(
            count("*").alias("n_devices"),
            *(
                total_seconds(col(status)).alias(f"{status}_seconds")
                for status in STATUSES
            ),
        )
    )
    observed_seconds = expr(" + ".join(f"{status}_seconds" for status in STATUSES))
    return totals.withColumn("availability", col("online_seconds") / observed_seconds)


def daily_status_snapshot(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each device's end-of-day status for every UTC day on which logs were received.

    ``carried`` flags rows forward-filled from an earlier day. Reports are first reduced to one per
    device and day, so window partitions and the collected day list are bounded by the day count.
    """
    arrival_days = logs.select(period_index("received_at", DAY).alias("day"))
    feed_days = sorted(row.day for row in arrival_days.distinct().collect())
    last_seen = (
        F.max(when(col("status") == s, col("timestamp"))).alias(s) for s in STATUSES
    )
    when_clauses = " ".join(
        f"WHEN {status} THEN '{status}'" for status in sorted(STATUSES)
    )
    end_of_day_reports = (
        filter_valid_reports(logs)
        .groupBy("device_id", period_index("timestamp", DAY).alias("report_day"))
        .agg(*last_seen)
        .withColumn("reported_at", greatest(*STATUSES))
        .withColumn("status", expr(f"CASE reported_at {when_clauses} END"))
        .join(registry, "device_id", "left_semi")
    )
    next_report = lead("report_day").over(
        Window.partitionBy("device_id").orderBy("report_day")
    )
    start = count_less_than(feed_days, col("report_day"))
    end = count_less_than(feed_days, coalesce("next_report", lit(2**63 - 1)))
    return (
        end_of_day_reports.withColumn("next_report", next_report)
        .withColumn(
            "day", explode(F.slice(literal_array(feed_days), start + 1, end - start))
        )
        .select(
            "device_id",
            date_from_epoch_day(col("day")).alias("day"),
            "status",
            "reported_at",
            (col("report_day") < col("day")).alias("carried"),
        )
    )


def _effective_period_end() -> Column:
    """Return the period end, capping open periods at the last report as later status is unknown."""
    return coalesce("ended_at", "last_at")


def _micros_by_status(duration: Column) -> list[Column]:
    return [
        F.sum(when(col("status") == s, duration).otherwise(0)).alias(s)
        for s in STATUSES
    ]
