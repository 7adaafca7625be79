"""Outage and flapping analysis on the output of ``periods.build_status_periods``.

An outage is an offline period. It stays open until a later report ends it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    try_divide,
    when,
)

from fleetpulse.functions.status import OFFLINE
from fleetpulse.functions.times import (
    MINUTE,
    micros_between,
    period_index,
    seconds_between,
    add_micros,
    total_seconds,
)
from fleetpulse.scale.components import connected_components
from fleetpulse.scale.sequences import (
    count_overlapping_intervals,
    add_running_aggregate,
)
from fleetpulse.scale.sketches import quantile_rollup
from fleetpulse.scale.skew import join_dimension, with_accurate_size
from fleetpulse.sources.workspace import materialize


def filter_outages(periods: DataFrame) -> DataFrame:
    """Return the offline periods."""
    return periods.filter(col("status") == OFFLINE)


def filter_resolved_outages(periods: DataFrame) -> DataFrame:
    """Return the outages that have ended."""
    return filter_outages(periods).filter("ended_at IS NOT NULL")


def model_reliability(periods: DataFrame) -> DataFrame:
    """Compute outage counts, mean time to repair and mean uptime between outages per model.

    A device's uptime between outages is the span from its first outage to its last, minus its
    downtime. This avoids a second time-ordered pass.
    """
    is_offline = col("status") == OFFLINE
    start = when(is_offline, col("started_at"))
    end = when(is_offline, col("ended_at"))
    device_stats = periods.groupBy("device_id", "device_model").agg(
        count(start).alias("started"),
        count(end).alias("ended"),
        coalesce(F.sum(micros_between(start, end)), lit(0)).alias("repair"),
        micros_between(F.min(start), greatest(F.max(start), F.max(end))).alias("span"),
    )
    repair_time = total_seconds(col("repair"))
    uptime = total_seconds(expr("span - repair"))
    return device_stats.groupBy("device_model").agg(
        count("*").alias("n_devices"),
        F.sum("started").alias("n_outages"),
        expr("sum(started - ended)").alias("n_open"),
        try_divide(repair_time, F.sum("ended")).alias("mean_repair_seconds"),
        try_divide(uptime, expr("sum(greatest(started - 1, 0))")).alias(
            "mean_up_seconds"
        ),
    )


def outage_quantiles(
    periods: DataFrame, percentiles: Sequence[int] = (50, 95)
) -> DataFrame:
    """Estimate resolved outage duration quantiles per model. The overall row has a null model."""
    duration = seconds_between("started_at", "ended_at")
    return quantile_rollup(
        filter_resolved_outages(periods),
        "device_model",
        duration,
        percentiles,
        "n_outages",
    )


def find_flapping_devices(
    periods: DataFrame, min_changes: int = 6, window_minutes: int = 60
) -> DataFrame:
    """Find devices whose status changed at least ``min_changes`` times within ``window_minutes``.

    Each change starts an interval of that length, so the sliding window count at any instant is
    the number of overlapping intervals. ``peak_at`` is when ``peak_changes`` was first reached.
    """
    changes = periods.filter("ended_at IS NOT NULL")
    overlap_counts = count_overlapping_intervals(
        changes,
        "device_id",
        col("ended_at"),
        add_micros("ended_at", window_minutes * MINUTE),
    )
    return (
        overlap_counts.filter("n_starts > 0")
        .groupBy("device_id")
        .agg(
            F.max("level").alias("peak_changes"),
            expr("min(struct(-level, at)).at").alias("peak_at"),
            count("*").alias("n_changes"),
        )
        .filter(col("peak_changes") >= min_changes)
    )


def find_location_incidents(
    periods: DataFrame, registry: DataFrame, min_devices: int = 3, min_percent: int = 5
) -> DataFrame:
    """Find periods when a location's offline devices reach ``min_devices`` and ``min_percent``.

    Open outages are excluded, since a device that stopped reporting would count as down forever.
    """
    threshold = expr(
        f"greatest({min_devices}, (count(*) * {min_percent} + 99) div 100)"
    )
    thresholds = with_accurate_size(
        registry.groupBy("location").agg(threshold.alias("quorum")), "quorums"
    )
    overlap_counts = count_overlapping_intervals(
        filter_resolved_outages(periods), "location", col("started_at"), col("ended_at")
    )
    incident_events = (
        join_dimension(overlap_counts, thresholds, ["location"])
        .filter("greatest(level, level - change) >= quorum")
        .selectExpr("location", "at", "level", "int(level - change < quorum) AS begins")
    )
    return (
        add_running_aggregate(
            incident_events, "location", "at", col("begins"), F.sum, "incident"
        )
        .groupBy("location", "incident")
        .agg(
            F.min("at").alias("started_at"),
            F.max("at").alias("ended_at"),
            F.max("level").alias("peak_devices"),
        )
        .drop("incident")
    )


def find_co_outage_groups(periods: DataFrame) -> DataFrame:
    """Transitively group devices at the same location whose outages start in the same minute.

    The graph is bipartite, linking devices to minutes, so an outage of n devices adds only n edges.
    Device nodes sort before minute nodes, so each component's root is its lowest device id.
    """
    minute = period_index("started_at", MINUTE).alias("minute")
    starts = materialize(
        filter_outages(periods).select("device_id", "location", minute), "outage-starts"
    )
    device_node = expr("concat('device ', device_id)")
    edges = starts.select(
        "location",
        device_node.alias("a"),
        expr("concat('minute ', minute, ' ', location)").alias("b"),
    )
    members = (
        starts.select("device_id", "location")
        .distinct()
        .withColumn("node", device_node)
        .join(connected_components(edges, "location"), "node", "left")
        .selectExpr(
            "device_id",
            "location",
            "substr(coalesce(root, node), len('device ') + 1) AS group_id",
        )
    )
    members = with_accurate_size(members, "members")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_dimension(members, group_sizes, ["group_id"]).select(
        *members.columns, "group_size"
    )
