"""Fleet-wide device counts with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from fleetpulse.functions.status import STATUSES, is_known_status
from fleetpulse.functions.times import utc_date
from fleetpulse.operators.activity import latest_status

# 2^13 registers give a standard error of about 1.2% in sketches of at most 8 KB.
SKETCH_BITS = 13


def fleet_status_rollup(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Count registered devices by current status per location and model, with all subtotals."""
    state = when(is_known_status(), col("status")).otherwise("other")
    current_states = latest_status(logs).select("device_id", state.alias("state"))
    devices = registry.join(current_states, "device_id", "left").fillna(
        {"state": "no_logs"}
    )
    counts = (
        count_if(col("state") == name).alias(f"n_{name}")
        for name in (*STATUSES, "other", "no_logs")
    )
    grain = expr(
        "decode(grouping_id(), 0, 'location_model', 1, 'location', 2, 'model', 'all')"
    )
    # An uncounted placeholder row guarantees a grand total even when the registry is empty.
    placeholder = registry.sparkSession.range(1).selectExpr("string(NULL) AS state")
    totals = (
        devices.unionByName(placeholder, allowMissingColumns=True)
        .cube("location", "device_model")
        .agg(count("state").alias("n_devices"), *counts, grain.alias("grain"))
    )
    return totals.filter("n_devices > 0 OR grain = 'all'").select(
        "grain", *totals.columns[:-1]
    )


def sketch_active_devices(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and a mergeable ``devices`` sketch per UTC arrival date and location."""
    device_days = logs.groupBy(
        "device_id", utc_date("received_at").alias("day")
    ).count()
    # Hash first so that empty ids are counted; the sketch would otherwise skip them.
    device_sketch = hll_sketch_agg(xxhash64("device_id"), SKETCH_BITS)
    return (
        device_days.join(registry, "device_id")
        .groupBy("day", "location")
        .agg(F.sum("count").alias("n_rows"), device_sketch.alias("devices"))
    )


def count_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per day and location. A null in either column marks a subtotal."""
    return sketches.cube("day", "location").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("devices")).alias("active_devices"),
    )
