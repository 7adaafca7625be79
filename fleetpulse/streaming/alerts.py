"""Alerts on a log stream whose batches arrive in ``received_at`` order.

State is stored in a table with one row per device. A per-key stateful operator would send all rows
for a hot key to one task; a table lets each batch use joins and windows that split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    shiftright,
    unix_micros,
    when,
)

from fleetpulse.functions.status import OFFLINE, is_known_status
from fleetpulse.functions.times import HOUR, period_index, seconds_between
from fleetpulse.operators.feed_quality import SILENCE_HOURS
from fleetpulse.scale.ranking import estimate_sort_partitions
from fleetpulse.scale.sequences import collapse_runs, add_slice_seed_rows
from fleetpulse.scale.skew import HotKeys, join_dimension, split_hot_keys
from fleetpulse.sources.workspace import materialize
from fleetpulse.streaming.job import StreamJob


class OutageAlerts(StreamJob):
    """Emit ``down`` when a device goes offline and ``up`` when it recovers, with no retractions.

    A report is accepted only if it is newer than all previously received reports for the device.
    Reports with an unknown status or a timestamp after ``received_at`` are ignored.
    """

    def __init__(self, registry: DataFrame, output_dir: str):
        super().__init__(registry.sparkSession, output_dir)
        self.sites = registry.select("device_id", "location")
        self.alerts = self.table(
            "alerts",
            "device_id STRING, timestamp TIMESTAMP, alert STRING, location STRING, "
            "down_seconds DOUBLE",
        )
        self.state = self.table(
            "state",
            "device_id STRING, down BOOLEAN, since TIMESTAMP, known_until TIMESTAMP",
            keys=["device_id"],
        )

    def prepare(self, logs: DataFrame) -> DataFrame:
        non_future_logs = logs.filter(
            "device_id IS NOT NULL AND timestamp <= received_at"
        )
        valid_logs = non_future_logs.filter(is_known_status())
        # Break timestamp ties with a single sort key: arrival time, then offline first.
        tiebreaker = (
            f"2 * unix_micros(received_at) + int(status <> '{OFFLINE}') AS turn"
        )
        return valid_logs.selectExpr("device_id", "timestamp", tiebreaker)

    def process(self, rows: DataFrame, batch: int) -> None:
        state = materialize(self.state.matching(rows), "state")
        # Represent the saved state as two synthetic reports that arrived before all others.
        seed_rows = state.selectExpr(
            "device_id",
            "explode(array(since, known_until))",
            f"{-(2**62)} + int(NOT down)",
        )
        candidates = materialize(
            _find_transition_candidates(rows.union(seed_rows)), "turning-points"
        )
        runs = materialize(
            collapse_runs(candidates, "device_id", "timestamp", "down"), "runs"
        )
        alerts = (
            runs.filter("down")
            .withColumn("length", seconds_between("started_at", "ended_at"))
            .selectExpr(
                "device_id",
                "stack(2, started_at, 'down', NULL, ended_at, 'up', length) "
                "AS (timestamp, alert, down_seconds)",
            )
            .filter("timestamp IS NOT NULL")
        )
        new_alerts = join_dimension(alerts, state, ["device_id"], "left").filter(
            "(timestamp <= known_until) IS NOT TRUE"
        )
        # Commit alerts first: a retry produces the same alerts only until the state is updated.
        self.alerts.append(
            join_dimension(new_alerts, self.sites, ["device_id"], key_source=runs),
            batch,
        )
        open_runs = runs.filter("ended_at IS NULL")
        self.state.upsert(
            open_runs.withColumnsRenamed(
                {"started_at": "since", "last_at": "known_until"}
            ),
            batch,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class SilenceAlerts(StreamJob):
    """Alert when a device has not reported for more than ``hours``, and record when it resumes.

    The maximum ``received_at`` so far is used as the current time, so replays are deterministic.
    Out-of-order rows from before a device's ``last_heard`` are ignored.
    """

    def __init__(
        self, registry: DataFrame, output_dir: str, hours: int = SILENCE_HOURS
    ):
        super().__init__(registry.sparkSession, output_dir)
        self.registry, self.limit = registry, hours * HOUR
        base_schema = "device_id STRING, last_heard TIMESTAMP"
        self.alerts = self.table(
            "alerts",
            f"{base_schema}, resumed_at TIMESTAMP",
            keys=["device_id", "last_heard"],
        )
        self.state = self.table(
            "state", f"{base_schema}, alerted BOOLEAN", keys=["device_id"]
        )

    def prepare(self, logs: DataFrame) -> DataFrame:
        return logs.select("device_id", "received_at")

    def process(self, rows: DataFrame, batch: int) -> None:
        now = rows.agg(unix_micros(F.max("received_at"))).first()[0]
        if now is None:
            return
        devices = self.registry.select("device_id").dropna()
        n_tasks = estimate_sort_partitions(rows.select("device_id").union(devices))
        # Map-side aggregation holds most devices in every task, so use it only for hot keys.
        spans = split_hot_keys(
            rows,
            "device_id",
            lambda df: self._spans(_repartition_by_device(df, n_tasks)),
            lambda df, _: self._spans(df),
        )
        by_device = Window.partitionBy("device_id")
        is_registered = F.max("registered").over(by_device)
        prev_last_heard = F.max(when(isnotnull("alerted"), col("last_heard"))).over(
            by_device
        )
        is_new = "last_heard IS NOT NULL AND (last_heard <= remembered) IS NOT TRUE"
        resumed_at = lead("first_heard").over(by_device.orderBy("last_heard"))
        gap_micros = expr(
            f"coalesce(unix_micros(resumed_at), {now}) - unix_micros(last_heard)"
        )
        changes = (
            self.state.read(
                lambda df: _repartition_by_device(df, estimate_sort_partitions(df))
            )
            .withColumn("first_heard", col("last_heard"))
            .unionByName(spans, allowMissingColumns=True)
            # Avoid a join: Spark would broadcast millions of ids due to their small Parquet size.
            .unionByName(
                devices.withColumn("registered", lit(True)), allowMissingColumns=True
            )
            .transform(_repartition_by_device, n_tasks)
            .withColumns({"registered": is_registered, "remembered": prev_last_heard})
            .filter(f"alerted IS NOT NULL OR (registered AND {is_new})")
            .withColumn("resumed_at", resumed_at)
            .withColumn("silent", gap_micros > self.limit)
            .filter("resumed_at IS NOT NULL OR NOT alerted <=> silent")
            .transform(materialize, "changes")
        )
        # Commit alerts first: a retry produces the same alerts only until the state is updated.
        self.alerts.upsert(changes.filter("silent"), batch)
        state_updates = changes.filter("resumed_at IS NULL")
        self.state.upsert(state_updates.withColumn("alerted", col("silent")), batch)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _spans(self, rows: DataFrame) -> DataFrame:
        """Return min/max arrival per device and ``limit``-sized window; inner gaps cannot alert."""
        return (
            rows.groupBy("device_id", period_index("received_at", self.limit))
            .agg(
                expr("min(received_at) first_heard"),
                expr("max(received_at) last_heard"),
            )
            .select("device_id", "first_heard", "last_heard")
        )


def _repartition_by_device(rows: DataFrame, n_tasks: int | None) -> DataFrame:
    """Repartition by device with an explicit count, so AQE does not coalesce by compressed size."""
    return rows.repartition(n_tasks or 1, "device_id")


def _find_transition_candidates(reports: DataFrame) -> DataFrame:
    """Return the deduplicated, in-order reports that may start or end an outage.

    Reports are scanned newest first, and a report is dropped if a newer one arrived before it.
    """
    sort_key = -unix_micros("timestamp")

    def find_boundaries(rows: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy("device_id", *keys).orderBy(
            desc_nulls_first("timestamp"), "turn"
        )
        is_in_order = shiftright("turn", 1) == shiftright(F.min("turn").over(window), 1)
        is_duplicate = lag("timestamp").over(window).eqNullSafe(col("timestamp"))
        down = col("turn") % 2 == 0
        is_mid_run = (lag(down).over(window) == down) & (
            lead(down).over(window) == down
        )
        return (
            rows.withColumn(
                "counts", isnotnull("timestamp") & is_in_order & ~is_duplicate
            )
            .filter("counts")
            .withColumn("inner", is_mid_run)
            .filter("inner IS NOT TRUE")
            .select("device_id", "timestamp", down.alias("down"))
        )

    def find_hot_key_boundaries(rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
        first_arrivals = rows.groupBy("device_id", "timestamp").agg(
            F.min("turn").alias("turn")
        )
        sliced = first_arrivals.withColumn("_slice", hot_keys.slice_of(sort_key))
        return find_boundaries(
            add_slice_seed_rows(sliced, "device_id", F.min, "turn"), "_slice"
        )

    return split_hot_keys(
        reports, "device_id", find_boundaries, find_hot_key_boundaries, sort_key
    )
