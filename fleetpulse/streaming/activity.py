"""Incrementally update activity, current status and hourly counts as logs arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
)

from fleetpulse import schemas
from fleetpulse.functions.status import (
    COUNT_COLUMNS,
    observation_struct,
    status_counts,
    summed_status_counts,
)
from fleetpulse.functions.times import HOUR, period_start
from fleetpulse.operators.activity import enrich_logs
from fleetpulse.plans.upkeep import open_activity_table
from fleetpulse.scale.skew import prefilter_by_keys
from fleetpulse.sources.workspace import materialize
from fleetpulse.streaming.job import StreamJob

_DEDUP_COLUMNS = ("log_id", "device_id", "timestamp", "status")


class ActivityEtl(StreamJob):
    """Enrich logs and append them to ``activity``, dropping exact duplicates that have a log id.

    Duplicates can arrive arbitrarily late, so streaming state would be unbounded. Instead, each
    batch is deduplicated against the stored files that overlap both its timestamps and log ids.
    """

    def __init__(self, registry: DataFrame, output_dir: str):
        super().__init__(registry.sparkSession, output_dir)
        self.registry = registry
        self.activity = open_activity_table(self.spark, f"{output_dir}/activity")

    def prepare(self, logs: DataFrame) -> DataFrame:
        return logs.select(*_DEDUP_COLUMNS)

    def process(self, rows: DataFrame, batch: int) -> None:
        existing = self._possible_copies(rows.filter("log_id IS NOT NULL"))
        # Reports without a log id are never duplicates, so each gets a unique surrogate key.
        log_id_key = concat(lit("#"), "log_id")
        dedup_key = coalesce(log_id_key, monotonically_increasing_id().cast("string"))
        new_logs = (
            rows.withColumns({"name": dedup_key, "stored": lit(False)})
            .unionByName(
                existing.withColumns({"name": log_id_key, "stored": lit(True)})
            )
            .groupBy("name", *rows.drop("log_id").columns)
            .agg(F.max("stored").alias("stored"))
            .filter("NOT stored")
            .withColumn(
                "log_id", expr("if(startswith(name, '#'), substr(name, 2), NULL)")
            )
            .select(*rows.columns)
        )
        self.activity.append(
            enrich_logs(new_logs, self.registry, key_source=rows), batch
        )

    def result(self) -> DataFrame:
        return self.activity.read()

    def _possible_copies(self, reports: DataFrame) -> DataFrame:
        """Return stored rows that may duplicate ``reports``; small batches prefilter by log id."""
        candidates = self.activity.near(reports)
        return prefilter_by_keys(candidates, reports, "log_id").select(*reports.columns)


class LatestStatus(StreamJob):
    """Maintain each device's latest record and status counts, with one state row per device.

    Each state partition costs one task and one file per batch. ``state_partitions`` is fixed on
    the first run and defaults to the session's shuffle partition count.
    """

    output_mode = "update"
    stateful = True

    def __init__(
        self, registry: DataFrame, output_dir: str, state_partitions: int | None = None
    ):
        super().__init__(registry.sparkSession, output_dir)
        self.registry = registry
        if state_partitions:
            self.stream_settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        schema = f"{schemas.ACTIVITY}, {schemas.STATUS_COUNTS}"
        self.devices = self.table("devices", schema, keys=["device_id"])

    def prepare(self, logs: DataFrame) -> DataFrame:
        latest_observation = F.min(observation_struct()).alias("newest")
        totals = logs.groupBy("device_id").agg(latest_observation, *status_counts())
        return totals.select(
            "device_id", "newest.timestamp", "newest.status", *COUNT_COLUMNS
        )

    def process(self, rows: DataFrame, batch: int) -> None:
        self.devices.upsert(rows.join(self.registry, "device_id"), batch)

    def result(self) -> DataFrame:
        return self.devices.read()


class HourlyStatus(StreamJob):
    """Maintain status counts per location and UTC hour, updating past hours for late data.

    Hours are never finalized, so counts are merged into the table instead of streaming state.
    """

    def __init__(self, registry: DataFrame, output_dir: str):
        super().__init__(registry.sparkSession, output_dir)
        self.registry = registry
        schema = f"location STRING, hour_start TIMESTAMP, {schemas.STATUS_COUNTS}"
        keys = ["location", "hour_start"]
        self.hours = self.history(
            "hours", schema, keys, indexed=keys[1:], dated_by="hour_start"
        )

    def prepare(self, logs: DataFrame) -> DataFrame:
        hour_start = period_start("timestamp", HOUR).alias("hour_start")
        return logs.filter("timestamp IS NOT NULL").select(
            "device_id", "status", hour_start
        )

    def process(self, rows: DataFrame, batch: int) -> None:
        keys = self.hours.keys
        batch_counts = (
            enrich_logs(rows, self.registry).groupBy(*keys).agg(*status_counts())
        )
        increments = materialize(batch_counts, "hours")
        combined_counts = self.hours.matching(increments).unionByName(increments)
        self.hours.upsert(
            combined_counts.groupBy(*keys).agg(*summed_status_counts()), batch
        )

    def result(self) -> DataFrame:
        return self.hours.read()
