"""Incrementally load typed logs into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fleetpulse import schemas
from fleetpulse.functions.times import utc_date
from fleetpulse.operators.activity import enrich_logs
from fleetpulse.operators.feed_quality import deduplicate_deliveries, validate_logs
from fleetpulse.sources.batch_table import BatchTable
from fleetpulse.sources.files import sink_parquet
from fleetpulse.sources.history_table import HistoryTable
from fleetpulse.sources.workspace import enable_timestamp_stats

PARTITIONED_ACTIVITY_SCHEMA = (
    f"{schemas.ACTIVITY}, received_at TIMESTAMP, activity_date DATE"
)


def load_new_activity(
    log_stream: DataFrame,
    registry: DataFrame,
    out_path: str,
    checkpoint_path: str,
    sample_logs: DataFrame | None = None,
) -> StreamingQuery:
    """Start a streaming query that appends unprocessed logs to a date-partitioned table.

    Rows are partitioned by UTC event date, however late they arrive. The checkpoint tracks input
    files and the file sink tracks output files, so each row is written exactly once even if a run
    is interrupted. The query stops once all available data is processed.

    If the registry is too large to broadcast, the most frequent device ids in ``sample_logs``
    are salted in the join.
    """
    activity = enrich_logs(log_stream, registry, key_source=sample_logs).select(
        *schemas.ACTIVITY_COLUMNS,
        "received_at",
        utc_date("timestamp").alias("activity_date"),
    )
    writer = activity.writeStream.partitionBy("activity_date").trigger(
        availableNow=True
    )
    with enable_timestamp_stats(activity):
        return writer.start(out_path, "parquet", checkpointLocation=checkpoint_path)


def summarize_partitioned_activity(spark: SparkSession, path: str) -> DataFrame:
    """Count rows, devices and late rows (received on a later date) per date and location."""
    is_late = utc_date("received_at") > col("activity_date")
    return (
        spark.read.schema(PARTITIONED_ACTIVITY_SCHEMA)
        .parquet(path)
        .groupBy("activity_date", "location")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("device_id").alias("n_devices"),
            count_if(is_late).alias("n_late"),
        )
    )


class CorrectedLogs:
    """A log table under ``folder``, deduplicated by log id. Null-id rows are stored separately."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{schemas.LOGS}, n_deliveries BIGINT"
        self.logs = HistoryTable(spark, f"{folder}/logs", schema, ["log_id"])
        self.unidentified = BatchTable(spark, f"{folder}/unidentified", schemas.LOGS)

    def merge(self, batch_df: DataFrame, batch: int | str) -> None:
        """Upsert a batch of new, redelivered and corrected logs. Idempotent per ``batch``."""
        self.unidentified.append(batch_df.filter("log_id IS NULL"), batch)
        deliveries = batch_df.filter("log_id IS NOT NULL").withColumn(
            "n_deliveries", lit(1)
        )
        candidates = self.logs.matching(deliveries).unionByName(deliveries)
        self.logs.upsert(deduplicate_deliveries(candidates), batch)


def quarantine_logs(logs: DataFrame, registry: DataFrame, out_path: str) -> DataFrame:
    """Write valid and invalid rows to separate partitions in one pass, and return the invalid rows.

    The partitions are ``verdict=accepted`` and ``verdict=quarantined`` under ``out_path``.
    """
    verdict = when(isnull("reason"), "accepted").otherwise("quarantined")
    validated = validate_logs(logs, registry).withColumn("verdict", verdict)
    stored = sink_parquet(validated, out_path, partition_by=["verdict"])
    return stored.filter("verdict = 'quarantined'").drop("verdict")
