"""Ingest CSV log files as they land and record per-file audit statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from fleetpulse import schemas
from fleetpulse.operators.activity import enrich_logs, flag_registered
from fleetpulse.sources.files import parse_csv
from fleetpulse.streaming.job import StreamJob

_LEDGER_SCHEMA = """file STRING, header STRING, n_rows BIGINT, n_malformed BIGINT, n_loaded BIGINT,
    first_timestamp TIMESTAMP, last_timestamp TIMESTAMP"""


class CsvLanding(StreamJob):
    """Append enriched rows from a ``text_lines`` stream to ``activity``, loading each file once.

    The ``ledger`` has one row per non-empty file: its header, the total, malformed and loaded row
    counts, and the timestamp range of the loaded rows.
    """

    def __init__(self, registry: DataFrame, folder: str):
        super().__init__(registry.sparkSession, folder)
        self.registry = registry
        self.activity = self.table("activity", schemas.ACTIVITY)
        self.ledger = self.table("ledger", _LEDGER_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        logs, headers = parse_csv(batch_df, keep_headers=True)
        self.activity.append(enrich_logs(logs, self.registry), batch_id)
        registered_timestamp = when(col("registered"), col("timestamp"))
        file_stats = (
            flag_registered(logs, self.registry)
            .groupBy("file")
            .agg(
                count("*").alias("n_rows"),
                count_if("malformed").alias("n_malformed"),
                count_if("registered").alias("n_loaded"),
                F.min(registered_timestamp).alias("first_timestamp"),
                F.max(registered_timestamp).alias("last_timestamp"),
            )
        )
        self.ledger.append(headers.join(file_stats, "file", "left").fillna(0), batch_id)

    def result(self) -> DataFrame:
        return self.ledger.read()
