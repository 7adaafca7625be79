"""Persist the assistant's activity index and update it incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse import schemas
from fleetpulse.operators.activity import get_latest_per_device
from fleetpulse.operators.lookups import top_k_recent
from fleetpulse.operators.retrieval import HITS_PER_TERM, ActivityIndex
from fleetpulse.scale.skew import fits_broadcast
from fleetpulse.sources.batch_table import BatchTable


class StoredIndex(ActivityIndex):
    """An index persisted under ``folder`` that serves lookups without scanning the activity table.

    The latest rows of a union are always among the latest rows of its inputs, so any sequence of
    incremental updates gives the same result as a full rebuild.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = HITS_PER_TERM):
        self.spark, self.folder, self.k = spark, folder, k
        self.build()

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> StoredIndex:
        """Open an existing index. Raise if missing, so a wrong path isn't read as an empty fleet."""
        index = cls(spark, folder)
        if not index._models.batches:
            raise FileNotFoundError(f"{folder} holds no activity index")
        return index

    def build(self) -> StoredIndex:
        """Reload the index tables to pick up updates committed by other jobs."""
        path, schema = self.folder, schemas.ACTIVITY
        self._devices = BatchTable(
            self.spark, f"{path}/devices", schema, keys=["device_id"]
        )
        self._models = BatchTable(
            self.spark, f"{path}/models", f"{schema}, hit_rank INT"
        )
        return self

    def update(
        self, df: DataFrame, batch: int | str, registry: DataFrame | None = None
    ) -> StoredIndex:
        """Merge in new activity rows, or logs with their ``registry``. Idempotent per ``batch``."""
        batch_index = ActivityIndex(df, registry, self.k)
        if not self._devices.has(batch):
            latest = batch_index.latest
            if self._devices.batches:
                latest = get_latest_per_device(
                    self._devices.matching(latest).unionByName(latest)
                )
            self._devices.upsert(latest, batch)
        if not self._models.has(batch):
            candidates = self.recent.drop("hit_rank").unionByName(
                batch_index.recent_contenders()
            )
            self._models.replace(
                top_k_recent(candidates, self.k, per="device_model"), batch
            )
        return self

    def latest_of(self, requested_ids: DataFrame) -> DataFrame:
        latest = self.latest
        return (
            latest if fits_broadcast(latest) else self._devices.matching(requested_ids)
        )

    @property
    def latest(self) -> DataFrame:
        return self._devices.read()

    @property
    def recent(self) -> DataFrame:
        return self._models.read()

    @property
    def device_ids(self) -> DataFrame:
        return self.latest.select("device_id")

    @property
    def models(self) -> DataFrame:
        return self.recent.select("device_model")
