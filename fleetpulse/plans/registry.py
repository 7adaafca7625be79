"""Maintain the device registry in a database, or in a stored table updated from uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetpulse import schemas
from fleetpulse.operators.registry import (
    get_latest_entries,
    find_registry_violations,
    validate_uploads,
)
from fleetpulse.sources.batch_table import BatchTable

REGISTRY_TABLE = "device_info"


class InvalidRegistryError(ValueError):
    """Raised when rows violate the registry's primary key or not-null constraints."""


def validate_registry(registry: DataFrame) -> None:
    """Raise if a device id is duplicated or any field is null."""
    if violations := find_registry_violations(registry).take(5):
        details = "; ".join(f"{row.rule} for {row.device_id!r}" for row in violations)
        raise InvalidRegistryError(
            f"Nothing was loaded. The violations include: {details}"
        )


class StoredRegistry:
    """A registry under ``folder``, updated from uploads. Rejected uploads go to ``refused``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.devices = BatchTable(
            spark, f"{folder}/devices", schemas.REGISTRY_UPLOADS, keys=["device_id"]
        )
        self.refused = BatchTable(spark, f"{folder}/refused", schemas.REGISTRY_UPLOADS)

    def seed(self, registry: DataFrame) -> None:
        """Validate the initial entries and write them unless the table is already seeded."""
        validate_registry(registry)
        entries = registry.withColumns(
            {"upload_id": lit(None), "uploaded_at": lit(None)}
        )
        self.devices.replace(entries, "seed")

    def apply(self, uploads: DataFrame, batch: int | str) -> None:
        """Upsert devices from valid uploads and quarantine rejected uploads.

        Each device keeps its most recently uploaded entry, regardless of processing order.
        """
        valid, rejected = validate_uploads(uploads)
        self.refused.append(rejected, batch)
        self.devices.upsert(
            get_latest_entries(self.devices.matching(valid).unionByName(valid)), batch
        )
