from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from fleetpulse import schemas
from fleetpulse.plans.loads import (
    CorrectedLogs,
    load_new_activity,
    quarantine_logs,
    summarize_partitioned_activity,
)
from fleetpulse.plans.registry import StoredRegistry
from fleetpulse.scale import ranking
from tests import small_fleet
from tests.support import assert_rows_equal, at, create_df, collect_rows


def test_merge_is_idempotent_and_order_independent(spark, tmp_path):
    batches = {
        "monday": [("1", "A", at(), "online", at()), (None, "A", at(), "online", at())],
        "tuesday": [("1", "A", None, None, at(days=1))],
    }
    for batch_id in ("tuesday", "monday", "tuesday", "monday"):
        table = CorrectedLogs(spark, str(tmp_path))
        table.merge(create_df(spark, schemas.LOGS, batches[batch_id]), batch_id)
    assert_rows_equal(table.logs.read(), [("1", "A", None, None, at(days=1), 2)])
    assert_rows_equal(table.unidentified.read(), batches["monday"][1:])


def test_uploads_are_applied_or_rejected_atomically(spark, registry, tmp_path):
    newer_row = (1, at(days=1), "RT01", "moved", "")
    older_row = (2, at(), "RT01", "stale", "x")
    invalid_upload = [
        (3, at(days=2), "RT02", "m", "x"),
        (3, at(days=2), "NEW1", None, "x"),
    ]
    for batch_id, rows in (
        ("a", [newer_row, *invalid_upload]),
        ("b", [older_row]),
        ("a", [newer_row, *invalid_upload]),
    ):
        stored_registry = StoredRegistry(spark, str(tmp_path))
        stored_registry.seed(registry)
        stored_registry.apply(
            create_df(spark, schemas.REGISTRY_UPLOADS, rows), batch_id
        )
    unchanged_rows = [(None, None, *row) for row in small_fleet.REGISTRY[1:]]
    assert_rows_equal(stored_registry.devices.read(), [newer_row, *unchanged_rows])
    assert_rows_equal(stored_registry.refused.read(), invalid_upload)


def test_every_row_is_accepted_or_quarantined(spark, logs, registry, tmp_path):
    reasons_df = quarantine_logs(logs, registry, str(tmp_path)).select(
        "log_id", "reason"
    )
    assert dict(collect_rows(reasons_df)) == {
        "L3": "unknown_status",
        "L4": "null_status",
        "L12": "unregistered",
        "L13": "null_timestamp",
    }
    assert spark.read.parquet(str(tmp_path / "verdict=accepted")).count() == 10
    assert quarantine_logs(
        logs.filter("log_id = 'L0'"), registry, str(tmp_path)
    ).isEmpty()
    assert spark.read.parquet(str(tmp_path)).count() == 1


@pytest.fixture
def busy_device(spark, tmp_path, monkeypatch) -> tuple[str, list[tuple]]:
    """Write one device's activity, sized for 20 sort tasks; return the path and sorted rows."""
    monkeypatch.setattr(ranking, "ROWS_PER_SORT", 100)
    rows = [("A", "m", "x", at(minutes=n), "online") for n in range(2000)]
    create_df(spark, schemas.ACTIVITY, rows[::-1]).write.parquet(
        str(tmp_path / "activity")
    )
    return str(tmp_path / "activity"), rows
