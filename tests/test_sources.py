from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from fleetpulse.sources.batch_table import BatchTable
from fleetpulse.sources.replay import Feed, replay
from fleetpulse.sources.workspace import materialize, create_scratch_dir, scratch_scope
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    collect_rows,
    collect_stage_metrics,
)

KEY_VALUE_SCHEMA = "key STRING, value INT"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_removes_only_dirs_created_in_scope(spark):
    outer_dir = Path(create_scratch_dir(spark, "kept"))
    with scratch_scope():
        scoped_dir = Path(create_scratch_dir(spark, "passing"))
        assert scoped_dir.is_dir()
    assert outer_dir.is_dir() and not scoped_dir.exists()


def test_replay_orders_batches_and_groups_equal_timestamps(spark, tmp_path):
    rows = [(at(seconds=second),) for second in (0, 0, 1, 4, 4, 8, 8)]
    batches = []

    def start_query(stream_df):
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(collect_rows(batch_df))
        )
        return writer.trigger(availableNow=True).start(checkpointLocation=str(tmp_path))

    replay([Feed(create_df(spark, "at TIMESTAMP", rows[::-1]), "at")], start_query)
    assert list(map(sorted, batches)) == [rows[:3], rows[3:5], rows[5:]]


def test_replay_writes_batches_without_buffering_rows(spark):
    feed = Feed(spark.range(3000).selectExpr("timestamp_seconds(id) AS at"), "at")
    stages = collect_stage_metrics(spark, lambda: replay([feed], Mock()))
    write_stages = [stage for stage in stages if stage.outputRecords()]
    assert sum(stage.outputRecords() for stage in write_stages) == 3000
    assert not any(stage.peakExecutionMemory() for stage in write_stages)


class TestBatchTable:
    def test_upserts_replace_by_key_across_snapshots(self, spark, tmp_path):
        expected = {}
        for batch_id in range(5):
            changes = {"a": batch_id, f"k{batch_id}": batch_id}
            expected.update(changes)
            table = BatchTable(
                spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=3
            )
            table.upsert(
                create_df(spark, KEY_VALUE_SCHEMA, changes.items()).selectExpr(
                    "*", "1 AS spare"
                ),
                batch_id,
            )
        assert_rows_equal(table.read(), expected.items())
        assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
        lookup_keys_df = create_df(spark, "key STRING", [("a",), ("a",), ("z",)])
        assert_rows_equal(table.matching(lookup_keys_df), [("a", 4)])

    def test_append_is_idempotent_per_batch(self, spark, tmp_path):
        for _ in range(2):
            table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
            table.append(create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), "load-1")
        assert_rows_equal(table.read(), [("a", 1)])

    def test_uncommitted_batch_is_ignored_and_can_be_retried(self, spark, tmp_path):
        BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
            create_df(spark, KEY_VALUE_SCHEMA, [("half", 1)]), 0
        )
        next(tmp_path.glob("*/_SUCCESS")).unlink()
        table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
        assert_rows_equal(table.read(), [])
        with pytest.raises((PySparkException, Py4JJavaError)):
            table.append(
                spark.range(9).selectExpr("'a' AS key", "1 div (id - 8) AS value"), 0
            )
        table.append(create_df(spark, KEY_VALUE_SCHEMA, [("whole", 1)]), 0)
        assert_rows_equal(table.read(), [("whole", 1)])

    def test_rejects_path_traversal_in_batch_name(self, spark, tmp_path):
        with pytest.raises(ValueError, match="batch name"):
            BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
                create_df(spark, KEY_VALUE_SCHEMA, []), "../x"
            )
