"""Tests for streaming job output between micro-batches and after a crash. All input is synthetic."""

from __future__ import annotations

import json
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from fleetpulse.operators.prompts import PromptTemplates
from fleetpulse.plans.assistant import Settings
from fleetpulse.queries.streams import stream_silence_alerts
from fleetpulse.sources.batch_table import BatchLog
from tests.support import assert_rows_equal, at, collect_stage_metrics, write_tables


@contextmanager
def crash_after_the_first_write():
    """Inject a worst-case crash: one table commits the batch, but the others and the checkpoint do not."""
    original_commit = BatchLog._commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise RuntimeError("crashed")

    expect_crash = pytest.raises(StreamingQueryException, match="crashed")
    with pytest.MonkeyPatch.context() as patch, expect_crash:
        patch.setattr(BatchLog, "_commit", commit_and_crash)
        yield


def make_log_row(minute, status, received=None, device_id="RT01", log_id="1"):
    return (
        log_id,
        device_id,
        at(minutes=minute),
        status,
        received or at(minutes=minute),
    )


def make_model_line_row(request_id, seq, text, emitted=at()):
    return (request_id, seq, json.dumps({"response": text}), None, emitted)


def test_replay_detects_long_silence_without_buffering_logs(spark, tmp_path):
    logs = [
        make_log_row(0, "online", received) for received in (at(), at(days=9))
    ] * 1000
    data_dir = write_tables(
        tmp_path, {"device_logs": logs, "device_info": [("RT01", "m", "x")]}
    )

    def run_and_check_alerts():
        assert_rows_equal(
            stream_silence_alerts(spark, data_dir), [("RT01", at(), at(days=9))]
        )

    write_stages = [
        stage
        for stage in collect_stage_metrics(spark, run_and_check_alerts)
        if stage.outputRecords() >= 1000
    ]
    assert [stage.peakExecutionMemory() for stage in write_stages] == [0, 0]
