"""Run batch inference over a table of requests and persist every response line."""

from __future__ import annotations

import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from fleetpulse import schemas
from fleetpulse.inference.clients import ModelClient
from fleetpulse.operators.prompts import DEFAULT_MODEL
from fleetpulse.sources.batch_table import BatchTable
from fleetpulse.sources.workspace import materialize

# Limits the number of responses a task buffers in memory.
_REQUESTS_PER_BATCH = 512


@dataclass(frozen=True)
class Model:
    """A model's name, client and concurrency settings.

    At most ``tasks * calls_per_task`` calls run concurrently. ``tasks`` defaults to the cluster's
    core count. With multiple calls per task, ``client`` must be thread-safe.

    Requests are split into ``waves`` batches, each persisted before the next starts. Use many for
    a long run, so that an interruption loses at most one batch and the run can be resumed.
    """

    client: ModelClient
    name: str = DEFAULT_MODEL
    tasks: int | None = None
    calls_per_task: int = 1
    waves: int = 1


def batch_generate(requests: DataFrame, model: Model, lines_path: str) -> DataFrame:
    """Send each ``body`` to the model, write the response lines to ``lines_path`` and return them.

    A failed call keeps its partial output and gets an extra row recording the ``failure``.
    Requests that already have stored lines are skipped, so an interrupted run is safe to rerun.
    """
    lines_table = BatchTable(requests.sparkSession, lines_path, schemas.MODEL_LINES)
    for _ in generate_batches(requests, model, lines_table):
        pass
    return lines_table.read()


def generate_batches(
    requests: DataFrame, model: Model, lines_table: BatchTable
) -> Iterator[str]:
    """Yield existing batch names, then run pending requests and yield each name once written."""
    completed_batches = sorted(lines_table.batches)
    yield from completed_batches
    pending = requests.select("request_id", "body")
    if completed_batches:
        processed_ids = lines_table.read().select("request_id").distinct()
        pending = materialize(
            pending.join(processed_ids, "request_id", "left_anti"), "pending"
        )
    num_partitions = (
        model.tasks or requests.sparkSession.sparkContext.defaultParallelism
    )
    generate = partial(_generate_partition, model, to_arrow_schema(lines_table.schema))
    for wave in range(model.waves):
        wave_requests = pending.where(
            pmod(xxhash64("request_id"), lit(model.waves)) == wave
        )
        if not (completed_batches and wave_requests.isEmpty()):
            batch_name = f"wave{len(lines_table.batches)}"
            repartitioned = wave_requests.repartition(num_partitions, "request_id")
            lines_table.append(
                repartitioned.mapInArrow(generate, lines_table.schema), batch_name
            )
            yield batch_name


def _generate_partition(
    model: Model, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    send_request = partial(_call_model, model.client)
    with ThreadPoolExecutor(model.calls_per_task) as pool:
        map_fn = map if model.calls_per_task == 1 else pool.map
        for batch in batches:
            for start in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
                requests = batch.slice(start, _REQUESTS_PER_BATCH).to_pydict()
                responses = map_fn(
                    send_request, requests["request_id"], requests["body"]
                )
                if rows := [row for response in responses for row in response]:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)


def _call_model(client: ModelClient, request_id: int, body: str) -> list[tuple]:
    rows = []
    try:
        for line in client(body):
            rows.append((request_id, len(rows), line, None, time.time_ns() // 1000))
    except Exception as error:
        failure = str(error) or type(error).__name__
        rows.append((request_id, len(rows), None, failure, time.time_ns() // 1000))
    return rows
