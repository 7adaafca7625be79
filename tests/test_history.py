"""Tests for unbounded history tables and jobs whose per-batch cost must not grow with them."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from random import Random

from fleetpulse import schemas
from fleetpulse.plans.loads import CorrectedLogs
from fleetpulse.queries import ingest_sql, streams_sql
from fleetpulse.session import overriding
from fleetpulse.sources import history_table
from fleetpulse.sources.history_table import HistoryTable
from fleetpulse.sources.workspace import materialize
from fleetpulse.streaming.activity import ActivityEtl, HourlyStatus
from fleetpulse.streaming.assistant import ResponseTimeouts
from fleetpulse.streaming.relay import ReplyRelay
from tests import small_fleet
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    create_df,
    get_max_broadcast_rows,
    write_tables,
)

KEY_VALUE_SCHEMA = "key STRING, value INT"
N_BATCHES = 25

# This many keys fit within the broadcast threshold as Parquet, but exceed it in memory.
MANY_KEYS = 3000
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "100k"}


def delivery(number: int) -> dict[str, list[tuple]]:
    """Generate a six-hour batch with late rows, duplicates, null timestamps and partial replies."""

    def generate_logs(batch_id: int) -> list[tuple]:
        timestamps = [
            *(at(hours=6 * batch_id + hour) for hour in range(6)),
            None,
            at(days=-9000),
        ]
        return [
            (f"L{batch_id + 1:03}-{n}", "RT01", ts, "online")
            for n, ts in enumerate(timestamps)
        ]

    now = at(hours=6 * number + 6)
    base_id = 10 * number
    late_row = (f"L{number:03}-9", "SW01", at(hours=6 * number - 1), "offline")
    line_keys = [
        (base_id, 0),
        (base_id, 1),
        (base_id + 1, 1),
        (base_id + 2, 1),
        (base_id - 8, 0),
    ]
    line = json.dumps({"response": "</think>a"})
    return {
        "device_logs": [
            (*row, now)
            for row in [*generate_logs(number), generate_logs(number - 1)[5], late_row]
        ],
        "questions": [
            (base_id, "halo", now),
            (base_id - 8, "halo", at(hours=6 * number)),
        ],
        "model_lines": [
            (request_id, seq, line, None, now) for request_id, seq in line_keys
        ],
    }


def make_stream_starter(job_factory, *table_names):
    def start(spark, folder):
        job = job_factory(
            spark, create_df(spark, schemas.REGISTRY, small_fleet.REGISTRY), folder
        )
        return (
            lambda batch_id, get_df: job.process(
                job.prepare(*map(get_df, table_names)), batch_id
            ),
            job.result,
        )

    return start


def corrections(spark, folder):
    table = CorrectedLogs(spark, folder)
    return (
        lambda batch_id, get_df: table.merge(get_df("device_logs"), batch_id),
        table.logs.read,
    )


JOBS = {
    "activity": (
        make_stream_starter(
            lambda _, registry, folder: ActivityEtl(registry, folder), "device_logs"
        ),
        streams_sql.STREAM_ACTIVITY_ETL,
    ),
    "hours": (
        make_stream_starter(
            lambda _, registry, folder: HourlyStatus(registry, folder), "device_logs"
        ),
        streams_sql.STREAM_HOURLY_STATUS,
    ),
    "relay": (
        make_stream_starter(
            lambda spark, _, folder: ReplyRelay(spark, folder), "model_lines"
        ),
        streams_sql.STREAM_STRIP_REASONING,
    ),
    "timeouts": (
        make_stream_starter(
            lambda spark, _, path: ResponseTimeouts(spark, path),
            "questions",
            "model_lines",
        ),
        streams_sql.STREAM_RESPONSE_TIMEOUTS,
    ),
    "corrections": (corrections, ingest_sql.MERGE_LOG_CORRECTIONS),
}


def test_per_batch_io_does_not_grow_with_history(spark, tmp_path, monkeypatch):
    rows_read = defaultdict(list)
    rows_written = defaultdict(list)
    original_scan = HistoryTable._scan
    original_write = HistoryTable._write

    def record_row_count(counts_by_job, table, files):
        counts_by_job[table.path.split("/")[-2]][-1] += sum(
            file.n_rows for file in files
        )
        return files

    monkeypatch.setattr(
        HistoryTable,
        "_scan",
        lambda t, files: original_scan(t, record_row_count(rows_read, t, files)),
    )
    monkeypatch.setattr(
        HistoryTable,
        "_write",
        lambda t, *args: record_row_count(rows_written, t, original_write(t, *args)),
    )
    batches = list(map(delivery, range(N_BATCHES)))
    tables = {name: sum((batch[name] for batch in batches), []) for name in batches[0]}
    data_dir = write_tables(tmp_path, {**tables, "device_info": small_fleet.REGISTRY})

    def run_job(job_name: str) -> None:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "1")
        session.conf.set("spark.sql.adaptive.enabled", "false")
        process_batch, read_result = JOBS[job_name][0](
            session, str(tmp_path / job_name)
        )
        for batch_id, batch in enumerate(batches):
            rows_read[job_name].append(0)
            rows_written[job_name].append(0)
            dfs = {
                key: create_df(session, schemas.TABLES[key], batch[key])
                for key in batch
            }
            process_batch(batch_id, dfs.get)
        for row_counts in (rows_read[job_name], rows_written[job_name]):
            # Allow for occasional batches that also compact a fixed number of small files.
            baseline = max(row_counts[:8])
            later_counts = sorted(row_counts[8:])
            assert 0 < later_counts[-3] <= baseline and sum(
                later_counts
            ) <= 1.5 * baseline * len(later_counts), (job_name, row_counts)
        assert_matches_sql(read_result(), data_dir, JOBS[job_name][1])

    with ThreadPoolExecutor(len(JOBS)) as pool:
        list(pool.map(run_job, JOBS))


def test_history_table_operations_match_in_memory_reference(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(history_table, "FILES_PER_MERGE", 4)
    rng, expected = Random(1), Counter()
    for batch_id, operation in enumerate(
        ["append"] * 5 + ["upsert", "remove", "clear"] * 2
    ):
        table = HistoryTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
        rows = [
            (rng.choice(["", "a", "B", "é", "￿", "🙏"]), rng.randrange(2)) for _ in "ab"
        ]
        changes_df, keys = create_df(spark, KEY_VALUE_SCHEMA, rows), {
            key for key, _ in rows
        }
        matched_rows = Counter(
            {row: n for row, n in expected.items() if row[0] in keys}
        )
        assert_rows_equal(table.matching(changes_df), matched_rows.elements())
        for _ in range(2):
            if operation == "clear":
                table.upsert(changes_df.limit(0), batch_id, replacing=changes_df)
            else:
                getattr(table, operation)(changes_df, batch_id)
        expected -= {"append": Counter(), "remove": Counter(rows)}.get(
            operation, matched_rows
        )
        expected += Counter(rows if operation in ("append", "upsert") else [])
    assert_rows_equal(table.read(), expected.elements())


def test_large_hourly_update_is_not_broadcast(spark, tmp_path):
    hours = [at(hours=n) for n in range(30)]
    registry_rows = [
        (f"D{n}", "m", f"site {n}") for n in range(MANY_KEYS // len(hours))
    ]
    log_rows = [
        (None, device_id, hour, "online", hour)
        for device_id, *_ in registry_rows
        for hour in hours
    ]
    job = HourlyStatus(create_df(spark, schemas.REGISTRY, registry_rows), str(tmp_path))
    batch_df = materialize(job.prepare(create_df(spark, schemas.LOGS, log_rows)))
    with overriding(spark, LOW_BROADCAST_THRESHOLD_CONF):
        job.process(batch_df, 0)
        assert get_max_broadcast_rows(spark, lambda: job.process(batch_df, 1)) == len(
            registry_rows
        )
    assert_rows_equal(
        job.result(),
        [
            (location, hour, 2, 0, 0, 2)
            for *_, location in registry_rows
            for hour in hours
        ],
    )


def test_large_reply_state_is_not_broadcast(spark, tmp_path):
    def create_batch_df(*chunks: tuple[int, str]):
        lines = [
            (seq, json.dumps({"response": text}), None, at()) for seq, text in chunks
        ]
        rows = [
            (request_id, *line) for request_id in range(MANY_KEYS) for line in lines
        ]
        return materialize(create_df(spark, schemas.MODEL_LINES, rows))

    # The replies are synthetic test data.
    first_batch_df = create_batch_df((0, "</th"), (2, "b"))
    second_batch_df = create_batch_df((1, "ink>a"))
    job = ReplyRelay(spark, str(tmp_path))
    with overriding(spark, LOW_BROADCAST_THRESHOLD_CONF):
        job.process(first_batch_df, 0)
        assert (
            get_max_broadcast_rows(spark, lambda: job.process(second_batch_df, 1)) == 0
        )
    expected_chunks = [(1, "text", "a"), (2, "text", "b")]
    assert_rows_equal(
        job.result(),
        [
            (request_id, *chunk)
            for request_id in range(MANY_KEYS)
            for chunk in expected_chunks
        ],
    )
