from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from fleetpulse import schemas
from fleetpulse.operators.activity import enrich_logs
from fleetpulse.operators.retrieval import ActivityIndex
from fleetpulse.plans.assistant import ground_questions
from fleetpulse.plans.index import StoredIndex
from fleetpulse.plans.upkeep import (
    ENRICHED_LOG_SCHEMA,
    open_activity_table,
    archive_activity,
    restate_activity,
)
from fleetpulse.session import overriding
from fleetpulse.sources import history_table
from fleetpulse.sources.history_table import HistoryTable
from fleetpulse.sources.tables import read_fleet
from fleetpulse.sources.workspace import materialize, limit_join_partition_size
from tests import small_fleet
from tests.support import (
    assert_rows_equal,
    at,
    with_read_counter,
    get_executed_plan,
    create_df,
    collect_rows,
    collect_stage_metrics,
)

STORED_COLUMNS = ("log_id", *schemas.ACTIVITY_COLUMNS)
QUESTIONS_SCHEMA = "question_id BIGINT, message STRING"


@pytest.fixture
def activity_path(spark, logs, registry, tmp_path) -> str:
    path = str(tmp_path / "activity")
    open_activity_table(spark, path).append(enrich_logs(logs, registry), "first")
    return path


@contextmanager
def crash_before_the_table_changes():
    def crash(*_):
        raise RuntimeError("crashed")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="crashed"
    ):
        patch.setattr(HistoryTable, "_publish", crash)
        yield


def test_restatement_recovers_from_crash_and_is_idempotent(
    spark, logs, activity_path, tmp_path
):
    registry_rows = [
        ("RT01", "Router Alpha", "Depok"),
        *small_fleet.REGISTRY[1:],
        ("XX99", "new", ""),
    ]
    new_registry_df = create_df(spark, schemas.REGISTRY, registry_rows)
    journal_path = str(tmp_path / "journal")
    with crash_before_the_table_changes():
        restate_activity(activity_path, logs, new_registry_df, journal_path, 1)
    changes_df = restate_activity(activity_path, logs, new_registry_df, journal_path, 1)
    assert_rows_equal(
        changes_df.groupBy("change").count(), [("updated", 5), ("added", 1)]
    )
    assert restate_activity(
        activity_path, logs, new_registry_df, journal_path, 2
    ).isEmpty()
    rebuilt_df = enrich_logs(logs, new_registry_df).select(*STORED_COLUMNS)
    assert_rows_equal(
        open_activity_table(spark, activity_path).read(), collect_rows(rebuilt_df)
    )


def test_restatement_handles_nulls_and_duplicates(spark, as_if_huge, tmp_path):
    path = str(tmp_path / "activity")
    journal_path = str(tmp_path / "journal")
    log_rows = [
        (None, device_id, None, None, at())
        for device_id in ("A", "A", "B", "C", "D", None)
    ]
    logs = create_df(spark, schemas.LOGS, log_rows)
    old_registry_df = create_df(
        spark, schemas.REGISTRY, [(device_id, "m", "x") for device_id in "ABD"]
    )
    new_registry_df = create_df(
        spark, schemas.REGISTRY, [("A", "m", ""), ("B", "m", "x"), ("C", "n", None)]
    )
    open_activity_table(spark, path).append(enrich_logs(logs, old_registry_df), "first")
    updated_row = (None, "A", "m", "", None, None)
    added_row = (None, "C", "n", None, None, None)
    expected_changes = [("updated", *updated_row, "m", "x")] * 2 + [
        ("added", *added_row, None, None)
    ]
    assert_rows_equal(
        restate_activity(path, logs, new_registry_df, journal_path, 1), expected_changes
    )
    unchanged_rows = [(None, device_id, "m", "x", None, None) for device_id in "BD"]
    assert_rows_equal(
        open_activity_table(spark, path).read(),
        [updated_row, updated_row, added_row, *unchanged_rows],
    )


def test_activity_join_avoids_sort_when_devices_fit_in_one_task(
    spark, activity_path, as_if_huge, logs, monkeypatch
):
    table = open_activity_table(spark, activity_path)
    assert "Sort" not in get_executed_plan(table.matching(logs))
    monkeypatch.setattr(history_table, "_BYTES_PER_SORT", 1)
    assert "SortMergeJoin" in get_executed_plan(table.matching(logs))


def test_activity_write_task_count_scales_with_log_volume(
    spark, as_if_huge, tmp_path, monkeypatch
):
    monkeypatch.setattr(history_table, "_BYTES_PER_SORT", 20_000)
    column_exprs = (
        "md5(string(id))",
        "string(id % 500)",
        "timestamp_seconds(id)",
        "'online'",
    )
    generated_df = spark.range(20_000).selectExpr(*column_exprs)
    logs = materialize(generated_df.toDF("log_id", "device_id", "timestamp", "status"))
    registry_df = create_df(
        spark, schemas.REGISTRY, [(str(i), "m", "x") for i in range(500)]
    )
    table = open_activity_table(spark, str(tmp_path))
    enriched_df = enrich_logs(logs, registry_df)
    original_conf = spark.conf.getAll
    stages = collect_stage_metrics(spark, lambda: table.append(enriched_df, "first"))
    (write_stage,) = (stage for stage in stages if stage.outputRecords() == 20_000)
    assert write_stage.numTasks() >= 20
    with limit_join_partition_size(enriched_df, 20_000):
        assert len(enriched_df.collect()) == 20_000
    assert "ShuffledHashJoin" in get_executed_plan(enriched_df)
    assert spark.conf.getAll == original_conf


def test_archiving_does_not_shuffle_archived_rows(spark, tmp_path):
    path = str(tmp_path / "activity")
    archive_path = str(tmp_path / "archive")
    hot_key_rows = [
        (f"L{n}", "A", "m", "x", at(minutes=n), "online") for n in range(3000)
    ]
    null_timestamp_rows = [("U", "B", "n", "x", None, None)] * 7
    open_activity_table(spark, path).append(
        create_df(spark, ENRICHED_LOG_SCHEMA, hot_key_rows + null_timestamp_rows),
        "first",
    )

    def run_archive():
        return archive_activity(spark, path, archive_path, at(minutes=2900))

    assert (
        0
        < sum(
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(spark, run_archive)
        )
        < 300
    )
    served_rows = [
        (*row, "served") for row in hot_key_rows[2900:] + null_timestamp_rows[:5]
    ]
    assert_rows_equal(
        run_archive(),
        served_rows
        + [(*row, "archive") for row in hot_key_rows[:2900] + null_timestamp_rows[5:]],
    )


def test_incremental_index_update_matches_full_rebuild(
    spark, either_size, awkward_dir, tmp_path
):
    logs, registry = read_fleet(spark, awkward_dir)
    for batch_id in (0, 1, 1, 2):
        batch_df = logs.filter(pmod(F.hash("received_at"), lit(3)) == batch_id)
        StoredIndex(spark, str(tmp_path)).update(batch_df, batch_id, registry)
    stored_index = StoredIndex.open(spark, str(tmp_path))
    rebuilt_index = ActivityIndex(logs, registry)
    assert_rows_equal(stored_index.latest, collect_rows(rebuilt_index.latest))
    assert_rows_equal(stored_index.recent, collect_rows(rebuilt_index.recent))


def test_grounding_with_stored_index_does_not_scan_activity(
    spark, logs, registry, index, tmp_path
):
    instrumented_df, get_scan_count = with_read_counter(logs)
    StoredIndex(spark, str(tmp_path)).update(instrumented_df, "all", registry)
    initial_scan_count = get_scan_count()
    # The questions are synthetic test data.
    questions_df = create_df(
        spark, QUESTIONS_SCHEMA, enumerate(["cek rt01", "cek zte", "cek ap02"])
    )
    grounded_df = ground_questions(questions_df, StoredIndex.open(spark, str(tmp_path)))
    assert_rows_equal(grounded_df, collect_rows(ground_questions(questions_df, index)))
    assert get_scan_count() == initial_scan_count <= 2
    with pytest.raises(FileNotFoundError):
        StoredIndex.open(spark, str(tmp_path / "elsewhere"))


@pytest.mark.parametrize(
    ("absent", "sentence", "route"),
    [
        (
            ["location"],
            "(zte switch): Saat ini standby di Lokasi Tidak Diketahui. T",
            "model_hit",
        ),
        (
            ["device_model"],
            "SW02 (Model Tidak Diketahui): Saat ini standby di Bogor",
            "model_miss",
        ),
        (
            ["timestamp"],
            "di Bogor. Terakhir tercatat pada Waktu Tidak Diketahui.",
            "model_hit",
        ),
    ],
)
def test_missing_column_renders_placeholder(
    spark, logs, registry, absent, sentence, route
):
    index = ActivityIndex(enrich_logs(logs, registry).drop(*absent))
    questions_df = create_df(
        spark, QUESTIONS_SCHEMA, enumerate(["cek sw02", "cek zte"])
    )
    by_id, by_model = (
        ground_questions(questions_df, index).orderBy("question_id").collect()
    )
    assert sentence in by_id.facts and by_model.route == route
    assert ("Tidak Diketahui" in by_model.facts) == (route == "model_hit")
