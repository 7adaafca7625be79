"""Assistant tests on the small fleet, with manually computed expected results.

All chat messages are synthetic test data.
"""

from __future__ import annotations

import json

import pytest

from fleetpulse.operators.prompts import PromptTemplates, build_context, build_request
from fleetpulse.operators.questions import Vocabulary
from fleetpulse.plans.assistant import Settings, ground_questions, ingest_chat_posts
from tests.support import assert_rows_equal, create_df

EXPECTED_GROUNDING = {
    "Cek status rt01": ("RT01", None, "id_hit"),
    "status zte RT02 RT01": ("RT02", "zte", "id_hit"),
    "cek ap01": ("AP01", None, "id_hit"),
    "cek ap02": ("AP02", None, "id_miss"),
    "cek xx99": ("XX99", None, "id_miss"),
    "device001": ("EVICE001", None, "id_miss"),
    "status rt99 switch": ("RT99", "switch", "id_miss_model_hit"),
    "cek olt-jkt-001": ("OLT-JKT-001", "olt", "id_miss_model_miss"),
    "Perangkat ZTE": (None, "zte", "model_hit"),
    "cek model a_b": (None, "model a_b", "model_hit"),
    "status Router": (None, "router", "model_miss"),
    "cek samsung": (None, "samsung", "model_miss"),
    "mengecek voltase": (None, "olt", "model_miss"),
    "status dev ００１": (None, "dev ００１", "model_miss"),
    'status {facts} 100%\n"🙏"': (None, None, "need_identifier"),
    "check RT01": (None, None, "off_topic"),
}


def run_grounding(spark, index, messages, settings=Settings()):
    questions_df = create_df(
        spark, "question_id BIGINT, message STRING", enumerate(messages)
    )
    grounded_df = build_request(
        ground_questions(questions_df, index, settings), "some-model"
    )
    return {row.message: row for row in grounded_df.collect()}


@pytest.fixture(scope="module")
def grounded(spark, index):
    return run_grounding(spark, index, [*EXPECTED_GROUNDING, None, "", " \t\n"])


def test_extracts_entities_and_routes_valid_questions(grounded):
    actual = {
        text: (row.device_id, row.model_term, row.route)
        for text, row in grounded.items()
    }
    assert actual == EXPECTED_GROUNDING


def test_tie_resolves_to_offline_and_null_status_still_matches(grounded):
    assert grounded["Cek status rt01"].context == (
        "Konteks: Status perangkat RT01 (Router Alpha): Saat ini offline di Medan. "
        "Terakhir tercatat pada 2025-03-03 00:10:00."
    )
    assert "Saat ini None di Medan" in grounded["cek ap01"].context


def test_high_volume_device_displaces_same_model_devices_from_facts(grounded):
    assert grounded["Perangkat ZTE"].facts == (
        "- SW01 (zte switch): online di Medan. Terakhir tercatat pada 2025-03-03 00:09:00."
    )


def test_context_includes_requested_entities(grounded):
    for row in grounded.values():
        assert row.context.startswith("Konteks: ") and row.context.endswith(row.facts)
        if row.route != "id_hit":
            notice = row.context.split("\n")[0]
            assert "Terakhir tercatat pada" not in notice
            assert all(
                entity in notice for entity in (row.device_id, row.model_term) if entity
            )


def test_prompt_layout_and_request_body(grounded):
    row = grounded["check RT01"]
    lines = row.prompt.split("\n")
    assert len(lines) == 11 and lines[-2:] == ["---", "Jawaban:"]
    assert lines[1:5] == [row.context, "---", "Pertanyaan Pengguna: check RT01", "---"]
    for text, row in grounded.items():
        assert f"Pengguna: {text}\n" in row.prompt and "\n" not in row.body
        assert json.loads(row.body) == {
            "model": "some-model",
            "prompt": row.prompt,
            "stream": True,
        }


def test_vocabulary_case_sensitivity_and_templates_are_configurable(spark, index):
    templates = PromptTemplates(
        bullet="{device_id}={status}", prompt=("{facts}", "Q: {question}")
    )
    settings = Settings(
        Vocabulary(keywords=["check"]), ignore_case=True, wording=templates
    )
    rows = run_grounding(spark, index, ["check router", "status rt01"], settings)
    assert rows["check router"].prompt == "RT01=offline\nRT02=online\nQ: check router"
    assert rows["status rt01"].prompt == "Q: status rt01"


def test_missing_route_template_raises(spark):
    with pytest.raises(ValueError, match="off_topic"):
        build_context(spark.range(1), {"id_hit": "{facts}"})


def test_accepted_posts_are_written_to_separate_partition(spark, tmp_path):
    bodies = [
        '{"message":" halo\\n"}',
        '{"message":" "}',
        '{"message":5}',
        "message=halo",
    ]
    posts_df = create_df(spark, "post_id BIGINT, body STRING", enumerate(bodies))
    assert_rows_equal(
        ingest_chat_posts(posts_df, str(tmp_path)),
        [
            (0, "accepted", "halo"),
            (1, "empty", None),
            (2, "bad_body", None),
            (3, "bad_body", None),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "outcome=accepted")), [(0, "halo")]
    )
