"""Tests for parsing model output. All replies, including malformed lines, are synthetic."""

from __future__ import annotations

import json

import pytest

from fleetpulse import schemas
from fleetpulse.operators import reply_blocks
from fleetpulse.operators.replies import (
    ErrorMessages,
    assemble_answers,
    classify_lines,
    find_complete_replies,
    encode_records,
    parse_chunks,
    strip_reasoning,
)
from fleetpulse.queries import answering, answering_sql
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    create_df,
    collect_rows,
)


def make_response_lines(*chunks):
    return [json.dumps({"response": chunk}) for chunk in chunks]


BUSY_ERROR_LINE = '{"error":"busy"}'

# Each case is (reply lines, expected relayed payloads, expected answer).
CASES = [
    (
        make_response_lines("<think>a", "</think>", "Hi", " there"),
        ["Hi", " there"],
        "Hi there",
    ),
    (make_response_lines("a</th", "", "in", "k> Hi"), [" Hi"], " Hi"),
    (make_response_lines("Hi", " there"), [], ""),
    (make_response_lines("</THINK>Hi"), [], ""),
    (make_response_lines("</think>a", "</think>b"), ["a", "</think>b"], "a</think>b"),
    (
        [
            *make_response_lines("</think>a"),
            "",
            "{broken",
            None,
            "[]",
            *make_response_lines("", "b"),
        ],
        ["a", "b"],
        "ab",
    ),
    (
        [BUSY_ERROR_LINE, *make_response_lines("</think>a")],
        ["busy", "a"],
        "ERROR: busy",
    ),
    (
        [*make_response_lines("</think>a"), BUSY_ERROR_LINE, *make_response_lines("b")],
        ["a", "busy", "b"],
        "aERROR: busy",
    ),
    (
        [*make_response_lines("</th"), BUSY_ERROR_LINE, *make_response_lines("ink>a")],
        ["busy", "a"],
        "ERROR: busy",
    ),
    (['{"response":"</think>a","error":"x"}'], ["a"], "a"),
    (
        [*make_response_lines("</think>a", None, "b"), BUSY_ERROR_LINE],
        ["a", "bad response"],
        "aERROR: bad response",
    ),
]


def model_lines(spark, replies):
    rows = [
        (request_id, seq, line, None, at())
        for request_id, lines in enumerate(replies)
        for seq, line in enumerate(lines)
    ]
    return create_df(spark, schemas.MODEL_LINES, rows[::-1] * 2)


def collect_answers(spark, replies, **options):
    questions_df = spark.range(len(replies)).toDF("question_id")
    records_df = classify_lines(model_lines(spark, replies))
    return [
        row[1]
        for row in sorted(
            collect_rows(assemble_answers(questions_df, records_df, **options))
        )
    ]


@pytest.fixture(params=[reply_blocks.BLOCK_LINES, 2], ids=["one block", "many blocks"])
def any_blocks(request, monkeypatch):
    monkeypatch.setattr(reply_blocks, "BLOCK_LINES", request.param)


def test_relays_payloads_and_assembles_answers(spark, any_blocks):
    replies, expected_payloads, expected_answers = zip(*CASES)
    records_df = parse_chunks(model_lines(spark, replies))
    relayed_rows = sorted(collect_rows(encode_records(strip_reasoning(records_df))))
    assert [(row[0], row[3]) for row in relayed_rows] == [
        (request_id, payload)
        for request_id, payloads in enumerate(expected_payloads)
        for payload in payloads
    ]
    assert all(
        json.loads(line) == {kind: payload} for *_, kind, payload, line in relayed_rows
    )
    assert collect_answers(spark, [*replies, []]) == [*expected_answers, ""]


@pytest.mark.parametrize("marker", ["</think>", "|", "aab"])
def test_answer_is_independent_of_chunk_boundaries(spark, any_blocks, marker):
    answer = f" 🙏 x{marker}y"
    text = f"{marker[:-1]}-{marker[:-1]}{marker}{answer}"
    chunked_replies = [
        make_response_lines(
            *(text[start : start + size] for start in range(0, len(text), size))
        )
        for size in range(1, 12)
    ]
    padded_reply = [
        line
        for chunk in chunked_replies[0]
        for line in (chunk, *make_response_lines("", "", "", ""))
    ]
    assert set(
        collect_answers(spark, [*chunked_replies, padded_reply], marker=marker)
    ) == {answer}


def test_keeps_full_text_when_optional_marker_is_missing(spark, any_blocks):
    replies = [
        make_response_lines("<think>", "a", "b"),
        make_response_lines("a", "b", "c", "</think>d"),
        [*make_response_lines("a"), BUSY_ERROR_LINE, *make_response_lines("</think>")],
    ]
    assert collect_answers(spark, replies, require_marker=False) == [
        "<think>ab",
        "d",
        "aERROR: busy",
    ]


@pytest.mark.parametrize(
    "name", ["parse_chunks", "relay_model_output", "response_health"]
)
def test_multi_block_replies_match_reference_sql(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(reply_blocks, "BLOCK_LINES", 3)
    result_df = getattr(answering, name)(spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, getattr(answering_sql, name.upper()))


def test_error_messages_are_configurable(spark):
    rows = [
        (1, 0, BUSY_ERROR_LINE, None),
        (1, 1, make_response_lines("x")[0], "reset"),
        (2, 0, make_response_lines(7)[0], None),
    ]
    lines_df = create_df(spark, schemas.MODEL_LINES, [(*row, at()) for row in rows])
    records_df = parse_chunks(lines_df, ErrorMessages("Call: ", "Model: ", "unusable"))
    assert_rows_equal(
        records_df.select("payload"),
        [("Model: busy",), ("Call: reset",), ("unusable",)],
    )


def test_complete_reply_requires_done_flag_and_no_gaps_or_errors(spark):
    done_line = '{"done":true}'
    long_reply = [*make_response_lines(*"x" * 130), done_line]
    lines_df = model_lines(
        spark,
        [
            long_reply,
            long_reply,
            long_reply,
            [BUSY_ERROR_LINE, done_line],
            make_response_lines("x"),
        ],
    )
    lines_with_gaps_df = lines_df.filter("(request_id, seq) NOT IN ((1L, 64), (2L, 0))")
    assert_rows_equal(find_complete_replies(lines_with_gaps_df), [(0,)])
