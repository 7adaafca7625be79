"""Tests for model inference. The server is mocked, and its URL and replies are synthetic."""

from __future__ import annotations

import io
import json
import time
from urllib.error import HTTPError, URLError
from uuid import uuid4

import pytest

from fleetpulse import schemas
from fleetpulse.inference.clients import HttpClient
from fleetpulse.inference.generation import Model, batch_generate
from fleetpulse.plans.assistant import answer_questions, resume_generation
from tests.support import assert_rows_equal, at, create_df

URL = "http://model.invalid/generate"


def make_mock_opener(*side_effects):
    """Create a mock URL opener that raises or returns each side effect in order."""

    def opener(request, timeout):
        opener.calls.append((request, timeout))
        side_effect = side_effects[len(opener.calls) - 1]
        if isinstance(side_effect, Exception):
            raise side_effect
        return io.BytesIO(side_effect)

    opener.calls = []
    return opener


def make_logging_client(log_dir):
    """Create a client that logs each call's prompt, start time and end time to a separate file."""

    def client(body):
        prompt = json.loads(body)["prompt"]
        start_time = time.time()
        time.sleep(0.05)
        (log_dir / uuid4().hex).write_text(
            json.dumps([prompt, start_time, time.time()])
        )
        yield json.dumps({"response": f"</think>re {prompt}"})
        if prompt == "break":
            raise ConnectionResetError

    log_dir.mkdir()
    return client


def read_logged_calls(log_dir):
    return sorted(json.loads(file.read_text()) for file in log_dir.iterdir())


def test_client_posts_body_and_yields_response_lines():
    opener = make_mock_opener('{"a":"é"}\r\n\nlast'.encode())
    assert list(HttpClient(URL, 7, opener=opener)('"🙏"')) == ['{"a":"é"}', "", "last"]
    ((request, timeout),) = opener.calls
    assert (request.get_method(), request.data.decode(), timeout) == ("POST", '"🙏"', 7)


def test_client_retries_only_transient_errors():
    unavailable_error, not_found_error = (
        HTTPError(URL, code, "", {}, None) for code in (503, 404)
    )
    flaky_opener = make_mock_opener(URLError("refused"), unavailable_error, b"ok")
    assert list(HttpClient(URL, backoff_seconds=0, opener=flaky_opener)("{}")) == ["ok"]
    for opener, n_calls in (
        (make_mock_opener(not_found_error), 1),
        (make_mock_opener(*[unavailable_error] * 9), 3),
    ):
        with pytest.raises(HTTPError):
            list(HttpClient(URL, backoff_seconds=0, opener=opener)("{}"))
        assert len(opener.calls) == n_calls


def test_client_enforces_reply_timeout():
    with pytest.raises(TimeoutError):
        list(
            HttpClient(URL, reply_seconds=-1, opener=make_mock_opener(b"a\nb\n"))("{}")
        )


def test_each_request_is_sent_once_within_the_concurrency_limit(spark, tmp_path):
    prompts = ["break", *(f"p{i:02}" for i in range(40))]
    bodies = enumerate(json.dumps({"prompt": prompt}) for prompt in prompts)
    model = Model(
        make_logging_client(tmp_path / "calls"), tasks=2, calls_per_task=3, waves=2
    )
    requests_df = create_df(spark, "request_id BIGINT, body STRING", bodies)
    lines_df = batch_generate(requests_df, model, str(tmp_path / "lines"))

    assert lines_df.count() == 42
    failed_reply_df = lines_df.filter("request_id = 0").select("seq", "failure")
    assert_rows_equal(failed_reply_df, [(0, None), (1, "ConnectionResetError")])
    calls = read_logged_calls(tmp_path / "calls")
    assert [prompt for prompt, _, _ in calls] == prompts
    assert (
        3
        <= max(sum(start <= ts < end for _, start, end in calls) for _, ts, _ in calls)
        <= 6
    )


def test_resume_regenerates_and_overwrites_only_incomplete_replies(spark, tmp_path):
    recorded_line = '{"response":"</think>old","done":true}'
    recorded_rows = [
        (0, 0, recorded_line, None, at()),
        (1, 0, recorded_line, None, at()),
        (1, 2, recorded_line, None, at()),
    ]
    answers_df = resume_generation(
        create_df(spark, "question_id BIGINT, prompt STRING", enumerate("abc")),
        create_df(spark, schemas.MODEL_LINES, recorded_rows),
        Model(make_logging_client(tmp_path / "calls")),
        str(tmp_path / "lines"),
    )
    assert_rows_equal(
        answers_df.select("source", "answer"),
        [("recorded", "old"), ("regenerated", "re b"), ("regenerated", "re c")],
    )
    assert [call[0] for call in read_logged_calls(tmp_path / "calls")] == ["b", "c"]
    stored_df = spark.read.parquet(str(tmp_path / "lines")).select("request_id", "seq")
    assert_rows_equal(stored_df, [(0, 0), (1, 0), (2, 0)])


def abort_after_first_wave(client, output_dir):
    """Wrap ``client`` to abort the run once wave 0 is committed anywhere under ``output_dir``."""

    def aborting_client(body):
        if any(output_dir.glob("**/*wave0/_SUCCESS")):
            raise KeyboardInterrupt
        return client(body)

    return aborting_client


def test_rerun_in_same_directory_sends_only_new_questions(spark, index, tmp_path):
    model = Model(make_logging_client(tmp_path / "calls"), tasks=1)
    for question_ids in ([1, 2], [2, 3], [2, 3]):
        questions_df = create_df(
            spark,
            "question_id BIGINT, message STRING",
            [(n, "hai") for n in question_ids],
        )
        answers_df = answer_questions(questions_df, index, model, str(tmp_path / "run"))
        assert_rows_equal(
            answers_df.select("question_id", "failed"),
            [(n, False) for n in question_ids],
        )
    assert len(read_logged_calls(tmp_path / "calls")) == 3


def test_answers_questions_with_http_client(spark, index, tmp_path):
    def opener(request, timeout):
        if "Saat ini offline" not in json.loads(request.data)["prompt"]:
            raise TimeoutError("timed out")
        return io.BytesIO(
            b'{"response":"hm</thi"}\n{"response":"nk>Mati.","done":true}\n'
        )

    messages = ["cek rt01", "hai", " "]
    questions_df = create_df(
        spark, "question_id BIGINT, message STRING", enumerate(messages)
    )
    model = Model(HttpClient(URL, retries=0, opener=opener), tasks=2)
    answers_df = answer_questions(questions_df, index, model, str(tmp_path))
    assert_rows_equal(
        answers_df.select("route", "answer", "failed"),
        [("id_hit", "Mati.", False), ("off_topic", "ERROR: timed out", True)],
    )
