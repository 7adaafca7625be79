"""Edge-case query tests using small synthetic inputs and hand-computed expected results."""

from __future__ import annotations

import json

import pytest

from fleetpulse.queries.catalog import all_queries
from tests import small_fleet
from tests.support import assert_rows_equal, at, write_tables

DAY_1, DAY_2, DAY_3 = (at(days=days).date() for days in range(3))


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a query on the given tables, using `small_fleet` for defaults."""

    def run_query(name, **tables):
        default_tables = {
            "device_info": small_fleet.REGISTRY,
            "device_logs": small_fleet.LOGS,
        }
        return all_queries()[name](
            spark, write_tables(tmp_path, default_tables | tables)
        )

    return run_query


def make_log_row(device_id, time, status="online", received=None, log_id=None):
    return (log_id, device_id, time, status, received or time or at())


def make_question_rows(*messages, time=at()):
    return [
        (question_id, message, time)
        for question_id, message in enumerate(messages, start=1)
    ]


def make_reply_rows(request_id, *chunks, emitted=at()):
    lines = (json.dumps({"response": chunk}) for chunk in chunks)
    return [(request_id, seq, line, None, emitted) for seq, line in enumerate(lines)]


def test_activity_timeline(query):
    logs = [
        make_log_row("RT02", at()),
        *[make_log_row("RT01", at())] * 2,
        make_log_row("RT01", at(), None),
        make_log_row("RT01", at(), "Standby"),
        make_log_row("SW01", None),
        make_log_row("XX99", at(days=-1)),
    ]
    assert_rows_equal(
        query("activity_timeline", device_logs=logs).select(
            "row_position", "device_id", "status"
        ),
        [
            (1, "SW01", "online"),
            (2, "RT01", None),
            (3, "RT01", "Standby"),
            (4, "RT01", "online"),
            (5, "RT01", "online"),
            (6, "RT02", "online"),
        ],
    )


def test_model_search(query):
    models = {
        "A": "Samsung switch",
        "B": "model k-2",
        "C": "model k2",
        "D": "MODEL K_2",
    }
    matches_df = query(
        "model_search",
        device_info=[(device_id, model, "x") for device_id, model in models.items()],
        device_logs=[make_log_row(device_id, None, None) for device_id in "ABBCD"],
    )
    assert_rows_equal(
        matches_df,
        [
            ("switch", True, "A", "Samsung switch", "x", None, None),
            ("samsung", False, "A", "Samsung switch", "x", None, None),
            *[("model k_2", True, "B", "model k-2", "x", None, None)] * 2,
            ("model k_2", False, "D", "MODEL K_2", "x", None, None),
        ],
    )


def test_fleet_status_rollup(query):
    registry = [("A", "m", "x"), ("B", "m", "x"), ("C", "n", "x"), ("D", "m", "X")]
    logs = [
        make_log_row("A", at(), "online"),
        make_log_row("A", at(), "offline"),
        make_log_row("B", at(), "online"),
        make_log_row("B", at(hours=1), None),
        make_log_row("C", None, "online"),
        make_log_row("C", at(days=-9000), "standby"),
    ]
    assert_rows_equal(
        query("fleet_status_rollup", device_info=registry, device_logs=logs),
        [
            ("location_model", "x", "m", 2, 0, 1, 0, 1, 0),
            ("location_model", "x", "n", 1, 0, 0, 1, 0, 0),
            ("location_model", "X", "m", 1, 0, 0, 0, 0, 1),
            ("location", "x", None, 3, 0, 1, 1, 1, 0),
            ("location", "X", None, 1, 0, 0, 0, 0, 1),
            ("model", None, "m", 3, 0, 1, 0, 1, 1),
            ("model", None, "n", 1, 0, 0, 1, 0, 0),
            ("all", None, None, 4, 0, 1, 1, 1, 1),
        ],
    )


def test_status_transitions(query):
    hourly_statuses = enumerate(["online", "online", "ONLINE", "online", "offline"])
    logs = [
        *(
            make_log_row("SW01", at(hours=hour), status)
            for hour, status in hourly_statuses
        ),
        make_log_row("SW01", at(hours=4), "standby"),
        make_log_row("SW02", at(), "standby", at(days=30)),
        make_log_row(
            "SW02", at(hours=1), "offline", at(days=30, hours=1, microseconds=1)
        ),
        make_log_row("SW02", at(hours=2), "online"),
    ]
    assert_rows_equal(
        query("status_transitions", device_logs=logs),
        [
            ("zte switch", "online", "online", 2, 2 / 3),
            ("zte switch", "online", "offline", 1, 1 / 3),
            ("zte switch", "standby", "online", 1, 1.0),
        ],
    )


def test_device_availability(query):
    logs = [
        make_log_row("SW01", at(), "online"),
        make_log_row("SW01", at(seconds=6), "offline"),
        make_log_row("SW01", at(seconds=6.5), "standby"),
        make_log_row("SW01", at(seconds=8), "offline"),
        make_log_row("RT01", at(), "offline"),
        make_log_row("AP01", at(), "online"),
        make_log_row("AP01", at(seconds=1), "online"),
    ]
    assert_rows_equal(
        query("device_availability", device_logs=logs),
        [
            ("SW01", "Medan", 6.0, 0.5, 1.5, 0.75, 1),
            ("AP01", "Medan", 1.0, 0.0, 0.0, 1.0, 2),
            ("RT01", "Medan", 0.0, 0.0, 0.0, None, 3),
        ],
    )


def test_daily_status_snapshot_with_midnight_log_and_far_future_arrival(query):
    far_future = at(days=2_900_000)
    logs = [
        make_log_row("RT01", at(days=-3), "standby", at()),
        make_log_row("RT01", at(days=1), "online"),
        make_log_row("RT01", at(days=1), "offline"),
        make_log_row("RT02", at(days=3), "online", at(days=2)),
        make_log_row("RT01", at(days=2), "online", far_future),
    ]
    assert_rows_equal(
        query("daily_status_snapshot", device_logs=logs),
        [
            ("RT01", DAY_1, "standby", at(days=-3), True),
            ("RT01", DAY_2, "offline", at(days=1), False),
            ("RT01", DAY_3, "offline", at(days=1), True),
            ("RT01", far_future.date(), "offline", at(days=1), True),
            ("RT02", far_future.date(), "online", at(days=3), True),
        ],
    )


UPLOADS = [
    (1, at(hours=1), "A", "m", "loses the tie"),
    (2, at(hours=1), "A", "m", "y"),
    (3, at(hours=2), "A", "m", "y"),
    (3, at(hours=2), "B", "n", ""),
    (4, at(hours=3), "A", "m", "refused"),
    (4, at(hours=3), "C", None, "z"),
    (0, at(hours=4), "A", "m", "x"),
]


def test_registry_history(query):
    assert_rows_equal(
        query(
            "registry_history", device_info=[("A", "m", "x")], registry_uploads=UPLOADS
        ),
        [
            ("A", 1, "m", "x", None, at(hours=1)),
            ("A", 2, "m", "y", at(hours=1), at(hours=4)),
            ("A", 3, "m", "x", at(hours=4), None),
            ("B", 1, "n", "", at(hours=2), None),
        ],
    )


def test_enrich_logs_as_of_version_boundary(query):
    before_boundary = at(hours=1, microseconds=-1)
    logs = [
        make_log_row("A", before_boundary),
        *[make_log_row("A", at(hours=1))] * 2,
        make_log_row("A", None),
        make_log_row("B", at(hours=1)),
    ]
    tables = {"device_info": [("A", "m", "x")], "registry_uploads": UPLOADS}
    assert_rows_equal(
        query(
            "enrich_logs_as_of",
            device_logs=[*logs, make_log_row("B", at(hours=2))],
            **tables,
        ),
        [
            (None, 1, "A", "m", "x", before_boundary, "online"),
            *[(None, 2, "A", "m", "y", at(hours=1), "online")] * 2,
            (None, 1, "B", "n", "", at(hours=2), "online"),
        ],
    )


def test_restate_activity(query):
    uploads = [*UPLOADS, (5, at(), "D", "new", "x"), (5, at(), "E", "new", "x")]
    assert_rows_equal(
        query(
            "restate_activity",
            device_info=[(device_id, "m", "x") for device_id in "ADE"],
            registry_uploads=uploads,
            device_logs=[make_log_row(device_id, None, None) for device_id in "ABBCD"],
        ),
        [
            *[("added", None, "B", "n", "", None, None, None, None)] * 2,
            ("updated", None, "D", "new", "x", None, None, "m", "x"),
        ],
    )


def test_activity_retention(query):
    logs = [
        *[make_log_row("SW01", at(days=1))] * 7,
        make_log_row("SW02", at()),
        make_log_row("SW02", None),
        *[make_log_row("RT01", at(days=3), received=at(days=10))] * 6,
        make_log_row("RT01", at(days=3, microseconds=-1)),
    ]
    assert_rows_equal(
        query("activity_retention", device_logs=logs).drop("last_seen"),
        [
            ("SW01", "served", 5, at(days=1)),
            ("SW01", "archive", 2, at(days=1)),
            ("SW02", "served", 1, at()),
            ("SW02", "archive", 1, None),
            ("RT01", "served", 6, at(days=3)),
            ("RT01", "archive", 1, at(days=3, microseconds=-1)),
        ],
    )


def test_activity_sql(query):
    logs = [
        make_log_row("RT01", at()),
        make_log_row("RT01", at(hours=1)),
        make_log_row("SW01", None),
        make_log_row("AP01", None, None),
    ]
    assert_rows_equal(
        query(
            "activity_sql",
            device_logs=[
                *logs,
                make_log_row("RT02", at(), "Online "),
                make_log_row("XX99", at()),
            ],
        ),
        [
            ("Medan", "online", 3, 2, at(), at(hours=1), 0.75),
            ("Medan", None, 1, 1, None, None, 0.25),
            ("Bogor", "Online ", 1, 1, at(), at(), 1.0),
        ],
    )


# Intentionally malformed CSV input.
CSV_LINES = [
    ("a/b c.csv", 1, "1,RT01,2025-03-09 00:00:00,a header"),
    ("a/b c.csv", 2, "2,RT01,2025-03-03 00:00:00,offline"),
    ("a/b c.csv", 3, "\t\x01 "),
    ("a/b c.csv", 4, "3,XX99,2025-03-08 00:00:00,online"),
    ("a/b c.csv", 5_000_000, "4,RT01,soon,on\rline"),
    ("headless.csv", 2, "5,RT02,,"),
    ("blank.csv", 1, " "),
]


def test_parse_log_csv_treats_only_line_one_as_header(query):
    assert_rows_equal(
        query("parse_log_csv", log_csv_lines=CSV_LINES),
        [
            ("2", "RT01", at(), "offline", False),
            ("3", "XX99", at(days=5), "online", False),
            ("4", "RT01", None, "on\rline", True),
            ("5", "RT02", None, None, False),
        ],
    )


def test_csv_landing_ingest(query):
    assert_rows_equal(
        query("csv_landing_ingest", log_csv_lines=CSV_LINES),
        [
            ("a/b c.csv", CSV_LINES[0][2], 3, 1, 2, at(), at()),
            ("headless.csv", None, 1, 0, 1, None, None),
            ("blank.csv", " ", 0, 0, 0, None, None),
        ],
    )


def test_consolidate_feeds(query):
    json_lines = [
        '{"device_id":"RT02"}',
        '{"device_id":"SW01","status":"standby"}',
        "junk",
    ]
    assert_rows_equal(
        query(
            "consolidate_feeds",
            device_logs=[make_log_row("RT01", at())] * 2,
            log_csv_lines=CSV_LINES,
            log_json_lines=[
                ("a", line_number, line)
                for line_number, line in enumerate(json_lines, start=1)
            ],
        ).drop("device_model", "location"),
        [
            ("RT01", 2, 2, 0, at(), "offline", "csv", False),
            ("RT02", 0, 1, 1, None, None, "csv", True),
            ("SW01", 0, 0, 1, None, "standby", "json", True),
        ],
    )


def test_unicode_numerics_are_word_characters_but_only_decimals_are_digits(query):
    questions = make_question_rows(
        "cek model ½Ⅳ²", "cek model éx", "cek abc-½_é-１２３ dev ½", "DEVICE001"
    )
    assert_rows_equal(
        query("parse_questions", questions=questions).drop("intent"),
        [
            (1, None, "model ½ⅳ²"),
            (2, None, "model e"),
            (3, "ABC-½_É-１２３", None),
            (4, "EVICE001", None),
        ],
    )


def test_status_at_question_time_with_null_latest_status(query):
    logs = [
        make_log_row("RT01", at(hours=1), "online"),
        make_log_row("RT01", at(), "offline", at(hours=2)),
        make_log_row("RT01", at(hours=3), None),
    ]
    questions = [(hour, "cek rt01", at(hours=hour)) for hour in range(4)] + [
        (9, "cek", at())
    ]
    assert_rows_equal(
        query("status_at_question_time", device_logs=logs, questions=questions),
        [
            (0, "RT01", False, None, None, False),
            (1, "RT01", True, at(hours=1), "online", True),
            (2, "RT01", True, at(hours=1), "online", True),
            (3, "RT01", True, at(hours=3), None, False),
        ],
    )


def test_daily_route_mix(query):
    questions = make_question_rows(
        "cek rt01", "cek rt01", " ", "halo", time=at(days=1, microseconds=-1)
    )
    assert_rows_equal(
        query("daily_route_mix", questions=[*questions, (9, None, at(days=1))]),
        [
            (DAY_1, "id_hit", 2, 0.5),
            (DAY_1, "rejected", 1, 0.25),
            (DAY_1, "off_topic", 1, 0.25),
            (DAY_2, "rejected", 1, 1.0),
        ],
    )


def test_unanswered_entities(query):
    questions = make_question_rows(
        "cek ap02 router", "cek xx99 zte", "cek zz77", "cek samsung", "cek rt01 olt"
    )
    assert_rows_equal(
        query(
            "unanswered_entities", questions=[*questions, (9, "cek router", at(days=1))]
        ),
        [
            ("device_id", "AP02", "no_logs", 1, at()),
            ("device_id", "XX99", "unregistered", 1, at()),
            ("device_id", "ZZ77", "unknown", 1, at()),
            ("model_term", "router", "case", 2, at(days=1)),
            ("model_term", "samsung", "unknown", 1, at()),
        ],
    )


def test_hidden_devices(query):
    logs = [
        *[make_log_row("SW01", at(hours=1))] * 5,
        make_log_row("SW02", at(), "offline"),
    ]
    questions = make_question_rows("cek zte", "status zte", "cek router")
    omitted_counts_df = query("hidden_devices", device_logs=logs, questions=questions)
    assert_rows_equal(omitted_counts_df, [("zte", 2, 2, 1, 1)])


def test_route_questions_ignore_case(query):
    questions = make_question_rows(
        "cek router", "cek zz77 router", "cek sw02 router", "cek zte", "cek samsung"
    )
    assert_rows_equal(
        query("route_questions_ignore_case", questions=questions),
        [
            (1, "model_miss", "model_hit", "RT01,RT02"),
            (2, "id_miss_model_miss", "id_miss_model_hit", "RT01,RT02"),
            (3, "id_hit", "id_hit", "SW02"),
            (4, "model_hit", "model_hit", "SW01"),
            (5, "model_miss", "model_miss", ""),
        ],
    )


def test_response_health(query):
    lines = [
        *make_reply_rows(1, "ab</th", "ink>🙏k", emitted=at(seconds=1)),
        *make_reply_rows(2, "</think></think>", emitted=at(seconds=2)),
        *make_reply_rows(3, "</THINK>", emitted=at(seconds=-1)),
        *make_reply_rows(4, "</think>a", emitted=at(seconds=4)),
        (4, 1, None, "reset", at(seconds=3)),
    ]
    assert_rows_equal(
        query(
            "response_health",
            questions=make_question_rows(*"abcde "),
            model_lines=lines,
        ),
        [
            (DAY_1, "answered", 2, 18, 10, 1.5),
            (DAY_1, "no_marker", 1, 8, 0, -1.0),
            (DAY_1, "failed", 1, 8, 1, 3.0),
            (DAY_1, "no_lines", 1, 0, 0, None),
        ],
    )


def test_answer_status_audit(query):
    logs = [make_log_row("RT01", at(), " OFFLINE "), make_log_row("RT02", at(), None)]
    questions = make_question_rows(*["cek rt01"] * 4, "cek rt02", "cek sw01")
    lines = [
        *make_reply_rows(1, "online</think>Off", "line, not online"),
        *make_reply_rows(2, "</think>onlineku"),
        *make_reply_rows(3, "offline</think>mati"),
        *make_reply_rows(4, "offline"),
        *make_reply_rows(5, "</think>standby"),
        *make_reply_rows(6, "</think>online"),
    ]
    assert_rows_equal(
        query(
            "answer_status_audit",
            device_logs=logs,
            questions=questions,
            model_lines=lines,
        ),
        [
            (1, "RT01", " OFFLINE ", "offline", "agrees"),
            (2, "RT01", " OFFLINE ", "online", "differs"),
            (3, "RT01", " OFFLINE ", None, "no_claim"),
            (5, "RT02", None, "standby", "differs"),
        ],
    )
