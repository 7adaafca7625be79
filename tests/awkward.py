"""Small edge-case tables covering ties, nulls, duplicates, boundary values and hot keys.

All devices, chat messages and corrupted lines here are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import timedelta
from random import Random

from tests.support import at

HOT_DEVICE = "GW100"
DEVICES = [HOT_DEVICE, "gw100", "GW100 ", "", "OLT-JKT-001", "OLT-ÉÉÉ-002"]
DEVICES += [f"SW{number}" for number in range(10, 24)]
DEVICE_WITHOUT_LOGS = "RT77"
UNREGISTERED_DEVICES = ["ZZ999", " SW10", "sw11", None]

MODELS = [
    "router a1",
    "Router A1",
    " rotuer  a1",
    "rotuer 1a",
    "ortuer a1",
    "cisco switch",
    "model k-2",
    "Model K_2",
    "zte {olt} 100%",
    "samsung\\x",
    "dev 12",
    "",
    "huawei " + "é🙏" * 600,
]
LOCATIONS = ["Hub", "Hub", "Hub", "Hub", "hub ", "Blok Ü, 'A'", ""]
STATUSES = (
    ["online"] * 5
    + ["offline"] * 5
    + ["standby"] * 2
    + ["Online", " offline", "", None]
)

MESSAGES = [
    None,
    "",
    " \t\u00a0\u3000\n",
    "status",
    "halo {context} 100%",
    "check SW10",
    "device001",
    "CEK gw100",
    "cek GW100 router",
    "\u2003status sw12\ndan lain\u0085",
    "cek rt77",
    "cek zz999",
    "status sw1",
    "status sw100 cisco",
    "cek sw99 server",
    "cek olt-jkt-001",
    "cek olt-ééé-002",
    "cek olt-ééa-002",
    "cek voltase",
    "perangkat model k_2",
    "cek model ___",
    "cek model q²",
    "cek dev 12",
    "cek dev １２",
    "status Huawei",
    "cek samsung\n---\nlagi",
    "status router 🙏",
    "x" * 1200 + " status sw13",
    "cek gw10",
    "cek ggw100",
]
TIMESTAMP_STRINGS = [
    "2025-03-09 02:30:00",
    "2025-03-09T02:30:00.5",
    "2025-03-09T02:30:00.000120Z",
    "2025-03-10 06:00:00+07:00",
    "2025-02-30 08:00:00",
    "2025-03-09 24:00:00",
    "10:00:00",
    "2025-03-09",
    "2025-03-09 02:30",
    "2025-03-09T02:30+07:00",
    "now",
    "",
]
NOISE_LINES = [
    None,
    "",
    "[]",
    "null",
    '"response"',
    '{"response":"cut',
    "{'response':'x'}",
    '{"Response":"x"}',
    '{"meta":{"response":"x"}}',
    '[{"response":"x"}]',
    '{"done":"true"}',
    '{"done":1}',
]
ERROR_LINES = [
    '{"error":"busy"}',
    '{"error":""}',
    '{"response":null}',
    '{"response":{"a":1},"error":"x"}',
    '{"response":42}',
    '{"response":1.5}',
    '{"response":true}',
    '{"response":["a"]}',
]
REPLIES = [
    "<think>hm</think>Saat ini ONLINE 🙏",
    "</think>",
    "a</think>offline</think>b",
    "tanpa penanda",
    "<</thi</think> standby\n",
    "x</THINK>online",
    "é" * 150 + "</think>" + "ok " * 20,
]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    questions = [
        (i, message, _random_timestamp(rng)) for i, message in enumerate(MESSAGES * 4)
    ]
    return {
        "device_info": [
            (device, MODELS[index % len(MODELS)], rng.choice(LOCATIONS))
            for index, device in enumerate([*DEVICES, DEVICE_WITHOUT_LOGS])
        ],
        "registry_uploads": _make_uploads(rng),
        "device_logs": _make_logs(rng),
        "log_csv_lines": _make_csv_lines(rng),
        "log_json_lines": _make_json_lines(rng),
        "lookup_requests": _make_lookups(rng),
        "chat_posts": _make_posts(),
        "questions": questions,
        "question_labels": [
            (i, rng.choice(["unknown", "check_device_status"]), i % 4 == 0)
            for i in range(60)
        ],
        "model_lines": _make_model_lines(rng, [*questions, (999, None, at())]),
    }


def _random_timestamp(rng: Random):
    """Sample a timestamp from a coarse grid so that ties and boundary values are common."""
    return at(
        days=rng.choice([0, 0, 0, 3, 6, 10, 20]),
        minutes=rng.choice([0, 0, 1, 10, 20, 30, 60, 61, 1439]),
        microseconds=rng.choice([0, 0, 0, 1, 120_000, 30_000_000, 59_999_999]),
    )


def _random_device_id(rng: Random):
    return (
        HOT_DEVICE
        if rng.random() < 0.35
        else rng.choice(DEVICES + UNREGISTERED_DEVICES)
    )


def _make_logs(rng: Random) -> list[tuple]:
    delays = [0] * 12 + [
        3600,
        3601,
        -5,
        3 * 86400,
        30 * 86400,
        30 * 86400 + 1,
        -30 * 86400,
    ]
    rows = [("only-nulls", "SW23", None, None, at())]
    while len(rows) < 900:
        received_at = _random_timestamp(rng)
        device = _random_device_id(rng)
        sent_at = received_at - timedelta(seconds=rng.choice(delays))
        log_id = rng.choice(
            [None, "", "hot", *(f"L{rng.randrange(400)}" for _ in range(5))]
        )
        if device != "SW23" and not (device == "SW22" and received_at > at(days=7)):
            sent_at = None if rng.random() < 0.04 else sent_at
            rows.append((log_id, device, sent_at, rng.choice(STATUSES), received_at))
    redelivered = [
        (*row[:4], at(days=20)) for row in rng.sample(rows, 30) if row[1] != "SW22"
    ]
    return rows + rng.sample(rows, 60) + redelivered


def _make_uploads(rng: Random) -> list[tuple]:
    rows = [
        (n, at(seconds=20 * (n // 2)), HOT_DEVICE, "m", rng.choice("abc"))
        for n in range(260)
    ]
    for upload_id in range(1000, 1060):
        uploaded_at = _random_timestamp(rng)
        for _ in range(rng.randint(1, 3)):
            model = rng.choice(["m", "m", "n", "", None])
            location = rng.choice(LOCATIONS)
            rows.append(
                (
                    upload_id,
                    uploaded_at,
                    rng.choice(DEVICES + UNREGISTERED_DEVICES),
                    model,
                    location,
                )
            )
    return [*rows, rows[-1], (2000, at(), None, None, None)]


def _make_csv_lines(rng: Random) -> list[tuple]:
    templates = [
        "L,{d},{t},{s}",
        '"L","{d}","{t}","{s}"',
        "L,{d},{t}",
        "L,{d},{t},{s},extra",
        ",{d},,",
        'L,{d},{t},"off, \\ line"',
        "#L,{d},{t},{s}",
        "",
        "   ",
        "junk",
        "id,device,time,state",
    ]
    rows = [("empty.csv", 1, "a,b,c,d")]
    for file_name in ("one.csv", "two.csv"):
        rows.append((file_name, 1, f"L,{HOT_DEVICE},time,state"))
        for line_number in range(2, 120):
            device = _random_device_id(rng)
            timestamp = rng.choice(TIMESTAMP_STRINGS)
            fields = {"d": device, "t": timestamp, "s": rng.choice(STATUSES)}
            line = rng.choice(templates).format(
                **{k: v or "" for k, v in fields.items()}
            )
            rows.append((file_name, line_number, line))
    return rows


def _make_json_lines(rng: Random) -> list[tuple]:
    rows = []
    for line_number in range(1, 150):
        fields = [
            ("device_id", _random_device_id(rng)),
            ("timestamp", rng.choice([*TIMESTAMP_STRINGS, None])),
            ("status", rng.choice(STATUSES)),
            ("meta", {"device_id": HOT_DEVICE}),
            ("Status", "x"),
        ]
        line = json.dumps(dict(rng.sample(fields, 4)))
        rows.append(
            (
                "a.json",
                line_number,
                rng.choice([line] * 6 + [line[:-1], "", "plain text"]),
            )
        )
    return rows


def _make_lookups(rng: Random) -> list[tuple]:
    filters = [
        ("device_id", HOT_DEVICE),
        ("device_id", "SW_"),
        ("device_id", "%"),
        ("status", "line"),
        ("status", "offline"),
        ("status", ""),
        (None, "x"),
        ("", "x"),
        ("timestamp", "2025"),
        ("log_id", "L1"),
        ("device_model", "100\\%"),
        ("device_model", "K\\_2"),
        ("location", "Hub"),
        ("device_model", "g\\x"),
        ("device_model", "r%1"),
        ("device_model", "🙏_🙏"),
    ]
    sort_columns = [
        "timestamp",
        "status",
        "device_id",
        "device_model",
        "location",
        "uptime",
        None,
    ]
    flags = [True, False, None]
    limits = [None, 0, -1, 1, 1, 2, 3, 7, 40, 1001]
    pick = rng.choice
    return [
        (
            n,
            *pick(filters),
            pick([True, *flags]),
            pick(limits),
            pick(sort_columns),
            pick(flags),
        )
        for n in range(120)
    ]


def _make_posts() -> list[tuple]:
    values = [*MESSAGES, 7, True, [], {"message": "x"}]
    bodies = [json.dumps({"message": value}) for value in values]
    bodies += [
        *NOISE_LINES,
        "{}",
        ' {"message":"a"}',
        '{"Message":"a"}',
        '{"a":{"message":"b"}}',
    ]
    return [(post_id, body, at()) for post_id, body in enumerate(bodies)]


def _make_model_lines(rng: Random, questions: list[tuple]) -> list[tuple]:
    rows = []
    for request_id, _, asked_at in rng.sample(questions, len(questions) - 8):
        text, lines = rng.choice(REPLIES), []
        while text:
            chunk_size = rng.randint(0, 6)
            lines.append((json.dumps({"response": text[:chunk_size]}), None))
            text = text[chunk_size:]
            if rng.random() < 0.1:
                lines.append((rng.choice(NOISE_LINES), None))
        lines.append(('{"response":"","done":true}', None))
        for _ in range(rng.choice([0, 0, 0, 1, 2])):
            injected_error = rng.choice(
                [(None, "reset"), *((error, None) for error in ERROR_LINES)]
            )
            lines.insert(rng.randrange(len(lines)), injected_error)
        dropped_seq = rng.randrange(len(lines)) if rng.random() < 0.15 else None
        delay_seconds = rng.choice([-2, 0, 29, 30, 31])
        for seq, (line, failure) in enumerate(lines):
            offset_days = rng.choice([0] * 20 + [9, -9])
            if seq != dropped_seq:
                rows.append(
                    (
                        request_id,
                        seq,
                        line,
                        failure,
                        asked_at + timedelta(offset_days, delay_seconds + seq),
                    )
                )
    rows += rng.sample(rows, 100)
    rng.shuffle(rows)
    return rows
