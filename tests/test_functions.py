from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from fleetpulse.functions.text import contains_term, fill_template, strip_white_space
from fleetpulse.functions.times import format_timestamp, parse_timestamp, utc_date
from tests.support import create_df, collect_rows


def evaluate(spark, data_type, column_fn, inputs):
    df = create_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(
        collect_rows(df.select("value", column_fn(col("value")).alias("result")))
    )


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    expected = {
        "\t\u00a0 a \n b\u3000\r\n": "a \n b",
        "\u2003": "",
        "\u200bx": "\u200bx",
        None: None,
    }
    assert evaluate(spark, "STRING", strip_white_space, expected) == expected


def test_contains_term_supports_wildcards_and_escapes(spark):
    cases = [
        ("model axb", "model a_b", True),
        ("model a\nb", "a_b", True),
        ("a🙏b", "a_b", True),
        ("Router", "router", False),
        ("cisco switch 240", "cisco%240", True),
        ("100%", "0\\%", True),
        ("1000", "0\\%", False),
        ("a\\b", "a\\b", True),
        ("a\\", "a\\", True),
        (None, "a", None),
    ]
    df = create_df(spark, "text STRING, term STRING", [case[:2] for case in cases])
    assert (
        collect_rows(df.withColumn("found", contains_term(df.text, df.term))) == cases
    )


def test_fill_template_treats_values_as_literals(spark):
    def render_template(value):
        return fill_template("{{{a}}} 100%s {a}", {"a": value})

    assert evaluate(spark, "STRING", render_template, ["{a}%d"]) == {
        "{a}%d": "{{a}%d} 100%s {a}%d"
    }
    with pytest.raises(ValueError, match="Unknown field"):
        fill_template("{b}", {"a": lit("")})


def test_parse_timestamp_accepts_only_valid_values_with_a_date(spark):
    expected = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        "2025-03-09": datetime(2025, 3, 9, tzinfo=UTC),
        "2025-03-09T02:30:00.12Z": datetime(2025, 3, 9, 2, 30, 0, 120_000, tzinfo=UTC),
        "2025-03-09T02:30:00+07:00": datetime(2025, 3, 8, 19, 30, tzinfo=UTC),
        **dict.fromkeys(["2025-02-30 08:00:00", "2025-03-09 24:00:00"]),
        **dict.fromkeys(["10:00:00", "now", "", None]),
    }
    assert evaluate(spark, "STRING", parse_timestamp, expected) == expected


def test_timestamp_formatting_and_date_extraction_use_utc(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        datetime(2025, 3, 9, 0, 0, 0, 120_000, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    expected_strings = {ts: str(ts.replace(tzinfo=None)) for ts in timestamps}
    assert (
        evaluate(spark, "TIMESTAMP", format_timestamp, timestamps) == expected_strings
    )
    dates = evaluate(spark, "TIMESTAMP", utc_date, timestamps)
    assert list(dates.values()) == [
        date(2025, 3, 9),
        date(2025, 3, 9),
        date(1969, 12, 31),
    ]
