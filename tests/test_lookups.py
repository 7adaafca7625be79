from __future__ import annotations

import pytest

from fleetpulse import schemas
from fleetpulse.operators.activity import build_activity, latest_status
from fleetpulse.operators.lookups import (
    filter_equals,
    filter_like,
    limit_rows,
    lookup,
    lookup_batch,
    sort_by,
    top_k_recent,
)
from tests.support import (
    assert_rows_equal,
    at,
    get_executed_plan,
    create_df,
    collect_rows,
)


@pytest.fixture(scope="module")
def activity(logs, registry):
    return build_activity(logs, registry)


def test_filters_are_case_sensitive_by_default(activity):
    assert filter_equals(activity, "status", "ONLINE").count() == 1
    assert filter_like(activity, "device_model", "router").count() == 0
    assert (
        filter_like(activity, "device_model", "rOUTer", ignore_case=True).count() == 6
    )


def test_empty_arguments_and_unknown_sort_columns_are_no_ops(activity):
    assert sort_by(activity, "uptime") is activity
    assert limit_rows(activity, 0) is activity
    assert lookup(activity, "status", "", order_by="uptime", limit=0).count() == 13


def test_null_sorts_lowest(activity):
    assert collect_rows(sort_by(activity, "timestamp"))[-1][3] is None
    assert collect_rows(sort_by(activity, "timestamp", descending=False))[0][3] is None


def test_top_k_recent_avoids_full_sort(activity):
    latest_df = top_k_recent(activity, 3)
    assert [(row[0], row[4]) for row in collect_rows(latest_df)] == [
        ("RT01", "offline"),
        ("RT01", "online"),
        ("SW01", "online"),
    ]
    assert "TakeOrderedAndProject" in get_executed_plan(latest_df)


def test_latest_status_returns_one_row_for_relocated_device(spark):
    rows = [("A", "m", "old", at(), "offline"), ("A", "m", "new", at(days=1), None)]
    assert_rows_equal(latest_status(create_df(spark, schemas.ACTIVITY, rows)), rows[1:])


def test_batch_lookup_matches_individual_lookups(spark, activity):
    lookup_args = [
        ("device_id", "RT01", False, "timestamp", True, 1),
        ("device_id", "RT01", False, "timestamp", True, 3),
        ("device_id", "RT01", False, "timestamp", False, 2),
        ("device_model", "e% _", True, "location", False, 4),
        ("status", "line", True, "status", True, None),
        (None, None, False, "status", False, 2),
    ]
    requests = [
        (request_id, column, value, like, limit, order_by, descending)
        for request_id, (column, value, like, order_by, descending, limit) in enumerate(
            lookup_args
        )
    ]
    expected = [
        (request_id, *row)
        for request_id, args in enumerate(lookup_args)
        for row in collect_rows(lookup(activity, *args))
    ]
    assert_rows_equal(
        lookup_batch(activity, create_df(spark, schemas.LOOKUP_REQUESTS, requests)),
        expected,
    )
