"""Check that approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from fleetpulse.queries import activity, reliability
from fleetpulse.queries.common_sql import ACTIVITY, seconds_between, utc_date
from fleetpulse.queries.reliability_sql import RUNS
from tests.support import collect_rows, run_sql


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(result_df, values, probabilities, rank_error):
    groups = defaultdict(list)
    for key, value in sorted(collect_rows(values), key=lambda row: row[1]):
        groups[key].append(value)
        groups[None].append(value)
    rows = collect_rows(result_df)
    assert {key: n for key, n, *_ in rows} == {
        key: len(group) for key, group in groups.items()
    }
    for key, n, *estimates in rows:
        group = groups[key]
        assert [group[0], *estimates, group[-1]] == sorted(
            [group[0], *estimates, group[-1]]
        )
        for probability, estimate in zip(probabilities, estimates, strict=True):
            assert bisect_left(group, estimate) <= (probability + rank_error) * n + 1
            assert bisect_right(group, estimate) >= (probability - rank_error) * n - 1


def test_outage_quantiles_are_within_rank_error(spark, data_dir):
    durations_sql = f"""WITH {RUNS} SELECT device_model, {seconds_between("started_at", "ended_at")}
                  FROM outages WHERE ended_at IS NOT NULL"""
    result_df = reliability.approx_outage_quantiles(spark, data_dir)
    assert_quantiles(result_df, run_sql(data_dir, durations_sql), [0.5, 0.95], 0.002)


def test_active_device_counts_are_within_tolerance(spark, data_dir):
    counts_sql = f"""WITH {ACTIVITY} SELECT day, location, count(*), count(DISTINCT device_id)
                 FROM (SELECT *, {utc_date("received_at")} AS day FROM enriched)
                 GROUP BY CUBE (day, location)"""
    exact = {row[:3]: row[3] for row in collect_rows(run_sql(data_dir, counts_sql))}
    estimated = {
        row[:3]: row[3]
        for row in collect_rows(activity.approx_active_devices(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)
