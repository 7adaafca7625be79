"""Test skew-handling operators against brute-force results and check partition balance."""

from __future__ import annotations

import re
from datetime import timedelta
from itertools import groupby, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from fleetpulse.scale import sketches
from fleetpulse.scale.components import connected_components
from fleetpulse.scale.matching import (
    match_terms,
    find_fuzzy_matches,
    extract_term_anchor,
)
from fleetpulse.scale.ranking import (
    add_global_row_number,
    rank_within_key,
    balanced_sort,
    top_k,
)
from fleetpulse.scale.sequences import (
    as_of_join,
    collapse_runs,
    smallest_k_as_of,
    count_overlapping_intervals,
    add_running_aggregate,
)
from fleetpulse.scale.skew import find_hot_keys, join_dimension
from fleetpulse.session import overriding
from tests.support import (
    assert_rows_equal,
    at,
    get_executed_plan,
    create_df,
    get_max_task_share,
    collect_rows,
)

EVENTS_SCHEMA = "key STRING, time TIMESTAMP, value BIGINT"


def generate_skewed_events(seed: int, n_rows: int = 500) -> list[tuple]:
    """Generate events with two hot keys and duplicate timestamps."""
    rng = Random(seed)
    keys = ["hot"] * 40 + ["warm"] * 20 + [f"k{i}" for i in range(40)]
    return [
        (
            rng.choice(keys),
            at(seconds=4 * rng.randrange(-150, 150)),
            rng.choice([0, 0, 0, 1, 2]),
        )
        for _ in range(n_rows)
    ]


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: 50% one hot key, 25% null keys, all within one second."""
    key_expr = "CASE id % 4 WHEN 0 THEN string(id % 1000) WHEN 1 THEN NULL ELSE 'hot' END AS key"
    return spark.range(0, 16_000, 1, 32).selectExpr(
        key_expr, "timestamp_micros(id) AS time", "id"
    )


def test_hot_keys_include_null_and_require_minimum_row_count(spark, lopsided):
    assert find_hot_keys(lopsided, ["key"]) is None
    with overriding(spark, {"spark.fleetpulse.hotKey.minRows": "100"}):
        hot_key_df = lopsided.filter(find_hot_keys(lopsided, ["key"]).condition)
    assert_rows_equal(hot_key_df.select("key").distinct(), [("hot",), (None,)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, lopsided, how):
    dimension_df = create_df(
        spark, "key STRING, n INT", [("hot", 1), ("hot", 2), ("4", 3), (None, 4)]
    )
    joined_df = join_dimension(lopsided, dimension_df, ["key"], how)
    assert_rows_equal(joined_df, collect_rows(lopsided.join(dimension_df, "key", how)))


def test_salting_distributes_duplicate_rows(spark, as_if_huge, lopsided):
    dimension_df = create_df(spark, "key STRING, n INT", [("hot", 1)])
    duplicates_df = lopsided.select("key")
    assert get_max_task_share(duplicates_df.join(dimension_df, "key", "left")) >= 0.5
    assert (
        get_max_task_share(join_dimension(duplicates_df, dimension_df, ["key"], "left"))
        < 0.25
    )


def test_partitioning_is_deterministic_on_recomputation(spark, as_if_huge, lopsided):
    joined_df = join_dimension(
        lopsided, create_df(spark, "key STRING", [("hot",)]), ["key"], "left"
    )
    partition_ids_df = balanced_sort(joined_df, ["key"]).select(
        "id", spark_partition_id()
    )
    original_assignments = collect_rows(partition_ids_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(partition_ids_df, original_assignments)


def test_salting_handles_int_and_bigint_join_keys(spark, as_if_huge):
    fact_df = spark.range(100).selectExpr("int(id % 2) AS key", "id")
    dimension_df = create_df(spark, "key BIGINT", [(1,), (2**40,)])
    assert join_dimension(fact_df, dimension_df, ["key"]).count() == 50


def test_dimension_is_broadcast_only_within_size_limit(spark, lopsided):
    def get_join_plan(n_rows):
        dimension_df = spark.range(n_rows).selectExpr("string(id) AS key")
        return get_executed_plan(
            join_dimension(lopsided, dimension_df, ["key"], "left")
        )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "BroadcastHashJoin" not in get_join_plan(10**9)


def test_balanced_sort_distributes_ties_across_partitions(as_if_huge, lopsided):
    sorted_df = balanced_sort(lopsided.select("key"), ["key"])
    assert get_max_task_share(sorted_df) < 0.25
    keys = [key or "" for key, in collect_rows(sorted_df)]
    assert keys == sorted(keys)


def test_global_row_numbers_are_contiguous_across_partitions(spark, as_if_huge):
    rows = generate_skewed_events(1)
    numbered_df = add_global_row_number(
        create_df(spark, EVENTS_SCHEMA, rows), ["key", "time", "value"], "position"
    )
    assert_rows_equal(
        numbered_df, [(*row, position) for position, row in enumerate(sorted(rows), 1)]
    )


def test_ranks_restart_for_each_key(spark, either_size):
    rows = generate_skewed_events(2)
    expected = [
        (*row, rank)
        for _, group in groupby(sorted(rows), key=lambda row: row[0])
        for rank, row in enumerate(group, 1)
    ]
    assert_rows_equal(
        rank_within_key(
            create_df(spark, EVENTS_SCHEMA, rows), "key", ["time", "value"], "rank"
        ),
        expected,
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_handles_hot_key(as_if_huge, lopsided, k):
    top_k_df = top_k(lopsided.filter("key = 'hot'"), "key", ["id"], k, "rank").select(
        "rank", "id"
    )
    assert_rows_equal(
        top_k_df, enumerate([n for n in range(16_000) if n % 4 > 1][:k], 1)
    )


@pytest.mark.parametrize(("aggregate", "combine"), [(F.sum, sum), (F.max, max)])
def test_running_aggregates(spark, either_size, aggregate, combine):
    rows = generate_skewed_events(3)

    def aggregate_as_of(key, time):
        return combine(v for k, t, v in rows if k == key and t <= time)

    result_df = add_running_aggregate(
        create_df(spark, EVENTS_SCHEMA, rows),
        "key",
        "time",
        col("value"),
        aggregate,
        "n",
    )
    assert_rows_equal(result_df, [(*row, aggregate_as_of(*row[:2])) for row in rows])


def test_counts_overlapping_intervals(spark, as_if_huge):
    intervals = [
        (key, time, time + timedelta(seconds=40 * (n + 1)))
        for key, time, n in generate_skewed_events(4)
    ]
    intervals_df = create_df(
        spark, "key STRING, start TIMESTAMP, stop TIMESTAMP", intervals
    )
    overlap_counts_df = count_overlapping_intervals(
        intervals_df, "key", col("start"), col("stop")
    ).select("key", "at", "level")
    boundaries = {
        (key, endpoint) for key, *endpoints in intervals for endpoint in endpoints
    }
    assert_rows_equal(
        overlap_counts_df,
        [
            (
                key,
                t,
                sum(k == key and start <= t < stop for k, start, stop in intervals),
            )
            for key, t in boundaries
        ],
    )


def test_as_of_join(spark, either_size):
    history = [
        (key, time, index)
        for index, (key, time, _) in enumerate(sorted(generate_skewed_events(5)))
    ]
    probes = [row[:2] for row in generate_skewed_events(6, 200)] * 2
    joined_df = as_of_join(
        create_df(spark, "key STRING, time TIMESTAMP", probes),
        create_df(spark, EVENTS_SCHEMA, history),
        "key",
        "time",
        "value",
        F.max,
    )

    def get_value_as_of(key, time):
        return max((v for k, t, v in history if k == key and t <= time), default=None)

    assert_rows_equal(
        joined_df, [(*probe, get_value_as_of(*probe)) for probe in probes]
    )


@pytest.mark.parametrize("n", [60, 2000])
def test_runs_are_merged_across_time_slices(spark, either_size, n):
    rows = generate_skewed_events(7, n)
    min_values = {(key, time): value for key, time, value in sorted(rows, reverse=True)}
    expected = []
    for key, key_times in groupby(sorted(min_values), key=lambda key_time: key_time[0]):
        runs = [
            (value, [t for _, t in run])
            for value, run in groupby(key_times, min_values.get)
        ]
        for (value, times), (next_value, next_times) in zip(
            runs, [*runs[1:], (None, [None])]
        ):
            expected.append(
                (key, value, times[0], times[-1], len(times), next_times[0], next_value)
            )
    assert_rows_equal(
        collapse_runs(create_df(spark, EVENTS_SCHEMA, rows), "key", "time", "value"),
        expected,
    )


def test_hot_key_with_distinct_values_is_distributed_across_partitions(
    as_if_huge, lopsided
):
    hot_key_df = lopsided.filter("key = 'hot'")
    assert get_max_task_share(collapse_runs(hot_key_df, "key", "time", "id")) < 0.25
    totals_df = add_running_aggregate(hot_key_df, "key", "time", col("id"), F.sum, "n")
    assert get_max_task_share(totals_df.filter("n > 0")) < 0.25


@pytest.mark.parametrize("ignore_case", [False, True])
def test_term_matches_equal_filtered_cross_join(spark, ignore_case):
    rng = Random(8)
    texts = {"".join(rng.choices("aaabB🙏\n", k=rng.randrange(14))) for _ in range(150)}
    terms = {"".join(rng.choices("aaab🙏_%", k=rng.randrange(11))) for _ in range(150)}
    terms |= {text[1:] for text in texts}

    def search_term(term, text):
        pattern = term.replace("_", ".").replace("%", ".*")
        return re.search(
            pattern, text, re.DOTALL | (re.IGNORECASE if ignore_case else 0)
        )

    matches_df = match_terms(
        create_df(spark, "term STRING", [(None,), *zip(terms)]),
        "term",
        create_df(spark, "text STRING", [(None,), *zip(texts)] * 2),
        "text",
        ignore_case=ignore_case,
    )
    assert_rows_equal(
        matches_df, [pair for pair in product(terms, texts) if search_term(*pair)]
    )


def test_terms_differing_only_after_wildcard_have_distinct_anchors(spark, either_size):
    codes = [f"{i:03}" for i in range(200)]
    terms_df = create_df(spark, "term STRING", [(f"model _{code}",) for code in codes])
    texts_df = create_df(
        spark, "text STRING", [(f"a model x{code}",) for code in codes]
    )
    assert terms_df.select(extract_term_anchor(col("term"))).distinct().count() == len(
        codes
    )
    expected = [(f"model _{code}", f"a model x{code}") for code in codes]
    assert_rows_equal(match_terms(terms_df, "term", texts_df, "text"), expected)


def test_escaped_wildcards_match_literally(spark):
    terms_df = create_df(spark, "term STRING", zip([r"a\_bc", r"a\%bc", r"a\\_c"]))
    texts_df = create_df(spark, "text STRING", zip(["a_bc", "a%bc", "axbc", r"a\bc"]))
    expected = [(r"a\_bc", "a_bc"), (r"a\%bc", "a%bc"), (r"a\\_c", r"a\bc")]
    assert_rows_equal(match_terms(terms_df, "term", texts_df, "text"), expected)
    assert match_terms(terms_df.limit(0), "term", texts_df, "text").isEmpty()


def test_fuzzy_matches_equal_brute_force_edit_distance(spark):
    def edit_distance(a, b):
        if not a or not b:
            return len(a + b)
        substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
        return min(
            substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
        )

    rng = Random(9)
    words = {"".join(rng.choices("A1:🙏", k=rng.randrange(5))) for _ in range(80)}
    candidates = {
        "".join(rng.choices("aA1:🙏", k=rng.randrange(5))) for _ in range(200)
    }
    expected = []
    for word in words:
        nearest_matches = sorted(
            (edit_distance(word, name.upper()), name) for name in candidates
        )[:3]
        expected += [
            (word, name, d, rank)
            for rank, (d, name) in enumerate(nearest_matches, 1)
            if d <= 1
        ]
    candidates_df = create_df(
        spark, "candidate STRING, spelling STRING", [(c, c.upper()) for c in candidates]
    )
    assert_rows_equal(
        find_fuzzy_matches(
            create_df(spark, "word STRING", zip(words)), candidates_df, 3
        ),
        expected,
    )


def test_finds_connected_components_across_partitions(spark, as_if_huge):
    rng = Random(10)
    nodes = rng.sample([f"n{i}" for i in range(200)], 200)
    chain = nodes[:60]
    star = nodes[60:197]
    pair = nodes[197:199]
    self_loop_node = nodes[199]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        pair,
        pair[::-1],
    ]
    rows = [
        (*edge, index)
        for index, edge in enumerate([*edges, (self_loop_node, self_loop_node)])
    ]
    roots_df = connected_components(
        create_df(spark, "a STRING, b STRING, place INT", rows), "place"
    )
    components = (chain, star, pair)
    assert_rows_equal(
        roots_df,
        [
            (node, min(component))
            for component in components
            for node in component
            if node != min(component)
        ],
    )


@pytest.mark.parametrize("max_sketches", [2, 4096])
def test_one_stage_and_two_stage_sketch_merges_match(spark, monkeypatch, max_sketches):
    monkeypatch.setattr(sketches, "_MAX_SKETCHES", max_sketches)
    df = spark.range(0, 90, 1, 8).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    sketch_specs = sketches.commonest("key", 50), sketches.split_points_sketch("id", 2)
    result = sketches.compute_sketches(df, *sketch_specs).first()
    assert (result.total, result.commonest[0], result.cuts) == (90, (-1, 30), [44])
    assert sketches.compute_sketches(df.filter("id < 0"), *sketch_specs).first() == (
        0,
        [],
        [],
    )


@pytest.mark.parametrize("k", [1, 3])
def test_smallest_k_values_propagate_across_time_slices(spark, either_size, k):
    # Values decrease over time, so the smallest are at the end of each time slice.
    history = [
        (key, time, value - int(time.timestamp()) // 10)
        for key, time, value in generate_skewed_events(11)
    ]
    probes = [
        *generate_skewed_events(12, 200),
        ("hot", at(days=-1), 0),
        ("hot", at(days=1), 0),
        ("new", at(), 0),
    ]
    input_dfs = (create_df(spark, EVENTS_SCHEMA, rows) for rows in (probes, history))
    expected = [
        (
            key,
            time,
            sorted(
                value
                for event_key, event_time, value in history
                if event_key == key and event_time <= time
            )[:k],
        )
        for key, time in {probe[:2] for probe in probes}
    ]
    assert_rows_equal(smallest_k_as_of(*input_dfs, "key", "time", "value", k), expected)
