from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from fleetpulse.llm.mixing import (
    MixtureConfig,
    draw_mixture,
    mix_documents,
    solve_temperature,
)
from fleetpulse.llm.queries import temperature_mixture
from fleetpulse.llm.vocabularies import count_tokens
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_rows

TOKEN_COUNT_SCHEMA = "doc_id BIGINT, source STRING, n_tokens BIGINT"
SOURCE_SIZES = np.array([1_000, 9_000, 90_000])


def compute_weights_and_budget(config: MixtureConfig) -> tuple[np.ndarray, int]:
    exponent, normaliser, budget = solve_temperature(
        SOURCE_SIZES, np.ones(3, int), config
    )
    return SOURCE_SIZES**exponent / normaliser, budget


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["web"] * 900 + ["books"] * 150 + [None] * 40
    return [
        (doc_id, source, rng.randint(1, 200)) for doc_id, source in enumerate(sources)
    ]


def test_exponent_meets_entropy_target():
    weights, budget = compute_weights_and_budget(
        MixtureConfig(entropy_bits=1.2, max_epochs=100)
    )
    assert -(weights @ np.log2(weights)) == pytest.approx(1.2)
    assert (weights.sum(), budget) == (pytest.approx(1), 100_000)


def test_max_epochs_overrides_entropy_target_then_budget():
    weights, budget = compute_weights_and_budget(MixtureConfig(flatten=1, max_epochs=3))
    assert (budget * weights / SOURCE_SIZES).max() == pytest.approx(3)
    weights, budget = compute_weights_and_budget(
        MixtureConfig(max_epochs=2, budget=10**9)
    )
    assert budget == 200_000 and weights == pytest.approx(
        SOURCE_SIZES / SOURCE_SIZES.sum()
    )


def test_equal_sized_sources_are_counted_separately():
    grouped = solve_temperature(np.array([10, 500]), np.array([3, 1]), MixtureConfig())
    ungrouped = solve_temperature(
        np.array([10, 10, 10, 500]), np.ones(4, int), MixtureConfig()
    )
    assert grouped == pytest.approx(ungrouped)


def test_sampling_fills_each_quota_with_full_epochs_first(spark, either_size):
    rows = make_skewed_rows()
    samples = draw_mixture(
        create_df(spark, TOKEN_COUNT_SCHEMA, rows), MixtureConfig(block_tokens=1000)
    ).collect()
    budget = sum(n_tokens for *_, n_tokens in rows)
    assert len({(sample.doc_id, sample.epoch) for sample in samples}) == len(samples)
    sample_counts = Counter(sample.doc_id for sample in samples)
    for source, epochs in {"web": {0, 1}, "books": {1, 2}, None: {3, 4}}.items():
        source_samples = [sample for sample in samples if sample.source == source]
        quota = source_samples[0].weight * budget
        assert abs(sum(sample.n_tokens for sample in source_samples) - quota) <= 101
        assert (
            abs(
                sum(
                    sample.n_tokens
                    for sample in source_samples
                    if sample.progress < 0.5
                )
                - quota / 2
            )
            <= 101
        )
        assert {
            sample_counts[doc_id] for doc_id, name, _ in rows if name == source
        } <= epochs


def test_sampling_shuffles_blocks_per_epoch_and_is_deterministic_per_seed(spark):
    token_counts = create_df(spark, TOKEN_COUNT_SCHEMA, make_skewed_rows())
    config = MixtureConfig(block_tokens=300)
    samples = draw_mixture(token_counts, config)
    null_source_rows = samples.where("source IS NULL").orderBy("progress").collect()
    first, second = (
        [row.block for row in null_source_rows if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first != second and sorted(first) == sorted(second)
    assert_rows_equal(
        draw_mixture(token_counts.repartition(7), config), collect_rows(samples)
    )
    reseeded = draw_mixture(token_counts, MixtureConfig(block_tokens=300, seed=1))
    assert {row.doc_id for row in reseeded.collect()} != {
        row.doc_id for row in samples.collect()
    }


def test_single_source_is_unchanged_including_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "same", "same", "no id", prose(random.Random(2), 60_000)]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, 50]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert_rows_equal(mixed, collect_rows(docs))


def test_mixed_documents_match_sampled_ids(spark, either_size):
    rng = random.Random(3)
    config = MixtureConfig(block_tokens=200)
    rows = [
        (doc_id, prose(rng, size // 9), None, source, 0)
        for doc_id, source, size in make_skewed_rows()
    ]
    docs = create_df(spark, DOCUMENT_SCHEMA, rows)
    id_expr = "xxhash64(doc_id, text) AS doc_id"
    samples = draw_mixture(
        count_tokens(docs.selectExpr(id_expr, "source", "text")), config
    )
    assert_rows_equal(
        mix_documents(docs, config).selectExpr(id_expr),
        collect_rows(samples.select("doc_id")),
    )


def test_empty_input_or_zero_budget_returns_no_rows(spark):
    assert mix_documents(create_df(spark, DOCUMENT_SCHEMA, [])).isEmpty()
    assert draw_mixture(
        create_df(spark, TOKEN_COUNT_SCHEMA, [(1, "web", None)]),
        MixtureConfig(budget=0),
    ).isEmpty()


def test_token_shares_match_weights_on_sample_data(spark, sample_dir):
    samples = temperature_mixture(spark, sample_dir).toPandas()
    token_shares = samples.groupby("source").n_tokens.sum() / samples.n_tokens.sum()
    assert (token_shares - samples.groupby("source").weight.first()).abs().max() < 0.01


def test_salted_join_preserves_input_columns_with_internal_names(spark, as_if_huge):
    internal_names = "_source _last _n_blocks _salt key last row identity".split()
    columns = ("id AS doc_id", "'some words' AS text", "'web' AS source")
    docs = spark.range(40).selectExpr(
        *columns, *(f"'theirs' AS `{name}`" for name in internal_names)
    )
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(mixed.collect()) == docs.collect()
