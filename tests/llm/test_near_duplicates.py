from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from fleetpulse.llm import linking
from fleetpulse.llm.near_duplicates import (
    SimilarityConfig,
    SketchMatcher,
    drop_near_duplicates,
    near_duplicate_groups,
    compute_signatures,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    apply_random_edits,
    make_near_duplicate_texts,
    cluster_by_brute_force,
    prose,
    shingles_of,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(80), SimilarityConfig(85, block_bytes=20_000)]
)
def test_groups_match_brute_force_clustering(spark, as_if_huge, similarity):
    texts = make_near_duplicate_texts(random.Random(similarity.percent))
    expected = cluster_by_brute_force(
        dict(enumerate(map(shingles_of, texts))), similarity.percent
    )
    assert_rows_equal(
        near_duplicate_groups(documents(spark, texts), similarity), expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [
        " ".join(words),
        " ".join(words[:89]),
        " ".join(words[16:]),
        "a b",
        "A\tB",
        "a b c",
    ]
    groups = near_duplicate_groups(documents(spark, texts), SimilarityConfig(85))
    assert_rows_equal(
        groups.drop("kept"),
        [(0, 100, 0), (1, 85, 0), (2, 84, 2), (3, 1, 3), (4, 1, 3), (5, 1, 5)],
    )


@pytest.mark.parametrize("n_words", [40, 400, 8000])
def test_sketches_estimate_high_similarities_within_error_margin(spark, n_words):
    rng = random.Random(n_words)
    base = prose(rng, n_words)
    texts = [
        base,
        *(
            apply_random_edits(rng, base, rng.randint(1, n_words // 40))
            for _ in range(60)
        ),
    ]
    signatures = compute_signatures(documents(spark, texts)).orderBy("doc_id").toArrow()
    matcher = SketchMatcher(
        signatures.append_column("text", pa.array(texts)), SimilarityConfig(85)
    )
    estimates, error_margin = matcher.estimate(0, np.arange(1, len(texts)))
    first, *others = map(shingles_of, texts)
    errors = abs(
        estimates - [len(first & other) / len(first | other) for other in others]
    )
    assert (errors < error_margin).all() and errors.mean() < 0.012


@pytest.mark.parametrize(("n_own", "n_links"), [(1, 2999), (11, 0)])
def test_near_duplicates_and_templated_documents_need_one_comparison_each(
    spark, n_own, n_links
):
    comparisons = spark.sparkContext.accumulator(0)

    class CountingMatcher:
        def __init__(self, rows):
            self.sets = [set(elements) for elements in rows["set"].to_pylist()]

        def candidates(self, row, others):
            comparisons.add(len(others))
            return others

        def confirms(self, row, other):
            left, right = self.sets[row], self.sets[other]
            return len(left & right) >= 0.8 * len(left | right)

    members = spark.range(1, 3001).selectExpr(
        "id AS doc_id",
        "100L AS n_bytes",
        f"concat(sequence(1L, 80L), sequence(100 * id + 1, 100 * id + {n_own})) AS set",
    )
    memberships = members.selectExpr(
        "doc_id", "explode(array(1L, 2L, 3L + doc_id % 7)) AS bucket"
    )
    links = linking.link_buckets(
        memberships, members, CountingMatcher, col("set"), 80, 100_000
    )
    assert (links.count(), comparisons.value) == (n_links, 2999)


def test_deduplication_handles_duplicate_null_and_negative_ids(spark):
    rng = random.Random(1)
    text = prose(rng, 200)
    long_text = prose(rng, 400_000)
    rows = [
        (7, text),
        (7, text),
        (9, apply_random_edits(rng, text, 1)),
        (None, text),
        (-3, long_text),
        (4, None),
    ]
    ids, texts = zip(*rows, (5, None), (6, long_text))
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(deduplicated.select("doc_id"), [(7,), (None,), (-3,), (4,), (5,)])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_df(spark, DOCUMENT_SCHEMA, [])).isEmpty()
