from __future__ import annotations

import random
import string

import pytest
from pyspark.sql.functions import col

from fleetpulse.llm.queries import spot_signature_matches
from fleetpulse.llm.spot_signatures import (
    SpotSignatureConfig,
    as_hex,
    jaccard_similarity,
    spot_signature_groups,
    spot_signatures,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_near_duplicate_texts,
    cluster_by_brute_force,
    prose,
    read_sample_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows_equal, create_df, collect_rows


def plain_signatures(
    text: str | None, spots: SpotSignatureConfig = SpotSignatureConfig()
) -> set[tuple[str, ...]]:
    raw_words = words_of(text)
    tokens = [word.strip(string.punctuation).lower() for word in raw_words]
    anchors = set(spots.anchors)
    has_no_anchors = anchors.isdisjoint(tokens)
    next_tokens = []
    signatures = set()
    for i in reversed(range(len(raw_words))):
        if tokens[i] in anchors or i == 0 or has_no_anchors:
            signatures.add(
                (
                    tokens[i] or raw_words[i],
                    *next_tokens[spots.distance - 1 :: spots.distance],
                )
            )
        if tokens[i] and tokens[i] not in anchors:
            next_tokens = [tokens[i], *next_tokens][
                : spots.chain_words * spots.distance
            ]
    return signatures


def compute_similarities(
    spark, pairs, spots: SpotSignatureConfig = SpotSignatureConfig(), floor: float = 0.0
) -> list[float]:
    pairs_df = create_df(spark, "a STRING, b STRING", pairs)
    signatures = pairs_df.select(
        *(spot_signatures(name, spots).alias(name) for name in "ab")
    )
    return [
        value
        for (value,) in collect_rows(
            signatures.select(jaccard_similarity(col("a"), col("b"), floor))
        )
    ]


def test_similarity_depends_only_on_anchor_chains(spark):
    text = "At a rally to kick off a weeklong campaign"
    pairs = [
        (text, f"{text.upper()}! Home | News | Contact"),
        (text, "At a rally to kick off a monthly campaign"),
        (text, None),
        (None, " "),
    ]
    assert compute_similarities(spark, pairs) == pytest.approx([1, 3 / 5, 0, 1])


@pytest.mark.parametrize(
    "spots",
    [
        SpotSignatureConfig(),
        SpotSignatureConfig(("the", "a"), chain_words=3, distance=2),
    ],
)
def test_jaccard_similarity_matches_reference_implementation(spark, spots):
    rng = random.Random(1)
    texts = [
        *filter(words_of, EDGE_CASE_TEXTS),
        *(prose(rng, n) for n in (1, 2, 9, 300, 400_000)),
    ]
    pairs = [
        (text, apply_random_edits(rng, text, 1 + len(text) // 200)) for text in texts
    ]
    signature_sets = [
        [plain_signatures(text, spots) for text in pair] for pair in pairs
    ]
    expected = [len(a & b) / len(a | b) for a, b in signature_sets]
    assert compute_similarities(spark, pairs, spots) == pytest.approx(expected)


def test_sets_of_very_different_length_are_pruned(spark):
    text = prose(random.Random(2), 400)
    pairs = [(text, text[:200])]
    assert (
        compute_similarities(spark, pairs, floor=0.5)
        == [0]
        < compute_similarities(spark, pairs)
    )


def test_fingerprints_are_independent_of_row_position(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "the end", *reversed(EDGE_CASE_TEXTS)])
    signatures = docs.select("text", spot_signatures("text").alias("set"))
    fingerprints = signatures.select("text", as_hex(col("set")))
    assert fingerprints.distinct().count() == len(EDGE_CASE_TEXTS) + 1


def test_groups_match_brute_force_clustering(spark, as_if_huge):
    texts = make_near_duplicate_texts(random.Random(3))
    expected = cluster_by_brute_force(dict(enumerate(map(plain_signatures, texts))), 90)
    docs = with_conflicting_columns(
        documents(spark, [*texts, "the end"], [*range(len(texts)), None])
    )
    groups = spot_signature_groups(docs, 90, block_bytes=20_000)
    assert_rows_equal(groups, [*expected, (None, 1, None, True)])


def test_empty_input_returns_no_rows(spark):
    assert spot_signature_groups(create_df(spark, DOCUMENT_SCHEMA, [])).isEmpty()


def test_groups_match_brute_force_clustering_on_sample_data(spark, sample_dir):
    signature_sets = {
        row["doc_id"]: plain_signatures(row["text"])
        for row in read_sample_rows(sample_dir)
    }
    assert_rows_equal(
        spot_signature_matches(spark, sample_dir),
        cluster_by_brute_force(signature_sets, 80),
    )
