from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from fleetpulse.llm import repeats
from fleetpulse.llm.repeats import remove_repeated_spans, repeated_paths
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    make_near_duplicate_texts,
    prose,
    word_ngrams,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows_equal, create_df


def reference_remove_repeats(ids, texts, width: int) -> list[tuple]:
    texts = [words_of(text) for text in texts]
    ngram_counts = Counter(
        ngram for words in texts for ngram in word_ngrams(words, width)
    )
    rows = []
    for doc_id, words in zip(ids, texts):
        repeat_starts = [
            i
            for i, ngram in enumerate(word_ngrams(words, width))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(width)
        }
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        rows.append((doc_id, len(words), len(removed_positions), cleaned_text))
    return rows


def reference_find_repeated_paths(texts, width: int) -> list[tuple]:
    """Traverse the full n-gram graph and return each occurrence of a repeated path with its count."""
    walks = [word_ngrams(words_of(text), width) for text in texts]
    predecessors = defaultdict(list)
    successors = defaultdict(list)
    for walk in walks:
        for previous_edge, edge, next_edge in zip(
            [None, *walk], walk, [*walk[1:], None]
        ):
            predecessors[edge].append(previous_edge)
            successors[edge].append(next_edge)
    paths = []
    for doc_id, walk in enumerate(walks):
        for i, edge in enumerate(walk):
            if len(predecessors[edge]) < 2:
                continue
            if (
                i
                and set(predecessors[edge]) == {walk[i - 1]}
                and set(successors[walk[i - 1]]) == {edge}
            ):
                paths[-1][2] += 1
            else:
                paths.append([doc_id, i, i + width, len(predecessors[edge])])
    return list(map(tuple, paths))


def test_span_removal_matches_brute_force_ngram_counting(spark, as_if_huge):
    rng = random.Random(1)
    at_threshold, below_threshold, intra_doc = (
        " ".join(f"w{n}-{i}" for i in range(n)) for n in (35, 34, 50)
    )
    texts = [
        *make_near_duplicate_texts(rng),
        *(
            f"start{i} {passage} end{i}"
            for i in range(2)
            for passage in (at_threshold, below_threshold)
        ),
        f"{intra_doc} between\n{intra_doc.replace(' ', '  ')}",
        f"{prose(rng, 150_000)} {at_threshold} {at_threshold.upper()} {prose(rng, 150_000)}",
    ]
    duplicate_text = prose(rng, 40)
    null_id_text = prose(rng, 40)
    ids = [*range(len(texts)), -1, -1, -1, None, None]
    texts += [
        duplicate_text,
        duplicate_text,
        prose(rng, 40),
        null_id_text,
        f"{null_id_text} more",
    ]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    assert_rows_equal(
        remove_repeated_spans(docs), reference_remove_repeats(ids, texts, 35)
    )


@pytest.mark.parametrize("width", [1, 9, 100])
def test_repeated_paths_match_full_graph_traversal(spark, width):
    rng = random.Random(width)
    passages = [prose(rng, 130) for _ in range(3)]
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(20)]
    texts += [
        " ".join(rng.choices(passages, k=3))[rng.randrange(99) :] for _ in range(6)
    ]
    actual = repeated_paths(documents(spark, [*texts, "c " * 120]), width)
    expected = reference_find_repeated_paths([*texts, "c " * 120], width)
    assert_rows_equal(actual.select("source_id", "start", "end", "n_copies"), expected)


def test_hash_collisions_do_not_remove_unique_text(spark, monkeypatch):
    monkeypatch.setattr(
        repeats, "window_hashes", lambda hashes, width: hashes[width - 1 :] * 0 + 1
    )
    texts = [prose(random.Random(seed), 40) for seed in (1, 2, 2)]
    assert_rows_equal(
        remove_repeated_spans(documents(spark, texts)),
        reference_remove_repeats(range(3), texts, 35),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_df(spark, DOCUMENT_SCHEMA, [])).isEmpty()
