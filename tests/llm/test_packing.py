from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetpulse.llm.packing import assemble_sequences, pack_documents
from fleetpulse.llm.packing_plan import (
    enumerate_combinations,
    plan_runs,
    solve_repeat_counts,
)
from fleetpulse.llm.queries import packed_pieces
from fleetpulse.llm.vocabularies import (
    MODEL_VOCABULARY,
    BytePairEncoder,
    read_ranks,
    read_vocabulary,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(MODEL_VOCABULARY))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def count_sequence_tokens(pieces: list, max_length: int) -> list[int]:
    """Return each sequence's token count, asserting that sequence ids and offsets are contiguous."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id] and piece.length > 0
        token_counts[piece.sequence_id] += piece.length
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= max_length
    )
    return list(token_counts.values())


def test_byte_pair_encoder_matches_reference_tokenizer(ids_of):
    encoder = BytePairEncoder(read_ranks(MODEL_VOCABULARY))
    rng = random.Random(1)
    alphabet = " \t\n\r\x0b\x1c\x85\xa0 'sStdlmrve.,-09½éß語😀́"
    random_texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(2000)]
    long_texts = [
        "".join(random_texts) + " " * 1_100_000 + "b",
        "ab" * 150_000,
        f"a{' ' * 199_998}b",
    ]
    for texts in (
        [*EDGE_CASE_TEXTS[1:], *random_texts],
        long_texts,
        [""],
        ["", "a ", "b", ""],
    ):
        ids, counts = encoder.encode_texts(pa.array(texts))
        actual = [[*part.tolist(), 0] for part in np.split(ids, np.cumsum(counts)[:-1])]
        assert actual == list(map(ids_of, texts))


def test_combinations_are_all_integer_partitions_with_at_most_three_parts():
    assert sorted(enumerate_combinations(5).tolist()) == [
        [2, 2, 1],
        [3, 1, 1],
        [3, 2, 0],
        [4, 1, 0],
        [5, 0, 0],
    ]


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_satisfy_nnls_optimality_conditions(seed):
    combinations = enumerate_combinations(48)
    matrix = np.array([np.bincount(parts, minlength=49) for parts in combinations]).T[
        1:
    ]
    target_counts = np.random.default_rng(seed).integers(0, 1000, 48).astype(float)
    repeat_counts = solve_repeat_counts(combinations, np.append(0, target_counts))
    gradient = matrix.T @ (target_counts - matrix @ repeat_counts)
    assert repeat_counts.min() >= 0 and (repeat_counts > 0).sum() <= 48
    assert gradient.max() < 1e-4 and abs(gradient[repeat_counts > 0]).max() < 1e-4


def test_plan_finds_optimal_packing_where_greedy_fails():
    histogram = {50: 1000, 40: 1000, 30: 2000, 25: 2000}
    runs = plan_runs(histogram, 100, min_fill=0)
    assert (
        max(run.position + (run.count - 1) * run.stride + run.length for run in runs)
        == 200_000
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 24), st.integers(1, 40)), st.sampled_from([0, 0.95])
)
def test_plan_places_every_piece_once_without_overlap(histogram, min_fill):
    placed_counts, occupancy = Counter(), Counter()
    for run in plan_runs(histogram, 24, min_fill):
        assert run.first_rank == placed_counts[run.length]
        placed_counts[run.length] += run.count
        for start in range(
            run.position, run.position + run.count * run.stride, run.stride
        ):
            assert min_fill or start % 24 + run.length <= 24
            occupancy.update(range(start, start + run.length))
    assert placed_counts == histogram and set(occupancy.values()) <= {1}


def test_plan_size_and_padding_stay_small_for_a_trillion_pieces():
    histogram = {length: 10**12 // (300 + length) for length in range(1, 1001)}
    runs = plan_runs(histogram, 1000, min_fill=0)
    end = max(run.position + run.count * run.stride for run in runs)
    assert len(runs) < 10_000
    assert all(run.position % 1000 + run.length <= 1000 for run in runs)
    assert sum(length * count for length, count in histogram.items()) > 0.99 * end


def test_documents_round_trip_through_packed_sequences(spark, ids_of, either_size):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randint(1, 90)) for _ in range(150)),
        *["a b " * 20] * 80,
    ]
    pieces = pack_documents(
        with_conflicting_columns(documents(spark, texts)), window=64
    )
    rows = pieces.orderBy("doc_id", "start").collect()
    assert sum(count_sequence_tokens(rows, 64)) > 0.98 * 64 * len(
        count_sequence_tokens(rows, 64)
    )
    sequences = dict(
        collect_rows(assemble_sequences(pieces).select("sequence_id", "ids"))
    )
    restored = defaultdict(list)
    for piece in rows:
        assert piece.start == len(restored[piece.doc_id])
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        restored[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == dict(enumerate(map(ids_of, texts)))
    assert all(piece.doc_tokens == len(restored[piece.doc_id]) for piece in rows)


def test_packing_is_deterministic_with_duplicate_rows_and_null_ids(spark, ids_of):
    texts = ["one two three", "one two three", "four five six", "seven", None]
    docs = documents(spark, texts, [1, 1, 1, None, None])
    pieces = pack_documents(docs, window=8)
    assert sum(count_sequence_tokens(pieces.collect(), 8)) == sum(
        len(ids_of(text)) for text in texts
    )
    assert_rows_equal(
        pack_documents(docs.repartition(5), window=8), collect_rows(pieces)
    )
    assert pack_documents(create_df(spark, DOCUMENT_SCHEMA, [])).isEmpty()


def test_packing_preserves_tokens_with_low_padding_on_sample_data(
    spark, sample_dir, ids_of
):
    ids = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4")
        for row in read_sample_rows(sample_dir)
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    token_counts = count_sequence_tokens(pieces, 1024)
    assert (
        sum(map(len, ids.values()))
        == sum(token_counts)
        > 0.995 * 1024 * len(token_counts)
    )
