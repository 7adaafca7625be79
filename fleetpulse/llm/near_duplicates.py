"""Near-duplicate detection with MinHash LSH and odd sketches.

MinHash banding generates the candidate pairs. An odd sketch (Mitzenmacher, Pagh and Pham, 2014)
compresses many more samples into a bitmap by flipping one bit per sample. Shared samples cancel in
the XOR of two sketches, so its population count measures only the symmetric difference, and is most
precise for highly similar sets. Candidates that pass this filter are verified on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, octet_length

from fleetpulse.llm.linking import (
    BLOCK_BYTES,
    deduplicate_sets,
    label_components,
    link_buckets,
)
from fleetpulse.llm.staging import materialize, stored
from fleetpulse.llm.texts import (
    TokenizedTexts,
    combine_hashes,
    to_list_array,
    counts_to_offsets,
    mix64,
    slice_bounds,
    slice_batches,
    text_or_empty,
    window_hashes,
)

# Sketch width in bits, and the number of hash bins whose minima are sampled.
SKETCH_BITS = 2048

# A candidate is pruned only if its estimate is below the threshold by this many standard errors
# plus this many samples. The extra samples allow for non-normal errors in small sets.
_STANDARD_ERRORS = 7
_SPARE_SAMPLES = 3

_REFINEMENTS = 3

_SIGNATURE_SCHEMA = """doc_id BIGINT, n_shingles BIGINT, digest BINARY, bands ARRAY<BIGINT>,
    n_samples BIGINT, sketch ARRAY<BIGINT>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their shingle sets have a Jaccard similarity of ``percent`` or more.

    A pair of similarity ``s`` shares no band with probability ``(1 - s ** band_rows) ** n_bands``:
    6e-5 at 0.8 and 3e-7 at 0.85 by default.
    """

    percent: int = 80
    shingle_words: int = 5
    n_bands: int = 32
    band_rows: int = 6
    block_bytes: int = BLOCK_BYTES


def compute_signatures(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Compute each row's shingle count, digest (null if no shingles), band keys and odd sketch."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = _hash_shingle_sets(batch["text"], similarity.shingle_words)
            sizes = np.array([*map(len, shingle_sets)])
            shingles = np.concatenate(shingle_sets)
            n_samples, sketches = _odd_sketches(shingles, sizes)
            digests = [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "bands": _matrix_to_lists(_band_keys(shingles, sizes, similarity)),
                    "n_samples": n_samples,
                    "sketch": _matrix_to_lists(sketches),
                }
            )

    return docs.select(col("doc_id").cast("long"), text_or_empty()).mapInArrow(
        compute_batch_signatures, _SIGNATURE_SCHEMA
    )


@stored
def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Shingles are word n-grams after ASCII lowercasing; a shorter text is a single shingle.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    A row with no words or a null id is never linked and always kept. Rows that share an id are
    treated as one document.
    """
    signatures = materialize(compute_signatures(docs, similarity), "signed")
    distinct_sets = deduplicate_sets(signatures)
    texts = docs.select(
        "doc_id", text_or_empty(), octet_length("text").alias("n_bytes")
    )
    links = link_buckets(
        distinct_sets.select("doc_id", explode("bands").alias("bucket")),
        distinct_sets.drop("digest").join(texts.filter("n_bytes > 0"), "doc_id"),
        lambda rows: SketchMatcher(rows, similarity),
        _shingle_hashes(similarity.shingle_words),
        similarity.percent,
        similarity.block_bytes,
    )
    return label_components(
        signatures.select("doc_id", "n_shingles", "digest"), distinct_sets, links
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group and all rows with a null id, preserving all columns."""
    kept_ids = near_duplicate_groups(docs, similarity).filter("kept").select("doc_id")
    deduplicated = docs.join(kept_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return docs.filter("doc_id IS NULL").unionByName(deduplicated)


class SketchMatcher:
    """Filters ``compute_signatures`` rows by band and sketch, then verifies matches on ``text``."""

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig) -> None:
        self.percent = similarity.percent
        self.sizes = rows["n_shingles"].to_numpy()
        self.n_samples = rows["n_samples"].to_numpy()
        self.bands = _lists_to_matrix(rows["bands"])
        self.sketches = _lists_to_matrix(rows["sketch"])
        texts = rows["text"].cast(pa.binary())
        self.shingles = cache(
            lambda row: _shingles(texts[row].as_py(), similarity.shingle_words)
        )

    def estimate(self, row: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sketch-based Jaccard estimates and their error margins at the threshold."""
        threshold = self.percent / 100
        odd_bits = np.bitwise_count(self.sketches[others] ^ self.sketches[row]).sum(
            axis=1
        )
        parity = np.maximum(1 - 2 * odd_bits / SKETCH_BITS, 1 / SKETCH_BITS)
        n_unshared = -SKETCH_BITS / 2 * np.log(parity)
        n_samples = self.n_samples[row] + self.n_samples[others]
        n_shared = np.maximum(n_samples - n_unshared, 0) / 2

        # Similarity is the fraction of the union's samples that are shared. Small sets leave bins
        # empty, so the union's sample count itself depends on the similarity. Refine iteratively.
        estimates = n_shared / (n_samples - n_shared)
        for _ in range(_REFINEMENTS):
            union_size = (self.sizes[row] + self.sizes[others]) / (1 + estimates)
            empty_bins = sum(
                (SKETCH_BITS - self.n_samples[side])
                * np.exp(-np.maximum(union_size - self.sizes[side], 0) / SKETCH_BITS)
                for side in (row, others)
            )
            union_samples = SKETCH_BITS - empty_bins / 2
            estimates = n_shared / union_samples

        sampling_var = (
            threshold
            * (1 - threshold)
            * np.maximum(1 / union_samples - 1 / union_size, 0)
        )
        load = 8 * (1 - threshold) * union_samples / SKETCH_BITS
        collision_var = SKETCH_BITS / 16 * (np.expm1(load) - load) / union_samples**2
        margins = (
            _STANDARD_ERRORS * np.sqrt(sampling_var + collision_var)
            + _SPARE_SAMPLES / union_samples
        )
        return estimates, margins

    def candidates(self, row: int, others: np.ndarray) -> np.ndarray:
        others = others[(self.bands[others] == self.bands[row]).any(axis=1)]
        if len(others) == 0:
            return others
        estimates, margins = self.estimate(row, others)
        is_candidate = estimates + margins >= self.percent / 100
        return others[is_candidate][np.argsort(-estimates[is_candidate])]

    def confirms(self, row: int, other: int) -> bool:
        left = self.shingles(row)
        right = self.shingles(other)
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= self.percent * (
            len(left) + len(right) - n_shared
        )


def _shingles(text: bytes, width: int) -> set[bytes]:
    words = text.lower().split()
    return set(
        map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(width, len(words))))),
        )
    )


def _hash_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    hashes = words.hashes()
    ngram_hashes = window_hashes(hashes, width)
    shingle_sets = []
    for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
        if count < width:
            shingle_sets.append(
                window_hashes(hashes[start : start + count], count) + np.uint64(count)
            )
        else:
            ordered = np.sort(ngram_hashes[start : start + count - width + 1])
            shingle_sets.append(
                ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]
            )
    return shingle_sets


def _shingle_hashes(width: int) -> Column:
    def hash_slice(texts: pa.Array) -> pa.ListArray:
        shingle_sets = _hash_shingle_sets(texts, width)
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            np.array([*map(len, shingle_sets)]),
        )

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [hash_slice(texts[bounds]) for bounds in slice_bounds(texts)]
        )

    return arrow_udf(hash_batch, "ARRAY<BIGINT>")("text")


def _band_keys(
    shingles: np.ndarray, sizes: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Compute one LSH key per set and band. Each odd multiplier permutes the 32-bit hashes."""
    shape = (similarity.n_bands, similarity.band_rows)
    multipliers = (
        mix64(np.arange(1, np.prod(shape) + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    hashes = shingles.astype(np.uint32)
    starts = counts_to_offsets(sizes)[:-1][sizes > 0]
    minhashes = np.zeros((len(multipliers), len(sizes)), np.uint64)
    minhashes[:, sizes > 0] = [
        np.minimum.reduceat(hashes * factor, starts) for factor in multipliers
    ]
    keys = np.arange(similarity.n_bands, dtype=np.uint64)[:, None]
    for samples in minhashes.reshape(similarity.band_rows, similarity.n_bands, -1):
        keys = combine_hashes(keys, samples)
    return keys.T


def _odd_sketches(
    shingles: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's one-permutation MinHash sample count and the samples' parity bitmap."""
    set_offsets = np.repeat(np.arange(len(sizes)) * SKETCH_BITS, sizes)
    bin_ids = set_offsets + (shingles // np.uint64(2**64 // SKETCH_BITS)).astype(
        np.int64
    )
    min_indices = np.flatnonzero(np.diff(bin_ids, prepend=-1))
    bits = set_offsets[min_indices] + (
        shingles[min_indices] % np.uint64(SKETCH_BITS)
    ).astype(np.int64)
    sketches = np.zeros(len(sizes) * SKETCH_BITS // 64, np.int64)
    np.bitwise_xor.at(sketches, bits >> 6, 1 << (bits & 63))
    n_samples = np.diff(np.searchsorted(min_indices, counts_to_offsets(sizes)))
    return n_samples, sketches.reshape(len(sizes), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        matrix.ravel().view(np.int64), np.full(len(matrix), matrix.shape[1])
    )


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().view(np.uint64).reshape(len(lists), -1)
