"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, 2008).

A signature combines a stop word (the anchor) with the chain of content words that follows it.
Anchors are frequent in prose and rare in menus and tables, so the signature set mainly represents
a document's prose.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    log,
    lpad,
    row_number,
    transform,
    when,
    xxhash64,
)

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
    hash_strings,
    to_list_array,
    slice_bounds,
    text_or_empty,
)
from fleetpulse.scale.skew import join_dimension

# Articles, auxiliaries, conjunctions and prepositions.
STOP_WORDS = {
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a an and are as at be by for from had has have in is it of on that the this to was with",
    "es": "al con de del el en es la las los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}

_PUNCTUATION = string.punctuation + "¡«»¿–—‘’“”„…"


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Settings for signature extraction.

    A chain takes every ``distance``-th content word after an anchor, up to ``chain_words`` words.
    """

    anchors: tuple[str, ...] = tuple(" ".join(STOP_WORDS.values()).split())
    chain_words: int = 2
    distance: int = 1


def spot_signatures(
    text_col: str, spots: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Return the distinct 64-bit signatures of ``text_col`` in ascending order.

    Case and surrounding punctuation are ignored. The first word is always an anchor, and chains
    are truncated at the end of the text. If a text has no other anchor (e.g. in an unsupported
    language), every word is used as one. A text without words has no signatures.
    """

    def extract_signatures(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_signatures(texts[rows], spots) for rows in slice_bounds(texts)]
        )

    return arrow_udf(extract_signatures, "ARRAY<BIGINT>")(text_or_empty(text_col))


def as_hex(signatures: Column) -> Column:
    """Encode a signature set as a single string with 16 hex digits per signature."""
    return array_join(transform(signatures, lambda x: lpad(F.hex(x), 16, "0")), "")


def jaccard_similarity(
    left: Column, right: Column, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    Return 0 without comparing elements if the set sizes alone rule out ``min_similarity``.
    """
    sizes = F.size(left), F.size(right)
    union_size = F.size(array_union(left, right))
    return (
        when(greatest(*sizes) == 0, 1.0)
        .when(least(*sizes) < min_similarity * greatest(*sizes), 0.0)
        .otherwise((sizes[0] + sizes[1]) / union_size - 1)
    )


@stored
def spot_signature_groups(
    docs: DataFrame,
    percent: int = 80,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_signatures``, ``component_id`` and ``kept`` for each input row.

    Documents are linked if and only if their Jaccard similarity is at least ``percent`` / 100.
    ``component_id`` is the smallest ID in the connected component, and that document is marked
    ``kept``. Rows with no words or a null ID are never linked and always kept. Rows that share an
    ID are treated as one document.
    """
    signatures = docs.select(
        col("doc_id").cast("long"), spot_signatures("text", spots).alias("set")
    )
    signatures = signatures.selectExpr(
        "*",
        "bigint(size(set)) AS n_signatures",
        "if(size(set) > 0, unhex(md5(string(set))), NULL) AS digest",
    )
    signatures = materialize(signatures, "signed")
    sets = deduplicate_sets(signatures)
    links = link_buckets(
        _pruned_index(sets, percent),
        sets.selectExpr("doc_id", "set", "8 * n_signatures AS n_bytes"),
        lambda table: _JaccardMatcher(table, percent),
        col("set"),
        percent,
        block_bytes,
    )
    return label_components(signatures.drop("set"), sets, links)


@stored
def _pruned_index(sets: DataFrame, percent: int) -> DataFrame:
    """Bucket sets by size partition and rare signature so that similar sets always share a bucket.

    Partitions are wide enough that similar sets fall in the same or adjacent partitions. Prefix
    filtering prunes the index: if a similar set can lack at most k of a set's signatures, only the
    k + 1 rarest need to be indexed.
    """
    postings = sets.select(
        "doc_id", "digest", "n_signatures", explode("set").alias("signature")
    )
    frequencies = materialize(
        postings.groupBy("signature").count().filter("count > 1"), "frequencies"
    )
    # Signatures unique to one set count as the rarest, but cannot match and need no posting.
    frequency_window = Window.partitionBy("digest").orderBy(desc("count"), "signature")
    rare_postings = (
        join_dimension(postings, frequencies, ["signature"])
        .withColumn("rank", row_number().over(frequency_window))
        .filter(f"100L * rank >= {percent} * n_signatures")
    )
    size_partition = floor(log("n_signatures") / math.log(101 / percent))
    buckets = array(
        *(xxhash64("signature", size_partition + offset) for offset in (0, 1))
    )
    return rare_postings.select("doc_id", explode(buckets).alias("bucket"))


class _JaccardMatcher:
    """Prune candidates by set size, then check Jaccard similarity, closest size first."""

    def __init__(self, table: pa.Table, percent: int) -> None:
        self.percent = percent
        self.sets = table["set"].to_numpy()
        self.sizes = np.array([*map(len, self.sets)])

    def candidates(self, row: int, others: np.ndarray) -> np.ndarray:
        size, sizes = self.sizes[row], self.sizes[others]
        others = others[
            100 * np.minimum(sizes, size) >= self.percent * np.maximum(sizes, size)
        ]
        return others[np.argsort(abs(self.sizes[others] - size))]

    def confirms(self, row: int, other: int) -> bool:
        overlap = len(
            np.intersect1d(self.sets[row], self.sets[other], assume_unique=True)
        )
        return 100 * overlap >= self.percent * (
            self.sizes[row] + self.sizes[other] - overlap
        )


def _compute_signatures(texts: pa.Array, spots: SpotSignatureConfig) -> pa.ListArray:
    words = TokenizedTexts(texts)
    vocabulary, codes = words.distinct()
    normalized = pc.utf8_lower(pc.utf8_trim(vocabulary, _PUNCTUATION))
    is_punct = pc.equal(normalized, "")
    hashes = hash_strings(pc.if_else(is_punct, vocabulary, normalized))[codes]
    is_stop_word = np.asarray(
        pc.is_in(normalized, pa.array(spots.anchors, normalized.type))
    )[codes]
    content_positions = np.append(
        np.flatnonzero(~is_stop_word & ~np.asarray(is_punct)[codes]), len(codes)
    )

    is_anchor = is_stop_word | (words.totals(is_stop_word) == 0)[words.rows]
    is_anchor[words.offsets[:-1][words.counts > 0]] = True
    anchors = np.flatnonzero(is_anchor)
    text_ends = words.offsets[words.rows[anchors] + 1]
    chain_starts = content_positions.searchsorted(anchors, "right")
    signatures = hashes[anchors]
    for step in range(1, spots.chain_words + 1):
        positions = content_positions.take(
            chain_starts + step * spots.distance - 1, mode="clip"
        )
        in_bounds = positions < text_ends
        signatures[in_bounds] = combine_hashes(
            signatures[in_bounds], hashes[positions[in_bounds]]
        )
    signatures_by_text = np.split(
        signatures.view(np.int64), anchors.searchsorted(words.offsets[1:-1])
    )
    sets = [np.unique(values, return_counts=True)[0] for values in signatures_by_text]
    return to_list_array(np.concatenate(sets), np.array([*map(len, sets)]))
