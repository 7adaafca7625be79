"""Cluster similar documents that share a bucket, without enumerating all pairs in any bucket.

1. Deduplicate documents with identical sets.
2. Compare each remaining document with one *anchor*, the most central document across its buckets.
   This resolves a near-duplicate cluster of any size with one comparison per member.
3. Group each anchor's matched members into one *cohort*, and its unmatched members into another.
   Cohorts that share a bucket are split into blocks of bounded size, and each block pair (*tile*)
   goes to one task. It skips already connected documents and emits only edges that merge clusters.

No candidate pair that could match is dropped. In a large group of unmatched members, such as pages
generated from one template, documents with too many unique elements are provably dissimilar and are
pruned. Step 3 is quadratic in the remaining documents, but the work per task is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from fleetpulse.llm.staging import materialize, stored
from fleetpulse.scale.components import connected_components
from fleetpulse.scale.skew import join_dimension
from fleetpulse.session import get_parallelism

BLOCK_BYTES = 2 << 20

# Per-row overhead added to each document's size, which also bounds the row count of a block.
_ROW_BYTES = 1024

# Below this many documents, a separate block is not worth the overhead.
_SMALL_BLOCK_ROWS = 128

# The maximum difference between two similar sets is quantised into this many levels.
_LEVELS = 16

_LINKS_SCHEMA = pa.schema(
    [("a", pa.int64()), ("b", pa.int64()), ("anchor", pa.int64())]
)


class Matcher(Protocol):
    """Compares the rows of one table by row index."""

    def candidates(self, row: int, others: np.ndarray) -> np.ndarray:
        """Return the rows in ``others`` that pass a cheap prefilter, most likely match first."""

    def confirms(self, row: int, other: int) -> bool:
        """Return whether the exact similarity of the two rows meets the threshold."""


def deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per non-null ``digest`` in ``signatures``, with its smallest ``doc_id``."""
    other_cols = [
        first(name).alias(name) for name in signatures.drop("doc_id", "digest").columns
    ]
    linkable = signatures.dropna(subset=["doc_id", "digest"])
    return materialize(
        linkable.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *other_cols),
        "sets",
    )


def label_components(
    signatures: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Replace ``digest`` with ``component_id``, the smallest reachable id, and add ``kept``."""
    roots = connected_components(links, "anchor").withColumnRenamed("node", "doc_id")
    digest_roots = sets.join(roots, "doc_id", "left").selectExpr(
        "digest", "nvl(root, doc_id) AS root"
    )
    labelled = join_dimension(
        signatures, materialize(digest_roots, "groups"), ["digest"], "left"
    )
    return (
        labelled.withColumn(
            "component_id", expr("nvl2(doc_id, nvl(root, doc_id), NULL)")
        )
        .withColumn("kept", expr("doc_id <=> component_id"))
        .drop("digest", "root")
    )


@stored
def link_buckets(
    memberships: DataFrame,
    payloads: DataFrame,
    matcher: Callable[[pa.Table], Matcher],
    elements: Column,
    percent: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return verified links ``a``, ``b`` that transitively connect all similar pairs in a bucket.

    ``memberships`` has ``doc_id`` and ``bucket``. ``payloads`` has ``doc_id``, ``n_bytes`` and the
    columns ``matcher`` needs; it is read once. ``elements`` evaluates to a payload's set as an
    array of hashes. ``matcher`` must reject pairs whose Jaccard similarity is below ``percent``.
    """
    shared = _shared_buckets(memberships)
    members = materialize(payloads.join(_anchors(shared), "doc_id"), "members")

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        groups = tiles.groupBy("block_a", "block_b")
        schema = "a BIGINT, b BIGINT, anchor BIGINT"
        return groups.applyInArrow(lambda tile: _connect(tile, matcher(tile)), schema)

    to_anchors = materialize(
        compare_tiles(_build_anchor_tiles(members, block_bytes)), "anchored"
    )
    labelled = _label(members, to_anchors)
    levels = _crowd_levels(labelled, shared, members, elements, percent, block_bytes)
    cohorts = _cohorts(
        labelled.join(levels, "doc_id", "left").fillna({"level": 0}), block_bytes
    )
    tiles = members.join(_cohort_tiles(shared, cohorts), "doc_id")
    return to_anchors.unionByName(compare_tiles(tiles))


@stored
def _shared_buckets(memberships: DataFrame) -> DataFrame:
    bucket_sizes = materialize(
        memberships.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    return join_dimension(memberships, bucket_sizes, ["bucket"])


@stored
def _anchors(shared: DataFrame) -> DataFrame:
    """Select each document's anchor: the most central document across its buckets.

    Centrality is the total size of a document's buckets, because documents near the centre of a
    cluster fall into more of its large buckets.
    """
    centrality = shared.groupBy("doc_id").agg(F.sum("count").alias("centrality"))
    leaders = shared.join(centrality, "doc_id").groupBy("bucket")
    leaders = materialize(
        leaders.agg(F.max(struct("centrality", "doc_id")).alias("leader")), "leaders"
    )
    with_leaders = join_dimension(shared, leaders, ["bucket"])
    return with_leaders.groupBy("doc_id").agg(F.max("leader")["doc_id"].alias("anchor"))


def _compute_block_counts(
    members: DataFrame, key: str, block_bytes: int, target_blocks: int
) -> DataFrame:
    """Compute blocks per ``key``: enough to bound size, up to ``target_blocks`` for parallelism."""
    n_for_size = ceil(F.sum(col("n_bytes") + _ROW_BYTES) / block_bytes)
    n_for_parallelism = least(ceil(count("*") / _SMALL_BLOCK_ROWS), lit(target_blocks))
    return materialize(
        members.groupBy(key).agg(
            greatest(n_for_size, n_for_parallelism).alias("n_blocks")
        ),
        "blocks",
    )


def _block_key(key: str) -> Column:
    return xxhash64(key, pmod(xxhash64("doc_id"), "n_blocks"))


def _build_anchor_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Split each anchor's members into blocks and replicate the anchor to every block."""
    non_anchors = members.filter("doc_id != anchor")
    block_counts = _compute_block_counts(
        non_anchors, "anchor", block_bytes, get_parallelism(members.sparkSession)
    )
    block_cols = dict.fromkeys(["block", "block_b"], _block_key("anchor"))
    blocks = join_dimension(non_anchors, block_counts, ["anchor"]).withColumns(
        block_cols
    )
    replicated_anchors = (
        members.withColumn("anchor", col("doc_id"))
        .join(block_counts, "anchor")
        .withColumn("part", explode(expr("sequence(0L, n_blocks - 1)")))
        .withColumns({"block": col("anchor"), "block_b": xxhash64("anchor", "part")})
        .drop("part")
    )
    tiles = blocks.unionByName(replicated_anchors)
    return tiles.withColumns({"block_a": col("anchor"), "label": col("doc_id")})


@stored
def _label(members: DataFrame, to_anchors: DataFrame) -> DataFrame:
    """Give connected documents one ``label``; ``settled`` flags those connected to their anchor."""
    return (
        members.select("doc_id", "anchor", "n_bytes")
        .join(to_anchors.selectExpr("b AS doc_id", "a AS label"), "doc_id", "left")
        .withColumn("label", coalesce("label", "doc_id"))
        .withColumn("settled", expr("label = anchor"))
    )


@stored
def _crowd_levels(
    labelled: DataFrame,
    shared: DataFrame,
    members: DataFrame,
    elements: Column,
    percent: int,
    block_bytes: int,
) -> DataFrame:
    """Compute how many levels of the allowed difference each document's unique elements exceed.

    Only documents of hot anchors, whose unmatched members exceed ``block_bytes``, get a level.

    Let ``e`` be the ratio of a set's elements found in none of its candidates to its remaining
    elements. The Jaccard similarity of two sets is then at most ``1 / (1 + e1 + e2)``, so they can
    only match if their levels sum to less than ``_LEVELS``.
    """
    unmatched = labelled.filter("NOT settled").groupBy("anchor")
    sizes = unmatched.agg(F.sum(col("n_bytes") + _ROW_BYTES).alias("size"))
    hot_anchors = materialize(
        sizes.filter(col("size") > block_bytes).select("anchor"), "crowds"
    )
    if hot_anchors.isEmpty():
        return labelled.selectExpr("doc_id", "0L AS level").limit(0)
    hot_members = join_dimension(labelled, hot_anchors, ["anchor"], "left_semi")
    # Skip ids with multiple texts, which have no single level.
    eligible_ids = materialize(
        hot_members.groupBy("doc_id").count().filter("count = 1"), "crowded"
    )
    buckets = (
        shared.join(eligible_ids, "doc_id", "left_semi").select("bucket").distinct()
    )
    candidates = join_dimension(
        shared, materialize(buckets, "buckets"), ["bucket"], "left_semi"
    )
    level_sql = (
        f"({_LEVELS * percent} * own - 1) div nullif({100 - percent} * (size - own), 0)"
    )
    return (
        members.join(candidates.select("doc_id").distinct(), "doc_id")
        .select("doc_id", elements.alias("elements"))
        .select(
            "doc_id",
            size("elements").alias("size"),
            explode("elements").alias("element"),
        )
        .groupBy("element")
        .agg(
            count("*").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
        )
        .filter("n = 1")
        .groupBy("doc_id", "size")
        .agg(count("*").alias("own"))
        .join(eligible_ids, "doc_id", "left_semi")
        .selectExpr("doc_id", f"least({level_sql}, {_LEVELS}) AS level")
    )


@stored
def _cohorts(labelled: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each linkable document to a single-level ``cohort`` and a ``block`` within it."""
    linkable = labelled.filter(col("level") < _LEVELS)
    cohort_key = xxhash64("anchor", "settled", "level")
    with_cohorts = materialize(linkable.withColumn("cohort", cohort_key), "grouped")
    # This many blocks yields roughly one block pair per task.
    target_blocks = math.isqrt(2 * get_parallelism(labelled.sparkSession))
    block_counts = _compute_block_counts(
        with_cohorts, "cohort", block_bytes, target_blocks
    )
    return join_dimension(with_cohorts, block_counts, ["cohort"]).withColumn(
        "block", _block_key("cohort")
    )


@stored
def _cohort_tiles(shared: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Pair each document's block with every block of the candidate cohorts in its buckets."""
    bucket_members = shared.join(cohorts, "doc_id")
    cohort_struct = expr(
        "struct(cohort AS other, n_blocks AS n_others, level AS other_level, "
        "if(settled, label, NULL) AS other_label)"
    )
    # An anchor has few cohorts, and they recur across many of a document's buckets. Keep them in
    # one array and explode it only after deduplication.
    bucket_cohorts = bucket_members.groupBy(
        "bucket", col("anchor").alias("other_anchor")
    )
    bucket_cohorts = materialize(
        bucket_cohorts.agg(collect_set(cohort_struct).alias("others")), "present"
    )
    is_candidate_sql = (
        f"NOT label <=> one.other_label AND level + one.other_level < {_LEVELS}"
    )
    other_block = xxhash64("other", "part")
    return (
        join_dimension(bucket_members, bucket_cohorts, ["bucket"], key_source=shared)
        .withColumn("others", expr(f"filter(others, one -> {is_candidate_sql})"))
        .filter("size(others) > 0")
        .groupBy("doc_id", "label", "level", "block", "other_anchor")
        .agg(array_distinct(flatten(collect_list("others"))).alias("others"))
        .select("*", inline("others"))
        .withColumn("part", explode(expr("sequence(0L, n_others - 1)")))
        .select(
            "doc_id",
            "label",
            "block",
            least("block", other_block).alias("block_a"),
            greatest("block", other_block).alias("block_b"),
        )
    )


def _connect(tile: pa.Table, matcher: Matcher) -> pa.Table:
    """Return a spanning forest of the links between two blocks, or within a single block."""
    ids, anchors, block = (
        tile[name].to_numpy() for name in ("doc_id", "anchor", "block")
    )
    labels = tile["label"].to_numpy().copy()
    block_a = tile["block_a"][0].as_py()
    block_b = tile["block_b"][0].as_py()
    right_rows = np.flatnonzero(block == block_b)
    links = []
    for row in np.flatnonzero(block == block_a).tolist():
        others = right_rows[right_rows > row] if block_a == block_b else right_rows
        for other in matcher.candidates(
            row, others[labels[others] != labels[row]]
        ).tolist():
            if labels[other] != labels[row] and matcher.confirms(row, other):
                labels[labels == labels[other]] = labels[row]
                links.append((row, other))
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table([ids[a], ids[b], anchors[b]], schema=_LINKS_SCHEMA)
