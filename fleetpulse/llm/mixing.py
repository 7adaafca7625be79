"""Temperature mixing: sample documents to flatten the token distribution across sources.

A source with a share ``p`` of the tokens is weighted ``p ** exponent``. The exponent is found by
bisection, stopping where the weights reach a target entropy or a source would exceed the epoch
limit. Each source is then split into blocks, which are reshuffled every epoch and read until the
source's token quota is reached.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from fleetpulse.llm.staging import materialize, stored
from fleetpulse.llm.vocabularies import MODEL_VOCABULARY, count_tokens
from fleetpulse.scale.skew import join_dimension

_BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for temperature sampling.

    ``entropy_bits`` is the target entropy of the source weights. If unset, ``flatten`` interpolates
    the target between the corpus's own entropy and that of uniform weights. ``budget`` is the
    number of tokens to sample and defaults to the corpus size. No source is read more than
    ``max_epochs`` times: the entropy target is relaxed first, and then the budget is reduced.
    """

    entropy_bits: float | None = None
    flatten: float = 0.75
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 1 << 14
    seed: int = 0


class Temperature(NamedTuple):
    """Sampling parameters: a source of ``n`` tokens has weight ``n ** exponent / normaliser``."""

    exponent: float
    normaliser: float
    budget: int


def solve_temperature(
    sizes: np.ndarray, n_sources: np.ndarray, recipe: MixtureConfig
) -> Temperature:
    """Solve for the exponent in [0, 1], given ``n_sources[i]`` sources of ``sizes[i]`` tokens."""
    if len(sizes) == 0:
        return Temperature(1.0, 1.0, 0)
    total = int(sizes @ n_sources)
    budget = min(
        total if recipe.budget is None else recipe.budget,
        int(total * recipe.max_epochs),
    )

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ n_sources)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log2(weights(exponent))) @ n_sources

    target_entropy = recipe.entropy_bits
    if target_entropy is None:
        target_entropy = entropy(1.0) + recipe.flatten * (entropy(0.0) - entropy(1.0))
    exponent = max(
        _bisect_threshold(lambda value: entropy(value) <= target_entropy),
        _bisect_threshold(
            lambda value: (budget * weights(value) / sizes).max() <= recipe.max_epochs
        ),
    )
    return Temperature(exponent, float(sizes**exponent @ n_sources), budget)


@stored
def draw_mixture(
    sized: DataFrame, recipe: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Sample ``sized`` (``doc_id``, ``source``, ``n_tokens``), returning one row per draw.

    Adds the ``exponent``, the source's ``weight`` and ``n_blocks``, the zero-based ``epoch``, the
    ``block``, and ``progress``: the fraction of the source's quota consumed so far. Reading in
    ``progress`` order preserves the weights throughout. Each source is within half a document of
    its quota.

    A null source forms its own group, a missing size counts as one token, and duplicate rows are
    sampled separately. Only the distinct source sizes are collected to the driver; a corpus of
    ``t`` tokens has fewer than ``sqrt(2 t)`` of them.
    """
    n_tokens = greatest(col("n_tokens").cast("long"), lit(1)).alias("n_tokens")
    source_key = xxhash64("source").alias("key")
    docs = materialize(sized.select("doc_id", "source", n_tokens, source_key), "sized")
    sources = materialize(
        docs.groupBy("key").agg(F.sum("n_tokens").alias("size")), "sources"
    )
    histogram = np.array(sorted(sources.groupBy("size").count().collect())).reshape(
        -1, 2
    )
    exponent, normaliser, budget = solve_temperature(*histogram.T, recipe)

    doc_hash = xxhash64("doc_id", lit(recipe.seed))
    docs_with_blocks = (
        join_dimension(docs, sources, ["key"])
        .withColumn("n_blocks", ceil(col("size") / recipe.block_tokens))
        .withColumn("block", pmod(doc_hash, "n_blocks"))
    )
    epoch_blocks = (
        docs_with_blocks.groupBy("key", "size", "n_blocks", "block")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("weight", F.pow("size", lit(exponent)) / normaliser)
        .withColumn("quota", F.round(col("weight") * budget).cast("long"))
        .filter("quota > 0")
        .withColumn("epoch", explode(expr("sequence(0, int((quota - 1) div size))")))
    )
    epoch_blocks = _with_tokens_used(
        materialize(epoch_blocks, "visits"), recipe.seed
    ).filter("used < quota")
    block_window = Window.partitionBy("key", "block").orderBy(
        doc_hash, "doc_id", "n_tokens"
    )
    return (
        docs_with_blocks.withColumn(
            "middle", _tokens_before(block_window) + col("n_tokens") / 2
        )
        .join(
            epoch_blocks.select("key", "block", "weight", "quota", "epoch", "used"),
            ["key", "block"],
        )
        .filter("used + middle <= quota")
        .select(
            *"doc_id source n_tokens".split(),
            lit(exponent).alias("exponent"),
            *"weight n_blocks epoch block".split(),
            expr("(used + middle) / quota AS progress"),
        )
    )


def mix_documents(
    docs: DataFrame,
    recipe: MixtureConfig = MixtureConfig(),
    vocabulary: str = MODEL_VOCABULARY,
) -> DataFrame:
    """Return each row of ``docs`` (``doc_id``, ``source``, ``text``) as often as it is sampled.

    Each row compares its own sort key with its source's last draw, which avoids joining the text
    to the draws. Copies keep their ``doc_id``. Rows with a duplicate or null id are distinguished
    by content, and identical rows are sampled equally often. All columns are preserved.
    """
    fingerprint = xxhash64("doc_id", "text")
    sized = count_tokens(
        docs.select(fingerprint.alias("doc_id"), "source", "text"), vocabulary
    )

    def build_sort_key(doc_id: Column, n_blocks: Column, epoch: Column) -> Column:
        doc_hash = xxhash64(doc_id, lit(recipe.seed))
        block_order = _epoch_block_order(
            pmod(doc_hash, n_blocks), n_blocks, epoch, recipe.seed
        )
        return array(epoch, *block_order, doc_hash)

    max_sort_key = F.max(
        build_sort_key(col("doc_id"), col("n_blocks"), col("epoch"))
    ).alias("last")
    source_key = xxhash64("source").alias("key")
    cutoffs = materialize(
        draw_mixture(sized, recipe).groupBy(source_key, "n_blocks").agg(max_sort_key),
        "ends",
    )
    last_epoch = col("last")[0].cast("int")
    in_last_epoch = build_sort_key(col("identity"), col("n_blocks"), last_epoch) <= col(
        "last"
    )
    copies = explode(array_repeat(lit(0), last_epoch + in_last_epoch.cast("int")))
    keyed_docs = docs.select(
        struct("*").alias("carried"), fingerprint.alias("identity"), source_key
    )
    return (
        join_dimension(keyed_docs, cutoffs, ["key"])
        .select("carried", copies)
        .select("carried.*")
    )


def _epoch_block_order(
    block: Column, n_blocks: Column, epoch: Column, seed: int
) -> tuple[Column, Column]:
    """Return a block's bucket (``leg``) for an epoch, and its sort key within that bucket."""
    block_hash = xxhash64(block, n_blocks, epoch, lit(seed))
    return pmod(block_hash, ceil(sqrt(n_blocks))), block_hash


def _with_tokens_used(epoch_blocks: DataFrame, seed: int) -> DataFrame:
    """Add ``used``, the source's tokens read before each block. Bucketing bounds window size."""
    bucket, block_hash = _epoch_block_order(
        col("block"), col("n_blocks"), col("epoch"), seed
    )
    epoch_blocks = epoch_blocks.withColumn("leg", bucket)
    keys = ["key", "epoch", "leg"]
    bucket_totals = epoch_blocks.groupBy(*keys).agg(F.sum("n_tokens").alias("n_tokens"))
    bucket_start = _tokens_before(Window.partitionBy("key", "epoch").orderBy("leg"))
    offset_in_bucket = _tokens_before(
        Window.partitionBy(*keys).orderBy(block_hash, "block")
    )
    joined = epoch_blocks.join(
        bucket_totals.select(*keys, bucket_start.alias("before_leg")), keys
    )
    return joined.withColumn(
        "used", expr("epoch * size + before_leg") + offset_in_bucket
    )


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] that satisfies a monotonic ``predicate``, else 1."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _tokens_before(window_spec: WindowSpec) -> Column:
    cumulative_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum("n_tokens").over(cumulative_window) - col("n_tokens")
