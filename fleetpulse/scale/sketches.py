"""Approximate aggregations using fixed-size, per-task sketches to avoid shuffling input rows."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    spark_partition_id,
)

from fleetpulse.session import get_parallelism

# KLL sketch size. Keeps the rank error of an estimated quantile well under 0.1%.
QUANTILE_SKETCH_SIZE = 4096

# These limit the input size of a task that merges sketches.
_MAX_SKETCHES = 4096
_MAX_CUT_SKETCH_SIZE = 16_384


class Sketch(NamedTuple):
    """SQL expressions to build the sketch ``name``, merge partial sketches, and read the result."""

    name: str
    build: str
    merge: str
    read: str


def compute_sketches(df: DataFrame, *sketches: Sketch) -> DataFrame:
    """Return one row with the exact row count ``total`` and each sketch's result, in one pass.

    The scan uses the whole cluster. Above ``_MAX_SKETCHES`` tasks, sketches merge in two stages.
    """
    n_tasks = get_parallelism(df.sparkSession)
    coalesced_df = df.coalesce(n_tasks)
    build_exprs = [
        count("*").alias("total"),
        *(expr(sketch.build).alias(sketch.name) for sketch in sketches),
    ]
    if n_tasks <= _MAX_SKETCHES:
        merged_df = coalesced_df.agg(*build_exprs)
    else:
        partial_df = coalesced_df.groupBy(spark_partition_id() % isqrt(n_tasks)).agg(
            *build_exprs
        )
        merge_exprs = (expr(sketch.merge).alias(sketch.name) for sketch in sketches)
        # Add a row of empty sketches so the merge has input even when df is empty.
        partial_df = partial_df.select(partial_df.columns[1:]).union(
            df.limit(0).agg(*build_exprs)
        )
        merged_df = partial_df.agg(F.sum("total").alias("total"), *merge_exprs)
    return merged_df.select(
        "total", *(expr(sketch.read).alias(sketch.name) for sketch in sketches)
    )


def commonest(column: str, k: int) -> Sketch:
    """Define a sketch yielding up to ``k`` (``item``, ``count``) structs, most frequent first.

    The error in each count is less than the number of rows divided by ``2 * k``.
    """
    return Sketch(
        "commonest",
        f"approx_top_k_accumulate({column}, {8 * k})",
        "approx_top_k_combine(commonest)",
        f"approx_top_k_estimate(commonest, {k})",
    )


def split_points_sketch(column: str, n_buckets: int) -> Sketch:
    """Define a sketch of ascending split points dividing a bigint column into similar-sized buckets."""
    sketch_size = min(max(8 * n_buckets, 200), _MAX_CUT_SKETCH_SIZE)
    ranks_sql = ", ".join(f"{bucket / n_buckets}D" for bucket in range(1, n_buckets))
    quantiles_sql = f"kll_sketch_get_quantile_bigint(cuts, array({ranks_sql}))"
    return Sketch(
        "cuts",
        f"kll_sketch_agg_bigint({column}, {sketch_size})",
        f"kll_merge_agg_bigint(cuts, {sketch_size})",
        f"if(kll_sketch_get_n_bigint(cuts) = 0, array(), {quantiles_sql})",
    )


def quantile_rollup(
    df: DataFrame, key: str, seconds: Column, percentiles: Sequence[int], count_col: str
) -> DataFrame:
    """Return exact counts and ``pNN_seconds`` estimates per ``key``, plus a null-key total row."""
    # Every input split has a sketch for a hot key, so those are merged in two stages.
    salted_df = df.select(
        key, seconds.alias("seconds"), expr("spark_partition_id() % 64 AS salt")
    )
    partial_df = salted_df.groupBy(key, "salt").agg(
        count("*").alias(count_col),
        kll_sketch_agg_double("seconds", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged_df = partial_df.rollup(key).agg(
        F.sum(count_col).alias(count_col),
        kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = (
        expr(
            f"kll_sketch_get_quantile_double(sketch, {percentile / 100}D) AS p{percentile}_seconds"
        )
        for percentile in percentiles
    )
    return merged_df.select(key, count_col, *quantiles)
