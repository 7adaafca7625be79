"""Sorting, row numbering and top-k without a window over an entire table or hot key."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from fleetpulse.scale.skew import HotKeys, split_hot_keys
from fleetpulse.sources.workspace import materialize

SortOrder = Sequence[Column | str]

# Up to this k, Spark keeps only k rows per group in each task before it shuffles.
PARTIAL_TOP_K = 1000

ROWS_PER_SORT = 1 << 19


def estimate_sort_partitions(df: DataFrame) -> int | None:
    """Return the number of partitions for sorting ``df``, or None if one is enough.

    By default Spark sizes partitions by compressed bytes, so one can get millions of similar rows.
    """
    n_partitions = -(-df.count() // ROWS_PER_SORT)
    return (
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism)
        if n_partitions > 1
        else None
    )


def balanced_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort globally into partitions of at most about ``ROWS_PER_SORT`` rows; counts ``df`` first.

    Ties, such as rows with a null timestamp, may span several partitions.
    """
    tagged_df = df.withColumn("_tie", spark_partition_id())
    if n_partitions := estimate_sort_partitions(df):
        tagged_df = tagged_df.repartitionByRange(n_partitions, *order_by, "_tie")
    return tagged_df.orderBy(*order_by, "_tie").drop("_tie")


def add_global_row_number(df: DataFrame, order_by: SortOrder, name: str) -> DataFrame:
    """Add column ``name`` with consecutive, 1-based row numbers ordered by ``order_by``.

    Each range partition numbers its own rows, and only one count per partition is collected to
    compute offsets. The sort is materialized because range boundaries vary between evaluations.
    """
    helper_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        balanced_sort(df, order_by).withColumns(helper_cols), "sorted"
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    start_rows = accumulate((n_rows for _, _, n_rows in partition_stats), initial=1)
    offsets = {
        index: start - min_id
        for (index, min_id, _), start in zip(partition_stats, start_rows)
    }
    n_partitions = max(offsets, default=0) + 1
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(n_partitions)
    )
    return sorted_df.withColumn(
        name, expr(f"_serial + array({offsets_sql})[_range]")
    ).drop(*helper_cols)


def rank_within_key(
    df: DataFrame, key: str, order_by: SortOrder, name: str
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each non-null ``key``."""

    def rank_by_window(regular_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
        return regular_df.withColumn(name, row_number.cast("long"))

    def rank_by_global_sort(hot_df: DataFrame, _: HotKeys) -> DataFrame:
        numbered_df = add_global_row_number(hot_df, [key, *order_by], name)
        # Safe to broadcast: one row per hot key, so at most MAX_HOT_KEYS rows.
        offsets_df = broadcast(
            numbered_df.groupBy(key).agg(F.min(name).alias("_first"))
        )
        row_number = col(name) - col("_first") + 1
        return (
            numbered_df.join(offsets_df, key)
            .withColumn(name, row_number)
            .drop("_first")
        )

    return split_hot_keys(
        materialize(df, "unranked"), key, rank_by_window, rank_by_global_sort
    )


def top_k(df: DataFrame, key: str, order_by: SortOrder, k: int, name: str) -> DataFrame:
    """Return the top ``k`` rows per ``key``, with their 1-based rank in column ``name``."""
    if k <= PARTIAL_TOP_K:
        ranked_df = df.withColumn(
            name, F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
        )
    else:
        ranked_df = rank_within_key(df, key, order_by, name)
    return ranked_df.filter(col(name) <= k).withColumn(name, col(name).cast("int"))
