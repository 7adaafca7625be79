"""Hot key detection and skew-aware joins.

Which keys are classified as hot affects only the partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from fleetpulse.functions.arrays import count_less_than
from fleetpulse.scale.sketches import commonest, split_points_sketch, compute_sketches
from fleetpulse.session import get_parallelism
from fleetpulse.sources.workspace import materialize

HOT_KEY_MIN_ROWS = "spark.fleetpulse.hotKey.minRows"
DEFAULT_HOT_KEY_MIN_ROWS = 10_000
MAX_HOT_KEYS = 1000

# Salts and slices are hashed to tasks. With one per task, some tasks would get three, others none.
_SLICES_PER_TASK = 8
_MAX_SLICES = 16_384

# Approximate size of a narrow row in a join's hash table.
_BYTES_PER_ENTRY = 100


class HotKeys(NamedTuple):
    """The result of hot key detection.

    The SQL ``predicate`` is true for rows with a hot key and false for all others. ``cuts`` are
    split points that divide all rows into slices much smaller than an average partition.
    """

    predicate: str
    cuts: Sequence[int]

    @property
    def condition(self) -> Column:
        return expr(self.predicate)

    def slice_of(self, position: Column) -> Column:
        """Return the slice index: the number of split points less than ``position``."""
        return count_less_than(self.cuts, position)


NO_HOT_KEYS = HotKeys("false", ())


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], position: Column | None = None
) -> HotKeys | None:
    """Return the keys with over half the average rows per task, or None if there are none.

    Null is treated as a key. Split points are computed only if a bigint ``position`` is given. Runs
    one job over those columns and collects at most ``MAX_HOT_KEYS`` hashes plus the split points.
    """
    spark = df.sparkSession
    max_keys = min(2 * get_parallelism(spark), MAX_HOT_KEYS)
    dtypes = dict(df.dtypes)
    # Cast so the other side of a join produces the same hash even if its key is a wider type.
    key_hash_sql = (
        f"xxhash64({', '.join(f'try_cast(`{key}` AS {dtypes[key]})' for key in keys)})"
    )
    columns = [expr(key_hash_sql).alias("key")]
    sketches = [commonest("key", max_keys)]
    if position is not None:
        columns.append(position.alias("position"))
        sketches.append(split_points_sketch("position", _get_num_slices(spark)))
    stats = compute_sketches(df.select(*columns), *sketches).first().asDict()

    min_rows = int(spark.conf.get(HOT_KEY_MIN_ROWS, str(DEFAULT_HOT_KEY_MIN_ROWS)))
    threshold = max(stats["total"] / max_keys, min_rows)
    hot_hashes = ", ".join(
        f"{item}L" for item, count in stats["commonest"] if count >= threshold
    )
    return (
        HotKeys(f"{key_hash_sql} IN ({hot_hashes})", stats.get("cuts", []))
        if hot_hashes
        else None
    )


def split_hot_keys(
    df: DataFrame,
    key: str,
    regular_fn: Callable[[DataFrame], DataFrame],
    hot_fn: Callable[[DataFrame, HotKeys], DataFrame],
    position: Column | None = None,
) -> DataFrame:
    """Apply ``hot_fn`` to rows with a hot key and the cheaper ``regular_fn`` to all others.

    ``df`` is scanned several times, so it should be read directly from storage.
    """
    hot_keys = find_hot_keys(df, [key], position)
    if hot_keys is None:
        return regular_fn(df)
    return regular_fn(df.filter(~hot_keys.condition)).unionByName(
        hot_fn(df.filter(hot_keys.condition), hot_keys)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= _get_broadcast_threshold(df)


def fits_broadcast_in_memory(df: DataFrame) -> bool:
    """Return whether a narrow ``df`` is also within the broadcast threshold in memory.

    Counts the rows, as Spark estimates from file sizes and a key may take a byte or two in Parquet.
    """
    return fits_broadcast(
        df
    ) and df.count() * _BYTES_PER_ENTRY <= _get_broadcast_threshold(df)


def fits_hash_table(df: DataFrame, max_bytes: int) -> bool:
    """Return whether a partition of narrow, distinct rows fits a hash table of ``max_bytes``."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.count() * _BYTES_PER_ENTRY <= n_partitions * max_bytes


def with_accurate_size(df: DataFrame, label: str) -> DataFrame:
    """Return ``df`` with a reliable size estimate.

    Spark estimates an aggregate to be as large as its input, so a tiny one is never broadcast.
    Unless the estimate is already small, ``df`` is materialized so its file sizes are used instead.
    """
    return df if fits_broadcast(df) else materialize(df, label)


def prefilter_by_keys(df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to the keys of ``filter_df`` if they can be broadcast, else return ``df``."""
    keys_df = filter_df.select(key).distinct()
    return (
        df.join(broadcast(keys_df), key, "left_semi") if fits_broadcast(keys_df) else df
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | HotKeys | None = None,
    may_broadcast: bool = True,
    hashed: bool = False,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``dimension`` with few rows per key.

    A dimension that passes the size check is broadcast. Otherwise both sides are shuffled: fact
    rows with hot keys are salted across all tasks, and only their dimension rows are replicated.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``facts`` is expensive to
    compute, pass ``key_source``: a cheaper DataFrame with the same hot keys, or the keys
    themselves. If ``may_broadcast`` is false, both sides are shuffled regardless of estimated
    size, using a sort-merge join, or a shuffle hash join if ``hashed`` is true.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Cannot keep unmatched dimension rows in a {how!r} join")
    keys = list(keys)
    if not may_broadcast:
        dimension = dimension.hint("shuffle_hash" if hashed else "merge")
    elif fits_broadcast(dimension):
        return facts.join(broadcast(dimension), keys, how)
    hot_keys = facts if key_source is None else key_source
    if isinstance(hot_keys, DataFrame):
        # A stream cannot be counted up front; adaptive execution splits its skewed partitions.
        hot_keys = None if hot_keys.isStreaming else find_hot_keys(hot_keys, keys)
    if hot_keys in (None, NO_HOT_KEYS):
        return facts.join(dimension, keys, how)

    # The salt must be deterministic across task retries, which rules out random numbers. Including
    # the partition ID spreads even exact duplicates.
    n_salts = _get_num_slices(facts.sparkSession)
    hash_cols = [
        name for name, dtype in facts.dtypes if dtype in ("int", "bigint", "timestamp")
    ]
    salt = pmod(F.hash(spark_partition_id(), *hash_cols), lit(n_salts))
    dimension_salts = sequence(
        lit(0), when(hot_keys.condition, n_salts - 1).otherwise(0)
    )
    return (
        facts.withColumn("_salt", when(hot_keys.condition, salt).otherwise(0))
        .join(
            dimension.withColumn("_salt", explode(dimension_salts)),
            [*keys, "_salt"],
            how,
        )
        .drop("_salt")
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df._jdf.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()


def _get_num_slices(spark: SparkSession) -> int:
    return min(_SLICES_PER_TASK * get_parallelism(spark), _MAX_SLICES)
