"""Per-key time series operations that avoid processing a hot key's history in a single task.

Regular keys use a plain window. Hot keys are split at time quantiles into slices that are
processed independently, with one or two summary rows per slice carrying state across boundaries.
The number of slices scales with cluster size, not data size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    unix_micros,
    when,
)

from fleetpulse.scale.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    join_dimension,
    split_hot_keys,
)
from fleetpulse.sources.workspace import materialize

Aggregate = Callable[[str], Column]


def add_running_aggregate(
    df: DataFrame,
    key: str,
    time_col: str,
    value: Column,
    agg_fn: Aggregate,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the running aggregate of ``value`` per key, including the current row.

    ``agg_fn`` is ``sum``, ``min`` or ``max``. A key should have few rows per non-null timestamp.
    """
    values_df = materialize(df, "sequence").withColumn(output_col, value)
    return split_hot_keys(
        values_df,
        key,
        lambda regular_df: _add_cumulative(
            regular_df, [key], time_col, agg_fn, output_col
        ),
        lambda hot_df, hot_keys: _add_cumulative_by_slice(
            hot_df, hot_keys, key, time_col, agg_fn, output_col
        ),
        unix_micros(time_col),
    )


def count_overlapping_intervals(
    intervals_df: DataFrame, key: str, start: Column, end: Column
) -> DataFrame:
    """Count the active intervals per key at each timestamp ``at`` where one starts or ends.

    Intervals are half-open: ``[start, end)``. ``level`` is the active count, ``change`` is its
    delta from the previous timestamp, and ``n_starts`` counts the intervals starting at ``at``.
    """
    endpoints_df = intervals_df.select(
        key, posexplode(array(start, end)).alias("is_end", "at")
    )
    deltas_df = endpoints_df.groupBy(key, "at").agg(
        expr("sum(1 - 2 * is_end) AS change"), expr("count_if(is_end = 0) AS n_starts")
    )
    return add_running_aggregate(deltas_df, key, "at", col("change"), F.sum, "level")


def as_of_join(
    probes_df: DataFrame,
    history_df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    agg_fn: Aggregate,
) -> DataFrame:
    """Join each probe row to its key's ``min`` or ``max`` of ``value_col`` as of its timestamp.

    ``key`` and ``time_col`` must be non-null in both inputs. The time bound is inclusive, and a
    probe with no matching history gets null. The cost scales with the sum of the input sizes,
    not their product.
    """
    values_df = history_df.select(key, time_col, value_col, lit(False).alias("_probe"))
    events_df = probes_df.withColumn("_probe", lit(True)).unionByName(
        values_df, allowMissingColumns=True
    )

    def join_regular_keys(regular_df: DataFrame) -> DataFrame:
        cumulative_df = _add_cumulative(regular_df, [key], time_col, agg_fn, value_col)
        return cumulative_df.filter("_probe").select(*probes_df.columns, value_col)

    def join_hot_keys(hot_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        agg_exprs = agg_fn(value_col).alias(value_col), F.max("_probe").alias("_probe")
        aggregated_df = materialize(
            hot_df.groupBy(key, time_col).agg(*agg_exprs), "instants"
        )
        cumulative_df = _add_cumulative_by_slice(
            aggregated_df, hot_keys, key, time_col, agg_fn, value_col
        )
        lookup_df = cumulative_df.filter("_probe").select(key, time_col, value_col)
        return join_dimension(
            hot_df.filter("_probe").select(*probes_df.columns),
            lookup_df,
            [key, time_col],
        )

    return split_hot_keys(
        events_df, key, join_regular_keys, join_hot_keys, unix_micros(time_col)
    )


def smallest_k_as_of(
    probes_df: DataFrame,
    history_df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    k: int,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the ``k`` smallest values as of each distinct key and timestamp in ``probes_df``.

    ``value_col`` holds them as an ascending array, including duplicates. Inputs must be non-null.

    Both inputs are scanned once, plus once to detect hot keys unless ``hot_keys`` is provided.
    """
    probes_df = probes_df.select(key, time_col)
    values_df = history_df.select(key, time_col, value_col)
    position = unix_micros(time_col)
    hot_keys = (
        hot_keys
        or find_hot_keys(probes_df.union(values_df.drop(value_col)), [key], position)
        or NO_HOT_KEYS
    )
    distinct_probes_df = probes_df.distinct().withColumn("_probe", lit(True))
    window = Window.partitionBy(key, "_slice").orderBy(time_col, "_probe")
    sliced_df = (
        distinct_probes_df.unionByName(values_df, allowMissingColumns=True)
        .withColumn("_slice", when(hot_keys.condition, hot_keys.slice_of(position)))
        .withColumn(
            "_ends_slice", isnotnull("_slice") & lead(time_col).over(window).isNull()
        )
        .withColumn("_last", when(col("_ends_slice"), col(value_col)))
    )

    # Each pass takes the running minimum and forwards the larger of it and the current value,
    # so the next pass finds the next smallest value.
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    min_cols = [f"_least_{rank}" for rank in range(k)]
    for min_col in min_cols:
        larger_value = when(
            isnotnull(value_col) & isnotnull(min_col), greatest(value_col, min_col)
        )
        sliced_df = sliced_df.withColumn(
            min_col, F.min(value_col).over(preceding_window)
        ).withColumn(value_col, larger_value)
    slice_values = array_compact(array(*min_cols, "_last"))
    filtered_df = sliced_df.filter("_probe OR _ends_slice").withColumn(
        value_col, slice_values
    )
    smallest_df = materialize(filtered_df.drop(*min_cols, "_last"), "least")
    if hot_keys is NO_HOT_KEYS:
        return smallest_df.select(key, time_col, value_col)

    # The last row of a slice summarizes the whole slice, so later slices need only that row.
    preceding_df = _smallest_k_before_slices(
        smallest_df.filter("_ends_slice"), key, value_col, k
    )
    joined_df = smallest_df.filter("_probe").join(preceding_df, [key, "_slice"], "left")
    merged_values = F.slice(sort_array(concat(value_col, "_before")), 1, k)
    return joined_df.select(
        key, time_col, coalesce(merged_values, value_col).alias(value_col)
    )


def collapse_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return one row per run of consecutive equal values per key (gaps and islands).

    Rows with the same timestamp are deduplicated to the smallest value; neither may be null.
    Each run has ``started_at`` and ``last_at``, its first and last timestamps, and ``n_instants``.
    ``ended_at`` and ``next_value`` come from the next run, and are null for the last run.

    ``df`` is scanned once, plus once to detect hot keys unless ``hot_keys`` is provided.
    """
    df = df.select(key, time_col, value_col)
    hot_keys = (
        hot_keys or find_hot_keys(df, [key], unix_micros(time_col)) or NO_HOT_KEYS
    )
    if len(set(hot_keys.cuts)) < len(hot_keys.cuts):
        # Pre-aggregate, as one timestamp has more rows than a slice and cannot be split.
        df = df.groupBy(key, time_col).agg(F.min(value_col).alias(value_col))
    keys = [key, "_slice"]
    sliced_df = df.withColumn(
        "_slice", when(hot_keys.condition, hot_keys.slice_of(unix_micros(time_col)))
    )
    previous_time = lag(time_col).over(
        Window.partitionBy(*keys).orderBy(time_col, value_col)
    )
    deduped_df = sliced_df.withColumn(
        "_repeat", previous_time.eqNullSafe(col(time_col))
    ).filter("NOT _repeat")

    output_cols = [
        key,
        value_col,
        "started_at",
        "last_at",
        "n_instants",
        "ended_at",
        "next_value",
    ]
    typed_nulls = [
        lit(None).cast(df.schema[name].dataType) for name in (time_col, value_col)
    ]
    initial_runs_df = deduped_df.select(
        key, value_col, time_col, time_col, lit(1), *typed_nulls, "_slice"
    )
    runs_df = _merge_runs(initial_runs_df.toDF(*output_cols, "_slice"), keys, value_col)
    if hot_keys is not NO_HOT_KEYS:
        # Only a slice's first and last runs can cross a boundary, so only those are regrouped.
        regrouped_df = runs_df.withColumn(
            "_slice", when(~col("_at_edge"), col("_slice"))
        )
        runs_df = _merge_runs(regrouped_df, keys, value_col)
    return runs_df.select(*output_cols)


def add_slice_seed_rows(
    sliced_df: DataFrame, key: str, agg_fn: Aggregate, value_col: str
) -> DataFrame:
    """Add a seed row to each ``_slice`` whose ``value_col`` aggregates all preceding slices.

    Its other columns are null. A window that sorts it first continues from the preceding slices.
    """
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds_df = (
        sliced_df.groupBy(key, "_slice")
        .agg(agg_fn(value_col).alias(value_col))
        .withColumn(value_col, agg_fn(value_col).over(preceding_window))
    )
    return sliced_df.unionByName(seeds_df, allowMissingColumns=True)


def _smallest_k_before_slices(
    slices_df: DataFrame, key: str, value_col: str, k: int
) -> DataFrame:
    """For each ``_slice``, return the ``k`` smallest values of preceding slices as ``_before``."""
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    smallest_values = F.slice(
        sort_array(flatten(collect_list(value_col).over(preceding_window))), 1, k
    )
    return slices_df.select(key, "_slice", smallest_values.alias("_before"))


def _add_cumulative(
    df: DataFrame, keys: Sequence[str], time_col: str, agg_fn: Aggregate, value_col: str
) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy(asc_nulls_first(time_col))
    return df.withColumn(value_col, agg_fn(value_col).over(running_window))


def _add_cumulative_by_slice(
    df: DataFrame,
    hot_keys: HotKeys,
    key: str,
    time_col: str,
    agg_fn: Aggregate,
    value_col: str,
) -> DataFrame:
    sliced_df = df.withColumn("_slice", hot_keys.slice_of(unix_micros(time_col)))
    seeded_df = add_slice_seed_rows(sliced_df, key, agg_fn, value_col)
    cumulative_df = _add_cumulative(
        seeded_df, [key, "_slice"], time_col, agg_fn, value_col
    )
    return cumulative_df.filter(isnotnull(time_col)).drop("_slice")


def _merge_runs(runs_df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Merge adjacent runs of equal value by extending the last one back to the earliest start."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_ends_df = (
        runs_df.withColumns(
            {
                "next_value": coalesce("next_value", lead(value_col).over(window)),
                "_following": lead("started_at").over(window),
                "_earliest": F.min("started_at").over(running_window),
                "_seen": F.sum("n_instants").over(running_window),
            }
        )
        .filter(~col(value_col).eqNullSafe(col("next_value")))
        .withColumn("ended_at", coalesce("ended_at", "_following"))
    )
    run_start = lag("_following").over(window)
    return run_ends_df.withColumns(
        {
            "started_at": coalesce(run_start, "_earliest"),
            "n_instants": col("_seen") - lag("_seen", default=0).over(window),
            "_at_edge": run_start.isNull() | isnull("ended_at"),
        }
    ).drop("_following", "_earliest", "_seen")
