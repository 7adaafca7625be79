"""Single and batch lookups that filter, sort and limit the activity table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from fleetpulse.functions.status import newest_first
from fleetpulse.functions.text import contains_term
from fleetpulse.scale.matching import match_terms
from fleetpulse.scale.ranking import PARTIAL_TOP_K, top_k
from fleetpulse.scale.skew import join_dimension, with_accurate_size
from fleetpulse.schemas import ACTIVITY_COLUMNS, REGISTRY_COLUMNS
from fleetpulse.sources.workspace import materialize

FILTER_COLUMNS = ("device_id", "device_model", "location", "status")

# Timestamp in epoch microseconds. Null maps to the lowest value that can be safely negated.
_MICROS = f"coalesce(unix_micros(timestamp), {1 - 2**63})"


def filter_equals(rows: DataFrame, column: str, value: object) -> DataFrame:
    """Return rows where ``column`` equals ``value`` (case-sensitive)."""
    return rows.filter(col(column) == lit(value))


def filter_like(
    rows: DataFrame, column: str, term: str, ignore_case: bool = False
) -> DataFrame:
    """Return rows where ``column`` contains ``term``, treating ``%`` and ``_`` as wildcards."""
    return rows.filter(contains_term(col(column), lit(term), ignore_case))


def sort_by(
    rows: DataFrame,
    column: str | None,
    descending: bool = True,
    tiebreakers: Sequence[Column] = (),
) -> DataFrame:
    """Sort by ``column`` with nulls lowest, then ``tiebreakers``. An unknown column is ignored."""
    direction = desc_nulls_last if descending else asc_nulls_first
    sort_cols = (
        [direction(column), *tiebreakers] if column in rows.columns else tiebreakers
    )
    return rows.orderBy(*sort_cols) if sort_cols else rows


def limit_rows(rows: DataFrame, n: int | None) -> DataFrame:
    """Return the first ``n`` rows, or all rows if ``n`` is None or less than 1."""
    return rows if n is None or n < 1 else rows.limit(n)


def top_k_recent(activity: DataFrame, k: int, per: str | None = None) -> DataFrame:
    """Return the latest ``k`` rows overall, or for each ``per`` group with a ``hit_rank``."""
    if per is None:
        return activity.orderBy(*newest_first()).limit(k)
    return top_k(activity, per, newest_first(), k, "hit_rank")


def lookup(
    activity: DataFrame,
    column: str | None = None,
    value: object = None,
    like: bool = False,
    order_by: str | None = None,
    descending: bool = True,
    limit: int | None = None,
) -> DataFrame:
    """Run a single lookup. The filter is skipped if ``column`` or ``value`` is empty.

    Ties are ordered newest first. Rows are left unsorted if there is no sort column or limit.
    """
    if column and value:
        activity = (filter_like if like else filter_equals)(activity, column, value)
    tiebreakers = (
        newest_first() if order_by in activity.columns or (limit or 0) >= 1 else []
    )
    return limit_rows(sort_by(activity, order_by, descending, tiebreakers), limit)


def model_search(
    logs: DataFrame, registry: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """For each term, return all activity of devices whose model contains it, ignoring case.

    ``exact_case`` flags rows that also match case-sensitively. Terms are matched against the
    registry to avoid evaluating patterns on every log row.
    """
    model, term = col("device_model"), col("term")
    devices = (
        registry.withColumn(
            "term", explode(lit(sorted(set(terms))).cast("array<string>"))
        )
        .filter(contains_term(model, term, ignore_case=True))
        .withColumn("exact_case", contains_term(model, term))
    )
    joined = join_dimension(
        logs.select("device_id", "timestamp", "status"), devices, ["device_id"]
    )
    return joined.select("term", "exact_case", *ACTIVITY_COLUMNS)


def lookup_batch(
    rows: DataFrame, requests: DataFrame, registry: DataFrame | None = None
) -> DataFrame:
    """Run a batch of lookups with a scan count that is independent of the batch size.

    ``rows`` holds activity rows, or raw logs if ``registry`` is given. Each request row holds the
    arguments of ``lookup``; a filter on a column outside ``FILTER_COLUMNS`` matches nothing.
    Requests that differ only in their limit share one search.

    A series is a group of rows with the same ``FILTER_COLUMNS`` values. The first scan finds the
    series, against which filters are resolved. The second fetches their rows, sorting only those
    that could fall within a limit. A third detects hot series if there are too many to broadcast.
    """
    requests = _normalize_requests(requests)
    limit = col("row_limit")
    max_small_limit = F.max(when(limit <= PARTIAL_TOP_K, limit))
    small_k, max_k = (
        value or 0 for value in requests.agg(max_small_limit, F.max(limit)).first()
    )
    keys = FILTER_COLUMNS if registry is None else ("device_id", "status")
    series = rows.groupBy(*keys).agg(
        expr(f"min({_MICROS}) AS oldest"), expr(f"max({_MICROS}) AS newest")
    )
    if registry is not None:
        series = series.join(registry.select(*REGISTRY_COLUMNS), "device_id")
    matched_series = _select_series(materialize(series, "series"), requests)
    pruned_series = materialize(_prune_series_by_limit(matched_series), "wanted-series")
    columns = ["lookup_id", *ACTIVITY_COLUMNS]
    candidates = (
        _join_series_rows(rows.select(*keys, "timestamp"), pruned_series, keys)
        .withColumn("time_key", expr(f"nvl2(depth, time_sign * {_MICROS}, NULL)"))
        .filter("(time_key > worst_time_key) IS NOT TRUE")
        .select(*columns, "search", "depth", "rising", "falling", "time_key")
        .transform(materialize, "fetched")
    )

    def apply_limits(depth_filter: str, k: int) -> DataFrame:
        ranked = top_k(
            candidates.filter(depth_filter), "search", _search_order(), k, "position"
        )
        per_request = (
            ranked.filter("position <= depth")
            .drop("lookup_id")
            .join(requests, "search")
        )
        return per_request.filter("position <= row_limit").select(*columns)

    results = candidates.filter("depth IS NULL").select(*columns)
    if small_k:
        results = results.union(apply_limits(f"depth <= {small_k}", small_k))
    if max_k > small_k:
        results = results.union(apply_limits(f"depth > {small_k}", max_k))
    return results


def _normalize_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults and add the ``search`` key that identifies each request's search.

    A missing filter becomes a filter on an empty placeholder field that matches every row. Requests
    without a limit get their own search, since they have no ranking to share. So at most twelve of
    the searches that join to every series have a limit, and the rest return every row they read.
    """
    has_filter = "condition_col <> '' AND condition_val <> ''"
    normalized = requests.selectExpr(
        "lookup_id",
        f"if({has_filter}, condition_col, '') AS field",
        f"if({has_filter}, condition_val, '') AS value",
        f"({has_filter} AND like_match) IS TRUE AS wildcards",
        f"if(order_by_col IN {ACTIVITY_COLUMNS}, order_by_col, '') AS sort",
        "order_desc IS NOT FALSE AS descending",
        "if(row_limit >= 1, row_limit, NULL) AS row_limit",
    )
    id_if_unlimited = "if(row_limit IS NULL, lookup_id, NULL)"
    search_json = (
        f"to_json(struct(field, value, wildcards, sort, descending, {id_if_unlimited}))"
    )
    return normalized.withColumn("search", expr(f"unhex(sha2({search_json}, 256))"))


def _select_series(series: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each search to the series that match its filter.

    ``depth`` is the search's maximum limit. ``rising``, ``falling`` and ``time_key`` are the sort
    keys of the series' top-ranked row, normalized so that one ordering works for every search.
    """
    searches = requests.groupBy(
        "search", "field", "value", "wildcards", "sort", "descending"
    ).agg(F.min("lookup_id").alias("lookup_id"), F.max("row_limit").alias("depth"))
    fields = ", ".join(f"'{name}', {name}" for name in FILTER_COLUMNS)
    by_field = series.selectExpr(
        "*", f"explode(map('', '', {fields})) AS (field, value)"
    )

    # Expand each pattern to its matching values so that all filters can use an equi-join.
    patterns = searches.filter("wildcards").withColumnRenamed("value", "pattern")
    matched = match_terms(patterns, "pattern", by_field, "value", within=["field"])
    resolved = matched.join(patterns, ["field", "pattern"]).drop("pattern")
    equalities = with_accurate_size(
        searches.filter("NOT wildcards").unionByName(resolved), "equalities"
    )

    sort_key = (
        "CASE sort "
        + " ".join(f"WHEN '{name}' THEN {name}" for name in FILTER_COLUMNS)
        + " END"
    )
    return join_dimension(by_field, equalities, ["field", "value"]).selectExpr(
        "search",
        "lookup_id",
        "depth",
        *FILTER_COLUMNS,
        f"if(descending, NULL, {sort_key}) AS rising",
        f"if(descending, {sort_key}, NULL) AS falling",
        "if(sort = 'timestamp' AND NOT descending, 1, -1) AS time_sign",
        "least(time_sign * oldest, time_sign * newest) AS time_key",
    )


def _join_series_rows(
    rows: DataFrame, selected_series: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``rows`` to the selected series on a hashed join key, which is fast and never null."""
    series_key = struct(*keys)
    join_key = xxhash64(*keys)
    keyed = selected_series.withColumns({"key": join_key, "series": series_key}).drop(
        *keys
    )
    joined = join_dimension(rows.withColumn("key", join_key), keyed, ["key"])
    return joined.filter(series_key == col("series"))


def _search_order() -> list[Column | str]:
    return [
        "rising",
        desc("falling"),
        "time_key",
        "device_id",
        asc_nulls_last("status"),
    ]


def _prune_series_by_limit(series: DataFrame) -> DataFrame:
    """Keep only the top n series for each search with a small limit n.

    Their top rows already fill the limit, so rows ranked after the nth can be skipped. For series
    that tie with the nth on the sort column, ``worst_time_key`` holds the time cutoff.
    """
    has_small_limit = f"depth <= {PARTIAL_TOP_K}"
    ranked = top_k(
        series.filter(has_small_limit),
        "search",
        _search_order(),
        PARTIAL_TOP_K,
        "position",
    )
    tie_window = Window.partitionBy("search", "rising", "falling")
    top_series = ranked.filter("position <= depth").withColumn(
        "worst_time_key",
        F.max(expr("if(position = depth, time_key, NULL)")).over(tie_window),
    )
    return top_series.unionByName(
        series.filter(f"({has_small_limit}) IS NOT TRUE"), allowMissingColumns=True
    )
