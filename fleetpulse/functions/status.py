"""Known device statuses, status count aggregates and observation ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    isnull,
    lit,
    struct,
    unix_micros,
)

ONLINE, OFFLINE, STANDBY = STATUSES = ("online", "offline", "standby")
COUNT_COLUMNS = (*(f"{status}_count" for status in STATUSES), "total_activity_count")

_NULL_TIMESTAMP_SORT_KEY = 2**63 - 1


def is_known_status() -> Column:
    """Check whether ``status`` exactly matches one of ``STATUSES``."""
    return col("status").isin(*STATUSES)


def status_counts() -> list[Column]:
    """Return the aggregates for ``COUNT_COLUMNS``. The total includes unrecognised statuses."""
    counts = [
        count_if(col("status") == status).alias(f"{status}_count")
        for status in STATUSES
    ]
    return [*counts, count("status").alias("total_activity_count")]


def summed_status_counts() -> list[Column]:
    """Return aggregates that roll up pre-aggregated ``COUNT_COLUMNS``."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def newest_first() -> list[Column]:
    """Return a newest-first sort order, with tie-breakers so that limits are deterministic."""
    return [
        desc_nulls_last("timestamp"),
        asc_nulls_last("device_id"),
        asc_nulls_last("status"),
    ]


def observation_struct(*extra_cols: str) -> Column:
    """Build a struct of ``status``, ``timestamp`` and ``extra_cols``; ``min`` picks the latest."""
    sort_key = coalesce(-unix_micros("timestamp"), lit(_NULL_TIMESTAMP_SORT_KEY))
    is_null_status = isnull("status")
    return struct(
        sort_key.alias("age"),
        is_null_status.alias("unknown"),
        "status",
        "timestamp",
        *extra_cols,
    )
