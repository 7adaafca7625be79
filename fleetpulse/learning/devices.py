"""Device behaviour models: offline risk prediction and clustering."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    try_divide,
)

from fleetpulse.functions.status import OFFLINE, STATUSES
from fleetpulse.functions.times import DAY, floor_divide, micros_between
from fleetpulse.learning.training import fit_best_kmeans, predict_probability
from fleetpulse.scale.skew import join_dimension, with_accurate_size
from fleetpulse.sources.workspace import materialize

# Prior weight, in device-days, for smoothing a device model's failure rate towards the fleet rate.
_PRIOR_DAYS = 100


def predict_offline_risk(
    logs: DataFrame, registry: DataFrame, days: int = 7, backtest: bool = False
) -> DataFrame:
    """Predict each device's ``risk`` of reporting ``offline`` within ``days`` after a cutoff.

    Only rows received up to the cutoff are used: training features come from history that ends
    ``days`` earlier, and labels from the remaining period. The cutoff is the end of the feed.
    ``backtest`` moves it back by ``days`` and adds the actual outcome as ``went_offline``.
    """
    cutoff = days if backtest else 0
    max_received_at = logs.agg(F.max("received_at")).scalar()
    device_days = (
        logs.withColumn(
            "age", floor_divide(micros_between("received_at", max_received_at), DAY)
        )
        .groupBy("device_id", "age")
        .agg(count_if(col("status") == OFFLINE).alias("n_offline"))
    )
    histories = _build_device_histories(
        device_days, [cutoff, cutoff + days], days
    ).join(registry, "device_id")
    features_df = _with_features(materialize(histories, "histories"))
    is_current = col("cutoff") == cutoff
    train_df = features_df.filter(~is_current).withColumn(
        "label", col("went_offline").cast("int")
    )
    scored = predict_probability(
        train_df, features_df.filter(is_current), "risk", regularization=0.5
    )
    outcome_cols = ["went_offline"] if backtest else []
    return scored.select("device_id", "past_offline", *outcome_cols, "risk")


def cluster_devices_by_behaviour(
    logs: DataFrame, registry: DataFrame, k: int = 4
) -> DataFrame:
    """Cluster devices by status shares using k-means. Cluster 0 has the highest online share."""
    share_cols = [f"{status}_share" for status in STATUSES]
    share_exprs = (
        try_divide(count_if(col("status") == status), count("*")).alias(name)
        for status, name in zip(STATUSES, share_cols)
    )
    status_shares = (
        logs.filter("status IS NOT NULL").groupBy("device_id").agg(*share_exprs)
    )
    devices = materialize(
        status_shares.join(registry, "device_id", "left_semi"), "mixes"
    )
    features_df = devices.withColumn("features", array_to_vector(array(*share_cols)))
    model = fit_best_kmeans(features_df, k, attempts=3)
    if model is None:
        return devices.withColumn("cluster_id", lit(0))
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = lit(
        [sorted(centroids, reverse=True).index(centroid) for centroid in centroids]
    )
    return model.transform(features_df).select(
        *devices.columns, cluster_ids[col("prediction")].alias("cluster_id")
    )


def _build_device_histories(
    device_days: DataFrame, cutoffs: list[int], days: int
) -> DataFrame:
    """Aggregate each device's history as of each cutoff, in whole days before the feed ends."""
    aggregations = {
        "past_offline": "sum(n_offline) FILTER (WHERE back >= 0)",
        "offline_days": "count_if(back >= 0 AND n_offline > 0)",
        "known_days": "max(back) + 1",
        "quiet_days": "min(back) FILTER (WHERE back >= 0)",
        "went_offline": f"bool_or(back BETWEEN {-days} AND -1 AND n_offline > 0)",
    }
    return (
        device_days.withColumn("cutoff", explode(lit(cutoffs)))
        .withColumn("back", expr("age - cutoff"))
        .groupBy("device_id", "cutoff")
        .agg(
            *(expr(expression).alias(name) for name, expression in aggregations.items())
        )
        .filter("known_days > 0")
    )


def _with_features(histories: DataFrame) -> DataFrame:
    """Add rate-based ``features``, which stay comparable on the shorter training history.

    The device model's rate is leave-one-out: it excludes the device itself. For a rare model it
    would otherwise just duplicate the device's own rate.
    """
    model_totals = histories.groupBy("cutoff", "device_model").agg(
        F.sum("offline_days").alias("model_offline"),
        F.sum("known_days").alias("model_known"),
    )
    fleet_rates = histories.groupBy("cutoff").agg(
        expr("sum(offline_days) / sum(known_days) AS prior")
    )
    feature_exprs = (
        "offline_days / known_days",
        "log1p(past_offline / known_days)",
        "least(quiet_days, 3)",
        f"sqrt((model_offline - offline_days + {_PRIOR_DAYS} * prior) "
        f"/ (model_known - known_days + {_PRIOR_DAYS}))",
    )
    return (
        join_dimension(
            histories,
            with_accurate_size(model_totals, "models"),
            ["cutoff", "device_model"],
        )
        # Safe to broadcast: only two rows, one per cutoff.
        .join(broadcast(fleet_rates), "cutoff").withColumn(
            "features", array_to_vector(array(*map(expr, feature_exprs)))
        )
    )
