"""Model training helpers with fallbacks for data that is too small or too uniform to fit."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from fleetpulse.sources.workspace import materialize


def predict_probability(
    labelled_df: DataFrame,
    scoring_df: DataFrame,
    output_col: str,
    regularization: float,
) -> DataFrame:
    """Add ``output_col`` to ``scoring_df``: the probability that ``label`` is 1 given ``features``.

    Fits a logistic regression on ``labelled_df``. If either class is missing from it, every row
    gets its Laplace-smoothed positive rate instead.
    """
    train_df = materialize(labelled_df.select("features", "label"), "examples")
    n_rows, n_positive = train_df.agg(count("*"), count_if(col("label") == 1)).first()
    if n_positive in (0, n_rows):
        return scoring_df.withColumn(output_col, lit((n_positive + 1) / (n_rows + 2)))
    model = LogisticRegression(
        regParam=regularization, maxIter=30, tol=1e-4, probabilityCol="_probabilities"
    ).fit(train_df)
    # Partial sums are merged in nondeterministic order, so round off the floating-point noise.
    probability = F.round(vector_to_array(col("_probabilities"))[1], 6)
    return model.transform(scoring_df).select(
        *scoring_df.columns, probability.alias(output_col)
    )


def fit_best_kmeans(df: DataFrame, k: int, attempts: int) -> KMeansModel | None:
    """Fit several k-means models on ``features`` in parallel and return the lowest-cost one.

    Returns None if there are fewer than two distinct points.
    """
    train_df = materialize(df.select("features"), "points")
    if len(train_df.distinct().take(2)) < 2:
        return None

    @inheritable_thread_target(df.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, tol=1e-3).fit(train_df)

    with ThreadPoolExecutor(attempts) as pool:
        return min(
            pool.map(fit, range(attempts)), key=lambda model: model.summary.trainingCost
        )
