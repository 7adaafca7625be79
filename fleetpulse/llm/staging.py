"""Intermediate tables for jobs whose shuffles are as large as the corpus."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from fleetpulse.session import overriding
from fleetpulse.sources.workspace import create_scratch_dir, scratch_scope

_SETTINGS = {
    # Once a table is on shared storage, nothing reads the shuffles that made it.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The default is sized for short rows, and would hold tens of megabytes of text in each worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once into shared scratch space, where no lost executor can take them."""
    return _write(rows, create_scratch_dir(rows.sparkSession, label))


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a step store its result, and free the tables that it stored on the way."""

    @wraps(step)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_dir(rows.sparkSession, step.__name__.strip("_"))
        with scratch_scope():
            return _write(step(rows, *args, **kwargs), folder)

    return run


def _write(rows: DataFrame, folder: str) -> DataFrame:
    spark, path = rows.sparkSession, f"{folder}/rows"
    with overriding(spark, _SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
