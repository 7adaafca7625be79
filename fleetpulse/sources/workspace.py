"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.session import TIMESTAMP_STATS_CONF, is_local, overriding

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetpulse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a uniquely named directory on shared storage.

    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit without one.
    """
    path = f"{get_shared_dir(spark)}/fleetpulse-{label}-{uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    if scope := _scope.get():
        scope.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this context on exit. Long-running jobs need this."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def enable_timestamp_stats(rows: DataFrame) -> AbstractContextManager[None]:
    """Temporarily enable Parquet timestamp min/max statistics in the session that owns ``rows``."""
    return overriding(rows.sparkSession, TIMESTAMP_STATS_CONF)


def limit_split_size(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap input file splits at ``max_bytes``."""
    current = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return overriding(
        spark, {"spark.sql.files.maxPartitionBytes": str(min(current, max_bytes))}
    )


def limit_join_partition_size(
    rows: DataFrame, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily give joins in ``rows`` at least one shuffle partition per ``max_bytes`` of input.

    If all partitions on one side fit the limit, AQE uses a shuffled hash join, avoiding a sort.
    """
    spark = rows.sparkSession
    conf = spark._jsparkSession.sessionState().conf()
    size_key = (
        spark._jvm.org.apache.spark.sql.internal.SQLConf.ADVISORY_PARTITION_SIZE_IN_BYTES()
    )
    target_bytes = min(conf.getConf(size_key), max_bytes)
    n_partitions = max(
        conf.numShufflePartitions(), -(-_get_input_bytes(rows) // max_bytes)
    )
    settings = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": str(target_bytes),
    }
    return overriding(spark, settings)


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Like ``checkpoint()``, this truncates the lineage. It also gives the optimizer accurate size
    statistics and allows column pruning downstream.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    with enable_timestamp_stats(rows):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the input files for ``rows``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = map(leaves.apply, range(leaves.size()))
    return sum(
        scan.relation().sizeInBytes() for scan in scans if _is_file_relation(scan)
    )


def _is_file_relation(leaf) -> bool:
    is_relation = leaf.nodeName() == "LogicalRelation"
    return (
        is_relation and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )
