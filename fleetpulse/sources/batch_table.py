"""Parquet-backed tables with exactly-once batch commits."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from contextlib import closing
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from fleetpulse.sources.workspace import resolve_hadoop_path, enable_timestamp_stats

MANIFEST_FILE = "_files.json"

_FULL, _CHANGES = "full", "changes"


class _Commit(NamedTuple):
    number: str
    extent: str
    batch: str

    @property
    def folder(self) -> str:
        return "commit=" + "-".join(self)


class BatchLog:
    """A single-writer table with one commit directory per batch.

    A batch is committed once its directory has a ``_SUCCESS`` marker. Writes are idempotent: a
    committed batch is skipped, and a partial write is ignored and retried, so a job can be
    restarted at any point. Earlier commit directories are immutable.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str = "STRUCT<>"):
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema)
        file_system, marker_glob = resolve_hadoop_path(
            spark, f"{path}/commit=*/_SUCCESS"
        )
        success_markers = file_system.globStatus(marker_glob)
        dirs = (marker.getPath().getParent().getName() for marker in success_markers)
        self._commits = sorted(
            _Commit(*name.partition("=")[2].split("-", 2)) for name in dirs
        )
        self.batches = {commit.batch for commit in self._commits}

    def has(self, batch: int | str) -> bool:
        """Return whether ``batch`` has been committed."""
        return str(batch) in self.batches

    def current_paths(self) -> list[str]:
        """Return the files in the latest commit's manifest, or else the live commit directories."""
        manifest = self._listing()
        if manifest is None:
            return [f"{self.path}/{commit.folder}" for commit in self._live_commits()]
        return [f"{self.path}/{name}" for name, *_ in manifest]

    def _listing(self) -> list[list] | None:
        if not self._commits:
            return None
        latest = f"{self.path}/{self._commits[-1].folder}"
        file_system, manifest_path = resolve_hadoop_path(
            self.spark, f"{latest}/{MANIFEST_FILE}"
        )
        if not file_system.exists(manifest_path):
            return None
        with closing(file_system.open(manifest_path)) as stream:
            return json.loads(stream.readAllBytes())

    def _live_commits(self) -> list[_Commit]:
        snapshots = (
            index
            for index, commit in enumerate(self._commits)
            if commit.extent == _FULL
        )
        return self._commits[max(snapshots, default=0) :]

    def _empty(self) -> DataFrame:
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(1).select(*null_cols).limit(0)

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _commit(
        self,
        batch: int | str,
        write_fn: Callable[[str], None],
        commit_type: str = _CHANGES,
    ) -> None:
        """Commit ``batch`` if it is new. ``write_fn`` must write the data and success marker."""
        if not str(batch).replace("-", "").replace("_", "").encode().isalnum():
            raise ValueError(
                f"A batch name may hold A-Z, a-z, digits, - and _, not {batch!r}"
            )
        if self.has(batch):
            return
        version = int(self._commits[-1].number) + 1 if self._commits else 0
        commit = _Commit(f"{version:09d}", commit_type, str(batch))
        write_fn(f"{self.path}/{commit.folder}")
        self._commits.append(commit)
        self.batches.add(commit.batch)


class BatchTable(BatchLog):
    """An append-only output table, or a state table with one row per key for a bounded key set.

    Upserts are merge-on-read: only changed rows are written, and reads keep the latest row per
    key. A full snapshot is written every ``snapshot_every`` upserts to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        snapshot_every: int = 20,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def read(
        self, pre_dedup: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return current rows, applying ``pre_dedup`` (e.g. a key filter) before deduplication."""
        commits = self._live_commits()
        if not commits:
            return self._empty()
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("commit", "string")
        )
        commit_dirs = (f"{self.path}/{commit.folder}" for commit in commits)
        df = pre_dedup(reader.option("basePath", self.path).parquet(*commit_dirs))
        if self.keys and len(commits) > 1:
            row_num = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("commit"))
            )
            df = df.withColumn("_age", row_num).filter("_age = 1")
        return df.select(*self.schema.names)

    def read_batch(self, batch: int | str) -> DataFrame:
        """Return the rows committed in ``batch``."""
        (commit,) = (commit for commit in self._commits if commit.batch == str(batch))
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{commit.folder}"
        )

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``lookup_df``."""
        keys_df = lookup_df.select(*self.keys).distinct()
        return self.read(lambda df: df.join(keys_df, self.keys, "left_semi"))

    def append(self, df: DataFrame, batch: int | str) -> None:
        """Append ``df`` to a table without keys."""
        self._commit(batch, partial(self._write, df))

    def replace(self, df: DataFrame, batch: int | str) -> None:
        """Replace the table's contents with ``df``, which may be derived from this table."""
        self._commit(batch, partial(self._write, df), _FULL)

    def upsert(self, df: DataFrame, batch: int | str) -> None:
        """Insert or replace rows by key. Keys in ``df`` must be unique."""
        if len(self._live_commits()) < self.snapshot_every:
            self.append(df, batch)
        else:
            snapshot = (
                self.read()
                .join(df, self.keys, "left_anti")
                .unionByName(self._typed(df))
            )
            self.replace(snapshot.sortWithinPartitions(*self.keys), batch)

    def _write(self, df: DataFrame, commit_dir: str) -> None:
        write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        with enable_timestamp_stats(df):
            self._typed(df).write.options(**write_options).parquet(
                commit_dir, mode="overwrite"
            )
