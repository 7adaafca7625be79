"""An unbounded copy-on-write table where each batch reads and rewrites only the affected files."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from contextlib import AbstractContextManager, closing, nullcontext
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    collect_set,
    count,
    get,
    lit,
    struct,
    substring_index,
    unix_micros,
    when,
)

from fleetpulse.functions.arrays import count_less_than, literal_array
from fleetpulse.functions.times import DAY, period_index
from fleetpulse.scale.skew import (
    fits_hash_table,
    fits_broadcast_in_memory,
    join_dimension,
    with_accurate_size,
)
from fleetpulse.sources.batch_table import MANIFEST_FILE, BatchLog
from fleetpulse.sources.workspace import (
    resolve_hadoop_path,
    limit_join_partition_size,
    limit_split_size,
    enable_timestamp_stats,
)

# Compact once this many small files share a day and size tier, so each row is rewritten only a
# logarithmic number of times.
FILES_PER_MERGE = 32
ROWS_PER_FILE = 1 << 20

# A write task sorts its entire input, which takes about 20x its Parquet size in memory.
_BYTES_PER_SORT = 16 << 20


class _DataFile(NamedTuple):
    """A manifest entry. ``ranges`` holds ``(min, max, has_null)`` for each indexed column."""

    name: str
    day: int | None
    n_rows: int
    ranges: Sequence[Sequence]


class HistoryTable(BatchLog):
    """A table with lookups and upserts on non-null ``keys``, which need not be unique.

    Each commit writes a manifest with per-file min/max statistics for the ``indexed`` columns.
    These must be bigint, string or timestamp columns that are equal in a lookup row and its match.
    Lookups skip files whose ranges contain no lookup value. Lookup cost stays constant if an
    indexed column correlates with time, as hours and sequential ids do; otherwise more files are
    scanned, but results are still correct. Files are partitioned by the UTC day of ``dated_by``,
    so an outlier timestamp cannot widen a file's range.

    Set ``few_keys`` for low-cardinality keys with many rows each. Joins on the write path then
    hash the smaller side when it fits, so a task buffers its rows only once, for the sorted write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        indexed: Sequence[str] | None = None,
        dated_by: str | None = None,
        few_keys: bool = False,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.indexed = list(indexed or keys)
        self.dated_by = dated_by
        self.few_keys = few_keys

    def read(self) -> DataFrame:
        """Return the current rows. Live files contain no stale rows, so this is a plain scan."""
        return self._scan(self._files)

    def near(self, lookup_df: DataFrame) -> DataFrame:
        """Return all rows from files that may match ``lookup_df`` on the indexed columns."""
        return self._scan(self._candidates(self._within_ranges(lookup_df)))

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``lookup_df``."""
        files = self._candidates(lookup_df)
        return (
            self._by_key(self._scan(files), lookup_df, "left_semi")
            if files
            else self._empty()
        )

    def append(self, df: DataFrame, batch: int | str) -> None:
        """Append ``df`` to the table."""
        self._commit(batch, lambda path: self._publish(path, self._write(df, path)))

    def upsert(
        self, df: DataFrame, batch: int | str, replacing: DataFrame | None = None
    ) -> None:
        """Insert ``df``, deleting existing rows with its keys, or ``replacing``'s keys if given."""

        def write_commit(path: str) -> None:
            added = self._write(df, path)
            keys = self._scan(added) if replacing is None else replacing
            if affected := self._holding(keys):
                added += self._write(
                    self._by_key(self._scan(affected), keys, "left_anti"), path
                )
            self._publish(path, added, affected)

        self._commit(batch, write_commit)

    def remove(self, df: DataFrame, batch: int | str) -> None:
        """Delete one identical stored row for each row in ``df`` (``EXCEPT ALL`` semantics)."""

        def write_commit(path: str) -> None:
            affected = self._candidates(df)
            retained_df = self._scan(affected).exceptAll(self._typed(df))
            self._publish(path, self._write(retained_df, path), affected)

        self._commit(batch, write_commit)

    def replace_where(self, condition: Column, df: DataFrame, batch: int | str) -> None:
        """Replace all rows matching ``condition`` with ``df``, without a shuffle."""

        def write_commit(path: str) -> None:
            affected = self._meeting(condition)
            retained_df = self._scan(affected).filter(~condition.eqNullSafe(True))
            self._publish(
                path, self._write(retained_df.union(self._typed(df)), path), affected
            )

        self._commit(batch, write_commit)

    @cached_property
    def _files(self) -> list[_DataFile]:
        return [_DataFile(*fields) for fields in self._listing() or []]

    def _scan(self, files: Sequence[_DataFile]) -> DataFrame:
        paths = [f"{self.path}/{file.name}" for file in files]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else self._empty()
        )

    def _by_key(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        keys = with_accurate_size(lookup_df.select(*self.keys).distinct(), "keys")
        broadcast = fits_broadcast_in_memory(keys)
        hash_join = (
            self.few_keys and not broadcast and fits_hash_table(keys, _BYTES_PER_SORT)
        )
        joined = join_dimension(
            df, keys, self.keys, how, may_broadcast=broadcast, hashed=hash_join
        )
        return joined.select(*df.columns)

    def _joining(self, df: DataFrame) -> AbstractContextManager[None]:
        return (
            limit_join_partition_size(df, _BYTES_PER_SORT)
            if self.few_keys
            else nullcontext()
        )

    def _comparable(self, name: str) -> Column:
        is_timestamp = self.schema[name].dataType.typeName() == "timestamp"
        return unix_micros(name) if is_timestamp else F.col(name)

    def _within_ranges(self, lookup_df: DataFrame) -> DataFrame:
        """Drop lookup rows outside the table's min/max, so their other columns select no files."""
        for index, name in enumerate(self.indexed):
            bounds = {
                bound for file in self._files for bound in file.ranges[index][:2]
            } - {None}
            col = self._comparable(name)
            in_range = col.between(min(bounds), max(bounds)) if bounds else lit(False)
            lookup_df = lookup_df.filter(col.isNull() | in_range)
        return lookup_df

    def _candidates(self, lookup_df: DataFrame) -> list[_DataFile]:
        """Prune files by bucketing lookup values on file bounds. Only bucket ids are collected."""
        if not self._files:
            return []
        bucket_maps, aggs = [], []
        for index, name in enumerate(self.indexed):
            endpoints = {
                bound for file in self._files for bound in file.ranges[index][:2]
            }
            bounds = sorted(endpoints - {None})
            sql_type = (
                "STRING"
                if self.schema[name].dataType.typeName() == "string"
                else "BIGINT"
            )
            col = self._comparable(name)
            rank = count_less_than(bounds, col, sql_type)
            is_bound = (
                get(literal_array(bounds, sql_type), rank).eqNullSafe(col).cast("int")
            )
            aggs.append(
                collect_set(when(col.isNull(), -1).otherwise(2 * rank + is_bound))
            )
            bucket_maps.append(
                {bound: 2 * position + 1 for position, bound in enumerate(bounds)}
            )
        hits = list(map(set, lookup_df.agg(*aggs).first()))

        def overlaps(stats: Sequence, bucket_map: dict, hit_buckets: set[int]) -> bool:
            low, high, has_null = stats
            file_buckets = (
                range(bucket_map[low], bucket_map[high] + 1) if low is not None else ()
            )
            return (has_null and -1 in hit_buckets) or not hit_buckets.isdisjoint(
                file_buckets
            )

        return [
            file
            for file in self._files
            if all(map(overlaps, file.ranges, bucket_maps, hits))
        ]

    def _holding(self, lookup_df: DataFrame) -> list[_DataFile]:
        if not (candidates := self._candidates(lookup_df)):
            return []
        keys_with_paths = self._scan(candidates).select(
            *self.keys, _relative_file_path()
        )
        matched_df = self._by_key(keys_with_paths, lookup_df, "left_semi")
        with self._joining(matched_df):
            matched_paths = matched_df.agg(collect_set("_file")).first()[0]
        return [file for file in candidates if file.name in matched_paths]

    def _meeting(self, condition: Column) -> list[_DataFile]:
        if not self._files:
            return []
        matched_df = self.read().filter(condition).select(_relative_file_path())
        matched_paths = set(matched_df.agg(collect_set("_file")).first()[0])
        return [file for file in self._files if file.name in matched_paths]

    def _write(self, df: DataFrame, commit_dir: str) -> list[_DataFile]:
        path = f"{commit_dir}/{uuid4().hex}"
        day = period_index(self.dated_by, DAY) if self.dated_by else lit(0).cast("long")
        output = (
            self._typed(df)
            .withColumn("day", day)
            .sortWithinPartitions("day", *self.indexed)
        )
        split_limit = limit_split_size(df.sparkSession, _BYTES_PER_SORT)
        with enable_timestamp_stats(df), split_limit, self._joining(df):
            output.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
                path, partitionBy="day"
            )
        indexed_cols = map(self._comparable, self.indexed)
        stats = (struct(F.min(col), F.max(col), _any_null(col)) for col in indexed_cols)
        by_file = (
            self.spark.read.schema(output.schema)
            .parquet(path)
            .groupBy(_relative_file_path(), "day")
        )
        return [
            _DataFile(*row[:3], row[3:])
            for row in by_file.agg(count("*"), *stats).collect()
        ]

    def _publish(
        self, commit_dir: str, added: list[_DataFile], removed: Sequence[_DataFile] = ()
    ) -> None:
        removed_names = {file.name for file in removed}
        tiers = defaultdict(list)
        files = list(added)
        for file in self._files:
            if file.name not in removed_names:
                tiers[file.day, file.n_rows.bit_length() // 4].append(file)
        for tier_files in tiers.values():
            n_compacted = -(-sum(file.n_rows for file in tier_files) // ROWS_PER_FILE)
            if len(tier_files) >= max(FILES_PER_MERGE, 4 * n_compacted):
                compacted_df = self._scan(tier_files).repartitionByRange(
                    n_compacted, *self.indexed
                )
                tier_files = self._write(compacted_df, commit_dir)
            files += tier_files
        for name, content in ((MANIFEST_FILE, json.dumps(files)), ("_SUCCESS", "")):
            file_system, hadoop_path = resolve_hadoop_path(
                self.spark, f"{commit_dir}/{name}"
            )
            with closing(file_system.create(hadoop_path)) as stream:
                stream.write(content.encode())
        self._files = files


def _any_null(col: Column) -> Column:
    """Aggregate whether ``col`` has nulls. ``collect_set`` lets string min/max avoid a sort."""
    return array_contains(collect_set(col.isNull()), True)


def _relative_file_path() -> Column:
    """Return each row's file path relative to the table root."""
    return substring_index("_metadata.file_path", "/", -4).alias("_file")
