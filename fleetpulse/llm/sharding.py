"""Hash-based sharding with a fixed number of virtual slots.

Each record hashes to one of thousands of slots, and a small versioned map assigns slots to shards.
Rebalancing updates the map, so only the records in reassigned slots have to move. Identical texts
share a slot unless there are enough duplicates to skew a shard.

Every row is assigned a shard, even with a null text or ID. Duplicate rows are counted individually
and co-located. Output columns overwrite input columns of the same name.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    desc,
    from_json,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

VIRTUAL_SLOTS = 4096

# Size of a record excluding its text.
RECORD_OVERHEAD_BYTES = 8

# Identical texts are co-located unless their total size exceeds 1 / _PARTS_PER_SHARD of a shard.
_PARTS_PER_SHARD = 20


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    ``shards[slot]`` is the shard assigned to a slot. ``spread`` lists the skewed text hashes,
    which are salted with ``doc_id``.
    """

    version: int
    n_shards: int
    shards: tuple[int, ...]
    spread: tuple[int, ...] = ()

    def virtual_slot(self) -> Column:
        is_skewed = array_contains(_bigint_array_literal(self.spread), col("text_hash"))
        key = when(is_skewed, xxhash64("text_hash", "doc_id")).otherwise(
            col("text_hash")
        )
        return pmod(key, lit(len(self.shards))).cast("int")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write this version under ``path``. An existing version is never overwritten."""
        df = spark.range(0, 1, 1, 1).select(
            lit(self.n_shards).alias("n_shards"),
            _bigint_array_literal(self.shards).alias("shards"),
            _bigint_array_literal(self.spread).alias("spread"),
        )
        df.write.parquet(f"{path}/version={self.version}")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> SlotMap:
        """Load a slot map from ``path``, defaulting to the latest version."""
        maps = spark.read.parquet(path)
        matching_maps = (
            maps if version is None else maps.filter(col("version") == version)
        )
        row = matching_maps.orderBy(desc("version")).first()
        if row is None:
            raise LookupError(f"{path} has no slot map of version {version}")
        return cls(row.version, row.n_shards, tuple(row.shards), tuple(row.spread))


def add_size_and_hash(docs: DataFrame) -> DataFrame:
    """Add ``size`` and ``text_hash``. Downstream steps read only these columns and ``doc_id``."""
    text = coalesce("text", lit(""))
    size = octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES
    return docs.withColumns({"size": size, "text_hash": xxhash64(text)})


def plan_slots(
    records: DataFrame, n_shards: int, n_slots: int = VIRTUAL_SLOTS
) -> SlotMap:
    """Build the initial slot map (version 1), balancing shards by size in bytes."""
    return rebalance(records, SlotMap(0, n_shards, (-1,) * n_slots))


def rebalance(
    records: DataFrame, current: SlotMap, n_shards: int | None = None
) -> SlotMap:
    """Build the next slot map version after the records or the shard count change.

    Each shard keeps its slots, except those that exceed its equal share of the total bytes.
    """
    n_shards = current.n_shards if n_shards is None else n_shards
    if not 0 < n_shards <= len(current.shards):
        raise ValueError(f"{len(current.shards)} slots cannot fill {n_shards} shards")
    skewed_hashes = {
        *current.spread,
        *_find_skewed_texts(records, n_shards * _PARTS_PER_SHARD),
    }
    next_map = SlotMap(
        current.version + 1, n_shards, current.shards, tuple(sorted(skewed_hashes))
    )
    sizes = _aggregate_by_slot(records, next_map, F.sum("size"))
    return replace(next_map, shards=_reassign_slots(current.shards, sizes, n_shards))


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` to every row, including duplicates, without a shuffle."""
    with_slots = records.withColumn("virtual_slot", slot_map.virtual_slot())
    return with_slots.withColumn(
        "shard", _bigint_array_literal(slot_map.shards)[col("virtual_slot")].cast("int")
    )


def find_records_to_move(sharded_records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return the rows that ``slot_map`` reassigns from ``old_shard`` to a different ``shard``.

    ``sharded_records`` is the output of ``assign_shards`` or ``write_shards`` for any earlier map.
    """
    reassigned = assign_shards(
        sharded_records.withColumn("old_shard", col("shard")), slot_map
    )
    return reassigned.filter("shard != old_shard")


def assign_shard_positions(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Run ``assign_shards`` and add a contiguous, zero-based ``position`` within each shard.

    Rows in a shard are ordered by slot, so each task only has to sort its own slots.
    """
    slot_offsets = []
    shard_counts = [0] * slot_map.n_shards
    for shard, count in zip(
        slot_map.shards, _aggregate_by_slot(records, slot_map, F.count("*"))
    ):
        slot_offsets.append(shard_counts[shard])
        shard_counts[shard] += count
    slot_window = Window.partitionBy("virtual_slot").orderBy("text_hash", "doc_id")
    position = (
        _bigint_array_literal(slot_offsets)[col("virtual_slot")]
        + row_number().over(slot_window)
        - 1
    )
    return assign_shards(records, slot_map).withColumn("position", position)


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write ``docs`` to a new Parquet table partitioned by shard."""
    assigned = assign_shards(add_size_and_hash(docs), slot_map).hint(
        "rebalance", "shard"
    )
    assigned.sortWithinPartitions("shard", "virtual_slot").write.parquet(
        path, partitionBy="shard"
    )


def _bigint_array_literal(values: Iterable[int]) -> Column:
    return from_json(lit(str(list(values))), "ARRAY<BIGINT>")


def _find_skewed_texts(records: DataFrame, n_parts: int) -> list[int]:
    """Return the hashes of duplicate texts whose copies exceed ``1 / n_parts`` of the total bytes.

    The result always has fewer than ``n_parts`` entries.
    """
    total_bytes = records.agg(F.sum("size")).first()[0] or 0
    groups = records.groupBy("text_hash").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")
    )
    skewed_groups = groups.filter(f"n > 1 AND size > {total_bytes // n_parts}")
    return [row.text_hash for row in skewed_groups.collect()]


def _aggregate_by_slot(
    records: DataFrame, slot_map: SlotMap, agg_expr: Column
) -> list[int]:
    totals = dict(
        records.groupBy(slot_map.virtual_slot().alias("slot")).agg(agg_expr).collect()
    )
    return [totals.get(slot, 0) for slot in range(len(slot_map.shards))]


def _reassign_slots(
    current: Sequence[int], sizes: Sequence[int], n_shards: int
) -> tuple[int, ...]:
    """Keep slots up to the target load; move the rest, largest first, to the least-loaded shard."""
    target_load = sum(sizes) / n_shards
    loads = [0] * n_shards
    unassigned = []
    for slot in sorted(range(len(sizes)), key=lambda slot: -sizes[slot]):
        shard = current[slot]
        if 0 <= shard < n_shards and loads[shard] + sizes[slot] / 2 <= target_load:
            loads[shard] += sizes[slot]
        else:
            unassigned.append(slot)
    shards = list(current)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned:
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[slot], shard))
        # Assign empty slots round-robin so that future records are distributed evenly.
        shards[slot] = shard if sizes[slot] else slot % n_shards
    return tuple(shards)
