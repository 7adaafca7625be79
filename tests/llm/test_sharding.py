from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from fleetpulse.llm.queries import virtual_slot_shards
from fleetpulse.llm.sharding import (
    SlotMap,
    assign_shards,
    assign_shard_positions,
    plan_slots,
    rebalance,
    find_records_to_move,
    add_size_and_hash,
    write_shards,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, create_df, collect_rows


@pytest.fixture(scope="module")
def records(spark):
    """Return skewed records: a third of the rows share one text, and 100 other texts occur twice."""
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(5, 60)) for _ in range(3900)]
    return add_size_and_hash(
        documents(spark, [*texts, *texts[:100], *[prose(rng, 30)] * 2000])
    )


def get_shard_sizes(sharded_df) -> list[int]:
    return [size for _, size in collect_rows(sharded_df.groupBy("shard").sum("size"))]


def assert_contiguous_positions(shard_positions: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == sorted(
        (shard, i) for shard, n in counts.items() for i in range(n)
    )


def test_shards_are_balanced_and_only_hot_key_is_split(records):
    sharded_df = assign_shard_positions(records, plan_slots(records, 8))
    sizes = get_shard_sizes(sharded_df)
    assert len(sizes) == 8 and max(sizes) < 1.01 * min(sizes)
    assert_contiguous_positions(collect_rows(sharded_df.select("shard", "position")))
    shards_per_text = (
        sharded_df.select("text", "shard").distinct().groupBy("text").count()
    )
    assert collect_rows(shards_per_text.filter("count > 1").select("count")) == [(8,)]


@pytest.mark.parametrize("n_shards", [7, 8, 9])
def test_rebalance_keeps_data_movement_near_minimum(records, n_shards):
    old_map = plan_slots(records, 8)
    new_map = rebalance(records, old_map, n_shards)
    assignments = assign_shards(
        assign_shards(records, old_map).withColumnRenamed("shard", "was"), new_map
    )
    sizes = get_shard_sizes(assignments)
    assert (new_map.version, len(sizes)) == (2, n_shards) and max(sizes) < 1.02 * min(
        sizes
    )
    min_moved_fraction = abs(n_shards - 8) / max(n_shards, 8)
    assert sum(get_shard_sizes(assignments.filter("shard != was"))) <= (
        min_moved_fraction + 0.01
    ) * sum(sizes)


def test_applying_moves_matches_new_slot_map(spark, records, tmp_path):
    old_map = plan_slots(records, 3)
    path = str(tmp_path / "shards")
    write_shards(records, old_map, path)
    stored_df = spark.read.parquet(path)
    new_map = rebalance(records, old_map, 4)
    shard_by_doc = dict(collect_rows(stored_df.select("doc_id", "shard")))
    moves = collect_rows(
        find_records_to_move(stored_df, new_map).select("doc_id", "old_shard", "shard")
    )
    assert all(shard_by_doc[doc_id] == old != new for doc_id, old, new in moves)
    shard_by_doc |= {doc_id: new for doc_id, _, new in moves}
    assert_rows_equal(
        assign_shards(records, new_map).select("doc_id", "shard"), shard_by_doc.items()
    )


def test_all_slot_map_versions_are_retained(spark, records, tmp_path):
    first = plan_slots(records, 3)
    second = rebalance(records, first, 4)
    for slot_map in (first, second):
        slot_map.save(spark, str(tmp_path))
    assert SlotMap.load(spark, str(tmp_path)) == second
    assert SlotMap.load(spark, str(tmp_path), 1) == first
    with pytest.raises(AnalysisException):
        first.save(spark, str(tmp_path))
    with pytest.raises(LookupError):
        SlotMap.load(spark, str(tmp_path), 3)


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id", "y" * 3_000_000]
    ids = [*range(len(EDGE_CASE_TEXTS)), 20, 20, None, 21]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    write_shards(
        docs, plan_slots(add_size_and_hash(docs), 24), str(tmp_path / "shards")
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    columns = ["doc_id", "text", "kept"]
    assert_rows_equal(stored_df.select(*columns), collect_rows(docs.select(*columns)))


def test_empty_input_produces_uniform_slot_map(spark):
    records = add_size_and_hash(create_df(spark, DOCUMENT_SCHEMA, []))
    slot_map = plan_slots(records, 4)
    assert set(Counter(slot_map.shards).values()) == {1024}
    assert assign_shard_positions(records, slot_map).isEmpty()
    with pytest.raises(ValueError):
        plan_slots(records, 0)


def test_shards_sample_data_without_python_workers(spark, sample_dir):
    shards = virtual_slot_shards(spark, sample_dir)
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_sample_rows(sample_dir)
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(shards.select("doc_id", "size", "text_crc32"), expected)
    assert_contiguous_positions(collect_rows(shards.select("shard", "slot")))
    sizes = get_shard_sizes(shards)
    assert len(sizes) == 24 and max(sizes) < 1.01 * min(sizes)
    assert not any(
        node in get_executed_plan(shards) for node in ("Python", "Arrow", "RDD")
    )
