"""Pack tokenised documents into fixed-length training sequences.

Only chunk counts by length are collected to the driver. The packing plan built from them gives the
position of the n-th chunk of each length, so a chunk's position follows from its length and rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from fleetpulse.functions.arrays import literal_array
from fleetpulse.llm.packing_plan import PlacementRun, plan_runs
from fleetpulse.llm.staging import materialize
from fleetpulse.llm.texts import to_binary_array, ranges, slice_batches, text_or_empty
from fleetpulse.llm.vocabularies import MODEL_VOCABULARY, BytePairEncoder, read_ranks
from fleetpulse.session import get_parallelism

WINDOW_TOKENS = 1024
END_OF_DOCUMENT = 0
MIN_FILL = 0.95

# To avoid skew, chunks of a frequent length are ranked in several buckets (the ``lane`` column),
# each much smaller than one task's share of the rows.
_BUCKETS_PER_TASK = 8
_MAX_BUCKETS = 1 << 17

_CHUNKS_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)


def pack_documents(
    docs: DataFrame,
    window: int = WINDOW_TOKENS,
    vocabulary: str = MODEL_VOCABULARY,
    end_id: int = END_OF_DOCUMENT,
    min_fill: float = MIN_FILL,
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences, returning one row per chunk.

    A document is encoded as its token ids followed by ``end_id``; ``doc_tokens`` counts both. A
    chunk holds ``length`` tokens beginning at ``start``, as little-endian 32-bit ``ids``, and is
    placed at ``offset`` in ``sequence_id``. Offsets and sequence ids are contiguous from 0.

    Documents are split at multiples of ``window``. The last chunk may be split once more if it
    fits no sequence that is at least ``min_fill`` full; ``min_fill=0`` disables this. Every row is
    packed, including those with a null or duplicate id.
    """
    ranks = read_ranks(vocabulary)
    # The ids are stored and shuffled in the narrowest type that holds them.
    id_dtype = np.min_scalar_type(max(end_id, *ranks.values())).newbyteorder("<")
    chunks = materialize(
        _chunk_documents(docs, window, ranks, end_id, id_dtype), "pieces"
    )
    packed = _split_at_windows(
        _assign_positions(chunks, window, min_fill), window, id_dtype.itemsize
    )

    def upcast_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_dtype).astype(
                "<u4"
            )
            binary_ids = to_binary_array(ids, batch["length"].to_numpy())
            yield batch.set_column(
                batch.schema.get_field_index("ids"), "ids", binary_ids
            )

    return packed.mapInArrow(upcast_ids, packed.schema.toNullable())


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: its unpadded ``ids`` and its chunks' doc ids and lengths."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
        "aggregate(pieces.ids, binary(''), (ids, more) -> concat(ids, more)) AS ids",
    )


def _chunk_documents(
    docs: DataFrame,
    window: int,
    ranks: dict[bytes, int],
    end_id: int,
    id_dtype: np.dtype,
) -> DataFrame:
    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(ranks)
        for batch in slice_batches(batches):
            ids, counts = encoder.encode_texts(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id)
            doc_tokens = counts + 1
            n_chunks = -(-doc_tokens // window)
            row_indices = np.repeat(np.arange(len(batch)), n_chunks)
            starts = ranges(np.zeros_like(n_chunks), n_chunks) * window
            lengths = np.minimum(doc_tokens[row_indices] - starts, window)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[row_indices],
                    "ids": to_binary_array(ids.astype(id_dtype), lengths),
                }
            )

    return docs.select(col("doc_id").cast("long"), text_or_empty()).mapInArrow(
        encode_and_chunk, _CHUNKS_SCHEMA
    )


def _assign_positions(chunks: DataFrame, window: int, min_fill: float) -> DataFrame:
    """Add ``position``: the chunk's start offset in the concatenation of all sequences."""
    spark = chunks.sparkSession
    histogram = dict(chunks.groupBy("length").count().collect())
    bucket_size = (
        sum(histogram.values())
        // min(_BUCKETS_PER_TASK * get_parallelism(spark), _MAX_BUCKETS)
        + 1
    )
    n_buckets = literal_array(
        [histogram.get(n, 0) // bucket_size + 1 for n in range(window + 1)]
    )
    bucket = pmod(xxhash64("doc_id", "start", "doc_tokens"), n_buckets[col("length")])
    bucketed = chunks.withColumn("lane", bucket)
    offset_rows, running_counts = [], Counter()
    for length, bucket_id, count in sorted(
        bucketed.groupBy("length", "lane").count().collect()
    ):
        offset_rows.append((length, bucket_id, running_counts[length]))
        running_counts[length] += count

    # Safe to broadcast at any scale: under window + _MAX_BUCKETS buckets, a few runs per length.
    rank_offsets = _broadcast_rows(spark, offset_rows, ["length", "lane", "before"])
    plan = _broadcast_rows(
        spark, plan_runs(histogram, window, min_fill), PlacementRun._fields
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "doc_id", "start", "doc_tokens", "ids"
    )
    return (
        bucketed.join(rank_offsets, ["length", "lane"])
        .withColumn("rank", col("before") + row_number().over(bucket_window) - 1)
        .join(plan, "length")
        .filter("rank >= first_rank AND rank < first_rank + count")
        .withColumn("position", expr("position + (rank - first_rank) * stride"))
    )


def _broadcast_rows(
    spark: SparkSession, rows: Sequence[tuple], column_names: Sequence[str]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return broadcast(spark.createDataFrame(pa.table(list(columns), names=column_names)))


def _split_at_windows(chunks: DataFrame, window: int, id_bytes: int) -> DataFrame:
    head_len = f"least(length, {window} - position % {window})"
    parts = f"array(struct(0L AS skip, {head_len} AS n), struct({head_len} AS skip, length - {head_len} AS n))"
    return (
        chunks.select("*", inline(expr(parts)))
        .filter("n > 0")
        .selectExpr(
            "doc_id",
            "start + skip AS start",
            "n AS length",
            "doc_tokens",
            f"(position + skip) div {window} AS sequence_id",
            f"(position + skip) % {window} AS offset",
            f"substring(ids, int(skip * {id_bytes} + 1), int(n * {id_bytes})) AS ids",
        )
    )
