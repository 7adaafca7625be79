"""Remove duplicate text spans using De Bruijn graph compaction.

Each word window is an edge, and each text is a walk through the graph. Materializing every edge
would take far more space than the corpus, so edges are grouped into *segments*: runs of windows
that share a minimizer, the shorter n-gram with the smallest hash (Chikhi, Limasset and Medvedev,
2016).

1. Extract *excerpts* around repeated minimizers. Identical windows have identical minimizers, so
   the rest of the corpus cannot contain duplicates.
2. Deduplicate and count segments, then join their edges with per-edge aggregates to find which
   edges are repeated and whether they have a unique predecessor and successor.
3. Compact adjacent repeated edges into one path where no walk enters or exits between them.
4. Verify each path by reading its source words and checking that they match another occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    lag,
    lead,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from fleetpulse.llm.staging import materialize, stored
from fleetpulse.llm.texts import (
    TokenizedTexts,
    coverage_mask,
    to_list_array,
    ranges,
    find_runs,
    slice_batches,
    text_or_empty,
    window_hashes,
)
from fleetpulse.scale.skew import join_dimension

WINDOW_WORDS = 35

# Each edge in a segment takes one bit of a BIGINT bitmask.
_MAX_SEGMENT_EDGES = 62

# The text hash distinguishes rows with duplicate or null IDs.
_SOURCE = ["source_id", "text_hash"]
_EXCERPT = [*_SOURCE, "first_word"]
_EXCERPT_TYPES = "source_id BIGINT, text_hash BIGINT, first_word BIGINT"


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the cleaned ``text`` for each input row.

    A word is removed if it is part of a sequence of ``window`` words that also occurs elsewhere,
    in the same text or another. All occurrences are removed, including the first. The remaining
    words are joined with single spaces. Each row is treated as a separate text, so duplicate rows
    have all their windows removed. IDs may be null.
    """

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = TokenizedTexts(batch["text"])
            is_removed = coverage_mask(
                len(words.flat), *_flatten_spans(batch, words)[1:]
            )
            starts, ends = find_runs(~is_removed, words.rows)
            retained = words.spans(starts, ends)
            n_parts = np.bincount(words.rows[starts], minlength=len(batch))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "n_removed": words.totals(is_removed),
                    "text": pa.array(
                        [b" ".join(islice(retained, n)) for n in n_parts], pa.string()
                    ),
                }
            )

    spans = _group_spans(repeated_paths(docs, window), _SOURCE)
    texts = (
        _prepare_sources(docs)
        .join(spans, _SOURCE, "left")
        .select("doc_id", "text", "spans")
    )
    return texts.mapInArrow(
        remove_spans, "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, text STRING"
    )


@stored
def repeated_paths(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return every occurrence of each maximal non-branching repeated path.

    ``source_id`` identifies the document, and ``[start, end)`` is the word range the path covers.
    ``path`` is a 128-bit digest of those words, and ``n_copies`` is its occurrence count.
    """
    excerpts = _excerpts(_prepare_sources(docs), window)
    paths = _group_spans(_compact(excerpts, window), _EXCERPT)

    def hash_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = TokenizedTexts(batch["text"])
            rows, starts, ends = _flatten_spans(batch, words)
            shift = (batch["first_word"].to_numpy() - words.offsets[:-1])[rows]
            digests = pa.array(
                map(xxhash.xxh3_128_digest, words.spans(starts, ends)), pa.binary()
            )
            yield _rows(
                batch,
                _SOURCE,
                rows,
                start=starts + shift,
                end=ends + shift,
                path=digests,
            )

    schema = "source_id BIGINT, text_hash BIGINT, start BIGINT, end BIGINT, path BINARY"
    hashed_paths = materialize(
        excerpts.join(paths, _EXCERPT).mapInArrow(hash_paths, schema), "paths"
    )
    confirmed = (
        hashed_paths.groupBy("path")
        .agg(count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    return join_dimension(hashed_paths, materialize(confirmed, "confirmed"), ["path"])


def _prepare_sources(docs: DataFrame) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    return texts.selectExpr(
        "*",
        "nvl(doc_id, -1) AS source_id",
        "xxhash64(text) AS text_hash",
        "0L AS first_word",
    )


@stored
def _excerpts(sources: DataFrame, window: int) -> DataFrame:
    """Extract the text spans in which every window's minimizer occurs at least twice."""

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = TokenizedTexts(batch["text"])
            yield _build_segment_batch(
                batch, words, *_find_segments(words, words.hashes(), window)
            )

    def emit_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = TokenizedTexts(batch["text"])
            is_candidate = coverage_mask(
                len(words.flat), *_flatten_spans(batch, words)[1:]
            )
            starts, ends = find_runs(is_candidate, words.rows)
            rows = words.rows[starts]
            texts = pa.array(words.spans(starts, ends + window - 1), pa.string())
            yield _rows(
                batch,
                _SOURCE,
                rows,
                first_word=starts - words.offsets[rows],
                text=texts,
            )

    schema = f"{_EXCERPT_TYPES}, start BIGINT, end BIGINT, minimizer BIGINT"
    segments = materialize(sources.mapInArrow(emit_segments, schema), "segments")
    repeated = (
        segments.groupBy("minimizer").count().filter("count > 1").select("minimizer")
    )
    candidates = join_dimension(
        segments, materialize(repeated, "minimizers"), ["minimizer"], "left_semi"
    )
    texts = sources.join(_group_spans(candidates, _SOURCE), _SOURCE)
    return texts.mapInArrow(emit_excerpts, f"{_EXCERPT_TYPES}, text STRING")


@stored
def _compact(excerpts: DataFrame, window: int) -> DataFrame:
    """Return the excerpt-relative word range of each occurrence of a non-branching repeated path."""
    segments = materialize(_segments_with_edges(excerpts, window), "edges")
    with_masks = join_dimension(
        segments.drop("edges"), _edge_marks(segments), ["minimizer", "shape"]
    )
    with_masks = with_masks.drop("minimizer", "shape").repartition(*_EXCERPT).distinct()

    # The unique successor or predecessor of a repeated edge is itself repeated, so whenever these
    # bits affect the result, the lag/lead row is the adjacent segment.
    excerpt_window = Window.partitionBy(*_EXCERPT).orderBy("start")
    with_neighbours = with_masks.withColumns(
        {
            "arrives": lag(
                expr("getbit(one_way_out, int(end - start - 1))"), 1, 0
            ).over(excerpt_window),
            "leaves": lead(expr("one_way_in & 1"), 1, 0).over(excerpt_window),
            "last_edge": expr("int(end - start - 1)"),
        }
    )
    merges_with_prev = "one_way_in & (shiftleft(one_way_out, 1) | arrives)"
    merges_with_next = (
        "one_way_out & (shiftright(one_way_in, 1) | shiftleft(leaves, last_edge))"
    )
    boundaries = with_neighbours.selectExpr(
        "*",
        f"repeated & ~({merges_with_prev}) AS heads",
        f"repeated & ~({merges_with_next}) AS tails",
    )

    def collect_positions(mask_col: str) -> Column:
        positions_expr = f"filter(sequence(start, end - 1), at -> getbit({mask_col}, int(at - start)) = 1)"
        return sort_array(flatten(collect_list(expr(positions_expr)))).alias(mask_col)

    return (
        boundaries.filter("heads != 0 OR tails != 0")
        .groupBy(*_EXCERPT)
        .agg(collect_positions("heads"), collect_positions("tails"))
        .select(*_EXCERPT, inline(arrays_zip("heads", "tails")))
        .selectExpr(*_EXCERPT, "heads AS start", f"tails + {window} AS end")
    )


def _segments_with_edges(excerpts: DataFrame, window: int) -> DataFrame:
    """Return segments with their ``edges``, padded with the previous and next edge (0 if none)."""

    def extract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = TokenizedTexts(batch["text"])
            hashes = words.hashes()
            window_starts = words.window_starts(window)
            starts, ends, minimizers = _find_segments(words, hashes, window)
            edges = np.zeros(len(hashes) + 2, np.uint64)
            edges[window_starts + 1] = window_hashes(hashes, window)[window_starts]
            sizes = ends - starts + 2
            padded_edges = to_list_array(
                edges.view(np.int64)[ranges(starts, sizes)], sizes
            )
            segment_batch = _build_segment_batch(batch, words, starts, ends, minimizers)
            yield segment_batch.append_column("edges", padded_edges)

    schema = f"{_EXCERPT_TYPES}, start BIGINT, end BIGINT, minimizer BIGINT, edges ARRAY<BIGINT>"
    return excerpts.mapInArrow(extract_edges, schema).withColumn(
        "shape", xxhash64("edges")
    )


@stored
def _edge_marks(segments: DataFrame) -> DataFrame:
    """Compute three edge bitmasks for each distinct segment that contains a repeated edge."""
    segment_counts = materialize(
        segments.groupBy("minimizer", "shape", "edges").count(), "shapes"
    )
    inner_edges = posexplode(expr("slice(edges, 2, size(edges) - 2)")).alias(
        "at", "edge"
    )
    edges = segment_counts.select("*", inner_edges)

    def has_unique_neighbour(neighbour: str) -> Column:
        return expr(f"min({neighbour}) = max({neighbour}) AND min({neighbour}) != 0")

    edge_stats = edges.groupBy("edge").agg(
        expr("sum(count) > 1 AS repeated"),
        has_unique_neighbour("edges[at]").alias("one_way_in"),
        has_unique_neighbour("edges[at + 2]").alias("one_way_out"),
    )
    repeated = materialize(edge_stats.filter("repeated"), "repeated")
    flagged_edges = join_dimension(edges.drop("edges", "count"), repeated, ["edge"])
    masks = (
        expr(f"bit_or(shiftleft(bigint({flag}), at)) AS {flag}")
        for flag in ("repeated", "one_way_in", "one_way_out")
    )
    return flagged_edges.groupBy("minimizer", "shape").agg(*masks)


def _find_segments(
    words: TokenizedTexts, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's start window, exclusive end window and minimizer."""
    n_seeds = min(window - window // 3, _MAX_SEGMENT_EDGES)
    seeds = window_hashes(hashes, window - n_seeds + 1)
    # Pack the position into the low 32 bits so the sliding minimum also gives the leftmost argmin.
    minima = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while width < n_seeds:
        step = min(width, n_seeds - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    window_starts = words.window_starts(window)
    argmins = minima[window_starts].astype(np.uint32).astype(np.int64)
    offsets = np.flatnonzero(np.diff(argmins, prepend=-1))
    sizes = np.diff(offsets, append=len(window_starts))
    return (
        window_starts[offsets],
        window_starts[offsets] + sizes,
        seeds[argmins[offsets]].view(np.int64),
    )


def _build_segment_batch(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    starts: np.ndarray,
    ends: np.ndarray,
    minimizers: np.ndarray,
) -> pa.RecordBatch:
    rows = words.rows[starts]
    offsets = words.offsets[rows]
    return _rows(
        batch,
        _EXCERPT,
        rows,
        start=starts - offsets,
        end=ends - offsets,
        minimizer=minimizers,
    )


def _rows(
    batch: pa.RecordBatch, keys: list[str], rows: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch({key: batch[key].take(rows) for key in keys} | columns)


def _group_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Collect ``spans`` into one array per text, bounded in size by the text's word count."""
    span_list = collect_list(struct("start", "end")).alias("spans")
    return materialize(spans.repartition(*keys).groupBy(*keys).agg(span_list), "spans")


def _flatten_spans(
    batch: pa.RecordBatch, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index and its start and end offsets in the flattened ``words``."""
    rows = np.repeat(np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0))
    starts, ends = (field.to_numpy() for field in batch["spans"].flatten().flatten())
    return rows, words.offsets[rows] + starts, words.offsets[rows] + ends
