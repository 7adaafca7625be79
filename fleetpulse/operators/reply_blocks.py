"""Find where each reply's reasoning ends without collecting an unbounded reply into one row.

Replies are processed in blocks of ``BLOCK_LINES`` consecutive records. State is propagated between
blocks through summaries of a few bytes, so even a very long reply is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    inline,
    instr,
    length,
    lit,
    max_by,
    right,
    sort_array,
    struct,
    when,
)

from fleetpulse.functions.times import floor_divide

BLOCK_LINES = 4096

# Record kinds. FATAL is an error that also terminates the reply; SKIP records are ignored.
TEXT = "text"
ERROR = "error"
FATAL = "fatal"
SKIP = "skip"


def build_reply_blocks(
    records: DataFrame,
    marker: str,
    require_marker: bool = True,
    stop_kinds: Sequence[str] = (FATAL,),
) -> DataFrame:
    """Group each reply into blocks, up to the first record whose kind is in ``stop_kinds``.

    Each block has its deduplicated, sorted ``records``, their concatenated ``text``, and
    ``stopped_by``, the payload of the terminating record if the block contains it. The first
    ``n_hidden`` characters of the text are reasoning. ``had_marker`` applies to the whole reply.
    """
    if not marker:
        raise ValueError("The marker must not be empty")
    if records.filter(f"seq < 0 OR seq >= {BLOCK_LINES}").isEmpty():
        blocks = _collect_records(records, ["request_id"], stop_kinds).selectExpr(
            "*", "0L AS block", "'' AS tail", "false AS opened"
        )
        blocks = blocks.withColumn("had_marker", col("text").contains(marker))
    else:
        with_block = records.withColumn(
            "block", floor_divide(col("seq").cast("long"), BLOCK_LINES)
        )
        blocks = _collect_records(with_block, ["request_id", "block"], stop_kinds)
        blocks = blocks.join(
            _compute_carried_state(blocks, marker), ["request_id", "block"]
        )

    marker_pos = instr(concat("tail", "text"), marker)
    n_hidden = (
        when(expr("opened" if require_marker else "opened OR NOT had_marker"), 0)
        .when(marker_pos > 0, marker_pos + (len(marker) - 1) - length("tail"))
        .otherwise(length("text"))
    )
    return blocks.withColumn("n_hidden", n_hidden)


def parse_block_records(blocks: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``blocks`` into records, relabeling fatal records as ordinary errors."""
    return blocks.select("request_id", inline("records"), *extra_cols).replace(
        FATAL, ERROR, "kind"
    )


def extract_visible_records(blocks: DataFrame) -> DataFrame:
    """Return the error records in ``blocks`` and the non-reasoning part of each text record."""
    is_text = col("kind") == TEXT
    block_window = Window.partitionBy("request_id", "block").orderBy("seq")
    cumulative_length = F.sum(when(is_text, length("payload"))).over(block_window)
    visible = right("payload", (cumulative_length - col("n_hidden")).cast("int"))
    return (
        parse_block_records(blocks, "block", "n_hidden")
        .withColumn("payload", when(is_text, visible).otherwise(col("payload")))
        .filter(~is_text | (col("payload") != ""))
        .drop("block", "n_hidden")
    )


def bookmarks(blocks: DataFrame, marker: str) -> DataFrame:
    """Compact each reply into one state record for resuming parsing, with no visible text."""
    suffix = right(concat("tail", "text"), lit(len(marker) - 1))
    state_payload = when(col("had_marker"), marker).otherwise(suffix)
    return blocks.groupBy("request_id").agg(
        when(count("stopped_by") > 0, FATAL).otherwise(TEXT).alias("kind"),
        max_by(state_payload, "block").alias("payload"),
    )


def _collect_records(
    records: DataFrame, keys: Sequence[str], stop_kinds: Sequence[str]
) -> DataFrame:
    # Drop SKIP records inside the aggregate; a filter would be pushed down and parse lines twice.
    record = when(col("kind") != SKIP, struct("seq", "kind", "payload"))
    stop_positions = ", ".join(
        f"array_position(records.kind, '{kind}')" for kind in stop_kinds
    )
    return (
        records.groupBy(*keys)
        .agg(sort_array(collect_set(record)).alias("records"))
        .selectExpr(
            "*", f"int(array_min(array_remove(array({stop_positions}), 0))) AS stop"
        )
        .selectExpr(
            *keys,
            "if(stop IS NULL, NULL, records[stop - 1].payload) AS stopped_by",
            "if(stop IS NULL, records, slice(records, 1, stop)) AS records",
        )
        .selectExpr(
            "*",
            f"array_join(filter(records, r -> r.kind = '{TEXT}').payload, '') AS text",
        )
    )


def _compute_carried_state(blocks: DataFrame, marker: str) -> DataFrame:
    """Compute each block's state from preceding blocks, dropping blocks after the reply terminates.

    ``opened`` is true if the marker ended in a preceding block. ``tail`` holds the last
    ``len(marker) - 1`` characters of the preceding text, to detect a marker split across blocks.
    """
    overlap = len(marker) - 1
    summaries = blocks.withColumn(
        "holds_marker", col("text").contains(marker)
    ).selectExpr(
        "request_id",
        "block",
        "holds_marker",
        "stopped_by IS NOT NULL AS stops",
        f"left(text, {overlap}) AS head",
        f"nullif(right(text, {overlap}), '') AS ending",
    )
    over_clause = "OVER (PARTITION BY request_id ORDER BY block)"
    suffixes = (
        f"lag(ending, {offset}) IGNORE NULLS {over_clause}"
        for offset in range(overlap, 0, -1)
    )
    tail = right(concat_ws("", *map(expr, suffixes)), lit(overlap))
    reply_window = Window.partitionBy("request_id")
    preceding_window = reply_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_marker = col("holds_marker") | concat("tail", "head").contains(marker)
    return (
        summaries.withColumns(
            {"tail": tail, "stopped": F.max("stops").over(preceding_window)}
        )
        .filter("stopped IS NOT TRUE")
        .select(
            "request_id",
            "block",
            "tail",
            coalesce(F.max(has_marker).over(preceding_window), lit(False)).alias(
                "opened"
            ),
            F.max(has_marker).over(reply_window).alias("had_marker"),
        )
    )
