"""Relay model output for interleaved replies as soon as each reply's reasoning section ends."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, expr

from fleetpulse import schemas
from fleetpulse.operators.replies import (
    REASONING_END_MARKER,
    ErrorMessages,
    classify_lines,
    encode_records,
)
from fleetpulse.operators.reply_blocks import (
    bookmarks,
    build_reply_blocks,
    extract_visible_records,
)
from fleetpulse.scale.skew import NO_HOT_KEYS, fits_broadcast_in_memory, join_dimension
from fleetpulse.sources.workspace import materialize
from fleetpulse.streaming.job import StreamJob

_MASK_BITS = 60


class ReplyRelay(StreamJob):
    """Reorder out-of-order model lines and append their user-visible content to ``records``.

    A line is buffered in ``waiting`` until all earlier lines of its reply have arrived.
    Each reply's processed lines are compacted into one bookmark record at the last ``seq``.
    A batch loads buffered lines and bookmarks only for the replies it contains. Each stored record
    also includes the JSON ``line`` sent to the client.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        marker: str = REASONING_END_MARKER,
        errors: ErrorMessages = ErrorMessages(),
    ):
        super().__init__(spark, folder)
        self.marker, self.errors = marker, errors
        self.records = self.table("records", f"{schemas.RECORDS}, line STRING")
        self.bookmarks = self.history("bookmarks", schemas.RECORDS, ["request_id"])
        self.waiting = self.history("waiting", schemas.MODEL_LINES, ["request_id"])

    def process(self, batch_df: DataFrame, batch_id: int | str) -> None:
        if self.waiting.has(batch_id):
            return
        lines = batch_df.unionByName(self.waiting.matching(batch_df))
        stored_bookmarks = self.bookmarks.matching(batch_df)
        seq_ranges = materialize(
            _find_ready_seq_ranges(lines, stored_bookmarks), "spans"
        )
        join_on_request = partial(
            join_dimension,
            keys=["request_id"],
            may_broadcast=fits_broadcast_in_memory(seq_ranges),
        )
        lines_with_ranges = join_on_request(lines, seq_ranges)
        ready_lines = classify_lines(
            lines_with_ranges.filter("seq > handled AND seq <= ready"), self.errors
        )
        active_ranges = seq_ranges.filter("ready > handled")
        active_bookmarks = join_on_request(
            stored_bookmarks, active_ranges, how="left_semi", key_source=NO_HOT_KEYS
        )
        resumed_records = ready_lines.drop("done").unionByName(active_bookmarks)
        blocks = materialize(build_reply_blocks(resumed_records, self.marker), "blocks")

        # This write order keeps retries idempotent across all three tables, wherever a batch fails.
        visible_records = join_on_request(
            extract_visible_records(blocks), active_ranges, key_source=lines
        )
        self.records.append(
            encode_records(visible_records.filter("seq > handled")), batch_id
        )
        new_bookmarks = join_on_request(
            bookmarks(blocks, self.marker), active_ranges, key_source=NO_HOT_KEYS
        )
        self.bookmarks.upsert(new_bookmarks.withColumnRenamed("ready", "seq"), batch_id)
        self.waiting.upsert(
            lines_with_ranges.filter("seq > ready").distinct(),
            batch_id,
            replacing=batch_df,
        )

    def result(self) -> DataFrame:
        return self.records.read().drop("line")


def _find_ready_seq_ranges(lines: DataFrame, stored_bookmarks: DataFrame) -> DataFrame:
    """Return the last ``handled`` seq and the last ``ready`` seq for each reply with new lines.

    Each line sets a bitmask bit at its offset from the bookmark. The first unset bit marks the gap.
    """
    handled = stored_bookmarks.selectExpr("request_id", "bigint(seq) AS handled")
    seqs = lines.select("request_id", "seq")
    offsets = (
        join_dimension(
            seqs,
            handled,
            ["request_id"],
            "left",
            may_broadcast=fits_broadcast_in_memory(handled),
        )
        .fillna({"handled": -1})
        .selectExpr("request_id", "handled", "seq - handled - 1 AS n")
        .filter("n >= 0")
    )
    # The second stack row adds an empty mask after a full one, so a gap at its start is detected.
    word_index = f"n div {_MASK_BITS}"
    next_word_index = f"(n + 1) div {_MASK_BITS}"
    bits_expr = f"stack(2, {word_index}, shiftleft(1L, n % {_MASK_BITS}), {next_word_index}, 0L) AS (word, bit)"
    first_unset = (
        f"word * {_MASK_BITS} + nullif(bit_count(mask & ~(mask + 1)), {_MASK_BITS})"
    )
    return (
        offsets.selectExpr("request_id", "handled", bits_expr)
        .groupBy("request_id", "handled", "word")
        .agg(bit_or("bit").alias("mask"))
        .groupBy("request_id", "handled")
        .agg(expr(f"handled + if(min(word) = 0, min({first_unset}), 0)").alias("ready"))
    )
