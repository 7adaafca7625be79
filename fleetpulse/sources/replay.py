"""Replay historical data into file-based or streaming jobs, for backfills and test runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    md5,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.sources.workspace import resolve_hadoop_path, create_scratch_dir

DEFAULT_DELIVERIES = 3

# Split archived files into parts of this many lines, so large files are unpacked in parallel.
LINES_PER_PART = 1 << 20


class Feed(NamedTuple):
    """A stored table and the name of its arrival timestamp column."""

    rows: DataFrame
    arrival: str

    def arrived(self, start: int, duration: int) -> DataFrame:
        """Filter to an arrival window given in microseconds, allowing predicate pushdown."""
        lower, upper = (
            timestamp_micros(lit(bound)) for bound in (start, start + duration - 1)
        )
        return self.rows.filter(col(self.arrival).between(lower, upper))


def unpack_lines(archive: DataFrame) -> str:
    """Write the lines of headerless archived files as text and return the output directory."""
    output_dir = f"{create_scratch_dir(archive.sparkSession, 'feed')}/files"
    archive.select("line").write.text(output_dir)
    return output_dir


def file_key() -> Column:
    """Return the partition value that ``unpack_files`` uses for an archived ``file_name``."""
    return md5("file_name").alias("file_key")


def unpack_files(archive: DataFrame, n_deliveries: int = 1) -> str:
    """Write archived files with their headers and return the staging directory.

    Each file is written under ``delivery=N/file_key=K``. Every part starts with the file's header,
    or with an empty line if it has none.
    """
    staging_dir = f"{create_scratch_dir(archive.sparkSession, 'feed')}/due"
    lines = archive.withColumn("part", expr(f"line_no div {LINES_PER_PART}"))
    headers = (
        lines.groupBy("file_name", "part")
        .agg(expr("max(if(line_no = 1, line, '')) AS line"), lit(1).alias("line_no"))
        .withColumn("line", F.max("line").over(Window.partitionBy("file_name")))
    )
    delivery = pmod(xxhash64("file_name"), lit(n_deliveries)).alias("delivery")
    partition_cols = ["delivery", "file_key", "part"]
    (
        headers.unionByName(lines.filter("line_no > 1"))
        .repartition("file_name", "part")
        .select(delivery, file_key(), "part", "line_no", "line")
        .sortWithinPartitions(*partition_cols, "line_no")
        .drop("line_no")
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .text(staging_dir)
    )
    return staging_dir


def land_delivery(
    spark: SparkSession, staging_dir: str, delivery: int, landing_dir: str
) -> None:
    """Move a delivery staged by this module, if present, to ``landing_dir``."""
    file_system, source = resolve_hadoop_path(
        spark, f"{staging_dir}/delivery={delivery}"
    )
    _, target = resolve_hadoop_path(spark, f"{landing_dir}/landed-{delivery}")
    if file_system.exists(source) and not file_system.rename(source, target):
        raise OSError(f"Could not land delivery {delivery} in {landing_dir}")


def compute_arrival_windows(feeds: Sequence[Feed], n_windows: int) -> range:
    """Return the starts, in microseconds, of equal windows covering all arrivals in ``feeds``."""
    arrivals = (
        feed.rows.select(unix_micros(feed.arrival).alias("at")) for feed in feeds
    )
    bounds = reduce(DataFrame.union, arrivals).agg(F.min("at"), F.max("at")).first()
    start, end = bounds[0] or 0, bounds[1] or 0
    duration = (end - start) // n_windows + 1
    return range(start, start + n_windows * duration, duration)


def replay(
    feeds: Sequence[Feed],
    start_query: Callable[..., StreamingQuery],
    n_deliveries: int = DEFAULT_DELIVERIES,
) -> None:
    """Deliver ``feeds`` as files in arrival order, running a streaming job after each delivery.

    ``start_query`` takes one stream per feed and starts a query that stops once all available data
    is processed. The job therefore resumes from its checkpoint for every delivery after the first.
    Rows with the same arrival time are delivered together.
    """
    spark = feeds[0].rows.sparkSession
    feed_dirs = [create_scratch_dir(spark, "replay") for _ in feeds]
    streams = []
    window_starts = compute_arrival_windows(feeds, n_deliveries)
    for feed, feed_dir in zip(feeds, feed_dirs):
        # A single partitioned write would make every task sort all of its rows by delivery.
        for delivery, window_start in enumerate(window_starts):
            delivery_df = feed.arrived(window_start, window_starts.step)
            if not delivery_df.isEmpty():
                delivery_df.write.parquet(f"{feed_dir}/due/delivery={delivery}")
        streams.append(
            spark.readStream.schema(feed.rows.schema).parquet(f"{feed_dir}/landed-*")
        )
    for delivery in range(n_deliveries):
        for feed_dir in feed_dirs:
            land_delivery(spark, f"{feed_dir}/due", delivery, feed_dir)
        start_query(*streams).awaitTermination()
