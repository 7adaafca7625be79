"""Extract the main text of web pages by minimum-cut labelling.

A linear classifier scores each block with its log-odds of being content. The score becomes the
capacity of the block's edge from the source (content) or to the sink (boilerplate). Smoothness
edges connect blocks that are adjacent or share a close ancestor, and penalise giving them different
labels. The minimum cut is the lowest-cost labelling: it keeps a short line inside the article and
drops a long one surrounded by links.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, col, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fleetpulse.llm.block_classifier import PRIOR_WEIGHTS, log_odds
from fleetpulse.llm.html_blocks import BLOCK_TYPE, read_blocks
from fleetpulse.llm.texts import slice_batches, text_or_empty

# Cut penalties for adjacent and sibling blocks. The sibling cost halves with each extra tree hop.
ADJACENCY_COST = 0.25
SIBLING_COST = 1.0

# Scale capacities to integers so that the flow computation is exact.
_CAPACITY_SCALE = 100


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each page, using only its ``html``.

    Content blocks are joined in page order, separated by a blank line. The text is empty if the
    page is null or has no content. Malformed HTML is parsed on a best-effort basis. ``weights``
    come from ``fit_weights``; the default is the untrained classifier.
    """
    content = F.filter("blocks.text", lambda _, index: col("is_content")[index])
    text = array_join(content, "\n\n").alias("text")
    return label_blocks(pages, weights).select("page_id", "url", text)


def label_blocks(
    pages: DataFrame, weights: Mapping[str, float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Return each page's ``blocks`` with parallel ``log_odds`` and ``is_content`` arrays."""

    def label_batch(scores: pa.Array, paths: pa.Array) -> pa.Array:
        labels = (
            minimum_cut(
                [round(_CAPACITY_SCALE * score) for score in page_scores.as_py()],
                build_smoothness_edges(page_paths.as_py()),
            )
            for page_scores, page_paths in zip(scores, paths)
        )
        return pa.array(labels, pa.list_(pa.bool_()))

    block_scores = transform("blocks", lambda block: log_odds(block, weights))
    is_content = arrow_udf(label_batch, "ARRAY<BOOLEAN>")("log_odds", "blocks.path")
    return (
        _parse_pages(pages)
        .withColumn("log_odds", block_scores)
        .withColumn("is_content", is_content)
    )


def build_smoothness_edges(paths: Sequence[Sequence[int]]) -> list[dict[int, int]]:
    """Build a neighbour-to-capacity map for each block from the blocks' nearest ancestors."""
    edges, last_descendant = [{} for _ in paths], {}

    def add_edge(u: int, v: int, cost: float) -> None:
        edges[u][v] = edges[v][u] = edges[u].get(v, 0) + round(_CAPACITY_SCALE * cost)

    for block, path in enumerate(paths):
        if block:
            add_edge(block - 1, block, ADJACENCY_COST)
        for hops, ancestor in enumerate(path):
            if ancestor in last_descendant:
                prev_block, prev_hops = last_descendant[ancestor]
                add_edge(
                    prev_block, block, SIBLING_COST / 2 ** max(hops + prev_hops - 2, 0)
                )
                break
        for hops, ancestor in enumerate(path):
            last_descendant[ancestor] = block, hops
    return edges


def minimum_cut(terminals: list[int], residual: list[dict[int, int]]) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Mutates both arguments.

    A positive terminal value is the capacity from the source; a negative one is the capacity to
    the sink. Flow is pushed from each node in turn along shortest augmenting paths. Once a node
    cannot reach the sink, neither can any node reachable from it, so all of them are assigned to
    the source side and skipped by later searches.
    """
    source_side = [False] * len(terminals)
    for start in range(len(terminals)):
        while terminals[start] > 0 and not source_side[start]:
            parents, queue = {start: start}, deque([start])
            while queue and terminals[queue[0]] >= 0:
                node = queue.popleft()
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in parents
                        and not source_side[neighbour]
                    ):
                        parents[neighbour] = node
                        queue.append(neighbour)
            if not queue:
                for node in parents:
                    source_side[node] = True
                break
            end = node = queue[0]
            path = []
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(
                terminals[start], -terminals[end], *(residual[u][v] for u, v in path)
            )
            terminals[start] -= flow
            terminals[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return source_side


def _parse_pages(pages: DataFrame) -> DataFrame:
    blocks_type = DataType.fromDDL(f"ARRAY<{BLOCK_TYPE}>")
    arrow_type = to_arrow_type(blocks_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            blocks = pa.array(
                [*map(read_blocks, batch["text"].to_pylist())], arrow_type
            )
            yield batch.drop_columns("text").append_column("blocks", blocks)

    raw_pages = pages.select("page_id", "url", text_or_empty("html").alias("text"))
    schema = raw_pages.drop("text").schema.toNullable().add("blocks", blocks_type)
    return raw_pages.mapInArrow(parse_batches, schema)
