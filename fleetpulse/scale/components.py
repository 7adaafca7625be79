"""Connected components of a graph whose nodes are strings or numbers.

Each task first runs union-find on its own edges. Components that span partitions are then merged
by alternating large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). The number of iterations is logarithmic in the component size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, posexplode

from fleetpulse.scale.skew import join_dimension
from fleetpulse.sources.workspace import materialize

# Bounds a task's memory: about a million edges at Spark's default Arrow batch size.
_BATCHES_PER_MERGE = 100


def connected_components(edges_df: DataFrame, partition_col: str) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component.

    ``edges_df`` has the columns ``a`` and ``b``. Root nodes have no output row. Edges with the
    same ``partition_col`` value are co-located unless the partition is too large. A good choice
    reduces the number of iterations; the result is the same either way.
    """
    partitioned_df = edges_df.hint("rebalance", partition_col).select("a", "b")
    schema = partitioned_df.toDF("node", "root").schema.toNullable()
    links_df = materialize(
        partitioned_df.mapInArrow(_local_union_find, schema), "links"
    )
    while not _has_converged(links_df):
        links_df = materialize(_large_star(links_df), "links")
        links_df = materialize(_small_star(links_df), "links")
    return links_df


def _local_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find, linking larger roots to smaller ones and compressing paths."""
    while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
        nodes = pa.concat_arrays(
            [batch[column] for column in ("a", "b") for batch in chunk]
        )
        node_ids = nodes.unique().sort()
        endpoints = pc.index_in(nodes, node_ids).to_numpy().reshape(2, -1)
        roots = np.arange(len(node_ids))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
        yield pa.record_batch(
            {"node": node_ids.take(non_roots), "root": node_ids.take(roots[non_roots])}
        )


def _has_converged(links_df: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a parent."""
    roles_df = links_df.select(
        posexplode(array("node", "root")).alias("is_root", "name")
    )
    counts_df = roles_df.groupBy("name").agg(
        expr("count_if(is_root = 0) + max(is_root) AS n_roles")
    )
    return counts_df.filter("n_roles > 1").isEmpty()


def _min_root_per_node(links_df: DataFrame) -> DataFrame:
    return links_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = join_dimension(
        links_df, _min_root_per_node(links_df).toDF("root", "lowest"), ["root"], "left"
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined_df = join_dimension(links_df, _min_root_per_node(links_df), ["node"])
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
