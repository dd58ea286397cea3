"""Connected components of a graph stored as a DataFrame of edges."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.llm.frames import salted_lookup_join, materialise

# Maximum number of edges processed by the final single task.
MAX_LOCAL_EDGES = 1_000
# Number of edges a task buffers before reducing them: 16 MB of node ids.
_EDGE_BATCH_SIZE = 1_000_000


def connected_components(
    edges_df: DataFrame, task_links: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``node, root`` for every node that is not the root of its component.

    ``edges_df`` has the integer columns ``node`` and ``other``. Each partition reduces its edges
    to star graphs, initially and after every iteration. An iteration uses joins to contract each
    node into its first neighbour in a pseudo-random order, which shrinks the graph geometrically.
    Once at most ``task_links`` edges remain, a single task computes their components. Every
    iteration is materialised.
    """
    # Materialise first: if a Python UDF produced the edges, a task would hold two Python workers.
    edges_df = materialise(_reduce_edges(materialise(edges_df, "links")), "links")
    contractions = []
    while edges_df.count() > task_links:
        contractions.append(
            materialise(
                _find_min_neighbours(edges_df, seed=len(contractions)), "contraction"
            )
        )
        for endpoint in ("node", "other"):
            edges_df = _relabel(edges_df, endpoint, contractions[-1])
        endpoints = F.least("node", "other").alias("node"), F.greatest(
            "node", "other"
        ).alias("other")
        edges_df = materialise(
            _reduce_edges(
                edges_df.filter("node != other").select(*endpoints).distinct()
            ),
            "links",
        )
    roots_df = materialise(
        edges_df.coalesce(1).mapInArrow(
            _compute_local_components, "node long, root long"
        ),
        "roots",
    )
    for contraction_df in reversed(contractions):
        # Labels in a contracted graph identify groups, so they do not apply to a relabelled node.
        unchanged_df = roots_df.join(contraction_df, "node", "left_anti")
        relabelled_df = _relabel(contraction_df, "root", roots_df).filter(
            "node != root"
        )
        roots_df = materialise(relabelled_df.unionByName(unchanged_df), "roots")
    return roots_df.select("node", "root")


def compute_star_edges(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node id in its component."""
    node_ids, edges = np.unique(np.concatenate([sources, targets]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(node_ids))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root = parent != np.arange(len(node_ids))
    return node_ids[non_root], node_ids[parent[non_root]]


def _reduce_edges(edges_df: DataFrame) -> DataFrame:
    """Remove redundant edges within each partition, preserving the connected components."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, n_buffered = [], 0
        for batch in batches:
            buffered.append(batch)
            n_buffered += len(batch)
            if n_buffered >= _EDGE_BATCH_SIZE:
                yield from _compute_local_components(buffered)
                buffered, n_buffered = [], 0
        yield from _compute_local_components(buffered)

    endpoints_df = edges_df.select(
        F.col("node").cast("long"), F.col("other").cast("long")
    )
    return endpoints_df.mapInArrow(
        reduce_partition, "node long, root long"
    ).withColumnRenamed("root", "other")


def _find_min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    symmetric_df = edges_df.unionByName(
        edges_df.selectExpr("other AS node", "node AS other")
    )
    neighbour_hash = F.xxhash64(F.lit(seed), "other")
    candidates_df = symmetric_df.filter(
        neighbour_hash < F.xxhash64(F.lit(seed), "node")
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("other", neighbour_hash).alias("root")
    )


def _relabel(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    lookup_df = mapping_df.select(
        F.col("node").alias(column), F.col("root").alias("moved_to")
    )
    joined_df = salted_lookup_join(df, lookup_df, column)
    return joined_df.withColumn(column, F.coalesce("moved_to", column)).drop("moved_to")


def _compute_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        edges = pa.concat_batches(buffered)
        nodes, roots = compute_star_edges(
            edges["node"].to_numpy(), edges["other"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots})
