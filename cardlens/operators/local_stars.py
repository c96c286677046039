"""A map-side combiner that rewrites each locally connected component as a star graph."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGE_BATCH_SIZE = 1_000_000


def as_local_stars(edges: DataFrame) -> DataFrame:
    """Compress paths in edges ``(a, b)``, preserving components without increasing the edge count.

    Within each bounded chunk of a partition, every node is linked to its minimum reachable node.
    """
    return edges.select("a", "b").mapInArrow(_iter_star_batches, "a bigint, b bigint")


def _iter_star_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        num_edges += batch.num_rows
        if num_edges >= _EDGE_BATCH_SIZE:
            yield _build_star_edges(np.hstack(chunk))
            chunk, num_edges = [], 0
    if chunk:
        yield _build_star_edges(np.hstack(chunk))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Link each node to its component's minimum id using union-find with path compression."""
    ids, indices = np.unique(edges, return_inverse=True)
    endpoints = indices.reshape(edges.shape)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = ids[parent] != ids
    return pa.record_batch({"a": ids[parent][is_leaf], "b": ids[is_leaf]})
