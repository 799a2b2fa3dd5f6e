"""Compute connected components from pairs of duplicates."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.tasks import map_batches
from tillhouse.operators.components import connected_components
from tillhouse.sources.scratch import Workspace

# Approximate upper bound on the number of edges a task contracts at once.
LINKS_PER_TASK = 1 << 20


def components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``component``, the smallest connected node id.

    Each task first contracts batches of about a million edges into stars, so few distributed iterations are needed.
    """
    edges = workspace.store(links.toDF("left", "right"))
    num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    star_edges = map_batches(
        edges.coalesce(num_partitions),
        partial(_contract_edges, LINKS_PER_TASK),
        "node long, root long",
    )
    return connected_components(workspace.store(star_edges)).filter("node != component")


def label_components(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label nodes 0, 1, ... with the smallest node id in their component, given edges from ``left`` to ``right``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


def _contract_edges(at_once: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= at_once:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> dict:
    nodes, endpoint_indices = np.unique(
        np.concatenate([edges["left"], edges["right"]]), return_inverse=True
    )
    roots = nodes[label_components(*np.split(endpoint_indices, 2), len(nodes))]
    return {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
