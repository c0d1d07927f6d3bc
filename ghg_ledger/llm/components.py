"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges are first contracted within each partition (Lattanzi et al., 2011), so the steps process about one edge per node
regardless of how many redundant edges the input contains.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghg_ledger.execution import checkpoint_to_shared_dir
from ghg_ledger.llm.batches import coalesce_batches
from ghg_ledger.operators.keyed import null_safe_join

_BYTES_PER_CONTRACTION = 1 << 23


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each pair of rows in ``left`` and ``right``, and return the updated roots.

    ``roots`` maps each row to the smallest row index in its component.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, _BYTES_PER_CONTRACTION):
        nodes, endpoints = np.unique(np.concatenate(edges.columns), return_inverse=True)
        roots = nodes[
            union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        ]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def contract_edges(edges: DataFrame) -> DataFrame:
    """Return a reduced set of edges, each from a ``node`` to a smaller ``root``, that preserves connectivity.

    Edges are repartitioned by their first column, which should be the low-degree endpoint. Each task processes about
    500,000 edges at a time and replaces them with one star per connected component.
    """
    typed_edges = edges.toDF("node", "root").select(
        F.col("node").cast("long"), F.col("root").cast("long")
    )
    partitioned_edges = (
        typed_edges.filter("node != root")
        .repartition("node")
        .sortWithinPartitions("node")
    )
    return partitioned_edges.mapInArrow(
        _contract_batches, "node long, root long"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return null_safe_join(edges, min_roots, ["root"], "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        null_safe_join(edges, min_roots, ["node"])
        .select(child.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select("node", F.lit(True).alias("is_leaf")).union(
        edges.select("root", F.lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return nodes.filter("is_leaf AND degree > 1").count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    See :func:`contract_edges` for the input format. No step collects a node's neighbours, so components can have any
    size.
    """
    edges = checkpoint_to_shared_dir(contract_edges(input_edges))
    while not _is_star_forest(edges):
        edges = checkpoint_to_shared_dir(_small_star(_large_star(edges)))
    return edges


def component_members(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that is connected to another, with the smallest node in its component as its ``group``."""
    node_roots = connected_components(edges)
    return node_roots.select(
        F.col("root").alias("group"), F.explode(F.array("node", "root")).alias("node")
    ).distinct()
