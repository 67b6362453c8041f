"""Group documents into connected components using near-duplicate links."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.components import connected_components
from touchline.operators.joins import null_safe_join


def find_spanning_links(
    left_ids: np.ndarray, right_ids: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the `adjacency` matrix to at most one link per node, preserving its connected components.

    `left_ids` and `right_ids` are the node ids of the matrix's rows and columns. For a tile full of
    near duplicates, the number of links is therefore linear in the tile size rather than quadratic.
    """
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    src, dst = np.nonzero(adjacency[rows][:, columns])
    dst += len(rows)
    nodes = np.concatenate([left_ids[rows], right_ids[columns]])
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots][is_non_root]


def with_component_ids(
    members: DataFrame, id_col: str, node_col: str, links: DataFrame
) -> DataFrame:
    """Add `component_id` to `members`: the minimum `id_col` value reachable through `links` (one, other).

    Links connect values of `node_col`, and members with the same node belong to the same component.
    `members` is read twice.
    """
    components = connected_components(links, "one", "other").withColumnRenamed(
        "node", node_col
    )
    labelled = null_safe_join(members, components, [node_col]).withColumn(
        "component", F.coalesce("component", node_col)
    )
    min_ids = labelled.groupBy("component").agg(F.min(id_col).alias("component_id"))
    return null_safe_join(labelled, min_ids, ["component"])
