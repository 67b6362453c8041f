"""Near-duplicate vector detection using a forest of random-projection spill trees (Liu et al., 2004).

Each tree node splits its vectors by the sign of their projection onto its own random direction.
Vectors close to the hyperplane spill into both children. Vectors are compared exactly within leaves,
and pairs that meet the threshold are linked into connected components. The number of trees is chosen
so that a pair at the threshold shares a leaf with the target probability, regardless of the data.

Candidate pairs are never shuffled. Each pair is assigned to the first leaf its vectors share, so each
leaf can count its links locally and emit only enough of them to preserve connectivity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, log2, pi, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_columns
from touchline.llm.batches import Batches, map_batches, map_groups
from touchline.llm.links import find_spanning_links, with_component_ids
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.scratch import ScratchSpace, materialize

IS_COMPARABLE = """coalesce(label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> abs(x) < double('infinity')), false)"""

# Nodes pick their directions from a shared pool, so one matrix product covers all levels of all trees.
NUM_PROJECTIONS = 1024
VECTOR_BATCH_SIZE = 1024
LEAF_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for the spill tree forest.

    Nodes are split down to about `leaf_size` vectors. A node still larger than `tile_size` is split
    again, up to `extra_depth` levels beyond the largest label's expected depth. Nodes that remain
    oversized, such as dense clusters of near duplicates, are compared exhaustively in tiles across many
    tasks. `spill` is the overlap's half-width, as a fraction of the maximum distance between linked vectors.
    """

    leaf_size: int = 256
    tile_size: int = 1024
    extra_depth: int = 4
    spill: float = 0.25
    recall: float = 0.99
    seed: int = 0

    def margin(self, min_cosine: float) -> float:
        return self.spill * sqrt(2 - 2 * min_cosine)

    def n_trees(self, min_cosine: float, depth: int) -> int:
        """Return the tree count for `recall`, from an upper bound on the chance a split separates a pair at the threshold."""
        normal, gap = NormalDist(), 2 * self.spill
        overshoot = (
            2 * sqrt(2 - 2 * min_cosine) * (normal.pdf(gap) - gap * normal.cdf(-gap))
        )
        miss_probability = 1 - (1 - overshoot / sqrt(pi * (1 + min_cosine))) ** depth
        return (
            ceil(log(1 - self.recall) / log(miss_probability))
            if miss_probability
            else 1
        )


def group_similar_embeddings(
    vectors: DataFrame, min_cosine: float, config: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id, embedding, label).

    Rows are linked if they have the same label and dimension and their double-precision cosine similarity
    is at least `min_cosine`. Exact duplicates are always linked. `n_links` counts direct links,
    `component_id` is the minimum vec_id in the connected component, and `kept` flags rows with that id.

    A row has no links if its label is null or its vector is null, empty, zero, or has a null or
    non-finite element. Repeated rows count as exact duplicates. Other columns are ignored.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    vectors = vectors.select("vec_id", "label", "embedding")
    comparable = vectors.filter(IS_COMPARABLE)
    with ScratchSpace(vectors.sparkSession, "forest") as scratch:
        points = comparable.groupBy("label", "embedding").agg(
            F.count("*").alias("copies")
        )
        points = scratch.keep(
            points.withColumn("point", F.monotonically_increasing_id())
        )
        links = scratch.keep(
            _find_leaf_links(
                points,
                _assign_leaves(points, min_cosine, config, scratch),
                min_cosine,
                config,
            )
        )
        degrees = links.groupBy(F.col("one").alias("point")).agg(
            F.sum("n_links").alias("n_links")
        )
        linked = null_safe_join(
            comparable,
            points.join(degrees, "point", "left"),
            ["label", "embedding"],
            "inner",
        )
        linked = materialize(
            linked.select(
                "vec_id",
                "point",
                *aliased_columns(n_links="coalesce(n_links, 0) + copies - 1"),
            )
        )
        grouped = with_component_ids(linked, "vec_id", "point", links).select(
            "vec_id", "n_links", "component_id"
        )
    singletons = vectors.filter(f"NOT {IS_COMPARABLE}").select(
        "vec_id", *aliased_columns(n_links="0L", component_id="vec_id")
    )
    return union_by_name(grouped, singletons).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


def _assign_leaves(
    points: DataFrame, min_cosine: float, config: ForestConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return (point, node, size) for every leaf containing a point. Each label and dimension has its own trees."""
    points = points.withColumn("dimensions", F.size("embedding"))
    group_keys = ["label", "dimensions"]
    group_sizes = scratch.keep(
        points.groupBy(*group_keys).agg(F.count("*").alias("size"))
    )
    max_group_size = group_sizes.agg(F.max("size")).first()[0] or 1
    max_depth = (
        max(ceil(log2(max_group_size / config.leaf_size)), 0) + config.extra_depth
    )
    roots = (
        np.random.default_rng(config.seed)
        .integers(2**62, size=config.n_trees(min_cosine, max_depth))
        .tolist()
    )

    levels_expr = f"int(least(greatest(ceil(log2(size / {config.leaf_size})), 0), {max_depth} - depth))"
    split = F.expr(f"struct(node, depth, {levels_expr} AS levels)")
    root_points = null_safe_join(points, group_sizes, group_keys, "inner").withColumn(
        "depth", F.lit(0)
    )
    splits = F.transform(
        F.lit(roots),
        lambda root: F.struct(
            root.alias("node"), "depth", *aliased_columns(levels=levels_expr)
        ),
    )
    pending = root_points.withColumn("splits", splits)

    def route_batches(batches: Batches) -> Batches:
        for batch in batches:
            for same_dim_batch in _batch_by_dimension(batch):
                yield _route_to_child_nodes(
                    same_dim_batch, config.margin(min_cosine), config.seed
                )

    schema = points.select(
        *group_keys, "point", *aliased_columns(node="0L", depth="0")
    ).schema
    needs_split = (
        f"size > {max(config.tile_size, config.leaf_size)} AND depth < {max_depth}"
    )
    leaves = []
    while True:
        assignments = scratch.keep(
            map_batches(
                pending.select(*group_keys, "point", "embedding", "splits"),
                route_batches,
                schema,
            )
        )
        node_sizes = scratch.keep(
            assignments.groupBy(*group_keys, "node", "depth").agg(
                F.count("*").alias("size")
            )
        )
        with_sizes = null_safe_join(
            assignments, node_sizes, [*group_keys, "node", "depth"], "inner"
        )
        leaves.append(
            with_sizes.filter(f"NOT ({needs_split})").select("point", "node", "size")
        )
        if node_sizes.filter(needs_split).isEmpty():
            return union_by_name(*leaves)
        pending = (
            with_sizes.filter(needs_split)
            .groupBy("point")
            .agg(F.collect_list(split).alias("splits"))
            .join(points, "point")
        )


def _batch_by_dimension(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    dimensions = batch["dimensions"].to_numpy()
    for dimension in np.unique(dimensions):
        same_dim_batch = batch.filter(dimensions == dimension)
        yield from (
            same_dim_batch.slice(start, VECTOR_BATCH_SIZE)
            for start in range(0, len(same_dim_batch), VECTOR_BATCH_SIZE)
        )


def _route_to_child_nodes(
    batch: pa.RecordBatch, margin: float, seed: int
) -> pa.RecordBatch:
    """Route each vector down from each of its current nodes by the number of levels given in `splits`."""
    unit_vectors = _normalise_vectors(batch["embedding"])
    projections = unit_vectors @ np.random.default_rng(seed).normal(
        size=(unit_vectors.shape[1], NUM_PROJECTIONS)
    )
    rows = np.repeat(np.arange(len(batch)), batch["splits"].value_lengths())
    nodes, depths, levels = (
        field.to_numpy() for field in batch["splits"].flatten().flatten()
    )
    nodes, depths = nodes.view(np.uint64), depths + levels
    while (needs_split := levels > 0).any():
        projection = projections[rows, nodes % NUM_PROJECTIONS]
        masks = (
            ~needs_split,
            needs_split & (projection <= margin),
            needs_split & (projection > -margin),
        )
        nodes = np.concatenate(
            [
                nodes[masks[0]],
                _hash_node_ids(2 * nodes[masks[1]]),
                _hash_node_ids(2 * nodes[masks[2]] + 1),
            ]
        )
        rows, depths, levels = (
            np.concatenate([values[mask] for mask in masks])
            for values in (rows, depths, levels - 1)
        )
    routed = batch.select(["label", "dimensions", "point"]).take(rows)
    return routed.append_column("node", pa.array(nodes.view(np.int64))).append_column(
        "depth", pa.array(depths)
    )


def _hash_node_ids(nodes: np.ndarray) -> np.ndarray:
    nodes = nodes * np.uint64(0x9E3779B97F4A7C15)
    return nodes ^ (nodes >> 32)


def _find_leaf_links(
    points: DataFrame, leaves: DataFrame, min_cosine: float, config: ForestConfig
) -> DataFrame:
    """Return links between points as (one, other, n_links). Summing `n_links` by `one` counts a point's linked rows."""
    leaves_expr = f"sort_array(collect_list(struct(node, int(ceil(size / {config.tile_size})) AS n_tiles)))"
    tile_assignments = (
        leaves.groupBy("point")
        .agg(*aliased_columns(leaves=leaves_expr))
        .join(points, "point")
        .selectExpr("*", "posexplode(leaves) AS (rank, leaf)")
        .selectExpr(
            "*",
            "pmod(hash(point), leaf.n_tiles) AS tile",
            "explode(sequence(0, leaf.n_tiles - 1)) AS partner",
        )
        .select(
            *("label", "point", "copies", "embedding", "leaf.node", "tile"),
            *aliased_columns(
                low="least(tile, partner)", high="greatest(tile, partner)"
            ),
            *aliased_columns(
                dimensions="size(embedding)", earlier="slice(leaves.node, 1, rank)"
            ),
        )
    )
    tile_pair_keys = ["label", "dimensions", "node", "low", "high"]
    schema = "one long, other long, n_links long"
    return map_groups(
        tile_assignments,
        tile_pair_keys,
        lambda tiles: _compare_tiles(tiles, min_cosine),
        schema,
    )


def _compare_tiles(tiles: pa.Table, min_cosine: float) -> pa.Table:
    """Find links within one tile or between two tiles, excluding pairs that share an earlier leaf."""
    points, copies, tile_ids = (
        tiles[name].to_numpy() for name in ("point", "copies", "tile")
    )
    left, right = (
        np.flatnonzero(tile_ids == tiles[side][0].as_py()) for side in ("low", "high")
    )
    unit_vectors = _normalise_vectors(tiles["embedding"].combine_chunks())
    adjacency = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    if np.array_equal(left, right):
        adjacency = np.triu(adjacency, 1)
    row_mask = adjacency.any(axis=1)
    column_mask = adjacency.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    adjacency = adjacency[row_mask][:, column_mask]
    earlier_leaves = tiles["earlier"].combine_chunks()
    adjacency &= ~_share_a_leaf(earlier_leaves.take(left), earlier_leaves.take(right))

    src, dst = find_spanning_links(points[left], points[right], adjacency)
    endpoints = points[np.concatenate([left, right])]
    link_counts = np.concatenate(
        [
            adjacency @ copies[right],
            copies[left] @ adjacency,
            np.zeros(len(src), np.int64),
        ]
    )
    return pa.table(
        {
            "one": np.append(endpoints, src),
            "other": np.append(endpoints, dst),
            "n_links": link_counts,
        }
    )


def _share_a_leaf(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    def build_membership_matrix(
        leaf_lists: pa.ListArray, leaves: np.ndarray
    ) -> np.ndarray:
        row_indices = leaf_lists.value_parent_indices().to_numpy()
        leaf_ids = leaf_lists.flatten().to_numpy()
        in_batch = np.isin(leaf_ids, leaves)
        matrix = np.zeros((len(leaf_lists), len(leaves)), np.float32)
        matrix[row_indices[in_batch], np.searchsorted(leaves, leaf_ids[in_batch])] = 1
        return matrix

    common_leaves = np.intersect1d(
        left.flatten().to_numpy(), right.flatten().to_numpy()
    )
    shares_leaf = np.zeros((len(left), len(right)), bool)
    for start in range(0, len(common_leaves), LEAF_BATCH_SIZE):
        leaves = common_leaves[start : start + LEAF_BATCH_SIZE]
        shares_leaf |= (
            build_membership_matrix(left, leaves)
            @ build_membership_matrix(right, leaves).T
            > 0
        )
    return shares_leaf


def _normalise_vectors(embeddings: pa.ListArray) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Rescale first so that squaring very large or very small elements does not overflow or underflow.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
