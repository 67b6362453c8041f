"""Connected components by randomised contraction.

Each node is labelled with the minimum-hash node among itself and its neighbours, and nodes with the
same label are merged. Each iteration removes a constant fraction of the nodes in expectation,
regardless of topology, so even a long chain needs only O(log n) iterations on a shrinking graph
(Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns
from touchline.operators.sides import unpivot_mirrored
from touchline.scratch import ScratchSpace, materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return (node, component) for every node that has an edge to another node.

    Edges are undirected and may contain duplicates. Each component is labelled by one of its nodes.
    """
    with ScratchSpace(input_edges.sparkSession, "components") as scratch:
        edges = scratch.keep(_distinct_edges(input_edges, src_col, dst_col))
        label_history = []
        while not label_history or not edges.isEmpty():
            label_history.append(
                scratch.keep(_label_by_min_neighbour(edges, seed=len(label_history)))
            )
            edges = scratch.supersede(edges, _contract_edges(edges, label_history[-1]))

        # Later iterations have fewer nodes, so resolve the labels in reverse order.
        resolved = label_history.pop()
        for labels in reversed(label_history):
            final_labels = resolved.select(
                *aliased_columns(label="node", final="label")
            )
            resolved = labels.join(final_labels, "label", "left").select(
                "node", *aliased_columns(label="coalesce(final, label)")
            )
        return materialize(resolved.withColumnRenamed("label", "component"))


def _distinct_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = aliased_columns(
        low=f"least({src_col}, {dst_col})", high=f"greatest({src_col}, {dst_col})"
    )
    return edges.filter(f"{src_col} != {dst_col}").select(*endpoints).distinct()


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    low, high = (
        f"struct(xxhash64({endpoint}, {seed}) AS draw, {endpoint} AS id)"
        for endpoint in ("low", "high")
    )
    candidate_labels = unpivot_mirrored(
        edges, [f"least({low}, {high}) AS offer"], {"node": ("low", "high")}
    )
    return candidate_labels.groupBy("node").agg(*aliased_columns(label="min(offer).id"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("low", "high"):
        edges = edges.join(labels.toDF(endpoint, f"{endpoint}_label"), endpoint)
    return _distinct_edges(edges, "low_label", "high_label")
