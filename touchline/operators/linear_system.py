"""Solve one sparse linear system per group, where each node is coupled to its neighbours.

For each node, `(ridge + sum of weights) * value - sum of weight * neighbour's value = sum of loads`.
The matrix is symmetric and diagonally dominant by `ridge`, so the conjugate gradient method converges
and the error in each value is bounded by the maximum residual divided by `ridge`.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns
from touchline.operators.joins import union_by_name
from touchline.operators.skew import find_hot_keys
from touchline.scratch import ScratchSpace, materialize

# The residual does not decrease monotonically, so stop only after this many iterations without a new minimum.
PATIENCE = 50

# Non-skewed groups are solved in batches of about this many edges.
EDGE_BATCH_SIZE = 200_000


def solve_neighbour_system(
    edges: DataFrame, group_cols: Sequence[str], ridge: float, tolerance: float = 1e-7
) -> DataFrame:
    """Return (*group_cols, node, value), with every value within `tolerance` of the exact solution.

    `edges` is a materialized table of (*group_cols, node, neighbour, weight, load) that lists each edge
    in both directions with the same weight. Non-skewed groups are solved within a task after one shuffle.
    Only hot groups run a distributed step per iteration. Edges with a null key are ignored.
    """
    edges = edges.dropna(subset=[*group_cols, "node", "neighbour"]).select(
        *group_cols, "node", "neighbour", "weight", "load"
    )
    hot_keys = find_hot_keys(edges, group_cols)
    with ScratchSpace(edges.sparkSession, "linear-system") as scratch:
        non_skewed_edges = (
            edges.filter(f"NOT {hot_keys.predicate}") if hot_keys else edges
        )
        solution_df = scratch.keep(
            _solve_in_tasks(non_skewed_edges, group_cols, ridge, tolerance)
        )
        max_residual = solution_df.selectExpr(
            "coalesce(max(abs(residual)), 0)"
        ).first()[0]
        if not max_residual <= tolerance * ridge:
            raise _convergence_error(max_residual)
        if hot_keys:
            solution_df = union_by_name(
                solution_df,
                _solve_distributed(
                    edges.filter(hot_keys.predicate),
                    group_cols,
                    ridge,
                    tolerance,
                    scratch,
                ),
            )
        return materialize(solution_df.select(*group_cols, "node", "value"))


def _solve_in_tasks(
    edges: DataFrame, group_cols: Sequence[str], ridge: float, tolerance: float
) -> DataFrame:
    """Solve each batch of groups as a single system and return (*group_cols, node, value, residual)."""

    def solve_batch(batch: pa.Table) -> pa.Table:
        def encode_columns(*columns: str) -> np.ndarray:
            values = pa.concat_arrays(
                [chunk for name in columns for chunk in batch[name].chunks]
            )
            return values.dictionary_encode().indices.to_numpy().astype(np.int64)

        endpoint_ids = encode_columns("node", "neighbour")
        for name in group_cols:
            endpoint_ids = np.unique(
                np.tile(encode_columns(name), 2) * len(endpoint_ids) + endpoint_ids,
                return_inverse=True,
            )[1]
        node, neighbour = np.split(endpoint_ids, 2)
        num_nodes = endpoint_ids.max() + 1
        weight = batch["weight"].to_numpy()
        diagonal = ridge + np.bincount(node, weight, num_nodes)
        residual = np.bincount(node, batch["load"].to_numpy(), num_nodes)

        value = np.zeros(num_nodes)
        direction = np.zeros(num_nodes)
        rho = np.inf
        best_residual = np.inf
        stalled_iterations = 0
        while (
            max_residual := np.abs(residual).max()
        ) > tolerance * ridge and stalled_iterations < PATIENCE:
            best_residual, stalled_iterations = (
                (max_residual, 0)
                if max_residual < best_residual
                else (best_residual, stalled_iterations + 1)
            )
            prev_rho = rho
            rho = np.sum(residual * residual / diagonal)
            direction = residual / diagonal + rho / prev_rho * direction
            matvec = diagonal * direction - np.bincount(
                node, weight * direction[neighbour], num_nodes
            )
            step = rho / np.sum(direction * matvec)
            value = value + step * direction
            residual = residual - step * matvec

        node_ids, row_indices = np.unique(node, return_index=True)
        nodes = batch.select([*group_cols, "node"]).take(row_indices)
        return nodes.append_column("value", [value[node_ids]]).append_column(
            "residual", [residual[node_ids]]
        )

    num_batches = max(ceil(edges.count() / EDGE_BATCH_SIZE), 1)
    numeric_cols = aliased_columns(
        **{name: f"coalesce(double({name}), 0D)" for name in ("weight", "load")}
    )
    batch_cols = aliased_columns(
        _batch=f"pmod(xxhash64({', '.join(group_cols)}), {num_batches})"
    )
    schema = edges.select(
        *group_cols, "node", *aliased_columns(value="0D", residual="0D")
    ).schema.toNullable()
    return (
        edges.select(*group_cols, "node", "neighbour", *numeric_cols, *batch_cols)
        .groupBy("_batch")
        .applyInArrow(solve_batch, schema)
    )


def _solve_distributed(
    edges: DataFrame,
    group_cols: Sequence[str],
    ridge: float,
    tolerance: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Solve all groups at once with the Chronopoulos-Gear variant of conjugate gradient.

    Each iteration needs one materialized table and one global aggregation. Nodes are assigned
    numeric IDs first, so the iterations shuffle IDs instead of names.
    """
    node_totals = edges.groupBy(*group_cols, "node").agg(
        *aliased_columns(
            diagonal=f"{ridge}D + sum(weight)", residual="double(sum(load))"
        )
    )
    indexed_nodes = scratch.keep(
        node_totals.select("*", *aliased_columns(id="monotonically_increasing_id()"))
    )
    for endpoint_col, id_col in (("node", "id"), ("neighbour", "source")):
        edges = edges.join(
            indexed_nodes.select(
                *group_cols, *aliased_columns(**{endpoint_col: "node", id_col: "id"})
            ),
            [*group_cols, endpoint_col],
        )
    indexed_edges = scratch.keep(edges.select("id", "source", "weight"))

    def add_neighbour_sums(nodes: DataFrame) -> DataFrame:
        scaled_residuals = nodes.select(
            *aliased_columns(source="id", scaled="residual / diagonal")
        ).hint("shuffle_hash")
        contributions = indexed_edges.join(scaled_residuals, "source").select(
            "id", *aliased_columns(pull="weight * scaled")
        )
        passthrough_aggs = {
            name: f"max({name})" for name in nodes.columns if name != "id"
        }
        return (
            union_by_name(nodes, contributions)
            .groupBy("id")
            .agg(*aliased_columns(**passthrough_aggs, pull="sum(pull)"))
        )

    rho = float("inf")
    step = 1.0
    best_residual = float("inf")
    stalled_iterations = 0
    initial_cols = aliased_columns(value="0D", direction="0D", response="0D")
    state = scratch.keep(
        add_neighbour_sums(
            indexed_nodes.select("id", "diagonal", "residual", *initial_cols)
        )
    )
    while stalled_iterations < PATIENCE:
        max_residual, new_rho, curvature = state.selectExpr(
            "coalesce(max(abs(residual)), 0)",
            "sum(residual * residual / diagonal)",
            "sum((residual - pull) * residual / diagonal)",
        ).first()
        if max_residual <= tolerance * ridge:
            return indexed_nodes.join(state.select("id", "value"), "id").select(
                *group_cols, "node", "value"
            )
        best_residual, stalled_iterations = (
            (max_residual, 0)
            if max_residual < best_residual
            else (best_residual, stalled_iterations + 1)
        )

        beta = new_rho / rho
        rho = new_rho
        step = new_rho / (curvature - beta * new_rho / step)
        state = scratch.supersede(
            state, add_neighbour_sums(_advance_state(state, beta, step))
        )
    raise _convergence_error(best_residual)


def _convergence_error(residual: float) -> ArithmeticError:
    return ArithmeticError(
        f"the largest residual is stuck at {residual:g}, above the tolerance"
    )


def _advance_state(state: DataFrame, beta: float, step: float) -> DataFrame:
    direction = f"(residual / diagonal + double('{beta!r}') * direction)"
    matvec = f"(residual - pull + double('{beta!r}') * response)"
    updated_cols = aliased_columns(
        residual=f"residual - double('{step!r}') * {matvec}",
        value=f"value + double('{step!r}') * {direction}",
        direction=direction,
        response=matvec,
    )
    return state.select("id", "diagonal", *updated_cols)
