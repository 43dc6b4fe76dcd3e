"""Root resolution and connected components in a logarithmic number of passes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorbook.functions.rows import quoted, pack_struct
from tremorbook.sources.workspace import materialise

# Joins per pass before materialising. With n joins, each pass multiplies the hops covered by n + 1.
_JUMPS_PER_PASS = 3


def resolve_roots(
    nodes: DataFrame, id_col: str, parent_col: str, inherit: Sequence[str] = ()
) -> DataFrame:
    """Follow ``parent_col`` to the row with no parent and add that row's id as ``root``.

    ``hops`` is the distance to the root, and the ``inherit`` columns take the root's values. Every
    non-null parent must reference an existing row, and there must be no cycles.

    Uses pointer jumping, so the distance covered grows geometrically. Only unresolved rows are
    rewritten in each pass. Many rows may share an ancestor, but adaptive query execution can split
    that skew because both sides of every join are read from materialised tables.
    """
    state = materialise(
        nodes.selectExpr(
            "*",
            f"coalesce({quoted(parent_col)}, {quoted(id_col)}) AS root",
            f"bigint({quoted(parent_col)} IS NOT NULL) AS hops",
            f"{quoted(parent_col)} IS NULL AS _arrived",
        ),
        "links",
    )
    propagated_cols = ["root", "_arrived", *inherit]
    jump_exprs = {name: quoted(name) for name in state.columns}
    jump_exprs |= {name: f"_ahead.{quoted(name)}" for name in propagated_cols}
    jump_exprs["hops"] = "hops + _ahead.hops AS hops"
    resolved = state.filter("_arrived")
    unresolved = state.filter("NOT _arrived")
    while not unresolved.isEmpty():
        ancestors = resolved.union(unresolved).selectExpr(
            f"{quoted(id_col)} AS root",
            f"{pack_struct([*propagated_cols, 'hops'])} AS _ahead",
        )
        for _ in range(_JUMPS_PER_PASS):
            unresolved = unresolved.join(ancestors, "root").selectExpr(
                *jump_exprs.values()
            )
        state = materialise(unresolved, "links")
        resolved = resolved.union(state.filter("_arrived"))
        unresolved = state.filter("NOT _arrived")
    return resolved.drop("_arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (a, b) with the smallest node in its component.

    Each node takes its smallest neighbour as its parent, if that neighbour is smaller than itself,
    and the resulting trees are contracted to their roots. The number of nodes that still have edges
    at least halves every two passes. ``edges`` is read more than once.
    """
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    parents = symmetric_edges.groupBy("node").agg(
        expr("min(IF(neighbour < node, neighbour, NULL)) AS link")
    )
    node_roots = resolve_roots(parents, "node", "link").select("node", "root")
    contracted_edges = (
        edges.join(node_roots.toDF("a", "root_a"), "a")
        .join(node_roots.toDF("b", "root_b"), "b")
        .filter("root_a != root_b")
        .selectExpr("least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b")
        .distinct()
    )
    remaining_edges = materialise(contracted_edges, "edges")
    if remaining_edges.isEmpty():
        return node_roots.toDF("node", "component")
    root_components = connected_components(remaining_edges).toDF("root", "component")
    return node_roots.join(root_components, "root", "left").selectExpr(
        "node", "coalesce(component, root) AS component"
    )
