"""Detect duplicate rows that describe the same earthquake under different keys.

Two rows are linked if they are close in both time and space, and a duplicate group is a connected
component of those links. Pairwise row comparison does not scale to an earthquake swarm, so grid
cells are compared instead:

1. Partition space and time into cells small enough that all rows in a cell are linked.
2. Summarise each cell as its bounding box and the few boundary points on the box's sides.
3. Link two nearby cells if any of their boundary points are linked, and prune the pair if their
   boxes are too far apart. Subdivide and retry the rare unresolved pairs, finally falling back to
   comparing their few remaining positions directly.
4. Compute the groups as the connected components of the cells.
"""

import itertools
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorbook.functions import geo, times
from tremorbook.functions.geo import AXES, number
from tremorbook.operators.graphs import connected_components
from tremorbook.sources.workspace import materialise

_DIMENSIONS = (*AXES, "t")

# Join block width as a multiple of the match thresholds. This bounds the number of cells per block.
_BLOCK_WIDTH = 4

# After this many subdivisions a cell spans about a millimetre and has few distinct positions.
_MAX_SUBDIVISIONS = 26


@dataclass(frozen=True)
class _MatchThresholds:
    km: float
    micros: int

    @property
    def side(self) -> float:
        return max(self.km, 1e-6) / math.sqrt(3) * (1 - 1e-9)

    def cell(self, level: int) -> str:
        """Return a SQL expression for a row's grid cell, with each side halved ``level`` times."""
        period = self.micros + 1
        indexes = [geo.grid_index(axis, self.side / 2**level) for axis in AXES]
        indexes.append(times.floor_div("t", period))
        indexes.append(f"floor(pmod(t, {period}) / {period} * {2**level})")
        return f"array({', '.join(indexes)})"

    def within(self, deltas: dict[str, str]) -> str:
        squared_distance = " + ".join(f"pow({deltas[axis]}, 2)" for axis in AXES)
        return f"({deltas['t']} <= {self.micros} AND {squared_distance} <= {number(self.km**2)})"


def _summarise_cells(
    points: DataFrame, group_columns: list[str], *extra_aggs: str
) -> DataFrame:
    """Aggregate points into cells, each with a ``shape`` struct.

    ``shape`` holds the bounding box, the boundary points, and whether those cover every row.
    """
    bound_aggs = {"low": "min", "high": "max"}
    extrema = {
        f"{dim}_{bound}": f"{agg}_by(struct(x, y, z, t), {dim})"
        for dim in _DIMENSIONS
        for bound, agg in bound_aggs.items()
    }
    cells = points.groupBy(*group_columns).agg(
        expr("count(*) AS rows"),
        *(expr(sql).alias(name) for name, sql in extrema.items()),
        *map(expr, extra_aggs),
    )
    bbox = ", ".join(f"{name}.{name[0]} AS {name}" for name in extrema)
    boundary_points = f"array_distinct(array({', '.join(extrema)}))"
    shape = f"struct({bbox}, {boundary_points} AS sites, size({boundary_points}) = rows AS is_whole)"
    return cells.selectExpr("*", f"{shape} AS shape").drop(*extrema)


def _find_candidate_cell_pairs(
    cells: DataFrame, thresholds: _MatchThresholds
) -> DataFrame:
    """Self-join cells on their block, returning each candidate pair once as ``a`` and ``b``."""
    search_radii = {
        **dict.fromkeys(AXES, thresholds.km + 1e-3),
        "t": thresholds.micros + 1000,
    }
    block_keys = []
    right_cells = cells.selectExpr(
        "first_unid AS b", "cell AS cell_b", "shape AS shape_b"
    )
    for dim, radius in search_radii.items():
        block_width = _BLOCK_WIDTH * radius
        block_keys.append(
            f"{geo.grid_index(f'shape.{dim}_low', block_width)} AS block_{dim}"
        )
        # A cell's block is set by its box's lower bound, which may be one cell width further away.
        cell_width = radius if dim == "t" else thresholds.side
        lower_bound = f"shape_b.{dim}_low - {number(cell_width)}"
        blocks = geo.grid_range(lower_bound, f"shape_b.{dim}_high", radius, block_width)
        right_cells = right_cells.selectExpr("*", f"explode({blocks}) AS block_{dim}")
    left_cells = cells.selectExpr(
        "first_unid AS a", "cell AS cell_a", "shape AS shape_a", *block_keys
    )
    return left_cells.join(right_cells, [f"block_{dim}" for dim in _DIMENSIONS]).filter(
        "a < b"
    )


def _prune_cell_pairs(pairs: DataFrame, thresholds: _MatchThresholds) -> DataFrame:
    """Keep the cell pairs that are linked or still unresolved."""
    bbox_gaps = {
        dim: geo.interval_gap(
            *(
                f"shape_{side}.{dim}_{bound}"
                for side in "ab"
                for bound in ("low", "high")
            )
        )
        for dim in _DIMENSIONS
    }
    is_match = thresholds.within(
        {dim: f"abs(p.{dim} - q.{dim})" for dim in _DIMENSIONS}
    )
    return (
        pairs.filter(thresholds.within(bbox_gaps))
        .selectExpr(
            "a",
            "b",
            "cell_a",
            "cell_b",
            f"exists(shape_a.sites, p -> exists(shape_b.sites, q -> {is_match})) AS is_linked",
            "shape_a.is_whole AND shape_b.is_whole AS is_settled",
        )
        .filter("is_linked OR NOT is_settled")
    )


def _compare_positions(
    pairs: DataFrame, points: DataFrame, thresholds: _MatchThresholds
) -> DataFrame:
    """Compare distinct positions pairwise and return the cell pairs with at least one link."""
    positions = points.selectExpr(
        "cell", f"struct({', '.join(_DIMENSIONS)})"
    ).distinct()
    is_match = thresholds.within(
        {dim: f"abs(p.{dim} - q.{dim})" for dim in _DIMENSIONS}
    )
    left = positions.toDF("cell_a", "p")
    right = positions.toDF("cell_b", "q")
    position_pairs = pairs.join(left, "cell_a").join(right, "cell_b")
    return materialise(
        position_pairs.filter(is_match).select("a", "b").distinct(), "close-calls"
    )


def _find_linked_cells(
    points: DataFrame, cells: DataFrame, thresholds: _MatchThresholds
) -> DataFrame:
    """Return the linked cell pairs, identifying each cell by its minimum key."""
    pairs = _find_candidate_cell_pairs(cells, thresholds)
    edge_dfs = []
    for level in itertools.count(1):
        pruned = materialise(_prune_cell_pairs(pairs, thresholds), "cell-pairs")
        edge_dfs.append(pruned.filter("is_linked").select("a", "b"))
        unresolved = pruned.filter("NOT is_linked").join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            break
        if level > _MAX_SUBDIVISIONS:
            edge_dfs.append(_compare_positions(unresolved, points, thresholds))
            break
        parents = unresolved.selectExpr(
            "explode(array(cell_a, cell_b)) AS parent"
        ).distinct()
        subdivided = points.selectExpr(
            *_DIMENSIONS, "cell AS parent", f"{thresholds.cell(level)} AS cell"
        )
        points = materialise(
            subdivided.join(parents, "parent", "left_semi"), "open-cells"
        )
        children = _summarise_cells(points, ["parent", "cell"]).select(
            "parent", "cell", "shape"
        )
        pairs = unresolved.selectExpr(
            "a", "b", "cell_a AS parent_a", "cell_b AS parent_b"
        )
        for side in "ab":
            aliased_children = children.toDF(
                f"parent_{side}", f"cell_{side}", f"shape_{side}"
            )
            pairs = pairs.join(aliased_children, f"parent_{side}")
    return reduce(DataFrame.union, edge_dfs)


def find_duplicate_groups(
    quakes: DataFrame, max_seconds: float = 16, max_km: float = 100
) -> DataFrame:
    """Return the quakes in groups of two or more, with group ID, size and a preferred-row flag.

    The group ID is the group's minimum key. The preferred row is the most recently updated one.
    """
    thresholds = _MatchThresholds(
        geo.chord_km(max_km), int(max_seconds * times.MICROS_PER_SECOND)
    )
    points = (
        quakes.filter(f"{geo.has_valid_location()} AND time IS NOT NULL")
        .selectExpr(
            "unid",
            "lastupdate",
            f"{times.epoch_micros('time')} AS t",
            *geo.to_cartesian_columns(),
        )
        .selectExpr("*", f"{thresholds.cell(0)} AS cell")
    )
    staleness = f"coalesce(-{times.epoch_micros('lastupdate')}, {2**63 - 1})"
    cells = materialise(
        _summarise_cells(
            points,
            ["cell"],
            "min(unid) AS first_unid",
            f"min(struct({staleness} AS staleness, unid)) AS freshest",
        ),
        "cells",
    )
    components = connected_components(
        _find_linked_cells(points, cells, thresholds)
    ).toDF("first_unid", "component")
    grouped_cells = materialise(
        cells.join(components, "first_unid", "left")
        .filter("rows > 1 OR component IS NOT NULL")
        .selectExpr(
            "cell", "rows", "freshest", "coalesce(component, first_unid) AS group_id"
        ),
        "grouped-cells",
    )
    groups = grouped_cells.groupBy("group_id").agg(
        expr("sum(rows) AS group_size"), expr("min(freshest).unid AS preferred")
    )
    return (
        points.join(grouped_cells, "cell")
        .join(materialise(groups, "groups"), "group_id")
        .selectExpr(
            "unid", "group_id", "group_size", "unid = preferred AS is_preferred"
        )
    )
