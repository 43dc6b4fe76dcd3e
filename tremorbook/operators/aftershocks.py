"""Link earthquakes to a main shock through chains of stronger, earlier, nearby quakes.

A quake's parent is its most recent candidate. A dense sequence can have millions of candidates per
quake, so a branch-and-bound search replaces the all-pairs join. Potential parents are partitioned
by spatial patch and time period, ranked newest first, and grouped into a tree of bundles with a
fan-out of 16. For each quake, the search expands only the bundles that could contain a candidate
more recent than the best found so far. Patches are small relative to the distance limit, which
keeps the bundles' bounding boxes tight.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tremorbook.functions import geo, times
from tremorbook.functions.geo import AXES, number
from tremorbook.functions.seismic import is_valid_magnitude
from tremorbook.operators.graphs import resolve_roots
from tremorbook.operators.ordering import LogOrder, running_sum
from tremorbook.sources.workspace import materialise

_BUNDLE_BITS = 4
_PATCHES_PER_LIMIT = 4
_CELL_KEY = [*(f"cell_{axis}" for axis in AXES), "period"]
_PATCH_KEY = [*(f"patch_{axis}" for axis in AXES), "period"]


@dataclass(frozen=True)
class _SearchLimits:
    km: float
    micros: int

    @property
    def side(self) -> float:
        return 2 * self.km + 1

    def is_near(self, deltas: list[str]) -> str:
        return f"{' + '.join(f'pow({delta}, 2)' for delta in deltas)} <= {number(self.km**2)}"

    def may_hold_candidate(self) -> str:
        deltas = [
            geo.interval_gap(a, a, f"bundle.{a}_low", f"bundle.{a}_high") for a in AXES
        ]
        return (
            f"bundle.strongest.mag > mag AND bundle.t_low < t "
            f"AND bundle.t_high >= t - {self.micros} AND {self.is_near(deltas)}"
        )

    def strongest_is_candidate(self) -> str:
        deltas = [f"bundle.strongest.{axis} - {axis}" for axis in AXES]
        in_time_window = f"t - bundle.strongest.t BETWEEN 1 AND {self.micros}"
        return f"bundle.strongest.mag > mag AND {in_time_window} AND {self.is_near(deltas)}"


def _build_bundles(ranked_df: DataFrame, level: int) -> DataFrame:
    """Build the bundles for one tree level. ``rank`` orders quakes across cells, newest first."""
    member_sql = "struct(mag, t, x, y, z, struct(age, unid) AS rank)"
    aggregates = {
        "strongest": f"max({member_sql})",
        "best_rank": "min(struct(age, unid))",
    }
    for name in (*AXES, "t"):
        aggregates |= {f"{name}_low": f"min({name})", f"{name}_high": f"max({name})"}
    fields_sql = ", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())
    bundle_no = expr(f"shiftright(place - 1, {_BUNDLE_BITS * level}) AS bundle_no")
    return (
        ranked_df.groupBy(*_PATCH_KEY, bundle_no)
        .agg(expr(f"struct({fields_sql}) AS bundle"))
        .selectExpr(f"array({', '.join(_PATCH_KEY)}) AS origin", "bundle_no", "bundle")
    )


def _filter_valid_quakes(quakes: DataFrame, limits: _SearchLimits) -> DataFrame:
    return (
        quakes.filter(
            f"{geo.has_valid_location()} AND time IS NOT NULL AND {is_valid_magnitude()}"
        )
        .selectExpr(
            "unid",
            "mag",
            f"{times.epoch_micros('time')} AS t",
            *geo.to_cartesian_columns(),
        )
        .selectExpr(
            "*",
            *(f"{geo.grid_index(axis, limits.side)} AS cell_{axis}" for axis in AXES),
            f"{times.floor_div('t', limits.micros)} AS period",
        )
    )


def _rank_parent_candidates(
    quakes: DataFrame, min_parent_mag: float, limits: _SearchLimits
) -> DataFrame:
    """Return potential parents with their row number (``place``) per patch and period, newest first."""
    patch_km = max(limits.km / _PATCHES_PER_LIMIT, 1e-3)
    patch_exprs = (f"{geo.grid_index(axis, patch_km)} AS patch_{axis}" for axis in AXES)
    candidates_df = quakes.filter(f"mag >= {number(min_parent_mag)}").selectExpr(
        "*", "-t AS age", *patch_exprs
    )
    order = LogOrder.of(candidates_df, "age", "unid")
    return materialise(
        order.scan(candidates_df, _PATCH_KEY, running={"place": running_sum("1")}),
        "parents",
    )


def _join_candidate_bundles(
    quakes: DataFrame, ranked_df: DataFrame, level: int, limits: _SearchLimits
) -> DataFrame:
    """Join each quake to the bundles at ``level`` that may contain one of its candidates."""
    bundles_df = _build_bundles(ranked_df, level).selectExpr(
        "*", "explode(array(origin[3], origin[3] + 1)) AS period"
    )
    for axis in AXES:
        cell_range = geo.grid_range(
            f"bundle.{axis}_low", f"bundle.{axis}_high", limits.km + 1e-3, limits.side
        )
        bundles_df = bundles_df.selectExpr("*", f"explode({cell_range}) AS cell_{axis}")
    return (
        quakes.join(bundles_df, _CELL_KEY)
        .drop(*_CELL_KEY)
        .filter(limits.may_hold_candidate())
    )


def _find_parents(
    quakes: DataFrame, min_parent_mag: float, limits: _SearchLimits
) -> DataFrame:
    """Return the ``parent_unid`` of every quake that has a parent."""
    ranked_df = _rank_parent_candidates(quakes, min_parent_mag, limits)
    max_patch_size = ranked_df.agg(F.max("place")).first()[0] or 1
    top_level = max((max_patch_size - 1).bit_length() - 1, 0) // _BUNDLE_BITS
    frontier_df = _join_candidate_bundles(quakes, ranked_df, top_level, limits)
    rank_bound_sql = (
        f"min(IF({limits.strongest_is_candidate()}, bundle.strongest.rank, NULL))"
    )
    for level in reversed(range(top_level)):
        pruned_df = (
            frontier_df.withColumn(
                "to_beat", expr(rank_bound_sql).over(Window.partitionBy("unid"))
            )
            .filter("to_beat IS NULL OR bundle.best_rank <= to_beat")
            .selectExpr("unid", "mag", "t", *AXES, "origin", "bundle_no AS outer_no")
        )
        child_bundles_df = _build_bundles(ranked_df, level).selectExpr(
            "*", f"shiftright(bundle_no, {_BUNDLE_BITS}) AS outer_no"
        )
        frontier_df = pruned_df.join(child_bundles_df, ["origin", "outer_no"]).filter(
            limits.may_hold_candidate()
        )
    # Leaf bundles contain a single quake, so the filter above is exact at the last level.
    return frontier_df.groupBy("unid").agg(
        expr("min(bundle.best_rank).unid AS parent_unid")
    )


def find_aftershock_sequences(
    quakes: DataFrame,
    min_parent_mag: float = 4.0,
    max_hours: float = 168,
    max_km: float = 50,
) -> DataFrame:
    """Return each quake with its parent, main shock, generation and sequence size.

    A parent candidate is a stronger, earlier quake of at least magnitude ``min_parent_mag``, within
    ``max_hours`` and ``max_km``. Quakes without a valid location, time or magnitude are dropped.
    """
    limits = _SearchLimits(
        geo.chord_km(max_km), max(int(max_hours * times.MICROS_PER_HOUR), 1)
    )
    valid_df = _filter_valid_quakes(quakes, limits)
    edges_df = valid_df.select("unid").join(
        _find_parents(valid_df, min_parent_mag, limits), "unid", "left"
    )
    resolved_df = resolve_roots(edges_df, "unid", "parent_unid")
    aftershock_counts_df = materialise(
        resolved_df.filter("hops > 0").groupBy("root").count(), "sequences"
    )
    return resolved_df.join(aftershock_counts_df, "root", "left").selectExpr(
        "unid",
        "parent_unid",
        "root AS main_unid",
        "int(hops) AS generation",
        "1 + coalesce(count, 0) AS sequence_size",
    )
