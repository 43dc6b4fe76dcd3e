"""Spatial joins between earthquakes and the watched ports.

The radius and nearest-neighbour searches both index each port under every grid cell where it could
match, so a quake needs only one equi-join on its own cell. There is no broadcast hint: Spark
broadcasts the index when it is small, and otherwise shuffles and splits skewed cells.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr

from tremorbook.functions import geo
from tremorbook.functions.geo import AXES, number
from tremorbook.functions.seismic import valid_magnitude_or_null
from tremorbook.operators.ordering import earliest_per_key
from tremorbook.sources.workspace import materialise

_CELL_COLUMNS = [f"cell_{axis}" for axis in AXES]
_DISTANCE_EXPR = geo.distance_km("lat", "lon", "port_lat", "port_lon")

# One metre of tolerance for rounding errors at cell boundaries.
_TOLERANCE_KM = 0.001

# Edge lengths of the nested cubic cells in the nearest-port search, from coarsest to finest.
_GRID_CELL_SIZES_KM = (4096, 512, 64)


def _get_port_coordinates(ports: DataFrame, *columns: str) -> DataFrame:
    return ports.filter(geo.has_valid_location()).selectExpr(
        "port_no",
        *columns,
        "lat AS port_lat",
        "lon AS port_lon",
        *geo.to_cartesian_columns(),
    )


def _build_cell_exprs(cell_size: float) -> list[str]:
    return [f"{geo.grid_index(axis, cell_size)} AS cell_{axis}" for axis in AXES]


def join_ports_within_radius(
    points: DataFrame, ports: DataFrame, radius_km: float
) -> DataFrame:
    """Join each valid point to every port within the radius, adding ``port_no`` and ``distance_km``."""
    chord_radius = geo.chord_km(radius_km) + _TOLERANCE_KM
    cell_size = 2 * chord_radius
    port_cells = _get_port_coordinates(ports)
    for axis in AXES:
        port_cells = port_cells.selectExpr(
            "*",
            f"explode({geo.grid_range(axis, axis, chord_radius, cell_size)}) AS cell_{axis}",
        )
    cartesian_points = points.filter(geo.has_valid_location()).selectExpr(
        "*", *geo.to_cartesian_columns()
    )
    return (
        cartesian_points.selectExpr(*points.columns, *_build_cell_exprs(cell_size))
        .join(port_cells.drop(*AXES), _CELL_COLUMNS)
        .selectExpr(*points.columns, "port_no", f"{_DISTANCE_EXPR} AS distance_km")
        .filter(f"distance_km <= {number(radius_km)}")
    )


def compute_port_exposure(
    quakes: DataFrame, ports: DataFrame, radius_km: float, min_strong_mag: float
) -> DataFrame:
    """Aggregate the count, strength and latest time of the quakes near each port."""
    cleaned_quakes = quakes.selectExpr(
        "unid", "time", "lat", "lon", f"{valid_magnitude_or_null()} AS mag"
    )
    exposure = (
        join_ports_within_radius(cleaned_quakes, ports, radius_km)
        .groupBy("port_no")
        .agg(
            expr("count(*) AS quakes"),
            expr(f"count_if(mag >= {number(min_strong_mag)}) AS strong_quakes"),
            expr("max(mag) AS max_mag"),
            expr(
                "min_by(unid, IF(mag IS NULL, NULL, struct(-mag, unid))) AS strongest_unid"
            ),
            expr("max(time) AS last_time"),
        )
    )
    all_ports = ports.select("port_no").join(exposure, "port_no", "left")
    return all_ports.fillna(0, ["quakes", "strong_quakes"])


def _prune_candidate_ports(candidates: DataFrame, cell_size: float) -> DataFrame:
    """Keep only the ports that could be the nearest to some point in their cell.

    Each port is compared with the one nearest to the cell's centre (``leader``). All ports lie on
    one sphere, so a port is closer to a point than the leader when their difference vector has a
    positive dot product with that point. The signs of the difference give the cell corner that
    maximises this product.
    """
    centre = {axis: f"(cell_{axis} + 0.5D) * {cell_size}" for axis in AXES}
    dot_product = " + ".join(f"{axis} * {centre[axis]}" for axis in AXES)
    nearest_to_centre = expr(f"max_by(struct(x, y, z), {dot_product})").over(
        Window.partitionBy(*_CELL_COLUMNS)
    )
    max_margin = " + ".join(
        f"({axis} - leader.{axis}) * {centre[axis]} + abs({axis} - leader.{axis}) * {cell_size / 2}D"
        for axis in AXES
    )
    tolerance = number(_TOLERANCE_KM * geo.EARTH_RADIUS_KM)
    return (
        candidates.withColumn("leader", nearest_to_centre)
        .filter(f"{max_margin} >= -{tolerance}")
        .drop("leader")
    )


def find_nearest_port(quakes: DataFrame, ports: DataFrame) -> DataFrame:
    """Find each quake's nearest port at any distance, breaking ties by lowest ``port_no``.

    Ports are replicated to the few coarsest cells, then propagated to the child cells that contain
    quakes. At each level, ports that cannot be the nearest in a cell are pruned.
    """
    has_location = geo.has_valid_location()
    points = quakes.selectExpr(
        "unid",
        "lat",
        "lon",
        *geo.to_cartesian_columns(f"IF({has_location}, lat, NULL)", "lon"),
    )
    quake_cells = points.selectExpr(
        "unid", "lat", "lon", *_build_cell_exprs(_GRID_CELL_SIZES_KM[-1])
    )
    occupied_cells = quake_cells.select(*_CELL_COLUMNS).dropna().distinct()

    deduplicated_ports = earliest_per_key(ports, ["lat", "lon"], ["port_no"])
    candidates, parent_size = (
        _get_port_coordinates(deduplicated_ports, "port_name"),
        _GRID_CELL_SIZES_KM[0],
    )
    full_grid_range = geo.grid_range("0", "0", geo.EARTH_RADIUS_KM, parent_size)
    for axis in AXES:
        candidates = candidates.selectExpr(
            "*", f"explode({full_grid_range}) AS cell_{axis}"
        )
    candidates = _prune_candidate_ports(candidates, parent_size)
    for cell_size in _GRID_CELL_SIZES_KM[1:]:
        corner = {axis: f"cell_{axis} * {_GRID_CELL_SIZES_KM[-1]}" for axis in AXES}
        child_cells = occupied_cells.selectExpr(
            *(
                f"{geo.grid_index(corner[axis], parent_size)} AS cell_{axis}"
                for axis in AXES
            ),
            *(
                f"{geo.grid_index(corner[axis], cell_size)} AS child_{axis}"
                for axis in AXES
            ),
        ).distinct()
        child_candidates = candidates.join(child_cells, _CELL_COLUMNS).drop(
            *_CELL_COLUMNS
        )
        renamed = child_candidates.withColumnsRenamed(
            {f"child_{a}": f"cell_{a}" for a in AXES}
        )
        candidates, parent_size = _prune_candidate_ports(renamed, cell_size), cell_size

    candidates_by_cell = candidates.groupBy(*_CELL_COLUMNS).agg(
        expr(
            "collect_list(struct(port_no, port_name, port_lat, port_lon)) AS candidates"
        )
    )
    distance = geo.distance_km("lat", "lon", "port.port_lat", "port.port_lon")
    # Compare distances in tenths of a millimetre so floating-point error cannot break a true tie.
    ranking_struct = (
        f"struct(bigint({distance} * 1e7 + 0.5) AS rank, port.port_no AS port_no, "
        f"port.port_name AS port_name, {distance} AS distance_km)"
    )
    return (
        quake_cells.join(
            materialise(candidates_by_cell, "nearest-ports"), _CELL_COLUMNS, "left"
        )
        .selectExpr(
            "unid",
            f"array_min(transform(candidates, port -> {ranking_struct})) AS nearest",
        )
        .select("unid", "nearest.port_no", "nearest.port_name", "nearest.distance_km")
    )
