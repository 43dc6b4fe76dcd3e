"""Geospatial helpers for a spherical Earth model.

Spatial searches use Earth-centred Cartesian coordinates in km, indexed by a grid of cubic cells.
Unlike a lat/lon grid, it has no discontinuity at the antimeridian and no distortion at the poles.
"""

import math

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def number(value: float) -> str:
    """Format a Python number as a double literal. Spark would parse a bare 1.5 as a decimal."""
    return f"{float(value)!r}D"


def has_valid_location(lat: str = "lat", lon: str = "lon") -> str:
    """Check that coordinates are in range and not (0, 0), the feed's placeholder for 'unknown'."""
    in_range = f"{lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180"
    return f"({in_range} AND ({lat} != 0 OR {lon} != 0))"


def distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    """Compute the great-circle distance between two points using the haversine formula."""
    haversine = (
        f"pow(sin(radians({other_lat} - {lat}) / 2), 2) + cos(radians({lat})) "
        f"* cos(radians({other_lat})) * pow(sin(radians({other_lon} - {lon}) / 2), 2)"
    )
    return f"({number(2 * EARTH_RADIUS_KM)} * asin(least(1D, sqrt({haversine}))))"


def to_cartesian_columns(lat: str = "lat", lon: str = "lon") -> list[str]:
    """Convert latitude and longitude to the Cartesian columns x, y and z."""
    radius = number(EARTH_RADIUS_KM)
    return [
        f"{radius} * cos(radians({lat})) * cos(radians({lon})) AS x",
        f"{radius} * cos(radians({lat})) * sin(radians({lon})) AS y",
        f"{radius} * sin(radians({lat})) AS z",
    ]


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def grid_index(coordinate: str, cell_size: float) -> str:
    """Return the index, along one axis, of the grid cell containing a coordinate."""
    return f"floor(({coordinate}) / {number(cell_size)})"


def grid_range(low: str, high: str, radius: float, cell_size: float) -> str:
    """Return the indices, along one axis, of all cells within ``radius`` of an interval."""
    first_index = grid_index(f"{low} - {number(radius)}", cell_size)
    last_index = grid_index(f"{high} + {number(radius)}", cell_size)
    return f"sequence({first_index}, {last_index})"


def interval_gap(low: str, high: str, other_low: str, other_high: str) -> str:
    """Return the distance between two intervals, or zero if they overlap."""
    return f"greatest({low} - {other_high}, {other_low} - {high}, 0)"
