"""Rank the watched ports by seismic risk to shipping.

Risk is hazard multiplied by impact (the ``stake`` column). The score is a relative ranking over the
recorded period, not an engineering estimate.
"""

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorbook.functions.geo import has_valid_location
from tremorbook.functions.rows import literal
from tremorbook.functions.seismic import MAGNITUDE_RANGE, is_valid_magnitude
from tremorbook.operators.ordering import LogOrder, running_sum
from tremorbook.operators.port_history import get_latest_listings
from tremorbook.operators.proximity import join_ports_within_radius
from tremorbook.sources.workspace import materialise

# Traffic weight per harbour size, relative to a harbour of unknown size.
SIZE_WEIGHTS = {"very small": 0.5, "small": 1.0, "medium": 2.0, "large": 4.0}

# On the twelve-degree intensity scale, shaking is widely felt from 4 and causes damage from 6.
FELT_INTENSITY = 4
DAMAGING_INTENSITY = 6

# World-average coefficients of Shebalin's macroseismic equation.
_PER_MAGNITUDE = 1.5
_PER_DECADE_KM = 3.5
_AT_SOURCE = 3
_MAGNITUDE_BANDS = (MAGNITUDE_RANGE[0], 4, 5, 6, 7, 8, MAGNITUDE_RANGE[1])

_DEFAULT_DEPTH_KM = 10
_SHALLOW_CHANNEL_M = 8


def _join_ports_in_range(quakes: DataFrame, ports: DataFrame) -> DataFrame:
    """Join each quake to the ports where it could be felt, using one grid per magnitude band."""

    def join_band(min_mag: float, max_mag: float) -> DataFrame:
        radius_km = 10 ** (
            (_PER_MAGNITUDE * max_mag + _AT_SOURCE - FELT_INTENSITY) / _PER_DECADE_KM
        )
        return join_ports_within_radius(
            quakes.filter(f"mag > {min_mag} AND mag <= {max_mag}"), ports, radius_km
        )

    return reduce(
        DataFrame.union,
        itertools.starmap(join_band, itertools.pairwise(_MAGNITUDE_BANDS)),
    )


def _compute_hazard(quakes: DataFrame, ports: DataFrame) -> DataFrame:
    """Sum the shaking felt at each port, doubling its weight with each degree of intensity.

    Only each day's maximum intensity counts, so that a quake reported by several agencies, or a
    swarm of aftershocks, is not counted as many separate events.
    """
    valid_quakes = quakes.filter(is_valid_magnitude()).selectExpr(
        "lat",
        "lon",
        "mag",
        "date(time) AS day",
        f"IF(depth BETWEEN 1 AND 800, depth, {_DEFAULT_DEPTH_KM}) AS depth",
    )
    attenuation = f"{_PER_DECADE_KM}D * log10(hypot(distance_km, depth))"
    intensity = f"least({_PER_MAGNITUDE}D * mag - {attenuation} + {_AT_SOURCE}, 12)"
    daily_max_intensity = (
        _join_ports_in_range(valid_quakes, ports)
        .selectExpr("port_no", "day", f"{intensity} AS intensity")
        .filter(f"intensity >= {FELT_INTENSITY}")
        .groupBy("port_no", "day")
        .agg(expr("max(intensity) AS intensity"))
    )
    return daily_max_intensity.groupBy("port_no").agg(
        expr("count(*) AS shaken_days"),
        expr("max(intensity) AS max_intensity"),
        expr(f"round(sum(pow(2, intensity - {DAMAGING_INTENSITY})), 6) AS hazard"),
    )


def _compute_port_impact(snapshots: DataFrame) -> DataFrame:
    """Weight each port by size, berth count and whether a shallow channel could silt up and close."""
    when_clauses = " ".join(
        f"WHEN {literal(size)} THEN {weight}D" for size, weight in SIZE_WEIGHTS.items()
    )
    size_factor = f"CASE lower(trim(harbor_size)) {when_clauses} ELSE 1D END"
    berth_factor = "(1 + log10(1D + greatest(berths, 0)))"
    channel_factor = f"IF(channel_depth_m < {_SHALLOW_CHANNEL_M}, 1.25D, 1D)"
    features = snapshots.select(
        "row_id",
        "snapshot_month",
        "port_no",
        "harbor_size",
        "berths",
        "channel_depth_m",
    )
    return get_latest_listings(features).selectExpr(
        "port_no", f"{size_factor} * {berth_factor} * {channel_factor} AS stake"
    )


def rank_ports_by_risk(
    quakes: DataFrame, ports: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return every watched port with its hazard, stake, risk score and rank (1 is highest risk).

    A port without valid coordinates has unknown risk, so its hazard, score and rank are null.
    """
    has_location = has_valid_location()
    scored = materialise(
        ports.join(_compute_hazard(quakes, ports), "port_no", "left")
        .join(_compute_port_impact(snapshots), "port_no", "left")
        .selectExpr(
            "port_no",
            "port_name",
            "country_code",
            f"IF({has_location}, coalesce(shaken_days, 0), NULL) AS shaken_days",
            "max_intensity",
            f"IF({has_location}, coalesce(hazard, 0), NULL) AS hazard",
            "coalesce(stake, 1) AS stake",
        )
        .selectExpr("*", "hazard * stake AS risk_score"),
        "port-risk",
    )
    with_sort_key = scored.selectExpr("*", "coalesce(-risk_score, 1) AS safety")
    ranked = LogOrder.of(with_sort_key, "safety", "port_no").scan(
        with_sort_key, [], running={"place": running_sum("1")}
    )
    return ranked.selectExpr(
        *scored.columns, "IF(risk_score IS NULL, NULL, place) AS risk_rank"
    )
