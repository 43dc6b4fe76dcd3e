"""Predict region names from earthquake locations.

Labelled quakes vote in a hierarchical grid, from 25 km cubes up to one that covers the whole Earth.
A location gets the name with the highest weighted vote share among its enclosing cubes, with
smaller cubes weighted more heavily. This gives sharp boundaries where data is dense and a fallback
where there is none. Training takes three aggregations, whose output size is bounded by the grid.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorbook.functions import geo
from tremorbook.functions.geo import AXES
from tremorbook.functions.seismic import is_known_text
from tremorbook.functions.times import timestamp_literal
from tremorbook.sources.workspace import materialise

_FINEST_SIDE_KM = 25
_LEVELS = 10
_CELL_COLUMNS = [f"cell_{axis}" for axis in AXES]

# Pseudo-count added to each cube's vote total, so that a single outlier cannot dominate.
_SMOOTHING = 1.0

# Weight of a cube relative to one at the next finer level, which is half as wide.
_DISCOUNT = 0.8


def _with_cell(quakes: DataFrame) -> DataFrame:
    offset_km = _FINEST_SIDE_KM * 2 ** (_LEVELS - 2)
    cell_exprs = (
        f"{geo.grid_index(f'{a} + {offset_km}', _FINEST_SIDE_KM)} AS cell_{a}"
        for a in AXES
    )
    return quakes.selectExpr("*", *geo.to_cartesian_columns()).selectExpr(
        *quakes.columns, *cell_exprs
    )


def _with_cubes(cells_df: DataFrame) -> DataFrame:
    cube_sql = ", ".join(f"shiftright({name}, level)" for name in _CELL_COLUMNS)
    levels_df = cells_df.selectExpr(
        "*", f"explode(sequence(0, {_LEVELS - 1})) AS level"
    )
    return levels_df.selectExpr("*", f"array({cube_sql}) AS cube")


def fit_region_model(labelled_df: DataFrame) -> DataFrame:
    """Return the most frequent region name and its weight for each cube with labelled quakes."""
    cell_counts_df = (
        _with_cell(labelled_df).groupBy(*_CELL_COLUMNS, "flynn_region").count()
    )
    votes_df = (
        _with_cubes(cell_counts_df)
        .groupBy("level", "cube", "flynn_region")
        .agg(expr("sum(count) AS votes"))
    )
    return votes_df.groupBy("level", "cube").agg(
        expr("min_by(flynn_region, struct(-votes, flynn_region)) AS name"),
        expr(
            f"max(votes) / (sum(votes) + {_SMOOTHING}D) * pow({_DISCOUNT}D, level) AS weight"
        ),
    )


def predict_regions(model: DataFrame, quakes: DataFrame) -> DataFrame:
    """Add ``predicted_region`` to quakes with valid locations, computed once per finest-level cell."""
    gridded_df = _with_cell(quakes)
    cell_regions_df = (
        _with_cubes(gridded_df.select(*_CELL_COLUMNS).distinct())
        .join(model, ["level", "cube"])
        .groupBy(*_CELL_COLUMNS)
        .agg(expr("max_by(name, struct(weight, -level)) AS predicted_region"))
    )
    predictions_df = gridded_df.join(
        materialise(cell_regions_df, "region-names"), _CELL_COLUMNS, "left"
    )
    return predictions_df.select(*quakes.columns, "predicted_region")


def fill_regions(quakes: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict regions for unlabelled quakes and for labelled quakes at or after the cut-off.

    The latter have the ``role`` 'check': they are held out from training to evaluate the model.
    """
    valid_df = quakes.filter(geo.has_valid_location()).select(
        "unid", "time", "flynn_region", "lat", "lon"
    )
    has_region = is_known_text("flynn_region")
    is_train = (
        f"({has_region} AND (time IS NULL OR time < {timestamp_literal(cutoff)}))"
    )
    predictions_df = predict_regions(
        fit_region_model(valid_df.filter(is_train)), valid_df.filter(f"NOT {is_train}")
    )
    return predictions_df.selectExpr(
        "unid",
        f"IF({has_region}, 'check', 'fill') AS role",
        "flynn_region",
        "predicted_region",
    )
