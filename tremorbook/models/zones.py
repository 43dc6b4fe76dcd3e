"""Cluster earthquakes into zones by location.

Locations are converted to Cartesian coordinates and compared by cosine distance, so the
antimeridian and the poles need no special handling. Quakes are first aggregated to one weighted
point per grid cell, which bounds the k-means input size regardless of the number of quakes.
"""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, expr, lit

from tremorbook.functions import geo
from tremorbook.functions.geo import AXES, number
from tremorbook.sources.workspace import materialise

_CELL_SIDE_KM = 50


def _with_features(points_df: DataFrame) -> DataFrame:
    return points_df.withColumn("features", array_to_vector(array(*AXES)))


def seismic_zones(quakes: DataFrame, max_zones: int = 50, seed: int = 1) -> DataFrame:
    """Assign each quake with a valid location to the nearest of up to ``max_zones`` centroids."""
    points_df = quakes.filter(geo.has_valid_location()).selectExpr(
        "unid", *geo.to_cartesian_columns()
    )
    mean_cols = [avg(axis).alias(axis) for axis in AXES]
    cell_key = [expr(geo.grid_index(axis, _CELL_SIDE_KM)) for axis in AXES]
    weighted_df = points_df.groupBy(*cell_key).agg(
        *mean_cols, expr("count(*) AS weight")
    )
    cells_df = materialise(weighted_df.select(*AXES, "weight"), "zone-cells")

    if max_zones > 1 and not cells_df.isEmpty():
        model = KMeans(
            k=max_zones,
            distanceMeasure="cosine",
            weightCol="weight",
            predictionCol="zone_id",
            maxIter=15,
            seed=seed,
        ).fit(_with_features(cells_df))
        centroids, assigned_df = model.clusterCenters(), model.transform(
            _with_features(points_df)
        )
    else:
        sums_df = cells_df.selectExpr(
            *(f"coalesce(sum({axis} * weight), 0)" for axis in AXES)
        )
        centroids, assigned_df = [sums_df.first()], points_df.withColumn(
            "zone_id", lit(0)
        )

    lats = (math.degrees(math.atan2(z, math.hypot(x, y))) for x, y, z in centroids)
    lons = (math.degrees(math.atan2(y, x)) for x, y, _ in centroids)
    return assigned_df.selectExpr(
        "unid",
        "zone_id",
        f"array({', '.join(map(number, lats))})[zone_id] AS centre_lat",
        f"array({', '.join(map(number, lons))})[zone_id] AS centre_lon",
    )
