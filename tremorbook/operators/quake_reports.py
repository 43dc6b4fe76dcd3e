"""Regional activity and data quality reports on the earthquake table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    desc,
    expr,
    lit,
    unix_date,
)

from tremorbook.functions import seismic
from tremorbook.functions.geo import number
from tremorbook.operators.ordering import top_per_key

_REGION_EXPR = f"{seismic.coalesce_unknown('flynn_region')} AS region"

# Ingestion stores values as received and fills missing ones with placeholders.
QUALITY_CHECKS = {
    "default_key": f"unid = '{seismic.UNKNOWN_TEXT}'",
    "no_time": "time IS NULL",
    "future_time": "time > received_at",
    "no_position": "lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0)",
    "bad_position": "lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180",
    "no_mag": "mag IS NULL OR mag = 0",
    "bad_mag": f"NOT {seismic.is_magnitude_in_range()}",
    "no_region": f"NOT {seismic.is_known_text('flynn_region')}",
}


def quality_audit(quakes: DataFrame) -> DataFrame:
    """Return one row per earthquake and failed quality check, with the reporting agency."""
    check_exprs = ", ".join(
        f"IF({condition}, '{problem}', NULL)"
        for problem, condition in QUALITY_CHECKS.items()
    )
    return quakes.selectExpr(
        "unid", f"explode(array({check_exprs})) AS problem", "auth"
    ).filter("problem IS NOT NULL")


def activity_rollup(quakes: DataFrame) -> DataFrame:
    """Roll up quake counts and magnitudes by region and month, by region, and in total."""
    level = "CASE grouping_id() WHEN 0 THEN 'region_month' WHEN 1 THEN 'region' ELSE 'total' END"
    return (
        quakes.selectExpr(
            _REGION_EXPR,
            "trunc(date(time), 'month') AS quake_month",
            f"{seismic.valid_magnitude_or_null()} AS mag",
        )
        .rollup("region", "quake_month")
        .agg(
            expr(f"{level} AS level"),
            expr("count(*) AS quakes"),
            expr("count(mag) AS rated_quakes"),
            expr("avg(mag) AS mean_mag"),
            expr("max(mag) AS max_mag"),
        )
        .select(
            "level",
            "region",
            "quake_month",
            "quakes",
            "rated_quakes",
            "mean_mag",
            "max_mag",
        )
    )


def strongest_quakes(quakes: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` quakes by magnitude in each region, breaking ties by earliest time."""
    valid_quakes = quakes.filter(seismic.is_valid_magnitude()).selectExpr(
        _REGION_EXPR, "unid", "mag", "time", "depth"
    )
    sort_order = [desc("mag"), asc_nulls_last("time"), asc("unid")]
    return top_per_key(valid_quakes, ["region"], sort_order, top_n).select(
        "region", "place", "unid", "mag", "time", "depth"
    )


def rate_spikes(
    quakes: DataFrame,
    min_quakes: int = 3,
    spike_factor: float = 3.0,
    lookback_days: int = 30,
) -> DataFrame:
    """Find days when a region's quake count exceeds ``spike_factor`` times its trailing daily mean."""
    daily_counts = (
        quakes.filter("time IS NOT NULL")
        .selectExpr(_REGION_EXPR, "date(time) AS quake_date")
        .groupBy("region", "quake_date")
        .agg(expr("count(*) AS quakes"))
    )
    region_window = Window.partitionBy("region").orderBy(unix_date("quake_date"))
    trailing_count = F.sum("quakes").over(
        region_window.rangeBetween(-lookback_days, -1)
    )
    return daily_counts.withColumn(
        "prior_quakes", coalesce(trailing_count, lit(0))
    ).filter(
        f"quakes >= {min_quakes} AND quakes * {lookback_days} > {number(spike_factor)} * prior_quakes"
    )
