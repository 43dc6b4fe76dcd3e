"""Batch jobs over the earthquakes table and the watched ports."""

from pyspark.sql import DataFrame, SparkSession

from tremorbook.operators import (
    aftershocks,
    duplicates,
    port_risk,
    proximity,
    quake_reports,
)
from tremorbook.sources.datasets import read_table


def _read_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "earthquakes")


def _ports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ports")


def quakes_near_ports(
    spark: SparkSession, data_dir: str, radius_km: float = 100.0
) -> DataFrame:
    """Join each earthquake to every watched port within the radius."""
    pairs_df = proximity.join_ports_within_radius(
        _read_quakes(spark, data_dir), _ports(spark, data_dir), radius_km
    )
    return pairs_df.select("unid", "port_no", "distance_km", "time", "mag")


def nearest_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest watched port for each earthquake, with no distance limit."""
    return proximity.find_nearest_port(
        _read_quakes(spark, data_dir), _ports(spark, data_dir)
    )


def port_exposure(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 100.0,
    strong_from: float = 5.0,
) -> DataFrame:
    """Summarize the earthquakes within the radius of each watched port."""
    return proximity.compute_port_exposure(
        _read_quakes(spark, data_dir), _ports(spark, data_dir), radius_km, strong_from
    )


def port_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the watched ports by seismic exposure and traffic at risk."""
    snapshots_df = read_table(spark, data_dir, "port_snapshots")
    return port_risk.rank_ports_by_risk(
        _read_quakes(spark, data_dir), _ports(spark, data_dir), snapshots_df
    )


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts and magnitudes by region and month, with region and grand totals."""
    return quake_reports.activity_rollup(_read_quakes(spark, data_dir))


def strongest_quakes(
    spark: SparkSession, data_dir: str, per_region: int = 3
) -> DataFrame:
    """Return the strongest earthquakes in each region."""
    return quake_reports.strongest_quakes(_read_quakes(spark, data_dir), per_region)


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a region's earthquake rate far exceeded that of the preceding month."""
    return quake_reports.rate_spikes(_read_quakes(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate earthquakes stored under different keys and identify the preferred row."""
    return duplicates.find_duplicate_groups(_read_quakes(spark, data_dir))


def aftershock_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each earthquake to the main shock of its sequence."""
    return aftershocks.find_aftershock_sequences(_read_quakes(spark, data_dir))
