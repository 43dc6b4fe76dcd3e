"""Jobs that train a model on historical data and apply it to later records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tremorbook.models import first_reports, regions, zones
from tremorbook.operators.capture import filter_log_by_table
from tremorbook.sources.datasets import read_table

REPORTS_CUTOFF = datetime(2024, 9, 1)
REGIONS_CUTOFF = datetime(2024, 5, 1)


def retraction_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = REPORTS_CUTOFF
) -> DataFrame:
    """Predict the probability that each newly reported earthquake will be deleted."""
    changelog = filter_log_by_table(read_table(spark, data_dir, "row_changes"))
    return first_reports.retraction_risk(changelog, cutoff)


def final_magnitude(
    spark: SparkSession, data_dir: str, cutoff: datetime = REPORTS_CUTOFF
) -> DataFrame:
    """Predict each earthquake's final revised magnitude from its first report."""
    changelog = filter_log_by_table(read_table(spark, data_dir, "row_changes"))
    return first_reports.final_magnitude(changelog, cutoff)


def region_fill(
    spark: SparkSession, data_dir: str, cutoff: datetime = REGIONS_CUTOFF
) -> DataFrame:
    """Impute missing earthquake region names with a model trained on coordinates."""
    return regions.fill_regions(read_table(spark, data_dir, "earthquakes"), cutoff)


def seismic_zones(spark: SparkSession, data_dir: str, max_zones: int = 50) -> DataFrame:
    """Cluster earthquakes by location, independently of the feed's region names."""
    return zones.seismic_zones(read_table(spark, data_dir, "earthquakes"), max_zones)
