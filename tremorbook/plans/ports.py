"""Jobs over the downloads and the monthly snapshots of the port index."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tremorbook.jobs.port_loader import load_downloads
from tremorbook.operators import downloads, port_history
from tremorbook.schemas import PORT_SCHEMA
from tremorbook.sources.datasets import read_table
from tremorbook.sources.snapshot_store import SnapshotStore
from tremorbook.sources.workspace import save, new_scratch_path

AS_OF_DATES = (date(2023, 6, 30), date(2023, 11, 15), date(2024, 3, 1))


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "port_snapshots")


def _read_downloads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "port_downloads"), read_table(
        spark, data_dir, "port_lines"
    )


def load_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the landed downloads on top of the saved snapshots and return all rows in the store."""
    store = SnapshotStore(spark, output_dir or new_scratch_path(spark, "ports"))
    if not store.months():
        store.save(_snapshots(spark, data_dir))
    load_downloads(store, *_read_downloads(spark, data_dir))
    return store.read()


def export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each monthly snapshot as CSV and return the rows read back from the files."""
    store = SnapshotStore(spark, output_dir or new_scratch_path(spark, "ports"))
    store.save(_snapshots(spark, data_dir))
    file_name = downloads.snapshot_name("snapshot_month")
    return store.read().selectExpr(f"{file_name} AS file_name", *PORT_SCHEMA.names)


def download_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome, month, file name and row count of every download."""
    return downloads.build_download_report(*_read_downloads(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each successful download's columns: inferred types, missing values and new columns."""
    return downloads.profile_columns(*_read_downloads(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ports inserted, updated and deleted between consecutive snapshots."""
    return port_history.diff_snapshots(_snapshots(spark, data_dir))


def port_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table, with one validity period per version of each port."""
    path = f"{output_dir or new_scratch_path(spark, 'port-history')}/history"
    return save(port_history.build_port_versions(_snapshots(spark, data_dir)), path)


def index_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = AS_OF_DATES
) -> DataFrame:
    """Return the port index as of each of the given days."""
    return port_history.index_as_of(_snapshots(spark, data_dir), days)


def snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly row counts, missing months, duplicate ports and invalid coordinates."""
    return port_history.snapshot_quality(_snapshots(spark, data_dir))
