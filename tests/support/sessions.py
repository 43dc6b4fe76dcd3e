"""Spark session setup and sample data paths for tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tremorbook.session import build_session


def create_local_session(temp_dir: Path) -> SparkSession:
    """Create a local session in a DST time zone, since no result may depend on the time zone."""
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    spark = build_session("tremorbook-tests", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale, or skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)
