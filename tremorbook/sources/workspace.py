"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tremorbook.functions.rows import quoted

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


@cache
def _get_local_temp_root() -> str:
    return "file://" + tempfile.mkdtemp(prefix="tremorbook-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory.

    That setting is optional only in local mode, where all executors share one disk.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        root = _get_local_temp_root()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def save(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*map(quoted, rows.columns))


def materialise(rows: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing a scratch table and reading it back.

    Downstream plans get column pruning, and broadcast the table only if its actual size allows.
    Otherwise adaptive query execution can apply skew join handling, which it cannot do when
    joining directly against an aggregation's output.
    """
    return save(rows, new_scratch_path(rows.sparkSession, prefix))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
