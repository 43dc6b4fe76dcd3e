"""Ordered per-group processing for skewed data, where one group may hold most of a table.

Nearly all groups are short and are co-located with a single shuffle. The few long groups are split
off first and range-partitioned by sort key across many tasks.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    substring,
)

from tremorbook.sources.workspace import materialise

EMPTY_SHA256 = hashlib.sha256().hexdigest()

# Range partition bounds are sampled to the driver, so string keys are truncated to this length.
_BOUND_CHARACTERS = 64


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating null keys as equal."""
    renamed = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    join_conditions = [col(key).eqNullSafe(col(f"_{key}")) for key in keys]
    return left.join(renamed, join_conditions, how).drop(*(f"_{key}" for key in keys))


@dataclass(frozen=True)
class OrderedGroups:
    """Numbered rows, split into ``short`` groups and ``long`` groups (None if there are none).

    Each row has its zero-based index in the group (``place``) and the group's ``size``. ``longest``
    is an upper bound on group size. ``long`` is materialised, so it is cheap to reread.
    """

    short: DataFrame
    long: DataFrame | None
    longest: int

    @property
    def rows(self) -> DataFrame:
        return self.short if self.long is None else self.short.unionByName(self.long)


def number_group_rows(
    df: DataFrame, group_col: str, order_cols: Sequence[str], skew_threshold: int
) -> OrderedGroups:
    """Number each group's rows, nulls first. Groups larger than ``skew_threshold`` are long."""

    def number_with_window(short_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(group_col).orderBy(*order_cols)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        row_index = row_number().over(window).cast("long") - 1
        return short_df.withColumns(
            {"place": row_index, "size": count("*").over(full_window)}
        )

    long_groups = materialise(
        df.groupBy(group_col).count().filter(col("count") > skew_threshold),
        "long-groups",
    )
    (max_size,) = long_groups.agg(F.max("count")).first()
    if max_size is None:
        return OrderedGroups(number_with_window(df), None, skew_threshold)
    short_df, long_df = (
        null_safe_join(df, long_groups, [group_col], how)
        for how in ("left_anti", "left_semi")
    )
    return OrderedGroups(
        number_with_window(short_df),
        _number_rows_by_range(long_df, group_col, order_cols),
        max_size,
    )


def _number_rows_by_range(
    df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    *leading_cols, last_col = order_cols
    range_key = (
        substring(last_col, 1, _BOUND_CHARACTERS)
        if (last_col, "string") in df.dtypes
        else last_col
    )
    partitioned = df.repartitionByRange(
        group_col, *leading_cols, range_key
    ).sortWithinPartitions(group_col, *order_cols)
    id_columns = {"span": spark_partition_id(), "place": monotonically_increasing_id()}
    materialised = materialise(partitioned.withColumns(id_columns), "long-rows")
    span_stats = materialised.groupBy(group_col, "span").agg(
        count("*").alias("n"), F.min("place").alias("first")
    )
    cumulative_count = F.sum("n").over(Window.partitionBy(group_col).orderBy("span"))
    offsets = span_stats.select(
        group_col,
        "span",
        (cumulative_count - col("n") - col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy(group_col)).alias("size"),
    )
    with_offsets = null_safe_join(
        materialised, materialise(offsets, "spans"), [group_col, "span"]
    )
    return with_offsets.withColumn("place", col("place") + col("shift")).drop(
        "span", "shift"
    )


def compute_streaming_sha256(chunks: DataFrame, separator: str) -> DataFrame:
    """Compute the ``sha256`` of each group's concatenated text, from columns (group, order, text).

    Hashing is sequential, so each group is streamed through a single task, which holds only one
    batch in memory at a time. Use large chunks to keep the row count low.
    """
    group_col, order_col, text_col = chunks.columns

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for key, group_rows in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256()
            for i, (_, chunk) in enumerate(group_rows):
                hasher.update(separator.encode() if i else b"")
                hasher.update(chunk.as_buffer())
            yield pa.record_batch(
                {group_col: pa.array([key], key.type), "sha256": [hasher.hexdigest()]}
            )

    partitioned = (
        chunks.repartition(group_col)
        .sortWithinPartitions(group_col, order_col)
        .select(group_col, text_col)
    )
    return partitioned.mapInArrow(
        hash_groups, f"{group_col} {chunks.dtypes[0][1]}, sha256 string"
    )
