"""Running totals within groups of any size.

A window partitioned by group would sort the whole group in one task. Instead, each group is split
into spans, a window runs within each span, and only the span totals are combined across spans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from tremorbook.sources.workspace import materialise

_SPANS_PER_PARTITION = 4


def _with_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    weight_expr: str,
    output_col: str,
) -> DataFrame:
    span_totals = df.groupBy(group_col, "_span").agg(
        expr(f"sum({weight_expr}) AS _total")
    )
    cumulative_total = F.sum("_total").over(
        Window.partitionBy(group_col).orderBy("_span")
    )
    offsets = span_totals.select(
        group_col, "_span", (cumulative_total - col("_total")).alias("_offset")
    )
    span_window = Window.partitionBy(group_col, "_span").orderBy(*order_cols)
    running_sum = F.sum(expr(weight_expr)).over(
        span_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn(output_col, running_sum - expr(weight_expr))
        .join(offsets, [group_col, "_span"])
        .withColumn(output_col, col(output_col) + col("_offset"))
        .drop("_span", "_offset")
    )


def with_preceding_weight(
    df: DataFrame, group_col: str, order_col: str, weight_expr: str, output_col: str
) -> DataFrame:
    """Add the total weight of the preceding rows in each group. ``group_col`` must not be null."""
    partitioned = df.repartitionByRange(group_col, order_col).withColumn(
        "_span", spark_partition_id()
    )
    return _with_prefix_sum(
        materialise(partitioned, "spans"),
        group_col,
        [order_col],
        weight_expr,
        output_col,
    )


def with_shuffled_rank(
    df: DataFrame, group_col: str, id_col: str, output_col: str, seed: int
) -> DataFrame:
    """Number each group's rows consecutively from 0, in a random order determined by ``seed``.

    The order depends only on ``id_col``, not on the physical layout of the rows. Rows with the same
    id get consecutive ranks. ``group_col`` must not be null.
    """
    random_key = shiftrightunsigned(xxhash64(lit(seed), id_col), 1)
    return rank_by_random_key(df, group_col, random_key, id_col, output_col)


def rank_by_random_key(
    df: DataFrame, group_col: str, random_key: Column, id_col: str, output_col: str
) -> DataFrame:
    """Rank each group's rows by ``random_key``, a long uniform on [0, 2^63), then by ``id_col``."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    span_width = 2**63 // (_SPANS_PER_PARTITION * num_partitions)
    with_spans = df.withColumn("_draw", random_key).withColumn(
        "_span", expr(f"_draw div {span_width}L")
    )
    return _with_prefix_sum(
        with_spans, group_col, ["_draw", id_col], "1L", output_col
    ).drop("_draw")
