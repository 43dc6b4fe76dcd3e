"""Pushdown predicates that let Parquet skip pages containing none of a batch's keys.

Parquet evaluates an IN list using only its min and max, so scattered keys would prune no pages.
Comparisons are evaluated individually, so the keys are encoded as a binary search tree of
comparisons instead. This also keeps the number of comparisons per scanned row logarithmic.
Key sets too large for one tree are split across multiple scans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit
from pyspark.sql.types import IntegralType, StringType

from tremorbook.functions.rows import let, quoted

# These limit the predicate size and, together, the number of ranges collected to the driver.
MAX_RANGES, MAX_SCANS = 4096, 8
# Each scan opens every file, so extra scans are only used if they still skip most pages.
_PAGES_PER_RANGE = 8
_MIN_RANGES = 32
# Spark pushes down IN lists up to this length as individual comparisons.
_MAX_RANGES_PER_LEAF = 10
_MAX_PREFIX_LENGTH = 32

type _Range = tuple[bytes, bytes] | tuple[int, int]


def should_use_full_scan(lookup_count: int, stored_count: int) -> bool:
    """Return whether building key filters would cost more than a full table scan.

    When the keys do not fit in one tree, computing ranges aggregates every prefix of every key.
    """
    return (
        lookup_count > MAX_RANGES and lookup_count * _MAX_PREFIX_LENGTH >= stored_count
    )


def build_key_filters(lookup_df: DataFrame, key: str, num_pages: int) -> list[Column]:
    """Build disjoint predicates, one per scan, for a key-sorted table of ``num_pages`` pages.

    Every key in ``lookup_df`` matches one predicate, with few false positives. Keys are matched
    exactly unless there are too many for the scan or page count. In that case keys with a common
    prefix are merged into a range, so a dense run of recent keys leaves room to match scattered
    older keys exactly. Only string and integral keys are filtered.
    """
    key_type = lookup_df.schema[key].dataType
    if not isinstance(key_type, StringType | IntegralType):
        return [lit(True)]
    cast_type = "binary" if isinstance(key_type, StringType) else "bigint"
    keys_df = lookup_df.selectExpr(f"{cast_type}({quoted(key)}) AS key").filter(
        "key IS NOT NULL"
    )
    num_scans = min(max(num_pages // (_PAGES_PER_RANGE * MAX_RANGES), 1), MAX_SCANS)
    max_ranges = min(max(num_pages, _MIN_RANGES), num_scans * MAX_RANGES)
    ranges = _ranges(keys_df, "key", max_ranges)
    if ranges is None and num_pages > _MIN_RANGES:
        ranges = _ranges(
            keys_df, _find_longest_prefix(keys_df, cast_type, max_ranges), max_ranges
        )
    if not ranges:
        return [lit(ranges is None)]
    offsets = range(0, len(ranges), MAX_RANGES)
    return [
        _build_range_predicate(key, ranges[offset : offset + MAX_RANGES])
        for offset in offsets
    ]


def _build_range_predicate(key: str, ranges: Sequence[_Range]) -> Column:
    predicate = _build_search_tree(quoted(key), ranges)
    if len(ranges) > _MIN_RANGES:
        # Exclude the tree from whole-stage codegen, where it would exceed the method size limit.
        predicate += " AND " + let({"value": quoted(key)}, "value IS NOT NULL")
    return expr(predicate)


def _ranges(
    keys_df: DataFrame, group_expr: str, max_ranges: int
) -> list[_Range] | None:
    """Return the sorted (min, max) keys of each group, or None if there are too many groups."""
    bounds_df = keys_df.groupBy(expr(group_expr).alias("group")).agg(
        F.min("key"), F.max("key")
    )
    rows = bounds_df.limit(max_ranges + 1).collect()
    return (
        sorted((low, high) for _, low, high in rows)
        if len(rows) <= max_ranges
        else None
    )


def _find_longest_prefix(keys_df: DataFrame, cast_type: str, max_ranges: int) -> str:
    """Return SQL for the longest key prefix with at most ``max_ranges`` distinct values.

    The distinct count is approximate, so a safety margin is applied.
    """

    def build_prefix_expr(width: int | str) -> str:
        if cast_type == "binary":
            return f"substring(key, 1, {width})"
        return f"shiftright(key, 63 - 2 * {width})"

    widths_df = keys_df.withColumn(
        "width", explode(expr(f"sequence(0, {_MAX_PREFIX_LENGTH - 1})"))
    )
    counts_df = widths_df.groupBy("width").agg(
        expr(f"approx_count_distinct({build_prefix_expr('width')}) AS n")
    )
    (width,) = (
        counts_df.filter(col("n") <= 0.8 * max_ranges).agg(F.max("width")).first()
    )
    return build_prefix_expr(width)


def _build_search_tree(key: str, ranges: Sequence[_Range]) -> str:
    if len(ranges) > _MAX_RANGES_PER_LEAF:
        mid = -(-len(ranges) // (2 * _MAX_RANGES_PER_LEAF)) * _MAX_RANGES_PER_LEAF
        pivot = _to_sql_literal(ranges[mid][0])
        left = _build_search_tree(key, ranges[:mid])
        right = _build_search_tree(key, ranges[mid:])
        return f"({key} < {pivot} AND {left} OR {key} >= {pivot} AND {right})"
    predicates = [
        f"{key} >= {_to_sql_literal(low)} AND {key} <= {_to_sql_literal(high)}"
        for low, high in ranges
        if low != high
    ]
    if exact_keys := [_to_sql_literal(low) for low, high in ranges if low == high]:
        predicates.append(f"{key} IN ({', '.join(exact_keys)})")
    return f"({' OR '.join(predicates)})"


def _to_sql_literal(value: bytes | int) -> str:
    return (
        f"{value}L" if isinstance(value, int) else f"CAST(X'{value.hex()}' AS string)"
    )
