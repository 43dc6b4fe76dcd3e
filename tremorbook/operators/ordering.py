"""Skew-resistant ordering and window operations per key.

One earthquake can account for a large share of a log, so a plain window partitioned by key would
bottleneck on a single task. These operators either aggregate before the shuffle or split each key
into spans (contiguous ranges of the log) that are processed in parallel.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    first,
    lag,
    last,
    lead,
    lit,
    when,
)

from tremorbook.functions.rows import (
    with_pushdown_barrier,
    named_struct,
    quoted,
    pack_struct,
)

SPAN_COLUMN = "_span"
_MIN_SPANS = 32
# The hot key threshold as a fraction of one span's rows, and the minimum support freqItems accepts.
_BUSY_SHARE, _LEAST_SUPPORT = 0.25, 1e-4


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    aggregated = df.groupBy(*keys).agg(
        F.expr(
            f"{agg_func}({pack_struct(value_cols)}, {pack_struct(order_by)}) AS _row"
        )
    )
    return aggregated.selectExpr(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        )
    )


def _hash_keys(keys: Sequence[str]) -> Column:
    return F.expr(f"xxhash64({pack_struct(keys)})")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Each task shuffles at most one row per key."""
    return _pick_per_key(df, keys, order_by, "max_by")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key. Each task shuffles at most one row per key."""
    return _pick_per_key(df, keys, order_by, "min_by")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows for each key, with their row number in ``place``.

    For ``n`` up to 1000, Spark limits each task to ``n`` rows per key before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {int(n)}")


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that ignores nulls and whose partial results can be combined."""

    value: str
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(expr: str) -> RunningAggregate:
    """Return an aggregate for the cumulative sum of a non-null expression."""
    return RunningAggregate(
        expr, F.sum, lambda earlier, later: coalesce(earlier + later, later)
    )


def first_seen(expr: str) -> RunningAggregate:
    """Return an aggregate for the first non-null value up to and including each row."""
    return RunningAggregate(expr, lambda column: first(column, True), coalesce)


def last_seen(expr: str) -> RunningAggregate:
    """Return an aggregate for the last non-null value up to and including each row."""
    return RunningAggregate(
        expr,
        lambda column: last(column, True),
        lambda earlier, later: coalesce(later, earlier),
    )


@dataclass(frozen=True)
class LogOrder:
    """A log's sort order and the split points that divide it into spans of similar size.

    ``columns`` must define a total order within each key, and the first must be a non-null number.
    ``cuts`` holds the split points. ``busy``, if set, holds the hashes of the hot keys, and
    ``scan`` splits only those keys. Both affect load balancing only, never the results.
    """

    columns: tuple[str, ...]
    cuts: tuple[float, ...] = ()
    busy: tuple[int, ...] | None = None

    @classmethod
    def of(cls, log: DataFrame, *columns: str, spans: int | None = None) -> "LogOrder":
        """Split a log at its quantiles, by default into one span per shuffle partition.

        This triggers a job that reads only the first column, so pass the log before it is parsed.
        """
        if spans is None:
            spans = max(
                int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                _MIN_SPANS,
            )
        probabilities = [i / spans for i in range(1, spans)]
        quantiles = (
            log.approxQuantile(columns[0], probabilities, 0.1 / spans)
            if probabilities
            else []
        )
        return cls(columns, tuple(sorted(set(quantiles))))

    def then(self, *columns: str) -> "LogOrder":
        """Return a copy with additional tie-breaker columns."""
        return replace(self, columns=(*self.columns, *columns))

    def for_busy_keys(self, log: DataFrame, keys: Sequence[str]) -> "LogOrder":
        """Return a copy in which ``scan`` splits only hot keys, those with a large share of rows.

        Other keys are not split, so their rows are sorted once and need no boundary correction.
        This triggers a job over the key columns only and collects at most four hashes per span.
        """
        if not self.cuts:
            return self
        support = max(_BUSY_SHARE / (len(self.cuts) + 1), _LEAST_SUPPORT)
        (hot_key_hashes,) = (
            log.select(_hash_keys(keys).alias("hash"))
            .freqItems(["hash"], support)
            .first()
        )
        return replace(self, busy=tuple(sorted(hot_key_hashes)))

    def with_span(self, df: DataFrame) -> DataFrame:
        """Add each row's span index, which is non-decreasing in log order."""
        if not self.cuts:
            return df.withColumn(SPAN_COLUMN, lit(0))
        splits = [-math.inf, *self.cuts, math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol=self.columns[0], outputCol="_bucket"
        )
        return (
            bucketizer.transform(df)
            .withColumn(SPAN_COLUMN, F.expr("int(_bucket)"))
            .drop("_bucket")
        )

    def scan(
        self,
        df: DataFrame,
        keys: Sequence[str],
        *,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
        running: Mapping[str, RunningAggregate] | None = None,
        backwards: bool = False,
    ) -> DataFrame:
        """Add lag, lead and running aggregate columns, as a window partitioned by key would.

        ``previous`` and ``following`` map new column names to expressions over the adjacent row,
        and ``running`` maps them to running aggregates.

        Full rows are shuffled once and windowed by key and span. A second window runs over one
        narrow summary row per span, and values that cross span boundaries are joined back. No
        window partition holds more than one span's rows, or one row per span.
        """
        previous = previous or {}
        following = following or {}
        running = running or {}
        direction = desc if backwards else asc
        # Wrap the key in a struct to make the join null-safe.
        key = {"_key": F.expr(pack_struct(keys))} if keys else {}
        partition_cols = [*key, SPAN_COLUMN]
        is_split = lit(True) if self.busy is None else _hash_keys(keys).isin(*self.busy)
        span = coalesce(when(is_split, col(SPAN_COLUMN)), lit(0))
        partitioned = self.with_span(df).withColumns({**key, SPAN_COLUMN: span})
        # A generator blocks column pruning, so both branches reuse the same shuffle and its input.
        partitioned = partitioned.repartition(*partition_cols).selectExpr(
            *partition_cols, with_pushdown_barrier(pack_struct(df.columns))
        )

        span_window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, self.columns)
        )
        running_window = span_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        is_first, is_last = (
            offset_func(SPAN_COLUMN).over(span_window).isNull()
            for offset_func in (lag, lead)
        )
        key_window = Window.partitionBy(*key).orderBy(direction(SPAN_COLUMN))
        prior_spans_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        local_cols = {"_opens": is_first, "_closes": is_last}
        summary_cols = {}
        boundary_cols = {}
        merged_cols = {}
        for name, expr in previous.items():
            local_cols[name], summary_cols[name] = lag(F.expr(expr)).over(
                span_window
            ), F.expr(expr)
            boundary_cols[name] = lag(name).over(key_window)
            merged_cols[name] = F.expr(f"IF(_opens, _seam.{name}, {name})")
        for name, expr in following.items():
            local_cols[name] = lead(F.expr(expr)).over(span_window)
            summary_cols[name] = first(F.expr(expr)).over(running_window)
            boundary_cols[name] = lead(name).over(key_window)
            merged_cols[name] = F.expr(f"IF(_closes, _seam.{name}, {name})")
        for name, agg in running.items():
            local_cols[name] = summary_cols[name] = agg.aggregate(
                F.expr(agg.value)
            ).over(running_window)
            boundary_cols[name] = agg.aggregate(col(name)).over(prior_spans_window)
            merged_cols[name] = agg.combine(col(f"_seam.{name}"), col(name))

        result = partitioned.withColumns(local_cols)
        if self.cuts and self.busy != ():
            span_summaries = (
                partitioned.filter(is_split)
                .withColumns({**summary_cols, "_closes": is_last})
                .filter("_closes")
            )
            boundaries = (
                span_summaries.withColumns(boundary_cols)
                .filter(" OR ".join(f"{name} IS NOT NULL" for name in boundary_cols))
                .selectExpr(*partition_cols, f"{pack_struct(boundary_cols)} AS _seam")
            )
            result = result.join(boundaries, partition_cols, "left").withColumns(
                merged_cols
            )
        return result.drop(*partition_cols, "_opens", "_closes", "_seam")

    def look_back(
        self,
        df: DataFrame,
        key: str,
        previous: Mapping[str, str],
        initial_state: DataFrame,
    ) -> DataFrame:
        """Add lag columns like ``scan`` with ``previous``, for stored input with non-null keys.

        ``initial_state`` has at most one row per key, treated as preceding that key's first row.
        Each span's last values are aggregated in a separate read of only the required columns, so
        full rows are sorted once and ``initial_state`` stays out of their shuffle.
        """
        key = quoted(key)
        lag_struct = named_struct(previous)
        bucketed = self.with_span(df)
        sort_key = (
            quoted(self.columns[0])
            if len(self.columns) == 1
            else pack_struct(self.columns)
        )
        span_summaries = bucketed.groupBy(key, SPAN_COLUMN).agg(
            *(
                F.expr(f"max_by({expr}, {sort_key})").alias(name)
                for name, expr in previous.items()
            )
        )
        states = span_summaries.selectExpr(
            key, SPAN_COLUMN, f"{pack_struct(previous)} AS _seam"
        ).unionByName(
            initial_state.selectExpr(
                key, f"-1 AS {SPAN_COLUMN}", f"{lag_struct} AS _seam"
            )
        )
        boundary_lag = lag("_seam").over(Window.partitionBy(key).orderBy(SPAN_COLUMN))
        boundaries = states.withColumn("_seam", boundary_lag).filter(
            "_seam IS NOT NULL"
        )
        local_lag = lag(F.expr(lag_struct)).over(
            Window.partitionBy(key, SPAN_COLUMN).orderBy(*self.columns)
        )
        return (
            bucketed.join(boundaries, boundaries.columns[:2], "left")
            .withColumn("_seam", coalesce(local_lag, "_seam"))
            .selectExpr(*map(quoted, df.columns), "_seam.*")
        )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact percentiles for each key using the nearest-rank method.

    Spark's built-in exact percentile holds all of a key's values in one task. Here a histogram over
    spans of the value locates the span containing each target rank, and only those are sorted. Keys
    and values must not be null. ``df`` is read three times, so it should be materialised.
    """
    bucketed = LogOrder.of(df, value_col).with_span(df.select(*keys, value_col))
    key_window = Window.partitionBy(*keys)
    histogram = (
        bucketed.groupBy(*keys, SPAN_COLUMN)
        .agg(count("*").alias("_rows"))
        .withColumn("_total", F.sum("_rows").over(key_window))
        .withColumn(
            "_before",
            F.sum("_rows").over(key_window.orderBy(SPAN_COLUMN)) - col("_rows"),
        )
    )
    target_ranks = {
        name: f"(_total * {percentile} + 99) div 100"
        for name, percentile in percentiles.items()
    }
    target_spans = histogram.filter(
        " OR ".join(
            f"{rank} - _before BETWEEN 1 AND _rows" for rank in target_ranks.values()
        )
    )
    span_window = Window.partitionBy(*keys, SPAN_COLUMN).orderBy(value_col)
    ranked = (
        bucketed.groupBy(*keys, SPAN_COLUMN, value_col)
        .agg(count("*").alias("_copies"))
        .join(target_spans, [*keys, SPAN_COLUMN])
        .withColumn("_reached", col("_before") + F.sum("_copies").over(span_window))
    )
    return ranked.groupBy(*keys).agg(
        *(
            F.expr(f"min(IF(_reached >= {rank}, {quoted(value_col)}, NULL))").alias(
                name
            )
            for name, rank in target_ranks.items()
        )
    )
