"""Test that the approximate reports stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from tests.brute_force.common import group_by
from tests.brute_force.topic import get_daily_capture_lags
from tests.support.tables import read_tables, collect_rows
from tremorbook.operators import topic_reports
from tremorbook.plans import topic


def read_keyed_records(data_dir: str) -> list[dict]:
    return [
        record
        for record in read_tables(data_dir)["topic_records"]
        if record["key"] is not None
    ]


def test_lag_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    lags_by_date = get_daily_capture_lags(read_tables(data_dir))
    rows = collect_rows(topic.capture_lag(spark, data_dir))
    assert sorted(row["log_date"] for row in rows) == sorted(lags_by_date)
    for row in rows:
        sorted_lags = lags_by_date[row["log_date"]]
        assert (row["changes"], row["max_ms"]) == (len(sorted_lags), sorted_lags[-1])
        for percentile in (50, 95, 99):
            value = row[f"p{percentile}_ms"]
            tolerance = 1 + 0.005 * len(sorted_lags)
            min_rank = bisect_left(sorted_lags, value) + 1
            max_rank = bisect_right(sorted_lags, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= len(sorted_lags) * percentile / 100
                <= max_rank + tolerance
            )


def test_distinct_key_estimates_are_within_five_percent(spark, data_dir):
    keys_by_period = defaultdict(list)
    for record in read_keyed_records(data_dir):
        day = record["logged_at"].date()
        for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
            keys_by_period[record["topic"], *period].append(record["key"])
    periods = collect_rows(topic.changed_keys(spark, data_dir))
    assert len(periods) == len(keys_by_period)
    for period in periods:
        keys = keys_by_period[period["topic"], period["grain"], period["period_start"]]
        assert period["records"] == len(keys)
        assert period["approx_keys"] >= 1
        assert abs(period["approx_keys"] - len(set(keys))) <= max(
            2, 0.05 * len(set(keys))
        )


def assert_hot_keys(rows: list[dict], exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimates = {row["key"]: row["approx_rows"] for row in rows}
    assert len(estimates) == len(rows)
    assert {row["topic_rows"] for row in rows} == {total}
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.001 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_finds_hot_keys_per_topic(spark, data_dir):
    rows_by_topic = group_by(
        collect_rows(topic.hot_keys(spark, data_dir)), lambda row: row["topic"]
    )
    for name, records in group_by(
        read_keyed_records(data_dir), lambda record: record["topic"]
    ).items():
        assert_hot_keys(
            rows_by_topic[name], Counter(record["key"] for record in records)
        )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "IF(id < 800, -1, IF(id % 500 = 0, -2, IF(id % 1001 = 0, -3, id)))"
    records_df = spark.range(400_000, numPartitions=5).selectExpr(
        "'t' AS topic", f"binary(string({key_expr})) AS key"
    )
    exact_counts = Counter(row["key"] for row in collect_rows(records_df))
    assert_hot_keys(collect_rows(topic_reports.find_hot_keys(records_df)), exact_counts)
