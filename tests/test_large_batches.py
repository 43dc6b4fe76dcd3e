"""Test that large batches run in parallel and skip optimisations that only help small batches."""

import re
import threading

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, lit, spark_partition_id

from tests.support.tables import assert_same_rows
from tremorbook.operators.mutations import run_statements
from tremorbook.schemas import LONG, TEXT, build_schema
from tremorbook.sources.keyed_table import KeyedTable
from tremorbook.sources.landing import backfill
from tremorbook.streaming import job as jobs

ROW_SCHEMA = build_schema(key=TEXT, value=LONG)


class CallbackSink(jobs.StreamJob):
    """Test sink that passes each batch to a callback."""

    def __init__(self, spark, work_dir, callback):
        super().__init__(spark, str(work_dir))
        self._call = callback

    def store(self, batch, label):
        self._call(batch)


def test_single_partition_backfill_is_read_by_multiple_tasks(spark, tmp_path):
    sizes_per_batch = []

    def record_partition_sizes(batch):
        counts_df = (
            batch.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        sizes_per_batch.append([num_rows for _, num_rows in counts_df.collect()])

    for stream in backfill(spark.range(0, 64_000, 1, 1), "id", slices=1):
        CallbackSink(spark, tmp_path, record_partition_sizes).catch_up(stream)
    (partition_sizes,) = sizes_per_batch
    assert sum(partition_sizes) == 64_000
    assert len(partition_sizes) >= min(spark.sparkContext.defaultParallelism, 2)


def test_large_lookup_skips_key_range_computation(spark, tmp_path, monkeypatch):
    df = spark.range(100_000).selectExpr("string(100000000 + id) AS key", "id AS value")
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"]).create(df)
    monkeypatch.setattr(
        "tremorbook.sources.key_filter._ranges", lambda *_: pytest.fail("ranges")
    )
    lookup_df = df.filter("value % 10 = 3")
    assert lookup_df.subtract(table.lookup(lookup_df)).isEmpty()
    assert table.lookup(lookup_df, where=expr("value < 50")).count() == 50


@pytest.mark.parametrize(("rank_by", "winner"), [((), 1), (("value",), 5)])
def test_initially_empty_table_is_read_without_joins(
    spark, tmp_path, capsys, rank_by, winner
):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"], rank_by)
    table.merge(
        spark.createDataFrame([("a", 5), ("b", 2), (None, 7)], ROW_SCHEMA), "first"
    )
    table.merge(
        spark.createDataFrame([("a", 1), ("b", 3)], ROW_SCHEMA),
        "second",
        deleted="key = 'b'",
    )
    assert_same_rows(
        table.read(), [{"key": "a", "value": winner}, {"key": None, "value": 7}]
    )
    table.read().explain()
    assert "Join" not in capsys.readouterr().out


def test_jobs_catch_up_concurrently_and_failures_are_isolated(spark, tmp_path):
    barrier = threading.Barrier(2, timeout=120)
    stored_counts = []

    def fail(batch):
        barrier.wait()
        raise OSError("The disk is full")

    def store(batch):
        barrier.wait()
        stored_counts.append(batch.count())

    (stream,) = backfill(spark.range(10), "id", slices=1)
    sources = {
        CallbackSink(spark, tmp_path / func.__name__, func): stream
        for func in (fail, store)
    }
    with pytest.raises(StreamingQueryException, match="The disk is full"):
        jobs.catch_up_concurrently(sources)
    assert stored_counts == [10]


def _get_from_json_plan_lines(df) -> str:
    plan = (
        df._jdf.queryExecution()
        .optimizedPlan()
        .treeString(True, False, 1000, False, False)
    )
    return " ".join(line for line in plan.splitlines() if "from_json(" in line)


def test_only_hot_key_statements_are_sorted_for_chunk_boundaries(spark, capsys):
    table_df = spark.createDataFrame([("busy", -1), ("2", -2)], ROW_SCHEMA).withColumn(
        "mag", lit(0.0)
    )
    statements_df = spark.range(3000).selectExpr(
        "id AS edit_id",
        "TIMESTAMP_NTZ '2024-07-01 00:00:00' AS issued_at",
        "IF(id % 2 = 0 AND id != 1500, 'update', 'upsert') AS verb",
        "IF(id % 3 = 0 AND id % 2 = 0, 'busy', string(id)) AS key",
        "id AS value",
        "double(id) AS mag",
    )
    changes_df = run_statements(table_df, statements_df, "key")
    expected_updates = [
        (n, -1 if n < 1500 else 1500, "u") for n in range(0, 3000, 6)
    ] + [(2, -2, "u")]
    expected = expected_updates + [(n, n, "c") for n in range(1, 3000, 2)]
    assert sorted(changes_df.select("position", "value", "op").collect()) == sorted(
        expected
    )
    changes_df.explain()
    assert re.search(r"Filter \(?xxhash64\(struct\(key", capsys.readouterr().out)
