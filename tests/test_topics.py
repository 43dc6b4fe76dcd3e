"""Published records can be consumed in order, with offsets, from any number of writers."""

import json
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf
from tests.support.awkward import DST_GAP_TIME, make_frame_json
from tests.support.tables import (
    create_df,
)
from tremorbook.jobs.table_capture import TableCapture
from tremorbook.operators import feed, mutations
from tremorbook.schemas import FRAME_SCHEMA, TEXT, TIMESTAMP, build_schema
from tremorbook.sources.keyed_table import KeyedTable
from tremorbook.sources.topics import ParquetPublisher
from tremorbook.streaming.consumers import TableReplicator


def make_feed_frame(seq: int, text: str) -> dict:
    return {"seq": seq, "received_at": DST_GAP_TIME, "frame": text}


def test_reading_files_in_name_order_preserves_per_key_order(spark, tmp_path):
    records_df = (
        spark.range(4000)
        .repartition(4)
        .selectExpr(
            "'t' AS topic",
            "binary(string(id % 7)) AS key",
            "binary('') AS value",
            "id AS position",
            "1 AS step",
        )
    )
    ParquetPublisher(spark, str(tmp_path)).publish(records_df, "batch")
    files = sorted(tmp_path.glob("0*/*.parquet"))
    stored_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert [row["position"] for row in stored_rows] == list(range(4000))
    assert all(a["log_offset"] < b["log_offset"] for a, b in pairwise(stored_rows))


@pytest.mark.parametrize(
    ("key", "position"),
    [
        ("IF(id % 3 = 0, 0, id)", "IF(id = 39999, 1L << 62, id)"),
        ("id", "0L"),
        ("id % 20000", "IF(id BETWEEN 10000 AND 29999, 10000, id)"),
    ],
    ids=["busy key and an outlier", "one position", "half at one position"],
)
def test_skewed_batch_is_partitioned_evenly_and_preserves_per_key_order(
    spark, tmp_path, key, position
):
    records_df = (
        spark.range(40_000)
        .repartition(4)
        .selectExpr(
            "'t' AS topic",
            f"binary(string({key})) AS key",
            "binary('') AS value",
            f"{position} AS position",
            "1 AS step",
        )
    )
    ParquetPublisher(spark, str(tmp_path)).publish(records_df, "batch")
    files = sorted(
        tmp_path.glob("0*/*.parquet"), key=lambda file: file.stat().st_mtime_ns
    )
    rows_per_file = [pq.read_table(file).to_pylist() for file in files]
    stored_rows = [row for file_rows in rows_per_file for row in file_rows]
    assert len(stored_rows) == 40_000 and max(map(len, rows_per_file)) < 10_000
    for a, b in pairwise(stored_rows):
        assert a["log_offset"] < b["log_offset"] and a["position"] <= b["position"]


def test_publish_does_not_recompute_changes(spark, tmp_path, monkeypatch):
    derived_count = spark.sparkContext.accumulator(0)
    original_derive = mutations.derive_changes
    counting_udf = udf(lambda op: derived_count.add(1) or op).asNondeterministic()
    monkeypatch.setattr(
        mutations,
        "derive_changes",
        lambda *args: original_derive(*args).withColumn("op", counting_udf("op")),
    )
    table = KeyedTable(
        spark, f"{tmp_path}/table", build_schema(unid=TEXT, received_at=TIMESTAMP)
    )
    publisher = ParquetPublisher(spark, f"{tmp_path}/topics")
    capture = TableCapture(table.create(), publisher, snapshot=False)
    capture.start()
    writes_df = spark.range(20_000).selectExpr(
        "string(id % 5000) AS unid", "localtimestamp() AS received_at", "id AS position"
    )
    table.merge(writes_df, "writes")
    capture.catch_up()
    assert len(publisher.read().inputFiles()) > 1
    assert derived_count.value == publisher.read().count() == 20_000


def test_large_numeric_id_yields_same_key_regardless_of_other_fields(spark):
    large_id = int("1234567890" * 4)
    field_overrides = [
        {},
        {"time": 1709287200000},
        {"mag": "4.5"},
        {"geometry": ({"coordinates": ["1"]},)},
    ]
    frames = [
        make_feed_frame(n, make_frame_json(large_id, **fields))
        for n, fields in enumerate(field_overrides)
    ]
    events_df = feed.normalise(create_df(spark, frames, FRAME_SCHEMA))
    assert [row.unid for row in events_df.collect()] == [json.dumps(large_id)] * len(
        field_overrides
    )
