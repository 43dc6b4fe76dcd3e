"""Test that large snapshots are published in key ranges and can resume at any range boundary."""

import json
from concurrent.futures import ThreadPoolExecutor
from itertools import count, pairwise

import pytest
from pyspark.sql.functions import count_if, when

from tests.support.tables import create_df
from tremorbook.jobs.table_capture import TableCapture
from tremorbook.operators.key_ranges import (
    MAX_PARTITIONS,
    in_range,
    compute_range_bounds,
)
from tremorbook.schemas import EARTHQUAKE_SCHEMA
from tremorbook.sources.keyed_table import KeyedTable
from tremorbook.sources.topics import ParquetPublisher
from tremorbook.streaming.supervisor import Supervisor


@pytest.fixture
def table(spark, tmp_path):
    df = create_df(
        spark, [{"unid": unid, "mag": 1.0} for unid in "ABCDEF"], EARTHQUAKE_SCHEMA
    )
    return KeyedTable(spark, f"{tmp_path}/table").create(df)


def write(table: KeyedTable, unid: str, deleted: str = "false") -> None:
    change_df = create_df(table.spark, [{"unid": unid, "mag": 2.0}], EARTHQUAKE_SCHEMA)
    table.merge(change_df, f"write-{table.log.latest().number}", deleted)


def read_changes(publisher: ParquetPublisher) -> list[dict]:
    records = publisher.read().filter("value IS NOT NULL").collect()
    return [
        json.loads(row.value) for row in sorted(records, key=lambda row: row.log_offset)
    ]


def summarise_changes(publisher: ParquetPublisher) -> str:
    return " ".join(
        c["op"] + (c["after"] or c["before"])["unid"] for c in read_changes(publisher)
    )


def count_rows_per_range(df, bounds: list) -> list[int]:
    return [
        *df.agg(
            *(count_if(in_range("key", *key_range)) for key_range in pairwise(bounds))
        ).first()
    ]


@pytest.mark.parametrize(
    "key",
    ["id * id - 99", "concat(IF(id % 3 = 0, '漢😀', 'é'), id)", "hex(xxhash64(id))"],
)
def test_key_ranges_are_balanced(spark, key):
    df = spark.range(40_000).selectExpr(f"{key} AS key")
    row_counts = count_rows_per_range(df, compute_range_bounds(df, "key", 8, 40_000))
    assert sum(row_counts) == 40_000 and row_counts == pytest.approx(
        [5000] * 8, rel=0.25
    )


@pytest.mark.parametrize(
    "key",
    [
        "string(unhex(hex(xxhash64(id))))",
        "concat(repeat('x', 500), id)",
        "nullif(id, 7)",
        "date_add('2024-01-01', int(id))",
    ],
)
def test_edge_case_keys_match_exactly_one_range(spark, key):
    df = spark.range(500).selectExpr(f"{key} AS key")
    ranges = pairwise(compute_range_bounds(df, "key", 5, 500))
    match_count = sum(
        when(in_range("key", *key_range), 1).otherwise(0) for key_range in ranges
    )
    assert df.filter(match_count != 1).isEmpty()


def test_range_count_is_between_one_and_max_partitions(spark):
    df = spark.range(5000).toDF("key")
    assert compute_range_bounds(df.limit(0), "key", 9, 5000) == [None, None]
    assert len(compute_range_bounds(df, "key", 5000, 5000)) == MAX_PARTITIONS + 1


def test_range_filter_is_pushed_down_to_base_and_delta_scans(table, capsys):
    write(table, "C")
    table.read().filter(in_range("unid", "C", "E")).explain("formatted")
    scans = capsys.readouterr().out.split("PushedFilters:")[1:]
    assert len(scans) > 1 and all(
        "LessThan(unid,E)" in scan.splitlines()[0] for scan in scans
    )


def test_snapshot_parts_read_same_version_despite_interleaved_writes(
    spark, table, tmp_path
):
    publisher = ParquetPublisher(spark, f"{tmp_path}/topics")
    capture = TableCapture(table, publisher, max_writes=2)
    assert capture.advance() and summarise_changes(publisher) == "rA rB"
    write(table, "F")
    write(table, "C", deleted="true")
    table.compact()
    assert capture.advance() and (capture.position(), capture.parts_due()) == (None, 1)
    write(table, "G")
    TableCapture(table, publisher).catch_up()

    assert summarise_changes(publisher) == "rA rB rC rD rE rF uF dC cG"
    snapshot_events = [
        change for change in read_changes(publisher) if change["op"] == "r"
    ]
    assert (
        len(
            {
                (c["after"]["mag"], c["ts_ms"], c["source"]["lsn"])
                for c in snapshot_events
            }
        )
        == 1
    )
    assert (capture.position(), capture.parts_due()) == (table.log.latest().number, 0)


@pytest.mark.parametrize("is_stored", [False, True])
def test_outage_retries_only_in_flight_part(
    spark, table, tmp_path, monkeypatch, is_stored
):
    def flaky_publish(self, records, label, cuts):
        attempted_parts.append(int(label.rpartition("+")[2]))
        should_fail = 1 <= next(call_counter) <= 5
        if is_stored or not should_fail:
            original_publish(self, records, label, cuts)
        if should_fail:
            raise ConnectionError("made-up outage")

    original_publish = ParquetPublisher.publish
    call_counter = count()
    attempted_parts = []
    monkeypatch.setattr(ParquetPublisher, "publish", flaky_publish)
    publisher = ParquetPublisher(spark, f"{tmp_path}/topics")
    supervisor = Supervisor(spark, 0)
    supervisor.insist(
        lambda: TableCapture(table, publisher, max_writes=2).catch_up(), "Capture"
    )
    assert attempted_parts == ([1, 2, 3] if is_stored else [1, *[2] * 6, 3])
    assert summarise_changes(publisher) == "rA rB rC rD rE rF"


def test_concurrent_captures_publish_each_part_exactly_once(spark, table, tmp_path):
    def run_capture(max_writes: int) -> None:
        capture_args = KeyedTable(spark, table.log.path), ParquetPublisher(
            spark, f"{tmp_path}/topics"
        )
        TableCapture(*capture_args, max_writes=max_writes).catch_up()

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(run_capture, [2, 3]))
    assert (
        summarise_changes(ParquetPublisher(spark, f"{tmp_path}/topics"))
        == "rA rB rC rD rE rF"
    )
