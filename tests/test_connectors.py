"""Test that each connector and destination has an independent snapshot and log position."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest
from tests.support.tables import create_df
from tremorbook.jobs.connectors import Connector, ConnectorRegistry
from tremorbook.jobs.table_capture import TableCapture
from tremorbook.schemas import (
    BOOLEAN,
    EARTHQUAKE_SCHEMA,
    LONG,
    get_field_types,
    build_schema,
)
from tremorbook.sources.keyed_table import KeyedTable
from tremorbook.sources.topics import ParquetPublisher, create_publisher
from tremorbook.streaming.consumers import TableReplicator

WRITE_SCHEMA = build_schema(
    **get_field_types(EARTHQUAKE_SCHEMA), position=LONG, gone=BOOLEAN
)


@pytest.fixture
def table(spark, tmp_path):
    df = create_df(spark, [{"unid": "A"}, {"unid": "B"}], EARTHQUAKE_SCHEMA)
    return KeyedTable(spark, f"{tmp_path}/table").create(df)


def write(table: KeyedTable, position: int, unid: str, gone: bool = False) -> None:
    df = create_df(
        table.spark, [{"unid": unid, "position": position, "gone": gone}], WRITE_SCHEMA
    )
    table.merge(df, f"write-{table.log.latest().number}", deleted="gone")


def read_envelopes(spark, topics_dir: object) -> list[dict]:
    records = (
        ParquetPublisher(spark, str(topics_dir))
        .read()
        .filter("value IS NOT NULL")
        .collect()
    )
    return [
        json.loads(row.value) for row in sorted(records, key=lambda row: row.log_offset)
    ]


def summarise_changes(spark, topics_dir: object) -> str:
    """Return the op and key of each change as a space-separated string, in offset order."""
    changes = read_envelopes(spark, topics_dir)
    return " ".join(c["op"] + (c["after"] or c["before"])["unid"] for c in changes)


def count_batches(topics_dir) -> int:
    return len([*topics_dir.glob("0*")])


def test_positions_are_tracked_per_kafka_cluster(spark, tmp_path):
    publisher, same_cluster, other_cluster = (
        create_publisher(spark, f"kafka://{servers}", str(tmp_path))
        for servers in ("a:1,b:1", "b:1, a:1", "c:1")
    )
    assert publisher.positions == same_cluster.positions != other_cluster.positions


def test_failed_connector_does_not_block_others(
    spark, table, tmp_path, monkeypatch, caplog
):
    def publish_unless_down(self, *args):
        if self.destination.endswith("down"):
            raise ConnectionError("made-up outage")
        original_publish(self, *args)

    registry = ConnectorRegistry(table, retry_seconds=3600)
    original_publish = ParquetPublisher.publish
    for name in ("down", "up"):
        registry.register(Connector(name, str(tmp_path / name)))
    write(table, 1, "B", gone=True)
    with monkeypatch.context() as patch:
        patch.setattr(ParquetPublisher, "publish", publish_unless_down)
        assert registry.catch_up() == registry.catch_up() == ["down"]
    assert caplog.messages == ["Connector down failed: made-up outage"]
    assert summarise_changes(spark, tmp_path / "up") == "rA rB dB"
    assert ConnectorRegistry(table).catch_up() == []
    assert summarise_changes(spark, tmp_path / "down") == "rA rB dB"


def test_backlog_publishes_same_records_in_fewer_batches(spark, table, tmp_path):
    def make_capture(dir_name: str, **options) -> TableCapture:
        publisher = ParquetPublisher(spark, str(tmp_path / dir_name))
        return TableCapture(table, publisher, snapshot=False, **options)

    eager = make_capture("prompt")
    lagging = make_capture("late")
    bounded = make_capture("bounded", max_writes=2)
    for job in (eager, lagging, bounded):
        job.start()
    for change in [
        (10, "C"),
        (20, "C", True),
        (25, "C"),
        (70, "A"),
        (5, "C"),
        (6, "D", True),
    ]:
        write(table, *change)
        eager.catch_up()
    lagging.catch_up()
    bounded.catch_up()
    assert [
        count_batches(tmp_path / name) for name in ("prompt", "bounded", "late")
    ] == [6, 3, 2]
    assert summarise_changes(spark, tmp_path / "prompt") == "cC dC cC uA uC"
    for name in ("late", "bounded"):
        assert read_envelopes(spark, tmp_path / name) == read_envelopes(
            spark, tmp_path / "prompt"
        )


def test_concurrent_captures_publish_each_change_exactly_once(spark, table, tmp_path):
    def catch_up(max_writes: int) -> None:
        capture_args = KeyedTable(spark, table.log.path), ParquetPublisher(
            spark, f"{tmp_path}/topics"
        )
        TableCapture(*capture_args, max_writes=max_writes).catch_up()

    TableCapture(table, ParquetPublisher(spark, f"{tmp_path}/topics")).start()
    for position, unid in enumerate("CAC"):
        write(table, position, unid)
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(catch_up, [1, 2, 3]))
    assert summarise_changes(spark, tmp_path / "topics") == "rA rB cC uA uC"


def test_rejects_path_traversal_in_connector_name(table, tmp_path):
    with pytest.raises(ValueError, match="may hold only"):
        ConnectorRegistry(table).register(
            Connector("../other", str(tmp_path / "topics"))
        )
