"""Test encoding change events as topic records and decoding them."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql.types import DecimalType, TimestampType

from tests.brute_force.common import to_wire_format
from tests.support.tables import assert_same_rows, create_df, read_tables, collect_rows
from tremorbook.operators import capture, envelopes, feed, mutations, topic_reports
from tremorbook.plans import capture as capture_plans
from tremorbook.schemas import (
    BOOLEAN,
    BYTES,
    DATE,
    EARTHQUAKE_SCHEMA,
    FRAME_SCHEMA,
    INT,
    LONG,
    ROW_COLUMNS,
    TEXT,
    TIMESTAMP,
    TOPIC_RECORD_SCHEMA,
    build_schema,
)
from tremorbook.sources.topics import (
    PUBLISHED_RECORD_SCHEMA,
    to_topic_records,
    partition_and_sort_by_key,
)

NOON = datetime(2024, 3, 1, 12)
LOG_METADATA_EXPRS = [
    "position * 4 + step AS log_offset",
    "0 AS partition_no",
    "localtimestamp() AS logged_at",
]


def test_snapshot_envelopes_decode_to_source_rows(spark, data_dir):
    quakes = read_tables(data_dir)["earthquakes"]
    records_df = capture_plans.wrapped_snapshot(spark, data_dir)
    envelope_metadata = {"op": "r", "ts_ms": 1719792000000}
    expected = [
        {
            **envelope_metadata,
            "null_members": list(q.values()).count(None),
            **to_wire_format(q),
        }
        for q in quakes
    ]
    assert_same_rows(records_df.drop("record_key", "record_value"), expected)
    for record in collect_rows(records_df):
        payload = json.loads(record["record_value"])["payload"]
        assert json.loads(record["record_key"]) == {"unid": record["unid"]}
        assert tuple(payload.pop("after")) == ROW_COLUMNS
        assert payload == {"before": None, **envelope_metadata}


def test_encode_decode_round_trips_custom_schema(spark):
    schema = build_schema(
        no=LONG,
        day=DATE,
        depth=DecimalType(4, 1),
        berths=INT,
        open=BOOLEAN,
        at=TimestampType(),
    )
    row = {
        "no": 7,
        "day": date(1969, 1, 2),
        "depth": Decimal("12.3"),
        "berths": 3,
        "open": False,
    }
    source_df = create_df(
        spark, [{**row, "at": NOON.replace(tzinfo=UTC)}, {"no": 8}], schema
    )
    records_df = capture.encode(
        capture.snapshot_to_changes(source_df, NOON, "no"), "ports", "no"
    )
    decoded_df = envelopes.decode(
        records_df.selectExpr("*", *LOG_METADATA_EXPRS), schema, "no"
    )
    assert_same_rows(decoded_df.select(*schema.names), collect_rows(source_df))
    assert capture.to_wire_types(source_df).filter("no = 7").first() == (
        7,
        -364,
        12.3,
        3,
        False,
        1709294400000000,
    )


def test_before_images_are_published_when_enabled(spark):
    table_df = create_df(
        spark, [{"unid": "A", "mag": 1.0, "time": NOON}], EARTHQUAKE_SCHEMA
    )
    payloads = [
        '{"action": "%s", "data": {"properties": {"unid": "A", "mag": 2}}}' % action
        for action in ("x", "delete", "x")
    ]
    frames_df = create_df(
        spark,
        [{"seq": n, "received_at": NOON, "frame": p} for n, p in enumerate(payloads)],
        FRAME_SCHEMA,
    )
    changes_df = mutations.derive_changes(
        table_df, feed.normalise(frames_df), before_images=True
    )
    values = [
        json.loads(r["value"])
        for r in collect_rows(capture.encode(changes_df, "t").orderBy("position"))
    ]
    assert [(v["op"], v["before"] and v["before"]["mag"]) for v in values] == [
        ("u", 1),
        ("d", 2),
        ("c", None),
    ]
    assert values[0]["before"]["time"] == 1709294400000000


def test_include_list_requires_full_match_and_routes_nothing_when_empty(spark):
    entries = [
        {"schema_name": "s", "table_name": table} for table in ("a", "ab", "b", "it's")
    ]
    changelog_df = create_df(
        spark, entries, build_schema(schema_name=TEXT, table_name=TEXT)
    )
    assert capture.route_to_topics(changelog_df, [], "p").count() == 0
    routed_df = capture.route_to_topics(
        changelog_df, [r"s\.a|s\.b", r"s\.it's", r"s\.b"], "p"
    )
    assert sorted(row.topic for row in routed_df.collect()) == [
        "p.s.a",
        "p.s.b",
        "p.s.it's",
    ]


def test_compaction_is_idempotent(spark, awkward_dir):
    compacted_df = topic_reports.compact(
        create_df(spark, read_tables(awkward_dir)["topic_records"], TOPIC_RECORD_SCHEMA)
    )
    assert_same_rows(topic_reports.compact(compacted_df), collect_rows(compacted_df))


def test_records_with_same_key_are_ordered_in_one_partition(spark):
    rows = [
        {
            "topic": "t",
            "key": bytes([n % 3]),
            "value": bytes([n]),
            "position": n // 2,
            "step": n % 2,
        }
        for n in reversed(range(60))
    ]
    partitioned = partition_and_sort_by_key(
        create_df(spark, rows, PUBLISHED_RECORD_SCHEMA).repartition(5)
    )
    partitioned = collect_rows(
        partitioned.selectExpr("*", "spark_partition_id() AS task")
    )
    for key in range(3):
        key_rows = [row for row in partitioned if row["key"] == bytes([key])]
        assert len({row["task"] for row in key_rows}) == 1
        assert [row["value"][0] for row in key_rows] == list(range(key, 60, 3))


def test_kafka_rows_are_converted_to_topic_record_schema(spark):
    schema = build_schema(
        key=BYTES,
        value=BYTES,
        topic=TEXT,
        partition=INT,
        offset=LONG,
        timestamp=TimestampType(),
    )
    row = {"key": b"k", "value": None, "topic": "t"}
    kafka_rows = [
        {**row, "partition": 2, "offset": 9, "timestamp": NOON.replace(tzinfo=UTC)}
    ]
    records_df = to_topic_records(create_df(spark, kafka_rows, schema))
    assert records_df.columns == TOPIC_RECORD_SCHEMA.names
    assert records_df.schema["logged_at"].dataType == TIMESTAMP
    assert_same_rows(
        records_df, [{**row, "partition_no": 2, "log_offset": 9, "logged_at": NOON}]
    )
