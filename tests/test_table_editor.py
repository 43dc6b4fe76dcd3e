"""Tests for DML statements on a keyed table and the change events they publish."""

import json
from datetime import datetime
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tests.brute_force.database import run_statements
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import assert_same_rows, create_df, collect_rows
from tremorbook.jobs.table_capture import TableCapture
from tremorbook.jobs.table_editor import TableEditor
from tremorbook.operators import mutations
from tremorbook.schemas import (
    EARTHQUAKE_SCHEMA,
    LONG,
    STATEMENT_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from tremorbook.sources.keyed_table import KeyedTable
from tremorbook.sources.topics import ParquetPublisher

NOON = datetime(2024, 3, 1, 12)
INITIAL_ROWS = [
    {"unid": "A", "lat": 1.0, "lon": 2.0},
    {"unid": "B", "lat": 3.0, "lon": 4.0},
    {"unid": "C"},
]


@pytest.fixture
def topics(spark, tmp_path):
    return ParquetPublisher(spark, str(tmp_path / "topics"))


def make_editor(spark, tmp_path, rows, publisher=None) -> TableEditor:
    table = KeyedTable(spark, str(tmp_path / "table")).create(
        create_df(spark, rows, EARTHQUAKE_SCHEMA)
    )
    return TableEditor(
        table,
        str(tmp_path),
        publisher and TableCapture(table, publisher, snapshot=False),
    )


def read_published_records(publisher: ParquetPublisher) -> list[tuple]:
    records = collect_rows(publisher.read().orderBy("log_offset"))
    return [
        (json.loads(r["key"])["unid"], r["value"] and json.loads(r["value"]))
        for r in records
    ]


def test_insert_update_and_delete_publish_change_events(spark, tmp_path, topics):
    editor = make_editor(spark, tmp_path, [], topics)
    row = {"unid": "T-1", "flynn_region": "Test Region", "mag": 5.5, "action": "CREATE"}
    editor.insert(
        create_df(
            spark,
            [{**row, "edit_id": 1, "issued_at": NOON, "verb": "insert"}],
            STATEMENT_SCHEMA,
        )
    )
    editor.update_where(col("flynn_region") == "Test Region", {"mag": lit(6.1)})
    editor.delete_where(col("flynn_region") == "Test Region")

    keys, (created, updated, deleted, tombstone) = zip(
        *read_published_records(topics), strict=True
    )
    after = {
        **dict.fromkeys(EARTHQUAKE_SCHEMA.names),
        **row,
        "received_at": 1709294400000000,
    }
    assert set(keys) == {"T-1"}
    assert created == {
        "before": None,
        "after": after,
        "source": {"ts_ms": 1709294400000, "lsn": 1},
        "op": "c",
        "ts_ms": 1709294400000,
    }
    assert (updated["op"], updated["before"], updated["after"]) == (
        "u",
        None,
        {**after, "mag": 6.1},
    )
    assert (deleted["op"], deleted["after"]) == ("d", None)
    assert deleted["before"] == {
        **dict.fromkeys(EARTHQUAKE_SCHEMA.names),
        "unid": "T-1",
    }
    assert tombstone is None
    assert editor.table.read().count() == 0


def test_assignments_use_old_values_and_null_predicates_do_not_match(spark, tmp_path):
    editor = make_editor(spark, tmp_path, INITIAL_ROWS)
    editor.update_where(expr("lat < 2"), {"lat": col("lon"), "lon": col("lat")})
    editor.delete_where(expr("lat > 2"))
    assert sorted(editor.table.read().select("unid", "lat", "lon").collect()) == [
        ("A", 2, 1),
        ("C", None, None),
    ]


def test_primary_key_update_emits_delete_and_create(spark, tmp_path, topics):
    editor = make_editor(spark, tmp_path, INITIAL_ROWS, topics)
    editor.update_where(expr("lat > 0"), {"unid": expr("IF(unid = 'A', 'B', 'D')")})
    assert sorted(editor.table.read().select("unid", "lat").collect()) == [
        ("B", 1),
        ("C", None),
        ("D", 3),
    ]
    ops = [
        (key, value and value["op"]) for key, value in read_published_records(topics)
    ]
    assert ops == [
        ("A", "d"),
        ("B", "d"),
        ("A", None),
        ("B", None),
        ("B", "c"),
        ("D", "c"),
    ]


@pytest.mark.parametrize("new_key", ["'C'", "'same'", "NULL"])
def test_update_rejects_duplicate_or_null_primary_key(spark, tmp_path, new_key):
    editor = make_editor(spark, tmp_path, INITIAL_ROWS)
    with pytest.raises(mutations.PrimaryKeyViolation):
        editor.update_where(expr("lat > 0"), {"unid": expr(new_key)})
    assert editor.table.log.latest().number == 1


def test_batched_statements_produce_same_table_and_rejects(spark, tmp_path):
    tables = make_edge_case_tables()
    expected_rows, _, expected_rejects = run_statements(
        tables["earthquakes"], tables["quake_edits"]
    )
    editor = make_editor(spark, tmp_path, tables["earthquakes"])
    statements_df = create_df(spark, tables["quake_edits"], STATEMENT_SCHEMA)
    batch_filters = ("edit_id < 0", "edit_id BETWEEN 0 AND 700", "edit_id > 700")
    changes_df = reduce(
        DataFrame.union,
        [editor.run(statements_df.filter(condition)) for condition in batch_filters],
    )
    assert_same_rows(editor.table.read(), expected_rows)
    rejected_df = spark.read.parquet(
        str(tmp_path / "rejected"), recursiveFileLookup=True
    )
    assert_same_rows(rejected_df.select("edit_id", "reason"), expected_rejects)
    replayed_df = mutations.apply_changes(
        create_df(spark, tables["earthquakes"], EARTHQUAKE_SCHEMA), changes_df
    )
    assert_same_rows(replayed_df, expected_rows)


def test_failed_publish_is_retried_before_next_edit_is_published(
    spark, tmp_path, topics, monkeypatch
):
    editor = make_editor(spark, tmp_path, INITIAL_ROWS, topics)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ParquetPublisher, "publish", lambda *args, **kwargs: 1 / 0)
        editor.update_where(expr("unid = 'A'"), {"lat": expr("lat + 10")})
    editor.update_where(expr("unid = 'A'"), {"lat": expr("lat + 100")})
    assert [value["after"]["lat"] for _, value in read_published_records(topics)] == [
        11,
        111,
    ]


def test_statements_support_custom_schema_and_primary_key(spark):
    table_df = create_df(
        spark,
        [{"no": 1, "the name": "old"}],
        build_schema(no=LONG, **{"the name": TEXT}),
    )
    schema = build_schema(
        edit_id=LONG, issued_at=TIMESTAMP, verb=TEXT, no=LONG, **{"the name": TEXT}
    )
    edits = [("insert", 2, "new"), ("update", 1, "renamed"), ("insert", 1, "refused")]
    rows = [
        dict(zip(schema.names, (n, NOON, *edit), strict=True))
        for n, edit in enumerate(edits)
    ]
    changes_df = mutations.run_statements(
        table_df, create_df(spark, rows, schema), "no", updatable=["the name"]
    )
    assert sorted(mutations.apply_changes(table_df, changes_df, "no").collect()) == [
        (1, "renamed"),
        (2, "new"),
    ]


def test_edit_is_recomputed_after_write_conflict_on_same_key(
    spark, tmp_path, monkeypatch
):
    editor = make_editor(spark, tmp_path, INITIAL_ROWS)
    concurrent_editor = make_editor(spark, tmp_path, INITIAL_ROWS)
    original_stage = editor.table.log.stage
    concurrent_filters = ["unid = 'B'", "unid = 'A'"]

    def stage_with_concurrent_write(*args, **kwargs):
        staged = original_stage(*args, **kwargs)
        if concurrent_filters:
            concurrent_editor.update_where(
                expr(concurrent_filters.pop()), {"lat": expr("lat + 10")}
            )
        return staged

    monkeypatch.setattr(editor.table.log, "stage", stage_with_concurrent_write)
    editor.update_where(expr("unid = 'A'"), {"lat": expr("lat + 100")})
    result_df = editor.table.read()
    assert dict(result_df.select("unid", "lat").collect()) == {
        "A": 111,
        "B": 13,
        "C": None,
    }


def test_insert_row_keeps_explicit_timestamp_and_rejects_duplicate_key(spark, tmp_path):
    editor = make_editor(spark, tmp_path, INITIAL_ROWS)
    editor.insert_row({"unid": lit("now")})
    editor.insert_row({"unid": lit("then"), "received_at": lit("2024-03-01 12:00:00")})
    timestamps = {
        row["unid"]: row["received_at"] for row in collect_rows(editor.table.read())
    }
    assert timestamps["now"] > timestamps["then"] == NOON
    with pytest.raises(mutations.PrimaryKeyViolation):
        editor.insert_row({"unid": lit("A")})
