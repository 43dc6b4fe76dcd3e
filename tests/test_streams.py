"""Streaming jobs produce the same result regardless of batch boundaries and failures."""

import random
import re
import threading
from collections.abc import Iterator
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.brute_force import database as log_rules
from tests.brute_force import feed as feed_rules
from tests.brute_force import live_table as live_rules
from tests.brute_force import topic as topic_rules
from tests.brute_force.common import select_fields
from tests.support.tables import (
    to_arrow_table,
    assert_same_rows,
    create_df,
    read_tables,
    collect_rows,
    run_sql,
)
from tremorbook.jobs.table_capture import TableCapture
from tremorbook.operators import topic_reports
from tremorbook.plans import sql
from tremorbook.schemas import (
    EARTHQUAKE_SCHEMA,
    FRAME_SCHEMA,
    CHANGELOG_SCHEMA,
    STATEMENT_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    WATCHED_PORT_SCHEMA,
)
from tremorbook.sources.files import HadoopFileSystem
from tremorbook.sources.keyed_table import KeyedTable
from tremorbook.sources.landing import read_file_stream, replay_as_stream
from tremorbook.sources.topics import ParquetPublisher
from tremorbook.streaming import consumers, monitors
from tremorbook.streaming.capture import ChangeCapture
from tremorbook.streaming.job import StreamJob
from tremorbook.streaming.mixed_ingest import (
    MixedIngest,
    build_mixed_log,
    compute_write_order,
)


@pytest.fixture
def tables(awkward_dir):
    return read_tables(awkward_dir)


@pytest.fixture
def home(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def land(spark, tmp_path):
    """Return a generator function that writes one file per batch and yields the stream after each."""
    landing_dir = tmp_path / "landed"
    file_numbers = count()
    landing_dir.mkdir()

    def land_batches(batches: list[list[dict]], schema) -> Iterator[DataFrame]:
        for rows in batches:
            pq.write_table(to_arrow_table(rows, schema), landing_dir / "_unfinished")
            (landing_dir / "_unfinished").rename(
                landing_dir / f"{next(file_numbers)}.parquet"
            )
            yield read_file_stream(spark, str(landing_dir), schema)

    return land_batches


@pytest.fixture
def run_with_crashes(monkeypatch):
    """Return a job runner that injects a crash after every committing rename, then restarts."""
    original_rename = HadoopFileSystem.rename

    def rename_and_fail(*args):
        original_rename(*args)
        raise RuntimeError("made-up crash")

    def run(job: StreamJob, streams: Iterator[DataFrame]) -> None:
        crash_count = 0
        with monkeypatch.context() as patch:
            patch.setattr(HadoopFileSystem, "rename", rename_and_fail)
            for stream in streams:
                while True:
                    try:
                        job.catch_up(stream)
                        break
                    except (StreamingQueryException, RuntimeError) as error:
                        assert "made-up crash" in str(error)
                        crash_count += 1
        assert crash_count >= 2

    return run


def make_ordered_batches(
    rows: list[dict], *columns: str, batches: int = 2
) -> list[list[dict]]:
    sorted_rows = sorted(rows, key=lambda row: [row[column] for column in columns])
    batch_size = -(-len(sorted_rows) // batches)
    return [
        sorted_rows[start : start + batch_size]
        for start in range(0, len(sorted_rows), batch_size)
    ]


def make_shuffled_batches(rows: list[dict], batches: int = 2) -> list[list[dict]]:
    shuffled = random.Random(7).sample(rows, len(rows))
    return [shuffled[start::batches] for start in range(batches)]


def test_capture_publishes_snapshot_and_changes_exactly_once(
    spark, tables, home, land, run_with_crashes
):
    publisher = ParquetPublisher(spark, f"{home}/topics")
    snapshots = {
        "public.earthquakes": create_df(spark, tables["earthquakes"], EARTHQUAKE_SCHEMA)
    }
    job = ChangeCapture(spark, home, publisher, snapshots)
    run_with_crashes(
        job, land(make_ordered_batches(tables["row_changes"], "lsn"), CHANGELOG_SCHEMA)
    )
    records_df = publisher.read().selectExpr(
        "position AS lsn",
        "step",
        "topic",
        "from_json(string(key), 'unid STRING').unid AS unid",
    )
    assert_same_rows(
        records_df,
        [
            select_fields(r, records_df.columns)
            for r in log_rules.captured_records(tables)
        ],
    )


def test_flattener_prints_untruncated_rows_and_writes_exactly_once(
    spark, tables, home, land, run_with_crashes, capsys
):
    job = consumers.ChangeFlattener(spark, home, show_rows=200)
    run_with_crashes(
        job, land(make_shuffled_batches(tables["topic_records"]), TOPIC_RECORD_SCHEMA)
    )
    assert_same_rows(job.read(), topic_rules.flat_rows(tables))
    stdout = capsys.readouterr().out
    assert re.search(r"\|operation *\|cdc_timestamp", stdout)
    assert "x" * 3000 in stdout


def test_replicator_handles_out_of_order_records(
    spark, tables, home, land, run_with_crashes
):
    job = consumers.TableReplicator(spark, home)
    run_with_crashes(
        job,
        land(make_shuffled_batches(tables["topic_records"], 3), TOPIC_RECORD_SCHEMA),
    )
    assert_same_rows(job.read(), topic_rules.deciding_changes(tables))
    expected_malformed = [
        {
            **select_fields(record, ["partition_no", "log_offset", "key", "value"]),
            "kind": kind,
        }
        for record in topic_rules.deduplicate_records(tables)
        if (kind := topic_rules.decode(record)["kind"]) in ("unreadable", "incomplete")
    ]
    assert_same_rows(job.broken.read().distinct(), expected_malformed)


def test_deduplicates_redeliveries_across_batches(
    spark, tables, home, land, run_with_crashes
):
    job = consumers.ChangeDeduplicator(spark, home)
    batches = make_ordered_batches(
        tables["topic_records"], "log_offset", "partition_no", batches=3
    )
    run_with_crashes(job, land([*batches, batches[0]], TOPIC_RECORD_SCHEMA))
    expected = [
        select_fields(change, consumers.TYPED_CHANGE_SCHEMA.names)
        for change in topic_rules.get_first_deliveries(tables)
    ]
    assert_same_rows(job.changes.read(), expected)


def test_archiver_deduplicates_records_and_preserves_raw_bytes(
    spark, tables, home, land, run_with_crashes
):
    early_records = [
        r
        for r in tables["topic_records"]
        if r["log_offset"] < 200 and r["topic"] != "007"
    ]
    job = consumers.TopicArchiver(spark, home)
    run_with_crashes(
        job,
        land(
            [*make_shuffled_batches(early_records), early_records[:20]],
            TOPIC_RECORD_SCHEMA,
        ),
    )
    unique_records = {
        (r["topic"], r["partition_no"], r["log_offset"]): r for r in early_records
    }
    assert_same_rows(job.read().drop("log_date"), list(unique_records.values()))
    assert topic_reports.compute_daily_volume(job.read()).count() == 4


def test_hourly_counts_handle_out_of_order_frames(
    spark, tables, home, land, run_with_crashes
):
    job = monitors.FeedMonitor(spark, home)
    run_with_crashes(
        job, land(make_shuffled_batches(tables["feed_frames"]), FRAME_SCHEMA)
    )
    assert_same_rows(job.read(), feed_rules.hourly_outcomes(tables))


def test_port_alerts_are_emitted_exactly_once(
    spark, tables, home, land, run_with_crashes
):
    job = monitors.PortAlerter(
        spark, home, create_df(spark, tables["ports"], WATCHED_PORT_SCHEMA)
    )
    run_with_crashes(
        job, land(make_ordered_batches(tables["feed_frames"], "seq"), FRAME_SCHEMA)
    )
    assert_same_rows(job.alerts.read(), feed_rules.port_alerts(tables), tolerance=1e-6)


def test_region_totals_do_not_double_count_changes(
    spark, tables, home, land, run_with_crashes
):
    job = monitors.RegionAggregator(
        spark, home, create_df(spark, tables["earthquakes"], EARTHQUAKE_SCHEMA)
    )
    run_with_crashes(
        job, land(make_ordered_batches(tables["row_changes"], "lsn"), CHANGELOG_SCHEMA)
    )
    assert_same_rows(job.read(), log_rules.region_totals(tables), tolerance=1e-9)


def test_late_changes_merge_sessions(
    spark, tables, awkward_dir, home, land, run_with_crashes
):
    job = monitors.RevisionSessionizer(spark, home)
    run_with_crashes(
        job, land(make_shuffled_batches(tables["row_changes"], 4), CHANGELOG_SCHEMA)
    )
    assert_same_rows(
        job.read(), run_sql(awkward_dir, sql.load_query("revision_sessions"))
    )


def test_mixed_ingest_writes_table_and_topic_across_crashes(
    spark, tables, home, land, run_with_crashes
):
    publisher = ParquetPublisher(spark, f"{home}/topics")
    table = KeyedTable(spark, f"{home}/table")
    table.create(create_df(spark, tables["earthquakes"], EARTHQUAKE_SCHEMA))
    frames_df = create_df(spark, tables["feed_frames"], FRAME_SCHEMA)
    statements_df = create_df(spark, tables["quake_edits"], STATEMENT_SCHEMA)
    log_df = build_mixed_log(
        frames_df, statements_df, compute_write_order(frames_df, statements_df)
    )
    job = MixedIngest(spark, home, table, TableCapture(table, publisher))
    run_with_crashes(
        job, land(make_ordered_batches(collect_rows(log_df), "position"), log_df.schema)
    )

    expected_rows, expected_changes = live_rules.replay_feed_and_edits(tables)
    assert_same_rows(table.read(), list(expected_rows.values()))
    published_df = publisher.read().filter("value IS NOT NULL")
    assert published_df.count() == len(tables["earthquakes"]) + len(expected_changes)


def test_replays_existing_files_in_place_in_multiple_batches(
    spark, tables, tmp_path, home
):
    records_dir = tmp_path / "records"
    records_dir.mkdir()
    for index, rows in enumerate(make_shuffled_batches(tables["topic_records"], 5)):
        pq.write_table(
            to_arrow_table(rows, TOPIC_RECORD_SCHEMA),
            records_dir / f"part-{index}.parquet",
        )
    job = consumers.TableReplicator(spark, home)
    run_count = 0
    for stream in replay_as_stream(spark, str(records_dir), TOPIC_RECORD_SCHEMA):
        job.catch_up(stream)
        run_count += 1
    assert (run_count, job.broken.latest().number) == (2, 3)
    assert_same_rows(job.read(), topic_rules.deciding_changes(tables))
