"""Test loading downloaded files into the monthly snapshot store. All CSV data is synthetic."""

import csv
import random
from datetime import date
from pathlib import Path

import pytest

from tests.brute_force.ports import store_after_downloads
from tests.support.awkward import CSV_TEXTS, csv_line
from tests.support.tables import assert_same_rows, read_tables, collect_rows
from tremorbook.jobs.port_loader import InvalidDownloadError, load_file
from tremorbook.plans import ports
from tremorbook.sources.files import HadoopFileSystem
from tremorbook.sources.snapshot_store import (
    SnapshotStore,
    scan_csv,
    build_string_schema,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "ports"))


@pytest.fixture
def load(store, tmp_path):
    def load_text(text: str, run_date: date = FEBRUARY, **options):
        source_path = tmp_path / f"download-{len(list(tmp_path.iterdir()))}.csv"
        source_path.write_bytes(text.encode())
        return load_file(store, str(source_path), run_date, **options)

    return load_text


def collect_port_keys(store: SnapshotStore) -> list[tuple]:
    return sorted(store.read().select("snapshot_month", "port_no").collect())


def read_stored_csv(location: str) -> tuple[list[str], list[list[str]]]:
    """Return a snapshot's header and sorted rows, parsed independently of Spark."""
    header, rows = None, []
    for part_file in Path(location).glob("part-*"):
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *body = csv.reader(file)
        rows += body
    return header, sorted(rows)


def test_load_overwrites_only_target_month(store, load):
    snapshot = load("Port Number\n1\n2\n", date(2024, 1, 31))
    load("Port Number\n3\n4\n", date(2024, 2, 1))
    load("Remarks,Port Number\nx,5", date(2024, 2, 29))
    assert (snapshot.month, snapshot.rows, Path(snapshot.location).name) == (
        JANUARY,
        2,
        "ports_2024-01-01.csv",
    )
    assert collect_port_keys(store) == [(JANUARY, 1), (JANUARY, 2), (FEBRUARY, 5)]


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    "text",
    [
        "",
        "\n\n",
        "a,b",
        "a,b\n\n",
        "a,b\n1,2,3\n",
        "a,b\n1,2,\n",
        'a,b\n1,2\n3,"cut',
        'a,b\n5" x,"cut\nof""f\n',
    ],
)
def test_invalid_download_preserves_existing_snapshot(store, load, text, multiline):
    load("Port Number\n1\n")
    with pytest.raises(InvalidDownloadError):
        load(text, multiline=multiline)
    assert collect_port_keys(store) == [(FEBRUARY, 1)]


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_values_and_column_names_are_stored_unchanged(load, line_break):
    header = ["Port Name", " a, `b`.c ", "", "port name", "Port Name"]
    rows = [[text, "007", text, "", "NA"] for text in CSV_TEXTS]
    lines = [csv_line(header), *map(csv_line, rows), "", '5" pipe,short']
    snapshot = load("\ufeff" + line_break.join(lines) + line_break)
    assert snapshot.rows == len(rows) + 1
    assert read_stored_csv(snapshot.location) == (
        header,
        sorted([*rows, ['5" pipe', "short", "", "", ""]]),
    )


def test_snapshot_reads_all_columns_with_inferred_or_explicit_schema(
    spark, store, load
):
    snapshot = load('Chart Code,Tide (m),Berths,Country\n007,1.5,,NA\n012,2,3,"a\nb"\n')
    inferred_df = store.read_month(FEBRUARY)
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "int",
        "double",
        "int",
        "string",
    ]
    assert sorted(inferred_df.collect()) == [(7, 1.5, None, "NA"), (12, 2.0, 3, "a\nb")]
    string_df = scan_csv(
        spark,
        snapshot.location,
        build_string_schema(inferred_df.columns),
        null_words=["NA"],
    )
    assert sorted(string_df.collect()) == [
        ("007", "1.5", None, None),
        ("012", "2", "3", "a\nb"),
    ]


def test_failure_during_staging_preserves_existing_snapshot(store, load, monkeypatch):
    load("Port Number\n1\n")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SnapshotStore, "publish", lambda *args: 1 / 0)
        load("Port Number\n2\n")
    assert collect_port_keys(store) == [(FEBRUARY, 1)]


@pytest.mark.parametrize("renames_done", [1, 2])
def test_failure_during_swap_leaves_new_snapshot_intact(
    store, load, monkeypatch, renames_done
):
    load("Port Number\n1\n")
    original_rename = HadoopFileSystem.rename
    allowed_renames = iter(range(renames_done))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            HadoopFileSystem,
            "rename",
            lambda *args: (next(allowed_renames), original_rename(*args)),
        )
        load("Port Number\n2\n")
    assert collect_port_keys(store) == [(FEBRUARY, 2)]
    load("Port Number\n3\n", JANUARY)
    assert store.months() == {
        month: store.location(month) for month in (JANUARY, FEBRUARY)
    }
    assert collect_port_keys(store) == [(JANUARY, 3), (FEBRUARY, 2)]


def test_load_and_export_are_idempotent(spark, awkward_dir, tmp_path):
    tables = read_tables(awkward_dir)
    for _ in range(2):
        loaded_df = ports.load_snapshots(spark, awkward_dir, str(tmp_path / "loaded"))
        exported_df = ports.export_csv(spark, awkward_dir, str(tmp_path / "exported"))
    assert_same_rows(loaded_df, store_after_downloads(tables))
    assert exported_df.count() == len(tables["port_snapshots"])


def test_long_header_is_not_truncated(store, load):
    column_names = [f"Column {number} " + "x" * 1000 for number in range(200)]
    load(
        ",".join([*column_names, "Port Number"])
        + "\n"
        + "," * len(column_names)
        + "42\n"
    )
    assert collect_port_keys(store) == [(FEBRUARY, 42)]


@pytest.fixture
def small_blocks(spark):
    """Yield a function that sets the maximum input partition size in bytes."""
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    ("line_break", "block"), [("\n", 997), ("\r\n", 2048), ("\r", 1500)]
)
def test_large_multiline_csv_is_loaded_in_parallel(
    load, small_blocks, line_break, block
):
    rng = random.Random(block)
    header = ["Port\nName\r", 'say "x"', "Remarks"]
    field_values = [*CSV_TEXTS[:-1], '\n"\n', 'x\n1,"2",3\ny', "\r\n\r\n", '",\r"']
    rows = [rng.choices(field_values, k=3) for _ in range(1200)]
    rows[600][1] = f"a field of many blocks, {line_break}" * 300
    lines = [*map(csv_line, rows), *['5" pipe,stray,quote'] * 100, *[""] * 20]
    rng.shuffle(lines)
    small_blocks(block)
    snapshot = load("\ufeff" + line_break.join(["", csv_line(header), *lines]))
    expected = sorted([*rows, *[['5" pipe', "stray", "quote"]] * 100])
    assert read_stored_csv(snapshot.location) == (header, expected)
    assert snapshot.rows == len(expected)
    assert len([*Path(snapshot.location).glob("part-*")]) >= 8


def test_splitting_files_preserves_schema_and_values(spark, tmp_path, small_blocks):
    for name, row_count in (("small", 2), ("large", 400), ("larger", 700)):
        body = (
            str(n) if n % 2 else f'{n},"{name}\n{n}",{n / 4}' for n in range(row_count)
        )
        (tmp_path / f"{name}.csv").write_text("\n".join(["No,,Tide (m)", *body]))
    unsplit_df = scan_csv(spark, str(tmp_path))
    expected_dtypes = unsplit_df.dtypes
    expected_rows = collect_rows(unsplit_df)
    small_blocks(700)
    split_df = scan_csv(spark, str(tmp_path))
    assert len(split_df.inputFiles()) > 10
    assert (
        split_df.dtypes
        == expected_dtypes
        == [("No", "int"), ("_c1", "string"), ("Tide (m)", "double")]
    )
    assert_same_rows(split_df, expected_rows)


@pytest.mark.parametrize(
    "ending", ['3,"cut' + "\noff" * 900, "1,2,3"], ids=["cut off", "too wide"]
)
def test_large_invalid_download_is_rejected(store, load, small_blocks, ending):
    small_blocks(1000)
    with pytest.raises(InvalidDownloadError):
        load("a,b\n" + '1,"x\ny"\n' * 500 + ending)
    assert not store.months()


def test_snapshot_written_by_single_task_is_read_in_parallel(spark, tmp_path):
    body = [f'{number},"two\nlines"' for number in range(40)]
    (tmp_path / "index.csv").write_text("\n".join(["Port Number,Remarks", *body]))
    store = SnapshotStore(spark, str(tmp_path / "store"), rows_per_file=10)
    snapshot = load_file(
        store, str(tmp_path / "index.csv"), JANUARY, max_file_bytes=100
    )
    assert len([*Path(snapshot.location).glob("part-*")]) == 4
    stored_df = store.read().select("port_no", "remarks")
    assert stored_df.rdd.getNumPartitions() > 1
    assert sorted(stored_df.collect()) == [
        (number, "two\nlines") for number in range(40)
    ]


def test_nul_character_is_preserved_in_quoted_fields(store, tmp_path):
    remarks = ["a\0,b", '\0"', '"\0', "\0\n\0"]
    lines = [csv_line([str(number), text]) for number, text in enumerate(remarks)]
    (tmp_path / "index.csv").write_text("\n".join(["Port Number,Remarks", *lines]))
    load_file(store, str(tmp_path / "index.csv"), JANUARY)
    assert sorted(store.read().select("port_no", "remarks").collect()) == [
        *enumerate(remarks)
    ]
