"""Test the commit log, keyed table and scratch storage."""

import random
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support.tables import assert_same_rows, create_df
from tremorbook.schemas import (
    EARTHQUAKE_SCHEMA,
    LONG,
    TEXT,
    get_field_types,
    build_schema,
)
from tremorbook.sources.commits import CommitLog
from tremorbook.sources.files import HadoopFileSystem
from tremorbook.sources.key_filter import build_key_filters
from tremorbook.sources.keyed_table import KeyedTable
from tremorbook.sources.workspace import new_scratch_path

ROW_SCHEMA = build_schema(key=TEXT, value=LONG)
CHANGE_SCHEMA = build_schema(**get_field_types(ROW_SCHEMA), gone=LONG)


def test_append_is_idempotent_per_label(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path), ROW_SCHEMA)
    for label, value in (("first", 1), ("second", 2), ("first", 3)):
        log.append(
            create_df(spark, [{"key": label, "value": value}], ROW_SCHEMA), label
        )
    assert_same_rows(
        log.read(), [{"key": "first", "value": 1}, {"key": "second", "value": 2}]
    )
    assert_same_rows(log.read_latest(), [{"key": "second", "value": 2}])


def test_failed_append_commits_nothing_and_can_be_retried(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path), ROW_SCHEMA)
    df = spark.range(100, numPartitions=4).selectExpr("'k' AS key", "id AS value")
    with pytest.raises(PySparkException):
        log.append(df.filter("IF(value = 99, raise_error('lost'), true)"), "batch")
    assert log.read().count() == 0
    log.append(df, "batch")
    assert log.read().count() == 100


def test_create_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "part-0.parquet").touch()
    with pytest.raises(ValueError, match="no commit"):
        KeyedTable(spark, str(tmp_path)).create()


def test_create_initialises_empty_table_with_schema_and_preserves_existing_table(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path)).create()
    assert table.read().dtypes == [
        (f.name, f.dataType.simpleString()) for f in EARTHQUAKE_SCHEMA
    ]
    assert table.read().count() == 0
    table.merge(create_df(spark, [{"unid": "A"}], EARTHQUAKE_SCHEMA), "rows")
    reopened_table = KeyedTable(spark, str(tmp_path)).create(
        create_df(spark, [{"unid": "B"}], EARTHQUAKE_SCHEMA)
    )
    assert [row.unid for row in reopened_table.read().collect()] == ["A"]


@pytest.mark.parametrize(("base_rows", "upkeep"), [(5, "base"), (60_000, "fold")])
def test_merges_are_preserved_across_auto_compaction(
    spark, tmp_path, base_rows, upkeep
):
    rng = random.Random(6)
    expected = {str(n): rng.getrandbits(60) for n in range(base_rows)}
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"], max_deltas=2)
    table.create(
        create_df(
            spark, ({"key": k, "value": v} for k, v in expected.items()), ROW_SCHEMA
        )
    )
    initial_df = table.read()
    initial_count = len(expected)
    for batch in range(7):
        changes = [
            {"key": str(n), "value": batch, "gone": rng.randrange(2)}
            for n in rng.sample(range(8), 4)
        ]
        table.merge(
            create_df(spark, changes, CHANGE_SCHEMA).coalesce(1),
            f"batch{batch}",
            deleted="gone = 1",
        )
        for change in changes:
            expected[change["key"]] = change["value"]
            if change["gone"]:
                del expected[change["key"]]
    assert_same_rows(
        table.read(), [{"key": key, "value": value} for key, value in expected.items()]
    )
    assert upkeep in [
        c.note["kind"] for c in table.log.newest_while(lambda c: c.number > 1)
    ]
    assert initial_df.count() == initial_count


@pytest.mark.parametrize("base_rows", [5, 60_000])
def test_concurrent_merge_during_compaction_is_preserved(
    spark, tmp_path, monkeypatch, base_rows
):
    def make_row_df(key: str, value: int):
        return create_df(spark, [{"key": key, "value": value}], ROW_SCHEMA)

    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"], max_deltas=1)
    table.create(
        spark.range(base_rows).selectExpr("string(id) AS key", "xxhash64(id) AS value")
    )
    table.merge(make_row_df("1", 1), "first")
    original_stage_sorted = table._stage_sorted

    def stage_with_concurrent_merge(df):
        staged = original_stage_sorted(df)
        KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"]).merge(
            make_row_df("2", 22), "meanwhile"
        )
        return staged

    monkeypatch.setattr(table, "_stage_sorted", stage_with_concurrent_merge)
    table.merge(make_row_df("2", 2), "second")
    assert table.log.latest().note["kind"] != "delta"
    assert sorted(table.read().filter("key IN ('1', '2')").collect()) == [
        ("1", 1),
        ("2", 22),
    ]


def test_concurrent_writers_all_commit(spark, tmp_path):
    def append_batches(writer_id: int) -> None:
        log = CommitLog(spark, str(tmp_path), ROW_SCHEMA)
        for batch in range(3):
            df = create_df(spark, [{"key": str(writer_id), "value": batch}], ROW_SCHEMA)
            log.append(df, f"{writer_id}-{batch}")

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append_batches, range(4)))
    expected = [
        {"key": str(writer_id), "value": batch}
        for writer_id in range(4)
        for batch in range(3)
    ]
    assert_same_rows(CommitLog(spark, str(tmp_path), ROW_SCHEMA).read(), expected)


def test_claim_preserves_staged_files_after_losing_rename_race(
    spark, tmp_path, monkeypatch
):
    for name in ("_mine", "taken"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "file").write_text(name)
    fs = HadoopFileSystem(spark, str(tmp_path))
    original_rename = HadoopFileSystem.rename

    def rename_into_existing_dir(self, source, target):
        original_rename(
            self, source, f"{target}/_mine" if target.endswith("taken") else target
        )

    monkeypatch.setattr(HadoopFileSystem, "rename", rename_into_existing_dir)
    assert not fs.claim(f"{tmp_path}/_mine", f"{tmp_path}/taken")
    assert all(
        (tmp_path / name / "file").read_text() == name for name in ("_mine", "taken")
    )


def test_append_to_long_log_uses_few_file_operations(spark, tmp_path, monkeypatch):
    for commit_number in range(1, 5001):
        (tmp_path / f"{commit_number:010d}").mkdir()
    (tmp_path / f"{5000:010d}" / "_commit").write_text('{"label": "old", "note": {}}')
    checked_paths = []
    original_exists = HadoopFileSystem.exists
    monkeypatch.setattr(
        HadoopFileSystem,
        "exists",
        lambda fs, path: checked_paths.append(path) or original_exists(fs, path),
    )
    commit = CommitLog(spark, str(tmp_path), ROW_SCHEMA).append(
        create_df(spark, [], ROW_SCHEMA), "new"
    )
    assert commit.number == 5001
    assert len(checked_paths) < 50 and str(tmp_path) not in checked_paths


def count_scanned_rows(df) -> int:
    """Execute the DataFrame and return the total number of rows output by its Parquet scans."""
    plan = df._jdf.queryExecution().executedPlan()
    df.collect()
    leaves = plan.collectLeaves()
    scans = map(leaves.apply, range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_lookup_scans_few_rows_regardless_of_table_size(spark, tmp_path):
    for row_count in (20_000, 2_000_000):
        table = KeyedTable(spark, str(tmp_path / str(row_count)), ROW_SCHEMA, ["key"])
        df = spark.range(row_count).selectExpr(
            "hex(xxhash64(id)) AS key", "id AS value"
        )
        result_df = table.create(df).lookup(df.filter("value < 10"))
        assert sorted(row.value for row in result_df.collect()) == list(range(10))
        assert count_scanned_rows(result_df) <= 25_000


def test_sparse_lookup_scans_one_page_per_key_regardless_of_table_size(spark, tmp_path):
    scanned_row_counts = []
    for row_count in (3_000_000, 30_000_000):
        df = spark.range(row_count).selectExpr(
            "string(100000000 + id) AS key", "id AS value"
        )
        table = KeyedTable(
            spark, str(tmp_path / str(row_count)), ROW_SCHEMA, ["key"]
        ).create(df)
        keys_df = spark.range(7, row_count, row_count // 1000).selectExpr(
            "string(100000000 + id) AS key"
        )
        result_df = table.lookup(keys_df)
        assert sorted(row.value for row in result_df.collect()) == [
            *range(7, row_count, row_count // 1000)
        ]
        scanned_row_counts.append(count_scanned_rows(result_df))
    assert (
        max(scanned_row_counts) <= 1000 * 2000
        and scanned_row_counts[1] <= 1.1 * scanned_row_counts[0]
    )


def test_lookup_exceeding_max_ranges_scans_one_page_per_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tremorbook.sources.key_filter.MAX_RANGES", 40)
    df = spark.range(2_000_000).selectExpr(
        "string(100000000 + id) AS key", "id AS value"
    )
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"]).create(df)
    keys_df = df.filter("value % 20000 = 7")
    expected_values = [*range(7, 2_000_000, 20_000)]
    result_df = table.lookup(keys_df)
    assert count_scanned_rows(result_df) <= len(expected_values) * 2000
    assert sorted(row.value for row in result_df.collect()) == expected_values
    table.merge(
        keys_df.selectExpr("key", "-value AS value"), "revised", deleted="value = -7"
    )
    assert (
        sorted(-row.value for row in table.lookup(keys_df).collect())
        == expected_values[1:]
    )


def test_lookup_skips_pages_for_mixed_dense_and_sparse_keys(spark, tmp_path):
    df = spark.range(2_000_000).selectExpr(
        "string(100000000 + id) AS key", "id AS value"
    )
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"]).create(df)
    keys_df = df.filter("value >= 1950000 OR value % 100000 = 5")
    result_df = table.lookup(keys_df)
    assert count_scanned_rows(result_df) <= 100_000
    assert keys_df.subtract(result_df).isEmpty()


@pytest.mark.parametrize("pages", [0, 40, 10**9])
@pytest.mark.parametrize(
    "key",
    [
        "id * 1000 - 70000",
        "xxhash64(id)",
        "string(unhex(hex(xxhash64(id))))",
        """concat(repeat("é'$" || '{x}', int(id % 9)), id)""",
        "date_add('2024-01-01', int(id))",
    ],
)
def test_key_filter_has_no_false_negatives(spark, key, pages):
    df = spark.range(600).selectExpr(f"IF(id = 0, NULL, {key}) AS `a.key`", "id")
    (condition,) = build_key_filters(df.filter("id % 3 = 0"), "a.key", pages)
    filtered_df = df.filter(condition)
    ids = {row.id for row in filtered_df.select("id").collect()}
    assert ids >= set(range(3, 600, 3))
    assert len(ids) == 199 or pages < 200 or key.startswith("date")


def test_compaction_write_amplification_is_stable_across_batches(spark, tmp_path):
    def make_range_df(start: int, end: int, num_partitions: int):
        ids_df = spark.range(start, end, 1, num_partitions)
        return ids_df.selectExpr(
            "hex(xxhash64(id)) AS key", f"id + {num_partitions} AS value"
        )

    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"]).create(
        make_range_df(0, 2_000_000, 8)
    )
    bytes_per_batch = []
    for batch in range(200):
        commit_number = table.merge(
            make_range_df(batch * 500, (batch + 1) * 500, 1), f"batch-{batch}"
        ).number
        bytes_per_batch.append(
            table.log.size(range(commit_number, table.log.latest().number + 1))
        )
    bytes_per_window = [
        sum(bytes_per_batch[start : start + 50]) for start in range(0, 200, 50)
    ]
    assert max(bytes_per_window) < 1.05 * min(bytes_per_window)
    assert len(table.log.latest().note["pending"]) == 8
    expected_df = make_range_df(0, 100_000, 1).union(
        make_range_df(100_000, 2_000_000, 8)
    )
    checksum_exprs = ["count(*)", "bit_xor(xxhash64(key, value))"]
    assert (
        table.read().selectExpr(*checksum_exprs).first()
        == expected_df.selectExpr(*checksum_exprs).first()
    )


def test_multilevel_compaction_preserves_latest_writes_and_deletes(spark, tmp_path):
    rng, expected = random.Random(3), {str(n): -1 for n in range(6)}
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"], max_deltas=1)
    table.create(spark.range(200_000).selectExpr("string(id) AS key", "-1L AS value"))
    for batch in range(11):
        changes = [
            {"key": key, "value": batch, "gone": rng.randrange(2)} for key in "012345"
        ]
        changes = rng.sample(changes, 2)
        table.merge(
            create_df(spark, changes, CHANGE_SCHEMA).coalesce(1), str(batch), "gone = 1"
        )
        expected |= {
            change["key"]: None if change["gone"] else batch for change in changes
        }
    assert sorted(table.log.latest().note["levels"]) == [0, 1, 3]
    actual = dict(table.read().filter("length(key) = 1 AND key < '6'").collect())
    assert actual == {
        key: value for key, value in expected.items() if value is not None
    }


def test_rank_by_keeps_highest_ranked_row_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"], rank_by=["value"])
    table.merge(
        create_df(
            spark, [{"key": "a", "value": 5}, {"key": "b", "value": 5}], ROW_SCHEMA
        ),
        "first",
    )
    table.compact()
    table.merge(
        create_df(
            spark, [{"key": "a", "value": 4}, {"key": "b", "value": 6}], ROW_SCHEMA
        ),
        "second",
    )
    assert_same_rows(table.read(), [{"key": "a", "value": 5}, {"key": "b", "value": 6}])


def test_list_and_rename_handle_special_characters(spark, tmp_path):
    directory = tmp_path / "a, b"
    for name in ("x,y", "{z}", "_hidden", ".hidden", "50% é"):
        (directory / name).mkdir(parents=True)
    fs = HadoopFileSystem(spark, str(directory))
    assert fs.names(str(directory)) == ["50% é", "x,y", "{z}"]
    with pytest.raises(FileExistsError):
        fs.rename(f"{directory}/x,y", f"{directory}/{{z}}")


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "test")
