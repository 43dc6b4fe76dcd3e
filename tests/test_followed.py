"""Test that folder sources yield bounded, ordered batches at a cost independent of folder size."""

from itertools import islice, pairwise

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.running import in_background, land_frames, wait_until
from tremorbook.schemas import FRAME_SCHEMA
from tremorbook.sources import followed
from tremorbook.sources.files import HadoopFileSystem
from tremorbook.sources.followed import LandingFolderSource
from tremorbook.sources.topics import ParquetPublisher
from tremorbook.streaming.job import StreamJob


class RecordingSink(StreamJob):
    """Test sink that records the sorted values of one column, keyed by batch label."""

    def __init__(self, spark, work_dir, column: str = "seq"):
        super().__init__(spark, str(work_dir))
        self.column = column
        self.batches = {}
        self.fails = False

    def store(self, batch, label):
        if self.fails:
            raise RuntimeError("made-up crash")
        self.batches[label] = sorted(
            row[0] for row in batch.select(self.column).collect()
        )

    @property
    def seen(self) -> list:
        return [value for batch in [*self.batches.values()] for value in batch]


def test_new_consumer_reads_large_topic_in_bounded_ordered_batches(
    spark, tmp_path, monkeypatch
):
    def publish(num_rows: int) -> None:
        # Skew the data so that the first task writes the most and finishes last.
        records_df = spark.range(num_rows).selectExpr(
            "'t' AS topic",
            "binary(string(id % 7)) AS key",
            "id AS position",
            "1 AS step",
            "binary(repeat('x', IF(id < 4000, 5000, 0))) AS value",
        )
        publisher.publish(records_df, f"batch-{num_rows}")

    monkeypatch.setattr(followed, "_COMMITS_PER_PART", 3)
    publisher = ParquetPublisher(spark, f"{tmp_path}/topics")
    job = RecordingSink(spark, tmp_path, "log_offset")
    job.catch_up(publisher.follow())
    for num_rows in (40_000, 1, 2, 3, 4):
        publish(num_rows)
    max_file_size = max(
        file.stat().st_size for file in tmp_path.glob("topics/0*/*.parquet")
    )
    job.catch_up(publisher.follow(max_bytes=2 * max_file_size))
    for num_rows in (5, 6):
        publish(num_rows)
    job.catch_up(publisher.follow(max_bytes=2 * max_file_size))

    assert len(job.seen) == 40_021 and all(a < b for a, b in pairwise(job.seen))
    assert max(map(len, job.batches.values())) < 16_000
    assert [len(batch) for batch in job.batches.values()][-3:] == [7, 5, 6]


def test_poll_listing_cost_is_independent_of_total_file_count(
    spark, tmp_path, monkeypatch
):
    listed_names = []
    original_names = HadoopFileSystem.names
    listing_counts = []

    def spy_names(fs, folder):
        listed_names.extend(names := original_names(fs, folder))
        return names

    monkeypatch.setattr(HadoopFileSystem, "names", spy_names)
    for num_files in (1000, 20_000):
        for i in range(num_files):
            partition_dir = (
                tmp_path / f"{num_files}/day={i // 1000}/hour={i // 100 % 10}"
            )
            partition_dir.mkdir(parents=True, exist_ok=True)
            (partition_dir / f"{i}.parquet").touch()
        processed = set()
        polls = LandingFolderSource(
            spark, f"{tmp_path}/{num_files}", FRAME_SCHEMA
        ).looks(processed.__contains__)
        processed.update(next(polls))
        assert len(processed) == num_files // 100
        (partition_dir / "new.parquet").touch()
        listed_names.clear()
        assert [part.pattern for part in next(polls)] == [str(partition_dir)]
        listing_counts.append(sum(name.endswith(".parquet") for name in listed_names))
    assert listing_counts[0] == listing_counts[1] < 1000


def test_reads_partitions_in_order_without_losing_late_or_unpartitioned_files(
    spark, tmp_path
):
    landing_dir = tmp_path / "landed"
    job = RecordingSink(spark, tmp_path / "home")
    source = LandingFolderSource(
        spark, str(landing_dir), FRAME_SCHEMA, recent=1, swept=1
    )
    land_frames(landing_dir / "plain [1].parquet", [0])
    job.catch_up(source)
    for seq, partition in [(3, "2/hour=0"), (2, "1/hour=10"), (1, "1/hour=9")]:
        land_frames(landing_dir / f"day={partition}" / "a.parquet", [seq])
    with in_background(lambda: job.run_until_stopped(source, 0, 0.01), job.stop):
        wait_until(lambda: len(job.seen) >= 4)
        land_frames(landing_dir / "day=1/hour=9/late.parquet", [4])
        wait_until(lambda: len(job.seen) >= 5)
        land_frames(landing_dir / "loose/folder.parquet", [5])
        wait_until(lambda: len(job.seen) >= 6)
        for seq in (6, 7, 8):
            land_frames(landing_dir / f"day=3/hour={{{seq}}}" / "a.parquet", [seq])
        wait_until(lambda: len(job.seen) >= 9)
    job.catch_up(source)
    assert job.seen == list(range(9)) and job.supervisor.failures == 0


def test_failed_batch_is_retried_before_reading_older_partition(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    job = RecordingSink(spark, tmp_path / "home")
    source = LandingFolderSource(spark, str(landing_dir), FRAME_SCHEMA)
    land_frames(landing_dir / "day=2/a.parquet", [2])
    job.fails = True
    with pytest.raises(StreamingQueryException):
        job.catch_up(source)
    land_frames(landing_dir / "day=1/late.parquet", [1])
    job.fails = False
    job.catch_up(source)
    assert job.seen == [2, 1]


def test_externally_stopped_query_does_not_skip_files(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landed"
    job = RecordingSink(spark, tmp_path / "home")
    for seq in range(3):
        land_frames(landing_dir / f"{seq}.parquet", [seq])
    side_effects = iter([lambda query: query.stop()])
    original_attend = job._attend
    monkeypatch.setattr(
        job, "_attend", lambda query: next(side_effects, original_attend)(query)
    )
    job.catch_up(
        LandingFolderSource(spark, str(landing_dir), FRAME_SCHEMA, max_files=1)
    )
    assert sorted(job.seen) == [0, 1, 2]


def test_idle_poll_does_not_start_query(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    job = RecordingSink(spark, tmp_path / "home")
    source = LandingFolderSource(spark, str(landing_dir), FRAME_SCHEMA)
    land_frames(landing_dir / "day=1/a.parquet", [1])
    job.catch_up(source)
    assert list(islice(source.looks(job._is_read), 3)) == [[], [], []]
