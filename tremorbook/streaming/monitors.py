"""Jobs that incrementally maintain metrics and alerts from the feed and the database log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tremorbook.functions.geo import number
from tremorbook.functions.seismic import (
    MAGNITUDE_RANGE,
    coalesce_unknown,
    valid_magnitude_or_null,
)
from tremorbook.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    timestamp_literal,
)
from tremorbook.operators import capture, feed, feed_reports, proximity, sessions
from tremorbook.operators.ordering import earliest_per_key, latest_per_key
from tremorbook.schemas import DOUBLE, PRIMARY_KEY, LONG, TEXT, TIMESTAMP, build_schema
from tremorbook.sources.commits import CommitLog
from tremorbook.sources.keyed_table import KeyedTable
from tremorbook.sources.workspace import cached
from tremorbook.streaming.job import StreamJob

HOURLY_COUNTS_SCHEMA = build_schema(
    hour_start=TIMESTAMP,
    **dict.fromkeys(feed_reports.OUTCOME_COUNTS, LONG),
    failed_share=DOUBLE,
)
ALERT_SCHEMA = build_schema(
    unid=TEXT,
    port_no=LONG,
    seq=LONG,
    alerted_at=TIMESTAMP,
    mag=DOUBLE,
    distance_km=DOUBLE,
)
CONTRIBUTION_SCHEMA = build_schema(unid=TEXT, region=TEXT, mag=DOUBLE)
MAGNITUDE_COUNTS_SCHEMA = build_schema(region=TEXT, mag=DOUBLE, quakes=LONG)
REGION_TOTAL_SCHEMA = build_schema(
    region=TEXT, quakes=LONG, mean_mag=DOUBLE, max_mag=DOUBLE
)


class FeedMonitor(StreamJob):
    """Maintains hourly counts of feed outcomes by adding each batch to the latest snapshot."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._hours = CommitLog(spark, f"{self.home}/hours", HOURLY_COUNTS_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return feed_reports.to_outcome_counts(stream_df)

    def store(self, batch_df: DataFrame, label: str) -> None:
        counts_df = batch_df.union(self.read().select(*batch_df.columns))
        self._hours.append(feed_reports.aggregate_hourly_totals(counts_df), label)

    def read(self) -> DataFrame:
        return self._hours.read_latest()


class PortAlerter(StreamJob):
    """Emits one alert per earthquake and monitored port.

    The alert comes from the first report that reaches ``min_magnitude`` within ``radius_km``. New
    alerts are deduplicated against the alerts table, so none is sent twice, even after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        ports: DataFrame,
        min_magnitude: float = 5.0,
        radius_km: float = 100.0,
    ):
        super().__init__(spark, job_dir)
        self.alerts = KeyedTable(
            spark, f"{self.home}/alerts", ALERT_SCHEMA, [PRIMARY_KEY, "port_no"]
        )
        self._ports = ports
        self._is_strong = (
            f"mag BETWEEN {number(min_magnitude)} AND {MAGNITUDE_RANGE[1]}"
        )
        self._radius_km = radius_km

    def transform(self, stream_df: DataFrame) -> DataFrame:
        strong_quakes_df = feed.normalise(stream_df).filter(
            f"NOT is_delete AND {self._is_strong}"
        )
        return strong_quakes_df.selectExpr(
            PRIMARY_KEY, "seq", "received_at AS alerted_at", "mag", "lat", "lon"
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        alert_keys = [PRIMARY_KEY, "port_no"]
        nearby_df = proximity.join_ports_within_radius(
            batch_df, self._ports, self._radius_km
        ).select(*ALERT_SCHEMA.names)
        with cached(earliest_per_key(nearby_df, alert_keys, ["seq"])) as earliest_df:
            self.alerts.merge(
                earliest_df.join(
                    self.alerts.lookup(earliest_df, alert_keys), alert_keys, "left_anti"
                ),
                label,
            )


class RegionAggregator(StreamJob):
    """Maintains each region's earthquake count, mean and maximum magnitude from the database log.

    A maximum cannot be retracted, so the job keeps row counts per region and magnitude, from which
    a replaced row can be subtracted exactly. It also stores each key's current contribution, since
    the log does not include previous values. That table is updated last, so a batch replayed after
    a partial failure still finds it unchanged.
    """

    def __init__(self, spark: SparkSession, job_dir: str, initial_df: DataFrame):
        super().__init__(spark, job_dir)
        self._starting_rows = initial_df
        self._rows = KeyedTable(
            spark, f"{self.home}/contributions", CONTRIBUTION_SCHEMA
        )
        self._tallies = CommitLog(
            spark, f"{self.home}/tallies", MAGNITUDE_COUNTS_SCHEMA
        )
        self._totals = CommitLog(spark, f"{self.home}/totals", REGION_TOTAL_SCHEMA)

    def prepare(self) -> None:
        if not self._totals.latest():
            self._rows.create(self._contributions(self._starting_rows))
            self._add(self._counted(self._rows.read(), 1), "start")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        changes_df = capture.log_to_changes(capture.filter_log_by_table(stream_df))
        return self._contributions(changes_df, "position", "op")

    def store(self, batch_df: DataFrame, label: str) -> None:
        latest_df = latest_per_key(batch_df, [PRIMARY_KEY], ["position"])
        upserts_df = latest_df.filter("op != 'd'")
        retractions_df = self._rows.lookup(batch_df).join(
            batch_df.select(PRIMARY_KEY).distinct(), PRIMARY_KEY, "left_semi"
        )
        self._add(
            self._counted(upserts_df, 1).union(self._counted(retractions_df, -1)), label
        )
        self._rows.merge(latest_df.drop("position"), label, deleted="op = 'd'")

    def read(self) -> DataFrame:
        return self._totals.read_latest()

    @staticmethod
    def _contributions(df: DataFrame, *extra_cols: str) -> DataFrame:
        region_sql = coalesce_unknown("flynn_region")
        mag_sql = valid_magnitude_or_null()
        return df.selectExpr(
            PRIMARY_KEY, f"{region_sql} AS region", f"{mag_sql} AS mag", *extra_cols
        )

    @staticmethod
    def _counted(df: DataFrame, sign: int) -> DataFrame:
        return df.selectExpr("region", "mag", f"{sign}L AS quakes")

    def _add(self, delta_df: DataFrame, label: str) -> None:
        counts_df = (
            delta_df.union(self._tallies.read_latest())
            .groupBy("region", "mag")
            .agg(expr("sum(quakes) AS quakes"))
            .filter("quakes > 0")
        )
        stored_counts_df = self._tallies.read(
            [self._tallies.append(counts_df, label).number]
        )
        totals_df = stored_counts_df.groupBy("region").agg(
            expr("sum(quakes) AS quakes"),
            expr("sum(mag * quakes) / sum(IF(mag IS NULL, NULL, quakes)) AS mean_mag"),
            expr("max(mag) AS max_mag"),
        )
        self._totals.append(totals_df, label)


class RevisionSessionizer(StreamJob):
    """Groups each earthquake's revisions into sessions, merging sessions across batches.

    Spark's ``session_window`` needs either a watermark, which drops late changes, or complete mode,
    which rewrites every session in every batch. This job rewrites only the affected sessions.
    """

    def __init__(self, spark: SparkSession, job_dir: str, gap_seconds: int = 1800):
        super().__init__(spark, job_dir)
        self._gap_seconds = gap_seconds
        self._table = KeyedTable(
            spark,
            f"{self.home}/sessions",
            sessions.SESSION_SCHEMA,
            [PRIMARY_KEY, "session_start"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        entries_df = capture.filter_log_by_table(stream_df)
        keyed_df = entries_df.selectExpr(
            f"{capture.entry_key_sql()} AS {PRIMARY_KEY}", "lsn", "committed_at", "verb"
        )
        return keyed_df.filter(f"{PRIMARY_KEY} IS NOT NULL")

    def store(self, batch_df: DataFrame, label: str) -> None:
        (earliest_micros,) = batch_df.agg(
            F.min(expr(epoch_micros("committed_at")))
        ).first()
        if earliest_micros is None:
            return
        cutoff_micros_sql = (
            f"{earliest_micros - self._gap_seconds * MICROS_PER_SECOND}L"
        )
        cutoff_sql = f"coalesce({from_epoch_micros(cutoff_micros_sql)}, {timestamp_literal(datetime.min)})"
        # session_end never decreases, so a session ending before the cutoff has no matching older version.
        open_sessions_df = self._table.lookup(
            batch_df, where=expr(f"session_end >= {cutoff_sql}")
        )
        merged_df = sessions.merge_sessions(
            open_sessions_df, batch_df, self._gap_seconds
        )
        self._table.merge(merged_df, label, deleted="is_absorbed")

    def read(self) -> DataFrame:
        return self._table.read().drop("last_lsn")
