"""Jobs over the landed frames of the earthquake feed."""

from pyspark.sql import DataFrame, SparkSession

from tremorbook.operators import feed, feed_reports, mutations
from tremorbook.operators.ordering import LogOrder
from tremorbook.sources.datasets import read_for_parsing, read_table
from tremorbook.sources.workspace import materialise, save, new_scratch_path
from tremorbook.streaming.ingest import FeedIngest


def _read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "feed_frames")


def ingest_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all frames to the saved earthquake table and return the updated table."""
    job = FeedIngest(spark, output_dir or new_scratch_path(spark, "ingest"))
    job.table.create(read_table(spark, data_dir, "earthquakes"))
    job.ingest(_read_frames(spark, data_dir))
    return job.table.read()


def frame_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit every frame as processed, ignored or failed, and save failed frames as dead letters."""
    output_dir = output_dir or new_scratch_path(spark, "outcomes")
    outcome_columns = ["seq", "outcome", "reason", "unid", "action"]
    audited = feed.audit_frames(_read_frames(spark, data_dir)).select(
        *outcome_columns, "received_at", "frame"
    )
    saved_audit = save(audited, f"{output_dir}/audit")
    save(feed.select_dead_letters(saved_audit), f"{output_dir}/dead_letters")
    return saved_audit.select(*outcome_columns)


def normalised_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each processed frame into a typed event, with defaults for missing fields."""
    return feed.normalise(_read_frames(spark, data_dir))


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's ``time`` and ``lastupdate`` in UTC, with their source formats."""
    validated = feed.validate_frames(_read_frames(spark, data_dir)).filter(
        "has_properties"
    )
    return validated.select("seq", "time", "time_form", "lastupdate", "lastupdate_form")


def event_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's latitude, longitude, depth and geometry validation status."""
    validated = feed.validate_frames(_read_frames(spark, data_dir)).filter(
        "has_properties"
    )
    return validated.selectExpr(
        "seq", "position_status AS status", "lat", "lon", "depth"
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which timestamp failures lenient parsing recovers, and which are safe to apply."""
    return feed_reports.replay_time_failures(_read_frames(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's properties and their JSON types to show schema drift and silent defaults."""
    return feed_reports.profile_fields(_read_frames(spark, data_dir))


def resent_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frames that were delivered more than once."""
    return feed_reports.resent_frames(read_table(spark, data_dir, "feed_frames"))


def stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find earthquakes for which a late-arriving frame overwrote a newer revision."""
    log_order = LogOrder.of(read_table(spark, data_dir, "feed_frames"), "seq")
    return feed_reports.find_stale_rows(normalised_events(spark, data_dir), log_order)


def outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed gaps longer than ten minutes, during which frames may have been lost."""
    return feed_reports.outage_gaps(read_table(spark, data_dir, "feed_frames"))


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each earthquake's revisions, retractions and magnitude changes."""
    return feed_reports.summarise_revisions(normalised_events(spark, data_dir))


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between a quake and its first report, per agency."""
    return feed_reports.compute_reporting_delay(normalised_events(spark, data_dir))


def changes_with_before_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the change that each frame makes to the saved table, with its before image."""
    events = materialise(normalised_events(spark, data_dir), "events")
    table = read_table(spark, data_dir, "earthquakes")
    changes = mutations.derive_changes(table, events, before_images=True)
    return changes.selectExpr(
        "position AS seq",
        "op",
        "ts_ms",
        *table.columns,
        *(f"before.{name} AS old_{name}" for name in table.columns if name != "unid"),
    )
