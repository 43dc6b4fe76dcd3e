"""Compare every deterministic plan with a SQL or brute-force reference implementation."""

import pytest

from tests.brute_force import database as log_rules
from tests.brute_force import feed as feed_rules
from tests.brute_force import ports as port_rules
from tests.brute_force import quakes as quake_rules
from tests.brute_force import topic as topic_rules
from tests.support.tables import assert_same_rows, read_tables, run_sql, write_tables
from tremorbook.plans import capture, feed, ports, quakes, sql, streams, tables, topic

SQL_REFERENCES = {
    feed.resent_frames: "resent_frames",
    feed.outage_gaps: "outage_gaps",
    tables.create_and_scan: "saved_table",
    tables.insert_rows: "table_after_inserts",
    tables.upsert_rows: "table_after_upserts",
    tables.delete_keys: "table_after_key_deletes",
    tables.update_where: "table_after_review_update",
    tables.delete_where: "table_after_region_delete",
    tables.quality_audit: "quality_audit",
    capture.route_included_tables: "included_log_entries",
    capture.ports_in_wire_types: "ports_in_wire_types",
    capture.key_lineage: "key_lineage",
    topic.compact_topics: "compacted_topics",
    ports.export_csv: "exported_ports",
    ports.index_as_of: "port_index_as_of",
    ports.snapshot_quality: "snapshot_quality",
    quakes.activity_rollup: "activity_rollup",
    quakes.strongest_quakes: "strongest_quakes",
    quakes.rate_spikes: "rate_spikes",
    streams.archive_topics: "archive_volume",
    streams.revision_sessions: "revision_sessions",
    feed.ingest_backlog: "table_after_feed",
}

BRUTE_FORCE_REFERENCES = {
    feed.ingest_backlog: feed_rules.table_after_feed,
    feed.frame_outcomes: feed_rules.outcomes,
    feed.normalised_events: feed_rules.events,
    feed.event_times: feed_rules.event_times,
    feed.event_positions: feed_rules.positions,
    feed.dead_letter_replay: feed_rules.dead_letter_replay,
    feed.field_profile: feed_rules.field_profile,
    feed.stale_rows: feed_rules.stale_rows,
    feed.revision_summary: feed_rules.revision_summary,
    feed.reporting_delay: feed_rules.reporting_delay,
    feed.changes_with_before_images: feed_rules.changes_with_before_images,
    tables.apply_statements: log_rules.table_after_statements,
    tables.statement_changes: log_rules.statement_changes,
    capture.capture_to_topic: log_rules.captured_records,
    capture.net_changes: log_rules.net_changes,
    topic.decode_records: topic_rules.decoded,
    topic.flat_records_with_keys: topic_rules.flat_rows_with_keys,
    topic.rebuild_replica: topic_rules.replica,
    topic.version_history: topic_rules.history,
    topic.table_as_of: topic_rules.table_as_of,
    topic.reconcile_replica: topic_rules.reconcile,
    topic.changed_columns: topic_rules.changed_columns,
    topic.deleted_rows: topic_rules.deleted_rows,
    topic.sequence_anomalies: topic_rules.sequence_anomalies,
    topic.daily_live_count: topic_rules.daily_live_count,
    topic.topic_health: topic_rules.health,
    topic.schema_drift: topic_rules.schema_drift,
    ports.load_snapshots: port_rules.store_after_downloads,
    ports.download_report: port_rules.download_report,
    ports.column_profile: port_rules.column_profile,
    ports.snapshot_diff: port_rules.snapshot_diff,
    ports.port_versions: port_rules.port_versions,
    quakes.quakes_near_ports: quake_rules.near_pairs,
    quakes.nearest_port: quake_rules.nearest_port,
    quakes.port_exposure: quake_rules.exposure,
    quakes.duplicate_groups: quake_rules.duplicate_groups,
    quakes.aftershock_sequences: quake_rules.aftershock_sequences,
    streams.ingest_feed: feed_rules.table_from_feed_alone,
    streams.feed_to_flat_changes: feed_rules.flat_changes,
    streams.print_topic: topic_rules.flat_rows,
    streams.follow_replica: topic_rules.deciding_changes,
    streams.drop_resends: topic_rules.emitted_changes,
    streams.monitor_feed: feed_rules.hourly_outcomes,
    streams.port_alerts: feed_rules.port_alerts,
    streams.region_totals: log_rules.region_totals,
}

# Means and distances depend on floating-point operation order. All other doubles must match exactly.
TOLERANCES = {
    quakes.activity_rollup: 1e-9,
    streams.region_totals: 1e-9,
    quakes.quakes_near_ports: 1e-6,
    quakes.nearest_port: 1e-6,
    streams.port_alerts: 1e-6,
}


def name_of(plan) -> str:
    return plan.__name__


@pytest.mark.parametrize("plan", SQL_REFERENCES, ids=name_of)
def test_plan_matches_sql(spark, data_dir, plan):
    expected = run_sql(data_dir, sql.load_query(SQL_REFERENCES[plan]))
    assert expected
    assert_same_rows(plan(spark, data_dir), expected, TOLERANCES.get(plan, 0))


@pytest.mark.parametrize("plan", BRUTE_FORCE_REFERENCES, ids=name_of)
def test_plan_matches_brute_force(spark, data_dir, plan):
    expected = BRUTE_FORCE_REFERENCES[plan](read_tables(data_dir))
    assert expected
    assert_same_rows(plan(spark, data_dir), expected, TOLERANCES.get(plan, 0))


@pytest.mark.parametrize("plan", SQL_REFERENCES | BRUTE_FORCE_REFERENCES, ids=name_of)
def test_plan_returns_no_rows_for_empty_tables(spark, tmp_path, plan):
    assert plan(spark, write_tables(tmp_path)).collect() == []
