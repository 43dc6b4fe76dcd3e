"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest
from tremorbook.plans import capture, feed, ports, quakes, topic
from tremorbook.sources.datasets import PARSE_PARTITIONS_CONF

PARSING_PLANS = [
    feed.normalised_events,
    feed.event_times,
    feed.dead_letter_replay,
    feed.field_profile,
    feed.stale_rows,
    feed.revision_summary,
    topic.table_as_of,
    topic.reconcile_replica,
    topic.changed_columns,
    topic.deleted_rows,
    topic.sequence_anomalies,
    topic.topic_health,
    topic.schema_drift,
    topic.capture_lag,
]


@pytest.fixture
def full_plans(spark):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    yield
    spark.conf.unset("spark.sql.debug.maxToStringFields")


@pytest.fixture
def explain(spark, awkward_dir, full_plans, capsys):
    def get_physical_plan(plan) -> str:
        result_df = plan(spark, awkward_dir)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "plan", [quakes.quakes_near_ports, quakes.nearest_port, quakes.port_exposure]
)
def test_proximity_searches_use_only_equi_joins(explain, plan):
    assert not re.search("Cartesian|NestedLoop", explain(plan))


@pytest.mark.parametrize(
    ("plan", "pushed"),
    [
        (topic.table_as_of, "EqualTo(topic,cdc.public.earthquakes)"),
        (capture.net_changes, "EqualTo(table_name,earthquakes)"),
        (ports.index_as_of, "In(snapshot_month"),
    ],
)
def test_filters_are_pushed_down_to_scan(explain, plan, pushed):
    assert pushed in re.search("PushedFilters: .*", explain(plan))[0]


def test_outage_gaps_prunes_frame_column(explain):
    assert "ReadSchema: struct<seq:bigint,received_at:timestamp_ntz>" in explain(
        feed.outage_gaps
    )


def test_strongest_quakes_applies_window_group_limit_before_shuffle(explain):
    assert re.search(r"row_number\(\), 3, Partial", explain(quakes.strongest_quakes))


def test_frames_are_repartitioned_before_parsing_only_when_configured(spark, explain):
    assert "Exchange" not in explain(feed.normalised_events)
    spark.conf.set(PARSE_PARTITIONS_CONF, "3")
    try:
        assert re.search(
            r"hashpartitioning\(seq#\w+, 3\)", explain(feed.normalised_events)
        )
    finally:
        spark.conf.unset(PARSE_PARTITIONS_CONF)
