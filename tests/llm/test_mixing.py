"""Tests for source mixing, checked against a sequential earliest-deadline-first (EDF) scheduler."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpus import document, create_corpus_df, make_edge_case_documents
from tests.support.tables import collect_rows
from tremorbook.llm import mixing, plans


def brute_force_schedule(weights: dict, block_counts: dict) -> list[tuple]:
    """Return (source, block) for each slot, stopping when the next source due has no blocks left."""
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    scheduled_counts, schedule = Counter(), []
    while True:
        released = [
            name
            for name in shares
            if math.floor(scheduled_counts[name] / shares[name]) <= len(schedule)
        ]
        name = min(
            released,
            key=lambda name: math.ceil((scheduled_counts[name] + 1) / shares[name]),
        )
        if scheduled_counts[name] == block_counts[name]:
            return schedule
        schedule.append((name, scheduled_counts[name]))
        scheduled_counts[name] += 1


def make_documents(sizes: dict) -> list[dict]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [document(n, None, source=source) for n, source in enumerate(sources)]


def test_mix_matches_edf_and_stays_within_one_block_of_target(spark):
    # Sorting by deadline alone would put the highest-weight source several blocks ahead of its share.
    weights = {"a": 37, "b": 2, "c": 2, "d": 2, "e": 1, None: 3}
    sizes = {"a": 600, "b": 40, "c": 40, "d": 33, "e": 20, "unlisted": 30, None: 30}
    mix = collect_rows(
        mixing.interleave_sources(
            create_corpus_df(spark, make_documents(sizes)), weights, 2
        ).filter("in_mix")
    )
    mix.sort(key=lambda row: row["position"])
    slots = {
        r["slot"]: (r["source"] if r["source"] in weights else None, r["block"])
        for r in mix
    }
    expected = brute_force_schedule(
        weights, {"a": 300, "b": 20, "c": 20, "d": 17, "e": 10, None: 30}
    )
    assert list(slots.items()) == list(enumerate(expected))
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in mix)
    assert len({row["position"] for row in mix}) == len(mix)
    scheduled_counts = Counter()
    for elapsed, (source, _) in enumerate(expected, 1):
        scheduled_counts[source] += 1
        assert all(
            abs(scheduled_counts[name] - elapsed * weights[name] / 47) < 1
            for name in weights
        )


def test_mix_ignores_input_order_and_unweighted_or_empty_sources(spark):
    rows = make_documents({"a": 20, "b": 20, "muted": 3, "unlisted": 3, None: 3})
    weights = {"a": 0.1, "b": 0.3, "muted": 0, "absent": 0.6}
    first, second = (
        sorted(mixing.interleave_sources(documents_df, weights).collect())
        for documents_df in (
            create_corpus_df(spark, rows),
            create_corpus_df(spark, reversed(rows)).repartition(5),
        )
    )
    assert first == second
    assert {row.source: row.target_weight for row in first} == {
        "a": 0.25,
        "b": 0.75,
        "muted": None,
        "unlisted": None,
        None: None,
    }
    assert all(
        row.slot is None and not row.in_mix
        for row in first
        if row.target_weight is None
    )


def test_capped_weights_downsample_dominant_source_and_handle_tiny_sources(spark):
    sizes = {"hot": 1500, **dict.fromkeys("abcdef", 500), "tiny": 1, None: 1}
    documents_df = create_corpus_df(spark, make_documents(sizes))
    mixed_df = mixing.select_mixed_documents(
        documents_df, mixing.compute_capped_weights(documents_df)
    )
    assert mixed_df.columns == documents_df.columns
    source_counts = Counter(row["source"] for row in collect_rows(mixed_df))
    assert 800 <= source_counts["hot"] <= 850
    assert all(source_counts[source] >= 490 for source in "abcdef")


def test_edge_case_documents_get_unique_positions(spark, odd_dir):
    positions = [
        row["position"] for row in collect_rows(plans.source_mix(spark, odd_dir))
    ]
    assert len(set(positions)) == len(positions) == len(make_edge_case_documents())


def test_integer_shares_are_exact_when_possible():
    assert mixing.to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert mixing.to_integer_shares([math.pi, 1e-9]) == [
        mixing.WEIGHT_PRECISION - 318,
        318,
    ]


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="weights of 0 or more"):
        mixing.interleave_sources(create_corpus_df(spark, []), {"a": -1})


def test_source_below_one_basis_point_is_retained_without_truncating_mix(spark):
    source_expr = (
        "CASE WHEN id < 3 THEN 'rare' WHEN id > 3 THEN string(id % 4) END AS source"
    )
    documents_df = spark.range(120_004).selectExpr("id AS doc_id", source_expr)
    mixed_df = mixing.select_mixed_documents(
        documents_df, mixing.compute_capped_weights(documents_df)
    )
    source_counts = dict(mixed_df.groupBy("source").count().collect())
    assert (source_counts.pop("rare"), source_counts.pop(None)) == (3, 1)
    assert len(source_counts) == 4 and min(source_counts.values()) >= 29_996


@pytest.mark.parametrize("hot", [0, 30_011])
def test_long_tail_sources_are_scheduled_at_requested_weights(spark, hot):
    sizes = {"hot": hot, "warm": hot // 7, **{f"s{n}": 1 + n % 9 for n in range(1200)}}
    weights = {name: size for name, size in sizes.items() if size}
    total = sum(sizes.values())
    scheduled_df = mixing.interleave_sources(
        create_corpus_df(spark, make_documents(sizes)), weights, 1
    )
    mix = sorted(
        collect_rows(scheduled_df.filter("in_mix")), key=lambda row: row["slot"]
    )
    assert [row["slot"] for row in mix] == list(range(total))
    scheduled_counts = Counter()
    for slot, row in enumerate(mix):
        source = row["source"]
        assert row["release"] <= slot < row["deadline"]
        assert slot * weights[source] - scheduled_counts[source] * total < total
        scheduled_counts[source] += 1
        assert scheduled_counts[source] * total - (slot + 1) * weights[source] < total


def test_nested_spans_match_sequential_schedule(spark):
    # The schedule period is far longer than the mix, and the rare sources' windows cross many spans.
    weights = {
        "a": 700_001,
        "b": 190_007,
        "c": 90_011,
        "d": 9001,
        "e": 9001,
        "f": 1103,
        "g": 601,
    }
    sizes = {name: weight // 400 + 1 for name, weight in weights.items()}
    scheduled_df = mixing.interleave_sources(
        create_corpus_df(spark, make_documents(sizes)), weights, 1, span_slots=64
    )
    mix = sorted(
        collect_rows(scheduled_df.filter("in_mix")), key=lambda row: row["slot"]
    )
    assert [(row["source"], row["block"]) for row in mix] == brute_force_schedule(
        weights, sizes
    )
