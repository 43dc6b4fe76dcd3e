"""Tests for k-d tree sharding."""

import itertools
import random
import zlib
from collections import Counter

from tests.brute_force.common import group_by
from tests.llm.corpus import (
    document,
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support.tables import assert_same_rows, collect_rows
from tremorbook.llm import plans, sharding


def build_reference_tree(
    points: list[dict], first_shard: int, num_leaves: int, extents: dict
) -> dict[int, int]:
    if num_leaves == 1:
        return {point["doc_id"]: first_shard for point in points}
    spread = {
        axis: max(p[axis] for p in points) - min(p[axis] for p in points)
        for axis in extents
    }
    axis = max(extents, key=lambda axis: spread[axis] / extents[axis])
    points = sorted(points, key=lambda point: point[axis])
    sizes = [len(point["text"].encode()) + 1 for point in points]
    half = num_leaves // 2
    cumulative_sizes = itertools.accumulate(sizes)
    split_index = sum(
        c - s / 2 < sum(sizes) * half / num_leaves
        for c, s in zip(cumulative_sizes, sizes, strict=True)
    )
    left = build_reference_tree(points[:split_index], first_shard, half, extents)
    return left | build_reference_tree(
        points[split_index:], first_shard + half, num_leaves - half, extents
    )


def test_shards_match_reference_tree_for_target_size(spark):
    rng = random.Random(7)
    points = [
        {"doc_id": n, "text": generate_text(rng, rng.randint(1, 60))}
        | {"x": rng.expovariate(1), "y": rng.gauss(0, 1000)}
        for n in range(400)
    ]
    total_bytes = sum(len(point["text"].encode()) + 1 for point in points)
    extents = {
        axis: max(p[axis] for p in points) - min(p[axis] for p in points)
        for axis in "xy"
    }
    documents_df = spark.createDataFrame(points)
    sharded_df = sharding.assign_shards(
        documents_df, ["x", "y"], target_bytes=int(total_bytes / 6.5)
    )
    assert dict(sharded_df.select("doc_id", "shard").collect()) == build_reference_tree(
        points, 0, 7, extents
    )


def test_splits_large_duplicate_groups_and_colocates_small_ones(spark, tmp_path):
    rng = random.Random(8)
    texts = [generate_text(rng, 8)] * 700 + [
        generate_text(rng, 8) for _ in range(700)
    ] * 2
    documents_df = create_corpus_df(
        spark, (document(n, text) for n, text in enumerate(texts))
    )
    sharded_df = sharding.assign_shards(documents_df, ["lang", "n_chars"], shards=4)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    rows = collect_rows(spark.read.parquet(str(tmp_path / "shards")))
    by_shard = group_by(rows, lambda row: row["shard"])
    sizes = [sum(row["size"] for row in shard) for shard in by_shard.values()]
    assert len(sizes) == 4 and max(sizes) < 1.02 * min(sizes)
    shards_per_text = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in rows}
    )
    assert [text for text, num_shards in shards_per_text.items() if num_shards > 1] == [
        texts[0]
    ]


def test_edge_case_documents_get_contiguous_slots(spark, odd_dir):
    actual = collect_rows(plans.shard_assignment(spark, odd_dir))
    encoded = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in make_edge_case_documents()
    ]
    assert_same_rows(
        [
            {name: row[name] for name in ("doc_id", "size", "text_crc32")}
            for row in actual
        ],
        [
            {"doc_id": n, "size": len(b) + 1, "text_crc32": zlib.crc32(b)}
            for n, b in encoded
        ],
    )
    for shard, rows in group_by(actual, lambda row: row["shard"]).items():
        assert 0 <= shard < 16
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))


def test_every_shard_prefix_preserves_source_proportions(spark):
    rng = random.Random(9)
    sources = ["web"] * 6 + ["code"] * 3 + [None]
    rows = [
        document(n, generate_text(rng, 5), source=rng.choice(sources))
        for n in range(900)
    ]
    sharded_df = sharding.assign_shards(
        create_corpus_df(spark, rows), ["n_chars"], shards=2, interleave="source"
    )
    for shard in group_by(collect_rows(sharded_df), lambda row: row["shard"]).values():
        total_counts, prefix_counts = Counter(row["source"] for row in shard), Counter()
        for slot, row in enumerate(sorted(shard, key=lambda row: row["slot"])):
            prefix_counts[row["source"]] += 1
            assert row["slot"] == slot
            assert all(
                abs(prefix_counts[s] - (slot + 1) * total_counts[s] / len(shard)) < 1
                for s in total_counts
            )
