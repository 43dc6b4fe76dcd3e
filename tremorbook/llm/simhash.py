"""Near-duplicate detection with SimHash, using pigeonhole blocking to find candidate pairs.

Based on Charikar (2002) and Manku, Jain and Das Sarma (2007).
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode

from tremorbook.llm.batches import map_texts
from tremorbook.llm.documents import (
    ROW_KEY,
    pack_rows,
    row_key,
    unpack_rows,
    drop_flagged,
)
from tremorbook.llm.linking import with_component_min, find_tile_roots, build_tiles
from tremorbook.operators.ordering import top_per_key
from tremorbook.sources.workspace import materialise

HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_MAX_MEAN_BUCKET_SIZE = 256


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shifted = (itertools.islice(words, offset, None) for offset in range(width))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def simhash_column(shingle_words: int = 4) -> Column:
    """Return the SimHash of ``text`` as a long: the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. Repeated shingles count each time.
    A text with too few words forms a single shingle, and one without words has fingerprint 0.
    """

    def hash_chunk(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in encoded], pa.int64()
        )

    return map_texts(lambda: hash_chunk, "long")


def build_block_masks(blocks: int, max_distance: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match under at least one.

    The differing bits fall in at most ``max_distance`` blocks, so some combination of the
    remaining blocks matches exactly.
    """
    if not 0 <= max_distance < blocks <= 64:
        raise ValueError(
            "There must be more blocks than differing bits, and at most 64"
        )
    boundaries = [64 * block // blocks for block in range(blocks + 1)]
    block_masks = [
        (1 << high) - (1 << low) for low, high in itertools.pairwise(boundaries)
    ]
    return [
        sum(masks)
        for masks in itertools.combinations(block_masks, blocks - max_distance)
    ]


def _choose_block_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose enough blocks to bound random key collisions; more blocks give longer keys."""
    for blocks in range(max_distance + 1, 2 * max_distance + 1):
        if num_fingerprints <= _MAX_MEAN_BUCKET_SIZE << (
            64 * (blocks - max_distance) // blocks
        ):
            return min(blocks, 64)
    return min(2 * max_distance + 1, 64)


def _link_similar_fingerprints(
    nodes: DataFrame, max_distance: int, blocks: int, tile_rows: int
) -> DataFrame:
    masks = (
        np.array(build_block_masks(blocks, max_distance), np.uint64)
        .view(np.int64)
        .tolist()
    )
    bucket_keys = array(*(col("node").bitwiseAND(lit(mask)) for mask in masks))
    bucketed = nodes.select("node", posexplode(bucket_keys).alias("mask", "bits"))

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            for left, right in zip(*batch.columns, strict=True):
                left = left.values.to_numpy()
                right = right.values.to_numpy()
                diff_bits = left[:, None] ^ (right if len(right) else left)
                src, dst = np.nonzero(
                    np.bitwise_count(diff_bits.view("u8")) <= max_distance
                )
                if len(src) > (0 if len(right) else len(left)):
                    members = np.concatenate([left, right])
                    roots = find_tile_roots(
                        members, src, dst + (len(left) if len(right) else 0)
                    )
                    edges.append(np.stack([members, roots])[:, members != roots])
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["node", "root"])

    tiles = build_tiles(bucketed, ["mask", "bits"], tile_rows).select(
        "left.node", "right.node"
    )
    return tiles.toDF("left", "right").mapInArrow(
        verify_candidates, "node long, root long"
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    blocks: int | None = None,
    tile_rows: int = 1024,
) -> DataFrame:
    """Find connected components of documents linked by Hamming distance <= ``max_distance``.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the component's minimum id), ``kept``
    (true for that document) and ``row_key``. Texts without words share fingerprint 0 and are linked
    like any other. Null ids sort last, so ``component_id`` is null only if all its ids are null.

    The search is exact. Fingerprints are deduplicated first, so exact duplicates add no search
    cost. ``blocks`` and ``tile_rows`` only affect performance; by default ``blocks`` is chosen from
    the number of distinct fingerprints.
    """
    fingerprinted = documents.select(
        "doc_id", row_key().alias(ROW_KEY), simhash_column(shingle_words).alias("node")
    )
    members = materialise(fingerprinted, "fingerprints")
    first_doc = expr(
        f"min(struct(doc_id IS NULL AS unnamed, doc_id, {ROW_KEY})) AS first"
    )
    nodes = materialise(members.groupBy("node").agg(first_doc), "distinct-fingerprints")
    blocks = blocks or _choose_block_count(nodes.count(), max_distance)
    edges = _link_similar_fingerprints(nodes, max_distance, blocks, tile_rows)
    representatives = with_component_min(nodes, edges, "first", "leader").drop("first")
    return members.join(materialise(representatives, "leaders"), "node").selectExpr(
        "doc_id",
        "node AS fingerprint",
        "leader.doc_id AS component_id",
        f"{ROW_KEY} = leader.{ROW_KEY} AS kept",
        ROW_KEY,
    )


def drop_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row per group found by ``near_duplicates``, even if that row has exact duplicates.

    Documents missing from ``groups`` are kept. Duplicates are removed by key in one anti-join,
    which shuffles the texts only if there are too many keys for Spark to broadcast. Retained rows
    that occur more than once are deduplicated separately, within each task first.
    """
    key_stats = groups.groupBy(ROW_KEY).agg(
        expr("max(kept) AS kept"), expr("count(*) AS rows")
    )
    duplicates = materialise(key_stats.filter("NOT kept OR rows > 1"), "copies")
    repeated_keys = materialise(
        duplicates.filter("kept").select(ROW_KEY), "repeated-rows"
    )
    repeated_rows = pack_rows(documents, **{ROW_KEY: row_key()}).join(
        repeated_keys, ROW_KEY, "left_semi"
    )
    deduplicated = top_per_key(repeated_rows, [ROW_KEY], [col(ROW_KEY)], 1)
    return drop_flagged(documents, duplicates).union(unpack_rows(deduplicated))
