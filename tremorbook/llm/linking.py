"""Pairwise comparison within buckets in bounded-size tasks, and clustering of linked points.

Pairs are never shuffled. Each task emits its local connected components, which takes one row per
point regardless of the number of edges.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, count, expr, greatest, least

from tremorbook.functions.rows import pack_struct
from tremorbook.operators.graphs import connected_components
from tremorbook.sources.workspace import materialise


def build_tiles(
    points: DataFrame, bucket_cols: Sequence[str], tile_rows: int
) -> DataFrame:
    """Self-join each bucket's points into tiles, as rows of ``left`` and ``right`` arrays.

    Each bucket is hashed by ``node`` into chunks of about ``tile_rows`` points. There is one tile
    per chunk, with an empty ``right``, and one per pair of chunks. Every pair of points in a bucket
    therefore appears in exactly one tile, and a skewed bucket is spread over many tasks.
    """
    chunk_counts = points.groupBy(*bucket_cols).agg(
        ceil(count("*") / tile_rows).alias("_chunks")
    )
    skewed_buckets = materialise(chunk_counts.filter("_chunks > 1"), "crowded-buckets")
    point_struct = pack_struct(
        name for name in points.columns if name not in bucket_cols
    )
    replicated = points.join(skewed_buckets, list(bucket_cols), "left").selectExpr(
        *bucket_cols,
        f"{point_struct} AS _point",
        "pmod(xxhash64(node), coalesce(_chunks, 1)) AS _own",
        "explode(sequence(0, coalesce(_chunks, 1) - 1)) AS _other",
    )
    tiles = replicated.groupBy(
        *bucket_cols, least("_own", "_other"), greatest("_own", "_other")
    ).agg(
        expr("collect_list(IF(_own <= _other, _point, NULL)) AS left"),
        expr("collect_list(IF(_own > _other, _point, NULL)) AS right"),
        expr("max(_own != _other) AS _between"),
    )
    has_pairs = "IF(_between, size(left) > 0 AND size(right) > 0, size(left) > 1)"
    return tiles.filter(has_pairs).select(*bucket_cols, "left", "right")


def find_tile_roots(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges as indices into ``nodes``."""
    order = np.argsort(nodes)
    rank = np.argsort(order)
    src, dst = rank[src], rank[dst]
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return nodes[order[root[rank]]]


def with_component_min(
    nodes: DataFrame, roots: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``value_col`` over each ``node``'s connected component, including itself.

    ``roots`` holds the (node, root) rows of all tiles. ``nodes`` should be materialised.
    """
    edges = roots.filter("node != root").selectExpr("node AS a", "root AS b").distinct()
    components = connected_components(materialise(edges, "edges"))
    members = materialise(
        components.join(nodes.select("node", value_col), "node"), "components"
    )
    minimums = materialise(
        members.groupBy("component").agg(F.min(value_col).alias(output_col)), "least"
    )
    labelled = nodes.join(
        members.join(minimums, "component").select("node", output_col), "node", "left"
    )
    return labelled.withColumn(output_col, coalesce(output_col, value_col))
