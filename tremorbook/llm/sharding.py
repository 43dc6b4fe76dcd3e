"""Assign documents to size-balanced shards, clustered by metadata with a k-d tree.

All nodes of a level are split together, each at the exact weighted median of its widest dimension.
The tree is built from a projection without the text column, then used to route the full documents.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    expr,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tremorbook.llm.documents import pack_rows, text, unpack_rows
from tremorbook.llm.running import (
    rank_by_random_key,
    with_shuffled_rank,
    with_preceding_weight,
)
from tremorbook.sources.workspace import materialise

# Duplicates are split across shards only if their total size exceeds this fraction of a shard.
_SKEW_THRESHOLD = 0.02

# A node covers ``leaves`` consecutive shards from ``shard``. Ties break on text hash, then id hash.
_SORT_KEY = "struct(coordinates[axis] AS coordinate, digest, identity)"


def text_size() -> Column:
    """Return a text's size in a shard: its UTF-8 byte length plus one separator."""
    return octet_length(text()).cast("long") + 1


def _to_coordinate(documents: DataFrame, dimension: str) -> Column:
    """Wrap a value in a (finite number, category) struct so that all dimensions share one type."""
    number = lit(None).cast("double")
    category = lit(None).cast("string")
    if isinstance(documents.schema[dimension].dataType, NumericType):
        value = documents[dimension].cast("double")
        number = when(F.abs(value) < math.inf, value)
    else:
        category = documents[dimension].cast("string")
    return struct(number.alias("number"), category.alias("category"))


def _extent(axis: int) -> Column:
    """Return an axis's extent: half its numeric range, or its approximate cardinality minus one."""
    coordinate = f"coordinates[{axis}]"
    return expr(
        f"""coalesce(max({coordinate}.number) / 2 - min({coordinate}.number) / 2,
                     approx_count_distinct(xxhash64({coordinate}.category)) - 1)"""
    )


def _build_points(df: DataFrame, skew_threshold_bytes: float) -> DataFrame:
    """Aggregate to one weighted point per duplicate group, or per document for skewed texts."""
    text_sizes = df.groupBy("digest").agg(F.sum("size").alias("bytes"))
    skewed = text_sizes.filter(col("bytes") > skew_threshold_bytes).selectExpr(
        "digest", "true AS is_heavy"
    )
    # Safe to broadcast: at most 1 / _SKEW_THRESHOLD texts per shard can exceed the threshold.
    flagged = df.join(broadcast(skewed), "digest", "left")
    identity = expr("IF(is_heavy, identity, NULL) AS identity")
    return flagged.groupBy("coordinates", "digest", identity).agg(
        F.sum("size").alias("size")
    )


def _descend_tree(df: DataFrame, splits: DataFrame) -> DataFrame:
    # Safe to broadcast: a level has fewer splits than there are shards.
    joined = df.join(broadcast(splits), "shard", "left")
    goes_right = f"leaves = 1 OR {_SORT_KEY} >= cut"
    return joined.withColumns(
        {
            "shard": expr(f"IF({goes_right}, shard + int(leaves div 2), shard)"),
            "leaves": expr(
                f"int(IF({goes_right}, leaves - leaves div 2, leaves div 2))"
            ),
        }
    ).drop("axis", "cut")


def _build_kd_tree(
    points: DataFrame, num_dimensions: int, shards: int
) -> list[DataFrame]:
    """Return the splits per level: each node's ``axis`` and the first key of its right child."""
    extents = [_extent(axis) for axis in range(num_dimensions)]
    root_extents = points.agg(*extents).first()
    widths = array(
        *(
            extent / (total or 1)
            for extent, total in zip(extents, root_extents, strict=True)
        )
    )
    widest_axis = (array_position(widths, array_max(widths)) - 1).cast("int")
    levels = []
    for _ in range((shards - 1).bit_length()):
        active_points = points.filter("leaves > 1")
        node_stats = active_points.groupBy("shard").agg(
            widest_axis.alias("axis"),
            expr("double(sum(size)) * (max(leaves) div 2) / max(leaves) AS median"),
        )
        # Safe to broadcast: a level has fewer nodes to split than there are shards.
        keyed_points = active_points.join(broadcast(node_stats), "shard").selectExpr(
            "shard", "axis", "median", "size", f"{_SORT_KEY} AS place"
        )
        right_points = with_preceding_weight(
            keyed_points, "shard", "place", "size", "before"
        ).filter("before + size / 2 >= median")
        splits = right_points.groupBy("shard", "axis").agg(F.min("place").alias("cut"))
        levels.append(materialise(splits.coalesce(1), "cuts"))
        points = _descend_tree(points, levels[-1])
    return levels


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    seed: int = 0,
    keep: Sequence[str] | None = None,
    interleave: str | None = None,
) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot`` (contiguous 0-based index in the shard).

    Nodes are split until each leaf holds about ``target_bytes``, or into ``shards`` leaves if set.
    Shard sizes deviate from the mean by at most about the largest document or 2%, whichever is
    greater. With fewer distinct rows than shards, some shards are empty. Slot order is randomised
    by ``seed``.

    A node's width is its fraction of a dimension's range (numeric) or distinct values (otherwise).
    Ties go to the first dimension. Nulls and non-finite numbers sort first. Rows with the same text
    and metadata share a shard unless they exceed the skew threshold; those that also have the same
    ``doc_id`` always do. ``keep`` lists the columns to return; omit ``text`` to avoid shuffling it.

    With ``interleave``, each value of that column, including null, is spread evenly over a shard's
    slots, so any slot range has the same distribution as the shard. This costs a second shuffle.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "Needs a dimension, and a positive target size or number of shards"
        )
    rows = pack_rows(
        documents,
        keep,
        coordinates=array(*(_to_coordinate(documents, name) for name in dimensions)),
        digest=xxhash64(text()),
        identity=xxhash64("doc_id"),
        size=text_size(),
        lane=xxhash64(documents[interleave] if interleave else lit(0)),
    )
    metadata = materialise(
        rows.select("coordinates", "digest", "identity", "size"), "metadata"
    )
    total_bytes = metadata.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(math.ceil(total_bytes / target_bytes), 1)
    # With a literal 0 as the join key, Catalyst would plan the first join as a nested loop join.
    root_columns = {"shard": expr("int(digest & 0)"), "leaves": lit(shards)}
    points = materialise(
        _build_points(metadata, _SKEW_THRESHOLD * total_bytes / shards), "points"
    )
    rows = rows.withColumns(root_columns)
    for splits in _build_kd_tree(
        points.withColumns(root_columns), len(dimensions), shards
    ):
        rows = _descend_tree(rows, splits)
    rows = rows.withColumn("identity", xxhash64("identity", "digest"))
    if interleave:
        return unpack_rows(
            _interleave_within_shards(rows, seed), "size", "shard", "slot"
        )
    return unpack_rows(
        with_shuffled_rank(rows, "shard", "identity", "slot", seed),
        "size",
        "shard",
        "slot",
    )


def _interleave_within_shards(df: DataFrame, seed: int) -> DataFrame:
    """Order each shard by a document's relative rank in its ``lane``: (rank + 0.5) / count."""
    df = df.withColumn("lane", xxhash64("shard", "lane"))
    lane_counts = materialise(df.groupBy("lane").count(), "lanes")
    ranked = with_shuffled_rank(df, "lane", "identity", "turn", seed).join(
        lane_counts, "lane"
    )
    sort_key = ((col("turn") + 0.5) / col("count") * 2.0**63).cast("long")
    return rank_by_random_key(ranked, "shard", sort_key, "identity", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard``. Within a shard, file name order is slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
