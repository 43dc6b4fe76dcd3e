"""Find near-duplicate vectors by counting collisions on sorted one-dimensional projections.

Based on query-aware locality-sensitive hashing (Huang et al., 2015). Projected onto a Gaussian
direction, unit vectors at distance d differ by N(0, d^2). A close pair therefore falls in each
other's window on most projections and a distant pair on few, and the collision threshold is derived
from the target recall.

A window holds a fixed fraction of all vectors, so counting over a whole group would take quadratic
time. Groups are therefore first partitioned into cells by bucketing further projections, and this
is repeated until a close pair almost certainly shares a cell at least once. The number of
partitioning projections (cuts) is tuned on a sample of each group's distances. The work then grows
as about n^1.12 if unrelated vectors are orthogonal, and as n^1.3 if their cosine similarity is 0.8.
The sample affects only the cost, never the recall.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    xxhash64,
)

from tremorbook.llm.batches import to_list_array
from tremorbook.llm.linking import with_component_min, find_tile_roots, build_tiles
from tremorbook.sources.workspace import materialise

# Window half-width and bucket width, as multiples of the maximum distance between linked vectors.
_WINDOW, _SLAB = 1.5, 12.0
_MAX_HYPERPLANES = 128
_VALUES_PER_BATCH = 1 << 21

_IS_VALID_VECTOR = """
    forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))
    AND exists(vector, x -> x != 0)
"""


@dataclass(frozen=True)
class LshSearchConfig:
    """LSH search settings and the parameters derived from them.

    A pair at exactly ``min_cosine`` is missed with probability at most ``miss_rate``, a budget split
    evenly between collision counting and cell partitioning. Closer pairs are missed less often. A
    group's cells are sized from a sample of at most ``sample_rows`` of its vectors.
    """

    min_cosine: float = 0.98
    miss_rate: float = 1e-6
    projections: int = 64
    tile_rows: int = 1024
    seed: int = 0
    sample_rows: int = 256

    def __post_init__(self):
        if not (
            -1 < self.min_cosine < 1
            and 0 < self.miss_rate < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "Needs -1 < min_cosine < 1, 0 < miss_rate < 1 and 1-255 projections"
            )

    @property
    def distance(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine)

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that keeps a pair at ``min_cosine`` within the miss budget."""
        hit_prob = math.erf(_WINDOW / math.sqrt(2))
        trials = self.projections
        miss_prob = 0.0
        for count in range(trials):
            miss_prob += (
                math.comb(trials, count)
                * hit_prob**count
                * (1 - hit_prob) ** (trials - count)
            )
            if miss_prob > self.miss_rate / 2:
                return count
        return trials

    def repeats(self, num_cuts: int) -> int:
        """Return how many times to partition a group, using ``num_cuts`` projections each time."""
        split_prob = 1 - _collision_probability(_SLAB) ** num_cuts
        return (
            math.ceil(math.log(self.miss_rate / 2) / math.log(split_prob))
            if num_cuts
            else 1
        )

    def cuts(
        self, num_vectors: int, distances: Sequence[float] = (math.sqrt(2),)
    ) -> int:
        """Return the number of partitioning projections that minimises replication across tiles.

        ``distances`` are the distances between random pairs of the group's unit vectors.
        """
        unique_distances, pair_counts = np.unique(
            np.maximum(np.round(distances, 2), 0.005), return_counts=True
        )
        collision_probs = np.array(
            [
                _collision_probability(_SLAB * self.distance / distance)
                for distance in unique_distances
            ]
        )

        def estimate_replication(num_cuts: int) -> int:
            expected_cell_size = num_vectors * np.average(
                collision_probs**num_cuts, weights=pair_counts
            )
            return self.repeats(num_cuts) * math.ceil(
                expected_cell_size / self.tile_rows
            )

        return min(range(_MAX_HYPERPLANES), key=estimate_replication)

    def cells(self, unit_vectors: np.ndarray, num_cuts: int) -> np.ndarray:
        """Return each vector's cell id in every repeat."""
        rng = np.random.default_rng([self.seed, 1])
        shape = (self.repeats(num_cuts), num_cuts)
        cell_ids = np.zeros((len(unit_vectors), shape[0]), np.int64)
        for repeat, offsets in enumerate(rng.random(shape)):
            projected = unit_vectors @ rng.standard_normal(
                (unit_vectors.shape[1], num_cuts)
            )
            buckets = np.floor(projected / (_SLAB * self.distance) + offsets).astype(
                np.int64
            )
            cell_ids[:, repeat] = buckets @ rng.integers(1 << 62, size=num_cuts)
        return cell_ids

    def collisions(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the projections on which each candidate lies in the window centred on each query.

        In a sorted projection, a window is the difference of two prefixes. Prefixes are stored as
        bitsets, so one machine word finds and counts the collisions of 64 pairs.
        """
        rng = np.random.default_rng([self.seed, 0])
        directions = rng.standard_normal((self.projections, queries.shape[1]))
        radius = _WINDOW * self.distance
        num_words = -(-len(candidates) // 64)
        one_hot = np.packbits(
            np.eye(len(candidates), 64 * num_words, dtype=bool), axis=1
        ).view("u8")
        prefixes = np.zeros((len(candidates) + 1, num_words), np.uint64)
        windows = np.empty((self.projections, len(queries), num_words), np.uint64)
        projected = zip(
            windows, directions @ queries.T, directions @ candidates.T, strict=True
        )
        for window, centres, values in projected:
            order = values.argsort()
            sorted_values = values[order]
            np.bitwise_or.accumulate(one_hot[order], out=prefixes[1:])
            low = sorted_values.searchsorted(centres - radius, "left")
            high = sorted_values.searchsorted(centres + radius, "right")
            np.bitwise_xor(prefixes[low], prefixes[high], out=window)
        return _count_bits(windows)[:, : len(candidates)]


def _count_bits(bitsets: np.ndarray) -> np.ndarray:
    """Count how many of up to 255 matrices have each bit set, using a bit-sliced adder tree."""
    bit_planes = [bitsets]
    while len(bit_planes[0]) > 1:
        if len(bit_planes[0]) % 2:
            bit_planes = [
                np.concatenate([plane, np.zeros_like(plane[:1])])
                for plane in bit_planes
            ]
        carry, sums = 0, []
        for plane in bit_planes:
            a, b = plane[::2], plane[1::2]
            half_sum = a ^ b
            sums.append(half_sum ^ carry)
            carry = a & b | half_sum & carry
        bit_planes = [*sums, carry]
    bits = (np.unpackbits(plane[0].view(np.uint8), axis=1) for plane in bit_planes[:8])
    return sum(bit * np.uint8(1 << position) for position, bit in enumerate(bits))


def _collision_probability(width: float) -> float:
    """Return the probability that two points share a random bucket ``width`` times their distance."""
    boundary_term = (
        2 * (1 - math.exp(-(width**2) / 2)) / (width * math.sqrt(2 * math.pi))
    )
    return math.erf(width / math.sqrt(2)) - boundary_term


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    values = _to_matrix(vectors).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _compute_group_cuts(nodes: DataFrame, config: LshSearchConfig) -> DataFrame:
    """Return the number of ``cuts`` for each group, or zero if the group fits in one tile."""
    group_keys = ["label", "dimensions"]
    group_sizes = materialise(
        nodes.groupBy(*group_keys).agg(F.count("*").alias("size")), "group-sizes"
    )
    sampled_vectors = (
        nodes.join(group_sizes.filter(col("size") > config.tile_rows), group_keys)
        .withColumn("draw", pmod(xxhash64("vector"), "size"))
        .filter(col("draw") < config.sample_rows)
        .groupBy(*group_keys, "size", "draw")
        .agg(F.min("vector").alias("vector"))
    )
    group_samples = sampled_vectors.groupBy(*group_keys, "size").agg(
        collect_list("vector").alias("sample")
    )

    def choose_cuts(sizes: pa.Array, samples: pa.Array) -> pa.Array:
        cuts = []
        for size, sample in zip(sizes.to_pylist(), samples, strict=True):
            unit_vectors = _to_unit_vectors(sample.values)
            cosines = (unit_vectors @ unit_vectors.T)[
                np.triu_indices(len(unit_vectors), 1)
            ]
            cuts.append(config.cuts(size, np.sqrt(np.maximum(2 - 2 * cosines, 0))))
        return pa.array(cuts, pa.int32())

    cuts_column = arrow_udf(choose_cuts, "int")("size", "sample")
    group_cuts = group_samples.filter("size(sample) > 1").select(
        *group_keys, cuts_column.alias("cuts")
    )
    return group_sizes.join(group_cuts, group_keys, "left").selectExpr(
        *group_keys, "coalesce(cuts, 0) AS cuts"
    )


def _assign_cells(nodes: DataFrame, config: LshSearchConfig) -> DataFrame:
    """Return one row per vector and repeat, with its cell and its cells in earlier repeats."""
    group_cuts = _compute_group_cuts(nodes, config)

    def compute_cells(
        vectors: pa.Array, dimensions: pa.Array, cuts: pa.Array
    ) -> pa.Array:
        shapes = np.stack([dimensions.to_numpy(), cuts.to_numpy()], axis=1)
        cell_arrays, row_indices = [], []
        for shape in np.unique(shapes, axis=0):
            row_indices.append(np.flatnonzero((shapes == shape).all(axis=1)))
            cells = config.cells(
                _to_unit_vectors(vectors.take(row_indices[-1])), int(shape[1])
            )
            cell_arrays.append(
                to_list_array(cells.ravel(), np.full(len(cells), cells.shape[1]))
            )
        return pa.concat_arrays(cell_arrays).take(
            np.argsort(np.concatenate(row_indices))
        )

    nodes_with_cells = nodes.join(
        materialise(group_cuts, "group-cuts"), ["label", "dimensions"]
    ).withColumn(
        "cells", arrow_udf(compute_cells, "array<long>")("vector", "dimensions", "cuts")
    )
    return nodes_with_cells.select(
        "*", posexplode_outer("cells").alias("repeat", "cell")
    ).selectExpr(
        "label",
        "dimensions",
        "repeat",
        "cell",
        "node",
        "copies",
        "vector",
        "slice(cells, 1, repeat) AS earlier",
    )


def _find_tile_links(
    left: pa.Array, right: pa.Array, config: LshSearchConfig
) -> pa.RecordBatch:
    points = pa.concat_arrays([left, right])
    nodes = points.field("node").to_numpy()
    copies = points.field("copies").to_numpy()
    unit_vectors = _to_unit_vectors(points.field("vector"))
    earlier_cells = _to_matrix(points.field("earlier"))
    offset = len(left) if len(right) else 0
    is_candidate = (
        config.collisions(unit_vectors[: len(left)], unit_vectors[offset:])
        >= config.min_collisions
    )
    src, dst = np.nonzero(is_candidate if len(right) else np.triu(is_candidate, 1))
    dst = dst + offset
    is_linked = np.zeros(len(src), bool)
    batch_size = max(_VALUES_PER_BATCH // unit_vectors.shape[1], 1)
    for start in range(0, len(src), batch_size):
        a = src[start : start + batch_size]
        b = dst[start : start + batch_size]
        is_similar = (
            np.einsum("ij,ij->i", unit_vectors[a], unit_vectors[b]) >= config.min_cosine
        )
        # Count a pair only in the first repeat in which it shares a cell.
        is_linked[start : start + batch_size] = is_similar & (
            earlier_cells[a] != earlier_cells[b]
        ).all(axis=1)
    src, dst = src[is_linked], dst[is_linked]
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    columns = {
        "node": nodes,
        "root": find_tile_roots(nodes, src, dst),
        "links": link_counts,
    }
    return pa.record_batch(columns).filter(link_counts > 0)


def find_near_duplicates(
    vectors: DataFrame,
    search: LshSearchConfig = LshSearchConfig(),
    within: str | None = "label",
) -> DataFrame:
    """Link and cluster rows whose ``embedding`` cosine similarity is at least ``search.min_cosine``.

    Returns ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the lowest id in the connected component) and ``kept`` (whether the row has that id). Cosine
    similarities are verified in double precision.

    Only rows with the same dimensionality and the same non-null ``within`` value are compared. A
    vector that is null, empty or zero, or contains a null or non-finite value, is never linked.
    Duplicate rows link to each other, and a null id never labels a component with a non-null id.

    Identical vectors are deduplicated before the search. Vectors that all lie within the threshold
    of each other cannot be separated by partitioning; counting their links is quadratic work,
    distributed over many tasks.
    """
    label = vectors[within] if within else lit(0)
    df = vectors.select(
        "vec_id", label.alias("label"), col("embedding").alias("vector")
    )
    distinct_vectors = (
        df.filter(f"label IS NOT NULL AND {_IS_VALID_VECTOR}")
        .groupBy("label", "vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumns(
            {"dimensions": F.size("vector"), "node": monotonically_increasing_id()}
        )
    )
    nodes = materialise(distinct_vectors, "distinct-vectors")

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns, strict=True):
                yield _find_tile_links(left.values, right.values, search)

    cell_keys = ["label", "dimensions", "repeat", "cell"]
    tiles = build_tiles(
        _assign_cells(nodes, search), cell_keys, search.tile_rows
    ).select("left", "right")
    tile_links = materialise(
        tiles.mapInArrow(find_links, "node long, root long, links long"), "tile-links"
    )
    components = with_component_min(nodes, tile_links, "first_id", "least_id").join(
        tile_links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    vector_groups = components.selectExpr(
        "label", "vector", "least_id", "copies - 1 + coalesce(links, 0) AS links"
    )
    materialised_groups = materialise(vector_groups, "vector-groups")
    return df.join(materialised_groups, ["label", "vector"], "left").selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(least_id, vec_id) AS component_id",
        "vec_id <=> coalesce(least_id, vec_id) AS kept",
    )
