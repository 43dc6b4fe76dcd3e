"""A bit-level language model based on logistic context mixing (Mahoney, 2005).

One predictor per context order counts the zeros and ones seen after each context. A mixer computes
a weighted sum of their log-odds, using a weight set that a gate selects from the counts of the
longest contexts. An adaptive probability map (APM) then refines the result. The mixer and APM are
trained by online gradient descent.

Sequential coding would not scale, so the corpus is first aggregated into a table of byte n-gram
counts. Every context's counts are exact sums over that table, which stays distributed: it is
sharded by the last three context bytes, so each shard holds all the counts for its longer contexts.
Only the counts for contexts of up to two bytes, which the alphabet size bounds, are broadcast.
Each shard trains independently and the weights are averaged. The model is frozen for scoring, so
scores do not depend on how the corpus is partitioned.

Text is normalised by lower-casing A-Z, collapsing whitespace and appending an end-of-text byte.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    lit,
    pmod,
    shiftleft,
    shiftright,
    xxhash64,
)

from tremorbook.llm.batches import (
    CHUNK_BYTES,
    ArrayFunction,
    summarise_chunks,
    to_list_array,
    map_texts,
)
from tremorbook.llm.documents import ROW_KEY, pack_rows, row_key, unpack_rows
from tremorbook.sources.workspace import materialise

# An n-gram is packed into a long: the target byte is highest, then the context, newest to oldest.
ORDER = 5
_SHORT_ORDER = 2
_END_OF_TEXT = b"\n"

_PRIOR = 0.2
# Bucket boundaries that the gate applies to the total count of each of the two longest contexts.
_EVIDENCE_THRESHOLDS = np.array([1, 3, 12, 100, 2000])
_NUM_GATES = (len(_EVIDENCE_THRESHOLDS) + 1) ** 2 * 8
_MAP_LIMIT, _MAP_KNOTS = 12, 25
_LEARNING_RATE, _GRAMS_PER_STEP = 0.05, 256
_GRAMS_PER_SHARD, _GRAMS_AT_ONCE = 250_000, 8192
_FREQUENT_GRAMS = 2_000_000
_LOOK_UP_BYTES = 1 << 18


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram and text index for each byte of the normalised texts, in bounded chunks."""
    encoded = texts.cast(pa.binary()).to_pylist()
    padded = [
        _END_OF_TEXT * ORDER + b" ".join(text.lower().split()) + _END_OF_TEXT
        for text in encoded
    ]
    end_offsets = np.fromiter(map(len, padded), np.int64, len(padded)).cumsum()
    buffer = b"".join([*padded, bytes(8)])
    windows = np.ndarray(end_offsets[-1], "<i8", buffer, strides=(1,))
    for start in range(0, end_offsets[-1], 2 * CHUNK_BYTES):
        grams = windows[start : start + 2 * CHUNK_BYTES] & ((1 << 8 * (ORDER + 1)) - 1)
        bounds = np.clip(end_offsets - start, 0, len(grams))
        text_idx = np.repeat(
            np.arange(len(end_offsets), dtype=np.int32), np.diff(bounds, prepend=0)
        )
        # Drop n-grams that start in a text's last bytes: they would predict the next text's padding.
        is_valid = np.ones(len(grams), bool)
        invalid_idx = (end_offsets[:, None] - start - np.arange(1, ORDER + 1)).ravel()
        is_valid[invalid_idx[(invalid_idx >= 0) & (invalid_idx < len(grams))]] = False
        yield grams[is_valid], text_idx[is_valid]


def _expand_to_bits(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 8 bits of each n-gram's target byte, and the prefix of bits before each one."""
    with_sentinel = ((grams >> 8 * ORDER) | 256)[:, None]
    return ((with_sentinel >> np.arange(7, -1, -1)) & 1).ravel(), (
        with_sentinel >> np.arange(8, 0, -1)
    ).ravel()


def _keys(grams: np.ndarray, order: int) -> np.ndarray:
    """Return each n-gram's lookup key: ``order`` context bytes followed by the target byte."""
    return (grams & ((1 << 8 * ORDER) - 1)) >> 8 * (
        ORDER - order
    ) << 8 | grams >> 8 * ORDER


# Sorted keys and the prefix sums of their counts, so counting a key range takes one subtraction.
_CumulativeCounts = tuple[np.ndarray, np.ndarray]


def _build_cumulative_counts(gram_counts: pa.Table, order: int) -> _CumulativeCounts:
    keys, inverse = np.unique(
        _keys(gram_counts["gram"].to_numpy(), order), return_inverse=True
    )
    return keys, np.append(
        0, np.bincount(inverse, gram_counts["repeats"].to_numpy()).cumsum()
    )


class _ContextCounts:
    """Per-context bit counts for the given n-grams, from their shard and the short-context counts."""

    def __init__(
        self, grams: np.ndarray, shard: pa.Table, short_counts: list[_CumulativeCounts]
    ):
        long_counts = [
            _build_cumulative_counts(shard, order)
            for order in range(_SHORT_ORDER + 1, ORDER + 1)
        ]
        self._orders = []
        for order, (keys, prefix_sums) in enumerate([*short_counts, *long_counts]):
            query_keys, inverse = np.unique(_keys(grams, order), return_inverse=True)
            counts = np.empty((len(query_keys), 8, 2), np.float32)
            for bit in range(8):
                range_start = query_keys >> (8 - bit) << (8 - bit)
                edges = range_start + (np.arange(3)[:, None] << (7 - bit))
                counts[:, bit] = np.diff(
                    prefix_sums[np.searchsorted(keys, edges)], axis=0
                ).T
            self._orders.append((counts, inverse))

    def counts(self, part: slice) -> np.ndarray:
        """Return the (zeros, ones) counts per order for every bit in a slice of the n-grams."""
        per_order = [
            counts.take(inverse[part], axis=0) for counts, inverse in self._orders
        ]
        return np.stack(per_order, axis=2).reshape(-1, ORDER + 1, 2)


@dataclass(frozen=True)
class _Prediction:
    """Predictions for a batch of bits, with the intermediate values needed for gradients."""

    inputs: np.ndarray
    gate: np.ndarray
    mixed: np.ndarray
    knot: np.ndarray
    past_knot: np.ndarray
    refined: np.ndarray


def _predict(
    counts: np.ndarray,
    bit_prefixes: np.ndarray,
    mixer: np.ndarray,
    refinement: np.ndarray,
) -> _Prediction:
    """Predict the log-odds that each bit is 1 from the (zeros, ones) counts of its contexts."""
    zeros, ones = counts[..., 0], counts[..., 1]
    inputs = np.log((ones + np.float32(_PRIOR)) / (zeros + np.float32(_PRIOR)))
    buckets = np.searchsorted(_EVIDENCE_THRESHOLDS, (zeros + ones)[:, -2:], "right")
    gate = (buckets[:, 0] * (len(_EVIDENCE_THRESHOLDS) + 1) + buckets[:, 1]) * 8
    gate += np.arange(len(gate)) % 8
    mixed = np.einsum("ij,ij->i", inputs, mixer[gate])
    position = (np.clip(mixed / _MAP_LIMIT, -1, 1 - 1e-6) + 1) / 2 * (_MAP_KNOTS - 1)
    knot = bit_prefixes * _MAP_KNOTS + position.astype(np.int64)
    fraction = position % 1
    refined = (
        mixed + refinement[knot] * (1 - fraction) + refinement[knot + 1] * fraction
    )
    return _Prediction(inputs, gate, mixed, knot, fraction, refined)


def _init_weights() -> tuple[np.ndarray, np.ndarray]:
    return np.full((_NUM_GATES, ORDER + 1), 1 / (ORDER + 1)), np.zeros(256 * _MAP_KNOTS)


def _learn_online(
    grams: np.ndarray, frequencies: np.ndarray, context_counts: _ContextCounts
) -> np.ndarray:
    """Run one AdaGrad pass over the n-grams and return the concatenated mixer and APM weights."""
    parameters = _init_weights()
    accumulators = [np.full_like(values, 1.0) for values in parameters]
    for start in range(0, len(grams), _GRAMS_PER_STEP):
        batch = slice(start, start + _GRAMS_PER_STEP)
        bits, bit_prefixes = _expand_to_bits(grams[batch])
        # Leave-one-out: exclude each occurrence from its own counts, to mimic unseen text.
        own_counts = np.stack([1 - bits, bits], axis=1)[:, None, :]
        prediction = _predict(
            np.maximum(context_counts.counts(batch) - own_counts, 0),
            bit_prefixes,
            *parameters,
        )
        sample_weight = np.repeat(frequencies[batch], 8)
        mixer_error = sample_weight * (bits - (1 + np.tanh(prediction.mixed / 2)) / 2)
        apm_error = sample_weight * (bits - (1 + np.tanh(prediction.refined / 2)) / 2)
        gradients = [np.zeros_like(values) for values in parameters]
        np.add.at(
            gradients[0], prediction.gate, mixer_error[:, None] * prediction.inputs
        )
        np.add.at(gradients[1], prediction.knot, apm_error * (1 - prediction.past_knot))
        np.add.at(gradients[1], prediction.knot + 1, apm_error * prediction.past_knot)
        for values, gradient, accumulator in zip(
            parameters, gradients, accumulators, strict=True
        ):
            accumulator += gradient**2
            values += _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return np.concatenate([values.ravel() for values in parameters])


@dataclass(frozen=True)
class NgramCounters:
    """The materialised (``gram``, ``repeats``) table and the broadcast short-context counts."""

    grams: DataFrame
    distinct: int
    short: Broadcast


def _shard_column(num_grams: int) -> Column:
    width = 8 * (_SHORT_ORDER + 1)
    context_suffix = shiftright("gram", 8 * ORDER - width).bitwiseAND((1 << width) - 1)
    return pmod(xxhash64(context_suffix), lit(num_grams // _GRAMS_PER_SHARD + 1)).alias(
        "shard"
    )


@dataclass(frozen=True)
class MixingModel:
    """A trained model: n-gram counts, mixer weights per gate, and APM knot values."""

    counters: NgramCounters
    mixer: np.ndarray
    refinement: np.ndarray

    def costs(self, grams: DataFrame, num_grams: int) -> DataFrame:
        """Return the cost in ``bits`` of encoding the target byte of each ``gram``.

        ``num_grams`` is the row count of ``grams``, used to choose the number of shards.
        """
        short_counts = self.counters.short
        mixer = self.mixer
        refinement = self.refinement

        def compute_shard_costs(shard: pa.Table) -> pa.Table:
            query_grams = shard["gram"].to_numpy()[shard["repeats"].to_numpy() == 0]
            context_counts = _ContextCounts(query_grams, shard, short_counts.value)
            costs = np.empty(len(query_grams))
            for start in range(0, len(query_grams), _GRAMS_AT_ONCE):
                batch = slice(start, start + _GRAMS_AT_ONCE)
                bits, bit_prefixes = _expand_to_bits(query_grams[batch])
                logits = _predict(
                    context_counts.counts(batch), bit_prefixes, mixer, refinement
                ).refined
                costs[batch] = (
                    np.logaddexp(0, logits * (1 - 2 * bits)).reshape(-1, 8).sum(axis=1)
                )
            return pa.table({"gram": query_grams, "bits": costs / math.log(2)})

        # Union the query n-grams with zero repeats, so they do not affect the context counts.
        combined = self.counters.grams.union(grams.selectExpr("gram", "0L AS repeats"))
        shards = combined.select(
            "*", _shard_column(self.counters.distinct + num_grams)
        ).groupBy("shard")
        return shards.applyInArrow(compute_shard_costs, "gram long, bits double")

    def gram_bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the costs of a small in-memory array of n-grams, in input order."""
        unique_grams, inverse = np.unique(grams, return_inverse=True)
        query_grams = self.counters.grams.sparkSession.createDataFrame(
            pa.table({"gram": unique_grams})
        )
        return (
            self.costs(query_grams, len(unique_grams))
            .toArrow()
            .sort_by("gram")["bits"]
            .to_numpy()[inverse]
        )


def _count_ngrams(documents: DataFrame) -> DataFrame:
    def count_chunk(texts: pa.Array) -> pa.RecordBatch:
        counts = [np.unique(grams, return_counts=True) for grams, _ in _grams(texts)]
        return pa.record_batch(
            list(np.concatenate(counts, axis=1)), ["gram", "repeats"]
        )

    partial_counts = summarise_chunks(documents, count_chunk, "gram long, repeats long")
    return materialise(
        partial_counts.groupBy("gram").agg(F.sum("repeats").alias("repeats")), "grams"
    )


def _build_counters(grams: DataFrame) -> NgramCounters:
    dropped_bits = 8 * (ORDER - _SHORT_ORDER)
    suffix = shiftleft(shiftright("gram", dropped_bits), dropped_bits).alias("gram")
    suffix_counts = (
        grams.groupBy(suffix).agg(F.sum("repeats").alias("repeats")).toArrow()
    )
    short_counts = [
        _build_cumulative_counts(suffix_counts, order)
        for order in range(_SHORT_ORDER + 1)
    ]
    return NgramCounters(
        grams, grams.count(), grams.sparkSession.sparkContext.broadcast(short_counts)
    )


def _average_weights(counters: NgramCounters) -> np.ndarray:
    short_counts = counters.short

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        grams = shard["gram"].to_numpy()
        frequencies = shard["repeats"].to_numpy()
        weights = _learn_online(
            grams, frequencies, _ContextCounts(grams, shard, short_counts.value)
        )
        return pa.table({"place": np.arange(len(weights)), "value": weights})

    sharded = counters.grams.select(
        "*", xxhash64("gram").alias("draw"), _shard_column(counters.distinct)
    )
    shard_weights = sharded.groupBy("shard").applyInArrow(
        train_shard, "place long, value double"
    )
    averaged = shard_weights.groupBy("place").agg(avg("value")).collect()
    return np.array([value for _, value in sorted(averaged)])


def train(documents: DataFrame) -> MixingModel:
    """Train a model on every byte of the documents. With no documents, each byte costs 8 bits."""
    counters = _build_counters(_count_ngrams(documents))
    mixer, refinement = _init_weights()
    if counters.distinct:
        weights, refinement = np.split(_average_weights(counters), [mixer.size])
        mixer = weights.reshape(mixer.shape)
    return MixingModel(counters, mixer, refinement)


class _CostTable:
    """A linear-probing hash table, stored as two arrays so tasks need not rebuild it."""

    def __init__(self, grams: np.ndarray, costs: np.ndarray):
        self._size = 3 * len(grams) // 2 + 1
        home_slots = self._homes(grams)
        order = np.argsort(home_slots)
        ranks = np.arange(len(grams))
        slots = np.maximum.accumulate(home_slots[order] - ranks) + ranks
        self._grams = np.full(slots.max(initial=self._size) + 2, -1)
        self._costs = np.zeros(len(self._grams))
        self._grams[slots], self._costs[slots] = grams[order], costs[order]

    @classmethod
    def restored(cls, state: dict) -> "_CostTable":
        """Restore a table from its ``vars``.

        Broadcasting the object itself would require this package on the executors.
        """
        table = cls.__new__(cls)
        vars(table).update(state)
        return table

    def _homes(self, grams: np.ndarray) -> np.ndarray:
        hashes = grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((hashes >> 32) * np.uint64(self._size) >> 32).view(np.int64)

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's cost (0 if missing) and the indices of the missing n-grams."""
        slots = self._homes(grams)
        mismatched = probing = np.flatnonzero(self._grams.take(slots) != grams)
        while len(probing):
            stored_grams = self._grams.take(slots[probing])
            probing = probing[(stored_grams >= 0) & (stored_grams != grams[probing])]
            slots[probing] += 1
        return (
            self._costs.take(slots),
            mismatched[self._grams.take(slots[mismatched]) < 0],
        )


def _build_frequent_cost_table(model: MixingModel, limit: int) -> _CostTable:
    """Build a cost lookup table for up to ``limit`` of the most frequent n-grams."""
    grams = model.counters.grams
    cutoff = 0
    num_selected = 0
    for frequency, count in sorted(
        grams.groupBy("repeats").count().collect(), reverse=True
    ):
        if num_selected + count > limit:
            cutoff = frequency
            break
        num_selected += count
    costs = model.costs(grams.filter(col("repeats") > cutoff), num_selected).toArrow()
    return _CostTable(costs["gram"].to_numpy(), costs["bits"].to_numpy())


def score(
    documents: DataFrame, model: MixingModel, max_broadcast_grams: int = _FREQUENT_GRAMS
) -> DataFrame:
    """Return the encoded size in ``bits``, ``bits_per_byte`` and ``score`` for each ``row_key``.

    The score is the text's log10 probability. A null or empty text is scored as just the
    end-of-text byte. Costs of frequent n-grams are broadcast and the rest are joined, so
    ``max_broadcast_grams`` only affects performance.
    """
    sc = documents.sparkSession.sparkContext
    broadcast_costs = sc.broadcast(
        vars(_build_frequent_cost_table(model, max_broadcast_grams))
    )

    def make_lookup() -> ArrayFunction:
        cost_table = _CostTable.restored(broadcast_costs.value)

        def look_up_costs(texts: pa.Array) -> pa.Array:
            bits, rare_chunks = np.zeros(len(texts)), []
            sizes, rare_sizes = np.zeros((2, len(texts)), np.int64)
            for grams, text_idx in _grams(texts):
                costs, missing_idx = cost_table.look_up(grams)
                bits += np.bincount(text_idx, costs, len(texts))
                sizes += np.bincount(text_idx, minlength=len(texts))
                rare_sizes += np.bincount(text_idx[missing_idx], minlength=len(texts))
                rare_chunks.append(grams[missing_idx])
            rare_lists = to_list_array(np.concatenate(rare_chunks), rare_sizes)
            return pa.record_batch(
                {"bits": bits, "size": sizes, "rare": rare_lists}
            ).to_struct_array()

        return look_up_costs

    lookup_col = map_texts(
        make_lookup,
        "struct<bits: double, size: long, rare: array<long>>",
        _LOOK_UP_BYTES,
    )
    lookups = documents.select(row_key().alias(ROW_KEY), lookup_col.alias("found"))
    numbered = lookups.selectExpr(
        ROW_KEY, "found.*", "monotonically_increasing_id() AS row"
    )
    rows = materialise(numbered, "rare-grams")
    rare_grams = rows.select("row", explode("rare").alias("gram"))
    query_grams = materialise(
        rare_grams.select("gram").distinct(), "distinct-rare-grams"
    )
    costs = materialise(model.costs(query_grams, query_grams.count()), "gram-costs")
    rare_totals = (
        rare_grams.join(costs, "gram")
        .groupBy("row")
        .agg(F.sum("bits").alias("rare_bits"))
    )
    totals = (
        rows.drop("rare")
        .join(rare_totals, "row", "left")
        .groupBy(ROW_KEY)
        .agg(
            expr("max(bits + coalesce(rare_bits, 0)) AS bits"),
            F.max("size").alias("size"),
        )
    )
    bits = col("bits")
    score_columns = {
        "bits_per_byte": bits / col("size"),
        "score": -math.log10(2) * bits,
    }
    return totals.withColumns(score_columns).drop("size")


def with_scores(
    documents: DataFrame, model: MixingModel, max_broadcast_grams: int = _FREQUENT_GRAMS
) -> DataFrame:
    """Add the ``bits``, ``bits_per_byte`` and ``score`` columns from ``score`` to the documents."""
    scores = materialise(score(documents, model, max_broadcast_grams), "scores")
    keyed = pack_rows(documents, **{ROW_KEY: row_key()})
    return unpack_rows(keyed.join(scores, ROW_KEY), "bits", "bits_per_byte", "score")
