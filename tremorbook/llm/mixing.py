"""Mix sources to target weights using Pfair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. For weight w, block j (zero-based) is released at
slot floor(j / w) and due before slot ceil((j + 1) / w). Each slot is assigned to the released block
with the earliest deadline, so after any t slots a source's block count differs from w * t by less
than one. This bound holds for any number of sources, using the weights as given.

The schedule depends only on the weights, and its period is their common denominator. One period is
computed on narrow rows, then joined to the blocks to assign their slots.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    from_json,
    inline,
    least,
    lit,
)

from tremorbook.llm.deadlines import SLOTS_PER_SPAN, earliest_deadline_first
from tremorbook.llm.documents import pack_rows, unpack_rows
from tremorbook.llm.running import with_shuffled_rank
from tremorbook.sources.workspace import materialise

# Weights by source name. The key None covers all unlisted sources combined, including null.
# A DataFrame has one row per ``source`` (null for the None key) with an integer ``share``.
Weights = Mapping[str | None, float] | DataFrame

WEIGHT_PRECISION = 10**12

# Source keys are never null, and the catch-all key for unlisted sources sorts last.
_OTHER_SOURCES_KEY = "~"
_SOURCE_KEY = f"coalesce('=' || string(source), '{_OTHER_SOURCES_KEY}')"


def compute_capped_weights(documents: DataFrame, block_size: int = 4) -> DataFrame:
    """Compute weights proportional to source size, capped at the document-weighted mean size.

    This downsamples dominant sources. Every source, including null, gets its own ``share``: the
    number of blocks it should contribute. No source therefore has zero weight or is exhausted long
    before the others.
    """
    source_counts = documents.groupBy(
        col("source").cast("string").alias("source")
    ).count()
    sizes = materialise(source_counts, "source-sizes")
    (cap,) = sizes.agg(expr("sum(double(count) * count) / sum(count)")).first()
    capped_size = least("count", lit(cap))
    return sizes.select("source", ceil(capped_size / block_size).alias("share"))


def to_integer_shares(
    weights: Sequence[float], precision: int = WEIGHT_PRECISION
) -> list[int]:
    """Convert weights to proportional integers, exactly or else to 1 part in ``precision``."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    period = min(
        math.lcm(*((weight / total).denominator for weight in exact_weights)), precision
    )
    return [max(round(weight / total * period), 1) for weight in exact_weights]


def _build_share_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate the weights and return a table of each source's ``key`` and ``share``."""
    if not isinstance(weights, DataFrame):
        if any(weight < 0 for weight in weights.values()):
            raise ValueError("Needs weights of 0 or more")
        positive_weights = {name: weight for name, weight in weights.items() if weight}
        shares = dict(
            zip(
                positive_weights,
                to_integer_shares([*positive_weights.values()]),
                strict=True,
            )
        )
        rows_json = json.dumps(
            [{"source": name, "share": shares.get(name, 0)} for name in weights]
        )
        # Building the table from a JSON literal avoids running Python on the executors.
        parsed = from_json(lit(rows_json), "array<struct<source string, share long>>")
        weights = spark.range(0, 1, 1, 1).select(inline(parsed))
    elif not weights.filter("share < 0 OR share != floor(share)").isEmpty():
        raise ValueError("Needs whole weights of 0 or more")
    grouped = weights.groupBy(expr(f"{_SOURCE_KEY} AS key"))
    return materialise(
        grouped.agg(F.sum("share").cast("long").alias("share")), "shares"
    )


def _release_sql(block_col: str, period: int) -> str:
    return f"CAST({block_col} AS decimal(18)) * {period} div share"


def _deadline_sql(block_col: str, period: int) -> str:
    return f"(CAST({block_col} + 1 AS decimal(18)) * {period} + share - 1) div share"


@dataclass(frozen=True)
class _MixPlan:
    """Packed ``documents`` with their ``block`` and their source's ``share`` and ``served`` count.

    ``served`` is the number of blocks in the mix. ``slots`` is the first ``period``'s schedule.
    """

    documents: DataFrame
    slots: DataFrame
    period: int


def _build_schedule(
    sources: DataFrame, period: int, horizon: int, span_slots: int
) -> DataFrame:
    """Assign a ``phase`` to each (``key``, ``turn``) before the horizon, ignoring source sizes."""
    turns = expr(
        f"(CAST(share AS decimal(18)) * {horizon} + {period - 1}) div {period}"
    )
    sources = sources.select("key", "share", turns.alias("turns"))
    num_jobs, num_keys = sources.agg(
        coalesce(F.sum("turns"), lit(0)), count("*")
    ).first()
    turn_ranges = sources.selectExpr(
        "*", f"explode(sequence(0L, turns - 1, {span_slots})) AS first"
    )
    num_partitions = min(
        num_jobs // span_slots + 1, sources.sparkSession.sparkContext.defaultParallelism
    )
    jobs = (
        turn_ranges.repartition(num_partitions, "key", "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {span_slots}, turns) - 1)) turn",
        )
        .withColumn("release", expr(_release_sql("turn", period)))
        .withColumn("deadline", expr(_deadline_sql("turn", period)))
    )
    slots = earliest_deadline_first(
        materialise(jobs, "turns"), num_jobs, num_keys, span_slots
    )
    return slots.filter(col("slot") < horizon).withColumnRenamed("slot", "phase")


def _with_slots(blocks: DataFrame, slots: DataFrame, period: int) -> DataFrame:
    scheduled = blocks.withColumn("turn", expr("block % share")).join(
        slots, ["key", "turn"], "left"
    )
    return scheduled.withColumn("slot", expr(f"block div share * {period}L + phase"))


def _plan_mix(
    documents: DataFrame, weights: Weights, block_size: int, seed: int, span_slots: int
) -> _MixPlan:
    if block_size < 1:
        raise ValueError("Needs a block size of 1 or more")
    shares = _build_share_table(documents.sparkSession, weights)
    packed = pack_rows(documents, name=expr(_SOURCE_KEY), identity=col("doc_id"))
    keyed = packed.join(shares.select("key"), col("name") == col("key"), "left")
    keyed = keyed.drop("name").fillna({"key": _OTHER_SOURCES_KEY})
    block_counts = keyed.groupBy("key").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    sources = materialise(
        block_counts.join(shares.filter("share > 0"), "key"), "sources"
    )
    period, num_blocks = (
        total or 1 for total in sources.agg(F.sum("share"), F.sum("blocks")).first()
    )
    slots = _build_schedule(sources, period, min(period, num_blocks + 1), span_slots)

    first_missing_blocks = sources.withColumnRenamed("blocks", "block")
    (end_slot,) = (
        _with_slots(first_missing_blocks, slots, period).agg(F.min("slot")).first()
    )
    full_periods, remainder = divmod(end_slot or 0, period)
    partial_period_counts = (
        slots.filter(col("phase") < remainder).groupBy("key").count()
    )
    served_counts = sources.join(partial_period_counts, "key", "left").selectExpr(
        "key", "share", f"share * {full_periods} + coalesce(count, 0) AS served"
    )
    ranked = with_shuffled_rank(keyed, "key", "identity", "rank", seed)
    block = expr(f"IF(share > 0, rank div {block_size}, NULL)")
    assigned = ranked.join(
        materialise(served_counts, "served"), "key", "left"
    ).withColumn("block", block)
    return _MixPlan(assigned, slots, period)


def interleave_sources(
    documents: DataFrame,
    weights: Weights,
    block_size: int = 4,
    seed: int = 0,
    span_slots: int = SLOTS_PER_SPAN,
) -> DataFrame:
    """Assign each document a position that interleaves the ``source`` values by the given weights.

    Adds ``target_weight``, ``block`` (within the source), the block's ``release``, ``deadline`` and
    assigned ``slot``, ``position`` and ``in_mix``. Read the mix ordered by position. It ends at the
    first slot whose source is exhausted. Up to that point, slots are contiguous and every prefix
    tracks the target weights, though a source's last block may be partial. Later documents have
    ``in_mix`` false, and also a null slot if its offset in the period exceeds the total number of
    blocks.

    Deadline ties are broken by source name. Documents from a source without weight have nulls in
    these columns and are excluded from the mix. The weight of an empty source is redistributed
    among the others. Rows with the same ``doc_id``, or a null one, stay adjacent within their
    source. The text is not inspected, and ``span_slots`` affects only performance.
    """
    plan = _plan_mix(documents, weights, block_size, seed, span_slots)
    output_columns = {
        "target_weight": col("share") / plan.period,
        "release": expr(_release_sql("block", plan.period)),
        "deadline": expr(_deadline_sql("block", plan.period)),
        "position": expr(f"slot * {block_size} + rank % {block_size}"),
        "in_mix": expr("(block < served) IS TRUE"),
    }
    return unpack_rows(
        _with_slots(plan.documents, plan.slots, plan.period).withColumns(
            output_columns
        ),
        "target_weight",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
        "in_mix",
    )


def select_mixed_documents(
    documents: DataFrame, weights: Weights, block_size: int = 4, seed: int = 0
) -> DataFrame:
    """Return the documents that ``interleave_sources`` marks ``in_mix``, with no added columns."""
    plan = _plan_mix(documents, weights, block_size, seed, SLOTS_PER_SPAN)
    return unpack_rows(plan.documents.filter("block < served"))
