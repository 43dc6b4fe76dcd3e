"""Distributed earliest-deadline-first scheduling of unit-time jobs, without iterating over slots.

The timeline is partitioned into spans. A local job, whose window lies inside one span, runs there,
and the set of slots that local jobs occupy depends only on their release times. Cross-span jobs
compete for the remaining free slots (holes), which is the same problem on a much shorter timeline
and is solved recursively. Every job then has a span, and each span is scheduled within a single
task by repeated bisection (Dekel and Sahni, 1983).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from tremorbook.sources.workspace import materialise

SLOTS_PER_SPAN = 4096

_JOB_KEY = ["key", "turn"]


def earliest_deadline_first(
    jobs: DataFrame, num_jobs: int, num_keys: int, slots_per_span: int = SLOTS_PER_SPAN
) -> DataFrame:
    """Return each job's ``key``, ``turn`` and ``slot`` under earliest-deadline-first scheduling.

    A job may run from its ``release`` on and is due before its ``deadline``; ties are broken by
    key. The ``num_jobs`` jobs must fill the slots from 0 with no gaps or missed deadlines, and
    windows with the same key may overlap by at most one slot. The span size is the larger of
    ``slots_per_span`` and ``4 * num_keys``, rounded up to a power of two.
    """
    job_windows = jobs.selectExpr(
        *_JOB_KEY,
        "deadline",
        "release AS start",
        f"least(deadline, {num_jobs}L) AS end",
    )
    return _schedule_jobs(
        job_windows, num_jobs, (max(slots_per_span, 4 * num_keys) - 1).bit_length()
    )


def _schedule_jobs(jobs: DataFrame, num_slots: int, span_bits: int) -> DataFrame:
    """Schedule jobs recursively. ``start`` and ``end`` are slots on the current level's timeline."""
    jobs = jobs.withColumn("span", shiftright("start", span_bits))
    num_spans = -(-num_slots >> span_bits)
    if num_spans <= 1:
        return _schedule_within_spans(jobs, 1, max(num_slots - 1, 0).bit_length())

    is_local = shiftright(col("end") - 1, span_bits) == col("span")
    local_jobs = jobs.filter(is_local)
    free_slots = materialise(
        _count_free_slots(local_jobs, num_slots, span_bits), "span-holes"
    )
    (num_free_slots,) = free_slots.agg(F.max("holes_through")).first()

    # A span's idle time is the running maximum of release offset minus preceding local work.
    span_window = Window.partitionBy("span").orderBy("start", *_JOB_KEY)
    prior_work = F.sum(is_local.cast("long")).over(span_window) - is_local.cast("long")
    with_idle = jobs.withColumn("idle", col("start") % (1 << span_bits) - prior_work)
    cross_span_jobs = with_idle.withColumn(
        "idle", F.max("idle").over(span_window)
    ).filter(~is_local)
    free_by_deadline = free_slots.selectExpr(
        "span AS last_span", "holes_through AS holes_in_time"
    )
    remapped_jobs = (
        cross_span_jobs.withColumn("last_span", shiftright(col("end") - 1, span_bits))
        .join(free_slots, "span")
        .join(free_by_deadline, "last_span")
        .selectExpr(
            *_JOB_KEY,
            "deadline",
            "start AS own_start",
            "holes_before + idle AS start",
            "holes_in_time AS end",
        )
    )
    remapped_jobs = materialise(remapped_jobs, "crossing-jobs")
    slot_to_span = free_slots.filter("holes_before < holes_through").selectExpr(
        "span", "explode(sequence(holes_before, holes_through - 1)) AS slot"
    )
    assigned = _schedule_jobs(
        remapped_jobs.drop("own_start"), num_free_slots, span_bits
    ).join(slot_to_span, "slot")
    assigned = assigned.join(remapped_jobs, _JOB_KEY).withColumn(
        "start", col("own_start")
    )
    return _schedule_within_spans(
        local_jobs.union(assigned.select(*local_jobs.columns)), num_spans, span_bits
    )


def _count_free_slots(
    local_jobs: DataFrame, num_slots: int, span_bits: int
) -> DataFrame:
    """Return the cumulative count of slots left free by local jobs at each span's start and end."""
    capacity = local_jobs.sparkSession.range(-(-num_slots >> span_bits)).selectExpr(
        "id AS span",
        f"least({num_slots}L - shiftleft(id, {span_bits}), {1 << span_bits}L) AS free",
    )
    by_span = capacity.union(local_jobs.selectExpr("span", "-1L")).groupBy("span")
    cumulative_free = F.sum("free").over(Window.orderBy("span"))
    return by_span.agg(F.sum("free").alias("free")).select(
        "span",
        (cumulative_free - col("free")).alias("holes_before"),
        cumulative_free.alias("holes_through"),
    )


def _schedule_within_spans(
    jobs: DataFrame, num_spans: int, span_bits: int
) -> DataFrame:
    """Schedule the jobs within each span, using one shuffle plus two sorts per slot bit.

    The bottom-up pass sets bit n of ``fits`` if a job would run in the aligned interval of 2^n slots
    containing its start, assuming no backlog of earlier jobs. The top-down pass fills the first
    half of each interval with the earliest-deadline jobs among those and the backlog.
    """

    def is_top_n_expr(limit: int, interval: str, is_candidate: str) -> str:
        window_spec = f"PARTITION BY task, span, {interval}, {is_candidate} ORDER BY deadline, key"
        return f"row_number() OVER ({window_spec}) <= {limit}L"

    num_partitions = min(
        num_spans, int(jobs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    base_columns = [*_JOB_KEY, "deadline", "task", "span", "start"]
    relative_start = f"greatest(start - shiftleft(span, {span_bits}), 0) AS start"
    jobs = jobs.selectExpr(
        *_JOB_KEY,
        "deadline",
        f"int(span % {num_partitions}) AS task",
        "span",
        relative_start,
    )
    jobs = jobs.repartitionById(num_partitions, "task")
    jobs = jobs.selectExpr(
        *base_columns, f"bigint({is_top_n_expr(1, 'start', 'true')}) AS fits"
    )
    for level in range(span_bits - 1):
        fit_bit = f"getbit(fits, {level})"
        # Jobs that fit in the second half compete for it with the overflow from the first half.
        is_candidate = f"getbit(start, {level}) = {fit_bit}"
        is_selected = is_top_n_expr(
            1 << level, f"shiftright(start, {level + 1})", is_candidate
        )
        next_bit = f"shiftleft(IF({is_candidate}, bigint({is_selected}), {fit_bit}), {level + 1})"
        jobs = jobs.selectExpr(*base_columns, f"fits + {next_bit} AS fits")
    jobs = jobs.withColumn("slot", lit(0).cast("long"))
    for level in reversed(range(span_bits)):
        half = 1 << level
        is_candidate = (
            f"(start < slot OR start < slot + {half}L AND getbit(fits, {level}) = 1)"
        )
        in_first_half = (
            f"{is_candidate} AND {is_top_n_expr(half, 'slot', is_candidate)}"
        )
        jobs = jobs.selectExpr(
            *base_columns, "fits", f"slot + IF({in_first_half}, 0, {half}L) AS slot"
        )
    return materialise(
        jobs.selectExpr(*_JOB_KEY, f"shiftleft(span, {span_bits}) + slot AS slot"),
        "slots",
    )
