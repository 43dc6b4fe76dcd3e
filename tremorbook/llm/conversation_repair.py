"""Repair conversations into an optional system turn followed by complete user-assistant exchanges.

A conversation is the rows (``conv_id``, ``turn``, ``role``, ``text``) of one id, ordered by turn.
Roles are classified by their first letter. Each row is flagged with the first fault that applies:

- *blank*: its text contains only ASCII whitespace;
- *duplicate*: an earlier row has the same role and text;
- *truncated*: its last non-whitespace character is not one of ``.!?``.

A row is kept (cost 0), relabelled as user or assistant (1) or deleted (2), and empty turns may be
inserted (5). Blank and duplicate rows must be deleted, and retaining a truncated row costs 5 more.
``audit`` encodes the minimum-cost edit sequence as the letters K, R, D and I, with ties broken by
ASCII order. ``edit_search`` computes it from a one-letter code per row, so the search transfers no
text out of the JVM.

A null role or text is treated as empty. Null turns sort first, and rows with the same turn sort by
role, then text, so a repeated row is a duplicate. Rows with a null id form one conversation. Other
columns are ignored, and empty input produces empty results.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    collect_list,
    lit,
    sha2,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from tremorbook.llm import edit_search
from tremorbook.llm.edit_search import DONE, END, OTHER, SPOILT, START, Path
from tremorbook.llm.sequences import (
    EMPTY_SHA256,
    number_group_rows,
    null_safe_join,
    compute_streaming_sha256,
)
from tremorbook.sources.workspace import materialise

BLOCK_ROWS = 256
METRIC_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_BLOCK_KEY = ["conv_id", "block"]
_STATE_TYPE = pa.int32()
_PATHS_TYPE = pa.list_(
    pa.struct(
        {
            "source": _STATE_TYPE,
            "target": _STATE_TYPE,
            "cost": pa.int64(),
            "digits": pa.binary(),
        }
    )
)
_EDITS_TYPE = pa.struct(
    {
        "cost": pa.int64(),
        "audit": pa.string(),
        "rows": pa.list_(pa.int32()),
        "roles": pa.list_(pa.string()),
    }
)


def repair(conversations: DataFrame, rows_per_block: int = BLOCK_ROWS) -> DataFrame:
    """Return each conversation's repaired ``turns`` (role, text), ``audit`` and ``METRIC_COLUMNS``.

    ``gaps`` counts skipped turn numbers, and ``illegal`` counts adjacent rows whose role initials
    are not su, ua or au. A conversation of up to ``rows_per_block`` rows produces one output row
    with ``is_whole`` set. A longer one produces one row per ``block`` and is repaired across
    multiple tasks, with identical edits.
    """
    if rows_per_block < 2:
        raise ValueError("A block must take at least two rows")
    coalesce_exprs = (f"coalesce({name}, '') AS {name}" for name in ("role", "text"))
    rows = conversations.selectExpr("conv_id", "bigint(turn) AS turn", *coalesce_exprs)
    groups = number_group_rows(
        rows, "conv_id", ["turn", "role", "text"], rows_per_block
    )
    empty_context = {
        "previous": lit(None).cast("struct<turn: long, role: string>"),
        "seen": array().cast("array<long>"),
    }
    short_blocks = _detect_block_faults(
        _group_into_blocks(groups.short, rows_per_block).withColumns(empty_context)
    )
    repaired_short = _apply_edits(_with_terminal_states(short_blocks), is_whole=True)
    if groups.long is None:
        return repaired_short
    blocks = _group_into_blocks(groups.long, rows_per_block)
    blocks = null_safe_join(
        blocks, _build_block_contexts(groups.long, rows_per_block), _BLOCK_KEY, "left"
    )
    blocks = materialise(_detect_block_faults(blocks), "conversation-blocks")
    paths = _apply_cached_udf(edit_search.across_turns, _PATHS_TYPE, "sorts").alias(
        "paths"
    )
    block_states = _ends(
        blocks.select(*_BLOCK_KEY, paths),
        -(-groups.longest // rows_per_block),
        rows_per_block,
    )
    repaired_long = _apply_edits(
        null_safe_join(blocks, block_states, _BLOCK_KEY), is_whole=False
    )
    return repaired_short.union(materialise(repaired_long, "repaired-blocks"))


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode the output of ``repair`` into one row per turn, with turns numbered from 0."""
    num_turns = size("turns").cast("long")
    long_blocks = repaired.where("NOT is_whole")
    offset = (
        F.sum(num_turns).over(Window.partitionBy("conv_id").orderBy("block"))
        - num_turns
    )
    with_offsets = null_safe_join(
        long_blocks, long_blocks.select(*_BLOCK_KEY, offset.alias("first")), _BLOCK_KEY
    )
    return (
        with_offsets.unionByName(repaired.where("is_whole").withColumn("first", lit(0)))
        .selectExpr("conv_id", "first", "posexplode(turns) AS (place, said)")
        .selectExpr("conv_id", "first + place AS turn", "said.*")
    )


def build_repair_report(
    repaired: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation with ``METRIC_COLUMNS``, ``audit`` and ``repaired_sha256``.

    The digest covers the repaired turns formatted as ``role:text`` lines. If ``conv_ids`` is given,
    the report covers exactly those ids; an id with no rows gets zero metrics and the digest of the
    empty string.
    """
    lines = F.expr(
        r"array_join(transform(turns, said -> said.role || ':' || said.text), '\n')"
    )
    long_blocks = repaired.where("NOT is_whole")
    totals = long_blocks.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in METRIC_COLUMNS),
        F.expr(
            "array_join(sort_array(collect_list(struct(block, audit))).audit, '') AS audit"
        ),
    )
    chunks = long_blocks.where("size(turns) > 0").select(
        *_BLOCK_KEY, lines.alias("lines")
    )
    report = (
        repaired.where("is_whole")
        .select(
            "conv_id",
            *METRIC_COLUMNS,
            "audit",
            sha2(lines, 256).alias("repaired_sha256"),
        )
        .union(
            null_safe_join(
                totals, compute_streaming_sha256(chunks, "\n"), ["conv_id"], "left"
            )
        )
    )
    if conv_ids is not None:
        report = null_safe_join(
            conv_ids.select("conv_id").distinct(), report, ["conv_id"], "left"
        )
    return report.fillna(
        {
            **dict.fromkeys(METRIC_COLUMNS, 0),
            "audit": "",
            "repaired_sha256": EMPTY_SHA256,
        }
    )


def _apply_cached_udf(
    func: Callable, return_type: pa.DataType, *columns: str
) -> Column:
    """Apply ``func`` to each row's values as an Arrow UDF, memoised because most inputs repeat."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_func = lru_cache(4096)(func)
        for batch in batches:
            yield pa.array(
                [cached_func(*row.values()) for row in batch.to_pylist()], return_type
            )

    return arrow_udf(apply, from_arrow_type(return_type))(struct(*columns))


def _apply_to_member_paths(
    func: Callable, return_type: pa.DataType, *columns: str
) -> Column:
    """Apply ``func`` to the paths of each run's ``members``, with ``columns`` as extra arguments."""

    def apply_to_run(members: list[dict], *args: int) -> object:
        return func(
            [[Path(**path) for path in block["paths"]] for block in members], *args
        )

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array(
            [apply_to_run(*row.as_py().values()) for row in batch], return_type
        )

    return arrow_udf(apply, from_arrow_type(return_type))(struct("members", *columns))


def _group_into_blocks(rows: DataFrame, rows_per_block: int) -> DataFrame:
    last_char = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text), 1) AS ending"
    return rows.groupBy("conv_id", F.expr(f"place div {rows_per_block} AS block")).agg(
        F.expr(
            f"sort_array(collect_list(struct(place, turn, role, text, {last_char}))) AS rows"
        ),
        F.expr("max(place + 1 = size) AS is_last"),
    )


def _build_block_contexts(rows: DataFrame, rows_per_block: int) -> DataFrame:
    """Return each block's ``previous`` row and, in ``seen``, the positions of its duplicate rows."""
    hashed = rows.selectExpr(
        "conv_id", "place", "role", "unhex(sha2(text, 256)) AS digest"
    )
    dedup_key = ["conv_id", "role", "digest"]
    spans = hashed.groupBy(*dedup_key).agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    repeated = null_safe_join(
        hashed, materialise(spans.where("first < last"), "repeated-turns"), dedup_key
    )
    duplicates = repeated.where("place > first").selectExpr(
        "conv_id", "place", "place AS seen"
    )
    boundary_rows = rows.where(f"(place + 1) % {rows_per_block} = 0").selectExpr(
        "conv_id", "place + 1 AS place", "struct(turn, role) AS previous"
    )
    return (
        duplicates.unionByName(boundary_rows, allowMissingColumns=True)
        .groupBy("conv_id", F.expr(f"place div {rows_per_block} AS block"))
        .agg(collect_list("seen").alias("seen"), F.max("previous").alias("previous"))
    )


def _detect_block_faults(blocks: DataFrame) -> DataFrame:
    """Count each block's faults and encode its rows as ``sorts``, the input to the edit search."""
    fault = """CASE
        WHEN r.ending = '' THEN 'blank'
        WHEN array_position(said, said[n]) <= n OR array_contains(seen, r.place) THEN 'duplicate'
        WHEN r.ending NOT IN ('.', '!', '?') THEN 'truncated'
        ELSE 'none' END"""
    role_code = f"IF(left(r.role, 1) IN ('s', 'u', 'a'), left(r.role, 1), '{OTHER}')"
    row_code = f"""CASE fault WHEN 'none' THEN {role_code} WHEN 'truncated' THEN upper({role_code})
        ELSE '{SPOILT}' END"""
    prev_turn, prev_role = (
        f"IF(n = 0, previous.{name}, rows[n - 1].{name})" for name in ("turn", "role")
    )
    row_metrics = {
        "gaps": f"greatest(try_subtract(r.turn, {prev_turn}) - 1, 0)",
        **{
            name: f"faults[n] = '{name}'"
            for name in ("blank", "duplicate", "truncated")
        },
        "illegal": f"(left({prev_role}, 1) || left(r.role, 1) NOT IN ('su', 'ua', 'au')) IS TRUE",
    }
    counts = (
        f"aggregate(transform(rows, (r, n) -> bigint({expr})), 0L, (a, b) -> a + b) AS {name}"
        for name, expr in row_metrics.items()
    )
    row_codes = f"array_join(zip_with(rows, faults, (r, fault) -> {row_code}), '')"
    return (
        blocks.withColumn(
            "said", F.expr("transform(rows, r -> struct(r.role, r.text))")
        )
        .withColumn("faults", F.expr(f"transform(rows, (r, n) -> {fault})"))
        .selectExpr(
            *_BLOCK_KEY,
            "said",
            *counts,
            f"{row_codes} || IF(is_last, '{END}', '') AS sorts",
        )
    )


def _with_terminal_states(blocks: DataFrame) -> DataFrame:
    return blocks.withColumns({"source": lit(START), "target": lit(DONE)})


def _ends(blocks: DataFrame, max_blocks: int, blocks_per_run: int) -> DataFrame:
    """Return each block's ``source`` and ``target`` states on its conversation's optimal path.

    Runs of blocks are recursively merged into larger blocks until each conversation, which has at
    most ``max_blocks`` blocks, fits in a single run. The states are then propagated back down.
    """
    runs = blocks.groupBy("conv_id", F.expr(f"block div {blocks_per_run} AS run")).agg(
        F.expr("sort_array(collect_list(struct(block, paths))) AS members")
    )
    runs = runs.withColumnRenamed("run", "block")
    if max_blocks <= blocks_per_run:
        runs = _with_terminal_states(runs)
    else:
        runs = materialise(runs, "block-runs")
        paths = _apply_to_member_paths(edit_search.across_blocks, _PATHS_TYPE).alias(
            "paths"
        )
        run_states = _ends(
            runs.select(*_BLOCK_KEY, paths),
            -(-max_blocks // blocks_per_run),
            blocks_per_run,
        )
        runs = null_safe_join(runs, run_states, _BLOCK_KEY)
    boundary_states = _apply_to_member_paths(
        edit_search.seams, pa.list_(_STATE_TYPE), "source", "target"
    )
    block_states = "named_struct('block', member.block, 'source', seams[n], 'target', seams[n + 1])"
    return runs.withColumn("seams", boundary_states).selectExpr(
        "conv_id", f"inline(transform(members, (member, n) -> {block_states}))"
    )


def _apply_edits(blocks: DataFrame, is_whole: bool) -> DataFrame:
    edits = _apply_cached_udf(
        edit_search.best_edits, _EDITS_TYPE, "sorts", "source", "target"
    )
    turn = "named_struct('role', coalesce(role, said[n].role), 'text', coalesce(said[n].text, ''))"
    return blocks.withColumn("edits", edits).selectExpr(
        *_BLOCK_KEY,
        f"{is_whole} AS is_whole",
        *METRIC_COLUMNS[:-1],
        "edits.cost",
        "edits.audit",
        f"zip_with(edits.rows, edits.roles, (n, role) -> {turn}) AS turns",
    )
