"""Validate raw feed frames and convert them to typed events.

Each frame is classified independently as processed, ignored or failed, so a bad frame never blocks
the rest. All transformations are row-wise and work on both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame

from tremorbook.functions.rows import with_pushdown_barrier, null_unless
from tremorbook.operators.frame_parts import (
    PROPERTIES,
    TIME_PROPERTIES,
    parse_frames,
    is_epoch_text,
)
from tremorbook.schemas import ROW_COLUMNS

EVENT_COLUMNS = ("seq", "is_delete", *ROW_COLUMNS)
IS_PROCESSED = "outcome = 'processed'"

_DELETE_EVENT_COLUMNS = ("unid", "action", "received_at")
_IS_DELETE = "action <=> 'delete'"

# The first matching rule determines the reason. A delete requires only its key, but its geometry
# and timestamps must still be parseable.
_REASON = f"""CASE
    WHEN flaw IS NOT NULL THEN flaw
    WHEN position_status = 'bad_shape' THEN 'position'
    WHEN 'invalid' IN (time_form, lastupdate_form) THEN 'time'
    WHEN has_unfit_key THEN 'key'
    WHEN {_IS_DELETE} THEN NULL
    WHEN unid IS NULL THEN 'key'
    WHEN has_unfit_value OR position_status = 'bad_value' THEN 'value'
END"""

_OUTCOME = """CASE
    WHEN reason IS NULL THEN 'processed'
    WHEN reason = 'no_properties' THEN 'ignored'
    ELSE 'failed'
END"""


def validate_frames(frames: DataFrame, *, epoch_text: bool = False) -> DataFrame:
    """Return every frame with its validation outcome and any fields that could be parsed.

    Adds these columns to ``frames``:

    - ``outcome``: processed, ignored or failed, with a ``reason`` for the last two;
    - ``has_properties``: whether the frame describes an event at all;
    - ``position_status``, ``time_form`` and ``lastupdate_form``: per-field validation results;
    - ``is_delete`` and the earthquake columns, which are reliable only for processed frames.

    ``sent_epoch_text`` flags frames with a timestamp sent as a 13-digit string. That is invalid
    unless ``epoch_text`` is set, in which case it is parsed as epoch milliseconds.
    """
    parsed = parse_frames(frames, epoch_text)
    position = {"lat": "lat", "lon": "lon", "depth": "abs(z)"}
    return parsed.selectExpr(
        "*", with_pushdown_barrier(f"struct({_REASON} AS reason)")
    ).selectExpr(
        *frames.columns,
        f"{_OUTCOME} AS outcome",
        "reason",
        "flaw IS NULL AS has_properties",
        "position_status",
        *(f"{name}_form" for name in TIME_PROPERTIES),
        f"({' OR '.join(map(is_epoch_text, TIME_PROPERTIES))}) IS TRUE AS sent_epoch_text",
        f"{_IS_DELETE} AS is_delete",
        "action",
        *PROPERTIES,
        *(
            f"IF(position_status = 'ok', {sql}, NULL) AS {name}"
            for name, sql in position.items()
        ),
    )


def audit_frames(frames: DataFrame) -> DataFrame:
    """Return one row per frame with its outcome, event (if processed) and raw text (if failed)."""
    upsert_only_columns = [
        name for name in ROW_COLUMNS if name not in _DELETE_EVENT_COLUMNS
    ]
    audit = validate_frames(frames).selectExpr(
        "seq",
        "received_at",
        "outcome",
        "reason",
        *null_unless(IS_PROCESSED, ["is_delete", "unid", "action"]),
        *null_unless(f"{IS_PROCESSED} AND NOT is_delete", upsert_only_columns),
        *null_unless("outcome = 'failed'", ["frame"]),
    )
    return audit.select("outcome", "reason", *EVENT_COLUMNS, "frame")


def select_events(audit: DataFrame) -> DataFrame:
    """Return the processed events. A delete has only its key, action and arrival time."""
    return audit.filter(IS_PROCESSED).select(*EVENT_COLUMNS)


def select_dead_letters(audit: DataFrame) -> DataFrame:
    """Return the failed frames unmodified for replay, each with its failure reason."""
    return audit.filter("outcome = 'failed'").select(
        "seq", "received_at", "frame", "reason"
    )


def normalise(frames: DataFrame) -> DataFrame:
    """Return one typed event per processed frame, with ``is_delete`` for routing."""
    return select_events(audit_frames(frames))
