"""Split large multiline CSV files at record boundaries.

Spark reads a CSV file with quoted line breaks in a single task, because a task that starts mid-file
cannot know whether it is inside quotes. This module reads the file as plain text lines, in blocks.
Each line preserves the quote state, toggles it, or resets it to a fixed value. The same holds for a
whole block, so a prefix scan over one summary row per block gives each block's initial state. Lines
that continue a record from an earlier block are then moved to that block's task, producing part
files of complete records for Spark's built-in CSV reader.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    shiftright,
    struct,
    when,
)

from tremorbook.functions import csv_text
from tremorbook.sources.workspace import materialise, new_scratch_path

_BLOCK_KEY_COLUMNS = ["file", "block"]
_PARTITION_ID_SHIFT = 33


class UnclosedQuoteError(ValueError):
    """A file is truncated inside a quoted field, which Spark's CSV reader would silently accept."""


@dataclass(frozen=True)
class _Effect:
    """The quote state transition of a sequence of lines.

    ``opens`` is whether the lines end inside quotes when they start outside, and ``stays_open`` is
    whether they end inside quotes when they start inside.
    """

    opens: Column
    stays_open: Column

    @classmethod
    def so_far(cls, window: WindowSpec) -> "_Effect":
        """Compose the transitions over a window, as the parity of toggles since the last reset."""
        opens = col("opens")
        stays_open = col("stays_open")
        toggle_count = F.sum(opens.cast("long")).over(window)
        count_at_reset = last(
            when(opens == stays_open, toggle_count - opens.cast("long")), True
        ).over(window)
        return cls(
            *(
                (toggle_count - coalesce(count_at_reset, lit(-initial_state))) % 2 == 1
                for initial_state in (0, 1)
            )
        )


def needs_splitting(
    spark: SparkSession, path: str, max_bytes: int | None = None
) -> bool:
    """Check whether any file exceeds ``max_bytes`` (default: ``spark.sql.files.maxPartitionBytes``)."""
    if max_bytes is None:
        max_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        not spark.read.format("binaryFile")
        .load(path)
        .filter(col("length") > max_bytes)
        .isEmpty()
    )


def validate_closed_quotes(spark: SparkSession, path: str, line_sep: str) -> None:
    """Raise ``UnclosedQuoteError`` if any file ends inside a quoted field."""
    _validate_block_quotes(_summarize_blocks(_read_lines(spark, path, line_sep)), path)


def split_csv_files(
    spark: SparkSession, path: str, header_names: Sequence[str], line_sep: str
) -> str:
    """Copy CSV files with the given header to a scratch directory, with one part file per task.

    Records are preserved byte for byte. Each task holds at most its own blocks plus the remainder
    of one record. Raises ``UnclosedQuoteError`` before any part file is written.
    """
    # Materialize to keep line positions stable, since a second read could be split differently.
    lines_df = materialise(_read_lines(spark, path, line_sep), "csv-lines")
    blocks_df = materialise(_summarize_blocks(lines_df), "csv-blocks")
    num_tasks = _validate_block_quotes(blocks_df, path)

    header = (
        ",".join('"' + name.replace('"', '""') + '"' for name in header_names)
        + line_sep
    )
    is_body = col("place") + col("to_line") >= header.count(line_sep[-1])
    task_expr = "IF(begins_open AND place <= coalesce(closes_at, place), earlier_task, task) AS task"
    body_df = (
        lines_df.join(blocks_df, _BLOCK_KEY_COLUMNS)
        .filter(is_body)
        .selectExpr(task_expr, *_BLOCK_KEY_COLUMNS, "place", "line")
    )
    headers_df = spark.range(num_tasks).select(
        expr("int(id) AS task"), lit(header[:-1]).alias("line")
    )
    parts_df = body_df.unionByName(
        headers_df, allowMissingColumns=True
    ).repartitionById(num_tasks, "task")
    output_dir = new_scratch_path(spark, "csv-parts")
    sorted_df = parts_df.sortWithinPartitions(*_BLOCK_KEY_COLUMNS, "place")
    sorted_df.select("line").write.text(output_dir, lineSep=line_sep[-1])
    return output_dir


def _read_lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    """Read each line with its quote state transition. The CR of a CRLF stays part of the line."""
    # Hadoop has already stripped the byte order mark from each file's first line.
    quote_prefixed_expr = """concat('"', value)"""
    return spark.read.text(path, lineSep=line_sep[-1]).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line",
        r"value IN ('', '\r') AS is_blank",
        f"{csv_text.has_open_quote('value')} AS opens",
        f"{csv_text.has_open_quote(quote_prefixed_expr)} AS stays_open",
    )


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Return one row per block with its start and end quote state and any record it continues.

    A record that is still open at the start of the block began in ``earlier_task``, and its quote
    closes at position ``closes_at``. Adding ``to_line`` to a line's ``place`` gives its line number,
    counted from the file's first non-blank line.
    """
    # Lines that preserve the quote state collapse into one row per block before the shuffle.
    transition_position = when(col("opens") | ~col("stays_open"), col("place")).alias(
        "mark"
    )
    transitions_df = lines_df.groupBy(
        *_BLOCK_KEY_COLUMNS, transition_position, "opens", "stays_open"
    ).agg(
        F.min("place").alias("first"),
        count("*").alias("lines"),
        F.min(when(~col("is_blank"), col("place"))).alias("first_filled"),
    )
    cumulative = _Effect.so_far(Window.partitionBy(*_BLOCK_KEY_COLUMNS).orderBy("mark"))
    scanned_df = transitions_df.withColumns(
        {"opens": cumulative.opens, "stays_open": cumulative.stays_open}
    )
    blocks_df = scanned_df.groupBy(*_BLOCK_KEY_COLUMNS).agg(
        *(max_by(name, struct("mark")).alias(name) for name in ("opens", "stays_open")),
        F.min(when(~col("stays_open"), col("mark"))).alias("closes_at"),
        *(F.min(name).alias(name) for name in ("first", "first_filled")),
        F.sum("lines").alias("lines"),
    )

    file_window = Window.partitionBy("file").orderBy("block")
    block_states_df = blocks_df.withColumns(
        {
            "task": shiftright("first", _PARTITION_ID_SHIFT).cast("int"),
            "ends_open": _Effect.so_far(file_window).opens,
            "to_line": F.sum("lines").over(file_window) - col("lines") - col("first"),
            "is_last": lead("block").over(file_window).isNull(),
        }
    ).withColumn("begins_open", lag("ends_open", 1, False).over(file_window))
    starting_task = expr("IF(NOT begins_open OR closes_at IS NOT NULL, task, NULL)")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    header_line = F.min(col("first_filled") + col("to_line")).over(
        Window.partitionBy("file")
    )
    return block_states_df.select(
        *_BLOCK_KEY_COLUMNS,
        "task",
        "begins_open",
        "ends_open",
        "closes_at",
        "is_last",
        last(starting_task, True).over(preceding_window).alias("earlier_task"),
        (col("to_line") - header_line).alias("to_line"),
    )


def _validate_block_quotes(blocks_df: DataFrame, path: str) -> int:
    """Raise if a file ends inside a quoted field; otherwise return the number of read tasks."""
    is_truncated, max_task_id = blocks_df.selectExpr(
        "max(is_last AND ends_open)", "max(task)"
    ).first()
    if is_truncated:
        raise UnclosedQuoteError(f"{path} ends inside a quoted field")
    return (max_task_id or 0) + 1
