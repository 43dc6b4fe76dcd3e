"""Validate and profile landed downloads of the port index.

A download is a row of ``downloads`` (``download_id``, ``run_at``, ``http_status``, ``header``) and
its ``lines``, one CSV record each. Lines are always aggregated before being joined to their
download, so a very large download does not cause data skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tremorbook.functions import csv_text, times
from tremorbook.functions.json_values import NUMBER_PATTERN
from tremorbook.operators.ordering import LogOrder

_HEADER = csv_text.strip_byte_order_mark("header")
_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"


def snapshot_name(month_start: str) -> str:
    """Return a SQL expression for a monthly snapshot's file name, given the month's first day."""
    return f"concat('ports_', string({month_start}), '.csv')"


def parse_records(lines: DataFrame) -> DataFrame:
    """Drop empty lines and parse the rest into a ``fields`` array."""
    fields = csv_text.split_record("line")
    return lines.filter("line != ''").selectExpr("*", f"{fields} AS fields")


def check_downloads(downloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each download's ``status``, snapshot month, row count and header ``names``.

    ``is_current`` marks the latest saved download of each month.
    """
    line_stats = (
        parse_records(lines)
        .groupBy("download_id")
        .agg(
            expr("count(*) AS rows"),
            expr("max(size(fields)) AS width"),
            expr(f"any({csv_text.has_open_quote('line')}) AS is_cut_off"),
        )
    )
    status = f"""CASE
        WHEN http_status IS NULL OR http_status BETWEEN 400 AND 599 THEN 'http_error'
        WHEN header IS NULL OR header = '' OR rows IS NULL THEN 'empty'
        WHEN is_cut_off OR {csv_text.has_open_quote(_HEADER)} THEN 'malformed'
        WHEN width > size(names) THEN 'malformed'
        ELSE 'saved'
    END"""
    checked = (
        downloads.selectExpr("*", f"{csv_text.split_record(_HEADER)} AS names")
        .join(line_stats, "download_id", "left")
        .selectExpr(
            "*", f"{status} AS status", "trunc(date(run_at), 'month') AS snapshot_month"
        )
    )
    saved_run = expr("IF(status = 'saved', struct(run_at, download_id), NULL)")
    last_saved = F.max(saved_run).over(Window.partitionBy("snapshot_month"))
    return checked.withColumn("last_saved", last_saved).selectExpr(
        "download_id",
        "status",
        "snapshot_month",
        f"{snapshot_name('snapshot_month')} AS file_name",
        "IF(status = 'saved', rows, NULL) AS row_count",
        "download_id <=> last_saved.download_id AS is_current",
        "run_at",
        "names",
    )


def build_download_report(downloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Report each download's status, target file name and saved row count."""
    return check_downloads(downloads, lines).drop("run_at", "names")


def profile_columns(downloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Profile each saved download's columns: inferred type, null and distinct counts, ``is_new``."""
    run_time = f"{times.epoch_micros('run_at')} AS run_time"
    saved = (
        check_downloads(downloads, lines)
        .filter("status = 'saved'")
        .selectExpr("*", run_time)
    )
    order = LogOrder.of(downloads.selectExpr(run_time), "run_time").then("download_id")
    columns = order.scan(saved, [], previous={"earlier_names": "names"}).selectExpr(
        "download_id",
        "row_count",
        "earlier_names",
        "posexplode(names) AS (place, column_name)",
    )
    column_stats = (
        parse_records(lines)
        .selectExpr("download_id", "posexplode(fields) AS (place, value)")
        .filter("value != ''")
        .groupBy("download_id", "place", "value")
        .count()
        .groupBy("download_id", "place")
        .agg(
            expr("sum(count) AS filled"),
            expr("count(*) AS distinct_count"),
            expr(f"every(value RLIKE r'{_INTEGER_PATTERN}') AS is_whole"),
            expr(f"every(value RLIKE r'{NUMBER_PATTERN}') AS is_number"),
        )
    )
    inferred_type = """CASE
        WHEN filled IS NULL THEN 'empty'
        WHEN is_whole THEN 'bigint'
        WHEN is_number THEN 'double'
        ELSE 'string'
    END"""
    return columns.join(column_stats, ["download_id", "place"], "left").selectExpr(
        "download_id",
        "place + 1 AS column_no",
        "column_name",
        f"{inferred_type} AS inferred_type",
        "row_count - coalesce(filled, 0) AS null_count",
        "coalesce(distinct_count, 0) AS distinct_count",
        "coalesce(NOT array_contains(earlier_names, column_name), false) AS is_new",
    )
