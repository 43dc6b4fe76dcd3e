"""Load port index downloads into the monthly snapshot store.

The snapshot month comes from the run date, not from the data. Values are stored as raw strings to
preserve leading zeros, padding and literals such as NA.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tremorbook.functions import csv_text
from tremorbook.functions.times import date_literal
from tremorbook.operators import downloads as landed
from tremorbook.schemas import TEXT
from tremorbook.sources.csv_parts import UnclosedQuoteError
from tremorbook.sources.files import HadoopFileSystem
from tremorbook.sources.snapshot_store import (
    SnapshotStore,
    get_positional_field_names,
    read_header,
    scan_csv,
    build_string_schema,
)

logger = logging.getLogger(__name__)


class InvalidDownloadError(RuntimeError):
    """Raised when a download fails validation and cannot replace a monthly snapshot."""


@dataclass(frozen=True)
class SavedSnapshot:
    month: date
    rows: int
    location: str


def _save_snapshot(store: SnapshotStore, month: date, row_count: int) -> SavedSnapshot:
    saved = SavedSnapshot(month, row_count, store.location(month))
    logger.info("Stored %d rows in %s", saved.rows, saved.location)
    return saved


def _parse_snapshot_rows(
    lines_df: DataFrame, months: Mapping[int, date], num_columns: int
) -> DataFrame:
    """Parse the given downloads into rows of the snapshot month followed by the CSV fields."""
    cases = " ".join(
        f"WHEN {download_id} THEN {date_literal(month)}"
        for download_id, month in months.items()
    )
    field_exprs = [f"nullif(get(fields, {i}), '')" for i in range(num_columns)]
    if num_columns == 1:
        # Keep empty strings in single-column data, as a null would be written as a blank line.
        field_exprs = ["fields[0]"]
    records_df = landed.parse_records(
        lines_df.filter(col("download_id").isin(list(months)))
    )
    return records_df.selectExpr(f"CASE download_id {cases} END", *field_exprs)


def load_downloads(
    store: SnapshotStore, downloads_df: DataFrame, lines_df: DataFrame
) -> list[SavedSnapshot]:
    """Load a backlog of landed downloads, skipping failed, empty and malformed ones.

    Only the latest valid download per month is written, since it would overwrite the others. Months
    that share a header are staged in one job, and nothing is overwritten until all are staged.
    """
    latest_downloads = (
        landed.check_downloads(downloads_df, lines_df).filter("is_current").collect()
    )
    months_by_header = defaultdict(dict)
    for row in latest_downloads:
        months_by_header[tuple(row.names)][row.download_id] = row.snapshot_month
    staged = {}
    for header, months in months_by_header.items():
        staged |= store.stage(
            _parse_snapshot_rows(lines_df, months, len(header)), header
        )
    store.publish(staged)
    sorted_downloads = sorted(latest_downloads, key=lambda row: row.snapshot_month)
    return [
        _save_snapshot(store, row.snapshot_month, row.row_count)
        for row in sorted_downloads
    ]


def load_file(
    store: SnapshotStore,
    source: str,
    run_date: date,
    *,
    multiline: bool = True,
    max_file_bytes: int | None = None,
) -> SavedSnapshot:
    """Load a CSV file, or a directory of files with the same header, as the run month's snapshot.

    Raises ``InvalidDownloadError`` before writing anything if the input has no rows, a row with
    more fields than the header, or an unclosed quote. Large files are read in parallel; see
    ``scan_csv``.
    """
    spark = store.spark
    header, _ = read_header(HadoopFileSystem(spark, source), source)
    if not header:
        raise InvalidDownloadError(f"{source} is empty")
    # Corrupt record column: holds the raw text of records whose field count differs from the schema.
    schema = build_string_schema(header).add("_misfit", TEXT)
    csv_options = {"columnNameOfCorruptRecord": "_misfit", "columnPruning": False}
    try:
        df = scan_csv(
            spark,
            source,
            schema,
            multiline=multiline,
            max_file_bytes=max_file_bytes,
            **csv_options,
        )
    except UnclosedQuoteError as error:
        raise InvalidDownloadError(str(error)) from error
    df = df.toDF(*get_positional_field_names(header), "misfit")
    # Spark disallows queries that reference only the corrupt record column, hence count(field_0).
    row_count, max_fields, _ = df.selectExpr(
        "count(*)", f"max(size({csv_text.split_record('misfit')}))", "count(field_0)"
    ).first()
    if row_count == 0:
        raise InvalidDownloadError(f"{source} has no rows")
    if (max_fields or 0) > len(header):
        raise InvalidDownloadError(
            f"{source} has a row of {max_fields} fields under {len(header)} names"
        )

    month = run_date.replace(day=1)
    field_exprs = (
        get_positional_field_names(header)
        if len(header) > 1
        else ["coalesce(field_0, '')"]
    )
    store.publish(store.stage(df.selectExpr(date_literal(month), *field_exprs), header))
    return _save_snapshot(store, month, row_count)
