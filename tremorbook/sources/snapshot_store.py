"""CSV storage for monthly snapshots of the port index."""

import csv
import io
import re
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tremorbook.functions.csv_text import cast_field
from tremorbook.functions.rows import quoted
from tremorbook.schemas import (
    DATE,
    PORT_SCHEMA,
    PORT_HEADERS,
    TEXT,
    get_field_types,
    build_schema,
)
from tremorbook.sources.commits import create_empty_df
from tremorbook.sources.csv_parts import (
    split_csv_files,
    needs_splitting,
    validate_closed_quotes,
)
from tremorbook.sources.files import HadoopFileSystem

MONTH_COLUMN = "snapshot_month"

# Override Spark's defaults, which backslash-escape quotes, trim values and drop NULs inside quotes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_SNAPSHOT_NAME_PATTERN = r"ports_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv"
_INITIAL_READ_BYTES = 16 * 1024
_SPARK_MAX_COLUMNS = 20_480


def read_header(fs: HadoopFileSystem, path: str) -> tuple[list[str], str]:
    """Return the column names and line separator of a CSV file, or of a directory's first file.

    Spark's reader is avoided because it renames empty and duplicate columns and launches a job.
    """
    if fs.is_folder(path):
        part_files = fs.names(path)
        return read_header(fs, f"{path}/{part_files[0]}") if part_files else ([], "\n")
    read_size = _INITIAL_READ_BYTES
    while True:
        head_bytes = fs.head(path, read_size)
        text = head_bytes.decode("utf-8-sig", errors="replace")
        csv.field_size_limit(max(csv.field_size_limit(), len(text)))
        buffer = io.StringIO(text, newline="")
        column_names = next((record for record in csv.reader(buffer) if record), [])
        # The header is complete once more data follows it or the end of the file is reached.
        if buffer.tell() < len(text) or len(head_bytes) < read_size:
            break
        read_size *= 4
    line_sep = re.search(r"\r?\n?\Z", text[: buffer.tell()])[0]
    return column_names, line_sep or "\n"


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    null_words: Sequence[str] = (),
    multiline: bool = True,
    max_file_bytes: int | None = None,
    **options: object,
) -> DataFrame:
    """Read all columns of a CSV file or directory, using the header for column names.

    Types are inferred unless ``schema`` is given, which saves a pass and stops 007 being parsed as
    7. Only empty fields and, in string columns, ``null_words`` are read as null. A file that ends
    inside a quoted field raises ``UnclosedQuoteError``. ``options`` are passed to Spark's reader.

    Files larger than ``max_file_bytes`` (by default, Spark's input size per task) are first split
    on record boundaries. If no field contains a line break, disable ``multiline`` to skip the copy.
    """
    column_names, line_sep = read_header(HadoopFileSystem(spark, path), path)
    if multiline and needs_splitting(spark, path, max_file_bytes):
        path = split_csv_files(spark, path, column_names, line_sep)
    else:
        validate_closed_quotes(spark, path, line_sep)
    reader = spark.read.options(
        **CSV_OPTIONS,
        **options,
        multiLine=multiline,
        maxColumns=len(column_names) + _SPARK_MAX_COLUMNS,
    )
    # Without an explicit lineSep, Spark normalizes line breaks inside quoted fields.
    df = reader.csv(
        path,
        schema,
        inferSchema=schema is None,
        lineSep=line_sep if multiline else None,
    )
    return df.replace(list(null_words), None) if null_words else df


def build_string_schema(header: Sequence[str]) -> StructType:
    """Build an all-string schema, using positional names if any header is empty or duplicated."""
    has_valid_names = all(header) and len({name.lower() for name in header}) == len(
        header
    )
    return build_schema(
        **dict.fromkeys(
            header if has_valid_names else get_positional_field_names(header), TEXT
        )
    )


def get_positional_field_names(header: Sequence[str]) -> list[str]:
    """Return a positional name (``field_0``, ``field_1``, ...) for each header column."""
    return [f"field_{index}" for index in range(len(header))]


class SnapshotStore:
    """Stores each month as a ``ports_YYYY-MM-01.csv`` directory of CSV files with headers.

    A new snapshot is fully written under ``_staging`` before the existing one is touched. It is
    then moved to ``_incoming``, where it becomes visible to readers, and on to its final location.
    The previous snapshot is archived under ``_replaced``. An interrupted run never leaves a month
    partially written.

    Each file is read by a single task, so files are limited to ``rows_per_file`` rows.
    """

    def __init__(self, spark: SparkSession, path: str, rows_per_file: int = 500_000):
        self.spark = spark
        self._rows_per_file = rows_per_file
        self.path = path.rstrip("/")
        self._incoming = f"{self.path}/_incoming"
        self._files = HadoopFileSystem(spark, self.path)

    def location(self, month: date) -> str:
        return f"{self.path}/ports_{month.isoformat()}.csv"

    def months(self) -> dict[date, str]:
        """Return the snapshot path for each stored month."""
        paths_by_month = {}
        for directory in (self.path, self._incoming):
            for name in self._files.names(directory):
                if match := re.fullmatch(_SNAPSHOT_NAME_PATTERN, name):
                    paths_by_month[date.fromisoformat(match[1])] = f"{directory}/{name}"
        return dict(sorted(paths_by_month.items()))

    def stage(self, rows: DataFrame, header: Sequence[str]) -> dict[date, str]:
        """Write all months to a staging directory in one job and return each month's path.

        ``rows`` must have ``snapshot_month`` first, followed by one column per name in ``header``.
        """
        staging_dir = f"{self.path}/_staging/{uuid.uuid4().hex}"
        partition_col = f"month_{uuid.uuid4().hex}"
        writer = rows.toDF(partition_col, *header).write.partitionBy(partition_col)
        writer = writer.options(
            **CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=self._rows_per_file
        )
        writer.csv(staging_dir)
        partitions = self._files.names(staging_dir)
        return {
            date.fromisoformat(name.partition("=")[2]): f"{staging_dir}/{name}"
            for name in partitions
        }

    def publish(self, staged_paths: Mapping[date, str]) -> None:
        """Publish the staged snapshots, overwriting only their months."""
        self._move_incoming_into_place()
        for month, staged_path in staged_paths.items():
            name = self.location(month).rsplit("/", 1)[-1]
            self._files.rename(staged_path, f"{self._incoming}/{name}")
        self._move_incoming_into_place()

    def save(
        self, snapshots_df: DataFrame, headers: Mapping[str, str] = PORT_HEADERS
    ) -> None:
        """Write typed rows, overwriting the months they belong to."""
        df = snapshots_df.select(MONTH_COLUMN, *headers).replace("", None)
        self.publish(self.stage(df, list(headers.values())))

    def read(
        self,
        schema: StructType = PORT_SCHEMA,
        headers: Mapping[str, str] = PORT_HEADERS,
    ) -> DataFrame:
        """Read all months as typed rows. Columns are resolved by name and are null if missing."""
        paths_by_header = defaultdict(list)
        for path in self.months().values():
            column_names, _ = read_header(self._files, path)
            paths_by_header[tuple(column_names)].append(path)
        dfs = [
            self._read_typed(paths, header, schema, headers)
            for header, paths in paths_by_header.items()
        ]
        empty_df = create_empty_df(
            self.spark, build_schema(snapshot_month=DATE, **get_field_types(schema))
        )
        return reduce(DataFrame.union, dfs) if dfs else empty_df

    def read_month(self, month: date, schema: StructType | None = None) -> DataFrame:
        """Read one month's snapshot with all columns from the original download."""
        return scan_csv(self.spark, self.months()[month], schema)

    def _read_typed(
        self,
        paths: list[str],
        header: Sequence[str],
        schema: StructType,
        headers: Mapping[str, str],
    ) -> DataFrame:
        raw_schema = build_string_schema(header)
        reader = self.spark.read.schema(raw_schema).options(
            **CSV_OPTIONS, multiLine=True, lineSep="\n"
        )
        select_exprs = []
        for field in schema:
            source_name = headers[field.name]
            raw_expr = (
                quoted(raw_schema.names[header.index(source_name)])
                if source_name in header
                else "string(NULL)"
            )
            select_exprs.append(
                f"{cast_field(raw_expr, field.dataType)} AS {quoted(field.name)}"
            )
        month_expr = rf"date(regexp_extract(_metadata.file_path, r'{_SNAPSHOT_NAME_PATTERN}/[^/]*\z', 1))"
        return reader.csv(paths).selectExpr(
            f"{month_expr} AS {MONTH_COLUMN}", *select_exprs
        )

    def _move_incoming_into_place(self) -> None:
        for name in self._files.names(self._incoming):
            target_path = f"{self.path}/{name}"
            if self._files.exists(target_path):
                self._files.rename(
                    target_path, f"{self.path}/_replaced/{name}-{uuid.uuid4().hex}"
                )
            self._files.rename(f"{self._incoming}/{name}", target_path)
