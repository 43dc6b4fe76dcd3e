"""Helpers for converting rows between Python, Parquet, Spark and DuckDB, and comparing them."""

import math
from collections.abc import Iterable, Mapping
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorbook.sources.datasets import TABLE_SCHEMAS, get_table_path

Rows = list[dict]


def to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


@cache
def read_tables(data_dir: str) -> dict[str, Rows]:
    return {
        name: pq.read_table(get_table_path(data_dir, name)).to_pylist()
        for name in TABLE_SCHEMAS
    }


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan.

    Only the final plan shows a reused shuffle as a single exchange.
    """
    df.toArrow()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def run_sql(data_dir: str, query: str) -> Rows:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        cursor = connection.execute(query)
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row, strict=True)) for row in cursor.fetchall()]


def _sort_key(row: Mapping) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_floats = [repr(value) for value in values if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in values if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=0, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | Rows, expected: Rows, tolerance: float = 0.0
) -> None:
    """Assert that the rows match, ignoring order but counting duplicates. NaN equals NaN."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert row.keys() == expected_row.keys()
        mismatched = [
            name
            for name in row
            if not _values_match(row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ:\n  got  {row!r:.900}\n  want {expected_row!r:.900}"
    assert len(actual_rows) == len(expected_rows)
