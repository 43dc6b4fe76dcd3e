"""Jobs that store the earthquake table and run DML statements against it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tremorbook.jobs.table_capture import TableCapture
from tremorbook.jobs.table_editor import TableEditor
from tremorbook.operators import quake_reports
from tremorbook.schemas import PRIMARY_KEY
from tremorbook.sources.commits import generate_idempotency_key
from tremorbook.sources.datasets import read_table
from tremorbook.sources.keyed_table import KeyedTable
from tremorbook.sources.topics import ParquetPublisher
from tremorbook.sources.workspace import new_scratch_path

MISSING_REGION_CONDITION = "flynn_region = 'N/A'"
UNDER_REVIEW_ASSIGNMENTS = {"flynn_region": "'UNDER REVIEW'", "mag": "6.1"}


def _editor(
    spark: SparkSession, data_dir: str, output_dir: str | None, *, publish: bool = False
) -> TableEditor:
    base_dir = output_dir or new_scratch_path(spark, "table")
    table = KeyedTable(spark, f"{base_dir}/earthquakes")
    table.create(read_table(spark, data_dir, "earthquakes"))
    capture = TableCapture(
        table, ParquetPublisher(spark, f"{base_dir}/topics"), snapshot=False
    )
    return TableEditor(table, base_dir, capture if publish else None)


def _read_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quake_edits")


def _get_rows_with_change_column(
    editor: TableEditor, changes_df: DataFrame, column_expr: str
) -> DataFrame:
    """Return the edited table with an extra column derived from each row's change, if any."""
    upserted_df = changes_df.filter("op != 'd'").select(PRIMARY_KEY, "position", "op")
    table_df = editor.table.read()
    return table_df.join(upserted_df, PRIMARY_KEY, "left").selectExpr(
        *table_df.columns, column_expr
    )


def create_and_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the table if it does not exist, merge in the input earthquakes and read all rows."""
    path = f"{output_dir or new_scratch_path(spark, 'table')}/earthquakes"
    KeyedTable(spark, path).create().merge(
        read_table(spark, data_dir, "earthquakes"), generate_idempotency_key()
    )
    return KeyedTable(spark, path).create().read()


def insert_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the inserts, quarantining null and duplicate keys. New rows carry their ``edit_id``."""
    editor = _editor(spark, data_dir, output_dir)
    return _get_rows_with_change_column(
        editor, editor.insert(_read_statements(spark, data_dir)), "position AS edit_id"
    )


def upsert_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the upserts and label each row of the table as inserted, updated or kept."""
    editor = _editor(spark, data_dir, output_dir)
    outcome_expr = "CASE op WHEN 'c' THEN 'inserted' WHEN 'u' THEN 'updated' ELSE 'kept' END AS outcome"
    return _get_rows_with_change_column(
        editor, editor.upsert(_read_statements(spark, data_dir)), outcome_expr
    )


def delete_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the deletes by primary key and return the remaining rows."""
    editor = _editor(spark, data_dir, output_dir)
    editor.delete_keys(_read_statements(spark, data_dir))
    return editor.table.read()


def update_where(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    condition: str = MISSING_REGION_CONDITION,
    assignments: Mapping[str, str] = UNDER_REVIEW_ASSIGNMENTS,
) -> DataFrame:
    """Update the rows that match a condition, publish the changes and flag the updated rows."""
    editor = _editor(spark, data_dir, output_dir, publish=True)
    update_exprs = {name: expr(sql_expr) for name, sql_expr in assignments.items()}
    changes_df = editor.update_where(expr(condition), update_exprs)
    return _get_rows_with_change_column(
        editor, changes_df, "op IS NOT NULL AS was_updated"
    )


def delete_where(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    condition: str = MISSING_REGION_CONDITION,
) -> DataFrame:
    """Delete the rows that match a condition, publish the deletes and return the remaining rows."""
    editor = _editor(spark, data_dir, output_dir, publish=True)
    editor.delete_where(expr(condition))
    return editor.table.read()


def apply_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all statements in order and return the resulting table."""
    editor = _editor(spark, data_dir, output_dir)
    editor.run(_read_statements(spark, data_dir))
    return editor.table.read()


def statement_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all statements in order and return the change record of each one that took effect."""
    changes_df = _editor(spark, data_dir, output_dir).run(
        _read_statements(spark, data_dir)
    )
    return changes_df.withColumnRenamed("position", "edit_id").drop("step")


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored earthquakes that contain placeholder or invalid values."""
    return quake_reports.quality_audit(read_table(spark, data_dir, "earthquakes"))
