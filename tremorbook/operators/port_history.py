"""History, diffs and quality metrics derived from the monthly snapshots of the port index.

After deduplication a port has at most one row per month, so the number of months bounds both the
collected list of snapshot months and every per-port window.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead

from tremorbook.functions.geo import has_valid_location
from tremorbook.functions.rows import (
    differing_columns,
    named_struct,
    pack_struct,
    unpack_struct,
)
from tremorbook.functions.times import date_literal
from tremorbook.operators.ordering import latest_per_key
from tremorbook.schemas import PORT_SCHEMA

FEATURES = tuple(name for name in PORT_SCHEMA.names if name != "port_no")


def list_snapshot_months(snapshots: DataFrame) -> list[date]:
    """Return the distinct snapshot months in ascending order."""
    return sorted(
        row[0] for row in snapshots.select("snapshot_month").distinct().collect()
    )


def deduplicate_listings(snapshots: DataFrame) -> DataFrame:
    """Keep the row with the highest ``row_id`` for each month and non-null ``port_no``."""
    keyed_df = snapshots.filter("port_no IS NOT NULL")
    return latest_per_key(keyed_df, ["snapshot_month", "port_no"], ["row_id"]).drop(
        "row_id"
    )


def get_latest_listings(snapshots: DataFrame) -> DataFrame:
    """Return the latest listing of each port across all snapshots."""
    keyed_df = snapshots.filter("port_no IS NOT NULL")
    return latest_per_key(keyed_df, ["port_no"], ["snapshot_month", "row_id"]).drop(
        "row_id"
    )


def _date_array(days: Sequence[date]) -> str:
    return f"CAST(array({', '.join(map(date_literal, days))}) AS ARRAY<DATE>)"


def _build_timeline(snapshots: DataFrame) -> DataFrame:
    """Annotate each listing with the adjacent snapshot months and its previous-snapshot values."""
    months = _date_array(list_snapshot_months(snapshots))
    listings = deduplicate_listings(snapshots).selectExpr(
        "snapshot_month",
        "port_no",
        f"{pack_struct(FEATURES)} AS listed",
        f"int(array_position({months}, snapshot_month)) - 1 AS month_no",
    )
    port_window = Window.partitionBy("port_no").orderBy("month_no")
    lag_lead_columns = {
        "last_no": lag("month_no").over(port_window),
        "next_no": lead("month_no").over(port_window),
        "last_listed": lag("listed").over(port_window),
    }
    return listings.withColumns(lag_lead_columns).selectExpr(
        "port_no",
        "month_no",
        "snapshot_month",
        "listed",
        "IF(last_no = month_no - 1, last_listed, NULL) AS earlier",
        "next_no <=> month_no + 1 AS stays",
        f"get({months}, month_no - 1) AS previous_month",
        f"get({months}, month_no + 1) AS next_month",
    )


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the ports inserted, updated and deleted between consecutive snapshots."""

    def build_change_struct(month: str, previous: str, op: str, columns: str) -> str:
        return named_struct(
            {"month": month, "previous": previous, "op": op, "changed": columns}
        )

    upsert_expr = build_change_struct(
        "snapshot_month",
        "previous_month",
        "CASE WHEN earlier IS NULL THEN 'c' WHEN earlier != listed THEN 'u' END",
        f"IF(earlier IS NULL, array(), {differing_columns('earlier', 'listed', FEATURES)})",
    )
    delete_expr = build_change_struct(
        "next_month", "snapshot_month", "IF(stays, NULL, 'd')", "array()"
    )
    return (
        _build_timeline(snapshots)
        .selectExpr(
            "port_no",
            "listed.port_name",
            f"inline(array({upsert_expr}, {delete_expr}))",
        )
        .filter("op IS NOT NULL AND month IS NOT NULL AND previous IS NOT NULL")
        .selectExpr(
            "month AS snapshot_month",
            "port_no",
            "previous AS previous_month",
            "op",
            "changed AS changed_columns",
            "port_name",
        )
    )


def build_port_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per port and run of consecutive unchanged snapshots."""
    port_window = Window.partitionBy("port_no").orderBy("month_no")
    valid_from = F.max(expr("IF(earlier <=> listed, NULL, snapshot_month)")).over(
        port_window
    )
    return (
        _build_timeline(snapshots)
        .withColumn("valid_from", valid_from)
        .groupBy("port_no", "valid_from")
        .agg(
            expr("max_by(next_month, month_no) AS valid_to"),
            expr("count(*) AS months"),
            expr("min_by(listed, month_no) AS listed"),
        )
        .selectExpr(
            "valid_from",
            "valid_to",
            "months",
            "port_no",
            *unpack_struct("listed", FEATURES),
        )
    )


def index_as_of(snapshots: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the port index as of each day, using the latest snapshot on or before that day."""
    months = list_snapshot_months(snapshots)
    days_by_month: dict[date, list[date]] = {}
    for day in sorted(set(days)):
        if eligible_months := [month for month in months if month <= day]:
            days_by_month.setdefault(eligible_months[-1], []).append(day)
    when_clauses = "".join(
        f"WHEN snapshot_month = {date_literal(month)} THEN {_date_array(as_of_days)} "
        for month, as_of_days in days_by_month.items()
    )
    as_of_expr = f"CASE {when_clauses}END" if days_by_month else _date_array([])
    effective_snapshots = snapshots.filter(
        col("snapshot_month").isin(list(days_by_month))
    )
    return deduplicate_listings(effective_snapshots).selectExpr(
        f"explode({as_of_expr}) AS as_of", "snapshot_month", *PORT_SCHEMA.names
    )


def snapshot_quality(snapshots: DataFrame) -> DataFrame:
    """Compute data quality metrics for every calendar month from the first snapshot to the last."""
    port_counts = snapshots.groupBy(
        expr("trunc(snapshot_month, 'month') AS month"), "port_no"
    ).agg(
        expr("count(*) AS rows"),
        expr(f"count_if({has_valid_location()} IS NOT TRUE) AS unlocated"),
    )
    metrics = {
        "row_count": "sum(rows)",
        "port_count": "count(port_no)",
        "null_port_rows": "sum(IF(port_no IS NULL, rows, 0))",
        "repeated_ports": "count_if(port_no IS NOT NULL AND rows > 1)",
        "unlocated_rows": "sum(unlocated)",
    }
    monthly_metrics = port_counts.groupBy("month").agg(
        *(expr(sql).alias(name) for name, sql in metrics.items())
    )
    calendar = monthly_metrics.agg(
        expr("min(month) AS first_month"),
        expr("max(month) AS last_month"),
        expr(
            f"map_from_entries(collect_list(struct(month, {pack_struct(metrics)}))) AS stored"
        ),
    ).selectExpr(
        "*",
        "explode(sequence(first_month, last_month, INTERVAL 1 MONTH)) AS snapshot_month",
    )

    def lookup_metric(name: str, month: str = "snapshot_month") -> str:
        return f"coalesce(try_element_at(stored, {month}).{name}, 0)"

    row_delta = f"{lookup_metric('row_count')} - {lookup_metric('row_count', 'add_months(snapshot_month, -1)')}"
    return calendar.selectExpr(
        "snapshot_month",
        *(f"{lookup_metric(name)} AS {name}" for name in metrics),
        f"IF(snapshot_month > first_month, {row_delta}, NULL) AS row_change",
    )
