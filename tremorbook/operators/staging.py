"""Add derived columns that depend on one another."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def add_columns_in_stages(df: DataFrame, *stages: Mapping[str, str]) -> DataFrame:
    """Add columns from SQL expressions in stages. Each stage can reference earlier stages' columns.

    Catalyst keeps an expensive column in its own projection if later stages use it more than once.
    """
    for stage in stages:
        df = df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in stage.items()))
    return df
