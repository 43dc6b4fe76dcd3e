"""Row keys for documents, and helpers for joining findings back to document rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, struct, xxhash64

from tremorbook.functions.rows import quoted, pack_struct, unpack_struct

ROW_KEY = "row_key"
PACKED_COLUMN = "document"


def text() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Return a non-null key that distinguishes rows with the same id unless their texts match."""
    return struct(xxhash64("doc_id").alias("of_id"), xxhash64(text()).alias("of_text"))


def assign_fold(num_folds: int) -> Column:
    """Return a document's holdout fold: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def join_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join each document's id with ``findings``, which must have one row per row key."""
    keys = documents.select("doc_id", row_key().alias(ROW_KEY))
    return keys.join(findings, ROW_KEY, "left").drop(ROW_KEY)


def drop_flagged(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop documents whose row key appears in ``findings``."""
    keyed_documents = pack_rows(documents, **{ROW_KEY: row_key()})
    return unpack_rows(
        keyed_documents.join(findings.select(ROW_KEY), ROW_KEY, "left_anti")
    )


def pack_rows(
    documents: DataFrame, keep: Sequence[str] | None = None, **columns: Column
) -> DataFrame:
    """Pack each row into a struct so that working ``columns`` can be added without name clashes."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return documents.select(
        expr(pack_struct(keep or documents.columns)).alias(PACKED_COLUMN),
        *aliased_columns
    )


def unpack_rows(packed: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns packed by ``pack_rows``, followed by ``result_columns``."""
    original_columns = [
        name
        for name in packed.schema[PACKED_COLUMN].dataType.names
        if name.lower() not in result_columns
    ]
    return packed.selectExpr(
        *unpack_struct(PACKED_COLUMN, original_columns), *map(quoted, result_columns)
    )
