"""Verify exactly-once delivery of frames and changes from the stored data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tremorbook.schemas import PRIMARY_KEY, VALUE_COLUMNS

_OP = "from_json(string(value), 'op string').op AS op"
_COUNTED_OPS = {"snapshots": "r", "creates": "c", "updates": "u", "deletes": "d"}


def trace_frame_deliveries(
    audit: DataFrame, records: DataFrame, table: DataFrame
) -> DataFrame:
    """Trace each audited frame to the topic and the table.

    ``op`` is the operation of the resulting change, if any. ``records`` counts the records
    published for the frame, exposing losses and duplicates: expect two for a delete and one for
    any other change. The last three columns give the current state of the frame's key.
    """
    published = (
        records.filter("step > 0")
        .selectExpr("position AS seq", _OP)
        .groupBy("seq")
        .agg(F.max("op").alias("op"), count("*").alias("records"))
    )
    live_rows = table.selectExpr(PRIMARY_KEY, "true AS found", "mag", "received_at")
    traced = audit.select("seq", "outcome", PRIMARY_KEY).join(published, "seq", "left")
    # Join on the primary key last so that adaptive query execution can split skewed partitions.
    return traced.join(live_rows, PRIMARY_KEY, "left").selectExpr(
        "seq",
        "outcome",
        PRIMARY_KEY,
        "op",
        "coalesce(records, 0) AS records",
        "found IS NOT NULL AS is_live",
        "mag AS final_mag",
        "received_at AS final_received_at",
    )


def trace_key_deliveries(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Count each key's topic records by type and join them to the key's replica row."""
    key_sql = (
        f"from_json(string(key), '{PRIMARY_KEY} string').{PRIMARY_KEY} AS {PRIMARY_KEY}"
    )
    counts = (
        records.selectExpr(key_sql, _OP, "value IS NULL AS is_tombstone")
        .groupBy(PRIMARY_KEY)
        .agg(
            *(
                count_if(col("op") == op).alias(name)
                for name, op in _COUNTED_OPS.items()
            ),
            count_if("is_tombstone").alias("tombstones"),
        )
    )
    live_rows = replica.selectExpr(PRIMARY_KEY, "true AS found", *VALUE_COLUMNS)
    return counts.join(live_rows, PRIMARY_KEY, "left").selectExpr(
        *counts.columns, "found IS NOT NULL AS is_live", *VALUE_COLUMNS
    )
