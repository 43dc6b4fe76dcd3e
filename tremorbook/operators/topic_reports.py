"""Compaction and health reports for landed CDC topics."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tremorbook.functions import json_values as js
from tremorbook.functions.rows import literal
from tremorbook.operators import envelopes
from tremorbook.operators.envelopes import RECORD_ID
from tremorbook.operators.ordering import latest_per_key
from tremorbook.schemas import EARTHQUAKE_SCHEMA, PRIMARY_KEY

# With 2**14 registers the standard error of a distinct count is 0.8%.
_HLL_LG_CONFIG_K = 14

# A KLL sketch of this size has a rank error under 0.1%. Unlike percentile_approx it preserves
# integers exactly, so it returns only observed lag values.
_QUANTILE_SKETCH_SIZE = 4096

# Partial sketches are merged in this many groups first, so that no task receives all of them.
_SKETCH_MERGE_PARTITIONS = 64

# Tracking this factor / min_share items keeps the frequent-items error under min_share / 4.
_SKETCH_CAPACITY_FACTOR = 16


def compact(records: DataFrame) -> DataFrame:
    """Keep the latest record for each key, unless it is a tombstone. Values are not parsed."""
    keyed_records = records.filter("key IS NOT NULL")
    latest_records = latest_per_key(
        keyed_records, ["topic", "partition_no", "key"], ["log_offset"]
    )
    return latest_records.filter("value IS NOT NULL")


def summarize_partition_health(records: DataFrame) -> DataFrame:
    """Count each topic partition's records by kind, including duplicate and wrapped records."""
    classified = envelopes.classify_envelopes(envelopes.parse_envelopes(records))
    record_counts = classified.groupBy(
        "topic", *RECORD_ID, "kind", "wrapped", expr("key IS NULL AS null_key")
    ).count()
    metrics = (
        "sum(count) AS landed_rows",
        "count(*) AS records",
        "min(log_offset) AS first_offset",
        "max(log_offset) AS last_offset",
        "count_if(null_key) AS null_keys",
        "count_if(kind = 'change') AS changes",
        "count_if(kind = 'tombstone') AS tombstones",
        "count_if(kind = 'unreadable') AS unreadable",
        "count_if(kind = 'incomplete') AS incomplete",
        "count_if(kind = 'change' AND wrapped) AS wrapped",
    )
    return record_counts.groupBy("topic", "partition_no").agg(*map(expr, metrics))


def detect_schema_drift(
    records: DataFrame, schema: StructType = EARTHQUAKE_SCHEMA, key: str = PRIMARY_KEY
) -> DataFrame:
    """Report unknown, absent and mistyped fields in one topic's after images, given ``schema``."""

    def tag_fields(fields: str, problem: str) -> str:
        return f"transform({fields}, field -> struct(field, '{problem}' AS problem))"

    expected_fields = f"array({', '.join(map(literal, schema.names))})"
    type_checks = " ".join(
        f"WHEN {literal(field.name)} THEN NOT "
        + js.is_kind(
            "sent", js.NULL, *js.KINDS_BY_TYPE[envelopes.wire_type(field.dataType)]
        )
        for field in schema
    )
    mistyped_fields = f"map_filter(after_as_sent, (name, sent) -> CASE name {type_checks} ELSE false END)"
    drift_exprs = (
        tag_fields(
            f"array_except(map_keys(after_as_sent), {expected_fields})", "unknown"
        ),
        tag_fields(
            f"array_except({expected_fields}, map_keys(after_as_sent))", "absent"
        ),
        tag_fields(f"map_keys({mistyped_fields})", "mistyped"),
    )
    # Classifying records needs only the key, so no other column is converted.
    parsed = envelopes.parse_envelopes(
        records, StructType([schema[key]]), key, as_sent=True
    )
    violations = (
        envelopes.classify_envelopes(parsed, key)
        .filter("op != 'd'")
        .selectExpr(
            *RECORD_ID, "logged_at", f"inline(concat({', '.join(drift_exprs)}))"
        )
    )
    # Deduplicate after filtering to violations, so that valid records are never shuffled.
    return (
        violations.dropDuplicates([*RECORD_ID, "field"])
        .groupBy("field", "problem")
        .agg(
            expr("count(*) AS records"),
            expr("min(logged_at) AS first_logged_at"),
            expr("max(logged_at) AS last_logged_at"),
        )
    )


def compute_capture_lag(records: DataFrame) -> DataFrame:
    """Compute approximate daily percentiles of commit-to-capture lag for one topic."""
    lag_expr = "try_subtract(envelope.ts_ms, envelope.source.ts_ms)"
    lags = (
        envelopes.classify_envelopes(envelopes.parse_envelopes(records))
        .filter("op != 'r'")
        .selectExpr(*RECORD_ID, "date(logged_at) AS log_date", f"{lag_expr} AS lag")
        .filter("lag IS NOT NULL")
    )
    daily_sketches = (
        envelopes.deduplicate_records(lags)
        .groupBy("log_date")
        .agg(
            expr("count(*) AS changes"),
            expr(f"kll_sketch_agg_bigint(lag, {_QUANTILE_SKETCH_SIZE}) AS sketch"),
            expr("max(lag) AS max_ms"),
        )
    )
    percentiles = (
        f"kll_sketch_get_quantile_bigint(sketch, {percent / 100}D) AS p{percent}_ms"
        for percent in (50, 95, 99)
    )
    return daily_sketches.selectExpr("log_date", "changes", *percentiles, "max_ms")


def estimate_distinct_keys(records: DataFrame) -> DataFrame:
    """Estimate each topic's distinct keys by day, by month and overall.

    Each day is aggregated into one HyperLogLog sketch, and longer periods are unions of those.
    """
    # Hash the key because the sketch ignores empty values.
    daily_sketches = (
        records.filter("key IS NOT NULL")
        .groupBy("topic", expr("date(logged_at) AS day"))
        .agg(
            expr("count(*) AS records"),
            expr(f"hll_sketch_agg(xxhash64(key), {_HLL_LG_CONFIG_K}) AS keys"),
        )
    )
    periods = "stack(3, 'day', day, 'month', trunc(day, 'month'), 'all', date(NULL))"
    return (
        daily_sketches.selectExpr(
            "topic", f"{periods} AS (grain, period_start)", "records", "keys"
        )
        .groupBy("topic", "grain", "period_start")
        .agg(
            expr("sum(records) AS records"),
            expr("hll_sketch_estimate(hll_union_agg(keys)) AS approx_keys"),
        )
    )


def find_hot_keys(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find keys in at least ``min_share`` of a topic's rows. Keys down to half that may also appear.

    A frequent-items sketch finds them in one pass without shuffling by key. Its error has a
    deterministic bound, so no hot key is missed regardless of row order.
    """
    sketch_capacity = math.ceil(_SKETCH_CAPACITY_FACTOR / min_share)
    sketches = (
        records.filter("key IS NOT NULL")
        .selectExpr(
            "topic",
            "hex(key) AS key",
            f"spark_partition_id() % {_SKETCH_MERGE_PARTITIONS} AS merger",
        )
        .groupBy("topic", "merger")
        .agg(
            expr("count(*) AS rows"),
            expr(f"approx_top_k_accumulate(key, {sketch_capacity}) AS sketch"),
        )
        .groupBy("topic")
        .agg(
            expr("sum(rows) AS topic_rows"),
            expr(f"approx_top_k_combine(sketch, {sketch_capacity}) AS sketch"),
        )
    )
    # At most 2 / min_share keys can each account for min_share / 2 of the rows.
    top_keys_expr = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))"
    return (
        sketches.selectExpr("topic", "topic_rows", top_keys_expr)
        .filter(col("count") >= 0.75 * min_share * col("topic_rows"))
        .selectExpr("topic", "unhex(item) AS key", "count AS approx_rows", "topic_rows")
    )


def compute_daily_volume(archive: DataFrame) -> DataFrame:
    """Aggregate an archive's records, tombstones, bytes and offset range per topic and day."""
    metrics = (
        "count(*) AS records",
        "count_if(value IS NULL) AS tombstones",
        "sum(coalesce(octet_length(value), 0)) AS value_bytes",
        "min(log_offset) AS first_offset",
        "max(log_offset) AS last_offset",
    )
    return archive.groupBy("topic", "log_date").agg(*map(expr, metrics))
