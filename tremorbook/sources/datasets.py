"""Readers that load the input tables of a data directory with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tremorbook import schemas

TABLE_SCHEMAS = {
    "earthquakes": schemas.EARTHQUAKE_SCHEMA,
    "feed_frames": schemas.FRAME_SCHEMA,
    "topic_records": schemas.TOPIC_RECORD_SCHEMA,
    "row_changes": schemas.CHANGELOG_SCHEMA,
    "quake_edits": schemas.STATEMENT_SCHEMA,
    "port_downloads": schemas.PORT_DOWNLOAD_SCHEMA,
    "port_lines": schemas.PORT_LINE_SCHEMA,
    "port_snapshots": schemas.PORT_SNAPSHOT_SCHEMA,
    "ports": schemas.WATCHED_PORT_SCHEMA,
}

PARSE_PARTITIONS_CONF = "spark.tremorbook.parse.partitions"


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition raw JSON rows to the partition count in ``PARSE_PARTITIONS_CONF``, if set.

    The shuffle is only worthwhile when the input has fewer row groups than there are cores.
    """
    num_partitions = df.sparkSession.conf.get(PARSE_PARTITIONS_CONF, None)
    return df.repartition(int(num_partitions), df.columns[0]) if num_partitions else df


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return repartition_for_parsing(read_table(spark, data_dir, table_name))
