"""Declared schemas for all job inputs and outputs.

All timestamps are UTC values stored as TIMESTAMP_NTZ, so no result depends on the session time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BYTES = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_field_types(schema: StructType) -> dict[str, DataType]:
    """Map a schema's field names to their data types, for unpacking into ``build_schema``."""
    return {field.name: field.dataType for field in schema}


EARTHQUAKE_SCHEMA = build_schema(
    unid=TEXT,
    source_id=TEXT,
    source_catalog=TEXT,
    lastupdate=TIMESTAMP,
    time=TIMESTAMP,
    flynn_region=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    depth=DOUBLE,
    evtype=TEXT,
    auth=TEXT,
    mag=DOUBLE,
    magtype=TEXT,
    action=TEXT,
    received_at=TIMESTAMP,
)
PRIMARY_KEY = "unid"
ROW_COLUMNS = tuple(EARTHQUAKE_SCHEMA.names)
VALUE_COLUMNS = tuple(name for name in ROW_COLUMNS if name != PRIMARY_KEY)

# A raw feed message. seq is the arrival order, which alone determines the latest revision.
FRAME_SCHEMA = build_schema(seq=LONG, received_at=TIMESTAMP, frame=TEXT)

# A raw record landed from the broker. A null value is the tombstone that follows a delete.
TOPIC_RECORD_SCHEMA = build_schema(
    log_offset=LONG,
    topic=TEXT,
    partition_no=INT,
    logged_at=TIMESTAMP,
    key=BYTES,
    value=BYTES,
)

# A database changelog entry. old_unid is set for deletes and primary key updates.
CHANGELOG_SCHEMA = build_schema(
    lsn=LONG,
    txid=LONG,
    committed_at=TIMESTAMP,
    schema_name=TEXT,
    table_name=TEXT,
    verb=TEXT,
    old_unid=TEXT,
    new_row=EARTHQUAKE_SCHEMA,
)

# An insert, upsert, update or delete statement issued directly against the earthquake table.
STATEMENT_SCHEMA = build_schema(
    edit_id=LONG,
    issued_at=TIMESTAMP,
    verb=TEXT,
    **{
        field.name: field.dataType
        for field in EARTHQUAKE_SCHEMA
        if field.name != "received_at"
    },
)

PORT_SCHEMA = build_schema(
    port_no=LONG,
    port_name=TEXT,
    country_code=TEXT,
    water_body=TEXT,
    harbor_size=TEXT,
    berths=INT,
    channel_depth_m=DecimalType(4, 1),
    lat=DOUBLE,
    lon=DOUBLE,
    remarks=TEXT,
)

# Maps each port column to its header name in the published CSV file.
PORT_HEADERS = {
    "port_no": "Port Number",
    "port_name": "Port Name",
    "country_code": "Country Code",
    "water_body": "Water Body",
    "harbor_size": "Harbor Size",
    "berths": "Berths",
    "channel_depth_m": "Channel Depth (m)",
    "lat": "Latitude",
    "lon": "Longitude",
    "remarks": "Remarks",
}

PORT_SNAPSHOT_SCHEMA = build_schema(
    row_id=LONG, snapshot_month=DATE, **get_field_types(PORT_SCHEMA)
)
PORT_DOWNLOAD_SCHEMA = build_schema(
    download_id=LONG, run_at=TIMESTAMP, http_status=INT, header=TEXT
)
PORT_LINE_SCHEMA = build_schema(line_id=LONG, download_id=LONG, line=TEXT)
WATCHED_PORT_SCHEMA = build_schema(
    port_no=LONG, port_name=TEXT, country_code=TEXT, lat=DOUBLE, lon=DOUBLE
)

# The earthquake table's name in the database, and its CDC topic.
DB_SCHEMA_NAME = "public"
TABLE_NAME = "earthquakes"
TOPIC_PREFIX = "cdc"
EARTHQUAKE_TOPIC = f"{TOPIC_PREFIX}.{DB_SCHEMA_NAME}.{TABLE_NAME}"
