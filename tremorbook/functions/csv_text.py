"""SQL expressions for parsing CSV records whose schema is not known in advance.

``from_csv`` needs one schema per call and does not report how many fields a record had, so it can
neither validate the field count nor read downloads with different headers in one pass.
"""

from pyspark.sql.types import DataType, DoubleType, StringType

from tremorbook.functions.json_values import NUMBER_PATTERN

BYTE_ORDER_MARK = "\ufeff"

# A field is quoted only if its first character is a quote. The possessive quantifiers keep
# matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'


def strip_byte_order_mark(text: str) -> str:
    """Remove the leading byte order mark, if present."""
    return f"IF(startswith({text}, '{BYTE_ORDER_MARK}'), substr({text}, 2), {text})"


def has_open_quote(record: str) -> str:
    """Check whether a record ends inside a quoted field."""
    complete_record_pattern = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    return f"""(contains({record}, '"') AND NOT {record} RLIKE r'{complete_record_pattern}')"""


def split_record(record: str) -> str:
    """Split a record into an array of unquoted field strings."""
    raw_fields = (
        rf"regexp_extract_all(concat({record}, ','), r'\G({_FIELD_PATTERN}),', 1)"
    )
    quoted_content = (
        rf"""regexp_extract(field, r'\A"({_QUOTED_CONTENT_PATTERN})"', 1)"""
    )
    unquoted_field = (
        f"""IF(startswith(field, '"'), """
        f"""concat(replace({quoted_content}, '""', '"'), substr(field, length({quoted_content}) + 3)), field)"""
    )
    parsed_fields = f"transform({raw_fields}, field -> {unquoted_field})"
    return f"""IF(contains({record}, '"'), {parsed_fields}, split({record}, ','))"""


def cast_field(text: str, data_type: DataType) -> str:
    """Cast a field to the given type, returning null if it is empty or invalid."""
    if isinstance(data_type, StringType):
        return f"nullif({text}, '')"
    value = f"try_cast({text} AS {data_type.simpleString()})"
    if isinstance(data_type, DoubleType):
        # Validate the format, as the cast also accepts Java literals such as 12f and 0x1p3.
        is_non_finite = f"lower(trim({text})) RLIKE r'\\A[+-]?(?:nan|inf|infinity)\\z'"
        return f"IF(trim({text}) RLIKE r'{NUMBER_PATTERN}' OR {is_non_finite}, {value}, NULL)"
    return value
