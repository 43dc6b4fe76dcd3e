"""SQL expressions for parsing untrusted JSON without failing the job.

Validation depends on information that ``from_json`` discards: whether a member is absent or an
explicit null, and its JSON type. Parsing to VARIANT preserves both. An absent member is then SQL
NULL, and an explicit null is a variant whose kind is ``NULL``.

However, extracting fields from a variant costs about three times as much as ``from_json``, and
most documents are unambiguous. The decoders therefore use ``parse_struct`` as a fast path and fall
back to ``parse_document`` only where it fails or may have lost information.
"""

from tremorbook.functions.rows import literal

# A value's kind is the three-letter prefix of the type name returned by schema_of_variant.
STRING = "STR"
INTEGER = "BIG"
BOOLEAN = "BOO"
NULL = "VOI"
ARRAY = "ARR"
OBJECT = "OBJ"
NUMERIC_KINDS = (INTEGER, "DEC", "DOU")

# INTEGER is a 64-bit integer written without a decimal point or exponent.
KINDS_BY_TYPE = {
    "string": (STRING,),
    "boolean": (BOOLEAN,),
    "bigint": (INTEGER,),
    "double": NUMERIC_KINDS,
}

NUMBER_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

_END_SENTINEL = "end of document"


def parse_struct(text: str, data_type: str) -> str:
    """Parse JSON text as a struct of the given type, for use with ``get_strict_value``."""
    options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
        "'columnNameOfCorruptRecord', 'misfit')"
    )
    schema = literal(f"struct<values: array<{data_type}>, misfit: string>")
    return f"""from_json(concat('{{"values":[', {text}, ',null]}}'), {schema}, {options})"""


def get_strict_value(parsed: str) -> str:
    """Return the parsed struct, or null on any type mismatch or trailing content."""
    is_well_formed = f"{parsed}.misfit IS NULL AND size({parsed}.values) = 2"
    return f"IF({is_well_formed} AND get({parsed}.values, 1) IS NULL, get({parsed}.values, 0), NULL)"


def get_partial_value(parsed: str) -> str:
    """Return the parsed struct, with nulls for members that did not match their type."""
    return f"get({parsed}.values, 0)"


def is_plain_text(text: str) -> str:
    """Check that a string field cannot be a stringified boolean, array or object."""
    return f"(ascii({text}) NOT IN (ascii('['), ascii('{{')) AND {text} NOT IN ('true', 'false'))"


def parse_document(text: str) -> str:
    """Parse JSON text to VARIANT, for use with ``is_object_document`` and ``get_member``.

    Spark stops reading after the first complete value. To detect trailing content, the text is
    wrapped in an array with a sentinel, which is the second element only if nothing trails the value.
    """
    return f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))"""


def is_object_document(document: str) -> str:
    """Check whether the parsed text was a single JSON object with no trailing content."""
    has_sentinel = (
        f"try_variant_get({document}, '$[1]', 'string') <=> '{_END_SENTINEL}'"
    )
    return f"({has_sentinel} AND {get_member(document, '', 'struct<>')} IS NOT NULL)"


def get_member(document: str, path: str, data_type: str = "variant") -> str:
    """Extract the value at a dotted path, or SQL NULL if it is absent or cannot be cast."""
    path_suffix = f".{path}" if path else ""
    return f"try_variant_get({document}, '$[0]{path_suffix}', {literal(data_type)})"


def try_cast_value(value: str, data_type: str) -> str:
    """Cast a variant using Spark's casting rules, returning null on failure."""
    return f"try_variant_get({value}, '$', '{data_type}')"


def _get_kind(value: str) -> str:
    return f"substr(schema_of_variant({value}), 1, 3)"


def is_kind(value: str, *kinds: str) -> str:
    """Check whether a value has one of the given kinds; null if it is absent."""
    return f"{_get_kind(value)} IN ({', '.join(map(literal, kinds))})"


def json_type_name(value: str) -> str:
    """Return the name of a value's JSON type, or 'absent'."""
    type_names = {
        STRING: "string",
        BOOLEAN: "boolean",
        NULL: "null",
        ARRAY: "array",
        OBJECT: "object",
    }
    cases = " ".join(
        f"WHEN '{kind}' THEN '{name}'" for kind, name in type_names.items()
    )
    return f"IF({value} IS NULL, 'absent', CASE {_get_kind(value)} {cases} ELSE 'number' END)"


def is_blank(value: str) -> str:
    """Check whether a value is absent, null, false, zero or empty."""
    falsy_values = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")
    return (
        f"coalesce(to_json({value}) IN ({', '.join(map(literal, falsy_values))}), true)"
    )


def is_numeric_string(value: str) -> str:
    """Check whether a value is a string representing a decimal number."""
    return f"({is_kind(value, STRING)} AND {try_cast_value(value, 'string')} RLIKE r'{NUMBER_PATTERN}')"


def as_type(value: str, data_type: str, allow_non_finite: bool = False) -> str:
    """Cast a value to string, boolean, bigint or double; null if its kind does not match.

    Numbers are also accepted as strings. JSON has no literal for NaN or infinity, so producers
    write them as strings; set ``allow_non_finite`` to accept those as doubles.
    """
    is_compatible = is_kind(
        value,
        *KINDS_BY_TYPE[data_type],
        *(NUMERIC_KINDS if data_type == "string" else ()),
    )
    if allow_non_finite and data_type == "double":
        is_compatible += (
            f" OR {try_cast_value(value, 'string')} IN ('NaN', 'Infinity', '-Infinity')"
        )
    return f"IF({is_compatible}, {try_cast_value(value, data_type)}, NULL)"
