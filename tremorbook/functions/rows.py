"""SQL helpers for quoting identifiers and for building, unpacking and comparing structs."""

from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def pack_struct(columns: Iterable[str]) -> str:
    """Pack the given columns into a struct."""
    return f"struct({', '.join(map(quoted, columns))})"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {expr}' for name, expr in fields.items())})"


def struct_type(fields: Mapping[str, str]) -> str:
    """Build a struct DDL string from a mapping of field names to types."""
    return f"struct<{', '.join(f'{quoted(name)}: {data_type}' for name, data_type in fields.items())}>"


def unpack_struct(struct: str, columns: Iterable[str]) -> list[str]:
    """Select the given struct fields as top-level columns."""
    return [f"{struct}.{quoted(name)} AS {quoted(name)}" for name in columns]


def null_unless(condition: str, columns: Iterable[str]) -> list[str]:
    """Select the given columns, set to null unless the condition is true."""
    return [
        f"IF({condition}, {quoted(name)}, NULL) AS {quoted(name)}" for name in columns
    ]


def differing_columns(old: str, new: str, columns: Iterable[str]) -> str:
    """List the fields that differ between two structs. Null equals null and NaN equals NaN."""
    changed_names = (
        f"IF({old}.{quoted(name)} <=> {new}.{quoted(name)}, NULL, {literal(name)})"
        for name in columns
    )
    return f"array_compact(array({', '.join(changed_names)}))"


def let(bindings: Mapping[str, str], body: str) -> str:
    """Evaluate ``body`` with named bindings, each computed once and visible to later bindings.

    Spark skips codegen for the body, which suits a long expression that few rows reach. Inlined, it
    would make the stage's generated method too large to JIT-compile and slow down every row.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def with_pushdown_barrier(struct: str) -> str:
    """Expand a struct into columns while blocking predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    re-parse a JSON document for every reference. It does not push filters on a generator's output.
    """
    return f"inline(array({struct}))"
