"""Helpers for building SQL fragments."""

from collections.abc import Iterable, Mapping
from datetime import date


def literal(value: str | int | float | date | None) -> str:
    """Render a Python value as a SQL literal. Strings are safely escaped, including `${...}` variable syntax."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{value}')"
    return str(value)


def array_literal(values: Iterable) -> str:
    """Render Python values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Iterable) -> str:
    """Build an IN predicate from Python `values`, or `false` if there are none."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def struct_of(expressions: Iterable[str]) -> str:
    """Build a struct from expressions. Structs compare field by field, so they also serve as sort keys."""
    return f"struct({', '.join(expressions)})"


def named_struct(**fields: str) -> str:
    """Build a struct with named fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def case_when(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def map_values(expression: str, mapping: Mapping, otherwise: str | None = None) -> str:
    """Build a CASE expression that looks up a value in a small Python mapping."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {expression} {branches} ELSE {literal(otherwise)} END"


def regex_full_match(text: str, pattern: str) -> str:
    """Check whether the regex matches all of `text`, including any trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"
