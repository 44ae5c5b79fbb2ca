"""Small helpers for composing Spark SQL expressions."""

import math
from collections.abc import Iterable, Mapping


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` for use in ``body``.

    Spark 4.1 cannot pass an expression to a Python UDF if it contains a lambda that captures a variable from an
    enclosing lambda. The ``ST_*`` functions must support arbitrary nesting, so each of their lambdas, including
    this one, references only its own variables and receives other values through a struct or ``zip_with``.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def string(value: str) -> str:
    """Build a string literal, hex-encoded to prevent SQL injection."""
    return f"CAST(X'{value.encode('utf-8', 'surrogatepass').hex()}' AS STRING)"


def double(value: float) -> str:
    """Build a double literal that round-trips exactly."""
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def doubles(values: Iterable[float]) -> str:
    return f"CAST(array({', '.join(map(double, values))}) AS ARRAY<DOUBLE>)"


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def all_of(*conditions: str) -> str:
    """Combine the conditions with AND; true if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def lookup(key: str, mapping: Mapping[str, object]) -> str:
    """Look up ``key`` in a map literal of simple strings and numbers; null if the key is missing."""
    entries = ", ".join(f"{map_key!r}, {value!r}" for map_key, value in mapping.items())
    return f"try_element_at(map({entries}), {key})"


def apply_replacements(text: str, replacements: Mapping[str, str]) -> str:
    """Apply regex replacements in order. Patterns and replacements must not contain single quotes."""
    for pattern, replacement in replacements.items():
        text = f"regexp_replace({text}, r'{pattern}', r'{replacement}')"
    return text
