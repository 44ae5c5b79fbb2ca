"""Translate CQL2-JSON filters to Spark SQL predicates with three-valued logic.

The predicates are simple column-to-literal comparisons, so Spark pushes them down to the scan.
Filters can be nested to any depth; the generated SQL stays shallow enough for Spark to plan.
"""

import json
import math
import re
import reprlib
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from itertools import batched
from typing import Any, NamedTuple

from featurequery.functions import datetimes
from featurequery.functions.sqltext import double, quote_identifier, string

LOGICAL_OPERATORS = ("and", "or", "not")
COMPARISON_OPERATORS = ("=", "<", "<=", ">", ">=")
OPERATORS = (*LOGICAL_OPERATORS, *COMPARISON_OPERATORS, "isNull", "in", "like")

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
# Maximum conditions per parenthesized group, and maximum AND/OR nesting depth before rewriting to CASE for Spark.
_WIDEST, _DEEPEST = 32, 24


class FilterError(ValueError):
    """Raised when a filter has invalid arguments, an unknown property or a literal of the wrong type."""


class UnknownOperatorError(FilterError):
    """Raised when a filter uses an unsupported operator, rather than treating it as true or false."""

    def __init__(self, op: str):
        super().__init__(f"unknown operator {op!r}")
        self.op = op


class ValidationResult(NamedTuple):
    status: str
    op: str | None = None
    collection: str | None = None
    condition: str | None = None


@dataclass(eq=False)
class _Junction:
    """An n-ary AND or OR node. Its parts are SQL predicates and junctions with the opposite operator."""

    op: str
    parts: list["str | _Junction"] = field(default_factory=list)
    n_tests: int = 0
    depth: int = 0

    @property
    def nested(self) -> list["_Junction"]:
        return [part for part in self.parts if isinstance(part, _Junction)]


def parse_json(text: str) -> Any:
    """Parse strict JSON of any depth with exact numbers. Raises ``ValueError`` or ``ArithmeticError`` if invalid."""
    decoder = json.JSONDecoder(
        parse_float=Decimal, parse_constant=_reject_json_constant
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        # Fall back to the pure-Python scanner, which is not limited by the C stack.
        decoder.scan_once, original_limit = (
            json.scanner.py_make_scanner(decoder),
            sys.getrecursionlimit(),
        )
        sys.setrecursionlimit(original_limit + 2 * len(text))
        try:
            return decoder.decode(text)
        finally:
            sys.setrecursionlimit(original_limit)


def validate_request(
    body: str | None, collections: Mapping[str, Mapping[str, str]]
) -> ValidationResult:
    """Validate a search request's page size, collection and filter, in that order."""
    try:
        request = parse_json(body or "")
    except (ValueError, ArithmeticError):
        request = None
    if not isinstance(request, dict):
        return ValidationResult("not_object")
    if type(request.get("limit")) is not int or request["limit"] < 1:
        return ValidationResult("bad_limit")
    if request.get("collections") not in [[name] for name in collections]:
        return ValidationResult("bad_collection")
    [collection], cql_filter = request["collections"], request.get("filter")
    try:
        return ValidationResult(
            "ok",
            None,
            collection,
            None if cql_filter is None else to_sql(cql_filter, collections[collection]),
        )
    except UnknownOperatorError as error:
        return ValidationResult("unknown_op", error.op)
    except FilterError:
        return ValidationResult("bad_filter")


def to_sql(
    cql_filter: Any,
    column_types: Mapping[str, str],
    column_mapping: Mapping[str, str] | None = None,
) -> str:
    """Translate a filter to a SQL predicate for the given column types, such as ``dict(df.dtypes)``.

    ``column_mapping`` maps property names to column names where they differ.
    """
    for op in _iter_operators(cql_filter):
        if op not in OPERATORS:
            raise UnknownOperatorError(op)
    root = _normalize_filter(cql_filter, column_types, column_mapping or {})
    if root.depth <= _DEEPEST:
        return _to_nested_sql(root)
    return f"(CASE WHEN {_to_case_sql(root, 'IS TRUE')} THEN true WHEN NOT {_to_case_sql(root, 'IS NOT FALSE')} THEN false END)"


def like(column: str, pattern: str) -> str:
    """Build a whole-value LIKE: ``%`` matches any sequence, ``_`` one code point, and a backslash escapes the next."""
    tokens = re.findall(r"\\?.", pattern, re.DOTALL)
    if "\\" in tokens:
        raise FilterError("a pattern ends in a lone backslash")
    # Spark allows a backslash only before the three special characters.
    return f"{column} LIKE {string(''.join(token if token[-1] in '%_\\' else token[-1] for token in tokens))}"


def _reject_json_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


def _iter_operators(cql_filter: Any) -> Iterator[str]:
    stack = [cql_filter]
    while stack:
        node = stack.pop()
        if isinstance(node, dict) and isinstance(node.get("op"), str):
            yield node["op"]
            if node["op"] in LOGICAL_OPERATORS and isinstance(node.get("args"), list):
                stack += reversed(node["args"])


def _normalize_filter(
    cql_filter: Any, column_types: Mapping[str, str], column_mapping: Mapping[str, str]
) -> _Junction:
    """Push NOT down to the leaves (De Morgan's laws also hold with nulls) and flatten chains of the same operator."""
    junctions = [_Junction("AND")]
    stack = [(cql_filter, False, junctions[0])]
    while stack:
        node, negated, parent = stack.pop()
        match node:
            case {"op": "and" | "or" as name, "args": [_, _, *_] as children}:
                op = "AND" if (name == "and") != negated else "OR"
                if op != parent.op:
                    junctions.append(_Junction(op))
                    parent.parts.append(junctions[-1])
                    parent = junctions[-1]
                stack += [(child, negated, parent) for child in reversed(children)]
            case {"op": "not", "args": [child]}:
                stack.append((child, not negated, parent))
            case {"op": str(op), "args": [{"property": str(name)}, *operands]}:
                if name not in column_types:
                    raise FilterError(f"unknown property {name!r}")
                predicate = f"({_build_predicate(op, quote_identifier(column_mapping.get(name, name)), column_types[name], operands)})"
                parent.parts.append(f"(NOT {predicate})" if negated else predicate)
            case _:
                raise FilterError(
                    "a filter needs an operator and the arguments that go with it"
                )
    for junction in reversed(junctions):
        junction.n_tests = len(junction.parts) + sum(
            part.n_tests - 1 for part in junction.nested
        )
        junction.depth = 1 + max((part.depth for part in junction.nested), default=0)
    return junctions[0]


def _to_nested_sql(node: str | _Junction) -> str:
    return (
        node
        if isinstance(node, str)
        else _join_conditions(node.op, [_to_nested_sql(child) for child in node.parts])
    )


def _to_case_sql(node: str | _Junction, truth_test: str) -> str:
    """Apply a ``truth_test`` that distributes over AND and OR, such as ``IS TRUE``. The result is never null.

    The path through the largest subtrees becomes one flat CASE, with sibling subtrees as short-circuit branches.
    Each sibling is at most half the size of its parent, so nesting depth is logarithmic in the filter size.
    """
    if isinstance(node, str):
        return f"({node} {truth_test})"
    when_clauses = []
    while node.nested:
        largest_child = max(node.nested, key=lambda junction: junction.n_tests)
        if siblings := [
            _to_case_sql(child, truth_test)
            for child in node.parts
            if child is not largest_child
        ]:
            condition = _join_conditions(node.op, siblings)
            when_clauses.append(
                f"WHEN {condition} THEN true"
                if node.op == "OR"
                else f"WHEN NOT {condition} THEN false"
            )
        node = largest_child
    innermost = _join_conditions(
        node.op, [_to_case_sql(predicate, truth_test) for predicate in node.parts]
    )
    return (
        f"(CASE {' '.join(when_clauses)} ELSE {innermost} END)"
        if when_clauses
        else innermost
    )


def _join_conditions(op: str, conditions: list[str]) -> str:
    while len(conditions) > 1:
        conditions = [
            "(" + f" {op} ".join(group) + ")" for group in batched(conditions, _WIDEST)
        ]
    return conditions[0]


def _build_predicate(op: str, column: str, spark_type: str, operands: list) -> str:
    match op, operands:
        case "isNull", []:
            return f"{column} IS NULL"
        case "in", [[]]:
            return f"{column} IS NULL AND NULL"
        case "in", [list(values)]:
            return f"{column} IN ({', '.join(_to_sql_literal(value, spark_type) for value in values)})"
        case "like", [None] if spark_type == "string":
            return "CAST(NULL AS BOOLEAN)"
        case "like", [str(pattern)] if spark_type == "string":
            return like(column, pattern)
        case _, [value] if op in COMPARISON_OPERATORS:
            return f"{column} {op} {_to_sql_literal(value, spark_type)}"
    raise FilterError(f"wrong arguments for {op!r}")


def _to_sql_literal(value: Any, spark_type: str) -> str:
    is_number = isinstance(value, int | float | Decimal) and not isinstance(value, bool)
    if value is None:
        return "NULL"
    if is_number and spark_type in _INTEGER_TYPES:
        return _integer_comparison_literal(Decimal(value))
    if is_number and spark_type in ("float", "double"):
        return double(float(Decimal(value)))
    if isinstance(value, bool) and spark_type == "boolean":
        return str(value).lower()
    if isinstance(value, str) and spark_type == "string":
        return string(value)
    if isinstance(value, str) and spark_type == "timestamp":
        try:
            return datetimes.timestamp_literal(value)
        except ValueError as error:
            raise FilterError(str(error)) from error
    raise FilterError(
        f"{reprlib.repr(value)} cannot be compared with a column of type {spark_type}"
    )


def _integer_comparison_literal(value: Decimal) -> str:
    """Return a short, exact literal that is equivalent to ``value`` when compared with any 64-bit integer."""
    value = max(min(value, Decimal(2**64)), Decimal(-(2**64)))
    return str(
        math.floor(value) + (0 if value == math.floor(value) else Decimal("0.5"))
    )
