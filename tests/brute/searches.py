"""Reference implementation of search request validation and row-by-row evaluation."""

import operator
import re
from decimal import Decimal
from types import SimpleNamespace

from featurequery.jobs.tables import column_types
from tests.brute.formats import (
    JsonNumber,
    parse_geometry,
    read_instant,
    read_object,
    require,
)
from tests.brute.geometry import Shape, intersects

COMPARISON_OPERATORS = {
    "=": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
LITERAL_TYPES = {
    "string": str,
    "timestamp": str,
    "boolean": bool,
    "int": JsonNumber,
    "bigint": JsonNumber,
    "double": JsonNumber,
}


def parse_request(body):
    """Parse a request into ``status`` and ``op``, plus ``collection``, row predicate ``test`` and ``shape`` if valid."""
    request = read_object(body)
    result = SimpleNamespace(status="not_object", op=None, test=None, shape=None)
    try:
        require(request is not None)
        result.status = "bad_limit"
        require(
            isinstance(request.get("limit"), JsonNumber)
            and re.fullmatch(r"[1-9]\d*", request["limit"].text)
        )
        result.status = "bad_collection"
        require(
            request.get("collections")
            in (["boundaries"], ["roads"], ["places"], ["observations"])
        )
        result.status, result.op, [result.collection] = (
            "unknown_op",
            unknown_op(request.get("filter")),
            request["collections"],
        )
        require(result.op is None)
        result.status = "bad_filter"
        if request.get("filter") is not None:
            result.test = compile_predicate(
                request["filter"], column_types(result.collection)
            )
        result.status = "bad_geometry"
        if request.get("intersects") is not None:
            result.shape = Shape(parse_geometry(request["intersects"]))
        result.status = "ok"
    except ValueError:
        pass
    return result


def matches_request(request, row):
    return (request.test is None or request.test(row)) and (
        request.shape is None or intersects(request.shape, row.shape)
    )


def unknown_op(node):
    if (
        not isinstance(node, dict)
        or not isinstance(node.get("op"), str)
        or node["op"] in (*COMPARISON_OPERATORS, "in", "like", "isNull")
    ):
        return None
    if node["op"] not in ("and", "or", "not"):
        return node["op"]
    children = node["args"] if isinstance(node.get("args"), list) else []
    return next((op for op in map(unknown_op, children) if op is not None), None)


def sql_or(operands):
    return True if True in operands else None if None in operands else False


def sql_not(operand):
    return None if operand is None else not operand


def parse_literal(value, spark_type):
    if value is None:
        return None
    require(isinstance(value, LITERAL_TYPES[spark_type]))
    if spark_type == "timestamp":
        require(read_instant(value))
        return read_instant(value)
    return (
        value
        if not isinstance(value, JsonNumber)
        else value.value if spark_type == "double" else Decimal(value.text)
    )


def matches(value, pattern):
    wildcards = {"%": ".*", "_": "."}
    regex = "".join(
        wildcards.get(token, re.escape(token[-1]))
        for token in re.findall(r"(?s)\\.|.", pattern)
    )
    return re.fullmatch(regex, value, re.DOTALL) is not None


def compile_predicate(node, types):
    require(
        isinstance(node, dict)
        and isinstance(node.get("op"), str)
        and isinstance(node.get("args"), list)
    )
    op, args = node["op"], node["args"]
    require(
        len(args) >= 2
        if op in ("and", "or")
        else len(args) == (1 if op in ("not", "isNull") else 2)
    )
    if op in ("and", "or", "not"):
        predicates = [compile_predicate(child, types) for child in args]
        if op == "and":
            return lambda row: sql_not(
                sql_or([sql_not(predicate(row)) for predicate in predicates])
            )
        return lambda row: (
            sql_or([predicate(row) for predicate in predicates])
            if op == "or"
            else sql_not(predicates[0](row))
        )
    require(isinstance(args[0], dict) and args[0].get("property") in list(types))
    column = args[0]["property"]
    if op == "isNull":
        return lambda row: getattr(row, column) is None
    require(
        (op == "in") == isinstance(args[1], list)
        and (op != "like" or types[column] == "string")
    )
    literals = [
        parse_literal(value, types[column])
        for value in (args[1] if op == "in" else args[1:])
    ]
    compare = matches if op == "like" else COMPARISON_OPERATORS.get(op, operator.eq)

    def evaluate(row):
        row_value = getattr(row, column)
        return (
            None
            if row_value is None
            else sql_or(
                [
                    None if value is None else compare(row_value, value)
                    for value in literals
                ]
            )
        )

    return evaluate
