"""Type coercion for loosely typed JSON properties.

A value is kept only if its JSON type is compatible with the declared type; numeric strings, for example,
are not converted. Incompatible values become null instead of failing the job. Inputs are tagged
values (see :mod:`featurequery.functions.jsontext`).
"""

from featurequery.functions import datetimes, jsontext


def _to_string(value: str) -> str:
    return f"coalesce({jsontext.string_value(value)}, {jsontext.number_text(value)})"


def _to_double(value: str) -> str:
    return f"double({jsontext.number_text(value)})"


def _round_half_up(value: str) -> str:
    # Ties round toward +inf, so -2.5 becomes -2. Doubling is exact; adding 0.5 would round 0.49999999999999994 to 1.
    return f"shiftright(try_add(floor(2 * {_to_double(value)}), 1), 1)"


def _to_int(value: str) -> str:
    return f"try_cast({_round_half_up(value)} AS INT)"


def _to_bigint(value: str) -> str:
    # Cast integers directly from text, since converting through a double would lose precision.
    rounded = f"IF(abs({_to_double(value)}) < 4e18D, {_round_half_up(value)}, NULL)"
    return f"coalesce(try_cast({jsontext.number_text(value)} AS BIGINT), {rounded})"


def _to_boolean(value: str) -> str:
    return f"IF({jsontext.is_boolean(value)}, {value} = 'true', NULL)"


def _to_timestamp(value: str) -> str:
    return datetimes.parse_timestamp(jsontext.string_value(value))


_CONVERSIONS = {
    "string": _to_string,
    "int": _to_int,
    "bigint": _to_bigint,
    "double": _to_double,
    "boolean": _to_boolean,
    "timestamp": _to_timestamp,
}
_JSON_TYPE_CHECKS = {
    "string": (jsontext.is_string, jsontext.is_number),
    "int": (jsontext.is_number,),
    "bigint": (jsontext.is_number,),
    "double": (jsontext.is_number,),
    "boolean": (jsontext.is_boolean,),
    "timestamp": (jsontext.is_string,),
}


def coerce(value: str, spark_type: str) -> str:
    """Convert the value to a string, int, bigint, double, boolean or timestamp; null if it cannot be converted."""
    return _CONVERSIONS[spark_type](value)


def outcome(value: str, spark_type: str) -> str:
    """Classify the result of :func:`coerce` as ``null``, ``wrong_kind``, ``bad_value`` or ``ok``."""
    is_compatible = " OR ".join(
        type_check(value) for type_check in _JSON_TYPE_CHECKS[spark_type]
    )
    return f"""CASE WHEN {value} IS NULL THEN 'null'
                    WHEN NOT ({is_compatible}) THEN 'wrong_kind'
                    WHEN {coerce(value, spark_type)} IS NULL THEN 'bad_value'
                    ELSE 'ok' END"""
