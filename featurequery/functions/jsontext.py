"""Strict JSON parsing that preserves the type and original text of every member value.

When reading a member as a string, ``from_json`` cannot distinguish ``"1"`` from ``1`` and turns ``2.50``
into ``2.5``. To avoid this, :func:`tag_scalars` first rewrites string members to ``"|text"`` and number
members to ``"2.50|"``. A member read from tagged text is a *tagged value*, whose first character identifies
its type: ``|`` string, a digit or ``-`` number, ``t`` or ``f`` boolean, ``[`` array, ``{`` object. JSON
null maps to SQL null. Nested arrays and objects keep their tags, so they can be parsed the same way.
"""

from collections.abc import Iterable

from featurequery.functions.sqltext import quote_identifier, let, string

NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
# Each match starts where the previous one ended and skips whole strings, so colons inside strings are ignored.
_SCALAR_PREFIX_PATTERN = (
    rf'\G((?:[^":]++|"{_STRING_BODY_PATTERN}"|:(?!\s*+["\d-]))*+:\s*+)'
)

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'maxStringLen', '2147483647', 'maxNestingDepth', '2147483647', 'columnNameOfCorruptRecord', 'corrupt')"
)


def tag_scalars(text: str) -> str:
    """Tag the string and number members of JSON text with their type. Invalid JSON remains invalid."""
    return f"""regexp_replace({text}, r'{_SCALAR_PREFIX_PATTERN}(?:"({_STRING_BODY_PATTERN})"|({NUMBER_PATTERN}))', '$1"$3|$2"')"""


def untag_scalars(tagged_json: str) -> str:
    """Convert a tagged array or object back to plain JSON."""
    return rf"""regexp_replace({tagged_json}, r'{_SCALAR_PREFIX_PATTERN}(?:"({NUMBER_PATTERN})\|"|(")\|({_STRING_BODY_PATTERN}"))', '$1$2$3$4')"""


def parse(text: str, ddl: str) -> str:
    """Parse exactly one JSON value of the given type; null for any other input.

    ``from_json`` ignores trailing content and returns partial results. Wrapping the text in an
    envelope object makes both cases detectable.
    """
    envelope_schema = string(f"value ARRAY<{ddl}>, closed BOOLEAN, corrupt STRING")
    return let(
        "parsed",
        f"""from_json(concat('{{"value":[', {text}, '],"closed":true}}'), {envelope_schema}, {_STRICT_JSON_OPTIONS})""",
        "IF(parsed.corrupt IS NULL AND parsed.closed AND size(parsed.value) = 1, parsed.value[0], NULL)",
    )


def extract_fields(tagged_json: str, names: Iterable[str]) -> str:
    """Extract the named fields of a tagged object as a struct of tagged values; null if it is not an object.

    Names are case-sensitive. For duplicate keys, the last value is used.
    """
    return parse(
        tagged_json,
        "STRUCT<"
        + ", ".join(f"{quote_identifier(name)}: STRING" for name in names)
        + ">",
    )


def members(tagged_json: str) -> str:
    """Return a tagged object's ``(key, value)`` pairs, keeping the last value per key; null if it is not an object."""
    return let(
        "pairs",
        f"map_entries({parse(tagged_json, 'MAP<STRING, STRING>')})",
        """IF(size(array_distinct(pairs.key)) = size(pairs), pairs,
              filter(pairs, (pair, i) -> NOT array_contains(slice(pairs.key, i + 2, size(pairs)), pair.key)))""",
    )


def is_string(value: str) -> str:
    return f"(startswith({value}, '|') IS TRUE)"


def is_number(value: str) -> str:
    return f"((ascii({value}) <= ascii('9')) IS TRUE)"


def is_boolean(value: str) -> str:
    return f"(({value} IN ('true', 'false')) IS TRUE)"


def is_object(value: str) -> str:
    return f"(startswith({value}, '{{') IS TRUE)"


def string_value(value: str) -> str:
    """Extract the string from a tagged value; null for other JSON types."""
    return f"IF({is_string(value)}, substr({value}, 2), NULL)"


def number_text(value: str) -> str:
    """Extract a number's original text from a tagged value; null for other JSON types."""
    return f"IF({is_number(value)}, substring_index({value}, '|', 1), NULL)"
