"""Read and write well-known text (WKT) using only built-in functions."""

from collections.abc import Collection

from featurequery.functions import geometry
from featurequery.functions.geometry import (
    ALL_TYPES,
    COLLECTION,
    EMPTY_PARTS,
    PLAIN_NUMBER_PATTERN,
)
from featurequery.functions.sqltext import let, lookup, apply_replacements

_TYPE_NAMES = {name.upper(): name for name in ALL_TYPES}


def _list_pattern(item: str) -> str:
    return rf"\({item}(?:,{item})*+\)"


# Grammar for a single non-collection geometry, matched against the output of _normalize.
_NUMBER_PATTERN = r"[-+]?(?:\d++\.?\d*+|\.\d++)(?:E[-+]?\d++)?"
_POSITION_PATTERN = f"{_NUMBER_PATTERN} {_NUMBER_PATTERN}"
_PATH_PATTERN = _list_pattern(_POSITION_PATTERN)
_NON_COLLECTION_PATTERN = "|".join(
    [
        rf"POINT\({_POSITION_PATTERN}\)",
        "MULTIPOINT"
        + _list_pattern(rf"(?:{_POSITION_PATTERN}|\({_POSITION_PATTERN}\))"),
        "LINESTRING" + _PATH_PATTERN,
        "(?:MULTILINESTRING|POLYGON)" + _list_pattern(_PATH_PATTERN),
        "MULTIPOLYGON" + _list_pattern(_list_pattern(_PATH_PATTERN)),
        "[A-Z]++ EMPTY",
    ]
)

# A stricter grammar that needs no further validation: numbers must be finite and rings must be closed.
_XY_PATTERN = f"{PLAIN_NUMBER_PATTERN} {PLAIN_NUMBER_PATTERN}"
_FINITE_XY_PATTERN = " ".join([rf"{PLAIN_NUMBER_PATTERN}(?:E[-+]?\d\d?)?"] * 2)
_SEPARATOR_PATTERN = r"(?:,(?!\))|(?=\)))"
_LINE_PATTERN = rf"\({_FINITE_XY_PATTERN}(?:,{_FINITE_XY_PATTERN})++\)"
_RINGS_PATTERN = rf"\((?:\((?<first>{_FINITE_XY_PATTERN})(?:,{_FINITE_XY_PATTERN}(?=,)){{2,}}+,\k<first>\){_SEPARATOR_PATTERN})++\)"
_WELL_FORMED_MEMBER_PATTERN = "|".join(
    [
        rf"POINT\({_FINITE_XY_PATTERN}\)",
        "MULTIPOINT"
        + _list_pattern(rf"(?:{_FINITE_XY_PATTERN}|\({_FINITE_XY_PATTERN}\))"),
        "LINESTRING" + _LINE_PATTERN,
        "MULTILINESTRING" + _list_pattern(_LINE_PATTERN),
        "POLYGON" + _RINGS_PATTERN,
        rf"MULTIPOLYGON\((?:{_RINGS_PATTERN.replace('first', 'start')}{_SEPARATOR_PATTERN})++\)",
    ]
)
# Number of extra bracket levels that each type's coordinates need to match the nesting depth of ``parts``.
_NESTING_PADDING = {
    "Point": 2,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 1,
    "Polygon": 1,
    "MultiPolygon": 0,
}

# Fast path for the common format of a polygon without holes, which is parsed by splitting the string directly.
_SINGLE_RING_POLYGON_PATTERN = (
    rf"\APOLYGON ?\(\(({_XY_PATTERN})(?:, ?{_XY_PATTERN}(?=,)){{2,}}+, ?\1\)\)\z"
)


def read(text: str, types: Collection[str] = ALL_TYPES) -> str:
    """Parse WKT into a geometry; null if the text is malformed or its type is not in ``types``.

    Keywords are case-insensitive, extra whitespace is ignored, and MULTIPOINT may omit its inner parentheses.
    """
    members = (
        _parse_nested_members("spelling")
        if COLLECTION in types
        else f"array({_member('spelling', '0')})"
    )
    full_parse = geometry.from_members(
        let("spelling", _normalize(text), members), types
    )
    if "Polygon" not in types:
        return full_parse
    coordinates = f"replace(replace(trim(BOTH '()' FROM substr({text}, instr({text}, '('))), ', ', ','), ' ', ',')"
    return f"IF({text} RLIKE r'{_SINGLE_RING_POLYGON_PATTERN}', {geometry.from_path("'Polygon'", coordinates)}, {full_parse})"


def read_foldable(text: str, otherwise: str | None = None) -> str:
    """Parse WKT like :func:`read`, but allow constant folding unless members are nested or empty.

    Spark never folds lambda functions, so supported geometries are converted to JSON using only regexes. The extent
    of a literal geometry then folds to four numbers that can be pushed down to a Parquet scan. Any other input
    falls back to ``otherwise``, which defaults to the result of :func:`read`.
    """
    normalized = apply_replacements(
        _normalize(text),
        {r"(?<=[ ,(])(-?\d++)(?:(\.\d*[1-9])0*+|\.0*+)(?=[ ,)])": "$1$2"},
    )
    structure = apply_replacements(
        normalized, {"#": "?", _WELL_FORMED_MEMBER_PATTERN: "#"}
    )
    # Strip MULTIPOINT's inner parentheses, and rewrite -0 as -0.0 so that JSON parsing preserves the sign.
    json_replacements = {
        r"(?<=[(,])\(([^(),]++)\)": "$1",
        r"(?<=[ ,(])-0(?=[ ,)])": "-0.0",
    }
    json_replacements[r"\AGEOMETRYCOLLECTION\((.*)\)\z"] = (
        f'{{"type":"{COLLECTION}","depth":0,"dim":-1,"parts":[]}},$1'
    )
    for name, padding in _NESTING_PADDING.items():
        parts = "[" * padding + "$1" + "]" * padding
        entry = f'{{"type":"{name}","depth":#,"dim":{geometry.DIMENSIONS[name]},"parts":{parts}}}'
        json_replacements[rf"\b{name.upper()}(\([-+.,\dE ()]*\))"] = entry
    depth = f"IF({text} RLIKE r'(?i)\\A\\s*G', '1', '0')"
    entries = f"replace(translate({apply_replacements(normalized, json_replacements)}, '() ', '[],'), '#', {depth})"
    members = f"from_json(concat('[', {entries}, ']'), '{geometry.MEMBERS_DDL}')"
    xs, ys = (
        f"CAST(regexp_extract_all({normalized}, '{pattern}') AS ARRAY<DOUBLE>)"
        for pattern in ("([^(,]+) ", " ([^),]+)")
    )
    foldable_shape = geometry.with_extent(
        _extract_type_name(normalized), members, xs, ys
    )
    is_foldable = (
        rf"{structure} RLIKE r'\A(?:#|GEOMETRYCOLLECTION{_list_pattern('#')})\z'"
    )
    return f"IF({is_foldable}, {foldable_shape}, {otherwise or read(text)})"


def write(shape: str) -> str:
    """Serialize a geometry to WKT, formatting each number as the shortest plain decimal that round-trips exactly."""
    levels_to_strip = "2 - int(entry.dim = 2) - int(startswith(entry.type, 'Multi'))"
    coordinate_lists = geometry.format_coordinates(
        "entry.parts", "$1 $2", levels_to_strip
    )
    coordinates = f"replace(replace(replace({coordinate_lists}, '[', '('), ']', ')'), ',', IF(entry.dim = 0, '), (', ', '))"
    member_wkt = f"concat(upper(entry.type), ' ', IF(size(entry.parts) = 0, 'EMPTY', {coordinates}))"
    text = geometry.format_nested(
        shape,
        opening="GEOMETRYCOLLECTION (",
        closing=")",
        separator=", ",
        plain=member_wkt,
    )
    tokens = f"transform(split(written, '(?<=[ (])|(?=[ ,)])'), word -> {_to_decimal_notation('word')})"
    return let(
        "written",
        rf"regexp_replace({text}, r'\.0(?=[ ,)])', '')",
        rf"IF(written RLIKE r'E[-\d]', array_join({tokens}, ''), written)",
    )


def _normalize(text: str) -> str:
    """Convert to upper case, keeping a single space between keywords or numbers and removing other whitespace."""
    single_spaced = rf"regexp_replace({text}, r'\s(?:\s++|(?<! ))', ' ')"
    return f"upper(trim(regexp_replace({single_spaced}, ' (?:(?=[(),])|(?<=[(),] ))', '')))"


def _extract_type_name(normalized: str) -> str:
    return lookup(f"regexp_extract({normalized}, '^[A-Z]*', 0)", _TYPE_NAMES)


def _member(normalized: str, depth: str) -> str:
    """Parse a non-collection geometry into a member; its parts are null if the text does not match the grammar."""
    delimited = """replace(replace(substr(plain.text, length(plain.type) + 1), ')),((', ';'),
                           '),(', IF(plain.type = 'MultiPoint', ',', '/'))"""
    coordinates = f"replace(replace(replace({delimited}, '('), ')'), ' ', ',')"
    parts = rf"""CASE WHEN NOT plain.text RLIKE r'\A(?:{_NON_COLLECTION_PATTERN})\z' THEN NULL
        WHEN endswith(plain.text, 'EMPTY') THEN {EMPTY_PARTS}
        ELSE transform(split({coordinates}, ';'), part ->
            transform(split(part, '/'), numbers -> CAST(split(numbers, ',') AS ARRAY<DOUBLE>))) END"""
    raw_member = f"struct({normalized} AS text, {_extract_type_name(normalized)} AS type, {depth} AS depth)"
    return let("plain", raw_member, geometry.member("plain.type", "plain.depth", parts))


def _parse_nested_members(normalized: str) -> str:
    """Parse members by splitting before each type keyword and counting open parentheses to track nesting depth.

    Each token must end with the parentheses that it closes, followed by a comma unless it closes the outermost level.
    """
    depth = "coalesce(try_element_at(tokens, -1).after, 0)"
    depth_after = f"{depth} + length(replace(text, ')')) - length(replace(text, '('))"
    tokens = f"""aggregate(
        split({normalized}, '(?<=[(,])(?=[A-Z])'), CAST(array() AS ARRAY<STRUCT<text: STRING, depth: INT, after: INT>>),
        (tokens, text) -> array_append(tokens, struct(text, {depth} AS depth, {depth_after} AS after)))"""
    suffix = (
        "concat(repeat(')', token.depth - token.after), IF(token.after > 0, ',', ''))"
    )
    member_wkt = f"""CASE WHEN token.text = 'GEOMETRYCOLLECTION(' THEN 'GEOMETRYCOLLECTION EMPTY'
                     WHEN token.after >= 0 AND endswith(token.text, {suffix})
                         THEN left(token.text, length(token.text) - length({suffix})) END"""
    return f"transform({tokens}, token -> {_member(member_wkt, 'token.depth')})"


def _to_decimal_notation(token: str) -> str:
    """Convert a token in scientific notation to the shortest plain decimal that round-trips exactly.

    Spark formats very small and very large doubles with an exponent, sometimes with more digits than needed.
    """
    scientific = "format_string(concat('%.', places, 'e'), v)"
    candidates = f"transform(array_repeat(abs(double({token})), 17), (v, places) -> IF(double({scientific}) = v, {scientific}, NULL))"
    digits = let(
        "short",
        f"split(replace(array_compact({candidates})[0], '.'), 'e')",
        """CASE WHEN int(short[1]) < 0 THEN concat('0.', repeat('0', -int(short[1]) - 1), short[0])
                WHEN int(short[1]) + 1 >= length(short[0]) THEN rpad(short[0], int(short[1]) + 1, '0')
                ELSE overlay(short[0], '.', int(short[1]) + 2, 0) END""",
    )
    expanded = f"concat(IF(startswith({token}, '-'), '-', ''), {digits})"
    return rf"IF({token} RLIKE r'E[-\d]', {expanded}, {token})"
