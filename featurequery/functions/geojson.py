"""Reading and writing GeoJSON geometries with built-in functions only.

Any JSON spelling is read. The spellings that nearly all writers use are proved sound by a regular
expression and cut apart directly, which is several times faster than parsing them as JSON.
"""

from collections.abc import Collection

from featurequery.functions import geometry, jsontext, wkt
from featurequery.functions.geometry import (
    ALL_TYPES,
    COLLECTION,
    EMPTY_PARTS,
    PLAIN_NUMBER_PATTERN,
)
from featurequery.functions.sqltext import let, lookup, apply_replacements

# The number of brackets that bring each type's coordinates to the nesting of a MultiPolygon.
_NESTING_PADDING = {
    "Point": 3,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 1,
    "Polygon": 1,
    "MultiPolygon": 0,
}

# The compact spelling of a geometry without members. Its coordinates are all that follows the last colon.
_COMPACT_PATTERN_TEMPLATE = r'\A\{{"type":"{mark}(?:{typed_coordinates})\}}\z'
_ANY_COORDINATES_PATTERN = (
    r'(?!GeometryCollection)\w++","coordinates":\[[-+.,\deE\[\]]*+'
)
_XY_PATTERN = rf"\[{PLAIN_NUMBER_PATTERN},{PLAIN_NUMBER_PATTERN}\]"
_SINGLE_PATH_PATTERNS = {
    "Point": _XY_PATTERN,
    "MultiPoint": rf"\[{_XY_PATTERN}(?:,{_XY_PATTERN})*+\]",
    "LineString": rf"\[{_XY_PATTERN}(?:,{_XY_PATTERN})++\]",
    "Polygon": rf"\[\[({_XY_PATTERN})(?:,{_XY_PATTERN}(?=,)){{2,}}+,\1\]\]",
}

# The usual spellings of a Point, where each blank is optional. The last brackets hold the position.
_NUMBER_ARRAY_PATTERN = rf"\[ {PLAIN_NUMBER_PATTERN} (?:, {PLAIN_NUMBER_PATTERN} )++\]"
_TYPE = '"type" : "Point"'
_BBOX = f'"bbox" : {_NUMBER_ARRAY_PATTERN}'
_POSITION = f'"coordinates" : {_NUMBER_ARRAY_PATTERN}'
_POINT_MEMBERS_PATTERN = f"{_TYPE} , (?:{_BBOX} , )?{_POSITION}|{_POSITION} , {_TYPE}"
_SIMPLE_POINT_PATTERN = rf"\A\{{ (?:{_POINT_MEMBERS_PATTERN}) \}}\z".replace(" ", " ?+")


def read(text: str, types: Collection[str] = ALL_TYPES, *, marked: bool = False) -> str:
    """The geometry in a GeoJSON text; null if the text is unreadable or of a type outside ``types``.

    Numbers after x and y and unknown members are ignored. Set ``marked`` for a geometry that was
    taken from marked JSON.
    """
    outermost = f"array(struct({_parse_object(text, marked)} AS object, 0 AS depth))"
    nodes = _flatten_collections(outermost) if COLLECTION in types else outermost
    member = geometry.member(
        "node.object.type", "node.depth", _parse_parts("node.object")
    )
    members = f"transform({nodes}, node -> {member})"
    one_path = "|".join(
        f'{name}","coordinates":{path}'
        for name, path in _SINGLE_PATH_PATTERNS.items()
        if name in types
    )
    numbers = f"replace(trim(BOTH '[]' FROM {_extract_compact_coordinates(text)}), '],[', ',')"
    return f"""IF({_is_compact(text, one_path or "(?!)", marked)},
                  {geometry.from_path(_extract_compact_type(text), numbers)}, {geometry.from_members(members, types)})"""


def read_foldable(text: str) -> str:
    """Like :func:`read`, but a constant without extra members or numbers folds as in :func:`wkt.read_foldable`."""
    content = r'"coordinates":\[[-+.,\deE\[\]]*\]'
    tidy = apply_replacements(
        text,
        {
            r"[ \t\r\n]*+([\[\]{},:])[ \t\r\n]*+": "$1",
            rf'\{{({content}),("type":"\w++")\}}': "{$2,$1}",
            r'\A\{("geometries":\[.*\]),("type":"\w++")\}\z': "{$2,$1}",
        },
    )
    plain = rf'\{{"type":"(?:{"|".join(_NESTING_PADDING)})",{content}\}}'
    usual = rf'\A(?:{plain}|\{{"type":"{COLLECTION}","geometries":\[{plain}(?:,{plain})*+\]\}})\z'
    as_wkt = {
        rf"\[({jsontext.NUMBER_PATTERN}),({jsontext.NUMBER_PATTERN})\]": "<$1 $2>",
        r'("Point","coordinates":)([^}]*+)': "$1[$2]",
        r'"MultiPoint","coordinates":\[[^}\[]*+\[': "?",
        r"(?<=[\[,])<([^>]*+)>(?=[\],])": "$1",
        r'\{"type":"(\w++)","\w++":|\}': "$1",
    }
    spelled = f"IF({tidy} RLIKE r'{usual}', translate({apply_replacements(tidy, as_wkt)}, '[]', '()'), '')"
    return wkt.read_foldable(spelled, otherwise=read(text))


def parse_point(text: str) -> str:
    """``[x, y]`` of a GeoJSON Point; null if the text is anything else, an empty Point included."""
    numbers = f"substring_index(substring_index({text}, '[', -1), ']', 1)"
    usual = f"CAST(slice(split({numbers}, ','), 1, 2) AS ARRAY<DOUBLE>)"
    position = let(
        "numbers",
        jsontext.parse("object.coordinates", "ARRAY<DOUBLE>"),
        _to_position("numbers"),
    )
    general = let(
        "object",
        jsontext.extract_fields(jsontext.tag_scalars(text), ["type", "coordinates"]),
        f"IF({jsontext.string_value('object.type')} = 'Point', {position}, NULL)",
    )
    return f"IF({text} RLIKE r'{_SIMPLE_POINT_PATTERN}', {usual}, {general})"


def write(shape: str) -> str:
    """A geometry as compact GeoJSON with the same members, rings and doubles."""
    coordinates = geometry.format_coordinates(
        "entry.parts", "[$1,$2]", lookup("entry.type", _NESTING_PADDING)
    )
    plain = f"""concat('{{"type":"', entry.type, IF(entry.dim < 0, '","geometries":', '","coordinates":'),
                       IF(size(entry.parts) = 0, '[]', {coordinates}), '}}')"""
    opening = f'{{"type":"{COLLECTION}","geometries":['
    general = geometry.format_nested(
        shape, opening=opening, closing="]}", separator=",", plain=plain
    )
    point = f"""concat('{{"type":"Point","coordinates":[', {shape}.xmin, ',', {shape}.ymin, ']}}')"""
    return f"IF({shape}.type = 'Point' AND {geometry.is_non_empty(shape)}, {point}, {general})"


def _is_compact(text: str, typed_coordinates: str, marked: bool) -> str:
    pattern = _COMPACT_PATTERN_TEMPLATE.format(
        mark=r"\|" if marked else "", typed_coordinates=typed_coordinates
    )
    return f"{text} RLIKE r'{pattern}'"


def _extract_compact_type(text: str) -> str:
    return rf"""regexp_extract({text}, r':"\|?(\w+)')"""


def _extract_compact_coordinates(text: str) -> str:
    return f"trim(TRAILING '}}' FROM substr({text}, instr({text}, '[')))"


def _parse_object(text: str, marked: bool) -> str:
    """One GeoJSON object as ``(type, content)``, where content is the text of its coordinates or geometries."""
    general = let(
        "object",
        jsontext.extract_fields(
            text if marked else jsontext.tag_scalars(text),
            ["type", "coordinates", "geometries"],
        ),
        f"""struct({jsontext.string_value("object.type")} AS type,
                   IF(endswith(object.type, '{COLLECTION}'), object.geometries, object.coordinates) AS content)""",
    )
    compact = f"struct({_extract_compact_type(text)} AS type, {_extract_compact_coordinates(text)} AS content)"
    return f"IF({_is_compact(text, _ANY_COORDINATES_PATTERN, marked)}, {compact}, {general})"


def _flatten_collections(outermost: str) -> str:
    """List the members of collections behind their collection, one level of nesting per step.

    An unfolded collection is left with the content ``[]``. An unreadable one gets an unreadable member.
    """
    children = (
        f"coalesce({jsontext.parse('node.object.content', 'ARRAY<STRING>')}, array(''))"
    )
    nested = let(
        "family",
        f"struct({children} AS children, node.depth + 1 AS depth)",
        f"""zip_with(family.children, array_repeat(family.depth, size(family.children)),
                     (child, depth) -> struct({_parse_object("child", marked=True)} AS object, depth AS depth))""",
    )
    emptied = f"struct(struct('{COLLECTION}' AS type, '[]' AS content) AS object, node.depth AS depth)"
    unfolded = f"""IF(node.object.type = '{COLLECTION}' AND node.object.content != '[]',
                      array_prepend({nested}, {emptied}), array(node))"""
    steps = f"sequence(0, regexp_count(root[0].object.content, '{COLLECTION}'))"
    all_levels = f"aggregate({steps}, root, (nodes, step) -> flatten(transform(nodes, node -> {unfolded})))"
    return let(
        "root",
        outermost,
        f"IF(root[0].object.type = '{COLLECTION}', {all_levels}, root)",
    )


def _to_position(numbers: str) -> str:
    return f"IF(size({numbers}) >= 2 AND forall({numbers}, v -> v IS NOT NULL), slice({numbers}, 1, 2), NULL)"


def _parse_parts(geojson_object: str) -> str:
    """The parts of an object; null, or holding null, if its coordinates are not nested as its type needs."""
    padded = (
        "concat(repeat('[', given.padding), given.content, repeat(']', given.padding))"
    )
    nested = let(
        "given",
        f"struct({lookup(f'{geojson_object}.type', _NESTING_PADDING)} AS padding, {geojson_object}.content AS content)",
        f"struct(given.padding AS padding, {jsontext.parse(padded, f'ARRAY<{geometry.PARTS_DDL}>')} AS parts)",
    )
    # Text such as "[1,2],[3,4]" is no value of its own, but would pass inside the added brackets.
    one_value = """(nested.padding < 1 OR size(nested.parts) = 1)
        AND (nested.padding < 2 OR size(get(nested.parts, 0)) = 1)
        AND (nested.padding < 3 OR size(get(get(nested.parts, 0), 0)) = 1)"""
    path = f"""IF(forall(positions, p -> size(p) = 2 AND p[0] IS NOT NULL AND p[1] IS NOT NULL),
                  flatten(positions), flatten(transform(positions, p -> {_to_position("p")})))"""
    flattened = f"IF({one_value}, transform(nested.parts, part -> transform(part, positions -> {path})), NULL)"
    return f"IF({geojson_object}.content = '[]', {EMPTY_PARTS}, {let('nested', nested, flattened)})"
