"""Test tables loaded as Python objects, plus derived data shared across tests."""

from collections import defaultdict
from functools import cache, cached_property
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from tests.brute import formats
from tests.brute.formats import JsonNumber, read_geojson, read_object, read_wkt, require
from tests.brute.geometry import Shape, intersects

GEOMETRY_TYPES = {
    "raw_features": formats.TYPES,
    "zones": formats.TYPES,
    "boundaries": ["Polygon", "MultiPolygon"],
    "parcels": ["Polygon", "MultiPolygon"],
    "roads": ["LineString", "MultiLineString"],
    "places": ["Point"],
    "observations": ["Point"],
}
SPARK_TYPES = {
    "string": "string",
    "integer": "int",
    "number": "double",
    "boolean": "boolean",
}


class Feature(SimpleNamespace):
    """A row with an ``id``, a ``parsed`` geometry and a ``shape`` (None if the geometry is unparseable or empty)."""

    __hash__, __eq__ = object.__hash__, object.__eq__

    @cached_property
    def shape(self):
        shape = self.parsed and Shape(self.parsed)
        return shape if shape and shape.extent else None

    @property
    def position(self):
        return self.parsed[1] or None if self.parsed else None


class Tables:
    def __init__(self, data_dir):
        self.folder = data_dir
        self.rows, self.meeting, self.located = (
            cache(self._rows),
            cache(self._meeting),
            cache(self._located),
        )

    def _rows(self, name):
        """Load and deduplicate the rows of a table."""
        distinct = {
            tuple(row.values()): row
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        }
        rows = [Feature(id=values[0], **row) for values, row in distinct.items()]
        for row in rows if name in GEOMETRY_TYPES else ():
            reader, text = (
                (read_wkt, row.wkt)
                if hasattr(row, "wkt")
                else (read_geojson, row.geometry)
            )
            row.parsed = reader(text, GEOMETRY_TYPES[name])
        return rows

    def usable(self, name):
        return [row for row in self.rows(name) if row.shape]

    def points(self, name):
        return [row for row in self.rows(name) if row.position]

    def _meeting(self, left_table, right_table):
        """Return all row pairs whose shapes intersect. A self-join returns each pair once, lower id first."""
        right_rows = self.usable(right_table)
        bboxes = np.array([row.shape.extent for row in right_rows]).reshape(-1, 4)
        pairs = []
        for a in self.usable(left_table):
            bbox_mask = (
                (bboxes[:, :2] <= a.shape.extent[2:])
                & (bboxes[:, 2:] >= a.shape.extent[:2])
            ).all(axis=1)
            candidates = (
                right_rows[i]
                for i in np.flatnonzero(bbox_mask)
                if left_table != right_table or a.id < right_rows[i].id
            )
            pairs += [(a, b) for b in candidates if intersects(a.shape, b.shape)]
        return pairs

    def _located(self, points, shapes):
        """Return ``(point, shape, location)`` for each point in a shape's interior or on its boundary."""
        points = self.points(points)
        positions = np.array([row.position for row in points]).reshape(-1, 2)
        return [
            (points[i], feature, location)
            for feature in self.usable(shapes)
            for i in np.flatnonzero(
                (
                    (positions >= feature.shape.extent[:2])
                    & (positions <= feature.shape.extent[2:])
                ).all(axis=1)
            )
            if (location := feature.shape.locate(points[i].position)) != "exterior"
        ]

    @cached_property
    def documents(self):
        """Parsed documents keyed by ``(project_id, dataset_id)``, with None for malformed documents."""
        return {
            (row.project_id, row.dataset_id): parse_document(row.body)
            for row in self.rows("dataset_docs")
        }

    @cached_property
    def pages(self):
        """The earliest HTTP 200 response for each ``(scan_id, href)``, with its parsed ``page``."""
        successful_responses = sorted(
            (r for r in self.rows("feature_pages") if r.status == 200),
            key=lambda r: (r.fetched_at, r.id),
        )
        for response in successful_responses:
            response.page = parse_page(response.body)
        return {
            (response.scan_id, response.href): response
            for response in reversed(successful_responses)
        }

    @cached_property
    def scans(self):
        """Scans with defaults applied, plus the responses ``read``, the pending href ``wanted`` and the ``outcome``."""
        for scan in self.rows("scans"):
            scan.project_id = "global" if scan.project_id is None else scan.project_id
            scan.collection_id = (
                scan.dataset_id if scan.collection_id is None else scan.collection_id
            )
            scan.read, scan.wanted, scan.outcome = [], scan.start_href, "complete"
            while scan.wanted is not None:
                response = self.pages.get((scan.id, scan.wanted))
                if response is None or response.page is None or response in scan.read:
                    scan.outcome = (
                        "missing"
                        if response is None
                        else "unreadable" if response.page is None else "loop"
                    )
                    break
                scan.read.append(response)
                scan.wanted = response.page.next_href
        return self.rows("scans")


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def has_strings(value, *keys):
    return isinstance(value, dict) and all(
        isinstance(value.get(key), str) for key in keys
    )


def parse_document(body):
    document = read_object(body)
    try:
        require(has_strings(document, "name", "alias"))
        fields, geometry_types, config = map(
            document.get, ("fields", "geometry_types", "config")
        )
        require(
            isinstance(geometry_types, dict)
            and has_strings(geometry_types, *geometry_types)
        )
        require(
            isinstance(fields, dict)
            and all(isinstance(schema, dict) for schema in fields.values())
        )
        for field in (field for schema in fields.values() for field in schema.values()):
            require(
                has_strings(field, "title", "type")
                and isinstance(field.get("format"), str | None)
            )
        if config is not None:
            require(
                has_strings(config, "provider_name", "url")
                and isinstance(config.get("max_page_size"), JsonNumber)
            )
            require(
                formats.cast_value(config["max_page_size"], "int")
                == config["max_page_size"].value
            )
    except ValueError:
        return None
    return document


def declared_types(document, collection):
    """Map each field, sorted by name, to its Spark type, or to ``dropped`` if the type is unsupported."""
    return {
        name: (
            "timestamp"
            if (field["type"], field.get("format")) == ("string", "date-time")
            else SPARK_TYPES.get(field["type"], "dropped")
        )
        for name, field in sorted(document["fields"].get(collection, {}).items())
    }


def parse_page(body):
    """Return a page's ``features`` as ``(properties, geometry)`` and its ``next_href``, or None if it is malformed."""
    page = read_object(body)
    try:
        require(
            page is not None
            and isinstance(page.get("features"), list)
            and isinstance(page.get("links"), list | None)
        )
        require(
            all(
                isinstance(f, dict) and isinstance(f.get("properties"), dict)
                for f in page["features"]
            )
        )
        require(
            all(
                has_strings(link, "href", "rel", "title")
                for link in page.get("links") or []
            )
        )
        features = [
            (
                f["properties"],
                (
                    None
                    if f.get("geometry") is None
                    else formats.parse_geometry(f["geometry"])
                ),
            )
            for f in page["features"]
        ]
    except ValueError:
        return None
    next_hrefs = (
        link["href"] for link in page.get("links") or [] if link["rel"] == "next"
    )
    return SimpleNamespace(features=features, next_href=next(next_hrefs, None))
