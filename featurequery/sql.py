"""The ``ST_*`` functions for Spark SQL.

These are SQL UDFs, so Spark can inline them: a predicate's extent checks against a constant geometry
are pushed down as Parquet filters, and measurements and format conversions run in the JVM.

Spark runs ``JOIN ... ON ST_Intersects(a.geometry, b.geometry)`` as a nested loop join. ``ST_Cells`` turns it into
an equi-join, and ``ST_SharedCell`` deduplicates the pairs. A good cell size is a few times the typical feature size::

    WITH a AS (SELECT *, explode(cells) AS cell FROM (SELECT *, ST_Cells(geometry, 0.05) AS cells FROM parcels)),
         b AS (SELECT *, explode(cells) AS cell FROM (SELECT *, ST_Cells(geometry, 0.05) AS cells FROM roads))
    SELECT parcel_id, road_id
    FROM a JOIN b ON a.cell = b.cell AND a.cell = ST_SharedCell(a.geometry, b.geometry, 0.05)
    WHERE ST_Intersects(a.geometry, b.geometry)
"""

import re
from collections.abc import Iterable
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from featurequery import kernels, settings
from featurequery.functions import geojson, geometry, measures, topology, wkb, wkt
from featurequery.functions.geometry import EDGE_DDL as EDGE
from featurequery.functions.geometry import GEOMETRY_DDL as GEOMETRY
from featurequery.functions.sqltext import let
from featurequery.operators import grid
from featurequery.operators.spatial_join import spatial_join

_registered: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()


def register(spark: SparkSession, names: Iterable[str] | None = None) -> None:
    """Register all functions, or only ``names``, in a session. Call again after changing the prefilter setting."""
    definitions = _build_function_definitions(
        settings.is_extent_prefilter_enabled(spark)
    )
    session_registry = _registered.setdefault(spark, {})
    for name in (
        definitions
        if names is None
        else {name.lower() for name in names} & definitions.keys()
    ):
        if session_registry.get(name) != definitions[name]:
            if "fq_" in definitions[name]:
                kernels.register(spark)
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definitions[name]}")
            session_registry[name] = definitions[name]


def query(
    spark: SparkSession, statement: str, args: dict | None = None, **views: DataFrame
) -> DataFrame:
    """Register the views and the functions that a statement uses, and run it with the parameters in ``args``."""
    register(spark, re.findall(r"\bST_\w+", statement, re.IGNORECASE))
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args)


def create_join_view(
    spark: SparkSession, name: str, a: str, b: str, predicate: str = "intersects"
) -> None:
    """Create a view of ``a JOIN b ON ST_<predicate>(a.geometry, b.geometry)`` with the struct columns a and b.

    Spark runs that join as written with a nested loop. The view has the same rows from a grid join.
    """
    spatial_join(spark.table(a), spark.table(b), predicate).createOrReplaceTempView(
        name
    )


@cache
def _build_function_definitions(prefilter: bool) -> dict[str, str]:
    unary = f"g {GEOMETRY}"
    binary = f"a {GEOMETRY}, b {GEOMETRY}"
    centroid_expr = let(
        "centre", measures.centroid("g"), geometry.from_xy("centre[0]", "centre[1]")
    )
    functions = {
        "ST_GeomFromWKT": ("source STRING", GEOMETRY, wkt.read_foldable("source")),
        "ST_GeomFromGeoJSON": (
            "source STRING",
            GEOMETRY,
            geojson.read_foldable("source"),
        ),
        "ST_FromWKB": ("source BINARY", GEOMETRY, wkb.read("source")),
        "ST_Point": ("x DOUBLE, y DOUBLE", GEOMETRY, geometry.from_xy("x", "y")),
        "ST_AsText": (unary, "STRING", wkt.write("g")),
        "ST_AsGeoJSON": (unary, "STRING", geojson.write("g")),
        "ST_AsWKB": (unary, "BINARY", wkb.write("g")),
        "ST_X": (unary, "DOUBLE", "IF(g.type = 'Point', g.xmin, NULL)"),
        "ST_Y": (unary, "DOUBLE", "IF(g.type = 'Point', g.ymin, NULL)"),
        "ST_NPoints": (unary, "INT", geometry.position_count("g")),
        "ST_IsEmpty": (
            unary,
            "BOOLEAN",
            f"IF(g IS NULL, NULL, NOT {geometry.is_non_empty('g')})",
        ),
        "ST_Area": (unary, "DOUBLE", measures.area("g")),
        "ST_Length": (unary, "DOUBLE", measures.length("g")),
        "ST_AreaSphere": (unary, "DOUBLE", measures.area_on_sphere("g")),
        "ST_LengthSphere": (unary, "DOUBLE", measures.length_on_sphere("g")),
        "ST_Distance": (binary, "DOUBLE", topology.distance("a", "b")),
        "ST_DWithin": (
            f"{binary}, reach DOUBLE",
            "BOOLEAN",
            topology.within_distance("a", "b", "reach", prefilter),
        ),
        "ST_Envelope": (unary, GEOMETRY, geometry.envelope("g")),
        "ST_Expand": (
            f"{unary}, margin DOUBLE",
            GEOMETRY,
            geometry.envelope("g", "margin"),
        ),
        "ST_Segments": (unary, f"ARRAY<{GEOMETRY}>", geometry.segments("g")),
        "ST_Edges": (unary, f"ARRAY<{EDGE}>", geometry.edges("g")),
        "ST_Ends": (unary, EDGE, geometry.ends("g")),
        "ST_EdgeDistance": (
            f"a {EDGE}, b {EDGE}",
            "DOUBLE",
            measures.edge_distance("a", "b"),
        ),
        "ST_Cells": (
            f"{unary}, size DOUBLE",
            f"ARRAY<{grid.CELL_DDL}>",
            grid.covering_cells("g", "size"),
        ),
        "ST_SharedCell": (
            f"{binary}, size DOUBLE",
            grid.CELL_DDL,
            grid.reference_cell("a", "b", "size"),
        ),
        "ST_Centroid": (unary, GEOMETRY, centroid_expr),
        "ST_Buffer": (
            f"{unary}, distance DOUBLE",
            GEOMETRY,
            topology.buffer("g", "distance"),
        ),
        "ST_Simplify": (
            f"{unary}, tolerance DOUBLE",
            GEOMETRY,
            topology.simplify("g", "tolerance"),
        ),
        "ST_IsValid": (unary, "BOOLEAN", topology.is_valid("g")),
        "ST_MakeValid": (unary, GEOMETRY, topology.make_valid("g")),
        **{
            f"ST_{name}": (
                binary,
                "BOOLEAN",
                topology.predicate(name, "a", "b", prefilter),
            )
            for name in topology.PREDICATES
        },
    }
    return {
        name.lower(): f"({parameters}) RETURNS {return_type} RETURN {body}"
        for name, (parameters, return_type, body) in functions.items()
    }
