"""Shuffle-free spatial filters against a constant search shape given as WKT or GeoJSON."""

import json
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery import kernels, settings
from featurequery.functions import geojson, geometry, location, raster, topology, wkt
from featurequery.functions.sqltext import let, string
from featurequery.operators import segments
from featurequery.operators.point_join import locate_points
from featurequery.plans.columns import with_columns_once
from featurequery.plans.staging import checkpoint

_EDGES_DDL = (
    "ARRAY<STRUCT<x1: DOUBLE, y1: DOUBLE, x2: DOUBLE, y2: DOUBLE, weight: INT>>"
)


class SearchShape:
    """A geometry parsed once and embedded in each query plan as a literal, with its raster if it has many vertices."""

    def __init__(self, spark: SparkSession, text: str):
        reader = geojson.read if text.lstrip().startswith("{") else wkt.read
        query = f"SELECT to_json({reader('source')}) FROM VALUES ({string(text)}) AS given(source)"
        [[shape_json]] = spark.sql(query).collect()
        if shape_json is None:
            raise ValueError(
                f"The search shape is not readable WKT or GeoJSON: {text!r}"
            )
        self._spark = spark
        self._geometry = f"from_json({string(shape_json)}, '{geometry.GEOMETRY_DDL}')"
        fields = json.loads(shape_json)
        self.extent = geometry.extent_literal(*map(fields.get, geometry.EXTENT_FIELDS))
        n_ordinates = sum(
            len(path)
            for member in fields["members"]
            for part in member["parts"]
            for path in part
        )
        self._detailed = n_ordinates // 2 >= raster.DETAIL_THRESHOLD

    def as_second(self, predicate: str, column: str = "geometry") -> Column:
        """Return the condition ``predicate(column, shape)``, such as a parcel within the shape."""
        return self._condition(predicate, column, shape_first=False)

    def as_first(self, predicate: str, column: str = "geometry") -> Column:
        """Return the condition ``predicate(shape, column)``, such as the shape containing a road."""
        return self._condition(predicate, column, shape_first=True)

    def meets_extent(self, column: str = "geometry") -> Column:
        """Return a condition that checks only whether the extents intersect, not the exact geometries."""
        return F.expr(geometry.extents_intersect(column, self.extent))

    def select_points(self, points: DataFrame) -> DataFrame:
        """Keep rows whose ``(x, y)`` intersects the shape, with ``on_border`` flagging those exactly on an edge.

        A shape with many vertices is split into chips, so each point is tested against only a few edges.
        """
        if settings.is_extent_prefilter_enabled(self._spark):
            bbox = self.extent
            points = points.filter(
                f"x >= {bbox}.xmin AND x <= {bbox}.xmax AND y >= {bbox}.ymin AND y <= {bbox}.ymax"
            )
        shape_df = self._spark.sql(f"SELECT {self._geometry} AS geometry")
        if self._detailed:
            return locate_points(points, checkpoint(shape_df))
        edges = [edge.asDict() for edge in segments.edges(shape_df).collect()]
        winding = location.winding_number(
            f"from_json({string(json.dumps(edges))}, '{_EDGES_DDL}')", "x", "y"
        )
        with_winding = with_columns_once(
            points.dropna(subset=["x", "y"]), _winding=winding
        )
        return (
            with_winding.filter("NOT _winding <=> 0")
            .withColumn("on_border", F.isnull("_winding"))
            .drop("_winding")
        )

    def _condition(self, predicate: str, column: str, shape_first: bool) -> Column:
        kernels.register(self._spark)
        order = -1 if shape_first else 1
        operands = (column, self._geometry)[::order]
        prefilter = settings.is_extent_prefilter_enabled(self._spark)
        if not (prefilter and self._detailed):
            return F.expr(topology.predicate(predicate, *operands, prefilter))
        extent_check = topology.extent_condition(
            predicate, *(column, self.extent)[::order]
        )
        if_enclosed = predicate in (
            topology.HOLD_FOR_OUTER if shape_first else topology.HOLD_FOR_INNER
        )
        case_sql = f"CASE {raster.encloses('at.raster', 'at.shape')} WHEN true THEN {if_enclosed} WHEN false THEN false END"
        raster_result = let(
            "at", f"struct({self._raster} AS raster, {column} AS shape)", case_sql
        )
        prefilter_result = f"IF({extent_check}, {raster_result}, {extent_check})"
        return F.expr(
            f"({extent_check} AND {topology.with_exact_fallback(predicate, *operands, prefilter_result)})"
        )

    @cached_property
    def _raster(self) -> str:
        [raster_json] = self._spark.sql(
            f"SELECT to_json(fq_raster({self._geometry}))"
        ).first()
        return f"from_json('{raster_json}', '{raster.RASTER_DDL}')"
