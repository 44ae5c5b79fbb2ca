"""Stored searches, each with a collection, a CQL2 filter and a geometry that features must intersect.

All searches on a collection are evaluated together. Their filters become columns in a single table scan,
and only rows that pass a request's filter and lie near its geometry are tested against that geometry.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from featurequery import kernels
from featurequery.functions import cql2, geojson, geometry, jsontext, raster
from featurequery.operators import candidates
from featurequery.operators.point_join import join_points
from featurequery.operators.spatial_join import filter_by_predicate
from featurequery.plans.columns import union_all, with_columns_once
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import stage

# Maximum number of filters per table scan. More would exceed Spark's code generation limits.
_FILTERS_PER_PASS = 200


def validate_requests(
    requests: DataFrame, collections: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Validate each ``(request_id, body)`` against the schemas of the searchable collections.

    ``status`` is the first that applies of not_object, bad_limit, bad_collection, unknown_op (named in
    ``op``), bad_filter, bad_geometry and ok. A valid request has its ``collection``, its filter as
    the SQL ``condition`` and its search ``geometry``; the last two are null if absent.
    """

    @F.pandas_udf("status STRING, op STRING, collection STRING, condition STRING")
    def validate_bodies(bodies: pd.Series) -> pd.DataFrame:
        results = [cql2.validate_request(body, collections) for body in bodies]
        return pd.DataFrame(results, columns=cql2.ValidationResult._fields)

    shape_sql = f"{jsontext.extract_fields(jsontext.tag_scalars('body'), ['intersects'])}.intersects"
    validated = with_columns_once(
        requests.withColumn("verdict", validate_bodies("body")), shape=shape_sql
    )
    return with_columns_once(
        validated, geometry=geojson.read("shape", marked=True)
    ).selectExpr(
        "request_id",
        """IF(verdict.status = 'ok' AND shape IS NOT NULL AND geometry IS NULL,
              'bad_geometry', verdict.status) AS status""",
        "verdict.op",
        "verdict.collection",
        "verdict.condition",
        "geometry",
    )


def search(
    table: DataFrame,
    requests: DataFrame,
    *columns: str,
    locate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return ``request_id`` and the given columns for each matching pair of table row and request.

    ``requests`` are the validated requests for this table; invalid ones match nothing. ``locate`` adds the
    ``geometry`` column, and is applied only to rows that passed the filter of a request with a geometry.
    Rows may have ``x`` and ``y`` instead, in which case streaming is supported. If the table stores
    geometries, the requests' extents are pushed down to its scan.
    """
    requests = requests.where("status = 'ok'")
    matches = []
    for batch in _batches(requests):
        spatial = [request for request in batch if request.has_shape]
        non_spatial = [request for request in batch if not request.has_shape]
        if spatial:
            id_filter = f"request_id IN ({', '.join(f'{request.request_id}L' for request in spatial)})"
            shapes = requests.where(id_filter).select("request_id", "geometry")
            matches.append(
                _join_request_shapes(
                    locate(_filter_by_requests(table, spatial)),
                    spatial,
                    shapes,
                    columns,
                )
            )
        if non_spatial or not spatial:
            matches.append(
                _filter_by_requests(table, non_spatial).selectExpr(
                    "explode(_passed) AS request_id", *columns
                )
            )
    return union_all(matches).where("request_id IS NOT NULL")


def count_outcomes(layer: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``(request_id, n_true, n_false, n_unknown)`` over all rows for each valid request with a filter."""
    requests = requests.where("status = 'ok' AND condition IS NOT NULL")
    template = "struct({id}L AS request_id, count_if(test_{n}) AS n_true, count(test_{n}) AS n_known)"
    counts_ddl = "ARRAY<STRUCT<request_id: BIGINT, n_true: BIGINT, n_known: BIGINT>>"
    counts = []
    for batch in _batches(requests):
        outcomes = layer.selectExpr(
            "1",
            *(f"{request.condition} AS test_{n}" for n, request in enumerate(batch)),
        )
        aggregates = F.array(
            *(
                F.expr(template.format(id=request.request_id, n=n))
                for n, request in enumerate(batch)
            )
        )
        counts.append(
            outcomes.agg(
                aggregates.cast(counts_ddl).alias("tallies"),
                F.count("*").alias("n_rows"),
            )
        )
    per_request = union_all(counts).selectExpr("inline(tallies)", "n_rows")
    return per_request.selectExpr(
        "request_id",
        "n_true",
        "n_known - n_true AS n_false",
        "n_rows - n_known AS n_unknown",
    )


def _batches(requests: DataFrame) -> Iterator[tuple[Row, ...]]:
    """Yield one batch of compiled filters per scan, and always at least one so that the result has a schema."""
    extent = f"array({', '.join(f'geometry.{bound}' for bound in geometry.EXTENT_FIELDS)}) AS extent"
    compiled = requests.selectExpr(
        "request_id", "condition", "geometry IS NOT NULL AS has_shape", extent
    )
    batches = batched(compiled.toLocalIterator(), _FILTERS_PER_PASS)
    yield next(batches, ())
    yield from batches


def _filter_by_requests(table: DataFrame, requests: list[Row]) -> DataFrame:
    """Keep rows that pass any filter. ``_passed`` holds the id of each matching request, and null for the others."""
    if (
        requests
        and requests[0].has_shape
        and dict(table.dtypes).get("geometry", "").startswith("struct")
    ):
        # Filter on the extents separately so they are pushed down to the scan even if another filter cannot be.
        extents = (geometry.extent_literal(*request.extent) for request in requests)
        table = table.where(
            " OR ".join(
                geometry.extents_intersect("geometry", extent) for extent in extents
            )
        )
    ids = ", ".join(
        f"IF({request.condition or 'true'}, {request.request_id}L, NULL)"
        for request in requests
    )
    any_filter = (
        " OR ".join(request.condition or "true" for request in requests) or "false"
    )
    return with_columns_once(
        table.where(any_filter), _passed=f"CAST(array({ids}) AS ARRAY<BIGINT>)"
    )


def _join_request_shapes(
    layer: DataFrame, requests: list[Row], shapes: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    if "geometry" not in layer.columns:
        points = layer.select(*columns, "_passed", "x", "y")
        return join_points(
            points, shapes, where="array_contains(_passed, request_id)"
        ).select("request_id", *columns)
    # A batch is small enough to test each row against every extent, which avoids staging or shuffling the layer.
    extents = ", ".join(
        geometry.extent_literal(*request.extent) for request in requests
    )
    ids = f"zip_with(_passed, array({extents}), (id, box) -> IF({geometry.extents_intersect('geometry', 'box')}, id, NULL))"
    item_sql = f"struct(struct({', '.join(columns)}, geometry) AS item, CAST(NULL AS {raster.RASTER_DDL}) AS raster) AS a"
    features = layer.selectExpr(
        item_sql, f"explode(array_compact({ids})) AS request_id"
    )
    kernels.register(layer.sparkSession)
    rasterized = shapes.selectExpr(
        "request_id",
        f"struct(struct(*) AS item, {raster.rasterize('geometry')} AS raster) AS b",
    )
    pairs = filter_by_predicate(
        "intersects",
        candidates.prefilter_pairs(
            lookup_join(features, stage(rasterized), ["request_id"])
        ),
    )
    return pairs.select("b.request_id", *(f"a.{name}" for name in columns))
