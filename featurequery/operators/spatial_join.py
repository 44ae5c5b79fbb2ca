"""Joins of two geometry columns on a spatial predicate.

A grid join finds candidate pairs whose extents intersect, and a raster prefilter resolves those where one geometry
is clear of the other's boundary. Only the remaining pairs have their geometries passed to the exact predicate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurequery.functions import measures, topology
from featurequery.functions.sqltext import quote_identifier
from featurequery.operators import candidates
from featurequery.operators.copies import DuplicateGroups
from featurequery.plans.columns import with_columns_once
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import checkpoint, stage

# A smaller overlap, in degrees or square degrees, is a sliver between boundaries that were meant to coincide.
SLIVER_TOLERANCE = 1e-10

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def spatial_join(
    a: DataFrame,
    b: DataFrame,
    predicate: str = "intersects",
    where: str = "true",
    how: str = "inner",
) -> DataFrame:
    """The pairs for which ``predicate(a.geometry, b.geometry)`` holds, as the struct columns ``a`` and ``b``.

    ``where`` is a further SQL condition on the pair, which is tested before the geometries are. With ``how`` left,
    a row of ``a`` without a partner comes once, with a null ``b``. With left_semi or left_anti, the result is the
    rows of ``a`` that have a partner, or that have none.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(
            f"Unknown join type {how!r}; choose from {', '.join(_JOIN_TYPES)}."
        )
    if how == "inner":
        return filter_by_predicate(
            predicate, candidates.find_between_layers(a, b).filter(where)
        )
    a_with_id = checkpoint(a.withColumn("_number", F.monotonically_increasing_id()))
    pairs = spatial_join(a_with_id, b, predicate, where)
    matched_ids = stage(pairs.select("a._number").distinct())
    left_rows = lookup_join(
        a_with_id, matched_ids, ["_number"], "left_anti" if how == "left" else how
    ).drop("_number")
    if how != "left":
        return left_rows
    matched_pairs = pairs.withColumn("a", F.col("a").dropFields("_number"))
    return matched_pairs.unionByName(
        left_rows.select(F.struct("*").alias("a")), allowMissingColumns=True
    )


def clip(features: DataFrame, clip_polygons: DataFrame) -> DataFrame:
    """Clip each line or polygon feature ``a`` to each polygon ``b`` it intersects, returning the result as ``piece``.

    The result has the same dimension as the feature and may be empty. A fully contained feature is unchanged.
    """
    pairs = candidates.find_between_layers(features, clip_polygons)
    relations = with_columns_once(
        _flatten_pairs(pairs, settled="a_inside"),
        _relation=topology.relation("_a", "_b"),
    )
    clip_sql = topology.clip(
        *(f"IF(_relation.a_beyond, {column}, NULL)" for column in ("_a", "_b"))
    )
    clipped = with_columns_once(
        relations.filter("a_inside OR _relation.meet"),
        piece=f"coalesce({clip_sql}, a_geometry)",
    )
    return _nest_pairs(clipped, pairs, "piece")


def overlay(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return intersecting pairs with their shared ``area`` and the ``length`` of the lines of ``a`` in or on ``b``."""
    return _measure_matching_pairs(candidates.find_between_layers(a, b), "intersects")


def find_intersecting_pairs(shapes: DataFrame, where: str = "true") -> DataFrame:
    """Return each unordered pair of different rows that intersect, once. Deduplicate geometries before calling."""
    return filter_by_predicate(
        "intersects", candidates.find_within_layer(shapes).filter(where)
    )


def self_join(
    shapes: DataFrame, id_column: str, predicate: str, same: str | None = None
) -> DataFrame:
    """Return pairs that touch, overlap or cross, with the lower id in ``a`` and the measures of :func:`overlay`.

    ``same`` names an optional equi-join key. Identical geometries never satisfy these predicates with
    each other, so they are deduplicated before the join and expanded again in the result.
    """
    if predicate not in ("touches", "overlaps", "crosses"):
        raise ValueError(
            f"A self-join takes touches, overlaps or crosses, not {predicate!r}."
        )
    join_keys = [same] if same else []
    duplicates = DuplicateGroups(
        shapes.withColumn("_serial", F.monotonically_increasing_id()),
        id_column,
        join_keys,
    )
    candidate_pairs = candidates.find_within_layer(
        duplicates.originals("n_copies", "_serial", *join_keys), same, "_serial"
    )
    # Expand the side with fewer duplicates first, so that large duplicate groups are always on the salted side.
    pairs = _order_pair_sides(
        _measure_matching_pairs(candidate_pairs, predicate), "n_copies"
    )
    pairs = pairs.selectExpr(
        f"a.{id_column} AS _a", f"b.{id_column} AS _b", "length", "area"
    )
    attributes = F.struct(*(name for name in shapes.columns if name != "geometry"))
    for side in "ab":
        members = duplicates.rows.select(
            F.col("original").alias(f"_{side}"), attributes.alias(side)
        )
        pairs = lookup_join(members, stage(pairs), [f"_{side}"])
    return _order_pair_sides(pairs, id_column)


def filter_by_predicate(predicate: str, pairs: DataFrame) -> DataFrame:
    """Return ``a`` and ``b`` for the :mod:`~featurequery.operators.candidates` that satisfy the predicate."""
    extent_matches = pairs.filter(
        topology.extent_condition(predicate, "a.geometry", "b.geometry")
    )
    prefiltered = extent_matches.selectExpr(
        *_fields(pairs), f"{_predicate_sql(predicate, 'NULL')} AS _settled"
    )
    kernel_input = prefiltered.selectExpr(
        "*",
        *(f"IF(_settled IS NULL, {side}_geometry, NULL) AS _{side}" for side in "ab"),
    )
    # In a filter, the kernel call would be pushed down to where every pair still has both geometries and rasters.
    evaluated = with_columns_once(
        kernel_input, _exact=topology.exact_predicate(predicate, "_a", "_b")
    )
    return _nest_pairs(evaluated.filter("coalesce(_settled, _exact)"), pairs)


def _measure_matching_pairs(pairs: DataFrame, predicate: str) -> DataFrame:
    inner_sql = (
        "CASE WHEN a_inside THEN a.geometry WHEN b_inside THEN b.geometry END AS _inner"
    )
    relations = with_columns_once(
        _flatten_pairs(pairs, inner_sql), _relation=topology.relation("_a", "_b")
    )
    matches = relations.filter(
        _predicate_sql(predicate, topology.holds(predicate, "_relation", "_a", "_b"))
    )
    length_sql = f"coalesce(_relation.length, IF(a_inside, {measures.length('_inner')}, 0)) AS length"
    return _nest_pairs(
        matches,
        pairs,
        length_sql,
        f"coalesce(_relation.area, {measures.area('_inner')}) AS area",
    )


def _predicate_sql(predicate: str, fallback_sql: str) -> str:
    inner_result = predicate in topology.HOLD_FOR_INNER
    outer_result = predicate in topology.HOLD_FOR_OUTER
    return f"CASE WHEN a_inside THEN {inner_result} WHEN b_inside THEN {outer_result} ELSE {fallback_sql} END"


def _flatten_pairs(
    pairs: DataFrame, *extra_exprs: str, settled: str = "a_inside OR b_inside"
) -> DataFrame:
    """Flatten the ``a`` and ``b`` structs, adding the geometries of unresolved pairs as ``_a`` and ``_b``.

    Spark buffers whole columns around a kernel call. Flattening lets it prune geometries that are unused downstream.
    """
    unresolved = (f"IF({settled}, NULL, {side}.geometry) AS _{side}" for side in "ab")
    return pairs.selectExpr(
        *_fields(pairs), "a_inside", "b_inside", *unresolved, *extra_exprs
    )


def _fields(pairs: DataFrame) -> list[str]:
    return [
        f"{side}.{quote_identifier(name)} AS {_flat_column_name(side, name)}"
        for side in "ab"
        for name in _get_field_names(pairs, side)
    ]


def _nest_pairs(
    flat_pairs: DataFrame, template: DataFrame, *extra_exprs: str
) -> DataFrame:
    def build_fields_sql(side: str) -> str:
        return ", ".join(
            f"{_flat_column_name(side, name)} AS {quote_identifier(name)}"
            for name in _get_field_names(template, side)
        )

    return flat_pairs.selectExpr(
        *(f"struct({build_fields_sql(side)}) AS {side}" for side in "ab"), *extra_exprs
    )


def _get_field_names(pairs: DataFrame, side: str) -> list[str]:
    return pairs.schema[side].dataType.names


def _flat_column_name(side: str, name: str) -> str:
    return quote_identifier(
        f"{side}_{name}" if name == "geometry" else f"{side}.{name}"
    )


def _order_pair_sides(pairs: DataFrame, field: str) -> DataFrame:
    in_order = f"a.{field} < b.{field}"
    return pairs.selectExpr(
        f"IF({in_order}, a, b) AS a", f"IF({in_order}, b, a) AS b", "length", "area"
    )
