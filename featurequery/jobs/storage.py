"""Jobs that store, upsert, compare and export features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery import sql
from featurequery.functions import cql2, datetimes, geometry, jsontext, measures, wkt
from featurequery.jobs import tables
from featurequery.jobs.searches import ADMIN_LEVEL_3_FILTER
from featurequery.jobs.spatial_filters import SEARCH_BOX
from featurequery.operators.distance_join import DISTANCE_TOLERANCE
from featurequery.operators.spatial_filter import SearchShape
from featurequery.operators.spatial_join import SLIVER_TOLERANCE, clip
from featurequery.plans.columns import last_per_key, with_columns_once
from featurequery.plans.staging import checkpoint, new_staging_path
from featurequery.sources import exports, store
from featurequery.sources.catalog import CollectionSchema
from featurequery.sources.keyed_table import KeyedTable
from featurequery.sources.quarantine import write_quarantine

CUTOFF_TIMESTAMP = "2025-03-08T00:00:00Z"
_INGESTION_ORDER = ["received_at", "line_id"]
_EXTENT_COLUMNS = tuple(f"geometry.{side}" for side in geometry.EXTENT_FIELDS)


def store_features_by_location(
    spark: SparkSession,
    data_dir: str,
    box: str = SEARCH_BOX,
    out_dir: str | None = None,
) -> DataFrame:
    """Store raw features by collection and location, then read back those whose extent intersects a box.

    Records without a usable geometry are quarantined. A rerun overwrites the store.
    """
    matches = _store_and_reload_features(spark, data_dir, out_dir).filter(
        SearchShape(spark, box).meets_extent()
    )
    return matches.select("line_id", "collection", *_EXTENT_COLUMNS)


def search_features_in_radius(
    spark: SparkSession,
    data_dir: str,
    x: float = 30.5,
    y: float = 50.5,
    radius: float = 0.5,
    out_dir: str | None = None,
) -> DataFrame:
    """Store raw features by location, then use SQL to find those within ``radius`` of a point.

    ``distance`` is measured to the nearest point of the geometry and is 0 inside a polygon. The circle's extent is
    pushed down to the scan, so only nearby row groups are read. Records without a usable geometry are quarantined.
    """
    statement = """
        SELECT line_id, collection, geometry.type AS geometry_type, ST_Distance(geometry, ST_Point(:x, :y)) AS distance
        FROM stored_features WHERE ST_DWithin(geometry, ST_Point(:x, :y), :reach)"""
    params = {"x": x, "y": y, "reach": radius + DISTANCE_TOLERANCE}
    return sql.query(
        spark,
        statement,
        params,
        stored_features=_store_and_reload_features(spark, data_dir, out_dir),
    )


def search_stored_boundaries(
    spark: SparkSession,
    data_dir: str,
    shape: str = SEARCH_BOX,
    cql2_filter: str = ADMIN_LEVEL_3_FILTER,
    out_dir: str | None = None,
) -> DataFrame:
    """Store boundaries by location, then query them with a WKT geometry and a CQL2 filter, both pushed down."""
    path = out_dir or new_staging_path(spark, "store")
    columns = tables.column_types("boundaries")
    predicate = F.expr(cql2.to_sql(cql2.parse_json(cql2_filter), columns))
    predicate &= SearchShape(spark, shape).as_second("intersects")
    boundaries = tables.shapes(
        spark, data_dir, "boundaries", *columns, "'boundaries' AS collection"
    )
    store.write_store(boundaries.filter(geometry.is_non_empty("geometry")), path)
    return (
        store.read_store(spark, path)
        .filter(predicate)
        .select("boundary_id", "name", "admin_level")
    )


def feature_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table that holds each feature's latest record and its ``first_received`` timestamp."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        return last_per_key(
            df, ["feature_id"], _INGESTION_ORDER, first_received=F.min("first_received")
        )

    schema = f"{tables.TABLES['raw_features'].schema}, first_received TIMESTAMP"
    return KeyedTable(
        spark, f"{path}/table", schema, ["feature_id"], get_latest_records
    )


def upsert_feature_table(
    spark: SparkSession,
    data_dir: str,
    cut: str = CUTOFF_TIMESTAMP,
    out_dir: str | None = None,
) -> DataFrame:
    """Load each feature's latest record before the cutoff timestamp, then upsert the records received since.

    Returns one row per feature, marked as kept, updated or inserted. Records with no ``feature_id`` are quarantined.
    """
    path = out_dir or new_staging_path(spark, "features")
    cutoff = datetimes.timestamp_literal(cut)
    records = tables.read(spark, data_dir, "raw_features")
    invalid_records = records.filter("feature_id IS NULL").withColumn(
        "reason", F.lit("no feature_id")
    )
    write_quarantine(invalid_records, path, "lines name no feature")
    valid_records = records.filter("feature_id IS NOT NULL").withColumn(
        "first_received", F.col("received_at")
    )
    table = feature_table(spark, path)
    table.merge(valid_records.filter(f"received_at < {cutoff}"))
    table.merge(valid_records.filter(f"received_at >= {cutoff}"))
    action = f"""CASE WHEN first_received >= {cutoff} THEN 'inserted' WHEN received_at < {cutoff} THEN 'kept'
                      ELSE 'updated' END"""
    return table.read().selectExpr(
        "feature_id",
        "line_id",
        "collection",
        "received_at",
        "properties",
        "geometry",
        f"{action} AS action",
    )


def feature_change_report(
    spark: SparkSession, data_dir: str, cut: str = CUTOFF_TIMESTAMP
) -> DataFrame:
    """Return features that were added, moved or edited since the cutoff timestamp.

    Both snapshots come from a single aggregation. Geometry and properties are hashed to avoid shuffling the full text.
    """
    records = tables.read(spark, data_dir, "raw_features").filter(
        "feature_id IS NOT NULL"
    )
    state = "struct(received_at, line_id, unhex(sha2(geometry, 256)) AS shape, unhex(sha2(properties, 256)) AS content)"
    snapshots = (
        records.selectExpr("feature_id", f"{state} AS state")
        .groupBy("feature_id")
        .agg(
            F.expr(
                f"max(state) FILTER (WHERE state.received_at < {datetimes.timestamp_literal(cut)}) AS old"
            ),
            F.max("state").alias("new"),
        )
    )
    change = """CASE WHEN old IS NULL THEN 'added'
                     WHEN old.content <=> new.content THEN IF(old.shape <=> new.shape, NULL, 'moved')
                     ELSE IF(old.shape <=> new.shape, 'edited', 'both') END"""
    changes = snapshots.selectExpr(
        "feature_id",
        f"{change} AS change",
        "old.line_id AS old_line_id",
        "new.line_id AS new_line_id",
    )
    return changes.filter("change IS NOT NULL")


def export_feature_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export observations, ordered by ID, as linked GeoJSON pages of 2000 features.

    Reads the pages back and returns a summary of each to verify the export. A rerun overwrites the export.
    """
    path = out_dir or new_staging_path(spark, "export")
    observations = tables.points(spark, data_dir, "observations").distinct()
    exports.export_pages(_with_point_geometry(observations), "obs_id", path)
    obs_id = f"bigint({jsontext.number_text('value')})"
    raw_ids = f"transform(features, feature -> {jsontext.extract_fields('feature.properties', ['obs_id'])}.obs_id)"
    pages = with_columns_once(
        exports.read_exported_pages(spark, path),
        ids=f"transform({raw_ids}, value -> {obs_id})",
    )
    return pages.selectExpr(
        "page_no",
        "bigint(size(features)) AS n_features",
        "bigint(size(array_compact(features.geometry))) AS n_located",
        "array_min(ids) AS first_obs_id",
        "array_max(ids) AS last_obs_id",
        "next_href IS NOT NULL AS has_next",
    )


def export_and_reload_feature_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Round-trip places through newline-delimited GeoJSON to show that the format is lossless."""
    path = out_dir or new_staging_path(spark, "export")
    exports.export_lines(
        _with_point_geometry(tables.points(spark, data_dir, "places")), path
    )
    reloaded = exports.read_exported_lines(
        spark, path, CollectionSchema(tables.column_types("places"))
    )
    return reloaded.selectExpr(
        "* EXCEPT (geometry)", "geometry.xmin AS x", "geometry.ymin AS y"
    )


def export_and_reload_wkb(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all raw features as Parquet with WKB geometries for use by other spatial tools.

    Returns one row per reloaded record with its WKB bytes, geometry type and extent. Records whose geometry cannot
    be parsed are exported with a null geometry and also quarantined. A rerun overwrites the export.
    """
    path = out_dir or new_staging_path(spark, "export")
    records = _read_validated_features(spark, data_dir)
    write_quarantine(
        records.filter("reason = 'unreadable'").drop("geometry"),
        path,
        "lines have an unreadable geometry",
    )
    exports.export_wkb(records.drop("reason", "geometry_text"), f"{path}/table")
    return exports.read_exported_wkb(spark, f"{path}/table").selectExpr(
        "line_id",
        "collection",
        "geometry.type AS geometry_type",
        *_EXTENT_COLUMNS,
        "hex(wkb) AS wkb_hex",
    )


def extract_layers_by_zone(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clip roads and parcels to each polygonal zone and export them partitioned by zone and layer.

    Returns one row per zone and feature, with the clipped geometry as WKT and its ``size`` (length or area). Slivers
    are dropped. The exported files also include the feature attributes. A rerun overwrites the extracts.
    """
    zones = tables.shapes(spark, data_dir, "zones", "zone_id").filter(
        F.col("geometry.type").isin(*geometry.POLYGONAL_TYPES)
    )
    extracts = []
    for layer, measure in (("roads", measures.length), ("parcels", measures.area)):
        id_column, *attributes = tables.column_types(layer)
        features = tables.shapes(
            spark, data_dir, layer, f"{id_column} AS feature_id", *attributes
        )
        clipped = (
            clip(features, zones)
            .selectExpr("b.zone_id", f"'{layer}' AS layer", "a.*", "piece")
            .drop("geometry")
        )
        non_slivers = with_columns_once(clipped, size=measure("piece")).filter(
            F.col("size") > SLIVER_TOLERANCE
        )
        extracts.append(
            non_slivers.withColumn("wkt", F.expr(wkt.write("piece"))).drop("piece")
        )
    combined = DataFrame.unionByName(*extracts, allowMissingColumns=True)
    exported = exports.export_partitioned(
        combined, ["zone_id", "layer"], out_dir or new_staging_path(spark, "extracts")
    )
    return exported.select("zone_id", "layer", "feature_id", "size", "wkt")


def _read_validated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw features with the parsed geometry, its source text and a ``reason`` if the geometry is unusable."""
    records = tables.with_geometry(
        tables.read_repartitioned(spark, data_dir, "raw_features"), "raw_features"
    )
    return checkpoint(
        records.withColumn(
            "reason", F.expr(geometry.parse_status("geometry_text", "geometry", "NULL"))
        )
    )


def _store_and_reload_features(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    path = out_dir or new_staging_path(spark, "store")
    records = _read_validated_features(spark, data_dir)
    write_quarantine(
        records.filter("reason IS NOT NULL").drop("geometry"),
        path,
        "lines have no usable geometry",
    )
    store.write_store(
        records.filter("reason IS NULL").drop("reason", "geometry_text"),
        f"{path}/table",
    )
    return store.read_store(spark, f"{path}/table")


def _with_point_geometry(points: DataFrame) -> DataFrame:
    return points.withColumn("geometry", F.expr(geometry.from_xy("x", "y"))).drop(
        "x", "y"
    )


_LATEST_RECORD_SQL = "QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY received_at DESC, line_id DESC) = 1"

UPSERT_FEATURE_TABLE_SQL = f"""
    SELECT feature_id, line_id, collection, received_at, properties, geometry,
           CASE WHEN bool_and(received_at >= TIMESTAMPTZ '{CUTOFF_TIMESTAMP}') OVER (PARTITION BY feature_id) THEN 'inserted'
                WHEN bool_and(received_at < TIMESTAMPTZ '{CUTOFF_TIMESTAMP}') OVER (PARTITION BY feature_id) THEN 'kept'
                ELSE 'updated' END AS action
    FROM raw_features WHERE feature_id IS NOT NULL {_LATEST_RECORD_SQL}"""

FEATURE_CHANGE_REPORT_SQL = f"""
    SELECT feature_id,
           CASE WHEN earlier.line_id IS NULL THEN 'added'
                WHEN earlier.properties IS NOT DISTINCT FROM latest.properties THEN 'moved'
                WHEN earlier.geometry IS NOT DISTINCT FROM latest.geometry THEN 'edited' ELSE 'both' END AS change,
           earlier.line_id AS old_line_id, latest.line_id AS new_line_id
    FROM (SELECT * FROM raw_features WHERE feature_id IS NOT NULL {_LATEST_RECORD_SQL}) AS latest
    LEFT JOIN (SELECT * FROM raw_features WHERE received_at < TIMESTAMPTZ '{CUTOFF_TIMESTAMP}' {_LATEST_RECORD_SQL}) AS earlier
        USING (feature_id)
    WHERE earlier.line_id IS NULL OR earlier.properties IS DISTINCT FROM latest.properties
       OR earlier.geometry IS DISTINCT FROM latest.geometry"""
