"""Load typed features from dataset metadata and logged response pages, and report on load quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery import sql
from featurequery.functions import cql2, datetimes, geojson, jsontext
from featurequery.jobs import tables
from featurequery.jobs.searches import ADMIN_LEVEL_3_FILTER, well_formed_requests
from featurequery.jobs.spatial_filters import BBOX_COLUMNS, SEARCH_BOX
from featurequery.operators.search import search
from featurequery.operators.spatial_filter import SearchShape
from featurequery.plans.staging import new_staging_path, stage_columns
from featurequery.sources import catalog, pages, scans, store
from featurequery.sources.catalog import DEFAULT_PROJECT
from featurequery.sources.quarantine import write_quarantine
from featurequery.sources.resumable import ResumableLoad

DISTRICTS_DATASET_ID = "district-outlines"
_FEATURE_KEY = ("scan_id", "page_no", "position")


def read_dataset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dataset metadata to catch malformed documents before they fail a load.

    Returns one row per dataset. Alias, provider, maximum page size and counts are null if the document is unreadable.
    """
    return _load_catalog(spark, data_dir).selectExpr(
        "* EXCEPT (collections)",
        "array_size(collections) AS n_collections",
        "array_size(flatten(collections.fields)) AS n_fields",
    )


def infer_dataset_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each collection's schema from its metadata, without reading any features.

    Returns one row per declared field and geometry. Fields with unsupported types are marked as dropped and have no
    position.
    """
    return catalog.list_collection_columns(_load_catalog(spark, data_dir))


def resolve_scan_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults and the provider's page limit to each scan, or report why it cannot run.

    Returns one row per scan. Scans with status ``ok`` include the JSON request for their first page.
    """
    resolved = catalog.resolve_scans(
        tables.read(spark, data_dir, "scans"), _load_catalog(spark, data_dir)
    )
    return resolved.select(
        "scan_id",
        "project_id",
        "collection_id",
        "status",
        "page_limit",
        "clamped",
        "request",
    )


def decode_feature_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode every successful response into one row per feature, including pages that no pagination link reaches.

    Properties and geometry are JSON strings. Malformed pages produce no rows and are quarantined with their body.
    """
    responses = pages.filter_successful_responses(
        tables.read_repartitioned(spark, data_dir, "feature_pages")
    ).dropDuplicates(["response_id"])
    decoded = stage_columns(
        pages.decode(responses).withColumn(
            "body", F.expr("IF(reason IS NULL, NULL, body)")
        )
    )
    malformed_pages = decoded.filter("reason IS NOT NULL").drop("features", "next_href")
    write_quarantine(
        malformed_pages,
        out_dir or new_staging_path(spark, "pages"),
        "pages are unreadable",
    )
    return pages.explode_features(decoded, "response_id", "scan_id").selectExpr(
        "response_id",
        "position",
        "scan_id",
        "geometry.type AS geometry_type",
        f"array_size({jsontext.members('properties')}) AS n_properties",
        f"{jsontext.untag_scalars('properties')} AS properties",
        f"{geojson.write('geometry')} AS geometry",
    )


def count_scan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scan's pages and features and report its outcome, since counts alone would hide incomplete scans.

    Returns one row per scan. Counts follow the pagination links, and the outcome is complete, missing, unreadable or
    loop.
    """
    return scans.ScanResult(*_read_scans_and_pages(spark, data_dir)).endings.select(
        "scan_id", "n_pages", "n_features", "outcome"
    )


def audit_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the state of every page URL to diagnose where and why a scan stopped early.

    Returns one row per scan and fetched or expected URL. The state is read, missing, unreadable or unreached.
    """
    return scans.ScanResult(*_read_scans_and_pages(spark, data_dir)).audit()


def load_dataset(
    spark: SparkSession,
    data_dir: str,
    dataset: str = DISTRICTS_DATASET_ID,
    project: str = DEFAULT_PROJECT,
    collection: str | None = None,
    cql2_filter: str | None = None,
    shape: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load a collection's logged scans using the schema declared in its metadata.

    Returns one row per scan, page and position, with the geometry as GeoJSON. An optional CQL2-JSON filter and WKT or
    GeoJSON shape restrict the load to matching, intersecting features. Incomplete scans keep their partial results
    and are reported in the quarantine. Raises ``DatasetError`` for an unknown dataset or an unreadable document.
    """
    features = _load(
        spark, data_dir, out_dir, dataset, project, collection, cql2_filter, shape
    )
    return as_geojson_rows(features, after="position")


def load_and_search(
    spark: SparkSession,
    data_dir: str,
    shape: str = SEARCH_BOX,
    cql2_filter: str = ADMIN_LEVEL_3_FILTER,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the districts that intersect a shape (including touching it) and match a filter, by default admin level 3.

    Runs end to end, from metadata and raw pages to the spatial query result. Incomplete scans are reported.
    """
    matches = _load(spark, data_dir, out_dir, cql2_filter=cql2_filter, shape=shape)
    return matches.select(*_FEATURE_KEY, "name", "admin_level", *BBOX_COLUMNS)


def load_store_and_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the districts into a spatially sorted table and run the stored boundary searches against it.

    Returns one row per request and feature. Requests with a shape read only the row groups near their bounding boxes.
    Incomplete scans are reported under ``load``. Requests that are invalid or reference a column missing from the
    districts are reported under ``requests``. Rerunning overwrites the table.
    """
    output_path = out_dir or new_staging_path(spark, "store")
    districts = _load(spark, data_dir, f"{output_path}/load")
    store.write_store(
        districts.withColumn("collection", F.lit(DISTRICTS_DATASET_ID)),
        f"{output_path}/table",
    )
    searchable_columns = dict(
        tables.column_types("boundaries").items() & districts.dtypes
    )
    requests = well_formed_requests(
        spark, data_dir, f"{output_path}/requests", boundaries=searchable_columns
    )
    columns = (*_FEATURE_KEY, "name", "admin_level", "population")
    return search(
        store.read_store(spark, f"{output_path}/table"),
        requests.filter("collection = 'boundaries'"),
        *columns,
    )


def load_and_outer_join(
    spark: SparkSession,
    data_dir: str,
    cell_size: float = 0.05,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the districts and left join them to intersecting roads in SQL, keeping districts with no roads.

    The grid-cell join carries only keys and bounding boxes. Geometries are joined back for the candidate pairs.
    """
    statement = """
        WITH d AS (
            SELECT scan_id, page_no, position, box, explode(cells) AS cell
            FROM (SELECT *, ST_Envelope(geometry) AS box, ST_Cells(geometry, :size) AS cells FROM districts)),
        r AS (
            SELECT road_id, box, explode(cells) AS cell
            FROM (SELECT *, ST_Envelope(geometry) AS box, ST_Cells(geometry, :size) AS cells FROM road_shapes)),
        candidates AS (
            SELECT scan_id, page_no, position, road_id
            FROM d JOIN r ON d.cell = r.cell AND d.cell = ST_SharedCell(d.box, r.box, :size)),
        meeting AS (
            SELECT scan_id, page_no, position, road_id, road_class
            FROM candidates JOIN road_shapes USING (road_id) JOIN districts USING (scan_id, page_no, position)
            WHERE ST_Intersects(districts.geometry, road_shapes.geometry))
        SELECT scan_id, page_no, position, name, road_id, road_class
        FROM districts LEFT JOIN meeting USING (scan_id, page_no, position)"""
    districts = stage_columns(
        _load(spark, data_dir, out_dir).select(*_FEATURE_KEY, "name", "geometry")
    )
    roads = stage_columns(
        tables.shapes(spark, data_dir, "roads", "road_id", "road_class")
    )
    return sql.query(
        spark, statement, {"size": cell_size}, districts=districts, road_shapes=roads
    )


def load_all_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile each scan against its collection's schema to find declared columns that are empty or mistyped.

    Returns one row per scan and retained field. Scans without a usable metadata document are quarantined.
    """
    result = scans.profile_column_completeness(
        tables.read(spark, data_dir, "dataset_docs"),
        *_read_scans_and_pages(spark, data_dir),
    )
    write_quarantine(
        result.rejected,
        out_dir or new_staging_path(spark, "datasets"),
        "scans have no usable dataset document",
    )
    return result.rows


def resume_stopped_load(
    spark: SparkSession,
    data_dir: str,
    stopped_at: str = "2025-03-08T00:00:00Z",
    out_dir: str | None = None,
) -> DataFrame:
    """Load the pages fetched before ``stopped_at``, then resume from the saved progress to load the rest.

    Returns one row per non-empty stored page, with the run that wrote it. The features match those of an
    uninterrupted load.
    """
    output_path = out_dir or new_staging_path(spark, "load")
    all_scans, responses = _read_scans_and_pages(spark, data_dir)
    ResumableLoad(spark, output_path).run(
        all_scans,
        responses.filter(f"fetched_at < {datetimes.timestamp_literal(stopped_at)}"),
    )
    resumed_load = ResumableLoad(spark, output_path)
    resumed_load.run(all_scans, responses)
    feature_counts = (
        resumed_load.features()
        .groupBy("scan_id", "page_no")
        .agg(F.count("*").alias("n_features"))
    )
    return feature_counts.join(resumed_load.progress(), ["scan_id", "page_no"]).select(
        "scan_id", "page_no", "href", "n_features", "run"
    )


def as_geojson_rows(features: DataFrame, after: str) -> DataFrame:
    """Serialize the geometry column, if present, to GeoJSON and insert ``geometry_type`` after column ``after``."""
    if not dict(features.dtypes).get("geometry", "").startswith("struct"):
        return features
    columns = features.columns
    insert_index = features.columns.index(after) + 1
    # Use positional aliases because two field names may differ only in case.
    aliases = [f"column_{i}" for i in range(len(columns) - 1)]
    serialized = features.toDF(*aliases, "geometry").selectExpr(
        *aliases[:insert_index],
        "geometry.type",
        *aliases[insert_index:],
        geojson.write("geometry"),
    )
    return serialized.toDF(
        *columns[:insert_index], "geometry_type", *columns[insert_index:]
    )


def _load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    dataset: str = DISTRICTS_DATASET_ID,
    project: str = DEFAULT_PROJECT,
    collection: str | None = None,
    cql2_filter: str | None = None,
    shape: str | None = None,
) -> DataFrame:
    documents = tables.read(spark, data_dir, "dataset_docs")
    filters = (
        cql2.parse_json(cql2_filter) if cql2_filter else None,
        SearchShape(spark, shape) if shape else None,
    )
    result = scans.load_collection(
        documents,
        *_read_scans_and_pages(spark, data_dir),
        dataset,
        project,
        collection,
        *filters,
    )
    write_quarantine(
        result.rejected,
        out_dir or new_staging_path(spark, "dataset"),
        "scans broke off at a missing, unreadable or repeated page",
    )
    return result.rows


def _load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.read_catalog(
        tables.read_repartitioned(spark, data_dir, "dataset_docs")
    )


def _read_scans_and_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.read(spark, data_dir, "scans"), tables.read_repartitioned(
        spark, data_dir, "feature_pages"
    )
