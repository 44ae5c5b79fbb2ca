"""Connected components and shortest paths in spatial graphs.

Edges are spatially partitioned into blocks of bounded size. Each task solves one block, and Spark merges the
results at nodes shared between blocks. The number of iterations depends on how many blocks a path crosses,
not on how many edges it has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurequery.functions import geometry, measures
from featurequery.kernels import graphs
from featurequery.operators.segments import paths
from featurequery.plans.joins import lookup_join
from featurequery.plans.ordering import range_partition
from featurequery.plans.staging import checkpoint, stage

_BLOCK_DDL = "block INT, x ARRAY<DOUBLE>, y ARRAY<DOUBLE>, first ARRAY<INT>, neighbour ARRAY<INT>, length ARRAY<DOUBLE>"
_SEARCHED_DDL = (
    "block INT, doors ARRAY<INT>, reached ARRAY<DOUBLE>, improved ARRAY<INT>"
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for ``(source, target)`` edges, labelling each component by its lowest node id.

    Node ids are integers. Optional ``x`` and ``y`` columns give each edge's approximate location for
    partitioning; without them, edges are partitioned by their lower node id. Each iteration contracts the
    components within each block, leaving a much smaller graph of local roots.
    """
    sort_key = (
        geometry.z_order("x", "y")
        if "x" in edges.columns
        else "bigint(least(source, target))"
    )
    staged_edges = stage(
        edges.selectExpr("bigint(source)", "bigint(target)", f"{sort_key} AS place")
    )
    edges = staged_edges.rows
    edge_count = staged_edges.count
    contractions = []
    while edge_count or not contractions:
        blocks = range_partition(edges, edge_count, ["place", "source", "target"])
        roots = blocks.mapInArrow(
            graphs.local_roots, "node BIGINT, root BIGINT, place BIGINT"
        )
        # A node has at most one row per block, so this window is small even for high-degree nodes.
        by_root = Window.partitionBy("node").orderBy("root")
        ranked = roots.withColumns(
            {
                "component": F.first("root").over(by_root),
                "rank": F.row_number().over(by_root),
            }
        )
        merged = stage(ranked, open="count_if(root != component)")
        contractions.append(merged.rows.filter("rank = 1").select("node", "component"))
        edges = merged.rows.filter("root != component").selectExpr(
            "root AS source", "component AS target", "place"
        )
        edge_count = merged.metrics["open"]
    labels = contractions.pop()
    for contraction in reversed(contractions):
        relabelled = lookup_join(
            contraction,
            stage(labels.toDF("component", "merged")),
            ["component"],
            "left",
        )
        labels = relabelled.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return labels


def links(lines: DataFrame) -> DataFrame:
    """Convert each line of each geometry to a link from ``(x1, y1)`` to ``(x2, y2)`` with its ``length``."""
    endpoint_indices = {"x1": 1, "y1": 2, "x2": -2, "y2": -1}
    return (
        paths(lines)
        .filter("_path.dim = 1")
        .selectExpr(
            "* EXCEPT (_path)",
            *(
                f"element_at(_path.xy, {index}) AS {name}"
                for name, index in endpoint_indices.items()
            ),
            f"{measures.path_length('_path.xy')} AS length",
        )
    )


def extract_nodes(network: DataFrame, *columns: str) -> DataFrame:
    """Return one row per link endpoint, with the given columns followed by ``x`` and ``y``."""
    return network.selectExpr(*columns, "stack(2, x1, y1, x2, y2) AS (x, y)")


def find_line_components(lines: DataFrame, id_column: str) -> DataFrame:
    """Return ``(id_column, component_id, component_size)`` for lines connected by exactly equal endpoints."""
    endpoints = checkpoint(extract_nodes(links(lines), f"{id_column} AS source"))
    junctions = stage(endpoints.groupBy("x", "y").agg(F.min("source").alias("target")))
    labels = connected_components(lookup_join(endpoints, junctions, ["x", "y"])).toDF(
        id_column, "component_id"
    )
    sizes = stage(
        labels.groupBy("component_id").agg(F.count("*").alias("component_size"))
    )
    return lookup_join(labels, sizes, ["component_id"]).select(
        id_column, "component_id", "component_size"
    )


def shortest_distances(network: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(x, y, distance)`` with each node's shortest-path distance to any of ``sources``.

    ``network`` holds undirected :func:`links`. The distance is null if no source is reachable. Each block is
    packed once into a single row of arrays. Its entry nodes (``doors``) are the sources and the nodes shared
    with other blocks. Each iteration shuffles only the entry nodes whose distance improved, and searches only
    the affected blocks again.
    """
    staged = stage(
        network.selectExpr(
            "x1", "y1", "x2", "y2", "length", f"{geometry.z_order('x1', 'y1')} AS place"
        )
    )
    partitioned = range_partition(
        staged.rows, staged.count, ["place", "x1", "y1", "x2", "y2", "length"]
    ).distinct()
    block_links = partitioned.selectExpr(
        "spark_partition_id() AS block", "* EXCEPT (place)"
    )
    blocks = checkpoint(block_links.mapInArrow(graphs.pack_links, _BLOCK_DDL))

    entry_nodes = _find_entry_nodes(blocks, sources)
    # Route a shared node's updates through its replica in the lowest block, so the link count stays linear for hubs.
    replica_links = entry_nodes.filter("block != home.block").selectExpr(
        "stack(2, block, door, home, home.block, home.door, struct(block, door)) AS (block, door, onward)"
    )
    messages = entry_nodes.filter("source").selectExpr(
        "block", "door", "0D AS distance"
    )
    block_entries = entry_nodes.groupBy("block").agg(
        F.sort_array(F.collect_list("node")).alias("doors")
    )
    state = checkpoint(
        block_entries.selectExpr(
            "*", "array_repeat(double('inf'), size(doors)) AS reached"
        )
    )
    while (
        pending := stage(
            messages.groupBy("block").agg(
                F.expr("collect_list(struct(door, distance)) AS offers")
            )
        )
    ).count:
        active = stage(lookup_join(state, pending, ["block"]))
        searched = lookup_join(blocks.drop("x", "y"), active, ["block"]).mapInArrow(
            graphs.pass_on, _SEARCHED_DDL
        )
        inactive = lookup_join(state, pending, ["block"], "left_anti")
        updated = checkpoint(searched.unionByName(inactive, allowMissingColumns=True))
        improved_sql = "inline(transform(improved, n -> struct(n AS door, reached[n] AS distance)))"
        propagated = lookup_join(
            replica_links,
            stage(updated.selectExpr("block", improved_sql)),
            ["block", "door"],
        )
        messages = propagated.selectExpr("onward.*", "distance")
        state = updated.drop("improved")
    converged = lookup_join(blocks, stage(state), ["block"], "left")
    distances = converged.mapInArrow(
        graphs.settle_nodes, "x DOUBLE, y DOUBLE, distance DOUBLE"
    )
    return distances.groupBy("x", "y").agg(
        F.expr("nullif(min(distance), double('inf')) AS distance")
    )


def _find_entry_nodes(blocks: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each block's entry nodes with their index (``door``) and replica in the lowest block (``home``)."""
    nodes = blocks.selectExpr(
        "block", "posexplode(arrays_zip(x, y)) AS (node, at)"
    ).select("block", "node", "at.*")
    by_position = Window.partitionBy("x", "y")
    return checkpoint(
        nodes.withColumn("shared", F.count("*").over(by_position) > 1)
        .join(
            sources.selectExpr("x", "y", "true AS source").distinct(),
            ["x", "y"],
            "left",
        )
        .filter("shared OR source")
        .withColumn(
            "door", F.row_number().over(Window.partitionBy("block").orderBy("node")) - 1
        )
        .withColumn("home", F.min(F.struct("block", "door")).over(by_position))
    )
