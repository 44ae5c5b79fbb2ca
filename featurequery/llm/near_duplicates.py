"""Near-duplicate detection using weighted MinHash with LSH banding, verified by weighted Jaccard similarity.

A duplicate class is a connected component of the verified edges, so a bucket's pairs are never materialised:

1. Exact duplicates are represented by the document with the lowest ID.
2. Each bucket member is compared with the bucket's leader (lowest ID). This connects most duplicate groups in
   linear time, regardless of their size.
3. If a bucket still has several components, members outside the largest one are compared with all the others, in
   bounded-size tiles that emit only edges joining two components. This ensures no connection is missed.
"""

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurequery.kernels.arrays import run_start_mask, lists
from featurequery.llm import words
from featurequery.llm.batches import (
    join_lookup_column,
    map_text_batches,
    broadcast_model,
)
from featurequery.llm.shingles import (
    WeightedMinHashSampler,
    TfIdfWeighting,
    fit_weighting,
)
from featurequery.operators.graph import connected_components
from featurequery.plans.columns import first_per_key
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import Staged, stage, stage_table

# A tile compares two blocks of about this many shingles. A per-text overhead also bounds the number of texts.
_BLOCK_SHINGLES = 150_000
_SHINGLES_PER_TEXT = 50
# Allow for floating-point error in weight sums, so pairs exactly at the threshold are not dropped.
_ROUNDING_TOLERANCE = 1e-9


def find_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 24,
    band_samples: int = 5,
    rare_fraction: float = 0.01,
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id`` (the lowest ID in its class) and ``kept`` (true for that ID).

    Documents are linked if they share a band and their weighted Jaccard similarity is at least ``threshold``; see
    :func:`~featurequery.llm.shingles.fit_weighting` for the weights. A pair at the threshold shares a band with
    probability ``1 - (1 - threshold ** band_samples) ** bands``, which is 0.9999 by default.

    A text that is null or has no words forms a singleton class. Rows with the same ``doc_id`` are treated as one
    document and counted in ``n_rows``. Rows with a null ``doc_id`` are dropped. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset=["doc_id"])
    weighting = broadcast_model(
        docs.sparkSession, fit_weighting(docs, shingle_words, rare_fraction)
    )
    signatures = stage_table(
        _compute_signatures(texts, weighting, bands, band_samples)
    ).rows

    unique_docs = stage_table(
        first_per_key(signatures.filter("size > 0"), ["digest"], ["doc_id"])
    ).rows
    doc_buckets = unique_docs.select("doc_id", F.explode("buckets").alias("bucket"))
    leaders = (
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    members = stage_table(
        lookup_join(doc_buckets, stage_table(leaders.drop("n")), ["bucket"])
    ).rows
    sizes = unique_docs.select("doc_id", "size").join(
        members.select("doc_id").distinct(), "doc_id"
    )
    candidates = stage_table(
        lookup_join(texts, stage(sizes), ["doc_id"]).distinct()
    ).rows

    def find_components(groups: DataFrame) -> Staged:
        return stage(
            connected_components(
                _find_similarity_edges(
                    groups, candidates, weighting, threshold, block_shingles
                )
            )
        )

    leader_components = find_components(_group_by_leader(members))
    merged_components = find_components(
        _group_by_largest_component(
            _relabel_classes(
                members.withColumn("class_id", F.col("doc_id")), leader_components
            )
        )
    )

    digest_groups = (
        signatures.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("n"))
    )
    with_original = lookup_join(
        signatures.select("doc_id", "digest"),
        stage(digest_groups.filter("n > 1")),
        ["digest"],
        "left",
    )
    exact_classes = with_original.selectExpr(
        "doc_id", "coalesce(original, doc_id) AS class_id"
    )
    by_doc = _relabel_classes(
        _relabel_classes(exact_classes, leader_components), merged_components
    ).groupBy("doc_id")
    classes = by_doc.agg(
        F.min("class_id").alias("class_id"), F.count("*").alias("n_rows")
    )
    return classes.selectExpr(
        "doc_id", "class_id", "doc_id = class_id AS kept", "n_rows"
    )


def keep_one_per_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``doc_id`` kept by :func:`find_duplicate_classes`.

    All rows with a null ``doc_id`` are retained.
    """
    keep_flags = stage(
        classes.filter("NOT kept OR n_rows > 1").select("doc_id", "kept"),
        repeated="count_if(kept)",
    )
    flagged, flag_col = join_lookup_column(
        docs, keep_flags, {"doc_id": F.col("doc_id").cast("long")}, "kept"
    )
    deduplicated = flagged.filter(F.isnull(flag_col))
    if keep_flags.metrics["repeated"]:
        duplicate_groups = flagged.filter(F.col(flag_col)).groupBy("doc_id")
        deduplicated = deduplicated.union(
            duplicate_groups.agg(
                F.min_by(F.struct("*"), F.struct("text")).alias("row")
            ).select("row.*")
        )
    return deduplicated.drop(flag_col)


def _compute_signatures(
    texts: DataFrame,
    weighting: Callable[[], TfIdfWeighting],
    bands: int,
    band_samples: int,
) -> DataFrame:
    """Compute each row's text ``digest``, shingle count and one LSH bucket per band."""
    sampler = broadcast_model(
        texts.sparkSession, WeightedMinHashSampler(bands * band_samples)
    )

    def compute_batch_signatures(batch: pa.RecordBatch) -> dict:
        bags = weighting().bags(batch["text"])
        sample_hashes = words.combine_hashes(
            sampler().samples(bags), np.arange(bands * band_samples)
        )
        buckets = sample_hashes.reshape(-1, band_samples).sum(axis=1).view(np.int64)
        size = np.bincount(bags.row, minlength=len(batch))
        key_columns = {name: batch[name] for name in ("doc_id", "digest")}
        return key_columns | {
            "size": size,
            "buckets": lists(buckets, (size > 0) * bands),
        }

    with_digest = texts.withColumn(
        "digest", F.substring(F.unhex(F.sha2("text", 256)), 1, 16)
    )
    return map_text_batches(
        with_digest,
        compute_batch_signatures,
        "doc_id BIGINT, digest BINARY, size BIGINT, buckets ARRAY<BIGINT>",
    )


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Build one comparison group (``arena``) per leader, to compare it with the members of all its buckets."""
    group_exprs = (
        "leader AS arena",
        "doc_id",
        "doc_id AS class_id",
        "doc_id = leader AS challenges",
    )
    return members.selectExpr(*group_exprs).distinct()


def _group_by_largest_component(members: DataFrame) -> DataFrame:
    """Build comparison groups (``arena``) from multi-component buckets, keyed by each bucket's largest component.

    Members outside that component are marked as probes (``challenges``), to be compared with the whole group.
    """
    # Leaders have already been compared with every member of their bucket.
    non_leaders = members.filter("doc_id != leader")
    sizes_by_bucket = (
        non_leaders.groupBy("bucket", "class_id").count().groupBy("bucket")
    )
    largest_components = sizes_by_bucket.agg(
        F.expr("min_by(class_id, struct(-count, class_id)) AS arena"),
        F.count("*").alias("n"),
    )
    assigned = lookup_join(
        non_leaders, stage(largest_components.filter("n > 1").drop("n")), ["bucket"]
    )
    return assigned.selectExpr(
        "arena", "doc_id", "class_id", "class_id != arena AS challenges"
    ).distinct()


def _find_similarity_edges(
    groups: DataFrame,
    candidates: DataFrame,
    weighting: Callable[[], TfIdfWeighting],
    threshold: float,
    block_shingles: int,
) -> DataFrame:
    """Return enough ``(source, target)`` class edges to connect each probe to all similar documents in its group.

    Within each group (``arena``), probes (``challenges``) and other members are hash-partitioned into separate
    blocks, with probe blocks numbered first. A tile pairs a probe block with itself or with any later block.
    """
    cost = f"size + {_SHINGLES_PER_TEXT}"
    block_count_exprs = (
        F.expr(
            f"ceil(sum(IF(challenges, {cost}, 0)) / {block_shingles:d}) AS challenging"
        ),
        F.expr(f"ceil(sum(IF(challenges, 0, {cost})) / {block_shingles:d}) AS waiting"),
    )
    members = stage(groups.join(candidates.select("doc_id", "size"), "doc_id")).rows
    block_counts = stage(
        members.groupBy("arena").agg(*block_count_exprs),
        crowded="count_if(challenging > 1)",
    )
    if block_counts.metrics["crowded"]:
        large_group_docs = (
            lookup_join(members, block_counts, ["arena"])
            .filter("challenging > 1")
            .select("doc_id")
            .distinct()
        )
        isolated_docs = _find_isolated_docs(
            candidates.join(large_group_docs, "doc_id"), weighting, threshold
        ).withColumn("alone", F.lit(True))
        flagged = lookup_join(members, block_counts, ["arena"]).join(
            isolated_docs, "doc_id", "left"
        )
        members = stage(
            flagged.filter("challenging = 1 OR alone IS NULL").select(*members.columns)
        ).rows
        block_counts = stage(
            members.groupBy("arena").agg(*block_count_exprs).filter("challenging > 0")
        )

    block_expr = "IF(challenges, pmod(xxhash64(doc_id), challenging), challenging + pmod(xxhash64(doc_id), waiting))"
    tiled = (
        lookup_join(members.drop("size"), block_counts, ["arena"])
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0L, challenging + IF(challenges, waiting, 0) - 1))"
            ),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .join(candidates, "doc_id")
        .select("arena", "low", "high", "block", "class_id", "text")
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, weighting(), threshold)

    return tiled.groupBy("arena", "low", "high").applyInArrow(
        verify_tile, "source BIGINT, target BIGINT"
    )


def _find_isolated_docs(
    texts: DataFrame, weighting: Callable[[], TfIdfWeighting], threshold: float
) -> DataFrame:
    """Return the ``doc_id`` of each text with too much weight in unshared shingles to match any other text.

    These documents cause bucket skew when many otherwise different documents share one passage.
    """

    def compute_weight_fractions(batch: pa.RecordBatch) -> dict:
        row, shingle, weight = weighting().bags(batch["text"])
        key_columns = {name: batch[name].take(row) for name in ("doc_id", "version")}
        return key_columns | {
            "shingle": shingle.view(np.int64),
            "share": weight / np.bincount(row, weight)[row],
        }

    versions = texts.select("doc_id", F.xxhash64("text").alias("version"), "text")
    doc_shingles = map_text_batches(
        versions,
        compute_weight_fractions,
        "doc_id BIGINT, version BIGINT, shingle BIGINT, share DOUBLE",
    )
    min_exprs = (F.min(name).alias(name) for name in ("doc_id", "version", "share"))
    unshared = (
        doc_shingles.groupBy("shingle")
        .agg(F.count("*").alias("n"), *min_exprs)
        .filter("n = 1")
        .drop("shingle", "n")
    )
    with_defaults = unshared.unionByName(
        versions.selectExpr("doc_id", "version", "0D AS share")
    )
    unshared_fractions = with_defaults.groupBy("doc_id", "version").agg(
        F.sum("share").alias("share")
    )
    min_fractions = unshared_fractions.groupBy("doc_id").agg(
        F.min("share").alias("share")
    )
    return min_fractions.filter(
        F.col("share") > 1 - threshold + 2 * _ROUNDING_TOLERANCE
    ).select("doc_id")


def _find_spanning_edges(
    tile: pa.Table, weighting: TfIdfWeighting, threshold: float
) -> pa.Table:
    """Compare the texts in a tile's low and high blocks, returning only edges that join unconnected classes."""
    row, shingle, weight = weighting.bags(tile["text"].combine_chunks())
    vocabulary, shingle_ids = np.unique(shingle, return_inverse=True)
    offsets = np.searchsorted(row, np.arange(len(tile) + 1))
    total_weights = np.bincount(row, weight, len(tile))
    block = tile["block"].to_numpy()
    labels = tile["class_id"].to_numpy().copy()
    in_high_block = (block == tile["high"].to_numpy())[row]
    high_starts = np.flatnonzero(run_start_mask(row[in_high_block]))
    high_rows = row[in_high_block][high_starts]
    high_shingle_ids = shingle_ids[in_high_block]
    high_weights = weight[in_high_block]

    edges = []
    probe_weights = np.zeros(len(vocabulary))
    for probe in np.flatnonzero(block == tile["low"].to_numpy()):
        if (labels[high_rows] == labels[probe]).all():
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_weights[shingle_ids[probe_slice]] = weight[probe_slice]
        intersection = np.add.reduceat(
            np.minimum(probe_weights[high_shingle_ids], high_weights), high_starts
        )
        probe_weights[shingle_ids[probe_slice]] = 0
        is_similar = intersection >= (threshold - _ROUNDING_TOLERANCE) * (
            total_weights[probe] + total_weights[high_rows] - intersection
        )
        matched_labels = np.setdiff1d(labels[high_rows[is_similar]], labels[probe])
        edges += [(labels[probe], other) for other in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    source, target = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"source": source, "target": target})


def _relabel_classes(df: DataFrame, components: Staged) -> DataFrame:
    """Replace each ``class_id`` with its component ID, leaving unmatched IDs unchanged."""
    component_lookup = replace(
        components, rows=components.rows.toDF("class_id", "component")
    )
    joined = lookup_join(df, component_lookup, ["class_id"], "left")
    return joined.withColumn("class_id", F.coalesce("component", "class_id")).drop(
        "component"
    )
