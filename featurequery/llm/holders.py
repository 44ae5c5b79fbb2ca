"""Find fingerprints shared by multiple documents and link each duplicate to an earlier occurrence."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from featurequery import settings
from featurequery.kernels.arrays import run_start_mask, lists
from featurequery.llm import words
from featurequery.llm.batches import map_text_batches

_ENTRY_COLUMNS = ("doc_id", "block", "fingerprint")
_PACKED_BUCKET_DDL = (
    "bucket BIGINT, doc_id ARRAY<BIGINT>, block ARRAY<INT>, fingerprint ARRAY<BIGINT>"
)
_MATCHED_DDL = f"{_PACKED_BUCKET_DDL}, source ARRAY<BIGINT>"


def find_shared_fingerprints(
    blocks: DataFrame,
    extract_ngrams: Callable[[pa.Array], words.Grams],
    estimated_count: int,
) -> DataFrame:
    """Return ``(doc_id, block, fingerprints, sources)`` for ``(doc_id, block, text)`` rows that share a fingerprint.

    Each row lists its fingerprints that also occur in a document with a lower ``doc_id``, with the :func:`block_key`
    of one such occurrence as the source. A source row lists the fingerprint with its own key. ``estimated_count`` is
    the approximate number of fingerprints and determines the number of shuffle buckets.
    """
    spark = blocks.sparkSession
    num_buckets = max(
        math.ceil(estimated_count / settings.get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )
    # Sorting also keeps the batches, and therefore the bucket contents, deterministic across task retries.
    sorted_blocks = blocks.select("doc_id", "block", "text").sortWithinPartitions(
        "doc_id", "block"
    )
    bucketed = map_text_batches(
        sorted_blocks,
        lambda batch: _partition_by_fingerprint(
            batch, extract_ngrams(batch["text"]), num_buckets
        ),
        _PACKED_BUCKET_DDL,
    )
    matched = bucketed.groupBy("bucket").applyInArrow(
        lambda parcels: _match_fingerprints(parcels, num_buckets), _MATCHED_DDL
    )
    schema = (
        "doc_id BIGINT, block INT, fingerprints ARRAY<BIGINT>, sources ARRAY<BIGINT>"
    )
    return matched.groupBy("bucket").applyInArrow(_group_by_block, schema)


def block_key(doc_id: np.ndarray, block: np.ndarray) -> np.ndarray:
    return words.combine_hashes(doc_id, block).view(np.int64)


def _partition_by_fingerprint(
    batch: pa.RecordBatch, ngrams: words.Grams, num_buckets: int
) -> dict:
    """Partition a batch's entries by fingerprint into one packed row per bucket.

    For each fingerprint, only the batch's lowest ``doc_id`` goes to the unsalted bucket. The other documents and a
    copy of that entry go to a bucket salted with that ``doc_id``, avoiding skew even if every text has the fingerprint.
    """
    first_idx = _first_occurrence_indices(ngrams.fingerprint)
    is_first = first_idx == np.arange(len(first_idx))
    doc_id, block = (batch[name].to_numpy()[ngrams.row] for name in ("doc_id", "block"))
    needs_salt = doc_id > doc_id[first_idx]
    unsalted = np.flatnonzero(
        ~needs_salt & (is_first | (ngrams.row != ngrams.row[first_idx]))
    )
    needs_salt[first_idx[needs_salt]] = True
    salted = np.flatnonzero(needs_salt)
    keys = np.append(
        ngrams.fingerprint[unsalted],
        words.combine_hashes(ngrams.fingerprint[salted], doc_id[first_idx[salted]]),
    )
    selected = np.append(unsalted, salted)
    entries = zip(
        _ENTRY_COLUMNS,
        (
            doc_id[selected],
            block[selected],
            ngrams.fingerprint[selected].view(np.int64),
        ),
    )
    return _pack_by_bucket(dict(entries), keys, num_buckets)


def _match_fingerprints(parcels: pa.Table, num_buckets: int) -> pa.Table:
    """Find a bucket's entries with shared fingerprints, attach their sources and repartition them by block key."""
    entries = _unpack_sorted(parcels)
    doc_id = entries["doc_id"]
    first_idx = _first_occurrence_indices(entries["fingerprint"])
    is_shared = doc_id > doc_id[first_idx]
    is_shared[first_idx[is_shared]] = True
    key = block_key(doc_id, entries["block"])
    matches = {name: column[is_shared] for name, column in entries.items()} | {
        "source": key[first_idx[is_shared]]
    }
    return pa.table(_pack_by_bucket(matches, key[is_shared], num_buckets))


def _group_by_block(parcels: pa.Table) -> pa.Table:
    doc_id, block, fingerprint, source = _unpack_sorted(parcels).values()
    starts = np.flatnonzero(run_start_mask(doc_id, block))
    counts = np.diff(starts, append=len(doc_id))
    arrays = {
        "fingerprints": lists(fingerprint, counts),
        "sources": lists(source, counts),
    }
    return pa.table({"doc_id": doc_id[starts], "block": block[starts], **arrays})


def _pack_by_bucket(
    entries: dict[str, np.ndarray], keys: np.ndarray, num_buckets: int
) -> dict:
    """Pack entries into one row of arrays per bucket, which is much cheaper to shuffle than one row per entry."""
    bucket = (keys % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket, kind="stable")
    bucket_ids, counts = np.unique(bucket, return_counts=True)
    arrays = {name: lists(column[order], counts) for name, column in entries.items()}
    return {"bucket": bucket_ids.astype(np.int64), **arrays}


def _unpack_sorted(parcels: pa.Table) -> dict[str, np.ndarray]:
    entries = {
        name: pc.list_flatten(parcels[name]).to_numpy()
        for name in parcels.column_names
        if name != "bucket"
    }
    order = np.lexsort((entries["block"], entries["doc_id"]))
    return {name: column[order] for name, column in entries.items()}


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the first occurrence of its value."""
    order = np.argsort(values)
    is_start = run_start_mask(values[order])
    first_idx = np.empty(len(values), np.int64)
    first_idx[order] = np.minimum.reduceat(order, np.flatnonzero(is_start))[
        np.cumsum(is_start) - 1
    ]
    return first_idx
