"""Remove long passages duplicated from earlier documents, using matching statistics over suffix automata.

Matching every document against automata for the whole corpus would take quadratic time. Fingerprints are therefore
used first to select the text to index in reference shards and to route each document segment to the right shard:

1. Minimizers, a sample of short n-grams that identical windows always share, reduce the corpus to *excerpts*.
2. Fingerprints of the excerpts' full windows map each duplicate window to an earlier excerpt that contains it.
3. Those earlier excerpts are partitioned into reference shards of bounded size, with one automaton per shard.
4. Each segment is matched against its shard's automaton. Only this exact word comparison determines what is removed.
"""

import math
import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurequery import settings
from featurequery.kernels.arrays import run_start_mask, expand_counts
from featurequery.llm import words
from featurequery.llm.automaton import SuffixAutomaton
from featurequery.llm.batches import (
    join_lookup_column,
    map_text_batches,
    broadcast_model,
    with_kernel_columns,
)
from featurequery.llm.holders import block_key, find_shared_fingerprints
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import Staged, stage, stage_table

# An excerpt contains the windows starting in one block of this many words, so its size is bounded for any document.
_BLOCK_WORDS = 4096
# Upper bound on the memory of a deserialized automaton, which has at most two states per word.
_AUTOMATON_BYTES_PER_WORD = 500
# Each task matches about this many times as many words as its shard contains.
_STREAMED_SHARDS = 8

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_SPANS_DDL = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_MATCHES_DDL = f"doc_id BIGINT, version BIGINT, spans {_SPANS_DDL}"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, shard_words: int = 100_000
) -> DataFrame:
    """Remove from each ``text`` every span of at least ``min_words`` words that also occurs under a lower ``doc_id``.

    Words are compared without normalization, and matches are computed on the original input, before any removal.
    The result has the deduplicated ``text``, ``n_words`` before removal, ``n_removed``, and ``removed_spans`` as
    word offsets from ``start`` to ``end`` (exclusive). Whitespace between retained words is preserved; where a span
    is removed, the whitespace after the preceding word is used.

    A null text stays null and has no words. Duplicates within a document are kept. Rows with the same ``doc_id`` are
    processed independently and are not matched against each other. A row with a null ``doc_id`` is not matched
    against any other row. ``shard_words`` controls the automaton size and does not affect the result.
    """
    doc_keys = {"doc_id": F.col("doc_id").cast("long"), "version": F.xxhash64("text")}
    texts = docs.select(
        *(value.alias(name) for name, value in doc_keys.items()), "text"
    ).dropna()
    segments = _build_match_segments(
        _build_candidate_excerpts(texts, min_words), min_words
    )
    matches_by_doc = _find_matching_spans(segments, min_words, shard_words).groupBy(
        *doc_keys
    )
    spans = matches_by_doc.agg(F.flatten(F.collect_set("spans")).alias("spans"))
    joined, spans_col = join_lookup_column(docs, spans, doc_keys, "spans")
    fields = {
        "text": "STRING",
        "n_words": "BIGINT",
        "n_removed": "BIGINT",
        "removed_spans": _SPANS_DDL,
    }
    return with_kernel_columns(joined, _remove_spans, fields, "text", spans_col).drop(
        spans_col
    )


def _build_candidate_excerpts(texts: DataFrame, width: int) -> Staged:
    """Stage ``(doc_id, version, block, text)`` with space-joined words, blanking those that cannot be duplicates."""
    get_minimizers = partial(_select_minimizers, width=width)
    # A word takes about six bytes, and about four in ``width`` words start a minimizer.
    estimated_count = (
        (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
        // 6
        * 4
        // (width + 3)
    )
    shared = find_shared_fingerprints(
        texts.withColumn("block", F.lit(0)), get_minimizers, estimated_count
    )
    candidates = texts.join(shared.select("doc_id", "fingerprints"), "doc_id")

    def extract(batch: pa.RecordBatch) -> dict:
        rows, blocks, excerpts = [], [], []
        lookback = width - _anchor_width(width)
        for row, positions, _ in _find_listed_grams(
            get_minimizers(batch["text"]), batch["fingerprints"]
        ):
            tokens = np.array(
                batch["text"][row].as_buffer().to_pybytes().split(), object
            )
            starts = np.flatnonzero(
                _build_coverage_mask(
                    positions - lookback, positions + 1, len(tokens) - width + 1
                )
            )
            for block_starts in np.split(
                starts, np.flatnonzero(run_start_mask(starts // _BLOCK_WORDS))[1:]
            ):
                block = block_starts[0] // _BLOCK_WORDS
                offsets = block_starts % _BLOCK_WORDS
                covered = _build_coverage_mask(
                    offsets, offsets + width, offsets[-1] + width
                )
                rows.append(row)
                blocks.append(block)
                excerpts.append(
                    b" ".join(
                        np.where(
                            covered, tokens[block * _BLOCK_WORDS :][: len(covered)], b""
                        )
                    )
                )
        return _take_doc_keys(batch, rows) | {
            "block": pa.array(blocks, pa.int32()),
            "text": pa.array(excerpts, pa.string()),
        }

    return stage_table(
        map_text_batches(
            candidates, extract, "doc_id BIGINT, version BIGINT, block INT, text STRING"
        )
    )


def _build_match_segments(excerpts: Staged, width: int) -> Staged:
    """Stage the reference excerpts and the later segments that duplicate them, both keyed by ``source``."""
    get_windows = partial(_excerpt_windows, width=width)
    shared = find_shared_fingerprints(excerpts.rows, get_windows, excerpts.n_bytes // 6)

    def route_segments(batch: pa.RecordBatch) -> dict:
        blocks = batch["block"].to_numpy()
        sources = batch["sources"].flatten().to_numpy()
        block_keys = block_key(batch["doc_id"].to_numpy(), blocks)
        records = []
        for row, positions, entries in _find_listed_grams(
            get_windows(batch["text"]), batch["fingerprints"]
        ):
            excerpt = batch["text"][row].as_buffer().to_pybytes()
            is_duplicate = sources[entries] != block_keys[row]
            if not is_duplicate.all():
                records.append(
                    (row, block_keys[row], None, re.sub(b"   +", b"  ", excerpt))
                )
            positions = positions[is_duplicate]
            source = sources[entries[is_duplicate]]
            tokens = excerpt.split(b" ")
            order = np.lexsort((positions, source))
            positions = positions[order]
            source = source[order]
            segment_starts = np.flatnonzero(
                run_start_mask(source) | (np.diff(positions, prepend=0) > width)
            )
            for first, last in zip(
                segment_starts, np.append(segment_starts[1:], len(positions)) - 1
            ):
                segment = b" ".join(tokens[positions[first] : positions[last] + width])
                records.append(
                    (
                        row,
                        source[first],
                        int(blocks[row]) * _BLOCK_WORDS + positions[first],
                        segment,
                    )
                )
        rows, keys, offsets, texts = zip(*records) if records else ((),) * 4
        text = pa.array(texts, pa.string())
        routing_cols = {
            "source": pa.array(keys, pa.int64()),
            "offset": pa.array(offsets, pa.int64()),
        }
        return (
            _take_doc_keys(batch, rows)
            | routing_cols
            | {"text": text, "gaps": pc.count_substring(text, " ")}
        )

    schema = "doc_id BIGINT, version BIGINT, source BIGINT, offset BIGINT, text STRING, gaps INT"
    routed = map_text_batches(
        excerpts.rows.join(shared, ["doc_id", "block"]), route_segments, schema
    )
    segments = routed.selectExpr(
        "* EXCEPT (gaps)", "gaps + 1 AS n_words", "offset IS NULL AS is_reference"
    )
    return stage_table(
        segments, reference_words="coalesce(sum(IF(is_reference, n_words, 0)), 0)"
    )


def _find_matching_spans(segments: Staged, width: int, shard_words: int) -> DataFrame:
    """Match each segment against its shard's automaton.

    If all automata fit within the broadcast limit, they are built on executors and broadcast to avoid shuffling the
    segments. Otherwise, the segments are shuffled by shard, and hot shards are replicated across tasks to reduce skew.
    """
    spark = segments.rows.sparkSession
    reference_words = segments.metrics["reference_words"]
    sharded = segments.rows.withColumn(
        "shard", F.pmod("source", F.lit(math.ceil(reference_words / shard_words) or 1))
    )
    references = sharded.filter("is_reference").select("shard", "doc_id", "text")
    probes = sharded.filter("NOT is_reference")

    if reference_words * _AUTOMATON_BYTES_PER_WORD <= settings.get_broadcast_bytes(
        spark
    ):

        def build_and_pickle(shard: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "shard": shard["shard"][:1],
                    "packed": [cloudpickle.dumps(_build_automaton(shard))],
                }
            )

        pickled = (
            references.groupBy("shard")
            .applyInArrow(build_and_pickle, "shard BIGINT, packed BINARY")
            .collect()
        )
        automata = broadcast_model(
            spark, {shard: cloudpickle.loads(payload) for shard, payload in pickled}
        )
        return map_text_batches(
            probes,
            lambda batch: _match_segments(batch, automata().get, width),
            _MATCHES_DDL,
        )

    def build_and_match(shard: pa.Table, shard_probes: pa.Table) -> pa.Table:
        automaton = _build_automaton(shard)
        return pa.table(_match_segments(shard_probes, lambda _: automaton, width))

    n_copies = F.ceil(F.sum("n_words") / (shard_words * _STREAMED_SHARDS))
    copy_counts = stage(probes.groupBy("shard").agg(n_copies.alias("copies")))
    replicas = lookup_join(references, copy_counts, ["shard"]).withColumn(
        "copy", F.expr("explode(sequence(0L, copies - 1))")
    )
    salted = lookup_join(probes, copy_counts, ["shard"]).selectExpr(
        "shard",
        "pmod(xxhash64(doc_id, offset), copies) AS copy",
        "doc_id",
        "version",
        "offset",
        "text",
    )
    # Both sides share lineage, so re-alias one side's columns to avoid ambiguous references.
    groups = (
        replicas.toDF(*replicas.columns)
        .groupBy("shard", "copy")
        .cogroup(salted.groupBy("shard", "copy"))
    )
    return groups.applyInArrow(build_and_match, _MATCHES_DDL)


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    passages = zip(
        shard["doc_id"].to_pylist(), shard["text"].cast(pa.binary()).to_pylist()
    )
    return SuffixAutomaton((doc_id, text.split(b" ")) for doc_id, text in passages)


def _match_segments(
    segments: pa.Table | pa.RecordBatch,
    get_automaton: Callable[[int], SuffixAutomaton],
    width: int,
) -> dict:
    columns = (segments[name].to_pylist() for name in ("shard", "doc_id", "offset"))
    spans = [
        [
            (offset + start, offset + end)
            for start, end in get_automaton(shard).maximal_spans(
                text.split(), doc_id, width
            )
        ]
        for shard, doc_id, offset, text in zip(
            *columns, segments["text"].cast(pa.binary()).to_pylist()
        )
    ]
    return {
        "doc_id": segments["doc_id"],
        "version": segments["version"],
        "spans": pa.array(spans, _SPANS),
    }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    counts = words.split(texts).counts
    has_spans = spans.is_valid()
    n_removed = np.zeros_like(counts)
    merged_spans = [[]] * len(texts)
    cleaned_texts = []
    for row in np.flatnonzero(has_spans.to_numpy(zero_copy_only=False)):
        is_removed = _build_coverage_mask(
            *(column.to_numpy() for column in spans[row].values.flatten()), counts[row]
        )
        n_removed[row], merged_spans[row] = is_removed.sum(), _runs(is_removed)
        # Keep the trailing whitespace of every retained word except the last.
        parts = re.split(f"({words.WORD})", texts[row].as_py())[1:]
        retained_text = "".join(
            "".join(parts[2 * start : 2 * end]) for start, end in _runs(~is_removed)
        )
        cleaned_texts.append(retained_text.rstrip(" \t\n\v\f\r"))
    text = pc.replace_with_mask(texts, has_spans, pa.array(cleaned_texts, texts.type))
    return {
        "text": text,
        "n_words": counts,
        "n_removed": n_removed,
        "removed_spans": pa.array(merged_spans, _SPANS),
    }


def _anchor_width(width: int) -> int:
    return (width + 1) // 2


def _select_minimizers(texts: pa.Array, width: int) -> words.Grams:
    """Select the n-grams with the minimum fingerprint in each window (Schleimer et al., "Winnowing", 2003)."""
    grams = words.split(texts).grams(_anchor_width(width))
    grams_per_window = width - _anchor_width(width) + 1
    n_windows = max(len(grams.row) - grams_per_window + 1, 0)
    shifted = [
        grams.fingerprint[offset : offset + n_windows]
        for offset in range(grams_per_window)
    ]
    window_min = shifted[0].copy()
    in_same_text = grams.row[:n_windows] == grams.row[grams_per_window - 1 :]
    for fingerprints in shifted[1:]:
        np.minimum(window_min, fingerprints, out=window_min)
    is_minimizer = np.zeros(len(grams.row), bool)
    for offset, fingerprints in enumerate(shifted):
        is_minimizer[offset : offset + n_windows] |= in_same_text & (
            fingerprints == window_min
        )
    return grams.take(is_minimizer)


def _excerpt_windows(excerpts: pa.Array, width: int) -> words.Grams:
    """Return the windows of ``width`` words that contain no blanked word."""
    tokens = pc.split_pattern(excerpts, " ")
    counts = tokens.value_lengths().to_numpy().astype(np.int64)
    grams = words.Words(tokens.flatten(), counts).grams(width)
    n_empty_before = np.append(
        0, np.cumsum(pc.binary_length(tokens.flatten()).to_numpy() == 0)
    )
    start = (np.cumsum(counts) - counts)[grams.row] + grams.position
    return grams.take(n_empty_before[start] == n_empty_before[start + width])


def _find_listed_grams(
    grams: words.Grams, fingerprints: pa.ListArray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Match n-grams to their row's fingerprints, returning ``(row, n-gram positions, flattened list indices)``."""
    keys = words.combine_hashes(
        fingerprints.flatten().to_numpy(),
        fingerprints.value_parent_indices().to_numpy(),
    )
    # Arrow's table join is equivalent, but retains hundreds of megabytes of worker memory when called per batch.
    order = np.argsort(keys)
    key_starts = np.flatnonzero(run_start_mask(keys[order]))
    lookup = pc.index_in(
        words.combine_hashes(grams.fingerprint, grams.row),
        value_set=pa.array(keys[order[key_starts]]),
    )
    hits = np.flatnonzero(lookup.is_valid().to_numpy(zero_copy_only=False))
    key_idx = lookup.drop_null().to_numpy()
    hit_idx, offset = expand_counts(np.diff(key_starts, append=len(keys))[key_idx])
    matched = grams.take(hits[hit_idx])
    entries = order[key_starts[key_idx[hit_idx]] + offset]
    starts = np.flatnonzero(run_start_mask(matched.row))
    return zip(
        matched.row[starts].tolist(),
        np.split(matched.position, starts[1:]),
        np.split(entries, starts[1:]),
    )


def _take_doc_keys(batch: pa.RecordBatch, rows: list[int]) -> dict:
    return {
        name: batch[name].take(pa.array(rows, pa.int64()))
        for name in ("doc_id", "version")
    }


def _build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any range. Out-of-bounds ranges are clipped."""
    opened, closed = (
        np.bincount(np.clip(bounds, 0, size), minlength=size + 1)
        for bounds in (starts, ends)
    )
    return np.cumsum(opened - closed)[:size] > 0


def _runs(mask: np.ndarray) -> list[tuple[int, int]]:
    bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(bounds[::2], bounds[1::2]))
