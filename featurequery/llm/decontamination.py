"""Detect exact and edited copies of benchmark items in training documents using n-gram seeds and local alignment.

Matching ignores case and punctuation. A fixed-size Bloom filter discards n-grams that cannot be in the benchmark
before they leave a task, and only passages with a seed match are aligned. The corpus is shuffled only when the seed
matches or the detected leaks are too large to broadcast.
"""

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurequery.kernels.arrays import run_start_mask, expand_counts, lists
from featurequery.llm import alignment, words
from featurequery.llm.batches import (
    join_lookup_column,
    map_text_batches,
    broadcast_model,
    with_kernel_columns,
)
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import Staged, stage, stage_table

# Filter bits per n-gram, capped at 32 MB in total. Hitting the cap only sends more false positives to the exact join.
_FILTER_BITS_PER_GRAM = 512
_MAX_FILTER_BITS = 1 << 28


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    sure_words: int = 13,
    least_words: int = 6,
    seed_words: int = 3,
) -> DataFrame:
    """Find benchmark items ``(item_id, text)`` in each document's ``text``, adding ``contaminated`` and ``leaks``.

    Each leak has the ``item_id``, the aligned word span ``[start, end)`` in the document, and a ``similarity``: its
    Smith-Waterman score divided by that of an exact copy. A match is reported if its similarity reaches ``threshold``
    (the default allows a third of the words to be replaced), or if it scores at least as high as ``sure_words``
    exact words, which catches partial copies of long items. It must always reach the score of ``least_words`` exact
    words, so shorter items, including null and empty ones, never match. ``leaks`` contains the best alignment per
    item, ordered by descending similarity and then by ``item_id``.

    Every n-gram of ``seed_words`` words in an item is a seed regardless of document frequency, since a frequent
    n-gram may be a widely copied leak. Passages without an exact seed match are not aligned. The result depends only
    on the text, and null text is never contaminated. Benchmark items are deduplicated.
    """
    # Results are keyed by text hash. doc_id is kept only so that joins can spread duplicate texts across tasks.
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text"
    ).dropna(subset="text")
    items = stage_table(_normalize_benchmark_items(benchmark, least_words))
    passages = _find_candidate_passages(
        texts, _build_seed_ngrams(items.rows, seed_words), seed_words
    )

    required_words = F.greatest(
        F.least(threshold * F.col("n_words"), F.lit(sure_words)), F.lit(least_words)
    )
    aligned = _align_and_filter_pairs(
        lookup_join(passages, items, ["item"]).withColumn(
            "least_score", alignment.MATCH * required_words
        )
    )
    similarity = f"score / ({alignment.MATCH} * n_words)"
    leak = f"struct(item_id, {similarity} AS similarity, offset + start AS start, offset + end AS end)"
    best_alignments = aligned.groupBy("version", "item").agg(
        F.expr(f"min_by({leak}, struct(-score, offset + start)) AS leak")
    )
    ranked = F.sort_array(
        F.collect_list(F.expr("struct(-leak.similarity AS rank, leak)"))
    )
    leaks_by_text = stage(
        best_alignments.groupBy("version").agg(ranked["leak"].alias("leaks"))
    )

    joined, leaks_col = join_lookup_column(
        docs, leaks_by_text, {"version": F.xxhash64("text")}, "leaks"
    )
    output_cols = {
        "contaminated": F.isnotnull(leaks_col),
        "leaks": F.coalesce(leaks_col, F.array()),
    }
    return joined.withColumns(output_cols).drop(leaks_col)


def _normalize_benchmark_items(benchmark: DataFrame, min_words: int) -> DataFrame:
    """Normalize items to space-separated words, drop short and duplicate items, and add a surrogate key."""

    def normalize(batch: pa.RecordBatch) -> dict:
        tokens = words.plain(batch["text"])
        normalized_text = pc.binary_join(lists(tokens.values, tokens.counts), " ")
        return {
            "item_id": batch["item_id"],
            "item_text": normalized_text,
            "n_words": tokens.counts,
        }

    raw_items = benchmark.select(F.col("item_id").cast("long"), "text")
    items = map_text_batches(
        raw_items, normalize, "item_id BIGINT, item_text STRING, n_words BIGINT"
    )
    valid_items = items.filter(F.col("n_words") >= min_words).distinct()
    return valid_items.withColumn("item", F.xxhash64("item_id", "item_text"))


def _build_seed_ngrams(items: DataFrame, width: int) -> Staged:
    """Return ``(gram, item, before, n_words)`` for each n-gram, where ``before`` is its word offset in the item."""

    def extract_ngrams(batch: pa.RecordBatch) -> dict:
        row, position, ngram = words.split(batch["text"]).grams(width)
        item_cols = {name: batch[name].take(row) for name in ("item", "n_words")}
        return {"gram": ngram.view(np.int64), "before": position} | item_cols

    item_texts = items.selectExpr("item", "n_words", "item_text AS text")
    return stage(
        map_text_batches(
            item_texts,
            extract_ngrams,
            "gram BIGINT, before BIGINT, item BIGINT, n_words BIGINT",
        )
    )


def _build_ngram_filter(seeds: Staged, width: int) -> Callable[[pa.Array], words.Grams]:
    """Build an executor-side function that extracts all n-grams present in ``seeds``, plus a few false positives."""
    num_slots = min(max(seeds.count, 1) * _FILTER_BITS_PER_GRAM, _MAX_FILTER_BITS) // 64
    slots = seeds.rows.groupBy(
        F.expr(f"shiftrightunsigned(gram, 6) % {num_slots} AS slot")
    )
    slot_masks = slots.agg(
        F.expr("bit_or(shiftleft(1L, int(gram & 63))) AS bits")
    ).toArrow()
    bitset = np.zeros(num_slots, np.uint64)
    bitset[slot_masks["slot"].to_numpy()] = (
        slot_masks["bits"].to_numpy().view(np.uint64)
    )
    get_bitset = broadcast_model(seeds.rows.sparkSession, bitset)

    def filter_ngrams(texts: pa.Array) -> words.Grams:
        ngrams = words.plain(texts).grams(width)
        return ngrams.take(
            get_bitset()[(ngrams.fingerprint >> 6) % num_slots]
            >> (ngrams.fingerprint & 63)
            & 1
            == 1
        )

    return filter_ngrams


def _find_candidate_passages(texts: DataFrame, seeds: Staged, width: int) -> DataFrame:
    """Return ``(version, item, offset, text)`` around seed matches, padded by half the item length for insertions."""
    filter_ngrams = _build_ngram_filter(seeds, width)

    def locate_ngrams(batch: pa.RecordBatch) -> dict:
        row, position, ngram = filter_ngrams(batch["text"])
        doc_cols = {name: batch[name].take(row) for name in ("doc_id", "version")}
        return doc_cols | {"position": position, "gram": ngram.view(np.int64)}

    candidate_ngrams = map_text_batches(
        texts,
        locate_ngrams,
        "doc_id BIGINT, version BIGINT, position BIGINT, gram BIGINT",
    )
    seed_matches = lookup_join(candidate_ngrams, seeds, ["gram"])
    # All seeds in an unedited span imply the same item start position, so collect_set deduplicates them.
    locations = F.collect_set(
        F.expr("struct(item, position - before AS origin, n_words)")
    )
    locations_by_text = stage(
        seed_matches.groupBy("version").agg(F.sort_array(locations).alias("places"))
    )

    def extract_passages(batch: pa.RecordBatch) -> dict:
        tokens, row = (
            words.plain(batch["text"]),
            batch["places"].value_parent_indices().to_numpy(),
        )
        item, origin, size = (
            column.to_numpy() for column in batch["places"].flatten().flatten()
        )
        start, end = (
            np.clip(origin + shift, 0, tokens.counts[row])
            for shift in (-size // 2, size + size // 2)
        )
        run_starts = np.flatnonzero(
            run_start_mask(row, item) | (start > np.roll(end, 1))
        )
        row, item, start, end = (
            row[run_starts],
            item[run_starts],
            start[run_starts],
            np.maximum.reduceat(end, run_starts),
        )
        passage, offset = expand_counts(end - start)
        passage_tokens = tokens.values.take(
            ((np.cumsum(tokens.counts) - tokens.counts)[row] + start)[passage] + offset
        )
        text = pc.binary_join(lists(passage_tokens, end - start), " ")
        return {
            "version": batch["version"].take(row),
            "item": item,
            "offset": start,
            "text": text,
        }

    candidate_docs = lookup_join(texts, locations_by_text, ["version"])
    return map_text_batches(
        candidate_docs,
        extract_passages,
        "version BIGINT, item BIGINT, offset BIGINT, text STRING",
    )


def _align_and_filter_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs that reach ``least_score``, with their alignments. Most score lower and skip span computation."""

    def kernel(passages: pa.Array, items: pa.Array, min_scores: pa.Array) -> dict:
        @cache
        def align(*texts: str) -> alignment.Alignment:
            vocabulary: dict[str, int] = {}
            encoded = (
                [
                    vocabulary.setdefault(word, len(vocabulary))
                    for word in text.split(" ")
                ]
                for text in texts
            )
            return alignment.align(*map(np.array, encoded))

        scores = alignment.best_scores(words.split(items), words.split(passages))
        results = np.zeros((len(scores), 3), np.int64)
        for pair_idx in np.flatnonzero(scores >= min_scores.to_numpy()):
            results[pair_idx] = align(
                items[pair_idx].as_py(), passages[pair_idx].as_py()
            )
        return dict(zip(alignment.Alignment._fields, results.T))

    fields = dict.fromkeys(alignment.Alignment._fields, "BIGINT")
    return with_kernel_columns(
        pairs, kernel, fields, "text", "item_text", "least_score"
    ).filter("score >= least_score")
