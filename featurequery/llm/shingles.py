"""TF-IDF weighted bags of word shingles, and consistent weighted sampling (weighted MinHash) over them."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurequery.kernels.arrays import run_start_mask
from featurequery.llm import words
from featurequery.llm.batches import map_text_batches, broadcast_model

# A shingle in at most this many documents always counts as rare, however small the corpus.
_MIN_RARE_DOC_FREQUENCY = 20
# Rows in the precomputed random tables. Each shingle selects two rows using different bits of its fingerprint.
_RANDOM_TABLE_ROWS = 1 << 13
_SHINGLES_PER_BATCH = 1024
_COUNTS_DDL = "shingle BIGINT, n DOUBLE"


class ShingleBags(NamedTuple):
    """The distinct shingles of each text in a batch, ordered by row, with a count or weight for each."""

    row: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray


def count_shingles(texts: pa.Array, width: int) -> ShingleBags:
    """Count each text's lowercase shingles of ``width`` words. Shorter texts yield one shingle, and empty texts none."""
    row, _, shingle = words.split(pc.utf8_lower(texts)).grams(width, pad=True)
    for row_shingles in np.split(shingle, np.flatnonzero(run_start_mask(row))[1:]):
        row_shingles.sort()
    run_starts = np.flatnonzero(run_start_mask(row, shingle))
    return ShingleBags(
        row[run_starts], shingle[run_starts], np.diff(run_starts, append=len(row))
    )


@dataclass(frozen=True)
class TfIdfWeighting:
    """Shingle weights of ``(1 + ln tf) * (1 + ln(N / df))``, scaled so a rare shingle occurring once has weight 1.

    ``frequent`` holds the shingles that are not rare, and ``factors`` holds their scaled IDF terms.
    """

    width: int
    frequent: np.ndarray
    factors: np.ndarray

    def bags(self, texts: pa.Array) -> ShingleBags:
        counts = count_shingles(texts, self.width)
        weight = 1 + np.log(counts.weight)
        is_frequent, indices = _lookup_shingles(counts.shingle, self.frequent)
        weight[is_frequent] *= self.factors[indices]
        return counts._replace(weight=weight)


def fit_weighting(
    docs: DataFrame, width: int = 5, rare_fraction: float = 0.01
) -> TfIdfWeighting:
    """Fit TF-IDF weights on all ``docs``, in two passes that shuffle only candidate frequent shingles.

    Document frequency is floored at ``rare_fraction`` of the documents. Otherwise duplicates of a text would
    down-weight their shared shingles relative to their edits, and the largest duplicate groups would be split up.
    The floor also keeps weights independent of corpus size and bounds the data collected and broadcast: fewer than
    ``2 * (mean shingles per document) / rare_fraction`` shingles can remain after the first pass.
    """
    texts = docs.select("text")
    n_docs = texts.count()
    rare_threshold = max(rare_fraction * n_docs, _MIN_RARE_DOC_FREQUENCY)

    def compute_excess_counts(batch: pa.RecordBatch) -> dict:
        # Each batch subtracts its share of half the threshold, so a frequent shingle's sum still exceeds the other half.
        shingles, counts = np.unique(
            count_shingles(batch["text"], width).shingle, return_counts=True
        )
        excess = counts - rare_threshold / 2 * len(batch) / n_docs
        return {"shingle": shingles[excess > 0].view(np.int64), "n": excess[excess > 0]}

    candidates = broadcast_model(
        docs.sparkSession,
        _sum_counts_above(
            map_text_batches(texts, compute_excess_counts, _COUNTS_DDL),
            rare_threshold / 2,
        )[0],
    )

    def compute_exact_counts(batch: pa.RecordBatch) -> dict:
        _, indices = _lookup_shingles(
            count_shingles(batch["text"], width).shingle, candidates()
        )
        indices, counts = np.unique(indices, return_counts=True)
        return {
            "shingle": candidates()[indices].view(np.int64),
            "n": counts.astype(float),
        }

    frequent, doc_frequency = _sum_counts_above(
        map_text_batches(texts, compute_exact_counts, _COUNTS_DDL), rare_threshold
    )
    return TfIdfWeighting(
        width,
        frequent,
        (1 + np.log(n_docs / doc_frequency))
        / (1 + np.log(max(n_docs / rare_threshold, 1))),
    )


@dataclass(frozen=True)
class WeightedMinHashSampler:
    """Improved consistent weighted sampling (Ioffe, ICDM 2010).

    For two bags, each of the ``count`` samples matches with probability equal to their weighted Jaccard similarity.
    """

    count: int
    seed: int = 0

    def samples(self, bags: ShingleBags) -> np.ndarray:
        """Return one signature row per text with shingles. Each entry hashes a sampled shingle and its quantised weight."""
        r, beta, log_c, unit_level = self._draws
        c_row, r_row = (
            (bags.shingle >> shift).astype(np.int32) & (_RANDOM_TABLE_ROWS - 1)
            for shift in (0, 32)
        )
        log_weight = np.log(bags.weight).astype(np.float32)
        row_starts = np.flatnonzero(run_start_mask(bags.row))
        columns = np.arange(self.count)
        sample_indices = np.zeros((len(row_starts), self.count), np.int64)
        for row_samples, row_start, row_end in zip(
            sample_indices, row_starts, np.append(row_starts[1:], len(bags.row))
        ):
            min_log_a = np.inf
            for start in range(row_start, row_end, _SHINGLES_PER_BATCH):
                chunk = slice(start, min(start + _SHINGLES_PER_BATCH, row_end))
                # Most shingles have weight 1, so their level is independent of the bag and can be looked up.
                level = unit_level.take(r_row[chunk], axis=0)
                non_unit = np.flatnonzero(log_weight[chunk])
                if len(non_unit):
                    step, shift = (
                        r[r_row[start + non_unit]],
                        beta[r_row[start + non_unit]],
                    )
                    level[non_unit] = step * (
                        np.floor(log_weight[start + non_unit, None] / step + shift)
                        - shift
                        + 1
                    )
                log_a = np.subtract(log_c.take(c_row[chunk], axis=0), level, out=level)
                min_indices = log_a.argmin(axis=0)
                np.copyto(
                    row_samples,
                    start + min_indices,
                    where=log_a[min_indices, columns] < min_log_a,
                )
                min_log_a = np.minimum(min_log_a, log_a[min_indices, columns])
        t = np.floor(
            log_weight[sample_indices] / r[r_row[sample_indices], columns]
            + beta[r_row[sample_indices], columns]
        )
        return words.combine_hashes(bags.shingle[sample_indices], t.astype(np.int64))

    @cached_property
    def _draws(self) -> tuple[np.ndarray, ...]:
        rng = np.random.default_rng(self.seed)
        shape = (_RANDOM_TABLE_ROWS, self.count)
        r, c = (rng.standard_gamma(2, shape, np.float32) for _ in range(2))
        beta = rng.random(shape, np.float32)
        return r, beta, np.log(c), r * (1 - beta)


def _sum_counts_above(
    counts: DataFrame, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    sums = (
        counts.groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > threshold)
        .toArrow()
    )
    return sums["shingle"].to_numpy().view(np.uint64), sums["n"].to_numpy()


def _lookup_shingles(
    shingles: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the shingles found in ``vocabulary``, and the vocabulary index of each match."""
    indices = pc.index_in(shingles, value_set=pa.array(vocabulary))
    return (
        indices.is_valid().to_numpy(zero_copy_only=False),
        indices.drop_null().to_numpy(),
    )
