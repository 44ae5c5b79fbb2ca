"""Smith-Waterman local alignment of two sequences of words."""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from featurequery.kernels.arrays import expand_counts, slice_by_weight
from featurequery.llm.words import Words

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its score into the high bits and the alignment's start position in the passage into the low bits.
_START_BITS = 32
# Passages are concatenated into matrix rows of roughly this many cells for CPU cache locality.
_CELL_BATCH_SIZE = 1 << 14


class Alignment(NamedTuple):
    """The best alignment score and its word span ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, breaking ties by earliest end. Keeps only one matrix row in memory."""
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * GAP << _START_BITS
    row, best = initial_row, Alignment(0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH << _START_BITS, MISMATCH << _START_BITS
        )
        row = np.maximum(row + (GAP << _START_BITS), initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        # With a linear gap penalty, skipping any number of passage words reduces to a running maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int((row >> _START_BITS).argmax())
        score, start = divmod(int(row[end]), 1 << _START_BITS)
        if score > best.score:
            best = Alignment(score, start, end)
    return best


def best_scores(items: Words, passages: Words) -> np.ndarray:
    """Compute the :func:`align` score of each item-passage pair, vectorized across pairs."""
    vocabulary, item_words = items.distinct()
    passage_words = np.append(
        -1, pc.index_in(passages.values, vocabulary).fill_null(-1)
    ).astype(item_words.dtype)
    item_offsets, passage_offsets = (
        np.cumsum(side.counts) - side.counts for side in (items, passages)
    )
    longest_first = np.argsort(-items.counts)
    scores = np.zeros(len(longest_first), np.int64)
    for batch_slice in slice_by_weight(
        passages.counts[longest_first] + 1, _CELL_BATCH_SIZE
    ):
        pairs = longest_first[batch_slice]
        item_lengths = items.counts[pairs]
        widths = passages.counts[pairs] + 1
        pair_idx, column = expand_counts(widths)
        cell_words = passage_words[passage_offsets[pairs][pair_idx] + column]
        bounds = np.append(0, np.cumsum(widths))
        # The penalty for crossing a passage boundary exceeds any possible alignment score.
        gap_penalties = np.arange(
            len(pair_idx)
        ) * GAP - pair_idx * MATCH * item_lengths.max(initial=0)
        row, best = np.zeros((2, len(pair_idx)), np.int64)
        for step in range(item_lengths.max(initial=0)):
            num_active = np.count_nonzero(item_lengths > step)
            end = bounds[num_active]
            is_match = cell_words[:end] == np.repeat(
                item_words[item_offsets[pairs[:num_active]] + step], widths[:num_active]
            )
            diagonal = row[: end - 1] + np.where(is_match[1:], MATCH, MISMATCH)
            row = np.maximum(row[:end] + GAP, 0)
            np.maximum(row[1:], diagonal, out=row[1:])
            row[bounds[:num_active]] = 0
            row = np.maximum.accumulate(row - gap_penalties[:end]) + gap_penalties[:end]
            np.maximum(best[:end], row, out=best[:end])
        scores[pairs] = np.maximum.reduceat(best, bounds[:-1])
    return scores
