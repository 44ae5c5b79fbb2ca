"""Tokenize batches of texts into flat arrays and compute 64-bit fingerprints of words and n-grams."""

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featurequery.kernels.arrays import expand_counts, repeat_indices

# Explicit character ranges, so that Spark, DuckDB and Python regular expressions tokenize identically.
WHITE_SPACE = r"\x20\x09-\x0D"
WORD = f"[^{WHITE_SPACE}]+"

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_CACHE_BATCHES = 8


class Grams(NamedTuple):
    """Word n-grams in text order, each with its text's row index, its first word's position and a fingerprint."""

    row: np.ndarray
    position: np.ndarray
    fingerprint: np.ndarray

    def take(self, selection: np.ndarray) -> "Grams":
        return Grams(*(column[selection] for column in self))


class Words(NamedTuple):
    """The flattened words of a batch of texts, with the word count of each text."""

    values: pa.Array
    counts: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return repeat_indices(self.counts)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def grams(self, width: int, pad: bool = False) -> Grams:
        """Return all n-grams of ``width`` words. With ``pad``, a shorter non-empty text yields one padded n-gram."""
        # Zero-pad each text so that no n-gram crosses into the next one.
        padded_counts = self.counts + width
        starts = np.cumsum(padded_counts) - padded_counts
        padded_hashes = np.zeros(padded_counts.sum() + width, np.uint64)
        padded_hashes[np.arange(len(self.values)) + self.row * width] = fingerprints(
            self.values
        )
        row, position = expand_counts(
            np.maximum(self.counts - width + 1, (self.counts > 0) & pad)
        )
        return Grams(
            row,
            position,
            mix_hash(rolling_hash(padded_hashes, width)[starts[row] + position]),
        )


def split(texts: pa.Array) -> Words:
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return Words(
        words.flatten(), words.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    )


def plain(texts: pa.Array, digits: bool = True) -> Words:
    """Tokenize texts into lowercase words of letters and, optionally, digits, discarding punctuation."""
    allowed_chars = r"\p{L}\p{M}\p{N}" if digits else r"\p{L}\p{M}"
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), rf"[^{allowed_chars}\x00-\x7f]+", " "
    )
    # Nearly all punctuation is ASCII, for which a lookup table is much faster than the regex.
    keep_mask = [
        code > 127 or chr(code).isalpha() or (digits and chr(code).isdigit())
        for code in range(256)
    ]
    table = np.where(keep_mask, np.arange(256), ord(" ")).astype(np.uint8)
    data, offsets = as_bytes(lowered)
    return split(
        pa.StringArray.from_buffers(
            len(lowered), pa.py_buffer(offsets), pa.py_buffer(table[data])
        )
    )


def as_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and their offsets, from 0 to the total length."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    strings = strings.cast(pa.string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def fingerprints(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string, reading it in eight-byte chunks."""
    data, offsets = as_bytes(strings)
    chunks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    start, size = offsets[:-1], np.diff(offsets)
    hashes = (
        mix_hash(chunks[start] & _LOW_BYTE_MASKS[np.minimum(size, 8)])
        + size.astype(np.uint64) * _GOLDEN_RATIO_64
    )
    long_rows = np.flatnonzero(size > 8)
    row, chunk_index = expand_counts((size[long_rows] - 1) // 8)
    row = long_rows[row]
    chunk_offset = 8 * (chunk_index + 1)
    tail_chunks = (
        chunks[start[row] + chunk_offset]
        & _LOW_BYTE_MASKS[np.minimum(size[row] - chunk_offset, 8)]
    )
    np.add.at(hashes, row, combine_hashes(tail_chunks, chunk_offset))
    return hashes


def rolling_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash over each sliding window of ``width`` hashes."""
    count = max(len(hashes) - width + 1, 0)
    result = hashes[:count].copy()
    for step in range(1, width):
        result *= _GOLDEN_RATIO_64
        result += hashes[step : step + count]
    return result


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Map integers to unsigned 64-bit hashes with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def combine_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash each pair of integers into a single value."""
    return mix_hash(mix_hash(a) + b.astype(np.uint64) * _GOLDEN_RATIO_64)


class WordCache:
    """Cache the per-word results of an expensive function in Arrow arrays of bounded size.

    A hash table gives each word's candidate position. The stored word is verified, so a collision only costs time.
    """

    def __init__(self, most_bytes: int = 64 << 20):
        self._most_bytes = most_bytes
        self._batches: list[pa.RecordBatch] = []

    def look_up(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return ``compute(words)``, computing only the cache misses. The words must be distinct."""
        slots = (fingerprints(words) % len(self._places)).astype(np.intp)
        positions = self._places[slots]
        hits = []
        values = []
        offset = 0
        for batch in self._batches:
            candidates = np.flatnonzero(
                (offset <= positions) & (positions < offset + len(batch))
            )
            is_match = pc.equal(
                batch["word"].take(positions[candidates] - offset),
                words.take(candidates),
            )
            hits.append(candidates[is_match.to_numpy(zero_copy_only=False)])
            values.append(batch["value"].take(positions[hits[-1]] - offset))
            positions[hits[-1]] = -1
            offset += len(batch)
        misses = np.flatnonzero(positions >= 0)
        self._places[slots[misses]] = offset + np.arange(len(misses))
        values.append(compute(words.take(misses)))
        self._store(pa.record_batch({"word": words.take(misses), "value": values[-1]}))
        return pa.concat_arrays(values).take(
            np.argsort(np.concatenate([*hits, misses]))
        )

    @cached_property
    def _places(self) -> np.ndarray:
        return np.zeros(self._most_bytes // 16, np.int32)

    def _store(self, batch: pa.RecordBatch) -> None:
        self._batches.append(batch)
        if (
            len(self._batches) > _MAX_CACHE_BATCHES
            or sum(batch.nbytes for batch in self._batches) > self._most_bytes
        ):
            merged = pa.concat_batches(self._batches)
            # Frequent words tend to appear early, so a full cache evicts its newer half.
            self._batches = [
                (
                    merged
                    if merged.nbytes <= self._most_bytes
                    else merged[: len(merged) // 2]
                )
            ]
