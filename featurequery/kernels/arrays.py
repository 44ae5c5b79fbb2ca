"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array."""

import numpy as np
import pyarrow as pa


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent index (see :func:`repeat_indices`) and its offset within that parent."""
    parent_indices = repeat_indices(counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(counts) - counts)[parent_indices],
    )


def slice_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Return one or more consecutive slices, each exceeding ``target_weight`` by at most one item's weight."""
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(weights) - weights) // target_weight)
    ).tolist() or [0]
    return [slice(*bounds) for bounds in zip(starts, [*starts[1:], len(weights)])]


def repeat_indices(counts: np.ndarray) -> np.ndarray:
    """Return an array with each index ``i`` repeated ``counts[i]`` times."""
    return np.repeat(np.arange(len(counts)), counts)


def lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )
