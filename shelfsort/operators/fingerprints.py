"""64-bit fingerprints of numbers and of sets of them, for use inside tasks."""

from __future__ import annotations

import numpy as np


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, which turns related integers into unrelated ones."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def find_duplicate_columns(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """For each column of the sparse matrix with these entries, the first column that equals it."""
    marks = splitmix64(
        splitmix64(rows.astype(np.uint64) + 1) ^ values.astype(float).view(np.uint64)
    )
    prints = np.zeros(columns.max(initial=0) + 1, np.uint64)
    np.add.at(prints, columns, marks)
    _, firsts, kinds = np.unique(prints, return_index=True, return_inverse=True)
    return firsts[kinds]
