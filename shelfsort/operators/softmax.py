"""Numeric kernel for model training: the softmax loss and gradient of a block of examples."""

from __future__ import annotations

import io
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from shelfsort.operators.fingerprints import find_duplicate_columns

# Slots are feature indices. Slot 0 is reserved for the intercept, so features start at 1.
INTERCEPT_SLOT = 0


class SparseColumns(NamedTuple):
    """A column-sparse matrix with one row per label, stored as sorted ``slots`` and ``values``.

    The first column is always the intercept.
    """

    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def total(cls, matrices: Sequence[SparseColumns]) -> SparseColumns:
        """Sum matrices that may cover different labels and slots."""
        if len(matrices) == 1:
            return matrices[0]
        is_used = np.bincount(np.concatenate([matrix.slots for matrix in matrices])) > 0
        slot_to_column = is_used.cumsum() - 1
        values = np.zeros(
            (max(len(matrix.values) for matrix in matrices), slot_to_column[-1] + 1)
        )
        for matrix in matrices:
            columns = slot_to_column[matrix.slots]
            for total_row, row in zip(values, matrix.values):
                total_row[columns] += row
        return cls(np.flatnonzero(is_used).astype(np.int32), values)

    def dense(self, n_columns: int) -> np.ndarray:
        """Convert to a dense matrix with ``n_columns`` columns."""
        matrix = np.zeros((len(self.values), n_columns))
        matrix[:, self.slots] = self.values
        return matrix


@dataclass(frozen=True)
class ExampleBlock:
    """Training examples in a CSR-like layout.

    Example ``i`` spans the next ``sizes[i]`` entries of ``slots`` and ``values``.
    """

    sizes: np.ndarray
    slots: np.ndarray
    values: np.ndarray
    targets: np.ndarray
    draws: np.ndarray

    @classmethod
    def merge(cls, blocks: Iterable[ExampleBlock]) -> ExampleBlock:
        """Concatenate blocks and sort by ``draws``, so that sums do not depend on arrival order."""
        merged = cls(
            *map(np.concatenate, zip(*(vars(block).values() for block in blocks)))
        )
        return merged.take(np.argsort(merged.draws))

    @classmethod
    def from_bytes(cls, data: bytes) -> ExampleBlock:
        """Deserialise a block written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialise the block for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def take(self, indices: np.ndarray) -> ExampleBlock:
        """Select the examples at ``indices``, in that order."""
        sizes = self.sizes[indices]
        shifts = _start_offsets(self.sizes)[indices] - _start_offsets(sizes)
        entry_indices = np.arange(sizes.sum()) + shifts.repeat(sizes)
        slots = self.slots[entry_indices].astype(np.intp)
        values = self.values[entry_indices]
        return ExampleBlock(
            sizes, slots, values, self.targets[indices], self.draws[indices]
        )

    def compact(self) -> tuple[np.ndarray, ExampleBlock]:
        """Return the used slots, including the intercept, and the block reindexed to them."""
        used_slots, new_indices = np.unique(
            np.append(INTERCEPT_SLOT, self.slots), return_inverse=True
        )
        return used_slots.astype(np.int32), replace(self, slots=new_indices[1:])

    def folded(self) -> tuple[np.ndarray, ExampleBlock]:
        """Deduplicate identical columns and return the slot-to-column mapping and the new block.

        The block must already be compact. When a merged column's coefficient is the sum of its
        slots' coefficients, the loss is unchanged and its gradient equals that of each slot.
        """
        row_indices = np.arange(len(self.sizes), dtype=np.int32).repeat(self.sizes)
        canonical_slots = find_duplicate_columns(row_indices, self.slots, self.values)
        _, columns = np.unique(canonical_slots, return_inverse=True)
        is_canonical = canonical_slots[self.slots] == self.slots
        sizes = np.bincount(row_indices[is_canonical], minlength=len(self.sizes))
        slots = columns[self.slots[is_canonical]]
        values = self.values[is_canonical]
        return columns, replace(self, sizes=sizes, slots=slots, values=values)

    def first_draws(self) -> np.ndarray:
        """Return, for each slot, the minimum draw among the examples that use it."""
        min_draws = np.full(self.slots.max(initial=0) + 1, self.draws.max())
        np.minimum.at(min_draws, self.slots, self.draws.repeat(self.sizes))
        return min_draws

    def summary(self) -> np.ndarray:
        """Return one row per label: its example count, then the sum of its feature vectors."""
        one_hot_labels = np.eye(self.targets.max() + 1)[:, self.targets]
        return self._weighted_sums(one_hot_labels, self.slots.max(initial=0) + 1)

    def loss(
        self, theta: np.ndarray, class_weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the weighted log loss and its gradient. ``theta`` has shape (labels, slots)."""
        has_features = self.sizes > 0
        starts = _start_offsets(self.sizes)[has_features]
        logits = theta[:, [INTERCEPT_SLOT]].repeat(len(self.sizes), axis=1)
        for label_logits, coefficients in zip(logits, theta):
            label_logits[has_features] += np.add.reduceat(
                coefficients.take(self.slots) * self.values, starts
            )
        logits -= logits.max(axis=0)
        log_probs = logits - np.log(np.exp(logits).sum(axis=0))

        target_indices = (self.targets, np.arange(len(self.sizes)))
        weights = class_weights[self.targets]
        residuals = np.exp(log_probs)
        residuals[target_indices] -= 1
        gradient = self._weighted_sums(residuals * weights, theta.shape[1])
        return float(-log_probs[target_indices] @ weights), gradient

    def _weighted_sums(self, weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Compute the weighted sum of feature vectors for each row of per-example ``weights``.

        The intercept column holds the row's total weight.
        """
        sums = np.empty((len(weights), n_columns))
        for row, example_weights in zip(sums, weights):
            row[:] = np.bincount(
                self.slots, example_weights.repeat(self.sizes) * self.values, n_columns
            )
        sums[:, INTERCEPT_SLOT] = weights.sum(axis=1)
        return sums


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes
