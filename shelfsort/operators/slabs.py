"""Distributed model fitting that never collects coefficients or gradients to the driver.

Each model's examples are partitioned into blocks, and its coefficients and optimiser history into
shards called slabs. In each pass, a slab sends every block of its model only the coefficients that
the block uses and receives only their gradient. Slabs and blocks stay cached in place, so only
these messages are shuffled. This requires stable partition IDs, which RDDs provide and DataFrames
do not.

The n-grams of a rare word always co-occur, which produces duplicate feature columns. Slots (feature
indices) that are identical across a block's examples share one column in that block, and those that
are identical across all blocks share one column in their slab. This deduplication does not change
any optimiser step, but roughly halves the size of the messages and history.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import accumulate, count, islice
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from shelfsort.operators.descent import (
    StepUpdate,
    TrialResult,
    CoefficientPartition,
    minimize,
)
from shelfsort.operators.fingerprints import find_duplicate_columns, splitmix64
from shelfsort.operators.softmax import INTERCEPT_SLOT, ExampleBlock, SparseColumns

# (model ID, regularisation parameter ``c``)
FitKey = tuple[int, float]

# Maps each model ID to the partition IDs of its blocks or slabs.
PartitionRanges = dict[int, range]

# (destination partition ID, (sender partition ID, payload))
Message = tuple[int, tuple[int, Any]]

# Bounds the number of passes to recompute after an executor is lost.
_PASSES_PER_CHECKPOINT = 24

# Maps a ``slot`` to its ``column`` in a ``block``, with the lowest ``draw`` (example sort key)
# among that block's examples that use the slot.
_SLOT_USAGE_DTYPE = np.dtype(
    [("slot", np.int32), ("block", np.int32), ("column", np.int32), ("draw", np.int64)]
)


class _BlockRoute(NamedTuple):
    """Mapping from slab column ``own[i]`` to block column ``columns[places[i]]``."""

    own: np.ndarray
    columns: np.ndarray
    places: np.ndarray


class _SlabLayout(NamedTuple):
    """A slab's ``slots``, their deduplicated ``columns``, and its route to each block.

    A column shared by ``n`` slots stores their common coefficient multiplied by its entry in
    ``scales``, ``sqrt(n)``. This preserves the regularisation penalty and all inner products.
    """

    model: int
    slots: np.ndarray
    columns: np.ndarray
    scales: np.ndarray
    routes: dict[int, _BlockRoute]

    def total(self, block_sums: Mapping[int, np.ndarray]) -> SparseColumns:
        """Aggregate per-block partial sums into the slab's scaled columns."""
        routed_sums = (
            (self.routes[block_id], values) for block_id, values in block_sums.items()
        )
        total = SparseColumns.total(
            [
                SparseColumns(route.own, values[:, route.places])
                for route, values in routed_sums
            ]
        )
        return SparseColumns(total.slots, total.values * self.scales)


class _SlabPartition(NamedTuple):
    """One model's per-fit ``slabs``, which share a layout, and ``reports`` from the last pass."""

    layout: _SlabLayout
    slabs: dict[FitKey, CoefficientPartition]
    reports: dict[FitKey, TrialResult]


def solve_in_slabs(
    packed: RDD,
    fits: list[FitKey],
    n_blocks: Mapping[int, int],
    n_slabs: Mapping[int, int],
) -> RDD:
    """Fit the models and return ``(fit, slots, coefficients)`` chunks of each optimal ``theta``.

    Args:
        packed: Pairs of a model ID and a serialised block of its examples.
        fits: The fits to optimise. They share every pass over the data.
        n_blocks: Number of example partitions per model.
        n_slabs: Number of coefficient partitions per model.
    """
    blocks_rdd, slabs_rdd = _prepare_partitions(
        packed,
        fits,
        _assign_partition_ranges(n_blocks),
        _assign_partition_ranges(n_slabs),
    )
    pass_counter = count(1)

    def run_pass(moves: dict[FitKey, StepUpdate]) -> dict[FitKey, TrialResult]:
        nonlocal slabs_rdd
        previous_rdd, totals = slabs_rdd, {}
        coefficients = slabs_rdd.flatMap(partial(_send_coefficients, moves))
        gradients = _join_messages(blocks_rdd, coefficients).flatMap(_send_losses)
        evaluated_rdd = _join_messages(slabs_rdd, gradients).mapValues(
            partial(_evaluate_step, moves)
        )
        slabs_rdd = _cache_partitions(
            evaluated_rdd, checkpoint=next(pass_counter) % _PASSES_PER_CHECKPOINT == 0
        )
        for fit, result in (
            slabs_rdd.values().flatMap(lambda part: part.reports.items()).collect()
        ):
            totals[fit] = totals[fit] + result if fit in totals else result
        previous_rdd.unpersist()
        return totals

    final_updates = minimize(fits, run_pass)
    thetas = _cache_partitions(
        slabs_rdd.values().flatMap(partial(_extract_coefficients, final_updates)),
        checkpoint=True,
    )
    thetas.count()
    for cached_rdd in (thetas, slabs_rdd, blocks_rdd):
        cached_rdd.unpersist()
    intercept_sums = thetas.map(lambda row: (row[0], row[2][:, :1])).reduceByKey(
        np.add, 1
    )
    intercepts = intercept_sums.map(
        lambda row: (row[0], np.array([INTERCEPT_SLOT]), row[1])
    )
    return intercepts.union(thetas.map(lambda row: (row[0], row[1][1:], row[2][:, 1:])))


def _assign_partition_ranges(counts: Mapping[int, int]) -> PartitionRanges:
    end_offsets = zip(counts, accumulate(counts.values()))
    return {model: range(end - counts[model], end) for model, end in end_offsets}


def _prepare_partitions(
    packed: RDD,
    fits: list[FitKey],
    blocks_of: PartitionRanges,
    slabs_of: PartitionRanges,
) -> tuple[RDD, RDD]:
    """Build and cache the example blocks and the zero-initialised slab partitions.

    Each partition holds at most one record, keyed by its partition ID.
    """
    n_blocks, n_slabs = (
        sum(map(len, ranges.values())) for ranges in (blocks_of, slabs_of)
    )
    examples_by_block = packed.flatMap(
        partial(_distribute_examples, blocks_of)
    ).groupByKey(n_blocks)
    compressed_rdd = _cache_partitions(
        examples_by_block.map(_compress_block, preservesPartitioning=True),
        checkpoint=False,
    )
    blocks_rdd = _cache_partitions(
        compressed_rdd.mapValues(lambda value: value[0]), checkpoint=True
    )
    blocks_rdd.count()
    usages_by_slot = (
        compressed_rdd.values()
        .flatMap(partial(_distribute_slot_usages, slabs_of))
        .groupByKey(n_slabs)
    )
    usages_by_slab = (
        usages_by_slot.values()
        .flatMap(partial(_assign_slots_to_slabs, slabs_of))
        .groupByKey(n_slabs)
    )
    layouts = usages_by_slab.mapValues(_build_layout)
    summaries = _join_messages(blocks_rdd, layouts.flatMap(_send_columns)).flatMap(
        _send_summaries
    )
    init_partition = partial(_init_slab_partition, fits, slabs_of)
    initial_rdd = _join_messages(layouts, summaries).map(
        init_partition, preservesPartitioning=True
    )
    slabs_rdd = _cache_partitions(initial_rdd, checkpoint=True)
    slabs_rdd.count()
    compressed_rdd.unpersist()
    return blocks_rdd, slabs_rdd


def _cache_partitions(rdd: RDD, checkpoint: bool) -> RDD:
    """Lazily persist ``rdd`` and optionally checkpoint it to shared storage to truncate lineage."""
    rdd.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint:
        rdd.checkpoint()
    return rdd


def _join_messages(state_rdd: RDD, messages: RDD) -> RDD:
    """Join each partition's single state record with its message payloads, keyed by sender.

    A union of co-partitioned RDDs concatenates matching partitions, which avoids the copy of every
    state record that ``cogroup`` makes. Senders are sorted so that floating-point sums do not
    depend on arrival order.
    """

    def join_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        for partition_id, state in islice(records, 1):
            payloads = dict(message for _, message in records)
            yield partition_id, (
                state,
                {sender: payloads[sender] for sender in sorted(payloads)},
            )

    combined_rdd = state_rdd.union(messages.partitionBy(state_rdd.getNumPartitions()))
    return combined_rdd.mapPartitions(join_partition, preservesPartitioning=True)


def _split_by_partition(
    keys: np.ndarray, partition_ids: range
) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each partition ID with the indices of the ``keys`` assigned to it by modulo."""
    buckets = (keys % len(partition_ids)).astype(np.intp)
    split_points = np.bincount(buckets, minlength=len(partition_ids)).cumsum()[:-1]
    return zip(
        partition_ids, np.split(np.argsort(buckets, kind="stable"), split_points)
    )


def _distribute_examples(
    blocks_of: PartitionRanges, packed: tuple[int, bytes]
) -> Iterator[tuple]:
    model = packed[0]
    block = ExampleBlock.from_bytes(packed[1])
    for partition_id, indices in _split_by_partition(block.draws, blocks_of[model]):
        if len(indices):
            yield partition_id, (model, block.take(indices))


def _compress_block(
    pair: tuple[int, Iterable[tuple[int, ExampleBlock]]],
) -> tuple[int, tuple]:
    """Merge a partition's examples into one block and deduplicate its columns.

    Returns ``(partition_id, (block, model, slot_usages))``.
    """
    partition_id, (models, chunks) = pair[0], zip(*pair[1])
    slots, block = ExampleBlock.merge(chunks).compact()
    columns, block = block.folded()
    usages = np.empty(len(slots), _SLOT_USAGE_DTYPE)
    usages["slot"], usages["block"], usages["column"] = slots, partition_id, columns
    usages["draw"] = block.first_draws()[columns]
    return partition_id, (block, models[0], usages)


def _distribute_slot_usages(
    slabs_of: PartitionRanges, folded: tuple[ExampleBlock, int, np.ndarray]
) -> Iterator[tuple]:
    _, model, usages = folded
    return (
        (partition_id, (model, usages[indices]))
        for partition_id, indices in _split_by_partition(
            usages["slot"], slabs_of[model]
        )
    )


def _merge_slot_usages(
    received: Iterable[tuple[int, np.ndarray]],
) -> tuple[int, np.ndarray]:
    """Return the model ID and the concatenated slot usages, sorted by slot and draw."""
    models, chunks = zip(*received)
    usages = np.concatenate(chunks)
    return models[0], usages[np.lexsort([usages["draw"], usages["slot"]])]


def _assign_slots_to_slabs(
    slabs_of: PartitionRanges, received: Iterable[tuple]
) -> Iterator[tuple]:
    """Hash-partition slots by their first example's draw, to co-locate slots that co-occur."""
    model, usages = _merge_slot_usages(received)
    intercepts, ngrams = np.split(
        usages, [np.count_nonzero(usages["slot"] == INTERCEPT_SLOT)]
    )
    first_draws = ngrams["draw"][np.searchsorted(ngrams["slot"], ngrams["slot"])]
    for partition_id, indices in _split_by_partition(
        splitmix64(first_draws.view(np.uint64)), slabs_of[model]
    ):
        yield partition_id, (model, np.concatenate([intercepts, ngrams[indices]]))


def _build_layout(received: Iterable[tuple[int, np.ndarray]]) -> _SlabLayout:
    (model, usages), routes = _merge_slot_usages(received), {}
    slots, slot_indices = np.unique(usages["slot"], return_inverse=True)
    canonical_indices = find_duplicate_columns(
        usages["block"], slot_indices, usages["column"]
    )
    _, columns, slot_counts = np.unique(
        canonical_indices, return_inverse=True, return_counts=True
    )
    canonical_rows = np.flatnonzero(canonical_indices[slot_indices] == slot_indices)
    canonical_rows = canonical_rows[
        np.argsort(usages["block"][canonical_rows], kind="stable")
    ]
    block_ids, starts = np.unique(usages["block"][canonical_rows], return_index=True)
    for block_id, rows in zip(block_ids.tolist(), np.split(canonical_rows, starts[1:])):
        route_arrays = columns[slot_indices[rows]], *np.unique(
            usages["column"][rows], return_inverse=True
        )
        routes[block_id] = _BlockRoute(
            *(array.astype(np.int32) for array in route_arrays)
        )
    return _SlabLayout(
        model, slots, columns.astype(np.int32), np.sqrt(slot_counts), routes
    )


def _send_columns(pair: tuple[int, _SlabLayout]) -> Iterator[Message]:
    sender, layout = pair
    return (
        (block_id, (sender, route.columns)) for block_id, route in layout.routes.items()
    )


def _send_summaries(pair: tuple) -> Iterator[Message]:
    sender, (block, requested_columns) = pair
    summary = block.summary()
    return (
        (slab_id, (sender, summary[:, columns]))
        for slab_id, columns in requested_columns.items()
    )


def _init_slab_partition(
    fits: list[FitKey], slabs_of: PartitionRanges, pair: tuple
) -> tuple[int, _SlabPartition]:
    partition_id, (layout, summaries) = pair
    total = layout.total(summaries).values
    is_first = partition_id == slabs_of[layout.model][0]
    slabs = {
        fit: CoefficientPartition.start(total, fit[1], is_first)
        for fit in fits
        if fit[0] == layout.model
    }
    return partition_id, _SlabPartition(layout, slabs, {})


def _send_coefficients(
    moves: dict[FitKey, StepUpdate], pair: tuple[int, _SlabPartition]
) -> Iterator[Message]:
    """Send each block the coefficients it uses.

    Softmax depends only on differences between labels, so the first label's row is subtracted from
    the others and omitted.
    """
    sender, (layout, slabs, _) = pair
    thetas = {
        fit: slabs[fit].moved(moves[fit]).theta() for fit in slabs if fit in moves
    }
    relative_thetas = {
        fit: (theta[1:] - theta[0]) * layout.scales for fit, theta in thetas.items()
    }
    for block_id, (slab_columns, block_columns, positions) in (
        layout.routes.items() if relative_thetas else ()
    ):
        sums = {
            fit: [
                np.bincount(positions, row[slab_columns])
                for row in relative_thetas[fit]
            ]
            for fit in relative_thetas
        }
        yield block_id, (
            sender,
            (block_columns, slabs[min(relative_thetas)].class_weights, sums),
        )


def _send_losses(pair: tuple) -> Iterator[Message]:
    """Send each slab the block's loss and the gradient of the slab's columns.

    The rows of a gradient sum to zero, so the first row is omitted.
    """
    (sender, (block, received)), losses = pair, {}
    if not received:
        return
    _, class_weights, fits = received[min(received)]
    n_columns = block.slots.max(initial=0) + 1
    for fit in fits:
        theta = np.zeros((len(class_weights), n_columns))
        for columns, _, sums in received.values():
            theta[1:, columns] += sums[fit]
        losses[fit] = block.loss(theta, class_weights)
    for slab_id, (columns, *_) in received.items():
        payload = {
            fit: (loss, gradient[1:, columns])
            for fit, (loss, gradient) in losses.items()
        }
        yield slab_id, (sender, payload)


def _evaluate_step(
    moves: dict[FitKey, StepUpdate], received: tuple[_SlabPartition, dict[int, dict]]
) -> _SlabPartition:
    (layout, slabs, _), losses = received
    updated_slabs, results = {}, {}
    for fit in filter(lambda fit: fit in moves, slabs):
        loss = sum(payload[fit][0] for payload in losses.values())
        columns, remaining_rows = layout.total(
            {block_id: payload[fit][1] for block_id, payload in losses.items()}
        )
        gradient = SparseColumns(
            columns, np.vstack([-remaining_rows.sum(axis=0), remaining_rows])
        )
        updated_slabs[fit], results[fit] = (
            slabs[fit].moved(moves[fit]).measured(loss, gradient)
        )
    return _SlabPartition(layout, slabs | updated_slabs, results)


def _extract_coefficients(
    moves: dict[FitKey, StepUpdate], part: _SlabPartition
) -> Iterator[tuple[FitKey, np.ndarray, np.ndarray]]:
    layout = part.layout
    for fit, slab in part.slabs.items():
        yield fit, layout.slots, (slab.moved(moves[fit]).theta() / layout.scales)[
            :, layout.columns
        ]
