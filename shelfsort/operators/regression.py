"""Distributed logistic regression training for any number of models of any size.

Each task packs its examples into one sparse block per model. The same optimizer then runs in one of
three modes, depending on the model's measured size:

* Models for small groups are trained in parallel in a single job, each within one task.
* If the remaining models have few coefficients and examples, the driver broadcasts them in batches.
  Each pass over a batch's blocks sums the sparse gradients of all its fits with a tree reduce.
* Otherwise the coefficients stay on the executors, partitioned by feature index (``slot``). See
  :mod:`shelfsort.operators.slabs`.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from shelfsort.functions.sql import aggregate, literals
from shelfsort.operators.descent import (
    StepUpdate,
    TrialResult,
    CoefficientPartition,
    minimize,
)
from shelfsort.operators.slabs import FitKey, solve_in_slabs
from shelfsort.operators.softmax import ExampleBlock, SparseColumns
from shelfsort.operators.tfidf import UnitVectors
from shelfsort.session import collect_bounded, new_scratch_path
from shelfsort.tuning import (
    BATCH_COEFFICIENTS,
    BROADCAST_BYTES,
    DRIVER_COEFFICIENTS,
    DRIVER_MODEL_COEFFICIENTS,
    SLAB_COEFFICIENTS,
)

# A partition's examples by model, as returned by :meth:`ExampleBlock.compact`.
ExamplesByModel = dict[int, tuple[np.ndarray, ExampleBlock]]

# Each fit's ``theta`` and class weights, and the loss and gradient at those parameters.
ParamsByFit = dict[FitKey, tuple[np.ndarray, np.ndarray]]
LossesByFit = dict[FitKey, tuple[float, SparseColumns]]

# The ``part`` value shared by the blocks of all small models. Large models use their model ID.
SMALL_MODELS = -1

_COEFFICIENT_SCHEMA = "_model bigint, c double, slot int, loadings array<double>"


def pack_blocks(weights: DataFrame) -> DataFrame:
    """Pack the examples into one serialized ``block`` per partition and ``_model``.

    ``weights`` is the output of :func:`compute_ngram_weights` by slot, with a ``_model`` ID, a
    zero-based ``_target``, a ``_draw`` that orders the examples, and the ``part`` to filter on when
    reading the blocks.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vectors := UnitVectors.gather(batches):
            models, parts, *example_cols = map(
                vectors.column, ("_model", "part", "_target", "_draw")
            )
            full_block = ExampleBlock(
                vectors.sizes, vectors.features, vectors.weights, *example_cols
            )
            order = np.argsort(models, kind="stable")
            for indices in np.split(order, np.flatnonzero(np.diff(models[order])) + 1):
                key_cols = {"_model": models[indices[:1]], "part": parts[indices[:1]]}
                yield pa.record_batch(
                    {"block": [full_block.take(indices).to_bytes()]} | key_cols
                )

    return weights.mapInArrow(
        pack_partition, "block binary, _model bigint, part bigint"
    )


def fit_small_models(
    blocks: DataFrame, c_values: Sequence[float], max_models: int
) -> DataFrame:
    """Fit the small models and return one row per ``_model``, ``c`` and ``slot``.

    ``loadings`` holds one coefficient per label. ``max_models`` is an upper bound on the number of
    models.
    """

    def fit_group(group: pa.Table) -> pa.Table:
        examples = _merge_blocks_by_model(
            zip(group["_model"].to_pylist(), group["block"].to_pylist())
        )
        fits = [(model, c) for model in examples for c in c_values]
        return _solve_locally(
            fits, _summarize_examples(examples), partial(_compute_losses, examples)
        )

    # Fitting costs far more than the data size suggests, so Spark must not coalesce these tasks.
    n_tasks = max(
        1, min(max_models, 4 * blocks.sparkSession.sparkContext.defaultParallelism)
    )
    small_blocks = blocks.filter(f"part = {SMALL_MODELS}").repartition(
        n_tasks, "_model"
    )
    return small_blocks.groupBy("_model").applyInArrow(fit_group, _COEFFICIENT_SCHEMA)


def fit_large_models(
    blocks: DataFrame,
    c_values: Sequence[float],
    sizes: Iterable[tuple[int, int]],
    n_tasks: int = 1,
) -> list[DataFrame]:
    """Fit the large models and return DataFrames with the schema of :func:`fit_small_models`.

    ``sizes`` holds (model ID, coefficient count) pairs. The examples span ``n_tasks`` tasks, each
    of which may produce a gradient for every coefficient. So the more examples there are, the
    smaller the models must be to be optimized on the driver.

    Each batch is written to the shared scratch directory before the next begins, so memory does not
    grow with the number of models.
    """
    spark = blocks.sparkSession
    model_sizes = dict(sizes)
    limit = min(
        BATCH_COEFFICIENTS.get(spark), BROADCAST_BYTES.get(spark) // np.float64().nbytes
    )
    use_driver = max(model_sizes.values(), default=0) <= min(
        limit, DRIVER_MODEL_COEFFICIENTS.get(spark)
    ) and sum(model_sizes.values()) * len(
        c_values
    ) * n_tasks <= DRIVER_COEFFICIENTS.get(
        spark
    )
    if not use_driver:
        limit = BATCH_COEFFICIENTS.get(spark) * spark.sparkContext.defaultParallelism
    scratch_path = new_scratch_path(spark, "coefficients")
    written = []
    pending = []
    for fits in _batch_fits(model_sizes.items(), c_values, limit):
        if pending:
            pending.pop().write.parquet(scratch_path, mode="append")
            written = [spark.read.schema(_COEFFICIENT_SCHEMA).parquet(scratch_path)]
        if use_driver:
            pending = [spark.createDataFrame(_solve_in_passes(blocks, fits))]
        else:
            pending = [_solve_partitioned(blocks, fits, model_sizes)]
    return written + pending


def _batch_fits(
    sizes: Iterable[tuple[int, int]], c_values: Sequence[float], limit: int
) -> Iterator[list[FitKey]]:
    """Yield batches of fits that share passes over the data.

    Only a single-model batch may exceed ``limit`` coefficients.
    """
    fits, batch_size = [], 0
    for model, size in sizes:
        if size > limit:
            yield [(model, c) for c in c_values]
            continue
        for c in c_values:
            if batch_size + size > limit:
                yield fits
                fits, batch_size = [], 0
            fits.append((model, c))
            batch_size += size
    if fits:
        yield fits


def _solve_in_passes(blocks: DataFrame, fits: list[FitKey]) -> pa.Table:
    """Optimize on the driver over blocks cached on the executors, which are recomputed if lost."""
    examples = _build_examples_rdd(blocks, fits).persist(StorageLevel.MEMORY_AND_DISK)
    # A fan-in of about eight limits the number of gradients any one process holds.
    depth = max(1, int(np.ceil(np.log2(examples.getNumPartitions()) / 3)))

    def loss_fn(points: ParamsByFit) -> LossesByFit:
        bc_params = examples.context.broadcast(points)
        try:
            return examples.map(
                lambda partition: _compute_losses(partition, bc_params.value)
            ).treeReduce(_merge_partition_results, depth)
        finally:
            bc_params.destroy()

    try:
        return _solve_locally(
            fits,
            examples.map(_summarize_examples).treeReduce(
                _merge_partition_results, depth
            ),
            loss_fn,
        )
    finally:
        examples.unpersist()


def _solve_partitioned(
    blocks: DataFrame, fits: list[FitKey], model_sizes: dict[int, int]
) -> DataFrame:
    def to_rows(solution: tuple[FitKey, np.ndarray, np.ndarray]) -> Iterator[tuple]:
        (model, c), slots, theta = solution
        return (
            (model, float(c), *row) for row in zip(slots.tolist(), theta.T.tolist())
        )

    spark = blocks.sparkSession
    batch_blocks = _filter_blocks_for_fits(blocks, fits)
    fit_counts = Counter(model for model, _ in fits)
    partition_size = SLAB_COEFFICIENTS.get(spark)
    n_partitions = {
        model: math.ceil(model_sizes[model] * n / partition_size)
        for model, n in fit_counts.items()
    }
    solutions = solve_in_slabs(
        batch_blocks.rdd,
        fits,
        _allocate_cores(batch_blocks, list(fit_counts)),
        n_partitions,
    )
    return spark.createDataFrame(
        solutions.flatMap(to_rows), _COEFFICIENT_SCHEMA, verifySchema=False
    )


def _allocate_cores(blocks: DataFrame, models: list[int]) -> dict[int, int]:
    """Allocate cores to each model in proportion to the size of its examples.

    Spreading every model across all cores would shuffle far more gradients.
    """
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    if len(models) == 1:
        return {models[0]: cores}
    sizes_df = aggregate(blocks, ["_model"], "sum(octet_length(block)) AS bytes")
    sizes = dict(collect_bounded(sizes_df, len(models), "models"))
    total = sum(sizes.values())
    return {model: max(1, round(cores * size / total)) for model, size in sizes.items()}


def _solve_locally(
    fits: list[FitKey], summaries: dict, loss_fn: Callable[[ParamsByFit], LossesByFit]
) -> pa.Table:
    """Run the optimizer in this process, with one coefficient partition per fit."""
    totals = {
        model: summary.dense(summary.slots[-1] + 1)
        for model, (_, summary) in summaries.items()
    }
    partitions = {
        (model, c): CoefficientPartition.start(totals[model], c) for model, c in fits
    }

    def evaluate_step(updates: dict[FitKey, StepUpdate]) -> dict[FitKey, TrialResult]:
        trials = {fit: partitions[fit].moved(update) for fit, update in updates.items()}
        results = {}
        points = {
            fit: (trial.theta(), trial.class_weights) for fit, trial in trials.items()
        }
        for fit, loss_and_grad in loss_fn(points).items():
            partitions[fit], results[fit] = trials[fit].measured(*loss_and_grad)
        return results

    final_updates = minimize(fits, evaluate_step)
    return pa.concat_tables(
        _to_coefficient_table(fit, partitions[fit].moved(final_updates[fit]))
        for fit in fits
    )


def _filter_blocks_for_fits(blocks: DataFrame, fits: list[FitKey]) -> DataFrame:
    filtered = blocks.filter(f"part IN ({literals({model for model, _ in fits})})")
    return filtered.select("_model", "block")


def _build_examples_rdd(blocks: DataFrame, fits: list[FitKey]) -> RDD:
    """Build an RDD with at most one partition per core, each holding one ``ExamplesByModel``."""
    rows = _filter_blocks_for_fits(blocks, fits).rdd
    coalesced = rows.coalesce(rows.context.defaultParallelism)
    return coalesced.mapPartitions(
        lambda block_rows: [_merge_blocks_by_model(block_rows)]
    )


def _merge_blocks_by_model(block_rows: Iterable[tuple[int, bytes]]) -> ExamplesByModel:
    by_model = defaultdict(list)
    for model, serialized in block_rows:
        by_model[model].append(ExampleBlock.from_bytes(serialized))
    return {
        model: ExampleBlock.merge(blocks).compact()
        for model, blocks in by_model.items()
    }


def _summarize_examples(
    examples: ExamplesByModel,
) -> dict[int, tuple[int, SparseColumns]]:
    """Return each model's example count and :meth:`ExampleBlock.summary`."""
    return {
        model: (len(block.sizes), SparseColumns(active_slots, block.summary()))
        for model, (active_slots, block) in examples.items()
    }


def _compute_losses(examples: ExamplesByModel, points: ParamsByFit) -> LossesByFit:
    losses = {}
    for fit in filter(lambda fit: fit[0] in examples, points):
        active_slots, block = examples[fit[0]]
        loss, gradient = block.loss(
            points[fit][0].take(active_slots, axis=1), points[fit][1]
        )
        losses[fit] = loss, SparseColumns(active_slots, gradient)
    return losses


def _merge_partition_results(a: dict, b: dict) -> dict:
    """Sum two partitions' losses or summaries by key."""
    common = {key: zip(a[key], b[key]) for key in a.keys() & b.keys()}
    return (
        a
        | b
        | {
            key: (sum(scalars), SparseColumns.total(columns))
            for key, (scalars, columns) in common.items()
        }
    )


def _to_coefficient_table(fit: FitKey, partition: CoefficientPartition) -> pa.Table:
    theta = partition.theta()
    n_labels, n_slots = theta.shape
    slots = np.arange(n_slots + 1, dtype=np.int32)
    loadings = pa.ListArray.from_arrays(slots * n_labels, theta.T.ravel())
    key_cols = {
        "_model": np.full(n_slots, fit[0]),
        "c": np.full(n_slots, float(fit[1])),
    }
    return pa.table(key_cols | {"slot": slots[:-1], "loadings": loadings})
