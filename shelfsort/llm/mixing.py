"""Mix sources to target weights using weighted fair queueing (Demers et al., 1989).

Each source is a queue of its shuffled documents, repeated up to the maximum number of epochs. A
copy's virtual finish time is the cumulative word count of its queue, including the copy, divided by
the source's target weight. Sorting by that time interleaves the sources so that every segment of
the mix has the target proportions. The mix is truncated at the word budget. The implementation uses
only Spark SQL.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsort.functions.sql import aggregate, literal
from shelfsort.llm.columns import DOC_KEY, unnest_input, nest_input, word_count
from shelfsort.llm.scratch import ScratchSpace, StoredTable, store
from shelfsort.operators.keys import KEY
from shelfsort.operators.lookup import Lookup
from shelfsort.operators.ordering import with_sorted_position

# Non-null key for a source. It sorts by code point, with the null source last.
_SOURCE_KEY = "coalesce(concat('+', source), '~')"

_LEAST_RANGES, _ROWS_PER_RANGE = 1024, 250_000


def cycling_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights to the sorted sources of ``docs`` (null last), cycling through ``pattern``."""
    sources_df = docs.selectExpr("source", f"{_SOURCE_KEY} AS {KEY}").distinct()
    weight_expr = f"{literal(list(map(float, pattern)))}[int(position % {len(pattern)})] AS weight"
    return with_sorted_position(sources_df).selectExpr("source", weight_expr)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document appears in the mix, and at which offsets.

    Documents are never split, so a source can miss its target by about one document. Null texts and
    texts with no words are never sampled. A null source is treated as a regular source. Rows with
    the same ID, source and text are sampled together, and each counts towards the budget. Ties in
    finish time are broken by source. The result is deterministic regardless of input partitioning.

    Args:
        docs: Rows with ``doc_id``, ``source`` and ``text``. May be empty.
        weights: Rows with ``source`` and ``weight``. Multiple weights for a source are summed.
            Sources without a positive weight are excluded.
        budget: The size of the mix, as a multiple of the total word count of ``docs``.
        max_epochs: The maximum number of times a document can be sampled. If this leaves a source
            short of its share, the shortfall is redistributed to the other sources by weight.
        seed: The random seed for the shuffle.

    Returns:
        ``docs`` with these columns, replacing any of the same name: ``size`` (the document's word
        count), ``source_size``, the source's ``target``, ``taken`` (words sampled, including
        repeats), and ``mix_offsets`` (the number of words preceding each copy in the mix).
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1."
        )
    key_exprs = (f"{DOC_KEY} AS doc", f"{_SOURCE_KEY} AS queue")
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_sizes_df = docs.selectExpr(*key_exprs, f"{word_count('text')} AS size")
        entries = scratch.store(
            aggregate(doc_sizes_df, ["doc", "queue", "size"], "sum(size) AS words"),
            "coalesce(sum(words), 0) AS words",
        )
        word_budget = budget * entries.totals["words"]
        targets = _compute_source_targets(
            entries.frame, weights, word_budget, max_epochs, scratch
        )
        queued_df = targets.attach(entries.frame, "source_size", "target")
        num_ranges = max(
            _LEAST_RANGES, entries.totals["rows"] * max_epochs // _ROWS_PER_RANGE
        )
        copies_df = scratch.store(
            _compute_finish_times(queued_df, max_epochs, seed, num_ranges)
        ).frame

        # Every source reaches its target at time 1, so the mix spans the lower half of the ranges.
        bucketed_df = copies_df.selectExpr(
            "*", f"floor({num_ranges} * (1 - 1 / (1 + finish))) AS key_range"
        )
        mixed_df = _with_offsets(
            bucketed_df, [], "finish, queue, doc, epoch", math.floor(word_budget)
        )
        offsets_df = aggregate(
            mixed_df, ["doc", "queue"], "sort_array(collect_list(offset)) AS offsets"
        )
        plan_df = store(queued_df.join(offsets_df, ["doc", "queue"], "left")).frame
    return unnest_input(
        nest_input(docs, *key_exprs).join(plan_df, ["doc", "queue"], "left"),
        "size",
        "source_size",
        "target",
        "size * coalesce(array_size(offsets), 0) AS taken",
        "coalesce(offsets, array()) AS mix_offsets",
    )


def mixed_rows(plan_df: DataFrame) -> DataFrame:
    """Explode :func:`plan_mix` output into one row per sampled copy, ordered by ``mix_offset``."""
    copies_df = nest_input(plan_df, "explode(mix_offsets) AS mix_offset")
    return (
        unnest_input(copies_df, "mix_offset").drop("mix_offsets").orderBy("mix_offset")
    )


def _compute_source_targets(
    entries_df: DataFrame,
    weights: DataFrame,
    word_budget: float,
    max_epochs: int,
    scratch: ScratchSpace,
) -> Lookup:
    """Compute each queue's ``source_size`` and its ``target`` share of ``word_budget``."""
    sizes_df = aggregate(
        entries_df, ["queue"], "sum(words) AS source_size", "count(*) AS uses"
    )
    source_weights_df = aggregate(
        weights, [f"{_SOURCE_KEY} AS queue"], "double(sum(weight)) AS weight"
    )
    sources = scratch.store(
        sizes_df.join(source_weights_df, "queue", "left").selectExpr(
            *sizes_df.columns,
            "greatest(weight, 0D) AS weight",
            f"if(weight > 0, {max_epochs} * source_size, 0) AS supply",
        ),
        "coalesce(sum(supply), 0) AS supply",
    )
    words_per_weight = _solve_words_per_weight(sources, word_budget)
    target_expr = (
        "supply"
        if words_per_weight is None
        else f"least(supply, weight * {literal(words_per_weight)})"
    )
    targets_df = sources.frame.selectExpr(
        *sizes_df.columns, f"double({target_expr}) AS target"
    )
    return Lookup.store(targets_df, ["queue"], "uses")


def _solve_words_per_weight(sources: StoredTable, word_budget: float) -> float | None:
    """Return the words per unit weight for non-exhausted sources, or None if all are exhausted."""
    if word_budget >= sources.totals["supply"]:
        return None
    words_per_weight = 0.0
    while True:
        is_exhausted = f"supply <= weight * {literal(words_per_weight)}"
        exhausted_words, active_weight = sources.frame.selectExpr(
            f"sum(if({is_exhausted}, supply, 0))", f"sum(if({is_exhausted}, 0, weight))"
        ).first()
        if (
            not active_weight
            or (word_budget - exhausted_words) / active_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = (word_budget - exhausted_words) / active_weight


def _compute_finish_times(
    queued_df: DataFrame, max_epochs: int, seed: int, num_ranges: int
) -> DataFrame:
    """Return one row per document and ``epoch`` with its virtual ``finish`` time."""
    shuffle_key = f"xxhash64({seed}L, doc)"
    shuffled_df = queued_df.filter("words > 0 AND target > 0").selectExpr(
        "*", f"floor({shuffle_key} / {literal(2.0**64 / num_ranges)}) AS key_range"
    )
    finish_expr = "(epoch * source_size + offset + words) / target AS finish"
    return (
        _with_offsets(shuffled_df, ["queue"], f"{shuffle_key}, doc")
        .selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .selectExpr("doc", "queue", "words", "epoch", finish_expr)
    )


def _with_offsets(
    df: DataFrame, group_cols: list[str], order_by: str, limit: int | None = None
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``words`` per group, up to ``limit`` words.

    ``key_range`` must be non-decreasing in ``order_by``. Rows are sorted within each range, so only
    the range totals are shuffled to a single task per group.
    """
    range_cols = [*group_cols, "key_range"]
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    range_offsets_df = aggregate(df, range_cols, "sum(words) AS words").selectExpr(
        *range_cols,
        f"sum(words) OVER ({partition_clause} ORDER BY key_range) - words AS before",
    )
    range_window = f"PARTITION BY {', '.join(range_cols)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    pruned_ranges_df = (
        range_offsets_df
        if limit is None
        else range_offsets_df.filter(f"before < {limit}")
    )
    offsets_df = df.join(pruned_ranges_df.hint("shuffle_hash"), range_cols).selectExpr(
        *df.columns, f"before + sum(words) OVER ({range_window}) - words AS offset"
    )
    return (
        offsets_df if limit is None else offsets_df.filter(f"offset + words <= {limit}")
    )
