"""Substring deduplication: remove repeated passages, found by iteratively doubling the window.

A long window can repeat only if every shorter window inside it does. Short windows are therefore
counted over the whole corpus, and only spans in which all of them repeat remain candidates for the
next level, where the window width doubles. The first level prunes most of the text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfsort.functions.sql import literal
from shelfsort.llm.blocks import (
    BLOCK_SCHEMA,
    Block,
    Columns,
    encode_words,
    flat_map_rows,
    store_blocks,
    tokenize,
)
from shelfsort.llm.columns import (
    DOC_KEY,
    WORD_PATTERN,
    unnest_input,
    nest_input,
    word_count,
)
from shelfsort.llm.counting import ValueLookup, bucket_bits, count_keys
from shelfsort.llm.scratch import ScratchSpace, store
from shelfsort.llm.words import (
    start_offsets,
    concat_ranges,
    window_starts,
    window_fingerprints,
)

_SPAN_ARRAY_TYPE = "array<struct<start: bigint, stop: bigint>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, initial_width: int = 9
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Words are compared by 64-bit fingerprint, without normalization. All occurrences are removed,
    including repeats within a document and across duplicate rows. Text that is null, empty or
    shorter than the window is unchanged; long text is searched in full. IDs may be null or
    non-unique. ``initial_width`` is the window width at which doubling starts, and affects only
    performance.

    Returns:
        Every row of ``docs``, which may be empty, with these columns added or replaced:
        ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word positions, ``stop``
        exclusive) and ``kept_text``, in which each word retains its trailing whitespace.
    """
    if min(window, initial_width) < 1:
        raise ValueError("Windows must have at least one word.")
    spans_df = _find_repeated_spans(docs, window, min(initial_width, window))
    words_expr = f"regexp_extract_all(input.text, {literal(WORD_PATTERN + r'\s*')}, 0)"
    annotated_df = (
        nest_input(docs, f"{DOC_KEY} AS doc")
        .join(spans_df, "doc", "left")
        .selectExpr(
            "input",
            f"coalesce(spans, CAST(array() AS {_SPAN_ARRAY_TYPE})) AS spans",
            f"if(spans IS NULL, NULL, {words_expr}) AS words",
        )
    )
    gaps_expr = (
        "zip_with(array_prepend(spans.stop, 0L), array_append(spans.start, bigint(size(words))),"
        " (gap_start, gap_stop) -> slice(words, int(gap_start + 1), int(gap_stop - gap_start)))"
    )
    return unnest_input(
        annotated_df,
        f"{word_count('input.text')} AS n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "spans AS removed_spans",
        f"if(words IS NULL, input.text, array_join(flatten({gaps_expr}), '')) AS kept_text",
    )


def _find_repeated_spans(docs: DataFrame, window: int, width: int) -> DataFrame:
    """Return the sorted, disjoint ``spans`` of repeated text for each ``doc`` that has any."""
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch:
        candidates = tokenize(docs, scratch, lower=False)
        while n_words := candidates.totals["words"]:
            with ScratchSpace(spark) as level_scratch:
                blocks_df, key_fn = candidates.frame.filter("n_words > 0"), partial(
                    _window_keys, width
                )
                key_counts = count_keys(
                    blocks_df, key_fn, bucket_bits(spark, n_words), level_scratch
                )
                pruned_df = key_counts.apply(
                    partial(_find_candidate_passages, width, window), BLOCK_SCHEMA
                )
                previous, candidates = candidates, store_blocks(pruned_df, scratch)
            scratch.release(previous)
            if width == window:
                break
            width = min(2 * width, window)
        schema = f"doc_id bigint, text_hash bigint, spans {_SPAN_ARRAY_TYPE}"
        spans_df = flat_map_rows(
            candidates.frame.filter("n_words > 0"), _spans_by_document, schema
        )
        return store(
            spans_df.selectExpr("struct(doc_id, text_hash) AS doc", "spans").distinct()
        ).frame


def _window_keys(width: int, block: Block) -> np.ndarray:
    return window_fingerprints(block.words, width)[
        window_starts(block.lengths, width)[0]
    ]


def _find_candidate_passages(
    width: int, window: int, block: Block, counts_of: ValueLookup
) -> Columns:
    """Return passages of at least ``window`` words in which every ``width``-word window repeats."""
    starts, passage_indices = window_starts(block.lengths, width)
    is_repeated = counts_of(window_fingerprints(block.words, width)[starts])[:, 0] > 1
    starts = starts[is_repeated]
    passage_indices = passage_indices[is_repeated]
    # Add the passage index so that runs break at passage boundaries even for one-word windows.
    run_starts = np.flatnonzero(np.diff(starts + passage_indices, prepend=-2) > 1)
    lengths = np.diff(run_starts, append=len(starts)) + width - 1
    run_starts = run_starts[lengths >= window]
    lengths = lengths[lengths >= window]
    starts = starts[run_starts]
    passage_indices = passage_indices[run_starts]
    return Block(
        block.doc_ids.take(passage_indices),
        block.text_hashes[passage_indices],
        block.offsets[passage_indices]
        + starts
        - start_offsets(block.lengths)[passage_indices],
        lengths,
        *encode_words(block.words[concat_ranges(starts, lengths)]),
    ).to_columns()


def _spans_by_document(row: Columns) -> Columns:
    """Merge overlapping or adjacent passages into spans and group them by document."""
    block = Block.from_row(row)
    starts = block.offsets
    stops = block.offsets + block.lengths
    doc_codes = block.doc_ids.dictionary_encode(
        null_encoding="encode"
    ).indices.to_numpy()
    # Offsets strictly increase within a document, so a reset marks a new one even for duplicate rows.
    doc_changed = (
        (np.diff(doc_codes) != 0)
        | (np.diff(block.text_hashes) != 0)
        | (np.diff(starts) <= 0)
    )
    is_doc_start = np.concatenate([[True], doc_changed])
    is_span_start = is_doc_start | np.concatenate([[True], starts[1:] > stops[:-1]])
    spans = [starts[is_span_start], stops[np.roll(is_span_start, -1)]]
    list_offsets = np.append(
        np.flatnonzero(is_doc_start[is_span_start]), is_span_start.sum()
    )
    return {
        "doc_id": block.doc_ids.filter(is_doc_start),
        "text_hash": block.text_hashes[is_doc_start],
        "spans": pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(spans, ["start", "stop"])
        ),
    }
