"""Read text files in parallel byte ranges, with support for multiline records.

A task cannot know whether its range starts inside an open record. Each line is therefore reduced to
a state transition (the ``step`` column) that maps the state before it, closed (0) or open (1), to
the state after it. Transitions compose, so a prefix scan over the lines of each range, followed by
one over the ranges of each file, gives the state at every line (Ladner and Fischer, 1980). Only the
transitions of lines that can change the state, and the text of multiline records, are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfsort.functions.sql import aggregate, literal, literals
from shelfsort.operators.lookup import Lookup, measured
from shelfsort.session import materialize, write_with_metrics
from shelfsort.sources.errors import RefusedFile
from shelfsort.tuning import RECORD_LINES

# Builds an exception from a file path and a line number.
FileErrorFactory = Callable[[str, int], RefusedFile]

LINE_ENDINGS = ("\n", "\r\n", "\r")

_RANGE_KEYS = ["file", "start"]
_BYTE_ORDER_MARK = literal("\N{BYTE ORDER MARK}")


def read_lines(spark: SparkSession, patterns: list[str], separator: bytes) -> DataFrame:
    """Read files in order, split on ``separator``, which is appended to every chunk, even the last.

    Each row has the chunk's bytes as ``content``, its ``file`` and its range's ``start`` offset.
    """
    chunks_df = spark.read.text(
        patterns, lineSep=separator.decode(), recursiveFileLookup=True
    )
    return chunks_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        f"concat(binary(value), X'{separator.hex()}') AS content",
    )


def split_lines(chunks_df: DataFrame) -> DataFrame:
    """Split the text in ``content`` after every remaining LF, CRLF and lone CR."""
    single_line_pattern = literal(r"\A[^\r\n]*+\r?+\n?+\z")
    line_pattern = literal(r"([^\r\n]*+(?:\r\n?|\n))")
    lines_expr = f"if(content RLIKE {single_line_pattern}, array(content), regexp_extract_all(content, {line_pattern}))"
    return chunks_df.selectExpr(*_RANGE_KEYS, f"explode_outer({lines_expr}) AS content")


def merge_multiline_records(
    lines_df: DataFrame,
    transition_fn: Callable[[str], str],
    staging_dir: str,
    invalid_error: FileErrorFactory,
    unclosed_error: FileErrorFactory,
) -> DataFrame:
    """Merge the lines of each multiline record into a single row.

    The files are read only once, so the result does not rely on Spark splitting them the same way
    on a later read.

    Args:
        lines_df: Rows from :func:`read_lines` in their original order, with ``content`` as text.
        transition_fn: Given a text expression, builds an array expression with the states after
            that text when starting from the closed state and from the open state.
        staging_dir: A new directory in which to store the lines. The result reads from it.
        invalid_error: Builds the error for the first line whose ``content`` is null.
        unclosed_error: Builds the error for a record that is still open at the end of its file or
            after ``RECORD_LINES`` lines.

    Returns:
        One row per record with ``file``, ``content`` (without the file's byte-order mark), ``line``
        (its first line's number in the file), ``place`` (that line's position across all files,
        ordered by name) and ``is_first`` (whether it is the file's first non-empty record).
    """
    # The BOM is stripped only from a file's first line, but line numbers are not known yet.
    strip_bom_expr = (
        f"if(startswith(content, {_BYTE_ORDER_MARK}), substring(content, 2), NULL)"
    )
    indexed_df = lines_df.selectExpr("*", "monotonically_increasing_id() AS id")
    with_transition_df = indexed_df.selectExpr(
        "*", f"{strip_bom_expr} AS unmarked", f"{transition_fn('content')} AS step"
    )
    flattened_df = with_transition_df.selectExpr(
        "* EXCEPT (step)",
        "step[0] AS if_closed",
        "step[1] AS if_open",
        f"if(unmarked IS NULL, NULL, {transition_fn('unmarked')}[0]) AS if_first",
        f"coalesce(unmarked, content) IN ({literals(LINE_ENDINGS)}) AS is_empty",
    )
    opens_record_expr = "max(greatest(if_closed, if_first)) AS opens"
    staged_df, metrics = write_with_metrics(
        flattened_df, staging_dir, opens_record_expr
    )
    range_offsets = _compute_range_offsets(staged_df)
    if first_error := range_offsets.totals["flaw"]:
        raise invalid_error(*first_error)

    numbered_df = range_offsets.attach(
        staged_df, "shift", "origin", "first"
    ).selectExpr(
        "*",
        "id + shift AS place",
        "place - origin AS line",
        "place = first AS is_first",
    )
    content_expr = "if(line = 1, coalesce(unmarked, content), content) AS content"
    records_df = numbered_df.selectExpr(
        "file", content_expr, "place", "line", "is_first"
    )
    if not metrics["opens"]:
        return records_df
    if_closed_expr = "if(line = 1, coalesce(if_first, if_closed), if_closed)"
    transitions_df = numbered_df.filter(
        "if_closed = 1 OR if_open = 0 OR if_first = 1"
    ).selectExpr(
        *_RANGE_KEYS, "place", "line", f"array({if_closed_expr}, if_open) AS step"
    )
    return _merge_line_spans(
        records_df,
        _pair_record_boundaries(_find_state_transitions(transitions_df)),
        unclosed_error,
    )


def _merge_line_spans(
    lines_df: DataFrame, spans_df: DataFrame, unclosed_error: FileErrorFactory
) -> DataFrame:
    is_closed = f"partner - place < {RECORD_LINES.get(lines_df.sparkSession)}"
    span_lines_df = spans_df.selectExpr(
        "place AS record",
        f"if({is_closed}, NULL, (file, line)) AS flaw",
        f"explode_outer(if({is_closed}, sequence(place, partner), NULL)) AS place",
    )
    span_lookup = Lookup.store(span_lines_df, ["place"], totals=["min(flaw) AS flaw"])
    if first_error := span_lookup.totals["flaw"]:
        raise unclosed_error(*first_error)
    lookup_df = span_lookup.hinted().drop("flaw")
    sorted_lines_expr = "sort_array(collect_list((line, content)))"
    merged_df = aggregate(
        lines_df.join(lookup_df, "place"),
        ["file", "record AS place"],
        f"array_join({sorted_lines_expr}.content, '') AS content",
        "min(line) AS line",
        "any(is_first) AS is_first",
    )
    return lines_df.join(lookup_df, "place", "left_anti").unionByName(
        materialize(merged_df)
    )


def _compute_range_offsets(lines_df: DataFrame) -> Lookup:
    """Compute the offsets needed to number the lines of each byte range.

    ``shift`` converts row IDs to global positions, ``origin`` is the position just before the
    file's first line, and ``first`` is the position of its first non-empty line. The ``flaw`` total
    holds the file and line number of the first line with null content.
    """
    range_stats_df = aggregate(
        lines_df,
        _RANGE_KEYS,
        "max(id) - min(id) + 1 AS size",
        "min(id) AS lowest",
        "min(if(NOT is_empty, id, NULL)) AS filled",
        "min(if(is_empty IS NULL, id, NULL)) AS invalid",
    )
    shift_expr = "sum(size) OVER (ORDER BY file, start) - size - lowest AS shift"
    offsets_df = range_stats_df.selectExpr("*", shift_expr).selectExpr(
        "*",
        "min(lowest + shift) OVER (PARTITION BY file) - 1 AS origin",
        "min(filled + shift) OVER (PARTITION BY file) AS first",
    )
    first_error_expr = (
        "min(if(invalid IS NULL, NULL, (file, invalid + shift - origin))) AS flaw"
    )
    return Lookup.store(offsets_df, _RANGE_KEYS, "size", [first_error_expr])


def _find_state_transitions(transitions_df: DataFrame) -> DataFrame:
    """Return the lines where the state actually changes, and whether each ``opens`` a record."""
    range_scan_df = materialize(
        _add_prefix_scan(transitions_df, "file, start", "place")
    )
    range_transition_expr = (
        "max_by(array(step[before[0]], step[before[1]]), place) AS step"
    )
    file_scan_df = _add_prefix_scan(
        aggregate(range_scan_df, _RANGE_KEYS, range_transition_expr), "file", "start"
    )
    initial_states_df = measured(
        file_scan_df.selectExpr(*_RANGE_KEYS, "before[0] AS entered")
    )
    states_df = range_scan_df.join(initial_states_df, _RANGE_KEYS).selectExpr(
        "*", "before[entered] AS state"
    )
    boundaries_df = states_df.filter("step[state] <> state")
    return boundaries_df.selectExpr(*_RANGE_KEYS, "place", "line", "state = 0 AS opens")


def _add_prefix_scan(
    transitions_df: DataFrame, partition_by: str, order_by: str
) -> DataFrame:
    """Add a ``before`` column with the composition of all preceding transitions.

    A transition either resets the state or preserves it, and then optionally flips it. The result
    therefore depends only on the number of flips since the last reset.
    """
    preceding_window = (
        f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    prefix_expr = """if(forgotten IS NULL, array(flips % 2, 1 - flips % 2),
        array_repeat((flips - forgotten) % 2, 2))"""
    return (
        transitions_df.selectExpr(
            "*", f"coalesce(sum(step[0]) {preceding_window}, 0) AS flips"
        )
        .selectExpr(
            "*",
            f"max(if(step[0] = step[1], flips, NULL)) {preceding_window} AS forgotten",
        )
        .selectExpr("* EXCEPT (flips, forgotten)", f"{prefix_expr} AS before")
    )


def _pair_record_boundaries(boundaries_df: DataFrame) -> DataFrame:
    """Return each opening line with the position of its closing line, if any, as ``partner``.

    Opening and closing lines alternate, so at most two per range must be matched across ranges.
    """

    def add_partner(df: DataFrame, partition_by: str) -> DataFrame:
        window = f"OVER (PARTITION BY {partition_by} ORDER BY place)"
        partner_expr = (
            f"if(opens, lead(place) {window}, lag(place) {window}) AS partner"
        )
        return df.selectExpr(*boundaries_df.columns, partner_expr)

    within_range_df = add_partner(boundaries_df, "file, start")
    cross_range_df = add_partner(within_range_df.filter("partner IS NULL"), "file")
    return (
        within_range_df.filter("partner IS NOT NULL")
        .union(cross_range_df)
        .filter("opens")
    )
