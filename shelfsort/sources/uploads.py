"""Validate and parse uploaded CSV files, stored one file per row.

Spark's CSV reader requires one schema for all files and does not report why a file is invalid.
Uploads differ in layout and each needs its own validation result, so they are parsed with regular
expressions instead, which still run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsort.functions.csv import (
    QUOTED_CONTENT_PATTERN,
    null_if_missing,
    unquote_field,
)
from shelfsort.functions.sql import literal, unpack
from shelfsort.functions.text import is_decimal
from shelfsort.operators.keys import COMMON_CATEGORY_COLUMNS

REJECTED_SCHEMA = "file_id bigint, file_name string, reason string"

# RFC 4180 with LF or CRLF line endings. A quote is special only at the start of a field.
_FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_LINE_PATTERN = literal(rf"\G{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+(?:\r?\n|\z)")
_NEXT_FIELD_PATTERN = literal(rf"\G,({_FIELD_PATTERN})")
_EMPTY_LINES = literal(["", "\n", "\r\n"])
_BYTE_ORDER_MARK = literal("\ufeff")


def parse_uploads(files_df: DataFrame) -> DataFrame:
    """Parse each file's ``content`` into a ``header`` and ``records``, or a ``rejection`` reason.

    Each record remains a raw string until :func:`explode_upload_records` splits it into cells. The
    rejection reason is ``unsupported_format``, ``empty`` or ``malformed``.
    """
    has_extra_fields = (
        f"regexp_count(',' || line, {_NEXT_FIELD_PATTERN}) > size(_header)"
    )
    # Parsing stops at an unclosed quote, so the concatenated lines no longer match the input.
    rejection_expr = f"""CASE
        WHEN NOT endswith(lower(file_name), '.csv') THEN 'unsupported_format'
        WHEN array_join(_lines, '') <> _text THEN 'malformed'
        WHEN size(_filled) = 0 THEN 'empty'
        WHEN exists(_filled, line -> {has_extra_fields}) THEN 'malformed' END"""
    result_expr = "struct(_fault, _header, if(_fault IS NULL, slice(_filled, 2, size(_filled)), NULL))"
    return files_df.selectExpr(
        "* EXCEPT (content)",
        f"if(startswith(content, {_BYTE_ORDER_MARK}), substring(content, 2), content) AS _text",
        f"regexp_extract_all(_text, {_LINE_PATTERN}, 0) AS _lines",
        f"filter(_lines, line -> NOT array_contains({_EMPTY_LINES}, line)) AS _filled",
        f"{_fields('get(_filled, 0)')} AS _header",
        f"{rejection_expr} AS _fault",
    ).selectExpr(
        "* EXCEPT (_text, _lines, _filled, _header, _fault)",
        unpack(result_expr, "rejection", "header", "records"),
    )


def choose_columns(parsed_df: DataFrame) -> DataFrame:
    """Select the category column of each file.

    Adds ``status`` and, if it is ``ok``, the 1-based ``column_no`` and ``chosen_by``. The column
    specified by the sender takes precedence, then one with a common category column name, then the
    first that contains text.
    """
    candidate_name_expr = (
        f"get(array_intersect({literal(COMMON_CATEGORY_COLUMNS)}, header), 0)"
    )
    text_position_expr = f"array_position(transform({_parse_cells_expr('line')}, c -> NOT {is_decimal('c')}), true)"
    min_position_expr = (
        f"array_min(array_remove(transform(records, line -> {text_position_expr}), 0L))"
    )
    first_text_expr = f"if(size(records) = 0, 1L, coalesce({min_position_expr}, 0L))"
    selection_expr = f"""CASE
        WHEN rejection IS NOT NULL THEN (0L AS at, '' AS method, rejection AS fault)
        WHEN category_column <> '' THEN (
            array_position(header, category_column) AS at,
            'given' AS method,
            'column_not_found' AS fault)
        WHEN {candidate_name_expr} IS NOT NULL THEN (
            array_position(header, {candidate_name_expr}) AS at, 'candidate' AS method, '' AS fault)
        ELSE ({first_text_expr} AS at, 'first_text' AS method, 'no_text_column' AS fault) END"""
    return parsed_df.selectExpr(
        "*", unpack(selection_expr, "_at", "_method", "_fault")
    ).selectExpr(
        "* EXCEPT (_at, _method, _fault)",
        "if(_at > 0, 'ok', _fault) AS status",
        "if(_at > 0, int(_at), NULL) AS column_no",
        "if(_at > 0, _method, NULL) AS chosen_by",
    )


def explode_upload_records(files_df: DataFrame) -> DataFrame:
    """Return one row per data record, with a 1-based ``record_no`` and the parsed ``cells``.

    Missing values are null, and a record may have fewer cells than the header. One file may hold
    most of the records, so they are rebalanced before parsing to avoid skew.
    """
    lines_df = files_df.selectExpr(
        "* EXCEPT (records)", "posexplode(records) AS (_at, _line)"
    )
    return lines_df.hint("rebalance").selectExpr(
        "* EXCEPT (_at, _line)",
        f"{_parse_cells_expr('_line')} AS cells",
        "_at + 1L AS record_no",
    )


def explode_upload_cells(parsed_df: DataFrame) -> DataFrame:
    """Return one row per data record and header column."""
    exploded_df = explode_upload_records(parsed_df).selectExpr(
        "*", "posexplode(header) AS (at, column_name)"
    )
    return exploded_df.selectExpr(
        "file_id",
        "record_no",
        "at + 1 AS column_no",
        "column_name",
        "get(cells, at) AS cell",
    )


def get_rejected_files(files_df: DataFrame, reason_col: str) -> DataFrame:
    """Return the files to quarantine: those whose ``reason_col`` is neither null nor ``ok``."""
    rejected_df = files_df.filter(f"{reason_col} <> 'ok'")
    return rejected_df.selectExpr("file_id", "file_name", f"{reason_col} AS reason")


def _fields(line_expr: str) -> str:
    raw_fields_expr = f"regexp_extract_all(',' || {line_expr}, {_NEXT_FIELD_PATTERN})"
    return f"transform({raw_fields_expr}, field -> {unquote_field('field')})"


def _parse_cells_expr(line_expr: str) -> str:
    return f"transform({_fields(line_expr)}, cell -> {null_if_missing('cell')})"
