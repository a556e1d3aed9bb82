"""Expressions that cut CSV records into fields, after RFC 4180, in the JVM.

A quote is special only at the start of a field, so ``5"`` is plain text. Padding and backslashes
belong to the value.
"""

from __future__ import annotations

from shelfsort.functions.sql import literal, literals

# Texts that spreadsheets and CSV exports commonly use for a missing value.
MISSING_VALUE_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'

_FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_COMPLETE_RECORD_PATTERN = literal(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
_RECORD_CONTINUATION_PATTERN = literal(
    rf'\A{QUOTED_CONTENT_PATTERN}"[^,]*+(?:,{_FIELD_PATTERN})*+\z'
)
_NEXT_FIELD_PATTERN = literal(rf"\G,({_FIELD_PATTERN})")
_QUOTED_PART_PATTERN = literal(rf'\A"({QUOTED_CONTENT_PATTERN})"')


def null_if_missing(text: str) -> str:
    """``text``, or null if it is exactly one of the missing-value tokens."""
    return f"if({text} IN ({literals(MISSING_VALUE_TOKENS)}), NULL, {text})"


def ends_in_quotes(line: str) -> str:
    """Whether a quote is open after ``line``, as 0 or 1: if none was before, and if one was."""
    outcomes = (
        f"int(NOT {line} RLIKE {closed})"
        for closed in (_COMPLETE_RECORD_PATTERN, _RECORD_CONTINUATION_PATTERN)
    )
    return f"""if(contains({line}, '"'), array({', '.join(outcomes)}), array(0, 1))"""


def split_fields(record: str) -> str:
    """All fields of a ``record`` without its line end, each still in any quotes that it has."""
    with_quotes = f"regexp_extract_all(',' || {record}, {_NEXT_FIELD_PATTERN})"
    return f"""if(contains({record}, '"'), {with_quotes}, split({record}, ','))"""


def unquote_field(field: str) -> str:
    """The text that ``field`` stands for."""
    return f"""if(startswith({field}, '"'),
        replace(regexp_extract({field}, {_QUOTED_PART_PATTERN}), '""', '"')
            || regexp_replace({field}, {_QUOTED_PART_PATTERN}, ''),
        {field})"""
