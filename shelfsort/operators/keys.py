"""Deduplicate input rows into the distinct keys that the scorers classify."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from shelfsort.functions.sql import aggregate, quote_identifier
from shelfsort.functions.text import is_decimal, name_to_key

KEY = "category_key"

# Column names that usually hold the categories, in order of preference.
COMMON_CATEGORY_COLUMNS = (
    "Category_Names",
    "Category Name",
    "Category",
    "category_name",
    "category",
    "name",
)


def require_column(df: DataFrame, name: str, role: str) -> None:
    """Raise a ``ValueError`` listing the available columns if none is named exactly ``name``."""
    if name not in df.columns:
        raise ValueError(
            f"The {role} column {name!r} is missing; the table has {df.columns}."
        )


def find_category_column(
    df: DataFrame, column: str | None = None, untyped: bool = False
) -> str:
    """Return ``column`` if given, else a common category column, else the first text column.

    In an ``untyped`` table, such as a CSV read without a schema, every column is a string, so a
    column counts as text only if it contains a non-numeric value or the table is empty.
    """
    if column:
        require_column(df, column, "category")
        return column
    candidates = [name for name in COMMON_CATEGORY_COLUMNS if name in df.columns]
    if not candidates:
        candidates = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
        if candidates and untyped:
            text_checks = (
                f"count(*) = 0 OR any(NOT {is_decimal(quote_identifier(name))})"
                for name in candidates
            )
            text_flags = df.selectExpr(*text_checks).first()
            candidates = [
                name for name, is_text in zip(candidates, text_flags) if is_text
            ]
    if not candidates:
        raise ValueError(
            f"None of the columns {df.columns} holds text; name one to classify."
        )
    return candidates[0]


def with_key(df: DataFrame, column: str = "category_name") -> DataFrame:
    """Add ``category_key``: the stripped name, ``'nan'`` for null, empty for a blank name."""
    return df.selectExpr("*", f"{name_to_key(quote_identifier(column))} AS {KEY}")


def count_keys(
    df: DataFrame, column: str = "category_name", by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct non-blank key and ``by`` group, with its ``n_rows``.

    Counts are aggregated map-side, so even a heavily skewed key shuffles only one row per task.
    """
    return count_keys_and_blanks(df, column, by).filter("n_rows > 0")


def count_keys_and_blanks(
    df: DataFrame, column: str = "category_name", by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`count_keys`, but keep the blank key with a count of 0 so no group is dropped."""
    keyed_df = df.selectExpr(*by, f"{name_to_key(quote_identifier(column))} AS {KEY}")
    return aggregate(keyed_df, [*by, KEY], f"count_if({KEY} <> '') AS n_rows")
