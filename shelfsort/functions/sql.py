"""Helpers for safely building Spark SQL expression strings.

This library builds expressions as SQL strings because Spark parses a string in a single call,
whereas a tree of ``Column`` objects needs several JVM round trips per node.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quotes and backslashes end or escape a literal; "$" could start a "${...}" substitution.
_NEEDS_ESCAPE = re.compile(r"['\\$]|[^ -~]")


def literal(value: str | float | int | bool | Sequence | None) -> str:
    """Format ``value`` as a SQL literal. Floats become doubles (not decimals), sequences arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + _NEEDS_ESCAPE.sub(_escape, value) + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return str(value)
    return f"array({literals(value)})"


def literals(values: Iterable) -> str:
    """Format ``values`` as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def records_literal(records: Iterable[dict], fields_ddl: str) -> str:
    """Format ``records`` as a constant array of structs with the schema ``fields_ddl``."""
    return f"from_json({literal(json.dumps(list(records)))}, 'array<struct<{fields_ddl}>>')"


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_column_names(df: DataFrame) -> list[str]:
    """Return the quoted names of all columns in ``df``."""
    return [quote_identifier(name) for name in df.columns]


def unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``name`` until it is not in ``existing_names`` (case-insensitive)."""
    lowercase_names = set(map(str.lower, existing_names))
    while name.lower() in lowercase_names:
        name += "_"
    return name


def unpack(struct: str, *names: str) -> str:
    """Expand a struct expression into the columns ``names``, evaluating it once per row.

    Catalyst inlines a projected expression into every filter that references it, but does not do
    this for generators.
    """
    return f"inline(array({struct})) AS ({', '.join(names)})"


def aggregate(df: DataFrame, group_exprs: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``group_exprs`` and compute ``agg_exprs``. Both may include ``AS`` aliases."""
    return df.groupBy(*map(F.expr, group_exprs)).agg(*map(F.expr, agg_exprs))


def _escape(match: re.Match) -> str:
    code_point = ord(match.group())
    return f"\\u{code_point:04X}" if code_point <= 0xFFFF else f"\\U{code_point:08X}"
