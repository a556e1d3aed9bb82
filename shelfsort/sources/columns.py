"""Column name normalization and type inference for files without a reliable schema."""

from __future__ import annotations

from collections.abc import Iterable

from shelfsort.functions.csv import null_if_missing
from shelfsort.functions.sql import literal, literals

# Bit flags for the types that can be inferred for a string column, narrowest first.
_TYPE_BITS = {"boolean": 1, "bigint": 2, "double": 4}

_BOOLEAN_STRINGS = ("true", "false", "True", "False", "TRUE", "FALSE")

# A plus sign or leading zero indicates a code or phone number, which a cast would corrupt.
_INTEGER_PATTERN = literal(r"\A(?:0|-?[1-9][0-9]*+)\z")
_NUMBER_PATTERN = literal(
    r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:[eE][0-9]++)?)?(?:[eE][+-][0-9]++)?\z"
)

# Any decimal with up to this many digits round-trips through a double.
_MAX_SAFE_DIGITS = 15


def column_names(header: Iterable[str | None]) -> list[str]:
    """Name blank cells ``Unnamed: <position>`` and suffix duplicates with ``.1``, ``.2`` and so on.

    Names that differ only in case count as duplicates, because Spark cannot tell them apart.
    """
    names: dict[str, str] = {}
    for position, cell in enumerate(header):
        name = base_name = cell if cell and cell.strip() else f"Unnamed: {position}"
        suffix = 0
        while name.lower() in names:
            suffix += 1
            name = f"{base_name}.{suffix}"
        names[name.lower()] = name
    return list(names.values())


def lossless_types_expr(column: str) -> str:
    """Build an aggregate that returns a bitmask of the types that fit every value of ``column``.

    A type fits a value if it preserves all significant digits. Missing values fit any type. The
    aggregate is an intersection, so a single incompatible value in any row rules a type out. Pass
    the resulting bitmask to :func:`narrowest_type`.
    """
    boolean_bit, bigint_bit, double_bit = _TYPE_BITS.values()
    is_short = (
        f"length({column}) <= {_MAX_SAFE_DIGITS} AND NOT contains(lower({column}), 'e')"
    )
    round_trips = f"{_significant_digits_expr(column)} <=> {_significant_digits_expr(f'string(try_cast({column} AS double))')}"
    bigint_flag = f"nvl2(try_cast({column} AS bigint), {bigint_bit}, 0)"
    double_flag = f"if({is_short} OR {round_trips}, {double_bit}, 0)"
    return f"""bit_and(CASE WHEN {null_if_missing(column)} IS NULL THEN NULL
        WHEN {column} RLIKE {_INTEGER_PATTERN} THEN {bigint_flag} + {double_flag}
        WHEN {column} RLIKE {_NUMBER_PATTERN} THEN {double_flag}
        WHEN {column} IN ({literals(_BOOLEAN_STRINGS)}) THEN {boolean_bit} ELSE 0 END)"""


def narrowest_type(type_mask: int | None) -> str:
    """Return the narrowest type in a :func:`lossless_types_expr` bitmask.

    Falls back to string if no type fits or the column has no values.
    """
    return next(
        (dtype for dtype, bit in _TYPE_BITS.items() if bit & (type_mask or 0)), "string"
    )


def _significant_digits_expr(number: str) -> str:
    return f"btrim(regexp_replace({number}, '[eE].*|[-.]', ''), '0')"
