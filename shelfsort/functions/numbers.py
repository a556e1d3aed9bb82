"""Spark SQL expression builders for numbers and arrays."""

from __future__ import annotations


def round4(column: str) -> str:
    """Round a double's exact binary value to four decimal places, using half-even rounding.

    Spark's ``round`` and ``bround`` use the shortest decimal representation, so they treat 0.88375
    as a tie although the double differs slightly from it. Confidences are compared with thresholds
    after rounding, so the last digit matters. Splitting the value into a 24-bit high part and a
    remainder makes both products with 10,000 exact, which gives the direction of an apparent tie.
    """
    scaled = f"({column} * 1e4D)"
    high_part = f"double(float({column}))"
    rounding_error = (
        f"({high_part} * 1e4D - {scaled}) + ({column} - {high_part}) * 1e4D"
    )
    return f"(rint({scaled} + if(pmod({scaled}, 1D) = 0.5D, sign({rounding_error}) / 4, 0D)) / 1e4D)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def month_start(timestamp: str) -> str:
    """Return the first day of a timestamp's month, regardless of the session time zone."""
    return f"trunc(date({timestamp}), 'month')"


def arg_max(values: str, names: str) -> str:
    """Return the element of ``names`` at the position of the first maximum in ``values``."""
    return f"element_at({names}, int(array_position({values}, array_max({values}))))"


def top_two_margin(values: str) -> str:
    """Return the largest of ``values`` minus the second largest, which defaults to 0."""
    return f"(array_max({values}) - coalesce(get(sort_array({values}, false), 1), 0D))"


def run_length(values: str, end_index: str) -> str:
    """Return the length of the run of equal elements ending at ``end_index`` in a sorted array.

    Uses a backward exponential search, so cost scales with the run length, not the array size.
    """
    value = f"get({values}, {end_index})"
    when_clauses = " ".join(
        f"WHEN get({values}, {end_index} - {lookback}) <> {value} THEN {lookback}"
        for lookback in (8, 128, 2048, 32768)
    )
    lookback = f"CASE {when_clauses} ELSE {end_index} END"
    window = f"slice({values}, {end_index} + 1 - {lookback}, {lookback} + 1)"
    return f"if(get({values}, {end_index} - 1) = {value}, {lookback} + 2 - array_position({window}, {value}), 1)"
