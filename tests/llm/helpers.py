"""Helpers for building tables with conflicting column names and running test cases concurrently."""

import pyarrow as pa
from pyspark.sql import functions as F

from shelfsort.llm.blocks import arrow_schema
from shelfsort.session import materialize
from tests.helpers import ConcurrentResults
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES


def table(spark, schema, rows, partitions=2):
    """Create a materialized DataFrame of ``rows`` plus the ``CONFLICTING_COLUMN_NAMES`` columns."""
    pa_schema = arrow_schema(schema)
    pa_table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )
    extra_cols = (
        F.lit("mine").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in pa_schema.names
    )
    return materialize(
        spark.createDataFrame(pa_table).select("*", *extra_cols).repartition(partitions)
    )


def collect_cases(**cases):
    """Run the case functions concurrently and collect the DataFrame that each returns."""
    return ConcurrentResults(lambda name: cases[name]().collect(), cases)


def verify_and_sort_rows(result_rows, input_rows, added_cols):
    """Return the result sorted by ``row``, asserting that it is the input plus ``added_cols``."""
    result_rows = sorted(result_rows, key=lambda row: row.row)
    extra_cols = [
        name for name in CONFLICTING_COLUMN_NAMES if name.lower() not in added_cols
    ]
    assert list(result_rows[0].asDict()) == [
        *input_rows[0]._fields,
        *extra_cols,
        *added_cols,
    ]
    expected_rows = [(*row, *["mine"] * len(extra_cols)) for row in input_rows]
    assert [row[: -len(added_cols)] for row in result_rows] == expected_rows
    return result_rows


def verify_retained_rows(result_rows, input_rows):
    """Assert that the rows retained by a filter are unchanged and return their sorted row numbers."""
    assert all(
        row == (*input_rows[row.row], *["mine"] * len(CONFLICTING_COLUMN_NAMES))
        for row in result_rows
    )
    return sorted(row.row for row in result_rows)
