"""Ingest delivered files into Parquet tables that can be reused across runs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from shelfsort.functions.csv import null_if_missing
from shelfsort.functions.sql import literal, quote_identifier
from shelfsort.operators.keys import find_category_column
from shelfsort.session import run_concurrently
from shelfsort.sources.errors import BadEncoding, RefusedFile
from shelfsort.sources.files import (
    infer_format,
    read_table,
    stage_table,
    with_missing_as_null,
    write_table,
)
from shelfsort.sources.filesystem import escape_glob
from shelfsort.sources.workbooks import WorkbookSheets, cell_by_header_expr


@dataclass(frozen=True)
class Delivery:
    """An input file or directory whose contents will overwrite a table.

    Attributes:
        path: Location of the file or directory.
        encoding: CSV encoding, if declared by the sender.
        prepare: Transformation applied to the input before it is written.
    """

    path: str
    encoding: str | None = None
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df


@dataclass(frozen=True)
class DeliveryResult:
    """The outcome of a delivery, with a ``reason`` if it was not ``published``.

    On failure, ``status`` is ``bad_encoding``, ``malformed``, or ``stopped`` if the write failed.
    """

    delivery: Delivery
    status: str
    reason: str | None = None


def ingest(
    spark: SparkSession, path: str, table_path: str, **options: object
) -> tuple[DataFrame, str]:
    """Overwrite ``table_path`` with the data at ``path``, converting missing-value tokens to null.

    ``options`` are passed to :func:`read_table`. Returns the table and its category column name.
    """
    df = _read_cleaned(spark, path, **options)
    column = find_category_column(df, untyped=infer_format(path) == "csv")
    write_table(df, table_path, kind="parquet")
    return spark.read.schema(df.schema).parquet(escape_glob(table_path)), column


def publish_deliveries(
    spark: SparkSession,
    deliveries: Iterable[Delivery],
    table_path: str,
    schema: str | None = None,
    read_ahead: int = 4,
) -> Iterator[DeliveryResult]:
    """Overwrite the table with each valid delivery in order; failures keep the last good version.

    Missing-value tokens become nulls. Up to ``read_ahead`` deliveries are parsed concurrently, but
    each is published only when its result is consumed, so the caller can act on every version.
    """

    def read_delivery(delivery: Delivery) -> DataFrame | DeliveryResult:
        try:
            return _read_cleaned(
                spark, delivery.path, schema=schema, encoding=delivery.encoding
            )
        except RefusedFile as exc:
            status = "bad_encoding" if isinstance(exc, BadEncoding) else "malformed"
            return DeliveryResult(delivery, status, str(exc))

    def publish_delivery(delivery: Delivery, df: DataFrame) -> DeliveryResult:
        try:
            write_table(delivery.prepare(df), table_path)
        except (PySparkException, Py4JJavaError, OSError) as exc:
            return DeliveryResult(delivery, "stopped", str(exc))
        return DeliveryResult(delivery, "published")

    for batch in batched(deliveries, read_ahead):
        results = run_concurrently(
            spark, (partial(read_delivery, item) for item in batch), read_ahead
        )
        for delivery, result in zip(batch, results):
            yield (
                result
                if isinstance(result, DeliveryResult)
                else publish_delivery(delivery, result)
            )


def ingest_workbooks(
    workbooks: DataFrame,
    schema: str,
    category_column: str,
    table_path: str,
    quarantine_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Load the first sheet of each workbook into one typed table, regardless of column layout.

    Each value is read from the leftmost column whose header matches exactly. It is null if the
    column is missing, or if the cell is empty, an error, a missing-value token or cannot be cast.
    Timestamps are rounded to the nearest second. Invalid files never fail the job.

    Args:
        workbooks: Rows with a unique ``file`` and its binary ``content``.
        schema: The columns to extract, as a DDL string.
        category_column: Required column; files without it are quarantined.
        table_path: Output path for the records of each valid ``file``, with 1-based ``record_no``.
        quarantine_path: Output path for each rejected ``file`` and its ``reason``: ``unreadable``
            (with the ``error``), ``no_category_column`` or ``no_records``.

    Returns:
        The output and quarantine tables. Previous versions are replaced once both are written.
    """
    spark = workbooks.sparkSession
    sheets = WorkbookSheets.unpack(workbooks.hint("rebalance"))
    reason_expr = f"""CASE WHEN error IS NOT NULL THEN 'unreadable'
        WHEN array_position(header, {literal(category_column)}) = 0 THEN 'no_category_column'
        WHEN n_records = 0 THEN 'no_records' END"""
    file_status_df = sheets.files.table.selectExpr(
        "file", f"{reason_expr} AS reason", "error"
    )
    records = sheets.files.attach(sheets.records, "header", "n_records", "error")
    column_exprs = map(_cast_cell_expr, StructType.fromDDL(schema))
    valid_df = records.filter(f"{reason_expr} IS NULL").selectExpr(
        "file", "record_no", *column_exprs
    )
    with stage_table(file_status_df.filter("reason IS NOT NULL"), quarantine_path):
        write_table(valid_df, table_path)
    return read_table(spark, table_path), read_table(spark, quarantine_path)


def _read_cleaned(spark: SparkSession, path: str, **options: object) -> DataFrame:
    df = read_table(spark, path, **options)
    return with_missing_as_null(df, *df.columns)


def _cast_cell_expr(column: StructField) -> str:
    text_expr = null_if_missing(cell_by_header_expr(column.name, "header"))
    value_expr = f"try_cast({text_expr} AS {column.dataType.simpleString()})"
    if isinstance(column.dataType, TimestampNTZType):
        value_expr = f"to_timestamp_ntz(substring_index(string({value_expr} + INTERVAL 0.5 SECOND), '.', 1))"
    return f"{value_expr} AS {quote_identifier(column.name)}"
