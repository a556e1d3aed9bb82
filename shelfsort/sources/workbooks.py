"""Read and write directories of Excel workbooks as tables, distributing the files across tasks."""

from __future__ import annotations

import datetime as dt
import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfsort.functions.sql import (
    aggregate,
    literal,
    quote_identifier,
    unique_column_name,
)
from shelfsort.operators.lookup import Lookup
from shelfsort.operators.ordering import with_global_row_index
from shelfsort.session import collect_bounded, materialize
from shelfsort.sources.columns import column_names
from shelfsort.sources.errors import MalformedFile
from shelfsort.sources.filesystem import Storage
from shelfsort.sources.xlsx import Cell, read_first_sheet, write_sheet

ROWS_PER_WORKBOOK = 250_000
MAX_COLUMNS = 16_384

_PARSED_WORKBOOK_SCHEMA = (
    "record_no bigint, cells array<string>, header array<string>, names array<string>, "
    "kinds array<array<string>>, error string"
)
_RECORDS_PER_BATCH = 10_000
_SQL_TYPES = {
    bool: "boolean",
    int: "bigint",
    float: "double",
    dt.datetime: "timestamp_ntz",
}

# Magic bytes of the legacy binary .xls format.
_XLS_SIGNATURE = b"\xd0\xcf\x11\xe0"


@dataclass(frozen=True)
class WorkbookSheets:
    """The parsed first sheet of each workbook. Row 1 is the header, and later rows are records.

    Attributes:
        records: One row per record, with its ``file``, 1-based ``record_no`` and ``cells`` as
            strings. Empty rows between records are included. A file that failed to parse may still
            have some records.
        files: One row per ``file``, with ``n_records``, the ``header`` cells, the unique column
            ``names`` and each column's cell types (``kinds``), or the ``error`` if parsing failed.
    """

    records: DataFrame
    files: Lookup

    @classmethod
    def unpack(cls, workbooks_df: DataFrame) -> WorkbookSheets:
        """Parse the binary ``content`` of each distinct ``file`` once, into shared storage."""
        schema = StructType(
            [workbooks_df.schema["file"], *StructType.fromDDL(_PARSED_WORKBOOK_SCHEMA)]
        )
        arrow_schema = to_arrow_schema(schema)

        def parse_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            files = chain.from_iterable(batch.to_pylist() for batch in batches)
            rows = chain.from_iterable(_parse_workbook(**file) for file in files)
            while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

        parsed_df = materialize(
            workbooks_df.select("file", "content").mapInArrow(parse_batches, schema)
        )
        summaries_df = parsed_df.where("cells IS NULL").drop("cells")
        first_error_expr = "min(if(error IS NULL, NULL, (file, error))) AS flaw"
        return cls(
            parsed_df.where("cells IS NOT NULL").select("file", "record_no", "cells"),
            Lookup.store(
                summaries_df.withColumnRenamed("record_no", "n_records"),
                ["file"],
                "n_records",
                [first_error_expr],
            ),
        )


def cell_by_header_expr(name: str, names_col: str = "names") -> str:
    """Build a SQL expression for the cell under the first ``name`` in the array ``names_col``."""
    return f"get(cells, int(array_position({names_col}, {literal(name)})) - 1)"


def read_workbooks(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the first sheet of every workbook under ``paths``, matching columns by header name.

    Directories are read recursively. A column gets an inferred type if its cells agree across all
    files, and falls back to string otherwise. An extra trailing column increases with record order.
    Legacy binary ``.xls`` files require the optional ``xlrd`` package on the executors.
    """
    reader = spark.read.options(
        pathGlobFilter="[!~]*.[xX][lL][sS]*", recursiveFileLookup=True
    )
    files_df = reader.load(list(map(Storage(spark).pattern, paths)), "binaryFile")
    sheets = WorkbookSheets.unpack(files_df.selectExpr("path AS file", "content"))
    if first_error := sheets.files.totals["flaw"]:
        raise MalformedFile(
            first_error.file, f"Cannot read the workbook: {first_error.error}"
        )
    column_types_df = sheets.files.table.selectExpr(
        "kinds", "posexplode(names) AS (at, name)"
    ).selectExpr("at", "name", "explode_outer(kinds[at]) AS kind")
    columns_df = aggregate(
        column_types_df, ["name"], "min(at) AS at", "collect_set(kind) AS kinds"
    )
    columns = sorted(
        collect_bounded(columns_df, MAX_COLUMNS, "columns"),
        key=lambda c: (c.at, c.name),
    )
    if not columns:
        raise MalformedFile(paths[0], "There is no workbook with a header.")

    names = column_names(column.name for column in columns)
    cast_exprs = (
        f"CAST({cell_by_header_expr(column.name)} AS {_resolve_common_type(set(column.kinds))})"
        for column in columns
    )
    indexed_df = with_global_row_index(
        sheets.files.attach(sheets.records, "names"), "file", "record_no"
    )
    return indexed_df.selectExpr(
        *(
            f"{cast_expr} AS {quote_identifier(name)}"
            for cast_expr, name in zip(cast_exprs, names)
        ),
        f"record_no AS {unique_column_name('_place', names)}",
    )


def write_workbooks(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of ``.xlsx`` files with headers.

    Spark has no binary sink, but its text sink writes arbitrary bytes and commits them safely. The
    line feed it appends becomes the ZIP archive comment, so only the file extension needs fixing.
    """
    header = df.columns

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        while chunk := list(islice(records, ROWS_PER_WORKBOOK)):
            yield pa.record_batch(
                {"file": [write_sheet([header, *chunk], comment=b"\n")[:-1]]}
            )

    files_df = df.mapInArrow(serialize_batches, "file binary").selectExpr(
        "string(file)"
    )
    files_df.write.option("maxRecordsPerFile", 1).text(path, compression="none")
    storage = Storage(df.sparkSession)
    part_sizes = {
        name: size
        for name, size in storage.sizes_in(path).items()
        if name.endswith(".txt")
    }
    for name, size in part_sizes.items():
        target = f"{path}/{name.removesuffix('.txt')}.xlsx"
        storage.rename(f"{path}/{name}", target)
        if size == 0:
            storage.write_bytes(target, write_sheet([header]))


def _parse_workbook(file: object, content: bytes) -> Iterator[dict]:
    """Yield a ``_PARSED_WORKBOOK_SCHEMA`` row per record, then a file summary row with no cells."""
    record_no = 0
    try:
        rows = _read_sheet_rows(content)
        header = _stringify_row(next(rows, []))
        column_types: list[set[str]] = [set() for _ in header]
        for record_no, row in enumerate(rows, start=1):
            column_types += [set() for _ in row[len(column_types) :]]
            for seen_types, cell in zip(column_types, row):
                if cell is not None:
                    seen_types.add(_infer_sql_type(cell))
            yield {"file": file, "record_no": record_no, "cells": _stringify_row(row)}
        names = column_names(header + [None] * (len(column_types) - len(header)))
        summary = {
            "header": header,
            "names": names,
            "kinds": list(map(sorted, column_types)),
        }
    except MemoryError:
        raise
    except Exception as error:
        summary = {"error": f"{type(error).__name__}: {error}"}
    yield {"file": file, "record_no": record_no} | summary


def _read_sheet_rows(content: bytes) -> Iterator[list[Cell]]:
    if not content.startswith(_XLS_SIGNATURE):
        return read_first_sheet(content)
    sheet = pd.read_excel(
        io.BytesIO(content), header=None, dtype=object, na_filter=False
    )
    return (
        [None if cell == "" else cell for cell in row]
        for row in sheet.to_numpy().tolist()
    )


def _stringify_row(row: list[Cell]) -> list[str | None]:
    """Convert cells to strings, dropping the ``.0`` from whole numbers stored as floats."""
    return [
        None if cell is None else str(cell).removesuffix(".0" * isinstance(cell, float))
        for cell in row
    ]


def _infer_sql_type(cell: Cell) -> str:
    sql_type = _SQL_TYPES.get(type(cell), "string")
    return "double" if sql_type == "bigint" and abs(cell) >= 2**63 else sql_type


def _resolve_common_type(sql_types: set[str]) -> str:
    if sql_types == {"bigint", "double"}:
        return "double"
    return sql_types.pop() if len(sql_types) == 1 else "string"
