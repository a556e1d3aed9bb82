"""A strict, parallel reader for CSV exports that fails rather than lose or alter data.

Spark's built-in reader assigns a file with quoted line breaks to a single task, supports one line
ending per file, and ignores invalid bytes and unclosed quotes. This module reads lines by byte
range, merges them into records, and splits the records into fields with regular expressions.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfsort.functions.csv import (
    ends_in_quotes,
    split_fields,
    null_if_missing,
    unquote_field,
)
from shelfsort.functions.sql import (
    literal,
    literals,
    quote_identifier,
    unique_column_name,
)
from shelfsort.session import new_scratch_path, get_shared_folder, write_with_metrics
from shelfsort.sources.columns import column_names, lossless_types_expr, narrowest_type
from shelfsort.sources.encodings import resolve_encoding, decode_bytes
from shelfsort.sources.errors import BadEncoding, MalformedFile
from shelfsort.sources.filesystem import Storage
from shelfsort.sources.lines import (
    LINE_ENDINGS,
    FileErrorFactory,
    merge_multiline_records,
    read_lines,
    split_lines,
)
from shelfsort.sources.listing import Dialect, TextFiles
from shelfsort.tuning import RECORD_LINES

_REALIGNED_RANGE_LINES = 1 << 20
_MAX_PREVIEW_CHARS = 200


def read_csv(
    spark: SparkSession,
    paths: list[str],
    schema: str | None = None,
    encoding: str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Parse and validate CSV files once, materialize them in the shared folder and read them back.

    All files must have the same header, but a byte-order mark sets the encoding per file. LF, CRLF
    and CR line endings may be mixed. Empty lines are skipped and short records are padded with
    nulls. An empty field is null unless it is quoted. Subdirectories are read too, and those named
    ``name=value`` add a partition column, which ``schema`` may omit. An extra, final column
    increases monotonically in record order.

    Raises:
        BadEncoding: If a file contains bytes that are invalid in its encoding.
        MalformedFile: For an unclosed quote, a missing or mismatched header, a value beyond the
            header's columns, or a value that cannot be cast to its type in ``schema``.
    """
    files = TextFiles.find(spark, paths, encoding)
    if not files.by_dialect:
        raise MalformedFile(paths[0], "There is no header.")
    with Storage(spark).work_folder(get_shared_folder(spark), "lines") as work_dir:
        records_df = _with_fields(
            _read_records(
                spark, files, partial(_bad_encoding_error, encoding), work_dir
            )
        )
        cells_expr = f"transform(fields, field -> {unquote_field('field')}) AS cells"
        header = (
            records_df.filter("is_first").selectExpr("file", "line", cells_expr).first()
        )
        if header is None:
            raise MalformedFile(paths[0], "There is no header.")
        if "\0" in "".join(header.cells):
            reason = "The header has zero bytes, as in UTF-16 without a mark; name the encoding."
            raise BadEncoding(header.file, reason, header.line)
        names = column_names([*header.cells, *files.folder_columns])
        dtypes = _resolve_declared_types(schema, names, len(header.cells), header.file)
        dtypes |= dict.fromkeys(names[len(dtypes) :], None if infer_types else "string")
        return _validate_and_store_cells(
            records_df, header.cells, list(files.folder_columns.values()), dtypes
        )


def _read_records(
    spark: SparkSession,
    files: TextFiles,
    encoding_error: FileErrorFactory,
    work_dir: str,
) -> DataFrame:
    """Return the decoded text of each record, as produced by :func:`merge_multiline_records`."""

    def decode_records(raw_dfs: dict[Dialect, DataFrame], folder: str) -> DataFrame:
        decoded_dfs = (
            raw_df.withColumn("content", decode_bytes("content", dialect.encoding))
            for dialect, raw_df in raw_dfs.items()
        )
        lines_df = split_lines(reduce(DataFrame.union, decoded_dfs))
        return merge_multiline_records(
            lines_df, ends_in_quotes, folder, encoding_error, _unclosed_quote_error
        )

    lines_by_dialect = {
        dialect: read_lines(spark, paths, dialect.separator)
        for dialect, paths in files.by_dialect.items()
    }
    utf16_dialects = [
        dialect for dialect in lines_by_dialect if len(dialect.separator) > 1
    ]
    try:
        return decode_records(lines_by_dialect, f"{work_dir}/lines")
    except BadEncoding:
        if not utf16_dialects:
            raise
    for i, dialect in enumerate(utf16_dialects):
        lines_by_dialect[dialect] = _realign_utf16_lines(
            lines_by_dialect[dialect], encoding_error, f"{work_dir}/pieces-{i}"
        )
    return decode_records(lines_by_dialect, f"{work_dir}/realigned")


def _realign_utf16_lines(
    raw_df: DataFrame, encoding_error: FileErrorFactory, folder: str
) -> DataFrame:
    """Rejoin UTF-16 lines split where bytes of two adjacent characters look like a line ending.

    A false split follows an odd number of bytes, so it can be merged just like an open quote.
    """
    latin1_df = raw_df.selectExpr(
        "file", "start", "decode(content, 'ISO-8859-1') AS content"
    )
    parity_expr = "array(length({0}) % 2, 1 - length({0}) % 2)".format
    merged_df = merge_multiline_records(
        latin1_df, parity_expr, folder, encoding_error, encoding_error
    ).selectExpr(
        "file",
        f"place DIV {_REALIGNED_RANGE_LINES} AS start",
        "encode(content, 'ISO-8859-1') AS content",
        "place",
    )
    return (
        merged_df.repartition("file", "start")
        .sortWithinPartitions("place")
        .drop("place")
    )


def _bad_encoding_error(declared: str | None, file: str, line: int) -> BadEncoding:
    expected = (
        f"{resolve_encoding(b'', declared)}, or not what a byte-order mark announces"
    )
    return BadEncoding(
        file, f"The bytes are not valid {expected}; name the encoding.", line
    )


def _unclosed_quote_error(file: str, line: int) -> MalformedFile:
    return MalformedFile(
        file, f"A quote is never closed, or not within {RECORD_LINES.name}.", line
    )


def _with_fields(records_df: DataFrame) -> DataFrame:
    """Drop empty records, and add ``text`` (without the line ending) and the split ``fields``."""
    text_length = r"octet_length(content) - if(endswith(content, '\r\n'), 2, 1)"
    non_empty_df = records_df.filter(
        f"content NOT IN ({literals(LINE_ENDINGS)})"
    ).selectExpr(
        "* EXCEPT (content)",
        f"string(substring(binary(content), 1, {text_length})) AS text",
    )
    return non_empty_df.selectExpr("*", f"{split_fields('text')} AS fields")


def _resolve_declared_types(
    schema: str | None, names: list[str], num_fields: int, file: str
) -> dict[str, str]:
    """Return the types in ``schema``, which must cover the first ``num_fields`` of ``names``."""
    columns = StructType.fromDDL(schema).fields if schema else []
    expected = [name.lower() for name in names[: max(num_fields, len(columns))]]
    if columns and [column.name.lower() for column in columns] != expected:
        raise MalformedFile(
            file, f"The header {names} does not match the columns {schema}."
        )
    return {column.name: column.dataType.simpleString() for column in columns}


def _validate_and_store_cells(
    records_df: DataFrame,
    header: list[str],
    partition_exprs: list[str],
    dtypes: dict[str, str | None],
) -> DataFrame:
    """Write one column per field, validating records and inferring unset ``dtypes`` in one pass."""
    cell_types = {f"cell_{i}": dtype for i, dtype in enumerate(dtypes.values())}
    fields = (f"get(fields, {i})" for i in range(len(header)))
    value_exprs = [
        f"if({field} = '', NULL, {unquote_field(field)})" for field in fields
    ] + partition_exprs
    cell_exprs = (f"{expr} AS {cell}" for expr, cell in zip(value_exprs, cell_types))
    parsed_df = records_df.selectExpr("*", *cell_exprs).selectExpr(
        "*", f"{_rejection_reason_expr(cell_types, header)} reason"
    )
    validated_df = parsed_df.selectExpr(
        *(f"if(is_first, NULL, {cell}) AS {cell}" for cell in cell_types),
        "place",
        "is_first",
        "if(reason IS NULL, NULL, (file, line, reason)) AS flaw",
    )
    inference_exprs = (
        f"{lossless_types_expr(cell)} AS {cell}"
        for cell, dtype in cell_types.items()
        if not dtype
    )
    folder = new_scratch_path(records_df.sparkSession, "csv")
    stored_df, metrics = write_with_metrics(
        validated_df, folder, "min(flaw) AS flaw", *inference_exprs
    )
    if first_error := metrics["flaw"]:
        raise MalformedFile(first_error.file, first_error.reason, first_error.line)

    def cast_expr(cell: str) -> str:
        dtype = cell_types[cell] or narrowest_type(metrics[cell])
        is_inferred = not cell_types[cell] and dtype != "string"
        return f"try_cast({null_if_missing(cell) if is_inferred else cell} AS {dtype})"

    return stored_df.filter("NOT is_first").selectExpr(
        *(
            f"{cast_expr(cell)} AS {quote_identifier(name)}"
            for cell, name in zip(cell_types, dtypes)
        ),
        f"place AS {unique_column_name('_place', dtypes)}",
    )


def _rejection_reason_expr(cell_types: dict[str, str | None], header: list[str]) -> str:
    """Build an expression that returns why a record is rejected, or null if it is valid."""
    num_fields = len(header)
    header_cells = ", ".join(
        f"coalesce({cell}, '')" for cell in list(cell_types)[:num_fields]
    )
    extra_fields = f"slice(fields, {num_fields + 1}, size(fields))"
    has_extra_values = f"""size(array_except({extra_fields}, array('', '""'))) > 0"""
    data_loss_conditions = [f"size(fields) > {num_fields} AND {has_extra_values}"] + [
        f"try_cast({cell} AS {dtype}) IS NULL AND {null_if_missing(cell)} IS NOT NULL"
        for cell, dtype in cell_types.items()
        if dtype not in (None, "string")
    ]
    return f"""CASE
        WHEN is_first AND (size(fields) <> {num_fields} OR array({header_cells}) <> {literal(header)})
        THEN {literal(f"The files need one common header, such as {header}, but this one is: ")}
        WHEN startswith(text, chr(10)) THEN 'A line ends in CRLF, although others end in CR: '
        WHEN NOT is_first AND ({" OR ".join(data_loss_conditions)})
        THEN 'This record does not fit the columns: ' END || left(text, {_MAX_PREVIEW_CHARS})"""
