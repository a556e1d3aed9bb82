"""Read and write tables, inferring the file format from the path's suffix."""

from __future__ import annotations

import posixpath
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions.csv import null_if_missing
from shelfsort.functions.sql import quote_identifier, unique_column_name
from shelfsort.operators.ordering import with_global_row_index
from shelfsort.sources.delimited import read_csv
from shelfsort.sources.filesystem import Storage, escape_glob
from shelfsort.sources.publishing import VersionedTableDirectory
from shelfsort.sources.workbooks import read_workbooks, write_workbooks

FORMATS_BY_SUFFIX = {
    ".parquet": "parquet",
    ".csv": "csv",
    ".xlsx": "workbook",
    ".xls": "workbook",
}

# Spark pads part file numbers to five digits, so any more files would not sort correctly by name.
_MAX_ORDERED_PARTS = 100_000

# RFC 4180: quotes are doubled, backslashes are literal and surrounding whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's default formats would truncate timestamps to milliseconds.
_CSV_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def infer_format(path: str) -> str:
    """Infer the format from the path's suffix, ignoring case. Raise if the suffix is unknown."""
    suffix = posixpath.splitext(path.rstrip("/"))[1].lower()
    if suffix not in FORMATS_BY_SUFFIX:
        raise ValueError(
            f"Cannot tell the format of {path}; use one of {', '.join(FORMATS_BY_SUFFIX)}."
        )
    return FORMATS_BY_SUFFIX[suffix]


def default_output_path(input_path: str) -> str:
    """Return the path ``NAME_classified``, with the same directory and suffix as the input."""
    stem, suffix = posixpath.splitext(input_path.rstrip("/"))
    return f"{stem}_classified{suffix}"


def read_table(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    encoding: str | None = None,
    infer_types: bool = False,
    with_order: bool = False,
) -> DataFrame:
    """Read a file or a directory of files. Malformed CSV files and workbooks are rejected eagerly.

    Args:
        path: Treated as a literal path if it exists, otherwise as a glob such as ``in/*.csv``.
        schema: A DDL schema for CSV and Parquet. Without one, CSV columns are read as strings.
        encoding: The encoding of CSV files without a byte-order mark. Defaults to UTF-8.
        infer_types: For CSV without a schema, infer the narrowest lossless type for each column:
            boolean, bigint, double or string. For example, ``007`` stays a string.
        with_order: Append a uniquely named column that increases monotonically by file name and
            then by position within the file.
    """
    file_format = infer_format(path)
    paths = VersionedTableDirectory(spark, path).locations()
    storage = Storage(spark)
    _check_readable(storage, paths[0])
    if file_format == "workbook":
        df = read_workbooks(spark, paths)
    elif file_format == "csv":
        df = read_csv(spark, paths, schema, encoding, infer_types)
    else:
        reader = spark.read.schema(schema) if schema else spark.read
        df = reader.parquet(*map(storage.pattern, paths))
        return _with_file_order_index(df) if with_order else df
    return df if with_order else df.drop(df.columns[-1])


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` is a directory containing anything other than a previous table's files."""
    storage = Storage(spark)
    if storage.is_folder(path):
        for name in storage.sizes_in(path):
            if not name.startswith(("part-", "_", ".")):
                raise ValueError(
                    f"Will not replace {path}: it holds {name}, which no run wrote."
                )


def write_table(
    df: DataFrame, path: str, kind: str | None = None, order_by: str | None = None
) -> None:
    """Overwrite the table at ``path`` with ``df``. A failure leaves the previous table intact.

    With ``order_by``, rows are globally sorted by that column across the part files in name order,
    and the column is dropped. This costs one shuffle.
    """
    with stage_table(df, path, kind, order_by):
        pass


def stage_table(
    df: DataFrame, path: str, kind: str | None = None, order_by: str | None = None
) -> AbstractContextManager[None]:
    """Run :func:`write_table` in two phases: stage the files on entry and publish them on exit.

    An exception inside the context discards the staged files. This allows related tables to all be
    written before any of them replaces its previous version.
    """
    kind = kind or infer_format(path)
    check_replaceable(df.sparkSession, path)
    if order_by:
        df = _sort_globally(df, quote_identifier(order_by)).drop(order_by)

    def write(folder: str) -> None:
        if kind == "workbook":
            write_workbooks(df, folder)
        elif kind == "parquet":
            df.write.parquet(folder)
        else:
            # In a single-column table, an unquoted null would be an empty line, which readers skip.
            null_value = '""' if len(df.columns) == 1 else ""
            df.write.options(
                **_CSV_DIALECT, **_CSV_TIMESTAMP_FORMATS, nullValue=null_value
            ).csv(folder)

    return VersionedTableDirectory(df.sparkSession, path).staged(write)


def write_and_reload(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and read it back."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def with_missing_as_null(df: DataFrame, *columns: str | None) -> DataFrame:
    """Replace missing-value tokens with null in ``columns``, ignoring non-string columns."""
    string_columns = [
        name for name, dtype in df.dtypes if name in columns and dtype == "string"
    ]
    return df.withColumns(
        {
            name: F.expr(null_if_missing(quote_identifier(name)))
            for name in string_columns
        }
    )


def _check_readable(storage: Storage, path: str) -> None:
    if not storage.matches_any(path):
        raise FileNotFoundError(f"There is no file or folder {path}.")
    if posixpath.basename(path).startswith(("_", ".")) and not storage.is_folder(path):
        raise ValueError(
            f"Spark passes over {path}, whose name begins with _ or a dot; rename it."
        )


def _with_file_order_index(parquet_df: DataFrame) -> DataFrame:
    file_col, index_col = (
        unique_column_name(name, parquet_df.columns) for name in ("_file", "_place")
    )
    metadata = parquet_df.metadataColumn("_metadata")
    indexed_df = parquet_df.select(
        "*", metadata.file_path.alias(file_col), metadata.row_index.alias(index_col)
    )
    return with_global_row_index(indexed_df, file_col, index_col)


def _sort_globally(df: DataFrame, column: str) -> DataFrame:
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        <= _MAX_ORDERED_PARTS
    ):
        return df.orderBy(column)
    return df.repartitionByRange(_MAX_ORDERED_PARTS, column).sortWithinPartitions(
        column
    )
