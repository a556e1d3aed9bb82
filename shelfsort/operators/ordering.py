"""Row numbering and ranking without moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsort.functions.sql import aggregate, quoted_column_names, unique_column_name
from shelfsort.operators.keys import KEY
from shelfsort.operators.lookup import Lookup
from shelfsort.session import materialize

_HASH_BUCKET_BITS = 10


def with_sorted_position(keys_df: DataFrame, strata: Sequence[str] = ()) -> DataFrame:
    """Add each key's zero-based ``position`` in code-point order within its stratum."""
    # Range partitioning samples its bounds in an extra pass over the input. Materialize before it
    # to avoid recomputation, and after it to keep the partition assignment stable.
    partitioned_df = materialize(keys_df).repartitionByRange(KEY)
    bucketed_df = materialize(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _bucket")
    )
    return _number_bucketed_rows(bucketed_df, strata, KEY).drop("stratum_keys")


def with_random_position(
    keys_df: DataFrame, strata: Sequence[str], seed: int
) -> DataFrame:
    """Add each key's random ``position`` in its stratum and the stratum size, ``stratum_keys``.

    Keys are ordered by a seeded hash, so the result does not depend on file layout or retries.
    """
    hash_expr = f"xxhash64({seed}L, {KEY})"
    bucketed_df = keys_df.selectExpr(
        "*", f"shiftright({hash_expr}, {64 - _HASH_BUCKET_BITS}) AS _bucket"
    )
    return _number_bucketed_rows(bucketed_df, strata, f"{hash_expr}, {KEY}")


def with_global_row_index(df: DataFrame, file_col: str, index_col: str) -> DataFrame:
    """Convert the zero-based per-file ``index_col`` to a global index and drop ``file_col``.

    Files are taken in sorted order. Only their row counts are shuffled and sent to a single task.
    """
    offset_col = unique_column_name("_offset", df.columns)
    row_counts_df = aggregate(df, [file_col], f"max({index_col}) + 1 AS size")
    offsets_df = row_counts_df.selectExpr(
        "*", f"sum(size) OVER (ORDER BY {file_col}) - size AS {offset_col}"
    )
    joined_df = Lookup.store(offsets_df, [file_col], "size").attach(df, offset_col)
    return joined_df.withColumn(
        index_col, joined_df[offset_col] + joined_df[index_col]
    ).drop(file_col, offset_col)


def top_n_per_group(
    df: DataFrame, partition_by: str, order_by: str, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their one-based rank as ``place``.

    Spark applies the window group limit in each task before the shuffle, so large groups are safe.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    return df.selectExpr("*", f"{rank_expr} AS place").filter(f"place <= {n}")


def _number_bucketed_rows(
    bucketed_df: DataFrame, strata: Sequence[str], order_by: str
) -> DataFrame:
    """Number the rows in each ordered ``_bucket``, offset by the row count of preceding buckets.

    Only the counts, one row per bucket, are sent to a single task per stratum.
    """
    stratified_df = bucketed_df.selectExpr(
        "*", f"struct({', '.join(strata) or 'true'}) AS _stratum"
    )
    partition_cols = ["_stratum", "_bucket"]
    offsets_df = aggregate(
        stratified_df, partition_cols, "count(*) AS _size"
    ).selectExpr(
        *partition_cols,
        "sum(_size) OVER (PARTITION BY _stratum ORDER BY _bucket) - _size AS _offset",
        "sum(_size) OVER (PARTITION BY _stratum) AS stratum_keys",
    )
    rank_expr = (
        f"row_number() OVER (PARTITION BY _stratum, _bucket ORDER BY {order_by})"
    )
    return (
        stratified_df.selectExpr("*", f"{rank_expr} AS _rank")
        .join(offsets_df.hint("shuffle_hash"), partition_cols)
        .selectExpr(
            *quoted_column_names(bucketed_df),
            "_offset + _rank - 1 AS position",
            "stratum_keys",
        )
        .drop("_bucket")
    )
