"""Skew-aware left joins against a lookup table of any size with one row per join key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from shelfsort.functions.sql import (
    aggregate,
    quoted_column_names,
    literal,
    quote_identifier,
    unique_column_name,
)
from shelfsort.session import create_literal_df, materialize_with_metrics
from shelfsort.tuning import BROADCAST_BYTES, LONG_TAIL_BROADCAST_BYTES


@dataclass(frozen=True)
class Lookup:
    """A materialized table with size statistics and one row per join key.

    Attributes:
        table: The materialized DataFrame.
        on: The join key columns.
        uses: The column holding the number of rows expected to look up each key, if known.
        totals: Table-level aggregates: ``rows``, ``bytes``, ``uses`` and any the caller added.
    """

    table: DataFrame
    on: tuple[str, ...]
    uses: str | None
    totals: dict[str, Any]

    @classmethod
    def store(
        cls,
        df: DataFrame,
        on: Sequence[str],
        uses: str | None = None,
        totals: Sequence[str] = (),
    ) -> Lookup:
        """Materialize ``df`` once, collecting size statistics and the aggregates in ``totals``."""
        materialized_df, metrics = materialize_with_metrics(
            df,
            "count(*) AS rows",
            f"coalesce(sum({_row_size_expr(df.schema)}), 0) AS bytes",
            f"coalesce(sum({uses or 0}), 0) AS uses",
            *totals,
        )
        return cls(materialized_df, tuple(on), uses, metrics)

    def attach(
        self, df: DataFrame, *columns: str, long_tail: bool = False
    ) -> DataFrame:
        """Left join the lookup ``columns`` onto ``df``; they are null for unmatched keys.

        A table within the broadcast threshold is broadcast, so ``df`` is never shuffled. For a
        larger table, only the hot keys are broadcast. The remaining rows use a shuffle join, which
        then has no skewed keys that could overload a task.

        Set ``long_tail`` when most keys match only one or two narrow rows. Shuffling those is
        cheap, while a broadcast sends every key through the driver, so the threshold is much lower.
        """
        on = list(self.on)
        lookup_cols = [*self.on, *columns]
        max_bytes = BROADCAST_BYTES.get(df.sparkSession)
        if long_tail:
            max_bytes = min(max_bytes, LONG_TAIL_BROADCAST_BYTES.get(df.sparkSession))
        if self.totals["bytes"] <= max_bytes:
            joined_df = df.join(
                F.broadcast(self.table.selectExpr(*lookup_cols)), on, "left"
            )
        else:
            lookup = self if self.uses else self._counted_for(df, columns)
            hot_keys_df = F.broadcast(
                lookup._busy_keys(max_bytes).selectExpr(*lookup_cols)
            )
            lookup_df = lookup.table.selectExpr(*lookup_cols).hint("merge")
            has_key = " AND ".join(f"{name} IS NOT NULL" for name in on)
            hot_flag_col = unique_column_name("_busy", df.columns)
            flagged_df = hot_keys_df.withColumn(hot_flag_col, F.lit(True))
            hot_or_null_df = df.join(flagged_df, on, "left").filter(
                f"{hot_flag_col} OR NOT ({has_key})"
            )
            cold_df = (
                df.filter(has_key)
                .join(hot_keys_df, on, "left_anti")
                .join(lookup_df, on, "left")
            )
            joined_df = hot_or_null_df.drop(hot_flag_col).unionByName(cold_df)
        return joined_df.selectExpr(*quoted_column_names(df), *columns)

    def hinted(self) -> DataFrame:
        """Return the table with a broadcast hint if it is small enough, else a sort-merge hint."""
        can_broadcast = self.totals["bytes"] <= BROADCAST_BYTES.get(
            self.table.sparkSession
        )
        return self.table.hint("broadcast" if can_broadcast else "merge")

    def _busy_keys(self, max_bytes: int) -> DataFrame:
        """Return the hot keys, whose share of lookups is at least their share of ``max_bytes``.

        The lookup shares sum to one, so the total size of these rows cannot exceed ``max_bytes``.
        """
        allowed_bytes = (
            f"double({self.uses}) * {max_bytes} / {max(self.totals['uses'], 1)}"
        )
        return self.table.filter(
            f"{_row_size_expr(self.table.schema)} <= {allowed_bytes}"
        )

    def _counted_for(self, df: DataFrame, columns: Sequence[str]) -> Lookup:
        """Build a lookup of only the keys in ``df``, matched or not, with their frequencies."""
        key_counts_df = aggregate(df, self.on, "count(*) AS _uses")
        lookup_df = self.table.selectExpr(*self.on, *columns).hint("merge")
        return Lookup.store(
            key_counts_df.join(lookup_df, list(self.on), "left"), self.on, "_uses"
        )


@dataclass(frozen=True)
class SingleRowLookup:
    """A lookup with no join key and at most one row, whose values are added as literals."""

    table: DataFrame
    values: dict[str, Any]

    def attach(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``columns`` to ``df`` as literals; they are null if the lookup is empty."""
        dtypes = dict(self.table.dtypes)
        literal_exprs = (
            f"CAST({literal(self.values.get(c))} AS {dtypes[c]}) AS {c}"
            for c in columns
        )
        return df.selectExpr("*", *literal_exprs)


def build_group_lookup(df: DataFrame, by: Sequence[str]) -> Lookup | SingleRowLookup:
    """Build a lookup from a DataFrame with one row per group; an empty ``by`` means one group."""
    if by:
        return Lookup.store(df, by)
    rows = [row.asDict() for row in df.take(1)]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    return SingleRowLookup(
        create_literal_df(df.sparkSession, rows, schema), rows[0] if rows else {}
    )


def measured(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast or sort-merge join hint based on its size."""
    return Lookup.store(df, ()).hinted()


def with_group_totals(df: DataFrame, key: str, *agg_exprs: str) -> DataFrame:
    """Add the aggregates ``agg_exprs``, grouped by ``key``, to every row with a non-null key.

    A window would send each group to a single task. Instead, groups are pre-aggregated and joined
    back through a separate exchange, which lets Spark split the join's skewed partitions.
    """
    totals_df = aggregate(
        df, [f"{key} AS _group"], f"first({key}) AS {key}", *agg_exprs
    )
    return df.join(totals_df.drop("_group"), key)


def _row_size_expr(schema: StructType) -> str:
    """Return SQL for an upper estimate of row size in bytes (scalars, strings and flat arrays)."""
    size_exprs = [f"{16 + 16 * len(schema)}L"]
    for field in schema:
        name = quote_identifier(field.name)
        dtype = field.dataType
        if isinstance(dtype, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(dtype, ArrayType) and isinstance(
            dtype.elementType, NumericType
        ):
            size_exprs.append(f"coalesce(16 + 8 * array_size({name}), 0)")
        elif isinstance(dtype, (ArrayType, MapType, StructType)):
            size_exprs.append(f"coalesce(2 * octet_length(to_json({name})), 0)")
    return f"({' + '.join(size_exprs)})"
