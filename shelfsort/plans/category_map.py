"""Curated mapping from category names to labels. Runs never overwrite its manual entries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfsort.functions.labels import canonical_label
from shelfsort.functions.sql import aggregate
from shelfsort.operators.decision import DECISION_COLUMNS
from shelfsort.operators.keys import KEY, with_key
from shelfsort.sources.batch_table import BatchTable

MANUAL_SOURCE = "manual"

_SCHEMA = (
    "category_key string, super_category string, super_category_confidence double, "
    "super_category_source string, previous_label string, action string"
)
_DECISION_STRUCT = f"struct({', '.join(DECISION_COLUMNS)})"


@dataclass(frozen=True)
class CategoryMap:
    """Mapping table in ``folder`` with one row per key, including its latest merge action."""

    spark: SparkSession
    folder: str

    @property
    def table(self) -> BatchTable:
        """The backing table. Each write creates a new version, so interrupted writes are safe."""
        return BatchTable(self.spark, self.folder, _SCHEMA)

    def import_sheet(self, sheet: DataFrame) -> None:
        """Initialize the map from the latest labelled entry for each key in a reviewed sheet."""
        entries = with_key(sheet, "category").filter(
            f"{KEY} <> '' AND super_category IS NOT NULL"
        )
        latest_df = aggregate(
            entries,
            [KEY],
            f"max_by({_DECISION_STRUCT}, (updated_at, entry_id)) AS entry",
        )
        self.table.replace(
            latest_df.selectExpr(
                KEY,
                f"{canonical_label('entry.super_category')} AS super_category",
                "entry.super_category_confidence",
                "entry.super_category_source",
                "string(NULL) AS previous_label",
                "'imported' AS action",
            )
        )

    def merge(self, decisions: DataFrame) -> None:
        """Upsert a run's ``decisions``, one per key, preserving all manual entries."""
        existing_df = self.table.read().selectExpr(KEY, f"{_DECISION_STRUCT} AS old")
        updates_df = decisions.selectExpr(KEY, f"{_DECISION_STRUCT} AS new")
        action_expr = f"""CASE WHEN old IS NULL THEN 'inserted'
            WHEN new IS NULL OR old.super_category_source = '{MANUAL_SOURCE}' THEN 'kept'
            ELSE 'updated' END"""
        merged_df = existing_df.join(updates_df, KEY, "full").selectExpr(
            "*", f"{action_expr} AS action", "if(action = 'kept', old, new) AS entry"
        )
        self.table.replace(
            merged_df.selectExpr(
                KEY, "entry.*", "old.super_category AS previous_label", "action"
            )
        )
