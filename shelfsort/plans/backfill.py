"""Incremental monthly backfill in which each key retains the label assigned in its first month."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from shelfsort.functions.numbers import month_start
from shelfsort.functions.sql import aggregate
from shelfsort.operators.corpus import Corpus
from shelfsort.operators.decision import (
    DECISION_COLUMNS,
    assign_final_labels,
    join_labels_to_rows,
)
from shelfsort.operators.keys import KEY, count_keys
from shelfsort.operators.prototypes import with_prototype_vote
from shelfsort.operators.rules import with_rule_vote
from shelfsort.session import collect_bounded, materialize
from shelfsort.settings import DEFAULT_SETTINGS, Settings
from shelfsort.sources.batch_table import BatchTable
from shelfsort.sources.files import check_replaceable
from shelfsort.taxonomy import Taxonomy

_STORE_SCHEMA = (
    "category_key string, first_month date, last_month date, n_rows bigint, "
    "super_category string, super_category_confidence double, super_category_source string"
)
_DECISION_STRUCT = f"struct({', '.join(DECISION_COLUMNS)})"
_MAX_MONTHS = 120_000


@dataclass(frozen=True)
class MonthlyBackfill:
    """Write classified rows to ``folder/rows``, partitioned by month, and keys to ``folder/keys``.

    Rows for several months are written first, in a single pass. One commit per month then upserts
    its keys and marks it complete, so a restart resumes from the interrupted month.
    """

    spark: SparkSession
    folder: str
    taxonomy: Taxonomy
    settings: Settings = DEFAULT_SETTINGS

    @property
    def store(self) -> BatchTable:
        """Table with one row per key: first and last month, cumulative row count and decision."""
        return BatchTable(
            self.spark, f"{self.folder}/keys", _STORE_SCHEMA, merge=_merge_key_records
        )

    def finished_months(self) -> list[str]:
        """Return the start date of each month that has already been committed."""
        return self.store.tags()

    def run(self, df: DataFrame, months_scored_together: int = 12) -> None:
        """Load all pending months of ``received_at`` in chronological order.

        Document frequencies are computed per month, so one job can score several months.
        ``months_scored_together`` does not affect the results.
        """
        months_df = df.selectExpr(f"string({month_start('received_at')})").distinct()
        months = {
            month for (month,) in collect_bounded(months_df, _MAX_MONTHS, "months")
        }
        for month_batch in batched(
            sorted(months - set(self.finished_months())), months_scored_together
        ):
            batch_df = df.filter(" OR ".join(map(_month_range_predicate, month_batch)))
            keys = materialize(self._decide(batch_df))
            self._replace_months(
                join_labels_to_rows(
                    batch_df, _merge_key_records(keys), "category_name"
                ),
                month_batch,
            )
            for month in month_batch:
                self.store.write(keys.filter(f"first_month = '{month}'"), tags=[month])
        self.store.compact()

    def _replace_months(self, labelled_df: DataFrame, months: tuple[str, ...]) -> None:
        """Overwrite only the partitions for ``months`` with ``labelled_df``."""
        for month in months:
            check_replaceable(self.spark, f"{self.folder}/rows/month={month}")
        monthly_df = labelled_df.selectExpr(
            "*", f"{month_start('received_at')} AS month"
        )
        writer = monthly_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("month").parquet(f"{self.folder}/rows")

    def _decide(self, df: DataFrame) -> DataFrame:
        """Return one store row per month and key, using the decision from the key's first month."""
        monthly_df = df.selectExpr("*", f"{month_start('received_at')} AS month")
        existing_df = self.store.read().selectExpr(KEY, f"{_DECISION_STRUCT} AS known")
        is_new_expr = (
            f"known IS NULL AND month = min(month) OVER (PARTITION BY {KEY}) AS is_new"
        )
        keys = count_keys(monthly_df, by=["month"]).join(existing_df, KEY, "left")
        corpus = Corpus.of(keys.selectExpr("*", is_new_expr))

        votes = with_prototype_vote(
            corpus, self.taxonomy, within="month", only="is_new"
        )
        new_decisions = assign_final_labels(
            with_rule_vote(votes, self.taxonomy), self.settings
        )
        return corpus.keys.join(
            new_decisions.selectExpr(KEY, f"{_DECISION_STRUCT} AS new"), KEY, "left"
        ).selectExpr(
            KEY,
            "month AS first_month",
            "month AS last_month",
            "n_rows",
            *(f"coalesce(known, new).{name} AS {name}" for name in DECISION_COLUMNS),
        )


def _month_range_predicate(month: str) -> str:
    """Build a plain range predicate for ``month`` so the scan can skip other months' files."""
    start = f"timestamp_ntz '{month}'"
    return f"(received_at >= {start} AND received_at < {start} + INTERVAL 1 MONTH)"


def _merge_key_records(keys: DataFrame) -> DataFrame:
    """Aggregate to one row per key, relying on all rows of a key having the same decision."""
    return aggregate(
        keys,
        [KEY, *DECISION_COLUMNS],
        "min(first_month) AS first_month",
        "max(last_month) AS last_month",
        "sum(n_rows) AS n_rows",
    )
