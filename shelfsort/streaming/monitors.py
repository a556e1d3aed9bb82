"""Incremental streaming aggregations: key registry, daily counts and monthly accuracy."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfsort.functions.labels import canonical_label
from shelfsort.functions.numbers import month_start
from shelfsort.functions.sql import aggregate
from shelfsort.operators.annotation import is_candidate
from shelfsort.operators.decision import join_labels_to_rows
from shelfsort.operators.evaluation import (
    TARGET_ACCURACY,
    compute_metrics,
    with_target_met,
)
from shelfsort.operators.keys import KEY, count_keys, with_key
from shelfsort.operators.rules import with_rule_vote
from shelfsort.session import materialize
from shelfsort.settings import DEFAULT_SETTINGS, Settings
from shelfsort.streaming.job import (
    RECEIVED_EPOCH_SECONDS,
    StreamJob,
    deduplicate_deliveries,
)
from shelfsort.taxonomy import Taxonomy

LATENESS_THRESHOLD = "INTERVAL 48 HOURS"


class KeyRegistry(StreamJob):
    """Tracks each key's first and last arrival, first retailer, and whether it needs annotation.

    Key cardinality is unbounded, so totals are upserted into a table instead of streaming state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        taxonomy: Taxonomy,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, folder)
        self.taxonomy = taxonomy
        self.settings = settings
        self.registry = self.table(
            "registry",
            "category_key string,"
            " first struct<received_at timestamp_ntz, row_id bigint, retailer string>,"
            " last_received timestamp_ntz, n_rows bigint, is_candidate boolean",
            merge=lambda df: _merge_key_stats(df, "any(is_candidate) AS is_candidate"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_key(stream_df).selectExpr(
            KEY,
            "struct(received_at, row_id, retailer) AS first",
            "received_at AS last_received",
            "1L AS n_rows",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        keys_df = _merge_key_stats(batch_df.filter(f"{KEY} <> ''"))
        candidate_expr = f"{is_candidate(self.settings)} AS is_candidate"
        self.registry.write(
            with_rule_vote(keys_df, self.taxonomy).selectExpr(
                *keys_df.columns, candidate_expr
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.registry.read().selectExpr(
            KEY,
            "first.received_at AS first_received",
            "last_received",
            "first.retailer AS first_retailer",
            "n_rows",
            "is_candidate",
        )


class DailyLabelCounts(StreamJob):
    """Aggregates row counts and spend by event date (``recorded_at``) and rule label.

    Late-arriving rows update the totals for their event date.
    """

    def __init__(self, spark: SparkSession, folder: str, taxonomy: Taxonomy):
        super().__init__(spark, folder)
        self.taxonomy = taxonomy
        self.counts = self.table(
            "counts",
            "event_day date, rule_label string, n_rows bigint, amount_cents bigint,"
            " late_rows bigint",
            merge=_sum_daily_counts,
        )
        self.quarantine = self.table(
            "quarantine",
            "row_id bigint, category_name string, amount_cents bigint, recorded_at timestamp_ntz,"
            " received_at timestamp_ntz, reason string",
        )
        delivered_table = self.table(
            "delivered", "row_id bigint, received_at timestamp_ntz"
        )
        self.delivered = replace(delivered_table, indexed_by=RECEIVED_EPOCH_SECONDS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        reason_expr = f"""CASE WHEN recorded_at IS NULL THEN 'no_event_time'
            WHEN {KEY} = '' THEN 'blank_name' END AS reason"""
        return with_key(stream_df).selectExpr(
            "row_id",
            "category_name",
            "amount_cents",
            "recorded_at",
            "received_at",
            reason_expr,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(deduplicate_deliveries(batch_df, self.delivered))
        valid_df = new_df.filter("reason IS NULL")
        votes_df = with_rule_vote(count_keys(valid_df), self.taxonomy)
        labelled_df = join_labels_to_rows(
            valid_df, votes_df, "category_name", values=("rule_label",)
        ).selectExpr(
            "date(recorded_at) AS event_day",
            "rule_label",
            "1L AS n_rows",
            "coalesce(amount_cents, 0) AS amount_cents",
            f"bigint(received_at > recorded_at + {LATENESS_THRESHOLD}) AS late_rows",
        )
        self.counts.write(_sum_daily_counts(labelled_df), batch_id)
        self.quarantine.write(new_df.filter("reason IS NOT NULL"), batch_id)
        # Write the IDs last so that replaying a partially written batch still treats its rows as new.
        self.delivered.write(new_df.selectExpr("row_id", "received_at"), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class AccuracyMonitor(StreamJob):
    """Tracks the rule scorer's monthly accuracy on hand-labelled rows against a target.

    Each micro-batch scores its distinct keys and updates a stored confusion matrix per month.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        taxonomy: Taxonomy,
        target: float = TARGET_ACCURACY,
    ):
        super().__init__(spark, folder)
        self.taxonomy = taxonomy
        self.target = target
        self.confusion = self.table(
            "confusion",
            "month_start date, true_label string, rule_label string, n_rows bigint",
            merge=_sum_confusion_counts,
        )
        self.metrics = self.table(
            "metrics",
            "month_start date, samples bigint, accuracy double, f1_macro double,"
            " target_met boolean",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_key(stream_df).selectExpr(
            KEY,
            f"{month_start('labelled_at')} AS month_start",
            f"if({KEY} = '', NULL, {canonical_label('true_super_category')}) AS true_label",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = aggregate(batch_df, batch_df.columns, "count(*) AS n_rows")
        collect_expr = "collect_list((month_start, true_label, n_rows)) AS tallies"
        keys_df = aggregate(counts_df, [KEY], collect_expr)
        votes_df = with_rule_vote(keys_df, self.taxonomy).selectExpr(
            "rule_label", "inline(tallies)"
        )
        self.confusion.write(_sum_confusion_counts(votes_df), batch_id)
        confusion_df = self.confusion.read()
        metrics_df = compute_metrics(
            confusion_df, "true_label", "rule_label", ["month_start"], "n_rows"
        )
        self.metrics.replace(with_target_met(metrics_df, self.target), batch_id)

    def result(self) -> DataFrame:
        return self.metrics.read()


def _merge_key_stats(key_stats_df: DataFrame, *extra_aggs: str) -> DataFrame:
    return aggregate(
        key_stats_df,
        [KEY],
        "min(first) AS first",
        "max(last_received) AS last_received",
        "sum(n_rows) AS n_rows",
        *extra_aggs,
    )


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (
        f"sum({name}) AS {name}" for name in ("n_rows", "amount_cents", "late_rows")
    )
    return aggregate(counts, ["event_day", "rule_label"], *sum_exprs)


def _sum_confusion_counts(cells: DataFrame) -> DataFrame:
    return aggregate(
        cells, ["month_start", "true_label", "rule_label"], "sum(n_rows) AS n_rows"
    )
