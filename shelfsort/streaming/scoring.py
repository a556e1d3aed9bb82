"""Streaming jobs that label incoming rows with pre-fitted scorers.

Each micro-batch scores its distinct keys only, and a key's result never depends on the batch.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfsort.operators.decision import assign_final_labels, join_labels_to_rows
from shelfsort.operators.keys import count_keys
from shelfsort.operators.model import MODEL_COLUMNS, TextModel
from shelfsort.operators.prototypes import PrototypeScorer
from shelfsort.operators.rules import with_rule_vote
from shelfsort.settings import DEFAULT_SETTINGS, Settings
from shelfsort.streaming.job import (
    RECEIVED_EPOCH_SECONDS,
    StreamJob,
    deduplicate_deliveries,
)
from shelfsort.taxonomy import Taxonomy


class FrozenClassifier(StreamJob):
    """Appends deduplicated rows, classified by the rules and frozen-vocabulary prototypes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        taxonomy: Taxonomy,
        scorer: PrototypeScorer,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, folder)
        self.taxonomy = taxonomy
        self.scorer = scorer
        self.settings = settings
        output_table = self.table(
            "classified",
            "row_id bigint, category_name string, received_at timestamp_ntz, super_category string,"
            " super_category_confidence double, super_category_source string",
        )
        self.output = replace(output_table, indexed_by=RECEIVED_EPOCH_SECONDS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr("row_id", "category_name", "received_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        votes_df = with_rule_vote(self.scorer.vote(count_keys(batch_df)), self.taxonomy)
        new_df = deduplicate_deliveries(batch_df, self.output)
        self.output.write(
            join_labels_to_rows(
                new_df, assign_final_labels(votes_df, self.settings), "category_name"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.output.read()


class ModelScorer(StreamJob):
    """Appends every row, including duplicates, with a saved model's prediction."""

    def __init__(self, spark: SparkSession, folder: str, model_folder: str):
        super().__init__(spark, folder)
        self.model = TextModel.load(spark, model_folder)
        self.output = self.table(
            "scored",
            "row_id bigint, category_name string, ml_label string, ml_confidence double",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr("row_id", "category_name")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        predictions_df = self.model.predict(count_keys(batch_df))
        scored_df = join_labels_to_rows(
            batch_df, predictions_df, "category_name", values=MODEL_COLUMNS
        )
        self.output.write(scored_df, batch_id)

    def result(self) -> DataFrame:
        return self.output.read()
