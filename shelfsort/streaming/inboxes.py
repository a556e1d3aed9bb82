"""Streaming ingestion jobs for external input: uploaded files and annotator replies."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfsort.functions.sql import aggregate, literal
from shelfsort.operators.annotation import ANSWER_COLUMNS
from shelfsort.operators.keys import KEY
from shelfsort.operators.replies import IS_VALID_ATTEMPT, parse_answers, parse_replies
from shelfsort.plans.uploads import RECEIPT_SCHEMA, RECORD_SCHEMA, classify_uploads
from shelfsort.session import materialize_with_metrics, run_concurrently
from shelfsort.settings import DEFAULT_SETTINGS, Settings
from shelfsort.sources.uploads import REJECTED_SCHEMA
from shelfsort.streaming.job import StreamJob
from shelfsort.taxonomy import Taxonomy


class UploadIngestionJob(StreamJob):
    """Classifies each CSV file on arrival and writes a receipt, whether accepted or rejected."""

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
        self.records = self.table("records", RECORD_SCHEMA)
        self.quarantine = self.table("quarantine", REJECTED_SCHEMA)
        self.receipts = self.table("receipts", RECEIPT_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            "file_id", "file_name", "category_column", "content"
        )

    def process(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        uploads = classify_uploads(batch_df, self.taxonomy, self.settings)
        outputs = [(self.records, uploads.records), (self.quarantine, uploads.rejected)]
        run_concurrently(
            self.spark,
            (partial(table.write, df, micro_batch_id) for table, df in outputs),
        )
        # Write receipts last, because a receipt guarantees that the file's records are readable.
        self.receipts.write(uploads.receipts, micro_batch_id)

    def result(self) -> DataFrame:
        return self.receipts.read()


class ReplyIngestionJob(StreamJob):
    """Maintains each annotation batch's valid answers, even when events arrive out of order.

    A stream-stream join would need a watermark to bound how long one side waits for the other.
    Instead, requests and replies are upserted into a table keyed by ``batch_id``, and the batches
    that changed are parsed again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.exchanges = self.table(
            "exchanges",
            "batch_id bigint, category_names array<string>, attempt int, items array<string>",
            merge=_merge_batch_events,
        )
        self.answers = self.table(
            "answers",
            "batch_id bigint, version bigint, answers array<struct<item_index int,"
            " category_key string, llm_label string, llm_confidence double, llm_rationale string>>",
            merge=_get_latest_answers,
        )
        self.quarantine = self.table(
            "quarantine",
            "batch_id bigint, attempt int, response string",
            merge=DataFrame.distinct,
        )

    @staticmethod
    def combine(requests_df: DataFrame, replies_df: DataFrame) -> DataFrame:
        """Union the request and reply streams into this job's input stream."""
        return requests_df.unionByName(replies_df, allowMissingColumns=True)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_replies(
            stream_df.selectExpr("batch_id", "category_names", "attempt", "response")
        )

    def process(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        events_df, id_bounds = materialize_with_metrics(
            batch_df, "min(batch_id) AS lowest", "max(batch_id) AS highest"
        )
        malformed_df = events_df.filter("attempt IS NOT NULL AND NOT readable")
        self.quarantine.write(
            malformed_df.selectExpr("batch_id", "attempt", "response"), micro_batch_id
        )

        updates_df = events_df.filter(
            f"category_names IS NOT NULL OR (readable AND {IS_VALID_ATTEMPT})"
        )
        self.exchanges.write(updates_df.drop("response", "readable"), micro_batch_id)
        id_range_filter = f"batch_id BETWEEN {literal(id_bounds['lowest'])} AND {literal(id_bounds['highest'])}"
        updated_ids_df = updates_df.selectExpr("batch_id").distinct()
        parsed_df = parse_answers(
            self.exchanges.read(id_range_filter).join(updated_ids_df, "batch_id")
        )
        # Write a row for every updated batch, even with no answers, to retract its earlier answers.
        answer_fields = ", ".join(["item_index", KEY, *ANSWER_COLUMNS])
        batch_answers_df = aggregate(
            parsed_df.unionByName(updated_ids_df, allowMissingColumns=True),
            ["batch_id"],
            f"{micro_batch_id}L AS version",
            f"collect_list(if(item_index IS NULL, NULL, struct({answer_fields}))) AS answers",
        )
        self.answers.write(batch_answers_df, micro_batch_id)

    def result(self) -> DataFrame:
        return self.answers.read().selectExpr("batch_id", "inline(answers)")


def _merge_batch_events(events: DataFrame) -> DataFrame:
    return aggregate(
        events,
        ["batch_id"],
        "max(category_names) AS category_names",
        "min_by(items, attempt) AS items",
        "min(attempt) AS attempt",
    )


def _get_latest_answers(answers: DataFrame) -> DataFrame:
    latest_exprs = ("max_by(answers, version) AS answers", "max(version) AS version")
    return aggregate(answers, ["batch_id"], *latest_exprs)
