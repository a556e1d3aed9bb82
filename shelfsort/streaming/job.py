"""Base class and helpers for checkpointed streaming jobs with exactly-once batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfsort.functions.numbers import month_start
from shelfsort.functions.sql import aggregate
from shelfsort.session import collect_bounded
from shelfsort.sources.batch_table import BatchTable

# Index expression for the tables that :func:`deduplicate_deliveries` reads.
RECEIVED_EPOCH_SECONDS = (
    "timestampdiff(SECOND, timestamp_ntz '1970-01-01', received_at)"
)

_MAX_MONTHS_PER_BATCH = 120_000


class StreamJob(ABC):
    """A streaming job that writes its micro-batches to tables in ``folder``.

    On restart, Spark replays the unfinished micro-batch with the same rows and batch ID, and each
    table skips IDs it has already committed. No job sets a watermark, so late rows are not dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if unset, with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.prepare(stream_df).writeStream.trigger(**trigger)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.foreachBatch(self.process).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Unselected columns are pruned from the read."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def table(
        self,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> BatchTable:
        """Return the table ``name`` stored under the job's folder."""
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, merge)


def deduplicate_deliveries(batch_df: DataFrame, history_table: BatchTable) -> DataFrame:
    """Return the distinct rows of ``batch_df`` whose ``row_id`` is not in ``history_table``.

    Duplicates can arrive at any time, so streaming state would have to retain every ID forever.
    They keep their original ``received_at``, so only IDs in this batch's time ranges are read.
    """
    distinct_df = batch_df.distinct()
    if not history_table.has(0):
        return distinct_df
    monthly_ranges_df = aggregate(
        batch_df,
        [month_start("received_at")],
        "string(min(received_at)) AS first",
        "string(max(received_at)) AS last",
        f"struct(min({RECEIVED_EPOCH_SECONDS}), max({RECEIVED_EPOCH_SECONDS})) AS seconds",
    )
    periods = collect_bounded(
        monthly_ranges_df, _MAX_MONTHS_PER_BATCH, "months in a batch"
    )
    range_filter = " OR ".join(
        f"received_at BETWEEN timestamp_ntz '{period.first}' AND timestamp_ntz '{period.last}'"
        for period in periods
    )
    existing_df = history_table.read_within(
        [period.seconds for period in periods], range_filter
    )
    return distinct_df.join(existing_df, "row_id", "left_anti")
