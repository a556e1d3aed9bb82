"""Size thresholds that control operator execution plans, each configurable in the Spark conf."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Size:
    """An integer Spark configuration option with a default value."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum size of a single table broadcast.
BROADCAST_BYTES = Size("spark.shelfsort.broadcastBytes", 64 << 20)

# Maximum broadcast size for a long-tail table, where most keys are looked up only once or twice.
LONG_TAIL_BROADCAST_BYTES = Size("spark.shelfsort.longTailBroadcastBytes", 4 << 20)

# Character count above which keys are scored via their distinct words.
WORDWISE_CHARS = Size("spark.shelfsort.wordwiseChars", 3_000_000)

# Maximum keyword dictionary entries to collect to the driver. Larger dictionaries stay DataFrames.
LISTED_KEYWORDS = Size("spark.shelfsort.listedKeywords", 10_000)

# Labels per n-gram that a key is scored against up front. The remaining labels are scored only if
# they could still rank first.
HEAD_LABELS = Size("spark.shelfsort.headLabels", 32)

# Maximum lines a quoted field may span before it is rejected as an unterminated quote.
RECORD_LINES = Size("spark.shelfsort.recordLines", 1_000_000)

# File count above which the start of each file is read on the executors instead of the driver.
DRIVER_FILES = Size("spark.shelfsort.driverFiles", 256)

# Maximum input files per streaming micro-batch.
FILES_PER_BATCH = Size("spark.shelfsort.filesPerBatch", 1000)

# Maximum characters of seed text for a group's model to be fitted within a single task.
TASK_MODEL_CHARS = Size("spark.shelfsort.taskModelChars", 1_000_000)

# Driver-side training collects gradients on every iteration, so it is used only if each model's
# coefficient count is within the first limit and the combined gradient size across all fits and
# tasks is within the second.
DRIVER_MODEL_COEFFICIENTS = Size("spark.shelfsort.driverModelCoefficients", 1 << 18)
DRIVER_COEFFICIENTS = Size("spark.shelfsort.driverCoefficients", 5 << 18)

# Maximum coefficients fitted at a time on the driver or per executor core, at about 200 bytes
# each. On the executors, a model is partitioned into blocks of SLAB_COEFFICIENTS.
BATCH_COEFFICIENTS = Size("spark.shelfsort.batchCoefficients", 4 << 20)
SLAB_COEFFICIENTS = Size("spark.shelfsort.slabCoefficients", 1 << 19)

# Maximum labelled keys per model. Larger training sets are reduced to a seeded, stratified sample.
MAX_FIT_KEYS = Size("spark.shelfsort.maxFitKeys", 1_000_000)
