"""Fetch answers from an external annotator and persist them to avoid paying twice for a name."""

from __future__ import annotations

import hashlib
import posixpath
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfsort.functions.labels import OTHER
from shelfsort.functions.numbers import month_start
from shelfsort.functions.sql import literal
from shelfsort.operators.annotation import (
    AnnotationRequest,
    build_prompts,
    assign_batches,
)
from shelfsort.operators.keys import KEY
from shelfsort.operators.replies import (
    MAX_ATTEMPTS,
    newest_answers,
    parse_answers,
    parse_replies,
    resolve_batch_status,
)
from shelfsort.session import materialize, materialize_with_metrics, new_scratch_path
from shelfsort.settings import DEFAULT_SETTINGS, Settings
from shelfsort.sources.batch_table import BatchTable
from shelfsort.sources.catalog import SCHEMAS
from shelfsort.sources.filesystem import Storage
from shelfsort.sources.journal import Journal, close_journal, read_journal
from shelfsort.taxonomy import Taxonomy

Annotator = Callable[[AnnotationRequest], str | None]

_REQUEST_SCHEMA = "batch_id bigint, category_names array<string>, prompt string, notes string, step bigint"
_CALL_SCHEMA = (
    "batch_id bigint, step bigint, attempt int, category_names array<string>, "
    "system_message string, prompt string, response string, error string, received_at timestamp_ntz"
)
_STORE_SCHEMA = (
    "category_key string, batch_id bigint, item_index int, received_at timestamp_ntz, "
    "llm_label string, llm_confidence double, llm_rationale string"
)


class AnnotationError(RuntimeError):
    """Raised when the annotator is unreachable or returns unusable replies in strict mode."""


class AnswerSource(Protocol):
    """Interface that supplies annotator answers to a run."""

    def answers(
        self, candidates: DataFrame, taxonomy: Taxonomy, settings: Settings, folder: str
    ) -> DataFrame:
        """Return at most one answer per key, writing logs and unusable replies to a new ``folder``."""


@dataclass(frozen=True)
class LoggedAnswers:
    """Answer source that replays existing request and reply logs."""

    requests: DataFrame
    replies: DataFrame
    strict: bool = False
    max_attempts: int = MAX_ATTEMPTS

    def answers(
        self, candidates: DataFrame, taxonomy: Taxonomy, settings: Settings, folder: str
    ) -> DataFrame:
        """Return the latest logged answer for every key, regardless of ``candidates``."""
        labels = (*taxonomy.labels, OTHER)
        return newest_answers(
            parse_answers(self.validate(folder), "received_at", labels=labels)
        )

    def validate(self, folder: str) -> DataFrame:
        """Return the status of each batch and quarantine unusable batches under ``folder``.

        In strict mode, raise :class:`AnnotationError` afterwards if any batch is invalid or failed.
        """
        status_df, metrics = materialize_with_metrics(
            resolve_batch_status(self.requests, self.replies, self.max_attempts),
            "count_if(status IN ('invalid', 'failed')) AS unusable",
        )
        unusable_df = status_df.where("status IN ('orphan', 'invalid', 'failed')")
        quarantined_df = unusable_df.selectExpr("batch_id", "status", "category_names")
        quarantine = open_reply_quarantine(status_df.sparkSession, folder)
        quarantine.replace(quarantined_df.join(self.replies.distinct(), "batch_id"))
        if self.strict and metrics["unusable"]:
            raise AnnotationError(
                f"{metrics['unusable']} batches have no usable reply; see {quarantine.folder}."
            )
        return status_df


@dataclass(frozen=True)
class LiveAnswers:
    """Answer source that calls ``annotator`` on the executors.

    Each task journals every reply before making its next call, so after a task, executor or
    application failure only in-flight calls are paid for again. Keep Spark's speculative execution
    disabled, or two attempts of a slow task may make the same call.

    Attributes:
        annotator: Callable that returns the reply text for a request. Must be picklable.
        concurrency: Maximum number of concurrent calls across the cluster.
        requests_per_minute: Cluster-wide rate limit, split evenly between tasks.
        pause_seconds: Linear retry backoff, multiplied by the number of attempts so far.
        batches_per_step: Number of batches between flushes from the journal to the tables.
        strict: Whether a batch without a usable reply fails the run.
        max_attempts: Maximum number of attempts for a batch whose replies cannot be parsed.
        stop_on_error: Whether a failed call aborts the run rather than only its own batch.
        store: Folder that caches answers across runs. Keys with a cached answer are not sent.
        journal: Whether to journal replies. Unnecessary when calls are free.
        wait: Sleep function used for retry backoff.
    """

    annotator: Annotator | None
    concurrency: int = 8
    requests_per_minute: float | None = None
    pause_seconds: float = 1.5
    batches_per_step: int = 10_000
    strict: bool = False
    max_attempts: int = MAX_ATTEMPTS
    stop_on_error: bool = True
    store: str | None = None
    journal: bool = True
    wait: Callable[[float], object] = time.sleep

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("The annotator needs at least one attempt per batch.")

    def answers(
        self, candidates: DataFrame, taxonomy: Taxonomy, settings: Settings, folder: str
    ) -> DataFrame:
        """Annotate the ``candidates`` that have no stored answer and return the usable answers."""
        reply_log = self._ledger(candidates.sparkSession, taxonomy, folder)
        if not (answer_store := reply_log.known):
            logged_answers = self.ask(candidates, taxonomy, folder, settings)
            return logged_answers.answers(candidates, taxonomy, settings, folder)
        reply_log.recover()
        unanswered_df = candidates.join(answer_store.read(), KEY, "left_anti")
        self.ask(unanswered_df, taxonomy, folder, settings).validate(folder)
        return answer_store.read()

    def ask(
        self,
        candidates: DataFrame,
        taxonomy: Taxonomy,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> LoggedAnswers:
        """Split ``candidates`` into batches and :meth:`send` them."""
        prompts_df = build_prompts(
            assign_batches(candidates, settings.llm_batch_size), taxonomy
        )
        return self.send(
            prompts_df.withColumnRenamed("batch_no", "batch_id"), taxonomy, folder
        )

    def send(
        self, batches: DataFrame, taxonomy: Taxonomy, folder: str
    ) -> LoggedAnswers:
        """Send each batch, retrying on unparseable replies, and log every call in ``folder``.

        ``batches`` must have ``batch_id``, ``category_names`` and ``prompt``; ``notes`` is optional.
        If ``folder`` already contains requests, the run resumes from those and skips answered ones.
        """
        request_log = open_request_log(batches.sparkSession, folder)
        reply_log = self._ledger(batches.sparkSession, taxonomy, folder)
        reply_log.recover()
        if not request_log.has(0):
            notes_expr = (
                "notes" if "notes" in batches.columns else "string(NULL) AS notes"
            )
            new_requests_df, metrics = materialize_with_metrics(
                batches.selectExpr("batch_id", "category_names", "prompt", notes_expr),
                "count(*) AS all",
            )
            n_steps = max(1, -(-metrics["all"] // self.batches_per_step))
            with_step_df = new_requests_df.selectExpr(
                "*", f"pmod(xxhash64(batch_id), {n_steps}) AS step"
            )
            request_log.write(with_step_df.orderBy("step", "batch_id"))
        (last_step,) = request_log.read().selectExpr("coalesce(max(step), -1)").first()
        if last_step >= 0 and self.annotator is None:
            raise ValueError("There are keys to annotate, but no annotator was given.")
        for step in range(last_step + 1):
            self._ask_until_readable(
                request_log.read(f"step = {step}"), step, reply_log
            )
        successful_calls_df = reply_log.calls.read("error IS NULL")
        replies_df = successful_calls_df.select(
            "batch_id", "attempt", "response", "received_at"
        )
        requests_df = request_log.read().select("batch_id", "category_names")
        return LoggedAnswers(requests_df, replies_df, self.strict, self.max_attempts)

    def call_log(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return every call logged in ``folder`` with its messages, ``outcome`` and retry delay."""
        outcome_expr = f"""CASE WHEN error IS NOT NULL THEN 'error' WHEN items IS NOT NULL THEN 'ok'
            WHEN readable THEN 'invalid' WHEN attempt < {self.max_attempts} THEN 'retry'
            ELSE 'failed' END AS outcome"""
        backoff_expr = (
            f"if(outcome = 'retry', attempt * {literal(float(self.pause_seconds))}, 0D)"
        )
        return parse_replies(_open_call_log(spark, folder).read()).selectExpr(
            "batch_id",
            "attempt",
            outcome_expr,
            f"{backoff_expr} AS pause_seconds",
            "system_message",
            "prompt",
        )

    def known_answers(
        self, spark: SparkSession, taxonomy: Taxonomy
    ) -> BatchTable | None:
        """Open the answer table in ``store``, or return None if no store is configured.

        The table is versioned because answers are valid only for the labels and definitions that
        the annotator was shown.
        """
        version = _hash_text(
            repr((taxonomy.labels, list(taxonomy.definitions.items())))
        )
        return (
            open_answer_store(spark, f"{self.store}/{version}") if self.store else None
        )

    def _ledger(
        self, spark: SparkSession, taxonomy: Taxonomy, folder: str
    ) -> _ReplyLog:
        answer_store = self.known_answers(spark, taxonomy)
        return _ReplyLog(
            _open_call_log(spark, folder), answer_store, (*taxonomy.labels, OTHER)
        )

    def _ask_until_readable(
        self, batches: DataFrame, step: int, reply_log: _ReplyLog
    ) -> None:
        for attempt in range(1, self.max_attempts + 1):
            replies_df = reply_log.calls.read_within([(step, step)], "error IS NULL")
            if attempt > 1:
                previous_df = parse_replies(
                    replies_df.where(f"attempt = {attempt - 1}")
                )
                batches = batches.join(
                    previous_df.where("NOT readable"), "batch_id", "left_semi"
                )
            completed_df = replies_df.where(f"attempt = {attempt}").selectExpr(
                "batch_id", "true AS is_made"
            )
            unresolved_df, metrics = materialize_with_metrics(
                batches.join(completed_df, "batch_id", "left"),
                "count(*) AS all",
                "count(is_made) AS made",
            )
            if not metrics["all"]:
                return
            batches = unresolved_df.drop("is_made")
            if metrics["made"] < metrics["all"]:
                self.wait(self.pause_seconds * (attempt - 1))
                pending_df = unresolved_df.where("is_made IS NULL")
                self._call(
                    pending_df.selectExpr(*batches.columns, f"{attempt} AS attempt"),
                    reply_log,
                )

    def _call(self, pending_df: DataFrame, reply_log: _ReplyLog) -> None:
        """Call the annotator once per batch, persisting all results before raising any error.

        Tasks return errors as rows because an exception would make Spark retry the task.
        """
        schema = to_arrow_schema(StructType.fromDDL(_CALL_SCHEMA))
        with reply_log.new_journal() as journal_path:
            annotate_partition = partial(
                self._call_each, journal_path if self.journal else None, schema
            )
            calls_df = pending_df.repartition(self.concurrency, "batch_id").mapInArrow(
                annotate_partition, _CALL_SCHEMA
            )
            results_df, metrics = materialize_with_metrics(
                calls_df, "max(error) AS error"
            )
            reply_log.enter(results_df, journal_path)
        if metrics["error"] and self.stop_on_error:
            raise AnnotationError(f"Calling the annotator failed: {metrics['error']}")

    def _call_each(
        self,
        journal_path: str | None,
        schema: pa.Schema,
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Send one partition's requests, reusing replies journaled by earlier task attempts."""
        journal = journal_path and Journal(journal_path)
        rate_limit = self.requests_per_minute
        min_interval = 60 * self.concurrency / rate_limit if rate_limit else 0
        next_call_time = 0.0
        for row in chain.from_iterable(batch.to_pylist() for batch in record_batches):
            step = row.pop("step")
            request = AnnotationRequest(**row)
            if not (call_record := journal and journal.read(request.batch_id)):
                if journal and journal.is_closed:
                    raise AnnotationError(
                        "This run has been given up, or another has taken over."
                    )
                next_call_time = time.monotonic() + min_interval
                call_record = vars(request) | self._outcome(request) | {"step": step}
                if journal and "error" not in call_record:
                    journal.write(request.batch_id, call_record)
            timestamp_field = {
                "received_at": datetime.fromisoformat(call_record["received_at"])
            }
            yield pa.RecordBatch.from_pylist([call_record | timestamp_field], schema)
            if "error" in call_record and self.stop_on_error:
                return
            time.sleep(max(0.0, next_call_time - time.monotonic()))

    def _outcome(self, request: AnnotationRequest) -> dict[str, str | None]:
        try:
            result = {"response": self.annotator(request)}
        except Exception as error:
            result = {"error": f"{type(error).__name__}: {error}"}
        return result | {
            "received_at": datetime.now(UTC).replace(tzinfo=None).isoformat()
        }


class _ReplyLog:
    """Writes replies to the run's call log (``calls``) and the optional answer store (``known``).

    If there is an answer store, journals are kept in its folder so that a later run can recover
    them regardless of its own folder. Each write is tagged with its source journal, which makes
    writes idempotent.
    """

    def __init__(
        self,
        call_log: BatchTable,
        answer_store: BatchTable | None,
        labels: tuple[str, ...],
    ):
        self.calls = call_log
        self.known = answer_store
        self._labels = labels
        self._storage = Storage(call_log.spark)
        self._journals = self._storage.qualify(
            f"{(answer_store or call_log).folder}/journals"
        )
        self._run = _hash_text(self._storage.qualify(call_log.folder))

    @contextmanager
    def new_journal(self) -> Iterator[str]:
        """Yield a new journal folder, which is deleted on success and closed but kept on failure."""
        with self._storage.work_folder(
            self._journals, self._run, keep_on="failure"
        ) as journal_path:
            try:
                yield journal_path
            except BaseException:
                close_journal(self.calls.spark, journal_path)
                raise

    def enter(self, results_df: DataFrame, journal_path: str) -> None:
        """Write a journal's call results to each table that does not already contain them."""
        for table in self._lacking(journal_name := posixpath.basename(journal_path)):
            table.write(
                results_df if table is self.calls else self._answers(results_df),
                tags=[journal_name],
            )

    def recover(self) -> None:
        """Replay uncommitted journals left behind by failed runs."""
        if self._storage.is_folder(self._journals):
            for journal_name in filter(
                self._lacking, self._storage.sizes_in(self._journals)
            ):
                close_journal(
                    self.calls.spark, journal_path := f"{self._journals}/{journal_name}"
                )
                entries_df = read_journal(self.calls.spark, journal_path, _CALL_SCHEMA)
                self.enter(materialize(entries_df.hint("rebalance")), journal_path)

    def _answers(self, results_df: DataFrame) -> DataFrame:
        return parse_answers(
            parse_replies(results_df), "received_at", labels=self._labels
        )

    def _lacking(self, journal_name: str) -> list[BatchTable]:
        tables = [
            self.known,
            self.calls if journal_name.startswith(self._run) else None,
        ]
        return [table for table in tables if table and journal_name not in table.tags()]


def _open_call_log(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, f"{folder}/calls", _CALL_SCHEMA, indexed_by="step")


def _hash_text(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def open_request_log(spark: SparkSession, folder: str) -> BatchTable:
    """Open the table of a run's request batches, with their category names and prompts."""
    return BatchTable(spark, f"{folder}/requests", _REQUEST_SCHEMA)


def open_reply_quarantine(spark: SparkSession, folder: str) -> BatchTable:
    """Open the table of a run's orphan, invalid and failed batches, with one row per reply."""
    schema = (
        f"status string, category_names array<string>, {SCHEMAS['annotation_replies']}"
    )
    return BatchTable(spark, f"{folder}/quarantine", schema)


def open_answer_store(spark: SparkSession, folder: str) -> BatchTable:
    """Open the table of the latest answer per key. Loads are idempotent and order-independent."""
    return BatchTable(spark, folder, _STORE_SCHEMA, merge=newest_answers)


def upsert_answers_by_month(store: BatchTable, answers: DataFrame) -> None:
    """Upsert ``answers`` into ``store``, with one load per ``sent_at`` month.

    Answers are parsed once and staged in monthly partitions, so each load reads only its own files.
    """
    staging_path = new_scratch_path(store.spark, "answers")
    monthly_df = answers.selectExpr(
        "* EXCEPT (sent_at)", f"{month_start('sent_at')} AS month"
    )
    monthly_df.write.partitionBy("month").parquet(staging_path)
    for name in sorted(Storage(store.spark).sizes_in(staging_path)):
        if name.startswith("month="):
            store.write(
                store.spark.read.schema(store.schema).parquet(f"{staging_path}/{name}")
            )
    store.compact()
