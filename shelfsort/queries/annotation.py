"""Jobs for the external annotator: request batching, reply processing and cost estimation."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shelfsort.operators.annotation import (
    ANSWER_COLUMNS,
    attach_answers,
    estimate_cost_by_trigger,
    build_prompts,
    is_candidate,
    assign_batches,
    with_times_sent,
)
from shelfsort.operators.keys import KEY
from shelfsort.operators.replies import (
    get_latest_logged_answers,
    get_outcomes_by_name,
    parse_answers,
    resolve_batch_status,
)
from shelfsort.plans.annotate import (
    LiveAnswers,
    LoggedAnswers,
    open_answer_store,
    upsert_answers_by_month,
    open_request_log,
)
from shelfsort.plans.replay import replay
from shelfsort.queries.rules import compute_rule_votes
from shelfsort.session import materialize, new_scratch_path, run_concurrently
from shelfsort.settings import DEFAULT_SETTINGS
from shelfsort.sources.batch_table import BatchTable
from shelfsort.sources.catalog import Catalog
from shelfsort.sources.files import write_and_reload

TRIGGER_THRESHOLDS = (0.5, 0.62, 0.7, 0.8, 0.9, 1.0)


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annotation candidates: keys that the rules cannot label confidently."""
    return compute_rule_votes(spark, data_dir).filter(is_candidate()).selectExpr(KEY)


def get_latest_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest answer for each key, read directly from the logs."""
    return get_latest_logged_answers(*_read_annotation_logs(spark, data_dir))


def annotate_candidates(
    spark: SparkSession, data_dir: str, source: LiveAnswers
) -> DataFrame:
    """Send all candidate keys to the given annotator and return the outcome for each key."""
    folder = new_scratch_path(spark, "annotation")
    logs = source.ask(
        candidate_keys(spark, data_dir), Catalog(spark, data_dir).taxonomy(), folder
    )
    return get_outcomes_by_name(logs.validate(folder)).selectExpr(
        KEY, "batch_id AS batch_no", "n_attempts AS attempts", "status", *ANSWER_COLUMNS
    )


def load_logged_answers(spark: SparkSession, data_dir: str, store: BatchTable) -> None:
    """Upsert all logged answers into ``store``, month by month."""
    batches = resolve_batch_status(*_read_annotation_logs(spark, data_dir))
    upsert_answers_by_month(store, parse_answers(batches, "received_at", "sent_at"))


def process_backlog(
    spark: SparkSession, data_dir: str, source: LiveAnswers, folder: str
) -> DataFrame:
    """Annotate candidates missing from the source's store and return all candidates with answers.

    Safe to rerun after a crash. Reusing ``folder`` keeps batch numbers stable, and ``batch_no`` is
    null only for keys that already had an answer.
    """
    candidates = materialize(candidate_keys(spark, data_dir))
    taxonomy = Catalog(spark, data_dir).taxonomy()
    answers = source.answers(candidates, taxonomy, DEFAULT_SETTINGS, folder)
    requests = open_request_log(spark, folder).read()
    batches = requests.selectExpr(
        f"explode(category_names) AS {KEY}", "batch_id AS batch_no"
    )
    joined_df = candidates.join(batches, KEY, "left").join(answers, KEY, "left")
    return joined_df.select(KEY, "batch_no", *ANSWER_COLUMNS)


def annotation_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign candidate keys to numbered annotation batches in key order."""
    return assign_batches(candidate_keys(spark, data_dir))


def annotation_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt for each batch and write it together with the batch's ordered keys."""
    taxonomy = Catalog(spark, data_dir).taxonomy()
    prompts = build_prompts(annotation_batches(spark, data_dir), taxonomy)
    return write_and_reload(prompts, new_scratch_path(spark, "prompts")).drop(
        "category_names"
    )


def annotation_reply_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged batch's status and the attempt used, quarantining invalid batches."""
    status_df = LoggedAnswers(*_read_annotation_logs(spark, data_dir)).validate(
        new_scratch_path(spark, "replies")
    )
    return status_df.selectExpr(
        "batch_id",
        "status",
        "n_attempts",
        "used_attempt",
        "array_size(items) AS n_items",
    )


def annotation_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid replies into one normalized answer for each category name they cover."""
    return parse_answers(
        resolve_batch_status(*_read_annotation_logs(spark, data_dir)), "received_at"
    )


def annotation_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logs into a new store month by month and return the latest answer per key."""
    store = open_answer_store(spark, new_scratch_path(spark, "answer-store"))
    load_logged_answers(spark, data_dir, store)
    return store.read().drop("item_index")


def annotation_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all keys, joining stored answers only to this run's annotation candidates."""
    votes = attach_answers(
        compute_rule_votes(spark, data_dir), get_latest_answers(spark, data_dir)
    )
    return votes.selectExpr(KEY, "is_candidate", *ANSWER_COLUMNS)


def annotation_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new request batches for the candidate keys that still have no answer."""
    requests, _ = _read_annotation_logs(spark, data_dir)
    unanswered_df = candidate_keys(spark, data_dir).join(
        get_latest_answers(spark, data_dir), KEY, "anti"
    )
    batches = assign_batches(with_times_sent(unanswered_df, requests))
    pending_df = batches.selectExpr(KEY, "batch_no", "item_index", "times_sent")
    return write_and_reload(pending_df, new_scratch_path(spark, "outstanding"))


def annotation_budget_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the request count and affected rows for each trigger confidence threshold."""
    return estimate_cost_by_trigger(
        compute_rule_votes(spark, data_dir),
        get_latest_answers(spark, data_dir),
        TRIGGER_THRESHOLDS,
    )


def annotation_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded traffic with at most one, three and five attempts, and return all calls."""
    taxonomy = Catalog(spark, data_dir).taxonomy()
    replay_jobs = (
        partial(
            replay,
            *_read_annotation_logs(spark, data_dir),
            taxonomy,
            new_scratch_path(spark, "replay"),
            **options,
        )
        for options in ({"max_attempts": 1}, {}, {"max_attempts": 5})
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, replay_jobs))


def _read_annotation_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    catalog = Catalog(spark, data_dir)
    return catalog.table("annotation_requests"), catalog.table("annotation_replies")
