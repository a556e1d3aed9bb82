"""Replay recorded annotator traffic offline to evaluate different retry limits."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from shelfsort.functions.sql import aggregate
from shelfsort.operators.annotation import AnnotationRequest, with_prompt
from shelfsort.operators.replies import MAX_ATTEMPTS
from shelfsort.plans.annotate import LiveAnswers
from shelfsort.taxonomy import Taxonomy


def replay(
    requests: DataFrame,
    replies: DataFrame,
    taxonomy: Taxonomy,
    folder: str,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Replay non-empty batches through the live annotation job and return the log in ``folder``.

    A batch's k-th call returns the reply recorded for attempt k, or raises if there is none.
    Replies are joined to their batch, so no task has to hold the full recording. Backoff delays
    are logged but skipped.
    """
    replies_expr = "to_json(collect_set((attempt, response))) AS notes"
    replies_by_batch = aggregate(replies, ["batch_id"], replies_expr)
    batches = requests.filter("size(category_names) > 0").join(
        replies_by_batch, "batch_id", "left"
    )
    source = LiveAnswers(
        _raise_on_missing_reply,
        concurrency=requests.sparkSession.sparkContext.defaultParallelism,
        batches_per_step=10_000_000,
        max_attempts=max_attempts,
        stop_on_error=False,
        journal=False,
        wait=lambda seconds: None,
    )
    source.send(with_prompt(batches, taxonomy), taxonomy, folder)
    call_log = source.call_log(requests.sparkSession, folder)
    return call_log.selectExpr(f"{max_attempts} AS max_attempts", "*")


def _raise_on_missing_reply(request: AnnotationRequest) -> str | None:
    for reply in json.loads(request.notes or "[]"):
        if reply["attempt"] == request.attempt:
            return reply.get("response")
    raise LookupError(
        f"Attempt {request.attempt} of batch {request.batch_id} was not recorded."
    )
