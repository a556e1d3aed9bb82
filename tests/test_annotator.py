"""Tests for annotation prompts, calls, retries, rate limits and quarantine, using mock replies."""

import json
import os
import time
from email.message import Message
from urllib.error import HTTPError

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shelfsort import (
    GROCERY,
    AnnotationError,
    HostedAnnotator,
    LiveAnswers,
    LoggedAnswers,
    Settings,
    run_classification,
)
from shelfsort.operators.annotation import AnnotationRequest
from shelfsort.plans.annotate import open_reply_quarantine
from shelfsort.queries.annotation import annotation_prompts, annotation_replay
from shelfsort.sources.hosted_annotator import API_KEY_VARIABLE
from tests import brute_force as brute
from tests.helpers import assert_rows_equal, create_keys_df
from tests.made_up import DEFINITIONS

SINGLE_ITEM_BATCH_SETTINGS = Settings(llm_batch_size=1)
REQUEST = AnnotationRequest(0, 1, ["Kite"], "1. Kite")


def make_scripted_annotator(log_path, replies):
    """Return an annotator that logs each call and replies from a script indexed by batch and attempt.

    A scripted reply of None raises ConnectionError.
    """

    def annotator(request):
        with open(log_path, "a") as file:
            file.write(f"{request.batch_id} {request.attempt} {time.time()}\n")
        reply = replies[request.batch_id][request.attempt - 1]
        if reply is None:
            raise ConnectionError("no route")
        return reply.replace("good", '{"items": [{"index": 1, "label": "food"}]}')

    return annotator


def read_call_log(log_path):
    lines = (line.split() for line in log_path.read_text().splitlines())
    return sorted(
        (int(batch), int(attempt), float(timestamp))
        for batch, attempt, timestamp in lines
    )


def test_prompts_contain_definitions_and_numbered_names(spark, odd_tables, expected):
    weak_keys = sorted(
        key for key, (rule, _) in expected.votes.items() if brute.is_weak(rule)
    )
    prompts = annotation_prompts(spark, odd_tables).collect()
    assert sum(row.n_names for row in prompts) == len(weak_keys)
    for row in prompts:
        names = weak_keys[30 * row.batch_no :][:30]
        assert row.names_text == "\n".join(
            f"{i}. {name}" for i, name in enumerate(names, 1)
        )
        assert row.definitions_text == "\n".join(
            f"- {k}: {v}" for k, v in DEFINITIONS.items()
        )
    (preamble,) = {row.prompt.removesuffix(row.names_text) for row in prompts}
    expected_fragments = [
        prompts[0].definitions_text,
        "JSON",
        "items",
        "index",
        "confidence",
        "rationale",
    ]
    assert all(text in preamble for text in expected_fragments)


def test_retries_only_unparseable_replies_with_backoff(spark, tmp_path):
    script = [["good"], ["busy", "good"], ["{}"], ["busy"] * 3]
    source = LiveAnswers(
        make_scripted_annotator(tmp_path / "log", script),
        pause_seconds=0.5,
        batches_per_step=3,
    )
    answers_df = source.answers(
        create_keys_df(spark, "abcd"),
        GROCERY,
        SINGLE_ITEM_BATCH_SETTINGS,
        f"{tmp_path}/run",
    )
    assert_rows_equal(
        answers_df.select("category_key", "llm_label"), [("a", "Food"), ("b", "Food")]
    )
    calls = read_call_log(tmp_path / "log")
    assert [call[:2] for call in calls] == [
        (0, 1),
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 1),
        (3, 2),
        (3, 3),
    ]
    assert calls[-1][2] - calls[-2][2] >= 1.0
    quarantine_df = (
        open_reply_quarantine(spark, f"{tmp_path}/run")
        .read()
        .select("status", "response")
    )
    assert_rows_equal(quarantine_df, [("invalid", "{}"), *[("failed", "busy")] * 3])


def test_call_error_aborts_run_and_restart_skips_completed_batches(spark, tmp_path):
    def annotate(script):
        source = LiveAnswers(
            make_scripted_annotator(tmp_path / "log", script), concurrency=1
        )
        return source.answers(
            create_keys_df(spark, "abc"),
            GROCERY,
            SINGLE_ITEM_BATCH_SETTINGS,
            f"{tmp_path}/run",
        )

    with pytest.raises(AnnotationError, match="ConnectionError: no route"):
        annotate([["good"], [None], ["good"]])
    assert annotate([["good"]] * 3).count() == 3
    assert [call[:2] for call in read_call_log(tmp_path / "log")] == [
        (0, 1),
        (1, 1),
        (1, 1),
        (2, 1),
    ]


def test_rerun_sends_only_unanswered_keys(spark, tmp_path):
    def run(names, failing_call):
        """Run the classification and return the answered names with the run summary or error."""
        (tmp_path / "in.csv").write_text("\n".join(["name", *names]))
        (log_path := tmp_path / "log").write_text("")

        def annotator(request):
            if len(log_path.read_text().split()) == failing_call:
                raise ConnectionError("no route")
            log_path.write_text(f"{log_path.read_text()} {request.category_names[0]}")
            return '{"items": [{"index": 1, "label": "food", "confidence": 0.9}]}'

        source = LiveAnswers(annotator, concurrency=1)
        options = {
            "artifacts_dir": f"{tmp_path}/records",
            "config": SINGLE_ITEM_BATCH_SETTINGS,
            "answers": source,
        }
        try:
            outcome = run_classification(spark, f"{tmp_path}/in.csv", **options)
        except AnnotationError as error:
            outcome = error
        return log_path.read_text().split(), outcome

    names = [f"Kite{number}" for number in range(9)]
    first_run_names, error = run(names[:8], failing_call=5)
    assert len(first_run_names) == 5 and isinstance(error, AnnotationError)
    rerun_names, summary = run(names, failing_call=None)
    assert sorted(first_run_names + rerun_names) == names and summary.source_counts == {
        "llm": 9
    }


def test_max_attempts_is_configurable(spark, tmp_path):
    script = [["busy"] * 3 + ["good"], ["busy"] * 4]
    annotator = make_scripted_annotator(tmp_path / "log", script)
    delays = []
    source = LiveAnswers(annotator, max_attempts=4, wait=delays.append)
    answers_df = source.answers(
        create_keys_df(spark, "ab"),
        GROCERY,
        SINGLE_ITEM_BATCH_SETTINGS,
        f"{tmp_path}/run",
    )
    assert_rows_equal(answers_df.select("category_key"), ["a"])
    assert delays == [0, 1.5, 3, 4.5]


def test_replay_logs_every_call_with_its_messages(spark, odd_tables, expected):
    log_df = annotation_replay(spark, odd_tables).checkpoint()
    expected_rows = list(expected.annotation_replay())
    assert {row[3] for row in expected_rows} == {
        "ok",
        "invalid",
        "retry",
        "failed",
        "error",
    }
    assert_rows_equal(log_df.drop("system_message", "prompt"), expected_rows)
    names_by_batch = dict(
        request[:2] for request in expected.table("annotation_requests")
    )
    for row in log_df.collect():
        names = (
            "nan" if name is None else name for name in names_by_batch[row.batch_id]
        )
        lines = (f"{i}. {name}" for i, name in enumerate(names, 1))
        assert (
            row.prompt.endswith("\n" + "\n".join(lines))
            and "JSON" in row.system_message
        )


def test_rate_limit_is_enforced_across_tasks(spark, tmp_path):
    annotator = make_scripted_annotator(tmp_path / "log", [["good"]] * 8)
    source = LiveAnswers(annotator, concurrency=2, requests_per_minute=240)
    source.ask(
        create_keys_df(spark, "abcdefgh"),
        GROCERY,
        f"{tmp_path}/run",
        SINGLE_ITEM_BATCH_SETTINGS,
    )
    timestamps = sorted(call[2] for call in read_call_log(tmp_path / "log"))
    assert all(
        later - earlier >= 0.45 for earlier, later in zip(timestamps, timestamps[2:])
    )


def test_annotator_is_required_only_when_candidates_exist(spark, tmp_path):
    source = LiveAnswers(None)
    assert source.answers(
        create_keys_df(spark, []), GROCERY, SINGLE_ITEM_BATCH_SETTINGS, f"{tmp_path}/a"
    ).isEmpty()
    with pytest.raises(ValueError, match="no annotator"):
        source.ask(create_keys_df(spark, ["Kite"]), GROCERY, f"{tmp_path}/b")


def test_strict_mode_fails_after_writing_quarantine(spark, catalog, expected, tmp_path):
    log_dfs = [
        catalog.table("annotation_requests"),
        catalog.table("annotation_replies"),
    ]
    with pytest.raises(AnnotationError, match="no usable reply"):
        LoggedAnswers(*log_dfs, strict=True).validate(str(tmp_path))
    statuses = expected.annotation_reply_status()
    expected_rows = [row[:2] for row in statuses if row[1] not in ("ok", "pending")]
    quarantine_df = open_reply_quarantine(spark, str(tmp_path)).read()
    assert_rows_equal(
        quarantine_df.select("batch_id", "status").distinct(), expected_rows
    )


def test_hosted_annotator_retries_on_429_and_propagates_other_errors(monkeypatch):
    delays = []
    sent_requests = []
    statuses = [429, 429, 200, 500]
    monkeypatch.setattr(time, "sleep", delays.append)
    # Dummy API key, used only in this test.
    monkeypatch.setenv(API_KEY_VARIABLE, "made-up-key")

    def transport(request):
        sent_requests.append(request)
        headers = Message()
        headers["Retry-After"] = "7" if len(sent_requests) == 1 else "soon"
        if (status := statuses.pop(0)) != 200:
            raise HTTPError(request.full_url, status, "refused", headers, None)
        return b'{"choices": [{"message": {"content": "{}"}}]}'

    annotator = HostedAnnotator(
        "small", "https://annotator.invalid/chat", transport=transport
    )
    assert annotator(REQUEST) == "{}"
    assert sent_requests[-1].get_header("Authorization") == "Bearer made-up-key"
    system_message, user_message = json.loads(sent_requests[-1].data)["messages"]
    assert system_message["role"] == "system" and "JSON" in system_message["content"]
    assert user_message == {"role": "user", "content": "1. Kite"}
    with pytest.raises(HTTPError):
        annotator(REQUEST)
    assert delays == [7, 2]


def test_hosted_annotator_requires_api_key(monkeypatch):
    monkeypatch.delenv(API_KEY_VARIABLE, raising=False)
    with pytest.raises(ValueError, match="needs an API key"):
        HostedAnnotator("small", "https://annotator.invalid/chat")(REQUEST)


def make_crashing_annotator(log_path, fatal_call):
    """Return an annotator that logs each requested name and kills its process on call `fatal_call`."""

    def annotator(request):
        with open(log_path, "a") as file:
            file.write(f"{request.category_names[0]}\n")
        if len(log_path.read_text().split()) == fatal_call:
            os._exit(1)
        return '{"items": [{"index": 1, "label": "food"}]}'

    return annotator


@pytest.mark.parametrize("store", [None, "store"])
def test_worker_crash_repeats_only_in_flight_call(spark, tmp_path, store):
    annotator = make_crashing_annotator(log_path := tmp_path / "log", fatal_call=5)
    source = LiveAnswers(
        annotator, concurrency=1, store=store and f"{tmp_path}/{store}"
    )
    answers_df = source.answers(
        create_keys_df(spark, "abcdefgh"),
        GROCERY,
        SINGLE_ITEM_BATCH_SETTINGS,
        f"{tmp_path}/run",
    )
    assert_rows_equal(answers_df.select("category_key"), "abcdefgh")
    requested_names = log_path.read_text().split()
    assert len(requested_names) == 9 and requested_names[4] == requested_names[5]
    assert not list(tmp_path.rglob("journals/*"))


@pytest.mark.parametrize(
    "store, folder", [(None, "run"), ("store", "run"), ("store", "other")]
)
def test_crashed_job_resumes_from_journal(spark, tmp_path, store, folder):
    def annotate(annotator, folder):
        source = LiveAnswers(
            annotator, concurrency=1, store=store and f"{tmp_path}/{store} 1%"
        )
        keys_df = create_keys_df(spark, "abcde")
        return source.answers(
            keys_df, GROCERY, SINGLE_ITEM_BATCH_SETTINGS, f"{tmp_path}/{folder}"
        )

    healthy_annotator = make_crashing_annotator(
        log_path := tmp_path / "log", fatal_call=None
    )
    log_path.write_text("")
    with pytest.raises(Py4JJavaError, match="crashed"):
        annotate(
            lambda request: (
                healthy_annotator(request)
                if len(log_path.read_text()) < 6
                else os._exit(1)
            ),
            "run",
        )
    assert len(log_path.read_text().split()) == 3
    for _ in range(2):
        assert_rows_equal(
            annotate(healthy_annotator, folder).select("category_key"), "abcde"
        )
        assert sorted(log_path.read_text().split()) == list("abcde")


def test_workers_stop_when_journal_is_closed(spark, tmp_path):
    healthy_annotator = make_crashing_annotator(
        log_path := tmp_path / "log", fatal_call=None
    )

    def close_journals_and_annotate(request):
        for journal in tmp_path.rglob("journals/*"):
            (journal / "_closed").touch()
        return healthy_annotator(request)

    with pytest.raises(PySparkException, match="taken over"):
        source = LiveAnswers(close_journals_and_annotate, concurrency=1)
        source.ask(
            create_keys_df(spark, "abc"),
            GROCERY,
            f"{tmp_path}/run",
            SINGLE_ITEM_BATCH_SETTINGS,
        )
    assert len(log_path.read_text().split()) == 1
