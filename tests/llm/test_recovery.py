"""Operators produce the same results when tasks fail and are retried."""

import itertools
import os

import pytest
from pyspark import TaskContext

from shelfsort import llm
from tests.helpers import ConcurrentResults, assert_rows_equal

OPERATORS = {
    "passages": lambda docs: llm.remove_repeated_passages(docs, window=35),
    "scores": lambda docs: llm.KatzModel.fit(docs, order=3).score(docs),
    "groups": llm.similarity_groups,
    "main text": lambda docs: llm.extract_main_text(
        docs.selectExpr(
            "doc_id", "'a://' || lang AS url", "'<div>Menu</div><p>' || text AS html"
        )
    ),
    "infilling": llm.fill_in_middle,
    "collocations": lambda docs: llm.find_collocations(
        docs, min_count=5, max_words=2, shards=2
    ),
}


@pytest.fixture(scope="module")
def results(docs, tmp_path_factory):
    """Return baseline rows, checkpointed results with injected crashes, and the crash count."""
    crash_marker_dir = tmp_path_factory.mktemp("deaths")

    def crash_on_first_attempt():
        task_context = TaskContext.get()
        if (task_context.partitionId(), task_context.attemptNumber()) == (0, 0):
            (crash_marker_dir / str(task_context.stageId())).touch()
            os._exit(1)

    def crash_after_last_batch(batches):
        return itertools.chain(batches, iter(crash_on_first_attempt, None))

    input_df = docs.filter("row < 150").select("doc_id", "lang", "text")
    expected = ConcurrentResults(
        lambda name: OPERATORS[name](input_df).collect(), OPERATORS
    )
    with pytest.MonkeyPatch.context() as patch:
        for module in ("counting", "itemsets"):
            patch.setattr(
                f"shelfsort.llm.{module}.return_memory", crash_on_first_attempt
            )
        flaky_df = input_df.mapInArrow(crash_after_last_batch, input_df.schema)
        actual = ConcurrentResults(
            lambda name: OPERATORS[name](flaky_df).checkpoint(), OPERATORS
        )
    return expected, actual, len(list(crash_marker_dir.iterdir()))


@pytest.mark.parametrize("name", OPERATORS)
def test_results_unchanged_after_worker_crashes_in_multiple_stages(results, name):
    expected, actual, crash_count = results
    assert_rows_equal(actual[name], expected[name])
    assert expected[name] and crash_count > 2 * len(OPERATORS)
