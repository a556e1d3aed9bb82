"""Helpers for building small DataFrames and comparing results."""

import math
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from shelfsort.session import create_literal_df, materialize


class ConcurrentResults:
    """Run ``compute`` for each case concurrently, since query planning dominates small jobs.

    A case's exception is raised on lookup, so it fails only the test that uses that case.
    """

    def __init__(self, compute, cases):
        with ThreadPoolExecutor(6) as pool:
            self._results = {case: pool.submit(compute, case) for case in cases}

    def __getitem__(self, case):
        return self._results[case].result()


def run_jobs(spark, folder, jobs):
    """Run each built-in job on the tables in ``folder`` and materialize its result."""
    return ConcurrentResults(lambda job: materialize(job(spark, folder)), jobs)


@contextmanager
def traffic(spark):
    """Measure the shuffle write and task result bytes of the jobs run inside the context.

    The yielded counter's ``shuffled`` and ``to_driver`` entries are populated on exit.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        attempt = status_store.lastStageAttempt(stage_id)
        metrics.update(
            shuffled=attempt.shuffleWriteBytes(), to_driver=attempt.resultSize()
        )


def frame(spark, schema, rows):
    """Create a DataFrame from tuples in the column order of a flat DDL ``schema``."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_literal_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def create_keys_df(spark, keys):
    return frame(spark, "category_key string", ((key,) for key in keys))


def assert_rows_equal(result_df, expected):
    """Assert that rows match in any order, allowing for float error from summation order."""
    actual_rows = sorted(map(tuple, result_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert matches, f"got {actual_row!r}, expected {expected_row!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-12)
    return a == b
