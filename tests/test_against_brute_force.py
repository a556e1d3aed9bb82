"""Compare deterministic jobs that SQL cannot express with brute-force results on edge-case rows."""

import pytest

from shelfsort.queries import (
    decisions,
    evaluation,
    prototypes,
    rules,
    uploads,
)
from shelfsort.tuning import BROADCAST_BYTES, WORDWISE_CHARS
from tests.helpers import assert_rows_equal, run_jobs

JOBS_WITH_LARGE_PLANS = [
    decisions.classify_table_without_model,
    decisions.dictionary_change_impact,
    decisions.review_queue,
    prototypes.gram_idf,
    prototypes.prototype_similarity,
    prototypes.prototype_classify_frozen_idf,
    prototypes.prototype_refinement,
    prototypes.tfidf_vectors,
    uploads.classify_csv_uploads,
]


@pytest.fixture(scope="module")
def results_of_large_plans(spark, odd_tables):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.name, 1000)
    session.conf.set(WORDWISE_CHARS.name, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return run_jobs(session, odd_tables, JOBS_WITH_LARGE_PLANS)


@pytest.mark.parametrize("job", JOBS_WITH_LARGE_PLANS, ids=lambda job: job.__name__)
def test_large_input_plans_match_brute_force(results_of_large_plans, expected, job):
    assert_rows_equal(results_of_large_plans[job], getattr(expected, job.__name__)())
