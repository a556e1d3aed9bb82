"""Compare jobs that SQL can express with DuckDB results on the edge-case and sample tables."""

import duckdb
import pytest

from shelfsort.queries import (
    annotation,
    annotation_sql,
    evaluation,
    evaluation_sql,
    inputs,
    inputs_sql,
    rules,
    rules_sql,
    streams,
    streams_sql,
)
from shelfsort.sources.catalog import SCHEMAS
from tests.helpers import assert_rows_equal, run_jobs

REFERENCE_SQL = {
    inputs.unique_keys: inputs_sql.UNIQUE_KEYS_SQL,
    inputs.input_quality_report: inputs_sql.INPUT_QUALITY_SQL,
    rules.rule_normalize: rules_sql.NORMAL_TEXT_SQL,
    rules.rule_exclusions: rules_sql.EXCLUSIONS_SQL,
    rules.rule_keyword_hits: rules_sql.KEYWORD_HITS_SQL,
    rules.rule_scores: rules_sql.RULE_SCORES_SQL,
    rules.rule_classify: rules_sql.RULE_VOTES_SQL,
    rules.rule_classify_large_dictionary: rules_sql.LARGE_DICTIONARY_VOTES_SQL,
    rules.keyword_report: rules_sql.KEYWORD_REPORT_SQL,
    rules.keyword_suggestions: rules_sql.KEYWORD_SUGGESTIONS_SQL,
    annotation.annotation_batches: annotation_sql.ANNOTATION_BATCHES_SQL,
    evaluation.evaluate_label_column: evaluation_sql.CLAIMED_LABEL_SCORES_SQL,
    evaluation.eval_per_label: evaluation_sql.PER_LABEL_SCORES_SQL,
    evaluation.accuracy_gate_by_retailer: evaluation_sql.ACCURACY_GATE_SQL,
    evaluation.truth_by_key: evaluation_sql.TRUTH_BY_KEY_SQL,
    streams.stream_key_registry: streams_sql.KEY_REGISTRY_SQL,
    streams.stream_daily_label_counts: streams_sql.DAILY_LABEL_COUNTS_SQL,
    streams.stream_accuracy_monitor: streams_sql.MONTHLY_ACCURACY_SQL,
}


@pytest.fixture(scope="module", params=["odd_tables", "sample_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_jobs(spark, folder, REFERENCE_SQL)


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(folder, results, job):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = conn.sql(REFERENCE_SQL[job])
        assert results[job].columns == expected.columns
        assert_rows_equal(results[job], expected.fetchall())
