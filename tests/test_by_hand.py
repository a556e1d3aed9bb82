"""Test reports and streaming aggregates on a small synthetic dataset against hand-computed results."""

from datetime import date, datetime

import pytest

from shelfsort.queries import evaluation, inputs, rules, streams
from tests import made_up
from tests.helpers import assert_rows_equal, run_jobs


def make_datetime(day, month=1):
    return datetime(2025, month, day)


ROWS = [
    (1, "A", None, "Tea", 100, make_datetime(1), make_datetime(2)),
    (1, "A", None, "Tea", 100, make_datetime(1), make_datetime(2)),
    (2, "B", None, " Tea ", 50, make_datetime(1), make_datetime(9)),
    (3, "A", None, "Tea Bread", None, make_datetime(3), make_datetime(3)),
    (4, "A", None, " ", 7, make_datetime(3), make_datetime(3)),
    (5, "B", None, None, 1, None, make_datetime(4)),
    (6, "B", None, "緑茶", -5, make_datetime(5), make_datetime(4)),
]
LABELLED_ROWS = [
    (1, "A", "Tea", "drink", "Drinks", make_datetime(1)),
    (2, "A", "Tea Bread", "food", "drinks", make_datetime(2)),
    (3, "B", "Red Mop", "homecare", "Home Care", make_datetime(1, 2)),
    (4, "B", "Big Mop", "homecare", "homecare", make_datetime(2, 2)),
    (5, "B", "Wet Mop", "Home Care", None, make_datetime(3, 2)),
    (6, "C", "Bread", None, "food", make_datetime(1, 3)),
]
KEYWORDS = [
    (1, "core", "Drinks", "tea"),
    (2, "core", "Food", "bread"),
    (3, "core", "Food", "jam"),
]

EXPECTED_RESULTS = {
    inputs.input_quality_report: [
        ("A", 4, 1, 0, 1, 0, 0, 2, 9),
        ("B", 3, 0, 1, 0, 1, 1, 3, 3),
    ],
    rules.keyword_suggestions: [("mop", "Home Care", 3, 3)],
    rules.keyword_report: [
        (1, "Drinks", "tea", 2, 4, 1, 2, 0.5),
        (2, "Food", "bread", 1, 1, 0, 1, 1.0),
        (3, "Food", "jam", 0, 0, 0, 0, None),
    ],
    evaluation.eval_per_label: [
        ("Food", 1, 0, 0, 0.0, 0.0, 0.0),
        ("Drinks", 1, 2, 1, 0.5, 1.0, 2 / 3),
        ("Home Care", 2, 2, 2, 1.0, 1.0, 1.0),
        ("Personal Care", 0, 0, 0, 0.0, 0.0, 0.0),
        ("Other", 0, 0, 0, 0.0, 0.0, 0.0),
    ],
    evaluation.accuracy_gate_by_retailer: [
        ("A", 2, 0.5, 1 / 3, False),
        ("B", 2, 1.0, 1.0, True),
        ("C", 0, 0.0, 0.0, False),
    ],
    streams.stream_key_registry: [
        ("Tea", make_datetime(2), make_datetime(9), "A", 3, False),
        ("Tea Bread", make_datetime(3), make_datetime(3), "A", 1, False),
        ("nan", make_datetime(4), make_datetime(4), "B", 1, True),
        ("緑茶", make_datetime(4), make_datetime(4), "B", 1, True),
    ],
    streams.stream_daily_label_counts: [
        (date(2025, 1, 1), "Drinks", 2, 150, 1),
        (date(2025, 1, 3), "Drinks", 1, 0, 0),
        (date(2025, 1, 5), "Other", 1, -5, 0),
    ],
    streams.stream_accuracy_monitor: [
        (date(2025, 1, 1), 2, 0.5, 1 / 3, False),
        (date(2025, 2, 1), 3, 0.0, 0.0, False),
        (date(2025, 3, 1), 0, 0.0, 0.0, False),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by-hand")
    tables = {
        "category_rows": ROWS,
        "labelled_categories": LABELLED_ROWS,
        "taxonomy_keywords": KEYWORDS,
    }
    made_up.write_tables(data_dir, tables)
    return run_jobs(spark, str(data_dir), EXPECTED_RESULTS)


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_results(results, job):
    assert_rows_equal(results[job], EXPECTED_RESULTS[job])
