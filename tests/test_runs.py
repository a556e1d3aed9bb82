"""End-to-end tests for classification runs: output, artifacts, accuracy target and CLI."""

import json
from collections import Counter
from pathlib import Path

import pytest

from shelfsort import (
    LiveAnswers,
    SettingsError,
    TargetNotMet,
    classify_without_model,
    evaluate,
    run_classification,
)
from shelfsort.cli import main
from shelfsort.operators.model import TextModel
from shelfsort.queries import runs
from shelfsort.sources.artifacts import Artifacts
from shelfsort.sources.files import read_table
from shelfsort.sources.xlsx import write_sheet
from shelfsort.tuning import BROADCAST_BYTES
from tests import brute_force as brute
from tests.brute_force import NO_VOTE, Vote
from tests.helpers import assert_rows_equal, frame, run_jobs

INPUT_CSV = """id,note,Category,truth
1,,Tea,drink
2,,Pet Food,toys
3,NA,N/A,food
4,, ,food
5,,Soap,NA
"""


def assert_follows_cascade(names, predictions, decisions):
    """Assert that rows match their key's decision, unless a confident model overrides a weak one."""
    outcomes = set(zip(map(brute.key, names), predictions))
    assert len(outcomes) == len(dict(outcomes))
    for key, (label, confidence, source) in outcomes:
        if source == "ml":
            assert confidence >= 0.57
            assert decisions[key].detail in ("rule_low_conf", "fallback_other")
        else:
            assert (label, confidence, source) == decisions.get(key, NO_VOTE)


@pytest.fixture(scope="module")
def results(spark, odd_tables):
    jobs = [
        runs.classify_table,
        runs.run_summary,
        runs.unique_predictions,
        runs.classify_table_annotated,
        runs.classify_and_evaluate,
        runs.classify_enforced_target,
        runs.reclassify_reviewed_table,
    ]
    return run_jobs(spark, odd_tables, jobs)


@pytest.fixture(scope="module")
def classified(results):
    return results[runs.classify_table].collect()


@pytest.fixture
def sheet(tmp_path):
    path = tmp_path / "sheet.CSV"
    path.write_text(INPUT_CSV)
    return str(path)


def test_classify_table_preserves_rows_and_uses_model(classified, expected):
    assert Counter(row[:7] for row in classified) == Counter(expected.rows)
    names = [row.category_name for row in classified]
    assert_follows_cascade(names, [row[7:] for row in classified], expected.decisions)
    assert any(row.super_category_source == "ml" for row in classified)


def test_run_summary_reports_row_counts(results, classified, expected):
    summary = results[runs.run_summary].first()
    labelled_rows = [row for row in classified if row.super_category]
    assert summary[:5] == (
        "category_name",
        len(classified),
        len(expected.keys),
        False,
        True,
    )
    assert summary.source_counts == Counter(
        row.super_category_source for row in labelled_rows
    )
    assert summary.label_counts == Counter(row.super_category for row in labelled_rows)
    assert summary.train_samples + summary.val_samples == len(expected.seeds)


def test_annotated_run_matches_audit_trail(results, expected):
    votes = expected.with_answers(expected.votes)
    audit_rows = results[runs.unique_predictions].collect()
    assert [row[0] for row in audit_rows] == sorted(votes)
    for row in audit_rows:
        rule, prototype, llm = votes[row[0]]
        model = Vote(row.ml_label, row.ml_confidence, None)
        assert row[1:12] == (
            *rule,
            *prototype,
            *llm,
            *brute.select_seed_label(rule, prototype, llm),
        )
        assert model.label and row[-3:] == brute.resolve_decision(
            rule, prototype, llm, model
        )
    decisions = {row[0]: row[-3:] for row in audit_rows}
    expected_rows = [
        (*r, *decisions.get(brute.key(r.category_name), NO_VOTE)) for r in expected.rows
    ]
    assert_rows_equal(results[runs.classify_table_annotated], expected_rows)


def test_labelled_run_computes_metrics_and_enforces_target(results, expected):
    confusion_rows = results[runs.classify_and_evaluate].collect()
    pairs = [row[:2] for row in confusion_rows for _ in range(row.n_rows)]
    samples, accuracy, f1 = brute.compute_metrics(pairs)
    assert Counter(truth for truth, _ in pairs) == Counter(
        truth for _, truth in expected.samples
    )
    assert all(
        row[4:] == pytest.approx((samples, accuracy, f1, False))
        for row in confusion_rows
    )
    metrics = (len(expected.labelled), samples, accuracy)
    expected_rows = [
        (0.3, *metrics, False, True, True),
        (0.9, *metrics, True, True, False),
    ]
    assert_rows_equal(results[runs.classify_enforced_target], expected_rows)


def test_live_annotator_labels_low_confidence_names_in_custom_taxonomy(
    spark, catalog, expected, tmp_path
):
    def annotator(request):
        answer = {"label": "cellar", "confidence": 0.9}
        indexes = [
            i for i, name in enumerate(request.category_names, 1) if name == "Kite"
        ]
        return json.dumps({"items": [answer | {"index": i} for i in indexes]})

    summary = run_classification(
        spark,
        catalog.path("category_rows"),
        f"{tmp_path}/out.parquet",
        artifacts_dir=str(tmp_path),
        taxonomy=expected.aisles,
        answers=LiveAnswers(annotator),
    )
    llm_df = read_table(spark, summary.output_path).filter(
        "super_category_source = 'llm'"
    )
    assert summary.used_llm
    assert_rows_equal(
        llm_df.select("category_name", "super_category").distinct(),
        [("Kite", "Cellar")],
    )
    assert TextModel.load(
        spark, Artifacts.latest(spark, str(tmp_path)).model_path
    ).is_trained


def test_cli_writes_summary_on_success_but_not_on_failed_rerun(
    spark, sheet, tmp_path, capsys
):
    (tmp_path / "settings.yaml").write_text("llm_batch_size: 9\nrandom_state: 3\n")
    artifacts_dir = str(tmp_path / "records")
    args = [
        "--input",
        sheet,
        "--artifacts-dir",
        artifacts_dir,
        "--label-column",
        "truth",
    ]
    args += [
        "--config",
        f"{tmp_path}/settings.yaml",
        "--enforce-target",
        "--target-accuracy",
    ]

    assert main([*args, "0.5"]) == 0
    summary = json.loads(capsys.readouterr().out)
    assert summary == Artifacts.latest(spark, artifacts_dir).read("run_summary")
    assert summary["output_path"] == f"{tmp_path}/sheet_classified.CSV"
    assert (summary["trained_ml_model"], summary["eval_metrics"]["samples"]) == (
        False,
        3,
    )
    assert Artifacts.latest(spark, artifacts_dir).read("config")["llm_batch_size"] == 9

    assert main([*args, "0.9"]) == 1
    assert str(TargetNotMet(2 / 3, 0.9)) in capsys.readouterr().err
    assert (
        Artifacts.latest(spark, artifacts_dir).read("eval_metrics")["accuracy"] == 2 / 3
    )
    assert Artifacts.latest(spark, artifacts_dir).read("run_summary") is None
    assert not Path(artifacts_dir, "run_summary.json").exists()
    output_df = read_table(spark, summary["output_path"]).select(
        "note", "Category", "super_category"
    )
    expected_rows = [
        (None, "Tea", "Drinks"),
        (None, "Pet Food", "Other"),
        ("NA", None, "Other"),
    ]
    assert_rows_equal(
        output_df, [*expected_rows, (None, " ", None), (None, "Soap", "Personal Care")]
    )


@pytest.mark.parametrize(
    "options, error, message",
    [
        (
            {"category_column": "category"},
            ValueError,
            "'category' is missing.*'Category'",
        ),
        ({"label_column": "Truth"}, ValueError, "label column 'Truth' is missing"),
        ({"output_path": "{folder}/out.txt"}, ValueError, "Cannot tell the format"),
        (
            {"output_path": "file:{folder}/./sheet.CSV"},
            ValueError,
            "overlaps the input",
        ),
        (
            {"artifacts_dir": "{folder}/sheet_classified.CSV/a"},
            ValueError,
            "holds the artifacts",
        ),
        ({"config": "{folder}/sheet.CSV"}, SettingsError, "must map names"),
        ({"config": "{folder}/absent.yaml"}, FileNotFoundError, "absent.yaml"),
    ],
)
def test_invalid_arguments_fail_before_any_write(spark, sheet, options, error, message):
    folder = Path(sheet).parent
    kwargs = {"artifacts_dir": "{folder}/records"} | options
    with pytest.raises(error, match=message):
        run_classification(
            spark, sheet, **{k: v.format(folder=folder) for k, v in kwargs.items()}
        )
    assert list(folder.iterdir()) == [Path(sheet)]


@pytest.mark.parametrize("columns", [("a", "absent"), ("absent", "a")])
def test_evaluate_requires_both_columns(spark, columns):
    with pytest.raises(ValueError, match="'absent' is missing"):
        evaluate(frame(spark, "a string", []), *columns)


def test_evaluate_returns_zero_metrics_without_samples(spark):
    df = frame(spark, "a string, b string", [("Food", None), (None, "Food")])
    assert_rows_equal(evaluate(df, "a", "b"), [(0, 0.0, 0.0, {})])


@pytest.mark.parametrize("budget", [10, 1 << 20])
def test_column_name_collisions_preserve_input_data(spark, set_conf, budget):
    set_conf(BROADCAST_BYTES.name, budget)
    schema = "name string, Super_Category string, _category_key string, _busy string"
    result = classify_without_model(frame(spark, schema, [("Tea", "a", "b", "c")]))
    assert result.columns[:4] == [
        "name",
        "Super_Category_original",
        "_category_key",
        "_busy",
    ]
    assert result.first()[:5] == ("Tea", "a", "b", "c", "Drinks")


@pytest.mark.parametrize("suffix", ["csv", "xlsx"])
def test_input_directory_is_parsed_once_and_classified(
    spark, tmp_path, monkeypatch, suffix
):
    (folder := tmp_path / f"in.{suffix}").mkdir()
    for shop, categories in {"a": ["Tea", "N/A"], "b": ["Soap"], "c": []}.items():
        rows = [["shop", "Category"], *([shop, category] for category in categories)]
        csv_bytes = "\r\n".join(map(",".join, rows)).encode()
        (folder / f"{shop}.{suffix}").write_bytes(
            csv_bytes if suffix == "csv" else write_sheet(rows)
        )

    def read_then_corrupt_files(*args, **kwargs):
        df = read_table(*args, **kwargs)
        for file in folder.iterdir():
            file.write_text("spoilt")
        return df

    monkeypatch.setattr("shelfsort.plans.run.read_table", read_then_corrupt_files)
    summary = run_classification(
        spark, str(folder), artifacts_dir=f"{tmp_path}/records"
    )
    output_df = read_table(spark, summary.output_path).select(
        "shop", "Category", "super_category"
    )
    assert summary.input_rows == 3
    expected_rows = [
        ("a", "Tea", "Drinks"),
        ("a", None, "Other"),
        ("b", "Soap", "Personal Care"),
    ]
    assert_rows_equal(output_df, expected_rows)
