"""Tests for parsing and validating settings from a single YAML file or a table of files."""

from dataclasses import astuple

import pytest

from shelfsort import Settings, SettingsError
from shelfsort.queries.inputs import run_config_validation


@pytest.mark.parametrize("text", [None, "", "# nothing yet\n", "---\n", "{}"])
def test_empty_config_uses_defaults(text):
    defaults = (0.62, 0.58, 0.56, 0.08, 0.8, 0.68, 0.57, 0.6, 42, 30)
    assert astuple(Settings.from_yaml(text))[:10] == defaults


@pytest.mark.parametrize(
    "text, status",
    [
        ("a: [1", "unreadable"),
        ("a: 1\n---\nb: 2", "unreadable"),
        ("random_state: !!python/name:os.getpid", "unreadable"),
        ("[]", "not_mapping"),
        ("just words", "not_mapping"),
        ("Random_State: high", "unknown_key"),
        ("1: 2", "unknown_key"),
        ("rule_final_confidence: '0.8'", "bad_value"),
        ("rule_final_confidence: true", "bad_value"),
        ("rule_final_confidence: .nan", "bad_value"),
        ("rule_final_confidence:", "bad_value"),
        ("random_state: 1.0", "bad_value"),
        ("llm_batch_size: 0", "bad_value"),
        ("llm_batch_size: 99999999999", "bad_value"),
    ],
)
def test_invalid_config_raises_with_error_status(text, status):
    with pytest.raises(SettingsError) as exc_info:
        Settings.from_yaml(text)
    assert exc_info.value.status == status


def test_arguments_override_config_unless_empty():
    assert (
        Settings.from_yaml("llm_batch_size: oops", llm_batch_size=5).llm_batch_size == 5
    )
    settings = Settings.from_yaml(
        "{llm_batch_size: 7, llm_model: a}", llm_batch_size=0, llm_model=""
    )
    assert (settings.llm_batch_size, settings.llm_model) == (7, "a")


def test_config_validation_returns_effective_values_or_error_status(spark, odd_tables):
    rows = sorted(run_config_validation(spark, odd_tables).collect())
    assert [row.status for row in rows] == ["ok"] * 6 + [
        "not_mapping",
        "unreadable",
        "unknown_key",
    ]
    assert [row.llm_batch_size for row in rows[:4]] == [30, 50, 10, 30]
    assert (rows[3].llm_final_confidence, rows[4].llm_trigger_confidence) == (1.0, 0.9)
    assert set(rows[-1][2:]) == {None}
