"""Validate a table of settings files before they are used in a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsort.settings import THRESHOLD_FIELDS, Settings, SettingsError

_REPORTED_SETTINGS = {
    **dict.fromkeys(THRESHOLD_FIELDS, "double"),
    "random_state": "bigint",
    "llm_batch_size": "int",
}
_RESULT_SCHEMA = ", ".join(
    [
        "status string",
        *(f"{name} {dtype}" for name, dtype in _REPORTED_SETTINGS.items()),
    ]
)


def validate_configs(configs: DataFrame) -> DataFrame:
    """Return the validation ``status`` per ``config_id``, with the effective settings if ``ok``."""
    validate_udf = F.udf(_validate_config, _RESULT_SCHEMA, useArrow=True)
    validated = configs.select(
        "config_id", validate_udf("config_text", "batch_size_override").alias("c")
    )
    return validated.selectExpr("config_id", "c.*")


def valid_thresholds(configs: DataFrame) -> DataFrame:
    """Return the ``config_id`` and thresholds of each valid settings file."""
    return (
        validate_configs(configs)
        .filter("status = 'ok'")
        .select("config_id", *THRESHOLD_FIELDS)
    )


def _validate_config(text: str | None, batch_size: int | None) -> tuple:
    try:
        settings = Settings.from_yaml(text, llm_batch_size=batch_size)
    except SettingsError as error:
        return (error.status, *(None for _ in _REPORTED_SETTINGS))
    return ("ok", *(getattr(settings, name) for name in _REPORTED_SETTINGS))
