"""Run settings, including confidence thresholds, validation and YAML parsing."""

from __future__ import annotations

import sys
from dataclasses import dataclass, fields

import yaml


class SettingsError(ValueError):
    """Raised for invalid settings. ``status`` is the error code used in reports."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


@dataclass(frozen=True)
class Settings:
    """Tunable parameters for a run, validated on construction.

    Attributes:
        llm_trigger_confidence: Keys with a lower rule confidence are sent to the annotator.
        model_seed_min_confidence: Minimum confidence for a seed label to be used in training.
        semantic_seed_min_confidence: Minimum prototype confidence to override a rule seed label.
        semantic_override_margin: Margin over the rule confidence also required for that override.
        rule_final_confidence: Minimum confidence for a rule vote to take precedence over the model.
        llm_final_confidence: Minimum confidence to accept an annotation as the final label.
        model_final_confidence: Minimum confidence to accept a model prediction as the final label.
        semantic_final_confidence: Minimum confidence to accept a prototype vote as the final label.
        random_state: Random seed for the hold-out split.
        llm_batch_size: Number of names per annotator request.
        llm_model: Name of the model to request from a hosted annotator.
    """

    llm_trigger_confidence: float = 0.62
    model_seed_min_confidence: float = 0.58
    semantic_seed_min_confidence: float = 0.56
    semantic_override_margin: float = 0.08
    rule_final_confidence: float = 0.8
    llm_final_confidence: float = 0.68
    model_final_confidence: float = 0.57
    semantic_final_confidence: float = 0.6
    random_state: int = 42
    llm_batch_size: int = 30
    llm_model: str = "gpt-4.1-mini"

    def __post_init__(self) -> None:
        for name in THRESHOLD_FIELDS:
            value = getattr(self, name)
            is_number = _is_integer(value) or isinstance(value, float)
            self._require(
                name, "a finite number", is_number and abs(value) <= sys.float_info.max
            )
            object.__setattr__(self, name, float(value))
        seed = self.random_state
        batch_size = self.llm_batch_size
        self._require(
            "random_state", "a 64-bit integer", _is_integer(seed) and abs(seed) < 2**63
        )
        self._require(
            "llm_batch_size",
            "a positive 32-bit integer",
            _is_integer(batch_size) and 0 < batch_size < 2**31,
        )

    @classmethod
    def from_yaml(
        cls,
        text: str | None,
        llm_batch_size: int | None = None,
        llm_model: str | None = None,
    ) -> Settings:
        """Parse settings from YAML. Arguments override YAML values unless they are empty or 0."""
        try:
            config = yaml.safe_load(text or "")
        except Exception as error:
            # Malformed tags or dates can make the loader raise exceptions other than YAMLError.
            raise SettingsError(
                "unreadable", f"Settings are not valid YAML: {error}"
            ) from error
        if config is None:
            config = {}
        if not isinstance(config, dict):
            raise SettingsError("not_mapping", "Settings must map names to values.")
        known_keys = [field.name for field in fields(cls)]
        unknown_keys = [name for name in config if name not in known_keys]
        if unknown_keys:
            raise SettingsError(
                "unknown_key",
                f"Unknown settings {unknown_keys}; known are {known_keys}.",
            )
        overrides = {"llm_batch_size": llm_batch_size, "llm_model": llm_model}
        return cls(
            **config | {name: value for name, value in overrides.items() if value}
        )

    def _require(self, name: str, expected: str, is_valid: bool) -> None:
        if not is_valid:
            message = f"Setting {name} must be {expected}, not {getattr(self, name)!r}."
            raise SettingsError("bad_value", message)


def _is_integer(value: object) -> bool:
    return isinstance(value, int) and not isinstance(value, bool)


THRESHOLD_FIELDS = tuple(
    field.name for field in fields(Settings) if isinstance(field.default, float)
)
DEFAULT_SETTINGS = Settings()
