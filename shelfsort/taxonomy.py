"""Taxonomy data model: labels and the definitions, keywords and rules used to score them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Keyword:
    """A keyword dictionary entry. Duplicate entries with different IDs each add to the score."""

    keyword_id: int
    label: str
    keyword: str


@dataclass(frozen=True)
class Exclusion:
    """A rule that labels a key as Other regardless of its keyword matches.

    ``match`` sets how ``terms`` are matched: against the entire uppercased or lowercased key, or as
    whole words in its normalized text. ``reason`` is reported in place of the matched keywords.
    """

    match: Literal["upper_name", "lower_name", "word"]
    terms: tuple[str, ...]
    confidence: float
    reason: str


@dataclass(frozen=True)
class Adjustment:
    """A rule that adds ``amount`` to a label's score or multiplies the score by it.

    It applies once if the normalized text contains a substring from ``any_of`` and, when
    ``also_any_of`` is non-empty, a substring from ``also_any_of``.
    """

    kind: Literal["add", "multiply"]
    label: str
    amount: float
    any_of: tuple[str, ...]
    also_any_of: tuple[str, ...] = ()


@dataclass(frozen=True)
class Taxonomy:
    """Labels with their definitions, keywords and rules.

    Attributes:
        labels: The labels to score; ties go to the earlier label. Other is always implied.
        definitions: One sentence per label, in the order presented to the annotator.
        keywords: Dictionary entries; entries whose label is not in ``labels`` are ignored.
        exclusions: Evaluated in order; the first match wins.
        adjustments: Applied in order after keyword weights are summed.
        keyword_table: Replaces ``keywords`` when the dictionary is too large to collect.
    """

    labels: tuple[str, ...]
    definitions: Mapping[str, str] = field(default_factory=dict)
    keywords: tuple[Keyword, ...] = ()
    exclusions: tuple[Exclusion, ...] = ()
    adjustments: tuple[Adjustment, ...] = ()
    keyword_table: DataFrame | None = None

    def prototype_text(self, label: str) -> str:
        """Return the prototype text for ``label``: its definition followed by its keywords."""
        keywords = (entry.keyword for entry in self.keywords if entry.label == label)
        return " ".join([self.definitions.get(label, ""), *keywords])


@dataclass(frozen=True)
class TaxonomyTables:
    """A taxonomy of any size, held entirely in DataFrames.

    Attributes:
        labels: Each unique ``label`` with its ``definition``; ties go to the lower ``label_pos``.
        keywords: Entries with a ``keyword_id``, a ``label`` and a ``keyword``.
        rules: Exclusions and adjustments, applied in ``rule_id`` order. Exclusions have ``kind``
            ``stop_name`` or ``stop_word`` and store their confidence in ``amount``; adjustments
            have ``kind`` ``add`` or ``multiply``. The other columns match :class:`Adjustment`.
    """

    labels: DataFrame
    keywords: DataFrame
    rules: DataFrame


def keywords_from_lists(
    keywords_by_label: Mapping[str, Iterable[str]],
) -> tuple[Keyword, ...]:
    """Convert a ``{label: [keyword, ...]}`` mapping to keyword entries with sequential IDs."""
    pairs = (
        (label, keyword)
        for label, keywords in keywords_by_label.items()
        for keyword in keywords
    )
    return tuple(
        Keyword(keyword_id, *pair) for keyword_id, pair in enumerate(pairs, start=1)
    )
