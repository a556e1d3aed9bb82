"""The five super-category labels and their aliases."""

from __future__ import annotations

from collections.abc import Sequence

from shelfsort.functions.sql import literals
from shelfsort.functions.text import strip

OTHER = "Other"
SCORED_LABELS = ("Food", "Drinks", "Home Care", "Personal Care")
LABELS = (*SCORED_LABELS, OTHER)

# Accepted lowercase aliases for each label. Any other value maps to Other.
LABEL_ALIASES = {
    "food": "Food",
    "drinks": "Drinks",
    "drink": "Drinks",
    "home care": "Home Care",
    "homecare": "Home Care",
    "personal care": "Personal Care",
    "personalcare": "Personal Care",
}


def canonical_label(label: str, labels: Sequence[str] = LABELS) -> str:
    """Map a free-form ``label`` to one of ``labels``, defaulting to Other. Nulls are preserved."""
    aliases = {alias: name for alias, name in LABEL_ALIASES.items() if name in labels}
    alias_to_label = aliases | {name.lower(): name for name in labels}
    map_expr = f"map({', '.join(map(literals, alias_to_label.items()))})"
    lookup_expr = f"try_element_at({map_expr}, lower({strip(f'string({label})')}))"
    return f"if({label} IS NULL, NULL, coalesce({lookup_expr}, '{OTHER}'))"


def label_slug(label: str) -> str:
    """Convert a label to snake_case for use in column names."""
    return label.lower().replace(" ", "_")
