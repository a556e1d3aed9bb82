"""Select keys for an external annotator, batch them into requests, and join the answers back."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfsort.functions.labels import OTHER
from shelfsort.functions.sql import aggregate, quoted_column_names, literal
from shelfsort.functions.text import MISSING_NAME_KEY, name_to_key
from shelfsort.operators.decision import threshold_expr
from shelfsort.operators.keys import KEY
from shelfsort.operators.ordering import with_sorted_position
from shelfsort.settings import DEFAULT_SETTINGS, Settings
from shelfsort.taxonomy import Taxonomy

ANSWER_COLUMNS = ("llm_label", "llm_confidence", "llm_rationale")

SYSTEM_MESSAGE = "A program parses what you write. Reply with strictly valid JSON, without prose or code fences."

_PROMPT_TEMPLATE = """\
Sort the numbered product category names below. Give each exactly one of these labels: {labels}.

What the labels mean:
{definitions}

Answer with one JSON object and nothing else. Its list "items" has an entry per name: the name's \
number as "index", the "label", your "confidence" from 0 to 1, and a brief "rationale", like this:
{{"items": [{{"index": 1, "label": "Other", "confidence": 0.8, "rationale": "..."}}]}}

Names:
"""


@dataclass(frozen=True)
class AnnotationRequest:
    """The request passed to an annotator for one attempt at a batch. Attempts are 1-based.

    A service receives the ``system_message`` followed by the ``prompt``. ``notes`` holds optional
    batch metadata that the caller supplies for a custom annotator.
    """

    batch_id: int
    attempt: int
    category_names: list[str]
    prompt: str
    system_message: str = SYSTEM_MESSAGE
    notes: str | None = None


def is_candidate(settings: Settings | str = DEFAULT_SETTINGS) -> str:
    """Return a SQL predicate for keys whose rule vote has low confidence or the label ``OTHER``."""
    threshold = threshold_expr(settings, "llm_trigger_confidence")
    return f"(rule_confidence < {threshold} OR rule_label = '{OTHER}')"


def assign_batches(
    keys: DataFrame, batch_size: int = DEFAULT_SETTINGS.llm_batch_size
) -> DataFrame:
    """Batch keys in code-point order, adding a 0-based ``batch_no`` and a 1-based ``item_index``."""
    return with_sorted_position(keys).selectExpr(
        "* EXCEPT (position)",
        f"position DIV {batch_size} AS batch_no",
        f"int(position % {batch_size}) + 1 AS item_index",
    )


def build_prompts(batches: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return the ordered ``category_names``, ``prompt`` and prompt components per ``batch_no``."""
    names_expr = (
        f"sort_array(collect_list((item_index, {KEY}))).{KEY} AS category_names"
    )
    return with_prompt(aggregate(batches, ["batch_no"], names_expr), taxonomy)


def with_prompt(batches: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Add the ``prompt`` and its components for each row's ``category_names``."""
    definitions = "\n".join(
        f"- {label}: {text}" for label, text in taxonomy.definitions.items()
    )
    labels = ", ".join([*taxonomy.labels, OTHER])
    preamble = _PROMPT_TEMPLATE.format(labels=labels, definitions=definitions)
    line_expr = f"(at + 1) || '. ' || coalesce(name, {literal(MISSING_NAME_KEY)})"
    lines_expr = f"transform(category_names, (name, at) -> {line_expr})"
    return batches.selectExpr(
        "*",
        "size(category_names) AS n_names",
        f"{literal(definitions)} AS definitions_text",
        f"array_join({lines_expr}, chr(10)) AS names_text",
        f"{literal(preamble)} || names_text AS prompt",
    )


def attach_answers(
    votes: DataFrame, answers: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``is_candidate`` and left-join the per-key ``answers``, keeping them for candidates only."""
    joined = votes.join(answers.selectExpr(KEY, *ANSWER_COLUMNS), KEY, "left")
    return mask_non_candidate_answers(joined, settings)


def mask_non_candidate_answers(votes: DataFrame, settings: Settings | str) -> DataFrame:
    """Add ``is_candidate`` and null out the answers of keys that would not have been sent."""
    answer_cols = [name for name in ANSWER_COLUMNS if name in votes.columns]
    return votes.selectExpr(
        f"* EXCEPT ({', '.join(answer_cols)})",
        f"{is_candidate(settings)} AS is_candidate",
        *(f"if(is_candidate, {name}, NULL) AS {name}" for name in answer_cols),
    )


def with_times_sent(keys: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``times_sent``, the number of logged requests that contained a name with this key."""
    sent_keys = requests.selectExpr(
        f"explode(array_distinct(transform(category_names, name -> {name_to_key('name')}))) AS {KEY}"
    )
    with_counts = keys.join(
        aggregate(sent_keys, [KEY], "count(*) AS sent"), KEY, "left"
    )
    return with_counts.selectExpr(
        *quoted_column_names(keys), "coalesce(sent, 0) AS times_sent"
    )


def estimate_cost_by_trigger(
    votes: DataFrame,
    answers: DataFrame,
    triggers: Sequence[float],
    batch_size: int = DEFAULT_SETTINGS.llm_batch_size,
) -> DataFrame:
    """Estimate request volume and cost per trigger confidence in a single pass over the keys."""

    def cost_expr(trigger: float) -> str:
        is_selected = is_candidate(Settings(llm_trigger_confidence=trigger))
        is_unanswered = f"{is_selected} AND llm_label IS NULL"
        return f"""struct(
            {literal(float(trigger))} AS trigger_confidence,
            count_if({is_selected}) AS n_candidates,
            coalesce(sum(if({is_selected}, n_rows, 0)), 0) AS n_rows,
            count_if({is_unanswered}) AS n_unanswered,
            (count_if({is_unanswered}) + {batch_size - 1}) DIV {batch_size} AS n_batches,
            coalesce(sum(if({is_unanswered}, length({KEY}), 0)), 0) AS n_chars)"""

    joined = votes.join(answers.selectExpr(KEY, "llm_label"), KEY, "left")
    estimates = joined.selectExpr(
        f"array({', '.join(map(cost_expr, triggers))}) AS budgets"
    )
    return estimates.selectExpr("inline(budgets)")
