"""Reports on the input data and labeling decisions. None requires ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsort.functions.labels import OTHER
from shelfsort.functions.numbers import month_start
from shelfsort.functions.sql import aggregate, literals
from shelfsort.functions.text import spelling_key
from shelfsort.operators.decision import (
    DECISION_COLUMNS,
    WEAK_SOURCES,
    assign_final_labels,
)
from shelfsort.operators.keys import KEY, with_key
from shelfsort.operators.lookup import Lookup
from shelfsort.operators.ordering import with_random_position, top_n_per_group
from shelfsort.operators.rules import RULE_COLUMNS, with_rule_vote
from shelfsort.taxonomy import Taxonomy


def profile_input_quality(rows: DataFrame) -> DataFrame:
    """Count duplicate rows and null, blank, padded or non-ASCII names per retailer."""
    name_counts = with_key(
        aggregate(rows, ["retailer", "category_name"], "count(*) AS n")
    )
    quality_metrics = aggregate(
        name_counts,
        ["retailer"],
        "sum(n) AS n_rows",
        "sum(if(category_name IS NULL, n, 0)) AS null_names",
        f"sum(if({KEY} = '', n, 0)) AS blank_names",
        f"sum(if({KEY} NOT IN ('', category_name), n, 0)) AS padded_names",
        f"sum(if(octet_length({KEY}) > length({KEY}), n, 0)) AS non_ascii_names",
        f"count(DISTINCT nullif({KEY}, '')) AS n_keys",
        f"max(length({KEY})) AS longest_key",
    )
    distinct_counts = aggregate(rows, ["retailer"], "count(DISTINCT row_id) AS lines")
    return quality_metrics.join(distinct_counts, "retailer").selectExpr(
        "retailer",
        "n_rows",
        "n_rows - lines AS repeated_rows",
        "* EXCEPT (retailer, n_rows, lines)",
    )


def count_by_label_and_source(decisions: DataFrame) -> DataFrame:
    """Count rows and keys per label and per decision source, using each key's ``n_rows``."""
    unpivoted = decisions.selectExpr(
        "n_rows",
        "stack(2, 'label', super_category, 'source', super_category_source)"
        " AS (grouped_by, group_value)",
    )
    return aggregate(
        unpivoted,
        ["grouped_by", "group_value"],
        "sum(n_rows) AS n_rows",
        "count(*) AS n_keys",
    )


def compute_monthly_spend(classified: DataFrame) -> DataFrame:
    """Compute spend and spend share per retailer, month and label, after deduplicating rows."""
    deduplicated = classified.selectExpr(
        "row_id",
        "retailer",
        f"{month_start('recorded_at')} AS month_start",
        "coalesce(super_category, 'Unclassified') AS super_category",
        "coalesce(amount_cents, 0) AS amount_cents",
    ).distinct()
    spend = aggregate(
        deduplicated,
        ["retailer", "month_start", "super_category"],
        "count(*) AS n_rows",
        "sum(amount_cents) AS amount_cents",
    )
    monthly_total = "sum(amount_cents) OVER (PARTITION BY retailer, month_start)"
    return spend.selectExpr(
        "*", f"try_divide(amount_cents, {monthly_total}) AS spend_share"
    )


def compute_scorer_agreement(votes: DataFrame) -> DataFrame:
    """Count keys and rows per combination of rule, prototype and annotator labels."""
    label_cols = [
        "rule_label",
        "semantic_label",
        "coalesce(llm_label, 'none') AS llm_label",
    ]
    distinct_labels = f"array_except(array(rule_label, semantic_label, llm_label), array('{OTHER}', 'none'))"
    counts = aggregate(votes, label_cols, "count(*) AS n_keys", "sum(n_rows) AS n_rows")
    return counts.selectExpr("*", f"size({distinct_labels}) > 1 AS is_conflict")


def get_top_low_confidence_keys(
    retailer_keys: DataFrame, decisions: DataFrame, count: int
) -> DataFrame:
    """Return each retailer's top ``count`` low-confidence keys by row count.

    ``cumulative_share`` is the running share of the retailer's low-confidence rows they cover.
    """
    low_confidence = decisions.filter(
        f"super_category_source IN ({literals(WEAK_SOURCES)})"
    )
    lookup = Lookup.store(low_confidence.selectExpr(KEY, *DECISION_COLUMNS), [KEY])
    candidates = lookup.attach(retailer_keys, *DECISION_COLUMNS).filter(
        "super_category IS NOT NULL"
    )
    totals = aggregate(candidates, ["retailer"], "sum(n_rows) AS weak_rows")
    running_total = "sum(n_rows) OVER (PARTITION BY retailer ORDER BY place)"
    top_keys = top_n_per_group(
        candidates, "retailer", f"n_rows DESC, {KEY}", count
    ).join(totals, "retailer")
    return top_keys.selectExpr(
        "retailer",
        "place",
        KEY,
        "n_rows",
        *DECISION_COLUMNS,
        f"{running_total} / weak_rows AS cumulative_share",
    )


def find_variant_conflicts(decisions: DataFrame) -> DataFrame:
    """For each name with several spellings, count rows labeled differently from the most common.

    Aggregates in two stages so that any number of spellings of a name is reduced before the shuffle.
    """
    normalized = decisions.selectExpr("*", f"{spelling_key(KEY)} AS folded_name")
    per_label = aggregate(
        normalized.filter("folded_name <> ''"),
        ["folded_name", "super_category"],
        "count(*) AS keys",
        "sum(n_rows) AS label_rows",
        f"min((-n_rows AS rank, {KEY})) AS leader",
    )
    per_name = aggregate(
        per_label,
        ["folded_name"],
        "sum(keys) AS n_keys",
        "sum(label_rows) AS n_rows",
        "min((leader, super_category, label_rows)) AS main",
        "int(count(*)) AS n_labels",
    )
    return per_name.filter("n_keys > 1").selectExpr(
        "folded_name",
        "n_keys",
        "n_rows",
        f"main.leader.{KEY} AS main_key",
        "main.super_category AS main_label",
        "n_labels",
        "n_rows - main.label_rows AS conflicting_rows",
    )


def find_dictionary_label_changes(
    votes: DataFrame, taxonomy: Taxonomy, dictionary: DataFrame
) -> DataFrame:
    """Return the keys whose final label would change if the rules used ``dictionary``."""
    before = assign_final_labels(votes).selectExpr(
        f"* EXCEPT ({', '.join(RULE_COLUMNS + DECISION_COLUMNS)})",
        "super_category AS old_label",
        "super_category_source AS old_source",
    )
    after = assign_final_labels(with_rule_vote(before, taxonomy, dictionary))
    return after.filter("super_category <> old_label").selectExpr(
        KEY,
        "old_label",
        "old_source",
        "super_category AS new_label",
        "super_category_source AS new_source",
        "n_rows",
    )


def stratified_sample(
    keys: DataFrame, stratum_col: str, size: int, seed: int
) -> DataFrame:
    """Deterministically sample up to ``size`` keys per stratum and add ``sample_weight``."""
    sampled = with_random_position(keys, [stratum_col], seed).filter(
        f"position < {size}"
    )
    return sampled.selectExpr(
        "* EXCEPT (position)",
        f"stratum_keys / least(stratum_keys, {size}) AS sample_weight",
    )
