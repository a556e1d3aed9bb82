"""Rule and prototype classification jobs, and the reports derived from their decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsort.functions.sql import aggregate
from shelfsort.operators import reports
from shelfsort.operators.annotation import attach_answers
from shelfsort.operators.decision import DECISION_COLUMNS, assign_final_labels
from shelfsort.operators.keys import KEY, count_keys, count_keys_and_blanks
from shelfsort.plans.backfill import MonthlyBackfill
from shelfsort.plans.category_map import CategoryMap
from shelfsort.plans.scoring import classify_without_model, score_keys
from shelfsort.queries.annotation import get_latest_answers
from shelfsort.queries.inputs import unique_keys
from shelfsort.session import materialize, new_scratch_path
from shelfsort.settings import DEFAULT_SETTINGS
from shelfsort.sources.catalog import Catalog
from shelfsort.sources.files import write_and_reload


def compute_key_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key with its row count and its rule and prototype votes."""
    return score_keys(unique_keys(spark, data_dir), Catalog(spark, data_dir).taxonomy())


def compute_retailer_keys_and_votes(catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    """Compute row counts per retailer and key, and votes across all retailers, in one scan."""
    df = catalog.table("category_rows")
    retailer_counts = materialize(count_keys_and_blanks(df, by=["retailer"]))
    keys = aggregate(
        retailer_counts.filter("n_rows > 0"), [KEY], "count(*) AS n_retailers"
    )
    return retailer_counts, score_keys(keys, catalog.taxonomy())


def final_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one label per key using the rule and prototype cascade."""
    return assign_final_labels(compute_key_votes(spark, data_dir)).selectExpr(
        KEY, *DECISION_COLUMNS
    )


def final_decision_annotated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cascade, giving confident annotator answers precedence for candidate keys."""
    votes = attach_answers(
        compute_key_votes(spark, data_dir), get_latest_answers(spark, data_dir)
    )
    return assign_final_labels(votes).selectExpr(KEY, *DECISION_COLUMNS)


def classify_table_without_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every row with its key's decision and write the table. Fully deterministic."""
    catalog = Catalog(spark, data_dir)
    classified_df = classify_without_model(
        catalog.table("category_rows"), catalog.taxonomy()
    )
    return write_and_reload(classified_df, new_scratch_path(spark, "classified"))


def classify_with_builtin_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one label per key using the built-in grocery taxonomy instead of a custom one."""
    return assign_final_labels(score_keys(unique_keys(spark, data_dir))).selectExpr(
        KEY, *DECISION_COLUMNS
    )


def classify_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every row by product name, for use when category names are uninformative."""
    catalog = Catalog(spark, data_dir)
    classified_df = classify_without_model(
        catalog.table("category_rows"),
        catalog.taxonomy(),
        category_column="product_name",
    )
    return classified_df.selectExpr("row_id", "product_name", *DECISION_COLUMNS)


def classify_per_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each retailer's keys independently in a single job."""
    catalog = Catalog(spark, data_dir)
    keys = count_keys(catalog.table("category_rows"), by=["retailer"])
    return assign_final_labels(
        score_keys(keys, catalog.taxonomy(), within="retailer")
    ).selectExpr("retailer", KEY, "n_rows", "semantic_similarity", *DECISION_COLUMNS)


def classify_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all months and return the key store. Each key retains its first decision."""
    catalog = Catalog(spark, data_dir)
    backfill = MonthlyBackfill(
        spark, new_scratch_path(spark, "backfill"), catalog.taxonomy()
    )
    backfill.run(catalog.table("category_rows"))
    return backfill.store.read()


def category_map_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a run's decisions into the curated category map, preserving manual entries."""
    category_map = CategoryMap(spark, new_scratch_path(spark, "category-map"))
    category_map.import_sheet(Catalog(spark, data_dir).table("reviewed_categories"))
    category_map.merge(final_decision(spark, data_dir))
    return category_map.table.read()


def label_and_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and keys per label and per decision source."""
    return reports.count_by_label_and_source(
        assign_final_labels(compute_key_votes(spark, data_dir))
    )


def spend_by_super_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retailer's monthly spend by super-category and its share of the month's total."""
    catalog = Catalog(spark, data_dir)
    classified_df = classify_without_model(
        catalog.table("category_rows"), catalog.taxonomy()
    )
    return reports.compute_monthly_spend(classified_df)


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between rules, prototypes and the annotator, without ground truth."""
    votes = attach_answers(
        compute_key_votes(spark, data_dir), get_latest_answers(spark, data_dir)
    )
    return reports.compute_scorer_agreement(votes)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retailer's top 25 low-confidence keys by row count, for manual review."""
    retailer_counts, votes = compute_retailer_keys_and_votes(Catalog(spark, data_dir))
    return reports.get_top_low_confidence_keys(
        retailer_counts, assign_final_labels(votes), count=25
    )


def dictionary_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys whose label would change if the rules used the large dictionary."""
    catalog = Catalog(spark, data_dir)
    taxonomy = catalog.taxonomy()
    votes = score_keys(unique_keys(spark, data_dir), taxonomy)
    return reports.find_dictionary_label_changes(
        votes, taxonomy, catalog.dictionary("large")
    )


def spelling_variant_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare labels across names that differ only in case, accents, spacing or punctuation."""
    return reports.find_variant_conflicts(
        assign_final_labels(compute_key_votes(spark, data_dir))
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a seeded sample of 100 keys per decision source, weighted for estimating accuracy."""
    decisions = materialize(
        final_decision(spark, data_dir).drop("super_category_confidence")
    )
    return reports.stratified_sample(
        decisions, "super_category_source", size=100, seed=DEFAULT_SETTINGS.random_state
    )
