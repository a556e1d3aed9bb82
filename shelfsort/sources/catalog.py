"""Schemas and readers for the standard tables and the taxonomies stored in them."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from shelfsort.functions.sql import literal
from shelfsort.grocery import GROCERY
from shelfsort.session import collect_bounded
from shelfsort.taxonomy import Keyword, Taxonomy, TaxonomyTables
from shelfsort.tuning import FILES_PER_BATCH, LISTED_KEYWORDS

SCHEMAS = {
    "category_rows": (
        "row_id bigint, retailer string, product_name string, category_name string, "
        "amount_cents bigint, recorded_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "labelled_categories": (
        "example_id bigint, retailer string, category_name string, true_super_category string, "
        "claimed_super_category string, labelled_at timestamp_ntz"
    ),
    "reviewed_categories": (
        "entry_id bigint, note string, category string, super_category string, "
        "super_category_confidence double, super_category_source string, updated_at timestamp_ntz"
    ),
    "category_files": (
        "file_id bigint, file_name string, category_column string, content string, "
        "uploaded_at timestamp_ntz"
    ),
    "category_workbooks": "workbook_id bigint, content binary",
    "annotation_requests": "batch_id bigint, category_names array<string>, sent_at timestamp_ntz",
    "annotation_replies": (
        "batch_id bigint, attempt int, response string, received_at timestamp_ntz"
    ),
    "taxonomy_labels": "label string, taxonomy string, label_pos int, definition string",
    "taxonomy_keywords": "keyword_id bigint, dictionary string, label string, keyword string",
    "aisle_rules": (
        "rule_id bigint, kind string, label string, any_of array<string>, "
        "also_any_of array<string>, amount double"
    ),
    "run_configs": "config_id bigint, config_text string, batch_size_override int",
}

# Every prompt includes the definitions of all five super-categories.
_MAX_DEFINITIONS = 1_000


@dataclass(frozen=True)
class Catalog:
    """A directory holding each standard table as a Parquet file or directory ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of table ``name``."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read table ``name`` with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read table ``name`` as a stream of existing and newly arriving files."""
        max_files = files_per_batch or FILES_PER_BATCH.get(self.spark)
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", max_files
        )
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def dictionary(self, name: str) -> DataFrame:
        """Return the entries of one keyword dictionary as a DataFrame, with no size limit."""
        entries_df = self.table("taxonomy_keywords").filter(
            f"dictionary = {literal(name)}"
        )
        return entries_df.selectExpr("keyword_id", "label", "keyword")

    def rule_taxonomy(self, dictionary: str = "core") -> Taxonomy:
        """Load the super-category taxonomy with keywords only, which is all rule scoring needs."""
        keywords_df = self.dictionary(dictionary)
        limit = LISTED_KEYWORDS.get(self.spark)
        if len(entries := keywords_df.take(limit + 1)) > limit:
            return replace(
                GROCERY, definitions={}, keywords=(), keyword_table=keywords_df
            )
        keywords = tuple(Keyword(*entry) for entry in sorted(entries))
        return replace(GROCERY, definitions={}, keywords=keywords)

    def taxonomy(self, dictionary: str = "core") -> Taxonomy:
        """Load the super-category taxonomy with its stored keywords and label definitions."""
        labels = collect_bounded(
            self._labels("super"), _MAX_DEFINITIONS, "super-categories"
        )
        definitions = {label: definition for _, label, definition in sorted(labels)}
        return replace(self.rule_taxonomy(dictionary), definitions=definitions)

    def aisles(self) -> TaxonomyTables:
        """Load the finer-grained aisle taxonomy with its own dictionary and rules."""
        labels_df = self._labels("aisle")
        keywords_df = self.dictionary("aisle")
        return TaxonomyTables(labels_df, keywords_df, self.table("aisle_rules"))

    def _labels(self, taxonomy: str) -> DataFrame:
        labels_df = self.table("taxonomy_labels").filter(
            f"taxonomy = {literal(taxonomy)}"
        )
        return labels_df.selectExpr("label_pos", "label", "definition")
