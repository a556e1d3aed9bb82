"""Predefined corpus jobs with the signature ``job(spark, data_dir)``, run on full standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsort.functions.sql import literal
from shelfsort.llm.boilerplate import drop_boilerplate, visible_text
from shelfsort.llm.collocations import find_collocations
from shelfsort.llm.columns import WORD_PATTERN
from shelfsort.llm.decontamination import flag_leaks
from shelfsort.llm.infilling import fill_in_middle, restored_text
from shelfsort.llm.jaccard import similarity_groups
from shelfsort.llm.katz import KatzModel
from shelfsort.llm.language import LanguageClassifier
from shelfsort.llm.mixing import cycling_weights, plan_mix
from shelfsort.llm.quality import QualityModel
from shelfsort.llm.sharding import assign_shards
from shelfsort.llm.substrings import remove_repeated_passages
from shelfsort.llm.urls import RULE_SCHEMA, judge_urls
from shelfsort.llm.wrappers import extract_main_text
from shelfsort.session import create_literal_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

SHARDS = 16

# Default URL allow and block rules.
URL_RULES = (
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with a 150% word budget, at most two epochs and source weights cycling 3, 1, 2."""
    return plan_mix(docs, cycling_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows; return per-document word counts and a hash of the rest."""
    deduped_df = remove_repeated_passages(
        table(spark, data_dir, "documents"), window=35
    )
    normalized_text = f"array_join(regexp_extract_all(coalesce(kept_text, ''), {literal(WORD_PATTERN)}, 0), ' ')"
    return deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality result for its language and source."""
    docs = table(spark, data_dir, "documents")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = QualityModel.fit(docs).judge(docs)
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 byte-balanced shards; return each one's position and text checksum."""
    return assign_shards(table(spark, data_dir, "documents"), SHARDS).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    docs = table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=7)
    model = KatzModel.fit(docs.filter(f"NOT {is_held_out}"), order=3)
    return model.training_scores.union(
        model.score(docs.filter(is_held_out))
    ).selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.summary.tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 over 3-word shingles."""
    return similarity_groups(
        table(spark, data_dir, "documents"), shingle_words=3, similarity=0.9
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the default rules, falling back to a model learned from them."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, create_literal_df(spark, URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def page_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and remove boilerplate lines repeated across its site."""
    pages = table(spark, data_dir, "pages")
    texts_df = pages.select("page_id", "url", visible_text("html").alias("text"))
    return drop_boilerplate(texts_df).drop("url", "text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 4/5 of the corpus."""
    docs = table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    predictions_df = LanguageClassifier.fit(docs.filter(f"NOT {is_held_out}")).predict(
        docs
    )
    return predictions_df.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document."""
    plan_df = plan_default_mix(table(spark, data_dir, "documents"))
    return plan_df.select("doc_id", "size", "source_size", "target", "taken")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the item with the highest coverage."""
    flagged_df = flag_leaks(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return flagged_df.drop("text", "lang", "source", "n_chars")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content by separating it from its host's template."""
    return extract_main_text(table(spark, data_dir, "pages"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of output and restored text."""
    fim_df = fill_in_middle(table(spark, data_dir, "documents"))
    return fim_df.withColumn("restored", restored_text()).selectExpr(
        "doc_id",
        "n_units AS n",
        "form",
        "prefix_chars",
        "middle_chars",
        "sha2(output, 256) AS output_sha256",
        "sha2(restored, 256) AS restored_sha256",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2 to 4 words with 30 or more occurrences."""
    return find_collocations(table(spark, data_dir, "documents"), top=2000).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "lang_words AS n",
        "score",
    )


def _in_fold(fold: int, of: int) -> str:
    """Build a SQL predicate for membership in ``fold``. A null ``doc_id`` matches no fold."""
    return f"(crc32(string(doc_id)) % {of} <=> {fold})"
