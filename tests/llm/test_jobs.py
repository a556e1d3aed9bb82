"""Test the built-in corpus jobs and the pipeline on the sample tables and edge-case rows."""

import html
import re
import zlib
from collections import Counter
from statistics import fmean

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfsort.llm import mixed_rows, queries, queries_sql, visible_text
from shelfsort.llm.scratch import store
from tests.expected import group_pairs
from tests.helpers import ConcurrentResults, assert_rows_equal, run_jobs
from tests.llm import brute_force as brute
from tests.llm import made_up
from tests.llm.helpers import verify_retained_rows, table

EXPECTED_SCHEMAS = {
    corpus_pipeline.run: f"{queries.SCHEMAS['documents']}, size bigint, shard int, slot bigint",
    queries.repeated_passages: (
        "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    ),
    queries.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, distance double"
    ),
    queries.shard_manifest: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int"
    ),
    queries.language_model_scores: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    ),
    queries.near_duplicate_groups: (
        "doc_id bigint, n_shingles bigint, component_id bigint, component_size bigint"
    ),
    queries.url_verdicts: (
        "page_id bigint, host string, path string, rule string, verdict string, log_ratio double, "
        "block_probability double"
    ),
    queries.page_content: (
        "page_id bigint, host string, n_lines bigint, n_dropped bigint, kept_text string"
    ),
    queries.predicted_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.source_mix: (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    ),
    queries.benchmark_leaks: (
        "doc_id bigint, contaminated boolean, n_items bigint, item_id bigint, containment double, "
        "n_short_items bigint"
    ),
    queries.main_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.infilling_examples: (
        "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
        "output_sha256 string, restored_sha256 string"
    ),
    queries.top_collocations: (
        "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, "
        "score bigint"
    ),
}

REFERENCE_SQL = {
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES_SQL,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.benchmark_leaks: queries_sql.BENCHMARK_LEAKS_SQL,
    queries.infilling_examples: queries_sql.INFILLING_EXAMPLES_SQL,
    queries.top_collocations: queries_sql.TOP_COLLOCATIONS_SQL,
}


@pytest.fixture(scope="module")
def results(spark, sample_tables):
    return run_jobs(spark, sample_tables, EXPECTED_SCHEMAS)


@pytest.fixture(scope="module")
def sample(spark, sample_tables):
    return {
        row.doc_id: row
        for row in queries.table(spark, sample_tables, "documents").collect()
    }


@pytest.fixture(scope="module")
def stages(spark, docs, tmp_path_factory):
    """Collect each stage's output, run in sequence on edge-case rows and alone on empty input."""
    data_dir = tmp_path_factory.mktemp("corpus")
    items = table(spark, made_up.ITEM_SCHEMA, made_up.make_benchmark_items())
    items.write.parquet(f"{data_dir}/benchmark.parquet")
    pipelines = {"odd": (docs, corpus_pipeline.STAGES)}
    pipelines |= {
        stage[0]: (docs.limit(0), [stage]) for stage in corpus_pipeline.STAGES
    }

    def run_stages(case):
        (df, pipeline), outputs = pipelines[case], []
        for _, stage in pipeline:
            df = store(stage(spark, df, str(data_dir))).frame
            outputs.append(df.collect())
        return outputs

    return ConcurrentResults(run_stages, pipelines)


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS, ids=lambda job: job.__name__)
def test_job_returns_expected_schema_and_one_row_per_id(
    results, spark, sample_tables, job
):
    result = results[job]
    assert ", ".join(map(" ".join, result.dtypes)) == EXPECTED_SCHEMAS[job]
    if job not in (corpus_pipeline.run, queries.top_collocations):
        key = result.columns[0]
        input_df = queries.table(
            spark, sample_tables, "pages" if key == "page_id" else "documents"
        )
        assert_rows_equal(result.select(key), input_df.select(key).collect())


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(sample_tables, results, job):
    with duckdb.connect() as conn:
        for name in queries.SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample_tables}/{name}.parquet'")
        assert_rows_equal(results[job], conn.sql(REFERENCE_SQL[job]).fetchall())


def test_quality_verdicts_agree_with_manual_labels(results, spark, sample_tables):
    labels = spark.read.parquet(f"{sample_tables}/labels.parquet")
    labeled_df = (
        results[queries.quality_verdicts]
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    kept_by_label = group_pairs((row.quality, row.kept) for row in labeled_df.collect())
    assert fmean(kept_by_label[1]) > 0.98 and fmean(kept_by_label[0]) < 0.15


def test_models_generalize_to_held_out_folds(results, sample):
    def verify_holdout(job, fold, n_folds):
        rows = results[job].collect()
        assert all(
            r.held_out == (zlib.crc32(b"%d" % r.doc_id) % n_folds == fold) for r in rows
        )
        return [row for row in rows if row.held_out]

    predictions = verify_holdout(queries.predicted_languages, 0, n_folds=5)
    assert fmean(row.lang_pred == sample[row.doc_id].lang for row in predictions) > 0.98
    scores = verify_holdout(queries.language_model_scores, 2, n_folds=7)
    assert sum(row.score for row in scores) > sum(row.base_score for row in scores)
    total_tokens = sum(len(brute.words(doc.text)) + 1 for doc in sample.values())
    assert scores[0].train_tokens == total_tokens - sum(row.n_tokens for row in scores)


def test_page_content_drops_only_lines_repeated_within_host(
    results, spark, sample_tables
):
    pages = queries.table(spark, sample_tables, "pages")
    lines_df = pages.select(
        "page_id", F.split(visible_text("html"), "\n").alias("lines")
    )
    rows = results[queries.page_content].join(lines_df, "page_id").collect()
    counts = Counter(
        (row.host, line) for row in rows for line in set(map(str.strip, row.lines))
    )
    pages_per_host = Counter(row.host for row in rows)
    for row in rows:
        limit = max(1, pages_per_host[row.host] // 50)
        expected = [
            s
            for s in row.lines
            if not s.strip() or counts[row.host, s.strip()] <= limit
        ]
        assert row.kept_text == "\n".join(expected)
    assert any(row.n_dropped for row in rows)


def test_manifest_contains_text_checksums(results, sample):
    for row in results[queries.shard_manifest].collect():
        assert row.text_crc32 == zlib.crc32(sample[row.doc_id].text.encode())


def test_pipeline_shards_documents_without_modifying_them(results, sample):
    actual = results[corpus_pipeline.run].collect()
    assert all(row[:5] == sample[row.doc_id] for row in actual)
    assert set(Counter(row.text for row in actual).values()) == {1, 2}
    assert (
        len({(row.shard, row.slot) for row in actual}) == len(actual) > len(sample) / 2
    )


def test_each_stage_outputs_expected_rows(stages, rows):
    *filtered, sharded = stages["odd"]
    valid, deduped, clean, mixed = (
        verify_retained_rows(output, rows) for output in filtered
    )
    assert set(range(len(rows))) > set(valid) > set(deduped) > set(clean) >= set(mixed)
    assert not any(re.search(r" \| |!! ", rows[i].text) for i in valid)
    shingle_sets = [
        brute.shingles(brute.words(brute.ascii_lower(rows[i].text)), 5) for i in valid
    ]
    assert len(deduped) == len(set(map(frozenset, brute.groups(shingle_sets, 0.8))))
    items = made_up.make_benchmark_items()
    leaks = {
        i: brute.find_contaminating_items(rows[i].text, items, 5, 0.8) for i in deduped
    }
    assert clean == [i for i in deduped if all(is_short for *_, is_short in leaks[i])]
    assert max(Counter(mixed).values()) == 2
    assert sorted(row.row for row in sharded) == mixed


def test_shards_preserve_mix_order(stages, spark, docs):
    *_, clean, _, sharded = stages["odd"]
    mix = mixed_rows(
        queries.plan_default_mix(spark.createDataFrame(clean, docs.schema))
    ).collect()
    shard_order = [
        row.row for row in sorted(sharded, key=lambda row: (row.shard, row.slot))
    ]
    assert shard_order == [row.row for row in mix]
    assert all(prev != curr for prev, curr in zip(shard_order, shard_order[1:]))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(stages, name):
    assert stages[name] == [[]]


def test_main_text_matches_article_element(results, spark, sample_tables):
    pages = queries.table(spark, sample_tables, "pages").select("page_id", "html")
    for row in results[queries.main_texts].join(pages, "page_id").collect():
        article = re.search("(?s)<article>.*</article>", row.html).group()
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
