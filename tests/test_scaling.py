"""Scalability tests for large, skewed input: joins, row numbering, sketches and query plans."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest

from shelfsort.operators.corpus import Corpus
from shelfsort.operators.keys import KEY
from shelfsort.operators.lookup import Lookup
from shelfsort.operators.ordering import with_sorted_position, with_random_position
from shelfsort.operators.sketches import build_distinct_key_cube, find_frequent_keys
from shelfsort.operators.tfidf import with_dot_products
from shelfsort.queries import annotation, decisions, inputs, rules
from shelfsort.session import collect_bounded, materialize, get_shared_folder
from shelfsort.tuning import BROADCAST_BYTES, WORDWISE_CHARS
from tests import brute_force as brute
from tests.expected import group_pairs, truncate_to_month
from tests.helpers import assert_rows_equal, create_keys_df, traffic


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("uses", ["n", None], ids=["uses known", "uses counted"])
def test_large_lookup_join_spreads_hot_key_across_partitions(spark, set_conf, uses):
    set_conf(BROADCAST_BYTES.name, 1000)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(6000, numPartitions=8).selectExpr("id", key_expr)
    lookup_df = (
        skewed_df.filter("key < 5000")
        .groupBy("key")
        .count()
        .selectExpr("key", "count AS n")
    )

    joined_df = Lookup.store(lookup_df, ["key"], uses).attach(skewed_df, "n")
    actual_rows = joined_df.selectExpr(
        "id", "n", "spark_partition_id() AS task"
    ).collect()
    expected_rows = [
        (i, (2000, 1 if i < 5000 else None, None)[i % 3]) for i in range(6000)
    ]
    assert sorted(row[:2] for row in actual_rows) == expected_rows
    assert max(Counter(row.task for row in actual_rows).values()) < 1000


def test_word_level_scoring_does_not_collect_rare_words_to_driver(spark, set_conf):
    def with_gram_weights(grams_df):
        idf_expr = "nullif(pmod(hash(gram), 7), 0) / 2 AS idf"
        return grams_df.selectExpr(
            "*", idf_expr, "array(sin(hash(gram)), cos(hash(gram))) AS loadings"
        )

    # Synthetic names, each containing a unique word. Every third name has repeated n-grams.
    name_expr = "concat_ws(' ', 'green tea', id, if(id % 3 = 0, 'teas', NULL))"
    corpus = Corpus.of(spark.range(50_000).selectExpr(f"{name_expr} AS {KEY}"))
    gram_level_df = with_dot_products(corpus, with_gram_weights, width=2)
    set_conf(WORDWISE_CHARS.name, 0)
    with traffic(spark) as transferred:
        word_level_df = materialize(
            with_dot_products(corpus, with_gram_weights, width=2)
        )
    assert 0 < transferred["to_driver"] < 16 * corpus.size
    columns = (KEY, "_dots[0]", "_dots[1]", "norm", "unseen_grams")
    assert_rows_equal(
        word_level_df.selectExpr(*columns), gram_level_df.selectExpr(*columns).collect()
    )


def test_sorted_positions_are_contiguous_across_partitions(spark, set_conf, expected):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    keys_df = create_keys_df(spark, expected.keys).selectExpr(
        "*", f"length({KEY}) % 2 AS odd"
    )
    strata = group_pairs((len(key) % 2, key) for key in sorted(expected.keys))
    expected_rows = [
        (key, odd, i) for odd, keys in strata.items() for i, key in enumerate(keys)
    ]
    assert_rows_equal(with_sorted_position(keys_df, ["odd"]), expected_rows)


def test_random_positions_depend_on_seed_but_not_partitioning(spark, expected):
    keys_df = create_keys_df(spark, expected.keys)
    baseline_rows = with_random_position(keys_df, [], seed=-3).collect()
    assert sorted(row.position for row in baseline_rows) == list(
        range(len(expected.keys))
    )
    assert_rows_equal(
        with_random_position(keys_df.repartition(5), [], seed=-3), baseline_rows
    )
    assert set(with_random_position(keys_df, [], seed=4).collect()) != set(
        baseline_rows
    )


def test_audit_sample_is_representative_of_all_keys(spark, sample_tables):
    decision_rows = decisions.final_decision(spark, sample_tables).collect()
    strata = group_pairs(
        (row.super_category_source, row[KEY]) for row in sorted(decision_rows)
    )
    sample = decisions.audit_sample(spark, sample_tables).collect()
    assert sum(row.sample_weight for row in sample) == pytest.approx(len(decision_rows))
    for source, keys in strata.items():
        sampled_keys = {
            row[KEY] for row in sample if row.super_category_source == source
        }
        assert sampled_keys <= set(keys) and len(sampled_keys) == min(100, len(keys))
        if len(sampled_keys) == 100:
            assert 30 <= len(sampled_keys & set(keys[: len(keys) // 2])) <= 70


def test_distinct_estimates_are_exact_at_low_cardinality(spark, odd_tables, expected):
    groups = group_pairs(
        ((retailer, month_start), brute.key(row.category_name))
        for row in expected.rows
        if brute.key(row.category_name)
        for retailer in (row.retailer, None)
        for month_start in (truncate_to_month(row.received_at), None)
    )
    expected_rows = [
        (*group, len(keys), len(set(keys))) for group, keys in groups.items()
    ]
    assert_rows_equal(inputs.approx_unique_keys(spark, odd_tables), expected_rows)


def test_distinct_estimates_are_close_at_high_cardinality_and_ignore_duplicates(spark):
    def estimate_distinct(num_rows):
        keyed_df = spark.range(num_rows).selectExpr(
            "'R1' AS shop", f"string(id % 150000) AS {KEY}"
        )
        return build_distinct_key_cube(keyed_df, ["shop"]).first().approx_keys

    assert (
        estimate_distinct(150_000)
        == estimate_distinct(400_000)
        == pytest.approx(150_000, rel=0.05)
    )


def test_frequent_keys_exclude_long_tail(spark):
    key_expr = """CASE WHEN id % 1000 < 300 THEN 'hot' WHEN id % 1000 < 305 THEN 'at the limit'
        WHEN id % 1000 < 308 THEN 'below' ELSE string(id) END"""
    actual_rows = find_frequent_keys(
        spark.range(200_000).selectExpr(f"{key_expr} AS {KEY}")
    ).collect()
    counts = {row[KEY]: row.approx_rows for row in actual_rows}
    assert counts == pytest.approx({"hot": 60_000, "at the limit": 1000}, abs=200)
    assert {row.total_rows for row in actual_rows} == {200_000}


def test_frequent_keys_are_exact_for_small_table(spark, odd_tables, expected):
    total = expected.keys.total()
    expected_rows = [
        (key, count, total)
        for key, count in expected.keys.items()
        if count >= 0.0045 * total
    ]
    assert_rows_equal(inputs.approx_frequent_keys(spark, odd_tables), expected_rows)


@pytest.mark.parametrize(
    "job",
    [
        rules.rule_scores,
        rules.rule_keyword_hits,
        rules.rule_exclusions,
        annotation.candidate_keys,
    ],
    ids=lambda job: job.__name__,
)
def test_rules_read_one_column_and_run_on_distinct_keys_only(
    spark, odd_tables, capsys, job
):
    post_shuffle, pre_shuffle = get_query_plan(job(spark, odd_tables), capsys).split(
        "Exchange"
    )
    assert "regexp_replace" in post_shuffle and "regexp_replace" not in pre_shuffle
    assert "ReadSchema: struct<category_name:string>" in pre_shuffle


def test_rows_are_labelled_without_shuffle_or_python_udf(spark, odd_tables, capsys):
    plan = get_query_plan(decisions.classify_product_names(spark, odd_tables), capsys)
    assert "BroadcastHashJoin" in plan
    assert not re.search("Exchange (hash|range|Single)|Python", plan)


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3 labels"):
        collect_bounded(spark.range(10**12), 3, "labels")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
