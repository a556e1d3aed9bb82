"""Sharding: balanced byte sizes, contiguous slots, a single shuffle, and a Parquet round trip."""

from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shelfsort.llm import assign_shards, assign_shards_as_stored, write_shards
from tests.expected import group_pairs
from tests.llm.helpers import collect_cases, verify_and_sort_rows

ADDED_COLUMNS = ["size", "shard", "slot"]


@pytest.fixture(scope="module")
def results(spark, docs, tmp_path_factory):
    def write_and_read_shards():
        output_dir = f"{tmp_path_factory.mktemp('shards')}/out"
        write_shards(assign_shards(docs, 4), output_dir)
        return spark.read.parquet(output_dir)

    wide_spark = spark.newSession()
    wide_spark.conf.set("spark.sql.shuffle.partitions", 24)
    wide_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    text_expr = (
        "if(id % 3 = 0, repeat('copy ', 20), repeat(string(id), int(id % 40))) AS text"
    )

    def make_skewed_df(session, partitions):
        return session.range(30_000, numPartitions=partitions).selectExpr(
            "id AS doc_id", text_expr
        )

    # Skewed sort key: a third of the values are equal, and a few are extreme outliers.
    sort_key_expr = (
        "CASE WHEN doc_id % 3 = 0 THEN 7 WHEN doc_id % 100 = 1 THEN NULL"
        " WHEN doc_id < 60 THEN shiftleft(-1L, int(doc_id)) ELSE doc_id - 5000 END AS `my turn`"
    )
    keyed_df = make_skewed_df(spark, 3).selectExpr("*", sort_key_expr)

    dupes_df = make_skewed_df(wide_spark, 5).withColumn(
        "doc_id", F.expr("nullif(doc_id % 3, 0) * doc_id")
    )
    hash_exprs = ("xxhash64(0L, text) AS text_hash", "xxhash64(0L, doc_id) AS id_hash")
    small_df = dupes_df.filter("doc_id IS NULL OR doc_id < 900").selectExpr(
        "*", *hash_exprs
    )
    descending_df = (
        make_skewed_df(wide_spark, 2).filter("doc_id < 500").orderBy(F.desc("doc_id"))
    )

    return collect_cases(
        repeated=lambda: assign_shards(dupes_df, 16).withColumn(
            "task", F.spark_partition_id()
        ),
        exact=lambda: assign_shards(small_df, 7, tolerance=0),
        stored=lambda: assign_shards_as_stored(descending_df, 3),
        ordered=lambda: assign_shards(keyed_df, 16, order_by="my turn"),
        odd=lambda: assign_shards(docs, 4),
        crowded=lambda: assign_shards(make_skewed_df(spark, 2), 16),
        wide=lambda: assign_shards(make_skewed_df(wide_spark, 5), 16).withColumn(
            "task", F.spark_partition_id()
        ),
        single=lambda: assign_shards(docs.filter("row = 0"), 16),
        empty=lambda: assign_shards(docs.limit(0), 16),
        written=write_and_read_shards,
    )


@pytest.mark.parametrize(
    "case, shards",
    [("odd", 4), ("crowded", 16), ("single", 16), ("ordered", 16), ("repeated", 16)],
)
def test_slots_are_contiguous_and_boundaries_are_within_tolerance(
    results, case, shards
):
    actual = results[case]
    for slots in group_pairs((row.shard, row.slot) for row in actual).values():
        assert sorted(slots) == list(range(len(slots)))
    total_bytes = sum(row.size for row in actual)
    tolerance = max(0.001 * total_bytes / shards, max(row.size for row in actual) / 2)
    for shard in range(shards + 1):
        bytes_before = sum(row.size for row in actual if row.shard < shard)
        assert abs(bytes_before - total_bytes * shard / shards) <= tolerance


def test_zero_tolerance_matches_sort_and_prefix_sum(results):
    rows = sorted(
        results["exact"], key=lambda row: (row.text_hash % 2**64, row.id_hash % 2**64)
    )
    offsets = [0, *accumulate(row.size for row in rows)]
    indices = range(len(offsets))
    bounds = [
        min(indices, key=lambda i: abs(offsets[i] - offsets[-1] * k / 7))
        for k in range(7)
    ]
    shards = (bisect_right(bounds, i) - 1 for i in indices)
    expected = [
        (*row[:2], shard, i - bounds[shard])
        for i, row, shard in zip(indices, rows, shards)
    ]
    assert Counter((*row[:2], row.shard, row.slot) for row in rows) == Counter(expected)


def test_heavily_duplicated_row_is_spread_across_tasks(results):
    assert sum(row.doc_id is None for row in results["repeated"]) == 10_000
    assert max(Counter(row.task for row in results["repeated"]).values()) < 3500


def test_presorted_input_keeps_order_without_sort_column(results):
    sorted_rows = sorted(results["stored"], key=lambda row: (row.shard, row.slot))
    assert [row.doc_id for row in sorted_rows] == list(reversed(range(500)))


def test_preserves_row_values_and_computes_size_in_bytes(results, rows):
    for row in verify_and_sort_rows(results["odd"], rows, ADDED_COLUMNS):
        assert row.size == len((row.text or "").encode()) + 1
    assert results["empty"] == []


def test_duplicate_texts_are_adjacent(results):
    sorted_rows = sorted(results["odd"], key=lambda row: (row.shard, row.slot))
    for positions in group_pairs(
        (row.text, i) for i, row in enumerate(sorted_rows)
    ).values():
        assert positions[-1] - positions[0] == len(positions) - 1


def test_orders_by_skewed_column_with_nulls_last(results):
    sorted_rows = sorted(results["ordered"], key=lambda row: (row.shard, row.slot))
    keys = [row["my turn"] for row in sorted_rows]
    assert len(keys) == 30_000 and keys == sorted(
        keys, key=lambda value: (value is None, value)
    )


def test_assignment_is_independent_of_partitioning_and_avoids_task_skew(results):
    assert sorted(row[:-1] for row in results["wide"]) == sorted(
        map(tuple, results["crowded"])
    )
    assert max(Counter(row.task for row in results["wide"]).values()) < 3000


def test_written_shards_round_trip(results):
    def get_assignments(rows):
        return {row.row: (row.text, row.shard, row.slot) for row in rows}

    assert get_assignments(results["written"]) == get_assignments(results["odd"])


def test_documents_are_shuffled_once(docs, capsys):
    assign_shards(docs, 2, tolerance=1).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
