"""Pipeline resume: a rerun skips checkpointed stages unless their inputs have changed."""

import json

import pytest

import corpus_pipeline


@pytest.fixture
def resumed(spark, tmp_path, monkeypatch):
    """Return a runner for three cheap stages that reports the executed stages and output ids."""
    texts_df = spark.range(12, numPartitions=2).selectExpr("id", "'four' AS text")
    texts_df.withColumnRenamed("id", "doc_id").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    texts_df.withColumnRenamed("id", "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    def run(last_condition="doc_id > 1"):
        executed = []

        def make_stage(name, condition):
            def filter_docs(spark, docs, sf_dir):
                executed.append(name)
                return docs.filter(condition)

            return name, filter_docs

        filters = {
            "first": "doc_id % 2 > 0",
            "second": "doc_id % 3 > 0",
            "last": last_condition,
        }
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [make_stage(*kv) for kv in filters.items()]
        )
        monkeypatch.setattr(corpus_pipeline, "SIDE_TABLES", {"second": ["benchmark"]})
        result = corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), f"{tmp_path}/work"
        )
        return executed, sorted(row.doc_id for row in result.collect())

    return run


def test_rerun_resumes_from_failed_stage(resumed, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        resumed("if(doc_id = 11, raise_error('stopped'), true)")
    assert resumed() == (["last"], [5, 7, 11])
    assert resumed() == ([], [5, 7, 11])
    manifests = {
        path.stem: json.loads(path.read_text()) for path in tmp_path.glob("work/*.json")
    }
    counts = {
        name: (stats["rows"], stats["text_bytes"]) for name, stats in manifests.items()
    }
    assert counts == {"first": (6, 24), "second": (4, 16), "last": (3, 12)}


def test_new_input_file_invalidates_consuming_and_downstream_stages(
    spark, resumed, tmp_path
):
    def append_row(table, id_column):
        row_df = spark.range(13, 14).selectExpr(f"id AS {id_column}", "'more' AS text")
        row_df.write.parquet(f"{tmp_path}/{table}.parquet", mode="append")

    assert resumed("false") == (["first", "second", "last"], [])
    append_row("benchmark", "item_id")
    assert resumed() == (["second", "last"], [5, 7, 11])
    append_row("documents", "doc_id")
    assert resumed() == (["first", "second", "last"], [5, 7, 11, 13])
