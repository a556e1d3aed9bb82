"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full text of every row output by the
previous stage. All stages except the last preserve the input columns, regardless of their names.
Null ids, languages and sources are treated as regular values, and empty input gives empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfsort.llm import (
    QualityModel,
    assign_shards_as_stored,
    decontaminate,
    drop_near_duplicates,
    mixed_rows,
)
from shelfsort.llm.columns import unnest_input, nest_input
from shelfsort.llm.queries import SHARDS, plan_default_mix, table
from shelfsort.llm.resume import run_checkpointed_stage
from shelfsort.llm.scratch import ScratchSpace, store


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out null, short and repetitive texts, and outliers per language and source.

    Texts exactly at a threshold are kept. Duplicate rows are either all kept or all dropped.
    """
    return QualityModel.fit(docs).filter(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the smallest id.

    Texts with no words are never considered duplicates and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least 80% of the shingles of any item in the ``benchmark`` table.

    Null texts are kept, as are texts that only match items shorter than a shingle, such as "Yes".
    """
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows with the default source mix, returning each row zero, one or two times.

    Rows are returned in mix order, with ties broken by source. Texts with no words are excluded.
    """
    return unnest_input(
        mixed_rows(plan_default_mix(nest_input(docs, "doc_id", "source", "text")))
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and a unique ``slot`` to all rows, even duplicate or textless ones.

    Shards and slots follow storage order, which is the mix order and has no ties. Each shard
    therefore preserves the source proportions, and repeated rows are one epoch apart.
    """
    return assign_shards_as_stored(docs, SHARDS)


STAGES = [
    ("quality_rules", keep_sound_documents),
    ("ngram_jaccard_join", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", cut_into_shards),
]

# Additional input tables that each stage reads besides the documents.
SIDE_TABLES = {"benchmark_decontamination": ["benchmark"]}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory."""
    docs = table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir)).frame
        return store(final_stage(spark, docs, sf_dir)).frame


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output and its size metadata in ``folder``.

    Reruns skip completed stages whose input files are unchanged. Changes to a stage's code are
    not detected, so use a new folder after making one.
    """
    docs = table(spark, sf_dir, "documents")
    path = f"{sf_dir}/documents.parquet"
    for name, stage in STAGES:
        input_paths = [
            path,
            *(
                f"{sf_dir}/{side_table}.parquet"
                for side_table in SIDE_TABLES.get(name, ())
            ),
        ]
        path = run_checkpointed_stage(
            spark, folder, name, input_paths, partial(stage, spark, docs, sf_dir)
        )
        docs = spark.read.parquet(path)
    return docs
