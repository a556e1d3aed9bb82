"""Classify many uploaded CSV files in one job, scoring each file independently."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfsort.functions.labels import OTHER
from shelfsort.functions.sql import aggregate
from shelfsort.operators.decision import assign_final_labels, join_labels_to_rows
from shelfsort.operators.keys import count_keys
from shelfsort.plans.scoring import score_keys
from shelfsort.session import materialize
from shelfsort.settings import DEFAULT_SETTINGS, Settings
from shelfsort.sources.uploads import (
    choose_columns,
    parse_uploads,
    get_rejected_files,
    explode_upload_records,
)
from shelfsort.taxonomy import Taxonomy

RECORD_SCHEMA = (
    "file_id bigint, record_no bigint, header array<string>, cells array<string>, "
    "category_name string, super_category string, super_category_confidence double, "
    "super_category_source string"
)
RECEIPT_SCHEMA = (
    "file_id bigint, status string, input_rows bigint, unique_categories bigint, "
    "classified_rows bigint, other_rows bigint"
)


@dataclass(frozen=True)
class ClassifiedUploads:
    """Classified ``records`` from valid files, per-file ``receipts``, and ``rejected`` files."""

    records: DataFrame
    receipts: DataFrame
    rejected: DataFrame


def classify_uploads(
    files: DataFrame, taxonomy: Taxonomy, settings: Settings = DEFAULT_SETTINGS
) -> ClassifiedUploads:
    """Classify uploads with rules and prototypes, computing document frequencies per file."""
    parsed_files = materialize(choose_columns(parse_uploads(files)))
    records = explode_upload_records(parsed_files.filter("status = 'ok'")).selectExpr(
        "file_id",
        "record_no",
        "header",
        "cells",
        "get(cells, column_no - 1) AS category_name",
    )
    records = materialize(records)
    votes = score_keys(count_keys(records, by=["file_id"]), taxonomy, within="file_id")
    decisions = materialize(assign_final_labels(votes, settings))
    return ClassifiedUploads(
        records=join_labels_to_rows(
            records, decisions, "category_name", within="file_id"
        ),
        receipts=_build_receipts(parsed_files, decisions),
        rejected=get_rejected_files(parsed_files, "status"),
    )


def _build_receipts(parsed_files: DataFrame, decisions: DataFrame) -> DataFrame:
    counts_by_file = aggregate(
        decisions,
        ["file_id"],
        "count(*) AS unique_categories",
        "sum(n_rows) AS classified_rows",
        f"sum(if(super_category = '{OTHER}', n_rows, 0)) AS other_rows",
    )
    files = parsed_files.selectExpr(
        "file_id", "status", "bigint(array_size(records)) AS input_rows"
    )
    count_columns = ("input_rows", "unique_categories", "classified_rows", "other_rows")
    return files.join(counts_by_file, "file_id", "left").selectExpr(
        "file_id",
        "status",
        *(
            f"if(status = 'ok', coalesce({name}, 0), NULL) AS {name}"
            for name in count_columns
        ),
    )
