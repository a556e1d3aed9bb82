"""Parsing, column inference and classification for CSV and workbook uploads of any layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsort.plans.ingest import ingest_workbooks
from shelfsort.plans.uploads import classify_uploads
from shelfsort.session import materialize, new_scratch_path
from shelfsort.sources.catalog import Catalog
from shelfsort.sources.files import write_and_reload
from shelfsort.sources.uploads import (
    choose_columns,
    parse_uploads,
    get_rejected_files,
    explode_upload_cells,
)

RANGE_LIST_SCHEMA = (
    "sku string, category_name string, units bigint, price double, listed_at timestamp_ntz, "
    "active boolean"
)


def csv_upload_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells of readable uploads and quarantine other files with a rejection reason."""
    parsed_df = materialize(
        parse_uploads(Catalog(spark, data_dir).table("category_files"))
    )
    get_rejected_files(parsed_df, "rejection").write.parquet(
        new_scratch_path(spark, "rejected-uploads")
    )
    return explode_upload_cells(parsed_df)


def infer_category_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and inferred category column of each upload."""
    files_df = choose_columns(
        parse_uploads(Catalog(spark, data_dir).table("category_files"))
    )
    return files_df.selectExpr(
        "file_id",
        "status",
        "header[column_no - 1] AS chosen_column",
        "chosen_by",
        "bigint(array_size(records)) AS n_records",
    )


def classify_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid upload separately and write its records with their original cells."""
    catalog = Catalog(spark, data_dir)
    uploads = classify_uploads(catalog.table("category_files"), catalog.taxonomy())
    output_dir = new_scratch_path(spark, "uploads")
    uploads.rejected.write.parquet(f"{output_dir}/quarantine")
    return write_and_reload(uploads.records, f"{output_dir}/records").drop(
        "header", "cells"
    )


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records from valid range lists, plus a ``record_no`` 0 row per rejected file."""
    workbooks_df = Catalog(spark, data_dir).table("category_workbooks")
    output_dir = new_scratch_path(spark, "range-lists")
    records_df, quarantine_df = ingest_workbooks(
        workbooks_df.withColumnRenamed("workbook_id", "file"),
        RANGE_LIST_SCHEMA,
        category_column="category_name",
        table_path=f"{output_dir}/records.parquet",
        quarantine_path=f"{output_dir}/quarantine.parquet",
    )
    accepted_df = records_df.selectExpr(
        "file", "record_no", "'ok' AS status", "* EXCEPT (file, record_no)"
    )
    rejected_df = quarantine_df.selectExpr(
        "file", "0L AS record_no", "reason AS status"
    )
    return accepted_df.unionByName(rejected_df, True).withColumnRenamed(
        "file", "workbook_id"
    )
