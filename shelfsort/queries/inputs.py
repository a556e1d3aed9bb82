"""Pre-run input profiling: key statistics, data quality and config validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsort.functions.numbers import month_start
from shelfsort.operators.configs import validate_configs
from shelfsort.operators.keys import count_keys, with_key
from shelfsort.operators.reports import profile_input_quality
from shelfsort.operators.sketches import build_distinct_key_cube, find_frequent_keys
from shelfsort.sources.catalog import Catalog


def unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct trimmed names with row counts. The scorers only process these keys."""
    return count_keys(Catalog(spark, data_dir).table("category_rows"))


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows and problematic names per retailer, to be fixed upstream."""
    return profile_input_quality(Catalog(spark, data_dir).table("category_rows"))


def approx_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct key counts by retailer, by month and overall, for cluster sizing."""
    keyed_df = with_key(Catalog(spark, data_dir).table("category_rows"))
    with_month_df = keyed_df.selectExpr(
        "*", f"{month_start('received_at')} AS month_start"
    )
    return build_distinct_key_cube(with_month_df, ["retailer", "month_start"])


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys covering at least 0.5% of rows, where misclassification has the most impact."""
    return find_frequent_keys(with_key(Catalog(spark, data_dir).table("category_rows")))


def run_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective settings or the rejection reason for each config file."""
    return validate_configs(Catalog(spark, data_dir).table("run_configs"))
