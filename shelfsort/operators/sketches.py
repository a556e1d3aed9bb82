"""Single-pass sketch estimates whose memory and shuffle size do not grow with key cardinality."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsort.functions.sql import aggregate, literal
from shelfsort.operators.keys import KEY

# A theta sketch of 2**14 hashes is exact up to that many keys, and within about 0.8% beyond.
_THETA_BITS = 14

# A frequent-items sketch with m counters has a count error of at most this factor * total rows / m.
_FREQUENCY_ERROR_FACTOR = 3.5


def build_distinct_key_cube(
    keyed_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute exact ``n_rows`` and estimated ``approx_keys`` over a cube of non-null dimensions.

    The rows are sketched once at the finest grain, and subtotals merge those sketches.
    """
    base_sketches = aggregate(
        keyed_df.filter(f"{KEY} <> ''"),
        dimensions,
        "count(*) AS n_rows",
        f"theta_sketch_agg({KEY}, {_THETA_BITS}) AS sketch",
    )
    return base_sketches.cube(*dimensions).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr(
            f"theta_sketch_estimate(theta_union_agg(sketch, {_THETA_BITS})) AS approx_keys"
        ),
    )


def find_frequent_keys(
    keyed_df: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return all keys with at least ``min_share`` of the rows, none below it by over ``tolerance``.

    The error in ``approx_rows`` is at most ``tolerance / 2`` times the exact ``total_rows``.
    """
    n_counters = math.ceil(2 * _FREQUENCY_ERROR_FACTOR / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    sketched = keyed_df.filter(f"{KEY} <> ''").selectExpr(
        f"approx_top_k({KEY}, {top_k}, {max(n_counters, top_k)}) AS top",
        "count(*) AS total_rows",
    )
    return sketched.selectExpr(
        f"inline(top) AS ({KEY}, approx_rows)", "total_rows"
    ).filter(f"approx_rows >= total_rows * {literal(min_share - tolerance / 2)}")
