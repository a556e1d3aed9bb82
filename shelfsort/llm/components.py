"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsort.functions.sql import aggregate
from shelfsort.llm.scratch import ScratchSpace
from shelfsort.operators.lookup import with_group_totals


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must be materialized, deduplicated, and directed from a ``node`` to a smaller
    ``root``. The smallest node of a component has no output row. The edge count never increases,
    and in practice the number of iterations is logarithmic in the length of the longest path.
    """
    while not _is_star_forest(edges):
        large_star = (
            with_group_totals(_symmetrize_edges(edges), "node", "min(other) AS lowest")
            .filter("other > node")
            .selectExpr("other AS node", "least(node, lowest) AS root")
        )
        small_star = with_group_totals(
            scratch.store(large_star.distinct()).frame, "node", "min(root) AS lowest"
        ).selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        edges = scratch.store(small_star.distinct()).frame
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    agg_exprs = ("bool_or(other < node) AS hangs", "count(*) AS neighbours")
    node_stats = aggregate(_symmetrize_edges(edges), ["node"], *agg_exprs)
    return node_stats.filter("hangs AND neighbours > 1").isEmpty()
