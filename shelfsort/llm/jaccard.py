"""An exact Jaccard self-join of shingle sets using vertical partitioning (Rong et al., 2017).

The shingle fingerprint space is range-partitioned into fragments, which splits every set into
segments. The overlap of two sets is computed per fragment and then summed.

Candidate pairs are pruned by filters that introduce no false negatives:

* Prefix filter: two similar sets share one of their rarest shingles (Xiao et al., 2008). Most
  documents have rarest shingles that occur nowhere else, and are excluded from the join.
* Documents with identical sets are deduplicated into one node.
* Nodes already in the same connected component are not compared. In each rare shingle's posting
  list, a few leaders are compared with all other members and then removed; each pass uses more
  leaders. A cluster of near-duplicates thus costs a few comparisons per member, whatever its size.
* A parity sketch bounds the overlap before any segments are shuffled: first XOR-folded to 64 bytes,
  then at a width that grows with the set. This prunes most pairs of pages that share a template.

Long posting lists are split into tiles to limit skew, and tasks are sized by comparison count.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfsort.functions.sql import aggregate, literal, unpack
from shelfsort.llm.blocks import Block, Columns, tokenize
from shelfsort.llm.columns import DOC_KEY, unnest_input, nest_input, to_exact_fraction
from shelfsort.llm.components import connected_components
from shelfsort.llm.counting import ValueLookup, bucket_bits, count_keys
from shelfsort.llm.scratch import ScratchSpace, StoredTable, store
from shelfsort.llm.words import (
    combine_fingerprints,
    start_offsets,
    concat_ranges,
    sort_fingerprints,
    window_starts,
    window_fingerprints,
)
from shelfsort.operators.lookup import measured, with_group_totals

_SET_SCHEMA = (
    "doc_id bigint, text_hash bigint, size bigint, node binary, segments array<array<bigint>>, "
    "n_shared bigint, prefix array<bigint>, parity array<bigint>, sketch array<bigint>"
)
_PARITY_WORDS = 8
_FIRST_LEADERS, _LEADER_GROWTH = 4.0, 16

# Minimum number of sketch bits for each shingle that a similar set may be missing.
_SKETCH_BITS = 16

# Target number of posting list members per tile. Each tile gets a copy of the list's leaders.
_TILE_MEMBERS = 128

# Target number of posting or shingle comparisons per task.
_COMPARISONS_PER_TASK = 1 << 21

# Approximate cost of shuffling and sorting one posting, measured in comparisons.
_POSTING_COST = 16


def similarity_groups(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, fragments: int = 8
) -> DataFrame:
    """Group documents transitively connected by a Jaccard similarity of at least ``similarity``.

    A document's set consists of its distinct shingles of ``shingle_words`` words, ASCII-lowercased.
    A shorter text forms a single shingle. A null text or one without words has an empty set and
    matches nothing. Duplicate rows are treated like any other copies, and only ``doc_id`` and
    ``text`` are read. ``fragments`` affects only the execution plan.

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
        the group; null only if all ids are null) and ``component_size`` (the group's row count).
    """
    return _group_near_duplicates(
        docs, shingle_words, similarity, fragments
    ).selectExpr(
        "doc.doc_id",
        "size AS n_shingles",
        "keeper.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, fragments: int = 8
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the :func:`similarity_groups`.

    Null ids sort last. Texts without words match nothing, so all of them are kept. If the row to
    keep has duplicates, each task emits at most one, so they are never all shuffled to one task.
    """
    grouped = _group_near_duplicates(docs, shingle_words, similarity, fragments).filter(
        "component_size > 1"
    )
    doc_counts = aggregate(
        grouped, ["doc", "doc = keeper AS stays"], "count(*) AS repeats"
    )
    duplicates = store(
        doc_counts.filter("NOT stays OR repeats > 1"), "count_if(stays) AS keepers"
    )
    rows = nest_input(docs, f"{DOC_KEY} AS doc")
    deduplicated = rows.join(
        measured(duplicates.frame.select("doc")), "doc", "left_anti"
    )
    if duplicates.totals["keepers"]:
        canonical_keys = measured(duplicates.frame.filter("stays").select("doc"))
        deduplicated = deduplicated.unionByName(
            rows.join(canonical_keys, "doc", "left_semi").dropDuplicates(["doc"])
        )
    return unnest_input(deduplicated)


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, fragments: int = 8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs underlying :func:`similarity_groups`.

    Documents with identical sets form one equivalence class. The number of pairs is quadratic in
    the size of a near-duplicate cluster, so prefer the groups when they are sufficient.

    Returns:
        Two DataFrames. The first has the pairs of classes, ``one`` and ``other``, with their exact
        ``similarity``. The second has each input row's ``doc_id`` and ``class_key``, which is null
        if the document shares too few shingles to match any other.
    """
    threshold = to_exact_fraction(similarity, "similarity")
    with ScratchSpace(docs.sparkSession) as scratch:
        sets, nodes = _build_shingle_sets(
            docs, shingle_words, threshold, fragments, scratch
        )
        postings = _build_postings(nodes).selectExpr("*", "node AS component")
        posting_lists = _choose_leaders(postings, threshold, math.inf, scratch)
        edges = _find_similar_pairs(
            posting_lists, nodes, threshold, scratch
        ).selectExpr("one", "other", "overlap / (sizes - overlap) AS similarity")
        return (
            store(edges).frame,
            store(sets.selectExpr("doc_id", "node AS class_key")).frame,
        )


def _build_shingle_sets(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    fragments: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Materialize the ``_SET_SCHEMA`` rows per document, and the same sets deduplicated by ``node``."""
    if min(width, fragments) < 1:
        raise ValueError("shingle_words and fragments must be at least 1.")
    with ScratchSpace(docs.sparkSession) as count_scratch:
        corpus = tokenize(docs, count_scratch, lower=True)
        bits = bucket_bits(docs.sparkSession, corpus.totals["words"])
        shingle_counts = count_keys(
            corpus.frame,
            lambda block: _distinct_shingles(block, width)[0],
            bits,
            count_scratch,
        )
        set_rows = shingle_counts.apply(
            partial(_build_set_rows, width, threshold, fragments), _SET_SCHEMA
        )
        sets = scratch.store(set_rows).frame
    nodes = (
        sets.filter("node IS NOT NULL")
        .drop("doc_id", "text_hash")
        .dropDuplicates(["node"])
    )
    return sets, scratch.store(nodes).frame


def _group_near_duplicates(
    docs: DataFrame, width: int, similarity: float, fragments: int
) -> DataFrame:
    """Return each row's ``doc`` key, set ``size``, canonical ``keeper`` key and ``component_size``."""
    threshold = to_exact_fraction(similarity, "similarity")
    with ScratchSpace(docs.sparkSession) as scratch:
        sets, nodes = _build_shingle_sets(docs, width, threshold, fragments, scratch)
        roots = _find_components(nodes, threshold, scratch)
        rows = sets.selectExpr("struct(doc_id, text_hash) AS doc", "size", "node")
        members = _with_component(rows.filter("node IS NOT NULL"), roots)
        canonical_expr = "min(struct(doc.doc_id IS NULL, doc)).doc AS keeper"
        grouped = with_group_totals(
            members, "component", canonical_expr, "count(*) AS component_size"
        )
        singletons = rows.filter("node IS NULL").selectExpr(
            "*", "doc AS keeper", "1L AS component_size"
        )
        return store(
            singletons.unionByName(grouped.drop("component")).drop("node")
        ).frame


def _build_postings(nodes: DataFrame) -> DataFrame:
    """Explode each node's prefix (its rarest shingles) into postings.

    ``rest`` is the number of shared shingles from this one onward, in order of increasing frequency.
    """
    return nodes.selectExpr("*", "posexplode(prefix) AS (place, shingle)").selectExpr(
        "shingle", "node", "size", "n_shared - place AS rest", "parity"
    )


def _find_components(
    nodes: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a smaller node."""
    postings = _build_postings(nodes)
    roots = nodes.selectExpr("node", "node AS root").limit(0)
    for step in itertools.count():
        comparison_budget = _FIRST_LEADERS * _LEADER_GROWTH**step
        posting_lists = _choose_leaders(
            _with_component(postings, roots), threshold, comparison_budget, scratch
        )
        if not posting_lists.totals["rows"]:
            break
        active_nodes = nodes.join(
            measured(posting_lists.frame.select("node").distinct()), "node", "left_semi"
        )
        matches = _find_similar_pairs(posting_lists, active_nodes, threshold, scratch)
        edges = scratch.store(matches.select("node", "root").distinct())
        if edges.totals["rows"]:
            roots = connected_components(edges.frame.unionByName(roots), scratch)
        if not posting_lists.totals["unfinished"]:
            break
        postings = posting_lists.frame.filter("unfinished AND NOT leads").select(
            *postings.columns
        )
    return roots


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots, "node", "left")
    return joined.selectExpr(*rows.columns, "coalesce(root, node) AS component")


def _meets_threshold(threshold: Fraction, overlap: str, sizes: str) -> str:
    """Build a SQL predicate for Jaccard >= ``threshold`` from ``overlap`` and summed ``sizes``."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"({overlap}) * {numerator + denominator} >= ({sizes}) * {numerator}"


def _choose_leaders(
    postings: DataFrame,
    threshold: Fraction,
    comparison_budget: float,
    scratch: ScratchSpace,
) -> StoredTable:
    """Keep the posting lists that could still merge components, and flag the next pass's leaders.

    The rarest shingle shared by a similar pair is ``early`` in the smaller set, so only early
    postings need to be leaders. They are sampled to cost about ``comparison_budget`` comparisons per
    list member. The node with the fewest rarer shingles bypasses sampling, because it is the likely
    original of a near-duplicate cluster.
    """
    flagged = postings.selectExpr(
        "*", f"{_meets_threshold(threshold, 'rest', '2 * size')} AS early"
    )
    component_stats = aggregate(
        flagged,
        ["shingle AS list", "component"],
        "count(*) AS n",
        "count_if(early) AS n_early",
        "min(struct(size - rest, node)) AS plainest",
    )
    list_stats = aggregate(
        component_stats,
        ["list"],
        # Deriving the join key from an aggregate forces a separate exchange, so Spark can split
        # skewed posting lists.
        "first(list) AS shingle",
        "double(sum(n)) AS n",
        "double(sum(n_early)) AS n_early",
        "max(struct(n, n_early, component)) AS main",
        "min(plainest).node AS plainest",
    ).filter("n > main.n AND n_early > 0")
    comparisons_expr = "(n_early - main.n_early) * n + main.n_early * (n - main.n)"
    sample_rate_expr = (
        f"{literal(comparison_budget)} * n / ({comparisons_expr}) AS share"
    )
    load_expr = f"least(share, 1) * ({comparisons_expr}) / n AS load"
    tiles_expr = (
        f"least(ceil(n / {_TILE_MEMBERS}), {_max_tasks(scratch.spark)}) AS tiles"
    )
    sampling_plan = list_stats.selectExpr(
        "shingle",
        "plainest",
        "main.component AS main",
        sample_rate_expr,
        load_expr,
        tiles_expr,
    )
    uniform_hash_expr = f"pmod(xxhash64(node), {1 << 52}) / {1 << 52}"
    posting_lists = flagged.join(sampling_plan, "shingle").selectExpr(
        *postings.columns,
        "component = main AS in_main",
        f"early AND (node = plainest OR {uniform_hash_expr} < share) AS leads",
        "share < 1 AS unfinished",
        "load",
        "tiles",
    )
    comparisons_expr = f"sum({_POSTING_COST} + load) AS comparisons"
    return scratch.store(
        posting_lists, "count_if(unfinished) AS unfinished", comparisons_expr
    )


def _find_similar_pairs(
    posting_lists: StoredTable,
    nodes: DataFrame,
    threshold: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Generate candidate pairs from the leaders of ``posting_lists`` and return the similar ones."""
    candidates = _filter_by_sketch(
        _generate_candidate_pairs(posting_lists, threshold), nodes, threshold
    )
    pairs = scratch.store(candidates, "sum(sizes) AS comparisons")
    return _verified(pairs.frame, nodes, threshold, _num_tasks(pairs))


def _num_tasks(table: StoredTable) -> int:
    """Choose a task count from the number of comparisons.

    Spark would size tasks by bytes, which are a poor proxy for their cost here.
    """
    target_tasks = 1 + int(table.totals["comparisons"] or 0) // _COMPARISONS_PER_TASK
    return min(target_tasks, _max_tasks(table.frame.sparkSession))


def _max_tasks(spark: SparkSession) -> int:
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, 4 * spark.sparkContext.defaultParallelism)


def _generate_candidate_pairs(
    posting_lists: StoredTable, threshold: Fraction
) -> DataFrame:
    """Pair each leader with potentially similar members of its posting list in other components.

    The join key prevents members of a list's largest component from being paired with each other.
    It is also salted by tile: members are hashed to one tile, and leaders are replicated to all.
    """
    join_keys = ["shingle", "for_main", "tile"]
    tasks = _num_tasks(posting_lists)
    all_tiles_expr = "explode(sequence(0L, tiles - 1)) AS tile"
    for_main_expr = "explode(if(in_main, array(false), array(false, true))) AS for_main"
    leaders = posting_lists.frame.filter("leads").selectExpr(
        "*", "in_main AS for_main", all_tiles_expr
    )
    members = posting_lists.frame.selectExpr(
        "*", for_main_expr, "pmod(xxhash64(shingle, node), tiles) AS tile"
    )
    leaders = leaders.repartition(tasks, *join_keys)
    members = members.repartition(tasks, *join_keys)
    sizes = "a.size + b.size"
    # A parity bit can differ only if one of the sets has a shingle that the other lacks.
    hamming_distance = " + ".join(
        f"bit_count(a.parity[{i}] ^ b.parity[{i}])" for i in range(_PARITY_WORDS)
    )
    pairs = (
        leaders.alias("a")
        .join(members.alias("b"), join_keys)
        .filter("a.component != b.component")
        .filter(_meets_threshold(threshold, "least(a.rest, b.rest)", sizes))
        .filter(
            _meets_threshold(
                threshold, f"({sizes} - ({hamming_distance})) div 2", sizes
            )
        )
    )
    return pairs.selectExpr(
        "greatest(a.node, b.node) AS one",
        "least(a.node, b.node) AS other",
        f"{sizes} AS sizes",
        "greatest(a.component, b.component) AS node",
        "least(a.component, b.component) AS root",
    ).distinct()


def _filter_by_sketch(
    pairs: DataFrame, nodes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter ``pairs`` by sketch Hamming distance, XOR-folding the wider sketch to equal width."""
    with_sketches = pairs
    for side in ("one", "other"):
        with_sketches = with_sketches.join(
            nodes.selectExpr(f"node AS {side}", f"sketch AS {side}s"), side
        )
    concat_expr = "struct(ones || others, least(size(ones), size(others)))"
    concatenated = with_sketches.selectExpr(
        *pairs.columns, unpack(concat_expr, "words", "n")
    )
    xor_fold_expr = "aggregate(sequence(at, size(words) - 1, n), 0L, (bits, next) -> bits ^ words[next])"
    hamming_distance = f"aggregate(sequence(0, n - 1), 0, (total, at) -> total + bit_count({xor_fold_expr}))"
    return concatenated.filter(
        _meets_threshold(threshold, f"(sizes - {hamming_distance}) div 2", "sizes")
    )[pairs.columns]


def _verified(
    pairs: DataFrame, nodes: DataFrame, threshold: Fraction, tasks: int
) -> DataFrame:
    """Sum each pair's exact ``overlap`` across fragments and keep pairs that meet the threshold."""

    def explode_segments(side: str) -> DataFrame:
        return nodes.selectExpr(
            f"node AS {side}", f"posexplode(segments) AS (fragment, {side}s)"
        )

    with_left_segments = pairs.repartition(tasks, "one", "other").join(
        explode_segments("one"), "one"
    )
    segment_pairs = with_left_segments.join(
        explode_segments("other"), ["other", "fragment"]
    )
    overlap_expr = "sum(size(array_intersect(ones, others))) AS overlap"
    overlaps = aggregate(segment_pairs, pairs.columns, overlap_expr)
    return overlaps.filter(_meets_threshold(threshold, "overlap", "sizes"))


def _distinct_shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct shingles, concatenated in order, and their document indices."""
    starts, doc_indices = window_starts(block.lengths, width)
    shingles = window_fingerprints(block.words, width)[starts]
    doc_offsets = start_offsets(block.lengths)
    sorted_keys, order = sort_fingerprints(
        combine_fingerprints(shingles, doc_indices.view(np.uint64))
    )
    duplicate_indices = order[1:][sorted_keys[1:] == sorted_keys[:-1]]
    shingles = np.delete(shingles, duplicate_indices)
    doc_indices = np.delete(doc_indices, duplicate_indices)

    short_docs = np.flatnonzero((block.lengths > 0) & (block.lengths < width))
    short_shingles = np.empty(len(short_docs), np.uint64)
    for length in np.unique(block.lengths[short_docs]).tolist():
        has_length = block.lengths[short_docs] == length
        words = block.words[
            concat_ranges(
                doc_offsets[short_docs[has_length]],
                block.lengths[short_docs[has_length]],
            )
        ]
        short_shingles[has_length] = window_fingerprints(words, length)[::length]
    insert_positions = np.searchsorted(doc_indices, short_docs)
    return np.insert(shingles, insert_positions, short_shingles), np.insert(
        doc_indices, insert_positions, short_docs
    )


def _build_set_rows(
    width: int,
    threshold: Fraction,
    fragments: int,
    block: Block,
    counts_of: ValueLookup,
) -> Columns:
    """Build a ``_SET_SCHEMA`` row per document, with a ``node`` only if it shares enough shingles."""
    shingles, doc_indices = _distinct_shingles(block, width)
    frequencies = counts_of(shingles)[:, 0]
    num_docs = len(block.lengths)
    sizes = np.bincount(doc_indices, minlength=num_docs)
    shared_counts = np.bincount(doc_indices[frequencies > 1], minlength=num_docs)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    pivots = [
        (fragment << 64) // fragments - (1 << 63) for fragment in range(1, fragments)
    ]
    shingles = shingles.view(np.int64)
    doc_offsets = start_offsets(sizes)

    column_names = ("node", "segments", "prefix", "parity", "sketch")
    node_columns = {name: [None] * num_docs for name in column_names}
    for doc in np.flatnonzero((sizes > 0) & (shared_counts >= min_overlap)):
        order = doc_offsets[doc] + np.argsort(
            shingles[doc_offsets[doc] : doc_offsets[doc] + sizes[doc]]
        )
        doc_shingles = shingles[order]
        is_shared = frequencies[order] > 1
        shared_shingles = doc_shingles[is_shared]
        frequency_order = np.argsort(frequencies[order][is_shared], kind="stable")
        max_missing = int(sizes[doc] - min_overlap[doc])
        bits = max(64 * _PARITY_WORDS, _SKETCH_BITS << max_missing.bit_length())
        sketch = np.packbits(np.bincount(doc_shingles % bits, minlength=bits) & 1).view(
            np.int64
        )
        node_columns["node"][doc] = hashlib.blake2b(
            doc_shingles, digest_size=16
        ).digest()
        node_columns["segments"][doc] = np.split(
            shared_shingles, np.searchsorted(shared_shingles, pivots)
        )
        node_columns["prefix"][doc] = shared_shingles[
            frequency_order[: shared_counts[doc] - min_overlap[doc] + 1]
        ]
        node_columns["parity"][doc] = np.bitwise_xor.reduce(
            sketch.reshape(-1, _PARITY_WORDS)
        )
        node_columns["sketch"][doc] = sketch
    key_columns = {"doc_id": block.doc_ids, "text_hash": block.text_hashes}
    return key_columns | {"size": sizes, "n_shared": shared_counts} | node_columns
