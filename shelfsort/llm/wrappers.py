"""Main-text extraction from web pages using per-host wrapper induction.

1. Each page is parsed into a tree, and its text blocks are reduced to hashes and sizes.
2. A page with the host's most common shape is chosen as the pivot, and simple tree matching aligns
   all the host's pages to it. This assigns each node a slot: the matching pivot node or, if there
   is none, an ID derived from its parent's slot.
3. Slots are classified by aggregating over all pages. A slot whose text is constant, or has only a
   few variants, is template. A slot whose text varies is content, unless it is mostly links.
4. On each page, the region with the highest content-slot weight is selected as the article.

A host's pages are never collected into one task: alignment is partition-local and counts use
partial aggregation, so no page text is shuffled or stored. Applying the fitted wrappers takes a
single pass over any set of pages.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions.sql import aggregate, literal
from shelfsort.llm.blocks import arrow_schema
from shelfsort.llm.columns import unnest_input, nest_input, url_host
from shelfsort.llm.dom import TextBlock, Tree, match_trees, parse_page
from shelfsort.llm.scratch import ScratchSpace
from shelfsort.operators.lookup import Lookup
from shelfsort.sources.fitted import load_fitted, save_fitted

_HOST_EXPR = f"nullif({url_host('url')}, '') AS host"
_OUTLINE_TYPE = (
    "struct<version: bigint, tree: string, shape: bigint, nodes: array<int>, "
    "hashes: array<bigint>, sizes: array<int>, linked: array<int>>"
)

# Matching cost is the product of the two tree sizes, so the pivot is truncated to these limits.
# Nodes beyond them get derived slot IDs, like any other node that is missing from the pivot.
_PIVOT_NODES, _PIVOT_DEPTH = 512, 64

# Score multiplier for a region that contains a headline or an article element.
_LANDMARK_BONUS = 3


@dataclass(frozen=True)
class WrapperRules:
    """Wrapper induction parameters. The same values apply to hosts of any size.

    Attributes:
        min_variety: A slot is template if the fraction of its pages, excluding the first, that add
            a new text variant is below this threshold.
        constant_share: A block is template, regardless of slot, if its page count is at least this
            fraction of (host pages + 1). The extra page prevents a few near-duplicates from being
            treated as a template.
        min_slot_share: Slots on a smaller fraction of the host's pages are omitted to bound the
            wrapper's size. They are weighted by each page's own text instead.
        trust_markup: Whether to always exclude elements marked up as menus, adverts or similar.
            Alignment cannot detect these on a single-page host, nor an advert inside an article.
    """

    min_variety: float = 0.25
    constant_share: float = 0.8
    min_slot_share: float = 0.01
    trust_markup: bool = True

    def __post_init__(self) -> None:
        shares = (self.min_variety, self.constant_share, self.min_slot_share)
        if not all(0 < share <= 1 for share in shares):
            raise ValueError("Each share must be above 0 and at most 1.")


@dataclass(frozen=True)
class SiteWrappers:
    """One JSON ``wrapper`` per ``host``, holding its pivot, slot weights and constant blocks."""

    rules: WrapperRules
    wrappers: Lookup

    @classmethod
    def fit(
        cls, pages: DataFrame, rules: WrapperRules = WrapperRules()
    ) -> SiteWrappers:
        """Induce wrappers from the ``url`` and full ``html`` of ``pages``, which may be empty.

        Pages are deduplicated by text, including duplicate rows, so copies of an article are never
        mistaken for a template. Ties between pivot shapes are broken by hash, so the result does
        not depend on partitioning. Pages without a host are ignored.
        """
        outline = _apply_arrow_udf(
            partial(_build_outline, rules.trust_markup), _OUTLINE_TYPE, "binary(html)"
        )
        pages_with_host = pages.selectExpr(_HOST_EXPR, "html").filter(
            "host IS NOT NULL"
        )
        outlines = pages_with_host.select("host", F.inline(F.array(outline)))
        with ScratchSpace(pages.sparkSession) as scratch:
            return cls(rules, _induce_wrappers(outlines, rules, scratch))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SiteWrappers:
        """Load wrappers written by :meth:`save`."""
        wrappers, rules = load_fitted(spark, path, "wrappers")
        return cls(WrapperRules(**rules), Lookup.store(wrappers, ["host"]))

    def save(self, path: str) -> None:
        """Save rules and wrappers to ``path``, for reuse on later crawls with few pages per host."""
        save_fitted(self.wrappers.table, path, "wrappers", **asdict(self.rules))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Replace each page's full ``html`` with its extracted article ``text``.

        Character references are decoded, whitespace within a block is collapsed, and blocks are
        joined in document order with single spaces. A page with an unknown or missing host is scored
        on its own text. Null or empty ``html`` yields empty text, malformed markup is parsed on a
        best-effort basis, and ties between regions go to the first. Duplicate rows get the same text.

        Returns:
            Every row of ``pages``, which needs ``url`` and ``html`` and may be empty, with ``html``
            dropped and ``text`` and ``n_chars`` (its length in code points) added or replaced.
        """
        extract_text = partial(_extract_main_text, self.rules.trust_markup)
        text = _apply_arrow_udf(extract_text, "string", "wrapper", "binary(input.html)")
        extracted = self.wrappers.attach(
            nest_input(pages, _HOST_EXPR), "wrapper"
        ).select(
            F.col("input").dropFields("html").alias("input"),
            F.explode(F.array(text)).alias("text"),
        )
        return unnest_input(extracted, "text", "bigint(length(text)) AS n_chars")


def extract_main_text(
    pages: DataFrame, rules: WrapperRules = WrapperRules()
) -> DataFrame:
    """Fit wrappers on ``pages`` and apply :meth:`SiteWrappers.extract` to the same pages."""
    return SiteWrappers.fit(pages, rules).extract(pages)


def _induce_wrappers(
    outlines: DataFrame, rules: WrapperRules, scratch: ScratchSpace
) -> Lookup:
    page_expr = "min(struct(tree, shape, nodes, hashes, sizes, linked)) AS page"
    deduplicated = aggregate(outlines, ["host", "version"], page_expr)
    distinct_pages = scratch.store(
        deduplicated.select("host", "version", "page.*")
    ).frame
    pivots = _select_pivots(distinct_pages)

    aligned = pivots.attach(distinct_pages, "pivot", "site_pages").withColumn(
        "slots", _apply_arrow_udf(_align_to_pivot, "array<bigint>", "tree", "pivot")
    )
    blocks_expr = (
        "arrays_zip(transform(nodes, node -> slots[node]), hashes, sizes, linked)"
    )
    page_blocks = scratch.store(
        aligned.selectExpr(
            "host",
            "site_pages",
            "version",
            f"inline({blocks_expr}) AS (slot, hash, size, linked)",
        )
    ).frame

    wrapper_expr = "to_json(struct(pivot, weights, constants)) AS wrapper"
    with_weights = pivots.table.join(
        _compute_slot_weights(page_blocks, rules), "host", "left"
    )
    with_constants = with_weights.join(
        _find_constant_blocks(page_blocks, rules), "host", "left"
    )
    return Lookup.store(with_constants.selectExpr("host", wrapper_expr), ["host"])


def _select_pivots(distinct_pages: DataFrame) -> Lookup:
    """Select each host's ``pivot`` and count its distinct pages as ``site_pages``."""
    first_page_expr = "min(struct(version, tree)) AS first"
    shapes = aggregate(
        distinct_pages, ["host", "shape"], "count(*) AS pages", first_page_expr
    )
    hosts = aggregate(
        shapes,
        ["host"],
        "max(struct(pages, shape, first)).first.tree AS tree",
        "sum(pages) AS site_pages",
    )

    def truncate_tree(tree: str) -> str:
        return _serialize_tree(_deserialize_tree(tree).top(_PIVOT_NODES, _PIVOT_DEPTH))

    pivots = hosts.withColumn(
        "pivot", _apply_arrow_udf(truncate_tree, "string", "tree")
    ).drop("tree")
    return Lookup.store(pivots, ["host"], "site_pages")


def _compute_slot_weights(page_blocks: DataFrame, rules: WrapperRules) -> DataFrame:
    """Compute each host's slot ``weights``: mean non-link text length per page, or 0 for template."""
    slot_cols = ["host", "site_pages", "slot"]
    size_aggs = ("sum(size) AS size", "sum(linked) AS linked")
    content_hash_expr = "sum(shiftright(hash, 24)) AS filling"
    page_slots = aggregate(
        page_blocks, [*slot_cols, "version"], content_hash_expr, *size_aggs
    )
    variants = aggregate(
        page_slots, [*slot_cols, "filling"], "count(*) AS pages", *size_aggs
    )
    slots = aggregate(
        variants, slot_cols, "count(*) AS variants", "sum(pages) AS pages", *size_aggs
    )
    is_template = f"variants - 1 < {literal(rules.min_variety)} * (pages - 1)"
    weight_expr = f"if({is_template} OR 2 * linked > size, 0, (size - linked) / pages)"
    frequent_slots = slots.filter(
        f"pages >= {literal(rules.min_slot_share)} * site_pages"
    )
    weight_map_expr = (
        f"map_from_entries(collect_list(struct(slot, {weight_expr}))) AS weights"
    )
    return aggregate(frequent_slots, ["host"], weight_map_expr)


def _find_constant_blocks(page_blocks: DataFrame, rules: WrapperRules) -> DataFrame:
    """Collect the hashes of blocks found on nearly all of a host's pages as ``constants``."""
    page_count_expr = "count(DISTINCT version) AS pages"
    block_counts = aggregate(
        page_blocks, ["host", "site_pages", "hash"], page_count_expr
    )
    constant_blocks = block_counts.filter(
        f"pages / (site_pages + 1) >= {literal(rules.constant_share)}"
    )
    return aggregate(constant_blocks, ["host"], "collect_list(hash) AS constants")


def _parse(trust_markup: bool, html: bytes | None) -> tuple[Tree, list[TextBlock]]:
    tree, blocks = parse_page((html or b"").decode(errors="replace"))
    if not trust_markup:
        tree.marked = [False] * len(tree.marked)
    return tree, blocks


def _build_outline(trust_markup: bool, html: bytes | None) -> dict:
    """Build an ``_OUTLINE_TYPE`` value. Pages with the same unmarked text share a ``version``."""
    tree, blocks = _parse(trust_markup, html)
    nodes, texts, link_lengths = zip(*blocks) if blocks else ((), (), ())
    hashes = list(map(_hash, texts))
    return {
        "version": _hash(
            repr(
                [digest for digest, node in zip(hashes, nodes) if not tree.marked[node]]
            )
        ),
        "tree": _serialize_tree(tree),
        "shape": _hash(repr((tree.labels, tree.parents))),
        "nodes": nodes,
        "hashes": hashes,
        "sizes": list(map(len, texts)),
        "linked": link_lengths,
    }


def _align_to_pivot(tree: str, pivot: str) -> list[int]:
    return _assign_slots(_deserialize_tree(tree), _deserialize_tree(pivot))


def _assign_slots(tree: Tree, pivot: Tree) -> list[int]:
    """Map each node to its pivot match, or to a hash of its parent's slot, its label and ordinal."""
    matches = match_trees(tree, pivot)
    slots = []
    sibling_counts = Counter()
    for node, (label, parent) in enumerate(zip(tree.labels, tree.parents)):
        if node not in matches:
            sibling_counts[parent, label] += 1
            matches[node] = ~_hash(
                f"{slots[parent]} {label} {sibling_counts[parent, label]}"
            )
        slots.append(matches[node])
    return slots


def _extract_main_text(
    trust_markup: bool, wrapper: str | None, html: bytes | None
) -> str:
    model, (tree, blocks) = json.loads(wrapper or "{}"), _parse(trust_markup, html)
    # Nodes not covered by the wrapper default to non-link text length minus link text length.
    weights = [0.0] * len(tree.labels)
    for block in blocks:
        weights[block.node] += len(block.text) - 2 * block.linked
    if "weights" in model:
        slots = map(str, _assign_slots(tree, _deserialize_tree(model["pivot"])))
        weights = list(map(model["weights"].get, slots, weights))
    weights = [
        0.0 if is_marked else max(weight, 0.0)
        for weight, is_marked in zip(weights, tree.marked)
    ]
    article_nodes = _find_article_nodes(tree, weights)
    constants = set(model.get("constants", ()))
    texts = (block.text for block in blocks if block.node in article_nodes)
    return " ".join(
        text for text in texts if not constants or _hash(text) not in constants
    )


def _find_article_nodes(tree: Tree, weights: list[float]) -> set[int]:
    """Return the nonzero-weight nodes of the main region, extended back to the last headline.

    Starting at the root, descend into the best child while it outweighs the rest of its parent.
    Stop at an ``article``, at prose, or when the text continues in a sibling of the same class.
    """
    children = tree.children()
    totals = tree.totals(weights)
    content_tags = [
        tree.tag(node) if total else None for node, total in enumerate(totals)
    ]
    landmarks = tree.totals([tag in ("h1", "article") for tag in content_tags])
    scores = [
        total * (_LANDMARK_BONUS if count else 1)
        for total, count in zip(totals, landmarks)
    ]
    region = 0
    while children[region] and tree.tag(region) != "article":
        best = max(children[region], key=scores.__getitem__)
        label = tree.labels[best]
        n_same_label = sum(
            tree.labels[child] == label and totals[child] > 0
            for child in children[region]
        )
        is_continued = n_same_label > 1 and label not in ("div", "table", "tr", "td")
        is_leaf = tree.is_prose(best) or not children[best]
        if is_leaf or is_continued or scores[best] <= totals[region] - totals[best]:
            break
        region = best

    for node in (article_nodes := [region]):
        article_nodes += children[node]
    if all(content_tags[node] != "h1" for node in article_nodes):
        headlines = [node for node in range(region) if content_tags[node] == "h1"]
        article_nodes += range(max(headlines, default=region), region)
    return {node for node in article_nodes if weights[node]}


def _apply_arrow_udf(func: Callable, return_type: str, *arg_exprs: str) -> Column:
    """Apply ``func`` row by row to the SQL expressions ``arg_exprs`` using an Arrow UDF."""
    arrow_type = arrow_schema(f"value {return_type}").types[0]

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return F.arrow_udf(apply, return_type)(*map(F.expr, arg_exprs))


def _serialize_tree(tree: Tree) -> str:
    return json.dumps(list(vars(tree).values()), separators=(",", ":"))


def _deserialize_tree(tree: str) -> Tree:
    return Tree(*json.loads(tree))


def _hash(text: str) -> int:
    """Return a non-negative 63-bit hash of ``text``."""
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest()) >> 1
