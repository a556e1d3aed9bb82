"""Parse HTML into trees of block elements and align them by simple tree matching (Yang, 1991)."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Prose elements. Siblings with the same label and boilerplate flag are merged into one node.
_PROSE_TAGS = _HEADING_TAGS.union(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption summary".split()
)

# Layout elements. Each gets its own node.
_LAYOUT_TAGS = frozenset(
    "div section article main table tr td th center address details hgroup fieldset".split()
)

# Tags, and keywords in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select label".split()
)
_AD_KEYWORDS = (
    "ads?|adverts?|advertisement|advertising|adsbygoogle|sponsor|sponsored|promo"
)
_BOILERPLATE_KEYWORDS = (
    f"{_AD_KEYWORDS}|nav|navbar|navigation|menu|breadcrumbs?|pagination|header|masthead|banner|"
    "footer|contentinfo|copyright|sidebar|aside|complementary|widget|related|share|social|notice|"
    "alert|cookies?|consent|popup|modal|dialog|newsletter|subscribe|search|comments?|reply|replies"
)

# Void elements (no end tag), and the open elements that each start tag implicitly closes.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])(?![^<>]*/>)"
    r".*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.IGNORECASE | re.DOTALL,
)
_NAMING_ATTR_RE = re.compile(
    r"""\s(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_TOKEN_RE = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_ATTR_RE = re.compile(
    r"""display\s*:\s*none|\shidden(?:=|\s*$|\s+[\w-]+=)""", re.IGNORECASE
)
_HREF_RE = re.compile(r"""\shref\s*=\s*["']?(#?)""", re.IGNORECASE)
_ANCHOR_ATTR_RE = re.compile(r"\s(?:name|id)\s*=", re.IGNORECASE)
_AD_RE = re.compile(rf"\b(?:{_AD_KEYWORDS})\b")
_BOILERPLATE_RE = re.compile(rf"\b(?:{_BOILERPLATE_KEYWORDS})\b")

# Modifier names such as ``has-ads`` or ``category-social`` describe an element's state or topic
# rather than its purpose. They also vary from page to page.
_MODIFIER_RE = re.compile(
    r"(?<![\w-])(?:(?:has|with|without|no)[-_A-Z][\w-]*+|[\w-]++(?:(?<=abled)|(?<=-free)))"
    r"|\s(?:category|tag|topic)-[\w-]*+"
)

# No valid code point has this many digits, and converting a huge number to an int would fail.
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,}+;?")


class TextBlock(NamedTuple):
    """A run of text directly inside ``node``; ``linked`` counts its characters inside links."""

    node: int
    text: str
    linked: int


@dataclass
class Tree:
    """The block elements of a page. Node 0 is the root, and parents precede their children.

    Attributes:
        labels: Each node's tag, followed by the tokens of its class, id and role.
        parents: The index of each node's parent.
        digests: A checksum of the text directly inside each node, or 0 if it has none.
        marked: Whether the markup flags the node or an ancestor as boilerplate (menus, ads, etc.).
    """

    labels: list[str]
    parents: list[int]
    digests: list[int]
    marked: list[bool]

    def tag(self, node: int) -> str:
        """Return the node's tag name."""
        return self.labels[node].partition(" ")[0]

    def children(self) -> list[list[int]]:
        """Return each node's children in document order."""
        children: list[list[int]] = [[] for _ in self.parents]
        for node, parent in enumerate(self.parents[1:], start=1):
            children[parent].append(node)
        return children

    def totals(self, values: list[float]) -> list[float]:
        """Sum the per-node ``values`` over each subtree."""
        sums = list(values)
        for node in range(len(sums) - 1, 0, -1):
            sums[self.parents[node]] += sums[node]
        return sums

    def is_prose(self, node: int) -> bool:
        """Return whether the node is a prose element, such as a paragraph, heading or list."""
        return self.tag(node) in _PROSE_TAGS

    def kinds(self, other: Tree) -> list[str]:
        """Return each node's key for matching against ``other``, which is usually its label.

        Sites often give an article's wrapper an article-specific class or id. So if a node contains
        an ``h1`` and its label does not occur in ``other``, only its tag is used.
        """
        unmatched_labels = set(self.labels).difference(other.labels)
        if not unmatched_labels:
            return self.labels
        h1_counts = self.totals(
            [self.tag(node) == "h1" for node in range(len(self.labels))]
        )
        return [
            (
                f"{self.tag(node)} *"
                if label in unmatched_labels and h1_counts[node]
                else label
            )
            for node, label in enumerate(self.labels)
        ]

    def top(self, max_nodes: int, max_depth: int) -> Tree:
        """Return a copy truncated breadth-first to ``max_nodes`` and ``max_depth``."""
        children, depths = self.children(), {0: 0}
        for node in (selected := [0]):
            next_nodes = (
                children[node][: max_nodes - len(selected)]
                if depths[node] < max_depth
                else []
            )
            depths.update(dict.fromkeys(next_nodes, depths[node] + 1))
            selected += next_nodes
        new_indices = {node: index for index, node in enumerate(selected)}
        labels, parents, *rest = (
            [col[node] for node in selected] for col in vars(self).values()
        )
        return Tree(labels, [new_indices[parent] for parent in parents], *rest)


def parse_page(html: str) -> tuple[Tree, list[TextBlock]]:
    """Parse HTML into a tree and its visible text in linear time, tolerating malformed markup."""
    builder = _TreeBuilder()
    parts = _MARKUP_RE.split(html)
    builder.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


def match_trees(left: Tree, right: Tree) -> dict[int, int]:
    """Return the best node mapping from ``left`` to ``right`` that preserves parents and order.

    Only nodes with equal :meth:`Tree.kinds` are matched. A pair scores 1, or 2 if its texts are
    also equal, which distinguishes a menu from an adjacent ``div`` with no attributes.
    """
    left_children = left.children()
    right_children = right.children()
    left_keys = left.kinds(right)
    right_keys = right.kinds(left)

    def match_subtrees(left_node: int, right_node: int) -> tuple[int, tuple | None]:
        """Return the match score of two subtrees and their matched children as a linked list."""
        prev_row: list[tuple[int, tuple | None]] = [(0, None)] * (
            len(right_children[right_node]) + 1
        )
        for child in left_children[left_node]:
            row = prev_row[:1]
            for i, candidate in enumerate(right_children[right_node]):
                best = prev_row[i + 1] if prev_row[i + 1][0] >= row[i][0] else row[i]
                if left_keys[child] == right_keys[candidate]:
                    score, child_pairs = match_subtrees(child, candidate)
                    if prev_row[i][0] + score > best[0]:
                        best = prev_row[i][0] + score, (
                            child,
                            candidate,
                            child_pairs,
                            prev_row[i][1],
                        )
                row.append(best)
            prev_row = row
        return (
            prev_row[-1][0]
            + 1
            + (0 != left.digests[left_node] == right.digests[right_node]),
            prev_row[-1][1],
        )

    pairs, stack = {0: 0}, [match_subtrees(0, 0)[1]]
    while stack:
        if link := stack.pop():
            node, pairs[node], *rest = link
            stack += rest
    return pairs


def _extract_attribute_tokens(tag: str, attributes: str) -> str:
    """Tokenize an element's class, id and role. Heading ids are skipped, as they repeat the text."""
    matches = _NAMING_ATTR_RE.findall(attributes)
    values = [
        value
        for name, value in matches
        if tag not in _HEADING_TAGS or name.lower() != "id"
    ]
    if not values:
        return ""
    return " ".join(
        _NAME_TOKEN_RE.findall(_MODIFIER_RE.sub(" ", " ".join(values)))
    ).lower()


class _TreeBuilder:
    """Builds a tree from a page's tags, ignoring inline elements except links, ads and hidden ones."""

    def __init__(self) -> None:
        self.tree = Tree(["body"], [0], [0], [False])
        self.blocks = []
        self.stack, self.open = [("", 0)], Counter()
        self.prose_nodes: dict[tuple[int, str, bool], int] = {}
        self.headers_in_main: set[int] = set()
        self.texts = []
        self.linked = 0
        self.link_depth = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
        self.texts.append(text)
        if self.link_depth and not self.open["h1"]:
            self.linked += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            self.texts.append(" " if tag in ("br", "hr") else "")
            return
        tokens = _extract_attribute_tokens(tag, attributes)
        is_hidden = bool(_HIDDEN_ATTR_RE.search(attributes))
        if tag in _PROSE_TAGS or tag in _LAYOUT_TAGS or tag in _BOILERPLATE_TAGS:
            while self.stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close()
            signals = {
                *_BOILERPLATE_RE.findall(tokens),
                *_BOILERPLATE_TAGS.intersection([tag]),
            }
            # A header inside an article holds the article's headline, so it is not boilerplate.
            is_header = signals == {"header"} and not is_hidden
            is_boilerplate = (
                not self.open["article"] if is_header else is_hidden or bool(signals)
            )
            self._open(tag, tokens, is_boilerplate)
            if is_header and self.open["main"]:
                self.headers_in_main.add(self.stack[-1][1])
        elif is_hidden or _AD_RE.search(tokens) or self.open[tag]:
            self._open(tag, tokens, True)
        elif tag == "a":
            self.link_depth = len(self.stack) if self._leads_away(attributes) else 0

    def end(self, tag: str) -> None:
        if self.open[tag]:
            while self._close() != tag:
                pass
        elif tag in _PROSE_TAGS or tag in _LAYOUT_TAGS:
            self._end_block()
        elif tag == "a":
            self.link_depth = 0

    def finish(self) -> tuple[Tree, list[TextBlock]]:
        """Propagate boilerplate flags to descendants and return the tree and its text blocks.

        A node's own flag is ignored if its subtree contains an ``h1`` or ``main``, and it either
        holds most of the page's text or is a header inside ``main``.
        """
        self._end_block()
        tree, sizes = self.tree, [0] * len(self.tree.labels)
        for block in self.blocks:
            sizes[block.node] += len(block.text)
        sizes = tree.totals(sizes)
        landmarks = tree.totals(
            [tree.tag(node) in ("h1", "main") for node in range(len(sizes))]
        )
        for node, parent in enumerate(tree.parents):
            is_main_content = 2 * sizes[node] > sizes[0] or node in self.headers_in_main
            is_exempt = landmarks[node] > 0 and is_main_content
            tree.marked[node] = tree.marked[parent] or (
                tree.marked[node] and not is_exempt
            )
        return tree, self.blocks

    def _leads_away(self, attributes: str) -> bool:
        """Return whether an ``a`` is a link, rather than a named anchor or a heading permalink."""
        if href_match := _HREF_RE.search(attributes):
            return not (href_match[1] and self.stack[-1][0] in _HEADING_TAGS)
        return not _ANCHOR_ATTR_RE.search(attributes)

    def _open(self, tag: str, tokens: str, is_boilerplate: bool) -> None:
        self._end_block()
        parent = self.stack[-1][1]
        label = f"{tag} {tokens}".strip()
        node = len(self.tree.labels)
        if tag in _PROSE_TAGS:
            node = self.prose_nodes.setdefault((parent, label, is_boilerplate), node)
        if node == len(self.tree.labels):
            for col, value in zip(
                vars(self.tree).values(), (label, parent, 0, is_boilerplate)
            ):
                col.append(value)
        self.stack.append((tag, node))
        self.open[tag] += 1

    def _close(self) -> str:
        self._end_block()
        tag, _ = self.stack.pop()
        self.open[tag] -= 1
        if len(self.stack) < self.link_depth:
            self.link_depth = 0
        return tag

    def _end_block(self) -> None:
        if self.texts and (text := " ".join("".join(self.texts).split())):
            node = self.stack[-1][1]
            self.blocks.append(TextBlock(node, text, min(self.linked, len(text))))
            self.tree.digests[node] = zlib.crc32(text.encode(), self.tree.digests[node])
        self.texts, self.linked = [], 0
