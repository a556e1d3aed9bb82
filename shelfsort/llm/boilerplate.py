"""Remove boilerplate lines that repeat across a site's pages, like menus, footers and banners."""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.functions.sql import aggregate, literal, unpack
from shelfsort.llm.columns import unnest_input, nest_input, to_exact_fraction, url_host
from shelfsort.llm.scratch import ScratchSpace
from shelfsort.operators.lookup import Lookup

# HTML elements that begin or end a line of text.
_LINE_ELEMENTS = (
    "p|br|li|div|h[1-6]|title|tr|ul|ol|dl|dt|dd|nav|header|footer|main|aside|article|section|"
    "table|form|pre|blockquote|hr"
)

_HIDDEN_CONTENT = re.compile(
    r"<(?is:!--.*?(?:-->|\Z)|(script|style)\b.*?(?:</\1\s*>|\Z))"
)
_LINE_TAG = re.compile(rf"</?(?i:{_LINE_ELEMENTS})\b[^<>]*+>")
_ANY_TAG = re.compile("<[A-Za-z/!?][^<>]*+>")

# Numeric character references too long to be a code point. Parsing a huge one would fail.
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,}+;?")

_NEWLINE = literal("\n")
_WHITESPACE = literal(" \t\r\x0b\x0c")
_LINE_HASHES = f"transform(lines, line -> xxhash64(btrim(line, {_WHITESPACE})))"


def visible_text(html: Column | str) -> Column:
    """Extract visible text from an HTML column, one line per block element. Nulls are preserved."""

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            (_extract_visible_text(page.as_py()) for page in pages),
            pa.string(),
            size=len(pages),
        )

    return F.arrow_udf(extract, "string")(html)


def drop_boilerplate(pages_df: DataFrame, max_share: float = 0.02) -> DataFrame:
    """Drop every line that appears on more than ``max_share`` of its host's pages.

    The default is low because sites rotate banners and use a different menu for each section. The
    threshold applies to hosts of any size, but a line that appears on only one page is always kept.

    All lines are trimmed, compared by 64-bit hash and counted once per page. Blank lines are kept.
    Every row counts as a page, including duplicates and rows with null text, which stays null.
    Pages without a host belong to no site and keep all their lines.

    Returns:
        All rows of ``pages_df``, which must have ``url`` and ``text`` columns, with these columns
        added or overwritten: ``host``, ``n_lines``, ``n_dropped`` and ``kept_text``.
    """
    threshold = to_exact_fraction(max_share, "max_share")
    host_expr = f"{url_host('url')} AS host"
    lines_expr = f"split(text, {_NEWLINE}) AS lines"
    with_host_df = pages_df.selectExpr(host_expr, lines_expr).filter("host != ''")
    page_count_lookup = Lookup.store(
        aggregate(with_host_df, ["host"], "count(*) AS site_pages"), ["host"]
    )
    hashes_expr = f"array_remove(array_distinct({_LINE_HASHES}), xxhash64(''))"
    line_hashes_df = with_host_df.selectExpr(
        "host", f"explode({hashes_expr}) AS line_hash"
    )
    line_counts_df = aggregate(
        line_hashes_df, ["host", "line_hash"], "count(*) AS line_pages"
    )
    with ScratchSpace(pages_df.sparkSession) as scratch:
        repeated_df = scratch.store(line_counts_df.filter("line_pages > 1")).frame
        frequent_df = page_count_lookup.attach(repeated_df, "site_pages").filter(
            f"line_pages * {threshold.denominator} > site_pages * {threshold.numerator}"
        )
        # Regardless of site size, each list has fewer than (mean lines per page) / max_share items.
        boilerplate_df = aggregate(
            frequent_df, ["host"], "sort_array(collect_list(line_hash)) AS boilerplate"
        )
        boilerplate_lookup = Lookup.store(boilerplate_df, ["host"])

    content_lines_expr = f"filter(lines, (line, place) -> NOT {_sorted_array_contains('hashes[place]', 'boilerplate')})"
    filtered_df = (
        boilerplate_lookup.attach(
            nest_input(pages_df, host_expr, lines_expr), "boilerplate"
        )
        .selectExpr(
            "*",
            unpack(f"struct({_LINE_HASHES}, array_size(lines))", "hashes", "n_lines"),
        )
        .selectExpr(
            "*", f"if(boilerplate IS NULL, lines, {content_lines_expr}) AS kept"
        )
    )
    return unnest_input(
        filtered_df,
        "host",
        "bigint(coalesce(n_lines, 0)) AS n_lines",
        "bigint(coalesce(n_lines - array_size(kept), 0)) AS n_dropped",
        f"array_join(kept, {_NEWLINE}) AS kept_text",
    )


def _extract_visible_text(html: str | None) -> str | None:
    if html is None:
        return None
    text = _ANY_TAG.sub("", _LINE_TAG.sub("\n", _HIDDEN_CONTENT.sub("", html)))
    return unescape(
        _OVERLONG_REFERENCE.sub("\ufffd", "\n".join(filter(None, text.split("\n"))))
    )


def _sorted_array_contains(value: str, values: str) -> str:
    """Binary search a non-empty sorted array. A linear scan would be quadratic on long pages."""
    step = (
        f"if(get({values}, found + shiftleft(1, bit)) <= {value}, shiftleft(1, bit), 0)"
    )
    bits = f"sequence(int(log2(size({values}))), 0, -1)"
    return f"({values}[aggregate({bits}, 0, (found, bit) -> found + {step})] = {value})"
