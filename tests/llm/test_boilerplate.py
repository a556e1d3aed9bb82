"""Tests for per-host boilerplate removal, checked against brute-force line counts."""

from collections import Counter

import pytest

from shelfsort.llm import drop_boilerplate, queries, visible_text
from tests.helpers import frame
from tests.llm import brute_force as brute
from tests.llm import made_up
from tests.llm.helpers import collect_cases, verify_and_sort_rows, table

ADDED_COLUMNS = ["host", "n_lines", "n_dropped", "kept_text"]
PAGES = made_up.make_pages()

# Synthetic HTML, some of it deliberately malformed, mapped to the expected visible text.
MARKUP_CASES = {
    None: None,
    "": "",
    "<P class='a'>One <b>bold</b> line<br/>two</P><ul><li>three</ul>": "One bold line\ntwo\nthree",
    '<script>t="</p>"</SCRIPT ><style>p{}</style><!-- <p>no</p> -->yes': "yes",
    "<!DOCTYPE html><picture>1 < 2 &amp;lt; &copy;</picture>": "1 < 2 &lt; ©",
    "open<!-- never closed" + "<!--" * 50_000: "open",
    "&eacute;&#233;&#" + "9" * 5000 + ";": "éé\ufffd",
    "<p " * 50_000: "<p " * 50_000,
}


@pytest.fixture(scope="module")
def results(spark, cramped):
    return collect_cases(
        usual=lambda: drop_boilerplate(
            table(spark, made_up.PAGE_SCHEMA, PAGES), max_share=0.1
        ),
        cramped=lambda: drop_boilerplate(
            table(cramped, made_up.PAGE_SCHEMA, PAGES), max_share=0.1
        ),
        empty=lambda: drop_boilerplate(table(spark, made_up.PAGE_SCHEMA, [])),
    )


def split_page_lines(page):
    return [] if page.text is None else page.text.split("\n")


@pytest.mark.parametrize("case", ["usual", "cramped"])
def test_drops_lines_above_max_share_per_host(results, case):
    hosts = [brute.split_host_and_path(page.url)[0] for page in PAGES]
    page_counts = Counter(hosts)
    line_counts = Counter()
    for host, page in zip(hosts, PAGES):
        line_counts.update(
            {
                (host, line.strip())
                for line in split_page_lines(page)
                if host and line.strip()
            }
        )
    for host, row in zip(
        hosts, verify_and_sort_rows(results[case], PAGES, ADDED_COLUMNS)
    ):
        lines = split_page_lines(row)
        kept_lines = [
            line
            for line in lines
            if line_counts[host, line.strip()] <= max(1, page_counts[host] // 10)
        ]
        expected_text = "\n".join(kept_lines) if lines else None
        assert row[-4:] == (
            host,
            len(lines),
            len(lines) - len(kept_lines),
            expected_text,
        )


def test_keeps_line_exactly_at_max_share(results):
    kept_texts = {
        row.kept_text.strip() for row in results["usual"] if row.host == "tie.example"
    }
    assert kept_texts == {"three", ""}
    assert results["empty"] == []


def test_page_content_keeps_infrequent_duplicates_on_large_host(spark, tmp_path):
    url_expr = "if(id < 250, 'a://large', 'a://small') AS url"
    line_exprs = (
        "'<p>own ', id, if(id % 250 < 5, '<p>copy', ''), if(id < 6, '<p>banner', '')"
    )
    pages_df = spark.range(270).selectExpr(
        "id AS page_id", url_expr, f"concat({line_exprs}) AS html"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    result_rows = queries.page_content(spark, str(tmp_path)).collect()
    kept_counts = Counter(
        (row.host, line[:4])
        for row in result_rows
        for line in row.kept_text.split("\n")
    )
    assert kept_counts == {
        ("large", "own "): 250,
        ("large", "copy"): 5,
        ("small", "own "): 20,
    }


def test_extracts_visible_text_from_html(spark):
    result_df = frame(spark, "html string", zip(MARKUP_CASES)).select(
        "html", visible_text("html")
    )
    assert dict(result_df.collect()) == MARKUP_CASES
