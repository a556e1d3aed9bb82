"""Wrapper induction on synthetic sites with known articles, and tree matching vs. brute force."""

import functools
import html
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfsort.llm import SiteWrappers, WrapperRules, extract_main_text
from shelfsort.llm.dom import Tree, match_trees, parse_page
from tests.llm import made_up
from tests.llm.helpers import collect_cases, table

SCHEMA = "row bigint, url string, html string"

# Synthetic page templates. The first three have no semantic markup to identify their sections.
LAYOUTS = {
    "bare.example": (
        "{notice}<div>{legal}</div><div>{links}</div><div><div>{title}</div><div>{advert}</div>"
        "{body}<p>Thank you for reading.</p></div><div>{legal} Imprint</div>"
    ),
    "cells.example": (
        "<table><tr><td>Cells Daily<tr><td>{links}<td><h1>{title}</h1>{body}"
        "<td><p>{remark}</p><tr><td>{legal}</table>"
    ),
    "coded.example": (
        '<div class="x1"><h1>Coded Times</h1></div><div class="q"><h1>{title}</h1>'
        '<div class="k">{body}</div><div class="z"><div><p>{remark}</p></div></div></div>'
    ),
    "marked.example": (
        '<form><div class="has-sidebar"><header><h1>{remark}</h1></header><article><header>'
        '<h1><a href="/">{title}</a></h1></header><span class="adSlot">{remark}</span>{body}'
        '<section id="comments"><p>{remark}</p></section></article><aside>{remark}</aside></div>'
    ),
    "named.example": (
        '<div class="top">{legal}</div><div id="story-{slug}" class="post tag-ads tag-{slug}">'
        '<h1 id="{slug}">{title}</h1><div>{advert}</div><div class="text has-comments">{body}'
    ),
}

# Synthetic (markup, expected text) pairs. Each is the only page of its site.
SINGLE_PAGES = [
    (None, ""),
    ("", ""),
    ("just text", "just text"),
    (
        "<p>a &amp; b &lt;p&gt; &#x1F375;&eacute;\n\t c</p><p> </p><p>d<br>e",
        "a & b <p> 🍵é c d e",
    ),
    ("<p>un<b>bro</b>ken 1 < 2 <i>open", "unbroken 1 < 2 open"),
    (
        '<script>"</p>"</script><style>p{}</style><!-- <p>no --><P title="a>b">yes</P>',
        "yes",
    ),
    ("<title>T</title><nav>menu</nav><footer>foot</footer>", ""),
    ("</div>stray</p>ends<p hidden>no</p><svg/><p>shown<!-- open", "stray ends shown"),
    ("<ul><li>one<li>two</ul><form>Name<button>Send</button></form>", "one two"),
    ('<h1>T</h1><div class="entry hasAds share-enabled"><p>kept</div>', "T kept"),
    (
        '<article class="post category-social"><h2>T</h2><p>kept<p class="category-nav">no',
        "T kept",
    ),
    (
        "<header><h1>Site</h1></header><main><header><h1>T</h1></header><p>kept too",
        "T kept too",
    ),
    ("<main><header>Section</header><h1>T</h1><p>kept</main>", "T kept"),
    (
        '<p>one<h2 id="related-work">two</h2><p>three<div id="related">no</div>',
        "one two three",
    ),
    (
        '<h2><a href="#a">Part</a></h2><a name="a"><p>kept<ul><li><a href="#a">Top</a>',
        "Part kept",
    ),
    ("<p>&#" + "9" * 5000 + ";", "�"),
    ("<div>" * 5000 + "deep", "deep"),
    ("<p>long text</p>" * 30_000, " ".join(["long text"] * 30_000)),
]


def generate_site_pages(host, num_pages, seed=0):
    """Yield ``num_pages`` (url, markup, article text) tuples using the host's layout."""
    rng = random.Random(f"{host} {seed}")
    legal = made_up.generate_prose(rng, 400)
    adverts = [made_up.generate_prose(rng, 9) for _ in range(3)]
    for i in range(num_pages):
        title, *paragraphs = (
            made_up.generate_prose(rng, 30) for _ in range(rng.randint(3, 7))
        )
        page = LAYOUTS[host].format(
            notice="<div>We use cookies.</div>" * (i % 3 == 0),
            legal=legal,
            advert=rng.choice(adverts),
            links="".join(
                f"<a href='/'>{made_up.generate_prose(rng, 3)}</a> " for _ in range(90)
            ),
            remark=made_up.generate_prose(rng, 20),
            slug="s" * (i + 1),
            title=title,
            body="".join(f"<p>{html.escape(text)}</p>" for text in paragraphs),
        )
        yield f"http://s{seed}.{host}/{i}", page, " ".join(
            " ".join([title, *paragraphs]).split()
        )


@pytest.fixture(scope="module")
def pages():
    all_pages = [page for host in LAYOUTS for page in generate_site_pages(host, 30)]
    all_pages += [all_pages[1]] * 100
    all_pages += [
        *generate_site_pages("cells.example", 2, seed=1),
        *generate_site_pages("marked.example", 1, seed=2),
    ] * 3
    for name in ("one", "other"):
        parts = [f"{name} {i}" for i in range(2000)]
        markup = "".join(f"<div>{part}</div>" for part in ["Wide", *parts, "End"])
        all_pages.append((f"http://wide.example/{name}", markup, " ".join(parts)))
    for i, (markup, text) in enumerate(SINGLE_PAGES):
        all_pages += [
            (url, markup, text)
            for url in (f"http://single{i}.example/", None, "no host")
        ]
    return all_pages


@pytest.fixture(scope="module")
def results(spark, cramped, pages):
    rows = [(i, url, markup) for i, (url, markup, _) in enumerate(pages)]
    pages_df = table(spark, SCHEMA, rows)
    return collect_cases(
        usual=lambda: extract_main_text(
            pages_df.selectExpr("*", "1 AS Text", "2 AS n_chars")
        ),
        cramped=lambda: extract_main_text(table(cramped, SCHEMA, rows, partitions=5)),
        unmarked=lambda: extract_main_text(pages_df, WrapperRules(trust_markup=False)),
        hostless=lambda: extract_main_text(
            pages_df.selectExpr("row", "html", "'' AS url")
        ),
        empty=lambda: extract_main_text(pages_df.limit(0)),
    )


def get_ordered_texts(rows):
    return [row.text for row in sorted(rows, key=lambda row: row.row)]


@pytest.mark.parametrize("case", ["usual", "cramped"])
def test_extracts_exact_article_from_every_page(results, pages, case):
    for (url, _, article), text in zip(
        pages, get_ordered_texts(results[case]), strict=True
    ):
        assert text == article, url
    assert all(row.n_chars == len(row.text) for row in results[case])


def test_template_detection_relies_on_tree_alignment(results, pages):
    articles = [article for _, _, article in pages[:90]]
    assert get_ordered_texts(results["unmarked"])[:90] == articles
    assert not set(get_ordered_texts(results["hostless"])[:30]) & set(articles)


def test_extra_columns_pass_through_and_output_columns_are_overwritten(results):
    first_row = results["usual"][0].asDict()
    assert list(first_row) == [
        "row",
        "url",
        *made_up.CONFLICTING_COLUMN_NAMES,
        "text",
        "n_chars",
    ]
    assert all(first_row[name] == "mine" for name in made_up.CONFLICTING_COLUMN_NAMES)
    assert results["empty"] == []


def test_saved_wrappers_extract_new_crawl_with_one_page_per_host(spark, tmp_path):
    def make_crawl_df(pages):
        return table(spark, SCHEMA, ((i, *page[:2]) for i, page in enumerate(pages)))

    sites = [list(generate_site_pages(host, 25)) for host in LAYOUTS]
    held_out = [site.pop() for site in sites] + [
        ("http://new.example/", "<p>unseen", "unseen")
    ]
    SiteWrappers.fit(make_crawl_df(page for site in sites for page in site)).save(
        str(tmp_path)
    )
    actual = (
        SiteWrappers.load(spark, str(tmp_path))
        .extract(make_crawl_df(held_out))
        .collect()
    )
    assert get_ordered_texts(actual) == [article for _, _, article in held_out]


@st.composite
def trees(draw):
    size = draw(st.integers(1, 9))
    parents = [0, *(draw(st.integers(0, node - 1)) for node in range(1, size))]
    labels = ["body", *(draw(st.sampled_from("ab")) for _ in range(1, size))]
    return Tree(
        labels, parents, [draw(st.integers(0, 2)) for _ in labels], [False] * size
    )


@given(trees(), trees())
def test_match_trees_finds_optimal_ordered_matching(left, right):
    left_children = left.children()
    right_children = right.children()

    def score_pair(left_node, right_node):
        return 1 + (0 != left.digests[left_node] == right.digests[right_node])

    @functools.cache
    def best_score(left_ids, right_ids):
        if not left_ids or not right_ids:
            return 0
        scores = [
            best_score(left_ids[1:], right_ids),
            best_score(left_ids, right_ids[1:]),
        ]
        if left.labels[left_ids[0]] == right.labels[right_ids[0]]:
            child_score = best_score(
                tuple(left_children[left_ids[0]]), tuple(right_children[right_ids[0]])
            )
            scores.append(
                score_pair(left_ids[0], right_ids[0])
                + child_score
                + best_score(left_ids[1:], right_ids[1:])
            )
        return max(scores)

    pairs = match_trees(left, right)
    assert sum(score_pair(*pair) for pair in pairs.items()) == best_score((0,), (0,))
    assert len(set(pairs.values())) == len(pairs)
    assert all(
        pairs[left.parents[node]] == right.parents[pairs[node]] for node in pairs
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from('<p> </p> <div> </div> <li> <td> <a> <!-- < > = " & x'.split())
    )
)
def test_arbitrary_markup_parses_to_valid_tree(tokens):
    tree, blocks = parse_page("".join(tokens))
    assert all(parent < node for node, parent in enumerate(tree.parents) if node)
    assert all(block.text == block.text.strip() != "" for block in blocks)
