"""URL filter: rule matching, the allow and block language models, and probability calibration."""

import math
import zlib
from statistics import fmean, pvariance

import pytest

from shelfsort.llm import judge_urls
from shelfsort.llm.queries import URL_RULES
from shelfsort.llm.urls import RULE_SCHEMA
from tests.llm import brute_force as brute
from tests.llm import made_up
from tests.llm.helpers import collect_cases, verify_and_sort_rows, table

ADDED_COLUMNS = ["host", "path", "rule", "verdict", "log_ratio", "block_probability"]
PAGES = made_up.make_pages()
RULES = [tuple(rule.values()) for rule in URL_RULES]
EDGE_CASE_RULES = [
    ("block", "NET", "/"),
    ("allow", "net", "/"),
    ("maybe", "org", "/"),
    ("allow", "org", None),
]


@pytest.fixture(scope="module")
def results(spark, cramped):
    def run_filter(session, pages, rules):
        rules_df = table(session, RULE_SCHEMA, rules)
        return judge_urls(table(session, made_up.PAGE_SCHEMA, pages), rules_df)

    few_pages = [
        (0, "http://a.net/", None),
        (1, "http://b.org/fr/", None),
        (2, "http://b.org/fr", None),
    ]
    return collect_cases(
        usual=lambda: run_filter(spark, PAGES, RULES),
        cramped=lambda: run_filter(cramped, PAGES, RULES * 9),
        only_blocks=lambda: run_filter(spark, PAGES, EDGE_CASE_RULES),
        few=lambda: run_filter(spark, few_pages, RULES),
        empty=lambda: run_filter(spark, [], []),
    )


@pytest.mark.parametrize("case", ["usual", "cramped"])
def test_rules_scores_and_verdicts_match_brute_force(results, case):
    rule_verdicts = {
        page.url: brute.match_url_rule(page.url, URL_RULES)[1]
        for page in PAGES
        if page.url
    }

    def get_examples(verdict, held_out):
        urls = (url for url in rule_verdicts if rule_verdicts[url] == verdict)
        return [url for url in urls if (zlib.crc32(url.encode()) % 5 == 0) == held_out]

    train_urls = [get_examples(verdict, False) for verdict in ("allow", "block")]
    alphabet_size = len(set(brute.ascii_lower("".join(sum(train_urls, []))))) + 1
    allow_lm, block_lm = (
        brute.fit_witten_bell(urls, 4, alphabet_size) for urls in train_urls
    )
    log_ratios = {page.url: block_lm(page.url) - allow_lm(page.url) for page in PAGES}
    allow_scores, block_scores = (
        [log_ratios[url] for url in get_examples(label, True)]
        for label in ("allow", "block")
    )
    variance = (pvariance(allow_scores) + pvariance(block_scores)) / 2

    for row in verify_and_sort_rows(results[case], PAGES, ADDED_COLUMNS):
        rule, verdict = brute.match_url_rule(row.url, URL_RULES)
        score = log_ratios[row.url]
        odds = math.exp(
            ((score - fmean(allow_scores)) ** 2 - (score - fmean(block_scores)) ** 2)
            / (2 * variance)
        )
        assert (row.host, row.path, row.rule) == (
            *brute.split_host_and_path(row.url),
            rule,
        )
        assert row[-2:] == pytest.approx((score, odds / (1 + odds)), abs=1e-6)
        assert row.verdict == (verdict or ("block" if odds > 1 else "allow"))


def test_models_generalize_rules_to_similar_urls(results):
    def get_verdicts(prefix):
        return {
            row.verdict
            for row in results["usual"]
            if (row.url or "").startswith(prefix)
        }

    assert get_verdicts("https://casino.example/de/") == {"block"}
    assert get_verdicts("https://Wiki.ORG/en/") == {"allow"}
    assert [row.verdict for row in sorted(results["few"])] == [
        "block",
        "allow",
        "allow",
    ]


def test_tied_rules_block_and_single_class_examples_give_neutral_probability(results):
    outcomes = {
        (row.rule, row.verdict, row.block_probability) for row in results["only_blocks"]
    }
    assert outcomes == {("net/", "block", 0.5), (None, "allow", 0.5)}
    assert results["empty"] == []


def test_labelled_examples_classify_urls_without_matching_rule(spark):
    def make_urls(topic, numbers):
        return [f"https://site{number}.example/{topic}-{number}" for number in numbers]

    labelled = [(url, "block") for url in make_urls("casino-bonus", range(40))]
    labelled += [(url, "allow") for url in make_urls("garden-plants", range(40))]
    labelled += [(labelled[0][0], "allow"), (None, "maybe"), (None, None)]
    examples_df = table(spark, "url string, verdict string", labelled)
    test_urls = [
        *make_urls("casino-bonus", [0, 1, 77]),
        *make_urls("garden-plants", [88]),
    ]
    pages_df = table(spark, "row bigint, url string", enumerate(test_urls))
    rules_df = table(spark, RULE_SCHEMA, [("allow", "site1.example", "/")])
    actual = sorted(judge_urls(pages_df, rules_df, examples=examples_df).collect())
    assert [row.verdict for row in actual] == ["block", "allow", "block", "allow"]
