"""Rule-based URL filtering, with a character n-gram classifier for URLs that match no rule.

URLs labelled by the rules train two character language models, one on allowed and one on blocked
URLs. Each is a variable-order Markov model: Witten-Bell smoothing interpolates all context lengths,
weighting longer contexts by how often they were observed. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsort.functions.sql import aggregate, literal, literals
from shelfsort.llm.columns import (
    ascii_lower,
    unnest_input,
    nest_input,
    url_host,
    url_path,
)
from shelfsort.llm.scratch import ScratchSpace, store
from shelfsort.operators.lookup import Lookup, measured, with_group_totals

RULE_SCHEMA = "verdict string, host string, path string"

_VERDICTS = ("allow", "block")
_URL_KEY = "unhex(md5(coalesce(url, ''))) AS url_key"
_BEFORE, _AFTER = "\x02", "\x03"
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-6


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    order: int = 4,
    block_above: float = 0.5,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Classify the full ``url`` of each row as ``allow`` or ``block``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest match wins, and ties go to ``block``. A null URL or one without ``://`` has an empty host
    and path, and falls back to the models. URLs are deduplicated for training. If either verdict has
    no training examples, the probability defaults to 0.5.

    Args:
        pages: Rows with a ``url`` column. May be empty.
        rules: Zero or more rows of ``RULE_SCHEMA``. Rows with a null or an unknown verdict are ignored.
        order: Maximum context length of the models, in characters.
        block_above: A URL with no matching rule is blocked if its probability exceeds this threshold.
        examples: Manually labelled ``url`` and ``verdict`` rows. A label applies when no rule
            matches, and is also used for training. Conflicting labels resolve to ``block``.

    Returns:
        ``pages`` with these columns added or replaced: ``host``, ``path``, the matched ``rule``
        (or null), the ``verdict``, ``log_ratio`` (the per-character log-likelihood under the
        block model minus that under the allow model) and the calibrated ``block_probability``.
    """
    if order < 0:
        raise ValueError("order must not be negative.")
    with ScratchSpace(pages.sparkSession) as scratch:
        distinct_urls = scratch.store(_distinct_urls(pages, examples)).frame
        urls = _with_folds(_with_rules(distinct_urls, rules), scratch)
        ngrams = _explode_ngrams(urls, order)
        scored_ngrams = _ngram_log_ratios(ngrams, order, scratch).attach(
            ngrams, "ratio"
        )
        group_cols = ["url_key", "rule", "verdict", "calibrates"]
        moment_exprs = (
            f"{stat}(if(calibrates AND verdict = '{verdict}', log_ratio, NULL)) AS {verdict}_{stat}"
            for verdict in _VERDICTS
            for stat in ("avg", "var_pop")
        )
        # Round so that floating-point summation order does not affect the result.
        scores = store(
            aggregate(scored_ngrams, group_cols, "round(avg(ratio), 9) AS log_ratio"),
            *moment_exprs,
        )
    calibrated = scores.frame.selectExpr(
        "*", f"{_calibrated_probability(scores.totals)} AS block_probability"
    )
    model_verdict = (
        f"if(block_probability > {literal(float(block_above))}, 'block', 'allow')"
    )
    return unnest_input(
        nest_input(pages, _URL_KEY).join(calibrated, "url_key", "left"),
        f"{url_host('input.url')} AS host",
        f"{url_path('input.url')} AS path",
        "rule",
        f"coalesce(verdict, {model_verdict}) AS verdict",
        "log_ratio",
        "block_probability",
    )


def _distinct_urls(pages: DataFrame, examples: DataFrame | None) -> DataFrame:
    """Deduplicate URLs and add the manual label as ``blocked``, which is null if unlabelled."""
    urls = pages.selectExpr("url", "boolean(NULL) AS blocked")
    if examples is not None:
        labelled = examples.filter(f"verdict IN ({literals(_VERDICTS)})")
        urls = urls.union(labelled.selectExpr("url", "verdict = 'block'"))
    return aggregate(
        urls, [_URL_KEY, "coalesce(url, '') AS url"], "max(blocked) AS blocked"
    )


def _with_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each URL's best matching ``rule`` and its ``verdict``, falling back to the manual label."""
    normalized_rules = rules.selectExpr(
        f"{ascii_lower('host')} AS domain", "path AS prefix", "verdict"
    )
    valid_rules = measured(
        normalized_rules.dropna().filter(f"verdict IN ({literals(_VERDICTS)})")
    )
    max_depth = normalized_rules.selectExpr(
        "coalesce(max(array_size(split(domain, '[.]'))), 1)"
    ).first()[0]
    domain_suffixes = (
        f"transform(sequence(1, least(size(labels), {max_depth})),"
        " n -> array_join(slice(labels, -n, n), '.'))"
    )
    matches = (
        urls.selectExpr("*", f"split({url_host('url')}, '[.]') AS labels")
        .selectExpr(
            "url_key",
            f"{url_path('url')} AS path",
            f"explode({domain_suffixes}) AS domain",
        )
        .join(valid_rules, "domain")
        .filter("startswith(path, prefix)")
        .selectExpr("url_key", "verdict", "domain || prefix AS rule")
    )
    best_matches = aggregate(
        matches, ["url_key"], "max(struct(length(rule), verdict, rule)) AS best"
    )
    verdict_expr = "coalesce(best.verdict, decode(blocked, true, 'block', false, 'allow')) AS verdict"
    return urls.join(best_matches, "url_key", "left").selectExpr(
        "url_key", "url", "best.rule", verdict_expr
    )


def _with_folds(urls: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Split labelled URLs into a training set (``trains``) and a calibration set (``calibrates``).

    If either set would be missing a verdict, all labelled URLs are used for both.
    """
    held_out = f"(crc32(url) % {_CALIBRATION_FOLDS} = 0)"
    count_exprs = [
        f"count_if(verdict = '{verdict}' AND {held_out} = {fold}) AS {verdict}_{fold}"
        for verdict in _VERDICTS
        for fold in ("true", "false")
    ]
    stored = scratch.store(urls, *count_exprs)
    too_few_examples = not all(stored.totals.values())
    return stored.frame.selectExpr(
        "*",
        f"verdict IS NOT NULL AND ({too_few_examples} OR NOT {held_out}) AS trains",
        f"verdict IS NOT NULL AND ({too_few_examples} OR {held_out}) AS calibrates",
    )


def _explode_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Emit one n-gram per URL character and end marker, with ``order`` characters of context."""
    padded_url = (
        f"concat({literal(_BEFORE * order)}, {ascii_lower('url')}, {literal(_AFTER)})"
    )
    ngram_expr = (
        f"concat({', '.join(f'characters[start + {i}]' for i in range(order + 1))})"
    )
    return (
        urls.selectExpr("* EXCEPT (url)", f"split({padded_url}, '') AS characters")
        .selectExpr(
            "*", f"explode(sequence(0, size(characters) - {order + 1})) AS start"
        )
        .selectExpr("* EXCEPT (characters, start)", f"{ngram_expr} AS gram")
    )


def _ngram_log_ratios(ngrams: DataFrame, order: int, scratch: ScratchSpace) -> Lookup:
    """Compute the block/allow log-likelihood ``ratio`` of each distinct n-gram's last character."""
    count_exprs = (
        f"count_if(trains AND verdict = '{verdict}') AS {verdict}_count"
        for verdict in _VERDICTS
    )
    distinct_ngrams = scratch.store(
        aggregate(ngrams, ["gram"], "count(*) AS uses", *count_exprs)
    ).frame
    suffixes = distinct_ngrams.selectExpr(
        "*", f"explode(sequence(0, {order})) AS depth"
    ).selectExpr("*", "right(gram, depth + 1) AS ending")
    sum_exprs = (f"sum({verdict}_count) AS {verdict}_count" for verdict in _VERDICTS)
    suffix_counts = aggregate(
        suffixes, ["ending", "left(ending, depth) AS context"], *sum_exprs
    )
    context_aggs = [f"sum({verdict}_count) AS {verdict}_total" for verdict in _VERDICTS]
    context_aggs += [
        f"count_if({verdict}_count > 0) AS {verdict}_kinds" for verdict in _VERDICTS
    ]
    model = scratch.store(
        with_group_totals(suffix_counts, "context", *context_aggs),
        "count_if(context = '' AND allow_count + block_count > 0) AS alphabet",
    )

    def probability_expr(verdict: str) -> str:
        count, total, n_types = (
            f"level.{verdict}_{name}" for name in ("count", "total", "kinds")
        )
        interpolated = f"if({total} = 0, shorter, ({count} + {n_types} * shorter) / ({total} + {n_types}))"
        uniform = literal(1 / (model.totals["alphabet"] + 1))
        return f"aggregate(levels, {uniform}, (shorter, level) -> {interpolated})"

    fields = ", ".join(model.frame.drop("ending", "context").columns)
    levels = aggregate(
        suffixes.select("gram", "uses", "depth", "ending").join(model.frame, "ending"),
        ["gram", "uses"],
        f"sort_array(collect_list(struct(depth, {fields}))) AS levels",
    )
    ratio_expr = (
        f"ln({probability_expr('block')} / {probability_expr('allow')}) AS ratio"
    )
    return Lookup.store(levels.selectExpr("gram", "uses", ratio_expr), ["gram"], "uses")


def _calibrated_probability(moments: dict) -> str:
    """Return SQL for the block probability, assuming equal priors and normally distributed scores."""
    allow_mean = moments["allow_avg"]
    block_mean = moments["block_avg"]
    if allow_mean is None or block_mean is None or block_mean <= allow_mean:
        return "0.5D"
    variance = max(
        (moments["allow_var_pop"] + moments["block_var_pop"]) / 2, _MIN_VARIANCE
    )
    slope = (block_mean - allow_mean) / variance
    midpoint = (block_mean + allow_mean) / 2
    return (
        f"round(1 / (1 + exp({literal(slope)} * ({literal(midpoint)} - log_ratio))), 9)"
    )
