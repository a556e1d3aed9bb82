"""Brute-force reference implementations of the corpus operators, using unhashed words."""

import itertools
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import numpy as np

END_TOKEN = object()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sliding_windows(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def find_repeated_positions(items, width, counts):
    """Return the positions covered by any window whose count is greater than one."""
    starts = (
        i
        for i, window in enumerate(sliding_windows(items, width))
        if counts[window] > 1
    )
    return {start + offset for start in starts for offset in range(width)}


def compute_text_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_repeated = len(
        find_repeated_positions(tokens, 8, Counter(sliding_windows(tokens, 8)))
    )
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
    )


def mcd(points, noise, consistency_factor):
    """Return the minimum covariance determinant (MCD) centre and scatter matrix.

    Fits the nearest 75% of points and keeps the better of two initial estimates. Squared
    distances are binned at 1/16 on a log2 scale; points tied in the cutoff bin split the
    remaining weight equally.
    """

    def run_c_steps(centre, scatter, prev_log_det):
        offsets = points - centre
        support_size = math.ceil(0.75 * len(points))
        distances = np.sum(offsets @ np.linalg.inv(scatter) * offsets, axis=1)
        bins = np.floor(16 * np.log2(0.01 + distances))
        weights = np.clip(
            [(support_size - sum(bins < b)) / sum(bins == b) for b in bins], 0, 1
        )
        scatter = consistency_factor * np.cov(
            points.T, bias=True, aweights=weights
        ) + np.diag(noise**2)
        fit = (weights @ points / support_size, scatter)
        log_det = np.linalg.slogdet(scatter)[1]
        return (
            run_c_steps(*fit, log_det)
            if log_det < prev_log_det - 0.01
            else (log_det, fit)
        )

    quantized = np.rint(points / (noise / 4)) * (noise / 4)
    q1, median, q3 = np.percentile(quantized, [25, 50, 75], axis=0)
    covariances = np.cov(points.T, bias=True), np.diag(((q3 - q1) / 1.349) ** 2)
    initial_estimates = zip((points.mean(axis=0), median), covariances)
    fits = (
        run_c_steps(centre, cov + np.diag(noise**2), math.inf)
        for centre, cov in initial_estimates
    )
    return min(fits, key=lambda fit: fit[0])[1]


def shingles(items, width):
    return set(sliding_windows(items, min(width, len(items)))) if items else set()


def groups(sets, threshold):
    """Return each set's connected component, as indices, in the Jaccard similarity graph."""
    components = [{i} for i in range(len(sets))]
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if overlap and Fraction(overlap, len(a) + len(b) - overlap) >= Fraction(
            str(threshold)
        ):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    return components


def find_contaminating_items(text, items, width, min_containment):
    """Yield (id, containment, is shorter than ``width``) for each item that meets the threshold."""
    tokenize = re.compile(r"[\u4e00-\u9fff]|[^\W_\u4e00-\u9fff]+").findall
    doc_tokens = tokenize((text or "").lower())
    doc_ngrams = {
        window
        for size in range(1, width + 1)
        for window in sliding_windows(doc_tokens, size)
    }
    for item_id, item_text in set(items):
        item_ngrams = shingles(
            item_tokens := tokenize((item_text or "").lower()), width
        )
        if item_ngrams and Fraction(
            len(item_ngrams & doc_ngrams), len(item_ngrams)
        ) >= Fraction(str(min_containment)):
            yield item_id, len(item_ngrams & doc_ngrams) / len(item_ngrams), len(
                item_tokens
            ) < width


class ReferenceKatzModel:
    """Dictionary-based Katz backoff word n-gram model with precomputed discounts."""

    def __init__(self, texts, order, discounts):
        self.order, self.discounts = order, discounts
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.followers[context[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }
        self.backoff = cache(self._backoff)

    def events(self, text):
        tokens = (None, *words(ascii_lower(text)), END_TOKEN)
        for i in range(1, len(tokens)):
            yield tokens[max(0, i + 1 - self.order) : i], tokens[i]

    def probability(self, context, token):
        if count := self.followers.get(context, {}).get(token):
            discounts = self.discounts[len(context)]
            return (count - discounts[min(count, len(discounts) - 1)]) / self.totals[
                context
            ]
        return self.backoff(context) * (
            self.probability(context[1:], token) if context else 1
        )

    def score(self, text):
        return math.fsum(
            math.log10(self.probability(*event)) for event in self.events(text)
        )

    def _backoff(self, context):
        seen_tokens = self.followers.get(context, ())
        leftover_mass = 1 - math.fsum(
            self.probability(context, token) for token in seen_tokens
        )
        lower_order_mass = math.fsum(
            self.probability(context[1:], token) for token in seen_tokens if context
        )
        return leftover_mass / (1 - lower_order_mass)


def split_host_and_path(url):
    _, separator, rest = (url or "").partition("://")
    host, slash, path = re.split("[?#]", rest)[0].partition("/")
    return (ascii_lower(host), slash + path) if separator else ("", "")


def match_url_rule(url, rules):
    """Return the longest matching rule and its verdict, or (None, None) if no rule matches."""
    host, path = split_host_and_path(url)
    matches = [
        (rule["host"] + rule["path"], rule["verdict"])
        for rule in rules
        if f".{host}".endswith(f".{rule['host']}") and path.startswith(rule["path"])
    ]
    return max(matches, key=lambda rule: (len(rule[0]), rule[1]), default=(None, None))


def fit_witten_bell(urls, order, alphabet_size):
    """Fit a Witten-Bell model and return a scorer for a URL's mean log probability per character."""

    def extract_ngrams(url):
        return sliding_windows("\x02" * order + ascii_lower(url) + "\x03", order + 1)

    next_char_counts = defaultdict(Counter)
    for gram in itertools.chain.from_iterable(map(extract_ngrams, urls)):
        for start in range(order + 1):
            next_char_counts[gram[start:-1]][gram[-1]] += 1

    def probability(gram):
        if not gram:
            return 1 / (alphabet_size + 1)
        counts = next_char_counts[gram[:-1]]
        lower_order_prob = probability(gram[1:])
        interpolated = (counts[gram[-1]] + len(counts) * lower_order_prob) / (
            counts.total() + len(counts) or 1
        )
        return interpolated if counts else lower_order_prob

    return lambda url: math.fsum(
        map(math.log, map(probability, extract_ngrams(url)))
    ) / len(extract_ngrams(url))


def compute_mix_targets(sizes, weights, word_budget, epochs):
    """Allocate words by weight, cap each source at ``epochs`` passes and redistribute the excess."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (word_budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: epochs * sizes[s]
            for s in uncapped
            if scale * weights[s] > epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped
