"""Naive reference implementations that process one key at a time, used to verify Spark results."""

import csv
import io
import json
import math
import re
import unicodedata
from collections import Counter, namedtuple

import numpy as np

from shelfsort.functions.labels import LABEL_ALIASES
from shelfsort.settings import DEFAULT_SETTINGS
from shelfsort.functions.csv import MISSING_VALUE_TOKENS

Vote = namedtuple("Vote", "label confidence detail")
NO_VOTE = Vote(None, None, None)
DECIMAL_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def key(name):
    return "nan" if name is None else name.strip()


def label(text):
    return None if text is None else LABEL_ALIASES.get(text.strip().lower(), "Other")


def normalize_text(text):
    return " ".join(re.findall(r"[a-z0-9&/+.-]+", text.lower()))


def words(text):
    return set(re.findall("[a-z]{3,}", normalize_text(text)))


def contains_whole_term(term, text):
    padded = f" {text} "
    return term in text and any(
        not (padded[i].isalnum() or padded[i + len(term) + 1].isalnum())
        for i in range(len(text))
        if text.startswith(term, i)
    )


def find_keyword_matches(name, taxonomy):
    text, matches = normalize_text(name), []
    for entry in taxonomy.keywords:
        stem = entry.keyword.lower()
        if stem and stem in text and entry.label in taxonomy.labels:
            suffixes = [""] if stem[-1] == "s" else ["", "s", "es"]
            if any(contains_whole_term(stem + suffix, text) for suffix in suffixes):
                matches.append(entry)
    return sorted(
        matches,
        key=lambda entry: (taxonomy.labels.index(entry.label), entry.keyword_id),
    )


def get_top_with_margin(scores):
    """Return the top label (the first, if tied), its score, and its margin over the runner-up."""
    top_label = max(scores, key=scores.get)
    runner_up_score = max(
        (score for other, score in scores.items() if other != top_label), default=0
    )
    return top_label, scores[top_label], scores[top_label] - runner_up_score


def rule_vote(name, taxonomy):
    text = normalize_text(name)
    for rule in taxonomy.exclusions:
        matches = {
            "upper_name": name.upper() in rule.terms,
            "lower_name": name.lower() in rule.terms,
            "word": any(contains_whole_term(term, text) for term in rule.terms),
        }
        if matches[rule.match]:
            return Vote("Other", rule.confidence, rule.reason)
    keyword_matches = find_keyword_matches(name, taxonomy)
    scores = {
        label_name: sum(
            1.0 + (" " in entry.keyword)
            for entry in keyword_matches
            if entry.label == label_name
        )
        for label_name in taxonomy.labels
    }
    for rule in taxonomy.adjustments:
        term_groups = (rule.any_of, rule.also_any_of or [""])
        if rule.label in scores and all(
            any(term in text for term in terms) for terms in term_groups
        ):
            score = scores[rule.label]
            scores[rule.label] = (
                score + rule.amount if rule.kind == "add" else score * rule.amount
            )
    top_label, top_score, margin = get_top_with_margin(scores)
    max_confidence = 0.62 if " " not in text and top_score <= 1 else 0.99
    confidence = round(
        min(max_confidence, 0.45 + min(0.3, top_score / 8) + min(0.24, margin / 5)), 4
    )
    terms = "; ".join(f"{entry.label}:{entry.keyword}" for entry in keyword_matches)
    return (
        Vote(top_label, confidence, terms) if top_score > 0 else Vote("Other", 0.2, "")
    )


def fold_accents(text):
    decomposed = unicodedata.normalize("NFKD", text.lower())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def grams(text):
    return Counter(
        f" {word} "[i : i + size]
        for word in fold_accents(text).split()
        for size in (3, 4, 5)
        for i in range(len(word) + 3 - size)
    )


def l2_normalize(vector):
    norm = math.hypot(*vector.values())
    return {gram: weight / norm for gram, weight in vector.items()}


def dot(a, b):
    return math.fsum(weight * b[gram] for gram, weight in a.items() if gram in b)


class TfidfSpace:
    """A character n-gram TF-IDF vectorizer fitted on the given texts."""

    def __init__(self, texts):
        self.df = Counter(gram for text in texts for gram in grams(text))
        self.idf = {
            gram: math.log((1 + len(texts)) / (1 + df)) + 1
            for gram, df in self.df.items()
        }

    def vector(self, text):
        term_freqs = (
            (gram, tf) for gram, tf in grams(text).items() if gram in self.idf
        )
        return l2_normalize(
            {gram: (1 + math.log(tf)) * self.idf[gram] for gram, tf in term_freqs}
        )


class PrototypeClassifier(TfidfSpace):
    def __init__(self, keys, taxonomy):
        texts = {name: taxonomy.prototype_text(name) for name in taxonomy.labels}
        super().__init__([*texts.values(), *keys])
        self.vectors = {name: self.vector(text) for name, text in texts.items()}

    def cosines(self, text):
        vector = self.vector(text)
        return {
            name: dot(vector, prototype) for name, prototype in self.vectors.items()
        }

    def vote(self, text):
        top_label, top_score, margin = get_top_with_margin(self.cosines(text))
        confidence = (
            min(0.99, 0.85 * top_score + 0.65 * margin)
            if top_score >= 0.11
            else 0.2 + top_score
        )
        return Vote(
            top_label if top_score >= 0.11 else "Other",
            round(confidence, 4),
            round(top_score, 4),
        )


def is_weak(rule, threshold=0.62):
    return rule.confidence < threshold or rule.label == "Other"


def resolve_decision(
    rule, semantic, llm=NO_VOTE, model=NO_VOTE, settings=DEFAULT_SETTINGS
):
    """Return the highest-priority eligible vote that meets its confidence threshold."""
    rule_threshold = settings.rule_final_confidence
    semantic_threshold = settings.semantic_final_confidence
    combined = Vote(rule.label, max(rule.confidence, semantic.confidence), None)
    has_rule_label = rule.label != "Other"
    candidates = [
        ("llm", llm, llm.label, settings.llm_final_confidence),
        ("rule", rule, not has_rule_label, 0.9),
        (
            "rule_semantic",
            combined,
            has_rule_label and rule.label == semantic.label,
            min(rule_threshold, semantic_threshold),
        ),
        (
            "semantic",
            semantic,
            semantic.label != "Other",
            max(semantic_threshold, rule.confidence - 0.05),
        ),
        ("rule", rule, has_rule_label, rule_threshold),
        ("ml", model, model.label, settings.model_final_confidence),
        ("rule_low_conf", rule, has_rule_label, 0.45),
        ("fallback_other", Vote("Other", max(0.35, rule.confidence), None), True, 0),
    ]
    return next(
        Vote(vote.label, vote.confidence, source)
        for source, vote, is_eligible, threshold in candidates
        if is_eligible and vote.confidence >= threshold
    )


def select_seed_label(rule, semantic, llm=NO_VOTE):
    threshold = 0.56 if rule.label == "Other" else max(0.56, rule.confidence + 0.08)
    if semantic.label == rule.label:
        threshold = rule.confidence
    selected = (
        semantic
        if semantic.label != "Other" and semantic.confidence >= threshold
        else rule
    )
    return (llm if llm.label else selected)[:2]


def compute_metrics(pairs):
    """Return the sample count, accuracy and macro-F1 for (true label, prediction) pairs."""
    pairs = [pair for pair in pairs if None not in pair]
    label_counts = Counter(name for pair in pairs for name in pair)
    true_positives = Counter(
        actual for actual, predicted in pairs if actual == predicted
    )
    f1 = [2 * true_positives[name] / count for name, count in label_counts.items()]
    return (
        len(pairs),
        true_positives.total() / (len(pairs) or 1),
        sum(f1) / (len(f1) or 1),
    )


def fit_reference_model(examples, c=1.0):
    """Fit a logistic regression and return a function that maps a key to its vote.

    Uses accelerated gradient descent on the Gram (kernel) matrix.
    """
    tfidf = TfidfSpace(list(examples))
    class_counts = Counter(examples.values())
    classes = sorted(class_counts)
    feature_index = {gram: i for i, gram in enumerate(tfidf.idf)}

    def vectorize(text):
        row = np.zeros(len(feature_index))
        for gram, weight in tfidf.vector(text).items():
            row[feature_index[gram]] = weight
        return row

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum(axis=-1, keepdims=True)

    features = np.array([vectorize(text) for text in examples])
    kernel = features @ features.T
    one_hot = np.array(
        [[name == target for name in classes] for target in examples.values()]
    )
    weights = np.array(
        [
            [c * len(features) / len(classes) / class_counts[target]]
            for target in examples.values()
        ]
    )
    # With two labels the model is binomial: the first label's logit is fixed at 0.
    trainable_mask = np.array([len(classes) > 2 or i == 1 for i in range(len(classes))])
    learning_rate = 1 / (
        1 + np.linalg.eigvalsh(np.sqrt(weights * weights.T) * kernel)[-1]
    )
    params = prev_params = np.zeros((len(features) + 1, len(classes)))
    for _ in range(1500):
        lookahead = params + 0.9 * (params - prev_params)
        errors = (
            weights
            * (softmax(kernel @ lookahead[:-1] + lookahead[-1]) - one_hot)
            * trainable_mask
        )
        step = np.vstack(
            [
                learning_rate * (errors + lookahead[:-1]),
                errors.sum(axis=0) / weights.sum(),
            ]
        )
        params, prev_params = lookahead - step, params
    assert abs(step).max() < 1e-8
    coefficients = features.T @ params[:-1]

    def predict(text):
        probs = softmax(vectorize(text) @ coefficients + params[-1])
        return Vote(classes[probs.argmax()], probs.max(), dict(zip(classes, probs)))

    return predict


def extract_reply_json(response):
    """Parse the JSON object embedded in a reply, or return None if missing or not strict JSON."""
    json_match = re.search(r"\{.*\}", response or "", re.DOTALL)
    try:
        return json_match and json.loads(json_match[0], parse_constant=int)
    except ValueError:
        return None


def parse_reply_answers(items, count):
    """Return a mapping from each valid 1-based index in ``items`` to its vote."""
    answers = {}
    for item in (item for item in items if isinstance(item, dict)):
        index = _parse_number(item.get("index"), re.compile(r"[+-]?[0-9]+"), 0)
        confidence = sorted(
            [0.0, _parse_number(item.get("confidence"), DECIMAL_PATTERN, 0.5), 1.0]
        )[1]
        if 1 <= int(index) <= count:
            label_name = label(str(item.get("label")))
            rationale = item.get("rationale") or ""
            answers[int(index)] = Vote(
                label_name, round(confidence, 4), rationale.strip()
            )
    return answers


def _parse_number(value, pattern, default):
    is_numeric_string = isinstance(value, str) and pattern.fullmatch(value.strip())
    return float(value) if is_numeric_string or type(value) in (int, float) else default


def parse_upload(file_name, content):
    """Return a file's rejection reason, header and records, padded to the header's length."""
    if not file_name.lower().endswith(".csv"):
        return "unsupported_format", None, None
    try:
        buffer = io.StringIO(content.removeprefix("\ufeff"), newline="")
        rows = [row for row in csv.reader(buffer, strict=True) if row]
    except csv.Error:
        return "malformed", None, None
    if not rows or max(map(len, rows)) > len(rows[0]):
        return "malformed" if rows else "empty", None, None
    padded = (row + [""] * (len(rows[0]) - len(row)) for row in rows[1:])
    return (
        None,
        rows[0],
        [[None if c in MISSING_VALUE_TOKENS else c for c in r] for r in padded],
    )
