"""Brute-force reference implementations of each job's expected output for a folder of tables.

Each result method is named after its job and produces the expected rows as tuples.
"""

import re
from collections import Counter, defaultdict, namedtuple
from dataclasses import replace
from functools import cached_property
from itertools import accumulate, product

import pyarrow.parquet as pq

from shelfsort import (
    GROCERY,
    Adjustment,
    Exclusion,
    Keyword,
    Settings,
    SettingsError,
    Taxonomy,
)
from shelfsort.functions.labels import LABELS
from shelfsort.operators.keys import COMMON_CATEGORY_COLUMNS
from tests import brute_force as brute
from tests.brute_force import NO_VOTE


def group_pairs(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def count_keys(names):
    return Counter(filter(None, map(brute.key, names)))


def truncate_to_month(timestamp):
    return timestamp and timestamp.date().replace(day=1)


def sort_keys_by_count(counts):
    return sorted(counts, key=lambda key: (-counts[key], key))


class ReferenceData:
    """Input tables and cached intermediate results shared across jobs."""

    def __init__(self, folder):
        self.folder = folder
        self.rows = self.table("category_rows")
        self.labelled = self.table("labelled_categories")
        self.keys = count_keys(row.category_name for row in self.rows)
        self.labelled_keys = count_keys(row.category_name for row in self.labelled)
        self.taxonomy = replace(
            GROCERY,
            definitions=self.definitions("super"),
            keywords=self.keywords("core"),
        )

    def table(self, name):
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        return [row_type(**row) for row in table.to_pylist()]

    def keywords(self, dictionary):
        entries = sorted(
            e for e in self.table("taxonomy_keywords") if e.dictionary == dictionary
        )
        return tuple(Keyword(e.keyword_id, e.label, e.keyword) for e in entries)

    def definitions(self, taxonomy):
        labels = sorted(self.table("taxonomy_labels"), key=lambda row: row.label_pos)
        return {row.label: row.definition for row in labels if row.taxonomy == taxonomy}

    def vote_on(self, keys):
        classifier = brute.PrototypeClassifier(keys, self.taxonomy)
        return {
            key: (brute.rule_vote(key, self.taxonomy), classifier.vote(key))
            for key in keys
        }

    def decide_on(self, keys):
        return {
            key: brute.resolve_decision(*votes)
            for key, votes in self.vote_on(keys).items()
        }

    def with_answers(self, votes, trigger=0.62):
        weak_keys = {
            key for key, (rule, _) in votes.items() if brute.is_weak(rule, trigger)
        }
        llm_votes = {
            key: brute.Vote(*row[3:6])
            for key, row in self.store.items()
            if key in weak_keys
        }
        return {
            key: (*pair, llm_votes.get(key, NO_VOTE)) for key, pair in votes.items()
        }

    @cached_property
    def aisles(self):
        exclusions, adjustments = [], []
        for rule in sorted(self.table("aisle_rules")):
            terms, also_terms = (
                tuple(filter(None, t or ())) for t in (rule.any_of, rule.also_any_of)
            )
            if rule.kind in ("add", "multiply"):
                adjustments.append(
                    Adjustment(rule.kind, rule.label, rule.amount, terms, also_terms)
                )
            elif match_type := {"stop_name": "lower_name", "stop_word": "word"}.get(
                rule.kind
            ):
                exclusions.append(Exclusion(match_type, terms, rule.amount, rule.kind))
        definitions = self.definitions("aisle")
        return Taxonomy(
            tuple(definitions),
            definitions,
            self.keywords("aisle"),
            exclusions,
            adjustments,
        )

    @cached_property
    def prototypes(self):
        return brute.PrototypeClassifier(self.keys, self.taxonomy)

    @cached_property
    def frozen(self):
        return brute.PrototypeClassifier(self.labelled_keys, self.taxonomy)

    @cached_property
    def votes(self):
        return self.vote_on(self.keys)

    @cached_property
    def labelled_votes(self):
        return self.vote_on(self.labelled_keys)

    @cached_property
    def decisions(self):
        return {
            key: brute.resolve_decision(*votes) for key, votes in self.votes.items()
        }

    @cached_property
    def seeds(self):
        seeds = {
            key: brute.select_seed_label(*votes) for key, votes in self.votes.items()
        }
        return {
            key: label
            for key, (label, confidence) in seeds.items()
            if confidence >= 0.58
        }

    @cached_property
    def retailers(self):
        names_by_retailer = group_pairs(
            (row.retailer, row.category_name) for row in self.rows
        )
        return {
            retailer: count_keys(names) for retailer, names in names_by_retailer.items()
        }

    @cached_property
    def samples(self):
        """Return (key, true label) for each labelled row that has both."""
        return self._samples_of(self.labelled)

    @cached_property
    def truth(self):
        labels_by_key = group_pairs(self._samples_of(set(self.labelled)))
        return {
            key: max(LABELS, key=labels_by_key[key].count)
            for key in sorted(labels_by_key)
        }

    @cached_property
    def batches(self):
        """Map each batch id to (status, attempt count, selected reply, items, request)."""
        requests = {
            request.batch_id: request for request in self.table("annotation_requests")
        }
        replies = group_pairs(
            (r.batch_id, r) for r in set(self.table("annotation_replies"))
        )
        batches = {}
        for batch_id in {*requests, *replies}:
            attempts = sorted(
                reply for reply in replies[batch_id] if 1 <= reply.attempt <= 3
            )
            selected = next(
                (
                    r
                    for r in attempts
                    if brute.extract_reply_json(r.response) is not None
                ),
                None,
            )
            items = selected and brute.extract_reply_json(selected.response).get(
                "items"
            )
            if batch_id not in requests:
                status, selected, items = "orphan", None, None
            elif selected:
                status, items = (
                    ("ok", items) if isinstance(items, list) else ("invalid", None)
                )
            else:
                status = "failed" if len(attempts) == 3 else "pending"
            batches[batch_id] = (
                status,
                len(attempts),
                selected,
                items,
                requests.get(batch_id),
            )
        return batches

    @cached_property
    def answers(self):
        return [
            (
                batch_id,
                pos,
                brute.key(request.category_names[pos - 1]),
                *vote,
                reply.received_at,
            )
            for batch_id, (status, _, reply, items, request) in self.batches.items()
            if status == "ok"
            for pos, vote in brute.parse_reply_answers(
                items, len(request.category_names)
            ).items()
        ]

    @cached_property
    def store(self):
        oldest_first = sorted(self.answers, key=lambda row: (row[6], row[0], row[1]))
        return {row[2]: row for row in oldest_first if row[2]}

    @cached_property
    def uploads(self):
        """Map each file id to (status, category column, selection method, header, records)."""
        uploads = {}
        for file in self.table("category_files"):
            status, header, records = brute.parse_upload(file.file_name, file.content)
            selection = (
                (status, None, None) if status else self._choose(file, header, records)
            )
            uploads[file.file_id] = (*selection, header, records)
        return uploads

    @staticmethod
    def _choose(file, header, records):
        def is_text_column(index):
            cells = [record[index] for record in records]
            return not cells or any(
                cell and not brute.DECIMAL_PATTERN.fullmatch(cell) for cell in cells
            )

        if requested := file.category_column:
            return (
                ("ok", requested, "given")
                if requested in header
                else ("column_not_found", None, None)
            )
        candidates = [
            ("ok", name, "candidate")
            for name in COMMON_CATEGORY_COLUMNS
            if name in header
        ]
        candidates += [
            ("ok", name, "first_text")
            for i, name in enumerate(header)
            if is_text_column(i)
        ]
        return candidates[0] if candidates else ("no_text_column", None, None)

    @staticmethod
    def _samples_of(rows):
        pairs = (
            (brute.key(r.category_name), brute.label(r.true_super_category))
            for r in rows
        )
        return [pair for pair in pairs if all(pair)]


class ScorerResults(ReferenceData):
    def rule_classify_custom_taxonomy(self):
        return [(key, *brute.rule_vote(key, self.aisles)) for key in self.keys]

    def keyword_bootstrapping(self):
        assigned = {
            key: (rule.label, 0)
            for key, (rule, _) in self.votes.items()
            if rule.confidence >= 0.58
        }
        for iteration in range(1, 11):
            word_labels = group_pairs(
                (word, assigned[key][0])
                for key in assigned
                for word in brute.words(key)
            )
            learned_keywords = {
                word: label
                for (word, labels), label in product(word_labels.items(), LABELS)
                if len(labels) >= 5 and 10 * labels.count(label) >= 9 * len(labels)
            }
            for key in self.keys.keys() - assigned.keys():
                labels = {
                    learned_keywords[word]
                    for word in brute.words(key)
                    if word in learned_keywords
                }
                if len(labels) == 1:
                    assigned[key] = (*labels, iteration)
        return [(key, *assigned.get(key, (None, None))) for key in self.keys]

    def char_ngrams(self):
        return [(key, *item) for key in self.keys for item in brute.grams(key).items()]

    def gram_idf(self):
        return [
            (gram, doc_freq, self.prototypes.idf[gram])
            for gram, doc_freq in self.prototypes.df.items()
        ]

    def tfidf_vectors(self):
        return [
            (key, *item)
            for key in self.keys
            for item in self.prototypes.vector(key).items()
        ]

    def prototype_similarity(self):
        return [
            (key, *item)
            for key in self.keys
            for item in self.prototypes.cosines(key).items()
        ]

    def approx_prototype_similarity(self):
        """Return exact similarities; the approximation is exact if the vocabulary fits the budget."""
        return self.prototype_similarity()

    def prototype_classify(self):
        return [(key, *semantic) for key, (_, semantic) in self.votes.items()]

    def prototype_classify_frozen_idf(self):
        for key in self.keys:
            unseen_grams = [
                gram for gram in brute.grams(key) if gram not in self.frozen.idf
            ]
            yield key, *self.frozen.vote(key), len(unseen_grams)

    def prototype_top_aisles(self):
        classifier = brute.PrototypeClassifier(self.keys, self.aisles)
        for key in self.keys:
            ranked = sorted(classifier.cosines(key).items(), key=lambda item: -item[1])
            yield from (
                (key, rank, *item)
                for rank, item in enumerate(ranked[:3], 1)
                if item[1] > 0
            )

    def prototype_refinement(self):
        vectors = {key: self.prototypes.vector(key) for key in self.keys}

        def find_nearest(vector, prototypes):
            label, score, _ = brute.get_top_with_margin(
                {n: brute.dot(vector, p) for n, p in prototypes.items()}
            )
            return label if score >= 0.11 else "Other", score

        def compute_unit_centroid(member_vectors):
            total = Counter()
            for member_vector in member_vectors:
                total.update(member_vector)
            return brute.l2_normalize(total)

        initial = current = {
            key: find_nearest(v, self.prototypes.vectors) for key, v in vectors.items()
        }
        for _ in range(5):
            clusters = group_pairs(
                (current[key][0], vector) for key, vector in vectors.items()
            )
            refined_prototypes = {
                label: compute_unit_centroid(
                    [original, compute_unit_centroid(clusters[label])]
                )
                for label, original in self.prototypes.vectors.items()
            }
            current = {
                key: find_nearest(vector, refined_prototypes)
                for key, vector in vectors.items()
            }
        return [(key, initial[key][0], *current[key]) for key in self.keys]

    def seed_labels(self):
        return [
            (key, *brute.select_seed_label(*votes), key in self.seeds)
            for key, votes in self.votes.items()
        ]

    def training_guards(self):
        for retailer, keys in self.retailers.items():
            class_sizes = Counter(self.seeds[key] for key in keys if key in self.seeds)
            min_class_size = min(class_sizes.values(), default=0)
            modes = {
                "too_few": class_sizes.total() < 12,
                "one_label": len(class_sizes) < 2,
                "holdout": class_sizes.total() >= 20 and min_class_size >= 2,
                "fit_all": True,
            }
            yield retailer, class_sizes.total(), len(class_sizes), min_class_size, max(
                modes, key=modes.get
            )


class DecisionResults(ReferenceData):
    def final_decision(self):
        return [(key, *decision) for key, decision in self.decisions.items()]

    def final_decision_annotated(self):
        return [
            (key, *brute.resolve_decision(*v))
            for key, v in self.with_answers(self.votes).items()
        ]

    def classify_table_without_model(self):
        return [
            (*r, *self.decisions.get(brute.key(r.category_name), NO_VOTE))
            for r in self.rows
        ]

    def classify_with_builtin_taxonomy(self):
        classifier = brute.PrototypeClassifier(self.keys, GROCERY)
        for key in self.keys:
            yield key, *brute.resolve_decision(
                brute.rule_vote(key, GROCERY), classifier.vote(key)
            )

    def classify_product_names(self):
        decisions = self.decide_on(count_keys(row.product_name for row in self.rows))
        for row in self.rows:
            yield row.row_id, row.product_name, *decisions.get(
                brute.key(row.product_name), NO_VOTE
            )

    def classify_per_retailer(self):
        for retailer, key_counts in self.retailers.items():
            for key, (rule, semantic) in self.vote_on(key_counts).items():
                yield retailer, key, key_counts[
                    key
                ], semantic.detail, *brute.resolve_decision(rule, semantic)

    def classify_monthly_backfill(self):
        names_by_month = group_pairs(
            (truncate_to_month(row.received_at), row.category_name) for row in self.rows
        )
        decisions = {
            month: self.decide_on(count_keys(names))
            for month, names in names_by_month.items()
        }
        for key, n_rows in self.keys.items():
            months = sorted(month for month in decisions if key in decisions[month])
            yield key, months[0], months[-1], n_rows, *decisions[months[0]][key]

    def category_map_upsert(self):
        def recency_key(entry):
            return entry.updated_at is not None, entry.updated_at or 0, entry.entry_id

        existing = {
            brute.key(entry.category): (brute.label(entry.super_category), *entry[4:6])
            for entry in sorted(self.table("reviewed_categories"), key=recency_key)
            if brute.key(entry.category) and entry.super_category is not None
        }
        for key in {*existing, *self.decisions}:
            if key not in existing:
                yield key, *self.decisions[key], None, "inserted"
            elif key in self.decisions and existing[key][2] != "manual":
                yield key, *self.decisions[key], existing[key][0], "updated"
            else:
                yield key, *existing[key], existing[key][0], "kept"

    def label_and_source_counts(self):
        for dimension, index in (("label", 0), ("source", 2)):
            groups = group_pairs(
                (vote[index], self.keys[key]) for key, vote in self.decisions.items()
            )
            yield from (
                (dimension, value, sum(counts), len(counts))
                for value, counts in groups.items()
            )

    def spend_by_super_category(self):
        distinct_rows = set(self.classify_table_without_model())
        for group_key, rows in group_pairs(
            ((r[1], truncate_to_month(r[5])), r) for r in distinct_rows
        ).items():
            amounts = group_pairs(
                (row[7] or "Unclassified", row[4] or 0) for row in rows
            )
            total = sum(map(sum, amounts.values()))
            for label, cents in amounts.items():
                yield *group_key, label, len(cents), sum(cents), (
                    sum(cents) / total if total else None
                )

    def scorer_agreement(self):
        groups = group_pairs(
            (tuple(vote.label or "none" for vote in votes), self.keys[key])
            for key, votes in self.with_answers(self.votes).items()
        )
        for labels, row_counts in groups.items():
            yield *labels, len(row_counts), sum(row_counts), len(
                set(labels) - {"Other", "none"}
            ) > 1

    def review_queue(self):
        review_sources = ("rule_low_conf", "fallback_other")
        for retailer, key_counts in self.retailers.items():
            flagged = Counter(
                {
                    k: n
                    for k, n in key_counts.items()
                    if self.decisions[k].detail in review_sources
                }
            )
            top_keys = sort_keys_by_count(flagged)[:25]
            for rank, (key, running_total) in enumerate(
                zip(top_keys, accumulate(map(flagged.get, top_keys))), 1
            ):
                yield retailer, rank, key, flagged[key], *self.decisions[
                    key
                ], running_total / flagged.total()

    def dictionary_change_impact(self):
        large_taxonomy = replace(self.taxonomy, keywords=self.keywords("large"))
        for key, (_, semantic) in self.votes.items():
            old = self.decisions[key]
            new = brute.resolve_decision(brute.rule_vote(key, large_taxonomy), semantic)
            if old.label != new.label:
                yield key, old.label, old.detail, new.label, new.detail, self.keys[key]

    def spelling_variant_conflicts(self):
        variants = group_pairs(
            (re.sub("[^a-z0-9]", "", brute.fold_accents(k)), k)
            for k in sort_keys_by_count(self.keys)
        )
        for name, keys in variants.items():
            counts = group_pairs(
                (self.decisions[key].label, self.keys[key]) for key in keys
            )
            main_label = self.decisions[keys[0]].label
            total = sum(map(sum, counts.values()))
            if name and len(keys) > 1:
                yield name, len(keys), total, keys[0], main_label, len(
                    counts
                ), total - sum(counts[main_label])

    def stream_classify_frozen(self):
        decisions = {
            k: brute.resolve_decision(v[0], self.frozen.vote(k))
            for k, v in self.votes.items()
        }
        for row in set(self.rows):
            decision = decisions.get(brute.key(row.category_name), NO_VOTE)
            yield row.row_id, row.category_name, *decision


class AnnotationResults(ReferenceData):
    def annotation_reply_status(self):
        for batch_id, (status, n_attempts, reply, items, _) in self.batches.items():
            n_items = None if items is None else len(items)
            yield batch_id, status, n_attempts, reply and reply.attempt, n_items

    def annotation_replay(self):
        """Yield the outcome of each replayed attempt, omitting the two message columns."""
        responses = {
            reply[:2]: reply.response for reply in self.table("annotation_replies")
        }
        for max_attempts, request in product(
            (1, 3, 5), self.table("annotation_requests")
        ):
            attempt = 0
            outcome = "retry" if request.category_names else None
            while outcome == "retry":
                attempt += 1
                reply = brute.extract_reply_json(
                    responses.get((request.batch_id, attempt))
                )
                if (request.batch_id, attempt) not in responses:
                    outcome = "error"
                elif reply is not None:
                    outcome = (
                        "ok" if isinstance(reply.get("items"), list) else "invalid"
                    )
                elif attempt == max_attempts:
                    outcome = "failed"
                backoff = 1.5 * attempt if outcome == "retry" else 0.0
                yield max_attempts, request.batch_id, attempt, outcome, backoff

    def annotation_parse(self):
        return self.answers

    def stream_annotation_replies(self):
        return [answer[:-1] for answer in self.answers]

    def annotation_store_upsert(self):
        return [(key, row[0], row[6], *row[3:6]) for key, row in self.store.items()]

    def annotation_attach(self):
        votes = self.with_answers(self.votes)
        return [
            (key, brute.is_weak(rule), *answer)
            for key, (rule, _, answer) in votes.items()
        ]

    def annotation_resume(self):
        requests = self.table("annotation_requests")
        request_counts = Counter(
            key for request in requests for key in count_keys(request.category_names)
        )
        pending_keys = sorted(
            row[0] for row in self.annotation_attach() if row[1] and not row[2]
        )
        return [
            (key, i // 30, i % 30 + 1, request_counts[key])
            for i, key in enumerate(pending_keys)
        ]

    def annotation_budget_sweep(self):
        for trigger in (0.5, 0.62, 0.7, 0.8, 0.9, 1.0):
            weak_keys = [
                key
                for key, (rule, _) in self.votes.items()
                if brute.is_weak(rule, trigger)
            ]
            pending = [key for key in weak_keys if key not in self.store]
            n_rows = sum(map(self.keys.get, weak_keys))
            yield trigger, len(weak_keys), n_rows, len(pending), -(
                -len(pending) // 30
            ), sum(map(len, pending))


class EvaluationResults(ReferenceData):
    def eval_confusion(self):
        predictions = {
            key: brute.resolve_decision(*v).label
            for key, v in self.labelled_votes.items()
        }
        cells = group_pairs(
            ((truth, predictions[key]), key) for key, truth in self.samples
        )
        support = Counter(truth for _, truth in self.samples)
        for pair in product(LABELS, LABELS):
            keys = cells[pair]
            yield *pair, len(keys), len(set(keys)), len(keys) / (support[pair[0]] or 1)

    def top_misclassified_names(self):
        decisions = {
            key: brute.resolve_decision(*votes)
            for key, votes in self.labelled_votes.items()
        }
        misclassified = group_pairs(
            (truth, key) for key, truth in self.samples if decisions[key].label != truth
        )
        for truth, keys in misclassified.items():
            for rank, key in enumerate(sort_keys_by_count(Counter(keys))[:20], 1):
                label, _, source = decisions[key]
                terms = self.labelled_votes[key][0].detail
                yield truth, rank, key, keys.count(key), label, source, terms

    def scorer_comparison(self):
        votes = {
            key: (
                *votes,
                brute.resolve_decision(*votes[:2]),
                brute.resolve_decision(*votes),
            )
            for key, votes in self.with_answers(self.labelled_votes).items()
        }
        for i, scorer in enumerate(
            ["rule", "semantic", "llm", "cascade", "cascade_annotated"]
        ):
            yield scorer, *brute.compute_metrics(
                (truth, votes[k][i].label) for k, truth in self.samples
            )

    def confidence_calibration(self):
        votes = self.with_answers(self.labelled_votes)
        predictions = (
            (brute.resolve_decision(*votes[key]), truth) for key, truth in self.samples
        )
        bins = group_pairs(
            (
                (source, int(f"{min(confidence, 0.9):.4f}"[2])),
                (confidence, label == truth),
            )
            for (label, confidence, source), truth in predictions
        )
        for bin_key, rows in bins.items():
            yield *bin_key, len(rows), *(
                sum(column) / len(rows) for column in zip(*rows)
            )

    def config_sweep(self):
        report = []
        for config in sorted(self.table("run_configs")):
            try:
                settings = Settings.from_yaml(
                    config.config_text, config.batch_size_override
                )
            except SettingsError:
                continue
            trigger = settings.llm_trigger_confidence
            votes = self.with_answers(self.labelled_votes, trigger)
            labels = {
                key: brute.resolve_decision(*v, settings=settings).label
                for key, v in votes.items()
            }
            n_weak = sum(brute.is_weak(rule, trigger) for rule, _, _ in votes.values())
            metrics = brute.compute_metrics(
                (truth, labels[key]) for key, truth in self.samples
            )
            report.append((config.config_id, n_weak, *metrics))
        return [
            (*row, row is max(report, key=lambda other: other[3])) for row in report
        ]


class UploadResults(ReferenceData):
    def csv_upload_cells(self):
        for file_id, (*_, header, records) in self.uploads.items():
            for record_no, record in enumerate(records or [], 1):
                for column_no, pair in enumerate(zip(header, record), 1):
                    yield file_id, record_no, column_no, *pair

    def infer_category_column(self):
        for file_id, (*selection, _, records) in self.uploads.items():
            yield file_id, *selection, None if records is None else len(records)

    def classify_csv_uploads(self):
        for file_id, (status, column, _, header, records) in self.uploads.items():
            if status == "ok":
                names = [record[header.index(column)] for record in records]
                decisions = self.decide_on(count_keys(names))
                for record_no, name in enumerate(names, 1):
                    yield file_id, record_no, name, *decisions.get(
                        brute.key(name), NO_VOTE
                    )

    def stream_csv_uploads(self):
        records_by_file = group_pairs(
            (record[0], record) for record in self.classify_csv_uploads()
        )
        for file_id, (status, *_) in self.uploads.items():
            key_counts = count_keys(record[2] for record in records_by_file[file_id])
            labels = [record[3] for record in records_by_file[file_id]]
            counts = (
                len(labels),
                len(key_counts),
                key_counts.total(),
                labels.count("Other"),
            )
            yield file_id, status, *(
                count if status == "ok" else None for count in counts
            )


class ExpectedResults(
    ScorerResults, DecisionResults, AnnotationResults, EvaluationResults, UploadResults
):
    """Expected results for all jobs with a unique correct output and no SQL reference query."""
