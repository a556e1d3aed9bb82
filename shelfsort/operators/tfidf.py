"""TF-IDF over character grams: the vector space of the prototype scorer and of the model.

Names recombine far fewer words than there are names, and grams never span words. So in a large
corpus, frequencies and inner products are worked out once per distinct word and then summed per
key. That is exact, because a key in which some gram repeats is left in one piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfsort.functions.numbers import safe_divide
from shelfsort.functions.sql import aggregate
from shelfsort.operators.corpus import DOC_ID_COL, Corpus, count_ngrams
from shelfsort.operators.keys import KEY
from shelfsort.operators.lookup import Lookup
from shelfsort.tuning import WORDWISE_CHARS

TERM_WEIGHT = "if(tf = 1, 1D, 1 + ln(tf))"


def smoothed_idf_expr(documents: int | str, df: str = "df") -> str:
    """The weight of a gram that ``df`` of so many ``documents`` contain."""
    return f"(ln((1L + {documents}) / (1 + {df})) + 1)"


def compute_document_frequencies(corpus: Corpus, by: Sequence[str] = ()) -> DataFrame:
    """Per group and ``gram``, the number ``df`` of keys that contain it."""
    if _should_aggregate_by_word(corpus, by):
        return aggregate(
            corpus.distinct_pieces.grams("_uses"), ["gram"], "sum(_uses) AS df"
        )
    return aggregate(corpus.grams(*by), [*by, "gram"], "count(*) AS df")


def fit_vocabulary(corpus: Corpus) -> DataFrame:
    """One row per ``gram`` of the corpus, with its ``df`` and ``idf``."""
    return compute_document_frequencies(corpus).selectExpr(
        "*", f"{smoothed_idf_expr(corpus.size)} AS idf"
    )


def compute_ngram_weights(
    corpus: Corpus, vocabulary: Lookup, feature: str, *keep: str
) -> DataFrame:
    """The raw ``weight`` of each ``_doc`` and gram, which the vocabulary's ``feature`` numbers.

    A document's rows lie in one partition, of bounded size, for :class:`UnitVectors` to gather.
    A document without grams has one row of weight 0.
    """
    groups = [name for name in vocabulary.on if name != "gram"]
    grams = count_ngrams(
        corpus.documents, *dict.fromkeys([DOC_ID_COL, *groups, *keep]), outer=True
    )
    weights = vocabulary.attach(grams, "idf", feature).selectExpr(
        DOC_ID_COL,
        f"coalesce({feature}, 0) AS feature",
        f"coalesce({TERM_WEIGHT} * idf, 0) AS weight",
        *keep,
    )
    return weights.repartition(corpus.tasks, DOC_ID_COL)


@dataclass(frozen=True)
class UnitVectors:
    """A partition of :func:`gram_weights` as sparse vectors, inside a task.

    Gathering them here is several times cheaper than ``collect_list``, which sorts every gram row.
    Document ``i`` is row ``i`` of ``documents`` and owns the next ``sizes[i]`` entries.
    """

    documents: pa.Table
    sizes: np.ndarray
    features: np.ndarray
    raw_weights: np.ndarray
    norms: np.ndarray

    @classmethod
    def gather(cls, batches: Iterable[pa.RecordBatch]) -> UnitVectors | None:
        """The vectors in ``batches``, or None if the partition is empty."""
        filled = [batch for batch in batches if batch.num_rows]
        if not filled:
            return None
        rows = pa.Table.from_batches(filled)
        documents = rows[DOC_ID_COL].to_numpy()
        order = np.argsort(documents, kind="stable")
        starts = np.flatnonzero(np.diff(documents[order], prepend=-1))
        features, raw = (rows[name].to_numpy()[order] for name in ("feature", "weight"))
        norms = np.sqrt(np.add.reduceat(raw * raw, starts))
        sizes = np.add.reduceat(raw > 0, starts, dtype=np.intp)
        return cls(
            rows.take(order[starts]), sizes, features[raw > 0], raw[raw > 0], norms
        )

    @property
    def weights(self) -> np.ndarray:
        """The entries, scaled so that each document has unit length."""
        return self.raw_weights / self.norms.repeat(self.sizes)

    def column(self, name: str) -> np.ndarray:
        """Each document's value in one of the kept columns."""
        return self.documents[name].to_numpy()


def compute_normalized_weights(corpus: Corpus, vocabulary: Lookup) -> DataFrame:
    """One row per key and known ``gram``, with its ``weight`` in the key's unit-length vector."""
    measured = with_dot_products(
        corpus, lambda grams: vocabulary.attach(grams, "idf"), width=0
    )
    known = vocabulary.attach(count_ngrams(measured, KEY, "norm"), "idf").filter(
        "idf IS NOT NULL"
    )
    return known.selectExpr(KEY, "gram", f"{TERM_WEIGHT} * idf / norm AS weight")


def with_dot_products(
    corpus: Corpus,
    describe: Callable[[DataFrame], DataFrame],
    width: int,
    by: Sequence[str] = (),
    scale: str = "1",
) -> DataFrame:
    """Add ``_dots``: the key's unit vector times each of ``width`` other vectors.

    Also added are ``norm``, the vector's length before scaling, and the count of ``unseen_grams``.
    ``describe`` gets rows with a ``gram`` and the corpus's columns ``by``. It adds ``idf``, null
    for a gram to ignore, and ``loadings``: the gram's value in each vector, before ``scale``.
    """

    def sums_per_document(texts: Corpus) -> DataFrame:
        grams = describe(texts.grams(DOC_ID_COL, *by)).selectExpr(
            "*", f"{TERM_WEIGHT} * idf AS weight"
        )
        dots = (f"sum(weight * {scale} * get(loadings, {at}))" for at in range(width))
        sums = ", ".join(
            [*dots, "sum(weight * weight)", "double(count_if(weight IS NULL))"]
        )
        return aggregate(grams, [DOC_ID_COL], f"array({sums}) AS _sums")

    if _should_aggregate_by_word(corpus, by):
        pieces = corpus.distinct_pieces
        per_piece = Lookup.store(
            pieces.join(sums_per_document(pieces)), [KEY], uses="_uses"
        )
        added = ", ".join(f"sum(_sums[{at}])" for at in range(width + 2))
        # Rare words and the keys left in one piece make this table grow with the keys.
        attached = per_piece.attach(corpus.pieces, "_sums", long_tail=True)
        sums = aggregate(attached, [DOC_ID_COL], f"array({added}) _sums")
    else:
        sums = sums_per_document(corpus)
    dots = (safe_divide(f"_sums[{at}]", f"sqrt(_sums[{width}])") for at in range(width))
    return corpus.join(sums).selectExpr(
        "* EXCEPT (_sums)",
        f"CAST(array({', '.join(dots)}) AS array<double>) AS _dots",
        f"sqrt(_sums[{width}]) AS norm",
        f"bigint(coalesce(_sums[{width + 1}], 0)) AS unseen_grams",
    )


def _should_aggregate_by_word(corpus: Corpus, by: Sequence[str]) -> bool:
    """Groups weigh a word each in their own way, and a small corpus is not worth the extra jobs."""
    return not by and corpus.chars > WORDWISE_CHARS.get(corpus.stored.sparkSession)
