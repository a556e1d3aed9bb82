"""A materialised set of keys, partitioned for n-gram and word processing."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from shelfsort.functions.numbers import run_length
from shelfsort.functions.sql import aggregate
from shelfsort.functions.text import NGRAM_SIZES, char_ngrams, fold_and_pad
from shelfsort.operators.keys import KEY
from shelfsort.operators.lookup import Lookup, SingleRowLookup
from shelfsort.session import materialize_with_metrics

DOC_ID_COL = "_doc"

# Each character yields about three n-grams, so size tasks by text length, far below Spark's defaults.
MIN_CHARS_PER_TASK = 64_000
MAX_CHARS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Corpus:
    """Materialised rows with a ``category_key`` and a unique document ID in ``_doc``.

    N-gram rows carry the ID instead of the key, which may be thousands of characters long.

    Attributes:
        stored: The materialised rows, including the document ID.
        size: The number of materialised rows.
        chars: The total length of their keys, in bytes.
    """

    stored: DataFrame
    size: int
    chars: int

    @classmethod
    def of(cls, keys: DataFrame | Corpus) -> Corpus:
        """Materialise ``keys`` as a corpus, or return it unchanged if it already is one."""
        if isinstance(keys, Corpus):
            return keys
        materialized, metrics = materialize_with_metrics(
            keys.selectExpr("*", f"monotonically_increasing_id() AS {DOC_ID_COL}"),
            "count(*) AS size",
            f"coalesce(sum(octet_length({KEY})), 0) AS chars",
        )
        return cls(materialized, **metrics)

    @property
    def tasks(self) -> int:
        """The number of partitions to use for text processing."""
        cores = self.stored.sparkSession.sparkContext.defaultParallelism
        parallelism = min(cores, self.chars // MIN_CHARS_PER_TASK)
        return max(2, parallelism, math.ceil(self.chars / MAX_CHARS_PER_TASK))

    @cached_property
    def keys(self) -> DataFrame:
        """The input rows, without the document ID."""
        return self.stored.drop(DOC_ID_COL)

    @cached_property
    def documents(self) -> DataFrame:
        """The rows partitioned by document ID, so grouping and joining on it need no shuffle."""
        return self.stored.repartition(self.tasks, DOC_ID_COL)

    @cached_property
    def pieces(self) -> DataFrame:
        """One row per ``_doc`` and piece of its key; no two pieces of a key share an n-gram.

        A key is split into words, or kept whole if any n-gram repeats. Checking the shortest
        n-grams is enough to detect a repeat.
        """
        shortest_ngrams = (
            f"{char_ngrams(fold_and_pad(KEY), [min(NGRAM_SIZES)])} AS shortest"
        )
        words = f"sort_array(split(lower({KEY}), ' '))"
        pieces = f"if(size(array_distinct(shortest)) = size(shortest), {words}, array({KEY}))"
        return self.documents.selectExpr("*", shortest_ngrams).selectExpr(
            DOC_ID_COL, f"explode({pieces}) {KEY}"
        )

    @cached_property
    def distinct_pieces(self) -> Corpus:
        """The deduplicated pieces, with each one's document frequency as ``_uses``."""
        return Corpus.of(aggregate(self.pieces, [KEY], "count(*) AS _uses"))

    def subset(self, condition: str) -> Corpus:
        """Filter rows by ``condition`` without materialising again or updating the size metrics."""
        return replace(self, stored=self.stored.filter(condition))

    def enriched(self, lookup: Lookup | SingleRowLookup, *columns: str) -> Corpus:
        """Return the corpus with ``columns`` added from ``lookup``."""
        return replace(self, stored=lookup.attach(self.stored, *columns))

    def grams(self, *keep_cols: str) -> DataFrame:
        """Return one row per key and distinct ``gram``, with term frequency ``tf`` and ``keep_cols``."""
        return count_ngrams(self.documents, *keep_cols)

    def join(self, per_document: DataFrame) -> DataFrame:
        """Left-join the input rows with a table that has at most one row per ``_doc``."""
        return self.documents.join(
            per_document.hint("shuffle_hash"), DOC_ID_COL, "left"
        ).drop(DOC_ID_COL)


def count_ngrams(texts: DataFrame, *keep_cols: str, outer: bool = False) -> DataFrame:
    """Split each ``category_key`` into character n-grams and count each distinct one.

    Sorting a key's n-grams makes duplicates adjacent. The last of each run is kept with the run
    length, so counting needs neither a shuffle nor a hash table with an entry per key and n-gram.
    With ``outer``, a key with no n-grams yields one row with a null ``gram``.
    """
    return (
        texts.selectExpr(*keep_cols, f"{fold_and_pad(KEY)} AS _padded")
        .selectExpr(*keep_cols, f"sort_array({char_ngrams('_padded')}) AS _grams")
        .selectExpr("*", "posexplode_outer(_grams) AS (_at, gram)")
        .filter(f"NOT get(_grams, _at + 1) <=> gram OR ({outer} AND gram IS NULL)")
        .selectExpr(*keep_cols, "gram", f"{run_length('_grams', '_at')} AS tf")
    )
