"""Classify product category names into super-categories with Spark.

Use :func:`classify_without_model` for a DataFrame, or :func:`run_classification` for files.
"""

import sys

from pyspark import cloudpickle

from shelfsort.grocery import GROCERY
from shelfsort.operators.evaluation import evaluate
from shelfsort.plans.annotate import AnnotationError, LiveAnswers, LoggedAnswers
from shelfsort.plans.run import RunSummary, TargetNotMet, run_classification
from shelfsort.plans.scoring import classify_without_model
from shelfsort.session import build_session
from shelfsort.settings import Settings, SettingsError
from shelfsort.sources.errors import BadEncoding, MalformedFile, RefusedFile
from shelfsort.sources.hosted_annotator import HostedAnnotator
from shelfsort.taxonomy import (
    Adjustment,
    Exclusion,
    Keyword,
    Taxonomy,
    keywords_from_lists,
)

__all__ = [
    "GROCERY",
    "Adjustment",
    "AnnotationError",
    "BadEncoding",
    "Exclusion",
    "HostedAnnotator",
    "Keyword",
    "LiveAnswers",
    "LoggedAnswers",
    "MalformedFile",
    "RefusedFile",
    "RunSummary",
    "Settings",
    "SettingsError",
    "TargetNotMet",
    "Taxonomy",
    "build_session",
    "classify_without_model",
    "evaluate",
    "keywords_from_lists",
    "run_classification",
]

# Pickle the few functions that run in tasks by value, so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
