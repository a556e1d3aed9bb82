"""Operators that prepare text corpora for language model training.

The operators take DataFrames with the standard column names: ``doc_id`` (an integer), ``text``,
``lang``, ``source`` and ``url``. Each requires only the columns it uses, and all are nullable.
Columns added by an operator overwrite input columns of the same name, and all other columns pass
through unchanged. Empty input gives empty output.
"""

from shelfsort.llm.boilerplate import drop_boilerplate, visible_text
from shelfsort.llm.collocations import find_collocations
from shelfsort.llm.decontamination import decontaminate, find_leaks, flag_leaks
from shelfsort.llm.infilling import Sentinels, fill_in_middle, restored_text
from shelfsort.llm.itemsets import frequent_phrases
from shelfsort.llm.jaccard import drop_near_duplicates, similar_pairs, similarity_groups
from shelfsort.llm.katz import KatzModel
from shelfsort.llm.language import LanguageClassifier
from shelfsort.llm.mixing import cycling_weights, mixed_rows, plan_mix
from shelfsort.llm.quality import QualityModel, QualityRules
from shelfsort.llm.sharding import assign_shards, assign_shards_as_stored, write_shards
from shelfsort.llm.substrings import remove_repeated_passages
from shelfsort.llm.urls import judge_urls
from shelfsort.llm.wrappers import SiteWrappers, WrapperRules, extract_main_text

__all__ = [
    "KatzModel",
    "LanguageClassifier",
    "QualityModel",
    "QualityRules",
    "Sentinels",
    "SiteWrappers",
    "WrapperRules",
    "assign_shards",
    "assign_shards_as_stored",
    "cycling_weights",
    "decontaminate",
    "drop_boilerplate",
    "drop_near_duplicates",
    "extract_main_text",
    "fill_in_middle",
    "find_collocations",
    "find_leaks",
    "flag_leaks",
    "frequent_phrases",
    "judge_urls",
    "mixed_rows",
    "plan_mix",
    "remove_repeated_passages",
    "restored_text",
    "similar_pairs",
    "similarity_groups",
    "visible_text",
    "write_shards",
]
