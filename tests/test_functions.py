"""Test the SQL expression builders against Python's built-in arithmetic and string handling."""

import random
import sys
import unicodedata

from shelfsort.functions.numbers import round4
from shelfsort.functions.sql import literal, quote_identifier
from shelfsort.functions.text import WHITE_SPACE, fold_case_and_accents, name_to_key
from tests import brute_force as brute
from tests.helpers import frame
from tests.made_up import EDGE_CASE_NAMES


def test_round4_matches_python_round(spark):
    rng = random.Random(1)
    values = [n / 20_000 for n in range(20_001)] + [rng.random() for _ in range(2000)]
    rows = frame(spark, "x double", zip(values)).selectExpr("x", round4("x")).collect()
    assert [rounded for _, rounded in rows] == [round(value, 4) for value, _ in rows]


def test_literals_and_identifiers_round_trip_through_sql_parser(spark):
    values = [
        *EDGE_CASE_NAMES,
        "\\u0041",
        "'; --",
        1e-300,
        -0.1,
        float("inf"),
        True,
        2**62,
        ["a", "'"],
    ]
    row = (
        spark.range(1)
        .selectExpr(*map(literal, values), f"1 AS {quote_identifier('a.`b` c')}")
        .first()
    )
    assert list(row) == [*values, 1]
    assert row["a.`b` c"] == 1


def test_name_to_key_strips_only_unicode_whitespace(spark):
    assert set(WHITE_SPACE) == set(filter(str.isspace, map(chr, range(sys.maxunicode))))
    names = [
        *EDGE_CASE_NAMES,
        *(f"{char}a{char}b{char}" for char in WHITE_SPACE + "\u200b\ufeff\x1b"),
    ]
    rows = (
        frame(spark, "name string", zip(names))
        .selectExpr("name", name_to_key("name"))
        .collect()
    )
    assert [key for _, key in rows] == [brute.key(name) for name, _ in rows]


def test_name_to_key_accepts_numbers_and_null(spark):
    keys_df = spark.range(1).selectExpr(
        name_to_key("12"), name_to_key("1.0D"), name_to_key("NULL", missing="?")
    )
    assert tuple(keys_df.first()) == ("12", "1.0", "?")


def test_case_and_accent_folding_matches_reference_for_assigned_characters(spark):
    assigned_chars = [
        c
        for c in map(chr, range(0x30000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    texts = [
        "-".join(assigned_chars[start : start + 500])
        for start in range(0, len(assigned_chars), 500)
    ]
    rows = (
        frame(spark, "text string", zip(texts))
        .selectExpr("text", fold_case_and_accents("text"))
        .collect()
    )
    for text, folded in rows:
        assert [word for word in folded.split(" ") if word] == brute.fold_accents(
            text
        ).split()
