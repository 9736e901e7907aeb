"""Test the quality rules on synthetic prose and deliberately corrupted variants."""

import math
import random

import pytest
from pyspark.sql.functions import col

from marketloom.llm.quality import (
    assess_quality,
    jensen_shannon_distance,
    build_language_references,
)
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, random_text

_STOP_WORDS = {
    "en": "the of and to a in".split(),
    "de": "der die und das zu mit".split(),
}


def _text_with_stop_words(seed, n_words, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        rng.choice([word, rng.choice(_STOP_WORDS[lang])])
        for word in random_text(seed, n_words).split()
    )


@pytest.fixture(scope="module")
def references(documents):
    texts = [
        (n, _text_with_stop_words(n, 600, lang), lang)
        for n in range(4)
        for lang in _STOP_WORDS
    ]
    return build_language_references(
        documents(
            *texts,
            (None, "too little", "fr"),
            (9, None, "en"),
            (10, _text_with_stop_words(9, 2000)),
        )
    )


def test_rejects_text_diverging_from_reference_and_keeps_prose_of_any_length(
    documents, references
):
    text = _text_with_stop_words(20, 300)
    high_quality = [
        text,
        _text_with_stop_words(21, 50),
        _text_with_stop_words(22, 20_000),
    ]
    numbered = " ".join(f"{word} {n:04}" for n, word in enumerate(text.split()))
    low_quality = [
        text.upper(),
        text.replace(" ", "### "),
        numbered,
        random_text(23, 300),
        _text_with_stop_words(24, 300, "de"),
    ]
    docs = documents(
        *((n, doc_text, "en") for n, doc_text in enumerate(high_quality + low_quality))
    )
    expected = [
        (n, False, n < len(high_quality))
        for n in range(len(high_quality + low_quality))
    ]
    assert_rows(
        assess_quality(docs, references).select("doc_id", "base_failed", "kept"),
        expected,
    )


def test_only_base_checks_apply_without_language_reference(documents, references):
    docs = documents(
        (1, random_text(1, 50), "fr"),
        (2, random_text(1, 50).upper(), None),
        (3, random_text(1, 49), "fr"),
        (4, None, "en"),
    )
    actual = assess_quality(docs, references).select(
        "doc_id", "kept", "char_distance", "word_distance"
    )
    assert_rows(actual, [(n, n < 3, None, None) for n in (1, 2, 3, 4)])


def test_text_stats_match_brute_force(documents, references):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A\n", "c\r\n", "\n", "<é> ", "#\x0b", "\x0c", "1 "]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        *("".join(rng.choices(fragments, k=n)) for n in range(120)),
    ]
    rows = [*enumerate(texts), (None, "x y"), (None, "x y")]
    actual = assess_quality(documents(*rows), references)
    assert_rows(
        actual.select(actual.columns[:7]),
        [(doc_id, *brute_force.compute_text_stats(text)) for doc_id, text in rows],
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one(rows):
    pairs = rows(
        "a array<bigint>, b array<bigint>",
        ([1, 3], [2, 6]),
        ([1, 0], [0, 5]),
        ([1, 0], [1, 1]),
        ([0], [1]),
    )
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert_rows(
        pairs.select(jensen_shannon_distance(col("a"), col("b"))),
        [(0.0,), (1.0,), (partial_overlap_distance,), (None,)],
    )


def test_handles_empty_input_and_empty_references(documents):
    assert assess_quality(documents(), build_language_references(documents())).isEmpty()
