"""Test language identification on synthetic languages with overlapping alphabets."""

import pytest

from marketloom.llm.language_id import (
    identify_languages,
    filter_known_languages,
    train_filters,
)
from tests.compare import assert_rows
from tests.llm.samples import random_text

_LETTERS = "abcdefghijklmnopqrstuvwxyzäöüéñ"
_ALPHABETS = {f"l{n}": _LETTERS[2 * n : 2 * n + 6] for n in range(11)}
_GREEK = "αβγδεζ"


@pytest.fixture(scope="module")
def labelled(documents):
    texts = [
        (n, random_text(n, 3000, alphabet), lang)
        for n, (lang, alphabet) in enumerate(_ALPHABETS.items())
    ]
    return documents(
        *texts,
        texts[3],
        (None, random_text(0, 500, _GREEK), None),
        (None, None, "mute"),
    )


@pytest.fixture(scope="module")
def filters(labelled):
    return train_filters(labelled)


def test_classifies_unseen_text_regardless_of_case_label_and_length(documents, filters):
    texts = [
        (n, random_text(100 + n, 20, alphabet).upper(), "l0")
        for n, alphabet in enumerate(_ALPHABETS.values())
    ]
    texts += [(10, random_text(200, 60_000, _ALPHABETS["l10"]))] * 2
    predictions = identify_languages(documents(*texts), filters).collect()
    assert sorted((row.doc_id, row.lang_pred) for row in predictions) == [
        (row[0], f"l{row[0]}") for row in texts
    ]
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_text_without_letters_is_undetermined_and_ties_use_most_frequent_language(
    documents, filters
):
    docs = documents((1, None), (2, ""), (None, "12 ... \x00"), (4, "漢"))
    assert_rows(
        identify_languages(docs, filters),
        [(1, "und", 0), (2, "und", 0), (None, "und", 0), (4, "l3", 0)],
    )


def test_scores_are_corrected_for_filter_false_positives(documents, labelled):
    undersized_filters = train_filters(labelled, slot_bits=12)
    assert undersized_filters.false_positive_rates.min() > 0.3
    docs = documents(
        (1, random_text(1, 2000, _GREEK)), (2, random_text(300, 2000, _ALPHABETS["l5"]))
    )
    unknown, known = (
        identify_languages(docs, undersized_filters).orderBy("doc_id").collect()
    )
    assert unknown.score < 0.2
    assert known.lang_pred == "l5" and known.score > 0.9


def test_keeps_only_documents_in_known_languages(documents, filters):
    expected = [(None, random_text(1, 30, _ALPHABETS["l2"]), None)] * 2
    docs = documents(
        *expected,
        (2, random_text(2, 30, _GREEK), "l2"),
        (3, None, "l2"),
        (4, "1 2 3", "l2"),
    )
    assert_rows(filter_known_languages(docs, filters), documents(*expected))


def test_handles_empty_training_set_and_empty_input(documents, filters):
    assert_rows(
        identify_languages(documents((1, "abc")), train_filters(documents())),
        [(1, "und", 0)],
    )
    assert identify_languages(documents(), filters).isEmpty()
