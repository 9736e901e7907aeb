"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from marketloom.llm import suffix_dedup
from marketloom.llm.suffix_dedup import remove_repeated_substrings
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, replace_words, random_text


def _sample_documents(width):
    """Build documents with near-threshold, overlapping, nested, periodic, leading and trailing repeats."""
    rng = random.Random(width)
    source = random_text(1, width * 2)

    def random_substring():
        start = rng.randrange(len(source) - width)
        return source[
            start : start + width + rng.choice([-1, 0, 1, 7, width, 3 * width])
        ]

    texts = [
        f"{n}".join(random_substring() for _ in range(rng.randint(1, 2)))
        for n in range(12)
    ]
    texts += [replace_words(random_text(2, width * 2), seed, 4) for seed in range(6)]
    texts += [f"{n}{random_text(3, width)[: width + 5]}{n}" for n in range(12)]
    texts += [
        "".join(rng.choices("a\x00", k=30 * width)),
        "q" * width,
        "r" * (width + 1),
        "é" * width + "è",
    ]
    texts += [
        f"<{'na ' * width}{random_text(4, 9)}{'hey! ' * width}>",
        random_text(5, width)[:width],
        *EDGE_CASE_TEXTS,
    ]
    unique_text = random_text(6, width)
    return [
        *enumerate(texts),
        (None, source[: 2 * width]),
        (0, random_text(7, width)),
        (99, unique_text),
        (99, unique_text),
    ]


@pytest.mark.parametrize("width, max_group", [(200, 1000), (13, 3)])
def test_removed_spans_match_brute_force(documents, monkeypatch, width, max_group):
    monkeypatch.setattr(suffix_dedup, "MAX_GROUP_ANCHORS", max_group)
    assert_rows(
        remove_repeated_substrings(documents(*_sample_documents(width)), width),
        brute_force.remove_repeated_spans(_sample_documents(width), width),
    )


def test_handles_empty_input_and_rejects_too_small_min_bytes(documents):
    assert remove_repeated_substrings(documents()).isEmpty()
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_substrings(documents(), 3)
