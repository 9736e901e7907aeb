"""Test line deduplication against brute force, with duplicates spanning range partitions and Arrow batches."""

import random

import pytest

from marketloom.llm.line_dedup import (
    apply_bitmaps,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS


def _sample_documents():
    rng = random.Random(0)
    lines = [
        "Menu",
        " menu\r",
        "\tMENU ",
        "É",
        "é",
        "",
        " ",
        *(f"line {n}" for n in range(60)),
    ]
    weights = [1 / (n + 1) for n in range(len(lines))]
    texts = [
        (n, "\n".join(rng.choices(lines, weights, k=rng.randint(1, 9))))
        for n in range(100, 190)
    ]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "echo\n" * 200),
        (None, "line 3\nonly here"),
        (100, "a second text\nof one id"),
    ]
    return texts + edge_cases + [(60, "a repeated row")] * 12


@pytest.mark.parametrize(
    "min_documents, keep_first", [(10, False), (4, True), (1, True)]
)
def test_line_deduplication_matches_brute_force(
    documents, scattered, min_documents, keep_first
):
    docs = documents(*_sample_documents())
    deduplicated = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, keep_first)
    )
    actual = deduplicated.select("document.doc_id", "n_lines", "n_dropped", "kept_text")
    assert_rows(
        actual,
        brute_force.deduplicate_lines(_sample_documents(), min_documents, keep_first),
    )


def test_bitmaps_are_run_length_encoded_and_keep_lines_below_min_chars(documents):
    docs = documents((1, "aa\nb\ncc"), (2, "x\ny\naa\ncc\nb\naa"))
    bitmaps = build_keep_bitmaps(docs, min_chars=2).select(
        "doc_key", "n_lines", "keep_runs"
    )
    assert_rows(bitmaps, [(1, 3, [(0, 3)]), (2, 6, [(0, 2), (4, 1)])])


def test_drops_emptied_documents_and_preserves_unchanged_documents(documents):
    docs = documents(
        (1, "a\nb", "en"), (2, "A\n\n", "en"), (3, "b\nc"), (4, None), (5, "")
    )
    assert_rows(
        drop_repeated_lines(docs),
        documents((1, "a\nb", "en"), (3, "c"), (4, None), (5, "")),
    )


def test_handles_empty_input(documents):
    assert drop_repeated_lines(documents()).isEmpty()
