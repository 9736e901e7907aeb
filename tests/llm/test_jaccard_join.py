"""Test the Jaccard join against an all-pairs comparison, and its filters against Python set operations."""

import random
from fractions import Fraction

import numpy as np
import pytest

from marketloom.llm import jaccard_join
from marketloom.llm.jaccard_join import drop_near_duplicates, jaccard_components
from marketloom.llm.set_filters import Block, find_similar_pairs
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, replace_words, random_text


def _sample_documents():
    base = random_text(1, 120)
    chain = [random_text(2, 150)]
    for seed in range(8):
        chain.append(replace_words(chain[-1], seed, 2))
    words = random_text(3, 23).split()
    boundary_texts = [" ".join(words[:n]) for n in (23, 20, 19)]
    near_duplicates = [replace_words(base, seed, seed % 5) for seed in range(50)]
    shared_prefix_texts = [
        f"{random_text(4, 40)} {random_text(seed, 12)}" for seed in range(10, 20)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *chain,
        *boundary_texts,
        *near_duplicates,
        *shared_prefix_texts,
        base.upper(),
        "É a",
        "é a",
    ]
    return [
        *enumerate(texts, start=10),
        (None, base),
        (None, None),
        (1, chain[-1]),
        (1, chain[-1]),
        (1, "other"),
    ]


@pytest.mark.parametrize(
    "width, threshold, count_links",
    [(4, "0.85", True), (4, "0.85", False), (1, "0.6", True)],
)
def test_results_are_exact_across_shards_and_blocks(
    documents, monkeypatch, width, threshold, count_links
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 6)
    actual = jaccard_components(
        documents(*_sample_documents()),
        width,
        float(threshold),
        count_links,
        shard_bytes=10_000,
    )
    assert_rows(
        actual,
        [
            row[: 3 + count_links]
            for row in brute_force.find_connected_components(
                _sample_documents(), width, threshold
            )
        ],
    )


def test_large_near_duplicate_cluster_skips_block_comparisons(documents, monkeypatch):
    original_verified = jaccard_join._verified
    block_pair_counts = []

    def verified_spy(pairs, threshold):
        block_pair_counts.append(
            pairs.where("size(sets) > 1 and size(others) > 1").count()
        )
        return original_verified(pairs, threshold)

    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
    monkeypatch.setattr(jaccard_join, "_verified", verified_spy)
    near_duplicates = documents(
        *((n, replace_words(random_text(1, 200), n, 2 * bool(n))) for n in range(200))
    )
    assert_rows(
        jaccard_components(near_duplicates).select("component_id"), [(0,)] * 200
    )
    assert sum(block_pair_counts) == 0


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "1"])
def test_filters_have_no_false_negatives_or_false_positives(threshold):
    rng = random.Random(0)
    exact_threshold = Fraction(threshold)
    sets = [
        {n for n in range(rng.randint(1, 30)) if rng.random() < 0.9} | {99}
        for _ in range(120)
    ]

    def build_block(token_sets):
        packed = [
            {"n_shingles": len(tokens), "tokens": np.array(sorted(tokens)).tobytes()}
            for tokens in token_sets
        ]
        return Block.of(packed, exact_threshold)

    expected = {
        (i, j)
        for j, b in enumerate(sets)
        for i, a in enumerate(sets[:j])
        if len(a & b) >= exact_threshold * len(a | b)
    }
    assert sorted(zip(*find_similar_pairs(build_block(sets)))) == sorted(expected)
    cross_block_pairs = sorted(
        zip(*find_similar_pairs(build_block(sets[:50]), build_block(sets[50:])))
    )
    assert cross_block_pairs == sorted((i, j - 50) for i, j in expected if i < 50 <= j)


def test_keeps_one_row_per_component_and_preserves_columns(documents):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    expected = [
        (2, replace_words(text, 0, 1), "en"),
        (None, other_text),
        (7, None),
        (8, ""),
    ]
    docs = documents(*expected, expected[0], expected[1], (3, text), (None, text))
    assert_rows(drop_near_duplicates(docs), documents(*expected))


def test_handles_empty_input_and_rejects_invalid_threshold(documents):
    assert jaccard_components(documents()).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(documents(), threshold=0)


@pytest.mark.parametrize("n_linked", [0, 12])
def test_blocks_just_below_threshold_are_not_paired(documents, monkeypatch, n_linked):
    def block_pairs_spy(*args):
        pairs = original_block_pairs(*args)
        block_pair_counts.append(pairs.where("others is not null").count())
        return pairs

    original_block_pairs = jaccard_join._block_pairs
    block_pair_counts = []
    monkeypatch.setattr(jaccard_join, "_block_pairs", block_pairs_spy)
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
    unique_word_counts = [8] * n_linked + [20] * 40
    texts = [
        (n, " ".join([random_text(7, 100), *(f"own{n}x{i}" for i in range(n_unique))]))
        for n, n_unique in enumerate(unique_word_counts)
    ]
    actual = jaccard_components(documents(*texts)).select("doc_id", "component_id")
    assert_rows(actual, [(n, 0 if n < n_linked else n) for n, _ in texts])
    assert block_pair_counts == [0]
