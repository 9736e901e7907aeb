"""Test the streaming BPE encoder and decoder against the tokenizers library across chunk sizes."""

import itertools
import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketloom.llm.bpe import (
    Decoder,
    Encoder,
    count_tokens,
    decode_documents,
    encode_documents,
)
from marketloom.llm.vocabulary import load_vocabulary, compute_required_lookahead
from tests.compare import assert_rows
from tests.llm.samples import EDGE_CASE_TEXTS, random_text

_WORDS = "word_bpe_49k.json"
_BYTES = "byte_bpe_50k.json"
_TEXT_FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|end",
        "|>",
        "'ll",
        "'",
        "l",
        "re",
        "The",
        "ing",
        "42",
        "!!!",
        "a" * 50,
    ],
    *[" ", "   ", "\n", "\t", "-" * 45, "Σ", "İ", "é", "漢"],
    *map(chr, [0x1C, 0x85, 0xA0, 0x301, 0x323, 0x1100, 0x1161, 0x11A8, 0x1F600]),
]


@pytest.fixture(scope="module", params=[_WORDS, _BYTES])
def tokenizer(request):
    reference = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], request.param))
    )
    vocabulary = load_vocabulary(request.param)
    return reference, vocabulary, Encoder(vocabulary), Decoder(vocabulary)


def _chunk(sequence, size):
    return [sequence[i : i + size] for i in range(0, len(sequence), size)]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=40).map("".join),
    st.integers(1, 70),
)
def test_encoding_and_decoding_are_independent_of_chunk_boundaries(
    tokenizer, text, size
):
    reference, _, encoder, decoder = tokenizer
    ids = reference.encode(text, add_special_tokens=False).ids
    assert np.hstack(list(encoder.stream(_chunk(text, size)))).tolist() == ids
    decoded = [
        *map(decoder.feed, _chunk(ids, size % 3 + 1)),
        decoder.feed([], final=True),
    ]
    assert "".join(decoded) == reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize(
    "word",
    [random_text(1, 5000, "theringa").replace(" ", ""), "a" * 25_000, "=-" * 12_000],
    ids=len,
)
def test_long_word_is_encoded_incrementally(tokenizer, word):
    reference, vocabulary, encoder, _ = tokenizer
    expected = reference.encode(word, add_special_tokens=False)
    emitted = []
    for n_chunks, chunk in enumerate(_chunk(word, 100), start=1):
        emitted += encoder.feed(chunk).tolist()
        emitted_offset = expected.offsets[len(emitted) - 1][1] if emitted else 0
        assert n_chunks * 100 - emitted_offset <= 2 * vocabulary.lookahead + 200
    assert emitted
    assert emitted + encoder.feed("", final=True).tolist() == expected.ids


def _apply_merges(word, rules):
    delimited = f"<{'><'.join(word)}>"
    for left, right, merged in rules:
        delimited = delimited.replace(f"<{left}><{right}>", f"<{merged}>")
    return delimited[1:-1].split("><")


def test_lookahead_is_exact_for_chained_merges():
    rules = [("c", "d", "cd"), ("b", "c", "bc"), ("a", "b", "ab")]
    assert (_apply_merges("abc", rules)[0], _apply_merges("abcd", rules)[0]) == (
        "a",
        "ab",
    )
    assert compute_required_lookahead(rules, "abcd") == 3
    assert compute_required_lookahead(rules[::-1], "abcd") == 1
    with pytest.raises(ValueError, match="ranks before"):
        compute_required_lookahead([("ab", "c", "abc"), ("a", "b", "ab")], "abc")


@pytest.mark.parametrize("seed", range(20))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    rules = []
    while len(rules) < 7:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 4:
            tokens.append(left + right)
            rules.append((left, right, left + right))
    lookahead = compute_required_lookahead(rules, "abc")
    for _ in range(30):
        word = "".join(rng.choices(tokens, k=15))
        for prefix_len in range(lookahead + 1, len(word)):
            prefix_tokens = _apply_merges(word[:prefix_len], rules)
            n_stable = sum(
                end <= prefix_len - lookahead
                for end in itertools.accumulate(map(len, prefix_tokens))
            )
            assert prefix_tokens[:n_stable] == _apply_merges(word, rules)[:n_stable]


def test_encodes_counts_and_decodes_every_row(tokenizer, documents):
    reference, vocabulary, _, _ = tokenizer
    texts = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (None, "no id")]
    expected = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in texts
    ]
    encoded = encode_documents(documents(*texts), vocabulary)
    assert_rows(encoded, expected)
    assert_rows(
        decode_documents(encoded, vocabulary),
        [(doc_id, reference.decode(ids, False)) for doc_id, ids in expected],
    )
    assert_rows(
        documents(*texts).select(count_tokens(vocabulary)),
        [(len(ids),) for _, ids in expected],
    )
    assert decode_documents(
        encode_documents(documents(), vocabulary), vocabulary
    ).isEmpty()


def test_decoding_skips_null_and_unknown_ids_and_replaces_incomplete_utf8(rows):
    vocabulary = load_vocabulary(_BYTES)
    a_id = vocabulary.byte_ids[ord("a")]
    lead_byte_id = vocabulary.byte_ids[0xC3]
    encoded = rows(
        "doc_id bigint, token_ids array<int>",
        (1, None),
        (2, [a_id, None, -1, 10**6, a_id]),
        (3, [a_id, lead_byte_id]),
    )
    assert_rows(
        decode_documents(encoded, vocabulary),
        [(1, ""), (2, "aa"), (3, "a\N{REPLACEMENT CHARACTER}")],
    )


def test_tokenizer_file_without_decoder_supports_readable_decoding():
    vocabulary = load_vocabulary(_WORDS, readable=True)
    assert (
        Decoder(vocabulary).decode(Encoder(vocabulary).feed("Größe,\nÉté", final=True))
        == "größe , été "
    )


def test_rejects_tokenizer_file_with_unsupported_normalizer(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], _WORDS).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="normalizer"):
        load_vocabulary("other.json", str(tmp_path))


@pytest.mark.parametrize("size", [5, 1000])
def test_unicode_version_dependent_characters_match_reference_ids(tokenizer, size):
    reference, _, encoder, _ = tokenizer
    # Combining marks, uppercase and other letters added in Unicode 10 to 18, plus an emoji.
    for char in map(
        chr,
        [
            0x558,
            0x7FD,
            0x1ABF,
            0x1C89,
            0xA7CE,
            0x10D50,
            0x11935,
            0x16EA0,
            0x1F600,
            0x323B0,
        ],
    ):
        text = (
            f"Ab{char}\u0334 a\u0345{char}\u0301 x{char}{char}'s {char}\U00011930 ΟΔΟΣ{char}!"
            * 3
        )
        expected = reference.encode(text, add_special_tokens=False).ids
        assert np.hstack(list(encoder.stream(_chunk(text, size)))).tolist() == expected
