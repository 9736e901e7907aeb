"""Streaming BPE encoding and decoding, applied to a DataFrame without a shuffle.

The encoder reads text in chunks and emits each token as soon as the vocabulary's lookahead guarantees that no later
input can change it, so its state is bounded regardless of text or word length. The decoder converts ids to bytes
and bytes to text, buffering only an incomplete UTF-8 sequence.
"""

import codecs
import unicodedata
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from marketloom.llm.corpus import slice_batches, utf8_bytes
from marketloom.llm.vocabulary import Vocabulary
from marketloom.llm.word_splitter import WordSplitter

_CHUNK_SIZE = 1 << 16
_CACHED_WORDS, _CACHED_LENGTH = 500_000, 40
# Characters of context the word patterns need to determine where a word ends and what kind of word is continuing.
_PATTERN_CONTEXT = 3


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids`` and optionally the round-tripped ``decoded`` text.

    Null or empty text yields no tokens. Special tokens are not added, but any in the text are encoded to their ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)
        for batch in slice_batches(batches, "text"):
            encoded = [
                np.concatenate(list(encoder.stream(_iter_text_chunks(text))))
                for text in batch["text"].to_pylist()
            ]
            offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
            result = {
                "doc_id": batch["doc_id"],
                "token_ids": pa.ListArray.from_arrays(offsets, np.hstack(encoded)),
            }
            if with_decoded:
                result["decoded"] = pa.array(
                    [decoder.decode(ids) for ids in encoded], pa.string()
                )
            yield pa.record_batch(result)

    texts = docs.select(col("doc_id").cast("bigint"), utf8_bytes().alias("text"))
    return texts.mapInArrow(
        encode,
        "doc_id bigint, token_ids array<int>" + ", decoded string" * with_decoded,
    )


def decode_documents(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``decoded``.

    Null arrays decode to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(vocabulary)
        for id_lists in batches:
            rows = (
                ids.values.drop_null().to_numpy() if ids.is_valid else []
                for ids in id_lists
            )
            yield pa.array([decoder.decode(ids) for ids in rows], pa.string())

    return encoded_docs.select(
        "doc_id", arrow_udf(decode, "string")("token_ids").alias("decoded")
    )


def count_tokens(vocabulary: Vocabulary, column: str = "text") -> Column:
    """Count the tokens in a text column in a streaming pass. Null text has 0 tokens."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            yield pa.array(
                [
                    sum(map(len, encoder.stream(_iter_text_chunks(text.as_py()))))
                    for text in texts
                ],
                pa.int64(),
            )

    return arrow_udf(count, "bigint")(utf8_bytes(column))


class Encoder:
    """Incremental BPE encoder whose output is independent of chunk boundaries.

    It keeps three small buffers between chunks: raw text that may still form a special token or combine with an
    accent, the normalized text of an incomplete word, and the bytes of a long word whose tokens are not yet stable.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._vocabulary = vocabulary
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self._longest_special = max(map(len, special_tokens), default=1)
        self._splitter = WordSplitter(vocabulary)
        self._word_ids = _WordCache(vocabulary)
        self._raw = ""
        self._unfinished = ""
        self._unstable = b""

    def stream(self, chunks: Iterable[str]) -> Iterator[np.ndarray]:
        """Encode a single text, yielding the newly stable token ids after each chunk."""
        chunks = iter(chunks)
        chunk = next(chunks, "")
        for next_chunk in chunks:
            yield self.feed(chunk)
            chunk = next_chunk
        yield self.feed(chunk, final=True)

    def feed(self, chunk: str, final: bool = False) -> np.ndarray:
        """Consume the next chunk and return the newly stable token ids. ``final`` marks the end of the text."""
        *segments, tail = self._specials.split(self._raw + chunk)
        packed_ids = []
        for text, special_token in zip(segments[::2], segments[1::2]):
            packed_ids += [
                self._encode(text, final=True),
                _pack_ids([self._vocabulary.special_ids[special_token]]),
            ]
        split_idx = len(tail) if final else max(0, len(tail) - self._longest_special)
        while (
            self._vocabulary.composes
            and 0 < split_idx < len(tail)
            and _may_compose_backwards(tail[split_idx])
        ):
            split_idx -= 1
        self._raw = tail[split_idx:]
        return np.frombuffer(
            b"".join([*packed_ids, self._encode(tail[:split_idx], final)]), np.int32
        )

    def _encode(self, text: str, final: bool) -> bytes:
        text = self._unfinished + self._splitter.normalize(text)
        if final:
            self._unfinished = ""
            return self._finish(self._splitter.words(text))
        spans = self._splitter.spans(text)
        words = [
            text[start:end]
            for start, end in spans
            if end <= len(text) - _PATTERN_CONTEXT
        ]
        start, end = (
            spans[len(words)] if len(words) < len(spans) else (len(text), len(text))
        )
        resume_idx = end - _PATTERN_CONTEXT if end - start > _CACHED_LENGTH else start
        self._unfinished = text[resume_idx:]
        return self._finish(words) + self._extend(text[start:resume_idx])

    def _finish(self, words: list[str]) -> bytes:
        """Encode complete words to packed ids. If a long word is partially encoded, the first entry completes it."""
        first_word_ids = (
            self._extend(words.pop(0), final=True) if words and self._unstable else b""
        )
        return first_word_ids + b"".join(map(self._word_ids.__getitem__, words))

    def _extend(self, fragment: str, final: bool = False) -> bytes:
        packed_ids, self._unstable = _encode_word_prefix(
            self._vocabulary, self._unstable + fragment.encode(), final
        )
        return packed_ids


class Decoder:
    """Incremental decoder from token ids to text. It buffers only an incomplete UTF-8 sequence."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._pieces = np.array(
            [vocabulary.separator + token for token in vocabulary.token_bytes], object
        )
        self._separator = self._leading = vocabulary.separator
        self._characters = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: Sequence[int], final: bool = False) -> str:
        """Consume the next ids and return the fully decoded characters. ``final`` marks the end of the text."""
        ids = np.asarray(ids, np.int64)
        data = b"".join(
            self._pieces[ids[(ids >= 0) & (ids < len(self._pieces))]].tolist()
        )
        text = self._characters.decode(data.removeprefix(self._leading), final)
        if data or final:
            self._leading = self._separator if final else b""
        return text

    def decode(self, ids: Sequence[int]) -> str:
        """Decode a complete sequence of token ids."""
        return "".join(
            self.feed(ids[start : start + _CHUNK_SIZE], start + _CHUNK_SIZE >= len(ids))
            for start in range(0, len(ids), _CHUNK_SIZE)
        )


class _WordCache(dict):
    """Cache of packed token ids by word. It stores only short words and is cleared when full."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        packed_ids, _ = _encode_word_prefix(self._vocabulary, word.encode(), final=True)
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if len(word) <= _CACHED_LENGTH:
            self[word] = packed_ids
        return packed_ids


def _encode_word_prefix(
    vocabulary: Vocabulary, word: bytes, final: bool
) -> tuple[bytes, bytes]:
    """Return the packed ids of a word's stable prefix and the remaining bytes. ``final`` encodes the whole word.

    A fixed-size window slides over the word. Tokens that end at least ``lookahead`` bytes before the window's last
    byte are stable, and the next window starts after them.
    """
    ids = []
    start = 0
    window_size = 2 * vocabulary.lookahead + 2
    while len(word) - start > window_size:
        stable_end = start + window_size - 1 - vocabulary.lookahead
        for token_id in _apply_merges(vocabulary, word[start : start + window_size]):
            if start + vocabulary.token_lengths[token_id] > stable_end:
                break
            ids.append(token_id)
            start += vocabulary.token_lengths[token_id]
    return (
        (_pack_ids(ids + _apply_merges(vocabulary, word[start:])), b"")
        if final
        else (_pack_ids(ids), word[start:])
    )


def _apply_merges(vocabulary: Vocabulary, word: bytes) -> list[int]:
    """Apply BPE merges to a short word, lowest rank first, breaking ties by leftmost position."""
    merge_ranks = vocabulary.merge_ranks
    merged_ids = vocabulary.merged_ids
    no_merge_rank = len(merged_ids)
    ids = [
        *map(vocabulary.byte_ids.__getitem__, word[:-1]),
        vocabulary.last_byte_ids[word[-1]],
    ]
    ranks = [
        merge_ranks[left].get(right, no_merge_rank) for left, right in pairwise(ids)
    ]
    while ranks and (min_rank := min(ranks)) < no_merge_rank:
        idx = ranks.index(min_rank)
        del ids[idx + 1], ranks[idx]
        ids[idx] = token_id = merged_ids[min_rank]
        if idx:
            ranks[idx - 1] = merge_ranks[ids[idx - 1]].get(token_id, no_merge_rank)
        if idx < len(ranks):
            ranks[idx] = merge_ranks[token_id].get(ids[idx + 1], no_merge_rank)
    return ids


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _iter_text_chunks(data: bytes) -> Iterator[str]:
    return codecs.iterdecode(
        (
            data[start : start + _CHUNK_SIZE]
            for start in range(0, len(data), _CHUNK_SIZE)
        ),
        "utf-8",
        "replace",
    )


def _may_compose_backwards(char: str) -> bool:
    """Check for a combining mark or a Hangul vowel or final jamo, which may compose with the preceding character."""
    return unicodedata.category(char).startswith("M") or 0x1160 <= ord(char) <= 0x11FF
