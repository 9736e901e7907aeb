"""Brute-force reference implementations of the exact corpus operators, over lists of (doc_id, text)."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_lines(
    docs: list[tuple], min_documents: int, keep_first: bool
) -> list[tuple]:
    """Return (doc_id, line count, dropped line count, remaining text) for each row."""
    occurrences = defaultdict(list)
    for doc in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)):
        for i, line in enumerate((doc[1] or "").split("\n")):
            occurrences[line.strip(string.whitespace).translate(_LOWER)].append(
                (doc, i)
            )
    frequent = [
        positions
        for key, positions in occurrences.items()
        if key and len({doc for doc, _ in positions}) >= min_documents
    ]
    dropped_positions = {
        position for positions in frequent for position in positions[keep_first:]
    }
    results = []
    for doc in docs:
        lines = (doc[1] or "").split("\n")
        kept_lines = [
            line for i, line in enumerate(lines) if (doc, i) not in dropped_positions
        ]
        results.append(
            (doc[0], len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return results


def find_connected_components(
    docs: list[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    """Return (doc_id, shingle count, minimum doc_id in the component, neighbor count) for each row."""
    tokenized = [words(text and text.translate(_LOWER)) for _, text in docs]
    shingles = [
        {
            " ".join(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    components = [{i} for i in range(len(docs))]
    n_links = Counter()
    for left, right in combinations(range(len(docs)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and Fraction(
            overlap, len(shingles[left]) + len(shingles[right]) - overlap
        ) >= Fraction(threshold):
            n_links.update([left, right])
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    component_ids = [
        min((docs[i][0] for i in component if docs[i][0] is not None), default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles[i]), component_ids[i], n_links[i])
        for i, (doc_id, _) in enumerate(docs)
    ]


def remove_repeated_spans(docs: list[tuple], window_size: int) -> list[tuple]:
    """Return (doc_id, byte count, removed spans, remaining bytes) for each row."""
    encoded_texts = [(text or "").encode() for _, text in set(docs)]
    counts = Counter(
        data[i : i + window_size]
        for data in encoded_texts
        for i in range(len(data) - window_size + 1)
    )
    results = []
    for doc_id, text in docs:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if counts[data[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def compute_text_stats(text: str | None) -> tuple:
    """Return text quality counts, followed by whether a base quality check failed.

    The counts are words, word characters, symbols, duplicate lines and words in repeated trigrams.
    """
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )
