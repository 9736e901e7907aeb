"""Text normalisation and pre-tokenization into words, which BPE encodes independently.

Python, ``regex`` and the ``tokenizers`` library each ship a different version of the Unicode tables, so they can
disagree on a recent character's category, lowercase mapping and composition. Tokenizer files assume the tables in
``tokenizers``, so text with such characters is delegated to that library. All other text uses the faster Python path.
"""

import re
import unicodedata
from itertools import groupby

import regex
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase
from tokenizers.pre_tokenizers import Split

from marketloom.llm.vocabulary import Vocabulary


class WordSplitter:
    """Applies a vocabulary's normalisation and pre-tokenization, which run before its BPE merges."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._composes = vocabulary.composes
        self._lowers = vocabulary.lowers
        self._pattern = regex.compile(vocabulary.word_pattern)
        self._library_split = Split(
            Regex(vocabulary.word_pattern), "removed", invert=True
        )

    def normalize(self, text: str) -> str:
        """Apply NFC normalisation and lowercasing, as configured by the vocabulary."""
        has_recent_chars = _has_recent_characters(text)
        if self._composes:
            text = (
                NFC().normalize_str(text)
                if has_recent_chars
                else unicodedata.normalize("NFC", text)
            )
        if self._lowers:
            # The tokenizer format lowercases per character, so a capital sigma never maps to its word-final form.
            text = (
                Lowercase().normalize_str(text)
                if has_recent_chars
                else text.replace("Σ", "σ").lower()
            )
        return text

    def words(self, text: str) -> list[str]:
        """Split normalised text into words."""
        if _has_recent_characters(text):
            return [word for word, _ in self._library_split.pre_tokenize_str(text)]
        return self._pattern.findall(text)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offsets of each word returned by ``words``."""
        if _has_recent_characters(text):
            return [span for _, span in self._library_split.pre_tokenize_str(text)]
        return [match.span() for match in self._pattern.finditer(text)]


def _stable_unicode_ranges() -> str:
    """Return character class ranges for the Basic Multilingual Plane as of Unicode 3.2, where all tables agree."""
    by_assigned = groupby(
        range(0x10000),
        lambda code_point: unicodedata.ucd_3_2_0.category(chr(code_point)) != "Cn",
    )
    runs = (list(code_points) for assigned, code_points in by_assigned if assigned)
    return "".join(f"\\u{run[0]:04x}-\\u{run[-1]:04x}" for run in runs)


_STABLE_UNICODE_PATTERN = re.compile(f"[{_stable_unicode_ranges()}]*+")


def _has_recent_characters(text: str) -> bool:
    return not (text.isascii() or _STABLE_UNICODE_PATTERN.fullmatch(text))
