"""Byte-level BPE vocabularies, read from the JSON files of the ``tokenizers`` library."""

import json
import os
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

# Default regex of the ByteLevel pre-tokenizer, used when the file defines no split pattern.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's settings and lookup tables for encoding and decoding."""

    name: str
    composes: bool
    lowers: bool
    word_pattern: str
    special_ids: Mapping[str, int]
    byte_ids: Sequence[int]
    last_byte_ids: Sequence[int]
    merge_ranks: Sequence[Mapping[int, int]]
    """Merge ranks, indexed by left token id and then right token id."""
    merged_ids: Sequence[int]
    """Merged token ids, indexed by merge rank."""
    lookahead: int
    token_lengths: Mapping[int, int]
    token_bytes: Sequence[bytes]
    separator: bytes


def load_vocabulary(
    file_name: str, folder: str | None = None, readable: bool = False
) -> Vocabulary:
    """Load a tokenizer file from ``folder`` (default ``$TOKENIZER_DIR``). Unsupported features raise ``ValueError``.

    If the file defines no decoder, decoding produces space-separated raw token strings, as in the ``tokenizers``
    library. With ``readable``, it produces the text instead, with a space after each word.
    """
    path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
    spec = json.loads(path.read_text(encoding="utf-8"))
    normalizers = _flatten_steps(spec["normalizer"], "normalizers")
    pre_tokenizers = _flatten_steps(spec["pre_tokenizer"], "pretokenizers")
    _require_supported(spec, normalizers, pre_tokenizers)

    token_ids = spec["model"]["vocab"]
    suffix = spec["model"].get("end_of_word_suffix") or ""
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    ]
    rules = [
        (token_ids[left], token_ids[right], token_ids[left + right])
        for left, right in pairs
    ]
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    alphabet = _byte_alphabet()
    byte_ids = [token_ids[char] for char in alphabet]
    last_byte_ids = [token_ids[char + suffix] for char in alphabet]

    use_raw_tokens = spec["decoder"] is None and not readable
    codepoint_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}

    def decode_token(token: str) -> bytes:
        spaced_token = (
            token.removesuffix(suffix) + " "
            if suffix and token.endswith(suffix)
            else token
        )
        return (
            token.encode()
            if use_raw_tokens
            else spaced_token.translate(codepoint_to_byte).encode("latin-1")
        )

    bytes_by_id = {
        token_id: decode_token(token) for token, token_id in token_ids.items()
    } | {token_id: text.encode() for text, token_id in special_ids.items()}
    merge_ranks = [{} for _ in range(max(bytes_by_id) + 1)]
    for rank, (left, right, _) in enumerate(rules):
        merge_ranks[left][right] = rank
    return Vocabulary(
        name=path.stem,
        composes={"type": "NFC"} in normalizers,
        lowers={"type": "Lowercase"} in normalizers,
        word_pattern=(
            pre_tokenizers[0]["pattern"]["Regex"]
            if len(pre_tokenizers) > 1
            else _BYTE_LEVEL_PATTERN
        ),
        special_ids=special_ids,
        byte_ids=byte_ids,
        last_byte_ids=last_byte_ids,
        merge_ranks=merge_ranks,
        merged_ids=[merged for _, _, merged in rules],
        lookahead=compute_required_lookahead(rules, [*byte_ids, *last_byte_ids]),
        token_lengths=_token_lengths(rules, [*byte_ids, *last_byte_ids]),
        token_bytes=[
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ],
        separator=b" " if use_raw_tokens else b"",
    )


def compute_required_lookahead(rules: Sequence[tuple], symbols: Sequence) -> int:
    """Return the number of symbols that must follow a token to guarantee further input cannot change it.

    ``rules`` are (left, right, merged) in rank order. Further input affects a word from the right: whether a
    merge applies at the unstable boundary determines its left token, which moves the boundary back by that
    token's length. Only a later rule whose right side is that token, or one merged from it, can move the boundary
    again. The longest such chain is the bound (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
    It is increased if necessary to cover the longest token.
    """
    lengths = _token_lengths(rules, symbols)
    lookaheads = defaultdict(int)
    for left, right, merged in rules:
        lookaheads[left] = lookaheads[merged] = max(
            lookaheads[left], lookaheads[right] + lengths[left]
        )
    return max([*lookaheads.values(), max(lengths.values()) - 1])


def _token_lengths(rules: Sequence[tuple], symbols: Sequence) -> dict:
    """Return the length of each token in base symbols."""
    lengths = dict.fromkeys(symbols, 1)
    for left, right, merged in rules:
        if left not in lengths or right not in lengths or merged in lengths:
            raise ValueError(
                "each token must be made by one merge, which ranks before those that use it"
            )
        lengths[merged] = lengths[left] + lengths[right]
    return lengths


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _flatten_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def _require_supported(
    spec: dict, normalizers: list[dict], pre_tokenizers: list[dict]
) -> None:
    model = spec["model"]
    step_types = [step["type"] for step in pre_tokenizers]
    has_custom_pattern = step_types == ["Split", "ByteLevel"]
    # Collapsing whitespace is a no-op when the word pattern already drops it.
    drops_spaces = has_custom_pattern and " " not in pre_tokenizers[0]["pattern"].get(
        "Regex", " "
    )
    known_normalizers = [
        {"type": "NFC"},
        *[_COLLAPSE_SPACES] * drops_spaces,
        {"type": "Lowercase"},
    ]
    supported = {
        "model": model["type"] == "BPE"
        and not any(
            map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
        ),
        "normalizer": normalizers
        == [step for step in known_normalizers if step in normalizers],
        "pre_tokenizer": (has_custom_pattern or step_types == ["ByteLevel"])
        and (pre_tokenizers[-1]["use_regex"], pre_tokenizers[-1]["add_prefix_space"])
        == (not has_custom_pattern, False)
        and all(
            step["behavior"] == "Removed" and step["invert"]
            for step in pre_tokenizers[:-1]
        ),
        "decoder": spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel",
        "added_tokens": not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ["single_word", "lstrip", "rstrip", "normalized"]
        ),
    }
    if unsupported := [
        component for component, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(
            f"unsupported in this tokenizer file: {', '.join(unsupported)}"
        )
