"""Synthetic text data for the corpus tests."""

import random
import string

import pyarrow.parquet as pq

from tests.compare import collect_rows

CLASHING_NAMES = """doc_key doc_hash document digest position start stop spans words marked n_words n_lines keep_runs
    kept kept_text score lang_pred verdict item item_id at width tokens token_ids component_id count""".split()


def random_text(seed: int, n_words: int, alphabet: str = string.ascii_lowercase) -> str:
    """Generate seeded random words. In practice, texts from different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` after ``n_edits`` random word substitutions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["red", "green", f"edit{seed}"])
    return " ".join(words)


def read_table_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a corpus table without using Spark."""
    return collect_rows(
        pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c\n",
    "1234 ... 56",
    "x",
    "Two words",
    "two  WORDS\n",
    "ΟΔΟΣ İstanbul Café 漢字 \U0001f600 no break\x1cseparator \x00 it's <|endoftext|> WE'LL",
    "ab" * 400,
    "tick tock " * 60,
    "\n".join(random_text(seed, 30) for seed in range(400)),
]

EDGE_CASE_CORPUS_ROWS = {
    "documents": [
        (-1 - i, text, [None, "en"][i % 2]) for i, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "pages": [
        (-1, None, None),
        (-2, "not a url\r\nWARC-Type: revisit", ""),
        (-3, "https://a.example.org/", "é" * 50),
        (-4, "https://b.example.org/", "é" * 50),
        (-5, "https://c.example.org/", "x" * 99),
        (-6, "https://d.example.org/", "x" * 99),
        (-7, "https://e.example.org/", "漢\r\n\r\nWARC/1.1\r\n" * 9000),
    ],
    "benchmark": [(-1, None), (-2, ""), (None, "Yes.")],
}
