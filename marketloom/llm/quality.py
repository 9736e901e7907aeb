"""Quality filters that compare each document with a per-language reference, using only Spark SQL functions.

Each text is summarized by two histograms: one over character classes and one over the language's most common
words. All-caps text, symbol spam and tables skew the first; keyword lists and repeated words skew the second.
Each is compared with the language's reference using the Jensen-Shannon distance, which ranges from 0 to 1.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    inline_outer,
    length,
    lit,
    log2,
    regexp_replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from marketloom.functions.nested import let
from marketloom.llm.corpus import WORD_PATTERN, split_words
from marketloom.llm.scratch import broadcast_if_small, materialize, temporary_tables

SYMBOLS = "#*$%&|<>"

# Broadcast the references for up to this many languages; each is under a kilobyte.
MAX_BROADCAST_LANGUAGES = 10_000
MAX_COMMON_WORD_CHARS = 24

# Character classes, apart from the word-end and remainder bins: non-uppercase ("plain") letters, followed by
# uppercase letters, digits and common prose punctuation.
_PLAIN_LETTER = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
_NON_PLAIN_CLASSES = [r"\p{Lu}\p{Lt}", r"\p{N}", r".,;:'\"()?\-"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base checks, which need no reference, and the maximum distances from the reference."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.25
    max_word_distance: float = 0.25


def build_language_references(
    docs: DataFrame, n_common: int = 16, min_words: int = 1000
) -> DataFrame:
    """Compute ``common_words``, ``word_counts`` and ``char_counts`` over all ``text`` for each ``lang``.

    The last bin of ``word_counts`` covers all other words. Frequency ties are broken by code point order. Rows
    with a null language and languages with fewer than ``min_words`` words are excluded.
    """
    words = docs.select("lang", explode(split_words(col("text"))).alias("word")).dropna(
        subset="lang"
    )
    with temporary_tables(docs.sparkSession) as materialize_temp:
        counts = materialize_temp(words.groupBy("lang", "word").count())
        rank = row_number().over(
            Window.partitionBy("lang").orderBy(desc("count"), "word")
        )
        # Spark applies the top-k limit per task before this shuffle, so no task receives a language's full vocabulary.
        ranked = counts.where(length("word") <= MAX_COMMON_WORD_CHARS).withColumn(
            "place", rank
        )
        words_by_rank = sort_array(
            collect_list(struct("place", "word", "count"))
        ).alias("common")
        top_words = (
            ranked.where(col("place") <= n_common).groupBy("lang").agg(words_by_rank)
        )

        char_bins = _char_histogram(
            lit(1), length("word"), _extract_non_plain_chars(col("word"))
        )
        char_counts = array(
            *(F.sum(col("count") * n_chars) for n_chars in char_bins)
        ).alias("char_counts")
        totals = counts.groupBy("lang").agg(
            F.sum("count").alias("n_words"), char_counts
        )
        references = totals.where(col("n_words") >= min_words).join(top_words, "lang")
        word_counts = _append_remainder_bin(col("common.count"), col("n_words")).alias(
            "word_counts"
        )
        return materialize(
            references.select(
                "lang",
                col("common.word").alias("common_words"),
                word_counts,
                "char_counts",
            )
        )


def assess_quality(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``kept``, ``char_distance`` and ``word_distance``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
    duplicate an earlier line) and ``n_repeat_words`` (words covered by repeated trigrams). A text fails the base
    checks and is rejected if it is too short to estimate a distribution or is mostly repetition; null is treated as
    empty. Short texts have more sampling noise, so the word distance threshold is raised by the expected amount.
    If the language has no reference, the distances are null and only the base checks apply.
    """
    texts = docs.select("doc_id", "lang", coalesce("text", lit("")).alias("text"))
    max_common_words = references.agg(F.max(size("common_words"))).first()[0] or 1
    # Expressions inside higher-order functions skip codegen, so compute whole-text columns in separate projections.
    features = (
        texts.join(
            broadcast_if_small(references, MAX_BROADCAST_LANGUAGES), "lang", "left"
        )
        .withColumns(
            {
                "words": split_words(col("text")),
                "marked": _extract_non_plain_chars(col("text")),
            }
        )
        .withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        .withColumn("window_keys", sort_array(_window_keys(col("hashes"))))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": _count_chars_in_class(col("marked"), SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(col("text")),
        "n_repeat_words": _count_repeated_words(col("words"), col("window_keys")),
    }
    hashes_without_word = (
        array_remove("hashes", xxhash64(get("common_words", i)))
        for i in range(max_common_words)
    )
    doc_stats = struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        array(
            *_char_histogram(counts["n_words"], counts["word_chars"], col("marked"))
        ).alias("own_chars"),
        array(
            *(
                (size("hashes") - size(remaining)).cast("bigint")
                for remaining in hashes_without_word
            )
        ).alias("own_common"),
    )
    n_common = array_size("word_counts") - 1
    word_histogram = _append_remainder_bin(
        F.slice("own_common", 1, n_common), col("n_words")
    )
    metrics = features.select(
        "doc_id", "char_counts", "word_counts", inline_outer(array(doc_stats))
    ).select(
        "doc_id",
        *counts,
        jensen_shannon_distance(col("own_chars"), col("char_counts")).alias(
            "char_distance"
        ),
        jensen_shannon_distance(word_histogram, col("word_counts")).alias(
            "word_distance"
        ),
        n_common.alias("n_common"),
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    expected_divergence = try_divide("n_common", 8 * math.log(2) * n_words)
    is_outlier = (col("char_distance") > rules.max_char_distance) | (
        col("word_distance") > rules.max_word_distance + sqrt(expected_divergence)
    )
    is_kept = ~base_failed & ~coalesce(is_outlier, lit(False))
    return metrics.select(
        "doc_id",
        *counts,
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "char_distance",
        "word_distance",
    )


def jensen_shannon_distance(left_counts: Column, right_counts: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two count arrays; null if either is null or sums to zero."""

    def normalize(counts: Column) -> Column:
        return let(
            _array_sum(counts),
            lambda total: transform(counts, lambda count: try_divide(count, total)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        let(left_counts, normalize),
        let(right_counts, normalize),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return sqrt(F.abs(_array_sum(terms)) / 2)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _append_remainder_bin(counts: Column, total: Column) -> Column:
    return let(
        counts,
        lambda bins: array_append(bins, (total - _array_sum(bins)).cast("bigint")),
    )


def _extract_non_plain_chars(text: Column) -> Column:
    """Strip plain letters and whitespace. The result is short, which makes the other classes cheap to count."""
    return regexp_replace(text, rf"[\x20\x09-\x0D{_PLAIN_LETTER}]+", "")


def _count_chars_in_class(text: Column, members: str) -> Column:
    return length(regexp_replace(text, f"[^{members}]+", ""))


def _char_histogram(
    n_words: Column, word_chars: Column, non_plain_chars: Column
) -> list[Column]:
    """Return the character histogram bins: word ends, plain letters, each non-plain class and the remainder."""
    class_counts = [
        _count_chars_in_class(non_plain_chars, char_class)
        for char_class in _NON_PLAIN_CLASSES
    ]
    return [
        n_words,
        word_chars - length(non_plain_chars),
        *class_counts,
        length(non_plain_chars) - sum(class_counts),
    ]


def _count_duplicate_lines(text: Column) -> Column:
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        lines_with_words, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _window_keys(hashes: Column) -> Column:
    """Build a key per word: the hash of the trigram it starts in the high 32 bits, its position in the low 32."""
    return transform(
        hashes,
        lambda word_hash, pos: shiftleft(
            xxhash64(word_hash, get(hashes, pos + 1), get(hashes, pos + 2)), 32
        )
        + pos,
    )


def _count_repeated_words(words: Column, window_keys: Column) -> Column:
    """Count the words covered by repeated trigrams. Only trigrams with matching hashes are compared as text."""
    matching_keys = _find_adjacent_duplicates(
        window_keys, lambda key: shiftright(key, 32)
    )
    candidate_positions = transform(
        matching_keys, lambda key: key.bitwiseAND(2**32 - 1).cast("int")
    )
    indexed_trigrams = transform(
        F.filter(candidate_positions, lambda pos: pos + 2 < size(words)),
        lambda pos: concat_ws(" ", words[pos], words[pos + 1], words[pos + 2], pos),
    )
    repeated = let(
        sort_array(indexed_trigrams),
        lambda entries: _find_adjacent_duplicates(
            entries, lambda entry: substring_index(entry, " ", 3)
        ),
    )
    starts = transform(
        repeated, lambda entry: substring_index(entry, " ", -1).cast("int")
    )
    return size(
        array_distinct(
            flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
        )
    )


def _find_adjacent_duplicates(
    sorted_values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that share a key with an adjacent element."""
    return F.filter(
        sorted_values,
        lambda x, i: key(x).isin(
            key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
        ),
    )
