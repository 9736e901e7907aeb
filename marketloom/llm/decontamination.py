"""Detect benchmark contamination, even with changed numbers, names or units, using only Spark SQL functions.

Texts are normalized to *templates*, in which those three token types are replaced by typed slots. Sliding windows of
template tokens are hashed and joined to the benchmark's windows. Matches with the same item and offset align a span
of the document with that item. The span is a valid match if its slots are filled consistently: where the item
repeats a value the document must repeat one too, and distinct names must remain distinct.

A multi-word value, such as "Mary Ann" or "twenty-five", would shift all subsequent token positions. A text that
contains one therefore gets a second variant (the ``reading`` column), in which each such value is a single token.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from marketloom.llm.corpus import DOC_KEY_COLUMNS, document_key, nest_with_document_key
from marketloom.llm.scratch import broadcast_if_small, materialize

# Maximum number of benchmark windows to broadcast, at about 200 bytes each.
MAX_BROADCAST_WINDOWS = 500_000

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion""".split()

# Units of length, mass, volume, time and money. Matched only after a number, with an optional plural "s".
UNITS = """mm cm m km millimeter centimeter meter metre kilometer kilometre inch inches foot feet yard mile mph
    mg g kg gram kilogram ounce oz pound lb ton ml l liter litre cup gallon
    second minute hour day week month year dollar euro cent percent degree""".split()

_TOKEN_PATTERN = r"[a-zA-Z\p{L}\p{M}]+|\p{N}+(?:[.,]\p{N}+){0,8}"

_NUMBER_WORD_PATTERN = f"(?i:{'|'.join(NUMBER_WORDS)})"

# An invisible combining mark, so words joined with it match as a single token.
_JOINER = "\N{COMBINING GRAPHEME JOINER}"
_JOINED_WORDS_PATTERN = f"(?:{_JOINER}[^ ]*)?"

# Match the separator between two number words or between two capitalized words.
_GAP_PATTERNS = [
    (rf"[ -](?={_NUMBER_WORD_PATTERN}\b)(?<=\b{_NUMBER_WORD_PATTERN}.)", _JOINER),
    (r"(\p{Lu}\p{Ll}++)[ -](?=\p{Lu}\p{Ll})", f"$1{_JOINER}"),
]

# Each pattern replaces one whole token and assumes that every token has a leading and a trailing space.
_SLOT_PATTERNS = [
    (
        rf" (?:\p{{N}}[^ ]*|{_NUMBER_WORD_PATTERN}{_JOINED_WORDS_PATTERN})(?= )",
        " <number>",
    ),
    (rf"<number> (?i:(?:{'|'.join(UNITS)})s?)(?= )", "<number> <unit>"),
    (rf" \p{{Lu}}\p{{Ll}}+{_JOINED_WORDS_PATTERN}(?= )", " <name>"),
]


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a benchmark item.

    A template with few literal (non-slot) tokens is too generic, so a window with fewer than ``min_literals``, or a
    span with fewer than ``min_stretch_literals``, must also match the item's slot values. An item shorter than
    ``window`` forms a single window, and one shorter than ``min_item_tokens`` is skipped as too common. An item
    matches if at least ``min_tokens`` of its tokens, or a ``min_coverage`` fraction of them, fall in spans where the
    fraction of consistent slots is at least ``min_consistency``.
    """

    window: int = 8
    min_literals: int = 3
    min_stretch_literals: int = 6
    min_item_tokens: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.6
    min_consistency: float = 0.8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS``, ``item_id``, ``coverage`` and ``reparameterised`` for each document-item match.

    ``benchmark`` must have ``item_id`` and ``text``. Case, punctuation and whitespace are ignored. Null or empty text
    on either side never matches. Duplicate rows count once, and different texts with the same id are separate items.
    """
    benchmark_windows = materialize(_build_benchmark_windows(benchmark, rules))
    widths = sorted(
        row.width for row in benchmark_windows.select("width").distinct().collect()
    ) or [rules.window]
    variants = array_distinct(array("text", _join_multiword_values(col("text"))))
    doc_windows = _build_windows(
        docs.select(*document_key(), posexplode(variants).alias("reading", "text")),
        widths,
        rules,
    )
    matched_windows = doc_windows.join(
        broadcast_if_small(benchmark_windows, MAX_BROADCAST_WINDOWS),
        ["width", "fingerprint"],
    )

    item_positions = sequence("item_at", col("item_at") + col("width") - 1).alias(
        "place"
    )
    aligned_tokens = matched_windows.select(
        *DOC_KEY_COLUMNS,
        "reading",
        "item",
        (col("at") - col("item_at")).alias("shift"),
        explode(arrays_zip(item_positions, "kind", "item_value", "value")).alias(
            "token"
        ),
    )
    spans = aligned_tokens.groupBy(*DOC_KEY_COLUMNS, "reading", "item", "shift").agg(
        collect_set("token").alias("tokens")
    )
    matched_tokens = spans.where(_is_valid_match(col("tokens"), rules)).select(
        "*", inline("tokens")
    )
    match_stats = matched_tokens.groupBy(*DOC_KEY_COLUMNS, "reading", "item").agg(
        size(collect_set("place")).alias("n_tokens"),
        bool_or(col("item_value") != col("value")).alias("reparameterised"),
    )
    coverage = col("n_tokens") / col("item.n_tokens")
    meets_threshold = (col("n_tokens") >= rules.min_tokens) | (
        coverage >= rules.min_coverage
    )
    best_match = F.min(
        struct(-coverage, "reparameterised", coverage.alias("coverage"))
    ).alias("closest")
    leaks = (
        match_stats.where(meets_threshold)
        .groupBy(*DOC_KEY_COLUMNS, "item.item_id", "item.text_hash")
        .agg(best_match)
    )
    return leaks.select(
        *DOC_KEY_COLUMNS, "item_id", "closest.coverage", "closest.reparameterised"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, match count ``n_items`` and best ``find_leaks`` match.

    The best match has the highest coverage, with ties broken by lowest ``item_id``.
    """
    best_match = F.min(
        struct(-col("coverage"), "item_id", "coverage", "reparameterised")
    ).alias("best")
    leaks = (
        find_leaks(docs, benchmark, rules)
        .groupBy(DOC_KEY_COLUMNS)
        .agg(count("*").alias("n_items"), best_match)
    )
    doc_stats = (
        docs.select("doc_id", *document_key())
        .join(leaks, DOC_KEY_COLUMNS, "left")
        .fillna(0, "n_items")
    )
    is_contaminated = (col("n_items") > 0).alias("contaminated")
    return doc_stats.select(
        "doc_id",
        is_contaminated,
        "n_items",
        "best.item_id",
        "best.coverage",
        "best.reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop documents in which ``find_leaks`` detects a benchmark item."""
    return (
        nest_with_document_key(docs)
        .join(find_leaks(docs, benchmark, rules), DOC_KEY_COLUMNS, "left_anti")
        .select("document.*")
    )


def build_template(text: Column) -> Column:
    """Return lowercased tokens, substituting ``<number>``, ``<unit>`` and ``<name>`` (any capitalized word) slots."""
    return _template_tokens(_space_delimit_tokens(text))


def _is_valid_match(tokens: Column, rules: MatchRules) -> Column:
    """Check whether an aligned span is an exact match, or has enough literal tokens and consistent slots."""
    slots = F.filter(tokens, lambda token: token.kind.startswith("<"))
    name_slots = F.filter(tokens, lambda token: token.kind == "<name>")

    def count_conflicts(slot_tokens: Column, key_field: str) -> Column:
        pairs = transform(
            slot_tokens, lambda token: array(token.item_value, token.value)
        )
        return size(array_distinct(pairs)) - size(
            array_distinct(slot_tokens[key_field])
        )

    n_consistent = (
        size(slots)
        - count_conflicts(slots, "item_value")
        - count_conflicts(name_slots, "value")
    )
    has_enough_literals = size(tokens) - size(slots) >= rules.min_stretch_literals
    return (tokens.item_value == tokens.value) | (
        has_enough_literals & (n_consistent >= rules.min_consistency * size(slots))
    )


def _join_multiword_values(text: Column) -> Column:
    return _apply_replacements(text, _GAP_PATTERNS)


def _apply_replacements(text: Column, patterns: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pattern: regexp_replace(acc, *pattern), patterns, text)


def _space_delimit_tokens(text: Column) -> Column:
    return concat_ws(
        " ", lit(""), regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), lit("")
    )


def _template_tokens(delimited_text: Column) -> Column:
    return _split_tokens(_apply_replacements(delimited_text, _SLOT_PATTERNS))


def _split_tokens(delimited_text: Column) -> Column:
    return split(lower(trim(delimited_text)), " ")


def _build_windows(
    texts: DataFrame, widths: Sequence[int], rules: MatchRules
) -> DataFrame:
    """Build sliding windows of each width, with ``at``, ``width``, ``fingerprint``, ``kind`` and ``value`` columns."""
    passthrough_columns = [name for name in texts.columns if name != "text"]
    delimited = texts.select(
        *passthrough_columns, _space_delimit_tokens(col("text")).alias("spaced")
    )
    tokenized = delimited.select(
        *passthrough_columns,
        _template_tokens(col("spaced")).alias("kinds"),
        _split_tokens(col("spaced")).alias("values"),
    )

    def build_for_width(width: int) -> DataFrame:
        last_start = size("kinds") - width
        windows = tokenized.withColumn(
            "at", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        windows = windows.withColumns(
            {
                f"kind{offset}": get("kinds", col("at") + offset)
                for offset in range(width)
            }
        )
        kinds = [col(f"kind{offset}") for offset in range(width)]
        values = [get("values", col("at") + offset) for offset in range(width)]
        n_literals = reduce(
            add, ((~kind.startswith("<")).cast("int") for kind in kinds)
        )
        fingerprint = when(
            n_literals >= rules.min_literals, xxhash64(*kinds)
        ).otherwise(xxhash64(*values))
        return windows.select(
            *passthrough_columns,
            "at",
            lit(width).alias("width"),
            fingerprint.alias("fingerprint"),
            F.slice("kinds", col("at") + 1, width).alias("kind"),
            F.slice("values", col("at") + 1, width).alias("value"),
        )

    return reduce(DataFrame.union, map(build_for_width, widths))


def _build_benchmark_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Build windows for both variants of each item, plus a lowercase variant to catch lowercased copies."""
    variants = explode(
        array("text", _join_multiword_values(col("text")), lower("text"))
    ).alias("text")
    item = struct(
        "item_id",
        "text_hash",
        regexp_count("text", lit(_TOKEN_PATTERN)).alias("n_tokens"),
    ).alias("item")
    items = benchmark.select(
        "item_id", xxhash64("text").alias("text_hash"), variants
    ).select(item, "text")
    width = least("item.n_tokens", lit(rules.window))
    items = items.where(width >= min(rules.min_item_tokens, rules.window))
    widths = sorted(row[0] for row in items.select(width).distinct().collect()) or [
        rules.window
    ]
    windows = _build_windows(items, widths, rules).where(col("width") == width)
    return windows.select(
        "width",
        "fingerprint",
        "item",
        col("at").alias("item_at"),
        col("value").alias("item_value"),
    ).distinct()
