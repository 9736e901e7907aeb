"""Point-in-time filtering of crawl captures against URL blocklists and allowlists.

Lists are event logs of timestamped additions and removals. They are converted to validity intervals, and each
capture is joined, as of its fetch time, to the entries for its host, parent domains and path prefixes. Only
Spark SQL functions are used, and only URLs are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_remove,
    bool_and,
    btrim,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    greatest,
    lag,
    lead,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    try_url_decode,
    when,
)

from marketloom.functions.nested import let
from marketloom.llm.scratch import materialize
from marketloom.operators.joins import join_lookup

# Matches an optional scheme and user, the host (group 1), an optional port, and the path (group 2) up to any
# query or fragment.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#]*)"
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"
_ENTRY_KEY_COLUMNS = ["list_name", "action", "pattern"]


def validity_intervals(events: DataFrame) -> DataFrame:
    """Convert list events to ``list_name``, ``action``, ``pattern``, ``valid_from`` and an exclusive ``valid_to``.

    An event has ``list_name``, ``action`` (``block`` or ``allow``), ``pattern`` (a domain with an optional
    path), ``listed`` (true to add, false to remove) and ``effective_at``. Adding an active entry or removing an
    inactive one is a no-op. Removals take precedence on timestamp ties. An entry that is still active has a null
    ``valid_to``. Events missing a host, timestamp, ``listed`` flag or known action are ignored; a null list name
    is valid.
    """
    host = _extract_host(col("pattern"))
    segments = _normalize_path_segments(col("pattern"))
    normalized_events = events.where(
        (host != "") & col("action").isin("block", "allow")
    ).select(
        "list_name",
        "action",
        concat_ws("/", host, segments).alias("pattern"),
        "listed",
        col("effective_at").cast("timestamp").alias("valid_from"),
    )
    valid_events = normalized_events.dropna(subset=["listed", "valid_from"])
    states = valid_events.groupBy(*_ENTRY_KEY_COLUMNS, "valid_from").agg(
        bool_and("listed").alias("listed")
    )
    entry_window = Window.partitionBy(_ENTRY_KEY_COLUMNS).orderBy("valid_from")
    changes = states.withColumn(
        "was_listed", lag("listed", 1, False).over(entry_window)
    ).where("listed != was_listed")
    intervals = changes.withColumn(
        "valid_to", lead("valid_from").over(entry_window)
    ).where("listed")
    return intervals.select(*_ENTRY_KEY_COLUMNS, "valid_from", "valid_to")


def filter_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return each capture's ``page_id``, ``url``, ``fetched_at``, ``kept``, ``reason`` and best matching entry.

    An entry also matches its subdomains and subpaths, on whole labels and segments. Entries active at fetch time
    are ranked by longest path, then longest domain, then ``block`` before ``allow``, then list name. ``reason`` is
    the top entry's action, or ``unlisted``. A capture with no host (``invalid_url``) or no fetch time (``undated``)
    cannot be checked, so ``kept`` is false. Paths are normalized before matching, so neither percent-encoding nor
    ``..`` can bypass an entry.
    """
    n_segments = regexp_count("pattern", lit("/"))
    n_labels = regexp_count(substring_index("pattern", "/", 1), lit(r"\.")) + 1
    entries = materialize(
        intervals.select(
            *_ENTRY_KEY_COLUMNS,
            "valid_from",
            "valid_to",
            n_segments.alias("n_segments"),
            n_labels.alias("n_labels"),
        )
    )
    # Only generate join keys within the entries' depth range, since no others can match.
    depth_bounds = (
        entries.agg(F.min("n_labels"), F.max("n_labels"), F.max("n_segments"))
        .fillna(1)
        .first()
    )

    fetches = captures.select("page_id", "url", col("fetched_at").cast("timestamp"))
    candidates = fetches.select(
        "url",
        "fetched_at",
        explode(_candidate_patterns(col("url"), *depth_bounds)).alias("pattern"),
    )
    fetched_at = col("fetched_at")
    is_active = (col("valid_from") <= fetched_at) & (
        col("valid_to").isNull() | (fetched_at < col("valid_to"))
    )
    precedence = struct(
        -col("n_segments"),
        -col("n_labels"),
        col("action") == "allow",
        *_ENTRY_KEY_COLUMNS,
        "valid_from",
    )
    matches = join_lookup(candidates, entries, ["pattern"]).where(is_active)
    best_matches = matches.groupBy("url", "fetched_at").agg(
        F.min(precedence).alias("entry")
    )

    reason = (
        when(coalesce(_extract_host(col("url")), lit("")) == "", "invalid_url")
        .when(fetched_at.isNull(), "undated")
        .otherwise(coalesce("entry.action", lit("unlisted")))
    )
    return join_lookup(fetches, best_matches, ["url", "fetched_at"], "left").select(
        *fetches.columns,
        reason.isin("allow", "unlisted").alias("kept"),
        reason.alias("reason"),
        "entry.list_name",
        "entry.pattern",
        "entry.valid_from",
    )


def _extract_host(url: Column) -> Column:
    return btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("."))


def _normalize_path_segments(url: Column) -> Column:
    """Return the URL's path segments, percent-decoded and with ``.`` and ``..`` resolved (RFC 3986)."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    def resolve_parent_segments(segments: Column) -> Column:
        resolved = aggregate(segments, array().cast("array<string>"), apply_segment)
        return when(array_contains(segments, ".."), resolved).otherwise(segments)

    raw_segments = split(trim(regexp_extract(url, _URL_PATTERN, 2)), "/")
    return let(
        array_remove(array_remove(transform(raw_segments, _percent_decode), ""), "."),
        resolve_parent_segments,
    )


def _percent_decode(segment: Column) -> Column:
    """Percent-decode a path segment, keeping slashes encoded.

    A segment with a malformed or non-UTF-8 escape is returned unchanged.
    """
    decoded = try_url_decode(replace(segment, lit("+"), lit("%2B")))
    has_valid_escapes = segment.contains("%") & ~decoded.contains(
        "\N{REPLACEMENT CHARACTER}"
    )
    return when(has_valid_escapes, replace(decoded, lit("/"), lit("%2F"))).otherwise(
        segment
    )


def _candidate_patterns(
    url: Column, min_labels: int, max_labels: int, max_segments: int
) -> Column:
    """Build every pattern that could match a URL: each domain suffix combined with each path prefix."""

    def get_domain_suffixes(host: Column) -> Column:
        depths = sequence(lit(min_labels), lit(max_labels))
        suffixes = transform(
            depths,
            lambda depth: call_function("substring_index", host, lit("."), -depth),
        )
        return when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(
            array_distinct(suffixes)
        )

    def append_path_prefixes(domain: Column, segments: Column) -> Column:
        depths = sequence(lit(0), least(size(segments), lit(max_segments)))
        return transform(
            depths, lambda depth: concat_ws("/", domain, F.slice(segments, 1, depth))
        )

    domains = let(_extract_host(url), get_domain_suffixes)
    return let(
        _normalize_path_segments(url),
        lambda segments: flatten(
            transform(domains, lambda domain: append_path_prefixes(domain, segments))
        ),
    )
