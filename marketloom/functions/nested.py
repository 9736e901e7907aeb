"""Strict JSON parsing and helpers for nested data with dynamic field names."""

from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    inline,
    lit,
    sha2,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_validate_utf8,
    when,
)

_END_SENTINEL = "_end_of_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(F.array(value), lambda x: func(x))[0]


def parse_json_object(text: Column, members: str) -> Column:
    """Parse text as exactly one JSON object with the schema given by ``members`` (a DDL field list).

    Selecting the result adds three columns:

    * ``is_corrupt``: the text is null, truncated, not an object, or has trailing content;
    * ``is_mistyped``: the JSON is valid, but a field did not match its declared type and was set to null;
    * ``payload``: a struct of the parsed fields, null if the text is corrupt.

    ``from_json`` stops at the end of the first object and ignores trailing content. The text is therefore
    parsed as the first of two array elements, and is complete only if the second is the end sentinel. The
    sentinel contains a hash of the text, so the input cannot forge it. The result is a generator expression,
    which prevents predicate pushdown from parsing the text a second time.
    """
    checksum = sha2(text, 256)
    wrapped = concat(
        lit('{"items":['), text, lit(f',{{"{_END_SENTINEL}":"'), checksum, lit('"}]}')
    )
    fields = ", ".join(filter(None, [members, f"{_END_SENTINEL} string"]))
    parsed = from_json(
        wrapped, f"items array<struct<{fields}>>, rejected string", _STRICT_JSON_OPTIONS
    )

    def validate_result(result: Column) -> Column:
        items = result["items"]
        has_parse_error = result["rejected"].isNotNull()
        payload = get(items, 0)
        is_complete = (
            (array_size(items) == 2)
            & payload.isNotNull()
            & (get(items, 1)[_END_SENTINEL] == checksum)
        )
        is_valid_json = coalesce(
            is_complete & (~has_parse_error | try_parse_json(wrapped).isNotNull()),
            lit(False),
        )
        return F.struct(
            (~is_valid_json).alias("is_corrupt"),
            (has_parse_error & is_valid_json).alias("is_mistyped"),
            when(
                is_valid_json,
                payload.dropFields(_END_SENTINEL) if members else F.struct(),
            ).alias("payload"),
        )

    return inline(transform(F.array(parsed), validate_result))


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def struct_to_map(
    struct: Column, value_type: str, *, keep_nulls: bool = False
) -> Column:
    """Convert a struct with an unknown schema to a map from field name to value.

    Schema inference gives every row the union of all rows' fields. Null fields are dropped by default,
    so each row keeps only its own.
    """
    json_text = to_json(struct, {"ignoreNullFields": str(not keep_nulls).lower()})
    return from_json(json_text, f"map<string, {value_type}>")


def lookup(mapping: Mapping[str, object], key: Column | str) -> Column:
    """Look up a key in a small constant mapping, returning null if it is missing."""
    if not mapping:
        return lit(None)
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), key)


def length_or_zero(array: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(array), lit(0))
