"""Filter rows by filter spec, date range or month."""

import calendar
import datetime as dt
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, dense_rank, desc, lit

from marketloom.functions.dates import MONTH_PATTERN, as_date, month_start
from marketloom.functions.nested import quoted

FilterSpec = Mapping[str, object]


@dataclass(frozen=True)
class Between:
    """An inclusive range filter; a bound of ``None`` leaves that side unbounded."""

    start: object = None
    end: object = None


@dataclass(frozen=True)
class Lookback:
    """The number of dates to include before a range for each series, as identified by ``keys``."""

    dates: int
    keys: Sequence[str] = ("symbol",)


def require_columns(df: DataFrame, columns: Iterable[str], role: str) -> None:
    """Raise a ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"unknown {role} columns: {', '.join(missing)}")


def move_columns_to_end(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move ``columns`` to the end, restoring the column order of a table read with its partition columns last."""
    return df.select(
        *(quoted(name) for name in df.columns if name not in columns), *columns
    )


def filter_by_spec(df: DataFrame, spec: FilterSpec | None) -> DataFrame:
    """Filter a batch or streaming DataFrame to rows that match every entry of a column-to-value mapping.

    ``None`` matches null, a list, tuple or set matches any of its elements, ``Between`` matches a range
    and any other value matches by equality.
    """
    if not spec:
        return df
    require_columns(df, spec, "filter")
    return df.where(
        reduce(
            and_,
            (
                _build_predicate(col(quoted(name)), value)
                for name, value in spec.items()
            ),
        )
    )


def _build_predicate(column: Column, filter_value: object) -> Column:
    if filter_value is None:
        return column.isNull()
    if isinstance(filter_value, Between):
        start_predicate = (
            column.isNotNull()
            if filter_value.start is None
            else column >= filter_value.start
        )
        return (
            start_predicate
            if filter_value.end is None
            else start_predicate & (column <= filter_value.end)
        )
    if isinstance(filter_value, (list, tuple, set, frozenset)):
        return column.isin(list(filter_value))
    return column == filter_value


def filter_by_keys(
    df: DataFrame, key_cols: Sequence[str], keys: Collection[tuple]
) -> DataFrame:
    """Keep rows whose ``key_cols`` match one of ``keys``, using null-safe equality."""
    return df.where(_build_keys_predicate(key_cols, keys))


def _build_keys_predicate(key_cols: Sequence[str], keys: Collection[tuple]) -> Column:
    """Build a predicate that compares each shared key prefix once and uses an IN list for the last column."""
    column = col(quoted(key_cols[0]))
    groups = defaultdict(list)
    for head, *tail in keys:
        groups[head].append(tail)
    if len(key_cols) > 1:
        return _any_of(
            [
                _build_predicate(column, head)
                & _build_keys_predicate(key_cols[1:], tails)
                for head, tails in groups.items()
            ]
        )
    in_predicate = column.isin([value for value in groups if value is not None])
    return in_predicate | column.isNull() if None in groups else in_predicate


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree, which stays shallow even for thousands of conditions."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def get_month_bounds(spec: FilterSpec | None) -> tuple[dt.date | None, dt.date | None]:
    """Return the month-aligned date bounds of a filter on ``date``, ``year`` and ``month``; None is unbounded."""

    def get_bounds(name: str) -> tuple:
        filter_value = (spec or {}).get(name)
        if isinstance(filter_value, Between):
            return filter_value.start, filter_value.end
        values = (
            filter_value
            if isinstance(filter_value, (list, tuple, set, frozenset))
            else [filter_value]
        )
        non_null_values = [value for value in values if value is not None]
        return min(non_null_values, default=None), max(non_null_values, default=None)

    first, last = (
        as_date(day) or (year and dt.date(int(year), int(month or default_month), 1))
        for day, year, month, default_month in zip(
            get_bounds("date"), get_bounds("year"), get_bounds("month"), (1, 12)
        )
    )
    return first and first.replace(day=1), last and last.replace(
        day=calendar.monthrange(last.year, last.month)[1]
    )


def select_range(
    series: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    *,
    include_start: bool = True,
) -> DataFrame:
    """Keep rows dated from ``start`` through ``end`` inclusive; either bound may be omitted.

    If the table has a ``year`` column, the range is also applied to it to enable partition pruning.
    """
    first, last = (as_date(bound) if bound else None for bound in (start, end))
    if first is None and last is None:
        return series
    if first and not include_start:
        first += dt.timedelta(days=1)
    spec = {"date": Between(first, last)}
    if "year" in series.columns:
        spec["year"] = Between(first and first.year, last and last.year)
    return filter_by_spec(series, spec)


def select_range_with_lookback(
    series: DataFrame, start: dt.date | None, end: dt.date | None, lookback: Lookback
) -> DataFrame:
    """Select a date range plus each series' lookback dates. Each task limits the earlier rows before the shuffle."""
    if start is None:
        return select_range(series, end=end)
    date_rank = dense_rank().over(
        Window.partitionBy(*lookback.keys).orderBy(desc("date"))
    )
    history = (
        select_range(series, end=start)
        .where(col("date") < start)
        .withColumn("_age", date_rank)
    )
    return select_range(series, start, end).union(
        history.where(col("_age") <= lookback.dates).drop("_age")
    )


def select_months(
    series: DataFrame,
    periods: Sequence[str] | str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Filter to a list or an inclusive range of ``YYYY-MM`` months; return all rows if neither is given.

    Raises ``ValueError`` if both a list and a range are given, the range is incomplete or reversed,
    or a month is malformed.
    """
    if periods and (start or end):
        raise ValueError("give either a list of months or a range, not both")
    if bool(start) != bool(end):
        raise ValueError("a range of months needs both a start and an end")
    if periods:
        months = [
            _parse_month(text)
            for text in ([periods] if isinstance(periods, str) else periods)
        ]
        return _select_month_range(series, min(months), max(months)).where(
            month_start("date").isin(months)
        )
    if not start:
        return series
    if _parse_month(start) > _parse_month(end):
        raise ValueError(f"the range starts after it ends: {start} to {end}")
    return _select_month_range(series, _parse_month(start), _parse_month(end))


def _parse_month(text: str) -> dt.date:
    if not isinstance(text, str) or not re.fullmatch(MONTH_PATTERN, text):
        raise ValueError(f"not a month spelled YYYY-MM: {text!r}")
    return dt.date.fromisoformat(f"{text}-01")


def _select_month_range(series: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return select_range(series, *get_month_bounds({"date": Between(first, last)}))
