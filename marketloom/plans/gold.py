"""Gold layer: fact tables built from silver tables and other facts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from marketloom.operators.candles import intraday_candles
from marketloom.operators.facts import (
    daily_prices,
    indicator_series,
    merge_feeds,
    monthly_panel,
)
from marketloom.operators.returns import monthly_returns
from marketloom.operators.selection import (
    FilterSpec,
    Lookback,
    filter_by_spec,
    get_month_bounds,
    select_range_with_lookback,
)
from marketloom.operators.series import YOY_LAG_ROWS
from marketloom.plans.silver import (
    HOUR_PARTITION_COLUMNS,
    MONTH_PARTITION_COLUMNS,
    TYPED_INDICATORS,
)
from marketloom.sources.lakehouse import GOLD, SILVER, Lakehouse
from marketloom.sources.tables import MissingTableError, Table
from marketloom.streaming.sinks import (
    AVAILABLE_NOW,
    append_stream,
    repartition_for_write,
)

InputReader = Callable[[Lakehouse], DataFrame]


@dataclass(frozen=True)
class Fact:
    """Definition of a gold table: its transform, inputs and write options."""

    name: str
    build: Callable[..., DataFrame]
    inputs: Mapping[str, InputReader]
    """Maps each DataFrame argument of ``build`` to its lakehouse reader."""
    partition_by: Sequence[str] = ()
    replace_by: Sequence[str] = ()
    """A run replaces existing rows that match its output on these columns, or the whole table if empty."""
    looks_back: Mapping[str, Lookback] = field(default_factory=dict)
    """Lookback for each input whose preceding rows are needed to compute a row."""
    regroup: bool = True
    """Whether to repartition by the partition columns before writing."""


def table_input(layer: str, *names: str) -> InputReader:
    """Return a batch reader for a lakehouse table."""
    return lambda lake: lake.table(layer, *names).read()


def stream_input(layer: str, *names: str) -> InputReader:
    """Return a streaming reader for the rows appended to a lakehouse table."""
    return lambda lake: lake.table(layer, *names).stream()


def silver_indicators(
    lake: Lakehouse, choose: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Merge the available indicator feeds. Cubes take precedence over lists, and both over typed loads."""
    tables = [
        lake.table(SILVER, *names)
        for names in (TYPED_INDICATORS, ("list", "observations"), ("cube", "series"))
    ]
    feed_dfs = [table.read() for table in tables if table.exists()]
    if not feed_dfs:
        raise MissingTableError(
            f"none of {', '.join(table.name for table in tables)} exists"
        )
    return merge_feeds(*(map(choose, feed_dfs) if choose else feed_dfs))


SILVER_BARS = table_input(SILVER, "prices", "daily_bars")
_GOLD_PRICES = table_input(GOLD, "daily_prices")
_PANEL_INPUTS = {
    "prices": _GOLD_PRICES,
    "indicators": table_input(GOLD, "indicator_series"),
}
_YEARLY_WRITE_OPTIONS = {"partition_by": ["year"], "regroup": False}
_LAST_BAR = Lookback(1)
_LAST_YEAR = Lookback(YOY_LAG_ROWS)

FACTS = {
    fact.name: fact
    for fact in (
        Fact(
            "intraday_candles",
            intraday_candles,
            {"trades": stream_input(SILVER, "live", "trades")},
            HOUR_PARTITION_COLUMNS,
        ),
        Fact(
            "daily_prices",
            daily_prices,
            {"bars": SILVER_BARS},
            MONTH_PARTITION_COLUMNS,
            replace_by=["date"],
        ),
        Fact(
            "indicator_series",
            indicator_series,
            {"indicators": silver_indicators},
            looks_back={"indicators": Lookback(YOY_LAG_ROWS, ["symbol", "geo"])},
            **_YEARLY_WRITE_OPTIONS,
        ),
        Fact(
            "monthly_returns",
            monthly_returns,
            {"bars": _GOLD_PRICES},
            MONTH_PARTITION_COLUMNS,
            looks_back={"bars": _LAST_BAR},
        ),
        Fact(
            "monthly_panel",
            monthly_panel,
            _PANEL_INPUTS,
            looks_back={"prices": _LAST_BAR, "indicators": _LAST_YEAR},
            **_YEARLY_WRITE_OPTIONS,
        ),
    )
}


def _resolve_fact(fact: Fact | str) -> Fact:
    if isinstance(fact, Fact):
        return fact
    if fact not in FACTS:
        raise ValueError(f"unknown fact {fact!r}; expected one of {list(FACTS)}")
    return FACTS[fact]


def fact_table(lake: Lakehouse, fact: Fact | str) -> Table:
    """Return the gold table for a fact."""
    fact = _resolve_fact(fact)
    return lake.table(
        GOLD, fact.name, partition_by=fact.partition_by, regroup=fact.regroup
    )


def run_gold(
    lake: Lakehouse,
    fact: Fact | str,
    *,
    inputs: Mapping[str, DataFrame] | None = None,
    where: FilterSpec | None = None,
    stamp: Mapping[str, object] | None = None,
    run_mode: str = AVAILABLE_NOW,
    **options: object,
) -> StreamingQuery | None:
    """Build a fact, given by name or as a custom ``Fact``, and write its gold table.

    ``inputs`` override the default input tables, ``options`` are passed to the transform, and ``stamp``
    adds literal columns such as a run number. With ``where``, only matching rows are rebuilt (see ``build_fact``).
    A streaming fact is appended in ``run_mode`` and its query is returned.
    """
    fact = _resolve_fact(fact)
    df = build_fact(fact, _resolve_inputs(lake, fact, inputs or {}), where, **options)
    df = df.withColumns({name: lit(value) for name, value in (stamp or {}).items()})

    table = fact_table(lake, fact)
    if df.isStreaming:
        return append_stream(repartition_for_write(df, table), table, run_mode)
    if fact.replace_by or where:
        table.replace_groups(
            df,
            list(dict.fromkeys([*fact.partition_by, *fact.replace_by, *(where or {})])),
        )
    else:
        table.overwrite(df)
    return None


def build_fact(
    fact: Fact,
    input_dfs: Mapping[str, DataFrame],
    where: FilterSpec | None,
    **options: object,
) -> DataFrame:
    """Build the rows of a fact that match a filter.

    The filter is applied to every input or, for a fact with a lookback, to the result. Lookback inputs are still
    pruned to the filter's months plus the preceding rows those months need, regardless of their age.
    """
    if not fact.looks_back:
        return fact.build(
            **{name: filter_by_spec(df, where) for name, df in input_dfs.items()},
            **options,
        )
    pruned_dfs = {
        name: select_range_with_lookback(
            input_dfs[name], *get_month_bounds(where), lookback
        )
        for name, lookback in fact.looks_back.items()
    }
    return filter_by_spec(fact.build(**{**input_dfs, **pruned_dfs}, **options), where)


def _resolve_inputs(
    lake: Lakehouse, fact: Fact, overrides: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    if unknown := sorted(set(overrides) - set(fact.inputs)):
        raise ValueError(
            f"fact {fact.name} has no input {', '.join(unknown)}; it takes {list(fact.inputs)}"
        )
    if missing := [name for name, df in overrides.items() if df is None]:
        raise MissingTableError(
            f"fact {fact.name} is missing its input {', '.join(missing)}"
        )
    return {
        name: overrides[name] if name in overrides else reader(lake)
        for name, reader in fact.inputs.items()
    }
