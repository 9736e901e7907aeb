"""Helpers for building test input data."""

import datetime as dt
import json
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.functions.dates import utc_instant

TRADES_SCHEMA = "trade_id bigint, symbol string, trade_timestamp timestamp, price double, volume double"
RECEIVED_TRADES_SCHEMA = f"{TRADES_SCHEMA}, received_at timestamp"
PRICES_SCHEMA = "symbol string, date date, adj_close double"
SERIES_SCHEMA = "symbol string, date date, value double"
SERIES_LOADS_SCHEMA = f"{SERIES_SCHEMA}, ingested_at timestamp, load_id bigint"

day = dt.date.fromisoformat
instant = utc_instant


def month(number: int, year: int = 2023) -> dt.date:
    """Return the first day of month ``number``, where 1 is January of ``year`` and 13 is the next January."""
    return dt.date(year + (number - 1) // 12, (number - 1) % 12 + 1, 1)


def trading_day_at(time: str) -> dt.datetime:
    """Return the UTC timestamp for ``time`` on the trading day used by the trade tests."""
    return instant(f"2026-01-05 {time}")


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows. Missing trailing values become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def coerce_value(field: pa.Field, value: object) -> object:
        if isinstance(value, str) and pa.types.is_timestamp(field.type):
            return instant(value)
        return (
            day(value)
            if isinstance(value, str) and pa.types.is_date(field.type)
            else value
        )

    records = [
        {
            field.name: coerce_value(field, value)
            for field, value in zip(arrow_schema, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def observation_list(*observations: tuple[str, str | None], **members: object) -> str:
    """Build an observation list JSON payload from (date, value) pairs."""
    return json.dumps(
        {
            **members,
            "observations": [
                {"date": date, "value": value} for date, value in observations
            ],
        }
    )


def cube(
    dimensions: Mapping[str, Sequence[str] | Mapping[str, int]],
    cell_values: Mapping,
    **members: object,
) -> str:
    """Build a cube JSON payload. Each dimension is ordered codes or a code-to-index map; labels are ``<code>!``."""
    indexes = {
        name: (
            codes
            if isinstance(codes, Mapping)
            else {code: i for i, code in enumerate(codes)}
        )
        for name, codes in dimensions.items()
    }
    dimension_metadata = {
        name: {
            "category": {"index": index, "label": {code: f"{code}!" for code in index}}
        }
        for name, index in indexes.items()
    }
    shape = {"id": list(indexes), "size": [len(index) for index in indexes.values()]}
    return json.dumps(
        {**shape, "dimension": dimension_metadata, "value": cell_values, **members}
    )


def trade_message(*trades: tuple[str, str, float, float]) -> bytes:
    """Build a JSON trade message from (symbol, time of day, price, volume) tuples."""
    data = [
        {"s": s, "t": round(trading_day_at(time).timestamp() * 1000), "p": p, "v": v}
        for s, time, p, v in trades
    ]
    return json.dumps({"type": "trade", "data": data}).encode()


def price_path(
    symbol: str, returns: Sequence[float], start: str = "2024-01-01"
) -> list[tuple]:
    """Build ``PRICES_SCHEMA`` rows from consecutive daily returns. A NaN return omits that day's bar."""
    prices = 100 * np.cumprod([1, *(1 + np.nan_to_num(returns))])
    has_bar = [True, *np.isfinite(returns)]
    return [
        (symbol, day(start) + dt.timedelta(days=n), float(p))
        for n, p in enumerate(prices)
        if has_bar[n]
    ]
