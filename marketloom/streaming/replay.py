"""Replay of stored rows in arrival order, to rebuild or test a streaming job's output."""

import datetime as dt
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from marketloom.functions.dates import utc_instant
from marketloom.sources.landing import write_delivery, delivery_source

Cutoffs = Sequence[str | dt.datetime]


def filter_by_arrival(
    rows: DataFrame,
    arrival_column: str,
    start: str | dt.datetime | None,
    end: str | dt.datetime | None,
) -> DataFrame:
    """Return rows that arrived in ``[start, end)``. A missing bound is unbounded, and naive timestamps are UTC."""
    if start:
        rows = rows.where(col(arrival_column) >= utc_instant(start))
    return rows.where(col(arrival_column) < utc_instant(end)) if end else rows


def split_by_arrival(
    rows: DataFrame, arrival_column: str, cutoffs: Cutoffs
) -> Iterator[tuple[str, DataFrame]]:
    """Split rows by arrival time into ``len(cutoffs) + 1`` named batches. Cutoffs must be ascending."""
    for batch_number, (start, end) in enumerate(
        pairwise([None, *cutoffs, None]), start=1
    ):
        yield f"delivery-{batch_number}", filter_by_arrival(
            rows, arrival_column, start, end
        )


def compute_even_cutoffs(
    rows: DataFrame, arrival_column: str, num_batches: int
) -> list[dt.datetime]:
    """Return cutoffs that split the arrival time range into ``num_batches`` equal intervals."""
    epoch_seconds = unix_seconds(arrival_column)
    first, last = rows.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    if first is None:
        return []
    return [
        dt.datetime.fromtimestamp(first + (last - first) * n // num_batches, dt.UTC)
        for n in range(1, num_batches)
    ]


def replay(
    rows: DataFrame, arrival_column: str, cutoffs: Cutoffs, folder: str
) -> Iterator[DataFrame]:
    """Write rows to a folder in batches, yielding a streaming DataFrame over the folder after each write.

    The caller runs its job once per yield, so every batch after the first is processed by a restarted query.
    """
    source = delivery_source(folder, rows.schema)
    for delivery_name, batch in split_by_arrival(rows, arrival_column, cutoffs):
        write_delivery(batch, folder, delivery_name)
        yield source.stream(rows.sparkSession)
