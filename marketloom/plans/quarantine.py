"""Data quality checks before publishing: invalid rows are quarantined intact, with the failure reason."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col

from marketloom.analytics.quality import (
    UNREADABLE_STATUSES,
    validate_bars,
    validate_documents,
)
from marketloom.session import cut_lineage
from marketloom.sources.lakehouse import SILVER, Lakehouse


def quarantine_bars(lake: Lakehouse, bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write each current bar to either ``clean_bars`` or ``quarantined_bars``, and return both tables."""
    clean_table = lake.table(SILVER, "clean_bars")
    quarantine_table = lake.table(SILVER, "quarantined_bars")
    validated_df = cut_lineage(validate_bars(bars))
    is_valid = array_size("reasons") == 0
    clean_table.overwrite(validated_df.where(is_valid).drop("reasons"))
    quarantine_table.overwrite(validated_df.where(~is_valid))
    return clean_table.read(), quarantine_table.read()


def quarantine_documents(
    lake: Lakehouse, lists: DataFrame, cubes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write and return ``document_ledger`` (one audit row per document) and ``quarantined_documents``."""
    ledger_table = lake.table(SILVER, "document_ledger")
    quarantine_table = lake.table(SILVER, "quarantined_documents")
    validated_df = cut_lineage(validate_documents(lists, cubes))
    ledger_table.overwrite(validated_df.drop("body"))
    quarantine_table.overwrite(
        validated_df.where(col("status").isin(*UNREADABLE_STATUSES)).drop(
            "entry_count", "usable_count"
        )
    )
    return ledger_table.read(), quarantine_table.read()
