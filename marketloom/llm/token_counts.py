"""Token totals by source, language and tokenizer version, updated incrementally from batches of changes.

Totals are additive, so each batch is aggregated into signed deltas per group and added to the previous totals.
The cost of an update depends on the batch size and the number of groups, not on the size of the corpus.
"""

import hashlib
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from marketloom.sources.folders import list_names, write_text

GROUP = ["source", "lang", "tokenizer_version"]
_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents bigint, n_tokens bigint"


def signed_deltas(changes: DataFrame) -> DataFrame:
    """Compute a batch's net change in ``n_documents`` and ``n_tokens`` for each ``GROUP``.

    Each row is one ``change`` to one document: an ``insert`` or ``delete`` of its ``n_tokens``, or a ``revise``
    from ``previous_tokens`` to ``n_tokens``. Moving a document between groups takes a delete and an insert.
    Duplicate rows count as separate changes, null counts are treated as 0, null is a valid grouping value, and
    a null ``change`` is a no-op.
    """
    tokens, previous_tokens = (
        coalesce(col(name).cast("bigint"), lit(0))
        for name in ("n_tokens", "previous_tokens")
    )
    change_type = col("change")
    sign = (
        when(change_type == "insert", 1)
        .when(change_type == "delete", -1)
        .when(change_type.isNull() | (change_type == "revise"), 0)
        .otherwise(raise_error(concat(lit("unknown kind of change: "), change_type)))
    )
    token_delta = when(change_type == "revise", tokens - previous_tokens).otherwise(
        sign * tokens
    )
    group_columns = (col(name).cast("string") for name in GROUP)
    return _sum_counts(
        changes.select(
            *group_columns, sign.alias("n_documents"), token_delta.alias("n_tokens")
        )
    )


class _Commit(NamedTuple):
    number: str
    batch: str
    table: str


@dataclass(frozen=True)
class TokenLedger:
    """Running totals stored in a folder and updated by batch id. Supports only one writer at a time.

    Each commit writes the totals to a new table and then creates an empty marker file that references it. Readers
    use the latest marker, so a partially failed commit is never visible and is safe to retry.
    """

    spark: SparkSession
    folder: str

    def commit(self, changes: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch (see ``signed_deltas``) unless its id is already committed. Return whether it was applied.

        The signature matches the ``foreachBatch`` callback, so a change stream can update the ledger exactly once.
        """
        commits = self._commits()
        batch_hash = _hash_batch_id(batch_id)
        if any(commit.batch == batch_hash for commit in commits):
            return False
        new_commit = _Commit(f"{len(commits):012d}", batch_hash, uuid.uuid4().hex)
        _sum_counts(self._after(commits).union(signed_deltas(changes))).write.parquet(
            f"{self.folder}/totals/{new_commit.table}"
        )
        write_text(self.spark, f"{self.folder}/commits/{'-'.join(new_commit)}", "")
        return True

    def totals(self, as_of: str | int | None = None) -> DataFrame:
        """Return document and token counts per group, as of the given batch or the latest one.

        Groups whose counts both net to zero are omitted.
        """
        commits = self._commits()
        if as_of is not None:
            commits = [
                commit for commit in commits if commit.batch == _hash_batch_id(as_of)
            ]
            if not commits:
                raise KeyError(f"batch {as_of!r} has not been committed")
        return self._after(commits)

    def _commits(self) -> list[_Commit]:
        names = list_names(self.spark, f"{self.folder}/commits")
        return [_Commit(*name.split("-")) for name in names if not name.startswith(".")]

    def _after(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame([], _TOTALS_SCHEMA)
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self.folder}/totals/{commits[-1].table}"
        )


def _sum_counts(counts: DataFrame) -> DataFrame:
    sums = counts.groupBy(GROUP).agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.where("n_documents != 0 or n_tokens != 0")


def _hash_batch_id(batch_id: str | int) -> str:
    return hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]
