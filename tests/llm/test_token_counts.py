"""Tests for token ledger revisions, batch replays and failure recovery."""

import pytest

from marketloom.llm import token_counts
from marketloom.llm.token_counts import TokenLedger
from tests.compare import assert_rows

_CHANGES_SCHEMA = (
    "change string, source string, lang string, tokenizer_version string, n_tokens bigint, previous_tokens bigint, "
    "n_documents string"
)
_WEB = ("web", "en", "v1")
_NOWHERE = (None, None, None)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def test_totals_apply_signed_deltas_once_per_batch(rows, ledger):
    first_batch = rows(
        _CHANGES_SCHEMA,
        *[("insert", *_WEB, 10)] * 2,
        ("insert", "web", "en", "v2", 2**40),
        ("insert", *_NOWHERE)
    )
    second_batch = rows(
        _CHANGES_SCHEMA,
        ("revise", *_WEB, 7, 10),
        ("delete", "web", "en", "v2", 2**40),
        (None, *_WEB, 99),
    )
    assert ledger.totals().isEmpty()
    batches = [
        (first_batch, "a/b"),
        (second_batch, 2),
        (first_batch, "a/b"),
        (rows(_CHANGES_SCHEMA), "empty"),
    ]
    assert [ledger.commit(*batch) for batch in batches] == [True, True, False, True]
    assert_rows(
        TokenLedger(ledger.spark, ledger.folder).totals(),
        [(*_WEB, 2, 17), (*_NOWHERE, 1, 0)],
    )
    assert_rows(
        ledger.totals("a/b"),
        [(*_WEB, 2, 20), ("web", "en", "v2", 1, 2**40), (*_NOWHERE, 1, 0)],
    )
    with pytest.raises(KeyError):
        ledger.totals("never")


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(
    rows, ledger, monkeypatch
):
    def failing_write(*_args):
        raise OSError("made-up crash before the marker")

    batch = rows(_CHANGES_SCHEMA, ("insert", *_WEB, 5))
    with pytest.raises(Exception, match="unknown kind of change: upsert"):
        ledger.commit(rows(_CHANGES_SCHEMA, ("upsert", *_WEB, 5)), 1)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(token_counts, "write_text", failing_write)
        ledger.commit(batch, 1)
    assert ledger.totals().isEmpty()
    assert ledger.commit(batch, 1)
    assert_rows(ledger.totals(), [(*_WEB, 1, 5)])


def test_stream_replay_after_checkpoint_loss_does_not_double_count(
    spark, rows, ledger, tmp_path
):
    rows(_CHANGES_SCHEMA, ("insert", *_WEB, 5)).write.parquet(str(tmp_path / "feed"))
    for checkpoint in ("first", "second"):
        writer = (
            spark.readStream.schema(_CHANGES_SCHEMA)
            .parquet(str(tmp_path / "feed"))
            .writeStream
        )
        writer = writer.foreachBatch(ledger.commit).trigger(availableNow=True)
        writer.start(checkpointLocation=str(tmp_path / checkpoint)).awaitTermination()
    assert_rows(ledger.totals(), [(*_WEB, 1, 5)])
