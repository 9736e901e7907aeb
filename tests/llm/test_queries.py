"""Test the built-in corpus queries against reference implementations on the sample corpus with edge-case rows."""

import os
import re
import zlib
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from marketloom.llm import queries, queries_sql
from tests.compare import assert_rows, get_physical_plan, collect_rows, run_sql
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.samples import read_table_rows


@pytest.fixture(scope="module")
def texts(corpus):
    return read_table_rows(corpus, "documents", "doc_id", "text")


def test_bpe_round_trip_matches_tokenizers_library(spark, corpus, texts):
    reference = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    encoded = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in texts
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded
    ]
    assert_rows(queries.bpe_round_trip(spark, corpus), expected)


def test_quality_stats_are_exact_and_predictions_match_labels(
    spark, corpus, texts, pytestconfig
):
    result = queries.document_quality(spark, corpus)
    actual = collect_rows(result)
    assert_rows(
        [row[:7] for row in actual],
        [(doc_id, *brute_force.compute_text_stats(text)) for doc_id, text in texts],
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))

    sample_dir = Path(
        os.environ["TEST_DATA_DIR"], pytestconfig.getoption("--scale", "sf0.001")
    )
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    labelled_predictions = [
        (labels[row[0]], row[7]) for row in actual if row[0] in labels and not row[6]
    ]
    assert not any(row[6] and row[7] for row in actual)
    assert sum(
        label == prediction for label, prediction in labelled_predictions
    ) >= 0.97 * len(labelled_predictions)


def test_near_duplicate_components_match_brute_force(spark, corpus, texts):
    expected = [
        row[:3] for row in brute_force.find_connected_components(texts, 4, "0.85")
    ]
    assert_rows(queries.near_duplicate_components(spark, corpus), expected)


def test_repeated_passages_match_brute_force(spark, corpus, texts):
    expected = [
        (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, n_bytes, spans, kept_bytes in brute_force.remove_repeated_spans(
            texts, 200
        )
    ]
    assert_rows(queries.repeated_passages(spark, corpus), expected)


def test_pages_round_trip_through_warc_archives(spark, corpus):
    expected, first_id_by_payload = [], {}
    for page_id, html in sorted(read_table_rows(corpus, "pages", "page_id", "html")):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), sha256(payload), *record_fields, "ok"))
    assert_rows(queries.archived_pages(spark, corpus).drop("n_segments"), expected)


def test_contamination_flags_match_benchmark_ngram_overlap(spark, corpus, texts):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+", (text or "").lower())
        return {tuple(tokens[i : i + 13]) for i in range(len(tokens) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_table_rows(corpus, "benchmark", "text")
        )
    )
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in texts
    ]
    result = queries.benchmark_leaks(spark, corpus)
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(result.select("doc_id", "contaminated"), expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_boilerplate_lines_match_brute_force_and_sql(spark, corpus, texts):
    actual = collect_rows(queries.boilerplate_lines(spark, corpus))
    assert_rows(
        actual,
        [
            (*counts, sha256(kept_text))
            for *counts, kept_text in brute_force.deduplicate_lines(texts, 10, False)
        ],
    )
    assert_rows(actual, run_sql(corpus, queries_sql.BOILERPLATE_LINES))


def test_predicts_languages_of_held_out_documents(spark, corpus, texts):
    predictions = {
        row.doc_id: row for row in queries.predicted_languages(spark, corpus).collect()
    }
    for doc_id, text in texts:
        assert predictions[doc_id].held_out == (
            zlib.crc32(str(doc_id).encode()) % 3 == 1
        )
        assert (predictions[doc_id].lang_pred == "und") == (
            not any(map(str.isalpha, text or ""))
        )
        assert 0 <= predictions[doc_id].score <= 1
    labels = read_table_rows(corpus, "documents", "doc_id", "lang")
    is_correct = [
        predictions[doc_id].lang_pred == lang
        for doc_id, lang in labels
        if doc_id >= 0 and predictions[doc_id].held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
