"""Test the corpus pipeline stage by stage, and end to end on the sample corpus."""

import corpus_pipeline
from marketloom.llm.scratch import materialize
from tests.llm.samples import replace_words, random_text, read_table_rows


def _run_stages(spark, docs, corpus):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus))
        yield name, docs


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, corpus, documents):
    benchmark_text = max(
        text or "" for (text,) in read_table_rows(corpus, "benchmark", "text")
    )
    clean_rows = [
        (n, f"Subscribe now\n{random_text(n, 200)}", "en") for n in range(1, 11)
    ] + [(None, random_text(11, 200), "en")]
    rejected_by_stage = {
        "language_id": [
            (20, None, "en"),
            (21, "", None),
            (22, "12 34", "en"),
            (23, random_text(23, 50, "αβγδεζ"), None),
        ],
        "line_dedup": [(30, " SUBSCRIBE NOW\n", "en")],
        "jaccard_join": [
            (40, random_text(2, 200), None),
            (41, replace_words(random_text(3, 200), 0, 2), "en"),
            clean_rows[4],
        ],
        "decontamination": [(50, f"{random_text(50, 200)} {benchmark_text}", "en")],
        "bpe": [],
    }
    docs = documents(
        *clean_rows, *(row for rows in rejected_by_stage.values() for row in rows)
    )
    for name, result in _run_stages(spark, docs, corpus):
        del rejected_by_stage[name]
        actual = result.collect()
        expected_ids = [
            row[0] for rows in [clean_rows, *rejected_by_stage.values()] for row in rows
        ]
        assert sorted((row.doc_id for row in actual), key=str) == sorted(
            expected_ids, key=str
        ), name
        assert result.columns == docs.columns or name == "bpe"
        if name == "line_dedup":
            assert [row.doc_id for row in actual if "Subscribe" in row.text] == [1]
            assert all(row.n_chars == len(row.text) for row in actual)
    assert all(row.n_tokens == len(row.token_ids) > 200 for row in actual)


def test_every_stage_handles_empty_input(spark, corpus, documents):
    assert all(
        result.isEmpty() for _, result in _run_stages(spark, documents(), corpus)
    )


def test_pipeline_keeps_most_sample_documents_and_removes_duplicates(spark, corpus):
    texts = dict(read_table_rows(corpus, "documents", "doc_id", "text"))
    kept_texts = [
        texts[row.doc_id]
        for row in corpus_pipeline.run(spark, corpus).select("doc_id").collect()
    ]
    assert 0.75 * len(texts) < len(set(kept_texts)) == len(kept_texts)
