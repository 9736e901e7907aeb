"""Predefined corpus jobs. Each takes ``(spark, folder)``, runs one operator over a full table in that folder,
and returns one row per document or page, with large outputs replaced by SHA-256 digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from marketloom.llm.bpe import encode_documents
from marketloom.llm.corpus import read_table
from marketloom.llm.decontamination import flag_contaminated
from marketloom.llm.jaccard_join import jaccard_components
from marketloom.llm.language_id import identify_languages, train_filters
from marketloom.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from marketloom.llm.quality import assess_quality, build_language_references
from marketloom.llm.scratch import materialize
from marketloom.llm.suffix_dedup import remove_repeated_substrings
from marketloom.llm.vocabulary import load_vocabulary
from marketloom.llm.warc import read_archives, resolve_revisits, write_archives
from marketloom.session import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
BOILERPLATE_DOCUMENTS = 10


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = load_vocabulary(TOKENIZER_FILE, tokenizer_folder)
    return encode_documents(
        read_table(spark, folder, "documents"), vocabulary, with_decoded=True
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distances and ``kept`` flag, using language references built from the corpus."""
    documents = read_table(spark, folder, "documents")
    return assess_quality(documents, build_language_references(documents))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard_components(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every repeated substring of at least 200 bytes and return removal statistics per document."""
    n_removed = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, span: acc + span.stop - span.start
    )
    return remove_repeated_substrings(
        read_table(spark, folder, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and summarize each record."""
    archive_folder = scratch_folder(spark)
    write_archives(read_table(spark, folder, "pages"), archive_folder)
    summary_columns = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    records = materialize(
        read_archives(spark, archive_folder, each_copy=True)
        .withColumns(summary_columns)
        .drop("payload")
    )
    resolved = resolve_revisits(records, list(summary_columns))
    return resolved.select(
        "page_id", *summary_columns, "record_type", "refers_to", "n_segments", "status"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    return flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop every line found in ten or more documents and return removal statistics per document."""
    documents = read_table(spark, folder, "documents")
    deduplicated = apply_bitmaps(
        documents,
        build_keep_bitmaps(documents, BOILERPLATE_DOCUMENTS, keep_first=False),
    )
    return deduplicated.select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using filters trained without the ``held_out`` third of the documents."""
    documents = read_table(spark, folder, "documents")
    predictions = identify_languages(
        documents, train_filters(documents.where(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
