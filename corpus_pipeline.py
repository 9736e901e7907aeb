"""Five-stage pipeline that converts raw documents to training tokens using ``marketloom.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All stages except the last
preserve the input columns, and all accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from marketloom.llm.bpe import encode_documents
from marketloom.llm.corpus import read_table
from marketloom.llm.decontamination import drop_contaminated
from marketloom.llm.jaccard_join import drop_near_duplicates
from marketloom.llm.language_id import filter_known_languages, train_filters
from marketloom.llm.line_dedup import drop_repeated_lines
from marketloom.llm.queries import BOILERPLATE_DOCUMENTS, TOKENIZER_FILE
from marketloom.llm.scratch import materialize, temporary_tables
from marketloom.llm.vocabulary import load_vocabulary


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the labelled languages. Drop texts that are null, empty or have no letters.

    Unlabelled rows can pass the filter, but the result is empty if no row has a label.
    """
    return filter_known_languages(docs, train_filters(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents, drop documents left empty, and recompute ``n_chars``.

    The first occurrence of each line is kept, so a text duplicated ten times is not removed entirely.
    """
    stripped = drop_repeated_lines(docs, BOILERPLATE_DOCUMENTS, keep_first=True)
    return stripped.withColumn("n_chars", length("text").cast("bigint"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each group of exact and near duplicates. Texts with no words are never duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids``, ``n_tokens`` and decoded text hash. Null text has no tokens."""
    return encode_documents(
        docs, load_vocabulary(TOKENIZER_FILE), with_decoded=True
    ).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
