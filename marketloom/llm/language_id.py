"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are stored slot by
slot, one bit per language, so ANDing an n-gram's three slots gives all languages that contain it. A text is assigned
the language that contains the largest share of its n-grams, after correcting for each filter's false positive
rate. Case, digits and punctuation are ignored.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    inline,
    shiftright,
    struct,
)

from marketloom.llm.corpus import slice_batches, mix_hash64
from marketloom.llm.scratch import temporary_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NUM_PROBES = 3
_PROBE_BITS = 21
_STRIDE = 1 << 16
_MAX_PENDING_COUNTS = 1 << 20
_SPACE, _BREAK = ord(" "), 0
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, in descending order of training data size.

    ``masks[p, s]`` holds slot ``s`` of the filters for languages ``8p`` to ``8p + 7``.
    """

    languages: Sequence[str]
    orders: Sequence[int]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, its n-gram hit rate corrected for false positives.

        Text that is null or has no letters yields ``und`` with score 0, as does all text if no languages were
        learned. Ties go to the language with the most training text.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch([texts], ["text"])], "text")
            return pa.concat_arrays([self._judge(batch["text"]) for batch in batches])

        return arrow_udf(predict_batch, "lang_pred string, score double")(
            text.cast("string")
        )

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        hits, ngram_counts = self._popcounts(texts)
        fp_rates = self.false_positive_rates
        scores = (hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        # The last column is the "und" fallback, selected only when every language is ruled out.
        scores = np.column_stack(
            [
                np.where(ngram_counts[:, None] > 0, scores.clip(0, 1), -1),
                np.zeros(len(texts)),
            ]
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores.max(axis=1))], ["lang_pred", "score"]
        )

    def _popcounts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's Bloom filter hit count per language and its total n-gram count."""
        n_planes, n_slots = self.masks.shape
        hits = np.zeros((len(texts), n_planes, 8))
        ngram_counts = np.zeros(len(texts))
        for hashes, row_indices in _iter_ngram_hashes(texts, self.orders):
            slots = [
                (hashes.view(np.int64) >> (_PROBE_BITS * probe)) & (n_slots - 1)
                for probe in range(_NUM_PROBES)
            ]
            start, stop = row_indices[0], row_indices[-1] + 1
            for plane, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
                mask_counts = np.bincount(
                    (row_indices - start) * 256 + hit_masks,
                    minlength=(stop - start) * 256,
                ).reshape(-1, 256)
                hits[start:stop, plane] += mask_counts @ _BITS_OF_BYTE
            ngram_counts[start:stop] += np.diff(
                np.searchsorted(row_indices, np.arange(start, stop + 1))
            )
        return hits.reshape(len(texts), -1)[:, : len(self.languages)], ngram_counts


def train_filters(
    training_docs: DataFrame,
    orders: Sequence[int] = (2, 4),
    min_share: float = 2e-6,
    min_ratio: float = 0.1,
    slot_bits: int = 20,
) -> LanguageFilters:
    """Train Bloom filters on the ``text`` and ``lang`` of all rows, skipping those where either is null.

    An n-gram is added to a language's filter if its share of that language's n-grams is at least ``min_share``, and
    at least ``min_ratio`` times its highest share in any language. The second rule removes noise from quotations and
    incorrect labels. The filters use ``2 ** slot_bits`` bits per language regardless of corpus size, and the n-gram
    counts behind them are never collected to the driver.
    """
    if not 1 <= slot_bits <= _PROBE_BITS or not 2 <= min(orders) <= 3:
        raise ValueError(
            f"slot_bits must be 1 to {_PROBE_BITS}, and the least order 2 or 3"
        )
    texts = training_docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, orders=orders), "lang string, gram bigint, n bigint"
    )
    with temporary_tables(training_docs.sparkSession) as materialize_temp:
        counts = materialize_temp(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = (
            counts.groupBy("lang")
            .agg(F.sum("n").alias("total"))
            .orderBy(desc("total"), "lang")
        )
        collected_totals = totals.limit(MAX_LANGUAGES + 1).toArrow()
        languages = collected_totals["lang"].to_pylist()
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"lang has more than {MAX_LANGUAGES} values; is it a column of language codes?"
            )
        language_lookup = training_docs.sparkSession.createDataFrame(
            collected_totals.append_column("number", [np.arange(len(languages))])
        )
        shares = counts.join(broadcast(language_lookup), "lang").withColumn(
            "share", col("n") / col("total")
        )
        frequent_ngrams = shares.where(col("share") >= min_share)
        with_max_share = frequent_ngrams.withColumn(
            "greatest", F.max("share").over(Window.partitionBy("gram"))
        )
        selected_ngrams = with_max_share.where(
            col("share") >= min_ratio * col("greatest")
        )
        masks = _build_bit_slices(selected_ngrams, len(languages), 1 << slot_bits)
    fill_ratios = np.array(
        [
            (masks[lang_idx // 8] >> lang_idx % 8 & 1).mean()
            for lang_idx in range(len(languages))
        ]
    )
    return LanguageFilters(languages, tuple(orders), masks, fill_ratios**_NUM_PROBES)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row, using only the text (see ``LanguageFilters.predict``)."""
    return docs.select("doc_id", filters.predict(col("text")).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.4
) -> DataFrame:
    """Keep documents that score at least ``min_score`` in a learned language. Texts without letters are dropped."""
    scored_docs = docs.select(
        struct("*").alias("document"), inline(array(filters.predict(col("text"))))
    )
    return scored_docs.where(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("document.*")


def _build_bit_slices(members: DataFrame, n_languages: int, n_slots: int) -> np.ndarray:
    slots = [
        shiftright("gram", _PROBE_BITS * probe).bitwiseAND(n_slots - 1).cast("int")
        for probe in range(_NUM_PROBES)
    ]
    language_slots = members.select("number", explode(array(*slots)).alias("slot"))
    bits = bit_or(expr("shiftleft(1, int(number % 8))")).cast("smallint").alias("bits")
    slot_masks = (
        language_slots.groupBy(
            shiftright("number", 3).cast("tinyint").alias("plane"), "slot"
        )
        .agg(bits)
        .toArrow()
    )
    masks = np.zeros((-(-n_languages // 8), n_slots), np.uint8)
    masks[slot_masks["plane"].to_numpy(), slot_masks["slot"].to_numpy()] = slot_masks[
        "bits"
    ].to_numpy()
    return masks


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by language and n-gram, aggregated map-side in bounded memory."""

    def aggregate_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return (
            sums.select(["lang", "gram", "n_sum"])
            .rename_columns(["lang", "gram", "n"])
            .to_batches()
        )

    pending_counts = []
    for batch in slice_batches(batches, "text"):
        for lang in batch["lang"].unique():
            for hashes, _ in _iter_ngram_hashes(
                batch["text"].filter(pc.equal(batch["lang"], lang)), orders
            ):
                unique_hashes, counts = np.unique(
                    hashes.view(np.int64), return_counts=True
                )
                pending_counts.append(
                    pa.table(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "gram": unique_hashes,
                            "n": counts,
                        }
                    )
                )
        if sum(map(len, pending_counts)) > _MAX_PENDING_COUNTS:
            yield from aggregate_counts(pending_counts)
            pending_counts = []
    if pending_counts:
        yield from aggregate_counts(pending_counts)


def _iter_ngram_hashes(
    texts: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and row indices of all n-grams in the texts, in chunks of at most ``_STRIDE``."""
    code_points = _normalize_code_points(texts)
    row_numbers = np.cumsum(code_points == _BREAK, dtype=np.int32)
    for order in orders:
        for start in range(1, len(code_points) - order + 1, _STRIDE):
            stop = min(start + _STRIDE, len(code_points) - order + 1)
            hashes = np.full(stop - start, order, np.uint64)
            for offset in range(order):
                hashes *= np.uint64(0x100000001B3)
                hashes += code_points[start + offset : stop + offset]
            start_rows = row_numbers[start - 1 : stop - 1]
            is_within_row = (
                start_rows == row_numbers[start + order - 1 : stop + order - 1]
            )
            if is_within_row.any():
                yield mix_hash64(hashes[is_within_row]), start_rows[is_within_row] - 1


def _normalize_code_points(texts: pa.Array) -> np.ndarray:
    """Convert texts to lowercase code points, with ``_BREAK`` before each text and single spaces around words."""
    padded = [
        f"  {(raw or b'').decode(errors='replace')} "
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    translation_table = np.zeros(unique_code_points[-1] + 1, np.uint32)
    translation_table[unique_code_points] = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE
        for char in map(chr, unique_code_points)
    ]
    normalized = translation_table.take(code_points)
    normalized[np.cumsum([0, *map(len, padded[:-1])])] = _BREAK
    is_space = normalized == _SPACE
    return normalized[np.append(True, ~(is_space[1:] & is_space[:-1]))]
