"""Language identification with a single bit-sliced Bloom filter for all languages.

Each language has a Bloom filter of its characteristic byte n-grams. The filters use the same size
and hash functions and are interleaved, so each slot is a bitmask with one bit per language. ANDing
an n-gram's slots tests membership in all languages at once. The predicted language is the one with
the highest n-gram hit rate, after correcting for its filter's false positive rate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario import schemas
from erario.llm import arrays, batches
from erario.llm.text import LOW_BYTE_MASKS, SPACE, TextBuffer, between
from erario.sources.datasets import create_local_df
from erario.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512
N_PROBES = 3
SLOT_BITS = 20
NGRAM_COUNTS_SCHEMA = "lang string, gram long, n long"
LANGUAGES_SCHEMA = schemas.layout(
    lang=schemas.TEXT, total=schemas.LONG, bit=schemas.INT
)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters of 128 KiB each. ``masks[slot]`` holds one bit per language."""

    languages: list[str]
    gram_bytes: int
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def containing(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a bitmask of matching languages per n-gram. False positives are possible."""
        result, *other_masks = (
            self.masks.take(slots, axis=0) for slots in _hash_to_slots(ngrams)
        )
        for mask in other_masks:
            result &= mask
        return result

    def shares(self, strings: pa.Array) -> np.ndarray:
        """Return the n-gram hit rate per text and language, corrected for false positives."""
        ngrams, sizes = _extract_ngrams(strings, self.gram_bytes)
        hits = arrays.bit_counts(self.containing(ngrams), sizes)[
            :, : len(self.languages)
        ]
        hit_rates = hits / np.maximum(sizes, 1)[:, None]
        fp_rates = self.false_positive_rates
        return (hit_rates - fp_rates) / np.maximum(1 - fp_rates, np.finfo(float).eps)


def fit(
    train_docs: DataFrame,
    gram_bytes: int = 4,
    min_rate: float = 2e-6,
    min_ratio: float = 0.25,
) -> LanguageBloomFilters:
    """Train the Bloom filters on the ``text`` of all rows with a non-null ``lang``.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    ``min_rate``, which bounds the filter's load for any corpus, and at least ``min_ratio`` times
    its relative frequency in any other language, which excludes quoted foreign text. Rows are not
    deduplicated. Labels whose texts contain no letters are skipped.
    """
    if not 1 <= gram_bytes <= 8:
        raise ValueError("an n-gram must have from 1 to 8 bytes")
    counts = materialize(_count_ngrams(train_docs, gram_bytes))
    totals = counts.groupBy("lang").sum("n").orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    language_rows = [(lang, total, bit) for bit, (lang, total) in enumerate(totals)]
    language_lookup = create_local_df(
        train_docs.sparkSession, language_rows, LANGUAGES_SCHEMA
    )
    selected_ngrams = (
        counts.join(F.broadcast(language_lookup), "lang")
        .withColumn("rate", F.col("n") / F.col("total"))
        .filter(F.col("rate") >= min_rate)
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
        .filter(F.col("rate") >= min_ratio * F.col("top_rate"))
        .select("bit", "gram")
    )
    masks = _build_filter_masks(selected_ngrams, len(totals))
    fill_ratios = np.array(
        [(masks[:, bit // 8] >> bit % 8 & 1).mean() for bit in range(len(totals))]
    )
    return LanguageBloomFilters(
        [row.lang for row in totals], gram_bytes, masks, fill_ratios**N_PROBES
    )


def predict(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the corrected n-gram hit rate between 0 and 1.

    Only ``text`` is read. The prediction is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Ties are broken alphabetically.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)

    def identify_languages(strings):
        languages = broadcast_filters.value.languages
        if not languages:
            return [UNDETERMINED] * len(strings), np.zeros(len(strings))
        hit_rates = broadcast_filters.value.shares(strings)
        has_letter = pc.match_substring_regex(strings, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        lang_indices = np.where(has_letter, hit_rates.argmax(axis=1), len(languages))
        scores = hit_rates.max(axis=1).clip(0, 1) * has_letter
        return pa.array([*languages, UNDETERMINED]).take(lang_indices), scores

    schema = "lang_pred string, score double"
    return batches.with_computed(
        docs, [batches.sanitize_text()], identify_languages, schema
    )


def _extract_ngrams(strings: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all byte n-grams that start at or just before a letter, and the count per text.

    Letters are lowercased, and all other ASCII characters are replaced with spaces.
    """
    texts = TextBuffer.of(pc.utf8_lower(strings), before=b" ", after=b" " * n)
    is_letter = between(texts.data, "a", "z") | (texts.data > 127)
    normalized = TextBuffer(
        np.maximum(texts.data * is_letter, np.uint8(SPACE)), texts.offsets
    )
    is_start = is_letter | np.roll(is_letter, -1)
    return (normalized.octets[:-1] & LOW_BYTE_MASKS[n])[is_start], texts.count(is_start)


def _hash_to_slots(ngrams: np.ndarray) -> list[np.ndarray]:
    hashes = arrays.mix64(ngrams).view(np.int64)
    return [
        hashes >> probe * SLOT_BITS & (1 << SLOT_BITS) - 1 for probe in range(N_PROBES)
    ]


def _build_filter_masks(ngrams: DataFrame, n_languages: int) -> np.ndarray:
    """Set each n-gram's bits on the executors, collecting only the filter's final 64-bit words."""
    mask_bytes = -(-n_languages // 8)

    def locate_bits(batch_iter):
        for batch in batch_iter:
            for slots in _hash_to_slots(batch["gram"].to_numpy().view(np.uint64)):
                words, bits = np.divmod(
                    slots * 8 * mask_bytes + batch["bit"].to_numpy(), 64
                )
                yield pa.record_batch({"word": words, "bits": 1 << bits})

    word_bits = batches.map_batches(ngrams, locate_bits, "word long, bits long")
    indices, values = word_bits.groupBy("word").agg(F.bit_or("bits")).toArrow().columns
    words = np.zeros((mask_bytes << SLOT_BITS) // 8, "<i8")
    words[indices.to_numpy()] = values.to_numpy()
    return words.view(np.uint8).reshape(1 << SLOT_BITS, mask_bytes)


def _count_ngrams(train_docs: DataFrame, gram_bytes: int) -> DataFrame:
    arrow_schema = batches.ddl_to_arrow_schema(NGRAM_COUNTS_SCHEMA)

    def count_chunk(strings: pa.Array) -> pa.Table:
        ngrams = _extract_ngrams(strings, gram_bytes)[0].view(np.int64)
        return pa.table(pc.value_counts(ngrams).flatten(), ["gram", "n"])

    def count_partition(batch_iter):
        for batch in batch_iter:
            for lang in batch["lang"].unique():
                strings = batch["text"].filter(pc.equal(batch["lang"], lang))
                counts = pa.concat_tables(
                    count_chunk(*chunk) for chunk in batches.iter_chunks(strings)
                )
                totals = counts.group_by("gram", use_threads=False).aggregate(
                    [("n", "sum")]
                )
                columns = [column.combine_chunks() for column in totals.columns]
                yield batches.to_record_batch(
                    [pa.repeat(lang, len(totals)), *columns], arrow_schema
                )

    inputs = train_docs.select(
        batches.sanitize_text().alias("text"), F.col("lang").cast("string")
    )
    partial_counts = batches.map_batches(
        inputs.filter(F.col("lang").isNotNull()), count_partition, NGRAM_COUNTS_SCHEMA
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
