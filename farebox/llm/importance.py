"""Sample documents that resemble a target corpus, using importance resampling on hashed n-grams.

Both corpora are modelled as bags of hashed word n-grams, and a document's weight is the mean log probability ratio
of its features (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). Taking the top
weights after adding Gumbel noise gives a weighted sample without replacement. Logarithms are stored as fixed-point
integers (thousandths), so results do not depend on summation order.

Texts are processed in batches: they are concatenated with a sentinel and tokenized in one regex pass, and a binary
search over the text offsets identifies the n-grams that would cross a document boundary.
"""

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    struct,
    when,
)

from farebox.llm.arrays import lengths_to_offsets, slice_by_bytes
from farebox.llm.columns import seeded_hashes, make_text_udf, with_struct_fields
from farebox.operators.ordering import with_row_position
from farebox.session import write_and_reread

LOG_WEIGHT_SCALE = 1000
# Capped because per-bucket counts are collected to the driver and per-bucket log ratios are sent to every task.
MAX_BUCKETS = 1 << 22

# After A-Z is lowercased, every non-alphanumeric ASCII character is a word separator.
_SEPARATOR_PATTERN = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SENTINEL = b"\x00"
_SLICE_BYTES = 1 << 20
# Tokenization chunk size. Only a very long text spans more than one chunk.
_STRETCH_BYTES = 2 * _SLICE_BYTES


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-grams of 1 to ``order`` words, hashed into buckets with CRC-32."""

    order: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if self.order < 1 or not 0 < self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Features need an order of at least 1, and 1 to {MAX_BUCKETS} buckets."
            )

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and bucket of every n-gram, chunk by chunk and then by increasing n-gram length."""
        words, text_indices = [], np.zeros(0, np.int64)
        for chunk_words, chunk_text_indices in _words(texts):
            # Each n-gram is counted in the chunk where it ends.
            n_overlap = min(len(words), self.order - 1)
            words = words[len(words) - n_overlap :] + chunk_words
            text_indices = np.concatenate(
                [text_indices[len(text_indices) - n_overlap :], chunk_text_indices]
            )
            checksums = list(map(zlib.crc32, words))
            for offset in range(self.order):
                if offset:
                    prefix_checksums = map(
                        zlib.crc32, [b" "] * len(checksums), checksums
                    )
                    checksums = list(map(zlib.crc32, words[offset:], prefix_checksums))
                is_valid = text_indices[: len(checksums)] == text_indices[offset:]
                is_valid[: max(n_overlap - offset, 0)] = False
                yield text_indices[offset:][is_valid], np.array(checksums, np.int64)[
                    is_valid
                ] % self.buckets

    def counts(self, corpus_df: DataFrame) -> list[int]:
        """Count the corpus's features per bucket. Each task pre-aggregates and emits at most one row per bucket."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.buckets, np.int64)
            for texts in (
                text_slice
                for batch in batches
                for text_slice in slice_by_bytes(batch[0], _SLICE_BYTES)
            ):
                for _, buckets in self.of(texts):
                    totals += np.bincount(buckets, minlength=self.buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(totals), "features": totals[totals > 0]}
            )

        partial_counts_df = corpus_df.select("text").mapInArrow(
            count_partition, "bucket long, features long"
        )
        counts_by_bucket = dict(
            partial_counts_df.groupBy("bucket").sum("features").collect()
        )
        return [counts_by_bucket.get(bucket, 0) for bucket in range(self.buckets)]


@dataclass(frozen=True)
class ImportanceModel:
    features: HashedNgrams

    gains: np.ndarray
    """Per-bucket log ratio of target probability to raw corpus probability, in thousandths."""


def fit_importance(
    raw_df: DataFrame, target_df: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit log ratios on the full ``text`` columns of two corpora. Add-one smoothing allows either to be empty."""
    raw_counts = features.counts(raw_df)
    target_counts = features.counts(target_df)
    raw_total, target_total = (
        float(sum(counts) + features.buckets) for counts in (raw_counts, target_counts)
    )
    ratios = (
        (n_target + 1) * raw_total / ((n_raw + 1) * target_total)
        for n_raw, n_target in zip(raw_counts, target_counts)
    )
    return ImportanceModel(
        features,
        np.array([math.floor(LOG_WEIGHT_SCALE * math.log(ratio)) for ratio in ratios]),
    )


def add_importance_weights(
    documents_df: DataFrame, model: ImportanceModel
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the mean log ratio of the features of ``text``, rounded down.

    All three are 0 for a null or empty text, or one without words. Texts are never truncated, and only about 2 MB
    of text is tokenized in memory at a time. Rows are processed independently, so duplicates are preserved, empty
    input gives empty output, and there is no shuffle.
    """

    def compute_weights(texts: pa.Array) -> pa.Array:
        counts = []
        log_ratio_sums = np.zeros(len(texts), np.int64)
        for text_indices, buckets in model.features.of(texts):
            counts.append(np.bincount(text_indices, minlength=len(texts)))
            log_ratio_sums += np.bincount(
                text_indices, model.gains[buckets], len(texts)
            ).astype(np.int64)
        n_words = sum(counts[:: model.features.order])
        n_features = sum(counts)
        return pa.StructArray.from_arrays(
            [n_words, n_features, log_ratio_sums // np.maximum(n_features, 1)],
            field_names,
        )

    field_names = ["n_words", "n_features", "weight"]
    weights_udf = make_text_udf(
        compute_weights, ", ".join(f"{name} long" for name in field_names), _SLICE_BYTES
    )
    return with_struct_fields(documents_df, weights_udf("text"), field_names)


def resample(
    weighted_df: DataFrame, percent: int, min_words: int = 20, seed: int = 7
) -> DataFrame:
    """Add ``score`` and ``rank`` columns. The rank is 1-based for sampled documents and null for the rest.

    The score is ``weight`` plus Gumbel noise derived from ``seed`` and ``doc_id``. Among documents with at least
    ``min_words`` words, the top ``percent`` by score are sampled, with the count rounded down. Ties are broken by
    ascending id, nulls last, and duplicate rows get consecutive ranks. Empty input gives empty output.

    The rows are materialized once with all their columns, so drop the text if you don't need it. A histogram of
    scores determines the cutoff, and only rows at or above it are sorted.
    """
    if not 0 <= percent <= 100:
        raise ValueError(
            f"The share to draw must be from 0 to 100 percent, got {percent}."
        )
    scored_df = weighted_df.withColumn("score", col("weight") + _gumbel_noise(seed))
    # Materialize a unique id as a tiebreaker, so the sort can spread duplicates of one row across tasks.
    materialized_df = write_and_reread(
        scored_df.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("copy")
        ),
        "importance",
    )
    is_eligible = col("row.n_words") >= min_words
    score = col("row.score")

    # Safe to collect: a score is the sum of two bounded logarithms in thousandths, so only about 100,000 values occur.
    histogram = sorted(
        materialized_df.where(is_eligible).groupBy(score).count().collect(),
        reverse=True,
    )
    cumulative_counts = lengths_to_offsets([count for _, count in histogram])
    sample_size = percent * int(cumulative_counts[-1]) // 100
    is_candidate = (
        is_eligible
        & (score >= histogram[np.searchsorted(cumulative_counts, sample_size) - 1][0])
        if sample_size
        else lit(False)
    )

    sort_order = [score.desc(), asc_nulls_last("row.doc_id"), asc("copy")]
    ranked_df = with_row_position(
        materialized_df.where(is_candidate), sort_order
    ).unionByName(materialized_df.where(~is_candidate), allowMissingColumns=True)
    rank = when(col("position") <= sample_size, col("position"))
    return ranked_df.select(col("row").withField("rank", rank).alias("row")).select(
        "row.*"
    )


def _words(texts: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Yield words and their text indices in chunks split at word boundaries. Always yields at least one chunk."""
    contents = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    joined = _SENTINEL.join(contents).lower()
    text_starts = lengths_to_offsets(_piece_lengths(contents) + len(_SENTINEL))
    start = 0
    while start <= len(joined):
        boundary = _SEPARATOR_PATTERN.search(joined, start + _STRETCH_BYTES)
        end = boundary.start() if boundary else len(joined)
        tokens = _SEPARATOR_PATTERN.split(joined[start:end])
        lengths = _piece_lengths(tokens)
        word_starts = start + lengths_to_offsets(lengths + 1)[:-1][lengths > 0]
        yield list(filter(None, tokens)), np.searchsorted(
            text_starts, word_starts, "right"
        ) - 1
        start = end + 1


def _gumbel_noise(seed: int) -> Column:
    (doc_hash,) = seeded_hashes(seed, "doc_id", 1)
    return floor(-LOG_WEIGHT_SCALE * ln(-ln((doc_hash + 0.5) / 2.0**32)))


def _piece_lengths(pieces: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, pieces), np.int64, len(pieces))
