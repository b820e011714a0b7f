"""Byte-level and document-level language identification with a bidirectional GRU."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    asc,
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from farebox.functions.draws import DEFAULT_SEED
from farebox.llm import gru
from farebox.llm.arrays import byte_view, lengths_to_offsets, concat_ranges
from farebox.llm.columns import make_text_udf, uniform, with_struct_fields
from farebox.llm.gru import PAD, BiGRU
from farebox.operators.ordering import get_top_rows_per_group
from farebox.session import create_small_df

UNDETERMINED = "und"
MAX_LANGUAGES = 250

# Texts are split into windows of _WINDOW bytes, which the network processes in parallel.
_WINDOW, _GUESS_BYTES = 2048, 192
# Maximum mismatch in a hidden unit's state (range -1 to 1) at the boundary between adjacent windows.
STATE_TOLERANCE = 0.01

_SLICE_BYTES = 8 << 20
_WINDOWS_AT_ONCE, _SCORES_AT_ONCE = 512, 1 << 25
_BATCH_SIZE = 64


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: BiGRU | None

    usual_scores: list[float]
    """Mean probability of each language on its own training bytes. Decreases as the number of languages grows."""

    def label(self, texts: pa.Array, with_spans: bool) -> list[tuple]:
        """Return ``(language, score, typicality, spans)`` for each text by mean-pooling its per-byte probabilities."""
        data, offsets = byte_view(texts)
        lengths = np.diff(offsets)
        bounds = lengths_to_offsets(-(-lengths // _WINDOW))
        windows = np.full((bounds[-1], _WINDOW), PAD, np.int16)
        remaining_bytes = np.repeat(lengths, np.diff(bounds)) - _WINDOW * concat_ranges(
            0, np.diff(bounds)
        )
        windows[np.arange(_WINDOW) < remaining_bytes[:, None]] = data
        sums, labels = self._read(
            windows, np.setdiff1d(np.arange(len(windows)), bounds), with_spans
        )

        results = []
        for start, end, length in zip(bounds, bounds[1:], lengths):
            pooled = sums[start:end].sum(0) / max(length, 1)
            best = pooled.argmax()
            spans = (
                self._runs(labels[start:end].ravel()[:length]) if with_spans else None
            )
            score = min(pooled[best], 1.0)
            results.append(
                (self.languages[best], score, score / self.usual_scores[best], spans)
            )
        return results

    def _read(
        self, windows: np.ndarray, cont_idx: np.ndarray, with_labels: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-window probability sums and per-byte labels, propagating hidden states across each whole text.

        ``cont_idx`` indexes the continuation windows, i.e. all but the first of each text. A window's initial state
        in each direction is first estimated from the adjacent window's nearest bytes. The window is then recomputed
        until that state matches the adjacent window's final state to within ``STATE_TOLERANCE``.
        """
        sums = np.zeros((len(windows), len(self.languages)))
        labels = np.zeros(windows.shape, np.uint8)
        initial, final, incoming = (
            self.network.no_entries(len(windows)) for _ in range(3)
        )
        batch_size = min(
            _WINDOWS_AT_ONCE, _SCORES_AT_ONCE // (_WINDOW * len(self.languages))
        )
        lengths = np.count_nonzero(windows != PAD, axis=1)

        def iter_batches(
            indices: np.ndarray,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            """Batch windows of similar length together to minimize padding."""
            indices = indices[np.argsort(-lengths[indices], kind="stable")]
            for start in range(0, len(indices), batch_size):
                batch_idx = indices[start : start + batch_size]
                yield batch_idx, np.ascontiguousarray(
                    windows[batch_idx, : lengths[batch_idx[0]]].T
                )

        for batch_idx, batch in iter_batches(np.union1d(cont_idx, cont_idx - 1)):
            final[:, batch_idx] = self.network.guess_exits(batch, _GUESS_BYTES)
        initial.fill(np.inf)
        while True:
            incoming[0, cont_idx], incoming[1, cont_idx - 1] = (
                final[0, cont_idx - 1],
                final[1, cont_idx],
            )
            stale = np.flatnonzero(
                (np.abs(incoming - initial) > STATE_TOLERANCE).any((0, 2))
            )
            if not len(stale):
                return sums, labels
            initial[:, stale] = incoming[:, stale]
            for batch_idx, batch in iter_batches(stale):
                probabilities, final[:, batch_idx] = self.network.read(
                    batch, initial[:, batch_idx]
                )
                sums[batch_idx] = probabilities.sum(1).T
                if with_labels:
                    labels[batch_idx, : len(batch)] = probabilities.argmax(0).T

    def _runs(self, labels: np.ndarray) -> list[tuple[str, int, int]]:
        bounds = np.flatnonzero(
            np.diff(labels.astype(int), prepend=-1, append=-1)
        ).tolist()
        return [
            (self.languages[labels[start]], start, end)
            for start, end in zip(bounds, bounds[1:])
        ]


def train_language_model(
    documents: DataFrame,
    texts_per_language: int = 1000,
    hidden_size: int | None = None,
    steps: int | None = None,
    unroll_bytes: int = 128,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with a null language or no letters.

    Up to ``texts_per_language`` distinct texts per language are sampled by hash. Training runs for ``steps``
    batches of ``unroll_bytes``-long segments taken at random offsets in those texts, and only the segments are
    collected to the driver. ``hidden_size`` is the hidden state size per direction. By default, it and ``steps``
    scale with the number of languages. Training is deterministic for the same input rows.
    """
    labelled = documents.where(col("lang").isNotNull() & _has_letter()).select(
        "lang", col("text").cast("binary")
    )
    sizes = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct(xxhash64("text")))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"A model can tell up to {MAX_LANGUAGES} languages apart.")
    if not sizes:
        return LanguageModel([], None, [])
    hidden_size = hidden_size or max(12, round(4 * math.log2(len(sizes))))
    steps = steps or max(250, 6 * len(sizes))

    # Pre-filter to twice the target sampling fraction so the shuffle size doesn't grow with the corpus.
    n_segments = steps * _BATCH_SIZE / len(sizes)
    rates = [
        (
            lang,
            2 * texts_per_language / n,
            math.ceil(n_segments / min(n, texts_per_language)),
        )
        for lang, n in sizes
    ]
    rates = broadcast(
        create_small_df(
            documents.sparkSession, rates, "lang string, share double, per_text int"
        )
    )
    sampled = (
        labelled.join(rates, "lang")
        .withColumn("draw", uniform(lit(seed), col("text")))
        .where("draw < share")
    )

    def sample_segment(index: Column) -> Column:
        start = pmod(
            xxhash64("draw", index),
            greatest(F.length("text") - unroll_bytes, lit(0)) + 1,
        )
        return substring("text", start.cast("int") + 1, unroll_bytes)

    segments = sampled.select(
        "lang",
        "draw",
        transform(sequence(lit(1), "per_text"), sample_segment).alias("stretches"),
    )
    examples = defaultdict(list)
    for row in sorted(
        get_top_rows_per_group(
            segments.distinct(), ["lang"], [asc("draw")], texts_per_language
        ).collect()
    ):
        examples[row.lang] += map(bytes, row.stretches)

    network = gru.train(
        list(examples.values()), hidden_size, unroll_bytes, steps, _BATCH_SIZE, seed
    )
    baselines = [
        _mean_probability(network, label, b"".join(texts))
        for label, texts in enumerate(examples.values())
    ]
    return LanguageModel(list(examples), network, baselines)


def _mean_probability(network: BiGRU, label: int, text: bytes) -> float:
    symbols = np.pad(
        np.frombuffer(text, np.uint8).astype(np.int16),
        (0, -len(text) % _WINDOW),
        constant_values=PAD,
    )
    return float(
        network.probabilities(symbols.reshape(-1, _WINDOW).T)[label].sum(dtype=float)
    ) / len(text)


def identify_languages(
    documents: DataFrame, model: LanguageModel, with_spans: bool = False
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, averaged over all bytes of ``text`` (the only column read).

    ``typicality`` is the score divided by the language's mean training score. It is about 1 for monolingual text,
    regardless of how many languages the model supports. ``with_spans`` also adds ``lang_spans``, the contiguous
    byte ranges that share a label.

    Null texts and texts with no letters get ``und``, zero scores and no spans, as do all texts if the model had no
    training data. Ties resolve to the first language in code point order. Rows are labelled independently with no
    shuffle, so duplicates are preserved and empty input gives empty output.
    """
    spans_type = "array<struct<lang:string,start:int,end:int>>"
    prediction = struct(lit(UNDETERMINED), lit(0.0), lit(0.0), array().cast(spans_type))
    schema = f"struct<lang_pred:string,score:double,typicality:double,lang_spans:{spans_type}>"
    if model.languages:
        label_udf = make_text_udf(
            lambda texts: model.label(texts, with_spans), schema, _SLICE_BYTES
        )
        prediction = when(_has_letter(), label_udf("text")).otherwise(
            prediction.cast(schema)
        )
    output_cols = ["lang_pred", "score", "typicality", *["lang_spans"] * with_spans]
    return with_struct_fields(documents, prediction.cast(schema), output_cols)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
