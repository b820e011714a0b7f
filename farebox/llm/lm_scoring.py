"""Score texts with a subword unigram language model, marginalizing over all segmentations.

A text is tokenized into words (with A-Z lowercased) followed by one end-of-text token. Pieces never cross word
boundaries, so a text's probability is the product of its words' marginal probabilities and the end token's
probability. The pieces come from an existing vocabulary, whose scores initialize the weights.
Expectation-maximization (EM) then fits the weights to the training words.

Texts are also scored with a baseline word unigram model that uses add-one smoothing.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
)
from sentencepiece import SentencePieceProcessor

from farebox.llm.arrays import split_lowercase_words, lengths_to_offsets, slice_by_bytes
from farebox.llm.columns import make_text_udf, unique_column_name
from farebox.llm.lattice import Lattice
from farebox.session import write_and_reread

# Size limit in bytes for the frequent-word counts sent to every task. Counts for the remaining words are joined.
HEAD_BYTES = 64 << 20
# Strength of the vocabulary prior, as a total pseudo-count of training pieces.
PRIOR_PIECES = 1000

_ENTRY_BYTES = 20
_COUNT_SLICE_BYTES = 16 << 20
_SCORE_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class SubwordModel:
    word_counts: DataFrame
    n_words: int
    n_distinct_words: int
    n_texts: int
    lattice: Lattice
    log_probs: np.ndarray
    end_log_prob: float

    @property
    def n_tokens(self) -> int:
        return self.n_words + self.n_texts


def read_vocabulary(path: str) -> Lattice:
    """Load the pieces of a local SentencePiece model that can occur in lowercased text, weighted by score.

    Unigram model scores are log probabilities. BPE model scores are only ranks, so they are converted to weights
    using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    scores = {
        model.id_to_piece(i).replace("▁", " ").encode(): model.get_score(i)
        for i in range(model.get_piece_size())
        if not (
            model.is_control(i)
            or model.is_unknown(i)
            or model.is_byte(i)
            or model.is_unused(i)
        )
    }
    scores = {
        piece: score
        for piece, score in scores.items()
        if not re.search(b"[A-Z]", piece)
    }
    if all(score.is_integer() for score in scores.values()):
        return Lattice(
            {
                piece: 1 / rank
                for rank, piece in enumerate(
                    sorted(scores, key=scores.get, reverse=True), 1
                )
            }
        )
    return Lattice({piece: math.exp(score) for piece, score in scores.items()})


def train_subword_model(
    documents: DataFrame, lattice: Lattice, n_iterations: int = 2
) -> SubwordModel:
    """Count the words in ``text`` and fit piece weights with ``n_iterations`` EM passes over the distinct words.

    Null texts are treated as empty, and duplicate rows are each counted. With zero iterations or empty input, the
    vocabulary's initial weights are kept.
    """
    counts = documents.select("text").mapInArrow(
        _count_words, "word string, times long"
    )
    counts = write_and_reread(
        counts.groupBy("word").agg(F.sum("times").alias("times")), "lm_words"
    )
    n_words, n_distinct = counts.agg(
        coalesce(F.sum("times"), lit(0)), count("*")
    ).first()
    n_texts = documents.count()

    piece_counts = lattice.prior * n_words
    for _ in range(n_iterations):
        piece_counts = _expected_counts(
            counts, lattice, _log_probs(lattice, piece_counts, n_texts)[:-1]
        )
    log_probs = _log_probs(lattice, piece_counts, n_texts)
    return SubwordModel(
        counts,
        n_words,
        n_distinct,
        n_texts,
        lattice,
        log_probs[:-1],
        float(log_probs[-1]),
    )


def score_texts(
    documents: DataFrame, model: SubwordModel, head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``, computed over the full text.

    ``score`` is the text's log10 probability under the model. ``base_score`` sums log10((c + 1) / (N + V + 1)) over
    its tokens, where c is the token's training count, N the total token count and V the vocabulary size.
    ``n_known`` counts tokens with c > 0. A null text contains only the end token. Duplicate rows are preserved and
    scored independently.

    Frequent words are looked up map-side to avoid join skew. A word is frequent if its relative frequency is at
    least the fraction of ``head_bytes`` its entry occupies, so the lookup table never exceeds ``head_bytes``.
    """
    entry_bytes = octet_length("word") + _ENTRY_BYTES
    head = model.word_counts.where(
        col("times") >= entry_bytes * (model.n_words / max(head_bytes, 1))
    ).toArrow()
    head_words = head["word"].combine_chunks()
    scorer = _Scorer(
        model.lattice,
        model.log_probs,
        head_words,
        head["times"].to_numpy(),
        model.lattice.log_marginals(head_words, model.log_probs),
    )
    schema = "n_words long, n_known long, log_counts double, log_prob double, rare array<string>"
    stats_col = unique_column_name(documents, "part")
    row_id_col = unique_column_name(documents, "row")
    scored = documents.withColumn(
        stats_col, make_text_udf(scorer.score, schema, _SCORE_SLICE_BYTES)("text")
    ).drop("text")
    scored = write_and_reread(
        scored.withColumn(row_id_col, monotonically_increasing_id()), "lm_parts"
    )

    rare_col = unique_column_name(documents, "rare")
    rare_agg = struct(
        count("*").alias("n_known"), F.sum(log10(col("times") + 1)).alias("log_counts")
    )
    rare_df = scored.select(row_id_col, explode(col(stats_col)["rare"]).alias("word"))
    rare_df = (
        rare_df.join(model.word_counts.hint("merge"), "word")
        .groupBy(row_id_col)
        .agg(rare_agg.alias(rare_col))
    )

    def sum_field(field: str) -> Column:
        return col(stats_col)[field] + coalesce(col(rare_col)[field], lit(0))

    end_token_known = int(model.n_texts > 0)
    n_tokens = col(stats_col)["n_words"] + 1
    log_denominator = math.log10(
        model.n_tokens + model.n_distinct_words + end_token_known + 1
    )
    scores = {
        "n_tokens": n_tokens,
        "n_known": sum_field("n_known") + end_token_known,
        "base_score": sum_field("log_counts")
        + math.log10(model.n_texts + 1)
        - n_tokens * log_denominator,
        "score": (col(stats_col)["log_prob"] + model.end_log_prob) / math.log(10),
    }
    scored = scored.withColumn(stats_col, col(stats_col).dropFields("rare"))
    return (
        scored.join(rare_df, row_id_col, "left")
        .withColumns(scores)
        .drop(stats_col, row_id_col, rare_col)
    )


@dataclass(frozen=True)
class _Scorer:
    lattice: Lattice
    log_probs: np.ndarray
    head_words: pa.Array
    head_times: np.ndarray
    head_marginals: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's frequent-word aggregates, lattice log probability over all words, and rare words."""
        words, text_idx = split_lowercase_words(texts)
        head_idx = (
            pc.index_in(words.dictionary, value_set=self.head_words)
            .fill_null(-1)
            .to_numpy()
        )
        is_frequent = head_idx >= 0
        word_ids = words.indices.to_numpy()
        log_counts = np.zeros(len(head_idx))
        marginals = np.zeros(len(head_idx))
        log_counts[is_frequent] = np.log10(self.head_times[head_idx[is_frequent]] + 1)
        marginals[is_frequent] = self.head_marginals[head_idx[is_frequent]]
        marginals[~is_frequent] = self.lattice.log_marginals(
            words.dictionary.filter(~is_frequent), self.log_probs
        )

        is_rare = ~is_frequent[word_ids]
        n_words = np.bincount(text_idx, minlength=len(texts))
        n_rare = np.bincount(text_idx[is_rare], minlength=len(texts))
        fields = {
            "n_words": n_words,
            "n_known": n_words - n_rare,
            "log_counts": np.bincount(
                text_idx, log_counts[word_ids], len(texts)
            ).astype(float),
            "log_prob": np.bincount(text_idx, marginals[word_ids], len(texts)).astype(
                float
            ),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare), words.dictionary.take(word_ids[is_rare])
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slice_by_bytes(batch["text"], _COUNT_SLICE_BYTES):
            words, _ = split_lowercase_words(texts)
            counts = np.bincount(
                words.indices.to_numpy(), minlength=len(words.dictionary)
            )
            yield pa.record_batch({"word": words.dictionary, "times": counts})


def _log_probs(lattice: Lattice, used: np.ndarray, n_texts: int) -> np.ndarray:
    """Convert the piece counts in ``used`` to smoothed log probabilities, with the end token appended last."""
    counts = np.append(used + PRIOR_PIECES * lattice.prior, n_texts + 1)
    return np.log(counts / counts.sum())


def _expected_counts(
    word_counts: DataFrame, lattice: Lattice, log_probs: np.ndarray
) -> np.ndarray:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probs))
        for batch in batches:
            piece_counts += lattice.expected_counts(
                batch["word"], batch["times"].to_numpy(), log_probs
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "used": piece_counts[piece_counts > 0],
            }
        )

    sums = (
        word_counts.mapInArrow(aggregate_partition, "piece long, used double")
        .groupBy("piece")
        .sum("used")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), len(log_probs))
