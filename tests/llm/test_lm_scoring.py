import math
import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from farebox.llm import lm_scoring
from farebox.llm.lattice import Lattice
from farebox.llm.lm_scoring import read_vocabulary, score_texts, train_subword_model
from farebox.sources.dataset import read
from tests.llm.support import (
    collect_by_id,
    split_lowercase_words,
    make_documents_df,
    generate_text,
    table,
    tokenizer_path,
)
from tests.support import assert_same_rows, data_dir

SMALL_LATTICE = Lattice(
    {
        b"a": 5,
        b"b": 4,
        b"ab": 3,
        b" a": 2,
        b" ab": 2,
        b"bab": 1,
        b"aaaa": 1,
        "é".encode(): 1,
        b"a b": 9,
    }
)


def enumerate_segmentations(remaining: bytes):
    if not remaining:
        yield []
    for piece_id, piece in enumerate(SMALL_LATTICE.pieces):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *tail]
                for tail in enumerate_segmentations(remaining[len(piece) :])
            )


def marginal_probability(word: str, probabilities) -> float:
    return sum(
        probabilities[path].prod()
        for path in enumerate_segmentations(f" {word}".encode())
    )


def test_forward_backward_matches_brute_force_enumeration():
    words = [*generate_text(random.Random(1), 40, "aaabbéz").split(), "a"]
    word_counts = np.arange(len(words)) + 1
    log_probs = np.log(SMALL_LATTICE.prior)
    marginals = [marginal_probability(word, SMALL_LATTICE.prior) for word in words]
    assert np.allclose(
        SMALL_LATTICE.log_marginals(pa.array(words), log_probs), np.log(marginals)
    )

    expected = np.zeros(len(SMALL_LATTICE.pieces))
    for word, count, marginal in zip(words, word_counts, marginals):
        for path in enumerate_segmentations(f" {word}".encode()):
            np.add.at(
                expected, path, count * SMALL_LATTICE.prior[path].prod() / marginal
            )
    assert np.allclose(
        SMALL_LATTICE.expected_counts(pa.array(words), word_counts, log_probs), expected
    )


def test_very_long_word_does_not_underflow():
    (score,) = SMALL_LATTICE.log_marginals(
        pa.array(["z" * 30_000]), np.log(SMALL_LATTICE.prior)
    )
    assert score == pytest.approx(30_001 * math.log(SMALL_LATTICE.prior[ord("z")]))


@pytest.mark.parametrize(
    ("scores", "ratio"), [([-0.5, -2.5, -1.0], math.exp(2)), ([-7.0, -90.0, -8.0], 2)]
)
def test_reads_vocabulary_scores_as_log_probabilities_or_ranks(
    monkeypatch, scores, ratio
):
    # Synthetic vocabulary; the last piece cannot occur in lowercased text.
    pieces = ["▁ab", "cd", "Ef"]
    processor = Mock(
        get_piece_size=lambda: 3,
        id_to_piece=pieces.__getitem__,
        get_score=scores.__getitem__,
    )
    processor.is_control = processor.is_unknown = processor.is_byte = (
        processor.is_unused
    ) = lambda _: False
    monkeypatch.setattr(
        lm_scoring, "SentencePieceProcessor", lambda model_file: processor
    )
    vocabulary = read_vocabulary("unused")
    assert vocabulary.pieces[256:] == [b" ab", b"cd"]
    assert vocabulary.prior[256] / vocabulary.prior[257] == pytest.approx(ratio)


@pytest.mark.parametrize("head_bytes", [0, 1_000, 1 << 26])
def test_scores_match_brute_force_regardless_of_count_lookup_strategy(
    spark, head_bytes
):
    rng = random.Random(2)
    training_texts = [None, "", *(generate_text(rng, 30, "aB") for _ in range(10))]
    texts = [*training_texts, " \n", "É é\tzz ab", "ab " * 50_000]
    model = train_subword_model(make_documents_df(spark, training_texts), SMALL_LATTICE)
    scored = collect_by_id(
        score_texts(make_documents_df(spark, texts), model, head_bytes)
    )

    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    assert np.exp(model.log_probs).sum() + math.exp(
        model.end_log_prob
    ) == pytest.approx(1)
    for n, text in enumerate(texts):
        words = Counter(split_lowercase_words(text))
        tokens = words + Counter([None])
        base_score = sum(
            k * math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1))
            for t, k in tokens.items()
        )
        score = sum(
            k * math.log10(marginal_probability(word, np.exp(model.log_probs)))
            for word, k in words.items()
        )
        n_known = sum(k for token, k in tokens.items() if counts[token])
        assert scored[n][3:] == pytest.approx(
            (
                tokens.total(),
                n_known,
                base_score,
                score + model.end_log_prob / math.log(10),
            )
        )


def test_training_improves_held_out_likelihood(spark):
    documents_df = read(spark, data_dir("sf0.001"), "documents")
    vocabulary = read_vocabulary(tokenizer_path("piece_bpe_32k.model"))

    def held_out_log_likelihood(n_iterations):
        model = train_subword_model(
            documents_df.where("doc_id % 4 > 0"), vocabulary, n_iterations
        )
        return (
            score_texts(documents_df.where("doc_id % 4 = 0"), model)
            .groupBy()
            .sum("score")
            .first()[0]
        )

    assert 0.8 * held_out_log_likelihood(0) < held_out_log_likelihood(2) < 0


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    df = table(
        spark,
        [(None, "ab", "old", 1, 2)] * 2,
        "doc_id long, text string, score string, word int, _row int",
    )
    scored_df = score_texts(df, train_subword_model(df, SMALL_LATTICE))
    assert_same_rows(
        scored_df.select("word", "_row", "n_known", "base_score"),
        [(1, 2, 2, 2 * math.log10(3 / 7))] * 2,
    )
    untrained_model = train_subword_model(df.limit(0), SMALL_LATTICE)
    assert_same_rows(
        score_texts(df, untrained_model).select("n_tokens", "n_known", "base_score"),
        [(2, 0, 0.0)] * 2,
    )
    assert score_texts(df.limit(0), untrained_model).collect() == []
