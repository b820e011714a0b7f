import random

import numpy as np
import pyarrow as pa
import pytest

from farebox.llm import plans
from farebox.llm.gru import PAD, BiGRU
from farebox.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.support import collect_by_id, make_documents_df, generate_text, table
from tests.support import connect_duckdb, data_dir

# Two synthetic languages with the same alphabet, so only character order distinguishes them.
SYLLABLES = {"rising": ["abc", "def", "éa"], "falling": ["cba", "fed", "aé"]}


def generate_syllable_text(rng, language, n_words):
    return generate_text(rng, n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(1)
    rows = [
        (n, generate_syllable_text(rng, language, 30), language)
        for n in range(20)
        for language in SYLLABLES
    ]
    return [*rows, rows[0], (None, None, "mute"), (1, "123", "mute"), (2, "abc", None)]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return train_language_model(table(spark, training_rows), steps=60)


def test_bptt_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiGRU.random(3, 4, rng, np.float64)
    labels = np.array([0, 2, 1])
    batch = rng.integers(4, size=(6, 3))
    batch[4:, 1] = PAD

    def loss():
        return -np.log(
            network.probabilities(batch)[labels, :, np.arange(3)][(batch != PAD).T]
        ).mean()

    for weights, gradient in zip(network.weights, network.gradients(batch, labels)):
        delta = rng.normal(size=weights.shape) * 1e-6
        weights += delta
        loss_plus = loss()
        weights -= 2 * delta
        assert (loss_plus - loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )
        weights += delta


def test_padding_does_not_affect_probabilities():
    network = BiGRU.random(2, 4, np.random.default_rng(0))
    batch = np.arange(5)[:, None]
    padded = np.vstack([batch, np.full((9, 1), PAD)])
    assert np.allclose(
        network.probabilities(padded)[:, :5], network.probabilities(batch)
    )


def softsign(values):
    return values / (1 + abs(values))


def reference_pooled_output(network, text):
    """Run the GRU byte by byte over the full text in both directions and return mean-pooled probabilities."""
    data, logits = list(text.encode()), network.bias
    for direction, step in enumerate((1, -1)):
        state = np.zeros(network.inputs.shape[-1])
        outputs = []
        for byte in data[::step]:
            input_proj = network.inputs[direction, :, byte]
            hidden_proj = state @ network.recurrent[direction]
            update, reset = (1 + softsign(input_proj[:2] + hidden_proj[:2])) / 2
            state = (1 - update) * state + update * softsign(
                input_proj[2] + reset * hidden_proj[2]
            )
            outputs.append(network.outputs[direction] @ state)
        logits = logits + np.array(outputs[::step])
    return (np.exp(logits) / np.exp(logits).sum(1, keepdims=True)).mean(0)


@pytest.mark.parametrize("forgetful", [True, False])
def test_labels_match_reference_forward_pass(model, forgetful):
    rng, network = random.Random(3), model.network
    if not forgetful:
        # These gates retain the hidden state for thousands of bytes, so it must propagate across many windows.
        network = BiGRU.random(2, 4, np.random.default_rng(1))
        network.inputs[:, 0] -= 500
        network.inputs[:, 2] *= 30
    texts = [
        generate_syllable_text(rng, "rising", n)
        + " "
        + generate_syllable_text(rng, "falling", n // 3)
        for n in (1, 30, 110, 800)
    ]
    predictions = LanguageModel(model.languages, network, [0.5, 0.5]).label(
        pa.array(texts), with_spans=False
    )
    for text, (language, score, typicality, _) in zip(texts, predictions):
        pooled = reference_pooled_output(network, text)
        assert (language, score) == (
            model.languages[pooled.argmax()],
            pytest.approx(pooled.max(), abs=2e-3),
        )
        assert typicality == pytest.approx(2 * score)


def test_tie_breaks_to_first_language():
    network = BiGRU.random(2, 4, np.random.default_rng(0))
    network.outputs[:] = 0
    assert LanguageModel(["a", "b"], network, [1, 1]).label(
        pa.array(["text"]), False
    ) == [("a", 0.5, 0.5, None)]


def test_prediction_uses_full_text_and_spans_cover_every_byte(spark, model):
    rng = random.Random(2)
    prefix = generate_syllable_text(rng, "rising", 10_000)
    suffix = " " + generate_syllable_text(rng, "falling", 30_000)
    (row,) = identify_languages(
        make_documents_df(spark, [prefix + suffix]), model, with_spans=True
    ).collect()
    assert (row.lang_pred, row.score) == ("falling", pytest.approx(0.75, abs=0.05))
    offsets = [0, *(span.end for span in row.lang_spans)]
    assert [span.start for span in row.lang_spans] == offsets[:-1] and offsets[
        -1
    ] == len((prefix + suffix).encode())
    boundary = len(prefix.encode())
    mislabelled_bytes = sum(
        span.end - span.start
        for span in row.lang_spans
        if (span.lang == "rising") != (span.start < boundary)
    )
    assert mislabelled_bytes < 0.02 * offsets[-1]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_by_id(
        identify_languages(
            make_documents_df(spark, [None, "", " 12 !😀", "语", "abcdef"]), model
        )
    )
    assert model.languages == ["falling", "rising"]
    assert [predictions[n][4:] for n in range(3)] == [("und", 0.0, 0.0)] * 3
    assert (
        predictions[3].lang_pred in model.languages
        and predictions[4].lang_pred == "rising"
    )


def test_training_is_independent_of_row_order_and_partitioning(
    spark, training_rows, model
):
    retrained_model = train_language_model(
        table(spark, training_rows[::-1], partitions=5), steps=60
    )
    assert all(
        map(np.array_equal, retrained_model.network.weights, model.network.weights)
    )


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, model):
    df = table(
        spark,
        [("abcabc", "falling", "old")] * 2,
        "text string, lang string, score string",
    )
    assert [
        (row.lang, row.lang_pred, row.score > 0.5)
        for row in identify_languages(df, model).collect()
    ] == [("falling", "rising", True)] * 2
    assert identify_languages(df.limit(0), model).collect() == []
    assert (
        identify_languages(df, train_language_model(df.limit(0))).first().lang_pred
        == "und"
    )


def test_plan_accuracy_on_held_out_documents(spark):
    true_labels = dict(
        connect_duckdb(data_dir("sf0.01"))
        .sql("SELECT doc_id, lang FROM documents")
        .fetchall()
    )
    held_out = (
        plans.language_labels(spark, data_dir("sf0.01")).where("held_out").collect()
    )
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.98
    )
