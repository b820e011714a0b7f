import math
import random
import re
import statistics
from collections import Counter
from dataclasses import replace

import pytest

from farebox.llm import plans
from farebox.llm.quality_rules import evaluate_quality, fit_language_profiles
from tests.llm.support import (
    LANGUAGES,
    collect_by_id,
    make_documents_df,
    generate_text,
    table,
    split_words,
    generate_language_text,
)
from tests.support import connect_duckdb, data_dir, get_executed_plan


def distance(counts, shares):
    pairs = [
        (count / sum(counts), share)
        for count, share in zip(counts, shares, strict=True)
    ]
    return math.sqrt(
        sum(p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p) / 2
    )


@pytest.fixture(scope="module")
def references(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_language_text(rng, language, 200), language)
        for n in range(12)
        for language in LANGUAGES
    ]
    junk_rows = [(50, "$$$ ### " * 40, "north")] * 4 + [
        (51, None, None),
        (52, "too few to vouch for others", "rare"),
    ]
    return fit_language_profiles(table(spark, rows + junk_rows), common_words=3)


def test_profiles_contain_common_words_per_language_and_ignore_junk(references):
    assert [(profile.lang, profile.shared) for profile in references] == [
        ("north", True),
        ("rare", False),
        ("south", True),
    ]
    assert (
        references[0].words == ["ka", "lo", "mi"]
        and references[0].class_shares[-1] == 0
    )


def test_keeps_prose_and_rejects_junk(spark, references):
    rng = random.Random(2)
    clean_text = generate_language_text(rng, "south", 300)
    expected_by_text = {
        clean_text: True,
        generate_language_text(rng, "north", 12): True,
        generate_language_text(rng, "north", 100_000): True,
        clean_text.upper(): False,
        clean_text.replace(" ", "%%% "): False,
        generate_text(rng, 300, "0123456789"): False,
        generate_text(rng, 300): False,
        clean_text + " buy it now and save" * 40: False,
        generate_language_text(rng, "north", 9): False,
        "": False,
        None: False,
    }
    results = collect_by_id(
        evaluate_quality(make_documents_df(spark, expected_by_text), references).drop(
            "text"
        )
    )
    assert [results[n].kept for n in range(len(expected_by_text))] == list(
        expected_by_text.values()
    )
    assert results[len(expected_by_text) - 1][3:] == (
        0,
        0,
        0,
        0,
        0,
        True,
        None,
        None,
        None,
        False,
    )


def test_distances_match_jensen_shannon_formula(spark, references):
    text = generate_language_text(random.Random(3), "north", 60) + " Ka,\t«É» 42 | 语"
    (row,) = evaluate_quality(make_documents_df(spark, [text]), references).collect()
    north_profile = references[0]
    word_counts = Counter(split_words(text))
    whitespace_count = text.count(" ") + 1
    common_counts = [word_counts[word] for word in north_profile.words]
    assert row.reference_lang == "north"
    class_counts = [whitespace_count, len(text) - whitespace_count - 8, 2, 2, 3, 1]
    assert row.char_distance == pytest.approx(
        distance(class_counts, north_profile.class_shares)
    )
    assert row.word_distance == pytest.approx(
        distance(
            [*common_counts, word_counts.total() - sum(common_counts)],
            north_profile.word_shares,
        )
    )


def test_compares_only_characters_without_language_labels(spark):
    rng = random.Random(5)
    texts = [
        *(generate_language_text(rng, "north", 300) for _ in range(9)),
        generate_language_text(rng, "south", 300),
    ]
    documents_df = make_documents_df(spark, [*texts, texts[0].upper()])
    results = collect_by_id(
        evaluate_quality(documents_df, fit_language_profiles(documents_df))
    )
    assert [results[n].kept for n in range(11)] == [True] * 10 + [False]


def collect_kept_flags_by_lang(spark, rows) -> dict:
    documents_df = table(
        spark, [(n, text, lang) for n, (text, lang) in enumerate(rows)]
    )
    results = evaluate_quality(
        documents_df, fit_language_profiles(documents_df)
    ).collect()
    return {lang: {row.kept for row in results if row.lang == lang} for _, lang in rows}


def test_keeps_rare_language_and_unlabelled_texts_but_rejects_labelled_junk(spark):
    rng = random.Random(6)
    rows = [(generate_language_text(rng, "north", 300), "north") for _ in range(30)]
    rows += [
        (generate_language_text(rng, "south", 300), label)
        for label in ["south"] * 4 + [None] * 30
    ]
    rows += [
        (generate_text(rng, 300, "0123456789#$%"), label)
        for label in ["und"] * 5 + ["xx"]
    ]
    expected = {
        "north": {True},
        "south": {True},
        None: {True},
        "und": {False},
        "xx": {False},
    }
    assert collect_kept_flags_by_lang(spark, rows) == expected


def test_common_word_length_limit_counts_characters_in_any_script(spark):
    (profile,) = fit_language_profiles(
        table(spark, [(1, "потому किया because потому किया because", "mixed")])
    )
    assert profile.words == ["потому", "किया"]


def test_profile_ties_resolve_to_first_language(spark, references):
    identical_profiles = [replace(references[0], lang=lang) for lang in "ba"]
    documents_df = table(
        spark,
        [
            (n, generate_language_text(random.Random(7), "north", 50), lang)
            for n, lang in enumerate([None, "b"])
        ],
    )
    assert [
        row.reference_lang
        for row in sorted(evaluate_quality(documents_df, identical_profiles).collect())
    ] == ["a", "b"]


def test_profiles_and_verdicts_match_reference_implementation(spark):
    def count_char_classes(text):
        patterns = (" ", "[a-zé]", "[A-ZÉ]", "[0-9]", "[.,]", "[#%]")
        return [len(re.findall(pattern, text)) for pattern in patterns]

    def corrupt_text(text, noise_rate):
        """Replace random words with noise so that texts fall on both sides of the threshold."""
        noise = (rng.choice([word.upper(), "12#%", "a.,"]) for word in text.split())
        return " ".join(
            replacement if rng.random() < noise_rate else word
            for word, replacement in zip(text.split(), noise)
        )

    def bin_word_counts(counts, common_words):
        return [
            *(counts[word] for word in common_words),
            counts.total() - sum(counts[word] for word in common_words),
        ]

    def sum_squared_distances(text, lang):
        texts = [text for _, text, label in rows if label == lang]
        shares = (
            [int(1000 * count / len(doc) + 0.5) for count in count_char_classes(doc)]
            for doc in texts
        )
        medians = [statistics.median(column) for column in zip(*shares)]
        word_counts = Counter(" ".join(texts).split())
        short_words = (
            word for word in word_counts if word.isalpha() and len(word) <= 6 and lang
        )
        common_words = sorted(short_words, key=lambda word: (-word_counts[word], word))[
            :16
        ]
        pairs = (count_char_classes(text), medians), (
            bin_word_counts(Counter(text.split()), common_words),
            bin_word_counts(word_counts, common_words),
        )
        return sum(
            distance(counts, [n / sum(profile_counts) for n in profile_counts]) ** 2
            for counts, profile_counts in pairs
        )

    rng = random.Random(8)
    labels = (
        [("north", "north")] * 25
        + [("south", "south")] * 15
        + [("south", None), ("south", "north")] * 3
    )
    rows = [
        (
            n,
            corrupt_text(
                generate_language_text(rng, language, rng.choice([15, 40, 200])),
                rng.choice([0, 0, 0, 0.15, 0.4]),
            ),
            label,
        )
        for n, (language, label) in enumerate(labels)
    ]
    results = collect_by_id(
        evaluate_quality(table(spark, rows), fit_language_profiles(table(spark, rows)))
    )
    for n, text, label in rows:
        n_words = len(text.split())
        min_squared_distance = min(
            sum_squared_distances(text, lang) for lang in {label, *LANGUAGES}
        )
        assert results[n].kept == (
            not results[n].base_failed
            and (n_words < 20 or min_squared_distance <= 0.22**2 + 5 / n_words)
        )
    assert 3 < sum(not row.kept for row in results.values()) < 23


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    text = generate_text(random.Random(4), 30)
    documents_df = table(
        spark,
        [(text, None, "old", 7)] * 2,
        "text string, lang string, kept string, _step0 int",
    )
    assert fit_language_profiles(documents_df.limit(0)) == []
    result_df = evaluate_quality(documents_df, [])
    assert [
        tuple(row)
        for row in result_df.select("kept", "_step0", "char_distance").collect()
    ] == [(True, 7, None)] * 2
    assert result_df.limit(0).collect() == [] and not re.search(
        "Python|Arrow|Join", get_executed_plan(result_df)
    )


def test_quality_verdicts_plan_agrees_with_labels(spark):
    labels = dict(
        connect_duckdb(data_dir("sf0.01"))
        .sql("SELECT doc_id, quality FROM labels")
        .fetchall()
    )
    results = (
        plans.quality_verdicts(spark, data_dir("sf0.01"))
        .where("NOT base_failed")
        .collect()
    )
    confusion_matrix = Counter((labels.get(row.doc_id), row.kept) for row in results)
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
    )
