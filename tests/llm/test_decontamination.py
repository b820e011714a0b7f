import random
import re

import pytest
from pyspark.sql.functions import lit

from farebox.llm import decontamination, plans, qgram_filter
from farebox.llm.decontamination import find_contamination
from farebox.llm.qgram_filter import PassageIndex, MatchConfig
from farebox.operators import skew
from farebox.session import write_and_reread
from tests.llm.support import (
    ITEM_SCHEMA,
    collect_by_id,
    make_documents_df,
    generate_text,
    table,
)
from tests.support import assert_same_rows, connect_duckdb, data_dir


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", text.lower())


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance from the pattern to any substring of the text, using the full DP table."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def brute_force_matches(texts, items, config):
    matches = {}
    for item_idx, passage in enumerate(normalize_text(item).strip() for item in items):
        width = min(len(passage), config.window)
        starts = {*range(0, len(passage) - width, config.stride), len(passage) - width}
        for text_idx, text in enumerate(texts if len(passage) >= config.q else []):
            edits = min(
                min_substring_edit_distance(
                    passage[start : start + width], normalize_text(text)
                )
                for start in starts
            )
            if edits <= config.edits(width):
                matches[text_idx, item_idx] = edits
    return matches


def corrupt_text(rng, text, n_edits):
    """Corrupt the text with random character insertions, deletions and substitutions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "a", "é"]) + text[pos + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize("hits_at_once", [1 << 20, 40])
def test_qgram_filter_matches_brute_force_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)
    config = MatchConfig(window=24, stride=7, edit_percent=15, q=4, exact_below=9)
    items = [
        "",
        "...",
        "a" * 30,
        *(generate_text(rng, rng.randint(1, 8), "abcé") for _ in range(8)),
    ]
    texts = ["", "a" * 22]
    for _ in range(70):
        passage = corrupt_text(
            rng, rng.choice(items)[rng.choice([0, 0, 2, 9]) :], rng.randint(0, 7)
        )
        texts.append(
            generate_text(rng, rng.randint(0, 2), "abc")
            + passage.upper()
            + generate_text(rng, rng.randint(0, 2))
        )

    matches = {}
    for text_idx, item_idx, start, end, edits in PassageIndex(items, config).search(
        texts
    ):
        assert 0 <= start < end <= len(texts[text_idx])
        matches[text_idx, item_idx] = min(
            edits, matches.get((text_idx, item_idx), edits)
        )
    assert (
        matches == brute_force_matches(texts, items, config)
        and len(set(matches.values())) == 4
    )


@pytest.mark.parametrize("chars_per_pass", [10_000, 300])
def test_reports_leaks_with_offsets(spark, chars_per_pass):
    rng = random.Random(1)
    first = generate_text(rng, 40)
    second = generate_text(rng, 12)
    filler = generate_text(rng, 300_000)
    reformatted = second.upper().replace(" ", ",\n")
    texts = [
        None,
        "",
        f"{filler} {first}",
        f"«{reformatted}» {filler[:99]} {second}",
        corrupt_text(rng, first, 12),
    ]
    texts += [first[60:190], first[:60], first[60:120], "short item"]
    items = [
        (1, first),
        (1, first),
        (None, second),
        (3, None),
        (4, ""),
        (5, "short item"),
    ]
    rows_by_id = collect_by_id(
        find_contamination(
            make_documents_df(spark, texts),
            table(spark, items, ITEM_SCHEMA),
            chars_per_pass=chars_per_pass,
        )
    )
    leaks = [rows_by_id[n].leaks for n in range(len(texts))]
    assert [[leak.item_id for leak in doc_leaks] for doc_leaks in leaks] == [
        [],
        [],
        [1],
        [None, None],
        [1],
        [1],
        [],
        [],
        [5],
    ]
    assert leaks[2][0][1:] == (len(filler) + 1, len(texts[2]), 0)
    assert [texts[3][leak.start : leak.end] for leak in leaks[3]] == [
        reformatted,
        second,
    ]


def test_short_items_require_exact_match_and_skipped_items_are_logged(spark, caplog):
    items = [
        "Who wrote the novel Dracula?",
        "请问世界上最高的山峰是哪一座，它的海拔高度大约是多少米",
        "Yes.",
    ]
    texts = [
        f"Quiz: {items[0]} Yes.",
        f"第一题{items[1]}答案",
        "Who wrote the novel Drakula? Yes.",
    ]
    rows_by_id = collect_by_id(
        find_contamination(
            make_documents_df(spark, texts), table(spark, enumerate(items), ITEM_SCHEMA)
        )
    )
    assert [[leak.item_id for leak in rows_by_id[n].leaks] for n in range(3)] == [
        [0],
        [1],
        [],
    ]
    assert "aren't searched for: [2]" in caplog.text


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_multi_pass_matches_single_pass_without_materializing_text(
    spark, monkeypatch, broadcast_bytes
):
    rng, written_dfs = random.Random(3), []
    passages = [generate_text(rng, 20) for _ in range(3)]
    documents_df = make_documents_df(
        spark, [None, "clean", *passages, *[" ".join(passages)] * 2]
    ).withColumn("_digest", lit(1))
    items_df = table(spark, enumerate(passages), ITEM_SCHEMA)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(
        decontamination,
        "write_and_reread",
        lambda *args: written_dfs.append(args[0]) or write_and_reread(*args),
    )
    assert_same_rows(
        find_contamination(documents_df, items_df, chars_per_pass=200),
        find_contamination(documents_df, items_df),
    )
    assert written_dfs and not any(
        "string" in df.schema.simpleString() for df in written_dfs
    )


def test_recall_on_sample_items_with_every_twelfth_word_replaced():
    items = [
        text
        for (text,) in connect_duckdb(data_dir("sf0.1"))
        .sql("SELECT text FROM benchmark")
        .fetchall()
    ]
    perturbed = [
        " ".join(
            "other" if n % 12 == 6 else word for n, word in enumerate(item.split())
        )
        for item in items
    ]
    matched = {
        text_idx
        for text_idx, item_idx, *_ in PassageIndex(items, MatchConfig()).search(
            perturbed
        )
        if text_idx == item_idx
    }
    assert len(matched) >= 0.99 * len(items)


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    passage = generate_text(random.Random(2), 20)
    df = table(spark, [(passage, 1, 2)] * 2, "text string, leaks int, _leaks int")
    items_df = table(spark, [(7, passage)], ITEM_SCHEMA)
    assert [row[1:] for row in find_contamination(df, items_df).collect()] == [
        ([(7, 0, len(passage), 0)], 2)
    ] * 2
    for unsearchable_df in (items_df.limit(0), table(spark, [(7, "?")], ITEM_SCHEMA)):
        assert [
            row.leaks for row in find_contamination(df, unsearchable_df).collect()
        ] == [[], []]
    assert find_contamination(df.limit(0), items_df).collect() == []


def test_plan_flags_only_sample_documents_containing_a_benchmark_item(spark):
    expected_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    flagged = (
        plans.benchmark_contamination(spark, data_dir("sf0.01"))
        .where("contaminated")
        .select("doc_id")
        .collect()
    )
    assert (
        set(flagged)
        == set(connect_duckdb(data_dir("sf0.01")).sql(expected_sql).fetchall())
        != set()
    )
