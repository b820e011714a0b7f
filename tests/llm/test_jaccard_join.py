import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, lit

from farebox.llm import anchor_join, set_trie
from farebox.llm.jaccard_join import (
    SimilarityConfig,
    cluster_documents,
    drop_near_duplicates,
    find_similar_documents,
)
from farebox.llm.set_trie import SetTrie
from farebox.operators import skew
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    split_lowercase_words,
    generate_text,
    table,
)
from tests.support import assert_same_rows


def shingles(text, width):
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows, config):
    sets = [shingles(text, config.width) for _, text in rows]
    neighbors = [
        [
            m
            for m, b in enumerate(sets)
            if m != n and a and 100 * len(a & b) >= config.percent * len(a | b)
        ]
        for n, a in enumerate(sets)
    ]
    for n, (doc_id, _) in enumerate(rows):
        visited, frontier = {n}, [n]
        while frontier:
            frontier = {m for member in frontier for m in neighbors[member]} - visited
            visited |= frontier
        min_doc_id = min(
            (rows[m][0] for m in visited if rows[m][0] is not None), default=None
        )
        yield doc_id, len(sets[n]), min_doc_id, len(neighbors[n])


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", "new", generate_text(rng, 1), "two words"]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Return synthetic rows with near-duplicate clusters, a long similarity chain, a widely shared passage and edge cases."""
    rng = random.Random(1)
    hot_text = generate_text(rng, 80)
    passage = generate_text(rng, 40)
    chain_words = generate_text(rng, 130).split()
    long_text = generate_text(rng, 20_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "a",
        "A",
        "a b",
        "É",
        "é",
        "x " * 9,
        "x " * 3,
        hot_text,
        hot_text.upper(),
        hot_text,
    ]
    texts += [apply_random_edits(rng, hot_text, rng.randint(1, 3)) for _ in range(90)]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 70, 4)]
    texts += [f"{generate_text(rng, rng.randint(0, 12))} {passage}" for _ in range(40)]
    texts += [generate_text(rng, rng.randint(1, 14), ["a"])[:30] for _ in range(40)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        long_text[: len(long_text) // 2] + " " + generate_text(rng, 10_000),
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    return [
        *zip(ids, texts),
        (ids[11], hot_text),
        (ids[11], passage),
        (None, hot_text),
        (None, "no id and no partner"),
    ]


@pytest.mark.parametrize("table_cells", [1 << 25, 100])
def test_set_trie_search_matches_brute_force(monkeypatch, table_cells):
    monkeypatch.setattr(set_trie, "_TABLE_CELLS", table_cells)
    rng = np.random.default_rng(0)
    sets = [
        np.flatnonzero(rng.random(12) < np.linspace(1, 0.3, 12)) for _ in range(150)
    ]
    sizes = np.array([len(elements) for elements in sets]) + rng.integers(2, size=150)
    matches = SetTrie(sets[:80], sizes[:80]).similar(sets, sizes, 12, Fraction(3, 4))
    overlaps = {
        (a, b): len(np.intersect1d(sets[a], sets[b]))
        for a in range(80)
        for b in range(150)
    }
    expected = [
        pair
        for pair, overlap in overlaps.items()
        if 4 * overlap >= 3 * (sizes[list(pair)].sum() - overlap)
    ]
    assert (
        sorted((member, probe) for member, probes in matches for probe in probes)
        == expected
    )


@pytest.mark.parametrize(
    ("similarity", "block_sets"),
    [(SimilarityConfig(4, 85), 512), (SimilarityConfig(2, 60), 16)],
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, corpus, similarity, block_sets
):
    monkeypatch.setattr(anchor_join, "BLOCK_SETS", block_sets)
    assert_same_rows(
        find_similar_documents(table(spark, corpus), similarity),
        brute_force_clusters(corpus, similarity),
    )


@pytest.fixture
def rows_in_cells(monkeypatch):
    """Record the number of rows passed to ``_join_cells`` in each join round."""
    counts = []
    original_join_cells = anchor_join._join_cells

    def spy_join_cells(cells, threshold):
        counts.append(cells.count())
        return original_join_cells(cells, threshold)

    monkeypatch.setattr(anchor_join, "_join_cells", spy_join_cells)
    return counts


def test_documents_sharing_a_template_are_collapsed_before_join(spark, rows_in_cells):
    rng = random.Random(3)
    long_template = generate_text(rng, 60)
    linked_template = generate_text(rng, 24)
    unlinked_template = generate_text(rng, 24)
    texts = [
        long_template,
        *(f"{long_template} no{n}" for n in range(150)),
        f"{long_template} no0",
    ]
    # Three unique words put these below the pairwise threshold. Only linked_template's variants connect, via the unmodified template.
    texts += [
        linked_template,
        *(
            f"{text} {generate_text(rng, 3)}"
            for text in (linked_template, unlinked_template)
            for _ in range(30)
        ),
    ]
    rows = list(enumerate(texts))
    assert_same_rows(
        find_similar_documents(table(spark, rows)),
        brute_force_clusters(rows, SimilarityConfig()),
    )
    assert sum(rows_in_cells) <= 4


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, -1])
def test_hot_anchor_handling_preserves_connectivity(
    spark, monkeypatch, corpus, rows_in_cells, broadcast_bytes
):
    monkeypatch.setattr(anchor_join, "BLOCK_SETS", 4)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rows = list(enumerate(text for _, text in corpus))
    config = SimilarityConfig(4, 80)
    deduplicated_df = drop_near_duplicates(table(spark, rows), config)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {row[2] for row in brute_force_clusters(rows, config)}
    )
    assert len(rows_in_cells) >= 2 and all(rows_in_cells[:2])


def test_clusters_without_link_counts_match_brute_force(spark, monkeypatch, corpus):
    monkeypatch.setattr(anchor_join, "BLOCK_SETS", 3)
    expected = [
        row[:3] for row in brute_force_clusters(corpus, SimilarityConfig(4, 85))
    ]
    assert_same_rows(
        cluster_documents(table(spark, corpus), SimilarityConfig(4, 85)), expected
    )


def test_near_duplicate_cluster_avoids_all_pairs_block_join(
    spark, monkeypatch, rows_in_cells
):
    monkeypatch.setattr(anchor_join, "BLOCK_SETS", 16)
    rng = random.Random(4)
    text = generate_text(rng, 300)
    near_duplicates = [apply_random_edits(rng, text, 2) for _ in range(800)]
    assert [
        row.doc_id
        for row in drop_near_duplicates(
            table(spark, enumerate(near_duplicates))
        ).collect()
    ] == [0]
    # An all-pairs join of 50 blocks on just one anchor would replicate each set to 50 cells.
    assert sum(rows_in_cells) < 25 * len(near_duplicates)


def make_shingle_sets_with_shared_anchor(spark, base_sets, cluster_size):
    """Build synthetic shingle sets, each a copy of a base set with one shingle replaced from a cluster-specific pool."""
    rng, rows = random.Random(cluster_size), []
    for base in base_sets:
        for _ in range(cluster_size):
            shingle_ids = sorted({*rng.sample(base, len(base) - 1), -rng.choice(base)})
            rows.append(
                (
                    rng.getrandbits(62),
                    len(shingle_ids),
                    1,
                    [2] * len(shingle_ids),
                    shingle_ids,
                    [0],
                )
            )
    schema = "set_key long, n_shingles long, copies long, holders array<long>, shared array<long>, anchors array<long>"
    return table(spark, rows, schema)


def test_dissimilar_clusters_sharing_an_anchor_scale_linearly(
    spark, monkeypatch, rows_in_cells
):
    monkeypatch.setattr(anchor_join, "BLOCK_SETS", 16)
    sets_df = make_shingle_sets_with_shared_anchor(
        spark, [range(1, 41), range(21, 61), range(101, 141)], 320
    )
    rows = anchor_join.spanning_links(sets_df, Fraction(85, 100)).collect()
    assert sorted(Counter(row.component for row in rows).values()) == [320] * 3
    # An all-pairs block join would replicate each set to 40 cells.
    assert sum(rows_in_cells) < 3 * 960


def test_finds_sparse_links_between_similar_clusters(spark, monkeypatch):
    monkeypatch.setattr(anchor_join, "BLOCK_SETS", 16)
    sets_df = make_shingle_sets_with_shared_anchor(
        spark, [range(1, 41), range(4, 44)], 60
    )
    threshold = Fraction(85, 100)
    cluster_window = Window.partitionBy(array_max("shared") > 40)
    members_df = sets_df.withColumns(
        {
            "anchor": lit(0),
            "component": F.min("set_key").over(cluster_window),
            "blocks": lit(4),
        }
    )
    rows = [
        (row.set_key, row.component, set(row.shared)) for row in members_df.collect()
    ]
    expected = Counter(
        key
        for key, component_a, a in rows
        for _, component_b, b in rows
        if component_a != component_b and len(a & b) >= threshold * len(a | b)
    )
    link_counts_df = (
        anchor_join._join_clusters(members_df, threshold)
        .groupBy("set_key")
        .sum("links")
    )
    assert dict(link_counts_df.collect()) == expected and 0 < len(expected) < 100


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(2)
    text = generate_text(rng, 24)
    other_text = generate_text(rng, 30)
    # This prefix keeps exactly 80% of the text's 20 shingles; the last row keeps one fewer.
    prefix = " ".join(text.split()[:20])
    rows = [
        (5, text),
        (3, prefix),
        (3, prefix),
        (None, text),
        (8, other_text),
        (8, other_text),
        (None, "alone"),
        (1, None),
    ]
    rows += [(2, None), (9, " ".join(text.split()[5:]))]
    documents_df = table(
        spark,
        [(*row, None, None, 7, 8) for row in rows],
        f"{DOCUMENT_SCHEMA}, _row_key int, set_key int",
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        rows[n] for n in (1, 4, 6, 7, 8, 9)
    )


def test_handles_empty_input(spark):
    assert (
        drop_near_duplicates(table(spark, [])).collect()
        == find_similar_documents(table(spark, [])).collect()
        == []
    )
