import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, inline, lit

from farebox.llm import plans
from farebox.llm.mixing import mix_sources
from farebox.llm.splitting_tree import (
    assign_blocks_to_shards,
    hypergeometric,
    split_quotas,
)
from tests.llm.support import generate_text, table, split_words
from tests.support import assert_same_rows, connect_duckdb, data_dir, get_executed_plan


def reference_targets(sizes, weights, volume=1.5, epochs=2):
    """Compute per-source targets by iteratively redistributing the excess from sources that hit the epoch cap."""
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        remaining = volume * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped
        }
        newly_capped = {
            source: epochs * sizes[source]
            for source, share in shares.items()
            if share > epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(usage, documents):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in documents:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    )
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (d[0], len(split_words(d[1]))) for d in documents
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= 0.5 + 1e-9 for source in sizes
    )


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(5)
    sources = ["hot"] * 6 + ["a", "B", "é", "😀", "￮", None]
    rows = [
        (n, generate_text(rng, rng.randint(0, 60)), None, rng.choice(sources))
        for n in range(200)
    ]
    edge_cases = [
        (200, None, None, "a"),
        (201, " \n", None, "mute"),
        (None, "\tno  id\n", None, "a"),
    ]
    return [
        *rows,
        *edge_cases,
        rows[7],
        rows[7],
        (202, generate_text(rng, 5_000), None, "hot"),
    ]


def test_hypergeometric_samples_match_expected_distribution(spark):
    population = 60
    successes = 25
    draws = 20
    trials = 20_000
    sample_col = hypergeometric(
        *(lit(n).cast("long") for n in (population, successes, draws)), col("id")
    )
    observed = dict(spark.range(trials).groupBy(sample_col).count().collect())
    for n in range(draws + 1):
        expected = (
            trials
            * math.comb(successes, n)
            * math.comb(population - successes, draws - n)
            / math.comb(population, draws)
        )
        assert abs(observed.get(n, 0) - expected) <= 4.5 * math.sqrt(expected) + 1


def test_deep_tree_splits_large_quotas_exactly(spark):
    quotas = [3_000_000_000, 0, 7, 1_000_000]
    num_shards = 700
    leaves = sorted(split_quotas(spark, quotas, num_shards, seed=1).collect())
    assert [leaf.shard for leaf in leaves] == list(range(num_shards))
    assert {sum(leaf.counts) - sum(quotas) // num_shards for leaf in leaves} == {0, 1}
    end_offsets = [0] * len(quotas)
    for leaf in leaves:
        assert leaf.firsts == end_offsets
        end_offsets = [start + count for start, count in zip(leaf.firsts, leaf.counts)]
    assert end_offsets == quotas
    stddev = math.sqrt(
        sum((leaf.counts[3] - quotas[3] / num_shards) ** 2 for leaf in leaves)
        / num_shards
    )
    assert stddev == pytest.approx(math.sqrt(quotas[3] / num_shards), rel=0.15)


def test_each_block_is_assigned_a_unique_shard_position(spark):
    quotas = [500, 1, 0, 222]
    assignments = assign_blocks_to_shards(spark, quotas, 100, seed=1).collect()
    assert sorted(row[:2] for row in assignments) == [
        (n, block) for n, quota in enumerate(quotas) for block in range(quota)
    ]
    shard_sizes = Counter(row.shard for row in assignments)
    assert sorted(row[2:] for row in assignments) == [
        (shard, n) for shard in range(8) for n in range(shard_sizes[shard])
    ]
    first_shard_sources = [
        row.source_no
        for row in sorted(assignments, key=lambda row: row.position)
        if row.shard == 0
    ]
    assert first_shard_sources != sorted(first_shard_sources)


def test_edge_case_rows_meet_targets_regardless_of_partitioning(spark, documents):
    usage_df = mix_sources(
        table(spark, documents), (5, 2, 1), 1.5, block_words=16, blocks_per_shard=50
    ).usage()
    assert_meets_targets(usage_df.collect(), documents)
    assert not re.search("Python|Arrow", get_executed_plan(usage_df))
    repartitioned_usage_df = mix_sources(
        table(spark, documents[::-1], partitions=5), (5, 2, 1), 1.5, 2, 16, 50
    ).usage()
    assert_same_rows(repartitioned_usage_df, usage_df)


def test_shards_preserve_source_text_in_full_blocks(spark, documents):
    mix = mix_sources(
        table(spark, documents), (5, 2, 1), 1.5, block_words=16, blocks_per_shard=50
    )
    texts = {row[0]: row[1] for row in documents}
    blocks = defaultdict(list)
    sampled_words = Counter()
    for segment in mix.shards().collect():
        assert (
            split_words(segment.text)
            == split_words(texts[segment.doc_id])[segment.first_word :][
                : segment.n_words
            ]
        )
        assert segment.text in texts[segment.doc_id]
        assert segment.offset == sum(
            previous.n_words for previous in blocks[segment.shard, segment.position]
        )
        blocks[segment.shard, segment.position].append(segment)
        sampled_words[segment.doc_id] += segment.n_words
    partial_block_counts = Counter(
        segments[0].source
        for segments in blocks.values()
        if sum(segment.n_words for segment in segments) != 16
    )
    assert max(partial_block_counts.values()) == 1
    assert sampled_words == +Counter(
        dict(mix.usage().groupBy("doc_id").sum("taken").collect())
    )
    placements_df = mix.usage().select("doc_id", inline("placements"))
    assert_same_rows(
        placements_df,
        [
            (segment.doc_id, *block_key, segment.n_words)
            for block_key, segments in blocks.items()
            for segment in segments
        ],
    )


def test_ten_million_blocks_are_not_broadcast(spark):
    mix = mix_sources(
        table(spark, [(1, "a b", None, "x")]),
        (1,),
        5e6,
        5e6,
        block_words=1,
        blocks_per_shard=10**6,
    )
    assert mix.layout.first().quota == 10_000_000
    assert "Broadcast" not in get_executed_plan(mix.usage())


def test_texts_are_shuffled_once_for_segment_join_and_once_for_sharding(
    spark, documents
):
    plan = get_executed_plan(mix_sources(table(spark, documents), (1,)).shards())
    assert (
        "cast(identity" not in plan and plan.count("shufflepartitionidpassthrough") == 1
    )


def test_handles_named_weights_column_collisions_and_empty_input(spark):
    rows = [
        (1, "a b c d", "x", 9, 9),
        (2, "a b c d", None, 9, 9),
        (3, "a b c d", "unlisted", 9, 9),
    ]
    documents_df = table(
        spark, rows, "doc_id long, text string, source string, size int, identity int"
    )
    usage_df = mix_sources(documents_df, {"x": 1, None: 3}, volume=1).usage()
    assert_same_rows(
        usage_df.select("doc_id", "target", "taken"),
        [(1, 4.0, 4), (2, 8.0, 8), (3, 0.0, 0)],
    )
    empty_mix = mix_sources(documents_df.limit(0), (1,))
    assert empty_mix.usage().collect() == empty_mix.shards().collect() == []


def test_source_mix_plan_meets_targets(spark):
    documents = (
        connect_duckdb(data_dir("sf0.01"))
        .sql("SELECT doc_id, text, lang, source FROM documents")
        .fetchall()
    )
    assert_meets_targets(
        plans.source_mix(spark, data_dir("sf0.01")).collect(), documents
    )
