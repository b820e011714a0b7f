"""Mix sources according to target weights, producing evenly sized shards of shuffled blocks.

Each source's documents are concatenated in hash order and repeated until the source's target is met. The resulting
stream is split into blocks, which a splitting tree assigns to shards. Planning uses only document sizes; text is
not shuffled until ``MixPlan.shards`` joins it in.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from farebox.functions.basics import array_literal, bind_once
from farebox.functions.draws import DEFAULT_SEED
from farebox.llm.columns import WHITESPACE_PATTERN, WORD_PATTERN, words
from farebox.llm.splitting_tree import assign_blocks_to_shards
from farebox.session import get_shuffle_partitions, write_and_reread

# Weights are configured per source and the source table is broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 10_000

# Each source's prefix sum is computed over 2 ** _RANGE_BUCKET_BITS range buckets, so no task sorts an entire source.
_RANGE_BUCKET_BITS = 12


@dataclass(frozen=True)
class MixPlan:
    documents: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and words ``taken`` (counting repeats).

        ``placements`` lists the ``shard`` and ``position`` of each destination block and the words assigned to it.
        """
        placements = sort_array(
            collect_list(struct("shard", "position", "n_words"))
        ).alias("placements")
        usage_df = self.pieces.groupBy("source_no", "start", "size").agg(
            F.sum("n_words").alias("taken"), placements
        )
        return self.layout.join(
            usage_df.hint("merge"), ["source_no", "start", "size"], "left"
        ).select(
            *(
                "doc_id",
                "size",
                "source_size",
                "target",
                coalesce("taken", lit(0)).alias("taken"),
                "source",
            ),
            coalesce("placements", array()).alias("placements"),
        )

    def shards(self) -> DataFrame:
        """Return the mixed text in read order, with one row per piece (the part of a document within one block).

        ``shard`` and ``position`` locate the block, and ``offset`` locates the piece within it. ``epoch`` is the
        number of earlier uses of these words, and ``first_word`` is the piece's word offset in the document.
        Whitespace is preserved.
        """
        piece_cols = ["shard", "position", "offset", "epoch", "first_word", "n_words"]
        pieces_by_doc = self.pieces.groupBy("identity").agg(
            collect_list(struct(*piece_cols)).alias("pieces")
        )
        # Cast to the exact type of the stored key so the join reuses the deduplication shuffle.
        join_key = _document_key().cast(self.layout.schema["identity"].dataType)
        texts = self.documents.select(
            join_key.alias("identity"), "source", "text"
        ).dropDuplicates(["identity"])
        n_partitions = get_shuffle_partitions(self.documents.sparkSession)

        def slice_pieces(word_array: Column) -> Column:
            def with_text(piece: Column) -> Column:
                piece_words = F.slice(
                    word_array,
                    piece["first_word"].cast("int") + 1,
                    piece["n_words"].cast("int"),
                )
                return piece.withField("text", array_join(piece_words, ""))

            return transform("pieces", with_text)

        spaced_words = regexp_extract_all(
            "text",
            lit(rf"(?:\A{WHITESPACE_PATTERN}+)?{WORD_PATTERN}{WHITESPACE_PATTERN}*"),
            0,
        )
        return (
            texts.join(pieces_by_doc, "identity")
            .select(
                "identity.doc_id",
                "source",
                inline(bind_once(spaced_words, slice_pieces)),
            )
            .repartitionById(n_partitions, (col("shard") % n_partitions).cast("int"))
            .sortWithinPartitions("shard", "position", "offset")
        )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    blocks_per_shard: int = 1024,
    seed: int = DEFAULT_SEED,
) -> MixPlan:
    """Plan a mix of ``volume`` times the total word count of ``text``, allocated across ``source`` values by weight.

    ``weights`` maps sources to weights; unlisted sources contribute nothing. A sequence of weights is instead
    assigned round-robin to the sources in code point order, nulls last. Each target is capped at ``max_epochs``
    times the source's size, and the excess is redistributed by weight. Each source meets its target to the nearest
    word, and all of its words are used once before any is repeated.

    A null ``source`` is treated as its own source. Null or empty texts have size 0 and are never sampled. Duplicate
    rows count as separate documents, and ``doc_id`` is nullable. Other columns are ignored. Long texts span
    multiple blocks, and empty input gives an empty mix. The result is deterministic for the same rows and seed.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, volume, max_epochs) < 0
        or min(block_words, blocks_per_shard) < 1
    ):
        raise ValueError(
            "A mix needs weights, no negative weight, volume or epochs, and blocks and shards with room."
        )
    size = F.size(words("text")).cast("long")
    doc_sizes = write_and_reread(
        documents.select(
            _document_key().alias("identity"), "source", size.alias("size")
        ),
        "mix_sizes",
    )

    sources = write_and_reread(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        "mix_sources",
    )
    if sources.count() > MAX_SOURCES:
        raise ValueError(
            f"A mix can weigh up to {MAX_SOURCES} sources; group them first."
        )
    sources = write_and_reread(
        _allocate_quotas(sources, weights, volume, max_epochs), "mix_targets"
    )
    layout = write_and_reread(_assign_offsets(doc_sizes, sources, seed), "mix_layout")

    block_quotas = [
        -(-row.quota // block_words)
        for row in sorted(sources.select("source_no", "quota").collect())
    ]
    # Force a sort-merge join: blocks scale with the corpus but are exploded from one row, so Spark underestimates them.
    blocks = assign_blocks_to_shards(
        documents.sparkSession, block_quotas, blocks_per_shard, seed
    ).hint("merge")
    return MixPlan(
        documents,
        layout,
        _pieces(layout, block_words).join(blocks, ["source_no", "block"]),
    )


def _document_key() -> Column:
    return struct("doc_id", xxhash64("source", "text").alias("content"))


def _allocate_quotas(
    sources: DataFrame, weights: Mapping | Sequence, volume: float, max_epochs: float
) -> DataFrame:
    """Assign each source an index, a ``target`` and a ``quota`` (the target rounded to whole words).

    Uses water-filling, with sources ordered by how soon they reach their cap. Assuming each prefix of that order is
    saturated gives a candidate rate, in words per unit of weight, for the remaining sources. The maximum candidate
    is the rate that leaves no excess to redistribute.
    """
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    if isinstance(weights, Mapping):
        entries = array_literal(
            [{"k": k, "w": w} for k, w in weights.items()], "struct<k:string,w:double>"
        )
        weight = get(
            F.filter(entries, lambda entry: entry["k"].eqNullSafe(col("source"))), 0
        )["w"]
    else:
        weight = get(array_literal(weights, "double"), col("source_no") % len(weights))
    sources = sources.withColumn("source_no", source_index).withColumns(
        {
            "weight": coalesce(weight, lit(0.0)),
            "cap": col("source_size") * float(max_epochs),
        }
    )

    window = Window.orderBy(try_divide("cap", "weight").asc_nulls_last(), "source_no")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = F.sum("cap").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("cap")
    remaining_weight = F.sum("weight").over(
        window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    rate = try_divide(
        F.sum("source_size").over(full_window) * float(volume) - capped_words,
        remaining_weight,
    )
    target = least(
        "cap", col("weight") * coalesce(F.max("rate").over(full_window), lit(0.0))
    )
    sources = sources.withColumn("rate", rate).withColumn("target", target)
    quota = least(F.round("target").cast("long"), floor("cap"))
    return sources.select(
        "source", "source_no", "source_size", "target", quota.alias("quota")
    )


def _assign_offsets(doc_sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Join each document to its source's statistics and add ``start``, its word offset within the source."""
    sort_key = shiftrightunsigned(xxhash64(lit(seed), "identity"), 1)
    bucketed = (
        doc_sizes.withColumnRenamed("source", "named")
        .join(broadcast(sources), col("named").eqNullSafe(col("source")))
        .withColumns(
            {
                "order": sort_key,
                "stretch": shiftright(sort_key, 63 - _RANGE_BUCKET_BITS),
            }
        )
    )

    def words_before(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - col("size")

    buckets = bucketed.groupBy("source_no", "stretch").agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        "source_no",
        "stretch",
        words_before(Window.partitionBy("source_no").orderBy("stretch")).alias("base"),
    )
    start = col("base") + words_before(
        Window.partitionBy("source_no", "stretch").orderBy("order", "identity")
    )
    return bucketed.join(buckets, ["source_no", "stretch"]).select(
        "identity", "identity.doc_id", "size", start.alias("start"), *sources.columns
    )


def _pieces(layout: DataFrame, block_words: int) -> DataFrame:
    """Explode each document by epoch and split it at the block boundaries of its source's stream."""
    start = col("start")
    quota = col("quota")
    block = col("block")
    doc_start = start + col("epoch") * col("source_size")
    doc_end = least(doc_start + col("size"), quota)
    piece_start = greatest(doc_start, block * block_words)
    piece_end = least(doc_end, (block + 1) * block_words)

    def explode_indices(first: Column, last: Column, length: Column) -> Column:
        return explode(
            sequence(
                call_function("div", first, length), call_function("div", last, length)
            )
        )

    return (
        layout.where((col("size") > 0) & (start < quota))
        .withColumn(
            "epoch", explode_indices(start, quota - start - 1, col("source_size"))
        )
        .withColumn("block", explode_indices(doc_start, doc_end - 1, lit(block_words)))
        .select(
            *("identity", "source_no", "start", "size", "epoch", "block"),
            (piece_start - block * block_words).alias("offset"),
            (piece_start - doc_start).alias("first_word"),
            (piece_end - piece_start).alias("n_words"),
        )
    )
