"""Build mixed training shards from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage but
the last preserves the input columns. Each result is written as Parquet to shared storage and read back, so
losing an executor only requires recomputing the current stage.

The first stage drops null, empty and wordless texts, and the third removes duplicate rows. Documents are not
dropped for having a null id, language or source, or for being in a rare language. Texts are never truncated.
Extra columns pass through unchanged, even if their names collide with the operators' output columns. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from farebox.llm.columns import filter_by_verdict
from farebox.llm.decontamination import find_contamination
from farebox.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from farebox.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from farebox.llm.mixing import mix_sources
from farebox.llm.plans import MAX_EPOCHS, MIX_VOLUME, SOURCE_WEIGHTS
from farebox.llm.quality_rules import evaluate_quality, fit_language_profiles
from farebox.session import write_and_reread
from farebox.sources.dataset import read

# A text counts as mainly in one language if it scores more than half of that language's typical score.
MIN_TYPICALITY = 0.5


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or match no corpus language's character and word profile."""
    profiles = fit_language_profiles(docs)
    return filter_by_verdict(
        docs, lambda df: evaluate_quality(df, profiles), col("kept"), ["text", "lang"]
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no dominant language. Keep all of them if there are no language labels to train on."""
    model = train_language_model(docs)
    if not model.languages:
        return docs
    is_known_language = (col("lang_pred") != UNDETERMINED) & (
        col("typicality") > MIN_TYPICALITY
    )
    return filter_by_verdict(
        docs, lambda df: identify_languages(df, model), is_known_language
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates (80% Jaccard similarity of five-word shingles), keeping the lowest id per cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the dataset's benchmark."""
    benchmark = read(spark, sf_dir, "benchmark")
    return filter_by_verdict(
        docs, lambda df: find_contamination(df, benchmark), size("leaks") == 0
    )


def mix_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks in training order, with the sources mixed at their target weights."""
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_VOLUME, MAX_EPOCHS).shards()


STAGES = [
    ("quality_rules", keep_prose),
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the dataset's documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, sf_dir), name)
    return docs
