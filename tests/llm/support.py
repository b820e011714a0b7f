"""Helpers for building small test inputs for the text operators."""

import os
import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from farebox.session import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
PAGE_SCHEMA = "page_id long, url string, html string"
ITEM_SCHEMA = "item_id long, text string"

# Two synthetic languages, each defined by its common words and the alphabet used for all other words.
LANGUAGES = {
    "north": (["ka", "lo", "mi"], "abcdefg"),
    "south": (["é", "zu"], "stuvwxé"),
}


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = DOCUMENT_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame with the given number of partitions. Missing trailing values in a row are null."""
    return create_small_df(spark, rows, schema).repartition(partitions)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def generate_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate ``n_words`` random, space-separated words from ``alphabet``."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def generate_language_text(rng: random.Random, language: str, n_words: int) -> str:
    common_words, alphabet = LANGUAGES[language]
    words = (
        (
            rng.choice(common_words)
            if rng.random() < 0.4
            else generate_text(rng, 1, alphabet)
        )
        for _ in range(n_words)
    )
    return " ".join(words)
