"""Column expressions shared by the text operators."""

from collections.abc import Callable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    crc32,
    lit,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from farebox.functions.basics import ColumnOrName, column, optimizer_barrier
from farebox.llm.arrays import slice_by_bytes

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(column(text), lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null returns an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def ascii_lower(text: ColumnOrName) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def in_fold(key: ColumnOrName, n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the key as a string, modulo ``n_folds``, is ``fold``. Null keys are in no fold."""
    return coalesce(crc32(column(key).cast("string")) % n_folds == fold, lit(False))


def uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def seeded_hashes(seed: int, key: ColumnOrName, count: int) -> list[Column]:
    """Return up to eight portable uint32 hashes from the SHA-256 of ``<seed>:<key>``, treating null as empty."""
    digest = sha2(
        concat(lit(f"{seed}:"), null_to_empty(column(key).cast("string"))), 256
    )
    return [
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)
    ]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add fields of an expensive struct as columns, so that downstream filters on them don't re-evaluate it."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, optimizer_barrier(struct_col))
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def filter_by_verdict(
    documents: DataFrame,
    annotate: Callable[[DataFrame], DataFrame],
    condition: Column,
    input_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Return the original rows that satisfy ``condition`` after ``annotate`` derives columns from ``input_cols``."""
    return (
        annotate(documents.select(struct("*").alias("document"), *input_cols))
        .where(condition)
        .select("document.*")
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array | list], return_type: str, slice_bytes: int
) -> Callable[[ColumnOrName], Column]:
    """Wrap ``func``, which maps an Arrow array of texts to one value per text, in an Arrow UDF.

    Each call receives about ``slice_bytes`` of text, which bounds memory use regardless of Spark's batch size.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    pa.array(func(chunk), arrow_type)
                    for chunk in slice_by_bytes(texts, slice_bytes)
                ]
            )

    return arrow_udf(process_batches, spark_type)
