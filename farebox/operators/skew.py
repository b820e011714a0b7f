"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from farebox.session import materialize, get_shuffle_partitions

BROADCAST_BYTES = 64 * 1024 * 1024

# Use several salts per task to keep the load balanced when salts hash to the same partition.
_SALTS_PER_TASK = 4

_WORD_BYTES = 8


def lookup(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup ``table`` that has one row per join key.

    The table is materialized eagerly and its size estimated. Up to ``BROADCAST_BYTES`` it is broadcast, which
    avoids shuffling ``rows``. Otherwise each row is salted with a hash of its columns, which is deterministic
    across task retries. The table is replicated only for the salts that occur with each key, so rare keys
    aren't needlessly copied. Exact duplicate rows get the same salt, so aggregate or deduplicate them first.
    Map and variant columns aren't hashable and are excluded from the hash.
    """
    return lookup_stored(rows, materialize(table), join_keys, how)


def lookup_stored(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup`` without materializing ``table``, for tables that are cheap to re-read, such as one just written."""
    join_keys = list(join_keys)
    if can_broadcast(table):
        return rows.join(broadcast(table), join_keys, how)

    existing_columns = {name.lower() for name in (*rows.columns, *table.columns)}
    salt_column = "_salt"
    while salt_column in existing_columns:
        salt_column += "_"
    hash_columns = [
        f"`{field.name.replace('`', '``')}`"
        for field in rows.schema
        if _is_hashable(field.dataType)
    ]
    salted_df = rows.withColumn(
        salt_column,
        pmod(
            xxhash64(*hash_columns),
            _SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession),
        ),
    )
    salted_lookup_df = (
        salted_df.select(*join_keys, salt_column).distinct().join(table, join_keys)
    )
    return salted_df.join(salted_lookup_df, [*join_keys, salt_column], how).drop(
        salt_column
    )


def can_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within ``BROADCAST_BYTES``. Triggers a Spark job."""
    return (
        table.agg(F.sum(_estimate_size_bytes(struct("*"), table.schema))).first()[0]
        or 0
    ) <= BROADCAST_BYTES


def _is_hashable(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_hashable(field.dataType) for field in kind)
    if isinstance(kind, ArrayType):
        return _is_hashable(kind.elementType)
    return not isinstance(kind, MapType | VariantType)


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's in-memory size in a Spark row, in bytes."""
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            lit(_WORD_BYTES),
        )
    if isinstance(kind, StringType | BinaryType):
        return _WORD_BYTES + coalesce(octet_length(value), lit(0))
    if isinstance(kind, ArrayType | MapType):
        return _WORD_BYTES + 2 * coalesce(octet_length(to_json(value)), lit(0))
    return lit(_WORD_BYTES)
