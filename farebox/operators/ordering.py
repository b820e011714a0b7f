"""Global ranking and running aggregates that avoid shuffling the whole table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    get,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from farebox.functions.basics import array_literal
from farebox.session import materialize

# Up to this limit, each task computes a local top-N and only those rows are shuffled.
SMALL_LIMIT = 1_000

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int | None = None
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, with a leading 1-based ``position``. ``None`` or 0 keeps all.

    ``position`` is an int with a limit and a bigint without one. ``order_by`` should leave no ties.
    """
    if limit is not None and limit < 0:
        raise ValueError(f"A limit can't be negative, got {limit}.")
    if not limit:
        return with_row_position(df, order_by)
    if limit > SMALL_LIMIT:
        top_rows = with_row_position(df, order_by).where(col("position") <= limit)
        return top_rows.withColumn("position", col("position").cast("int"))
    # The window is unpartitioned, but only processes the rows that remain after the limit.
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def get_top_rows_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position`` in it. Supports limits up to 1,000."""
    if not 0 < limit <= SMALL_LIMIT:
        raise ValueError(
            f"The limit for each group must be from 1 to {SMALL_LIMIT}, got {limit}."
        )
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= limit)


def with_row_position(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Prepend ``position``, the global row number by ``order_by``, computed from partition offsets and row indexes."""
    partitioned = _range_partition_rows(df, order_by)
    sizes = dict(partitioned.groupBy("_block").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    position = (
        get(array_literal(list(offsets), "long"), col("_block")) + col("_place") + 1
    )
    return partitioned.select(position.alias("position"), *df.columns)


def with_preceding_max(
    df: DataFrame, order_by: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the maximum of integer ``value_col`` over preceding rows by ``order_by``; null for the first row."""
    partitioned = _range_partition_rows(df, [asc(order_by)])
    maxima = dict(partitioned.groupBy("_block").agg(F.max(value_col)).collect())
    prefix_max = [None]
    for partition_id in range(max(maxima, default=0)):
        prefix_max.append(
            max(
                (
                    x
                    for x in (prefix_max[-1], maxima.get(partition_id))
                    if x is not None
                ),
                default=None,
            )
        )

    preceding_rows = (
        Window.partitionBy("_block")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = greatest(
        F.max(value_col).over(preceding_rows),
        get(array_literal(prefix_max, "long"), col("_block")),
    )
    return partitioned.select(*df.columns, preceding_max.alias(output_col))


def with_following_min(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Replace each of ``value_cols`` with its minimum over the group's current and following rows by ``order_by``.

    Applied to the union of two tables, this is an as-of join that tolerates arbitrarily skewed groups. The
    group keys must not be null.
    """
    partitioned = _range_partition_rows(
        df, [asc(name) for name in (*group_by, *order_by)]
    )
    keys = ["_block", *group_by]
    minima = partitioned.groupBy(keys).agg(
        *(F.min(name).alias(name) for name in value_cols)
    )
    later_partitions = (
        Window.partitionBy(*group_by)
        .orderBy(desc("_block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    suffix_min = minima.select(
        *keys,
        *(
            F.min(name).over(later_partitions).alias(f"_later_{name}")
            for name in value_cols
        ),
    )

    following_rows = (
        Window.partitionBy(keys)
        .orderBy(desc("_place"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    following_min = {
        name: least(F.min(name).over(following_rows), f"_later_{name}")
        for name in value_cols
    }
    return (
        partitioned.join(suffix_min, keys).withColumns(following_min).select(df.columns)
    )


def _range_partition_rows(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id as ``_block`` and the row index as ``_place``.

    The result is materialized because Spark samples the range boundaries, so recomputing could change them.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return materialize(
        sorted_df.withColumns({"_block": spark_partition_id(), "_place": row_index})
    )
