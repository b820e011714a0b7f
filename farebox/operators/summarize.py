"""Generic group-by aggregation for dashboard cards, with optional ranking and row limits."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count

from farebox.domain import AMOUNT_DECIMALS
from farebox.functions.clock import time_bucket
from farebox.functions.tariff import fast_round
from farebox.operators.ordering import get_top_rows

AGGREGATES = {"count": count, "sum": F.sum, "avg": avg}


@dataclass(frozen=True)
class Measure:
    """A named aggregate: the ``count`` of rows, or the ``sum`` or ``avg`` of a column's non-null values."""

    name: str
    function: str = "count"
    column: str | None = None

    def expression(self) -> Column:
        if self.function not in AGGREGATES:
            raise ValueError(
                f"Unknown measure {self.function!r}; choose from {list(AGGREGATES)}."
            )
        if self.function != "count" and self.column is None:
            raise ValueError(
                f"The {self.function} called {self.name!r} needs a column."
            )
        return self.aggregate().alias(self.name)

    def aggregate(self) -> Column:
        return AGGREGATES[self.function](self.column or "*")


@dataclass(frozen=True)
class GroupKey:
    """A column to group by. If ``unit`` is set, the column is truncated to that time unit and named after it."""

    column: str
    unit: str | None = None

    @property
    def name(self) -> str:
        return self.unit or self.column

    def expression(self) -> Column:
        if self.unit is None:
            return col(self.column)
        return time_bucket(col(self.column).cast("timestamp_ntz"), self.unit).alias(
            self.name
        )


def build_rank_order(
    measure: str,
    keys: Sequence[str],
    descending: bool = True,
    decimals: int = AMOUNT_DECIMALS,
) -> list[Column]:
    """Build sort expressions that order by ``measure`` and break ties by ``keys``, all with nulls last.

    The measure is rounded to ``decimals`` places because the last digits of a floating-point sum depend on
    the order in which tasks finish.
    """
    rounded = fast_round(measure, decimals)
    return [
        rounded.desc_nulls_last() if descending else rounded.asc_nulls_last(),
        *map(asc_nulls_last, keys),
    ]


def summarize(
    table: DataFrame,
    measures: Sequence[Measure],
    keys: Sequence[GroupKey] = (),
    *,
    sort_by: str | int | None = None,
    descending: bool = True,
    limit: int | None = None,
) -> DataFrame:
    """Aggregate ``measures`` by ``keys``, or into a single row if there are no keys. Null keys form their own groups.

    ``sort_by`` is a measure's name or index. If it or ``limit`` is set, the rows are ranked and get a ``position``
    column. A limit of 0 means no limit. Unranked summaries also support streaming DataFrames.
    """
    summary_df = table.groupBy(*(key.expression() for key in keys)).agg(
        *(measure.expression() for measure in measures)
    )
    key_names = [key.name for key in keys]
    if sort_by is not None:
        sort_column = measures[sort_by].name if isinstance(sort_by, int) else sort_by
        return get_top_rows(
            summary_df, build_rank_order(sort_column, key_names, descending), limit
        )
    if limit:
        return get_top_rows(
            summary_df,
            [asc_nulls_last(name) for name in key_names or summary_df.columns],
            limit,
        )
    return summary_df


RIDES = Measure("rides")
REVENUE = Measure("revenue", "sum", "fare_usd")
AVG_FARE = Measure("avg_fare", "avg", "fare_usd")
