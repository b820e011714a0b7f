"""Validate user-defined dashboard cards stored in a table and evaluate them in a single batch."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    lit,
    quote,
    when,
)
from pyspark.sql.types import StructType

from farebox.functions.basics import null_safe_isin
from farebox.functions.clock import format_to_second
from farebox.functions.tariff import fast_round
from farebox.operators.ordering import (
    SMALL_LIMIT,
    with_row_position,
    get_top_rows_per_group,
)
from farebox.operators.skew import lookup
from farebox.operators.summarize import AGGREGATES, GroupKey, Measure
from farebox.schemas import DOUBLE, TEXT, TIME, get_field_names_by_type

TIME_UNITS = ("minute", "hour", "day", "month")

# Round to this many decimals before ranking so floating-point error in sums doesn't affect the order.
_RANK_DECIMALS = 4
_REAL_ROWS_COLUMN = "real rows"


@dataclass(frozen=True)
class CardRunResult:
    answers: DataFrame
    """``card_id, label, value`` for each valid card."""

    rejected: DataFrame
    """``card_id, title, reason`` for each invalid card."""


def get_rejection_reason(schema: StructType) -> Column:
    """Return a column with a card's first validation error against ``schema``, or null if the card is valid."""
    always = lit(True)
    is_bucketed = col("time_unit").isNotNull()
    # Each check is (condition under which it applies, card field, allowed values, error message).
    checks = [
        (always, "measure", list(AGGREGATES), f"none of {', '.join(AGGREGATES)}"),
        (
            col("measure") != "count",
            "measure_field",
            get_field_names_by_type(schema, DOUBLE),
            "not a double column",
        ),
        (
            ~is_bucketed,
            "group_field",
            [None, *get_field_names_by_type(schema, TEXT)],
            "not a text column",
        ),
        (
            is_bucketed,
            "group_field",
            get_field_names_by_type(schema, TIME),
            "not a time column",
        ),
        (is_bucketed, "time_unit", TIME_UNITS, f"none of {', '.join(TIME_UNITS)}"),
    ]
    reasons = []
    for condition, field, allowed_values, message in checks:
        reason = format_string(
            f"{field} %s is {message}", coalesce(quote(field), lit("(unset)"))
        )
        reasons.append(when(condition & ~null_safe_isin(field, allowed_values), reason))
    return coalesce(*reasons)


def run_cards(cards: DataFrame, df: DataFrame) -> CardRunResult:
    """Evaluate the valid cards against ``df`` and return a rejection reason for each invalid card.

    Cards with the same grouping share an aggregation, and all groupings share one scan. Only the distinct
    measure and grouping combinations are collected to the driver, and the schema of ``df`` bounds their number.
    """
    checked_df = cards.withColumn("reason", get_rejection_reason(df.schema))
    rejected_df = checked_df.where(col("reason").isNotNull()).select(
        "card_id", "title", "reason"
    )
    valid_df = checked_df.where(col("reason").isNull()).withColumns(
        {
            "measure_field": when(col("measure") != "count", col("measure_field")),
            "row_limit": when(col("row_limit") > 0, col("row_limit")),
            "measure_name": concat_ws(
                "_", "measure", when(col("measure") != "count", col("measure_field"))
            ),
            "grouping": concat_ws("/", "group_field", "time_unit"),
        }
    )
    spec_columns = [
        "measure_name",
        "measure",
        "measure_field",
        "grouping",
        "group_field",
        "time_unit",
    ]
    specs = sorted(
        valid_df.groupBy(*spec_columns)
        .agg(F.max("row_limit").alias("limit"))
        .collect(),
        key=str,
    )
    if not specs:
        return CardRunResult(
            valid_df.select("card_id", lit("").alias("label"), lit(0.0).alias("value")),
            rejected_df,
        )

    measures = {
        row.measure_name: Measure(row.measure_name, row.measure, row.measure_field)
        for row in specs
    }
    keys = {
        row.grouping: GroupKey(row.group_field, row.time_unit)
        for row in specs
        if row.group_field
    }
    totals_df = _totals(
        df,
        list(measures.values()),
        keys,
        overall=any(not row.group_field for row in specs),
    )
    value = coalesce(
        *(
            when(col("measure_name") == name, col(name).cast("double"))
            for name in measures
        )
    )
    results_df = totals_df.join(valid_df, "grouping").select(
        "card_id", "label", value.alias("value"), "sort_dir", "row_limit"
    )
    limited_df = _apply_limits(results_df, max(row.limit or 1 for row in specs))
    return CardRunResult(limited_df.select("card_id", "label", "value"), rejected_df)


def _totals(
    df: DataFrame, measures: list[Measure], keys: dict[str, GroupKey], overall: bool
) -> DataFrame:
    """Aggregate all measures by each key separately, returning ``grouping, label`` and one column per measure."""
    # Grouping sets return no rows for empty input, so add an all-null placeholder row that every measure ignores.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).drop("id")
    df = df.withColumn(_REAL_ROWS_COLUMN, lit(True)).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    aggregates = [
        replace(measure, column=measure.column or _REAL_ROWS_COLUMN).expression()
        for measure in measures
    ]
    ungrouped_df = df.agg(
        lit("").alias("grouping"), lit(None).cast("string").alias("label"), *aggregates
    )
    if not keys:
        return ungrouped_df

    grouping = coalesce(
        *(when(F.grouping(f"key {name}") == 0, name) for name in keys), lit("")
    )
    label = coalesce(
        *(
            format_to_second(f"key {name}") if key.unit else f"key {name}"
            for name, key in keys.items()
        )
    )
    key_columns = {f"key {name}": key.expression() for name, key in keys.items()}
    return (
        df.withColumns(key_columns)
        .groupingSets(
            [[name] for name in key_columns] + ([[]] if overall else []), *key_columns
        )
        .agg(
            grouping.alias("grouping"),
            *aggregates,
            count(_REAL_ROWS_COLUMN).alias(_REAL_ROWS_COLUMN),
        )
        .where((col(_REAL_ROWS_COLUMN) > 0) | (col("grouping") == ""))
        .withColumn("label", label)
        .select(*ungrouped_df.columns)
    )


def _apply_limits(results_df: DataFrame, max_limit: int) -> DataFrame:
    sign = when(col("sort_dir") == "asc", 1).when(col("sort_dir") == "desc", -1)
    order_by = [
        (sign * fast_round("value", _RANK_DECIMALS)).asc_nulls_last(),
        asc_nulls_last("label"),
    ]
    if max_limit <= SMALL_LIMIT:
        # Cards without a limit keep all rows, so put each of their rows in its own group.
        group_keys = ["card_id", when(col("row_limit").isNull(), col("label"))]
        ranked_df = get_top_rows_per_group(results_df, group_keys, order_by, max_limit)
    else:
        numbered_df = with_row_position(results_df, [asc("card_id"), *order_by])
        offsets_df = numbered_df.groupBy("card_id").agg(
            F.min("position").alias("start")
        )
        ranked_df = lookup(numbered_df, offsets_df, ["card_id"]).withColumn(
            "position", col("position") - col("start") + 1
        )
    return ranked_df.where(
        col("row_limit").isNull() | (col("position") <= col("row_limit"))
    )
