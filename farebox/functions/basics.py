"""Shared column expression helpers."""

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, from_json, lit, transform

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_not_null(*names: str) -> Column:
    """Return true where none of the named columns is null."""
    return all_of(col(name).isNotNull() for name in names)


def safe_lit(value: object) -> Column:
    """Like ``lit``, but also supports dates before the year 1000, which can occur in dirty data."""
    return lit(value.isoformat()).cast("date") if type(value) is date else lit(value)


def null_safe_isin(value: ColumnOrName, choices: Sequence) -> Column:
    """Like ``isin``, but ``None`` in ``choices`` matches nulls and the result is never null."""
    value = column(value)
    is_match = value.isNotNull() & value.isin(
        [safe_lit(choice) for choice in choices if choice is not None]
    )
    return is_match | value.isNull() if None in choices else is_match


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Match the entire string against a regex. A plain ``$`` would also accept a trailing newline."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def optimizer_barrier(value: Column) -> Column:
    """Return the same value, but prevent the optimizer from inlining its expression into downstream filters."""
    return explode(array(value))
