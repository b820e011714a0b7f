"""Point and range lookups on a large rides table, with the number of rows scanned.

Results are correct for any rides table. With the :data:`farebox.sources.catalog.LOOKUP_CLUSTERING` layout, only a
small part of each daily partition is read: Bloom filters prune the row groups that don't contain an id, and sorting
by start time lets a range query skip the pages outside its range.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farebox.functions.clock import micros, timestamp_literal
from farebox.operators.maintenance import scan_time_range
from farebox.session import materialize
from farebox.sources.catalog import LOOKUP_CLUSTERING
from farebox.sources.live_table import LiveTable
from farebox.sources.table import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LookupResult:
    rides: DataFrame

    rows_read: int
    """Number of rows output by the file scans, including those that didn't match."""


def find_by_ride_ids(
    table: Table | LiveTable, ride_ids: Sequence[str | None]
) -> LookupResult:
    """Find rows in any partition whose ride id exactly matches one of ``ride_ids``. Null ids are ignored."""
    return _execute_lookup(
        table.read().where(col("ride_id").isin(_drop_null_ids(ride_ids)))
    )


def find_by_passenger_ids(
    table: Table | LiveTable, passenger_ids: Sequence[str | None]
) -> LookupResult:
    """Find rows in any partition whose passenger id exactly matches one of ``passenger_ids``. Null ids are ignored."""
    return _execute_lookup(
        table.read().where(col("passenger_id").isin(_drop_null_ids(passenger_ids)))
    )


def find_by_start_time(
    table: Table | LiveTable, start: datetime, end: datetime
) -> LookupResult:
    """Find rows with a start time in ``[start, end)``, including those stored with a null ``event_date``."""
    rides = table.read()
    time_key = LOOKUP_CLUSTERING.time_key
    in_range = col(time_key).between(
        micros(timestamp_literal(start)), micros(timestamp_literal(end))
    )
    tiers = table.tiers() if isinstance(table, LiveTable) else [rides]
    filtered_tiers = (
        (tier.where(in_range) if time_key in tier.columns else tier).select(
            rides.columns
        )
        for tier in tiers
    )
    return _execute_lookup(
        scan_time_range(
            reduce(DataFrame.union, filtered_tiers), start, end, undated=True
        )
    )


def _drop_null_ids(ids: Sequence[str | None]) -> list[str]:
    if isinstance(ids, str):
        raise ValueError("A lookup needs a list of ids.")
    return [value for value in ids if value is not None]


def _execute_lookup(matches: DataFrame) -> LookupResult:
    """Execute a lookup eagerly and get the number of rows read from its file scan metrics."""
    matches = matches.drop(LOOKUP_CLUSTERING.time_key)
    materialized, rows_read = materialize(matches), 0
    scans = matches._jdf.queryExecution().executedPlan().collectLeaves()
    for i in range(scans.size()):
        rows_read += scans.apply(i).metrics().apply("numOutputRows").value()
    logger.info("The lookup read %d rows.", rows_read)
    return LookupResult(materialized, rows_read)
