"""Incrementally maintained daily totals of a rides table, so a dashboard refresh reads only the days that changed.

Each daily partition holds counts and sums by status, by minute and by driver, plus a digest of its source files.
Writers don't need to signal changes: a day whose digest differs is recomputed in full, which handles appends,
rewrites and erasures uniformly.

The daily totals grow by one row per driver per day, so past months are also rolled up, each with a digest of its
daily digests. A monthly rollup is used in place of its days only while that digest matches, so the two tables don't
need to be committed atomically.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from farebox.functions.clock import CALENDAR_UNITS, from_micros, time_bucket
from farebox.operators.dashboard import aggregate_card_totals, build_cards_from_totals
from farebox.operators.summarize import GroupKey, Measure, summarize
from farebox.schemas import DATE, DOUBLE, LONG, TEXT, columns
from farebox.session import create_small_df
from farebox.sources.catalog import RIDES_TABLE, Database
from farebox.sources.live_table import LiveTable
from farebox.sources.snapshot import Day, digest
from farebox.sources.table import Table, TableSpec

logger = logging.getLogger(__name__)

# Wait this long after a month ends before rolling it up, so that most late rides have arrived.
MONTH_GRACE_PERIOD = timedelta(days=7)

_FILES_DIMENSION = "files"
_KEY_SCHEMA = columns(dimension=TEXT, status=TEXT, minute=LONG, driver_id=TEXT)
_TOTALS_SCHEMA = columns(
    rides=LONG, fare_sum=DOUBLE, fares=LONG, distance_sum=DOUBLE, distances=LONG
)
_STORED_SCHEMA = columns(
    columns(_KEY_SCHEMA, version=TEXT), _TOTALS_SCHEMA, event_date=DATE
)
_MONTH_ALIGNED_UNITS = ("month", "quarter", "year")

# Maps each aggregated source column to the columns that store its sum and its non-null count.
_SUM_COUNT_COLUMNS = {
    "fare_usd": ("fare_sum", "fares"),
    "distance_km": ("distance_sum", "distances"),
}


def get_day_totals_spec(table_name: str = RIDES_TABLE.name) -> TableSpec:
    return TableSpec(f"{table_name}_day_totals", _STORED_SCHEMA, "event_date")


def get_month_totals_spec(table_name: str = RIDES_TABLE.name) -> TableSpec:
    """Return the spec of the monthly totals table, where ``event_date`` is the first day of the month."""
    return TableSpec(f"{table_name}_month_totals", _STORED_SCHEMA, "event_date")


@dataclass(frozen=True)
class DayTotals:
    rides: Table | LiveTable
    totals: Table
    months: Table | None = None

    @classmethod
    def beside(
        cls,
        rides: Table | LiveTable,
        database: Database,
        table_name: str = RIDES_TABLE.name,
    ) -> "DayTotals":
        """Use daily and monthly totals tables prefixed with ``table_name``, which are created if they don't exist."""
        return cls(
            rides,
            database.table(get_day_totals_spec(table_name)),
            database.table(get_month_totals_spec(table_name)),
        )

    def refresh(self, today: date | None = None) -> list[Day]:
        """Update the totals to match a single snapshot of the rides, and return the days whose rides were read.

        A day's totals and digest are replaced atomically, so an interrupted or repeated refresh never double-counts.
        ``today`` determines which months are rolled up. It defaults to the current UTC date; set it for replays.
        """
        totals = self.totals.create()
        snapshot = self.rides.snapshot()
        versions = snapshot.versions()
        changed, dropped = _diff_versions(totals, versions)
        if changed or dropped:
            _write_totals(
                totals,
                aggregate_card_totals(snapshot.read(changed), within=["event_date"]),
                changed,
                dropped,
            )
            logger.info(
                "Summed %d of the %d days of %s.",
                len(changed),
                len(versions),
                self.rides.name,
            )
        if self.months:
            self._sum_months(
                versions,
                before=_truncate_to_month(
                    (today or datetime.now(UTC).date()) - MONTH_GRACE_PERIOD
                ),
            )
        if not changed:
            return []
        return totals.partitions_of(
            totals.read_partitions(changed).where(col("dimension") == "status")
        )

    def cards(self) -> DataFrame:
        """Return the six dashboard cards as of the last refresh."""
        return build_cards_from_totals(
            self._fewest_rows().where(col("dimension") != _FILES_DIMENSION)
        )

    def summarize(
        self, measures: Sequence[Measure], keys: Sequence[GroupKey] = (), **rank_options
    ) -> DataFrame:
        """Run :func:`farebox.operators.summarize.summarize` over the rides, using the stored totals when possible.

        The totals cover counts, fares and distances grouped by ``event_date`` and at most one of status, driver or a
        ``started_at`` bucket of a minute or more. These results are as of the last refresh, and use the monthly
        rollups unless the query needs daily granularity. All other queries scan the rides.
        """
        dimensions = {
            _get_dimension(key) for key in keys if key.column != "event_date"
        } or {"status"}
        if (
            len(dimensions) > 1
            or None in dimensions
            or any(
                measure.column not in (None, *_SUM_COUNT_COLUMNS)
                for measure in measures
            )
        ):
            return summarize(self.rides.read(), measures, keys, **rank_options)
        needs_daily = any(
            key.column == "event_date" and key.unit not in _MONTH_ALIGNED_UNITS
            for key in keys
        )
        totals = (self.totals.read() if needs_daily else self._fewest_rows()).where(
            col("dimension") == dimensions.pop()
        )
        rollup_measures = [
            _RollupMeasure(measure.name, measure.function, measure.column)
            for measure in measures
        ]
        return summarize(
            totals.withColumn("started_at", from_micros("minute")),
            rollup_measures,
            keys,
            **rank_options,
        )

    def _sum_months(self, day_versions: dict[Day, str], before: date) -> None:
        months = self.months.create()
        month_versions = {
            month: version
            for month, version in _compute_month_versions(day_versions).items()
            if month < before
        }
        changed, dropped = _diff_versions(months, month_versions)
        if changed or dropped:
            daily_totals = self.totals.read_partitions(
                day for day in day_versions if _truncate_to_month(day) in changed
            )
            by_month = daily_totals.withColumn(
                "event_date", time_bucket("event_date", "month")
            )
            grouped = by_month.where(col("dimension") != _FILES_DIMENSION).groupBy(
                "event_date", *_KEY_SCHEMA.names
            )
            _write_totals(
                months,
                grouped.agg(
                    *(F.sum(name).alias(name) for name in _TOTALS_SCHEMA.names)
                ),
                changed,
                dropped,
            )

    def _fewest_rows(self) -> DataFrame:
        """Read the monthly rollups that are up to date, plus the daily totals for all remaining days."""
        if not self.months:
            return self.totals.read()
        day_versions = _read_stored_versions(self.totals)
        valid_months = {
            month
            for month, _ in _compute_month_versions(day_versions).items()
            & _read_stored_versions(self.months).items()
        }
        daily_totals = self.totals.read_partitions(
            day for day in day_versions if _truncate_to_month(day) not in valid_months
        )
        return self.months.read_partitions(valid_months).unionByName(daily_totals)


class _RollupMeasure(Measure):
    """A ride measure computed from pre-aggregated totals."""

    def aggregate(self) -> Column:
        sum_col, count_col = _SUM_COUNT_COLUMNS.get(self.column, (None, "rides"))
        if self.function == "count":
            return coalesce(F.sum(count_col), lit(0))
        return (
            F.sum(sum_col)
            if self.function == "sum"
            else try_divide(F.sum(sum_col), F.sum(count_col))
        )


def _truncate_to_month(day: Day) -> Day:
    return day and day.replace(day=1)


def _compute_month_versions(day_versions: dict[Day, str]) -> dict[date, str]:
    days_by_month = groupby(sorted(filter(None, day_versions)), _truncate_to_month)
    return {
        month: digest([day_versions[day] for day in days])
        for month, days in days_by_month
    }


def _read_stored_versions(totals: Table) -> dict[Day, str]:
    return dict(
        totals.read()
        .where(col("dimension") == _FILES_DIMENSION)
        .select("event_date", "version")
        .collect()
    )


def _diff_versions(
    totals: Table, versions: dict[Day, str]
) -> tuple[dict[Day, str], set[Day]]:
    """Return the new or changed ``versions``, and the stored partitions that no longer appear in ``versions``."""
    stored_versions = _read_stored_versions(totals)
    return (
        dict(versions.items() - stored_versions.items()),
        stored_versions.keys() - versions.keys(),
    )


def _write_totals(
    totals: Table, aggregates: DataFrame, versions: dict[Day, str], dropped: set[Day]
) -> None:
    digests = create_small_df(
        totals.spark, versions.items(), "event_date date, version string"
    )
    totals.replace(
        aggregates.unionByName(
            digests.withColumn("dimension", lit(_FILES_DIMENSION)), True
        ),
        clear=dropped,
    )


def _get_dimension(key: GroupKey) -> str | None:
    if key.column == "started_at":
        return "minute" if key.unit in ("minute", "hour", *CALENDAR_UNITS) else None
    return {"status": "status", "driver_id": "driver"}.get(key.column)
