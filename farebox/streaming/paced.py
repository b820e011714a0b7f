"""Per-minute ride counts with per-partition watermarks, finalized only after the backlog is drained.

Spark's built-in watermark tracks the latest event across all partitions and advances after every batch. Rides can
therefore be marked late when their partition lags, or when a backlog is read out of order over several batches.
Here each log partition has its own watermark, and the global watermark advances to their minimum once per run.

The stream merges each batch's counts into a small state table. Once the backlog is drained, the one-minute windows
that the watermark has passed are moved from the state table to the output table.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from farebox.domain import MAX_OUT_OF_ORDER_SECONDS
from farebox.functions.basics import safe_lit, all_not_null
from farebox.functions.clock import (
    MINUTE,
    SECOND,
    date_of,
    floor_to_multiple,
    from_micros,
    micros,
)
from farebox.schemas import BOOLEAN, DATE, LONG, TIME, columns
from farebox.sources.table import Table, TableSpec
from farebox.streaming.runner import Run, await_termination, start_foreach_batch_stream

PACED_MINUTES = TableSpec(
    "paced_minutes", columns(minute=TIME, rides=LONG, closed_on=DATE, day=DATE), "day"
)

# One row per log partition and open minute, plus a row with a null minute that retains the partition's ``latest``
# start time and its count of dropped late rides. Times are in epoch microseconds.
OPEN_MINUTES = TableSpec(
    "open_minutes",
    columns(
        log_partition=LONG,
        minute=LONG,
        rides=LONG,
        latest=LONG,
        active=BOOLEAN,
        watermark=LONG,
    ),
)


@dataclass(frozen=True)
class PacedMinutes:
    closed: Table
    state: Table
    disorder_seconds: float = MAX_OUT_OF_ORDER_SECONDS
    checkpoint: str | None = None

    def advance(self, rides: DataFrame, today: date | None = None) -> None:
        """Drain a stream of rides that includes ``log_partition`` and append each newly closed minute exactly once.

        A partition's watermark is its latest start time minus the allowed lateness. Partitions with no rides in
        this run are idle and do not hold back the global watermark, which never decreases. Rides in minutes closed
        by an earlier run are dropped. Results are independent of ride order and batch boundaries.

        ``closed_on`` is the current UTC date unless ``today`` overrides it for a replay.
        """
        self.state.create()
        old_watermark, new_watermark = self._watermarks()
        # A run interrupted mid-append has already finalized these minutes, so close them before counting more rides.
        if new_watermark != old_watermark and (
            written_row := self._closed_since(old_watermark).first()
        ):
            self._close(old_watermark, new_watermark, written_row.closed_on)

        start_micros = micros("started_at")
        starts_df = rides.where(all_not_null("started_at")).select(
            "log_partition", start_micros.alias("latest")
        )
        await_termination(
            start_foreach_batch_stream(
                self.state, starts_df, self._count, Run(checkpoint=self.checkpoint)
            )
        )
        self._close(*self._watermarks(), today or datetime.now(UTC).date())

    def partitions(self) -> DataFrame:
        """Return each partition's ``watermark``, ``open_rides`` and cumulative count of dropped ``late_rides``."""
        return (
            self.state.read()
            .groupBy("log_partition")
            .agg(
                from_micros(F.max("latest") - self._disorder).alias("watermark"),
                F.sum(when(all_not_null("minute"), col("rides")).otherwise(0)).alias(
                    "open_rides"
                ),
                F.sum(when(all_not_null("minute"), 0).otherwise(col("rides"))).alias(
                    "late_rides"
                ),
            )
        )

    @property
    def _disorder(self) -> int:
        return round(self.disorder_seconds * SECOND)

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.state.confirm_batch(batch_id):
            updates_df = batch_df.withColumns(
                {
                    "minute": floor_to_multiple(col("latest"), MINUTE),
                    "rides": lit(1),
                    "active": lit(True),
                }
            )
            self.state.replace(
                _merge_minute_counts(updates_df.unionByName(self.state.read(), True)),
                batch_id=batch_id,
            )

    def _watermarks(self) -> tuple[int | None, int | None]:
        """Return the stored global watermark and its new value given the rides counted since it was stored."""
        agg_exprs = F.max("watermark"), F.max("latest"), F.max("active")
        partition_stats = (
            self.state.read().groupBy("log_partition").agg(*agg_exprs).collect()
        )
        stored_watermarks = {watermark for _, watermark, _, _ in partition_stats} - {
            None
        }
        min_active_watermark = sorted(
            latest - self._disorder
            for _, _, latest, active in partition_stats
            if active
        )[:1]
        return max(stored_watermarks, default=None), max(
            (*stored_watermarks, *min_active_watermark), default=None
        )

    def _closed_since(self, watermark: int | None) -> DataFrame:
        if watermark is None:
            return self.closed.read()
        first_open_minute = from_micros(floor_to_multiple(lit(watermark), MINUTE))
        return self.closed.read().where(
            (col("day") >= date_of(first_open_minute))
            & (col("minute") >= first_open_minute)
        )

    def _close(
        self, old_watermark: int | None, new_watermark: int | None, today: date
    ) -> None:
        state_df = self.state.read()
        is_newly_closed = _is_closed_by_watermark(
            new_watermark
        ) & ~_is_closed_by_watermark(old_watermark)
        if new_watermark != old_watermark:
            newly_closed_df = state_df.where(is_newly_closed).withColumn(
                "minute", from_micros("minute")
            )
            minute_counts_df = newly_closed_df.groupBy("minute").agg(
                F.sum("rides").alias("rides")
            )
            unwritten_df = minute_counts_df.join(
                self._closed_since(old_watermark), "minute", "left_anti"
            )
            self.closed.append(
                unwritten_df.withColumns(
                    {"closed_on": safe_lit(today), "day": date_of("minute")}
                )
            )
        state_updates = {
            "minute": when(~_is_closed_by_watermark(new_watermark), col("minute")),
            "rides": when(is_newly_closed, 0).otherwise(col("rides")),
            "active": lit(False),
            "watermark": lit(new_watermark).cast("long"),
        }
        self.state.replace(_merge_minute_counts(state_df.withColumns(state_updates)))


def _is_closed_by_watermark(watermark: int | None) -> Column:
    return lit(False) if watermark is None else col("minute") + MINUTE <= watermark


def _merge_minute_counts(df: DataFrame) -> DataFrame:
    max_exprs = (F.max(name).alias(name) for name in ("latest", "active", "watermark"))
    return df.groupBy("log_partition", "minute").agg(
        F.sum("rides").alias("rides"), *max_exprs
    )
