"""Refresh the dashboard during streaming ingestion and alert when data freshness breaches the SLA."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from farebox.domain import FRESHNESS_SLA_SECONDS, REFRESH_INTERVAL_SECONDS
from farebox.functions.clock import SECOND, micros
from farebox.operators import dashboard
from farebox.operators.day_totals import DayTotals
from farebox.operators.lag import compute_current_lag
from farebox.schemas import CARD_VALUE
from farebox.sources.live_table import LiveTable, CommittedOffset
from farebox.sources.log import MessageLog
from farebox.sources.table import Table, TableSpec
from farebox.streaming.ingest import Ingest

logger = logging.getLogger(__name__)

REFRESHED_CARDS = TableSpec("refreshed_cards", CARD_VALUE)

STALLED = "stalled"
SLOW = "slow"
LATE_AT_SOURCE = "late_at_source"


@dataclass(frozen=True)
class FreshnessResult:
    """Freshness metrics from a single dashboard refresh."""

    total_rides: int
    """The total ride count currently shown on the dashboard."""

    new_rides: int
    """Rides committed since the previous refresh."""

    overdue_rides: int
    """New rides that had already breached the SLA when they reached the log."""

    delay_seconds: float | None
    """Latency from the log to the dashboard for the oldest new message."""

    waiting_messages: int
    """Messages in the log that are not yet reflected on the dashboard."""

    waiting_seconds: float | None
    """Age of the oldest message in that backlog."""

    alert: str | None
    """``stalled``, ``slow`` or ``late_at_source``, whichever applies first."""

    stalled_partitions: list[int]
    """Log partitions whose commits have not advanced within the SLA. Only available for a live table."""


class FreshnessMonitor:
    """Publishes the cards for the ``rides`` table to ``cards_table`` and measures their lag behind the ``log``.

    The log is checked in addition to the ingest's commits, because a hung ingest commits nothing. A live table
    tracks its offset per partition; any other table is compared with the log by timestamp. If daily ``totals``
    are provided, a refresh reads only the days that changed.
    """

    def __init__(
        self,
        log: MessageLog,
        ingest: Ingest,
        rides: Table | LiveTable,
        cards_table: Table,
        limit_seconds: float = FRESHNESS_SLA_SECONDS,
        max_overdue_ratio: float = 0.05,
        totals: DayTotals | None = None,
    ):
        self._totals = totals
        self._log = log
        self._ingest = ingest
        self._rides = rides
        self._cards = cards_table
        self._limit = limit_seconds
        self._overdue_share = max_overdue_ratio
        self._commits_shown = 0
        # Until a commit is seen, start from now: a previous run may have ingested the messages already in the log.
        self._shown_through = int(time.time() * SECOND)

    def refresh(self, delivered_at: float | None = None) -> FreshnessResult:
        """Refresh the dashboard once.

        Latency is measured from each message's ``logged_at``. When replaying old messages, pass their Unix
        delivery time as ``delivered_at`` to measure from that instead.
        """
        self._ingest.poll()
        commits = self._ingest.commits[self._commits_shown :]
        self._commits_shown += len(commits)
        offsets = self._rides.offsets() if isinstance(self._rides, LiveTable) else None
        self._cards.replace(self._current_cards())
        published_at = time.time()

        def get_age_seconds(logged_micros: int | None) -> float | None:
            return (
                None
                if logged_micros is None
                else published_at - (delivered_at or logged_micros / SECOND)
            )

        self._shown_through = max(
            (commit.last_logged for commit in commits), default=self._shown_through
        )
        backlog_size, oldest_micros, stalled = self._backlog(offsets, published_at)

        new_rides = sum(commit.stored for commit in commits)
        overdue = sum(commit.overdue for commit in commits)
        latency = get_age_seconds(
            min((commit.first_logged for commit in commits), default=None)
        )
        backlog_age = get_age_seconds(oldest_micros)
        alert_conditions = {
            STALLED: (backlog_age or 0) > self._limit,
            SLOW: (latency or 0) > self._limit,
            LATE_AT_SOURCE: overdue > self._overdue_share * new_rides,
        }
        total_rides = (
            self._cards.read().where(col("card") == dashboard.TOTAL_RIDES).first().value
        )
        alert = next(
            (name for name, triggered in alert_conditions.items() if triggered), None
        )
        result = FreshnessResult(
            int(total_rides),
            new_rides,
            overdue,
            latency,
            backlog_size,
            backlog_age,
            alert,
            stalled,
        )
        logger.log(
            logging.WARNING if alert else logging.INFO,
            "Dashboard refreshed: %s",
            result,
        )
        return result

    def watch(
        self, interval_seconds: float = REFRESH_INTERVAL_SECONDS
    ) -> FreshnessResult:
        """Refresh periodically while the ingest is active, and once more after it stops."""
        while self._ingest.is_active:
            next_refresh_at = time.monotonic() + interval_seconds
            self.refresh()
            while self._ingest.is_active and time.monotonic() < next_refresh_at:
                self._ingest.pause()
        return self.refresh()

    def _current_cards(self) -> DataFrame:
        if not self._totals:
            return dashboard.refresh(self._rides.spark, self._rides.name)
        self._totals.refresh()
        return self._totals.cards()

    def _backlog(
        self, offsets: dict[int, CommittedOffset] | None, now: float
    ) -> tuple[int, int | None, list[int]]:
        """Return the backlog size, the log time of its oldest message in microseconds, and the stalled partitions."""
        if offsets is None:
            backlog_df = self._log.read_after(self._shown_through)
            return *backlog_df.agg(count("*"), micros(F.min("logged_at"))).first(), []
        lagging = (
            compute_current_lag(self._log, offsets, self._limit, now)
            .where("waiting > 0")
            .collect()
        )
        oldest_micros = min(
            (round((now - partition.oldest_wait) * SECOND) for partition in lagging),
            default=None,
        )
        stalled = sorted(
            partition.log_partition for partition in lagging if partition.stalled
        )
        return sum(partition.waiting for partition in lagging), oldest_micros, stalled
