"""Replay a captured log through the ingest, one daily delivery at a time, to simulate its behaviour."""

import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from farebox.operators.messages import decode, count_by_kind
from farebox.sources.deliveries import Deliveries
from farebox.sources.table import Table
from farebox.streaming.ingest import Ingest

_COUNT_FIELDS = ("messages", "stored", "blank", "malformed")


@dataclass(frozen=True)
class DeliveryMetrics:
    """Record counts and ingest duration for one delivery."""

    logged_date: date
    messages: int
    stored: int
    blank: int
    malformed: int
    seconds: float


def ingest_deliveries(
    deliveries: Deliveries, rides: Table, strict: bool = False
) -> Iterator[DeliveryMetrics]:
    """Ingest deliveries sequentially, yielding metrics as each one commits. Failures propagate to the caller."""
    for logged_date in deliveries:
        start_time = time.perf_counter()
        commits = Ingest(deliveries.stream(), rides, strict=strict).wait()
        elapsed_seconds = time.perf_counter() - start_time
        if commits:
            counts = [
                sum(getattr(commit, name) for commit in commits)
                for name in _COUNT_FIELDS
            ]
        else:
            # A previous attempt committed this delivery but stopped before reporting it, so recompute the counts.
            counts = (
                decode(deliveries.read(logged_date))
                .agg(*count_by_kind())
                .select(*_COUNT_FIELDS)
                .first()
            )
        yield DeliveryMetrics(logged_date, *counts, elapsed_seconds)
