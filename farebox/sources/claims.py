"""Lease-based table locking across processes.

A job first creates its own empty lease file and only then lists those of other jobs. When two jobs race, at least
one therefore sees the other and backs off. This needs no atomic operation, only a file system with list-after-write
consistency. A lease is renewed while its job runs, so a killed job's lease expires automatically. Lease age is based
on file system timestamps, so clock skew between the jobs' hosts does not matter.
"""

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError

from farebox.sources.files import FileSystemClient
from farebox.sources.table import TableError

logger = logging.getLogger(__name__)

# A job that hangs or loses file system access for longer than this is presumed dead.
LEASE_TTL_SECONDS = 600
ACQUIRE_TIMEOUT_SECONDS = 3

_RENEWALS_PER_TTL = 20
_MAX_BACKOFF_SECONDS = 0.5


class TableBusy(TableError):
    """Raised when another job holds the table's lease. No changes were made."""


@contextmanager
def claimed(
    fs: FileSystemClient,
    lease_dir: str,
    job_name: str,
    patience: float = ACQUIRE_TIMEOUT_SECONDS,
    lapse: float = LEASE_TTL_SECONDS,
) -> Iterator[None]:
    """Hold an exclusive lease in ``lease_dir`` inside a ``with`` block, waiting up to ``patience`` seconds for it."""
    deadline = time.monotonic() + patience
    while True:
        with fs.marker(lease_dir, job_name) as own_lease:
            mtimes = fs.times(lease_dir)
            competing_leases = sorted(
                name
                for name, mtime in mtimes.items()
                if name != own_lease and mtimes[own_lease] - mtime < lapse
            )
            if not competing_leases:
                with _keep_lease_alive(
                    fs, f"{lease_dir}/{own_lease}", lapse / _RENEWALS_PER_TTL
                ):
                    yield
                return
        if time.monotonic() >= deadline:
            raise TableBusy(
                f"Another job holds {lease_dir}/{competing_leases[0]}. If it was killed, that claim lapses within {lapse} seconds."
            )
        # Add jitter so that two jobs that both backed off do not retry at the same time.
        time.sleep(random.uniform(0, _MAX_BACKOFF_SECONDS))


@contextmanager
def _keep_lease_alive(
    fs: FileSystemClient, lease_path: str, interval_seconds: float
) -> Iterator[None]:
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(interval_seconds):
            try:
                fs.touch(lease_path, again=True)
            except Py4JError:
                logger.warning("Could not renew %s.", lease_path, exc_info=True)

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
