"""Test table leases: mutual exclusion between jobs, and expiry after the holder is killed."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from farebox.sources.claims import LEASE_TTL_SECONDS, TableBusy, claimed
from farebox.sources.files import FileSystemClient


@pytest.fixture
def claim(spark, tmp_path):
    fs = FileSystemClient(spark)
    return lambda job, **options: claimed(
        fs, str(tmp_path), job, **{"patience": 0, **options}
    )


def test_concurrent_jobs_each_acquire_lease_exclusively(claim, tmp_path):
    events = []

    def run_job(job_id: int) -> None:
        with claim(f"job{job_id}", patience=120):
            events.append(job_id)
            time.sleep(0.05)
            events.append(job_id)

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(run_job, range(12)))
    assert events[::2] == events[1::2] and sorted(events[::2]) == list(range(12))
    assert list(tmp_path.iterdir()) == []


def test_failed_job_releases_lease(claim):
    with pytest.raises(ZeroDivisionError), claim("first"):
        raise ZeroDivisionError
    with claim("second"), pytest.raises(TableBusy, match="second-"), claim("third"):
        pass


def test_killed_job_lease_expires_without_being_deleted(claim, tmp_path):
    (orphaned_lease := tmp_path / "killed-1").touch()
    with pytest.raises(TableBusy, match="killed-1"), claim("too early"):
        pass
    os.utime(orphaned_lease, (0, time.time() - LEASE_TTL_SECONDS - 2))
    with claim("later"):
        pass
    assert list(tmp_path.iterdir()) == [orphaned_lease]


def test_running_job_holds_lease_beyond_ttl(claim):
    with claim("long", lapse=3):
        time.sleep(4)
        with pytest.raises(TableBusy), claim("other", lapse=3):
            pass
