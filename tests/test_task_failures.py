"""Tests that results are unaffected when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count, count_distinct, desc

from farebox import jobs
from farebox.operators import maintenance, ordering
from farebox.operators.messages import summarize_log_partitions
from farebox.plans import sql_parts
from farebox.session import settings
from farebox.sources import dataset
from farebox.sources.live_table import open_rides_table
from farebox.sources.log import FolderLog
from farebox.streaming.ingest import ingest_log, start_ingest
from tests.support import assert_same_rows, connect_duckdb


@pytest.fixture
def flaky(spark, tmp_path):
    """Yield a pass-through transform that fails each task's first attempt after three Arrow batches."""
    failure_marker_dir = tmp_path / "deaths"
    failure_marker_dir.mkdir()

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and task_context.attemptNumber() == 0:
                (failure_marker_dir / str(task_context.taskAttemptId())).touch()
                raise RuntimeError("This task was lost.")
            yield batch

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert any(failure_marker_dir.iterdir())


def test_trips_are_published_and_counted_exactly_once(
    spark, odd_dataset, flaky, tmp_path
):
    trips_df = dataset.read(spark, odd_dataset, "raw_trips")
    log = FolderLog(spark, str(tmp_path / "log"))
    assert jobs.publish_trips(flaky(trips_df), log) == trips_df.count()
    distinct_offset_count = count_distinct("log_partition", "log_offset")
    assert set(
        log.read()
        .agg(count("*"), count_distinct("msg_key"), distinct_offset_count)
        .first()
    ) == {trips_df.count()}
    assert {
        row.missing_offsets for row in summarize_log_partitions(log.read()).collect()
    } == {0}


@pytest.mark.parametrize("start", [ingest_log, start_ingest])
def test_messages_are_stored_and_counted_exactly_once(
    spark, odd_dataset, flaky, database, start
):
    (commit,) = start(
        flaky(dataset.read_stream(spark, odd_dataset, "ride_messages")), database
    ).wait()
    expected = (
        connect_duckdb(odd_dataset).sql(f"FROM {sql_parts.LOGGED_RIDES}").fetchall()
    )
    assert_same_rows(open_rides_table(database).read(), expected)
    assert commit.stored == len(expected)


def test_backfill_writes_rides_exactly_once(spark, odd_dataset, flaky, database):
    rides_df = dataset.read(spark, odd_dataset, "rides")
    maintenance.backfill(database.rides(), flaky(rides_df))
    expected = (
        connect_duckdb(odd_dataset)
        .sql("SELECT * REPLACE (started_at::DATE AS event_date) FROM rides")
        .fetchall()
    )
    assert_same_rows(database.rides().read(), expected)


def test_row_positions_have_no_gaps_or_duplicates(spark, flaky):
    numbers_df = flaky(spark.range(1000, numPartitions=4))
    assert_same_rows(
        ordering.with_row_position(numbers_df, [desc("id")]),
        [(1000 - n, n) for n in range(1000)],
    )
