"""Consumer lag per log partition, for a recorded week or for a running ingest.

A partition is *stalled* when its oldest uncommitted message has waited longer than a threshold and its committed
offset hasn't advanced for that long either. A partition that is working through a backlog is lagging, but not
stalled. Each partition is evaluated independently.
"""

import time
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from farebox.domain import STALL_THRESHOLD_SECONDS
from farebox.functions.basics import array_literal, all_not_null
from farebox.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    floor_to_multiple,
    from_micros,
    micros,
)
from farebox.operators.ordering import with_following_min
from farebox.session import materialize, create_small_df
from farebox.sources.live_table import CommittedOffset
from farebox.sources.log import MessageLog

_NEVER_SENTINEL = 2**63 - 1


def compute_lag_by_minute(
    messages: DataFrame,
    commits: DataFrame,
    threshold_seconds: float = STALL_THRESHOLD_SECONDS,
) -> DataFrame:
    """Compute each partition's lag at every whole minute of each date on which any message was logged.

    ``commits`` holds the ingest's commit attempts, each covering a ``log_partition`` up to ``last_offset``. A null
    ``committed_at`` marks a failed attempt, and duplicate commits have no effect. Each output row has the partition's
    ``end_offset`` and ``committed_offset``, the number of messages ``waiting`` between them, the ``oldest_wait`` in
    seconds, and a ``stalled`` flag.
    """
    days = [
        row[0]
        for row in messages.select(floor_to_multiple(micros("logged_at"), DAY))
        .distinct()
        .collect()
    ]

    def build_checks(partitions: DataFrame) -> DataFrame:
        minutes = sequence(
            col("day"), col("day") + DAY - MINUTE, lit(MINUTE).cast("long")
        )
        partition_days = partitions.withColumn(
            "day", explode(array_literal(days, "long"))
        )
        return partition_days.select("log_partition", explode(minutes).alias("at"))

    successful_commits = commits.where(all_not_null("committed_at")).withColumn(
        "committed", micros("committed_at")
    )
    return _compute_lag(
        messages,
        successful_commits,
        build_checks,
        lambda ts: floor_to_multiple(ts + MINUTE - 1, MINUTE),
        threshold_seconds,
    )


def compute_current_lag(
    log: MessageLog,
    offsets: Mapping[int, CommittedOffset],
    threshold_seconds: float = STALL_THRESHOLD_SECONDS,
    now: float | None = None,
) -> DataFrame:
    """Compute the metrics of :func:`compute_lag_by_minute` for a running ingest at the Unix time ``now``.

    ``offsets`` are the committed offsets from the ingest's table. Only message positions and timestamps are read
    from the log, starting from those offsets.
    """
    check_time = lit(round((time.time() if now is None else now) * SECOND))
    messages = log.read_from(
        {partition: committed.offset for partition, committed in offsets.items()}
    )
    commit_rows = [(partition, *committed) for partition, committed in offsets.items()]
    commits = create_small_df(
        messages.sparkSession,
        commit_rows,
        "log_partition long, last_offset long, committed long",
    )

    def build_checks(partitions: DataFrame) -> DataFrame:
        return partitions.union(commits.select("log_partition")).withColumn(
            "at", check_time
        )

    return _compute_lag(
        messages,
        commits,
        build_checks,
        lambda ts: when(ts <= check_time, check_time),
        threshold_seconds,
    )


def _compute_lag(
    messages: DataFrame,
    commits: DataFrame,
    build_checks: Callable[[DataFrame], DataFrame],
    next_check_time: Callable[[Column], Column],
    threshold_seconds: float,
) -> DataFrame:
    """Compute lag with a sweep line over each partition's timeline.

    ``next_check_time`` rounds a timestamp up to the first check that could observe it. Messages are pre-aggregated by
    their rounded log and commit times, so the window functions process only a few rows per check, regardless of
    partition size.
    """

    def round_up_to_check(time_col: str) -> Column:
        return coalesce(next_check_time(col(time_col)), lit(_NEVER_SENTINEL))

    message_offsets = messages.select(
        "log_partition", "log_offset", micros("logged_at").alias("logged")
    )
    commit_offsets = commits.select(
        "log_partition", col("last_offset").alias("log_offset"), "committed"
    )
    combined = message_offsets.unionByName(
        commit_offsets, allowMissingColumns=True
    ).withColumn("is_commit", isnull("logged"))
    wait_intervals = materialize(
        with_following_min(
            combined, ["log_partition"], ["log_offset", "is_commit"], ["committed"]
        )
        .where(~col("is_commit"))
        .groupBy(
            "log_partition",
            round_up_to_check("logged").alias("from"),
            round_up_to_check("committed").alias("until"),
        )
        .agg(
            count("*").alias("change"),
            F.max("log_offset").alias("end"),
            F.min("logged").alias("oldest"),
        )
    )

    # Negate the commit time so that the max of this struct is the highest offset with its earliest commit time.
    commit_progress = struct(
        col("last_offset"), (-col("committed")).alias("earliness")
    ).alias("reached")
    wait_end = greatest("from", "until")
    events = [
        wait_intervals.select(
            "log_partition", col("from").alias("at"), "change", "end"
        ),
        wait_intervals.select(
            "log_partition",
            wait_end.alias("at"),
            (-col("change")).alias("change"),
            "oldest",
        ),
        commits.select(
            "log_partition", round_up_to_check("committed").alias("at"), commit_progress
        ),
        build_checks(wait_intervals.select("log_partition").distinct()).withColumn(
            "is_check", lit(True)
        ),
    ]
    agg_funcs = {
        "change": F.sum,
        "end": F.max,
        "reached": F.max,
        "oldest": F.min,
        "is_check": F.max,
    }
    timeline = (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), events)
        .groupBy("log_partition", "at")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
    )

    partition_window = Window.partitionBy("log_partition")
    running_window = partition_window.orderBy("at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lookahead_window = partition_window.orderBy(desc("at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    lag_state = timeline.withColumns(
        {
            name: agg_funcs[name](name).over(running_window)
            for name in ("change", "end", "reached")
        }
    )
    lag_state = lag_state.withColumn(
        "oldest", F.min("oldest").over(lookahead_window)
    ).where("is_check")

    oldest_wait = when(col("change") > 0, (col("at") - col("oldest")) / SECOND)
    no_recent_progress = isnull("reached") | (
        col("at") + col("reached.earliness") >= threshold_seconds * SECOND
    )
    return lag_state.select(
        from_micros("at").alias("checked_at"),
        "log_partition",
        col("end").alias("end_offset"),
        col("reached.last_offset").alias("committed_offset"),
        coalesce("change", lit(0)).alias("waiting"),
        oldest_wait.alias("oldest_wait"),
        coalesce(
            (oldest_wait > threshold_seconds) & no_recent_progress, lit(False)
        ).alias("stalled"),
    )
