"""Event lateness and visibility reports, used to tune the out-of-order tolerance and the commit interval."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from farebox.domain import (
    COMMIT_INTERVAL_SECONDS,
    MAX_OUT_OF_ORDER_SECONDS,
    FRESHNESS_SLA_SECONDS,
)
from farebox.functions.basics import all_not_null
from farebox.functions.clock import (
    SECOND,
    date_of,
    floor_to_multiple,
    from_micros,
    micros,
    time_bucket,
)
from farebox.operators.ordering import with_preceding_max, with_following_min
from farebox.operators.quantiles import compute_exact_quantiles

ALLOWED_LATENESS_SECONDS = (0, MAX_OUT_OF_ORDER_SECONDS, 30, 300, 3600, 86400)


def lateness_report(
    events: DataFrame, thresholds: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count late events per arrival date and lateness threshold (in seconds).

    An event is late if its event time lags that of an earlier arrival by more than the threshold.
    """
    event_times = events.where(all_not_null("started_at")).select(
        "arrival_no",
        date_of("arrived_at").alias("arrived_date"),
        micros("started_at").alias("time"),
    )
    lateness = col("newest") - col("time")
    threshold_counts = [
        struct(
            lit(seconds).alias("allowed_seconds"),
            count("*").alias("events"),
            count_if(lateness > seconds * SECOND).alias("late_events"),
        )
        for seconds in thresholds
    ]
    by_date = with_preceding_max(event_times, "arrival_no", "time", "newest").groupBy(
        "arrived_date"
    )
    return by_date.agg(array(*threshold_counts).alias("verdicts")).select(
        "arrived_date", inline("verdicts")
    )


def commit_report(
    events: DataFrame, interval_seconds: int = COMMIT_INTERVAL_SECONDS
) -> DataFrame:
    """Simulate a commit every ``interval_seconds`` and report each commit's size and ride wait times."""
    interval = interval_seconds * SECOND
    waits = events.withColumn(
        "commit", floor_to_multiple(micros("arrived_at"), interval) + interval
    ).select(
        "commit",
        date_of("started_at").alias("event_date"),
        ((col("commit") - micros("started_at")) / SECOND).alias("wait"),
    )
    commits = (
        waits.groupBy("commit", "event_date")
        .agg(count("*").alias("rides"), F.max("wait").alias("max_wait"))
        .groupBy("commit")
        .agg(
            F.sum("rides").alias("rides"),
            count("*").alias("partitions"),
            F.max("max_wait").alias("max_wait"),
        )
    )
    medians = compute_exact_quantiles(waits, ["commit"], "wait", {"median_wait": 0.5})
    return commits.join(medians, "commit", "left").select(
        from_micros("commit").alias("commit_at"),
        "rides",
        "partitions",
        "median_wait",
        "max_wait",
    )


def message_visibility(
    messages: DataFrame, commits: DataFrame, refreshes: DataFrame
) -> DataFrame:
    """Return each message's log position with its earliest ``committed_at`` and ``shown_at`` (null if none).

    A message is committed by any successful commit of its partition at or beyond its offset, regardless of the order
    in which commits were recorded. It becomes visible through any refresh that began at or after that commit, so a
    fast refresh can expose it before a slower one that started earlier.
    """

    def as_of_join(
        left: DataFrame,
        right: DataFrame,
        keys: list[str],
        order_col: str,
        values: list[str],
    ) -> DataFrame:
        combined = left.withColumn("answer", lit(False)).unionByName(
            right.withColumn("answer", lit(True)), True
        )
        return (
            with_following_min(combined, keys, [order_col, "answer"], values)
            .where(~col("answer"))
            .drop("answer")
        )

    successful_commits = commits.where(all_not_null("committed_at")).select(
        "log_partition", col("last_offset").alias("log_offset"), "committed_at"
    )
    refresh_times = refreshes.select(col("began_at").alias("committed_at"), "shown_at")
    commit_visibility = as_of_join(
        successful_commits, refresh_times, [], "committed_at", ["shown_at"]
    )
    positions = messages.select("log_partition", "log_offset", "logged_at")
    return as_of_join(
        positions,
        commit_visibility,
        ["log_partition"],
        "log_offset",
        ["committed_at", "shown_at"],
    )


def freshness_report(
    visibility: DataFrame, sla_seconds: float = FRESHNESS_SLA_SECONDS
) -> DataFrame:
    """Count never-visible and late messages per hour and log partition, with the commit and refresh delays."""

    def seconds_between(start: str, end: str) -> Column:
        return (micros(end) - micros(start)) / SECOND

    return visibility.groupBy(
        time_bucket("logged_at", "hour").alias("hour"), "log_partition"
    ).agg(
        count("*").alias("messages"),
        count_if(isnull("committed_at")).alias("uncommitted"),
        count_if(isnull("shown_at")).alias("unshown"),
        count_if(seconds_between("logged_at", "shown_at") > sla_seconds).alias("late"),
        avg(seconds_between("logged_at", "shown_at")).alias("mean_delay"),
        F.max(seconds_between("logged_at", "committed_at")).alias("max_commit_wait"),
        F.max(seconds_between("committed_at", "shown_at")).alias("max_refresh_wait"),
    )
