"""The six dashboard cards, updated incrementally so that cost scales with batch size rather than history.

Spark's state store holds a sum and a count for every metric and every driver, and emits only those that a
batch changed. Per-minute metrics are partitioned by day and the few others go to the null partition, so a
batch rewrites only that partition and the days on which its rides started.

Each stored metric is valid for a range of batch IDs, from ``since`` to ``until``. Readers query a view pinned to
one batch, so all cards update atomically even though partitions are overwritten one at a time.
"""

from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from farebox.domain import NUM_TOP_DRIVERS
from farebox.functions.clock import (
    MINUTE,
    date_of,
    floor_to_multiple,
    from_micros,
    micros,
    format_to_minute,
)
from farebox.operators.dashboard import (
    AVG_FARE_BY_STATUS,
    AVG_TRIP_DISTANCE,
    RIDES_BY_STATUS,
    RIDES_PER_MINUTE,
    TOP_DRIVERS_BY_REVENUE,
    TOTAL_RIDES,
)
from farebox.operators.summarize import build_rank_order
from farebox.schemas import CARD_VALUE, DATE, LONG, columns
from farebox.session import cached, create_small_df
from farebox.sources.catalog import Database
from farebox.sources.table import Table, TableSpec, find_table
from farebox.streaming.runner import (
    ROCKSDB_STATE_OPTIONS,
    DRAIN,
    Run,
    start_foreach_batch_stream,
)

# A refund can drop a driver out of the top ten, so the next-ranked drivers are tracked as a reserve. ``_BAR`` marks
# the cutoff: no driver outside these two lists ranks above it.
_RESERVE, _BAR = "_reserve", "_bar"
_LEAGUE = (TOP_DRIVERS_BY_REVENUE, _RESERVE, _BAR)

_NO_RIDES = f"VALUES ('{TOTAL_RIDES}', string(NULL), 0D), ('{AVG_TRIP_DISTANCE}', NULL, NULL) AS t(card, label, value)"


@dataclass(frozen=True)
class LiveCards:
    """A ``card, label, value`` view called ``name``. Tracks up to ``reserve`` drivers ranked below the top ten."""

    database: Database
    name: str = "live_cards"
    reserve: int = 990

    @property
    def spec(self) -> TableSpec:
        return TableSpec(
            f"{self.name}_figures",
            columns(CARD_VALUE, since=LONG, until=LONG, day=DATE),
            "day",
        )

    @property
    def figures(self) -> Table:
        return self.database.open(self.spec)

    def create(self) -> "LiveCards":
        """Create the metrics table and view if they do not exist, or register existing data with a new catalog."""
        if not self.database.spark.catalog.tableExists(
            self.database.full_name(self.name)
        ):
            table = self.database.table(self.spec)
            last_batch_id = (
                table.read_partitions([None]).agg(F.max("since")).first()[0]
                if table.partitions()
                else None
            )
            self._show(table, last_batch_id, "CREATE VIEW IF NOT EXISTS")
        return self

    def read(self) -> DataFrame:
        """Return the latest batch's cards. The result stays consistent only through the next batch, so re-read per use."""
        return find_table(self.database.spark, self.database.full_name(self.name))

    def publish(self, events: DataFrame, run: Run = DRAIN) -> StreamingQuery:
        """Publish the cards after each micro-batch of ``events``. Late events are never dropped."""
        table = self.create().figures.create()

        def write_batch(totals: DataFrame, batch_id: int) -> None:
            with cached(_figures(totals)) as updates_df:
                if days := table.partitions_of(updates_df):
                    self._update(
                        table, updates_df, days, batch_id, run.checkpoint_for(table)
                    )

        return start_foreach_batch_stream(
            table, _totals(events), write_batch, run, "update", ROCKSDB_STATE_OPTIONS
        )

    def _update(
        self,
        table: Table,
        updates_df: DataFrame,
        days: list,
        batch_id: int,
        checkpoint: str,
    ) -> None:
        """Merge the updates into the metrics as of the previous batch, which stay readable after a failed attempt."""
        was_current = (col("since") < batch_id) & (
            isnull("until") | (col("until") >= batch_id)
        )
        previous_df = table.read_partitions(days).where(was_current)
        in_leaderboard = col("card").isin(*_LEAGUE)

        leaderboard = self._league(
            previous_df.where(in_leaderboard), updates_df.where(in_leaderboard)
        )
        if sum(card != _BAR for card, _, _ in leaderboard) < min(
            NUM_TOP_DRIVERS, len(leaderboard)
        ):
            leaderboard = self._league(
                _all_drivers(table, checkpoint, batch_id - 1),
                updates_df.where(in_leaderboard),
            )
        leaderboard = create_small_df(table.spark, leaderboard, CARD_VALUE.toDDL())
        new_df = (
            updates_df.where(~in_leaderboard)
            .unionByName(leaderboard, True)
            .withColumn("since", lit(batch_id).cast("long"))
        )

        combined_df = previous_df.unionByName(new_df, allowMissingColumns=True)
        is_updated = (
            F.max("since").over(Window.partitionBy("card", "label")) == batch_id
        )
        until = when(
            (col("since") < batch_id) & (is_updated | in_leaderboard), batch_id
        ).cast("long")
        table.replace(combined_df.withColumn("until", until))
        self._show(table, batch_id, "ALTER VIEW")

    def _league(self, previous_df: DataFrame, updates_df: DataFrame) -> list[tuple]:
        """Return the top drivers ranked above the cutoff, followed by a new cutoff row unless all drivers are listed."""
        is_cutoff = col("card") == _BAR
        capacity = NUM_TOP_DRIVERS + self.reserve
        combined_df = previous_df.withColumn("is_new", lit(False)).unionByName(
            updates_df.withColumn("is_new", lit(True)), True
        )
        latest_df = combined_df.groupBy("label", is_cutoff.alias("is_bar")).agg(
            max_by("value", "is_new").alias("value")
        )
        ranked_rows = latest_df.orderBy(
            *build_rank_order("value", ["label"]), "is_bar"
        ).take(capacity + 1)
        num_above_cutoff = len(
            list(takewhile(lambda row: not row.is_bar, ranked_rows[:capacity]))
        )
        card_names = [
            *([TOP_DRIVERS_BY_REVENUE] * NUM_TOP_DRIVERS + [_RESERVE] * self.reserve)[
                :num_above_cutoff
            ],
            _BAR,
        ]
        return [
            (card, row.label, row.value) for card, row in zip(card_names, ranked_rows)
        ]

    def _show(self, table: Table, batch_id: int | None, ddl_command: str) -> None:
        predicate = f"since <= {batch_id} AND (until IS NULL OR until > {batch_id}) AND card NOT IN {_RESERVE, _BAR}"
        source = _NO_RIDES if batch_id is None else f"{table.name} WHERE {predicate}"
        table.spark.sql(
            f"{ddl_command} {self.database.full_name(self.name)} AS SELECT card, label, value FROM {source}"
        )


def _totals(events: DataFrame) -> DataFrame:
    """Aggregate events into a running sum and count for each metric."""

    def build_measure(
        card: str,
        amount: Column | int,
        label: Column | None = None,
        minute: Column | None = None,
    ) -> Column:
        keys = lit(label).cast("string").alias("label"), lit(minute).cast("long").alias(
            "minute"
        )
        return struct(
            lit(card).alias("card"), *keys, lit(amount).cast("double").alias("amount")
        )

    measures = array(
        build_measure(TOTAL_RIDES, 1),
        build_measure(AVG_TRIP_DISTANCE, col("distance_km")),
        build_measure(RIDES_BY_STATUS, 1, col("status")),
        build_measure(AVG_FARE_BY_STATUS, col("fare_usd"), col("status")),
        build_measure(
            RIDES_PER_MINUTE, 1, minute=floor_to_multiple(micros("started_at"), MINUTE)
        ),
        build_measure(TOP_DRIVERS_BY_REVENUE, col("fare_usd"), col("driver_id")),
    )
    grouped = events.select(inline(measures)).groupBy("card", "label", "minute")
    return grouped.agg(F.sum("amount").alias("sum"), count("amount").alias("count"))


def _figures(totals: DataFrame) -> DataFrame:
    is_mean = col("card").isin(AVG_TRIP_DISTANCE, AVG_FARE_BY_STATUS)
    minute = from_micros("minute")
    return totals.select(
        "card",
        coalesce("label", format_to_minute(minute)).alias("label"),
        when(is_mean, try_divide("sum", "count")).otherwise(col("sum")).alias("value"),
        date_of(minute).alias("day"),
    )


def _all_drivers(table: Table, checkpoint: str, batch_id: int) -> DataFrame:
    """Read every driver's revenue as of a batch from the state store. Only needed when refunds exhaust the reserve."""
    state_df = table.spark.read.load(checkpoint, "statestore", batchId=batch_id).select(
        "key.*", "value.*"
    )
    return _figures(state_df).where(col("card") == TOP_DRIVERS_BY_REVENUE)
