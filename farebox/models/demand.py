"""Forecast hourly pickups per district one week ahead.

Citywide demand for each hour of the week is the median over recent weeks, which is robust to one-off surges and
outages. It is then allocated to districts by their share of pickups. Estimating the two separately lets even
low-volume districts use the daily seasonality of the whole city.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lit,
    median,
    sequence,
    when,
)

from farebox.functions.basics import all_not_null
from farebox.functions.clock import HOUR, date_of, timestamp_from_date
from farebox.functions.geo import DISTRICTS_PER_DEGREE, point_from_columns
from farebox.operators.series import DAYS_PER_WEEK
from farebox.session import materialize

HISTORY_WEEKS = 8

_DISTRICT_COLUMNS = ["district_lat", "district_lon"]


def hourly_pickups(rides: DataFrame) -> DataFrame:
    """Count ``pickups`` by district, ``day`` and ``hour_of_day``. Hours with no pickups are omitted."""
    pickup = point_from_columns("pickup")
    return (
        rides.where(all_not_null("started_at") & pickup.in_service_box())
        .withColumns(
            {"day": date_of("started_at"), "hour_of_day": F.hour("started_at")}
        )
        .groupBy(*pickup.cell("district", DISTRICTS_PER_DEGREE), "day", "hour_of_day")
        .agg(count("*").alias("pickups"))
    )


def forecast_week(pickups: DataFrame, start_date: date) -> DataFrame:
    """Return a ``forecast`` for the 168 hours from ``start_date``, for every district with earlier pickups.

    Data on or after ``start_date`` is ignored.
    """
    history = pickups.where(col("day") < start_date)
    is_recent = col("day") >= date_sub(lit(start_date), HISTORY_WEEKS * DAYS_PER_WEEK)
    all_hours = explode(sequence(lit(0), lit(23))).alias("hour_of_day")

    citywide = (
        history.where(is_recent)
        .groupBy("day", "hour_of_day")
        .agg(F.sum("pickups").alias("pickups"))
    )
    citywide = (
        citywide.select("day")
        .distinct()
        .select("day", all_hours)
        .join(citywide, ["day", "hour_of_day"], "left")
        .fillna(0)
    )
    weekday = F.weekday("day").alias("weekday")
    median_pickups = median("pickups")
    by_weekday = citywide.groupBy(weekday, "hour_of_day").agg(
        median_pickups.alias("on_weekday")
    )
    by_hour = citywide.groupBy("hour_of_day").agg(median_pickups.alias("on_any_day"))

    forecast_days = explode(
        sequence(lit(start_date), date_add(lit(start_date), DAYS_PER_WEEK - 1))
    ).alias("day")
    weight = col("weight")
    return (
        history.groupBy(*_DISTRICT_COLUMNS)
        .agg(F.sum(when(is_recent, col("pickups"))).alias("weight"))
        .select("*", forecast_days)
        .withColumn("share", weight / F.sum(weight).over(Window.partitionBy("day")))
        .select("*", weekday, all_hours)
        .join(by_weekday, ["weekday", "hour_of_day"], "left")
        .join(by_hour, "hour_of_day", "left")
        .select(
            *_DISTRICT_COLUMNS,
            "day",
            "hour_of_day",
            coalesce(
                col("share") * coalesce("on_weekday", "on_any_day"), lit(0.0)
            ).alias("forecast"),
        )
    )


def backtest(rides: DataFrame) -> DataFrame:
    """Forecast the last seven days of ``rides`` from the preceding days and join the ``actual`` counts."""
    pickups = materialize(hourly_pickups(rides))
    last_day = pickups.agg(F.max("day")).first()[0] or date.max
    hour = timestamp_from_date("day", col("hour_of_day") * HOUR)
    return (
        forecast_week(pickups, last_day - timedelta(DAYS_PER_WEEK - 1))
        .join(pickups, [*_DISTRICT_COLUMNS, "day", "hour_of_day"], "left")
        .select(
            *_DISTRICT_COLUMNS,
            hour.alias("hour"),
            coalesce("pickups", lit(0)).alias("actual"),
            "forecast",
        )
    )
