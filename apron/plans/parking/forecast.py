"""Next-day hourly occupancy forecast for each parking lot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apron.functions.times import add_minutes, extract_date, start_of_day
from apron.operators.current import get_current_readings
from apron.schemas import LOT
from apron.sinks.releases import write_snapshot
from apron.sources.tables import read_input
from apron.workspace import materialize, resolve_output_folder

# Half-life of the recency decay, and the weight multiplier for days on the same weekday.
_HALF_LIFE_DAYS, _SAME_WEEKDAY_WEIGHT = 7, 8


def compute_hourly_occupancy(parking: DataFrame) -> DataFrame:
    """Compute the mean ``occupancy`` per lot, ``day`` and ``hour`` of the day."""
    grouped = get_current_readings(parking).groupBy(
        *LOT, extract_date("read_at").alias("day"), F.hour("read_at").alias("hour")
    )
    return grouped.agg(F.avg("occupancy").alias("occupancy"))


def parking_forecast(hourly: DataFrame, forecast_date: date) -> DataFrame:
    """Return each lot's 24-hour ``forecast`` for the date, with ``actual`` values where known.

    The forecast is a weighted mean of the same hour on earlier days, favouring recent days and the
    same weekday. Hours with no history fall back to the mean forecast of the lot's other hours.
    """
    age_days = F.date_diff(F.lit(forecast_date), "day")
    # The floor prevents weights from underflowing to zero for a lot last read decades ago.
    recency = F.greatest(F.pow(0.5, age_days / _HALF_LIFE_DAYS), F.lit(1e-100))
    weight = recency * F.when(age_days % 7 == 0, _SAME_WEEKDAY_WEIGHT).otherwise(1)
    profile = (
        hourly.filter(age_days > 0)
        .groupBy(*LOT, "hour")
        .agg((F.sum(weight * F.col("occupancy")) / F.sum(weight)).alias("usual"))
    )
    hour_grid = (
        profile.select(*LOT)
        .distinct()
        .withColumn("hour", F.expr("explode(sequence(0, 23))"))
    )
    actual = hourly.filter(age_days == 0).select(
        *LOT, "hour", F.col("occupancy").alias("actual")
    )
    return (
        hour_grid.join(profile, [*LOT, "hour"], "left")
        .join(actual, [*LOT, "hour"], "left")
        .select(
            *LOT,
            add_minutes(start_of_day(F.lit(forecast_date)), F.col("hour") * 60).alias(
                "hour_start"
            ),
            F.coalesce("usual", F.avg("usual").over(Window.partitionBy(*LOT))).alias(
                "forecast"
            ),
            "actual",
        )
    )


def run_parking_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Forecast each lot's hourly occupancy for the run date (default: the latest reading date)."""
    hourly = materialize(
        compute_hourly_occupancy(read_input(spark, input_dir, "parking_data"))
    )
    forecast_date = run_date or hourly.agg(F.max("day")).first()[0] or date.today()
    return write_snapshot(
        parking_forecast(hourly, forecast_date),
        resolve_output_folder(spark, output_dir),
        "parking_forecast",
        forecast_date,
    )
