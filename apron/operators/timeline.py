"""Time-based joins and window operations.

The data can be heavily skewed towards one station, airport or lot, so raw rows are never
partitioned by such a key alone. They are grouped by key and time bin, and only the per-bin
aggregates are combined per key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apron.functions.columns import prevent_filter_pushdown
from apron.functions.times import (
    MINUTES_PER_DAY,
    add_minutes,
    bin_start,
    extract_date,
    time_bin,
)
from apron.operators.join_sides import hint_sort_merge

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def range_join(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    time_col: str,
    bin_minutes: int,
    date_col: str | None = None,
) -> DataFrame:
    """Join each point to the intervals with the same key that contain it, bounds inclusive.

    Each interval is exploded into the bins it overlaps and each point is assigned to one bin, so
    an equi-join matches every pair exactly once. The output rows for a point are contiguous, which
    lets Parquet run-length encode the point's columns.

    ``date_col`` names a column holding the points' date. If given, the output is ordered by it,
    so a write partitioned by that column needs no extra sort.
    """
    start, end = bounds
    bins = F.sequence(time_bin(start, bin_minutes), time_bin(end, bin_minutes))
    intervals = intervals.withColumn("_bin", F.explode(bins))
    points = points.withColumn(
        "_bin", prevent_filter_pushdown(time_bin(time_col, bin_minutes))
    )
    join_keys = ["_bin", *keys]
    if date_col:
        if MINUTES_PER_DAY % bin_minutes:
            raise ValueError("Joining by date needs bins that divide a day")
        intervals = intervals.withColumn(
            date_col, extract_date(bin_start("_bin", bin_minutes))
        )
        join_keys.insert(0, date_col)
    joined = points.join(hint_sort_merge(intervals), join_keys)
    return joined.filter(F.col(time_col).between(F.col(start), F.col(end))).drop("_bin")


def explode_overlapping_bins(
    df: DataFrame,
    time_col: str,
    margin_minutes: int,
    bin_minutes: int = MINUTES_PER_DAY,
) -> DataFrame:
    """Replicate each row into every time ``bin`` within ``margin_minutes`` of its timestamp.

    ``home`` flags the copy in the row's own bin. A window partitioned by bin then contains all
    neighbours of its ``home`` rows. ``minute`` is the row's minute index, for range frames.
    """
    minute = F.col("minute")
    first, last = (
        F.floor((minute + offset) / bin_minutes)
        for offset in (-margin_minutes, margin_minutes)
    )
    return (
        df.withColumn("minute", prevent_filter_pushdown(time_bin(time_col)))
        .withColumn("bin", F.explode(F.sequence(first, last)))
        .withColumn("home", F.col("bin") == F.floor(minute / bin_minutes))
    )


def with_previous_value(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Add ``previous``, the last preceding non-null ``value_col`` per key, with unbounded lookback.

    Assumes at most one non-null value per key and timestamp. For a row whose value is null, a
    value at the same timestamp also counts as preceding.
    """
    is_null = F.col(value_col).isNull()
    dated = df.withColumn("_day", extract_date(time_col))
    day_window = Window.partitionBy("_day", *keys).orderBy(time_col, is_null)
    prior_days_window = (
        Window.partitionBy(*keys).orderBy("_day").rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    opening_values = (
        dated.groupBy("_day", *keys)
        .agg(F.max_by(value_col, F.when(~is_null, F.col(time_col))).alias("_closing"))
        .select(
            "_day",
            *keys,
            F.last("_closing", True).over(prior_days_window).alias("_opening"),
        )
    )
    previous_in_day = F.last(value_col, True).over(
        day_window.rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    return (
        dated.withColumn("previous", previous_in_day)
        .join(opening_values, ["_day", *keys], "left")
        .select(*df.columns, F.coalesce("previous", "_opening").alias("previous"))
    )


def join_asof(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    state_time_col: str,
) -> DataFrame:
    """Left-join each event to the latest state for its key at or before the event time.

    ``states`` must have one row per key and timestamp. Each distinct event time is looked up once.
    """
    lookup_keys = events.select(*keys, event_time_col).dropna().distinct()
    state = F.struct(*[name for name in states.columns if name not in keys])
    state_rows = states.select(
        *keys, F.col(state_time_col).alias(event_time_col), state.alias("_state")
    )
    timeline = state_rows.unionByName(lookup_keys, allowMissingColumns=True)
    filled = with_previous_value(timeline, keys, event_time_col, "_state").filter(
        F.col("_state").isNull()
    )
    asof_states = filled.select(*keys, event_time_col, "previous.*")
    return events.join(hint_sort_merge(asof_states), [event_time_col, *keys], "left")


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    gap_minutes: int,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge intervals (``started_at``, ``ended_at``) at most ``gap_minutes`` apart, per key.

    ``aggregations`` maps additional columns to aggregate functions. These must be safe to reapply
    to partial results, like sum or max, as intervals are merged within each day, then across days.
    """

    def merge(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy("started_at", "ended_at")
        latest_end = F.max("ended_at").over(window.rowsBetween(*_PRECEDING_ROWS_FRAME))
        merge_cutoff = add_minutes(latest_end, gap_minutes)
        return (
            df.withColumn(
                "_opens", F.when(F.col("started_at") <= merge_cutoff, 0).otherwise(1)
            )
            .withColumn("_spell", F.sum("_opens").over(window))
            .groupBy(*group_cols, "_spell")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                *[
                    aggregate(name).alias(name)
                    for name, aggregate in aggregations.items()
                ],
            )
            .drop("_spell")
        )

    return merge(
        merge(
            intervals.withColumn("_day", extract_date("started_at")), [*keys, "_day"]
        ),
        keys,
    )
