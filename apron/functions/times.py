"""HHMM times, compact timestamps and time bins.

An HHMM time is an integer, so 930 is 09:30. All timestamps are timezone-naive (``timestamp_ntz``),
and no expression here depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from apron.functions.columns import ColumnOrName, to_column
from apron.vocabulary import LOCAL_ZONE

MINUTES_PER_DAY = 24 * 60


def is_valid_hhmm(hhmm: ColumnOrName) -> Column:
    """Check whether the integer is a valid HHMM time; null for null input."""
    hhmm = to_column(hhmm)
    return hhmm.between(0, 2359) & (hhmm % 100 < 60)


def hhmm_to_minutes_unchecked(hhmm: ColumnOrName) -> Column:
    """Convert HHMM to minutes since midnight without validating it."""
    hhmm = to_column(hhmm)
    return F.floor(hhmm / 100) * 60 + hhmm % 100


def hhmm_to_minutes(hhmm: ColumnOrName) -> Column:
    """Convert HHMM to minutes since midnight; null for invalid values such as 2400 or 975."""
    return F.when(is_valid_hhmm(hhmm), hhmm_to_minutes_unchecked(hhmm))


def is_known_hhmm(hhmm: ColumnOrName) -> Column:
    """Check that an HHMM time is valid and not 0, which the flight table also uses for missing."""
    return (to_column(hhmm) != 0) & is_valid_hhmm(hhmm)


def parse_hhmm(text: ColumnOrName) -> Column:
    """Parse a four-digit HHMM string as an integer; null if invalid."""
    text = to_column(text)
    return F.when(text.rlike(r"\A(?:[01]\d|2[0-3])[0-5]\d\z"), text.try_cast("int"))


def add_minutes(ts: ColumnOrName, minutes: Column | int) -> Column:
    """Add ``minutes`` to a timestamp."""
    return F.timestamp_add("MINUTE", F.lit(minutes), ts)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole seconds elapsed. Avoids ``timestamp_diff``, which uses the session time zone."""
    return (to_column(end) - to_column(start)).cast("bigint")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``."""
    return F.floor(seconds_between(start, end) / 60)


def extract_date(ts: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return to_column(ts).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    """Truncate a date or timestamp to a timestamp at midnight."""
    return extract_date(day).cast("timestamp_ntz")


def at_clock_time(date: ColumnOrName, hhmm: ColumnOrName) -> Column:
    """Combine a date and an HHMM time (0 is midnight) into a timestamp; null if invalid."""
    return add_minutes(start_of_day(date), hhmm_to_minutes(hhmm))


def _number_to_timestamp(number: Column, n_digits: int) -> Column:
    """Convert a number holding the first ``n_digits`` of yyyyMMddHHmmss; null if invalid.

    Arithmetic is several times faster here than parsing a date pattern, and it ignores time zones.
    """
    year, *parts = [
        F.floor(number / 10**power) for power in range(n_digits - 4, -1, -2)
    ]
    zero_padding = [F.lit(0)] * (5 - len(parts))
    return F.try_make_timestamp_ntz(
        year, *[part % 100 for part in parts], *zero_padding
    )


def _parse_compact_timestamp(text: Column, n_digits: int) -> Column:
    number = text.try_cast("bigint")
    only_digits = (number >= 10 ** (n_digits - 1)) | text.rlike(r"\A(?!0000)\d+\z")
    return F.when(
        (F.octet_length(text) == n_digits) & only_digits,
        _number_to_timestamp(number, n_digits),
    )


def parse_day_stamp(text: ColumnOrName) -> Column:
    """Parse an 8-digit yyyyMMdd string as a date; null if invalid."""
    return extract_date(_parse_compact_timestamp(to_column(text), 8))


def parse_minute_stamp(text: ColumnOrName) -> Column:
    """Parse a 12-digit yyyyMMddHHmm string as a timestamp; null if invalid."""
    return _parse_compact_timestamp(to_column(text), 12)


def parse_second_stamp(number: ColumnOrName) -> Column:
    """Parse a 14-digit yyyyMMddHHmmss integer as a timestamp; null if invalid."""
    number = to_column(number)
    in_range = number.between(10**13, 10**14 - 1) & (number % 100 < 60)
    return F.when(in_range, _number_to_timestamp(number, 14))


def flight_id_date(ufid: ColumnOrName) -> Column:
    """Parse the departure date from the prefix of a flight ID."""
    return parse_day_stamp(F.substring(ufid, 1, 8))


def flight_id_timestamp(ufid: ColumnOrName, hhmm: ColumnOrName) -> Column:
    """Combine an HHMM time with the date in the flight ID, which can precede the flight date."""
    return at_clock_time(flight_id_date(ufid), hhmm)


def pack_datetime(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Pack yyyy-MM-dd and HH:mm:ss strings into one integer. Only the format is validated."""
    text = F.concat(date, F.lit(" "), time)
    digits = F.translate(text, "- :", "").try_cast("bigint")
    return F.when(text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), digits)


def partition_keys(ts: ColumnOrName) -> Column:
    """Return a struct of strings: ``day`` (yyyyMMdd), ``hour`` (plus HH), ``minute`` (plus mm)."""
    digits = F.translate(to_column(ts).cast("string"), "- :", "")
    widths = {"day": 8, "hour": 10, "minute": 12}
    return F.struct(
        *[F.substring(digits, 1, width).alias(key) for key, width in widths.items()]
    )


def to_local_time(ts: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC collector timestamp to local time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)


def _calendar_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def time_bin(ts: ColumnOrName, minutes: int = 1) -> Column:
    """Return the index of the bin containing ``ts``, for bins of width ``minutes``."""
    return F.floor(seconds_between(_calendar_epoch(), ts) / (60 * minutes))


def bin_start(number: ColumnOrName, minutes: int = 1) -> Column:
    """Return the start timestamp for a bin index from ``time_bin``."""
    return add_minutes(_calendar_epoch(), to_column(number) * minutes)


def time_slot(ts: ColumnOrName, minutes: int = 5, shift: int = 0) -> Column:
    """Floor ``ts`` to a multiple of ``minutes``, then add ``shift`` minutes."""
    return bin_start(time_bin(ts, minutes) * minutes + shift)


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate ``ts`` to the hour."""
    return time_slot(ts, 60)


def observation_window(run_ts: ColumnOrName, lag: int = 5, span: int = 59) -> Column:
    """Return a weather run's query window as a struct of inclusive local ``start`` and ``end``.

    The window ends ``lag`` minutes before the run to allow for late-arriving station data.
    """
    end = time_slot(to_local_time(run_ts), 1, -lag)
    return F.struct(add_minutes(end, -span).alias("start"), end.alias("end"))
