"""Parsing and features for report times, given as ``MMdd HH:mm:ss`` with no year or time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.formulas import Formulas

DEFAULT_YEAR = 1900
SECONDS_PER_DAY = 86_400

# Size of the date bitmap: six 64-bit words cover every day of a year.
_DATE_WORDS = 6

_TIME_PATTERN = r"\A[0-9]{4} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def parse_time(text: Column, year: int = DEFAULT_YEAR) -> Column:
    """Parse ``text`` as a ``timestamp_ntz`` in ``year``.

    Returns null unless the text matches the format exactly and is a valid timestamp in that year.
    """
    iso = F.concat_ws("-", F.lit(f"{year:04d}"), text.substr(1, 2), text.substr(3, 11))
    return F.when(text.rlike(_TIME_PATTERN), iso.try_cast("timestamp_ntz"))


def calendar_parts(timestamp: str) -> Formulas:
    """Return formulas for the date, month, day, hour and weekday (Monday is 0) of a timestamp."""
    return {
        "report_date": f"to_date({timestamp})",
        "month": f"month({timestamp})",
        "day": f"day({timestamp})",
        "hour": f"hour({timestamp})",
        "weekday": f"weekday({timestamp})",
    }


def time_profile(timestamp: str, date: str, hour: str) -> Formulas:
    """Return aggregates of a vessel's report times, which must fall within one year.

    ``mode_hour`` is the earliest hour on ties. ``diff_second`` is the track's duration in seconds,
    excluding whole days.

    The aggregation buffer holds a count per hour and a bit per date. Unlike ``mode`` and distinct
    counts, it is fixed-width, so the entire feature aggregation runs as generated code with one
    shuffle and no sort.
    """
    hour_counts = (
        f"array({', '.join(f'count(if({hour} = {h}, 1, NULL))' for h in range(24))})"
    )
    mode_hour = f"int(array_position({hour_counts}, array_max({hour_counts})) - 1)"
    day_index = f"pmod(unix_date({date}), {64 * _DATE_WORDS})"
    date_bit_counts = [
        f"bit_count(bit_or(if({day_index} div 64 = {word}, shiftleft(1L, {day_index} % 64), 0L)))"
        for word in range(_DATE_WORDS)
    ]
    duration = f"timestampdiff(SECOND, min({timestamp}), max({timestamp}))"
    remaining_seconds = f"({duration} % {SECONDS_PER_DAY})"
    return {
        "mode_hour": f"if(min({hour}) IS NULL, NULL, {mode_hour})",
        "hour_max": f"max({hour})",
        "hour_min": f"min({hour})",
        "hour_nunique": f"bigint(bit_count(ifnull(bit_or(shiftleft(1L, {hour})), 0L)))",
        "date_nunique": f"bigint({' + '.join(date_bit_counts)})",
        "diff_day": f"{duration} div {SECONDS_PER_DAY}",
        "diff_second": remaining_seconds,
        "diff_second_025": f"{remaining_seconds} * 0.25D",
        "diff_second_05": f"{remaining_seconds} * 0.5D",
        "diff_second_075": f"{remaining_seconds} * 0.75D",
    }
