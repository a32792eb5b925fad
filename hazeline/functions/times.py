"""Time parsing and arithmetic that are independent of the session time zone.

Reading timestamps are local wall-clock times stored as ``timestamp_ntz``. Spark's ``date_trunc``
and ``date_format`` would convert them through the session time zone and shift times that fall in a
daylight saving gap, so hours are represented as integers instead.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    concat,
    concat_ws,
    date_sub,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    substring,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600
MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class TimeFormat:
    """Strict date or timestamp string layouts, where ``0`` stands for any digit.

    Spark's cast validates digits and calendar dates, but also accepts padding, signs, time zones
    and single-digit fields. Requiring the layout's length, its separator positions and a digit at
    both ends rules those out. This check runs on every silver scan and is much cheaper than a
    regular expression. The SQL variants exist because catalog views must be defined as SQL text.
    """

    sql_type: str
    layouts: tuple[str, ...]

    def cast_sql(self, column: str) -> str:
        return f"try_cast(`{column}` AS {self.sql_type})"

    def matches_sql(self, column: str) -> str:
        quoted_column = f"`{column}`"
        matches_layout = " OR ".join(
            _matches_layout_sql(quoted_column, layout) for layout in self.layouts
        )
        return f"({matches_layout}) AND {quoted_column} >= '0001' AND {self.cast_sql(column)} IS NOT NULL"

    def matches(self, column: str) -> Column:
        """Check for a valid date or timestamp that exactly matches a layout; false for null."""
        return expr(self.matches_sql(column))

    def parse(self, column: str) -> Column:
        """Parse the column, returning null for invalid values."""
        return when(self.matches(column), expr(self.cast_sql(column)))


def _matches_layout_sql(quoted_column: str, layout: str) -> str:
    """Build a SQL predicate for one layout. Byte indexing avoids decoding preceding characters."""
    separator_checks = (
        f"substr(binary({quoted_column}), {position}, 1) = binary('{char}')"
        for position, char in enumerate(layout, start=1)
        if char != "0"
    )
    last_byte = f"substr(binary({quoted_column}), -1)"
    ends_in_digit = f"{last_byte} >= binary('0') AND {last_byte} <= binary('9')"
    return " AND ".join(
        [
            f"octet_length({quoted_column}) = {len(layout)}",
            *separator_checks,
            ends_in_digit,
        ]
    )


ISO_DATE = TimeFormat("date", ("0000-00-00",))
LOCAL_TIMESTAMP = TimeFormat("timestamp_ntz", ("0000-00-00T00:00",))
LENIENT_LOCAL_TIMESTAMP = TimeFormat(
    "timestamp_ntz",
    (
        "0000-00-00T00:00",
        "0000-00-00T00:00:00",
        "0000-00-00 00:00",
        "0000-00-00 00:00:00",
    ),
)


def parse_archive_date(text: Column) -> Column:
    """Parse a ``dd-MM-yy`` string as a date in the years 2000 to 2099; return null if invalid."""
    day, month, year = (substring(text, start, 2) for start in (1, 4, 7))
    iso_date = concat_ws("-", concat(lit("20"), year), month, day)
    return when(text.rlike(r"^\d\d-\d\d-\d\d\z"), iso_date.try_cast("date"))


def date_prefix(column: str) -> Column:
    """Extract the ``yyyy-MM-dd`` prefix of a timestamp string."""
    return substring(column, 1, len("yyyy-MM-dd"))


def is_on_dates(column: str, dates: Iterable[str]) -> Column:
    """Check whether a timestamp string falls on any of the given ISO dates.

    Consecutive dates are merged into range filters, which support predicate pushdown.
    """
    indexed_dates = enumerate(sorted(dates))
    consecutive_groups = groupby(
        indexed_dates, lambda pair: date.fromisoformat(pair[1]).toordinal() - pair[0]
    )
    spans = ([day for _, day in group] for _, group in consecutive_groups)
    predicates = (f"`{column}` BETWEEN '{span[0]}' AND '{span[-1]}~'" for span in spans)
    return expr(" OR ".join(predicates) or "false")


def hour_number(local_ts: Column) -> Column:
    """Convert a local timestamp to whole hours since 1970-01-01 00:00."""
    return unix_date(local_ts.cast("date")) * HOURS_PER_DAY + hour(local_ts)


def to_epoch_minute(local_ts: Column) -> Column:
    """Convert a local timestamp to whole minutes since 1970-01-01 00:00."""
    return hour_number(local_ts).cast("bigint") * 60 + minute(local_ts)


def utc_hour_number(timestamp: Column) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch; the UTC form of `hour_number`."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR).cast("int")


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the local timestamp at the start of an epoch hour."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + make_dt_interval(
        hours=epoch_hour
    )


def count_distinct_hours(column: str, condition: Column | None = None) -> Column:
    """Count distinct hours of the day in a group, optionally only for rows matching `condition`.

    Hours are aggregated into a bitmask to avoid the extra shuffle of a distinct count.
    """
    hour_bit = expr(f"shiftleft(1, hour(`{column}`))")
    return bit_count(
        bit_or(
            hour_bit if condition is None else when(condition, hour_bit).otherwise(0)
        )
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from `start` to `end`, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
