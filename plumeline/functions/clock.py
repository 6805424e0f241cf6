"""Date and time arithmetic on ``timestamp_ntz`` columns.

Plant timestamps are interpreted as UTC. Spark's ``date_trunc``, ``timestampdiff`` and ``unix_seconds``
depend on the session time zone and would distort durations across daylight-saving transitions,
so this module uses interval subtraction, which is independent of the time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    date_sub,
    expr,
    floor,
    last_day,
    lit,
    month,
    raise_error,
    try_to_timestamp,
    unix_micros,
    weekday,
    when,
    year,
)

from plumeline.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Job schedules: ingest runs every ten minutes, and the previous day's report runs at 06:30.
POLL_INTERVAL = 10 * MINUTE
REPORT_TIME = 6 * HOUR + 30 * MINUTE

LANDED_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"

_YEAR_ONE_TO_EPOCH_SECONDS = 719_162 * DAY


def time_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal. Plain ``F.lit`` would apply the system time zone."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Return whole seconds since the Unix epoch, rounded down even for timestamps before 1970."""
    return (as_column(ts) - time_literal(datetime.min)).cast(
        "long"
    ) - _YEAR_ONE_TO_EPOCH_SECONDS


def exact_epoch_seconds(ts: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch as a decimal with microsecond precision."""
    return (as_column(ts) - _epoch()).cast("decimal(18,6)")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    elapsed = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (elapsed * MICROS_PER_SECOND).cast("long")


def plus_seconds(ts: ColumnOrName, seconds: Column | int) -> Column:
    return as_column(ts) + lit(seconds).cast("interval second")


def period_number(ts: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the Unix epoch."""
    return (
        epoch_seconds(ts)
        if period_seconds == 1
        else floor(epoch_seconds(ts) / period_seconds)
    )


def period_start(index: ColumnOrName, period_seconds: int) -> Column:
    """Return the start timestamp of a period, given its :func:`period_number` index."""
    return plus_seconds(_epoch(), as_column(index) * period_seconds)


def next_period_number(ts: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the first period that starts at or after ``ts``."""
    return period_number(as_column(ts) - _microsecond(), period_seconds) + 1


def floor_time(ts: ColumnOrName, period_seconds: int) -> Column:
    return period_start(period_number(ts, period_seconds), period_seconds)


def boundaries_crossed(
    start: ColumnOrName, end: ColumnOrName, period_seconds: int = 1
) -> Column:
    """Count the period boundaries between two timestamps.

    This is not the elapsed time: from 00:00:59 to 00:01:00 one minute boundary is crossed.
    """
    return period_number(end, period_seconds) - period_number(start, period_seconds)


def day_of(ts: ColumnOrName) -> Column:
    return as_column(ts).cast("date")


def midnight(day: ColumnOrName) -> Column:
    return as_column(day).cast("timestamp_ntz")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def month_end(ts: ColumnOrName) -> Column:
    return last_day(day_of(ts))


def month_number(day: ColumnOrName) -> Column:
    """Return the number of months since January 1970, for month arithmetic and ranges."""
    return (year(day) - 1970) * 12 + month(day) - 1


def end_of_month_number(index: ColumnOrName) -> Column:
    """Return the last day of a month, given its :func:`month_number` index."""
    return last_day(add_months(day_of(_epoch()), as_column(index)))


def previous_month_end(ts: ColumnOrName) -> Column:
    """Return the last day of the previous month, which is the waste reporting date for a run at ``ts``."""
    return last_day(add_months(day_of(ts), -1))


def report_day(run_ts: ColumnOrName) -> Column:
    """Return the day before ``run_ts``, which is the day that the report run covers."""
    return date_sub(day_of(run_ts), 1)


def report_deadline(day: ColumnOrName) -> Column:
    """Return the report cutoff for ``day``. Rows that arrive at or after it miss the report."""
    return plus_seconds(midnight(day), DAY + REPORT_TIME)


def arrived_on_time() -> Column:
    """Check whether a reading was ingested before its day's report cutoff."""
    return col("run_ts") < report_deadline(day_of("ts"))


def parse_landed_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits, returning null if invalid.

    A plain cast is too lenient: it would parse the truncated ``2024-01-29 03`` as 03:00.
    """
    text = as_column(text)
    return when(text.rlike(LANDED_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def coerce_timestamp(text: ColumnOrName, *formats: str, strict: bool = True) -> Column:
    """Parse ``text`` in the landing format, falling back to the first match in ``formats``.

    Nulls are preserved. Unparseable text fails the job if ``strict``, and returns null otherwise.
    """
    text = as_column(text)
    attempts = [parse_landed_time(text)]
    for pattern in formats:
        instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
        attempts.append(_epoch() + unix_micros(instant) * _microsecond())
    if strict:
        attempts.append(
            when(text.isNotNull(), raise_error(concat(lit("not a time: "), text)))
        )
    return coalesce(*attempts)


def _epoch() -> Column:
    return time_literal(datetime(1970, 1, 1))


def _microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")
