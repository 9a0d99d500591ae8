"""UTC time bucketing, independent of the session time zone."""

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def period_index(timestamp: str, period_seconds: int) -> str:
    """Return the index of the fixed-length period containing `timestamp`, counted from the Unix epoch."""
    period_micros = f"{period_seconds * MICROS_PER_SECOND}L"
    return f"((unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {period_micros})) DIV {period_micros})"


def utc_month(timestamp: str) -> str:
    """Return the first day of the UTC month containing `timestamp`."""
    return f"trunc(date_from_unix_date(CAST({period_index(timestamp, SECONDS_PER_DAY)} AS int)), 'month')"


def micros_between(start: str, end: str) -> str:
    """Return the elapsed microseconds from `start` to `end`, unaffected by daylight saving time."""
    return f"(unix_micros({end}) - unix_micros({start}))"
