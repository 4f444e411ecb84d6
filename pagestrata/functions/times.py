"""SQL expressions for dates and timestamps. All are independent of the session time zone."""

from __future__ import annotations

from pagestrata.sqltext import quote

OPERATIONS_TIMEZONE = "America/Sao_Paulo"

# Matches an HTTP date such as 'Tue, 15 Jan 2019 08:00:00 GMT'. The capture group excludes the weekday.
_HTTP_DATE_PATTERN = quote(
    r"^[A-Za-z]{3}, (\d{2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2} GMT)\z"
)


def parse_http_date(text: str) -> str:
    """Parse an HTTP date into a timestamp, returning null if it is invalid."""
    return f"try_to_timestamp(regexp_extract({text}, {_HTTP_DATE_PATTERN}, 1), 'dd MMM yyyy HH:mm:ss z')"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return f"(unix_micros({end}) - unix_micros({start})) / 1e6"


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def truncate_to_utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def format_local_time(timestamp: str, timezone: str = OPERATIONS_TIMEZONE) -> str:
    """The wall time in ``zone``, cut to seconds, like ``2019-01-15 06:00:00``."""
    utc_timestamp = f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return (
        f"CAST(convert_timezone('UTC', {quote(timezone)}, {utc_timestamp}) AS STRING)"
    )
